"""Random perturbations that make injected defects realistic. Each depends only on the seed and the `record_id`."""

from billsift.functions.draws import draw
from billsift.schemas import MONEY

# Common data-entry variations of a company name.
NAME_PERTURBATIONS = (
    "upper({name})",
    "replace({name}, ' and ', ' & ')",
    "replace({name}, ',', '')",
    "concat({name}, ' Inc')",
    "replace({name}, 'Ltd', 'Limited')",
)

# Offsets added to a header amount so that it no longer matches the sum of its line items.
AMOUNT_OFFSETS = (-150, -75, -50, 25, 80, 200)

# Minimum and maximum number of days by which an injected due date precedes the invoice date.
DAYS_EARLY_RANGE = (5, 30)


def tweaked_number(number: str, seed: int) -> str:
    """Overwrite one digit in half of all-digit numbers, appending '1' if unchanged. Append '-A' to all others."""
    position = (
        f"int({draw(f'length({number})', seed, 'tweak position', 'record_id')}) + 1"
    )
    overwritten = f"overlay({number}, string({draw(10, seed, 'tweak digit', 'record_id')}), {position})"
    return rf"""IF(
        {number} RLIKE r'\A[0-9]+\z' AND {draw(2, seed, "tweak kind", "record_id")} = 0,
        coalesce(nullif({overwritten}, {number}), concat({number}, '1')),
        concat({number}, '-A')
    )"""


def perturb_name(name: str, seed: int) -> str:
    """Apply one or two distinct perturbations in random order, appending ' Ltd' if the name is unchanged."""
    n_choices = len(NAME_PERTURBATIONS)
    first = draw(n_choices, seed, "first rewording", "record_id")
    second = f"({first} + 1 + {draw(n_choices - 1, seed, 'second rewording', 'record_id')}) % {n_choices}"
    edits = f"slice(array({first}, {second}), 1, int({draw(2, seed, 'rewordings', 'record_id')}) + 1)"
    cases = " ".join(
        f"WHEN {i} THEN {template.format(name='text')}"
        for i, template in enumerate(NAME_PERTURBATIONS)
    )
    return f"""aggregate(
        {edits}, {name}, (text, edit) -> CASE edit {cases} END, text -> IF(text = {name}, concat(text, ' Ltd'), text)
    )"""


def perturb_amount(amount: str, seed: int) -> str:
    """Add a random offset from `AMOUNT_OFFSETS`, falling back to an offset towards zero on overflow."""
    offset = f"array({', '.join(map(str, AMOUNT_OFFSETS))})[int({draw(len(AMOUNT_OFFSETS), seed, 'sum error', 'record_id')})]"
    fallback_offset = f"IF({amount} > 0, {min(AMOUNT_OFFSETS)}, {max(AMOUNT_OFFSETS)})"
    return f"coalesce(try_cast({amount} + {offset} AS {MONEY}), try_cast({amount} + {fallback_offset} AS {MONEY}))"


def generate_early_due_date(invoice_date: str, seed: int) -> str:
    """Generate a due date a random number of days before the invoice date."""
    min_days, max_days = DAYS_EARLY_RANGE
    return f"date_sub({invoice_date}, {min_days} + int({draw(max_days - min_days + 1, seed, 'days early', 'record_id')}))"
