"""Party master data checks. Duplicate parties or a wrong party id on an invoice make the detector miss duplicates."""

from pyspark.sql import DataFrame

from billsift.functions.names import token_sort_key
from billsift.functions.numbers import double, total
from billsift.operators.blocks import Blocks, order_pair_sides
from billsift.operators.frames import aggregate_by, with_group_aggregates
from billsift.operators.graphs import connected_components
from billsift.operators.scoring import with_name_similarity
from billsift.session import materialize

MIN_MASTER_NAME_SIM = 0.5


def build_name_profiles(parties: DataFrame) -> DataFrame:
    """Return each party's `id`, raw `name`, `direction` and name token set (`words`)."""
    tokens_expr = f"{token_sort_key('party_name')} AS words"
    return parties.selectExpr(
        "party_id AS id", "party_name AS name", "direction", tokens_expr
    )


def build_inverted_index(names: DataFrame) -> DataFrame:
    """Return one row per name and token (`word`), with the number of names in that direction containing the token."""
    postings = names.filter("words <> ''").selectExpr(
        "*", "explode(split(words, ' ')) AS word"
    )
    return materialize(
        with_group_aggregates(postings, ["direction", "word"], "count(*) AS n_uses")
    )


def _find_word_subset_pairs(names: DataFrame) -> DataFrame:
    """Return the distinct same-direction pairs where side a's tokens are a subset of side b's.

    Side b must contain side a's rarest token, so blocking on that token is enough. Most names have a unique token and
    are pruned before the lookup.
    """
    postings = build_inverted_index(names).selectExpr(
        "*", "struct(direction, word) AS block"
    )
    rarest_tokens = aggregate_by(
        postings,
        names.columns,
        "min_by(block, struct(n_uses, word)) AS block",
        "min(n_uses) AS n_uses",
    )
    is_subset = "array_size(array_except(split(words_a, ' '), split(words_b, ' '))) = 0"
    blocks = Blocks(
        *(
            df.filter("n_uses > 1").select(*names.columns, "block")
            for df in (rarest_tokens, postings)
        )
    )
    return blocks.pairs(
        f"(length(words_a) < length(words_b) OR id_a < id_b) AND {is_subset}"
    )


def find_duplicate_parties(parties: DataFrame) -> DataFrame:
    """Return the same-direction party pairs where one name's tokens are a subset of the other's."""
    relation_expr = "IF(words_a = words_b, 'same_words', 'contained') AS relation"
    return order_pair_sides(
        _find_word_subset_pairs(build_name_profiles(parties)),
        "id",
        ["id", "name"],
        relation_expr,
    ).selectExpr(
        "id_a AS party_id_a",
        "id_b AS party_id_b",
        "name_a AS party_name_a",
        "name_b AS party_name_b",
        "relation",
    )


def resolve_party_entities(parties: DataFrame, invoices: DataFrame) -> DataFrame:
    """Map each party to an entity by linking duplicates transitively, and add the entity's profile and invoice counts."""
    # Collapse parties with identical token sets into one node up front. Names without tokens remain singletons.
    keyed = build_name_profiles(parties).selectExpr(
        "id AS party_id", "direction", "words", "IF(words = '', id, '') AS alone"
    )
    nodes = materialize(
        with_group_aggregates(
            keyed, ["direction", "words", "alone"], "min(party_id) AS id"
        )
    )
    components = connected_components(
        _find_word_subset_pairs(
            nodes.filter("party_id = id").select("id", "direction", "words")
        )
    )
    members = (
        nodes.join(materialize(components), "id", "left")
        .join(
            aggregate_by(invoices, ["party_id"], "count(*) AS n_invoices"),
            "party_id",
            "left",
        )
        .selectExpr("party_id", "coalesce(component, id) AS entity_id", "n_invoices")
    )
    return with_group_aggregates(
        materialize(members),
        ["entity_id"],
        "count(*) AS n_profiles",
        f"{total('n_invoices')} AS entity_invoices",
    ).drop("n_invoices")


def find_master_mismatches(
    invoices: DataFrame, parties: DataFrame, min_name_sim: float = MIN_MASTER_NAME_SIM
) -> DataFrame:
    """Return one row per mismatch between an invoice and its party's master record, with both values."""
    master_records = parties.selectExpr(
        "party_id",
        "true AS is_known",
        "party_name AS master_name",
        "direction AS master_direction",
        "default_payment_terms AS master_terms",
    )
    joined = (
        invoices.filter("party_id IS NOT NULL")
        .select("record_id", "party_id", "party_name", "direction", "payment_terms")
        .join(master_records, "party_id", "left")
        .selectExpr("*", "party_name AS name_a", "master_name AS name_b")
    )
    names_differ = f"party_name IS NOT NULL AND master_name IS NOT NULL AND name_sim < {double(min_name_sim)}"
    mismatch_exprs = (
        _mismatch_expr("unknown_party", "is_known IS NULL", "party_id", "string(NULL)"),
        _mismatch_expr("party_name", names_differ, "party_name", "master_name"),
        _mismatch_expr(
            "direction",
            "direction <> master_direction",
            "direction",
            "master_direction",
        ),
        _mismatch_expr(
            "payment_terms",
            "payment_terms <> master_terms",
            "payment_terms",
            "master_terms",
        ),
    )
    return (
        with_name_similarity(joined)
        .selectExpr(
            "record_id", "party_id", f"inline(array({', '.join(mismatch_exprs)}))"
        )
        .filter("issue IS NOT NULL")
        .select("record_id", "issue", "party_id", "invoice_value", "master_value")
    )


def _mismatch_expr(
    issue: str, condition: str, invoice_value: str, master_value: str
) -> str:
    issue_struct = f"named_struct('issue', '{issue}', 'invoice_value', {invoice_value}, 'master_value', {master_value})"
    return f"IF({condition}, {issue_struct}, NULL)"
