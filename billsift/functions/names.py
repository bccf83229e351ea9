"""Matching keys for company names."""

# Legal suffixes and filler words that do not help identify a company.
STOP_WORDS = (
    "ltd",
    "limited",
    "inc",
    "incorporated",
    "corp",
    "corporation",
    "llc",
    "co",
    "company",
    "and",
    "group",
    "holdings",
)

_WORD_PATTERN = f"(?<![a-z0-9])(?!(?:{'|'.join(STOP_WORDS)})(?![a-z0-9]))[a-z0-9]+"


def tokenize_name(name: str) -> str:
    """Split the lowercased name into alphanumeric (a-z, 0-9) tokens, preserving order and dropping stop words."""
    return f"regexp_extract_all(lower({name}), '{_WORD_PATTERN}', 0)"


def has_words(name: str) -> str:
    """Check whether the name has at least one token that is not a stop word."""
    return f"lower({name}) RLIKE '{_WORD_PATTERN}'"


def normalize_name(name: str) -> str:
    """Join the name's tokens with spaces: 'Morales, Jones & Co.' becomes 'morales jones'. Null stays null."""
    return f"array_join({tokenize_name(name)}, ' ')"


def token_sort_key(name: str) -> str:
    """Join the name's sorted, distinct tokens with spaces. Empty for a null name."""
    return f"concat_ws(' ', sort_array(array_distinct({tokenize_name(name)})))"
