"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "kept",
    "salt",
    "text_hash",
    "keep_bitmap",
    "n_lines",
    "size",
    "words",
    "id",
    "a.b c",
)


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def words(seed, n):
    """Generate `n` pronounceable words deterministically from `seed`."""
    rng = random.Random(seed)
    return [
        "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(n)
    ]


def random_text(seed, n):
    return " ".join(words(seed, n))


def apply_random_edits(text, seed, n_edits):
    """Return `text` with words randomly replaced, inserted or deleted."""
    rng, tokens = random.Random(seed), text.split(" ")
    for word in words(f"edit {seed}", n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randrange(2)] = (
            rng.choice([[word], [word], []]) if len(tokens) > 1 else [word]
        )
    return " ".join(tokens)


def make_edge_case_documents(first_id=9000):
    """Build documents with null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids."""
    texts = [
        None,
        "",
        " \t\r\n",
        "?!",
        " İ\U0001f600 ß\x00",
        random_text("long", 60_000),
        "x" * 300_000,
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_rows = [(first_id + 50, random_text("twice", 30))] * 2
    duplicate_id_rows = [
        (first_id + 51, random_text(seed, 30)) for seed in ("one", "two")
    ]
    return [*rows, *duplicate_rows, *duplicate_id_rows, (None, "no id"), (None, None)]
