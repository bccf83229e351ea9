"""Sample labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.functions.draws import ticket
from billsift.operators.frames import aggregate_by


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return a deterministic uniform sample of up to `max_examples` labelled documents (`doc_id`, `label`, `text`).

    `labels` has `doc_id` and `label` (0 or 1). Null labels and ids are ignored. An id with multiple labels is labelled
    1 if any of them is 1, and an id with multiple texts uses the maximum. Null text becomes an empty string.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    doc_labels = aggregate_by(
        labels.filter("label IS NOT NULL"), ["doc_id"], "int(max(label) > 0) AS label"
    )
    matched_labels = doc_labels.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        F.expr(ticket(seed, "examples", "doc_id"))
    ).limit(max_examples)
    return aggregate_by(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        ["doc_id", "label"],
        "coalesce(max(text), '') AS text",
    )
