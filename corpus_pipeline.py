"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve their input columns, regardless of name. Every stage processes texts without truncation and returns empty
output for empty input. See the operators' docstrings for how ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.llm.decontamination import drop_contaminated
from billsift.llm.jaccard import drop_near_duplicates
from billsift.llm.line_dedup import drop_repeated_lines
from billsift.llm.queries import (
    DECONTAMINATION_SETTINGS,
    pack_and_explode_pieces,
    read_table,
    build_toxicity_model,
)
from billsift.llm.toxicity import drop_toxic
from billsift.session import scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours. Keep null and empty texts."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and recompute `n_chars`. Every row is kept, even if all of its lines are removed."""
    deduped = drop_repeated_lines(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Rows with blank text or a null id are not clustered."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Keep null and empty texts."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), DECONTAMINATION_SETTINGS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all texts (null as empty). Return one row per piece with token `ids` and sequence position."""
    return pack_and_explode_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each output to the shared folder for the next to read."""
    folder = scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
