"""Queries that run each operator on a folder of Parquet tables with production settings.

The folder contains `documents` (`doc_id`, `text`, `lang`, `source`), `labels` (`doc_id`, `quality`, `toxic`),
`benchmark` (`item_id`, `text`), `pages` (`page_id`, `url`, `html`) and `embeddings` (`vec_id`, `embedding`). To keep
results compact, the queries return digests and counts where the operators return texts, tokens or files.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsift.llm.decontamination import DecontaminationSettings, find_contamination
from billsift.llm.embedding_dedup import embedding_components
from billsift.llm.filter_audit import (
    TEXT_FILTERS,
    audit_filters,
    compute_filter_signals,
)
from billsift.llm.jaccard import JaccardJoin
from billsift.llm.joins import DOCUMENT_KEY, select_keyed_texts
from billsift.llm.language import identify_languages, train_language_profiles
from billsift.llm.lexical_search import rank_documents
from billsift.llm.license_templates import LICENSE_NAMES
from billsift.llm.licenses import scan_licenses
from billsift.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from billsift.llm.packing import pack_documents
from billsift.llm.quality import score_quality, train_quality_model
from billsift.llm.quality_rules import evaluate_quality_rules
from billsift.llm.text_measures import METRIC_COLUMNS
from billsift.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from billsift.llm.warc import read_warc, write_warc
from billsift.operators.frames import get_parallelism, aggregate_by
from billsift.session import scratch_folder
from billsift.sources.folders import Folder

# Holdout sets: these documents' labels or language are excluded from training so they can be used to measure accuracy.
LABEL_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 <=> 0"
LANGUAGE_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 <=> 1"

# The coverage measure still detects a leaked item when one of its words has been changed.
DECONTAMINATION_SETTINGS = DecontaminationSettings(measure="coverage")

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
# Default Parquet row group size. A scan cannot split a row group.
ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read `documents`. A single file that may be one row group, and so one task, is repartitioned across all cores."""
    docs = read_table(spark, folder, "documents")
    if (
        len(docs.inputFiles()) == 1
        and Folder(spark, folder).n_bytes("documents.parquet") <= ROW_GROUP_BYTES
    ):
        return docs.repartition(get_parallelism(docs))
    return docs


def read_training_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read one label column as `label`, excluding the holdout set."""
    labels = read_table(spark, folder, "labels").filter(
        f"NOT ({LABEL_HOLDOUT_CONDITION})"
    )
    return labels.selectExpr("doc_id", f"{column} AS label")


def build_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    return train_toxicity_model(
        docs, read_training_labels(docs.sparkSession, folder, "toxic")
    )


def pack_and_explode_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` and return one row per piece. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID).selectExpr(
        "sequence_id", "ids", "inline(pieces)"
    )
    return pieces.withColumn(
        "ids", F.expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files in the shared scratch folder and read back the record metadata."""
    archive_dir = scratch_folder(spark)
    write_warc(
        read_table(spark, folder, "pages"),
        archive_dir,
        f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    return read_warc(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be high quality. Scores of at least 0.3 are predicted positive."""
    docs = read_documents(spark, folder)
    scored = score_quality(
        docs, train_quality_model(docs, read_training_labels(spark, folder, "quality"))
    )
    return scored.selectExpr(
        "doc_id",
        f"{LABEL_HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.8."""
    return JaccardJoin(read_documents(spark, folder)).components()


def license_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per document, the count and positions of common license names, all matched labels and the top similarity."""
    word_counts, passages = scan_licenses(read_documents(spark, folder))
    name_filter = f"FILTER (WHERE template < {len(LICENSE_NAMES)})"
    license_stats = aggregate_by(
        passages,
        DOCUMENT_KEY,
        f"count(*) {name_filter} AS n_base",
        f"min(start) {name_filter} AS first_word",
        f"max(start) {name_filter} AS last_word",
        f"array_join(array_sort(collect_set(label) {name_filter}), ',') AS base_labels",
        "array_join(array_sort(collect_set(label)), ',') AS labels",
        "max(similarity) AS score",
    )
    return _left_join_results(word_counts, license_stats).fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, using profiles trained on two thirds of the documents."""
    docs = read_documents(spark, folder)
    predictions = identify_languages(
        docs,
        train_language_profiles(docs.filter(f"NOT ({LANGUAGE_HOLDOUT_CONDITION})")),
    )
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's connected component, linking pairs with cosine similarity >= 0.9."""
    return embedding_components(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and nearest-example similarity. Scores >= 0.5 are predicted toxic."""
    docs = read_documents(spark, folder)
    return score_toxicity(docs, build_toxicity_model(docs, folder)).selectExpr(
        "doc_id",
        f"{LABEL_HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5D) AS predicted",
        "coalesce(get(evidence, 0).cosine, 0D) AS nearest_cosine",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location of each document's tokens in the packed 2,048-token sequences."""
    return pack_and_explode_pieces(read_table(spark, folder, "documents")).drop("ids")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and highest similarity."""
    docs = read_documents(spark, folder)
    matches = find_contamination(
        docs, read_table(spark, folder, "benchmark"), DECONTAMINATION_SETTINGS
    )
    match_stats = aggregate_by(
        matches,
        DOCUMENT_KEY,
        "true AS contaminated",
        "count(*) AS n_items",
        "max(similarity) AS score",
    )
    joined = _left_join_results(select_keyed_texts(docs).drop("text"), match_stats)
    return joined.fillna({"contaminated": False, "n_items": 0, "score": 0.0})


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped, and SHA-256 of the remaining text."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    deduplicated = apply_keep_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "row.doc_id", "kept.*"
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    return rank_documents(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics, quality rule results and counts of removed per-source boilerplate."""
    return evaluate_quality_rules(read_documents(spark, folder)).select(
        "row.doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "depleted",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the total, good and toxic documents removed per source at each step of every ordering of five text filters."""
    labels = aggregate_by(
        read_table(spark, folder, "labels"),
        ["doc_id"],
        "any(quality = 1) good",
        "any(toxic = 1) toxic",
    )
    signals = compute_filter_signals(read_documents(spark, folder), "source").join(
        labels, "doc_id", "left"
    )
    return audit_filters(
        signals, TEXT_FILTERS, "source", {"good_lost": "good", "toxic_lost": "toxic"}
    )


def _left_join_results(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results` onto `rows` by `DOCUMENT_KEY`, keeping only `doc_id` from the join key."""
    results = results.withColumnsRenamed(
        {"doc_id": "found_id", "text_hash": "found_hash"}
    )
    join_condition = F.expr("doc_id <=> found_id AND text_hash = found_hash")
    return rows.join(results, join_condition, "left").drop(
        "text_hash", "found_id", "found_hash"
    )
