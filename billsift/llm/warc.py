"""Read and write web pages as dictionary-compressed WARC files.

Each record is compressed independently to allow random access by offset. A dictionary trained on the records and
stored at the start of every file recovers most of the resulting loss in compression ratio.
"""

import io
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from billsift.llm.batches import SUB_BATCH_BYTES, SUB_BATCH_ROWS
from billsift.llm.joins import salted_join, sparse_join
from billsift.llm.warc_format import (
    build_dictionary_frame,
    format_record,
    parse_archive,
)
from billsift.operators.frames import union_by_name, aggregate_by
from billsift.session import materialize
from billsift.sources.folders import Folder

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
CAPTURE_KEY = ("digest", "page_id", "url")
# Approximate minimum number of samples that Zstandard needs to train a dictionary.
MIN_DICTIONARY_SAMPLES = 16
# Hadoop URI schemes mapped to their Arrow equivalents, where the names differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    Payloads shorter than `min_revisit_bytes` are never deduplicated. A file rolls over once it reaches `file_bytes`.
    The dictionary is trained on up to `sample_records` responses, with payloads truncated to `sample_payload_bytes`.
    """

    min_revisit_bytes: int = 0
    level: int = 3
    file_bytes: int = 256 << 20
    dictionary_bytes: int = 110 << 10
    sample_records: int = 1000
    sample_payload_bytes: int = 32 << 10


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to `folder`; return an index of `file`, `offset`, `length`.

    `date` is the capture timestamp, e.g. `2026-01-31T12:00:00Z`. Among pages with identical payloads, the one with the
    largest id (then URL; nulls sort lowest) is written as a response and the rest as revisit records. Duplicate rows
    produce identical records. Null html becomes an empty payload, a null id is omitted from the record, a missing URL
    becomes `about:blank`, and invalid URL characters are percent-encoded. Empty input writes no archive files. Payloads
    are never truncated, and no other columns are read. Raises `FileExistsError` if `folder` is not empty.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names_in("."):
        raise FileExistsError(f"{target} is not empty")
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    captures = captures.selectExpr(
        "*", "length(payload) AS payload_bytes", "unhex(sha1(payload)) AS digest"
    )
    metadata = materialize(captures.drop("payload"))
    revisits = materialize(_find_revisits(metadata, settings.min_revisit_bytes))
    key_bytes_expr = "length(digest) + coalesce(octet_length(url), 0)"
    responses = sparse_join(
        captures,
        revisits.select(*CAPTURE_KEY),
        CAPTURE_KEY,
        "left_anti",
        key_bytes_expr,
    )

    # Sort deterministically so that a retried task writes the same bytes to the same file names.
    records = union_by_name([responses, revisits]).sortWithinPartitions(
        "url", "page_id", "digest"
    )
    dictionary = _train_dictionary(captures, metadata, date, settings)
    write_partition = partial(
        _write_files,
        folder=str(target),
        dictionary=dictionary,
        date=date,
        settings=settings,
    )
    index = materialize(
        records.mapInArrow(write_partition, from_arrow_schema(INDEX_SCHEMA))
    )
    target.publish_text("_SUCCESS", "")
    return index


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc.zst` files in `folder` as rows of `RECORD_SCHEMA`. Revisit records have a null `payload`."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(folder)
    )
    return files.select("path").mapInArrow(
        _read_files, from_arrow_schema(RECORD_SCHEMA)
    )


def _find_revisits(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the captures with a duplicate payload, each with the `original` capture that stores it."""
    eligible = metadata.where(F.col("payload_bytes") >= min_bytes)
    originals = aggregate_by(
        eligible,
        ["digest"],
        "max(struct(page_id, url)) AS original",
        "count(*) AS n_pages",
    )
    duplicates = originals.where("n_pages > 1").drop("n_pages")
    return salted_join(eligible, duplicates, "digest", ["page_id", "url"]).where(
        "struct(page_id, url) <> original"
    )


def _train_dictionary(
    captures: DataFrame, metadata: DataFrame, date: str, settings: ArchiveSettings
) -> bytes:
    """Train a dictionary on the payloads with the lowest digests, which form a uniform sample of distinct payloads."""
    sampled_digests = (
        metadata.select("digest")
        .distinct()
        .orderBy("digest")
        .limit(settings.sample_records)
    )
    truncated_payload_expr = (
        f"substring(payload, 1, {settings.sample_payload_bytes}) AS payload"
    )
    sample = aggregate_by(
        captures.join(F.broadcast(sampled_digests), "digest"),
        ["digest", "payload_bytes"],
        f"max(struct(page_id, url, {truncated_payload_expr})) AS response",
    )
    rows = (
        sample.select("digest", "payload_bytes", "response.*")
        .toArrow()
        .sort_by("digest")
        .to_pylist()
    )
    records = [format_record(row | {"original": None}, date) for row in rows]
    if not records:
        return b""
    records *= -(-MIN_DICTIONARY_SAMPLES // len(records))
    return zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=256, d=8, level=settings.level
    ).as_bytes()


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    dictionary: bytes,
    date: str,
    settings: ArchiveSettings,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's captures via hidden temporary files, so a failed task leaves no partial archive visible."""
    compressor = zstandard.ZstdCompressor(
        level=settings.level,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    captures = (row.as_py() for batch in batches for row in batch.to_struct_array())
    fs, root = _resolve_filesystem(folder)
    task_context = TaskContext.get()
    for file_number, first_capture in enumerate(captures):
        name = f"pages-{task_context.partitionId():06d}-{file_number:04d}.warc.zst"
        temp_path = f"{root}/.{name}.{task_context.taskAttemptId()}.draft"
        fs.create_dir(root)
        index_entries = []
        with fs.open_output_stream(temp_path, compression=None) as file:
            offset = file.write(build_dictionary_frame(dictionary))
            for capture in itertools.chain([first_capture], captures):
                length = file.write(compressor.compress(format_record(capture, date)))
                index_entries.append(
                    {
                        "page_id": capture["page_id"],
                        "file": name,
                        "offset": offset,
                        "length": length,
                    }
                )
                offset += length
                if offset >= settings.file_bytes:
                    break
        fs.move(temp_path, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist(index_entries, INDEX_SCHEMA)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for location in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, path = _resolve_filesystem(location)
        with fs.open_input_file(path) as file:
            for record in parse_archive(io.BufferedReader(file, SUB_BATCH_BYTES)):
                buffer.append(record)
                n_bytes += len(record["payload"] or b"")
                if n_bytes >= SUB_BATCH_BYTES or len(buffer) >= SUB_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path, which has a scheme but is not percent-encoded, to an Arrow file system and path."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe=':/@')}"
    )
