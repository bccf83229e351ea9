"""Multi-pass reading of text files, with the same input splits in every pass.

The first pass summarizes each split in one or two rows, and a later pass enriches every line with metadata derived
from the surrounding splits. This allows order-dependent processing without sorting or persisting the lines.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

ColumnBatch = dict[str, np.ndarray]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each LF-delimited `line` along with its `file`, `split` id and the split's `offset`.

    Spark sizes splits based on the cores available when a scan starts. These scans use a separate session with a
    fixed minimum partition count, so losing an executor between passes does not change the split boundaries.
    """
    scan_session = spark.newSession()
    settings = {
        MIN_PARTITIONS_CONF: str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for key, value in settings.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    return scan_session.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS offset",
        "xxhash64(file, offset, _metadata.file_block_length) AS split",
        "value AS line",
    )


def map_splits(
    lines: DataFrame,
    input_cols: Sequence[str],
    func: Callable[[Iterator[ColumnBatch]], Iterator[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each split's `input_cols` in line order and append its output columns, typed by `schema` (DDL).

    Only `input_cols` and the split id are sent to Python. No shuffle is required.
    """

    def slice_by_split(
        batches: Iterator[pa.Array],
    ) -> Iterator[tuple[int, ColumnBatch]]:
        for batch in batches:
            splits = pc.run_end_encode(batch.field("split"))
            ends = splits.run_ends.to_pylist()
            columns = {
                name: batch.field(name).to_numpy(zero_copy_only=False)
                for name in input_cols
            }
            for split, start, end in zip(splits.values.to_pylist(), [0, *ends], ends):
                yield split, {
                    name: values[start:end] for name, values in columns.items()
                }

    def apply_per_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, split_slices in groupby(slice_by_split(batches), itemgetter(0)):
            for columns in func(map(itemgetter(1), split_slices)):
                yield pa.record_batch(columns).to_struct_array()

    # Mark the UDF as nondeterministic to prevent Catalyst from pushing filters below it.
    result_col = F.arrow_udf(apply_per_split, schema).asNondeterministic()(
        F.struct("split", *input_cols)
    )
    return lines.withColumn("followed", result_col).select(*lines.columns, "followed.*")


def collect_splits_by_file(summaries: DataFrame) -> dict[str, list[Row]]:
    """Collect one summary row per split, grouped by file and sorted by `file` and `offset`."""
    sorted_rows = sorted(summaries.collect(), key=itemgetter("file", "offset"))
    return {
        file: list(splits) for file, splits in groupby(sorted_rows, itemgetter("file"))
    }


def with_split_metadata(lines: DataFrame, metadata: DataFrame) -> DataFrame:
    """Broadcast join `metadata` (one narrow row per split) to the lines. The read fails if a split has no metadata."""
    broadcast_metadata = F.broadcast(metadata.withColumn("is_known", F.lit(True)))
    known_split_check = "coalesce(is_known, raise_error(concat(file, ' was not split as it was before')))"
    return (
        lines.join(broadcast_metadata, "split", "left")
        .filter(known_split_check)
        .drop("is_known")
    )
