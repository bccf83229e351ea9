"""Batch key lookups that use predicate pushdown to avoid full scans of large tables."""

import numpy as np
from pyspark.sql import DataFrame

from billsift.operators import frames
from billsift.operators.numbering import sort_with_salt
from billsift.session import scratch_folder

MAX_RANGES = 32


class KeyRanges:
    """Up to `MAX_RANGES` ranges covering the bigint column `key` of `keys_df`, split at the largest gaps.

    `listed` holds the distinct keys. If there are too many to broadcast, it is None and no filter is applied.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        distinct_keys = (
            keys_df.select(key)
            .dropna()
            .distinct()
            .limit(frames.BROADCAST_ROWS + 1)
            .toArrow()
        )
        self.listed = (
            distinct_keys if len(distinct_keys) <= frames.BROADCAST_ROWS else None
        )
        sorted_keys = np.sort(distinct_keys[key].to_numpy())
        largest_gap_indices = np.argsort(np.diff(sorted_keys).view(np.uint64))[
            1 - MAX_RANGES :
        ]
        self._ranges = [
            (chunk[0], chunk[-1])
            for chunk in np.split(sorted_keys, np.sort(largest_gap_indices) + 1)
            if len(chunk)
        ]

    def narrow(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Filter to rows where any of `columns` is in a range, letting Parquet skip non-matching files and pages."""
        if self.listed is None:
            return rows
        predicates = (
            f"{column} >= {low}L AND {column} <= {high}L"
            for column in columns
            for low, high in self._ranges
        )
        return rows.filter(" OR ".join(predicates) or "false")


def lookup_by_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Apply `prefilter_by_keys` on a bigint column, scanning only the `KeyRanges` of `keys_df`."""
    ranges = KeyRanges(keys_df, key)
    if ranges.listed is None:
        return rows
    return frames.prefilter_by_keys(
        ranges.narrow(rows, key), rows.sparkSession.createDataFrame(ranges.listed), key
    )


class StaticLookupTable:
    """A lookup table with a bigint `key`, whose rows do not change while a stream runs.

    The first lookup reads the source directly, so a stream that catches up in one micro-batch avoids a copy. Later
    lookups read a copy that is materialized once and sorted by the key.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = rows
        self._key = key
        self._n_lookups = 0

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in `keys_df`. The result may also include non-matching rows."""
        self._n_lookups += 1
        if self._n_lookups == 2:
            spark = self._rows.sparkSession
            scratch_path = scratch_folder(spark)
            sort_with_salt(self._rows, [self._key]).write.parquet(scratch_path)
            self._rows = spark.read.schema(self._rows.schema).parquet(scratch_path)
        return lookup_by_key(self._rows, keys_df, self._key)
