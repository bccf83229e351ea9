"""A versioned Parquet store with atomic multi-table commits.

Overwriting a table in place leaves partial data if a job fails, and is not possible while reading from that table.
Instead, every write goes to a new subdirectory, and a small versioned manifest lists the subdirectories of each table.
A commit publishes the next manifest. Nothing is ever deleted; `unused_folders` lists what a retention job may remove.
"""

import json
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from billsift.operators.frames import create_empty_table, get_latest_per_key
from billsift.schemas import Table
from billsift.sources.folders import Folder

MANIFESTS_DIR = "_manifests"

# Number of upsert directories a table can accumulate before they are compacted into one.
MAX_UPSERT_FOLDERS = 16
# Tiered compaction limits write amplification: this many append directories in a tier merge into one in the next.
APPENDS_PER_MERGE = 8

_PART_NAME_PATTERN = re.compile(r"version-\d+-[0-9a-f]{8}")


class Store:
    """The latest committed snapshot in `folder`, plus this instance's own writes. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        latest_file = max(
            (
                name
                for name in self.folder.names_in(MANIFESTS_DIR)
                if name.endswith(".json")
            ),
            default=None,
        )
        manifest = (
            json.loads(self.folder.read_text(f"{MANIFESTS_DIR}/{latest_file}"))
            if latest_file
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.last_batches: dict[str, int] = manifest.get("last_batches", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Store":
        """Open an existing store, raising FileNotFoundError if it has no committed version."""
        store = cls(spark, folder)
        if not store.version:
            raise FileNotFoundError(
                f"there is no store in {folder}; ingest or attach a ledger first"
            )
        return store

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def recipe(self, table: Table) -> str | None:
        """Return the lineage metadata (inputs or settings) recorded by the job that wrote the table."""
        return self._tables.get(table.name, {}).get("recipe")

    def path(self, table: Table) -> str:
        """Return the data path of a table that was written by a full overwrite."""
        return self.folder.path(self._tables[table.name]["parts"][0])

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. A table that was never written is empty."""
        entry = self._tables.get(table.name, {})
        base_df = (
            self._scan(table.ddl, entry["parts"])
            if entry.get("parts")
            else create_empty_table(self.spark, table)
        )
        if not entry.get("upserts"):
            return base_df
        upserts_df = self._latest_upserts(table)
        unchanged_df = base_df.join(upserts_df, list(table.key), "left_anti")
        return unchanged_df.select(table.columns).union(
            upserts_df.filter("NOT deleted").select(table.columns)
        )

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet files as the table without copying them. The files are never modified."""
        self._tables[table.name] = {"parts": [str(Folder(self.spark, path))]}

    def replace(self, table: Table, rows: DataFrame, recipe: str | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._tables[table.name] = {
            "parts": [self._write(table, rows)],
            "recipe": recipe,
        }

    def note(self, table: Table, recipe: str) -> None:
        """Record only the lineage metadata (`recipe`) of an external table. It is kept until the table is dropped."""
        self._tables[table.name] = {"recipe": recipe}

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table that never receives upserts.

        Compaction keeps the directory count logarithmic in the number of appends.
        """
        entry = self._tables.setdefault(table.name, {})
        parts = entry.setdefault("parts", [])
        parts.append(self._write(table, rows))
        entry["appends"] = count = entry.get("appends", 0) + 1
        while count % APPENDS_PER_MERGE == 0:
            merged_df = sort_for_data_skipping(
                table, self._scan(table.ddl, parts[-APPENDS_PER_MERGE:])
            )
            parts[-APPENDS_PER_MERGE:] = [self._write(table, merged_df)]
            count //= APPENDS_PER_MERGE

    def upsert(self, table: Table, rows: DataFrame, deleted: str = "false") -> None:
        """Upsert `rows` by key, deleting the keys for which the SQL predicate `deleted` is true.

        Changes are merged on read, so the write cost scales with the size of the change rather than the table.
        """
        upsert_parts = self._tables.setdefault(table.name, {}).setdefault("upserts", [])
        if len(upsert_parts) >= MAX_UPSERT_FOLDERS:
            upsert_parts[:] = [
                self._write(
                    table,
                    self._latest_upserts(table).orderBy(*table.key),
                    "deleted",
                    "0 AS layer",
                )
            ]
        # Sort by key so lookups can use Parquet statistics to skip most of each file.
        rows = rows.sortWithinPartitions(*table.key)
        upsert_parts.append(
            self._write(
                table, rows, f"{deleted} AS deleted", f"{len(upsert_parts)} AS layer"
            )
        )

    def sort(self, table: Table) -> None:
        """Rewrite the table into a single directory, ordered by `sort_for_data_skipping`."""
        self.replace(
            table, sort_for_data_skipping(table, self.read(table)), self.recipe(table)
        )

    def compact(self, table: Table) -> None:
        """Compact a table with accumulated appends or upserts into a single directory to speed up reads."""
        if len(_list_data_folders(self._tables.get(table.name, {}))) > 1:
            self.sort(table)

    def drop(self, *tables: Table) -> None:
        """Remove the tables from the manifest so they read as empty. Their data files are not deleted."""
        for table in tables:
            self._tables.pop(table.name, None)

    def commit(self) -> None:
        """Atomically commit all pending writes. Fails if another writer has committed in the meantime."""
        manifest = {
            "version": self.version + 1,
            "last_batches": self.last_batches,
            "tables": self._tables,
        }
        self.folder.publish_text(
            f"{MANIFESTS_DIR}/{self.version + 1:010d}.json",
            json.dumps(manifest, indent=2),
        )
        self.version += 1

    def unused_folders(self) -> list[str]:
        """List the data directories this version does not reference, either superseded or from unfinished jobs."""
        referenced_parts = {
            part
            for entry in self._tables.values()
            for part in _list_data_folders(entry)
        }
        table_names = [
            name for name in self.folder.names_in(".") if not name.startswith("_")
        ]
        parts = (
            f"{name}/{part}"
            for name in table_names
            for part in self.folder.names_in(name)
            if _PART_NAME_PATTERN.fullmatch(part)
        )
        return sorted(
            self.folder.path(part) for part in parts if part not in referenced_parts
        )

    def _new_part(self, table: Table) -> str:
        return f"{table.name}/version-{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"

    def _write(self, table: Table, rows: DataFrame, *extra_exprs: str) -> str:
        """Write `rows` with the table's schema to a new subdirectory and return its name. Missing columns are null."""
        input_columns = set(rows.columns)
        cast_exprs = [
            f"CAST({column if column in input_columns else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in table.types.items()
        ]
        part = self._new_part(table)
        rows.selectExpr(*cast_exprs, *extra_exprs).write.parquet(self.folder.path(part))
        return part

    def _scan(self, schema: str, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.folder.path, parts))

    def _latest_upserts(self, table: Table) -> DataFrame:
        parts = self._tables[table.name]["upserts"]
        upserts_df = self._scan(f"{table.ddl}, deleted boolean, layer int", parts)
        return (
            upserts_df
            if len(parts) == 1
            else get_latest_per_key(upserts_df, table.key, "layer")
        )


def sort_for_data_skipping(table: Table, rows: DataFrame) -> DataFrame:
    """Sort by the table's lookup and key columns so lookups can use Parquet statistics to skip most files."""
    sort_columns = [*table.looked_up_by, *table.key]
    return rows.orderBy(*sort_columns) if sort_columns else rows


def _list_data_folders(entry: dict[str, Any]) -> list[str]:
    return [*entry.get("parts", []), *entry.get("upserts", [])]
