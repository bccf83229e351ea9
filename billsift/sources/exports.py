"""CSV exports to predictable paths, typically `<folder>/<table>.csv`.

An export is written to a staging directory and swapped into place only once complete. The swap is logged under
`_swapping` before it starts, so the next export can finish it if it is interrupted. Nothing is deleted: the previous
export is archived under `_replaced`. Each table has a marker file identifying its export, so unrelated files are never
modified and a mix of tables from different exports can be detected.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billsift.session import run_concurrently
from billsift.sources.csv_files import write_csv
from billsift.sources.folders import Folder

EXPORT_MARKER = "_EXPORT"
SWAPS_DIR = "_swapping"


class MixedExportError(ValueError):
    """Raised when the CSV tables in a directory do not form a single, complete export."""


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    path: str,
    superseded: Sequence[str] = (),
) -> dict[str, str]:
    """Export `tables` and return their paths, archiving previous exports of these and the `superseded` tables."""
    folder = Folder(spark, path)
    _export(
        spark,
        folder,
        {file_name(name): df for name, df in tables.items()},
        [*map(file_name, superseded)],
    )
    return {name: folder.path(file_name(name)) for name in tables}


def export_table(df: DataFrame, path: str) -> str:
    """Export one table to exactly `path`, replacing any previous export there, and return the fully qualified path."""
    folder, name = Folder.holding(df.sparkSession, path)
    _export(df.sparkSession, folder, {name: df}, [])
    return folder.path(name)


def complete_pending_swaps(folder: Folder) -> None:
    """Move fully staged exports to their final paths, resuming any interrupted swaps. Idempotent."""
    for swap_log in _list_pending_swaps(folder):
        swap = json.loads(folder.read_text(swap_log))
        for name, marker in _require_export_markers(folder, swap["replaced"]).items():
            if marker["id"] != swap["id"]:
                folder.move(name, f"_replaced/{swap['id']}/{name}")
        for name in swap["files"]:
            if folder.exists(_staging_path(swap["id"], name)):
                folder.move(_staging_path(swap["id"], name), name)
        folder.move(swap_log, f"_replaced/{swap['id']}/swap.json")


def find_tables(
    spark: SparkSession, path: str, table_names: Sequence[str]
) -> dict[str, str]:
    """Return the paths of the requested tables that exist.

    If any has an export marker, all must belong to that export and none of its requested tables may be missing.
    """
    folder = Folder(spark, path)
    if _list_pending_swaps(folder):
        raise MixedExportError(
            f"an export to {path} was interrupted; export again to finish it"
        )
    markers = _read_export_markers(folder, [*map(file_name, table_names)])
    if marker := next(filter(None, markers.values()), None):
        if markers != {
            file_name(name): marker for name in marker["tables"] if name in table_names
        }:
            raise MixedExportError(
                f"the CSV tables in {path} are not those of a single export"
            )
    return {
        name: folder.path(file_name(name))
        for name in table_names
        if file_name(name) in markers
    }


def file_name(table: str) -> str:
    return f"{table}.csv"


def _export(
    spark: SparkSession,
    folder: Folder,
    dfs_by_file: Mapping[str, DataFrame],
    superseded: Sequence[str],
) -> None:
    complete_pending_swaps(folder)
    export_id = f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    swap = {
        "id": export_id,
        "files": [*dfs_by_file],
        "replaced": [*_require_export_markers(folder, [*superseded, *dfs_by_file])],
    }
    marker = {
        "id": export_id,
        "tables": [name.removesuffix(".csv") for name in dfs_by_file],
    }

    def stage_table(name: str) -> None:
        write_csv(dfs_by_file[name], folder.path(_staging_path(export_id, name)))
        folder.publish_text(
            f"{_staging_path(export_id, name)}/{EXPORT_MARKER}", json.dumps(marker)
        )

    run_concurrently(spark, *(partial(stage_table, name) for name in dfs_by_file))
    folder.publish_text(f"{SWAPS_DIR}/{export_id}.json", json.dumps(swap))
    complete_pending_swaps(folder)


def _staging_path(export_id: str, name: str) -> str:
    return f"_drafts/{export_id}-{name}"


def _list_pending_swaps(folder: Folder) -> list[str]:
    return sorted(
        f"{SWAPS_DIR}/{name}"
        for name in folder.names_in(SWAPS_DIR)
        if name.endswith(".json")
    )


def _require_export_markers(
    folder: Folder, file_names: Sequence[str]
) -> dict[str, dict]:
    """Return the export markers of the files about to be replaced, raising if an existing file has none."""
    markers = _read_export_markers(folder, file_names)
    if unmarked_files := [name for name, marker in markers.items() if marker is None]:
        raise FileExistsError(
            f"{folder.path(unmarked_files[0])} is not an earlier export; use another folder"
        )
    return markers


def _read_export_markers(
    folder: Folder, file_names: Sequence[str]
) -> dict[str, dict | None]:
    """Map each of `file_names` that exists to its export marker, or to None if it has no marker."""
    marker_paths = {
        name: f"{name}/{EXPORT_MARKER}" for name in file_names if folder.exists(name)
    }
    return {
        name: json.loads(folder.read_text(path)) if folder.exists(path) else None
        for name, path in marker_paths.items()
    }
