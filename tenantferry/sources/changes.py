"""Row-level diffs between two versions of a store.

Data files are immutable, so files shared by both versions are skipped. The cost scales with the data written and
retired between the versions, not with the size of the table.
"""

from pyspark.sql import DataFrame

from tenantferry.operators.bags import compute_change_set
from tenantferry.operators.rows import union_with_label
from tenantferry.sources.store import FILE, Snapshot


def _read_exclusive_files(snapshot: Snapshot, other: Snapshot, table: str) -> DataFrame:
    """Read the files that are in ``snapshot`` but not in ``other``."""
    if table not in snapshot:
        return other.read(table, [])
    shared_folders = set(snapshot.folders(table)).intersection(
        other.folders(table) if table in other else ()
    )
    df = snapshot.read(
        table,
        [folder for folder in snapshot.folders(table) if folder not in shared_folders],
    )
    files = {
        folder: other.retired_files(table, folder).keys()
        - snapshot.retired_files(table, folder)
        for folder in shared_folders
    }
    files = {folder: names for folder, names in files.items() if names}
    return df.union(snapshot.with_files(table, only=files).drop(FILE)) if files else df


def compute_row_changes(before: Snapshot, after: Snapshot, table: str) -> DataFrame:
    """Return each distinct row whose count changed, with ``delta`` positive for inserts and negative for deletes.

    Accepts any two snapshots of the same store, in either order. Rows are compared with exact, null-safe equality.
    Moving a row to another file is not a change, and a table missing from a snapshot is treated as empty.
    """
    if before.root.uri() != after.root.uri():
        raise ValueError("only versions of one store can be compared by their files")
    return compute_change_set(
        _read_exclusive_files(before, after, table),
        _read_exclusive_files(after, before, table),
    ).drop("new_copies")


def build_change_feed(before: Snapshot, after: Snapshot, prefix: str = "") -> DataFrame:
    """Union the results of :func:`compute_row_changes` for all tables, labeled by ``table_name``."""
    feed = union_with_label(
        {
            table: compute_row_changes(before, after, table)
            for table in dict.fromkeys([*before, *after])
        },
        prefix,
    )
    return feed.select("table_name", "delta", *feed.drop("table_name", "delta").columns)
