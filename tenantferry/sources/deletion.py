"""File-level copy-on-write deletes for stored tables.

A single scan of the predicate columns finds the affected files. Fully deleted files are dropped from the next
version, partially deleted files have their remaining rows rewritten, and all other files are left in place. No file
is modified or physically removed, so earlier versions stay readable.
"""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame

from tenantferry.operators.sizes import count_input_files
from tenantferry.sources.store import FILE, ConcurrentChangeError, Rewrite, Snapshot

RowFilter = Callable[[DataFrame], DataFrame]
FileRowCounts = dict[str, dict[str, int]]


def count_rows_by_file(snapshot: Snapshot, table: str, df: DataFrame) -> FileRowCounts:
    """Count the rows of ``df`` per file, keyed by folder and file name."""
    counts = defaultdict(dict)
    for folder, name, n_rows in (
        df.groupBy(FILE)
        .count()
        .select(*snapshot.folder_and_name(table), "count")
        .collect()
    ):
        counts[folder][name] = n_rows
    return counts


def plan_file_removal(snapshot: Snapshot, table: str, files: FileRowCounts) -> Rewrite:
    """Plan a rewrite that drops whole files from ``table``, along with any folders left without rows."""
    emptied_folders = [
        folder
        for folder in files
        if not snapshot.has_rows_besides(table, folder, files[folder])
    ]
    return Rewrite(
        None,
        emptied_folders,
        {folder: files[folder] for folder in files.keys() - emptied_folders},
    )


def plan_row_deletion(
    snapshot: Snapshot, table: str, delete_filter: RowFilter, keep_filter: RowFilter
) -> Rewrite:
    """Plan a rewrite that deletes the rows selected by ``delete_filter``. ``keep_filter`` must select the complement.

    Only a name and two row counts per affected file are collected to the driver.
    """
    if count_input_files(snapshot[table]) <= 1:
        # With at most one file there is nothing to prune, so the scan can stop at the first matching row.
        return (
            Rewrite(None)
            if delete_filter(snapshot[table]).isEmpty()
            else Rewrite(keep_filter(snapshot[table]), snapshot.folders(table))
        )
    deleted_counts = count_rows_by_file(
        snapshot, table, delete_filter(snapshot.with_files(table))
    )
    if not deleted_counts:
        return Rewrite(None)
    total_counts = count_rows_by_file(
        snapshot, table, snapshot.with_files(table, only=deleted_counts)
    )
    if any(
        total_counts[folder].keys() != deleted_counts[folder].keys()
        for folder in [*deleted_counts, *total_counts]
    ):
        raise ConcurrentChangeError(
            f"the files of {table} are not those that were just searched"
        )

    files_to_rewrite = {
        folder: [
            name
            for name in deleted_counts[folder]
            if deleted_counts[folder][name] < total_counts[folder][name]
        ]
        for folder in deleted_counts
    }
    files_to_rewrite = {
        folder: names for folder, names in files_to_rewrite.items() if names
    }
    retained_df = (
        keep_filter(snapshot.with_files(table, only=files_to_rewrite).drop(FILE))
        if files_to_rewrite
        else None
    )
    return plan_file_removal(snapshot, table, total_counts)._replace(rows=retained_df)
