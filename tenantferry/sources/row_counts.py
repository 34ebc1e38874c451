"""Row counts for a store's folders. Folders are immutable, so each is counted once and the result is persisted."""

from collections.abc import Iterable
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tenantferry.sources.files import Folder
from tenantferry.sources.store import Snapshot

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class RowCount(NamedTuple):
    """The total row count of a set of folders, and the number of those rows loaded or staged by a plan."""

    n_rows: int
    n_loaded: int


def _parse_partition_folder(
    snapshot: Snapshot, table: str, folder: str
) -> tuple[str, str]:
    """Split ``folder`` into its write folder and partition value, which is empty if it is unpartitioned."""
    column = snapshot.partition_column(table)
    write_folder, _, partition = (
        folder.partition(f"/{column}=") if column else (folder, "", "")
    )
    return write_folder, partition


class RowCounts:
    """Row counts for all folders in the given snapshots. Writes without persisted counts are counted in one job."""

    def __init__(self, snapshots: Iterable[Snapshot]):
        self._parts: dict[str, dict[str, list[int]]] = {}
        uncounted: list[tuple[Folder, DataFrame]] = []
        for snapshot in snapshots:
            for table in snapshot:
                for folder in snapshot.folders(table):
                    write_folder, _ = _parse_partition_folder(snapshot, table, folder)
                    if (
                        stats_folder := self._record(snapshot, write_folder)
                    ).path in self._parts:
                        continue
                    if stats_folder.exists():
                        self._parts[stats_folder.path] = stats_folder.read_record()[
                            "parts"
                        ]
                    else:
                        self._parts[stats_folder.path] = {}
                        uncounted.append(
                            (
                                stats_folder,
                                self._rows_of(
                                    snapshot, table, write_folder, stats_folder
                                ),
                            )
                        )
        if uncounted:
            combined_df = reduce(DataFrame.union, (df for _, df in uncounted))
            for path, partition, *counts in (
                combined_df.groupBy("record", "part")
                .agg(count("*"), count("planid"))
                .collect()
            ):
                self._parts[path][partition] = counts
        for stats_folder, _ in uncounted:
            stats_folder.claim({"parts": self._parts[stats_folder.path]})

    @staticmethod
    def _record(snapshot: Snapshot, write_folder: str) -> Folder:
        return (
            snapshot.root / f"_sizes/{sha256(write_folder.encode()).hexdigest()[:32]}"
        )

    @staticmethod
    def _rows_of(
        snapshot: Snapshot, table: str, write_folder: str, stats_folder: Folder
    ) -> DataFrame:
        column = snapshot.partition_column(table)
        partition_expr = (
            f"ifnull(string({column}), '{_NULL_PARTITION}')" if column else "''"
        )
        df = stats_folder.spark.read.schema("planid INT").parquet(
            snapshot.location(table, write_folder)
        )
        return df.select(
            lit(stats_folder.path).alias("record"),
            expr(partition_expr).alias("part"),
            "planid",
        )

    def of(self, snapshot: Snapshot, table: str, folders: Iterable[str]) -> RowCount:
        """Return the combined counts of the rows written to ``folders``."""
        partitions = (
            _parse_partition_folder(snapshot, table, folder) for folder in folders
        )
        counts = [
            self._parts[self._record(snapshot, write_folder).path].get(
                partition, (0, 0)
            )
            for write_folder, partition in partitions
        ]
        return RowCount(*map(sum, zip((0, 0), *counts)))

    def in_table(self, snapshot: Snapshot, table: str) -> int:
        """Return the table's row count, excluding rows in retired files."""
        folders = snapshot.folders(table)
        n_retired = sum(
            sum(snapshot.retired_files(table, folder).values()) for folder in folders
        )
        return self.of(snapshot, table, folders).n_rows - n_retired
