"""Store maintenance: version history, compaction and detection of obsolete data."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tenantferry.sources.store import Snapshot, Store


def history(store: Store) -> list[Snapshot]:
    """Return a snapshot of every version, oldest first."""
    return [store.snapshot(version) for version in range(store.latest_version() + 1)]


def compact(store: Store, max_writes: int = 8) -> Snapshot:
    """Compact tables fragmented across more than ``max_writes`` writes, typically by streaming jobs.

    The data is unchanged. Adaptive query execution sizes the new files and splits a large plan across tasks.
    """
    snapshot = store.snapshot()
    fragmented_tables = [
        table
        for table in snapshot
        if len(_get_referenced_writes(snapshot, table)) > max_writes
    ]
    if not fragmented_tables:
        return snapshot
    change = store.begin("compaction", based_on=snapshot)
    for table in fragmented_tables:
        change.replace(
            table, _read_for_compaction(snapshot, table, snapshot.folders(table))
        )
    return change.publish()


def compact_small_folders(store: Store, max_folders: int = 8) -> Snapshot:
    """Merge the smaller folders of each table or partition that has more than ``max_folders`` folders.

    A folder is merged only with others whose combined size is at least its own, so the folder count and write
    amplification grow logarithmically with table size. Streaming jobs run this incrementally.
    """
    snapshot = store.snapshot()
    small_folders = {
        table: folders
        for table in snapshot
        if (folders := _find_small_folders(snapshot, table, max_folders))
    }
    if not small_folders:
        return snapshot
    change = store.begin("merging of small folders", based_on=snapshot)
    for table, folders in small_folders.items():
        change.replace_folders(
            table, folders, _read_for_compaction(snapshot, table, folders)
        )
    return change.publish()


def _find_small_folders(snapshot: Snapshot, table: str, max_folders: int) -> list[str]:
    partitions, small_folders = defaultdict(list), []
    for folder in snapshot.own_folders(table):
        partitions[tuple(folder.split("/")[2:])].append(folder)
    for folders in partitions.values():
        if len(folders) > max_folders:
            sizes = {folder: (snapshot.root / folder).size() for folder in folders}
            while sizes and 2 * max(sizes.values()) > sum(sizes.values()):
                del sizes[max(sizes, key=sizes.get)]
            small_folders += sizes
    return small_folders


def _read_for_compaction(
    snapshot: Snapshot, table: str, folders: list[str]
) -> DataFrame:
    df = snapshot.read(table, folders, with_origin=True)
    return df if snapshot.partition_column(table) else df.hint("rebalance")


def _get_referenced_writes(snapshot: Snapshot, table: str) -> set[str]:
    return {folder.split("/")[1] for folder in snapshot.own_folders(table)}


def find_obsolete_folders(
    store: Store, keep_versions: int = 2, abandoned_after: timedelta = timedelta(days=7)
) -> list[str]:
    """List store-managed folders that are orphaned or referenced only by versions before the last ``keep_versions``.

    Orphaned folders come from crashed jobs or rejected commits. They are indistinguishable from in-progress writes,
    so they are listed only once older than ``abandoned_after``, which must exceed the longest job duration.

    This function deletes nothing. Once the folders are deleted, the old versions can no longer be read or restored.
    Adopted (external) data is never listed.
    """
    if keep_versions < 1:
        raise ValueError("the latest version must be kept")

    def get_referenced_folders(snapshots: list[Snapshot]) -> set[str]:
        table_folders = {
            folder
            for snapshot in snapshots
            for table in snapshot
            for folder in snapshot.own_folders(table)
        }
        return table_folders.union(
            *(snapshot.record["pinned"] for snapshot in snapshots)
        )

    versions = history(store)
    obsolete = get_referenced_folders(
        versions[:-keep_versions]
    ) - get_referenced_folders(versions[-keep_versions:])
    committed_writes = {
        "/".join(folder.split("/")[:2]) for folder in get_referenced_folders(versions)
    }
    cutoff = datetime.now(UTC) - abandoned_after
    obsolete |= {
        write
        for write in _list_stored_writes(store) - committed_writes
        if (store.root / write).modified() <= cutoff
    }
    return sorted((store.root / folder).path for folder in obsolete)


def find_obsolete_files(store: Store, keep_versions: int = 2) -> list[str]:
    """List retired files in store-managed folders that none of the last ``keep_versions`` versions references.

    These files still contain purged rows. This function deletes nothing, and adopted (external) data is never listed.
    """
    if keep_versions < 1:
        raise ValueError("the latest version must be kept")
    retired = defaultdict(list)
    for snapshot in map(
        store.snapshot, range(store.latest_version() + 1)[-keep_versions:]
    ):
        for table in snapshot:
            for folder in snapshot.own_folders(table):
                retired[table, folder].append(
                    set(snapshot.retired_files(table, folder))
                )
    unreferenced = (
        (table, name)
        for (table, _), by_version in retired.items()
        for name in set.intersection(*by_version)
    )
    return sorted(
        (store.root / table / unquote(name)).path for table, name in unreferenced
    )


def _list_stored_writes(store: Store) -> set[str]:
    tables = [name for name in store.root.subfolders() if not name.startswith("_")]
    folders = (
        (table, name) for table in tables for name in (store.root / table).subfolders()
    )
    return {f"{table}/{name}" for table, name in folders if name.startswith("write=")}
