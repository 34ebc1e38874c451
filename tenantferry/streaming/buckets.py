"""Hash-partitioned lookup tables for streaming jobs, so that each batch reads only the buckets it needs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tenantferry.functions.text import ColumnOrName
from tenantferry.sources.store import Change, Snapshot

_BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class BucketLayout:
    """A layout of ``count`` hash buckets, one directory each. The count cannot change once a stream has written data."""

    count: int

    def append(
        self, change: Change, table: str, df: DataFrame, key: ColumnOrName
    ) -> None:
        """Append ``df`` to ``table``, partitioned by the hash of the comparison ``key``."""
        if (
            stored_count := (change.progress or {}).get("buckets", self.count)
        ) != self.count:
            raise ValueError(f"this stream was started with {stored_count} buckets")
        change.notes["buckets"] = self.count
        change.append(
            table,
            df.withColumn(_BUCKET_COLUMN, pmod(F.hash(key), lit(self.count))),
            partition_by=_BUCKET_COLUMN,
        )

    def touched_by(self, df: DataFrame, key: ColumnOrName) -> set[int]:
        """Return the bucket ids of the keys in ``df``. Collects at most ``count`` values regardless of input size."""
        return {
            bucket
            for (bucket,) in df.select(pmod(F.hash(key), lit(self.count)))
            .distinct()
            .collect()
        }

    def rows_near(
        self, snapshot: Snapshot, table: str, df: DataFrame, key: ColumnOrName
    ) -> DataFrame | None:
        """Read the buckets of ``table`` that could match a ``key`` in ``df``. Return None if the table does not exist yet."""
        if table not in snapshot:
            return None
        return snapshot.read(
            table, snapshot.folders_of(table, self.touched_by(df, key))
        ).drop(_BUCKET_COLUMN)
