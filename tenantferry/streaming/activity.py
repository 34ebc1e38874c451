"""Monitor whether a plan's users are still active on the target, where a restore would erase their work."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, unix_date, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tenantferry.operators.counts import sum_columns
from tenantferry.operators.joins import lookup_join
from tenantferry.operators.rows import union_all
from tenantferry.plans.scope import Registry, get_covered_user_names
from tenantferry.sources.scratch import freeze
from tenantferry.sources.store import Change, Snapshot, Store
from tenantferry.streaming.sink import AVAILABLE_NOW, Trigger, stream_into

_METRICS_SCHEMA = "n_records BIGINT, n_operators BIGINT, last_optime TIMESTAMP_NTZ"
_TABLE_SCHEMAS = {
    "hourly": f"period INT, planid INT, hour_start TIMESTAMP_NTZ, {_METRICS_SCHEMA}",
    # Deduplication state: the operators already counted in each hour.
    "operator_hours": "period INT, hour_start TIMESTAMP_NTZ, name STRING",
}
_OPERATOR_HOUR_KEYS = ["period", "hour_start", "name"]


def create_activity_store(spark: SparkSession, root: str) -> Store:
    """Create an empty store for the counts maintained by :func:`stream_plan_activity`."""
    schemas = {table: StructType.fromDDL(ddl) for table, ddl in _TABLE_SCHEMAS.items()}
    return Store.create(spark, root, schemas, partition_by="period")


def stream_plan_activity(
    registry: Registry,
    users: DataFrame,
    records: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    period_days: int = 1,
) -> StreamingQuery:
    """Maintain the ``hourly`` table: record count, distinct operator count and latest event time per plan and hour.

    Each micro-batch is pre-aggregated by hour and operator before joining. The counts are partitioned by ``period``,
    which spans ``period_days`` days, and a batch reads and rewrites only the partitions it has records for. Late
    records are therefore always counted, at the cost of rewriting only their own partition.
    """
    user_names = get_covered_user_names(registry.scope(), users).frozen()
    windowed_df = records.select(
        "optime", window("optime", "1 hour").start.alias("hour_start"), "operator"
    )

    def process_batch(batch_df: DataFrame, snapshot: Snapshot, change: Change) -> None:
        if (change.progress or {}).get("period_days", period_days) != period_days:
            raise ValueError(
                f"this stream was started with periods of {change.progress['period_days']} days"
            )
        change.notes["period_days"] = period_days
        period = floor(unix_date(col("hour_start").cast("date")) / period_days).cast(
            "int"
        )
        activity_df = batch_df.withColumns(
            {"period": period, "name": registry.match.key("operator")}
        ).dropna(subset="name")
        aggregations = count("*").alias("n_records"), F.max("optime").alias(
            "last_optime"
        )
        activity_df = freeze(
            activity_df.groupBy(_OPERATOR_HOUR_KEYS).agg(*aggregations)
        )
        periods = {
            row.period for row in activity_df.select("period").distinct().collect()
        }
        affected_folders = {
            table: snapshot.folders_of(table, periods) for table in _TABLE_SCHEMAS
        }

        seen_operators_df = snapshot.read(
            "operator_hours", affected_folders["operator_hours"]
        ).withColumn("n_operators", lit(0))
        activity_df = freeze(
            activity_df.join(seen_operators_df, _OPERATOR_HOUR_KEYS, "left").fillna(
                {"n_operators": 1}
            )
        )
        change.append("operator_hours", activity_df.filter("n_operators = 1"))
        hourly_df = (
            union_all(
                snapshot.read("hourly", affected_folders["hourly"]),
                lookup_join(activity_df, user_names.keys, key="name"),
            )
            .groupBy("period", "planid", "hour_start")
            .agg(
                *sum_columns("n_records", "n_operators"),
                F.max("last_optime").alias("last_optime"),
            )
        )
        change.replace_folders("hourly", affected_folders["hourly"], hourly_df)

    return stream_into(
        store, windowed_df, checkpoint, process_batch, trigger, exclusive=True
    )
