"""Inspect a DataFrame's size and lineage from its query plan, without executing it."""

import re

from pyspark.sql import DataFrame, SparkSession

# Spark's default size estimate for a source without statistics, such as a database table.
UNKNOWN_SIZE = 2**63 - 1

# Logical plan nodes that neither shuffle nor reorder rows.
_NARROW_PLAN_NODES = {"Project", "Filter", "Generate", "Union", "SubqueryAlias", "View"}


def _get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Parse a Spark config value such as ``10MB`` or ``-1`` into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(conf_key).strip().lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def _get_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size in bytes of the sources that ``df`` reads."""
    return sum(
        map(
            _get_plan_bytes,
            _scala_seq_to_list(df._jdf.queryExecution().analyzed().collectLeaves()),
        )
    )


def count_input_files(df: DataFrame) -> int:
    """Count the files in the input directories of ``df`` without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    return _get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def is_small(df: DataFrame) -> bool:
    """Check whether the entire input is within the broadcast threshold, making any execution strategy cheap."""
    return input_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate used for join planning, which is derived from the stored file sizes."""
    return _get_plan_bytes(df._jdf.queryExecution().optimizedPlan())


def will_be_broadcast(df: DataFrame) -> bool:
    """Check whether Spark estimates at planning time that ``df`` is small enough to broadcast."""
    return estimated_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def is_file_scan(df: DataFrame) -> bool:
    """Check whether ``df`` reads directly from files, so its size is known and its row order is stable on retry."""

    def scans_files(plan) -> bool:
        if plan.nodeName() == "LogicalRelation":
            return plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
        return plan.nodeName() in _NARROW_PLAN_NODES and all(
            map(scans_files, _scala_seq_to_list(plan.children()))
        )

    return scans_files(df._jdf.queryExecution().analyzed())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def should_use_hash_join(lookup_df: DataFrame, df: DataFrame) -> bool:
    """Check whether ``lookup_df`` is much smaller than ``df`` and, per partition, well below the broadcast threshold."""
    spark = lookup_df.sparkSession
    size = input_bytes(lookup_df)
    return 3 * size <= input_bytes(df) and 2 * size <= get_broadcast_threshold(
        spark
    ) * get_shuffle_partitions(spark)


def choose_partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, reduced for small inputs."""
    min_partition_bytes = max(
        _get_conf_bytes(
            df.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
        ),
        1,
    )
    return min(
        get_shuffle_partitions(df.sparkSession),
        2 + input_bytes(df) // min_partition_bytes,
    )
