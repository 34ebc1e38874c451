"""Forecast each plan's weekly load profile to choose a low-traffic cutover window."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    hour,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    weekday,
    when,
)

from tenantferry.operators.counts import count_by, total
from tenantferry.operators.rows import union_all
from tenantferry.plans.scope import PlanKeys, get_covered_user_names
from tenantferry.sources.scratch import freeze
from tenantferry.sources.tables import Tables

_SLOT_COLUMNS = ["weekday", "hour_of_day"]
_HOURS_PER_WEEK = 7 * 24
# Round for deterministic results: further digits would depend on task completion order.
_ROUNDING_DIGITS = 6
# Number of active days at which the week-to-week variance estimate gets 50% weight.
_SHRINKAGE_PRIOR_DAYS = 21


def cutover_load_forecast(
    scope: PlanKeys, target: Tables, horizon_days: int = 28
) -> DataFrame:
    """Return ``predicted`` and ``actual`` task record counts per plan, ``weekday`` (Monday is 1) and ``hour_of_day``.

    The last ``horizon_days`` of history are held out: ``actual`` covers that period, and ``predicted`` is fitted on
    the preceding days. Per-plan weekly averages are noisy, especially in the low-traffic hours that matter here, so
    they are shrunk towards the pooled profile of all plans (James-Stein shrinkage). The shrinkage factor is the share
    of the plan's deviation from that profile explained by week-to-week variance, so plan-specific patterns are
    preserved. Noise is harder to separate from signal with less history, so shrinkage decreases smoothly with fewer
    active days.
    """
    records = (
        target["task_records"].select("operator", "optime").dropna(subset="optime")
    )
    first_day, last_day = records.agg(
        F.min("optime").cast("date"), F.max("optime").cast("date")
    ).first()
    holdout_start = (last_day or date.today()) - timedelta(days=horizon_days - 1)
    n_weeks = max((holdout_start - (first_day or holdout_start)).days, 1) / 7

    plan_records = get_covered_user_names(scope, target["users"]).rows_of(
        records, "operator"
    )
    hourly_counts = freeze(
        count_by(
            plan_records,
            "planid",
            col("optime").cast("date").alias("day"),
            hour("optime").alias("hour_of_day"),
        )
    )
    is_training = col("day") < holdout_start
    all_slots = (
        hourly_counts.filter(is_training)
        .select("planid")
        .distinct()
        .withColumn("weekday", explode(sequence(lit(1), lit(7))))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
    )
    row_count = col("n_rows")
    slot_stats = (
        union_all(all_slots, hourly_counts.withColumn("weekday", weekday("day") + 1))
        .groupBy("planid", *_SLOT_COLUMNS)
        .agg(
            total(when(~is_training, row_count)).alias("actual"),
            (total(when(is_training, row_count)) / n_weeks).alias("mean"),
            (total(when(is_training, F.pow(row_count, 2))) / n_weeks).alias(
                "mean_square"
            ),
        )
    )
    slot_stats = slot_stats.withColumn(
        "volume", F.sum("mean").over(Window.partitionBy("planid"))
    ).filter("volume > 0")
    n_days = hourly_counts.filter(is_training).select("day").distinct().count()
    weekly_rates = _add_shrinkage_rates(
        slot_stats, n_weeks, trust=n_days**2 / (n_days**2 + _SHRINKAGE_PRIOR_DAYS**2)
    )
    predicted = F.round(col("rate") * horizon_days / 7, _ROUNDING_DIGITS)
    return weekly_rates.select(
        "planid", *_SLOT_COLUMNS, "actual", predicted.alias("predicted")
    )


def _add_shrinkage_rates(
    slot_stats: DataFrame, n_weeks: float, trust: float
) -> DataFrame:
    """Add each slot's weekly ``rate``. Each window partition holds one plan's 168 slots, or one slot for all plans."""
    plan_window = Window.partitionBy("planid")
    mean = col("mean")
    pooled = slot_stats.withColumn(
        "all_plans", F.sum(mean).over(Window.partitionBy(*_SLOT_COLUMNS))
    )
    pooled = pooled.withColumn(
        "expected",
        col("volume") * col("all_plans") / F.sum("all_plans").over(plan_window),
    )
    sampling_variance = (
        F.sum(greatest(col("mean_square") - mean * mean, lit(0.0))).over(plan_window)
        / n_weeks
    )
    squared_deviation = F.sum(F.pow(mean - col("expected"), 2)).over(plan_window)
    shrinkage = trust * when(
        sampling_variance < squared_deviation, sampling_variance / squared_deviation
    ).otherwise(1.0)
    # Cap each slot's adjustment at one standard error, so a single load spike cannot distort every plan's forecast.
    std_error = sqrt(greatest("mean", "expected") / n_weeks)
    return pooled.withColumn(
        "rate",
        mean
        + greatest(-std_error, least(std_error, shrinkage * (col("expected") - mean))),
    )


def find_lowest_load_windows(forecast: DataFrame, hours: int) -> DataFrame:
    """Return the start and ``actual`` load of each plan's ``hours``-long window with the lowest ``predicted`` load.

    Windows may wrap around from Sunday to Monday. Ties are broken by the earliest start in the week.
    """
    if not 0 < hours <= _HOURS_PER_WEEK:
        raise ValueError(f"a window of {hours} hours does not fit into a week")
    window_start = pmod(
        expr("(weekday - 1) * 24 + hour_of_day - hours_in"), lit(_HOURS_PER_WEEK)
    )
    return (
        forecast.withColumn("hours_in", explode(sequence(lit(0), lit(hours - 1))))
        .groupBy("planid", window_start.alias("start"))
        .agg(
            F.round(F.sum("predicted"), _ROUNDING_DIGITS).alias("predicted"),
            F.sum("actual").alias("actual"),
        )
        .groupBy("planid")
        .agg(F.min(struct("predicted", "start", "actual")).alias("best"))
        .selectExpr(
            "planid",
            "int(best.start div 24) + 1 AS weekday",
            "best.start % 24 AS hour_of_day",
            "best.actual",
            "best.predicted",
        )
    )
