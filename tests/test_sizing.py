import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from tenantferry.dataset import Dataset
from tenantferry.sizing import queries, screening, sql
from tenantferry.sizing.classes import assign_size_classes
from tests.compare import to_multiset, records, run_sql
from tests.samples import create_df, key, read_tables, rows, write_tables

MEASURES = ["users", "memberships", "task_records"]


@pytest.fixture(params=["small", "large", "tangled", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def by(table: list[dict], *key_columns: str) -> dict:
    rows_by_key = {tuple(row[column] for column in key_columns): row for row in table}
    assert len(rows_by_key) == len(table)
    return rows_by_key


def test_plan_size_estimates_are_within_tolerance(spark, data_dir):
    exact = by(run_sql(sql.EXACT_PLAN_SIZES, data_dir), "planid")
    estimates = by(records(queries.approx_plan_sizes(spark, data_dir)), "planid")
    assert estimates.keys() == exact.keys()
    for plan_key, row in exact.items():
        for column in ("user_names", "group_names", "pairs"):
            tolerance = max(0.05 * row[column], 2) if row[column] else 0
            assert abs(estimates[plan_key][column] - row[column]) <= tolerance


def test_size_quantiles_are_within_rank_tolerance(spark, data_dir):
    tenants = run_sql(sql.TARGET_TENANT_SIZES, data_dir)
    quantiles = by(
        records(queries.approx_tenant_size_quantiles(spark, data_dir)),
        "measure",
        "percentile",
    )
    assert len(quantiles) == (9 if tenants else 0)
    for (measure, percentile), row in quantiles.items():
        sizes = np.array([tenant[measure] for tenant in tenants])
        assert row["n_tenants"] == len(sizes)
        assert row["size"] in sizes
        assert 100 * (sizes <= row["size"]).mean() >= percentile - 0.5
        assert 100 * (sizes < row["size"]).mean() <= percentile + 0.5


def test_hot_keys_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    exact = by(run_sql(sql.EXACT_KEY_COUNTS, data_dir), "link", "name")
    hot_keys = by(records(queries.approx_hot_keys(spark, data_dir)), "link", "name")
    assert {
        join_key
        for join_key, row in exact.items()
        if row["n_rows"] >= 0.01 * row["total_rows"]
    } <= hot_keys.keys()
    for join_key, row in hot_keys.items():
        exact_count = exact[join_key]["n_rows"]
        total_count = exact[join_key]["total_rows"]
        assert row["total_rows"] == total_count
        assert exact_count >= 0.005 * total_count
        assert abs(row["est_rows"] - exact_count) <= 0.005 * total_count


def test_name_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    taken = {row["name"]: row["taken"] for row in run_sql(sql.TAKEN_NAMES, data_dir)}
    screened = by(records(queries.approx_name_screen(spark, data_dir)), "name")
    assert {name for (name,) in screened} == taken.keys()
    outcomes = Counter(
        (taken[name], row["maybe_taken"]) for (name,), row in screened.items()
    )
    assert outcomes.keys() <= {(True, True), (False, True), (False, False)}
    assert outcomes[False, True] <= max(
        3, 0.02 * (outcomes[False, True] + outcomes[False, False])
    )


def test_name_bloom_filter_is_small_on_disk(spark, data_dir, tmp_path):
    dataset = Dataset(spark, data_dir)
    screening.write_name_bloom_filter(
        dataset.registry.only(1).scope(),
        dataset.target["users"],
        str(tmp_path / "summary"),
    )
    stored_bytes = sum(path.stat().st_size for path in (tmp_path / "summary").iterdir())
    assert stored_bytes <= 1000 + 2 * dataset.target["users"].count()


def batch_loads(assignments: list[dict]) -> dict[int, Counter]:
    loads = defaultdict(Counter)
    for row in assignments:
        loads[row["planid"]][row["batch"]] += row["n_users"]
    return loads


def test_batch_load_exceeds_average_by_at_most_one_tenant(spark, data_dir):
    assignments = records(queries.tenant_batches(spark, data_dir))
    columns = ("planid", "tenant_key", "n_users")
    assert to_multiset(assignments, *columns) == to_multiset(
        run_sql(sql.COPIED_USERS_PER_TENANT, data_dir), *columns
    )
    for plan_id, loads in batch_loads(assignments).items():
        max_tenant_size = max(
            row["n_users"] for row in assignments if row["planid"] == plan_id
        )
        assert loads.keys() <= set(range(1, 9))
        assert max(loads.values()) <= max_tenant_size + loads.total() / 8


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([500, 200, *[1] * 60], [500, 200, *[10] * 6]),
        ([5] * 8 + [0] * 3, [5] * 8),
        ([8, 7, 6, 5, 4, 3, 2, 1, 0], [8, 7, 6, 5, 4, 3, 2, 1]),
        ([0, 0], [0, 0]),
    ],
)
def test_batches_are_balanced_regardless_of_row_order(
    spark, tmp_path_factory, sizes, expected
):
    tenants = [f"edb_a{n:05d}" for n in range(len(sizes))]
    tables = {
        "plan_tenants": rows("planid sourceedb", *((1, tenant) for tenant in tenants)),
        "src_users": [
            {"objid": 1, "dbswitch": key(tenant)}
            for tenant, n in zip(tenants, sizes)
            for _ in range(n)
        ],
    }
    reversed_tables = {name: table[::-1] for name, table in tables.items()}
    assignments, reversed_assignments = (
        records(
            queries.tenant_batches(
                spark, write_tables(tmp_path_factory.mktemp("batches"), input_tables)
            )
        )
        for input_tables in (tables, reversed_tables)
    )
    assert sorted(batch_loads(assignments)[1].values(), reverse=True) == expected
    assert to_multiset(assignments) == to_multiset(reversed_assignments)


def assert_cluster_quality(tenants: list[dict]) -> None:
    points = np.log1p(
        np.array([[row[measure] for measure in MEASURES] for row in tenants], float)
    )
    labels = np.array([row["size_class"] - 1 for row in tenants])
    n_classes = min(4, len(np.unique(points, axis=0)))
    assert set(labels) == set(range(n_classes))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(n_classes)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (np.diff(centroids.sum(axis=1)) >= -1e-9).all()
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 2 + 1e-9
    )


def test_size_classes_are_compact_and_ordered(spark, data_dir):
    tenants = records(queries.tenant_size_classes(spark, data_dir))
    columns = ("tenant_key", *MEASURES)
    assert to_multiset(tenants, *columns) == to_multiset(
        run_sql(sql.TARGET_TENANT_SIZES, data_dir), *columns
    )
    if tenants:
        assert_cluster_quality(tenants)


@pytest.mark.parametrize(
    "sizes",
    [
        [(1, 0, 0)] * 3,
        [(1, 0, 0), (1, 0, 0), (9, 9, 9), (2, 0, 1)],
        [(1, 0, 0)] * 500 + [(1, 0, 1), (1, 1, 0), (2, 0, 0), (10**9, 10**9, 10**9)],
    ],
)
def test_size_classes_handle_few_distinct_tenant_sizes(spark, sizes):
    tenants_df = create_df(
        spark, "users LONG, memberships LONG, task_records LONG", sizes
    )
    assert_cluster_quality(records(assign_size_classes(tenants_df, MEASURES)))


TIME_SLOT_KEYS = ("planid", "weekday", "hour_of_day")


def squared_error(forecast: list[dict]) -> float:
    return sum((row["predicted"] - row["actual"]) ** 2 for row in forecast)


def test_forecast_error_is_within_tolerance_of_slot_average_baseline(spark, data_dir):
    baseline = run_sql(sql.SLOT_AVERAGE_FORECAST, data_dir)
    forecast = records(queries.cutover_load_forecast(spark, data_dir))
    assert to_multiset(forecast, *TIME_SLOT_KEYS, "actual") == to_multiset(
        baseline, *TIME_SLOT_KEYS, "actual"
    )
    assert all(
        math.isfinite(row["predicted"]) and row["predicted"] >= 0 for row in forecast
    )
    assert squared_error(forecast) <= 1.1 * squared_error(baseline)


@pytest.mark.parametrize("n_days", [1, 7, 27, 28, 150])
def test_forecast_error_bound_holds_for_any_history_length(
    spark, data_dirs, tmp_path, n_days
):
    tables = read_tables(
        data_dirs["medium"], "plan_tenants", "tgt_users", "tgt_task_records"
    )
    timestamped_rows = [row for row in tables["tgt_task_records"] if row["optime"]]
    start_date = max(row["optime"] for row in timestamped_rows).date() - timedelta(
        days=27 + n_days
    )
    tables["tgt_task_records"] = [
        row for row in timestamped_rows if row["optime"].date() >= start_date
    ]
    data_dir = write_tables(tmp_path, tables)
    forecast = records(queries.cutover_load_forecast(spark, data_dir))
    assert (
        0
        < squared_error(forecast)
        <= 1.1 * squared_error(run_sql(sql.SLOT_AVERAGE_FORECAST, data_dir))
    )


def test_forecast_is_robust_to_activity_spike_shared_by_two_plans(
    spark, data_dirs, tmp_path
):
    tables = read_tables(
        data_dirs["medium"], "plan_tenants", "tgt_users", "tgt_task_records"
    )
    tables["plan_tenants"] = [
        row for row in tables["plan_tenants"] if row["planid"] == 1
    ]
    tables["plan_tenants"] += rows(
        "planid sourceedb", (1, "edb_aburst"), (2, "edb_aburst")
    )
    tables["tgt_users"].append({"objname": "importer", "dbswitch": key("edb_aburst")})
    tables["tgt_task_records"] += [
        {"operator": "importer", "optime": datetime(2024, 9, 1, 3)}
    ] * 2000
    data_dir = write_tables(tmp_path, tables)
    forecast = records(queries.cutover_load_forecast(spark, data_dir))
    assert squared_error(forecast) <= 1.1 * squared_error(
        run_sql(sql.SLOT_AVERAGE_FORECAST, data_dir)
    )


def write_weekly_activity(output_dir: Path, extra_records: list[dict]) -> str:
    """Write 20 weeks of task records, with one plan active on Monday mornings and the other on Sunday nights."""
    monday = datetime(2024, 1, 1, 9)
    task_records = [
        {"operator": name, "optime": monday + timedelta(weeks=week, hours=hour_offset)}
        for week in range(20)
        for name, hour_offset in (("ann", 0), ("bob", 6 * 24 + 13))
    ]
    return write_tables(
        output_dir,
        {
            "plan_tenants": rows(
                "planid sourceedb", (1, "edb_a00001"), (2, "edb_a00002")
            ),
            "tgt_users": rows(
                "objname dbswitch",
                ("ann", key("edb_a00001")),
                ("bob", key("edb_a00002")),
            ),
            "tgt_task_records": task_records + extra_records,
        },
    )


def test_forecast_captures_weekly_seasonality_per_plan(spark, tmp_path):
    forecast = records(
        queries.cutover_load_forecast(spark, write_weekly_activity(tmp_path, []))
    )
    assert len(forecast) == 2 * 168
    assert squared_error(forecast) == 0


def test_holdout_records_do_not_leak_into_forecast(spark, tmp_path_factory):
    spike_records = [{"operator": "ann", "optime": datetime(2024, 5, 15, 3)}] * 50
    baseline_df, spike_df = (
        queries.cutover_load_forecast(
            spark, write_weekly_activity(tmp_path_factory.mktemp("work"), extra_records)
        )
        for extra_records in ([], spike_records)
    )
    assert to_multiset(baseline_df, *TIME_SLOT_KEYS, "predicted") == to_multiset(
        spike_df, *TIME_SLOT_KEYS, "predicted"
    )


@pytest.mark.parametrize("data", ["medium", "tangled", "empty"])
def test_cutover_windows_minimize_predicted_load(spark, data_dirs, data):
    slots = by(
        records(queries.cutover_load_forecast(spark, data_dirs[data])), *TIME_SLOT_KEYS
    )

    def sum_window_load(plan_id: int, start: int, column: str) -> float:
        return round(
            sum(
                slots[plan_id, hour % 168 // 24 + 1, hour % 24][column]
                for hour in range(start, start + 4)
            ),
            6,
        )

    expected = []
    for plan_id in {plan_id for plan_id, _, _ in slots}:
        _, start = min(
            (sum_window_load(plan_id, start, "predicted"), start)
            for start in range(168)
        )
        expected.append(
            (
                plan_id,
                start // 24 + 1,
                start % 24,
                sum_window_load(plan_id, start, "actual"),
            )
        )
    assert to_multiset(
        queries.cutover_windows(spark, data_dirs[data]), *TIME_SLOT_KEYS, "actual"
    ) == Counter(expected)
