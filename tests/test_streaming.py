"""Fault-tolerance tests for the streaming jobs. Happy-path results are compared with SQL elsewhere."""

from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tenantferry.dataset import Dataset
from tenantferry.schemas import LIVE, REGISTRY
from tenantferry.sources.upkeep import compact, history
from tenantferry.streaming import queries
from tenantferry.streaming.activity import create_activity_store, stream_plan_activity
from tenantferry.streaming.backup import (
    stream_backup_memberships,
    stream_backup_users,
    stream_registry_backup,
)
from tenantferry.streaming.replay import ReplaySource, replay
from tenantferry.streaming.restore import stream_restore_users
from tests.compare import assert_matches_sql, to_multiset, sql_of
from tests.samples import create_df, key, build_example_tables, write_tables


def test_streamed_ids_do_not_collide_with_ids_assigned_by_another_job(
    spark, data_dirs, tmp_path
):
    dataset = Dataset(spark, data_dirs["tangled"])
    target = dataset.target_store()
    source = ReplaySource(dataset.staging["users"])
    for batch_index in range(2):
        source.deliver(batch_index)
        stream_restore_users(
            dataset.registry, source.stream, target, 1, str(tmp_path)
        ).awaitTermination()
        transaction = target.begin("another job")
        transaction.append(
            "users", create_df(spark, "objid LONG", [(1000 * (batch_index + 1),)])
        )
        transaction.publish()
    restored_id_counts = to_multiset(
        target.snapshot().with_origin("users").filter("planid = 1"), "objid"
    )
    assert set(restored_id_counts.values()) == {1}
    assert 1001 in restored_id_counts


def test_activity_is_counted_by_clock_hour_for_boundary_dates(spark, tmp_path):
    timestamps = [
        datetime(1, 1, 1, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(9999, 12, 31, 23, 30),
    ]
    task_records = [
        {"operator": name, "optime": ts}
        for ts in timestamps
        for name in ("ann", "old", "ANN ", "zed")
    ]
    data_dir = write_tables(
        tmp_path, build_example_tables() | {"tgt_task_records": task_records}
    )
    assert_matches_sql(
        queries.stream_plan_activity(spark, data_dir),
        sql_of(queries.stream_plan_activity),
        data_dir,
    )


def test_stream_resumes_after_store_compaction(spark, data_dirs):
    dataset = Dataset(spark, data_dirs["tangled"])
    staging = dataset.empty_staging_store()

    def compact_and_start(users, memberships, checkpoint):
        compact(staging, max_writes=1)
        return stream_backup_memberships(
            dataset.registry, users, memberships, staging, checkpoint
        )

    replay(compact_and_start, dataset.source["users"], dataset.source["memberships"])
    assert "compaction" in [version.record["label"] for version in history(staging)]
    assert_matches_sql(
        staging.snapshot()["memberships"],
        sql_of(queries.stream_backup_memberships),
        dataset.data_dir,
    )


class FileStreamStub:
    """A file-based streaming source that tests can append rows to."""

    def __init__(self, spark, source_dir, schema):
        source_dir.mkdir()
        self._spark = spark
        self._folder = str(source_dir)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def add(self, records: list[dict]) -> None:
        create_df(self._spark, self._schema, records).coalesce(1).write.parquet(
            self._folder, mode="append"
        )


def test_folder_count_stays_bounded_across_micro_batches(spark, tmp_path):
    dataset = Dataset(spark, write_tables(tmp_path, build_example_tables()))
    staging = dataset.empty_staging_store()
    source = FileStreamStub(spark, tmp_path / "inbox", LIVE["users"])
    trigger = {"processingTime": "0 seconds"}
    query = stream_backup_users(
        dataset.registry, source.stream, staging, str(tmp_path / "point"), trigger
    )
    for objid in range(1, 21):
        source.add([{"objid": objid, "dbswitch": key("edb_a00001")}])
        query.processAllAvailable()
    query.stop()
    assert max(len(version.folders("users")) for version in history(staging)) <= 9
    assert staging.snapshot()["users"].count() == 20


def test_reset_checkpoint_raises_instead_of_skipping_rows(spark, data_dirs, tmp_path):
    dataset = Dataset(spark, data_dirs["tangled"])
    staging = dataset.empty_staging_store()
    source = ReplaySource(dataset.source["users"])
    staging.begin("streamed batch", run_id=str(tmp_path), step=5).publish()
    source.deliver(0)
    with pytest.raises(StreamingQueryException, match="must have been reset"):
        stream_backup_users(
            dataset.registry, source.stream, staging, str(tmp_path)
        ).awaitTermination()
