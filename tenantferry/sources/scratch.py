"""Scratch storage for intermediate results, in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tenantferry.sources.files import Folder, TemporaryFolder

_job_scratch_folder: ContextVar[Folder | None] = ContextVar("job_folder", default=None)
_process_scratch_folders: dict[str, str] = {}
_lock = Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # In local mode everything runs on one machine, so its temporary folder works as shared storage.
    return Path(tempfile.gettempdir()).as_uri()


def _get_process_scratch_folder(spark: SparkSession) -> Folder:
    with _lock:
        root = _get_scratch_root(spark)
        if root not in _process_scratch_folders:
            folder = TemporaryFolder(Folder(spark, root), "tenantferry")
            folder.remove_at_exit()
            _process_scratch_folders[root] = folder.path
        return Folder(spark, _process_scratch_folders[root])


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, cleaned up when the enclosing :func:`job_scratch` block or the process exits."""
    parent = _job_scratch_folder.get() or _get_process_scratch_folder(spark)
    return f"{parent.path}/{prefix}-{uuid4().hex}"


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything materialized inside the block. For jobs that store their results elsewhere."""
    folder = TemporaryFolder(_get_process_scratch_folder(spark), "job")
    token = _job_scratch_folder.set(folder)
    try:
        yield
    finally:
        _job_scratch_folder.reset(token)
        folder.remove()


def freeze(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and return a DataFrame that reads the result.

    Unlike a cache, the result survives executor loss and later changes to its inputs. Unlike a checkpoint, it
    supports column pruning and has accurate size statistics, which Spark uses to decide whether to broadcast it.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "frozen"))


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate scratch data."""
    path = new_scratch_path(spark, "frozen")
    with job_scratch(spark):
        return _write_and_reload(job(), path)


class IterationCheckpoint:
    """Holds the latest materialized result of a loop in which each iteration depends on the previous one."""

    def __init__(self, spark: SparkSession):
        self._parent = _job_scratch_folder.get() or _get_process_scratch_folder(spark)
        self._folder: TemporaryFolder | None = None

    def fill(self, job: Callable[[], DataFrame]) -> DataFrame:
        """Materialize the result of ``job`` like :func:`materialize_result`, then delete the previous checkpoint."""
        previous, self._folder = self._folder, TemporaryFolder(self._parent, "slot")
        with job_scratch(self._parent.spark):
            df = _write_and_reload(job(), (self._folder / "rows").path)
        if previous:
            previous.remove()
        return df


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_keys(keys: DataFrame, view_name: str) -> DataFrame:
    """Materialize ``keys`` as the temporary view ``view_name``, replacing any existing view of that name."""
    materialized_df = freeze(keys)
    materialized_df.createOrReplaceTempView(view_name)
    return materialized_df
