"""Helpers for the corpus operators' intermediate tables, and the key that joins results back to documents."""

import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from tenantferry.operators.joins import lookup_join
from tenantferry.sources.scratch import materialize_result

# Intermediate data is as large as the corpus. Materializing a table truncates its lineage, so upstream shuffle files
# can be deleted as soon as it is written instead of at a later garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it ends. Spark only supports this session-wide; results are unaffected."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def settled(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run ``job`` and materialize its result as a table in the shared checkpoint directory.

    Intermediate tables that the job materializes are deleted when it ends.
    """
    with freeing_shuffles(spark):
        return materialize_result(spark, job)


class _CallOnUnpickle:
    """A deferred call that unpickles as its return value."""

    def __init__(self, func: Callable, *args: object):
        self._call = func, args

    def __reduce__(self) -> tuple:
        return self._call


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package along with its class, so executors do not need the package installed.

    The payload is compressed because every executor stores the pickled broadcast on disk as is.
    """
    compressed = zlib.compress(cloudpickle.dumps(value), level=1)
    return spark.sparkContext.broadcast(
        _CallOnUnpickle(cloudpickle.loads, _CallOnUnpickle(zlib.decompress, compressed))
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def split_item_blocks(items: DataFrame, block_chars: int) -> list[DataFrame]:
    """Hash-partition the distinct (``item_id``, ``text``) rows into blocks of about ``block_chars`` characters.

    Each block is small enough to broadcast, regardless of the number of items. At least one block is always returned.
    """
    items = items.select(
        col("item_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    n_blocks = max(
        1, ceil((items.agg(F.sum(length("text") + 1)).first()[0] or 0) / block_chars)
    )
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items.filter(block_id == index) for index in range(n_blocks)]


def document_key() -> Column:
    """Build a composite key of id and text hash that identifies documents even if ids are null or duplicated.

    Keys are never null and sort by id, with null ids last. Duplicate rows have the same key.
    """
    doc_id = col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return struct(*fields).alias("document")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results``, which has one row per ``document`` key, to the rows of ``docs``.

    The columns of ``docs`` are packed into the struct ``row`` to avoid name collisions with the result columns.
    """
    return lookup_join(
        docs.select(document_key(), struct("*").alias("row")),
        results,
        how,
        document="document",
    )


def unpack_row(packed: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the struct ``row`` and append ``results``, replacing any columns of the same name in place."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    return packed.select(
        *(
            columns | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )
