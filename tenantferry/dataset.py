"""A directory of Parquet tables holding a complete migration, used as input by the built-in queries.

``plan_tenants`` is the registry. ``src_`` tables are the source live store, ``stg_`` tables the staging store and
``tgt_`` tables the target live store. The directory is never modified; queries that write use scratch stores.
"""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenantferry import schemas
from tenantferry.functions.matching import get_matching_rule
from tenantferry.plans.scope import Registry
from tenantferry.schemas import SOURCE, STAGING, TARGET
from tenantferry.sources.scratch import new_scratch_path
from tenantferry.sources.store import Store
from tenantferry.sources.tables import LazyTables, Tables, scan_parquet


class Dataset:
    """The tables in a data directory, read with their declared schemas. ``match`` selects the name matching rule."""

    def __init__(self, spark: SparkSession, data_dir: str, match: str = "ci"):
        self.spark = spark
        self.match = get_matching_rule(match)
        self.data_dir = str(data_dir).rstrip("/")
        self.source = self._tables(
            SOURCE, {table: schemas.LIVE[table] for table in schemas.ACCOUNT_TABLES}
        )
        self.staging = self._tables(STAGING, schemas.STAGED)
        self.target = self._tables(TARGET, schemas.LIVE)

    def _tables(self, prefix: str, table_schemas: Mapping[str, StructType]) -> Tables:
        return LazyTables(
            table_schemas,
            lambda table: self.table(prefix + table, table_schemas[table]),
        )

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        return scan_parquet(self.spark, self.path(name), schema)

    @cached_property
    def registry(self) -> Registry:
        return Registry(self.table("plan_tenants", schemas.REGISTRY), self.match)

    def _adopted(self, prefix: str, tables: Tables) -> Store:
        table_schemas = {table: schemas.LIVE[table] for table in tables}
        paths = {table: self.path(prefix + table) for table in tables}
        return Store.create(
            self.spark, new_scratch_path(self.spark, "live"), table_schemas, adopt=paths
        )

    def source_store(self) -> Store:
        """Create a scratch store initialized from the source tables, without copying them."""
        return self._adopted(SOURCE, self.source)

    def target_store(self) -> Store:
        """Create a scratch store initialized from the target tables, without copying them."""
        return self._adopted(TARGET, self.target)

    def staging_store(self, *tables: str) -> Store:
        """Copy the given staging tables (all three by default) into a scratch store partitioned by plan."""
        staging_dfs = {table: self.staging[table] for table in tables or self.staging}
        return Store.load(
            self.spark,
            new_scratch_path(self.spark, "staging"),
            staging_dfs,
            partition_by="planid",
        )

    def empty_staging_store(self) -> Store:
        return Store.create(
            self.spark,
            new_scratch_path(self.spark, "staging"),
            schemas.STAGED,
            partition_by="planid",
        )
