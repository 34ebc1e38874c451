"""Collections of named tables. Jobs accept any mapping from table name to DataFrame."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]


class LazyTables(Tables):
    """Tables that are opened on first access, so a job only opens those it needs."""

    def __init__(self, names: Iterable[str], open_table: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._open = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._open(name)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder, inferring the schema unless one is provided."""
    if schema is None:
        return spark.read.parquet(path)
    # Spark puts partition columns last regardless of the schema, so restore the declared order.
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def catalog_tables(spark: SparkSession, qualified_names: Mapping[str, str]) -> Tables:
    """Lazily open catalog tables, such as ``{"users": "accounts.app_user"}``, with lowercase column names."""

    def open_table(name: str) -> DataFrame:
        df = spark.table(qualified_names[name])
        return df.toDF(*(column.lower() for column in df.columns))

    return LazyTables(qualified_names, open_table)


def build_file_filter(relative_paths: Collection[str]) -> str:
    """Build a SQL predicate that selects files by their path relative to the scanned folder.

    Spark applies it during file listing, so non-matching files are never opened.
    """
    depth = min(relative_paths).count("/") + 1
    literals = ", ".join(
        "'" + path.replace("'", "\\'") + "'" for path in relative_paths
    )
    return f"(substring_index(_metadata.file_path, '/', -{depth}) IN ({literals}))"


def create_view(
    spark: SparkSession,
    name: str,
    paths: Mapping[str, Collection[str]],
    schema: StructType,
) -> None:
    """Create or replace the permanent view ``name`` over Parquet folders, with the given schema.

    ``paths`` maps each folder to the files to exclude from it.
    """

    def quote_identifier(identifier: str) -> str:
        return "`" + identifier.replace("`", "``") + "`"

    def build_select(stored_columns: Iterable[str]) -> str:
        available_columns = set(map(str.lower, stored_columns))
        values = (
            quote_identifier(column) if column.lower() in available_columns else "NULL"
            for column in schema.names
        )
        casts = (
            f"CAST({value} AS {field.dataType.simpleString()})"
            for value, field in zip(values, schema)
        )
        return "SELECT " + ", ".join(
            f"{cast} AS {quote_identifier(column)}"
            for cast, column in zip(casts, schema.names)
        )

    def build_folder_query(path: str) -> str:
        where_clause = (
            f" WHERE NOT {build_file_filter(paths[path])}" if paths[path] else ""
        )
        return f"{build_select(spark.read.parquet(path).columns)} FROM parquet.{quote_identifier(path)}{where_clause}"

    queries = [*map(build_folder_query, paths)]
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(queries) or build_select([]) + ' WHERE false'}"
    )
