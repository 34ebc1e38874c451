"""Build and parse routing keys, the strings that identify a user row's tenant."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    concat,
    lit,
    lower,
    split,
    transform,
)

from tenantferry.functions.text import ColumnOrName

# The shared database listed first in every routing key, and the LIKE pattern for tenants eligible for migration.
KEY_PREFIX = "AGT_TRAD"
TENANT_PATTERN = "edb_a_____"


def routing_key(tenant: ColumnOrName, prefix: str = KEY_PREFIX) -> Column:
    """Build the single string ``'<prefix>.','<tenant>.'``, including the quotes. A null tenant returns null."""
    return concat(lit(f"'{prefix}.','"), tenant, lit(".'"))


def extract_database_names(key: ColumnOrName) -> Column:
    """Return the distinct lowercased database names in a routing key, tolerating any length or irregular formatting."""
    names = transform(split(key, ","), lambda name: lower(btrim(name, lit(" '."))))
    return array_distinct(names)
