"""Check whether a table is small enough in memory to broadcast.

Spark decides based on file size. Names and IDs compress so well that a table under the threshold on disk can be ten
times larger when sent through the driver, and it is broadcast again for every join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tenantferry.operators.sizes import get_broadcast_threshold, estimated_bytes

# Tables estimated at or below this size are not worth running a job to measure.
_SIZE_CHECK_THRESHOLD_BYTES = 256 << 10
_FIELD_BYTES = 8


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value."""
    size = lit(_FIELD_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        size += octet_length(value)
    elif isinstance(data_type, StructType):
        size = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            size,
        )
    elif isinstance(data_type, ArrayType):
        size = aggregate(
            value,
            size,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        size = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        size += _estimate_value_bytes(map_values(value), ArrayType(data_type.valueType))
    return coalesce(size, lit(_FIELD_BYTES))


def estimate_in_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df``. Triggers a full scan."""
    sizes = (
        _estimate_value_bytes(df[index], field.dataType)
        for index, field in enumerate(df.schema)
    )
    return df.agg(F.sum(sum(sizes, lit(_FIELD_BYTES)))).first()[0] or 0


def is_unsafe_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` even though it exceeds the threshold in memory. May scan ``df``."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        _SIZE_CHECK_THRESHOLD_BYTES < threshold
        and _SIZE_CHECK_THRESHOLD_BYTES
        < estimated_bytes(df)
        <= threshold
        < estimate_in_memory_bytes(df)
    )
