"""Schema definitions for the registry, the live stores and the staging store.

All columns are nullable and there are no unique constraints. Tables reference users and groups by name, never by id.
"""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def staged_schema(live_schema: StructType) -> StructType:
    """Return the staging schema for a live table, with ``planid`` replacing ``objid``."""
    return StructType(
        [
            StructField("planid", _INT),
            *(field for field in live_schema if field.name != "objid"),
        ]
    )


REGISTRY = _schema(planid=_INT, sourceedb=_TEXT)

LIVE = {
    "users": _schema(
        objid=_LONG,
        parentid=_LONG,
        objname=_TEXT,
        objjc=_TEXT,
        objexplain=_TEXT,
        memo=_TEXT,
        userid=_TEXT,
        regtime=_TIME,
        dbswitch=_TEXT,
        distime=_TIME,
        failtime=_TIME,
        lisens=_TEXT,
        servadd=_TEXT,
        pwdn=_TEXT,
        loginnum=_INT,
        lastontime=_TIME,
        lastpwdtime=_TIME,
    ),
    "memberships": _schema(objid=_LONG, username=_TEXT, groupname=_TEXT, mainduty=_INT),
    "groups": _schema(
        objid=_LONG,
        parentid=_LONG,
        objname=_TEXT,
        objjc=_TEXT,
        objorder=_INT,
        objexplain=_TEXT,
        memo=_TEXT,
        defaultwf=_TEXT,
    ),
    "task_records": _schema(
        record_id=_LONG, flow_id=_LONG, operator=_TEXT, optime=_TIME, note=_TEXT
    ),
    "task_flows": _schema(
        flow_id=_LONG, starter=_TEXT, workflow=_TEXT, starttime=_TIME
    ),
}

# Table name prefixes for the source, staging and target stores, used in reports and data directories.
SOURCE, STAGING, TARGET = "src_", "stg_", "tgt_"

# Tables that are migrated through staging.
ACCOUNT_TABLES = ("users", "memberships", "groups")
# Tables that a restore purges and never reloads.
HISTORY_TABLES = ("task_records", "task_flows")
# Tables whose rows belong to a user and are deleted with that user.
DEPENDENT_TABLES = ("memberships", *HISTORY_TABLES)
LIVE_TABLES = (*ACCOUNT_TABLES, *HISTORY_TABLES)

STAGED = {table: staged_schema(LIVE[table]) for table in ACCOUNT_TABLES}

# The column holding the user or group name. In dependent tables, it references the owning user.
NAME_COLUMN = {
    "users": "objname",
    "memberships": "username",
    "groups": "objname",
    "task_records": "operator",
    "task_flows": "starter",
}

# Descriptive group columns, excluding the name and hierarchy columns.
GROUP_ATTRIBUTES = ("objjc", "objorder", "objexplain", "memo", "defaultwf")
