"""Expected output schemas that callers of each query rely on. A leading ``*`` marks the unique key columns."""

from pyspark.sql import DataFrame

from tests.compare import to_multiset

_USER_SCHEMA = (
    "parentid bigint, objname string, objjc string, objexplain string, memo string, userid string, "
    "regtime timestamp_ntz, dbswitch string, distime timestamp_ntz, failtime timestamp_ntz, lisens string, "
    "servadd string, pwdn string, loginnum int, lastontime timestamp_ntz, lastpwdtime timestamp_ntz"
)
_MEMBERSHIP_SCHEMA = "username string, groupname string, mainduty int"
_GROUP_SCHEMA = (
    "parentid bigint, objname string, objjc string, objorder int, objexplain string, memo string, "
    "defaultwf string"
)
_RECORD_SCHEMA = "record_id bigint, flow_id bigint, operator string, optime timestamp_ntz, note string"
_ACCOUNT_UNION_SCHEMA = (
    f"{_USER_SCHEMA}, {_MEMBERSHIP_SCHEMA}, objorder int, defaultwf string"
)
_TASK_UNION_SCHEMA = (
    f"{_RECORD_SCHEMA}, starter string, workflow string, starttime timestamp_ntz"
)


def assert_schema_and_key(result: DataFrame, schema_spec: str) -> None:
    columns = [column.split() for column in schema_spec.split(", ")]
    assert result.dtypes == [(name.lstrip("*"), dtype) for name, dtype in columns]
    if key_columns := [name[1:] for name, _ in columns if name.startswith("*")]:
        assert set(to_multiset(result, *key_columns).values()) <= {1}
