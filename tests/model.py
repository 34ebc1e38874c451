"""Row-by-row Python reference implementation of backup and restore, used to verify the Spark jobs."""

import re
from collections.abc import Callable

from tests.samples import Rows, key

Normalizer = Callable[[str], str]


def folded(name: str) -> str:
    return name.rstrip(" ").lower()


def _distinct_values(rows: Rows, column: str, normalize: Normalizer) -> set[str]:
    return {normalize(row[column]) for row in rows if row.get(column) is not None}


def _split_by_match(
    rows: Rows, column: str, join_keys: set[str], normalize: Normalizer
) -> tuple[Rows, Rows]:
    matched, unmatched = [], []
    for row in rows:
        is_match = row.get(column) is not None and normalize(row[column]) in join_keys
        (matched if is_match else unmatched).append(row)
    return matched, unmatched


def _drop_column(row: dict, column: str) -> dict:
    return {name: value for name, value in row.items() if name != column}


def _plan_keys(
    tables: dict[str, Rows], plan_id: int, normalize: Normalizer
) -> set[str]:
    names = [
        row["sourceedb"]
        for row in tables["plan_tenants"]
        if row["planid"] == plan_id and row["sourceedb"]
    ]
    # Append a dot so that normalization does not trim the name's trailing spaces.
    return {
        normalize(key(name))
        for name in names
        if re.fullmatch(r"edb.a.{5}\.", normalize(name + "."), re.DOTALL)
    }


def backup(
    tables: dict[str, Rows], plan_id: int, normalize: Normalizer = folded
) -> dict[str, Rows]:
    result = dict(tables)
    join_keys = _plan_keys(tables, plan_id, normalize)
    for table, join_column, next_key_column in (
        ("users", "dbswitch", "objname"),
        ("memberships", "username", "groupname"),
        ("groups", "objname", "objname"),
    ):
        matched, _ = _split_by_match(
            tables[f"src_{table}"], join_column, join_keys, normalize
        )
        join_keys = _distinct_values(matched, next_key_column, normalize)
        staged = [
            {**_drop_column(row, "objid"), "planid": plan_id}
            for row in matched
            if row["objid"]
        ]
        result[f"stg_{table}"] = [
            row for row in tables.get(f"stg_{table}", []) if row["planid"] != plan_id
        ] + staged
    return result


def restore(
    tables: dict[str, Rows], plan_id: int, normalize: Normalizer = folded
) -> dict[str, Rows]:
    """Restore a plan's staged rows to the target tables. Inserted rows keep their ``planid`` and get no ID."""
    result = dict(tables)
    deleted, result["tgt_users"] = _split_by_match(
        tables["tgt_users"],
        "dbswitch",
        _plan_keys(tables, plan_id, normalize),
        normalize,
    )
    for table, column in (
        ("memberships", "username"),
        ("task_records", "operator"),
        ("task_flows", "starter"),
    ):
        _, result[f"tgt_{table}"] = _split_by_match(
            tables[f"tgt_{table}"],
            column,
            _distinct_values(deleted, "objname", normalize),
            normalize,
        )

    def is_new(group: dict) -> bool:
        pairs = (
            (group["objname"], existing_group["objname"])
            for existing_group in tables["tgt_groups"]
        )
        return all(
            None not in pair and normalize(pair[0]) != normalize(pair[1])
            for pair in pairs
        )

    for table in ("users", "memberships", "groups"):
        staged = [row for row in tables[f"stg_{table}"] if row["planid"] == plan_id]
        result[f"tgt_{table}"] = result[f"tgt_{table}"] + [
            row for row in staged if table != "groups" or is_new(row)
        ]
    return result


def target_rows(tables: dict[str, Rows]) -> Rows:
    return [
        {"table_name": name, **row}
        for name, rows in tables.items()
        if name.startswith("tgt_")
        for row in rows
    ]
