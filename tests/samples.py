"""Small sample tables for the tests. All names, keys and password digests are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenantferry.schemas import ACCOUNT_TABLES, LIVE, REGISTRY, STAGED

Rows = list[dict]

SCHEMAS = {
    "plan_tenants": to_arrow_schema(REGISTRY),
    **{f"src_{table}": to_arrow_schema(LIVE[table]) for table in ACCOUNT_TABLES},
    **{f"stg_{table}": to_arrow_schema(schema) for table, schema in STAGED.items()},
    **{f"tgt_{table}": to_arrow_schema(schema) for table, schema in LIVE.items()},
    **{
        f"later_{table}": to_arrow_schema(LIVE[table])
        for table in ("groups", "memberships")
    },
    "region": pa.schema({"r_regionkey": pa.int32(), "r_name": pa.string()}),
    "nation": pa.schema({"n_nationkey": pa.int32(), "n_regionkey": pa.int32()}),
    "customer": pa.schema({"c_custkey": pa.int64(), "c_nationkey": pa.int32()}),
    "orders": pa.schema({"o_orderkey": pa.int64(), "o_custkey": pa.int64()}),
    "lineitem": pa.schema(
        {"l_orderkey": pa.int64(), "l_partkey": pa.int64(), "l_linenumber": pa.int32()}
    ),
    "part": pa.schema({"p_partkey": pa.int64()}),
}


def key(tenant: str | None) -> str | None:
    return None if tenant is None else f"'AGT_TRAD.','{tenant}.'"


def rows(columns: str, *values: tuple) -> Rows:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def create_df(spark: SparkSession, schema: StructType | str, values: list) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in values
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, tables: dict[str, Rows]) -> str:
    """Write every table in ``SCHEMAS`` to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_tables(data_dir: str, *names: str) -> dict[str, Rows]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in names
    }


def build_example_tables() -> dict[str, Rows]:
    """Build a migration dataset small enough to verify by hand, with one row for each rule."""

    def make_users(*values: tuple) -> Rows:
        return rows(
            "objid objname dbswitch",
            *((objid, name, key(tenant)) for objid, name, tenant in values),
        )

    return {
        "plan_tenants": rows(
            "planid sourceedb",
            (1, "edb_a00001"),
            (1, "edb_a00001"),
            (1, "edbXa00002"),
            (1, "edb_b00003"),
            (1, "edb_a0004"),
            (1, None),
            (2, "edb_a00005"),
        ),
        "src_users": make_users(
            (1, "ann", "edb_a00001"),
            (2, "bob", "edbXa00002"),
            (0, "root", "edb_a00001"),
            (3, "cat", "edb_b00003"),
            (4, "dan", "edb_a00005"),
            (5, "eve", None),
            (6, "fay", "EDB_A00001"),
        ),
        "src_memberships": rows(
            "objid username groupname",
            (1, "ann", "sales"),
            (2, "ann", "sales"),
            (3, "bob", "ops"),
            (0, "bob", "audit"),
            (4, "root", "admin"),
            (5, "dan", "hr"),
            (6, "ANN ", "legal"),
            (7, "ann", "all"),
            (8, None, "hr"),
        ),
        "src_groups": rows(
            "objid objname",
            *enumerate(["all", "sales", "ops", "audit", "admin", "hr", "legal"]),
        ),
        "tgt_users": make_users(
            (10, "ann", "edb_a00001"),
            (11, "old", "edb_a00001"),
            (0, "sys", "edb_a00001"),
            (12, "zed", "edb_a00009"),
            (13, "bob", "edb_a00009"),
            (14, "nil", None),
        ),
        "tgt_memberships": rows(
            "objid username groupname",
            (1, "ann", "hr"),
            (2, "old", "sales"),
            (3, "zed", "sales"),
            (4, "bob", "hr"),
            (5, "sys", "hr"),
            (6, None, "hr"),
        ),
        "tgt_groups": rows("objid objname", (1, "sales"), (2, "hr"), (3, "OPS")),
        "tgt_task_records": rows(
            "record_id operator",
            *enumerate(["ann", "zed", None, "bob", "sys"], start=1),
        ),
        "tgt_task_flows": rows(
            "flow_id starter", *enumerate(["old", "zed", None, "fay"], start=1)
        ),
    }


def generate_edge_case_tables(seed: int, size: int = 60) -> dict[str, Rows]:
    """Generate random low-cardinality tables with frequent nulls, duplicates, name collisions, branches and cycles."""
    rng = random.Random(seed)
    tenants = [f"edb_a{n:05d}" for n in range(9)]
    tenants += ["edb-a0000x", "edb_a000 \n", "edb_aé😀000", "edb_b00001", "edb_a1", ""]
    user_names = [f"user{n}" for n in range(size // 2)] + [
        "admin",
        "admin",
        "",
        "zoé",
        "каке",
        "柜甲",
    ]
    group_names = [f"team{n}" for n in range(size // 2)] + [
        "all_staff",
        "all_staff",
        "",
        "büro",
    ]
    plan_ids = [1, 1, 1, 1, 2, 2, 3, 4, 11, -5, 0, None]

    def maybe_null(value, keep_probability: float = 0.9):
        return value if rng.random() < keep_probability else None

    def vary_spelling(name: str) -> str:
        equivalents = [name] * 9 + [name.upper(), name + "  ", name.title() + " "]
        near_matches = [
            " " + name,
            name + "\t",
            name.replace("e", "ｅ"),
            name.replace("é", "e\u0301"),
        ]
        return rng.choice(equivalents if rng.random() < 0.9 else near_matches)

    def random_routing_key() -> str | None:
        tenant = rng.choice(tenants)
        malformed = [
            f"'{tenant}.'",
            f"{key(tenant)},'{rng.choice(tenants)}.'",
            key(tenant).replace(",", ", "),
        ]
        return maybe_null(
            (
                vary_spelling(key(tenant))
                if rng.random() < 0.85
                else rng.choice(malformed)
            ),
            0.95,
        )

    def random_id() -> int | None:
        return maybe_null(rng.choice([0, -3, *range(size)]), 0.95)

    def random_timestamp() -> datetime | None:
        # The start time falls in a daylight saving gap in the tests' session time zone.
        start = datetime(2024, 3, 10, 2, 30, 0, 123456)
        return maybe_null(
            start
            + timedelta(
                days=rng.choice([0, 0, 1, 40, 75, 90]), minutes=rng.choice([0, 10, 50])
            ),
            0.8,
        )

    def random_text() -> str | None:
        return maybe_null(
            rng.choice(["", "a", "A", "a ", "line\nbreak", "it's 😀"]), 0.7
        )

    def make_user() -> dict:
        texts = {column: random_text() for column in ("objjc", "memo", "pwdn")}
        timestamps = {
            column: random_timestamp()
            for column in ("regtime", "lastontime", "lastpwdtime")
        }
        name = maybe_null(vary_spelling(rng.choice(user_names)), 0.95)
        return {
            "parentid": random_id(),
            "objname": name,
            "dbswitch": random_routing_key(),
            **texts,
            **timestamps,
        }

    def make_membership() -> dict:
        names = {
            "username": maybe_null(vary_spelling(rng.choice(user_names))),
            "groupname": maybe_null(vary_spelling(rng.choice(group_names))),
        }
        return {**names, "mainduty": maybe_null(rng.randrange(2))}

    def make_group() -> dict:
        name = maybe_null(vary_spelling(rng.choice(group_names)), 0.95)
        return {
            "parentid": random_id(),
            "objname": name,
            "objjc": random_text(),
            "objorder": maybe_null(rng.choice([-1, 10])),
        }

    def make_table(make_row, count: int) -> Rows:
        base_rows = [make_row() for _ in range(count)]
        return base_rows + rng.choices(base_rows, k=count // 8)

    def sample_rows(pool: Rows, column: str, make_value) -> Rows:
        return make_table(
            lambda: {column: make_value(), **rng.choice(pool)}, len(pool) * 2 // 3
        )

    tables = {
        "plan_tenants": make_table(
            lambda: {
                "planid": rng.choice(plan_ids),
                "sourceedb": maybe_null(vary_spelling(rng.choice(tenants))),
            },
            24,
        ),
        "tgt_task_flows": make_table(
            lambda: {
                "flow_id": random_id(),
                "starter": maybe_null(vary_spelling(rng.choice(user_names))),
                "starttime": random_timestamp(),
            },
            size,
        ),
        "tgt_task_records": make_table(
            lambda: {
                "flow_id": random_id(),
                "operator": maybe_null(vary_spelling(rng.choice(user_names))),
                "optime": random_timestamp(),
            },
            3 * size,
        ),
        "region": rows(
            "r_regionkey r_name", (0, "ASIA"), (1, "asia"), (2, None), (None, "ASIA")
        ),
        "nation": [
            {"n_nationkey": n, "n_regionkey": maybe_null(n % 3)} for n in range(9)
        ],
        "customer": [
            {"c_custkey": n, "c_nationkey": maybe_null(rng.randrange(10))}
            for n in range(size)
        ],
        "orders": [{"o_orderkey": n, "o_custkey": random_id()} for n in range(size)],
        "lineitem": make_table(
            lambda: {
                "l_orderkey": rng.randrange(size + 5),
                "l_partkey": random_id(),
                "l_linenumber": 1,
            },
            size,
        ),
        "part": [{"p_partkey": n} for n in range(size)],
    }
    for name, make_row, factor in (
        ("users", make_user, 2),
        ("memberships", make_membership, 3),
        ("groups", make_group, 1),
    ):
        pool = [make_row() for _ in range(factor * size)]
        tables[f"src_{name}"] = sample_rows(pool, "objid", random_id)
        tables[f"stg_{name}"] = sample_rows(
            pool, "planid", lambda: rng.choice([*plan_ids[:-4], *plan_ids[-3:], 13])
        )
        tables[f"tgt_{name}"] = (
            sample_rows(pool, "objid", random_id)[::2] + tables[f"src_{name}"][::3]
        )
    # A single null group name on the target blocks all group inserts, which would mask bugs in them.
    if seed % 4:
        tables["tgt_groups"] = [
            row for row in tables["tgt_groups"] if row["objname"] is not None
        ]
    return tables | {
        "later_groups": tables["src_groups"][::2],
        "later_memberships": tables["src_memberships"],
    }
