import re

import pytest
from tenantferry.cli import main
from tenantferry.schemas import ACCOUNT_TABLES, LIVE_TABLES
from tests.compare import to_multiset
from tests.samples import build_example_tables, write_tables


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands ``@`` to a directory containing the example dataset and its three stores."""

    def run_command(line: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in line.split()], spark)
        return capsys.readouterr().out

    def build_table_options(prefix: str, tables: tuple[str, ...]) -> str:
        return " ".join(
            f"--{table.replace('_', '-')} @/{prefix}{table}.parquet" for table in tables
        )

    tables = build_example_tables()
    # Dummy password digest.
    tables["src_users"][0]["pwdn"] = "not-a-real-digest"
    write_tables(tmp_path, tables)
    run_command(f"init-live @/source {build_table_options('src_', ACCOUNT_TABLES)}")
    run_command(f"init-live @/target {build_table_options('tgt_', LIVE_TABLES)}")
    run_command("init-staging @/staging --users @/stg_users.parquet")
    return run_command


SHARED = "--registry @/plan_tenants.parquet --staging @/staging"


@pytest.mark.parametrize(
    ("line", "message"),
    [
        (f"migrate 1 0 {SHARED} --target @/target", "no staged users"),
        (f"migrate 1 1 {SHARED}", "needs a source"),
        (
            f"backup-all {SHARED} --source @/source --incremental --run-id nightly",
            "takes no --run-id",
        ),
        ("history @/nowhere", "no store"),
        ("query plan_overlap @ --plan 2", "takes no plan"),
    ],
)
def test_invalid_commands_exit_with_error_message(run, line, message):
    with pytest.raises(SystemExit, match=message):
        run(line)


def test_password_digests_are_written_to_files_but_not_stdout(spark, run, tmp_path):
    stdout = run("query backup_users @")
    assert "ann" in stdout
    assert "digest" not in stdout
    run("query backup_users @ --plan 1 --output @/result")
    assert "not-a-real-digest" in to_multiset(
        spark.read.parquet(str(tmp_path / "result")), "pwdn"
    )
