"""Migrate tenant accounts between stores, plan by plan."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from tenantferry import schemas
from tenantferry.catalog import discover_queries
from tenantferry.functions.matching import get_matching_rule
from tenantferry.functions.routing import KEY_PREFIX, TENANT_PATTERN
from tenantferry.plans.backup import backup_all_plans
from tenantferry.plans.incremental import backup_incremental
from tenantferry.plans.layout import cluster_by_plan, purge_costs, recluster
from tenantferry.plans.migrate import migrate
from tenantferry.plans.purge import purge_plan
from tenantferry.plans.remote import StagingDatabase
from tenantferry.plans.restore import MissingBackupError, restore_all_plans
from tenantferry.plans.revert import revert
from tenantferry.plans.scope import Registry
from tenantferry.session import build_session
from tenantferry.sources import upkeep
from tenantferry.sources.changes import build_change_feed
from tenantferry.sources.jdbc import Database
from tenantferry.sources.store import ConcurrentChangeError, Snapshot, Store
from tenantferry.sources.tables import scan_parquet

# Password digests may be written to files, but never to the terminal.
_SECRET_COLUMNS = ("pwdn",)
_DATABASE_TABLE_PREFIX = "table:"


def _show(df: DataFrame, n_rows: int = 40) -> None:
    df.drop(*_SECRET_COLUMNS).show(n_rows, truncate=40)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _print_version(snapshot: Snapshot) -> None:
    print(
        snapshot.version,
        snapshot.record["published"],
        snapshot.record["label"],
        sep="\t",
    )


def _load_registry(spark: SparkSession, args: Namespace) -> Registry:
    if args.registry.startswith(_DATABASE_TABLE_PREFIX):
        if not args.staging:
            raise ValueError(
                "a registry in a database needs that database as --staging"
            )
        registry_df = Database(spark, args.staging).scan(
            args.registry.removeprefix(_DATABASE_TABLE_PREFIX), schemas.REGISTRY
        )
    else:
        registry_df = scan_parquet(spark, args.registry, schemas.REGISTRY)
    return Registry(
        registry_df, get_matching_rule(args.match), args.tenant_pattern, args.key_prefix
    )


def _table_paths(args: Namespace) -> dict[str, str]:
    return {
        table: path for table in schemas.LIVE if (path := getattr(args, table, None))
    }


def _init_live(spark: SparkSession, args: Namespace) -> None:
    """Initialize a source or target store from existing Parquet tables, without copying them."""
    paths = _table_paths(args)
    # Infer schemas from the files so that columns unknown to this library are preserved on rewrite.
    tables = {table: scan_parquet(spark, path) for table, path in paths.items()}
    inferred_schemas = {
        table: df.toDF(*map(str.lower, df.columns)).schema
        for table, df in tables.items()
    }
    _print_version(
        Store.create(spark, args.store, inferred_schemas, adopt=paths).snapshot()
    )


def _init_staging(spark: SparkSession, args: Namespace) -> None:
    """Initialize a staging store, either empty or with a copy of existing staging tables."""
    tables = {
        table: scan_parquet(spark, path, schemas.STAGED[table])
        for table, path in _table_paths(args).items()
    }
    transaction = Store.create(
        spark, args.store, schemas.STAGED, partition_by="planid"
    ).begin("load")
    for table, df in tables.items():
        transaction.replace(table, df)
    _print_version(transaction.publish())


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Back up or restore one plan and report what changed.

    Staging may be a JDBC URL, in which case the registry may be a table in that database, given as table:NAME.
    """
    source = Store(spark, args.source).snapshot() if args.source else None
    target = Store(spark, args.target) if args.target else None
    staging = Store(spark, args.staging)
    if args.staging.startswith("jdbc:"):
        staging = StagingDatabase(
            Database(spark, args.staging),
            dict(zip(schemas.ACCOUNT_TABLES, args.staging_tables)),
        )
    stores = source, staging, target
    report_df = migrate(
        _load_registry(spark, args),
        *stores,
        args.plan,
        args.is_backup,
        args.run_id,
        args.require_backup,
    )
    _show(report_df.orderBy("table_name"))


def _backup_all(spark: SparkSession, args: Namespace) -> None:
    """Back up every registered plan."""
    registry = _load_registry(spark, args)
    source = Store(spark, args.source)
    staging = Store(spark, args.staging)
    if args.incremental and args.run_id:
        raise ValueError(
            "an incremental backup takes no --run-id; to restart one, just run it again"
        )
    if args.incremental:
        backup_incremental(registry, source.snapshot(), staging)
    else:
        backup_all_plans(registry, source.snapshot(), staging, args.run_id)
    _print_version(staging.snapshot())


def _restore_all(spark: SparkSession, args: Namespace) -> None:
    """Restore every registered plan, with the same result as restoring them sequentially."""
    staged = Store(spark, args.staging).snapshot()
    target = Store(spark, args.target)
    _print_version(
        restore_all_plans(
            _load_registry(spark, args),
            staged,
            target,
            args.run_id,
            args.require_backup,
        )
    )


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Delete one plan's users, along with their memberships and task history, without loading any rows."""
    _print_version(
        purge_plan(
            _load_registry(spark, args),
            Store(spark, args.store),
            args.plan,
            run_id=args.run_id,
        )
    )


def _show_purge_costs(spark: SparkSession, args: Namespace) -> None:
    """Show how many files and rows each plan's purge would drop or copy, most expensive first."""
    costs_df = purge_costs(
        _load_registry(spark, args), Store(spark, args.store).snapshot()
    )
    _show(costs_df.orderBy("rows_copied", ascending=False))


def _cluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster rows into separate files per plan to minimize the data rewritten by later purges and restores."""
    cluster_fn = recluster if args.incremental else cluster_by_plan
    _print_version(cluster_fn(_load_registry(spark, args), Store(spark, args.store)))


def _show_history(spark: SparkSession, args: Namespace) -> None:
    """List the versions of a store."""
    for snapshot in upkeep.history(Store(spark, args.store)):
        _print_version(snapshot)


def _undo(spark: SparkSession, args: Namespace) -> None:
    """Roll back the latest version of a store."""
    _print_version(Store(spark, args.store).undo(args.version))


def _revert(spark: SparkSession, args: Namespace) -> None:
    """Revert an earlier purge or restore, preserving later changes."""
    _print_version(
        revert(
            _load_registry(spark, args),
            Store(spark, args.store),
            args.version,
            args.require_free_ids,
        )
    )


def _show_changes(spark: SparkSession, args: Namespace) -> None:
    """Show the rows deleted or inserted by a version, or by all versions after --since up to and including it."""
    store = Store(spark, args.store)
    versions = args.version - 1 if args.since is None else args.since, args.version
    if unknown_versions := [
        version for version in versions if not 0 <= version <= store.latest_version()
    ]:
        raise ValueError(f"{args.store} has no version {unknown_versions[0]}")
    _write_or_show(build_change_feed(*map(store.snapshot, versions)), args.output)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a store's tables to plain Parquet folders for readers that do not support versioned stores."""
    for table, df in Store(spark, args.store).snapshot(args.version).items():
        df.write.parquet(f"{args.output}/{table}")


def _register_tables(spark: SparkSession, args: Namespace) -> None:
    """Register a live store's tables in the catalog, where they stay in sync with later commits and rollbacks."""
    store = Store(spark, args.store)
    _print_version(
        store.name_tables({table: args.prefix + table for table in store.snapshot()})
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that streaming jobs have written to a store."""
    _print_version(upkeep.compact(Store(spark, args.store)))


def _list_obsolete_files(spark: SparkSession, args: Namespace) -> None:
    """List the folders and files used only by a store's old versions or abandoned jobs. Nothing is deleted."""
    store = Store(spark, args.store)
    min_age = timedelta(days=args.abandoned_days)
    for path in upkeep.find_obsolete_folders(
        store, args.keep, min_age
    ) + upkeep.find_obsolete_files(store, args.keep):
        print(path)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in audit, report or dry run on a data directory."""
    query = discover_queries()[args.name]
    cli_options = {"plan_id": args.plan, "match": args.match}
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported_options := options.keys() - signature(query).parameters.keys():
        raise ValueError(
            f"{args.name} takes no {' or '.join(sorted(unsupported_options))}"
        )
    _write_or_show(query(spark, args.data_dir, **options), args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tenantferry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=getdoc(handler), description=getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_store_command(
        name: str, handler: Callable, tables: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("store", help="root folder of the store")
        for table in tables:
            subparser.add_argument(f"--{table.replace('_', '-')}", metavar="PARQUET")
        return subparser

    def add_registry_args(subparser: ArgumentParser, **stores: bool) -> ArgumentParser:
        subparser.add_argument(
            "--registry",
            required=True,
            metavar="PARQUET",
            help="table of planid and sourceedb",
        )
        for store, required in {"staging": False, **stores}.items():
            subparser.add_argument(f"--{store}", required=required, metavar="STORE")
        subparser.add_argument(
            "--match",
            default="ci",
            help="ci (default), exact, or a collation such as CI_AS",
        )
        subparser.add_argument(
            "--tenant-pattern",
            default=TENANT_PATTERN,
            help="LIKE pattern of movable tenants",
        )
        subparser.add_argument(
            "--key-prefix",
            default=KEY_PREFIX,
            help="the database that routing keys name first",
        )
        return subparser

    def add_run_id_arg(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument(
            "--run-id",
            help="a name under which the run can be restarted and takes effect once",
        )
        return subparser

    def add_job_command(name: str, handler: Callable, **stores: bool) -> ArgumentParser:
        subparser = add_run_id_arg(
            add_registry_args(add_command(name, handler), staging=True, **stores)
        )
        if "target" in stores:
            help_text = "purge a plan even if its backup is missing or partial"
            subparser.add_argument(
                "--allow-missing-backup",
                dest="require_backup",
                action="store_false",
                help=help_text,
            )
        return subparser

    add_store_command("init-live", _init_live, schemas.LIVE_TABLES)
    add_store_command("init-staging", _init_staging, schemas.ACCOUNT_TABLES)
    migrate_parser = add_job_command("migrate", _migrate, source=False, target=False)
    migrate_parser.add_argument("plan", type=int)
    migrate_parser.add_argument(
        "is_backup",
        type=int,
        help="1 backs up from --source; any other value restores to --target",
    )
    staging_tables = [schemas.STAGING + table for table in schemas.ACCOUNT_TABLES]
    migrate_parser.add_argument(
        "--staging-tables",
        nargs=3,
        default=staging_tables,
        metavar=schemas.ACCOUNT_TABLES,
    )
    backup_all_parser = add_job_command("backup-all", _backup_all, source=True)
    backup_all_parser.add_argument(
        "--incremental", action="store_true", help="merge only what changed"
    )
    add_job_command("restore-all", _restore_all, target=True)
    add_run_id_arg(add_registry_args(add_store_command("purge", _purge))).add_argument(
        "plan", type=int
    )
    add_registry_args(add_store_command("purge-costs", _show_purge_costs))
    cluster_parser = add_registry_args(add_store_command("cluster", _cluster))
    cluster_parser.add_argument(
        "--incremental", action="store_true", help="copy only the files that are mixed"
    )
    add_store_command("history", _show_history)
    add_store_command("undo", _undo).add_argument("version", type=int)
    revert_parser = add_registry_args(add_store_command("revert", _revert))
    revert_parser.add_argument("version", type=int)
    help_text = "bring rows back even if others have their ids by now"
    revert_parser.add_argument(
        "--allow-taken-ids",
        dest="require_free_ids",
        action="store_false",
        help=help_text,
    )
    changes_parser = add_store_command("changes", _show_changes)
    changes_parser.add_argument("version", type=int)
    changes_parser.add_argument("--since", type=int, help="default: the version before")
    changes_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows to this new folder instead of showing some",
    )
    export_parser = add_store_command("export", _export)
    export_parser.add_argument("output", help="a new folder")
    export_parser.add_argument("--version", type=int, help="default: the latest")
    add_store_command("name", _register_tables).add_argument(
        "prefix", help="what precedes each table's name, such as accounts."
    )
    add_store_command("compact", _compact)
    obsolete_parser = add_store_command("obsolete", _list_obsolete_files)
    obsolete_parser.add_argument(
        "--keep", type=int, default=2, help="versions to keep readable"
    )
    obsolete_parser.add_argument(
        "--abandoned-days",
        type=float,
        default=7,
        help="age at which an unpublished write is listed",
    )

    query_names = list(discover_queries())
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=query_names, metavar="name", help=", ".join(query_names)
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--plan", type=int, help="for queries about one plan (default 1)"
    )
    query_parser.add_argument(
        "--match", help="for queries that can compare names in several ways"
    )
    query_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows to this new folder instead of showing some",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. On errors the user can fix, exit with a message instead of a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tenantferry").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except (
        ConcurrentChangeError,
        FileExistsError,
        FileNotFoundError,
        MissingBackupError,
        ValueError,
    ) as error:
        raise SystemExit(f"tenantferry: {error}") from error
