"""Streaming backups of users, memberships or registry entries to staging. Run only one per staging store."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenantferry.functions.matching import Matching
from tenantferry.operators.rows import (
    filter_sentinel,
    project_columns,
    union_with_label,
    union_all,
)
from tenantferry.plans.backup import to_staging_rows
from tenantferry.plans.scope import (
    PlanKeys,
    Registry,
    get_covered_user_names,
    covered_users,
)
from tenantferry.sources.scratch import freeze
from tenantferry.sources.store import Change, Snapshot, Store
from tenantferry.sources.tables import Tables
from tenantferry.streaming.buckets import BucketLayout
from tenantferry.streaming.sink import AVAILABLE_NOW, Trigger, stream_into

# The join key a backup uses to select rows from each source table.
_JOIN_KEY_BY_TABLE = {
    "users": "dbswitch",
    "memberships": "username",
    "groups": "objname",
}


def _register_new_keys(
    keys: PlanKeys,
    table: str,
    snapshot: Snapshot,
    change: Change,
    buckets: BucketLayout,
) -> PlanKeys:
    """Return the keys not seen in earlier batches and append them to the state table ``table``."""
    seen_keys_df = buckets.rows_near(snapshot, table, keys.keys, "key")
    new_keys = (keys if seen_keys_df is None else keys.without(seen_keys_df)).frozen()
    buckets.append(change, table, new_keys.keys, "key")
    return new_keys


def stream_backup_users(
    registry: Registry,
    users: DataFrame,
    staging: Store,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stage each incoming user for every plan that covers it."""
    scope = registry.scope().frozen()

    def process_batch(batch_df: DataFrame, snapshot: Snapshot, change: Change) -> None:
        change.append("users", to_staging_rows(covered_users(scope, batch_df)))

    return stream_into(staging, users, checkpoint, process_batch, trigger)


def stream_backup_memberships(
    registry: Registry,
    users: DataFrame,
    memberships: DataFrame,
    staging: Store,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    buckets: BucketLayout = BucketLayout(256),
) -> StreamingQuery:
    """Stage each membership once per plan, as soon as both it and a covered user with that username have arrived.

    Each batch joins its memberships with all usernames seen so far, and its new usernames with earlier memberships.
    Every membership is retained in state, since a user with the same name may still arrive for another plan. Both
    state tables are partitioned by ``buckets``, and a batch reads only the buckets that its usernames hash to.
    """
    scope = registry.scope().frozen()
    payload_df = project_columns(filter_sentinel(memberships).dropna(subset="username"))
    combined_stream = union_with_label(
        {"users": users.select("objname", "dbswitch"), "memberships": payload_df}
    )

    def process_batch(batch_df: DataFrame, snapshot: Snapshot, change: Change) -> None:
        new_memberships_df = batch_df.filter("table_name = 'memberships'").select(
            *payload_df.columns
        )
        username_key = scope.match.key("username")
        names = get_covered_user_names(scope, batch_df.filter("table_name = 'users'"))
        new_names = _register_new_keys(
            names, "reached_names", snapshot, change, buckets
        )
        staged_dfs = [new_names.rows_of(new_memberships_df, "username")]
        if (
            seen_names_df := buckets.rows_near(
                snapshot, "reached_names", new_memberships_df, username_key
            )
        ) is not None:
            staged_dfs.append(
                replace(names, keys=seen_names_df).rows_of(
                    new_memberships_df, "username"
                )
            )
        if (
            seen_memberships_df := buckets.rows_near(
                snapshot, "seen_memberships", new_names.keys, "key"
            )
        ) is not None:
            staged_dfs.append(new_names.rows_of(seen_memberships_df, "username"))
        change.append("memberships", union_all(*staged_dfs))
        buckets.append(change, "seen_memberships", new_memberships_df, username_key)

    return stream_into(staging, combined_stream, checkpoint, process_batch, trigger)


def _get_or_create_bucketed_copy(
    source: Tables, match: Matching, root: str, buckets: BucketLayout
) -> Snapshot:
    """Return a bucketed copy of the source, created when the stream first starts and reused on restarts."""
    store = Store(source["users"].sparkSession, root)
    with suppress(FileExistsError):
        Store.create(store.spark, root, {})
    change = store.begin("copy of the source", run_id="first start")
    for table, join_key in _JOIN_KEY_BY_TABLE.items():
        buckets.append(change, table, source[table], match.key(join_key))
    return change.publish()


def stream_registry_backup(
    registry: Registry,
    source: Tables,
    staging: Store,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    buckets: BucketLayout = BucketLayout(256),
) -> StreamingQuery:
    """Extend each plan's backup incrementally as tenants are added. ``registry.entries`` must be a stream.

    Each table is joined only on keys that are new to the plan, so a row reachable from several tenants is staged
    once. On the first start, the source is snapshotted into ``buckets`` in the checkpoint directory, and a batch
    reads only the buckets that its new keys hash to. Like the source, this copy contains password digests.
    """
    bucketed_source = _get_or_create_bucketed_copy(
        source, registry.match, f"{checkpoint}/bucketed_source", buckets
    )

    def process_batch(
        entries_df: DataFrame, snapshot: Snapshot, change: Change
    ) -> None:
        def stage_new_rows(table: str, keys: PlanKeys, state_table: str) -> DataFrame:
            new_keys = _register_new_keys(keys, state_table, snapshot, change, buckets)
            matched_df = freeze(
                new_keys.rows_of(
                    buckets.rows_near(bucketed_source, table, new_keys.keys, "key"),
                    _JOIN_KEY_BY_TABLE[table],
                )
            )
            change.append(table, to_staging_rows(matched_df))
            return matched_df

        scope = replace(registry, entries=entries_df).scope()
        users = stage_new_rows("users", scope, "reached_tenants")
        memberships = stage_new_rows(
            "memberships", scope.keys_in(users, "objname"), "reached_names"
        )
        stage_new_rows(
            "groups", scope.keys_in(memberships, "groupname"), "reached_groups"
        )

    return stream_into(staging, registry.entries, checkpoint, process_batch, trigger)
