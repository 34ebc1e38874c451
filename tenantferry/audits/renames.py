"""Detect staged groups that exist on the target under a different name, so that a restore does not duplicate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from tenantferry.functions.matching import FOLDED, Matching
from tenantferry.operators.counts import zero_if_null
from tenantferry.operators.joins import adaptive_join, lookup_join
from tenantferry.operators.rows import union_all, filter_non_null_plan
from tenantferry.operators.similarity import find_most_similar, find_shared_features
from tenantferry.schemas import GROUP_ATTRIBUTES
from tenantferry.session import run_in_parallel
from tenantferry.sources.scratch import freeze
from tenantferry.sources.tables import Tables

_MEMBER_FEATURE = "member"


def _extract_group_features(
    tables: Tables, match: Matching, group_names: DataFrame
) -> DataFrame:
    """Return distinct ``(id, trait)`` rows for ``group_names``: one feature per member and per non-empty attribute."""
    key_cols = group_names.columns
    named_groups = tables["groups"].withColumn("group_name", match.key("objname"))
    attributes = named_groups.select(
        *key_cols, *(col(name).cast("string") for name in GROUP_ATTRIBUTES)
    )
    members = tables["memberships"].withColumn("group_name", match.key("groupname"))
    features = union_all(
        attributes.unpivot(key_cols, GROUP_ATTRIBUTES, "kind", "value"),
        members.select(
            *key_cols,
            lit(_MEMBER_FEATURE).alias("kind"),
            col("username").alias("value"),
        ),
    ).withColumn("value", match.key("value"))
    filtered = lookup_join(
        features.filter("value <> ''"),
        group_names,
        "left_semi",
        **{name: name for name in key_cols},
    )
    return filtered.select(
        struct(*key_cols).alias("id"), concat_ws(":", "value", "kind").alias("trait")
    ).distinct()


def _feature_count_columns(prefix: str) -> list[Column]:
    is_member = col("trait").endswith(f":{_MEMBER_FEATURE}")
    return [
        count_if(is_member).alias(f"{prefix}_members"),
        count_if(~is_member).alias(f"{prefix}_attributes"),
    ]


def _find_closest_groups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the most similar target group for each staged group, with per-group and shared feature counts."""
    pairs = find_most_similar(left, right)
    pairs = adaptive_join(
        pairs,
        left.groupBy("left_id").agg(*_feature_count_columns("staged")),
        left_id="left_id",
    )
    pairs = freeze(
        adaptive_join(
            pairs,
            right.groupBy("right_id").agg(*_feature_count_columns("target")),
            right_id="right_id",
        )
    )
    shared_features = find_shared_features(
        pairs, left, right, expr("staged_members <= target_members")
    )
    return freeze(
        shared_features.groupBy(pairs.columns).agg(*_feature_count_columns("shared"))
    )


def _dice_similarity(kind: str) -> Column:
    """Return the Dice coefficient of two groups' features of this kind, or null if neither group has any."""
    return try_divide(
        2 * col(f"shared_{kind}"), col(f"staged_{kind}") + col(f"target_{kind}")
    )


def match_renamed_groups(
    staged: Tables, target: Tables, match: Matching = FOLDED, min_score: float = 0.5
) -> DataFrame:
    """Return a ``verdict`` and ``closest_name`` for each plan's staged group names that are missing from the target.

    The best match is the target group with the highest ``likeness``, a similarity that weights each shared member or
    attribute by its rarity on the target. The pair's ``score`` ignores rarity: two thirds ``attribute_overlap`` and one
    third ``member_overlap``, because members change between copies more than settings do.

    A pair matches if its likeness reaches ``min_score`` and no staged group in the plan is more similar to the target
    group, or if its score reaches ``min_score`` and the groups share a member or all features. A match is labelled
    ``renamed``, unless multiple target groups tie (``ambiguous``; the first by name is reported), or another staged
    group in the plan has the target group's name or is more similar to it (``lookalike``). A non-match is ``possible``
    if its score reaches ``min_score``, since the groups may only share a template, and ``new`` otherwise. The match
    columns are null if a group shares no features with any target group.
    """
    staged_names = filter_non_null_plan(staged["groups"]).select(
        "planid", *match.keys(group_name="objname")
    )
    staged_names = staged_names.dropna().distinct()
    target_names = target["groups"].select(*match.keys(group_name="objname")).distinct()
    missing = staged_names.join(target_names, "group_name", "left_anti").select(
        "planid", "group_name"
    )
    staged_features, target_features = run_in_parallel(
        missing.sparkSession,
        freeze,
        [
            _extract_group_features(staged, match, missing).toDF("left_id", "trait"),
            _extract_group_features(target, match, target_names).toDF(
                "right_id", "trait"
            ),
        ],
    )

    member_overlap = _dice_similarity("members")
    attribute_overlap = _dice_similarity("attributes")
    score = (
        2 * coalesce(attribute_overlap, member_overlap)
        + coalesce(member_overlap, attribute_overlap)
    ) / 3
    best_matches = _find_closest_groups(staged_features, target_features).select(
        "left_id.*",
        col("right_id.group_name").alias("closest_name"),
        F.round(score, 4).alias("score"),
        "shared_members",
        F.round(member_overlap, 4).alias("member_overlap"),
        F.round(attribute_overlap, 4).alias("attribute_overlap"),
        "likeness",
        "n_tied",
    )
    detail_cols = best_matches.drop(
        "planid", "group_name", "likeness", "n_tied"
    ).columns
    max_similarity = best_matches.groupBy("planid", "closest_name").agg(
        F.max("likeness").alias("strongest_claim")
    )
    best_matches = adaptive_join(
        best_matches, max_similarity, planid="planid", closest_name="closest_name"
    )
    staged_flags = staged_names.withColumn("also_staged", lit(True))
    best_matches = adaptive_join(
        best_matches, staged_flags, "left", planid="planid", group_name="closest_name"
    )

    has_better_match = col("likeness") < col("strongest_claim")
    meets_min_score = zero_if_null("score") >= min_score
    is_weighted_match = (zero_if_null("likeness") >= min_score) & ~has_better_match
    is_overlap_match = meets_min_score & expr("shared_members > 0 OR score = 1")
    match_verdict = when(col("n_tied") > 1, "ambiguous").when(
        col("also_staged") | has_better_match, "lookalike"
    )
    verdict = when(
        is_weighted_match | is_overlap_match, match_verdict.otherwise("renamed")
    ).when(meets_min_score, "possible")
    classified = missing.join(
        best_matches, ["planid", "group_name"], "left"
    ).withColumn("verdict", verdict.otherwise("new"))
    return classified.select(
        "planid",
        "group_name",
        "verdict",
        *detail_cols,
        F.round("likeness", 4).alias("likeness"),
    )
