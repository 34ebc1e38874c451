"""Nearest-neighbor search over entity features (``trait``) that avoids all-pairs joins on frequent features.

The search iterates from rare features to frequent ones. Each iteration scores the pairs that share a rare feature,
then drops those features. Candidates with identical remaining features differ only in total weight, so they are
deduplicated to the one with the lowest total. This can reduce a feature's frequency from a million entities to a
handful. A left entity is pruned once its remaining features cannot reach its current best score.

Entities with few remaining features skip pairwise comparison. Among the candidates that contain a feature subset, the
one with the lowest total weight scores highest on it, so an entity looks up one candidate for each of its subsets.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log1p,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tenantferry.operators.joins import adaptive_join
from tenantferry.session import run_in_parallel
from tenantferry.sources.scratch import IterationCheckpoint, freeze, materialize_result

# Weights are fixed-point integers with this scale, so their sums do not depend on row order.
_WEIGHT_SCALE = 1 << 16
_FIRST_QUOTA, _QUOTA_GROWTH = 16, 8
# Maximum feature count for subset enumeration. Larger entities are compared pairwise until they are within the limit.
_MAX_SUBSET_FEATURES = 8


def find_shared_features(
    pairs: DataFrame, left: DataFrame, right: DataFrame, left_is_smaller: Column
) -> DataFrame:
    """Return one row per pair and shared feature. Probes with the smaller entity's features to limit join fan-out."""

    def probe_features(
        pairs_df: DataFrame, probe_df: DataFrame, lookup_df: DataFrame
    ) -> DataFrame:
        probe_id = probe_df.columns[0]
        lookup_id = lookup_df.columns[0]
        expanded_df = adaptive_join(probe_df, pairs_df, **{probe_id: probe_id})
        join_keys = {lookup_id: lookup_id, "trait": "trait"}
        return adaptive_join(
            expanded_df, lookup_df.select(*join_keys), "left_semi", **join_keys
        )

    left_smaller_df = pairs.filter(left_is_smaller)
    right_smaller_df = pairs.filter(~left_is_smaller)
    return probe_features(left_smaller_df, left, right).unionByName(
        probe_features(right_smaller_df, right, left)
    )


def _holders(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the right entities per feature, keeping features found on both sides or in multiple right entities."""
    features_df = left.selectExpr("trait", "false AS is_held").union(
        right.selectExpr("trait", "true")
    )
    agg_exprs = (
        "count_if(is_held) AS n_holders",
        "min(is_held) < max(is_held) AS is_shared",
    )
    return freeze(
        features_df.groupBy("trait")
        .agg(*map(expr, agg_exprs))
        .filter("is_shared OR n_holders > 1")
    )


def _add_feature_weights(
    traits: DataFrame, holders: DataFrame, n_entities: int
) -> DataFrame:
    """Return the features found on both sides, with their ``weight`` and the entity's total over all its features."""
    id_column = traits.columns[0]
    idf = log1p(n_entities / coalesce("n_holders", lit(1)))
    weighted_df = adaptive_join(traits, holders, "left", trait="trait").withColumn(
        "weight", ceil(_WEIGHT_SCALE * idf**2)
    )
    totals_df = weighted_df.groupBy(id_column).agg(
        F.sum("weight").alias(id_column.replace("_id", "_total"))
    )
    return freeze(
        adaptive_join(
            weighted_df.filter("is_shared").drop("is_shared"),
            totals_df,
            **{id_column: id_column},
        )
    )


def _merge_rare_feature_matches(
    best: DataFrame | None, asking: DataFrame, held: DataFrame, quota: int
) -> DataFrame:
    """Score all pairs that share a feature with frequency at most ``quota``, and return the updated best matches."""
    is_rare = col("n_holders") <= quota
    pair_columns = ["left_id", "right_id", "left_total", "right_total", "n_tied"]
    joined_df = adaptive_join(
        asking.filter(is_rare),
        held.filter(is_rare).drop("weight", "n_holders"),
        trait="trait",
    )
    pairs_df = freeze(
        joined_df.groupBy(pair_columns).agg(F.sum("weight").alias("weight"))
    )
    frequent_dfs = (
        df.filter(~is_rare).select(id_column, "trait", "weight")
        for df, id_column in zip((asking, held), pair_columns)
    )
    shared_df = find_shared_features(
        pairs_df.drop("weight"), *frequent_dfs, expr("left_total <= right_total")
    ).drop("trait")
    similarity = expr("2 * sum(weight) / (left_total + right_total) AS likeness")
    scored_df = (
        pairs_df.unionByName(shared_df)
        .groupBy(pair_columns)
        .agg(similarity)
        .drop("left_total", "right_total")
    )
    return _select_best_matches(
        scored_df if best is None else scored_df.unionByName(best)
    )


def _select_best_matches(scored_df: DataFrame) -> DataFrame:
    by_score = scored_df.groupBy("left_id", "likeness")
    by_score = by_score.agg(
        F.min("right_id").alias("right_id"), F.sum("n_tied").alias("n_tied")
    )
    best_df = by_score.groupBy("left_id").agg(
        F.max(struct("likeness", "right_id", "n_tied")).alias("match")
    )
    return best_df.select("left_id", "match.*")


def _get_ids_with_few_features(traits: DataFrame, condition: str = "true") -> DataFrame:
    """Return the ids of entities with at most ``_MAX_SUBSET_FEATURES`` features that meet an aggregate ``condition``."""
    is_eligible = expr(
        f"count(*) <= {_MAX_SUBSET_FEATURES} AND {condition} AS is_wanted"
    )
    return freeze(
        traits.groupBy(traits.columns[0])
        .agg(is_eligible)
        .filter("is_wanted")
        .drop("is_wanted")
    )


def _explode_feature_subsets(
    traits: DataFrame, ids: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per non-empty feature subset (``combination``) of each given entity, with its ``weight``."""
    id_column = traits.columns[0]
    entities = adaptive_join(
        traits, ids, "left_semi", **{id_column: id_column}
    ).groupBy(id_column, *extra_columns)
    entities = entities.agg(
        sort_array(collect_list(struct("trait", "weight"))).alias("traits")
    )
    masks_df = entities.withColumn(
        "mask", expr("explode(sequence(1, shiftleft(1, size(traits)) - 1))")
    )
    subsets_df = masks_df.withColumn(
        "chosen", expr("filter(traits, (one, place) -> getbit(mask, place) = 1)")
    )
    weight_expr = "aggregate(chosen, 0L, (total, one) -> total + one.weight) AS weight"
    return subsets_df.selectExpr(
        id_column, *extra_columns, "chosen.trait AS combination", weight_expr
    )


def _get_min_weight_entities(entities: DataFrame, key: str) -> DataFrame:
    """Return the right entity with the lowest total weight per ``key``, and the tie count. The lowest id wins ties."""
    by_weight = entities.groupBy(key, "right_total")
    by_weight = by_weight.agg(
        F.min("right_id").alias("right_id"), F.sum("n_tied").alias("n_tied")
    )
    min_weight_df = by_weight.groupBy(key).agg(
        F.min(struct("right_total", "right_id", "n_tied")).alias("one")
    )
    return min_weight_df.select(key, "one.*")


def _merge_subset_matches(
    best: DataFrame, asked: DataFrame, offered: DataFrame
) -> DataFrame:
    """Match each subset in ``asked`` to its lowest-weight candidate in ``offered``; return the updated best matches.

    A candidate that shares more than the subset is underestimated here, but it, or a better one, scores higher on the
    full set of shared features. The top score is therefore exact, and no entity is counted twice among its ties.
    """
    joined_df = adaptive_join(
        asked,
        _get_min_weight_entities(offered, "combination"),
        combination="combination",
    )
    scored_df = joined_df.selectExpr(
        "left_id",
        "2 * weight / (left_total + right_total) AS likeness",
        "right_id",
        "n_tied",
    )
    return _select_best_matches(scored_df.unionByName(best))


def _explode_blocking_keys(
    traits: DataFrame, ids: DataFrame, their_lanes: list[int], other_lanes: list[int]
) -> DataFrame:
    """Replicate each feature per block (``lane``) of its entity, so features only match within the same block."""
    id_column = traits.columns[0]
    flagged_df = adaptive_join(
        traits, ids.withColumn("is_listed", lit(True)), "left", **{id_column: id_column}
    )
    block = explode(
        when(col("is_listed"), lit(their_lanes)).otherwise(lit(other_lanes))
    )
    return (
        flagged_df.withColumn("lane", block)
        .withColumn("trait", struct("trait", "lane"))
        .select(traits.columns)
    )


def _filter_unresolved(asking: DataFrame, best: DataFrame) -> DataFrame:
    upper_bound = expr(
        "2 * sum(weight) / (left_total + greatest(sum(weight), min(least_total))) AS reach"
    )
    bounds_df = adaptive_join(
        asking.groupBy("left_id", "left_total").agg(upper_bound),
        best,
        "left",
        left_id="left_id",
    )
    unresolved_ids = bounds_df.filter("reach >= ifnull(likeness, 0)").select("left_id")
    return adaptive_join(asking, unresolved_ids, "left_semi", left_id="left_id")


def _deduplicate_candidates(held: DataFrame, asking: DataFrame) -> DataFrame:
    """Restrict ``held`` to the features still in ``asking``, then keep the lowest-weight candidate per feature set."""
    held = adaptive_join(
        held, asking.select("trait").distinct(), "left_semi", trait="trait"
    )
    digest = array(*(bit_xor(xxhash64(lit(seed), "trait")) for seed in range(2))).alias(
        "digest"
    )
    min_weight_df = _get_min_weight_entities(
        held.groupBy("right_id", "right_total", "n_tied").agg(digest), "digest"
    )
    return adaptive_join(
        held.drop("n_tied"),
        min_weight_df.select("right_id", "n_tied"),
        right_id="right_id",
    )


def _recompute_feature_frequencies(
    asking: DataFrame, held: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Refresh feature frequencies on both sides. ``asking`` also gets the minimum ``right_total`` per feature."""
    agg_exprs = count("*").alias("n_holders"), F.min("right_total").alias("least_total")
    frequencies_df = freeze(held.groupBy("trait").agg(*agg_exprs))
    return (
        adaptive_join(
            asking.drop("n_holders", "least_total"), frequencies_df, trait="trait"
        ),
        adaptive_join(held, frequencies_df.drop("least_total"), trait="trait"),
    )


def find_most_similar(
    left: DataFrame, right: DataFrame, initial_max_frequency: int = _FIRST_QUOTA
) -> DataFrame:
    """Return the closest ``right_id``, its score (``likeness``) and ``n_tied`` per left entity with a shared feature.

    ``left`` must have distinct ``(left_id, trait)`` rows and ``right`` distinct ``(right_id, trait)`` rows. A feature
    found in h of the n right entities has weight ``log(1 + n / h) ** 2``, with h = 1 if it is found in none. The score
    is the weighted Dice coefficient: twice the shared weight divided by the total weight of both entities. Among the
    ``n_tied`` top-scoring entities, the lowest id is returned.

    The result equals that of an all-pairs comparison. The first iteration joins on features with frequency at most
    ``initial_max_frequency``, which affects only performance. Cost is linear in the input as long as entities have
    few frequent features. An entity with more than eight is compared with every candidate that could still be its
    best match, after deduplicating candidates with identical features.
    """
    spark = left.sparkSession

    def search() -> DataFrame:
        add_weights = partial(
            _add_feature_weights,
            holders=_holders(left, right),
            n_entities=right.select("right_id").distinct().count(),
        )
        sides = [
            left.withColumn("least_total", lit(0)),
            right.withColumn("n_tied", lit(1).cast("long")),
        ]
        query_df, candidate_df = run_in_parallel(spark, add_weights, sides)
        (
            best_df,
            max_frequency,
            (best_checkpoint, query_checkpoint, candidate_checkpoint),
        ) = (
            None,
            initial_max_frequency,
            (IterationCheckpoint(spark) for _ in range(3)),
        )
        while True:
            best_df = best_checkpoint.fill(
                partial(
                    _merge_rare_feature_matches,
                    best_df,
                    query_df,
                    candidate_df,
                    max_frequency,
                )
            )
            query_df, candidate_df = (
                df.filter(col("n_holders") > max_frequency).drop("n_holders")
                for df in (query_df, candidate_df)
            )
            query_df = query_checkpoint.fill(
                partial(_filter_unresolved, query_df, best_df)
            )
            if query_df.isEmpty():
                return best_df
            deduped_df = candidate_checkpoint.fill(
                partial(_deduplicate_candidates, candidate_df, query_df)
            )
            (query_df, candidate_df), max_frequency = (
                _recompute_feature_frequencies(query_df, deduped_df),
                max_frequency * _QUOTA_GROWTH,
            )
            # Pairwise comparison is cheaper for an entity with fewer candidates than feature subsets.
            left_ids = _get_ids_with_few_features(
                query_df, "sum(n_holders) >= pow(2, count(*))"
            )
            if left_ids.isEmpty():
                continue
            right_ids = _get_ids_with_few_features(deduped_df)
            query_subsets = _explode_feature_subsets(query_df, left_ids, "left_total")
            candidate_subsets = _explode_feature_subsets(
                deduped_df, right_ids, "right_total", "n_tied"
            )
            best_df = best_checkpoint.fill(
                partial(
                    _merge_subset_matches, best_df, query_subsets, candidate_subsets
                )
            )
            # Assign the entities just compared to different blocks, so only the remaining pairs are joined.
            deduped_df = candidate_checkpoint.fill(
                partial(_explode_blocking_keys, deduped_df, right_ids, [0], [0, 1])
            )
            query_df, candidate_df = _recompute_feature_frequencies(
                _explode_blocking_keys(query_df, left_ids, [1], [0]), deduped_df
            )
            query_df = query_checkpoint.fill(
                partial(_filter_unresolved, query_df, best_df)
            )

    return materialize_result(spark, search)
