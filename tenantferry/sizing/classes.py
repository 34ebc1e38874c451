"""Cluster tenants into size classes, so that a trial migration can sample one from each class."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    count,
    log1p,
    posexplode,
    struct,
    var_pop,
)

from tenantferry.operators.counts import count_by
from tenantferry.operators.joins import adaptive_join, lookup_join
from tenantferry.sources.scratch import freeze

# Initialization mode for each k-means attempt. Only the first uses k-means||, which can produce too few centroids.
_INIT_MODES = ("k-means||", *["random"] * 9)


def assign_size_classes(
    sizes: DataFrame, measures: list[str], n_classes: int = 4
) -> DataFrame:
    """Add a ``size_class`` column using k-means on ln(1 + size), numbering classes in ascending order of size.

    Tenants with identical sizes are clustered as one weighted point. The result has fewer than ``n_classes`` classes
    only if there are fewer distinct points.
    """
    sizes = freeze(sizes)
    points = freeze(count_by(sizes, *measures, into="weight"))
    if points.count() <= n_classes:
        clustered = points.withColumn("cluster", struct(*measures))
    else:
        total_sum_squares = sizes.agg(
            count("*") * sum(var_pop(log1p(measure)) for measure in measures)
        ).first()[0]
        clustered = _fit_kmeans(points, measures, n_classes, total_sum_squares)
    log_size = sum(log1p(measure) for measure in measures)
    cluster_means = clustered.groupBy("cluster").agg(
        (F.sum(log_size * col("weight")) / F.sum("weight")).alias("mean")
    )
    ranked = cluster_means.agg(
        array_sort(collect_list(struct("mean", "cluster"))).alias("classes")
    )
    class_labels = ranked.select(posexplode("classes.cluster")).selectExpr(
        "col AS cluster", "pos + 1 AS size_class"
    )
    point_classes = adaptive_join(clustered, class_labels, cluster="cluster").select(
        *measures, "size_class"
    )
    return lookup_join(
        sizes, point_classes, **{measure: measure for measure in measures}
    )


def _fit_kmeans(
    points: DataFrame, measures: list[str], n_classes: int, total_sum_squares: float
) -> DataFrame:
    """Fit k-means with restarts and return the points with their cluster assignments.

    Uses the first model with no empty clusters and a training cost of at most half of ``total_sum_squares``, falling
    back to the lowest-cost model with no empty clusters.
    """
    features = points.withColumn(
        "features", array_to_vector(array(*map(log1p, measures)))
    )
    kmeans = KMeans(
        k=n_classes, maxIter=100, tol=1e-3, weightCol="weight", predictionCol="cluster"
    )
    models = []
    for seed, init_mode in enumerate(_INIT_MODES):
        model = kmeans.setSeed(seed).setInitMode(init_mode).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_classes:
            models.append(model)
            if model.summary.trainingCost <= total_sum_squares / 2:
                break
    if not models:
        raise RuntimeError(
            f"k-means left a class empty in each of {len(_INIT_MODES)} runs"
        )
    return min(models, key=lambda model: model.summary.trainingCost).transform(features)
