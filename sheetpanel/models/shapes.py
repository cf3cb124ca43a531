"""Similarity search and clustering of regions across publishers, using size-normalized mortality curves."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from sheetpanel.keys import REGION_KEY
from sheetpanel.operators.neighbours import find_nearest_neighbours
from sheetpanel.presets import CURRENT_YEAR, PUBLISHED_WEEKS
from sheetpanel.session import materialize

MAX_INITIALIZATIONS = 4
MIN_CLUSTER_SHARE = 0.01


def build_wave_curves(
    counts: DataFrame, year: int = CURRENT_YEAR, num_weeks: int = PUBLISHED_WEEKS
) -> DataFrame:
    """Compute total `deaths` and a `curve` of weekly shares for regions with counts for all weeks 1 to `num_weeks`."""
    return (
        counts.filter((col("year") == str(year)) & col("week").between(1, num_weeks))
        .groupBy(*REGION_KEY)
        .agg(
            F.sum("deaths").alias("total"),
            sort_array(collect_list(struct("week", "deaths"))).alias("series"),
        )
        .filter((size("series") == num_weeks) & (col("total") > 0))
        .select(
            *REGION_KEY,
            col("total").alias("deaths"),
            transform("series.deaths", lambda count: count / col("total")).alias(
                "curve"
            ),
        )
    )


def find_similar_regions(curves: DataFrame, k: int = 5) -> DataFrame:
    """Find each region's `k` approximate nearest neighbours by Euclidean distance, excluding itself."""
    points = curves.select(
        struct(*REGION_KEY).alias("id"), col("curve").alias("vector")
    )
    neighbour_cols = (
        col(f"other.{column}").alias(f"other_{column}") for column in REGION_KEY
    )
    return find_nearest_neighbours(points, k).select(
        "id.*", "place", *neighbour_cols, "distance"
    )


def cluster_curves(curves: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each region a k-means `cluster` and compute the `distance` from its curve to the cluster centroid."""
    curves = materialize(curves.withColumn("features", array_to_vector(col("curve"))))
    first_row = curves.select("curve").first()
    if first_row is None:
        return curves.select(
            *REGION_KEY, "deaths", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )

    clustered = _fit_clusters(curves, num_clusters).transform(curves)
    mean_curve = array(
        *(avg(col("curve")[index]) for index in range(len(first_row.curve)))
    )
    centroids = broadcast(
        clustered.groupBy("cluster").agg(mean_curve.alias("mean_curve"))
    )
    squared_diffs = zip_with(
        "curve", "mean_curve", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster").select(
        *REGION_KEY, "deaths", "cluster", distance.alias("distance")
    )


def _fit_clusters(curves: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means and return the best model, restarting with a new seed only if a cluster has just a few outliers."""
    # Each initialization step finds at least one new curve, so no cluster is missed when few curves are distinct.
    estimator = KMeans(
        predictionCol="cluster", k=num_clusters, initSteps=num_clusters, maxIter=100
    )
    models = []
    for seed in range(MAX_INITIALIZATIONS):
        models.append(estimator.setSeed(seed).fit(curves))
        sizes = models[-1].summary.clusterSizes
        if min(sizes) > MIN_CLUSTER_SHARE * sum(sizes):
            break
    return min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
