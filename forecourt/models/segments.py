"""Cluster dealers by advertising, portal usage, traffic and billing using k-means."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.features.snapshots import add_recent_metrics
from forecourt.session import checkpoint
from forecourt.sources.tables import Tables

METRICS = ("ads", "visits", "hits", "billed")

# Convergence tolerance, in standard deviations: training stops when no centroid moves further than this.
TOLERANCE = 0.005
MAX_ITERATIONS = 100

Point = Sequence[float]


def segment_dealers(tables: Tables, as_of: date, num_segments: int = 5) -> DataFrame:
    """Return each current dealer's recent metrics and ``segment``, numbered from least to most active.

    Metrics are log-transformed and standardized so that they have equal weight and distances reflect ratios.
    """
    current_df = (
        tables["dealer_master"].filter(F.isnull("cancel_date")).select("dealer_id")
    )
    dealers_df = checkpoint(
        add_recent_metrics(current_df, tables, as_of).select("dealer_id", *METRICS)
    )
    scaled_features = _standardize_features(dealers_df)
    if scaled_features is None:
        return dealers_df.withColumn("segment", F.lit(1))
    points_df = dealers_df.withColumn("point", scaled_features)
    centroids = sorted(_fit_centroids(points_df, num_segments), key=sum)
    return points_df.select(
        "dealer_id",
        *METRICS,
        _find_nearest_centroid(centroids)["number"].alias("segment"),
    )


def _standardize_features(dealers_df: DataFrame) -> Column | None:
    """Build an array of standardized log metrics, dropping constant ones. Return None if all are constant."""
    log_exprs = [f"log1p(greatest({name}, 0))" for name in METRICS]
    stats = dealers_df.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in log_exprs)
    ).first()
    scaled_exprs = [
        f"({x} - {mean!r}D) / {stddev!r}D"
        for x, (mean, stddev, has_variance) in zip(log_exprs, stats)
        if has_variance
    ]
    return F.expr(f"array({', '.join(scaled_exprs)})") if scaled_exprs else None


def _fit_centroids(points_df: DataFrame, wanted: int) -> list[Point]:
    """Fit centroids for ``wanted`` non-empty clusters, or fewer if there are too few distinct points."""
    kmeans = KMeans(k=wanted, seed=0, tol=TOLERANCE, maxIter=MAX_ITERATIONS)
    model = kmeans.fit(points_df.select(array_to_vector("point").alias("features")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        # With many duplicate points, k-means can leave a cluster empty. Reseed it with the point farthest from its centroid.
        farthest_per_cluster = (
            points_df.select(
                "point", _find_nearest_centroid(centroids).alias("nearest")
            )
            .groupBy("nearest.number")
            .agg(F.max(F.struct("nearest.distance", "point")).alias("farthest"))
            .collect()
        )
        centroids = [centroids[row.number - 1] for row in farthest_per_cluster]
        distance, point = max(row.farthest for row in farthest_per_cluster)
        if len(centroids) == wanted or distance < 1e-20:
            return centroids
        centroids.append(point)


def _find_nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct with the squared ``distance`` and 1-based ``number`` of the centroid nearest to ``point``."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids, start=1):
        distance_sql = " + ".join(
            f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centroid)
        )
        candidates.append(f"struct({distance_sql} AS distance, {cluster_id} AS number)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")
