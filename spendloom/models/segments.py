"""K-means clustering of ad accounts into peer segments.

MLlib's k-means initialization depends on partitioning and may leave a cluster empty. This implementation samples by
hashing the points and uses exact sums, so results are deterministic. Each iteration is a single aggregation, and only
per-cluster totals are collected to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    ln,
    shiftrightunsigned,
    xxhash64,
)

from spendloom.functions.measures import safe_divide, sum_columns
from spendloom.functions.presets import DateRange
from spendloom.operators.coverage import ACCOUNT_KEY
from spendloom.primitives.scratch import stage

Centroid = tuple[float, float]

# Stop iterating when at most this fraction of accounts would be reassigned to another cluster.
_CONVERGENCE_THRESHOLD = 0.01

_COORDINATE_TYPE = "decimal(18,12)"


def cluster_accounts(
    metrics: DataFrame, date_range: DateRange, num_segments: int = 4
) -> DataFrame:
    """Cluster accounts with positive spend, clicks and impressions by log cost per click and log click-through rate.

    Segments are numbered by ascending cost per click. None is empty unless there are fewer distinct points than segments.
    """
    points = stage(
        metrics.where(date_range.holds("metric_date"))
        .groupBy(*ACCOUNT_KEY)
        .agg(*sum_columns(["spend", "clicks", "impressions"]))
        .where("spend > 0 AND clicks > 0 AND impressions > 0")
        .select(
            *ACCOUNT_KEY,
            safe_divide("spend", "clicks").alias("cost_per_click"),
            safe_divide("clicks", "impressions").alias("ctr")
        )
        .withColumns(
            {
                "x": ln("cost_per_click").cast(_COORDINATE_TYPE),
                "y": ln("ctr").cast(_COORDINATE_TYPE),
            }
        )
    )
    centroids = _fit_centroids(points, num_segments)
    return points.withColumn("segment", _nearest_centroid_index(centroids)).drop(
        "x", "y"
    )


def _fit_centroids(points: DataFrame, num_segments: int) -> list[Centroid]:
    centroids = _seed_centroids(points, [], num_segments)
    previous_centroids = []
    while centroids:
        reassigned = _nearest_centroid_index(centroids) != _nearest_centroid_index(
            previous_centroids
        )
        clusters = (
            points.groupBy(_nearest_centroid_index(centroids).alias("segment"))
            .agg(
                count("*").alias("size"),
                count_if(reassigned).alias("moved"),
                *sum_columns("xy")
            )
            .collect()
        )
        if previous_centroids and sum(
            row.moved for row in clusters
        ) <= _CONVERGENCE_THRESHOLD * sum(row.size for row in clusters):
            return previous_centroids
        means = sorted(
            (float(row.x / row.size), float(row.y / row.size)) for row in clusters
        )
        if len(means) == len(centroids):
            centroids, previous_centroids = means, centroids
        else:
            centroids = _seed_centroids(points, means, len(centroids))
            previous_centroids = []
    return centroids


def _seed_centroids(
    points: DataFrame, centroids: list[Centroid], num_segments: int
) -> list[Centroid]:
    """Add centroids using k-means++: sample points weighted by squared distance to the nearest centroid."""
    uniform = (shiftrightunsigned(xxhash64("x", "y"), 12) + 0.5) / 2**52
    while len(centroids) < num_segments:
        distance = array_min(_squared_distances(centroids)) if centroids else lit(1.0)
        sampled = (
            points.where(distance > 0)
            .orderBy(-ln(uniform) / distance, "x", "y")
            .select("x", "y")
            .first()
        )
        if sampled is None:
            break
        centroids = sorted([*centroids, (float(sampled.x), float(sampled.y))])
    return centroids


def _squared_distances(centroids: list[Centroid]) -> Column:
    return array(*((col("x") - x) ** 2 + (col("y") - y) ** 2 for x, y in centroids))


def _nearest_centroid_index(centroids: list[Centroid]) -> Column:
    if not centroids:
        return lit(0)
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")
