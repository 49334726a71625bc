"""Cluster customers into four segments by spending frequency and amount.

Uses k-means initialised from the four quadrants (low or high frequency, low or high spend). Unlike
random initialisation, this is deterministic and can only improve on the quadrant split.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.totals import filter_spending_days
from daytally.sources.scratch import materialize

NUM_SEGMENTS = 4

# K-means has converged once at most this fraction of customers would be reassigned.
CONVERGENCE_THRESHOLD = 0.005

Point = tuple[float, float]


def segment_customers(serving: DataFrame) -> DataFrame:
    """Return ``active_days``, ``mean_day`` and ``segment`` (0 to 3) for each customer.

    Both features are log-transformed and standardised before distances are computed.
    """
    customers = materialize(
        filter_spending_days(serving)
        .groupBy("customer_id")
        .agg(F.count("*").alias("active_days"), F.avg("daily_total").alias("mean_day"))
    )
    points = _standardise_features(
        customers, x=F.log("active_days"), y=F.log("mean_day")
    )
    segment = F.expr("2 * int(x > 0) + int(y > 0)")
    centroids, _ = _compute_centroids(points, segment, segment)
    # Terminates because each iteration lowers the sum of squared distances: no assignment repeats.
    while centroids:
        nearest = _nearest_centroid(centroids)["segment"]
        new_centroids, reassigned_fraction = _compute_centroids(
            points, nearest, segment
        )
        if reassigned_fraction > CONVERGENCE_THRESHOLD:
            segment, centroids = nearest, new_centroids
        elif len(centroids) < NUM_SEGMENTS and (
            outlier := _find_farthest_point(points, centroids)
        ):
            empty_segment = min(set(range(NUM_SEGMENTS)) - set(centroids))
            segment = _nearest_centroid({**centroids, empty_segment: outlier})[
                "segment"
            ]
            centroids, _ = _compute_centroids(points, segment, segment)
        else:
            break
    return points.select(*customers.columns, segment.alias("segment"))


def _standardise_features(df: DataFrame, **features: Column) -> DataFrame:
    moments = df.agg(
        *[F.struct(F.avg(v), F.stddev_pop(v)) for v in features.values()]
    ).first()
    return df.withColumns(
        {
            name: (value - mean) / stddev if stddev else F.lit(0.0)
            for (name, value), (mean, stddev) in zip(features.items(), moments)
        }
    )


def _nearest_centroid(centroids: Mapping[int, Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``segment``."""
    candidates = [
        f"struct(pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2) AS distance, {segment} AS segment)"
        for segment, (x, y) in centroids.items()
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _compute_centroids(
    points: DataFrame, segment: Column, previous: Column
) -> tuple[dict[int, Point], float]:
    """Return each segment's centroid and the fraction of points reassigned since ``previous``."""
    rows = (
        points.withColumns({"segment": segment, "previous": previous})
        .groupBy("segment")
        .agg(
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.count("*").alias("points"),
            F.count_if(F.col("segment") != F.col("previous")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in rows) / max(
        sum(row.points for row in rows), 1
    )
    return {row.segment: (row.x, row.y) for row in rows}, reassigned_fraction


def _find_farthest_point(
    points: DataFrame, centroids: Mapping[int, Point]
) -> Point | None:
    """Return the farthest point, to reseed an empty segment, or None if all lie on a centroid."""
    distance = _nearest_centroid(centroids)["distance"]
    candidates = points.where(distance > 1e-18).orderBy(distance.desc(), "x", "y")
    return candidates.select("x", "y").first()
