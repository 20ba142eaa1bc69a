"""Cluster hourly bars into four market regimes by trend and turbulence.

Uses k-means initialized from the four quadrants around the overall mean. Spark ML's estimator
does not accept initial centroids, and this initialization makes the result deterministic and never
worse than the quadrants themselves. Each iteration is one aggregation that returns four rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    hypot,
    lit,
    stddev_pop,
    struct,
)

from wickline.cluster import materialize
from wickline.functions import moments
from wickline.functions.times import DAY
from wickline.functions.windows import sma
from wickline.operators.instants import select_positive_closes
from wickline.operators.slices import cut, slice_window, unslice
from wickline.operators.trailing import MOMENTS, TrailingAggregate, with_trailing
from wickline.schema import CLOSE, HOURLY, PAIR, TIME

NUM_REGIMES = 4
FEATURE_COLUMNS = ("trend_ratio", "turbulence")

# Standardized points within this distance of a centroid differ from it only by rounding error.
_DISTANCE_TOLERANCE = 1e-9

_Centroid = tuple[float, float]


def market_regimes(hourly: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute ``trend_ratio``, ``turbulence`` and a ``regime`` from 0 to 3 per deduplicated bar.

    The trend is the 1-day mean close divided by the 3-day mean, and turbulence is the 3-day standard
    deviation divided by the 3-day mean. Both are standardized for clustering, which stops once the
    fraction of bars closer to another regime's centroid than to their own is at most ``tolerance``.
    """
    features = materialize(_compute_features(hourly))
    feature_stats = features.agg(
        *[struct(avg(c), stddev_pop(c)) for c in FEATURE_COLUMNS]
    ).first()
    scaled = features.withColumns(
        {
            axis: (col(feature) - (mean or 0.0)) / (stddev or 1.0)
            for axis, feature, (mean, stddev) in zip(
                ("_x", "_y"), FEATURE_COLUMNS, feature_stats
            )
        }
    )
    regime = (col("_x") > 0).cast("int") * 2 + (col("_y") > 0).cast("int")
    centroids, _ = _update_centroids(scaled, regime, regime)
    while centroids:
        centroids, regime = _reseed_empty_clusters(scaled, centroids, regime)
        nearest = _nearest_centroid(centroids)
        new_centroids, reassigned_fraction = _update_centroids(scaled, nearest, regime)
        if reassigned_fraction <= tolerance:
            break
        centroids, regime = new_centroids, nearest
    return scaled.select(PAIR, TIME, *FEATURE_COLUMNS, regime.alias("regime"))


def _compute_features(hourly: DataFrame) -> DataFrame:
    windowed = (
        cut(select_positive_closes(hourly), HOURLY, 3 * DAY)
        .withColumn("_short", sma(slice_window(HOURLY).rangeBetween(-DAY, 0)))
        .transform(
            with_trailing, HOURLY, {"_long": TrailingAggregate(MOMENTS, CLOSE, 3 * DAY)}
        )
    )
    numerators = [col("_short"), moments.sample_stddev("_long")]
    ratios = [
        (value / col("_long.mean")).alias(name)
        for value, name in zip(numerators, FEATURE_COLUMNS)
    ]
    return unslice(windowed).filter(col("_long.n") > 1).select(PAIR, TIME, *ratios)


def _centroid_distances(centroids: dict[int, _Centroid]) -> dict[int, Column]:
    return {
        regime: hypot(col("_x") - x, col("_y") - y)
        for regime, (x, y) in centroids.items()
    }


def _nearest_centroid(centroids: dict[int, _Centroid]) -> Column:
    candidates = [
        struct(distance.alias("distance"), lit(regime).alias("regime"))
        for regime, distance in _centroid_distances(centroids).items()
    ]
    return array_min(array(*candidates))["regime"]


def _update_centroids(
    points: DataFrame, regime: Column, previous_regime: Column
) -> tuple[dict[int, _Centroid], float]:
    """Return each regime's centroid and the fraction of points that were reassigned."""
    cluster_stats = (
        points.groupBy(regime.alias("regime"))
        .agg(avg("_x"), avg("_y"), count("*"), count_if(regime != previous_regime))
        .collect()
    )
    reassigned, total = (sum(row[index] for row in cluster_stats) for index in (4, 3))
    return {row[0]: (row[1], row[2]) for row in cluster_stats}, reassigned / max(
        total, 1
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: dict[int, _Centroid], regime: Column
) -> tuple[dict[int, _Centroid], Column]:
    """Reseed each empty cluster at the point furthest from its nearest centroid."""
    while empty_ids := [
        cluster_id for cluster_id in range(NUM_REGIMES) if cluster_id not in centroids
    ]:
        nearest_distance = array_min(array(*_centroid_distances(centroids).values()))
        max_distance, x, y = points.agg(
            F.max(struct(nearest_distance, "_x", "_y"))
        ).first()[0]
        if max_distance < _DISTANCE_TOLERANCE:
            break
        regime = _nearest_centroid(centroids | {empty_ids[0]: (x, y)})
        centroids, _ = _update_centroids(points, regime, regime)
    return centroids, regime
