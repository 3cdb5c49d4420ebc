"""Segments shoppers by cart addition count, purchase count and recency."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    expm1,
    lit,
    log1p,
    stddev_pop,
)

from cartpulse.functions.times import utc_day_start, utc_day
from cartpulse.models.reports import publish_report
from cartpulse.operators.events import filter_signed_in, is_addition, is_purchase
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import materialize, materialize_with_metrics

_FEATURE_COLUMNS = ("add_count", "purchase_count", "days_idle")


def build_shopper_features(events: DataFrame, as_of: date) -> DataFrame:
    """Compute each shopper's additions, purchases and inactive days from events before ``as_of``."""
    return (
        filter_signed_in(events.where(col("event_time") < utc_day_start(as_of)))
        .groupBy("email")
        .agg(
            count_if(is_addition()).alias("add_count"),
            count_if(is_purchase()).alias("purchase_count"),
            datediff(lit(as_of), utc_day(F.max("event_time"))).alias("days_idle"),
        )
    )


def with_segment(features: DataFrame, k: int = 5, restarts: int = 3) -> DataFrame:
    """Add a ``segment`` column using k-means on the log-transformed, standardized features.

    Shoppers with identical features are fitted as one weighted point, which greatly shrinks the
    training set and makes restarts cheap. The model with the lowest training cost is used. Segments
    are numbered in ascending order of additions.
    """
    moments = {f"mean_{name}": avg(log1p(name)) for name in _FEATURE_COLUMNS}
    moments |= {f"spread_{name}": stddev_pop(log1p(name)) for name in _FEATURE_COLUMNS}
    features, stats = materialize_with_metrics(features, shoppers=count("*"), **moments)
    if stats["shoppers"] == 0:
        return features.withColumn("segment", lit(0))

    standardized = [
        (log1p(name) - stats[f"mean_{name}"]) / (stats[f"spread_{name}"] or 1.0)
        for name in _FEATURE_COLUMNS
    ]
    vector = array_to_vector(array(*standardized))
    points = materialize(features.groupBy(*_FEATURE_COLUMNS).count()).withColumn(
        "features", vector
    )
    models = (
        KMeans(k=k, weightCol="count", seed=seed).fit(points)
        for seed in range(restarts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = best_model.transform(features.withColumn("features", vector))
    return predictions.select(
        *features.columns, segment_ids[col("prediction")].alias("segment")
    )


def segment_report(shoppers: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, converted from log scale back to counts and days."""
    centroid_cols = [expm1(avg(log1p(name))).alias(name) for name in _FEATURE_COLUMNS]
    return shoppers.groupBy("segment").agg(count("*").alias("shoppers"), *centroid_cols)


@job
def shopper_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2025, 1, 13),
    k: int = 5,
) -> DataFrame:
    """Segment shoppers by cart addition count, purchase count and recency."""
    shoppers = with_segment(
        build_shopper_features(ShopData(spark, data_dir).tracking_log, as_of), k
    )
    publish_report(segment_report(shoppers), output_dir, "segment_centres")
    return shoppers
