"""Activity by day and action, with exact distinct counts at every subtotal level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnull,
    lit,
    zeroifnull,
)

from cartpulse.functions.times import utc_day
from cartpulse.operators.events import filter_signed_in
from cartpulse.operators.joins import SkewedKey
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData

_CUBE_DIMENSIONS = ("event_day", "action")
# Labels for the cube's grouping sets, indexed by grouping id.
_GROUPING_LEVELS = ["day_action", "day", "action", "total"]
_COUNT_COLUMNS = ("event_count", "anonymous_count", "user_count", "product_count")


def build_activity_cube(log: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate events, shoppers, products and catalog value by day and action, with subtotals.

    A single cube with two distinct counts would expand every log row into twelve. Instead, the log
    is pre-aggregated by product and by shopper, and each result is cubed separately.
    """
    events = log.withColumn("event_day", utc_day("event_time"))

    def aggregate_cube(df: DataFrame, *measures: Column) -> DataFrame:
        level = lit(_GROUPING_LEVELS)[grouping_id().cast("int")]
        return df.cube(*_CUBE_DIMENSIONS).agg(level.alias("level"), *measures)

    product_counts = events.groupBy(*_CUBE_DIMENSIONS, "product_id").agg(
        count("*").alias("events"), count_if(isnull("email")).alias("anonymous")
    )
    prices = products.select("product_id", "price")
    product_cube = aggregate_cube(
        SkewedKey(log, "product_id").lookup(product_counts, prices, "left"),
        F.sum("events").alias("event_count"),
        F.sum("anonymous").alias("anonymous_count"),
        count_distinct("product_id").alias("product_count"),
        F.sum(col("events") * col("price")).alias("catalog_value"),
    )
    shopper_cube = aggregate_cube(
        filter_signed_in(events).select(*_CUBE_DIMENSIONS, "email").distinct(),
        count_distinct("email").alias("user_count"),
    )
    return (
        product_cube.unionByName(shopper_cube, allowMissingColumns=True)
        .groupBy("level", *_CUBE_DIMENSIONS)
        .agg(
            *(zeroifnull(F.max(name)).alias(name) for name in _COUNT_COLUMNS),
            zeroifnull(F.max("catalog_value"))
            .cast("decimal(20,2)")
            .alias("catalog_value"),
        )
    )


@job
def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events, shoppers, products and catalog value by day and action for a dashboard."""
    shop = ShopData(spark, data_dir)
    return build_activity_cube(shop.tracking_log, shop.products)
