"""Approximate audience sizes and price percentiles from fixed-size, mergeable sketches per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from cartpulse.functions.text import normalize_email
from cartpulse.functions.times import utc_day, utc_week
from cartpulse.operators.catalog import filter_to_catalog
from cartpulse.operators.events import filter_not_null, is_addition
from cartpulse.operators.joins import lookup
from cartpulse.operators.popularity import count_by_product, popularity_order
from cartpulse.operators.ranking import get_top_k
from cartpulse.registry import job
from cartpulse.sources.folders import KeyedTable
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import materialize, resolve_output_folder

DAILY_AUDIENCES_SCHEMA = "event_day date, event_count bigint, shoppers binary"

# A HyperLogLog sketch with 2 ** n buckets has a standard error of about 1.04 / sqrt(2 ** n).
_PRODUCT_SKETCH_LG_K = 13
_SUMMARY_SKETCH_LG_K = 16

_PERCENTILES = (25, 50, 75, 95)
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def audience_sketch(lg_k: int) -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of distinct shoppers."""
    # Sketches ignore empty strings, so hash the email to count an empty one as a shopper too.
    email_hash = when(isnotnull("email"), xxhash64(normalize_email()))
    return hll_sketch_agg(email_hash, lg_k)


def estimate_product_reach(log: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct shopper count for each product."""
    estimated_users = hll_sketch_estimate(audience_sketch(_PRODUCT_SKETCH_LG_K))
    return (
        filter_not_null(log, "product_id")
        .groupBy("product_id")
        .agg(count("*").alias("event_count"), estimated_users.alias("estimated_users"))
    )


@job
def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shoppers per product, alongside its raw event count."""
    return estimate_product_reach(ShopData(spark, data_dir).tracking_log)


def daily_audiences(log: DataFrame) -> DataFrame:
    """Summarize signed-in activity per day as an event count and a sketch of distinct shoppers."""
    return (
        filter_not_null(log, "email", "event_time")
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(
            count("*").alias("event_count"),
            audience_sketch(_SUMMARY_SKETCH_LG_K).alias("shoppers"),
        )
    )


def estimate_active_shoppers(
    summaries: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate active shoppers in trailing calendar-day windows ending on each summarized day."""
    day_offset = col("age")
    exploded = summaries.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_sizes) - 1)))
    )

    def estimate_window_users(window_days: int) -> Column:
        merged = hll_union_agg(when(day_offset < window_days, col("shoppers")))
        return hll_sketch_estimate(merged).alias(f"users_{window_days}d")

    daily_estimates = exploded.groupBy(
        date_add("event_day", day_offset).alias("event_day")
    ).agg(
        F.max(when(day_offset == 0, col("event_count"))).alias("event_count"),
        *map(estimate_window_users, window_sizes),
    )
    return filter_not_null(daily_estimates, "event_count")


@job
def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate rolling daily, weekly and monthly active shoppers from persisted daily sketches."""
    path = f"{resolve_output_folder(spark, output_dir)}/daily_audiences"
    summaries = KeyedTable(spark, path, DAILY_AUDIENCES_SCHEMA, ["event_day"])
    summaries.upsert(daily_audiences(ShopData(spark, data_dir).tracking_log))
    return estimate_active_shoppers(summaries.read())


def estimate_weekly_price_percentiles(log: DataFrame, products: DataFrame) -> DataFrame:
    """Return the count and approximate price percentiles of cart additions per week."""
    additions = filter_not_null(log.where(is_addition()), "event_time").select(
        "product_id", utc_week("event_time").alias("week_start")
    )
    with_prices = lookup(
        additions, products.select("product_id", "price"), "product_id"
    )
    quantiles = percentile_approx(
        "price", [p / 100 for p in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return with_prices.groupBy("week_start").agg(
        count("*").alias("add_count"),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(_PERCENTILES)
        ),
    )


@job
def approx_cart_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly price quantiles for products added to the cart."""
    shop = ShopData(spark, data_dir)
    return estimate_weekly_price_percentiles(shop.tracking_log, shop.products)


def estimate_audience_overlaps(
    log: DataFrame, products: DataFrame, k: int = 20
) -> DataFrame:
    """Estimate audience union and intersection sizes for pairs of the top ``k`` catalog products.

    Only the ``k`` sketches are compared, which avoids a self-join on shopper-level rows.
    """
    top_k = get_top_k(
        filter_to_catalog(count_by_product(log), products), popularity_order(), k
    )
    sketches = materialize(
        log.join(broadcast(top_k.select("product_id", "rank")), "product_id")
        .groupBy("rank", "product_id")
        .agg(audience_sketch(_SUMMARY_SKETCH_LG_K).alias("audience"))
    )
    preceding_ranks = explode(sequence(lit(1), col("own_rank") - 1))
    pairs = (
        sketches.toDF("own_rank", "one", "one_audience")
        .where(col("own_rank") > 1)
        .withColumn("rank", preceding_ranks)
        .join(sketches.toDF("rank", "other", "other_audience"), "rank")
    )
    left_size = hll_sketch_estimate("one_audience")
    right_size = hll_sketch_estimate("other_audience")
    union_size = hll_sketch_estimate(hll_union("one_audience", "other_audience"))
    return pairs.select(
        least("one", "other").alias("product_a"),
        greatest("one", "other").alias("product_b"),
        union_size.alias("either_users"),
        greatest(
            lit(0),
            least(
                left_size + right_size - union_size, left_size, right_size, union_size
            ),
        ).alias("both_users"),
    )


@job
def approx_audience_overlap(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Estimate pairwise audience overlap between the most popular products."""
    shop = ShopData(spark, data_dir)
    return estimate_audience_overlaps(shop.tracking_log, shop.products, k)
