"""Shopper behaviour: sessionization, conversion, attribution, retention and burst detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    isnotnull,
    struct,
    try_divide,
    when,
)

from cartpulse.functions.times import MINUTE, seconds_between, utc_week
from cartpulse.operators.catalog import with_product_name
from cartpulse.operators.events import (
    VIEW,
    filter_signed_in,
    is_addition,
    is_purchase,
    filter_by_actions,
)
from cartpulse.operators.joins import SkewedKey, lookup
from cartpulse.operators.timelines import (
    aggregate_with_nearest_match,
    summarize_sessions,
    compute_trailing_counts,
)
from cartpulse.plans.history import filter_cart_events
from cartpulse.registry import job
from cartpulse.session import estimate_task_count
from cartpulse.sources.shop import ShopData

# A session ends when the inactivity gap exceeds this threshold.
SESSION_GAP_SECONDS = 30 * MINUTE


def session_aggregates() -> list[Column]:
    """Return the session aggregations shared by the batch and streaming jobs."""
    return [
        F.max("event_time").alias("session_end"),
        count("*").alias("event_count"),
        count_if(is_addition()).alias("add_count"),
        count_if(is_purchase()).alias("purchase_count"),
    ]


def sessionize_events(
    log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per signed-in session. A gap of exactly ``gap_seconds`` does not split it."""
    events = filter_signed_in(log, "event_time")
    aggregates = [
        *session_aggregates(),
        count_distinct("product_id").alias("product_count"),
    ]
    num_tasks = estimate_task_count(log.sparkSession, events.count())
    is_hot = SkewedKey(events, "email", num_tasks).is_hot
    sessions = summarize_sessions(events, gap_seconds, aggregates, is_hot, num_tasks)
    return sessions.select(
        "email",
        "session_start",
        "session_end",
        "event_count",
        "product_count",
        "add_count",
        "purchase_count",
    )


@job
def shopping_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each shopper's events by inactivity gap (more than 30 minutes by default)."""
    return sessionize_events(ShopData(spark, data_dir).tracking_log, gap_seconds)


def compute_conversion_by_product(log: DataFrame, products: DataFrame) -> DataFrame:
    """Count the shoppers who added each catalog product and those who bought it then or later."""
    event_time = col("event_time")
    journeys = (
        filter_cart_events(log)
        .groupBy("product_id", "email")
        .agg(
            F.min(when(is_addition(), event_time)).alias("first_added"),
            F.max(when(is_purchase(), event_time)).alias("last_bought"),
        )
        .where(isnotnull("first_added"))
    )
    counts = journeys.groupBy("product_id").agg(
        count("*").alias("adder_count"),
        count_if(col("last_bought") >= col("first_added")).alias("buyer_count"),
    )
    conversion_rate = (col("buyer_count") / col("adder_count")).alias("conversion_rate")
    return with_product_name(counts, products).select(
        "product_id", "name", "adder_count", "buyer_count", conversion_rate
    )


@job
def cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cart-to-purchase conversion rate for each catalog product."""
    shop = ShopData(spark, data_dir)
    return compute_conversion_by_product(shop.tracking_log, shop.products)


def compute_weekly_funnel(log: DataFrame) -> DataFrame:
    """Compute the ordered view, add-to-cart and purchase funnel by week of first view.

    Each shopper-product pair counts once, and subsequent steps may occur in any later week.
    """
    events = filter_signed_in(log, "product_id", "event_time")
    key_columns = ["email", "product_id"]
    event_time = col("event_time")
    first_views = (
        filter_by_actions(events, [VIEW])
        .groupBy(*key_columns)
        .agg(F.min(event_time).alias("viewed_at"))
    )
    journeys = (
        lookup(events, first_views, key_columns)
        .where(event_time >= col("viewed_at"))
        .groupBy(*key_columns, utc_week("viewed_at").alias("week_start"))
        .agg(
            F.min(when(is_addition(), event_time)).alias("first_added"),
            F.max(when(is_purchase(), event_time)).alias("last_bought"),
        )
    )
    weekly_counts = journeys.groupBy("week_start").agg(
        count("*").alias("viewed_count"),
        count("first_added").alias("added_count"),
        count_if(col("last_bought") >= col("first_added")).alias("bought_count"),
    )
    return weekly_counts.withColumns(
        {
            "add_rate": col("added_count") / col("viewed_count"),
            "buy_rate": try_divide("bought_count", "added_count"),
        }
    )


@job
def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly funnel drop-off from product view to add-to-cart to purchase."""
    return compute_weekly_funnel(ShopData(spark, data_dir).tracking_log)


def attribute_purchases(log: DataFrame) -> DataFrame:
    """Match each purchase to the latest cart addition at or before it, by shopper and product."""
    events = filter_cart_events(log)
    key_columns = ["email", "product_id"]
    aggregates = [
        bool_or(is_addition()).alias("added"),
        count_if(is_purchase()).alias("purchase_count"),
    ]
    is_hot = SkewedKey(events, key_columns).is_hot
    matched = aggregate_with_nearest_match(
        events, key_columns, aggregates, col("added"), is_hot
    )
    return matched.where(col("purchase_count") > 0).select(
        *key_columns,
        col("event_time").alias("purchased_at"),
        "purchase_count",
        col("nearest_time").alias("added_at"),
        floor(seconds_between("nearest_time", "event_time")).alias("seconds_in_cart"),
    )


@job
def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the preceding cart addition and compute the time in cart."""
    return attribute_purchases(ShopData(spark, data_dir).tracking_log)


def compute_cohort_retention(log: DataFrame) -> DataFrame:
    """Group shoppers into cohorts by first active week and compute their weekly retention.

    Both windows have at most one row per calendar week in each partition, regardless of shopper
    activity or cohort size.
    """
    shopper_weeks = filter_signed_in(log, "event_time").select(
        "email", utc_week("event_time").alias("week")
    )
    cohort_week = F.min("week").over(Window.partitionBy("email"))
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    active_counts = (
        shopper_weeks.distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("active_count"))
    )
    # Every shopper is active in their first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_count").over(Window.partitionBy("cohort_week"))
    return active_counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_count") / cohort_size}
    )


@job
def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly shopper retention, with cohorts defined by first active week."""
    return compute_cohort_retention(ShopData(spark, data_dir).tracking_log)


def find_burst_peaks(log: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Return each shopper's peak event count in a sliding window and when it was first reached."""
    trailing_counts = compute_trailing_counts(
        filter_signed_in(log, "event_time"), "email", seconds
    )
    peak = F.min(struct((-col("trailing_count")).alias("negated"), "event_time"))
    return trailing_counts.groupBy("email").agg(
        (-peak["negated"]).alias("peak_count"),
        peak["event_time"].alias("peak_time"),
        F.sum("event_count").alias("event_count"),
    )


@job
def click_burst_users(
    spark: SparkSession, data_dir: str, seconds: int = MINUTE, min_events: int = 10
) -> DataFrame:
    """Find shoppers whose event bursts could push products into the trending list."""
    peaks = find_burst_peaks(ShopData(spark, data_dir).tracking_log, seconds)
    return peaks.where(col("peak_count") >= min_events)
