"""Product popularity trends over time.

The log is pre-aggregated to counts per product and day or week. This reduces a hot product to one
row per period, which avoids skew in downstream joins and windows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from cartpulse.functions.text import tokenize_name
from cartpulse.functions.times import DAY, utc_day_start, seconds_between
from cartpulse.operators.catalog import filter_to_catalog, with_product_name
from cartpulse.operators.popularity import (
    SECTION_SIZE,
    get_cumulative_top_products,
    count_by_product,
    count_by_product_and_day,
    popularity_order,
    count_by_product_and_week,
)
from cartpulse.operators.ranking import get_top_k_per_group, with_rank
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import materialize

# Each tier with its exclusive upper bound on the percentage of events from higher-ranked products.
_TIER_LIMITS = (("A", 80), ("B", 95))
_LAST_TIER = "C"


def _product_days() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy(unix_date("event_day"))


def get_top_products_by_day(
    log: DataFrame, products: DataFrame, k: int = SECTION_SIZE
) -> DataFrame:
    """Return the top ``k`` catalog products per day, with their share of that day's events."""
    counts = filter_to_catalog(count_by_product_and_day(log), products)
    daily_totals = counts.groupBy("event_day").agg(
        F.sum("event_count").alias("day_total")
    )
    top_products = get_top_k_per_group(
        counts, ["event_day"], popularity_order(), k
    ).join(daily_totals, "event_day")
    day_share = (col("event_count") / col("day_total")).alias("day_share")
    return with_product_name(top_products, products).select(
        "event_day", "rank", "product_id", "name", "event_count", day_share
    )


@job
def daily_trending(
    spark: SparkSession, data_dir: str, k: int = SECTION_SIZE
) -> DataFrame:
    """Return the most popular catalog products for each day."""
    shop = ShopData(spark, data_dir)
    return get_top_products_by_day(shop.tracking_log, shop.products, k)


def get_end_of_day_trending(
    log: DataFrame, products: DataFrame, k: int = SECTION_SIZE
) -> DataFrame:
    """Return the all-time top ``k`` as of the end of each day with catalog product events."""
    counts = filter_to_catalog(count_by_product_and_day(log), products)
    return with_product_name(
        get_cumulative_top_products(counts, "event_day", k), products
    ).select(
        col("as_of").alias("event_day"), "rank", "product_id", "name", "total_count"
    )


@job
def trending_history(
    spark: SparkSession, data_dir: str, k: int = SECTION_SIZE
) -> DataFrame:
    """Reconstruct end-of-day snapshots of the all-time trending section."""
    shop = ShopData(spark, data_dir)
    return get_end_of_day_trending(shop.tracking_log, shop.products, k)


def compute_demand_series(log: DataFrame) -> DataFrame:
    """Compute daily, trailing seven-day and cumulative event counts per product and active day."""
    event_count = col("event_count")
    return count_by_product_and_day(log).select(
        "product_id",
        "event_day",
        event_count.alias("day_count"),
        F.sum(event_count)
        .over(_product_days().rangeBetween(-6, 0))
        .alias("week_count"),
        F.sum(event_count).over(_product_days()).alias("total_count"),
    )


@job
def rolling_week_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily demand series per product, with trailing seven-day and cumulative counts."""
    return compute_demand_series(ShopData(spark, data_dir).tracking_log)


def get_weekly_top_movers(
    log: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return each week's top ``k`` catalog products by week-over-week increase and by decrease.

    Each count is emitted for both its own week and the next, so products with events in only one
    of the two are included. A week is reported only if it and the previous week both have events.
    """
    counts = filter_to_catalog(count_by_product_and_week(log), products)
    event_count = col("event_count")
    zero = lit(0).cast("long")

    def build_entry(week: Column, current: Column, previous: Column) -> Column:
        return struct(
            week.alias("week_start"), current.alias("now"), previous.alias("before")
        )

    entries = counts.select(
        "product_id",
        inline(
            array(
                build_entry(col("week_start"), event_count, zero),
                build_entry(date_add("week_start", 7), zero, event_count),
            )
        ),
    )
    aggregates = [
        F.sum("now").alias("event_count"),
        F.sum("before").alias("previous_count"),
    ]
    weekly_totals = entries.groupBy("week_start").agg(*aggregates)
    comparable_weeks = weekly_totals.where(
        (event_count > 0) & (col("previous_count") > 0)
    )

    change = event_count - col("previous_count")
    changes = (
        entries.groupBy("week_start", "product_id").agg(*aggregates).where(change != 0)
    )
    changes = changes.withColumns(
        {"change": change, "direction": when(change > 0, "up").otherwise("down")}
    )
    sort_order = [F.abs("change").desc(), "product_id"]
    top_movers = get_top_k_per_group(
        changes, ["week_start", "direction"], sort_order, k
    )
    return top_movers.join(comparable_weeks.select("week_start"), "week_start").select(
        "week_start",
        "direction",
        "rank",
        "product_id",
        "event_count",
        "previous_count",
        "change",
    )


@job
def weekly_trend_movers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the catalog products with the largest week-over-week gains and losses in events."""
    shop = ShopData(spark, data_dir)
    return get_weekly_top_movers(shop.tracking_log, shop.products, k)


def compute_decayed_scores(
    log: DataFrame, products: DataFrame, as_of: Column, half_life_days: float = 7.0
) -> DataFrame:
    """Score each catalog product by its events up to ``as_of``, with exponential time decay."""
    age_in_half_lives = seconds_between("event_time", as_of) / (half_life_days * DAY)
    scores = (
        log.where(col("event_time") <= as_of)
        .groupBy("product_id")
        .agg(
            count("*").alias("event_count"),
            F.sum(F.pow(0.5, age_in_half_lives)).alias("score"),
        )
    )
    return with_product_name(scores, products).select(
        "product_id", "name", "event_count", "score"
    )


@job
def decayed_popularity(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 1, 13),
    half_life_days: float = 7.0,
) -> DataFrame:
    """Compute time-decayed popularity scores, weighting recent events more than older ones."""
    shop = ShopData(spark, data_dir)
    return compute_decayed_scores(
        shop.tracking_log, shop.products, utc_day_start(as_of), half_life_days
    )


def detect_demand_spikes(
    log: DataFrame, min_events: int = 10, min_ratio: float = 3.0
) -> DataFrame:
    """Find days when a product's event count reached ``min_ratio`` times its prior seven-day mean.

    A day is evaluated only if the shop had events on all seven prior days, which avoids false
    positives at the start of the log and after an outage.
    """
    counts = materialize(count_by_product_and_day(log)).withColumnRenamed(
        "event_count", "day_count"
    )
    next_seven_days = sequence(date_add("event_day", 1), date_add("event_day", 7))
    eligible_days = (
        counts.select("event_day")
        .distinct()
        .select(explode(next_seven_days).alias("event_day"))
        .groupBy("event_day")
        .count()
        .where(col("count") == 7)
    )
    day_count = col("day_count")
    prior_count = col("prior_count")
    prior_week_total = F.sum(day_count).over(_product_days().rangeBetween(-7, -1))
    candidate_spikes = counts.withColumn(
        "prior_count", coalesce(prior_week_total, lit(0))
    ).where((day_count >= min_events) & (7 * day_count >= min_ratio * prior_count))
    return candidate_spikes.join(eligible_days, "event_day", "left_semi").select(
        "product_id",
        "event_day",
        day_count,
        prior_count,
        try_divide(7 * day_count, prior_count).alias("ratio"),
    )


@job
def demand_spikes(
    spark: SparkSession, data_dir: str, min_events: int = 10, min_ratio: float = 3.0
) -> DataFrame:
    """Detect spikes in each product's daily event count relative to the previous seven days."""
    return detect_demand_spikes(
        ShopData(spark, data_dir).tracking_log, min_events, min_ratio
    )


def get_top_terms_by_week(
    log: DataFrame, products: DataFrame, k: int = 20
) -> DataFrame:
    """Return each week's top ``k`` product name terms by event count."""
    term_counts = (
        with_product_name(count_by_product_and_week(log), products)
        .withColumn("term", explode(tokenize_name("name")))
        .groupBy("week_start", "term")
        .agg(
            F.sum("event_count").alias("event_count"), count("*").alias("product_count")
        )
    )
    top_terms = get_top_k_per_group(
        term_counts, ["week_start"], [desc("event_count"), "term"], k
    )
    return top_terms.select(
        "week_start", "rank", "term", "event_count", "product_count"
    )


@job
def trending_name_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return each week's most popular product name terms, such as colours, fabrics and garments."""
    shop = ShopData(spark, data_dir)
    return get_top_terms_by_week(shop.tracking_log, shop.products, k)


def assign_catalog_tiers(log: DataFrame, products: DataFrame) -> DataFrame:
    """Return every catalog product with its rank, cumulative share of events and ABC tier."""
    counts = products.select("product_id").join(
        count_by_product(log), "product_id", "left"
    )
    ranked = with_rank(
        counts.fillna({"event_count": 0}), popularity_order(), {"so_far": "event_count"}
    )
    ranked = ranked.withColumn("total", ranked.agg(F.sum("event_count")).scalar())

    event_count = col("event_count")
    cumulative_count = col("so_far")
    total = col("total")
    tier = when(event_count == 0, _LAST_TIER)
    for tier_name, limit_percent in _TIER_LIMITS:
        tier = tier.when(
            100 * (cumulative_count - event_count) < limit_percent * total, tier_name
        )
    return ranked.select(
        "product_id",
        "rank",
        event_count,
        try_divide(cumulative_count, total).alias("cumulative_share"),
        tier.otherwise(_LAST_TIER).alias("tier"),
    )


@job
def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the catalog into head, middle and long tail by cumulative share of events."""
    shop = ShopData(spark, data_dir)
    return assign_catalog_tiers(shop.tracking_log, shop.products)
