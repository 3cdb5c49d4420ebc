"""Estimates the incremental purchases caused by placement in the trending section.

Trending products would sell well anyway, so other products are not a valid control group. The
estimate instead uses cutoff crossings: days on which a product enters or leaves the section. Its
share of total purchases just inside the section is compared with its own share just outside, which
controls for product appeal and seasonality.

Rank also depends on demand, which biases that comparison: upward if a rise persists, and downward
if the product enters just after a temporary spike. The comparison is therefore repeated at placebo
cutoffs further down the ranking, where a crossing changes nothing on the page, and the placebo
effect is divided out. This can lower or raise the estimate; both ratios are reported. The estimate
is still observational, and assumes that momentum is similar at those ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    exp,
    explode,
    inline,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from cartpulse.functions.times import utc_day
from cartpulse.operators.catalog import filter_to_catalog, with_product_name
from cartpulse.operators.events import filter_not_null, is_purchase
from cartpulse.operators.popularity import SECTION_SIZE, get_cumulative_top_products
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import materialize

# The placebo rank cutoffs, as multiples of the section size.
_PLACEBO_MULTIPLES = (2, 3, 4, 5, 6)
# The half-width of a 95% confidence interval, in standard errors.
_Z_95 = 1.96


def build_daily_rank_panel(
    events: DataFrame, products: DataFrame, max_rank: int
) -> DataFrame:
    """Build a daily panel of every product that was ever in the all-time top ``max_rank``.

    ``rank`` is the product's rank at the start of the day, or null outside the top ``max_rank``.
    The output size depends on ``max_rank`` and the date range, not on the size of the shop.
    """
    daily_counts = (
        filter_not_null(events, "product_id", "event_time")
        .groupBy("product_id", utc_day("event_time").alias("event_day"))
        .agg(
            count("*").alias("event_count"), count_if(is_purchase()).alias("purchases")
        )
    )
    daily_counts = materialize(filter_to_catalog(daily_counts, products))
    daily_totals = (
        daily_counts.groupBy("event_day")
        .agg(F.sum("purchases").alias("shop_purchases"))
        .where(col("shop_purchases") > 0)
        .withColumn("as_of", date_sub("event_day", 1))
    )
    ranks = materialize(
        get_cumulative_top_products(daily_counts, "event_day", max_rank, daily_totals)
    )
    days_with_ranks = daily_totals.join(ranks, "as_of", "left_semi")
    date_spine = days_with_ranks.agg(
        collect_list(struct(*daily_totals.columns))
    ).scalar()
    return (
        ranks.select("product_id")
        .distinct()
        .withColumn("days", date_spine)
        .select("product_id", inline("days"))
        .join(ranks, ["product_id", "as_of"], "left")
        .join(daily_counts, ["product_id", "event_day"], "left")
        .select("product_id", "event_day", "rank", "purchases", "shop_purchases")
        .fillna({"purchases": 0})
    )


def find_cutoff_crossings(panel: DataFrame, k: int, days_around: int) -> DataFrame:
    """Sum the purchases of a product and of all others on both sides of each cutoff crossing.

    ``line`` holds the rank cutoff. Each side covers up to ``days_around`` days, for as long as the
    product stays on that side of the cutoff.
    """
    cutoffs = [k, *(k * multiple for multiple in _PLACEBO_MULTIPLES)]
    rank = col("rank")
    cutoff = col("line")
    is_inside = col("inside")
    history_window = Window.partitionBy("product_id", "line").orderBy("event_day")
    runs = (
        panel.withColumn("line", explode(lit(cutoffs)))
        .withColumn("inside", coalesce(rank <= cutoff, lit(False)))
        .withColumn("crossed", is_inside != lag(is_inside).over(history_window))
        .withColumn("stay", count_if("crossed").over(history_window))
    )
    # ``stay`` numbers the runs of days on one side of a cutoff. Crossing n separates runs n - 1 and n.
    run_window = Window.partitionBy("product_id", "line", "stay")
    days_elapsed = datediff("event_day", F.min("event_day").over(run_window))
    days_left = datediff(F.max("event_day").over(run_window), "event_day")
    nearby_crossings = array(
        when(days_elapsed < days_around, col("stay")),
        when(days_left < days_around, col("stay") + 1),
    )
    own_purchases = col("purchases")
    other_purchases = col("shop_purchases") - col("purchases")
    return (
        runs.withColumn("near", nearby_crossings)
        .where((cutoff == k) | rank.isNull() | (rank > k))
        .withColumn("switch", explode(array_compact("near")))
        .groupBy("product_id", "line", "switch")
        .agg(
            F.sum(when(is_inside, own_purchases)).alias("own_inside"),
            F.sum(when(~is_inside, own_purchases)).alias("own_outside"),
            F.sum(when(is_inside, other_purchases)).alias("others_inside"),
            F.sum(when(~is_inside, other_purchases)).alias("others_outside"),
        )
        .where((col("others_inside") > 0) & (col("others_outside") > 0))
    )


def _pooled_rate_ratio(condition: Column) -> tuple[Column, Column]:
    """Return the Mantel-Haenszel rate ratio of matching crossings and the variance of its log."""
    inside_share = col("others_inside") / (col("others_inside") + col("others_outside"))
    inside = col("own_inside")
    outside = col("own_outside")
    numerator = F.sum(when(condition, inside * (1 - inside_share)))
    denominator = F.sum(when(condition, outside * inside_share))
    variance_sum = F.sum(
        when(condition, (inside + outside) * inside_share * (1 - inside_share))
    )
    return try_divide(numerator, denominator), try_divide(
        variance_sum, numerator * denominator
    )


def estimate_section_effect(crossings: DataFrame, k: int) -> DataFrame:
    """Return one row with the section's purchase uplift ratio and its 95% confidence interval.

    The estimates are null if the history has no usable crossings. The interval reflects only the
    sampling error of the counts.
    """
    is_treatment = col("line") == k
    raw_ratio, raw_variance = _pooled_rate_ratio(is_treatment)
    placebo_ratio, placebo_variance = _pooled_rate_ratio(~is_treatment)
    uplift_ratio = try_divide(raw_ratio, placebo_ratio)
    error_factor = exp(_Z_95 * sqrt(raw_variance + placebo_variance))
    return crossings.agg(
        count_if(is_treatment).alias("switch_count"),
        raw_ratio.alias("raw_ratio"),
        placebo_ratio.alias("placebo_ratio"),
        uplift_ratio.alias("uplift_ratio"),
        (uplift_ratio / error_factor).alias("uplift_low"),
        (uplift_ratio * error_factor).alias("uplift_high"),
    )


def trending_uplift(
    events: DataFrame, products: DataFrame, k: int = SECTION_SIZE, days_around: int = 7
) -> DataFrame:
    """Estimate incremental purchases for each product ever shown in the trending section."""
    panel = materialize(
        build_daily_rank_panel(events, products, k * max(_PLACEBO_MULTIPLES))
    )
    effect = estimate_section_effect(find_cutoff_crossings(panel, k, days_around), k)
    shown_products = (
        panel.where(col("rank") <= k)
        .groupBy("product_id")
        .agg(
            count("*").alias("days_shown"), F.sum("purchases").alias("purchases_shown")
        )
    )

    def incremental_purchases(ratio_field: str) -> Column:
        return col("purchases_shown") - try_divide(
            "purchases_shown", f"effect.{ratio_field}"
        )

    return (
        with_product_name(shown_products, products)
        .withColumn("effect", effect.select(struct(*effect.columns)).scalar())
        .select(
            "product_id",
            "name",
            "days_shown",
            "purchases_shown",
            incremental_purchases("uplift_ratio").alias("extra_purchases"),
            incremental_purchases("uplift_low").alias("extra_low"),
            incremental_purchases("uplift_high").alias("extra_high"),
            "effect.*",
        )
    )


@job
def estimate_trending_uplift(
    spark: SparkSession, data_dir: str, k: int = SECTION_SIZE, days_around: int = 7
) -> DataFrame:
    """Estimate the incremental purchases caused by placement in the trending section."""
    shop = ShopData(spark, data_dir)
    return trending_uplift(shop.tracking_log, shop.products, k, days_around)
