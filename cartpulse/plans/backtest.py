"""Backtest how often the home page's two sections contained products that shoppers later bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
)

from cartpulse.functions.times import DAY, utc_week
from cartpulse.operators.catalog import filter_to_catalog
from cartpulse.operators.events import filter_signed_in, is_purchase
from cartpulse.operators.joins import SkewedKey
from cartpulse.operators.popularity import (
    SECTION_SIZE,
    get_cumulative_top_products,
    count_by_product_and_week,
)
from cartpulse.operators.recency import get_latest_products_before
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import materialize

_SECTIONS = ("trending", "recent")


def compute_section_hit_rates(
    tracking_log: DataFrame, products: DataFrame, k: int = SECTION_SIZE
) -> DataFrame:
    """Count buyers, buyers shown any product, and buyers of a shown product, per week and section.

    Both sections are computed as of the start of the week, so its purchases cannot leak into them.
    """
    events = filter_signed_in(tracking_log, "event_time")
    product_key, email_key = SkewedKey.several(events, "product_id", "email")
    catalog = products.select("product_id")
    purchases = events.where(is_purchase()).select(
        "email", "product_id", utc_week("event_time").alias("week_start")
    )
    purchases = materialize(
        product_key.lookup(purchases.distinct(), catalog, "left_semi")
    ).withColumns(
        {
            "moment": timestamp_seconds(unix_date("week_start").cast("long") * DAY),
            "as_of": date_sub("week_start", 1),
        }
    )

    counts = filter_to_catalog(count_by_product_and_week(tracking_log), products)
    trending = get_cumulative_top_products(counts, "week_start", k, purchases)
    trending = trending.groupBy("as_of").agg(
        collect_list("product_id").alias("trending")
    )

    cutoffs = purchases.select("email", "moment").distinct()
    recent = get_latest_products_before(events, cutoffs, email_key.is_hot, k)
    recent = product_key.lookup(recent, catalog, "left_semi")
    recent = recent.groupBy("email", "moment").agg(
        collect_list("product_id").alias("recent")
    )

    buyer_key, week_key = SkewedKey.several(purchases, ["email", "moment"], "as_of")
    return _aggregate_hit_rates(
        week_key.lookup(buyer_key.lookup(purchases, recent, "left"), trending, "left")
    )


def _aggregate_hit_rates(purchases_with_sections: DataFrame) -> DataFrame:
    def build_hit_struct(section: str) -> Column:
        is_hit = array_contains(section, col("product_id"))
        return struct(lit(section).alias("section"), is_hit.alias("hit"))

    # A buyer's ``hit`` is null if the section was empty.
    buyer_hits = (
        purchases_with_sections.select(
            "week_start", "email", inline(array(*map(build_hit_struct, _SECTIONS)))
        )
        .groupBy("week_start", "section", "email")
        .agg(F.max("hit").alias("hit"))
    )
    weekly_counts = buyer_hits.groupBy("week_start", "section").agg(
        count("*").alias("buyer_count"),
        count("hit").alias("served_count"),
        count_if("hit").alias("hit_count"),
    )
    return weekly_counts.withColumn("hit_rate", col("hit_count") / col("buyer_count"))


@job
def backtest_home_page(
    spark: SparkSession, data_dir: str, k: int = SECTION_SIZE
) -> DataFrame:
    """Compute how often each week's buyers bought a product from the trending or recent section."""
    shop = ShopData(spark, data_dir)
    return compute_section_hit_rates(shop.tracking_log, shop.products, k)
