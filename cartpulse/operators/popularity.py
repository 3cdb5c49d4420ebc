"""Event counts per product and popularity rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    explode,
    lead,
)

from cartpulse.functions.times import utc_day, utc_week
from cartpulse.operators.catalog import CARD_COLUMNS, cards, filter_to_catalog
from cartpulse.operators.events import filter_not_null
from cartpulse.operators.ranking import get_top_k_per_group, get_top_k, with_rank
from cartpulse.sources.workspace import materialize

# The number of products in each section of the home page.
SECTION_SIZE = 3


def popularity_order(count_col: str = "event_count") -> list[Column]:
    """Return the popularity sort order: count descending, then id ascending with nulls last."""
    return [desc(count_col), asc_nulls_last("product_id")]


def count_by_product(events: DataFrame, *extra_group_cols: Column | str) -> DataFrame:
    """Count rows per ``product_id`` as ``event_count``. Null ids form a single group."""
    return events.groupBy("product_id", *extra_group_cols).agg(
        count("*").alias("event_count")
    )


def merge_counts(counts: DataFrame, extra_counts: DataFrame | None) -> DataFrame:
    """Add ``extra_counts``, if provided, to the per-product counts."""
    if extra_counts is None:
        return counts
    combined = counts.unionByName(extra_counts.select("product_id", "event_count"))
    return combined.groupBy("product_id").agg(F.sum("event_count").alias("event_count"))


def count_by_product_and_day(events: DataFrame) -> DataFrame:
    """Count events per product and ``event_day``, excluding those with a null product or time."""
    valid_events = filter_not_null(events, "product_id", "event_time")
    return count_by_product(valid_events, utc_day("event_time").alias("event_day"))


def count_by_product_and_week(events: DataFrame) -> DataFrame:
    """Count events per product and ``week_start``, excluding those with a null product or time."""
    valid_events = filter_not_null(events, "product_id", "event_time")
    return count_by_product(valid_events, utc_week("event_time").alias("week_start"))


def rank_counts(counts: DataFrame) -> DataFrame:
    """Add a ``rank`` to every count, starting from the most popular product."""
    return with_rank(counts, popularity_order()).select(
        "rank", "product_id", "event_count"
    )


def join_counts_with_cards(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Join counts to their product cards, dropping null and unknown ids."""
    return counts.join(cards(products), "product_id")


def build_trending_section(
    counts: DataFrame, products: DataFrame, k: int = SECTION_SIZE
) -> DataFrame:
    """Return the cards of the ``k`` catalog products with the highest counts.

    Unknown ids are dropped before taking the top ``k``; long descriptions are joined afterwards.
    """
    top_products = get_top_k(filter_to_catalog(counts, products), popularity_order(), k)
    return join_counts_with_cards(top_products, products).select(
        "rank", *CARD_COLUMNS, "event_count"
    )


def get_cumulative_top_products(
    counts: DataFrame, period_col: str, k: int, dates: DataFrame | None = None
) -> DataFrame:
    """Return the top ``k`` products by ``total_count`` for each ``as_of`` date in ``dates``.

    The total sums a product's counts whose ``period_col`` is on or before the date. ``dates``
    defaults to the periods present in ``counts``.

    Running totals never decrease, so a top-``k`` product was also in the top ``k`` of the products
    counted in its own latest period. Only these ``k`` candidates per period are carried forward to
    later dates, so the remaining work depends only on the length of the date range.
    """
    running_total = F.sum("event_count").over(
        Window.partitionBy("product_id").orderBy(period_col)
    )
    order = popularity_order("total_count")
    candidates = get_top_k_per_group(
        counts.withColumn("total_count", running_total), [period_col], order, k
    )
    candidates = materialize(candidates)
    if dates is None:
        dates = candidates.withColumnRenamed(period_col, "as_of")

    next_period = lead(period_col).over(
        Window.partitionBy("product_id").orderBy(period_col)
    )
    intervals = candidates.withColumns(
        {"_until": next_period, "_dates": dates.agg(collect_set("as_of")).scalar()}
    )

    def is_in_interval(day: Column) -> Column:
        return (day >= col(period_col)) & (
            col("_until").isNull() | (day < col("_until"))
        )

    forward_filled = intervals.select(
        explode(F.filter("_dates", is_in_interval)).alias("as_of"),
        "product_id",
        "total_count",
    )
    return get_top_k_per_group(forward_filled, ["as_of"], order, k)
