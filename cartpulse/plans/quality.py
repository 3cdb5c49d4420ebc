"""Data quality audits that report primary key, column and referential integrity violations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from cartpulse.operators.constraints import (
    PRODUCT_RULES,
    USER_RULES,
    TableRules,
    broken_columns,
    broken_keys,
)
from cartpulse.operators.events import (
    EVENT_COLUMNS,
    filter_not_null,
    filter_signed_in,
    to_event_log,
    filter_unknown_accounts,
)
from cartpulse.operators.joins import lookup
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import materialize


def _audit_feeds(
    shop: ShopData, audit: Callable[[DataFrame, TableRules], DataFrame]
) -> DataFrame:
    def find_violations(
        table_name: str, feed: DataFrame, rules: TableRules
    ) -> DataFrame:
        return audit(feed, rules).select(lit(table_name).alias("source_table"), "*")

    product_violations = find_violations(
        "product_feed", shop.product_feed, PRODUCT_RULES
    )
    return product_violations.union(
        find_violations("user_feed", shop.user_feed, USER_RULES)
    )


@job
def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in the product and account feeds."""
    return _audit_feeds(ShopData(spark, data_dir), broken_keys)


@job
def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed values violating the target tables' not-null, length or decimal constraints."""
    return _audit_feeds(ShopData(spark, data_dir), broken_columns)


def find_events_without_account(log: DataFrame, users: DataFrame) -> DataFrame:
    """Return events whose email has no matching account, excluding anonymous events."""
    return filter_unknown_accounts(log, filter_signed_in(users).select("email"))


@job
def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged events whose email is missing from the users table."""
    shop = ShopData(spark, data_dir)
    return find_events_without_account(shop.tracking_log, shop.shop_users)


def count_duplicates_by_product(log: DataFrame) -> DataFrame:
    """Count duplicate events per product, omitting products with no duplicates."""
    distinct_events = (
        to_event_log(log).groupBy(*EVENT_COLUMNS).agg(count("*").alias("copies"))
    )
    duplicate_stats = distinct_events.groupBy("product_id").agg(
        F.sum("copies").alias("event_count"),
        count("*").alias("distinct_count"),
        F.sum(col("copies") - 1).alias("surplus_count"),
        F.max("copies").alias("max_copies"),
    )
    return duplicate_stats.where(col("surplus_count") > 0)


@job
def repeated_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicates from restarts or double clicks inflate each product's count."""
    return count_duplicates_by_product(ShopData(spark, data_dir).tracking_log)


def find_unmatched_products(log: DataFrame, products: DataFrame) -> DataFrame:
    """Return product ids that appear in the log or the catalog, but not both.

    Shoppers are counted in a second pass, and only for the few ids missing from the catalog.
    """
    events = filter_not_null(log, "product_id")
    event_stats = events.groupBy("product_id").agg(
        count("*").alias("event_count"), F.max("event_time").alias("last_seen")
    )
    catalog = products.select("product_id", "name", lit(True).alias("listed"))
    status = when(isnull("listed"), "not_in_catalog").when(
        isnull("event_count"), "no_events"
    )
    joined = event_stats.join(catalog, "product_id", "full").withColumn(
        "status", status
    )
    unmatched = materialize(filter_not_null(joined, "status"))

    orphan_ids = unmatched.where(isnull("listed")).select("product_id")
    user_counts = (
        lookup(
            filter_signed_in(events).select("product_id", "email"),
            orphan_ids,
            "product_id",
        )
        .groupBy("product_id")
        .agg(count_distinct("email").alias("user_count"))
    )
    return (
        unmatched.join(user_counts, "product_id", "left")
        .select(
            "product_id", "status", "name", "event_count", "user_count", "last_seen"
        )
        .fillna({"event_count": 0, "user_count": 0})
    )


@job
def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tracked products missing from the catalog, and catalog products with no events."""
    shop = ShopData(spark, data_dir)
    return find_unmatched_products(shop.tracking_log, shop.products)
