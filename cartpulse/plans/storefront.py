"""Storefront datasets: the catalog listing, the trending section and personalized sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, lit, struct

from cartpulse.functions.text import price_label
from cartpulse.operators.catalog import CARD_COLUMNS, cards, build_product_cards
from cartpulse.operators.events import get_account_emails, filter_signed_in
from cartpulse.operators.joins import SkewedKey
from cartpulse.operators.popularity import (
    SECTION_SIZE,
    count_by_product,
    build_trending_section,
)
from cartpulse.operators.ranking import get_top_k_per_group
from cartpulse.operators.recency import recency_order, get_latest_products
from cartpulse.plans.counts import get_all_time_counts
from cartpulse.plans.history import (
    SHOWROOM_EMAIL,
    get_latest_shopper_products,
    get_unpurchased_additions,
)
from cartpulse.registry import job
from cartpulse.sources.folders import FolderTable
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import resolve_output_folder

HOME_PAGE_SCHEMA = (
    "email string, section string, rank int, product_id bigint, name string, price_label string, "
    "image_url string"
)


@job
def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalog as product cards with display prices."""
    return build_product_cards(ShopData(spark, data_dir).products)


@job
def trending_products(
    spark: SparkSession, data_dir: str, k: int = SECTION_SIZE
) -> DataFrame:
    """Build the trending section from the top catalog products by all-time event count."""
    shop = ShopData(spark, data_dir)
    return build_trending_section(get_all_time_counts(shop), shop.products, k)


def build_recent_section(
    log: DataFrame, products: DataFrame, email: str | None, k: int = SECTION_SIZE
) -> DataFrame:
    """Return the cards for one shopper's ``k`` latest distinct products, newest first.

    Ranks are assigned before the catalog join, so a delisted product leaves a gap in the ranking.
    """
    with_cards = get_latest_shopper_products(log, email, k).join(
        cards(products), "product_id"
    )
    return (
        with_cards.select("rank", *CARD_COLUMNS, "last_seen").orderBy("rank").limit(k)
    )


@job
def recent_products(
    spark: SparkSession,
    data_dir: str,
    email: str = SHOWROOM_EMAIL,
    k: int = SECTION_SIZE,
) -> DataFrame:
    """Return one signed-in shopper's most recent distinct products with catalog details."""
    shop = ShopData(spark, data_dir)
    return build_recent_section(shop.events_of(email), shop.products, email, k)


def build_recent_sections(
    log: DataFrame, products: DataFrame, k: int = SECTION_SIZE
) -> DataFrame:
    """Compute :func:`build_recent_section` for every email in the log in a single pass."""
    latest_products = get_latest_products(filter_signed_in(log), k)
    with_cards = SkewedKey(log, "product_id").lookup(latest_products, cards(products))
    return with_cards.select("email", "rank", *CARD_COLUMNS, "last_seen")


@job
def recent_products_all_users(
    spark: SparkSession, data_dir: str, k: int = SECTION_SIZE
) -> DataFrame:
    """Return every shopper's most recent distinct products with catalog details."""
    shop = ShopData(spark, data_dir)
    return build_recent_sections(shop.tracking_log, shop.products, k)


def build_cart_reminders(
    log: DataFrame, products: DataFrame, users: DataFrame, k: int = SECTION_SIZE
) -> DataFrame:
    """Return each account's ``k`` latest catalog products added to the cart but not purchased.

    ``open_count`` and ``open_value`` cover all such products for the account, not just the top ``k``.
    """
    product_key = SkewedKey(log, "product_id")
    open_items = product_key.lookup(
        get_unpurchased_additions(log), products.select("product_id", "price")
    )
    totals = open_items.groupBy("email").agg(
        count("*").alias("open_count"), F.sum("price").alias("open_value")
    )
    totals = totals.join(get_account_emails(users), "email", "left_semi")
    latest_items = get_top_k_per_group(
        open_items, ["email"], recency_order("last_added"), k
    ).join(totals, "email")
    return product_key.lookup(
        latest_items, products.select("product_id", "name")
    ).select(
        "email",
        "rank",
        "product_id",
        "name",
        "price",
        "last_added",
        "open_count",
        "open_value",
    )


@job
def cart_reminders(
    spark: SparkSession, data_dir: str, k: int = SECTION_SIZE
) -> DataFrame:
    """Build abandoned-cart reminders from each account's unpurchased cart additions."""
    shop = ShopData(spark, data_dir)
    return build_cart_reminders(shop.tracking_log, shop.products, shop.shop_users, k)


def build_home_pages(
    log: DataFrame,
    products: DataFrame,
    users: DataFrame,
    k: int = SECTION_SIZE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Build the home page cards for every account and for the anonymous visitor (null email).

    Trending is ranked by ``counts`` (e.g. the published counts), which defaults to the log's counts.
    """
    display_price = price_label(col("price")).alias("price_label")
    card_columns = ["rank", "product_id", "name", display_price, "image_url"]
    accounts = get_account_emails(users)
    anonymous = users.sparkSession.range(1).select(lit(None).cast("string"))

    # Attach the k trending cards to every visitor as a scalar subquery to avoid a join.
    trending = build_trending_section(
        count_by_product(log) if counts is None else counts, products, k
    )
    trending_cards = trending.agg(collect_list(struct(*card_columns))).scalar()
    trending_sections = (
        accounts.union(anonymous)
        .withColumn("cards", trending_cards)
        .select("email", lit("trending").alias("section"), inline("cards"))
    )

    latest_products = get_latest_products(filter_signed_in(log), k).join(
        accounts, "email", "left_semi"
    )
    product_details = cards(products).drop("description")
    recent_sections = SkewedKey(log, "product_id").lookup(
        latest_products, product_details
    )
    return trending_sections.union(
        recent_sections.select("email", lit("recent"), *card_columns)
    )


@job
def home_page_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = SECTION_SIZE,
) -> DataFrame:
    """Publish the trending and recent cards for every visitor's home page."""
    shop = ShopData(spark, data_dir)
    feed = FolderTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/home_page_feed",
        HOME_PAGE_SCHEMA,
    )
    counts = get_all_time_counts(shop)
    feed.replace(
        build_home_pages(shop.tracking_log, shop.products, shop.shop_users, k, counts)
    )
    return feed.read()
