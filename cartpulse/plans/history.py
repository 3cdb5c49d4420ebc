"""Per-shopper history: interactions, unpurchased cart additions and recent products at login."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cartpulse.operators.events import (
    ADD_TO_CART,
    PURCHASE,
    filter_signed_in,
    is_addition,
    is_purchase,
    filter_by_shopper,
    filter_by_actions,
)
from cartpulse.operators.joins import SkewedKey, is_hot_in_any
from cartpulse.operators.popularity import SECTION_SIZE
from cartpulse.operators.ranking import get_top_k
from cartpulse.operators.recency import (
    last_seen,
    recency_order,
    get_latest_products_before,
)
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData

# The showroom terminal's account, used as the default for single-shopper jobs.
SHOWROOM_EMAIL = "Showroom.Kiosk@velmora.example"


@job
def events_for_user(
    spark: SparkSession, data_dir: str, email: str = SHOWROOM_EMAIL
) -> DataFrame:
    """Return all logged events for one shopper."""
    return filter_signed_in(ShopData(spark, data_dir).events_of(email))


@job
def last_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest interaction time for each shopper and product."""
    return last_seen(filter_signed_in(ShopData(spark, data_dir).tracking_log))


def get_latest_shopper_products(
    log: DataFrame, email: str | None, k: int = SECTION_SIZE
) -> DataFrame:
    """Return a shopper's ``k`` latest distinct product ids, with ``last_seen`` and ``rank``."""
    return get_top_k(
        last_seen(filter_by_shopper(log, email), by=()), recency_order(), k
    )


def filter_cart_events(log: DataFrame) -> DataFrame:
    """Keep cart additions and purchases with a non-null email, product id and event time."""
    return filter_signed_in(
        filter_by_actions(log, [ADD_TO_CART, PURCHASE]), "product_id", "event_time"
    )


def get_unpurchased_additions(log: DataFrame) -> DataFrame:
    """Return each shopper's added products with no purchase at or after ``last_added``."""
    event_time = col("event_time")
    latest = (
        filter_cart_events(log)
        .groupBy("email", "product_id")
        .agg(
            F.max(when(is_addition(), event_time)).alias("last_added"),
            F.max(when(is_purchase(), event_time)).alias("last_bought"),
        )
    )
    last_added = col("last_added")
    last_bought = col("last_bought")
    return latest.where(
        last_added.isNotNull() & (last_bought.isNull() | (last_bought < last_added))
    ).drop(last_bought)


@job
def added_not_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that each shopper added to the cart and has not purchased since."""
    return get_unpurchased_additions(ShopData(spark, data_dir).tracking_log)


def deduplicate_login_attempts(attempts: DataFrame) -> DataFrame:
    """Return distinct login attempts with a non-null email."""
    return (
        filter_signed_in(attempts)
        .select("attempt_id", "attempted_at", "email")
        .distinct()
    )


def filter_attempts_with_account(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Return distinct login attempts whose email has an account. Passwords are not checked."""
    email_skew = SkewedKey(filter_signed_in(attempts), "email")
    accounts = filter_signed_in(users).select("email")
    matched = email_skew.lookup(
        deduplicate_login_attempts(attempts), accounts, "left_semi"
    )
    return matched.select("attempt_id", "attempted_at", "email")


@job
def known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the login account lookup in batch, returning attempts whose email has an account."""
    shop = ShopData(spark, data_dir)
    return filter_attempts_with_account(shop.login_attempts, shop.shop_users)


def build_recent_sections_at_login(
    attempts: DataFrame, log: DataFrame, products: DataFrame, k: int = SECTION_SIZE
) -> DataFrame:
    """Return the shopper's ``k`` latest products strictly before each login attempt.

    To match the web page, null and unknown ids count toward ``k`` and are dropped after ranking.
    """
    events = filter_signed_in(log, "event_time")
    logins = filter_signed_in(attempts).withColumnRenamed("attempted_at", "moment")
    product_skew, event_email_skew = SkewedKey.several(events, "product_id", "email")
    login_key_skew, login_email_skew = SkewedKey.several(
        logins, ["email", "moment"], "email"
    )
    is_hot = is_hot_in_any(event_email_skew, login_email_skew)
    recent_products = get_latest_products_before(
        events, logins.select("email", "moment").distinct(), is_hot, k
    )
    recent_in_catalog = product_skew.lookup(
        recent_products, products.select("product_id"), "left_semi"
    )
    return login_key_skew.lookup(logins.distinct(), recent_in_catalog).select(
        "attempt_id", "email", "rank", "product_id", "last_seen"
    )


@job
def recent_products_at_login(
    spark: SparkSession, data_dir: str, k: int = SECTION_SIZE
) -> DataFrame:
    """Return the recent products that the shop would have shown as of each login attempt."""
    shop = ShopData(spark, data_dir)
    return build_recent_sections_at_login(
        shop.login_attempts, shop.tracking_log, shop.products, k
    )
