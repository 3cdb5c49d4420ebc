"""Individual steps of the main batch jobs, exposed for inspecting intermediate results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartpulse.operators.catalog import cards
from cartpulse.operators.codec import (
    decode_messages,
    encode_messages,
    with_message_fields,
    with_payload_text,
)
from cartpulse.operators.events import (
    ADD_TO_CART,
    filter_signed_in,
    to_event_log,
    filter_by_actions,
)
from cartpulse.operators.popularity import (
    SECTION_SIZE,
    join_counts_with_cards,
    rank_counts,
)
from cartpulse.plans.counts import get_all_time_counts
from cartpulse.plans.history import SHOWROOM_EMAIL, get_latest_shopper_products
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData


@job
def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product cards, in no guaranteed order."""
    return cards(ShopData(spark, data_dir).products)


@job
def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each archived message payload as text, or null if it is not valid UTF-8."""
    messages = ShopData(spark, data_dir).tracking_messages
    return with_payload_text(messages).select("msg_offset", "payload")


@job
def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each archived message into columns, leaving its timestamp in epoch seconds."""
    parsed = with_message_fields(
        with_payload_text(ShopData(spark, data_dir).tracking_messages)
    )
    return parsed.select("msg_offset", "epoch_seconds", "product_id", "email", "action")


@job
def to_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived messages to the event log schema for a batch backfill."""
    return to_event_log(decode_messages(ShopData(spark, data_dir).tracking_messages))


@job
def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the event log as tracking messages for replay into a new topic."""
    return encode_messages(ShopData(spark, data_dir).tracking_log)


@job
def identified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged events of signed-in shoppers, the source of all per-shopper history."""
    return filter_signed_in(ShopData(spark, data_dir).tracking_log)


@job
def filter_actions(
    spark: SparkSession, data_dir: str, actions: Sequence[str] = (ADD_TO_CART,)
) -> DataFrame:
    """Filter the event log to the given actions."""
    return filter_by_actions(ShopData(spark, data_dir).tracking_log, actions)


@job
def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time event counts per product id, including ids missing from the catalog."""
    return get_all_time_counts(ShopData(spark, data_dir))


@job
def rank_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by all-time event count without publishing the result."""
    return rank_counts(product_counts(spark, data_dir))


@job
def join_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join event counts with product cards for every catalog product that has events."""
    return join_counts_with_cards(
        product_counts(spark, data_dir), ShopData(spark, data_dir).products
    )


@job
def latest_k(
    spark: SparkSession,
    data_dir: str,
    email: str = SHOWROOM_EMAIL,
    k: int = SECTION_SIZE,
) -> DataFrame:
    """Return one shopper's latest product ids, including those the catalog join would drop."""
    return get_latest_shopper_products(
        ShopData(spark, data_dir).events_of(email), email, k
    )
