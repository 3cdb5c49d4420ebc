"""Common event filters and projections used by most jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cartpulse.functions.text import normalize_email
from cartpulse.operators.joins import lookup, prefilter_dimension

# The actions that the shop's pages send.
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
VIEW = "view"

EVENT_COLUMNS = ("event_time", "product_id", "email", "action")


def is_addition() -> Column:
    """Return a predicate matching add-to-cart events."""
    return col("action") == ADD_TO_CART


def is_purchase() -> Column:
    """Return a predicate matching purchase events."""
    return col("action") == PURCHASE


def with_normalized_email(df: DataFrame) -> DataFrame:
    """Normalize the ``email`` column for comparison."""
    return df.withColumn("email", normalize_email())


def to_event_log(events: DataFrame) -> DataFrame:
    """Select the four event log columns in schema order, with lower-cased emails."""
    return with_normalized_email(events).select(*EVENT_COLUMNS)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this pushes down to the scan."""
    for column in columns:
        df = df.where(col(column).isNotNull())
    return df


def filter_signed_in(df: DataFrame, *required_cols: str) -> DataFrame:
    """Keep signed-in shoppers' rows with non-null ``required_cols``, and lower-case their emails."""
    return with_normalized_email(filter_not_null(df, "email", *required_cols))


def filter_by_actions(events: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Keep events whose action exactly matches one of ``actions``."""
    return events.where(col("action").isin(*actions))


def filter_cart_additions(events: DataFrame, *required_cols: str) -> DataFrame:
    """Keep signed-in add-to-cart events with non-null ``product_id`` and ``required_cols``."""
    return filter_signed_in(events.where(is_addition()), "product_id", *required_cols)


def filter_by_shopper(events: DataFrame, email: str | None) -> DataFrame:
    """Keep one shopper's events, matching ``email`` case-insensitively. ``None`` matches nothing."""
    return filter_signed_in(events).where(col("email") == normalize_email(lit(email)))


def get_account_emails(users: DataFrame) -> DataFrame:
    """Return one ``email`` per account, deduplicated case-insensitively."""
    return filter_signed_in(users).select("email").distinct()


def filter_unknown_accounts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep events whose email is not in the lower-cased ``accounts``, which may have duplicates.

    Anonymous events are excluded because they don't require an account.
    """
    return lookup(filter_signed_in(events), accounts, "email", "left_anti").select(
        *events.columns
    )


def get_accounts_for_batch(users: DataFrame, events: DataFrame) -> DataFrame:
    """Return the lower-cased account emails needed to validate a decoded micro-batch."""
    return prefilter_dimension(filter_signed_in(users).select("email"), events, "email")
