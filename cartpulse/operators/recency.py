"""The products that shoppers interacted with most recently, now or as of any point in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_first,
    desc_nulls_last,
    isnotnull,
    last,
    posexplode,
    struct,
    when,
)

from cartpulse.functions.times import utc_hour
from cartpulse.operators.popularity import SECTION_SIZE
from cartpulse.operators.ranking import get_top_k_per_group


def recency_order(time_col: str = "last_seen") -> list[Column]:
    """Return the recency sort order: time descending, then id ascending, both with nulls last."""
    return [desc_nulls_last(time_col), asc_nulls_last("product_id")]


def last_seen(events: DataFrame, by: Sequence[str] = ("email",)) -> DataFrame:
    """Return the latest event time per group and product, deduplicating repeated events."""
    return events.groupBy(*by, "product_id").agg(F.max("event_time").alias("last_seen"))


def get_latest_products(
    events: DataFrame, k: int = SECTION_SIZE, by: Sequence[str] = ("email",)
) -> DataFrame:
    """Return each group's ``k`` latest distinct products, with ``rank`` and ``last_seen``."""
    return get_top_k_per_group(last_seen(events, by), by, recency_order(), k)


def recency_to_events(latest_products: DataFrame) -> DataFrame:
    """Convert a recency list to events that replace the full history when merging newer events."""
    return latest_products.drop("rank").withColumnRenamed("last_seen", "event_time")


def get_latest_products_before(
    events: DataFrame, cutoffs: DataFrame, is_hot: Column | None, k: int = SECTION_SIZE
) -> DataFrame:
    """Return the ``k`` latest products strictly before each distinct ``email`` and ``moment``.

    Events and cutoffs are scanned together in time order, so the work is linear in both. Hot
    emails are bucketed by hour. A first scan over each hour's latest products computes the list
    at the start of each hour, and then all hours are scanned in parallel.
    """
    events = events.select("email", "product_id", "event_time")
    if is_hot is None:
        return _scan_recent_products(events, cutoffs, ["email"], k)
    non_hot_df = _scan_recent_products(
        events.where(~is_hot), cutoffs.where(~is_hot), ["email"], k
    )

    hot_events = get_latest_products(
        events.where(is_hot), k, ["email", "event_time"]
    ).select(*events.columns, utc_hour("event_time").alias("hour"))
    hot_cutoffs = cutoffs.where(is_hot).withColumn("hour", utc_hour("moment"))
    hour_summaries = recency_to_events(
        get_latest_products(hot_events, k, ["email", "hour"])
    )
    hour_starts = hot_cutoffs.select("email", col("hour").alias("moment")).distinct()
    initial_state = recency_to_events(
        _scan_recent_products(hour_summaries, hour_starts, ["email"], k)
    )
    hot_events = hot_events.unionByName(
        initial_state.withColumnRenamed("moment", "hour")
    )
    return non_hot_df.unionByName(
        _scan_recent_products(hot_events, hot_cutoffs, ["email", "hour"], k).drop(
            "hour"
        )
    )


def _scan_recent_products(
    events: DataFrame, cutoffs: DataFrame, by: Sequence[str], k: int
) -> DataFrame:
    """Maintain a move-to-front list over each group's events and emit a snapshot at every cutoff.

    The first slot holds the latest event. An event shifts a slot's entry to the next slot, unless
    the event's product was already in that slot or an earlier one. All slots share a single sort.
    """
    entry = struct("product_id", col("event_time").alias("last_seen"))
    df = events.select(*by, col("event_time").alias("moment"), entry.alias("entry"))
    df = df.unionByName(cutoffs.select(*by, "moment"), allowMissingColumns=True)
    df = df.withColumns(
        {"is_event": col("entry").isNotNull(), "product_id": col("entry.product_id")}
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("moment", "is_event", desc_nulls_first("product_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # ``entry`` is the value a row writes to the current slot; ``previous`` is the one it replaces.
    slot_cols = [f"place_{number}" for number in range(k)]
    for slot_col in slot_cols:
        previous = col(slot_col)
        should_shift = isnotnull("entry") & ~previous["product_id"].eqNullSafe(
            col("product_id")
        )
        df = df.withColumn(
            slot_col, last("entry", ignorenulls=True).over(preceding_window)
        )
        df = df.withColumn("entry", when(should_shift, previous))

    snapshots = df.where(~col("is_event")).select(
        *by, "moment", posexplode(array(*slot_cols)).alias("place", "entry")
    )
    return snapshots.where(col("entry").isNotNull()).select(
        *by, "moment", (col("place") + 1).alias("rank"), "entry.*"
    )
