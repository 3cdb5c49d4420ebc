"""Operators that process each key's events in time order.

A window partitioned by key sorts all of a key's rows in one task, which is the cheapest plan for
non-hot keys. Rows matching ``is_hot`` are split into time buckets instead, and only per-bucket
summaries are combined across a key. ``is_hot`` must depend only on the key, and is None if there
are no hot keys. It affects the query plan but never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cartpulse.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    seconds_between,
    time_bucket,
)
from cartpulse.operators.joins import lookup, materialize_for_size_estimate
from cartpulse.session import estimate_task_count


def _exclude_hot_keys(df: DataFrame, is_hot: Column | None) -> DataFrame:
    """Return the rows of keys that are small enough to process in a single task."""
    return df if is_hot is None else df.where(~is_hot)


def summarize_sessions(
    events: DataFrame,
    gap_seconds: int,
    measures: Sequence[Column],
    is_hot: Column | None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Sessionize events and aggregate ``measures`` per ``email`` and ``session_start``.

    A session ends after more than ``gap_seconds`` of inactivity. No such gap fits in a time bucket
    of that length, so one row per bucket is enough to find a hot email's session starts. Other
    emails are distributed over ``num_partitions``, estimated from the event count by default.
    """
    num_partitions = num_partitions or estimate_task_count(
        events.sparkSession, events.count()
    )

    def with_session_start(
        intervals: DataFrame, start_col: str, end_col: str
    ) -> DataFrame:
        window = Window.partitionBy("email").orderBy(start_col)
        idle_seconds = seconds_between(lag(end_col).over(window), start_col)
        new_session_start = when(
            coalesce(idle_seconds > gap_seconds, lit(True)), col(start_col)
        )
        intervals = intervals.withColumn("session_start", new_session_start)
        return intervals.withColumn(
            "session_start", F.max("session_start").over(window)
        )

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return df.groupBy("email", "session_start").agg(*measures)

    # Spark would size these partitions by compressed bytes, but rows are much larger once sorted.
    non_hot_df = _exclude_hot_keys(events, is_hot).repartition(num_partitions, "email")
    non_hot_df = with_session_start(non_hot_df, "event_time", "event_time")
    if is_hot is None:
        return aggregate_sessions(non_hot_df)

    hot_df = events.where(is_hot).withColumn(
        "_slice", time_bucket("event_time", gap_seconds)
    )
    bucket_bounds = hot_df.groupBy("email", "_slice").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    starts = materialize_for_size_estimate(
        with_session_start(bucket_bounds, "first", "last").drop("first", "last")
    )
    return aggregate_sessions(non_hot_df).unionByName(
        aggregate_sessions(lookup(hot_df, starts, ["email", "_slice"]))
    )


def get_consecutive_product_pairs(
    events: DataFrame, is_hot: Column | None
) -> DataFrame:
    """Return the transitions between different products in each email's consecutive events.

    Events are ordered by time, then by product. Returns ``from_product``, ``to_product`` and the
    ``seconds`` between them. For hot emails, transitions are computed within each minute, then
    across minutes using each minute's first and last event.
    """

    def get_transitions(
        df: DataFrame, by: Sequence[str], first_col: str, last_col: str
    ) -> DataFrame:
        previous_event = lag(last_col).over(Window.partitionBy(*by).orderBy(first_col))
        pairs = df.select(previous_event.alias("before"), col(first_col).alias("after"))
        return pairs.where(col("before.product_id") != col("after.product_id")).select(
            col("before.product_id").alias("from_product"),
            col("after.product_id").alias("to_product"),
            seconds_between("before.event_time", "after.event_time").alias("seconds"),
        )

    df = events.select("email", struct("event_time", "product_id").alias("event"))
    non_hot_df = get_transitions(
        _exclude_hot_keys(df, is_hot), ["email"], "event", "event"
    )
    if is_hot is None:
        return non_hot_df

    hot_df = (
        df.where(is_hot)
        .distinct()
        .withColumn("minute", time_bucket("event.event_time", MINUTE))
    )
    minute_bounds = hot_df.groupBy("email", "minute").agg(
        F.min("event").alias("first"), F.max("event").alias("last")
    )
    within_minutes = get_transitions(hot_df, ["email", "minute"], "event", "event")
    return non_hot_df.union(within_minutes).union(
        get_transitions(minute_bounds, ["email"], "first", "last")
    )


def aggregate_with_nearest_match(
    events: DataFrame,
    key_cols: Sequence[str],
    measures: Sequence[Column],
    condition: Column,
    is_hot: Column | None,
    look_ahead: bool = False,
) -> DataFrame:
    """Aggregate ``measures`` per key and ``event_time``, and add ``nearest_time`` to each row.

    ``nearest_time`` is the key's latest time, at or before the row's, whose measures satisfy
    ``condition`` (an as-of self-join). With ``look_ahead``, it is the earliest at or after it.
    """
    nearest_agg, direction = (F.min, desc) if look_ahead else (F.max, asc)

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy(*key_cols, "event_time").agg(*measures)
        return aggregated.withColumn("nearest_time", when(condition, col("event_time")))

    def get_nearest_time(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(direction("event_time"))
        return nearest_agg("nearest_time").over(window)

    # Repartition by key so the aggregation and the window share one shuffle.
    non_hot_df = aggregate_by_timestamp(
        _exclude_hot_keys(events, is_hot).repartition(*key_cols)
    )
    non_hot_df = non_hot_df.withColumn("nearest_time", get_nearest_time(*key_cols))
    if is_hot is None:
        return non_hot_df

    hot_df = aggregate_by_timestamp(events.where(is_hot)).withColumn(
        "_hour", time_bucket("event_time", HOUR)
    )
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy(direction("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_matches = hot_df.groupBy(*key_cols, "_hour").agg(
        nearest_agg("nearest_time").alias("_carried")
    )
    hourly_matches = hourly_matches.withColumn(
        "_carried", nearest_agg("_carried").over(preceding_window)
    )
    hot_df = hot_df.join(hourly_matches, [*key_cols, "_hour"]).withColumn(
        "nearest_time", coalesce(get_nearest_time(*key_cols, "_hour"), "_carried")
    )
    return non_hot_df.unionByName(hot_df.drop("_hour", "_carried"))


def compute_trailing_counts(
    events: DataFrame, key_col: str, window_seconds: int
) -> DataFrame:
    """Compute ``event_count`` and the sliding-window ``trailing_count`` per key and ``event_time``.

    The trailing count covers the key's events at that time or less than ``window_seconds`` earlier.
    Hot keys need no special handling: every key is split into time buckets, and rows near the end
    of each bucket are replicated into the next one.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    bucket_seconds = 60 * window_seconds
    counts = events.groupBy(key_col, "event_time").agg(count("*").alias("event_count"))
    counts = counts.withColumn("_micros", unix_micros("event_time"))
    event_bucket = time_bucket("event_time", bucket_seconds)
    last_bucket = time_bucket(
        timestamp_micros(col("_micros") + window_micros), bucket_seconds
    )
    replicated = counts.withColumn(
        "_slice", explode(sequence(event_bucket, last_bucket))
    )

    # Spark recomputes a sliding frame for every row, but updates a growing frame incrementally.
    window = Window.partitionBy(key_col, "_slice").orderBy("_micros")
    running_count = F.sum("event_count").over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.sum("event_count").over(
        window.rangeBetween(Window.unboundedPreceding, -window_micros)
    )
    trailing_counts = replicated.withColumn(
        "trailing_count", running_count - coalesce(expired_count, lit(0))
    )
    return trailing_counts.where(col("_slice") == event_bucket).drop(
        "_slice", "_micros"
    )
