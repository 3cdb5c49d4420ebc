"""Event log maintenance: compaction for efficient lookups and expiry of old personal data.

When the output folder is the data folder, these jobs modify the log that all other jobs read.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    spark_partition_id,
    xxhash64,
)

from cartpulse.functions.times import utc_day_start, utc_day
from cartpulse.operators.events import EVENT_COLUMNS, to_event_log
from cartpulse.operators.popularity import count_by_product, merge_counts
from cartpulse.registry import job
from cartpulse.sources.event_log import EventLog, LogSnapshot
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import resolve_output_folder

EXPIRY_CUTOFF = date(2024, 12, 1)


class CompactionError(RuntimeError):
    """Raised when the rewritten log does not contain the same rows as the original."""


def prepare_target_log(shop: ShopData, folder: str) -> EventLog:
    """Return the log in ``folder``, checking that it is safe to overwrite with the shop's log."""
    log = EventLog(shop.spark, folder)
    if log.manifest().applied and not log.path.is_same(shop.published_log.path):
        raise ValueError(
            f"{folder} has streamed events of its own; give it as the data folder"
        )
    return log


def get_or_create_log(shop: ShopData, folder: str) -> EventLog:
    """Return the log in ``folder``, seeded on first use with the shop's log sorted for lookups."""
    log = EventLog(shop.spark, folder)
    if (published := log.history()) and published.parquet_bytes is not None:
        shop.check_taken_in(published)
    else:
        snapshot = shop.history_to_rewrite()
        events = to_event_log(snapshot.events).orderBy(
            "email", "event_time", "product_id"
        )
        prepare_target_log(shop, folder).rewrite(
            snapshot._replace(events=events, is_lower_cased=True)
        )
    return log


def fingerprint(events: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of the events."""
    # Hashing skips nulls, so null flags are needed to distinguish equal values in different columns.
    null_flags = [isnull(name) for name in EVENT_COLUMNS]
    row_hash = xxhash64(*EVENT_COLUMNS, *null_flags).cast("decimal(20,0)")
    return events.agg(
        count("*").alias("rows"), F.sum(row_hash).alias("checksum")
    ).first()


def _partition_by_day(log: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], None]]:
    """Return the log range-partitioned by day and email, and a callback to verify written rows."""
    events = to_event_log(log)

    def verify(written: DataFrame) -> None:
        if (found := fingerprint(written)) != (expected := fingerprint(events)):
            raise CompactionError(f"expected {expected}, but wrote {found}")

    sort_columns = ["event_day", "email", "event_time", "product_id"]
    # Append the input partition id to the range key so even identical rows can span partitions.
    partitioned = (
        events.withColumns(
            {"event_day": utc_day("event_time"), "origin": spark_partition_id()}
        )
        .repartitionByRange(*sort_columns, "origin")
        .sortWithinPartitions(*sort_columns)
    )
    return partitioned, verify


def compact(shop: ShopData, target: EventLog) -> None:
    """Publish the shop's full log partitioned by day, with each file sorted by email.

    Files cover ranges of day and email, so a lookup opens few of them, and a high-volume day or
    shopper spans more files. The new log is published only if its rows exactly match the original.
    Repeated in-place compaction rewrites only the day partitions that have new rows.
    """
    if target.is_by_day() and target.path.is_same(shop.published_log.path):
        target.fold_into_days(_partition_by_day)
    else:
        target.rewrite_by_day(shop.history_to_rewrite(), _partition_by_day)


@job
def compact_event_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the log into a few files per day, optimized for lookups by day and shopper."""
    shop = ShopData(spark, data_dir)
    log = prepare_target_log(shop, resolve_output_folder(spark, output_dir))
    compact(shop, log)
    return (
        log.read()
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("email").alias("user_count"),
            count_distinct("product_id").alias("product_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def expire_before(shop: ShopData, cutoff: Column, target: EventLog) -> None:
    """Publish the shop's log from ``cutoff`` on, archiving older events as counts without emails.

    Rows with a null event time are retained. The log and archive are published atomically, so each
    row is accounted for in exactly one of them, even after a failure.
    """
    snapshot = shop.history_to_rewrite()
    is_expired = col("event_time") < cutoff
    archive = merge_counts(
        count_by_product(snapshot.events.where(is_expired)), snapshot.archive
    )
    retained = snapshot.events.where(~is_expired | isnull("event_time"))
    target.rewrite(snapshot._replace(events=retained, archive=archive))


def build_expiry_report(snapshot: LogSnapshot) -> DataFrame:
    """Return each product's archived and retained event counts, which sum to its pre-expiry total."""
    archived = snapshot.archive.withColumnRenamed("event_count", "archived")
    retained = snapshot.events.select("product_id", "event_time")
    archived_count = coalesce(F.sum("archived"), lit(0))
    retained_count = count_if(isnull("archived"))
    return (
        retained.unionByName(archived, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            archived_count.alias("archived_count"),
            retained_count.alias("kept_count"),
            (archived_count + retained_count).alias("event_count"),
            F.min("event_time").alias("oldest_kept"),
        )
    )


@job
def expire_old_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = EXPIRY_CUTOFF,
) -> DataFrame:
    """Drop old personal history from the log, keeping all-time counts intact."""
    shop = ShopData(spark, data_dir)
    log = prepare_target_log(shop, resolve_output_folder(spark, output_dir))
    expire_before(shop, utc_day_start(cutoff), log)
    return build_expiry_report(log.history())
