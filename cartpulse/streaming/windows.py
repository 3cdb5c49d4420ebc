"""Product popularity over event-time windows.

The queries run in update mode: open windows are published as they change, and the watermark evicts
the state of closed windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, window

from cartpulse import schemas
from cartpulse.operators.catalog import with_product_name
from cartpulse.operators.events import EVENT_COLUMNS
from cartpulse.operators.popularity import (
    SECTION_SIZE,
    count_by_product,
    popularity_order,
)
from cartpulse.operators.ranking import get_top_k_per_group
from cartpulse.registry import job
from cartpulse.sources.folders import FolderTable, KeyedTable
from cartpulse.sources.shop import CurrentDimensions, ShopData
from cartpulse.sources.targets import Batch, TargetTable
from cartpulse.sources.workspace import resolve_output_folder
from cartpulse.streaming.runs import ARCHIVE_SOURCE, Output, StreamSource
from cartpulse.streaming.timeliness import (
    DRIFT_SECONDS,
    is_timely,
    filter_timely_with_watermark,
)

HOURLY_COUNTS_SCHEMA = f"hour_start timestamp, {schemas.COUNTS}"
WINDOW_TOP_K_SCHEMA = "window_start timestamp, rank int, product_id bigint, name string, event_count bigint"


def build_hourly_output(
    events: DataFrame, table: KeyedTable, drift_seconds: int = DRIFT_SECONDS
) -> Output:
    """Build an output that upserts the count of timely events per hour and product."""
    timely_df = filter_timely_with_watermark(events, drift_seconds)
    counts_df = count_by_product(timely_df, window("event_time", "1 hour"))
    output_df = counts_df.select(
        col("window.start").alias("hour_start"), "product_id", "event_count"
    )
    return Output("hourly_counts", output_df, table.upsert, mode="update")


def build_untimely_output(events: DataFrame, table: TargetTable) -> Output:
    """Build an output that quarantines raw records with a missing or out-of-tolerance event time."""
    untimely_df = events.where(~is_timely()).drop(*EVENT_COLUMNS, "is_corrupt")
    return Output("untimely", untimely_df, table.append)


@job
def stream_hourly_popularity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
    drift_seconds: int = DRIFT_SECONDS,
) -> DataFrame:
    """Compute hourly event counts per product from the stream, quarantining untimely messages."""
    output_path = resolve_output_folder(spark, output_dir)
    hourly_table = KeyedTable(
        spark,
        f"{output_path}/hourly",
        HOURLY_COUNTS_SCHEMA,
        ["hour_start", "product_id"],
    )
    quarantine_table = FolderTable(
        spark, f"{output_path}/untimely", schemas.RAW_RECORDS
    )
    run = source.open(ShopData(spark, data_dir), output_path)
    events = run.events()
    run.feed(
        build_hourly_output(events, hourly_table, drift_seconds),
        build_untimely_output(events, quarantine_table),
    )
    return hourly_table.read()


def build_sliding_output(
    events: DataFrame,
    dimensions: CurrentDimensions,
    table: KeyedTable,
    k: int = SECTION_SIZE,
    drift_seconds: int = DRIFT_SECONDS,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> Output:
    """Build an output that upserts the top ``k`` catalog products for each sliding window.

    Counts only increase, so only a window's previous top ``k`` and updated products need ranking.
    """
    timely_df = filter_timely_with_watermark(events, drift_seconds)
    counts_df = count_by_product(
        timely_df, window("event_time", window_duration, slide_duration)
    )
    output_df = counts_df.select(
        col("window.start").alias("window_start"), "product_id", "event_count"
    )

    def write_batch(updates_df: DataFrame, batch: Batch) -> None:
        previous_top_k_df = table.read(
            updates_df.select("window_start").distinct()
        ).drop("rank", "name")
        latest_counts_df = (
            updates_df.unionByName(previous_top_k_df)
            .groupBy("window_start", "product_id")
            .agg(F.max("event_count").alias("event_count"))
        )
        candidates_df = with_product_name(latest_counts_df, dimensions.products)
        table.upsert(
            get_top_k_per_group(candidates_df, ["window_start"], popularity_order(), k),
            batch,
        )

    return Output("sliding_counts", output_df, write_batch, mode="update")


@job
def stream_sliding_trending(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
    k: int = SECTION_SIZE,
    drift_seconds: int = DRIFT_SECONDS,
) -> DataFrame:
    """Compute the top catalog products over a 24-hour window that slides every six hours."""
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    table = KeyedTable(
        spark, f"{output_path}/sliding_trending", WINDOW_TOP_K_SCHEMA, ["window_start"]
    )
    run = source.open(shop, output_path)
    run.feed(build_sliding_output(run.events(), shop, table, k, drift_seconds))
    return table.read()
