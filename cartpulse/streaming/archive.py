"""Archive topic records so they remain available beyond the topic's retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartpulse import schemas
from cartpulse.registry import job
from cartpulse.sources.folders import FolderTable
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import resolve_output_folder
from cartpulse.streaming.runs import ARCHIVE_SOURCE, Output, StreamSource

DECODED_SCHEMA = f"msg_offset bigint, {schemas.EVENTS}, is_corrupt boolean"


@job
def read_event_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
) -> DataFrame:
    """Consume the topic from the earliest offset and store every raw record."""
    output_path = resolve_output_folder(spark, output_dir)
    records = FolderTable(spark, f"{output_path}/records", schemas.RAW_RECORDS)
    run = source.open(ShopData(spark, data_dir), output_path)
    run.feed(Output("records", run.topic.read_stream(spark), records.append))
    return records.read().drop("msg_partition")


@job
def stream_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
) -> DataFrame:
    """Decode the stream and store one event per message, with its offset and corrupt flag."""
    output_path = resolve_output_folder(spark, output_dir)
    events = FolderTable(spark, f"{output_path}/decoded", DECODED_SCHEMA)
    run = source.open(ShopData(spark, data_dir), output_path)
    run.feed(
        Output("decoded", run.events().drop("broker_time", "value"), events.append)
    )
    return events.read()
