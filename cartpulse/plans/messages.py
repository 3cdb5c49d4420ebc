"""Publish the web server's tracking requests to a topic, and decode its messages into events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, timestamp_seconds, unix_seconds

from cartpulse.operators.codec import decode_messages, encode_messages
from cartpulse.operators.events import EVENT_COLUMNS, to_event_log
from cartpulse.operators.expansion import numbered_copies
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData
from cartpulse.sources.topics import FolderTopic, Topic
from cartpulse.sources.workspace import materialize, resolve_output_folder


@job
def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw message bytes into typed events, flagging corrupt messages instead of failing."""
    events = decode_messages(ShopData(spark, data_dir).tracking_messages)
    return events.select("msg_offset", *EVENT_COLUMNS, "is_corrupt")


def requests_to_events(requests: DataFrame) -> DataFrame:
    """Convert tracking requests to events, timestamped by ``received_at`` truncated to seconds."""
    event_time = timestamp_seconds(unix_seconds("received_at"))
    return requests.withColumn("event_time", event_time).select(*EVENT_COLUMNS)


def publish_requests(requests: DataFrame, topic: Topic) -> None:
    """Publish one keyless JSON message per tracking request, preserving the client's values."""
    topic.publish(encode_messages(requests_to_events(requests)))


@job
def publish_events(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Encode and publish each of the web server's tracking requests as a JSON message.

    Return all payloads on the topic after publishing, as strings. The default topic is a new folder.
    """
    topic = topic or FolderTopic(resolve_output_folder(spark, None))
    publish_requests(ShopData(spark, data_dir).track_requests, topic)
    return topic.read(spark).select(col("value").cast("string"))


def find_missing_messages(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Return events that have more tracking requests than delivered messages.

    Both sides are counted in one aggregation, which is null-safe and combines duplicates map-side.
    """
    requested = to_event_log(requests_to_events(requests)).withColumn(
        "arrived", lit(False)
    )
    delivered = decode_messages(messages).select(
        *EVENT_COLUMNS, lit(True).alias("arrived")
    )
    counts = (
        requested.unionByName(delivered)
        .groupBy(*EVENT_COLUMNS)
        .agg(
            count_if(~col("arrived")).alias("request_count"),
            count_if("arrived").alias("message_count"),
        )
    )
    missing_count = col("request_count") - col("message_count")
    return counts.withColumn("missing_count", missing_count).where(missing_count > 0)


def resend_missing(requests: DataFrame, messages: DataFrame, topic: Topic) -> DataFrame:
    """Publish one message per missing event, and return the missing events with their counts."""
    missing = materialize(find_missing_messages(requests, messages))
    topic.publish(encode_messages(numbered_copies(missing, "missing_count", "copy")))
    return missing


@job
def resend_lost_requests(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Find and republish tracking requests that were never delivered as messages.

    A request counts as delivered if it is in the message archive or on ``topic``, so reruns publish
    nothing. The topic is assumed to start where the archive ends, and defaults to a new folder.
    """
    shop = ShopData(spark, data_dir)
    topic = topic or FolderTopic(resolve_output_folder(spark, None))
    messages = shop.tracking_messages.union(topic.read(spark))
    return resend_missing(shop.track_requests, messages, topic)
