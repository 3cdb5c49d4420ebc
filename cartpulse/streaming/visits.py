"""Streaming sessionization of shopper events. Each session is written once, when it closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, session_window

from cartpulse.operators.events import filter_not_null
from cartpulse.plans.shoppers import SESSION_GAP_SECONDS, session_aggregates
from cartpulse.registry import job
from cartpulse.sources.folders import FolderTable
from cartpulse.sources.shop import ShopData
from cartpulse.sources.targets import TargetTable
from cartpulse.sources.workspace import resolve_output_folder
from cartpulse.streaming.runs import ARCHIVE_SOURCE, Output, StreamRun, StreamSource
from cartpulse.streaming.timeliness import DRIFT_SECONDS, filter_timely_with_watermark

_MEASURES_SCHEMA = (
    "session_start timestamp, session_end timestamp, event_count bigint, add_count bigint, "
    "purchase_count bigint"
)
SESSIONS_SCHEMA = f"email string, {_MEASURES_SCHEMA}"
_STATE_SCHEMA = f"struct<email string, session_window struct<start timestamp, end timestamp>, {_MEASURES_SCHEMA}>"

_OUTPUT_NAME = "sessions"
# Merge sessions within each partition first, so that a hot email key shuffles few rows.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def build_sessions_output(
    events: DataFrame,
    sessions_table: TargetTable,
    gap_seconds: int = SESSION_GAP_SECONDS,
    drift_seconds: int = DRIFT_SECONDS,
) -> Output:
    """Build an output that appends a session and evicts its state once the watermark passes it."""
    sessions_df = (
        filter_timely_with_watermark(filter_not_null(events, "email"), drift_seconds)
        .groupBy("email", session_window("event_time", f"{gap_seconds} seconds"))
        .agg(F.min("event_time").alias("session_start"), *session_aggregates())
        .drop("session_window")
    )
    return Output(
        _OUTPUT_NAME,
        sessions_df,
        sessions_table.append,
        settings=_LOCAL_SESSION_MERGE_CONF,
    )


def read_all_sessions(run: StreamRun, sessions_table: FolderTable) -> DataFrame:
    """Return the closed sessions plus the open ones from the stopped query's state store."""
    closed_sessions_df = sessions_table.read()
    if not sessions_table.exists():
        return closed_sessions_df
    # The state value contains the grouping key followed by the aggregates in declaration order.
    state_df = run.spark.read.format("statestore").load(
        f"{run.checkpoint}/{_OUTPUT_NAME}"
    )
    open_sessions_df = state_df.select(
        col("value").cast(_STATE_SCHEMA).alias("session")
    )
    return closed_sessions_df.unionByName(
        open_sessions_df.select("session.*").drop("session_window")
    )


@job
def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
    gap_seconds: int = SESSION_GAP_SECONDS,
    drift_seconds: int = DRIFT_SECONDS,
) -> DataFrame:
    """Emit each shopper's sessions from the stream after an inactivity gap (default 30 minutes)."""
    output_path = resolve_output_folder(spark, output_dir)
    sessions_table = FolderTable(spark, f"{output_path}/sessions", SESSIONS_SCHEMA)
    run = source.open(ShopData(spark, data_dir), output_path)
    run.feed(
        build_sessions_output(run.events(), sessions_table, gap_seconds, drift_seconds)
    )
    return read_all_sessions(run, sessions_table)
