"""The tracking job: streams the topic to the event log, running counts and a monitoring tap.

Every message produces one event, even if it is corrupt, late or a duplicate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cartpulse import schemas
from cartpulse.operators.events import (
    EVENT_COLUMNS,
    get_accounts_for_batch,
    filter_unknown_accounts,
)
from cartpulse.operators.joins import fits_broadcast, lookup
from cartpulse.operators.popularity import count_by_product, rank_counts
from cartpulse.plans.counts import get_counts_table
from cartpulse.registry import job
from cartpulse.sources.database import Database, DatabaseTable
from cartpulse.sources.event_log import EventLog, RejectedEvents
from cartpulse.sources.folders import FolderTable
from cartpulse.sources.shop import CurrentDimensions, ShopData
from cartpulse.sources.shop_database import (
    COUNTS_COLUMNS,
    COUNTS_TABLE,
    LOG_COLUMNS,
    LOG_TABLE,
    ShopDatabase,
)
from cartpulse.sources.targets import Batch, TargetTable
from cartpulse.sources.workspace import resolve_output_folder
from cartpulse.streaming.runs import ARCHIVE_SOURCE, Output, StreamRun, StreamSource

BatchCallback = Callable[[DataFrame, Batch], None]


@dataclass(frozen=True)
class TrackingTargets:
    """The tracking job's target tables. The log and counts may be database tables."""

    log: TargetTable
    rejects: FolderTable
    counts: TargetTable

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> TrackingTargets:
        """Return targets that store all three tables in subfolders of ``folder``."""
        log = EventLog(spark, folder)
        rejects = RejectedEvents(spark, folder)
        return cls(log, rejects, get_counts_table(spark, folder))


@dataclass(frozen=True)
class ConsoleBatchPrinter:
    """Prints the first ``rows`` events of each batch.

    Used instead of Spark's console sink, which collects the entire batch.
    """

    rows: int = 20

    def __call__(self, events: DataFrame, batch: Batch) -> None:
        print(f"Batch {batch.number}")
        events.show(self.rows, truncate=False)


def route_events_by_account(
    batch_df: DataFrame,
    batch: Batch,
    tables: CurrentDimensions,
    log: TargetTable,
    rejects: FolderTable,
) -> None:
    """Append events whose email has no current account to ``rejects``, and the rest to ``log``.

    The log rows come from an anti join against the committed rejects, so a batch replayed after a
    crash is split the same way even if the accounts have since changed.
    """
    rejects.append(
        filter_unknown_accounts(
            batch_df, get_accounts_for_batch(tables.shop_users, batch_df)
        ),
        batch,
    )
    rejected_emails_df = rejects.read_latest().select("email")
    # Duplicates are harmless in a broadcast anti join, so skip distinct() and its shuffle there.
    rejected_emails_df = (
        rejected_emails_df
        if fits_broadcast(rejected_emails_df)
        else rejected_emails_df.distinct()
    )
    log.append(lookup(batch_df, rejected_emails_df, "email", "left_anti"), batch)


def union_with_destination(log: TargetTable, rejects: TargetTable) -> DataFrame:
    """Return the union of logged and rejected rows, with a ``destination`` column."""
    log_df = log.read().withColumn("destination", lit("log"))
    return log_df.union(rejects.read().withColumn("destination", lit("reject")))


def build_log_output(
    events: DataFrame, targets: TrackingTargets, tables: CurrentDimensions | None = None
) -> Output:
    """Build an output that appends to the log, rejecting unknown emails if ``tables`` is given."""

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        route_events_by_account(batch_df, batch, tables, targets.log, targets.rejects)

    output_df = events.select(*EVENT_COLUMNS)
    return Output(
        "log", output_df, targets.log.append if tables is None else route_batch
    )


def build_counts_output(events: DataFrame, table: TargetTable) -> Output:
    """Build an output that overwrites ``table`` with all-time product counts after each batch."""

    def write_batch(counts_df: DataFrame, batch: Batch) -> None:
        # The counts table in the shop database has no rank column.
        table.replace(
            counts_df if isinstance(table, DatabaseTable) else rank_counts(counts_df),
            batch,
        )

    return Output("counts", count_by_product(events), write_batch, mode="complete")


def track(
    run: StreamRun,
    targets: TrackingTargets,
    tables: CurrentDimensions | None = None,
    tap: BatchCallback | None = ConsoleBatchPrinter(),
) -> None:
    """Run all tracking queries until they finish, or until one fails or is stopped.

    Calling this again with the same checkpoint resumes the job. Committed batches are not reread,
    and replaying a batch that was written but not yet committed leaves the tables unchanged.
    """
    events = run.events()
    outputs = [
        build_log_output(events, targets, tables),
        build_counts_output(events, targets.counts),
    ]
    if tap is not None:
        is_console_tap = isinstance(tap, ConsoleBatchPrinter)
        outputs.append(
            Output("tap", events.select(*EVENT_COLUMNS), tap, only_peeks=is_console_tap)
        )
    run.feed(*outputs)


def build_reconciliation_report(targets: TrackingTargets) -> DataFrame:
    """Return each product's published count alongside its logged and rejected row counts."""
    dfs = [
        targets.counts.read().select("product_id", "event_count"),
        targets.log.read().select("product_id", "event_time", lit(1).alias("logged")),
        targets.rejects.read().select("product_id", lit(1).alias("rejected")),
    ]
    combined_df = dfs.pop()
    for df in dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df.groupBy("product_id").agg(
        F.sum("event_count").alias("event_count"),
        count("logged").alias("logged_count"),
        count("rejected").alias("rejected_count"),
        F.min("event_time").alias("first_logged"),
        F.max("event_time").alias("last_logged"),
    )


@job
def run_tracking_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
    database: Database | None = None,
    tap: str = "console",
    tap_rows: int = ConsoleBatchPrinter.rows,
) -> DataFrame:
    """Decode cart messages and write to the event log, running product counts and a monitoring tap.

    ``tap`` is ``console`` (print the first ``tap_rows`` events of each batch), ``table`` (write all
    events to ``tapped_events``) or ``none``. Rerunning with the same ``output_dir`` resumes the job.

    If ``database`` is given, emails are validated against its users table, and the log and counts
    are written to it. The counts table's primary key means the count for null ids is omitted.
    """
    if database is not None and output_dir is None:
        raise ValueError(
            "without an output_dir for its checkpoint, each run would log all again"
        )
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    tap_table = FolderTable(spark, f"{output_path}/tapped_events", schemas.EVENTS)
    tap_callbacks = {
        "console": ConsoleBatchPrinter(tap_rows),
        "table": tap_table.append,
        "none": None,
    }
    if tap not in tap_callbacks:
        raise ValueError(f"the tap must be one of {', '.join(tap_callbacks)}")

    targets = TrackingTargets.in_folder(spark, output_path)
    dimensions = shop
    if database is not None:
        dimensions = ShopDatabase(spark, database)
        targets = replace(
            targets,
            log=DatabaseTable(spark, database, LOG_TABLE, LOG_COLUMNS),
            counts=DatabaseTable(spark, database, COUNTS_TABLE, COUNTS_COLUMNS),
        )
    track(source.open(shop, output_path), targets, dimensions, tap_callbacks[tap])
    return build_reconciliation_report(targets).drop("first_logged")


@job
def append_event_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
) -> DataFrame:
    """Append the message stream to the event log, quarantining events from unknown accounts."""
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    run = source.open(shop, output_path)
    targets = TrackingTargets.in_folder(spark, output_path)
    run.feed(build_log_output(run.events(), targets, shop))
    return union_with_destination(targets.log, targets.rejects)


@job
def publish_popularity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
) -> DataFrame:
    """Publish ranked all-time event counts per product from the stream."""
    output_path = resolve_output_folder(spark, output_dir)
    run = source.open(ShopData(spark, data_dir), output_path)
    table = get_counts_table(spark, output_path)
    run.feed(build_counts_output(run.events(), table))
    return table.read()
