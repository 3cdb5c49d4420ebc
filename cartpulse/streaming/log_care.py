"""Jobs that ingest the stream into the event log and run log maintenance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cartpulse.functions.times import utc_day_start
from cartpulse.operators.events import get_account_emails, filter_unknown_accounts
from cartpulse.operators.joins import lookup
from cartpulse.plans.loading import get_accounts_table, insert_new_accounts
from cartpulse.plans.privacy import erase_from_log, get_requester_emails
from cartpulse.plans.upkeep import (
    EXPIRY_CUTOFF,
    compact,
    expire_before,
    get_or_create_log,
)
from cartpulse.registry import job
from cartpulse.sources.event_log import EventLog, LogSnapshot, RejectedEvents
from cartpulse.sources.shop import ShopData
from cartpulse.sources.targets import TargetTable
from cartpulse.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)
from cartpulse.streaming.runs import ARCHIVE_SOURCE, StreamSource
from cartpulse.streaming.tracking import TrackingTargets, build_log_output


def summarize_log(snapshot: LogSnapshot) -> DataFrame:
    """Summarize retained events by email and product, and archived events by product."""
    aggregates = (
        count("*").alias("event_count"),
        F.max("event_time").alias("last_seen"),
    )
    grouped_events = snapshot.events.groupBy(
        lit("log").alias("store"), "email", "product_id"
    )
    archive_df = snapshot.archive.withColumn("store", lit("archive"))
    return grouped_events.agg(*aggregates).unionByName(
        archive_df, allowMissingColumns=True
    )


@job
def maintain_event_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
    cutoff: date = EXPIRY_CUTOFF,
) -> DataFrame:
    """Append new events to the log, then apply erasure requests, expiry and compaction.

    Each step publishes the updated log to ``output_dir``, where all jobs read it. No messages are
    rejected, and the job is idempotent.
    """
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    log = get_or_create_log(shop, output_path)
    output_data = ShopData(spark, output_path)
    run = source.open(shop, output_path)
    run.feed(
        build_log_output(run.events(), TrackingTargets.in_folder(spark, output_path))
    )
    erase_from_log(
        output_data, get_requester_emails(shop.privacy_requests, "erase"), log
    )
    expire_before(output_data, utc_day_start(cutoff), log)
    compact(output_data, log)
    return summarize_log(log.history())


def reprocess_rejected_events(
    rejects: RejectedEvents, users: DataFrame, log: TargetTable
) -> None:
    """Move rejected events whose email now matches an account into the log, exactly once."""

    def split_by_account(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        unmatched_df = materialize(
            filter_unknown_accounts(df, get_account_emails(users))
        )
        return (
            lookup(df, unmatched_df.select("email").distinct(), "email", "left_anti"),
            unmatched_df,
        )

    with scratch_scope():
        rejects.move(split_by_account, log)


@job
def readmit_rejected_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
) -> DataFrame:
    """Move rejected events into the log once a user feed adds an account for their email.

    Processes the stream backlog first, then loads ``user_feed`` and ``signup_feed`` into the
    accounts table in that order, reprocessing rejects after each. Returns logged and rejected rows.
    """
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    accounts = get_accounts_table(spark, output_path)
    targets = TrackingTargets.in_folder(spark, output_path)
    if not accounts.exists():
        accounts.replace(get_account_emails(shop.shop_users))
    run = source.open(shop, output_path)
    run.feed(build_log_output(run.events(), targets, ShopData(spark, output_path)))

    log = EventLog(spark, output_path)
    rejects = RejectedEvents(spark, output_path)
    for feed_df in (shop.user_feed, shop.signup_feed):
        insert_new_accounts(feed_df, accounts)
        reprocess_rejected_events(rejects, accounts.read(), log)
    rejected_df = rejects.read().selectExpr(
        "*", "'reject' AS destination", "false AS readmitted"
    )
    return rejected_df.unionByName(
        log.read_marked().withColumn("destination", lit("log"))
    )
