"""Process shoppers' requests to erase or export their personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, isnull, lit, when

from cartpulse import schemas
from cartpulse.operators.events import filter_signed_in, with_normalized_email
from cartpulse.operators.joins import SkewedKey, lookup
from cartpulse.operators.ranking import with_rank_in_group
from cartpulse.plans.upkeep import prepare_target_log
from cartpulse.registry import job
from cartpulse.sources.event_log import EventLog, RejectedEvents
from cartpulse.sources.folders import FolderTable
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import materialize, resolve_output_folder

ERASURE_REPORT_SCHEMA = (
    "request_id bigint, requested_at timestamp, matched_events bigint"
)
EXPORT_SCHEMA = "email string, seq int, event_time timestamp, product_id bigint, action string, name string"


def get_requester_emails(requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct emails of requests that match ``kind`` exactly."""
    return (
        filter_signed_in(requests.where(col("kind") == kind)).select("email").distinct()
    )


def anonymize_log(log: DataFrame, emails: DataFrame) -> DataFrame:
    """Set the given emails to null in the log. All other emails keep their raw values."""
    normalized = with_normalized_email(log.withColumn("as_typed", col("email")))
    flagged = lookup(
        normalized, emails.withColumn("erased", lit(True)), "email", "left"
    )
    email = when(isnull("erased"), col("as_typed"))
    return flagged.withColumn("email", email).select(*log.columns)


def remove_users(users: DataFrame, emails: DataFrame) -> DataFrame:
    """Remove users whose normalized email is in ``emails``."""
    normalized = with_normalized_email(users.withColumn("as_typed", col("email")))
    remaining = normalized.join(emails, "email", "left_anti")
    return remaining.withColumn("email", col("as_typed")).select(*users.columns)


def erasure_report(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the events matched by each erasure request. The report contains no emails."""
    event_counts = (
        filter_signed_in(log).groupBy("email").agg(count("*").alias("matched_events"))
    )
    erasures = with_normalized_email(requests.where(col("kind") == "erase"))
    matched = event_counts.join(
        get_requester_emails(requests, "erase"), "email", "left_semi"
    )
    report = lookup(erasures, matched, "email", "left").fillna({"matched_events": 0})
    return report.select("request_id", "requested_at", "matched_events")


def erase_from_log(shop: ShopData, emails: DataFrame, target: EventLog) -> None:
    """Rewrite the shop's log to ``target``, anonymizing events for the given emails."""
    history = shop.history_to_rewrite()
    target.rewrite(history._replace(events=anonymize_log(history.events, emails)))


def get_erasure_reports_table(spark: SparkSession, folder: str) -> FolderTable:
    """Return the erasure audit table in a folder."""
    return FolderTable(spark, f"{folder}/erasure_report", ERASURE_REPORT_SCHEMA)


@job
def erase_user_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete requesters' accounts and anonymize their events, leaving popularity unchanged.

    If ``output_dir`` is the data folder, jobs no longer see the requesters' emails in the log,
    rejected events or accounts. Superseded files must be deleted separately by their owner.
    """
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    log = prepare_target_log(shop, output_path)
    emails = get_requester_emails(shop.privacy_requests, "erase")
    # Write the report first and keep the maximum counts, since a rerun cannot match erased events.
    reports = get_erasure_reports_table(spark, output_path)
    combined = erasure_report(shop.tracking_log, shop.privacy_requests).union(
        reports.read()
    )
    max_matched = F.max("matched_events").alias("matched_events")
    reports.replace(combined.groupBy("request_id", "requested_at").agg(max_matched))

    if (rejects := RejectedEvents(spark, output_path)).exists():
        rejects.finish_move(log)
        rejects.replace(anonymize_log(rejects.read(), emails))
    erase_from_log(shop, emails, log)
    users = FolderTable(spark, f"{output_path}/shop_users", schemas.SHOP_USERS)
    users.replace(remove_users(shop.shop_users, emails))
    return log.read()


def build_history_exports(
    log: DataFrame, products: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each export requester's events with product names and a chronological ``seq``."""
    requester_events = lookup(
        filter_signed_in(log),
        get_requester_emails(requests, "export"),
        "email",
        "left_semi",
    )
    requester_events = materialize(requester_events)
    sort_order = [
        asc_nulls_last(name) for name in ("event_time", "product_id", "action")
    ]
    ranked = with_rank_in_group(
        requester_events, SkewedKey(requester_events, "email"), sort_order
    )
    product_names = products.select("product_id", "name")
    return (
        SkewedKey(requester_events, "product_id")
        .lookup(ranked, product_names, "left")
        .select(
            "email",
            col("rank").alias("seq"),
            "event_time",
            "product_id",
            "action",
            "name",
        )
    )


@job
def export_user_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each requester's full event history, with product names, as sorted JSON lines."""
    shop = ShopData(spark, data_dir)
    export = FolderTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/export",
        EXPORT_SCHEMA,
        "json",
    )
    histories = build_history_exports(
        shop.tracking_log, shop.products, shop.privacy_requests
    )
    export.replace(histories.orderBy("email", "seq"))
    return export.read()
