"""Hourly data quality report for the topic's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, isnull, lit

from cartpulse import schemas
from cartpulse.functions.times import utc_hour
from cartpulse.operators.events import get_accounts_for_batch
from cartpulse.operators.joins import SkewedKey, prefilter_dimension
from cartpulse.registry import job
from cartpulse.sources.folders import FolderTable
from cartpulse.sources.shop import CurrentDimensions, ShopData
from cartpulse.sources.targets import Batch, TargetTable
from cartpulse.sources.workspace import resolve_output_folder
from cartpulse.streaming.runs import ARCHIVE_SOURCE, Output, StreamSource
from cartpulse.streaming.timeliness import TOLERANCE_SECONDS, delay_seconds

HEALTH_REPORT_SCHEMA = (
    "hour_start timestamp, message_count bigint, corrupt_count bigint, anonymous_count bigint, "
    "unknown_user_count bigint, no_product_count bigint, unknown_product_count bigint, "
    "late_count bigint"
)


def compute_hourly_health(
    events: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Count decoded messages and each type of data quality issue per hour of ``broker_time``."""
    catalog = prefilter_dimension(products.select("product_id"), events, "product_id")
    catalog = catalog.withColumn("listed", lit(True))
    accounts = (
        get_accounts_for_batch(users, events).distinct().withColumn("known", lit(True))
    )
    enriched_df = SkewedKey(events, "email").lookup(events, accounts, "left")
    enriched_df = SkewedKey(events, "product_id").lookup(enriched_df, catalog, "left")
    return enriched_df.groupBy(utc_hour("broker_time").alias("hour_start")).agg(
        count("*").alias("message_count"),
        count_if("is_corrupt").alias("corrupt_count"),
        count_if(isnull("email")).alias("anonymous_count"),
        count_if(isnotnull("email") & isnull("known")).alias("unknown_user_count"),
        count_if(isnull("product_id")).alias("no_product_count"),
        count_if(isnotnull("product_id") & isnull("listed")).alias(
            "unknown_product_count"
        ),
        count_if(delay_seconds() > TOLERANCE_SECONDS).alias("late_count"),
    )


def build_health_output(
    events: DataFrame,
    dimensions: CurrentDimensions,
    report: TargetTable,
    quarantine: TargetTable,
) -> Output:
    """Build an output that updates the hourly report and quarantines raw corrupt records."""

    def write_batch(df: DataFrame, batch: Batch) -> None:
        quarantine.append(df.where("is_corrupt"), batch)
        counts = compute_hourly_health(
            df.drop("value"), dimensions.products, dimensions.shop_users
        )
        combined_df = counts.unionByName(report.read())
        sums = [
            F.sum(name).alias(name)
            for name in combined_df.columns
            if name != "hour_start"
        ]
        report.replace(combined_df.groupBy("hour_start").agg(*sums), batch)

    return Output("health", events.drop("action"), write_batch)


@job
def stream_message_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
) -> DataFrame:
    """Monitor the topic for corrupt, late and anonymous messages and unknown products and users."""
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    report = FolderTable(spark, f"{output_path}/health", HEALTH_REPORT_SCHEMA)
    quarantine = FolderTable(spark, f"{output_path}/corrupt", schemas.RAW_RECORDS)
    run = source.open(shop, output_path)
    run.feed(build_health_output(run.events(), shop, report, quarantine))
    return report.read()
