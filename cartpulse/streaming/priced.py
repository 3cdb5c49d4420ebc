"""An event log enriched with each product's name and price as of processing time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartpulse import schemas
from cartpulse.operators.events import EVENT_COLUMNS
from cartpulse.operators.joins import lookup, prefilter_dimension
from cartpulse.registry import job
from cartpulse.sources.database import Database
from cartpulse.sources.folders import FolderTable
from cartpulse.sources.shop import CurrentDimensions, ShopData
from cartpulse.sources.shop_database import ShopDatabase
from cartpulse.sources.targets import Batch
from cartpulse.sources.workspace import cached, resolve_output_folder
from cartpulse.streaming.runs import ARCHIVE_SOURCE, Output, StreamSource
from cartpulse.streaming.tracking import route_events_by_account, union_with_destination

PRICED_EVENTS_SCHEMA = (
    f"msg_offset bigint, {schemas.EVENTS}, name string, price decimal(10,2)"
)


class PricedLog:
    """``log`` and ``rejects`` tables, with each batch validated against the current dimensions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.log = FolderTable(spark, f"{folder}/priced_log", PRICED_EVENTS_SCHEMA)
        self.rejects = FolderTable(
            spark, f"{folder}/priced_rejects", PRICED_EVENTS_SCHEMA
        )

    def output(self, events: DataFrame, dimensions: CurrentDimensions) -> Output:
        """Build the streaming output that enriches events and routes them by account."""

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            prices_df = dimensions.products.select("product_id", "name", "price")
            enriched_df = lookup(
                batch_df,
                prefilter_dimension(prices_df, batch_df, "product_id"),
                "product_id",
                "left",
            )
            with cached(enriched_df):
                route_events_by_account(
                    enriched_df, batch, dimensions, self.log, self.rejects
                )

        return Output(
            "priced_log", events.select("msg_offset", *EVENT_COLUMNS), write_batch
        )

    def read(self) -> DataFrame:
        """Return the union of logged and rejected rows, with a ``destination`` column."""
        combined_df = union_with_destination(self.log, self.rejects)
        return combined_df.select(
            "msg_offset", *EVENT_COLUMNS, "destination", "name", "price"
        )


@job
def track_with_current_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: StreamSource = ARCHIVE_SOURCE,
    database: Database | None = None,
) -> DataFrame:
    """Log events with the current product name and price, validating accounts in every batch.

    The catalog and accounts are read from ``database`` if given, otherwise from ``data_dir``.
    Changes to them apply from the next batch and do not affect rows already written.
    """
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    run = source.open(shop, output_path)
    priced_log = PricedLog(spark, output_path)
    run.feed(
        priced_log.output(
            run.events(), ShopDatabase(spark, database) if database else shop
        )
    )
    return priced_log.read()
