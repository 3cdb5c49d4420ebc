"""The shop's input tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartpulse import schemas
from cartpulse.functions.text import normalize_email
from cartpulse.sources.event_log import EventLog, LogSnapshot
from cartpulse.sources.files import SharedPath
from cartpulse.sources.folders import FolderTable

_Selection = Callable[[DataFrame], DataFrame]


class CurrentDimensions(Protocol):
    """The product and user dimension tables, current as of each access."""

    @property
    def products(self) -> DataFrame:
        """The product catalog, one row per ``product_id``."""

    @property
    def shop_users(self) -> DataFrame:
        """User accounts, including an ``email`` column."""


@dataclass(frozen=True)
class ShopData:
    """A data folder that stores each table as ``<name>.parquet``, either a file or a folder.

    Jobs can also publish to this folder. A published products or users table takes precedence over
    the Parquet source. A streamed log extends the source Parquet log, while a log rewritten by
    erasure, retention or compaction replaces it.
    """

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet source."""
        return f"{self.data_dir}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _published(self, table: str, schema: str) -> FolderTable:
        return FolderTable(self.spark, f"{self.data_dir}/{table}", schema)

    def _current(self, table: str, schema: str) -> DataFrame:
        published = self._published(table, schema)
        return published.read() if published.exists() else self._read(table, schema)

    @property
    def published_log(self) -> EventLog:
        """The event log that jobs maintain in this folder."""
        return EventLog(self.spark, self.data_dir)

    def history(self) -> LogSnapshot:
        """Return a consistent snapshot of the full event log."""
        return self._continued(self.published_log.history(), lambda df: df)

    def history_to_rewrite(self) -> LogSnapshot:
        """Return :meth:`history`, marking the Parquet log as ingested if it is not already."""
        history = self.history()
        if history.parquet_bytes is not None:
            return history
        return history._replace(parquet_bytes=self._parquet_log_bytes())

    def check_taken_in(self, snapshot: LogSnapshot) -> None:
        """Raise if the Parquet log has grown since ingestion, as its new events would be missed."""
        if self._parquet_log_bytes() > snapshot.parquet_bytes:
            raise ValueError(
                f"{self.path('tracking_log')} has grown since a published log replaced it; "
                "move the new files away and append their events to that log"
            )

    def _parquet_log_bytes(self) -> int:
        log_path = SharedPath(self.spark, self.path("tracking_log"))
        return log_path.size() if log_path.exists() else 0

    def _continued(
        self, snapshot: LogSnapshot | None, filter_fn: _Selection
    ) -> LogSnapshot:
        """Union the filtered Parquet log with the snapshot, unless it was already ingested."""
        if snapshot is None:
            return LogSnapshot(filter_fn(self._read("tracking_log", schemas.EVENTS)))
        if snapshot.parquet_bytes is not None:
            self.check_taken_in(snapshot)
        elif SharedPath(self.spark, self.path("tracking_log")).exists():
            events = filter_fn(self._read("tracking_log", schemas.EVENTS)).union(
                snapshot.events
            )
            return snapshot._replace(events=events, is_lower_cased=False)
        return snapshot

    @property
    def tracking_log(self) -> DataFrame:
        """All stored events. There is no primary key; identical rows are separate events."""
        return self.history().events

    def events_of(self, email: str | None) -> DataFrame:
        """Return one shopper's events, with predicate pushdown if stored emails are lowercase."""
        key = normalize_email(lit(email))
        if snapshot := self.published_log.history():
            email_col = col("email") if snapshot.is_lower_cased else normalize_email()
            snapshot = snapshot._replace(events=snapshot.events.where(email_col == key))
        return self._continued(
            snapshot, lambda df: df.where(normalize_email() == key)
        ).events

    @property
    def tracking_messages(self) -> DataFrame:
        """Archived tracking topic records that have not been ingested into the log yet."""
        return self._read("tracking_messages", schemas.MESSAGES)

    @property
    def track_requests(self) -> DataFrame:
        """Raw tracking requests received by the web server."""
        return self._read("track_requests", schemas.TRACK_REQUESTS)

    @property
    def products(self) -> DataFrame:
        """The product catalog, one row per ``product_id``."""
        return self._current("products", schemas.PRODUCTS)

    @property
    def shop_users(self) -> DataFrame:
        """User accounts. Two emails may differ only by case."""
        return self._current("shop_users", schemas.SHOP_USERS)

    @property
    def product_feed(self) -> DataFrame:
        """Unvalidated product records; a higher ``line_id`` means a later arrival."""
        return self._read("product_feed", schemas.PRODUCT_FEED)

    @property
    def user_feed(self) -> DataFrame:
        """Unvalidated account records; a higher ``line_id`` means a later arrival."""
        return self._read("user_feed", schemas.USER_FEED)

    @property
    def signup_feed(self) -> DataFrame:
        """A later batch of account records, with the same schema as ``user_feed``."""
        return self._read("signup_feed", schemas.USER_FEED)

    @property
    def login_attempts(self) -> DataFrame:
        """Login form submissions. Rows with the same ``attempt_id`` are duplicates."""
        return self._read("login_attempts", schemas.LOGIN_ATTEMPTS)

    @property
    def privacy_requests(self) -> DataFrame:
        """Shoppers' requests to erase or export their data."""
        return self._read("privacy_requests", schemas.PRIVACY_REQUESTS)
