"""A folder's versioned event log, and the rejected events awaiting readmission to it."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartpulse import schemas
from cartpulse.functions.times import utc_day
from cartpulse.sources.folders import FolderTable, Manifest
from cartpulse.sources.targets import Batch, TargetTable

_STORED_EVENTS_SCHEMA = f"{schemas.EVENTS}, readmitted boolean"
_ARCHIVE, _LEAVING = "archive", "leaving"
_DAY_PARTITION_PREFIX = "event_day="

#: Returns events with lower-cased emails and ``event_day``, and a callback to verify written rows.
DayPartitioner = Callable[[DataFrame], tuple[DataFrame, Callable[[DataFrame], None]]]


class LogSnapshot(NamedTuple):
    """A snapshot of one log version: its events and any per-product counts of expired events.

    ``parquet_bytes`` is the size of ``tracking_log.parquet`` when it was ingested into the log.
    Until it is ingested, the log holds only the events that follow those in that file.
    """

    events: DataFrame
    archive: DataFrame | None = None
    is_lower_cased: bool = False
    parquet_bytes: int | None = None
    version: int = 0


class EventLog(FolderTable):
    """A versioned event table. Each append, erasure, expiry or compaction publishes a new version.

    Counts of expired events are committed in the same version, so readers see each event exactly
    once, in either the log or the archive. Every version tracks the batches already applied, so
    replaying a batch cannot restore deleted rows. Appended rows must have lower-cased emails.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, f"{folder}/tracking_log", _STORED_EVENTS_SCHEMA)

    def history(self, schema: str = schemas.EVENTS) -> LogSnapshot | None:
        """Return the current snapshot, or None if no version has been published."""
        manifest = self.manifest()
        if manifest.version == 0:
            return None
        parts = dict(manifest.parts)
        archive_part = parts.pop(_ARCHIVE, None)
        return LogSnapshot(
            self._read(parts.values(), schema),
            self._read([archive_part], schemas.COUNTS) if archive_part else None,
            manifest.properties.get("is_lower_cased", True),
            manifest.properties.get("parquet_bytes"),
            manifest.version,
        )

    def read(self, schema: str = schemas.EVENTS) -> DataFrame:
        """Read the events in the current version."""
        return (
            snapshot.events
            if (snapshot := self.history(schema))
            else self._read([], schema)
        )

    def read_marked(self) -> DataFrame:
        """Read the events, flagging those ``readmitted`` since the log was last rewritten."""
        return self.read(_STORED_EVENTS_SCHEMA).fillna({"readmitted": False})

    def read_days(self, days: Iterable[date | None]) -> DataFrame:
        """Read the compacted events for the given days, pruning all other partitions."""
        parts = self.manifest().parts
        # Spark writes null partition values to the Hive default partition.
        partition_names = {
            f"{_DAY_PARTITION_PREFIX}{day or '__HIVE_DEFAULT_PARTITION__'}"
            for day in days
        }
        return self._read(
            (parts[name] for name in sorted(partition_names & parts.keys())),
            schemas.EVENTS,
        )

    def rewrite(self, snapshot: LogSnapshot) -> None:
        """Overwrite the log with the snapshot's events and archived counts."""
        base = self._base_of(snapshot)
        self._publish_history(
            base, {"history": self._write(snapshot.events, self.schema)}, snapshot
        )

    def rewrite_by_day(
        self, snapshot: LogSnapshot, partitioner: DayPartitioner
    ) -> None:
        """Like :meth:`rewrite`, but partitioned by day. Publishes nothing if verification fails."""
        base = self._base_of(snapshot)
        parts = self._write_days(snapshot.events, partitioner)
        self._publish_history(base, parts, snapshot._replace(is_lower_cased=True))

    def is_by_day(self) -> bool:
        """Return whether the log is partitioned by day, ignoring uncompacted appends."""
        return any(
            name.startswith(_DAY_PARTITION_PREFIX) for name in self.manifest().parts
        )

    def fold_into_days(self, partitioner: DayPartitioner) -> None:
        """Merge uncompacted appends into their day partitions, leaving other partitions untouched."""
        base = self.manifest()
        compacted_parts = {
            n: base.parts[n]
            for n in base.parts
            if n.startswith((_DAY_PARTITION_PREFIX, _ARCHIVE))
        }
        if uncompacted_parts := [
            part for name, part in base.parts.items() if name not in compacted_parts
        ]:
            appended = self._read(uncompacted_parts, schemas.EVENTS)
            affected_days = appended.select(utc_day("event_time")).distinct().collect()
            events = self.read_days(day for (day,) in affected_days).union(appended)
            self._publish(
                base, {**compacted_parts, **self._write_days(events, partitioner)}
            )

    def _base_of(self, snapshot: LogSnapshot) -> Manifest:
        base = self.manifest()
        if base.applied and base.version != snapshot.version:
            raise RuntimeError(
                f"{self.path} has changed since it was read; run the job again"
            )
        return base

    def _write_days(
        self, events: DataFrame, partitioner: DayPartitioner
    ) -> dict[str, str]:
        events, verify = partitioner(events)
        part = self._write(
            events, f"{schemas.EVENTS}, event_day date", partition_by="event_day"
        )
        partition_names = [
            name
            for name in (self.path / part).names()
            if name.startswith(_DAY_PARTITION_PREFIX)
        ]
        partition_paths = {name: f"{part}/{name}" for name in partition_names}
        verify(self._read(partition_paths.values(), schemas.EVENTS))
        return partition_paths

    def _publish_history(
        self, base: Manifest, parts: dict[str, str], snapshot: LogSnapshot
    ) -> None:
        if snapshot.archive is not None:
            parts[_ARCHIVE] = self._write(snapshot.archive, schemas.COUNTS)
        properties = {
            "parquet_bytes": snapshot.parquet_bytes,
            "is_lower_cased": snapshot.is_lower_cased,
        }
        self._publish(base, parts, None, properties)

    def _arranged(self, events: DataFrame, is_merge: bool) -> DataFrame:
        return (events.orderBy if is_merge else events.sortWithinPartitions)(
            "email", "event_time"
        )


class RejectedEvents(FolderTable):
    """A quarantine table for events whose email did not match an account."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, f"{folder}/rejected_events", schemas.EVENTS)

    def move(
        self,
        split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
        log: TargetTable,
    ) -> None:
        """Apply ``split`` to the rows, moving the first DataFrame to the log and keeping the second.

        Rows to move are staged first, and their staging folder identifies the batch appended to
        the log. After a failure at any point, the next call completes the move without duplicates.
        """
        self.finish_move(log)
        base = self.manifest()
        to_move, retained = split(self._read(base.parts.values(), self.schema))
        if not to_move.isEmpty():
            tables = {_LEAVING: to_move, "staying": retained}
            self._publish(
                base, {name: self._write(tables[name], self.schema) for name in tables}
            )
            self.finish_move(log)

    def finish_move(self, log: TargetTable) -> None:
        """Complete any pending move by appending its staged rows to the log."""
        base = self.manifest()
        parts = dict(base.parts)
        if staged_part := parts.pop(_LEAVING, None):
            readmitted = self._read([staged_part], self.schema).selectExpr(
                "*", "true AS readmitted"
            )
            log.append(readmitted, Batch(staged_part))
            self._publish(base, parts)
