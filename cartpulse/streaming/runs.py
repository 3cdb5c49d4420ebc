"""Starts a job's streaming queries from a single topic and stops them together."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartpulse.operators.codec import decode_messages
from cartpulse.session import session_settings
from cartpulse.sources.files import SharedPath
from cartpulse.sources.replay import ArchiveReplay
from cartpulse.sources.shop import ShopData
from cartpulse.sources.targets import Batch
from cartpulse.sources.topics import Topic
from cartpulse.sources.workspace import cached, scratch_scope

_POLL_SECONDS = 0.5


class IncompleteRunError(RuntimeError):
    """Raised when a run's output tables are missing messages."""


@dataclass(frozen=True)
class Output:
    """A streaming query definition: a streaming DataFrame and its micro-batch writer.

    After a crash, the last batch is replayed to ``write`` with the same :class:`Batch`. A stateless
    output that reads only the first rows can set ``only_peeks`` to avoid decoding the full batch.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, Batch], None]
    mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    only_peeks: bool = False

    def handle(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write a micro-batch, caching it to avoid recomputation unless ``only_peeks`` is set."""
        if self.only_peeks:
            self.write(batch_df, batch)
            return
        with cached(batch_df), scratch_scope():
            # Materializing the batch updates the query's state even if ``write`` skips it as a
            # replay, and lets the optimizer choose join strategies from the actual batch size.
            batch_df.count()
            self.write(batch_df, batch)


@dataclass(frozen=True)
class StreamRun:
    """A topic and the durable checkpoint directory for a job's offsets and state.

    With a trigger ``interval`` such as ``"10 seconds"``, the job runs until stopped. Without one,
    it processes all available messages and exits.
    """

    spark: SparkSession
    topic: Topic
    checkpoint: str
    interval: str | None = None

    def events(self) -> DataFrame:
        """Return a stream of the topic's records with their decoded event columns."""
        return decode_messages(self.topic.read_stream(self.spark))

    def feed(self, *outputs: Output) -> None:
        """Run the outputs from their checkpoints, stopping all if one fails or is stopped.

        Raises an error if a watermark drops a message or an ``availableNow`` run stops mid-batch.
        """
        with self.running(*outputs) as queries:
            active_queries = {
                output.name: query for output, query in zip(outputs, queries)
            }
            while active_queries:
                for name, query in list(active_queries.items()):
                    terminated = query.awaitTermination(_POLL_SECONDS)
                    _check_no_watermark_drops(query)
                    if terminated and self.interval:
                        return
                    if terminated:
                        self._check_last_batch_finished(name)
                        del active_queries[name]

    @contextmanager
    def running(self, *outputs: Output) -> Iterator[list[StreamingQuery]]:
        """Start a query for each output and stop them all when the context exits."""
        queries: list[StreamingQuery] = []
        try:
            for output in outputs:
                queries.append(self._start(output))
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _start(self, output: Output) -> StreamingQuery:
        query_future: Future[StreamingQuery] = Future()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            _check_no_watermark_drops(query_future.result())
            # The query id is per checkpoint, so a new checkpoint's batches aren't treated as replays.
            output.handle(batch_df, Batch(query_future.result().id, batch_id))

        checkpoint = f"{self.checkpoint}/{output.name}"
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = output.rows.writeStream.outputMode(output.mode).trigger(**trigger)
        # A query captures the session configuration when it starts.
        with session_settings(self.spark, output.settings):
            query = writer.foreachBatch(write_batch).start(
                checkpointLocation=checkpoint
            )
        query_future.set_result(query)
        return query

    def _check_last_batch_finished(self, name: str) -> None:
        checkpoint = SharedPath(self.spark, f"{self.checkpoint}/{name}")
        last_started_id, last_committed_id = (
            max(
                (
                    int(entry)
                    for entry in (checkpoint / log_dir).names()
                    if entry.isdigit()
                ),
                default=None,
            )
            for log_dir in ("offsets", "commits")
        )
        if last_started_id != last_committed_id:
            raise IncompleteRunError(
                f"the output {name!r} was stopped; run again to resume it"
            )


def _check_no_watermark_drops(query: StreamingQuery) -> None:
    # Fetching progress as JSON takes two JVM calls; building the progress object takes dozens.
    if java_progress := query._jsq.lastProgress():
        progress = json.loads(java_progress.json())
        if any(
            operator["numRowsDroppedByWatermark"]
            for operator in progress["stateOperators"]
        ):
            raise IncompleteRunError(
                f"batch {progress['batchId']} held timely messages for windows that were closed; "
                "count them by a new run with a higher drift_seconds"
            )


@dataclass(frozen=True)
class StreamSource:
    """A streaming job's input: a live ``topic`` or, by default, the data folder's message archive.

    Each archive run ingests all messages that are in the archive when it starts.
    """

    topic: Topic | None = None
    interval: str | None = None
    replay_batches: int = 3

    def open(self, shop: ShopData, output_path: str) -> StreamRun:
        """Create a run that stores its checkpoints under ``output_path``."""
        replay = ArchiveReplay(shop.spark, f"{output_path}/replay", self.replay_batches)
        topic = self.topic or replay.topic(shop.path("tracking_messages"))
        return StreamRun(shop.spark, topic, f"{output_path}/checkpoints", self.interval)


ARCHIVE_SOURCE = StreamSource()
