"""Replay archived records as a topic to backfill streaming jobs."""

from __future__ import annotations

import math
import time

from pyspark.sql import SparkSession

from cartpulse import schemas
from cartpulse.session import get_shuffle_partitions
from cartpulse.sources.files import SharedPath
from cartpulse.sources.folders import PublishedFolder
from cartpulse.sources.topics import FolderTopic

# Lower and upper bounds on the target input size per task.
_MIN_TASK_BYTES = 128 * 1024
_MAX_TASK_BYTES = 32 * 1024 * 1024


class ArchiveReplay(PublishedFolder):
    """A copy of an archive in ``broker_time`` order, updated incrementally each time it is opened.

    New records are replayed in ``num_batches`` micro-batches, or more if needed to limit load.
    """

    def __init__(self, spark: SparkSession, path: str, num_batches: int) -> None:
        super().__init__(spark, path)
        self._batches = num_batches

    def topic(self, archive_path: str) -> FolderTopic:
        """Copy new records and return the full topic. Existing files keep their replay order."""
        self._copy_new_records(archive_path)
        parts = list(self.manifest().parts.values())
        tasks = max(
            self.spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(self.spark),
        )
        files_per_batch = min(
            math.ceil(len(self._files(parts[-1])) / self._batches), 8 * tasks
        )
        return FolderTopic(f"{self.path}/{{{','.join(parts)}}}", files_per_batch)

    def _copy_new_records(self, archive_path: str) -> None:
        base = self.manifest()
        prev_stats = base.properties.get("files", {})
        uris = FolderTopic(archive_path).read(self.spark).inputFiles()
        files = (SharedPath.from_uri(self.spark, uri) for uri in uris)
        file_stats = {str(file): list(file.size_and_time()) for file in files}
        changed_paths = [
            path for path, stat in file_stats.items() if prev_stats.get(path) != stat
        ]
        if base.parts and not changed_paths:
            return

        records = self.spark.read.schema(schemas.MESSAGES).parquet(*changed_paths)
        if any(file_stats.get(path) != stat for path, stat in prev_stats.items()):
            # Deduplicate: rewritten or renamed files contain records that were already copied.
            existing_records = self._read(base.parts.values(), schemas.MESSAGES)
            records = records.join(
                existing_records, ["msg_offset", "broker_time"], "left_anti"
            )
        total_bytes = sum(file_stats[path][0] for path in changed_paths)
        partitions = self._batches * self._tasks_for(total_bytes / self._batches)
        part = self._write(
            records.repartitionByRange(partitions, "broker_time", "msg_offset"),
            schemas.MESSAGES,
        )

        # Spark streams files by modification time, so assign those times in range partition order.
        mtime_seconds = max(
            int(time.time()) - partitions, base.properties.get("dated_until", 0)
        )
        for file in self._files(part):
            mtime_seconds += 1
            file.set_modified(mtime_seconds * 1000)
        parts = {**base.parts, str(base.version + 1): part}
        self._publish(
            base, parts, None, {"files": file_stats, "dated_until": mtime_seconds}
        )

    def _files(self, part: str) -> list[SharedPath]:
        names = [
            name for name in (self.path / part).names() if name.startswith("part-")
        ]
        names.sort(key=lambda name: int(name.split("-")[1]))
        return [self.path / f"{part}/{name}" for name in names]

    def _tasks_for(self, size_bytes: float) -> int:
        """Return the task count: one per core, adjusted to fit the per-task size bounds."""
        target_tasks = min(
            size_bytes / _MIN_TASK_BYTES, self.spark.sparkContext.defaultParallelism
        )
        return math.ceil(max(1, target_tasks, size_bytes / _MAX_TASK_BYTES))
