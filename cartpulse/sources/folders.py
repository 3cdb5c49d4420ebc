"""Versioned, folder-backed tables with atomic commits.

Spark's overwrite mode deletes existing data before writing. These tables instead write each change
to a new subfolder (a part), then commit a small versioned manifest listing the table's parts::

    counts/_versions/000000000007.json
    counts/data-5c1e.../part-00000.parquet

An interrupted write commits no manifest, so readers never see it. The manifest also records the
last committed batch of each source, so replayed batches are skipped. Each table supports only one
writer at a time.
"""

from __future__ import annotations

import json
import time
from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from cartpulse.sources.files import SharedPath
from cartpulse.sources.targets import Batch

# Text formats would otherwise truncate timestamps to milliseconds and use the session time zone.
_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# An empty part contains only a file footer, which is smaller than this.
_EMPTY_BYTES = 4096

# Above this many keys, predicate pushdown stops helping because most pages are read anyway.
_MAX_PUSHDOWN_KEYS = 500


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version: named parts, committed batches and custom properties."""

    version: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        """Return whether the batch is already committed as of this version."""
        return batch is not None and self.applied.get(batch.source, -1) >= batch.number


class PublishedFolder:
    """Base class for versioned tables that handles writing parts and committing manifests."""

    #: How long a superseded version stays readable. A writer only deletes its own versions.
    retention_seconds = 3600.0
    #: Number of small parts that triggers compaction, to keep manifests small and reads fast.
    merge_at = 16

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.path = SharedPath(spark, path)
        self._file_format = file_format
        self._versions = self.path / "_versions"
        self._own_folders: set[str] = set()
        self._own_versions: deque[tuple[float, SharedPath, set[str]]] = deque()

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one at version 0 if nothing is committed."""
        names = [name for name in self._versions.names() if name.endswith(".json")]
        if not names:
            return Manifest()
        return Manifest(**json.loads((self._versions / names[-1]).read_text()))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.manifest().version > 0

    def _read(self, parts: Iterable[str], schema: str) -> DataFrame:
        paths = [f"{self.path}/{part}" for part in parts]
        return self.spark.read.load(paths, self._file_format, schema, **_FORMAT_OPTIONS)

    def _write(
        self, df: DataFrame, schema: str, partition_by: str | None = None
    ) -> str:
        part = f"data-{uuid4().hex}"
        df.to(StructType.fromDDL(schema)).write.save(
            f"{self.path}/{part}",
            self._file_format,
            partitionBy=partition_by,
            **_FORMAT_OPTIONS,
        )
        self._own_folders.add(part)
        return part

    def _due_for_merging(self, parts: Mapping[str, str]) -> list[str]:
        """Return part names to compact, skipping leading parts larger than the rest combined."""
        if len(parts) < self.merge_at:
            return []
        sizes = [(self.path / part).size() for part in parts.values()]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        return list(parts)[start:]

    def _publish(
        self,
        base: Manifest,
        parts: dict[str, str],
        batch: Batch | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        applied = (
            {**base.applied, batch.source: batch.number} if batch else base.applied
        )
        properties = {**base.properties, **(properties or {})}
        manifest = Manifest(base.version + 1, parts, applied, properties)
        manifest_path = self._versions / f"{manifest.version:012d}.json"
        manifest_path.create_text(json.dumps(asdict(manifest)))
        folders = {part.partition("/")[0] for part in parts.values()}
        self._own_versions.append(
            (time.monotonic(), manifest_path, folders & self._own_folders)
        )
        self._remove_expired_versions()

    def _remove_expired_versions(self) -> None:
        versions = self._own_versions
        while len(versions) > 1:
            superseded_at, _, referenced_folders = versions[1]
            if time.monotonic() - superseded_at < self.retention_seconds:
                return
            _, manifest_path, folders = versions.popleft()
            manifest_path.remove()
            for folder in folders - referenced_folders:
                (self.path / folder).remove()
                self._own_folders.discard(folder)


class FolderTable(PublishedFolder):
    """A versioned table that supports appends and full overwrites.

    The part count scales with table size rather than batch count: appended parts are compacted
    until they reach ``sealed_bytes``, which also bounds the compaction work one batch can trigger.
    """

    sealed_bytes = 16 * 1024**3

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ) -> None:
        super().__init__(spark, path, file_format)
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._read(self.manifest().parts.values(), self.schema)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``, unless the batch is already committed."""
        base = self.manifest()
        if base.includes(batch):
            return
        parts = base.parts
        new_part = self._write_if_any(self._arranged(df, is_merge=False))
        if new_part:
            parts = {**self._merged_parts(base), str(base.version + 1): new_part}
        if new_part or batch:
            self._publish(base, parts, batch, {"latest": new_part})

    def read_latest(self) -> DataFrame:
        """Read the rows added by the most recent :meth:`append`."""
        return self._read(
            filter(None, [self.manifest().properties.get("latest")]), self.schema
        )

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the table with ``df``, unless the batch is already committed.

        ``df`` may be derived from the table's current contents.
        """
        base = self.manifest()
        if not base.includes(batch):
            part = self._write(df, self.schema)
            self._publish(base, {str(base.version + 1): part}, batch, properties)

    def _arranged(self, df: DataFrame, is_merge: bool) -> DataFrame:
        """Return ``df`` unchanged. Subclasses can override this to control the file layout."""
        return df

    def _write_if_any(self, df: DataFrame) -> str | None:
        """Write a part, or return None if empty. Checking first would compute ``df`` twice."""
        part = self._write(df, self.schema)
        folder = self.path / part
        if (
            folder.size() > _EMPTY_BYTES
            or not self._read([part], self.schema).isEmpty()
        ):
            return part
        folder.remove()
        self._own_folders.discard(part)
        return None

    def _merged_parts(self, base: Manifest) -> dict[str, str]:
        """Return the parts after any compaction. Only parts with numeric names are eligible."""
        parts = dict(base.parts)
        if names := self._due_for_merging(
            {n: part for n, part in parts.items() if n.isdigit()}
        ):
            df = self._read(map(parts.pop, names), self.schema)
            compacted_part = self._write(self._arranged(df, is_merge=True), self.schema)
            is_sealed = (self.path / compacted_part).size() >= self.sealed_bytes
            parts[f"{'sealed-' if is_sealed else ''}{base.version}"] = compacted_part
        return parts


class KeyedTable(PublishedFolder):
    """A merge-on-read table in which each upsert replaces all rows for the incoming keys.

    Only changed keys are written; reads resolve each key to its latest write. Files are sorted by
    key hash, so a lookup of a few keys can skip unrelated Parquet pages.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self._stored_schema = f"{schema}, written_in bigint, key_hash int"

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the given distinct, non-null keys."""
        df = self._read(self.manifest().parts.values(), self._stored_schema)
        if keys_df is not None:
            df = filter_by_keys(df, keys_df.select(*self.key))
        return self._newest(df).drop("written_in", "key_hash")

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Insert or replace the rows for each key in ``df``, skipping already committed batches."""
        base = self.manifest()
        if base.includes(batch):
            return
        parts = dict(base.parts)
        version = base.version + 1
        if names := self._due_for_merging(parts):
            merged = self._newest(
                self._read(map(parts.pop, names), self._stored_schema)
            )
            parts[str(base.version)] = self._write(
                merged.orderBy("key_hash"), self._stored_schema
            )
        sorted_df = sort_by_key_hash(
            df.withColumn("written_in", lit(version)), self.key
        )
        parts[str(version)] = self._write(sorted_df, self._stored_schema)
        self._publish(base, parts, batch)

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("written_in"))
        )
        return df.withColumn("_age", version_rank).where(col("_age") == 1).drop("_age")


def sort_by_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``key_hash`` and sort each partition by it, so :func:`filter_by_keys` can skip pages."""
    return df.withColumn("key_hash", F.hash(*key)).sortWithinPartitions("key_hash")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys_df``. For small key sets, push a hash filter down to Parquet."""
    hashes = keys_df.select(F.hash(*keys_df.columns)).take(_MAX_PUSHDOWN_KEYS + 1)
    if len(hashes) <= _MAX_PUSHDOWN_KEYS:
        df = df.where(col("key_hash").isin([value for (value,) in hashes]))
    return df.join(keys_df, keys_df.columns, "left_semi")
