"""Common interface for job output tables, backed by either a folder or a database."""

from __future__ import annotations

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame


class Batch(NamedTuple):
    """A batch identifier. Batch numbers increase monotonically within each source."""

    source: str
    number: int = 0


class TargetTable(Protocol):
    """A table whose writes are atomic and idempotent per batch."""

    def read(self) -> DataFrame:
        """Read all committed rows."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``, unless the batch is already committed."""

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df``, unless the batch is already committed."""
