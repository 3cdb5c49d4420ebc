"""Scratch space on shared storage, for intermediate results that must survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from cartpulse.sources.files import SharedPath

logger = logging.getLogger(__name__)

_SCOPED_TABLES: ContextVar[list[SharedPath] | None] = ContextVar(
    "scoped_tables", default=None
)
_SCRATCH_PATH_BY_DF: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cartpulse-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/cartpulse-{label}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new path under the shared folder."""
    folder = str(output_dir) if output_dir else new_scratch_path(spark, "output")
    logger.info("writing to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage via a scratch table in the shared folder.

    The table survives executor loss, supports column pruning, and gives the optimizer an accurate
    size for broadcast decisions. It is deleted when the enclosing :func:`scratch_scope` or the
    application exits.
    """
    return _write_scratch_table(rows, _SCOPED_TABLES.get())


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``build_df`` and drop its intermediate scratch tables."""
    outer_scope = _SCOPED_TABLES.get()
    with scratch_scope():
        return _write_scratch_table(build_df(), outer_scope)


def _write_scratch_table(rows: DataFrame, scope: list[SharedPath] | None) -> DataFrame:
    spark = rows.sparkSession
    folder = SharedPath(spark, new_scratch_path(spark, "scratch"))
    rows.write.parquet(str(folder))
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(str(folder))
    _SCRATCH_PATH_BY_DF[materialized_df] = folder
    return materialized_df


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if (folder := _SCRATCH_PATH_BY_DF.pop(table, None)) is not None:
            folder.remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` ``rows`` and return the result with the named aggregate metrics."""
    materialized_df = materialize(rows)
    agg_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialized_df, materialized_df.agg(*agg_exprs).first().asDict()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """:func:`materialize` ``rows`` and return the result with its row count."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running jobs don't accumulate them."""
    tables: list[SharedPath] = []
    token = _SCOPED_TABLES.set(tables)
    try:
        yield
    finally:
        _SCOPED_TABLES.reset(token)
        for table in tables:
            table.remove()
