"""Publishes small reports of model metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from cartpulse.sources.folders import FolderTable
from cartpulse.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


def publish_report(metrics: DataFrame, output_dir: str | None, name: str) -> None:
    """Write a report as a JSON table and log it. It must have a small, fixed number of rows."""
    spark = metrics.sparkSession
    path = f"{resolve_output_folder(spark, output_dir)}/{name}"
    schema = ", ".join(f"{column} {dtype}" for column, dtype in metrics.dtypes)
    table = FolderTable(spark, path, schema, "json")
    table.replace(metrics)
    if logger.isEnabledFor(logging.INFO):
        for row in table.read().collect():
            logger.info("%s: %s", name, row.asDict())
