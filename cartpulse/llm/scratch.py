"""Session settings that reduce the disk and memory usage of multi-step operators."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from cartpulse.session import session_settings


def compact_scratch_storage(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use zstd for scratch tables and delete shuffle files after materializing a step.

    Materialized steps live in shared storage, so recovery from executor loss does not need them
    to be recomputed from shuffle files.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    return session_settings(spark, settings)


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Parquet and Arrow batches of whole documents to a few megabytes.

    Spark's defaults are tuned for short rows and use hundreds of megabytes per task on documents.
    """
    settings = {
        "spark.sql.parquet.columnarReaderBatchSize": "128",
        "spark.sql.execution.arrow.maxBytesPerBatch": "7680k",
    }
    return session_settings(spark, settings)
