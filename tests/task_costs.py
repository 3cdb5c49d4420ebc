"""Helpers for collecting task metrics from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    md5,
    pmod,
    timestamp_seconds,
    xxhash64,
)

from tests.shops import ADD


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, workload: Callable[[], object]
) -> list[dict]:
    """Run ``workload``, logging events to an empty ``log_dir``, and return per-task metrics."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "steps",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        workload()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "steps").read_bytes().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def sum_shuffle_writes(task_metrics: list[dict], unit: str) -> int:
    """Sum shuffle writes across tasks. ``unit`` is ``Bytes`` or ``Records``."""
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for task in task_metrics
    )


def generate_cart_additions(
    spark: SparkSession, num_rows: int, shoppers: int, products: int
) -> DataFrame:
    """Generate synthetic add-to-cart events, one per shopper per second."""
    return spark.range(0, num_rows, 1, 4).select(
        timestamp_seconds(floor(col("id") / shoppers)).alias("event_time"),
        pmod(xxhash64("id"), products).alias("product_id"),
        md5((col("id") % shoppers).cast("string")).alias("email"),
        lit(ADD).alias("action"),
    )
