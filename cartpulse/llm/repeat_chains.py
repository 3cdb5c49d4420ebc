"""Merges repeats detected per segment into repeats of arbitrary length.

The *layout* of a repeat is the set of its occurrence positions, relative to the earliest one. If
two repeats with the same layout overlap or are adjacent at their earliest occurrence, the same
holds at every other occurrence, so they form one longer repeat. Merging reads no text, and each
chain is traversed only once, in its earliest document, regardless of how many copies it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, xxhash64

from cartpulse.operators.joins import SkewedKey
from cartpulse.sources.workspace import materialize


def merge_repeat_chains(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences of each chain's first repeat, with the ``length`` of the whole chain.

    ``occurrences`` has one row per occurrence of each ``repeat_id``: its ``length``, and its
    ``start`` in the text identified by ``doc_id`` and ``variant``. All of these must be non-null.
    """
    skewed_key = SkewedKey(occurrences, "repeat_id")
    earliest = F.min(struct("doc_id", "variant", "start")).alias("origin")
    origins = materialize(occurrences.groupBy("repeat_id").agg(earliest))
    position_hash = xxhash64("doc_id", "variant", col("start") - col("origin.start"))
    repeats = (
        skewed_key.lookup(occurrences, origins)
        .groupBy("repeat_id", "length", "origin")
        .agg(F.sum(position_hash.cast("decimal(28, 0)")).alias("layout"))
        .select("repeat_id", "length", "layout", "origin.*")
    )
    return skewed_key.lookup(
        occurrences.drop("length"), materialize(_find_chains(repeats))
    )


def _find_chains(repeats: DataFrame) -> DataFrame:
    """Return the first ``repeat_id`` and the ``length`` of each gapless run of same-layout repeats."""
    partition_cols = ["doc_id", "variant", "layout"]
    start = col("start")
    end = start + col("length")
    window = Window.partitionBy(*partition_cols).orderBy(start, "repeat_id")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeats.withColumn("follows_gap", start > prev_max_end)
        .withColumn("chain", count_if("follows_gap").over(window))
        .groupBy(*partition_cols, "chain")
        .agg(
            F.min(struct(start, "repeat_id"))["repeat_id"].alias("repeat_id"),
            (F.max(end) - F.min(start)).alias("length"),
        )
        .select("repeat_id", "length")
    )
