"""Top-k and ranking operators that avoid sorting a large table or a hot group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cartpulse.operators.joins import (
    SkewedKey,
    fits_broadcast,
    materialize_for_size_estimate,
)
from cartpulse.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def get_top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Only these reach the single ranking task."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).withColumn("rank", rank)


def get_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark plans this pattern as a window group limit: each task emits only its local top ``k`` rows
    per group, so hot groups are reduced before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def with_global_row_number(
    df: DataFrame, order: SortOrder, running_totals: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a 1-based global row number, ``position``, in the given order.

    Rows are sorted into partitions of roughly equal size and materialized. One summary row per
    partition is then used to compute partition offsets. ``running_totals`` maps output column
    names to integer columns to sum cumulatively, up to and including the current row.
    """
    totals = dict(running_totals or {})
    index_cols = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    sorted_df = materialize(df.orderBy(*order).withColumns(index_cols))
    sums = [F.sum(column).alias(name) for name, column in totals.items()]
    summary = sorted_df.groupBy("_slice").agg(count("*").alias("position"), *sums)
    partitions = {row["_slice"]: row for row in summary.collect()}

    def get_partition_offset(name: str) -> Column:
        subtotals = (
            partitions[n][name] if n in partitions else 0
            for n in range(max(partitions, default=0))
        )
        return lit(list(accumulate(subtotals, initial=0)))[col("_slice")]

    # The low 33 bits of a monotonically increasing id hold the row index within its partition.
    row_in_partition = col("_row").bitwiseAND((1 << 33) - 1)
    running_window = Window.partitionBy("_slice").orderBy("_row")
    columns = {"position": get_partition_offset("position") + row_in_partition + 1}
    for name, column in totals.items():
        columns[name] = get_partition_offset(name) + F.sum(column).over(running_window)
    return sorted_df.withColumns(columns).drop(*index_cols)


def with_rank(
    df: DataFrame, order: SortOrder, running_totals: Mapping[str, str] | None = None
) -> DataFrame:
    """Like :func:`with_global_row_number`, but add the number as the 32-bit ``rank`` reports use.

    Input small enough to broadcast is ranked in a single task, without being materialized first.
    """
    if not running_totals and fits_broadcast(df):
        return df.withColumn("rank", row_number().over(Window.orderBy(*order)))
    numbered = with_global_row_number(df, order, running_totals)
    return numbered.withColumn("rank", col("position").cast("int")).drop("position")


def with_rank_in_group(
    df: DataFrame, group_key: SkewedKey, order: SortOrder
) -> DataFrame:
    """Add a 1-based row number, ``rank``, within each non-null group.

    Non-hot groups use a window function. Hot groups use a distributed sort instead.
    """
    rank = row_number().over(Window.partitionBy(*group_key.columns).orderBy(*order))
    if (is_hot := group_key.is_hot) is None:
        return df.withColumn("rank", rank)
    non_hot_df = df.where(~is_hot).withColumn("rank", rank)
    hot_df = with_global_row_number(df.where(is_hot), [*group_key.columns, *order])
    group_starts = hot_df.groupBy(*group_key.columns).agg(
        F.min("position").alias("_start")
    )
    hot_df = group_key.lookup(
        hot_df, materialize_for_size_estimate(group_starts)
    ).withColumn("rank", (col("position") - col("_start") + 1).cast("int"))
    return non_hot_df.unionByName(hot_df.drop("position", "_start"))
