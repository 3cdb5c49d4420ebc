"""Numeric surrogate keys that replace long keys to reduce the size of repeated shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from cartpulse.operators.joins import SkewedKey
from cartpulse.sources.workspace import materialize


def deduplicate_with_surrogate_key(
    df: DataFrame, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Deduplicate rows and add a surrogate key ``id_col``, unique to each non-null key value.

    The ids are not stable across recomputation, so materialize the result before reusing it.
    """
    skewed_key = SkewedKey(df, key_cols)
    row_id = monotonically_increasing_id()
    non_hot_df = df if (is_hot := skewed_key.is_hot) is None else df.where(~is_hot)
    # Repartition by key so the aggregation and the window share one shuffle.
    non_hot_df = (
        non_hot_df.repartition(*key_cols).distinct().sortWithinPartitions(*key_cols)
    )
    min_id = F.min(id_col).over(Window.partitionBy(*key_cols))
    non_hot_df = non_hot_df.withColumn(id_col, row_id).withColumn(id_col, min_id)
    if is_hot is None:
        return non_hot_df

    hot_df = materialize(df.where(is_hot).distinct())
    hot_key_ids = materialize(
        hot_df.select(*key_cols).distinct().withColumn(id_col, -1 - row_id)
    )
    return non_hot_df.unionByName(skewed_key.lookup(hot_df, hot_key_ids))
