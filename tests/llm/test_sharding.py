"""Test the Feistel permutation, its inverse and the sharding invariants."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, input_file_name

from cartpulse.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    with_shards,
    write_shards,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    with_hot_row,
)

ROWS = [*EDGE_CASE_ROWS, *((n, "one text") for n in range(191))]


@pytest.mark.parametrize("size", [1, 2, 13, 64, 993, 10**10 + 7])
def test_permutation_round_trip(spark, size):
    permutation = FeistelPermutation(size, seed=3)
    ids_df = spark.range(max(size - 1000, 0), size, numPartitions=1)
    permuted_df = ids_df.withColumn("place", permutation.forward(col("id")))
    rows = np.array(
        permuted_df.withColumn("back", permutation.backward(col("place"))).collect()
    )
    assert (rows[:, 0] == rows[:, 2]).all()
    assert 0 <= rows[:, 1].min() and rows[:, 1].max() < size
    if size > 100:
        assert abs(np.corrcoef(rows[:, 0], rows[:, 1])[0, 1]) < 0.1
        assert abs(np.corrcoef(rows[:-1, 1], rows[1:, 1])[0, 1]) < 0.1


def test_shards_are_balanced_contiguous_and_deterministic(spark, tmp_path):
    def collect_assignments(df):
        return Counter(df.select("doc_id", "text", "shard", "slot").collect())

    sharded_df = with_shards(documents(spark, ROWS))
    rows = sharded_df.collect()
    assert_extra_columns_preserved(rows, "row_number", "shard", "slot")
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert sorted(8 * row.slot + row.shard for row in rows) == list(range(len(ROWS)))
    assert collect_assignments(
        with_shards(documents(spark, ROWS[::-1]).repartition(5))
    ) == collect_assignments(sharded_df)
    assert (
        collect_assignments(assign_shards(sharded_df, seed=1))
        & collect_assignments(sharded_df)
    ).total() < 10

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_assignments(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_assignments(sharded_df)


def test_row_numbering_splits_hot_key_across_tasks(spark, without_coalescing):
    sharded_df = with_shards(with_hot_row(documents(spark, ROWS), None, "again", 4000))
    rows = sharded_df.select("shard", "slot", input_file_name().alias("file")).collect()
    assert sorted(8 * row.slot + row.shard for row in rows) == list(
        range(len(ROWS) + 4000)
    )
    assert max(Counter(row.file for row in rows).values()) < 2000


def test_empty_input_and_invalid_shard_count(no_documents):
    assert with_shards(no_documents).collect() == []
    with pytest.raises(ValueError):
        assign_shards(no_documents, shards=0)
