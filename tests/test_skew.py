"""Skew handling distributes hot keys across partitions without changing results."""

from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from cartpulse.operators.events import filter_signed_in
from cartpulse.operators.joins import SkewedKey, fits_broadcast, lookup
from cartpulse.operators.ranking import with_global_row_number, with_rank_in_group
from cartpulse.plans.shoppers import sessionize_events
from cartpulse.session import session_settings
from cartpulse.sources.shop import ShopData
from tests.shops import collect_multiset, collect_tuples
from tests.task_costs import generate_cart_additions

ROW_COUNT = 30_000


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small test data stays in multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows are identical, and another third have a null key."""
    bucket = col("id") % 3
    return spark.range(0, ROW_COUNT, 1, 16).select(
        when(bucket == 0, 7).when(bucket == 1, col("id") % 500).alias("key"),
        when(bucket != 0, col("id")).alias("value"),
    )


@pytest.fixture
def dimension(spark):
    return spark.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("detail")
    )


def largest_task_share(df: DataFrame) -> float:
    sizes = [
        size for _, size in collect_tuples(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_detects_hot_keys_including_null(facts):
    hot_df = facts.where(SkewedKey(facts, "key").is_hot)
    assert set(collect_tuples(hot_df, "key")) == {(7,), (None,)}


def test_uniform_distribution_has_no_hot_keys(spark):
    assert SkewedKey(spark.range(ROW_COUNT), "id").is_hot is None


def test_edge_case_dataset_triggers_skew_handling(spark, awkward_shop):
    events_df = filter_signed_in(ShopData(spark, awkward_shop).tracking_log)
    for key_cols in (["email"], ["product_id"], ["email", "product_id"]):
        assert SkewedKey(events_df, key_cols).is_hot is not None


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(facts, dimension, how):
    assert collect_multiset(lookup(facts, dimension, "key", how)) == collect_multiset(
        facts.join(dimension, "key", how)
    )


@pytest.mark.usefixtures("without_broadcast", "many_tasks")
def test_salted_lookup_reduces_skew_from_duplicates_and_null_keys(facts, dimension):
    assert largest_task_share(facts.join(dimension, "key", "left")) > 1 / 3
    assert largest_task_share(lookup(facts, dimension, "key", "left")) < 0.25


def test_broadcast_eligibility_depends_on_size(spark, dimension):
    assert fits_broadcast(dimension)
    assert not fits_broadcast(spark.range(10**9))


def test_lookup_rejects_join_types_that_would_duplicate_dimension_rows(
    facts, dimension
):
    with pytest.raises(ValueError, match="full"):
        lookup(facts, dimension, "key", "full")


@pytest.mark.usefixtures("many_tasks")
def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    df = spark.range(1000).withColumn("amount", col("id") % 3)
    numbered_df = with_global_row_number(
        df, [desc("amount"), "id"], {"so_far": "amount"}
    )
    ids = sorted(range(1000), key=lambda n: (-(n % 3), n))
    expected = zip(range(1, 1001), ids, accumulate(n % 3 for n in ids))
    assert sorted(collect_tuples(numbered_df, "position", "id", "so_far")) == list(
        expected
    )
    assert len(numbered_df.inputFiles()) > 1


@pytest.mark.usefixtures("many_tasks")
def test_rank_in_skewed_group_matches_window_row_number(facts):
    df = facts.dropna(subset="key")
    expected_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert collect_multiset(
        with_rank_in_group(df, SkewedKey(df, "key"), ["value"])
    ) == collect_multiset(expected_df)


def test_shared_sample_detects_hot_values_per_key(facts):
    df = facts.withColumn("unique", monotonically_increasing_id())
    skewed_key, unique_key = SkewedKey.several(df, "key", "unique")
    assert set(collect_tuples(df.where(skewed_key.is_hot), "key")) == {(7,), (None,)}
    assert unique_key.is_hot is None


def test_sessionization_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr("cartpulse.session.ROWS_PER_TASK", 2_000)
    for row_count in (16_000, 64_000):
        sessions_df = sessionize_events(
            generate_cart_additions(
                spark, row_count, shoppers=row_count // 4, products=50
            )
        )
        sizes = [
            n
            for _, n in collect_tuples(
                sessions_df.groupBy(spark_partition_id()).sum("event_count")
            )
        ]
        assert sum(sizes) == row_count and max(sizes) < 3_000
