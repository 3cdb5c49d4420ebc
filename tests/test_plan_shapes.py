"""Check that physical plans include the optimizations the jobs rely on at scale."""

from __future__ import annotations

import pytest

from cartpulse.plans import history, storefront, trends
from cartpulse.session import session_settings


@pytest.fixture
def plan_of(spark, small_shop, without_broadcast, capsys):
    def explain(job) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            job(spark, small_shop).explain()
        return capsys.readouterr().out

    return explain


def test_trending_uses_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of(storefront.trending_products)
    (scan,) = (line for line in plan.splitlines() if "tracking_log" in line)
    assert scan.endswith("ReadSchema: struct<product_id:bigint>")
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job", [storefront.recent_products_all_users, trends.daily_trending]
)
def test_top_k_limit_is_applied_before_shuffle(plan_of, job):
    limits = [line for line in plan_of(job).splitlines() if "WindowGroupLimit" in line]
    assert any(line.endswith("Partial") for line in limits)


def test_filters_are_pushed_down_to_scan(plan_of):
    plan = plan_of(history.added_not_purchased)
    pushed_filters = plan.partition("PushedFilters")[2]
    assert "In(action" in pushed_filters
    assert "IsNotNull(email)" in pushed_filters
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "job", [storefront.cart_reminders, history.recent_products_at_login]
)
def test_plan_has_no_forced_broadcast_cartesian_or_python_operators(plan_of, job):
    plan = plan_of(job)
    for operator in ("Broadcast", "Cartesian", "Python"):
        assert operator not in plan
