"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from cartpulse.plans import estimates
from cartpulse.sources.targets import Batch
from cartpulse.streaming.robust_counts import ProductHeavyHitters, approx_heavy_products
from tests.brute_force import fetch_sql_rows
from tests.shops import ADD, at, make_df, collect_tuples


@pytest.fixture(params=["medium_shop", "awkward_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_groups(data_dir: str, query: str) -> dict:
    groups = defaultdict(list)
    for key, value in fetch_sql_rows(data_dir, query):
        groups[key].append(value)
    return dict(groups)


def audience(emails: list) -> set:
    return set(emails) - {None}


def is_close(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * scale, 2)


def test_product_reach(spark, data_dir):
    emails = query_groups(
        data_dir, "SELECT product_id, email FROM log WHERE product_id IS NOT NULL"
    )
    rows = collect_tuples(estimates.approx_product_reach(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (p, len(e)) for p, e in emails.items()
    )
    for product_id, _, estimate in rows:
        exact = len(audience(emails[product_id]))
        assert is_close(estimate, exact, exact)


def test_reach_counts_empty_email_and_ignores_null_email(spark):
    events = [
        (at(), 1, "", ADD),
        (at(), 2, None, ADD),
        (at(), 3, "a", ADD),
        (at(), 3, "A", ADD),
    ]
    reach_df = estimates.estimate_product_reach(make_df(spark, events))
    assert sorted(collect_tuples(reach_df)) == [(1, 1, 1), (2, 1, 0), (3, 2, 1)]


def test_rolling_active_users(spark, data_dir):
    emails = query_groups(
        data_dir, "SELECT event_day, email FROM dated WHERE email IS NOT NULL"
    )
    rows = collect_tuples(estimates.approx_rolling_active_users(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (day, len(e)) for day, e in emails.items()
    )
    for day, _, *approx_counts in rows:
        for window_days, estimate in zip((1, 7, 28), approx_counts, strict=True):
            exact = len(
                {
                    e
                    for lag in range(window_days)
                    for e in emails.get(day - timedelta(lag), [])
                }
            )
            assert is_close(estimate, exact, exact)


def test_price_quantiles(spark, data_dir):
    query = "SELECT week_start, price FROM dated JOIN products USING (product_id) WHERE action = "
    prices_by_week = query_groups(data_dir, f"{query}'{ADD}'")
    rows = collect_tuples(estimates.approx_cart_price_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (week, len(p)) for week, p in prices_by_week.items()
    )
    for week, count, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            assert estimate in prices_by_week[week]
            assert (
                sum(price < estimate for price in prices_by_week[week]) / count
                <= probability + 0.01
            )
            assert (
                sum(price <= estimate for price in prices_by_week[week]) / count
                >= probability - 0.01
            )


def test_audience_overlap(spark, data_dir):
    emails = query_groups(
        data_dir, "SELECT product_id, email FROM log JOIN products USING (product_id)"
    )
    top_products = sorted(
        emails, key=lambda product_id: (-len(emails[product_id]), product_id)
    )[:20]
    rows = collect_tuples(estimates.approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(top_products), 2)
    )
    for a, b, union_size, intersection_size in rows:
        audience_a = audience(emails[a])
        audience_b = audience(emails[b])
        assert 0 <= intersection_size <= union_size
        assert is_close(
            union_size, len(audience_a | audience_b), len(audience_a | audience_b)
        )
        assert is_close(
            intersection_size,
            len(audience_a & audience_b),
            len(audience_a | audience_b),
        )


def test_product_heavy_hitters(spark, data_dir):
    query = "SELECT product_id, count(*) FROM decoded WHERE product_id IS NOT NULL GROUP BY ALL"
    counts = dict(fetch_sql_rows(data_dir, query))
    total = sum(counts.values())
    rows = collect_tuples(approx_heavy_products(spark, data_dir))
    assert {row[0] for row in rows} >= {
        p for p, n in counts.items() if n >= 0.005 * total
    }
    for product_id, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[product_id] >= 0.004 * total
        assert abs(estimate - counts[product_id]) <= 0.001 * total


def test_sketch_stays_bounded_and_retains_heavy_hitters_with_high_cardinality_ids(
    spark, tmp_path
):
    rng, counts = random.Random(1), Counter()
    sketch = ProductHeavyHitters(spark, str(tmp_path), counters=19)
    for batch_id in range(4):
        product_ids = (
            [1] * 60 + [2] * 40 * batch_id + [rng.randrange(3, 80) for _ in range(200)]
        )
        counts.update(product_ids)
        for _ in range(2):
            sketch.add(
                make_df(spark, zip(product_ids), "product_id bigint"),
                Batch("test", batch_id),
            )
        assert sketch.table.read().count() <= 19
    rows = sorted(collect_tuples(sketch.above(0.15)))
    assert [row[0] for row in rows] == [1, 2]
    for product_id, estimate, total in rows:
        assert total == counts.total()
        assert 0 <= counts[product_id] - estimate <= total / 20
    with pytest.raises(ValueError, match="counters"):
        sketch.above(0.01)
