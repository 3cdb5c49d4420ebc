"""Compare timeline operators with pure-Python references, treating no, some or all shoppers as hot keys."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from cartpulse.operators.recency import get_latest_products_before
from cartpulse.operators.timelines import (
    get_consecutive_product_pairs,
    aggregate_with_nearest_match,
    summarize_sessions,
    compute_trailing_counts,
)
from tests.shops import ADD, at, collect_multiset, make_df

EMAILS = ("a", "b", "")
PRODUCTS = (1, 1, 2, 3, 4, 5, None)
_rng = random.Random(3)


def _random_time():
    offset_seconds = _rng.choice(
        [0, 0.000001, 30, 59.999999, 60, 1800, 1800.000001, 3540, 3599]
    )
    return at(offset_seconds, hours=_rng.choice([0, 1, 2, 5, 6, 30]))


EVENTS = [
    (_random_time(), _rng.choice(PRODUCTS), _rng.choice(EMAILS), ADD)
    for _ in range(150)
]
MOMENTS = {(_rng.choice([*EMAILS, "stranger"]), _random_time()) for _ in range(80)} | {
    ("a", at(hours=20))
}


def get_timeline(email):
    return sorted((row for row in EVENTS if row[2] == email), key=lambda row: row[0])


@pytest.fixture(params=[None, "false", "email = 'a'", "true"])
def is_hot(spark, request):
    return request.param and expr(request.param)


@pytest.fixture(scope="module")
def events(spark):
    return make_df(spark, EVENTS)


def test_sessionization(events, is_hot):
    expected = Counter()
    for email in EMAILS:
        session_start = previous_time = None
        for time, *_ in get_timeline(email):
            if previous_time is None or time - previous_time > timedelta(seconds=1800):
                session_start = time
            expected[email, session_start] += 1
            previous_time = time
    sessions_df = summarize_sessions(events, 1800, [F.count("*")], is_hot)
    assert collect_multiset(sessions_df) == Counter(
        (*key, count) for key, count in expected.items()
    )


def test_consecutive_product_pairs(events, is_hot):
    expected = Counter(
        (previous[1], current[1], (current[0] - previous[0]).total_seconds())
        for email in EMAILS
        for previous, current in pairwise(
            sorted(row for row in get_timeline(email) if row[1] is not None)
        )
        if previous[1] != current[1]
    )
    assert (
        collect_multiset(get_consecutive_product_pairs(events.dropna(), is_hot))
        == expected
    )


@pytest.mark.parametrize("look_ahead", [False, True])
def test_nearest_match(events, is_hot, look_ahead):
    matching_keys = {
        (email, time) for time, product_id, email, _ in EVENTS if product_id == 5
    }
    aggregated_rows = {
        (email, time, (email, time) in matching_keys) for time, _, email, _ in EVENTS
    }

    def find_nearest_match(email, time):
        candidates = [
            t
            for e, t in matching_keys
            if e == email and (t >= time if look_ahead else t <= time)
        ]
        return (min if look_ahead else max)(candidates, default=None)

    agg_exprs = [bool_or(col("product_id").eqNullSafe(5)).alias("matches")]
    result_df = aggregate_with_nearest_match(
        events, ["email"], agg_exprs, col("matches"), is_hot, look_ahead
    )
    assert collect_multiset(result_df) == Counter(
        (*row, find_nearest_match(*row[:2])) for row in aggregated_rows
    )


@pytest.mark.parametrize("k", [1, 3, 5])
def test_latest_products_before_cutoff(spark, events, is_hot, k):
    expected = Counter()
    for email, cutoff in MOMENTS:
        last_seen = {
            product_id: time
            for time, product_id, *_ in get_timeline(email)
            if time < cutoff
        }
        ranked_products = sorted(
            last_seen.items(), key=lambda p: (-p[1].timestamp(), p[0] is None, p[0])
        )
        expected.update(
            (email, cutoff, rank, *entry)
            for rank, entry in enumerate(ranked_products[:k], 1)
        )
    cutoffs_df = make_df(spark, MOMENTS, "email string, moment timestamp")
    assert (
        collect_multiset(get_latest_products_before(events, cutoffs_df, is_hot, k))
        == expected
    )


@pytest.mark.parametrize("seconds", [1, 60])
def test_trailing_counts(events, seconds):
    def count_in_window(email, window_end):
        return sum(
            0 <= (window_end - row[0]).total_seconds() < seconds
            for row in get_timeline(email)
        )

    event_counts = Counter((email, time) for time, _, email, _ in EVENTS)
    expected = Counter(
        (*key, count, count_in_window(*key)) for key, count in event_counts.items()
    )
    assert (
        collect_multiset(compute_trailing_counts(events, "email", seconds)) == expected
    )
