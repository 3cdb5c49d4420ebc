"""Check report jobs against hand-computed results on small datasets."""

from __future__ import annotations

from collections import Counter

import pytest

from cartpulse.registry import get_all_jobs
from tests.shops import (
    ADD,
    BUY,
    VIEW,
    at,
    collect_multiset,
    message,
    product,
    write_shop,
)

EARLIER, NOW = at(weeks=-1), at()
FIRST_DAY, LAST_DAY = EARLIER.date(), NOW.date()
COAT, DRESS = "Red Coat", "red  RED Dress"

LOG = [
    (EARLIER, 1, "Ann", VIEW),
    (EARLIER, 1, "ann", ADD),
    (EARLIER, 1, "ANN", ADD),
    (EARLIER, 2, "bob", BUY),
    (NOW, 1, "ann", BUY),
    (NOW, 2, "ann", ADD),
    (NOW, 2, "bob", ADD),
    (NOW, 1, "bob", ADD),
    (NOW, 2, None, VIEW),
    (None, 9, "cy", ADD),
]
STREAMED_EVENTS = [
    (at(5), 3, "Ann", ADD),
    (at(days=-30), 1, "ann", ADD),
    (NOW, 3, "dee", VIEW),
    (None, 3, "bob", ADD),
    (at(4), 3, "ann", ADD),
]
TABLES = {
    "tracking_log": LOG,
    "tracking_messages": [
        (n, at(n), message(*event)) for n, event in enumerate(STREAMED_EVENTS)
    ],
    "products": [product(1, COAT, 10), product(2, DRESS, 20), product(3, "Hat", 5)],
    "shop_users": [("ann", ""), ("ANN", ""), ("bob", "")],
    "login_attempts": [
        (1, NOW, "Ann"),
        (1, NOW, "Ann"),
        (2, NOW, "bob "),
        (3, NOW, None),
    ],
    "product_feed": [
        (1, 7, "é" * 30, None, " 99999999.994 "),
        (2, 7, "x" * 31, None, "49,90"),
        (3, None, None, None, "99999999.995"),
    ],
    "user_feed": [(1, "Éva", None), (2, "éva", ""), (3, "x" * 101, "")],
}

EXPECTED = {
    "daily_trending": [
        (FIRST_DAY, 1, 1, COAT, 3, 0.75),
        (FIRST_DAY, 2, 2, DRESS, 1, 0.25),
        (LAST_DAY, 1, 2, DRESS, 3, 0.6),
        (LAST_DAY, 2, 1, COAT, 2, 0.4),
    ],
    "trending_history": [
        (FIRST_DAY, 1, 1, COAT, 3),
        (FIRST_DAY, 2, 2, DRESS, 1),
        (LAST_DAY, 1, 1, COAT, 5),
        (LAST_DAY, 2, 2, DRESS, 4),
    ],
    "rolling_week_popularity": [
        (1, FIRST_DAY, 3, 3, 3),
        (2, FIRST_DAY, 1, 1, 1),
        (1, LAST_DAY, 2, 2, 5),
        (2, LAST_DAY, 3, 3, 4),
    ],
    "weekly_trend_movers": [
        (LAST_DAY, "up", 1, 2, 3, 1, 2),
        (LAST_DAY, "down", 1, 1, 2, 3, -1),
    ],
    "decayed_popularity": [(1, COAT, 5, 3 / 4 + 2 / 2), (2, DRESS, 4, 1 / 4 + 3 / 2)],
    "trending_name_terms": [
        (FIRST_DAY, 1, "red", 4, 2),
        (FIRST_DAY, 2, "coat", 3, 1),
        (FIRST_DAY, 3, "dress", 1, 1),
        (LAST_DAY, 1, "red", 5, 2),
        (LAST_DAY, 2, "dress", 3, 1),
        (LAST_DAY, 3, "coat", 2, 1),
    ],
    "popularity_concentration": [
        (1, 1, 5, 5 / 9, "A"),
        (2, 2, 4, 1.0, "A"),
        (3, 3, 0, 1.0, "C"),
    ],
    "backtest_home_page": [
        (FIRST_DAY, "trending", 1, 0, 0, 0.0),
        (FIRST_DAY, "recent", 1, 0, 0, 0.0),
        (LAST_DAY, "trending", 1, 1, 1, 1.0),
        (LAST_DAY, "recent", 1, 1, 1, 1.0),
    ],
    "cart_addition_ranking": [(1, 1, COAT, 10, 3), (2, 2, DRESS, 20, 2)],
    "activity_rollup": [
        ("day_action", FIRST_DAY, VIEW, 1, 0, 1, 1, 10),
        ("day_action", FIRST_DAY, ADD, 2, 0, 1, 1, 20),
        ("day_action", FIRST_DAY, BUY, 1, 0, 1, 1, 20),
        ("day_action", LAST_DAY, VIEW, 1, 1, 0, 1, 20),
        ("day_action", LAST_DAY, ADD, 3, 0, 2, 2, 50),
        ("day_action", LAST_DAY, BUY, 1, 0, 1, 1, 10),
        ("day_action", None, ADD, 1, 0, 1, 1, 0),
        ("day", FIRST_DAY, None, 4, 0, 2, 2, 50),
        ("day", LAST_DAY, None, 5, 1, 2, 2, 80),
        ("day", None, None, 1, 0, 1, 1, 0),
        ("action", None, VIEW, 2, 1, 1, 2, 30),
        ("action", None, ADD, 6, 0, 3, 3, 70),
        ("action", None, BUY, 2, 0, 2, 2, 30),
        ("total", None, None, 10, 1, 3, 3, 130),
    ],
    "known_users": [(1, NOW, "ann")],
    "key_violations": [
        ("product_feed", "7", "duplicate_key", 2),
        ("product_feed", None, "null_key", 1),
        ("user_feed", "éva", "duplicate_key", 2),
    ],
    "column_violations": [
        ("product_feed", 2, "name", "too_long"),
        ("product_feed", 2, "price", "not_a_number"),
        ("product_feed", 3, "name", "null"),
        ("product_feed", 3, "price", "out_of_range"),
        ("user_feed", 1, "password_hash", "null"),
        ("user_feed", 3, "email", "too_long"),
    ],
    "repeated_event_audit": [(1, 5, 4, 1, 2)],
    "catalog_coverage": [
        (9, "not_in_catalog", None, 1, 1, None),
        (3, "no_events", "Hat", 0, 0, None),
    ],
    "cart_conversion": [(1, COAT, 2, 1, 0.5), (2, DRESS, 2, 0, 0.0)],
    "stream_distinct_shoppers": [(1, 1), (3, 2)],
    "stream_recent_products": [
        ("ann", 1, 3, at(5)),
        ("ann", 2, 1, NOW),
        ("ann", 3, 2, NOW),
        ("bob", 1, 1, NOW),
        ("bob", 2, 2, NOW),
        ("bob", 3, 3, None),
        ("cy", 1, 9, None),
        ("dee", 1, 3, NOW),
    ],
}

# Each of these reports needs a dedicated event log.
SPIKE_DAY = at(days=7)
AUDIENCES = {1: "abc", 2: "ab", 3: "bcde", 4: "ae"}
JOURNEYS = {
    "a": [VIEW, ADD, BUY],
    "b": [VIEW, BUY, ADD],
    "c": [ADD, VIEW],
    "d": [VIEW],
    "e": [ADD],
}
LOGS_AND_RESULTS = {
    "demand_spikes": (
        [(at(days=day), item) for day in range(7) for item in (1, 2)] * 4
        + [(SPIKE_DAY, 1)] * 12
        + [(SPIKE_DAY, 2)] * 11
        + [(SPIKE_DAY, 3)] * 10
        + [(SPIKE_DAY, 4)] * 9
        + [(at(days=6), 5)] * 99,
        [(1, SPIKE_DAY.date(), 12, 28, 3.0), (3, SPIKE_DAY.date(), 10, 0, None)],
    ),
    "similar_products": (
        [
            (None, item, email, ADD)
            for item, emails in AUDIENCES.items()
            for email in emails
        ],
        [
            (1, 1, 2, 2, 2 / 3),
            (1, 2, 3, 2, 2 / 5),
            (2, 1, 1, 2, 2 / 3),
            (3, 1, 1, 2, 2 / 5),
        ],
    ),
    "purchase_funnel": (
        [
            (at(n), 1, email, step)
            for email in JOURNEYS
            for n, step in enumerate(JOURNEYS[email])
        ],
        [(LAST_DAY, 4, 2, 1, 0.5, 0.5)],
    ),
    "weekly_retention": (
        [(EARLIER, 1, "a"), (at(-1), 1, "b"), (at(weeks=1), 1, "A"), (NOW, 1, "c")],
        [
            (FIRST_DAY, 0, 2, 2, 1.0),
            (FIRST_DAY, 2, 1, 2, 0.5),
            (LAST_DAY, 0, 1, 1, 1.0),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_on_shared_dataset(spark, tmp_path, name):
    assert collect_multiset(
        get_all_jobs()[name](spark, write_shop(tmp_path, **TABLES))
    ) == Counter(EXPECTED[name])


@pytest.mark.parametrize("name", LOGS_AND_RESULTS)
def test_report_matches_expected_on_dedicated_log(spark, tmp_path, name):
    log, expected = LOGS_AND_RESULTS[name]
    data_dir = write_shop(
        tmp_path, tracking_log=log, products=map(product, range(1, 5))
    )
    assert collect_multiset(get_all_jobs()[name](spark, data_dir)) == Counter(expected)
