"""Test storefront sections against hand-computed results for a small event log."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cartpulse import schemas
from cartpulse.operators.catalog import build_product_cards
from cartpulse.operators.popularity import (
    count_by_product,
    rank_counts,
    build_trending_section,
)
from cartpulse.plans.history import get_unpurchased_additions
from cartpulse.plans.quality import find_events_without_account
from cartpulse.plans.storefront import (
    build_home_pages,
    build_recent_section,
    build_recent_sections,
    build_cart_reminders,
)
from tests.shops import ADD, BUY, at, make_df, product, collect_tuples

A, B, C, GHOST = (f"{name}@example.com" for name in ("a", "b", "c", "ghost"))
UNLISTED_PRODUCT_ID = 99


@pytest.fixture(scope="module")
def log(spark):
    return make_df(
        spark,
        [
            (at(0), 1, A, ADD),
            (at(10), 2, A, ADD),
            (at(20), 1, A, ADD),
            (at(30), 3, A, ADD),
            (at(40), UNLISTED_PRODUCT_ID, A, ADD),
            (at(50), 2, B, ADD),
            (at(50), 4, B, ADD),
            (at(60), UNLISTED_PRODUCT_ID, None, ADD),
            (at(60), UNLISTED_PRODUCT_ID, None, ADD),
            (at(70), 2, GHOST, ADD),
            (at(80), 1, A, BUY),
            (at(5), 4, B.upper(), ADD),
            (None, None, None, None),
        ],
    )


@pytest.fixture(scope="module")
def products(spark):
    return make_df(spark, map(product, range(1, 6)), schemas.PRODUCTS)


@pytest.fixture(scope="module")
def users(spark):
    return make_df(spark, [(A,), (A.upper(),), (B,), (C,)], "email string")


def test_ranking_counts_all_events_and_breaks_ties_by_lowest_id(log):
    ranking = sorted(collect_tuples(rank_counts(count_by_product(log))))
    assert ranking == [
        (1, 1, 3),
        (2, 2, 3),
        (3, UNLISTED_PRODUCT_ID, 3),
        (4, 4, 2),
        (5, 3, 1),
        (6, None, 1),
    ]


def test_trending_section_excludes_unlisted_products_before_ranking(log, products):
    trending_df = build_trending_section(count_by_product(log), products)
    assert sorted(collect_tuples(trending_df, "rank", "product_id")) == [
        (1, 1),
        (2, 2),
        (3, 4),
    ]


@pytest.mark.parametrize(
    ("email", "expected"),
    [(A, [(1, 1), (3, 3)]), (B.upper(), [(1, 2), (2, 4)]), (C, []), (None, [])],
)
def test_recent_section_leaves_rank_gap_for_unlisted_product(
    log, products, email, expected
):
    assert (
        collect_tuples(build_recent_section(log, products, email), "rank", "product_id")
        == expected
    )


def test_bulk_recent_sections_match_per_user_results(log, products):
    bulk_rows = collect_tuples(build_recent_sections(log, products))
    per_user_rows = [
        (e, *row)
        for e in (A, B, GHOST)
        for row in collect_tuples(build_recent_section(log, products, e))
    ]
    assert sorted(bulk_rows) == sorted(per_user_rows)


def test_unpurchased_additions_exclude_purchased_items(log):
    unpurchased = sorted(
        collect_tuples(get_unpurchased_additions(log), "email", "product_id")
    )
    assert unpurchased == [
        (A, 2),
        (A, 3),
        (A, UNLISTED_PRODUCT_ID),
        (B, 2),
        (B, 4),
        (GHOST, 2),
    ]


def test_reminder_totals_include_products_outside_top_k(log, products, users):
    reminders_df = build_cart_reminders(log, products, users, k=1)
    columns = ("email", "product_id", "open_count", "open_value")
    assert sorted(collect_tuples(reminders_df, *columns)) == [
        (A, 3, 2, 20),
        (B, 2, 2, 20),
    ]


def test_only_events_with_unknown_email_are_orphans(log, users):
    assert collect_tuples(find_events_without_account(log, users)) == [
        (at(70), 2, GHOST, ADD)
    ]


def test_home_pages_show_trending_to_all_and_recent_only_to_registered_users(
    log, products, users
):
    sections = set(
        collect_tuples(build_home_pages(log, products, users), "email", "section")
    )
    trending = {(email, "trending") for email in (A, B, C, None)}
    assert sections == trending | {(A, "recent"), (B, "recent")}


def test_price_labels(spark):
    prices = [Decimal(text) for text in ("1250", "0.05", "0", "-5")]
    catalog_df = make_df(
        spark, [product(1, price=price) for price in prices], schemas.PRODUCTS
    )
    labels = [
        label
        for (label,) in collect_tuples(build_product_cards(catalog_df), "price_label")
    ]
    assert labels == ["$1250.00", "$0.05", "$0.00", "$-5.00"]
