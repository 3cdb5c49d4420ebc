"""Check that the models beat their baselines on held-out data and detect injected patterns."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from cartpulse import schemas
from cartpulse.functions.times import utc_day_start
from cartpulse.models import appeal, forecast, propensity, recommendations, segments
from cartpulse.models.embeddings import product_embeddings
from cartpulse.models.manipulation import (
    ManipulationDetector,
    build_filtered_trending_section,
)
from cartpulse.models.uplift import trending_uplift
from cartpulse.registry import get_all_jobs, with_shared_views
from cartpulse.sources.shop import ShopData
from tests.brute_force import load_daily_baskets, fetch_sql_rows
from tests.shops import (
    ADD,
    BUY,
    START,
    VIEW,
    at,
    make_df,
    product,
    collect_tuples,
    write_shop,
)
from tests.sql_comparison import assert_matches_sql
from tests.task_costs import (
    generate_cart_additions,
    sum_shuffle_writes,
    collect_task_metrics,
)

MODEL_JOBS = [job for job in get_all_jobs().values() if ".models." in job.__module__]

# Reference SQL for each job's result, excluding the last column, which holds the model output.
FACT_QUERIES = {
    propensity.purchase_propensity: """
        SELECT *, EXISTS (
            FROM log
            WHERE action = 'purchase' AND (email, product_id) = (first.email, first.product_id)
              AND event_time BETWEEN added_at AND added_at + INTERVAL 7 DAY
        ) AS purchased
        FROM (
            SELECT email, product_id, min(event_time) AS added_at FROM additions GROUP BY ALL
        ) first
        SEMI JOIN products USING (product_id)
        WHERE added_at::DATE BETWEEN '2024-12-30' AND '2025-01-05'
    """,
    forecast.forecast_product_demand: """
        SELECT product_id, count(*) FILTER (week_start = '2024-12-30') AS previous_count,
               count(*) FILTER (week_start = '2025-01-06') AS actual_count
        FROM products LEFT JOIN dated USING (product_id) GROUP BY product_id
    """,
    appeal.predict_new_product_appeal: """
        SELECT product_id, count(*) FILTER (action = 'add_to_cart') AS add_count
        FROM products LEFT JOIN log USING (product_id) GROUP BY product_id
    """,
    segments.shopper_segments: """
        SELECT email, count(*) FILTER (action = 'add_to_cart') AS add_count,
               count(*) FILTER (action = 'purchase') AS purchase_count,
               (DATE '2025-01-13' - max(event_day))::INT AS days_idle
        FROM dated WHERE email IS NOT NULL AND event_day < '2025-01-13' GROUP BY email
    """,
    product_embeddings: """
        SELECT product_id, count(*) AS basket_count
        FROM baskets
        WHERE product_id IN (
            SELECT a.product_id FROM baskets a JOIN baskets b USING (email, event_day)
            WHERE a.product_id <> b.product_id
            GROUP BY a.product_id, b.product_id HAVING count(*) >= 2
        )
        GROUP BY product_id
    """,
}


@pytest.fixture
def shop(spark, medium_shop):
    return ShopData(spark, medium_shop)


def run_and_validate_job(job, spark, data_dir: str, *args) -> list[tuple]:
    """Run a job, check its non-model columns against any reference SQL, and return its rows."""
    result_df = job(spark, data_dir, *args)
    if job in FACT_QUERIES:
        assert_matches_sql(
            result_df.drop(result_df.columns[-1]),
            data_dir,
            with_shared_views(FACT_QUERIES[job]),
        )
    return collect_tuples(result_df)


def read_report_rows(output_dir: Path) -> list[dict]:
    files = output_dir.glob("*/data-*/*.json")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


def assert_all_finite(rows: list[tuple]) -> None:
    numeric_values = (
        value for row in rows for value in row if isinstance(value, float | list)
    )
    assert all(np.isfinite(value).all() for value in numeric_values)


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("job", MODEL_JOBS)
def test_edge_case_results_are_finite_and_match_sql(spark, awkward_shop, job):
    rows = run_and_validate_job(job, spark, awkward_shop)
    assert rows
    assert_all_finite(rows)


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_zero_variance_input_returns_finite_results(spark, tmp_path, job):
    log = [(at(weeks=-n), p, f"s{n}", ADD) for n in range(1, 5) for p in (1, 2)]
    data_dir = write_shop(tmp_path, tracking_log=log, products=[product(1), product(2)])
    assert_all_finite(collect_tuples(job(spark, data_dir)))


def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    spark, medium_shop, tmp_path
):
    query = "SELECT DISTINCT email, product_id, event_day < '2024-12-30' FROM additions"
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for email, item, is_train in fetch_sql_rows(
        medium_shop, f"{query} JOIN products USING (product_id)"
    ):
        (train_items if is_train else test_items)[email].add(item)
    shopper_counts = Counter(item for items in train_items.values() for item in items)
    popular_items = sorted(
        shopper_counts, key=lambda item: (-shopper_counts[item], item)
    )

    recs_by_email = defaultdict(list)
    result_df = recommendations.recommend_products(spark, medium_shop, str(tmp_path))
    for email, *entry in sorted(collect_tuples(result_df)):
        recs_by_email[email].append(entry)
    assert recs_by_email.keys() == train_items.keys()
    hits = baseline_hits = 0
    for email, entries in recs_by_email.items():
        ranks, items, scores = zip(*entries)
        assert ranks == tuple(range(1, 11))
        assert list(scores) == sorted(scores, reverse=True)
        assert len(set(items) & (shopper_counts.keys() - train_items[email])) == 10
        hits += bool(test_items[email] & set(items))
        baseline_hits += bool(
            test_items[email]
            & set([p for p in popular_items if p not in train_items[email]][:10])
        )
    assert hits > 1.3 * baseline_hits
    expected = {
        "shoppers": len(train_items),
        "model_hits": hits,
        "baseline_hits": baseline_hits,
    }
    assert read_report_rows(tmp_path) == [expected]


@pytest.mark.usefixtures("without_broadcast")
def test_recommender_shuffles_fewer_records_than_it_returns(spark, tmp_path):
    log_df = generate_cart_additions(spark, 2_000, shoppers=1_000, products=600)
    rows = []

    def recommend():
        rows.extend(
            recommendations.Recommender(log_df, k=100, sweeps=1).recommend().collect()
        )

    assert (
        sum_shuffle_writes(collect_task_metrics(spark, tmp_path, recommend), "Records")
        < len(rows)
        == 100_000
    )


def test_recommends_remaining_items_when_fewer_than_k_are_unseen(spark):
    items_by_email = {"big": range(40), "all": range(42), "small": [41]}
    log_df = make_df(
        spark,
        [
            (at(), p, email, ADD)
            for email, items in items_by_email.items()
            for p in items
        ],
    )
    rows = collect_tuples(
        recommendations.Recommender(log_df).recommend(), "email", "product_id"
    )
    assert Counter(email for email, _ in rows) == {"big": 2, "small": 10}
    assert {item for email, item in rows if email == "big"} == {40, 41}


def test_purchase_propensity_meets_auc_threshold_and_is_calibrated(
    spark, medium_shop, tmp_path
):
    rows = run_and_validate_job(
        propensity.purchase_propensity, spark, medium_shop, str(tmp_path)
    )
    *_, purchased, probability = map(np.array, zip(*rows))
    auc = (
        np.sign(probability[purchased][:, None] - probability[~purchased]).mean() + 1
    ) / 2
    assert auc > 0.65
    assert abs(probability.mean() - purchased.mean()) < 0.04
    assert read_report_rows(tmp_path)[0]["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )


def test_purchase_predictions_do_not_leak_future_data(shop):
    week = date(2024, 12, 30)
    midweek = utc_day_start(date(2025, 1, 2))

    def collect_predictions(log_df):
        predictions_df = propensity.predict_purchases(log_df, shop.products, week)
        return {
            row[:2]: row[-1]
            for row in collect_tuples(predictions_df.where(col("added_at") < midweek))
        }

    truncated_log_df = shop.tracking_log.where(col("event_time") < midweek)
    assert collect_predictions(truncated_log_df) == pytest.approx(
        collect_predictions(shop.tracking_log)
    )


def test_forecast_beats_naive_baseline_without_target_leakage(spark, shop, tmp_path):
    rows = run_and_validate_job(
        forecast.forecast_product_demand, spark, shop.data_dir, str(tmp_path)
    )
    error = sum(abs(predicted - actual) for *_, actual, predicted in rows)
    assert error < 0.95 * sum(abs(previous - actual) for _, previous, actual, _ in rows)
    assert min(row[3] for row in rows) >= 0
    assert read_report_rows(tmp_path)[0]["model_error"] == pytest.approx(error)

    truncated_log_df = shop.tracking_log.where(col("event_time") < START)
    forecast_df = forecast.forecast_week(truncated_log_df, shop.products, START.date())
    full_log_forecasts = {row[0]: row[3] for row in rows}
    assert dict(collect_tuples(forecast_df, "product_id", "forecast")) == pytest.approx(
        full_log_forecasts
    )


def test_appeal_is_predicted_without_target_leakage(spark, shop, tmp_path):
    rows = run_and_validate_job(
        appeal.predict_new_product_appeal, spark, shop.data_dir, str(tmp_path)
    )
    _, counts, predicted = zip(*rows)
    correlation = np.corrcoef(np.log1p(counts), predicted)[0, 1]
    assert correlation > 0.3
    assert read_report_rows(tmp_path)[0]["correlation"] == pytest.approx(correlation)

    top_product_id, _, prediction = max(rows, key=lambda row: row[1])
    filtered_log_df = shop.tracking_log.where(col("product_id") != top_product_id)
    refit_rows = collect_tuples(
        appeal.predicted_appeal(filtered_log_df, shop.products),
        "product_id",
        "predicted_appeal",
    )
    assert dict(refit_rows)[top_product_id] == pytest.approx(prediction)


def test_forecast_lookback_includes_week_twenty(spark):
    rng = random.Random(3)
    additions = [
        (week, p)
        for week in range(1, 21)
        for p in range(9)
        for _ in range(rng.randrange(9))
    ]
    catalog_df = make_df(spark, map(product, range(9)), schemas.PRODUCTS)

    def collect_forecasts(rows):
        log_df = make_df(spark, [(at(weeks=-week), p, None, ADD) for week, p in rows])
        result_df = forecast.forecast_week(log_df, catalog_df, START.date())
        return dict(collect_tuples(result_df, "product_id", "forecast"))

    assert collect_forecasts(additions) != pytest.approx(
        collect_forecasts(additions + [(20, 0)] * 50), rel=1e-3
    )


def test_description_terms_affect_predicted_appeal(spark):
    rows = [
        (n, "Coat", f"Made of {('wool', 'silk')[n % 2]}", 10, None) for n in range(200)
    ]
    log_df = make_df(spark, [(at(), n, None, ADD) for n in range(1, 200, 2)] * 9)
    predictions_df = appeal.predicted_appeal(
        log_df, make_df(spark, rows, schemas.PRODUCTS), folds=2
    )
    appeal_by_id = dict(
        collect_tuples(predictions_df, "product_id", "predicted_appeal")
    )
    assert appeal_by_id[1] > appeal_by_id[0] + 1


def test_segments_explain_most_variance(spark, medium_shop, tmp_path):
    rows = run_and_validate_job(
        segments.shopper_segments, spark, medium_shop, str(tmp_path)
    )
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    points, labels = np.log1p([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    inertia = sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in range(5)
    )
    assert inertia / (points**2).sum() < 0.35
    assert {
        row["segment"]: row["shoppers"] for row in read_report_rows(tmp_path)
    } == Counter(labels)


def test_related_products_have_similar_embeddings(spark, medium_shop):
    baskets = load_daily_baskets(medium_shop)
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    related_pairs = [pair for pair, count in pair_counts.items() if count >= 2]
    rows = run_and_validate_job(product_embeddings, spark, medium_shop)
    assert sorted(row[:2] for row in rows) == sorted(
        {(p, item_counts[p]) for pair in related_pairs for p in pair}
    )

    vectors = {item: np.array(vector) for item, _, vector in rows}
    matrix = np.array(list(vectors.values()))
    assert matrix.shape[1] == 32
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1)
    mean_similarity = (matrix @ matrix.T)[np.triu_indices(len(matrix), 1)].mean()
    assert (
        np.mean([vectors[a] @ vectors[b] for a, b in related_pairs])
        > mean_similarity + 0.3
    )


def test_injected_bots_and_fraud_rings_are_flagged(spark, shop):
    # The bot, fraud ring and anonymous flood are synthetic test data.
    bot_target = 900_001
    ring_target = 900_002
    flood_target = 900_003
    ring_emails = {f"ring{n}@example.com" for n in range(25)}
    injected_events = [
        (at(n), bot_target, "script@example.com", ADD) for n in range(200)
    ]
    injected_events += [
        (at(n * 9, hours=12), ring_target, email, ADD)
        for n, email in enumerate(ring_emails)
    ]
    injected_events += [(at(n, hours=15), flood_target, None, ADD) for n in range(40)]
    injected_events += [
        (at(hours=9), n, "big.order@example.com", BUY) for n in range(60)
    ]
    log_df = shop.tracking_log.union(make_df(spark, injected_events))

    detector = ManipulationDetector(log_df, shop.shop_users, shop.login_attempts)
    flagged_shoppers = dict(
        collect_tuples(detector.shoppers.where("flagged"), "email", "reasons")
    )
    assert "burst" in flagged_shoppers["script@example.com"]
    assert all("coordination" in flagged_shoppers[email] for email in ring_emails)
    assert "big.order@example.com" not in flagged_shoppers
    assert len(flagged_shoppers.keys() - ring_emails) < 0.02 * detector.shoppers.count()

    flagged_products = dict(
        collect_tuples(detector.products().where("flagged"), "product_id", "reasons")
    )
    assert flagged_products[bot_target] == "scripts"
    assert (
        flagged_products[ring_target]
        == flagged_products[flood_target]
        == "coordination"
    )
    assert len(flagged_products) < 20

    catalog_df = make_df(
        spark, map(product, (47, bot_target, flood_target)), schemas.PRODUCTS
    )
    trending_rows = collect_tuples(
        build_filtered_trending_section(log_df, catalog_df, detector),
        "product_id",
        "trusted_count",
    )
    assert trending_rows[1:] == [(bot_target, 1)]


def test_trending_excludes_purchase_bots_and_sustained_floods(spark, shop):
    # The bots and floods are synthetic test data.
    purchase_target, flood_target, low_rate_target, null_time_target = target_ids = (
        range(900_001, 900_005)
    )
    injected_events = [
        (at(n // 10), purchase_target, "buyer@example.com", BUY) for n in range(20_000)
    ]
    injected_events += [(at(30 * n), flood_target, None, ADD) for n in range(6 * 2880)]
    injected_events += [
        (at(hours=-3 * n), low_rate_target, None, BUY) for n in range(600)
    ]
    injected_events += [(None, null_time_target, "no.clock@example.com", ADD)] * 5000
    injected_events += [
        (at(hours=9), n, "big.order@example.com", BUY) for n in range(60)
    ]
    log_df = shop.tracking_log.union(make_df(spark, injected_events))

    detector = ManipulationDetector(log_df, shop.shop_users, shop.login_attempts)
    shopper_flags = dict(collect_tuples(detector.shoppers, "email", "flagged"))
    assert shopper_flags["buyer@example.com"] and shopper_flags["no.clock@example.com"]
    assert not shopper_flags["big.order@example.com"]
    flagged_products = dict(
        collect_tuples(detector.products().where("flagged"), "product_id", "reasons")
    )
    assert [flagged_products[item] for item in target_ids] == [
        "scripts",
        "anonymous",
        "anonymous",
        "scripts",
    ]
    assert 47 not in flagged_products and len(flagged_products) < 20

    catalog_df = shop.products.union(
        make_df(spark, map(product, target_ids), schemas.PRODUCTS)
    )
    trending_rows = sorted(
        collect_tuples(
            build_filtered_trending_section(log_df, catalog_df, detector),
            "rank",
            "product_id",
        )
    )
    assert trending_rows[0] == (1, 47) and not {
        item for _, item in trending_rows
    } & set(target_ids)


def make_log_with_known_uplift(factor: float, momentum: float = 1.0) -> list[tuple]:
    """Build a log where ranks change often and the top three's purchase rate scales by ``factor``.

    Independently, each product's purchase rate is ``momentum`` times that of the next-ranked one.
    """
    rng = random.Random(11)
    totals = Counter(dict.fromkeys(range(24), 0))
    log = []
    for day in range(70):
        ranking = sorted(totals, key=lambda item: (-totals[item], item))
        shown_items = ranking[:3] if day else []
        for item in totals:
            probability = (
                0.2
                * (factor if item in shown_items else 1)
                / momentum ** ranking.index(item)
            )
            purchase_count = sum(rng.random() < probability for _ in range(30))
            event_count = 40 * (day + 1) + rng.randrange(10) - totals[item]
            actions = [BUY] * purchase_count + [VIEW] * (event_count - purchase_count)
            log += [(at(days=day), item, None, action) for action in actions]
            totals[item] += event_count
    return log


@pytest.mark.parametrize("factor", [1, 2])
def test_recovers_known_uplift(spark, factor):
    catalog_df = make_df(spark, map(product, range(24)), schemas.PRODUCTS)
    rows = trending_uplift(
        make_df(spark, make_log_with_known_uplift(factor)), catalog_df
    ).collect()
    assert sum(row.days_shown for row in rows) == 3 * 69
    for row in rows:
        assert row.uplift_ratio == pytest.approx(factor, rel=0.1)
        assert row.uplift_low < row.uplift_ratio < row.uplift_high
        incremental_purchases = row.purchases_shown * (1 - 1 / factor)
        assert row.extra_purchases == pytest.approx(
            incremental_purchases, abs=0.1 * row.purchases_shown
        )


def test_uplift_controls_for_momentum(spark):
    catalog_df = make_df(spark, map(product, range(24)), schemas.PRODUCTS)
    row = trending_uplift(
        make_df(spark, make_log_with_known_uplift(1, momentum=1.04)), catalog_df
    ).first()
    assert row.raw_ratio > 1.4
    assert row.uplift_ratio == pytest.approx(1, rel=0.1)


def test_uplift_is_null_without_exposure_changes(spark):
    log_df = make_df(
        spark, [(at(days=day), item, None, BUY) for day in range(5) for item in (1, 2)]
    )
    result_df = trending_uplift(
        log_df, make_df(spark, map(product, (1, 2)), schemas.PRODUCTS)
    )
    assert (
        collect_tuples(result_df, "days_shown", "switch_count", "extra_purchases")
        == [(4, 0, None)] * 2
    )
