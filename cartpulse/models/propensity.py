"""Predicts which cart additions will convert to a purchase within a week.

A logistic regression uses the price and the shopper's and product's historical conversion rates.
In both training and scoring, these rates are computed as of the start of each addition's week to
prevent target leakage.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from cartpulse.functions.text import log_price
from cartpulse.functions.times import WEEK, utc_day_start, seconds_between
from cartpulse.models.reports import publish_report
from cartpulse.operators.events import is_addition, is_purchase
from cartpulse.operators.joins import SkewedKey, lookup
from cartpulse.plans.history import filter_cart_events
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import materialize

_CART_LINE_KEY = ["email", "product_id"]

# Pseudo-counts of purchased and abandoned additions, to smooth rates based on little history.
_PRIOR_BOUGHT, _PRIOR_LEFT = 1, 5


def get_first_additions(log: DataFrame, products: DataFrame) -> DataFrame:
    """Return first additions per shopper and catalog product, with ``bought_at`` if within a week."""
    events = filter_cart_events(log)
    first_additions = events.where(is_addition()).groupBy(*_CART_LINE_KEY)
    first_additions = first_additions.agg(F.min("event_time").alias("added_at"))
    purchases = (
        lookup(events.where(is_purchase()), first_additions, _CART_LINE_KEY)
        .where(seconds_between("added_at", "event_time").between(0, WEEK))
        .groupBy(*_CART_LINE_KEY)
        .agg(F.min("event_time").alias("bought_at"))
    )
    outcomes = first_additions.join(purchases, _CART_LINE_KEY, "left")
    return SkewedKey(log, "product_id").lookup(
        outcomes, products.select("product_id", "price")
    )


def _week_index(time_col: str, week_start: date) -> Column:
    """Return the week index, where week 0 begins on ``week_start`` and earlier weeks are negative."""
    return floor(seconds_between(utc_day_start(week_start), time_col) / WEEK)


def _historical_log_odds(additions: DataFrame, key: str, week_start: date) -> DataFrame:
    """Compute the smoothed purchase log-odds per ``key`` and ``week``, using only earlier weeks."""

    def build_event_struct(time_col: str, added: int, bought: int) -> Column:
        week = _week_index(time_col, week_start).alias("week")
        return struct(week, lit(added).alias("added"), lit(bought).alias("bought"))

    weekly_counts = (
        additions.select(
            key,
            inline(
                array(
                    build_event_struct("added_at", 1, 0),
                    build_event_struct("bought_at", 0, 1),
                )
            ),
        )
        .where(isnotnull("week"))
        .groupBy(key, "week")
        .agg(F.sum("added").alias("added"), F.sum("bought").alias("bought"))
    )
    history_window = (
        Window.partitionBy(key)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added, bought = (
        coalesce(F.sum(c).over(history_window), lit(0)) for c in ("added", "bought")
    )
    odds = (bought + _PRIOR_BOUGHT) / (added - bought + _PRIOR_LEFT)
    return weekly_counts.select(key, "week", F.log(odds).alias(f"{key}_record"))


def predict_purchases(
    log: DataFrame, products: DataFrame, week_start: date
) -> DataFrame:
    """Return one week's first additions, each with its outcome and predicted ``probability``.

    The model is trained only on additions whose seven-day conversion window closed before that week.
    """
    additions = materialize(get_first_additions(log, products))
    examples = additions = additions.withColumn(
        "week", _week_index("added_at", week_start)
    )
    for key in _CART_LINE_KEY:
        log_odds = _historical_log_odds(additions, key, week_start)
        examples = SkewedKey(additions, [key, "week"]).lookup(examples, log_odds)
    feature_array = array("email_record", "product_id_record", log_price("price"))
    examples = materialize(
        examples.where(col("week") <= 0).withColumns(
            {"inputs": feature_array, "purchased": isnotnull("bought_at")}
        )
    ).withColumns(
        {"features": array_to_vector("inputs"), "label": col("purchased").cast("int")}
    )

    training = examples.where(
        seconds_between("added_at", utc_day_start(week_start)) > WEEK
    )
    scored = examples.where(col("week") == 0)
    if training.isEmpty():
        probability = lit(_PRIOR_BOUGHT / (_PRIOR_BOUGHT + _PRIOR_LEFT))
    else:
        model = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-5).fit(
            training
        )
        scored = model.transform(scored)
        probability = vector_to_array("probability")[1]
    return scored.select(
        *_CART_LINE_KEY, "added_at", "purchased", probability.alias("probability")
    )


def quality_report(predictions: DataFrame) -> DataFrame:
    """Compute ranking (ROC AUC) and calibration metrics for the predictions."""
    outcomes = predictions.withColumn("label", col("purchased").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        outcomes
    )
    has_both_classes = F.min("label") < F.max("label")
    return outcomes.agg(
        count("*").alias("additions"),
        when(has_both_classes, auc).alias("area_under_roc"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("purchased_share"),
        avg((col("probability") - col("label")) ** 2).alias("brier_score"),
    )


@job
def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week_start: date = date(2024, 12, 30),
) -> DataFrame:
    """Predict which cart additions will be purchased within a week, to target reminders."""
    shop = ShopData(spark, data_dir)
    predictions = predict_purchases(shop.tracking_log, shop.products, week_start)
    publish_report(quality_report(predictions), output_dir, "propensity_quality")
    return predictions
