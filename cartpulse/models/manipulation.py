"""Detects scripted and coordinated clicks. Tracking calls are neither authenticated nor validated.

There are no labels, so baselines are learned from the shop's own traffic:

* A script is an individual outlier in click rate, repetition or events per login.
* Coordinated accounts look normal individually, but spike a product's traffic within minutes.
* An anonymous flood, even a steady one, has no matching signed-in demand.

Scores are in standard deviations above the baseline. They flag cases for review and are not proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_distinct,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from cartpulse.functions.times import MINUTE, time_bucket, utc_day
from cartpulse.operators.catalog import with_product_name
from cartpulse.operators.events import (
    PURCHASE,
    get_account_emails,
    filter_not_null,
    filter_signed_in,
    with_normalized_email,
)
from cartpulse.operators.expansion import numbered_copies
from cartpulse.operators.joins import SkewedKey, lookup, materialize_for_size_estimate
from cartpulse.operators.popularity import (
    SECTION_SIZE,
    count_by_product,
    popularity_order,
)
from cartpulse.operators.ranking import get_top_k
from cartpulse.plans.shoppers import find_burst_peaks
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import materialize

_SLOT_SECONDS = 10 * MINUTE
# Minimum number of senders or events required to flag a spike or an inflated count.
_MIN_EVIDENCE = 10

_SIGNALS = ("burst", "repetition", "events_per_login")
# The z-score of the 90th percentile of a normal distribution.
_NORMAL_P90 = 1.2816
# Floor on a log signal's standard deviation, for shops where nearly all shoppers behave alike.
_MIN_SPREAD = 0.4
# Penalty added to the score of a shopper without an account.
_UNKNOWN_ACCOUNT_SCORE = 1.0
# A product may reach this multiple of the baseline ratio of anonymous to signed-in events.
_ANONYMOUS_TOLERANCE = 2.0
# Pseudo-count that smooths a product's ratio on other days toward the shop-wide ratio.
_PRIOR_EVENTS = 50
# Scripts click on bestsellers like everyone else, so this share of suspect events is tolerated.
_HARMLESS_SHARE = 0.05
_MANIPULATION_TYPES = ("coordination", "scripts", "anonymous")


def _positive_deviance_residual(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, or 0 if it is negative or the count is too small."""
    deviance = 2 * (
        observed * F.log(try_divide(observed, expected)) - (observed - expected)
    )
    is_excess = (observed > expected) & (observed >= _MIN_EVIDENCE)
    return when(is_excess, sqrt(greatest(deviance, lit(0.0)))).otherwise(0.0)


def _extract_clicks(log: DataFrame) -> DataFrame:
    """Return the email and timestamp of each signed-in click.

    A checkout logs all its products in the same second and counts as one click. If it contains
    duplicates, it counts once per occurrence of its most repeated product.
    """
    events = filter_signed_in(log)
    is_purchase = col("action").eqNullSafe(PURCHASE)
    click_key = ["email", "event_time"]
    purchase_counts = (
        events.where(is_purchase).groupBy(*click_key, "product_id").count()
    )
    checkouts = purchase_counts.groupBy(*click_key).agg(F.max("count").alias("clicks"))
    purchases = numbered_copies(checkouts, "clicks", "copy")
    return (
        events.where(~is_purchase)
        .select(*click_key)
        .union(purchases.select(*click_key))
    )


class ManipulationDetector:
    """Scores every shopper and product in a log, and flags those at or above ``threshold``."""

    def __init__(
        self,
        log: DataFrame,
        users: DataFrame,
        logins: DataFrame,
        threshold: float = 5.0,
    ) -> None:
        self._threshold = threshold
        event_counts = materialize(
            with_normalized_email(log)
            .groupBy(
                "email",
                "product_id",
                utc_day("event_time").alias("day"),
                time_bucket("event_time", _SLOT_SECONDS).alias("slot"),
            )
            .agg(F.count("*").alias("events"))
        )
        self._by_email = SkewedKey(event_counts, "email")
        spikes = materialize(self._crowds(event_counts))
        self._cells = lookup(event_counts, spikes, ["product_id", "slot"], "left")
        self._profiles = materialize(
            self._profile(materialize(_extract_clicks(log)), users, logins)
        )
        self.shoppers = self._score_shoppers()

    def _crowds(self, event_counts: DataFrame) -> DataFrame:
        """Find spikes: slots with far more senders than a product's daily total and time of day predict.

        Anonymous senders are indistinguishable, so each anonymous event counts as one sender.
        """
        sender_count = F.sum(when(isnull("email"), col("events")).otherwise(1)).alias(
            "senders"
        )
        valid_counts = filter_not_null(event_counts, "product_id", "slot")
        product_slots = valid_counts.groupBy("product_id", "day", "slot").agg(
            sender_count
        )
        slot_totals = product_slots.groupBy("day", "slot").agg(
            F.sum("senders").alias("senders")
        )
        slot_share = col("senders") / F.sum("senders").over(Window.partitionBy("day"))
        product_day_total = F.sum("senders").over(
            Window.partitionBy("product_id", "day")
        )
        return (
            product_slots.withColumn("product_day", product_day_total)
            .where(col("senders") >= _MIN_EVIDENCE)
            .join(slot_totals.select("slot", slot_share.alias("share")), "slot")
            .withColumn(
                "crowd",
                _positive_deviance_residual(
                    col("senders"), col("product_day") * col("share")
                ),
            )
            .where(col("crowd") >= self._threshold)
            .select("product_id", "slot", "crowd")
        )

    def _profile(
        self, clicks: DataFrame, users: DataFrame, logins: DataFrame
    ) -> DataFrame:
        spike_events = when(isnotnull("crowd"), col("events")).otherwise(0)
        product_days = (
            filter_not_null(self._cells, "email")
            .groupBy("email", "product_id", "day")
            .agg(
                F.sum("events").alias("events"),
                F.sum(spike_events).alias("crowded"),
                F.max("crowd").alias("crowd"),
            )
        )
        activity = product_days.groupBy("email").agg(
            F.sum("events").alias("event_count"),
            F.max("events").alias("repetition"),
            F.sum("crowded").alias("crowded"),
            F.max("crowd").alias("crowd"),
            F.sum(greatest(col("events") - 1, "crowded")).alias("doubtful"),
        )
        login_counts = filter_signed_in(logins).groupBy("email")
        login_counts = login_counts.agg(count_distinct("attempt_id").alias("logins"))
        return (
            activity.join(
                clicks.groupBy("email").agg(F.count("*").alias("clicks")), "email"
            )
            .join(
                find_burst_peaks(clicks).select("email", "peak_count"), "email", "left"
            )
            .join(login_counts, "email", "left")
            .join(
                get_account_emails(users).withColumn("has_account", lit(True)),
                "email",
                "left",
            )
            .withColumn("burst", zeroifnull("peak_count"))
            .withColumn("events_per_login", col("clicks") / (1 + zeroifnull("logins")))
        )

    def _score_shoppers(self) -> DataFrame:
        """Score shoppers using robust, quantile-based z-scores, which are hard for abusers to skew."""
        log_signals = self._profiles.withColumns(
            {name: log1p(name) for name in _SIGNALS}
        )
        quantiles = log_signals.approxQuantile(list(_SIGNALS), [0.5, 0.9], 0.001)
        scores = {}
        for name, signal_quantiles in zip(_SIGNALS, quantiles):
            median, p90 = signal_quantiles or (0.0, 0.0)
            scores[name] = (col(name) - median) / max(
                (p90 - median) / _NORMAL_P90, _MIN_SPREAD
            )
        # Avoid flagging regular shoppers who happen to be active during a spike.
        mostly_in_spikes = 2 * col("crowded") >= col("event_count")
        scores["coordination"] = when(mostly_in_spikes, col("crowd")).otherwise(0.0)

        no_account = isnull("has_account")
        penalty = when(no_account, _UNKNOWN_ACCOUNT_SCORE).otherwise(0.0)
        score = greatest(*scores.values()) + penalty
        is_flagged = score >= self._threshold
        reasons = [
            when(z + penalty >= self._threshold, name) for name, z in scores.items()
        ]
        reasons.append(when(is_flagged & no_account, "no_account"))
        return log_signals.select(
            "email",
            "event_count",
            when(is_flagged, col("doubtful")).otherwise(0).alias("suspect_events"),
            score.alias("score"),
            is_flagged.alias("flagged"),
            concat_ws(",", *reasons).alias("reasons"),
        )

    def _product_days(self) -> DataFrame:
        """Count events by category per product and day. Undated events are grouped under a null day."""
        flagged_shoppers = materialize_for_size_estimate(
            self.shoppers.where("flagged").select("email", "flagged")
        )
        event_counts = self._by_email.lookup(
            filter_not_null(self._cells, "product_id"), flagged_shoppers, "left"
        )
        in_spike = isnotnull("crowd")
        flagged_email = when(col("flagged"), col("email"))

        def sum_events_if(condition: Column) -> Column:
            return F.sum(when(condition, col("events")).otherwise(0))

        counts_by_sender = event_counts.groupBy(
            "product_id", "day", flagged_email.alias("script")
        ).agg(
            sum_events_if(in_spike).alias("coordination"),
            sum_events_if(~in_spike & isnull("email")).alias("anonymous"),
            sum_events_if(~in_spike & isnotnull("email")).alias("sent"),
        )
        signed_in = col("sent")
        legitimate = when(isnull("script"), signed_in).otherwise(
            least(signed_in, lit(1))
        )
        return counts_by_sender.groupBy("product_id", "day").agg(
            F.sum(col("coordination") + col("anonymous") + signed_in).alias(
                "event_count"
            ),
            F.sum("coordination").alias("coordination"),
            F.sum(signed_in - legitimate).alias("scripts"),
            F.sum("anonymous").alias("anonymous"),
            F.sum(legitimate).alias("signed_in"),
        )

    def _excess(self, anonymous: Column, signed_in: Column, odds: Column) -> Column:
        """Count anonymous events above the level expected from signed-in traffic; 0 if insignificant."""
        expected = _ANONYMOUS_TOLERANCE * odds * (signed_in + 1)
        is_flood = _positive_deviance_residual(anonymous, expected) >= self._threshold
        return when(is_flood, anonymous - floor(expected)).otherwise(0)

    def _tally(self) -> DataFrame:
        """Count each product's total events and its suspect events by manipulation type."""
        daily_counts = materialize(self._product_days())
        anonymous = col("anonymous")
        signed_in = col("signed_in")
        odds = col("odds")
        # Weight every product-day equally, so that a flood cannot skew the shop-wide baseline.
        share = avg(try_divide(anonymous, anonymous + signed_in))
        daily_counts = daily_counts.withColumn(
            "odds", daily_counts.agg(try_divide(share, 1 - share)).scalar()
        )

        def sum_other_days(count: Column) -> Column:
            return F.sum(count).over(Window.partitionBy("product_id")) - count

        product_odds = (sum_other_days(anonymous) + _PRIOR_EVENTS * odds) / (
            sum_other_days(signed_in) + _PRIOR_EVENTS
        )
        daily_excess = self._excess(anonymous, signed_in, least(odds, product_odds))
        overall_excess = self._excess(F.sum(anonymous), F.sum(signed_in), F.max(odds))
        sums = (
            F.sum(name).alias(name)
            for name in ("event_count", "coordination", "scripts")
        )
        anonymous_excess = greatest(F.sum("excess"), overall_excess).alias("anonymous")
        return (
            daily_counts.withColumn("excess", daily_excess)
            .groupBy("product_id")
            .agg(*sums, anonymous_excess)
        )

    def products(self) -> DataFrame:
        """Score each product's suspect event count against the baseline share of suspect events.

        Suspect events are those in spikes, same-day repeats by flagged shoppers, and anonymous
        events far above the shop and product baselines, either on one day or across all days.
        """
        product_counts = materialize(self._tally())
        suspect_count = sum(map(col, _MANIPULATION_TYPES))
        baseline_share = greatest(
            avg(suspect_count / col("event_count")), lit(_HARMLESS_SHARE)
        )
        baseline_share = product_counts.agg(baseline_share).scalar()
        score = _positive_deviance_residual(
            suspect_count, col("event_count") * col("usual_share")
        )
        is_flagged = score >= self._threshold
        reasons = (
            when(is_flagged & (col(kind) > 0), kind) for kind in _MANIPULATION_TYPES
        )
        return product_counts.withColumn("usual_share", baseline_share).select(
            "product_id",
            "event_count",
            suspect_count.alias("suspect_events"),
            score.alias("score"),
            is_flagged.alias("flagged"),
            concat_ws(",", *reasons).alias("reasons"),
        )


@job
def detect_trend_manipulation(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Score every shopper and product for signs of scripted or coordinated clicking."""
    shop = ShopData(spark, data_dir)
    detector = ManipulationDetector(
        shop.tracking_log, shop.shop_users, shop.login_attempts, threshold
    )
    shoppers = detector.shoppers.withColumn("subject", lit("shopper"))
    products = detector.products().withColumn("subject", lit("product"))
    result_cols = ["event_count", "suspect_events", "score", "flagged", "reasons"]
    return shoppers.unionByName(products, allowMissingColumns=True).select(
        "subject", "email", "product_id", *result_cols
    )


def build_filtered_trending_section(
    log: DataFrame,
    products: DataFrame,
    detector: ManipulationDetector,
    k: int = SECTION_SIZE,
) -> DataFrame:
    """Build the trending section, subtracting the detector's ``suspect_events`` from every count."""
    suspect_counts = detector.products().select("product_id", "suspect_events")
    counts = (
        count_by_product(log)
        .join(suspect_counts, "product_id", "left")
        .fillna({"suspect_events": 0})
    )
    trusted = counts.withColumn(
        "trusted_count", col("event_count") - col("suspect_events")
    )
    candidates = with_product_name(trusted.where(col("trusted_count") > 0), products)
    return get_top_k(candidates, popularity_order("trusted_count"), k).select(
        "rank", "product_id", "name", "trusted_count", "suspect_events", "event_count"
    )


@job
def guarded_trending_products(
    spark: SparkSession, data_dir: str, k: int = SECTION_SIZE, threshold: float = 5.0
) -> DataFrame:
    """Build the trending section, excluding events that look scripted or coordinated."""
    shop = ShopData(spark, data_dir)
    detector = ManipulationDetector(
        shop.tracking_log, shop.shop_users, shop.login_attempts, threshold
    )
    return build_filtered_trending_section(
        shop.tracking_log, shop.products, detector, k
    )
