"""Forecasts each product's event count for the next week from its recent weekly counts.

All products share one autoregressive model, since most have too few events to fit their own. Counts
are square-root transformed to stabilize their variance. Each week is first normalized to the shop's
median volume, so that a promotional week isn't mistaken for a trend.
"""

from __future__ import annotations

import statistics
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    element_at,
    explode,
    floor,
    get,
    greatest,
    lit,
    sqrt,
    when,
)

from cartpulse.functions.times import WEEK, utc_day_start, seconds_between
from cartpulse.models.reports import publish_report
from cartpulse.operators.catalog import filter_to_catalog
from cartpulse.operators.popularity import count_by_product
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import materialize


def _lagged_levels(
    counts: DataFrame, weekly_volumes: dict[int, int], lags: int
) -> DataFrame:
    """Compute the weekly level (``level_0``) and ``lags`` lag features per product and ``step``.

    ``weekly_volumes`` holds the shop's event count for each non-empty past week, latest first. Steps
    index these weeks from 1, and step 0 is the target week. All-zero rows are omitted.
    """
    volumes = list(weekly_volumes.values())
    median_volume = statistics.median(volumes[:lags])
    source_step = array_position(lit(list(weekly_volumes)), col("ago")).cast("int")
    level = sqrt(
        col("event_count")
        * float(median_volume)
        / element_at(lit(volumes), source_step)
    )
    lagged_counts = counts.where("ago > 0").withColumn(
        "lag", explode(lit(list(range(lags + 1))))
    )
    level_exprs = (
        F.sum(when(col("lag") == lag, level).otherwise(0.0)).alias(f"level_{lag}")
        for lag in range(lags + 1)
    )
    # Down-weight low-volume weeks, such as those caused by incorrect timestamps.
    weights = [
        min(median_volume, *volumes[i : i + lags + 1]) / median_volume
        for i in range(len(volumes) - lags)
    ]
    return (
        lagged_counts.groupBy("product_id", (source_step - col("lag")).alias("step"))
        .agg(*level_exprs)
        .withColumn("weight", get(lit(weights), col("step") - 1))
    )


def forecast_week(
    log: DataFrame, products: DataFrame, week_start: date, lags: int = 5
) -> DataFrame:
    """Return each catalog product's ``forecast`` for a week, with its previous and actual counts.

    The model uses ``lags`` weekly lags and is fitted on all earlier weeks. If there is too little
    history to fit it, the forecast falls back to the previous week's count.
    """
    weeks_ago = -floor(seconds_between(utc_day_start(week_start), "event_time") / WEEK)
    events = log.where(col("event_time") < utc_day_start(week_start + timedelta(7)))
    counts = materialize(
        filter_to_catalog(count_by_product(events, weeks_ago.alias("ago")), products)
    )
    week_offsets = {"previous_count": 1, "actual_count": 0}
    observed_counts = counts.groupBy("product_id").agg(
        *(
            F.sum(when(col("ago") == week_offsets[c], col("event_count"))).alias(c)
            for c in week_offsets
        )
    )
    result = products.select("product_id").join(observed_counts, "product_id", "left")

    # Skip weeks with no events shop-wide, since they carry no information about any product.
    weekly_volumes = dict(
        sorted(counts.where("ago > 0").groupBy("ago").sum("event_count").collect())
    )
    lags = min(lags, len(weekly_volumes) - 1)
    forecast = col("previous_count").cast("double")
    if lags >= 1:
        levels = materialize(_lagged_levels(counts, weekly_volumes, lags))
        lag_cols = [col(f"level_{lag}") for lag in range(1, lags + 1)]
        features = array_to_vector(array(lag_cols))
        examples = levels.where("weight > 0").withColumn("features", features)
        regression = LinearRegression(
            labelCol="level_0", weightCol="weight", solver="normal", fitIntercept=False
        )
        predicted_level = sum(
            float(c) * lag
            for c, lag in zip(regression.fit(examples).coefficients, lag_cols)
        )
        result = result.join(levels.where("step = 0"), "product_id", "left")
        forecast = greatest(predicted_level, lit(0.0)) ** 2
    return result.fillna(0).select(
        "product_id", *week_offsets, forecast.alias("forecast")
    )


def error_report(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and of the naive previous-week baseline."""
    actual = col("actual_count")
    return forecasts.agg(
        count("*").alias("products"),
        F.sum(F.abs(col("forecast") - actual)).alias("model_error"),
        F.sum(F.abs(col("previous_count") - actual)).alias("previous_week_error"),
    )


@job
def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week_start: date = date(2025, 1, 6),
) -> DataFrame:
    """Forecast one week's event count for every catalog product, to anticipate trends."""
    shop = ShopData(spark, data_dir)
    forecasts = forecast_week(shop.tracking_log, shop.products, week_start)
    publish_report(error_report(forecasts), output_dir, "forecast_errors")
    return forecasts
