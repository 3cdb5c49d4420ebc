"""Predicts a product's popularity from its catalog attributes alone."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    stddev_pop,
    try_divide,
    zeroifnull,
)

from cartpulse.functions.text import log_price, tokenize_name
from cartpulse.models.reports import publish_report
from cartpulse.operators.events import is_addition
from cartpulse.operators.popularity import count_by_product
from cartpulse.registry import job
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import materialize_with_metrics

# Name terms and description terms are each hashed into this many features, so the
# model's size doesn't grow with the catalog.
TERM_FEATURES = 1 << 15
# L2 regularization: shrinks a term's coefficient as if this many extra products showed no effect.
_PRIOR_PRODUCTS = 10.0


def _with_features(products: DataFrame, term_features: int) -> DataFrame:
    numeric_features = {
        "log_price": log_price("price"),
        "is_free": (col("price") <= 0).cast("double"),
        "log_description_length": log1p(zeroifnull(char_length("description"))),
    }
    description = lower(coalesce("description", lit("")))
    terms = {
        "name": tokenize_name("name"),
        "text": regexp_extract_all(description, lit(r"\p{L}+"), 0),
    }
    df = products.withColumns({**terms, **numeric_features})
    for column in terms:
        hashing_tf = HashingTF(
            inputCol=column, outputCol=f"{column}_words", numFeatures=term_features
        )
        df = hashing_tf.setBinary(True).transform(df)
    # Normalize so that a description of any length has the same weight as one name term.
    df = Normalizer(inputCol="text_words", outputCol="text_shares").transform(df)
    df = df.withMetadata("text_shares", df.schema["text_words"].metadata)
    input_cols = ["name_words", "text_shares", *numeric_features]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    # Clear the assembler's per-feature name metadata, which would bloat every plan and file.
    return (
        assembler.transform(df)
        .select("product_id", "features")
        .withMetadata("features", {})
    )


def predicted_appeal(
    log: DataFrame,
    products: DataFrame,
    folds: int = 5,
    term_features: int = TERM_FEATURES,
) -> DataFrame:
    """Return each product's ``add_count`` and an out-of-fold prediction of ln(1 + count).

    The catalog is split into ``folds``, each scored by a ridge regression trained on the others.
    """
    counts = count_by_product(log.where(is_addition())).toDF("product_id", "add_count")
    fold = col("fold")
    examples, training_sizes = materialize_with_metrics(
        _with_features(products, term_features)
        .join(counts, "product_id", "left")
        .fillna({"add_count": 0})
        .withColumns(
            {"label": log1p("add_count"), "fold": pmod(F.hash("product_id"), folds)}
        ),
        **{f"without_{fold_id}": count_if(fold != fold_id) for fold_id in range(folds)},
    )

    def predict_fold(fold_id: int) -> DataFrame:
        holdout = examples.where(fold == fold_id)
        training_size = training_sizes[f"without_{fold_id}"]
        if training_size == 0:
            return holdout.withColumn("prediction", lit(0.0))
        ridge = LinearRegression(
            solver="l-bfgs",
            regParam=_PRIOR_PRODUCTS / training_size,
            standardization=False,
        )
        return ridge.fit(examples.where(fold != fold_id)).transform(holdout)

    # Each fit runs many short jobs in sequence, so concurrent fits improve cluster utilization.
    with ThreadPoolExecutor(folds) as pool:
        predictions = list(pool.map(predict_fold, range(folds)))
    return reduce(DataFrame.union, predictions).select(
        "product_id", "add_count", col("prediction").alias("predicted_appeal")
    )


def correlation_report(predictions: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of predictions and ln(1 + count); null if either is constant."""
    predicted = col("predicted_appeal")
    actual = log1p("add_count")
    stddev_product = stddev_pop(predicted) * stddev_pop(actual)
    correlation = try_divide(covar_pop(predicted, actual), stddev_product)
    return predictions.agg(
        count("*").alias("products"), correlation.alias("correlation")
    )


@job
def predict_new_product_appeal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    term_features: int = TERM_FEATURES,
) -> DataFrame:
    """Predict popularity from name, description and price, to rank cold-start products."""
    shop = ShopData(spark, data_dir)
    predictions = predicted_appeal(
        shop.tracking_log, shop.products, folds, term_features
    )
    publish_report(correlation_report(predictions), output_dir, "appeal_correlation")
    return predictions
