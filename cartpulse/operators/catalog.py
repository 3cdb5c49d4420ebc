"""Catalog lookups for DataFrames with a ``product_id`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartpulse.functions.text import price_label

# The columns displayed on product cards throughout the shop.
CARD_COLUMNS = ("product_id", "name", "description", "price", "image_url")


def cards(products: DataFrame) -> DataFrame:
    """Select the product card columns."""
    return products.select(*CARD_COLUMNS)


def build_product_cards(products: DataFrame) -> DataFrame:
    """Return product cards with ``price_label``, the price formatted for display."""
    return cards(products).withColumn("price_label", price_label(col("price")))


def filter_to_catalog(summary: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows whose product is in the catalog. Intended for aggregated input with no hot keys."""
    return summary.join(products.select("product_id"), "product_id", "left_semi")


def with_product_name(summary: DataFrame, products: DataFrame) -> DataFrame:
    """Filter like :func:`filter_to_catalog` and add the product's ``name``."""
    return summary.join(products.select("product_id", "name"), "product_id")
