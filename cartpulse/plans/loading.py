"""Load product and account feeds into typed tables and quarantine rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, lit, struct, when

from cartpulse import schemas
from cartpulse.operators.constraints import (
    PRODUCT_RULES,
    USER_RULES,
    TableRules,
    validate_feed,
)
from cartpulse.operators.events import filter_signed_in
from cartpulse.registry import job
from cartpulse.sources.database import Database
from cartpulse.sources.folders import FolderTable
from cartpulse.sources.shop import ShopData
from cartpulse.sources.shop_database import ShopDatabase
from cartpulse.sources.targets import TargetTable
from cartpulse.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)

USERS_SCHEMA = "email string, line_id bigint"
MERGED_CATALOG_SCHEMA = f"{schemas.PRODUCTS}, change string"
REJECTED_PRODUCTS_SCHEMA = f"{schemas.PRODUCT_FEED}, reasons array<string>"
REJECTED_USERS_SCHEMA = "line_id bigint, email string, reasons array<string>"


def load_dimension(
    feed: DataFrame, rules: TableRules, target: TargetTable, rejects: TargetTable
) -> None:
    """Overwrite ``target`` with the first valid record per key, and ``rejects`` with the rest."""
    accepted, rejected = validate_feed(feed, rules)
    rejects.replace(rejected)
    target.replace(accepted)


@job
def load_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Load the raw product feed into a typed catalog, enforcing key and column constraints.

    The catalog is written to a folder, or to the shop's products table if ``database`` is given.
    """
    output_path = resolve_output_folder(spark, output_dir)
    if database is None:
        catalog: TargetTable = FolderTable(
            spark, f"{output_path}/products", schemas.PRODUCTS
        )
    else:
        catalog = ShopDatabase(spark, database).catalog
    rejects = FolderTable(
        spark, f"{output_path}/rejected_products", REJECTED_PRODUCTS_SCHEMA
    )
    load_dimension(
        ShopData(spark, data_dir).product_feed, PRODUCT_RULES, catalog, rejects
    )
    return catalog.read()


def get_accounts_table(spark: SparkSession, folder: str) -> FolderTable:
    """Return the accounts table in a folder."""
    return FolderTable(spark, f"{folder}/shop_users", USERS_SCHEMA)


def insert_new_accounts(feed: DataFrame, accounts: TargetTable) -> None:
    """Append valid feed records whose email has no account yet, excluding password hashes."""
    accepted, _ = validate_feed(feed, USER_RULES)
    with scratch_scope():
        existing_emails = filter_signed_in(accounts.read()).select("email")
        accounts.append(
            materialize(accepted.join(existing_emails, "email", "left_anti"))
        )


@job
def load_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw account feed, deduplicating by lowercased email and dropping password hashes."""
    output_path = resolve_output_folder(spark, output_dir)
    users = get_accounts_table(spark, output_path)
    rejects = FolderTable(spark, f"{output_path}/rejected_users", REJECTED_USERS_SCHEMA)
    load_dimension(ShopData(spark, data_dir).user_feed, USER_RULES, users, rejects)
    return users.read()


def merged_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the catalog with one upsert per product applied and each row's ``change`` type."""
    values = struct(*(rule.name for rule in PRODUCT_RULES.values))
    old, new = col("old"), col("new")
    joined = catalog.select("product_id", values.alias("old")).join(
        updates.select("product_id", values.alias("new")), "product_id", "full"
    )
    change_type = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    merged = joined.withColumns({"current": coalesce(new, old), "change": change_type})
    return merged.select("product_id", "current.*", "change")


def apply_product_feed(
    feed: DataFrame, catalog: TargetTable, rejects: TargetTable
) -> None:
    """Upsert the latest valid record per product into the catalog. Products are never deleted."""
    updates, rejected = validate_feed(feed, PRODUCT_RULES, latest_wins=True)
    is_superseded = array_contains("reasons", PRODUCT_RULES.duplicate_reason)
    rejects.replace(rejected.where(~is_superseded))
    catalog.replace(merged_catalog(catalog.read(), updates))


@job
def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a product feed into a stored copy of the catalog, and quarantine invalid records."""
    shop = ShopData(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    catalog = FolderTable(spark, f"{output_path}/products", MERGED_CATALOG_SCHEMA)
    if not catalog.exists():
        catalog.replace(shop.products.withColumn("change", lit("unchanged")))
    rejects = FolderTable(
        spark, f"{output_path}/rejected_updates", REJECTED_PRODUCTS_SCHEMA
    )
    apply_product_feed(shop.product_feed, catalog, rejects)
    return catalog.read()
