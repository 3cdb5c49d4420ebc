"""Key and column constraints, which a database enforces on write but file-based tables do not."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    char_length,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    trim,
    when,
)

from cartpulse.functions.text import normalize_email, is_plain_number
from cartpulse.schemas import MAX_COLUMN_LENGTHS


@dataclass(frozen=True)
class ColumnRule:
    """Constraints and normalization rules for one column."""

    name: str
    max_length: int | None = None
    required: bool = False
    decimal_type: str | None = None
    is_email: bool = False
    is_secret: bool = False

    def stored_value(self) -> Column:
        """Return the normalized value: numbers parsed and rounded, emails lower-cased."""
        if self.decimal_type:
            return trim(self.name).try_cast(self.decimal_type)
        return normalize_email(self.name) if self.is_email else col(self.name)

    def violation(self) -> Column:
        """Return the name of the violated constraint, or null. Lengths are in code points."""
        value = col(self.name)
        reason = when(
            value.isNull(), lit("null" if self.required else None).cast("string")
        )
        if self.max_length is not None:
            reason = reason.when(char_length(value) > self.max_length, "too_long")
        if self.decimal_type:
            reason = reason.when(~is_plain_number(value), "not_a_number")
            reason = reason.when(self.stored_value().isNull(), "out_of_range")
        return reason


@dataclass(frozen=True)
class TableRules:
    """Constraints for a table: a unique, non-null primary key and rules for the other columns."""

    key: ColumnRule
    values: tuple[ColumnRule, ...]

    @property
    def columns(self) -> tuple[ColumnRule, ...]:
        """All column rules, starting with the primary key."""
        return (self.key, *self.values)

    @property
    def duplicate_reason(self) -> str:
        """The rejection reason for an otherwise valid row dropped by key deduplication."""
        return f"{self.key.name}:duplicate_key"


PRODUCT_RULES = TableRules(
    key=ColumnRule("product_id"),
    values=(
        ColumnRule("name", MAX_COLUMN_LENGTHS["name"], required=True),
        ColumnRule("description", MAX_COLUMN_LENGTHS["description"]),
        ColumnRule("price", required=True, decimal_type="decimal(10,2)"),
        ColumnRule("image_url", MAX_COLUMN_LENGTHS["image_url"]),
    ),
)
USER_RULES = TableRules(
    key=ColumnRule("email", MAX_COLUMN_LENGTHS["email"], is_email=True),
    values=(
        ColumnRule(
            "password_hash",
            MAX_COLUMN_LENGTHS["password_hash"],
            required=True,
            is_secret=True,
        ),
    ),
)


def broken_keys(rows: DataFrame, rules: TableRules) -> DataFrame:
    """Return primary key violations: one row per duplicate key and one for all null keys."""
    key = col("key_value")
    counts = rows.groupBy(rules.key.stored_value().alias("key_value")).count()
    return counts.where(key.isNull() | (col("count") > 1)).select(
        key.cast("string"),
        when(key.isNull(), "null_key").otherwise("duplicate_key").alias("violation"),
        col("count").alias("row_count"),
    )


def broken_columns(feed: DataFrame, rules: TableRules) -> DataFrame:
    """Return column constraint violations, one row per ``line_id`` and ``column_name``."""
    checks = [
        struct(lit(rule.name).alias("column_name"), rule.violation().alias("violation"))
        for rule in rules.columns
    ]
    return feed.select("line_id", inline(array(*checks))).where(
        col("violation").isNotNull()
    )


def validate_feed(
    feed: DataFrame, rules: TableRules, latest_wins: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split a feed into typed rows deduplicated by key and rejected rows with their ``reasons``.

    Keeps the first valid row per key, or the last with ``latest_wins``. That row is selected by an
    aggregation and joined back on its unique ``line_id``, so heavily duplicated keys cause no skew.
    Secret columns are validated but excluded from both outputs.
    """
    null_key_reason = when(col(rules.key.name).isNull(), f"{rules.key.name}:null_key")
    violations = [
        concat(lit(f"{rule.name}:"), rule.violation()) for rule in rules.columns
    ]
    is_valid = coalesce(null_key_reason, *violations).isNull()

    selected_line_id = (F.max if latest_wins else F.min)("line_id").alias("line_id")
    accepted_ids = (
        feed.where(is_valid).groupBy(rules.key.stored_value()).agg(selected_line_id)
    )
    accepted_ids = accepted_ids.select("line_id")

    public_rules = [rule for rule in rules.columns if not rule.is_secret]
    accepted = feed.join(accepted_ids, "line_id", "left_semi").select(
        "line_id", *(rule.stored_value().alias(rule.name) for rule in public_rules)
    )
    duplicate_reason = when(is_valid, rules.duplicate_reason)
    rejected = feed.join(accepted_ids, "line_id", "left_anti").select(
        "line_id",
        *(rule.name for rule in public_rules),
        array_compact(array(null_key_reason, *violations, duplicate_reason)).alias(
            "reasons"
        ),
    )
    return accepted, rejected
