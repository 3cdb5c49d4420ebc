"""Filters documents using interpretable threshold rules learned from quality labels.

Features and filter decisions are row-level Spark expressions, so filtering is a single scan with no
shuffle or Python UDF. Only the features of a bounded sample of labelled documents are collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartpulse.llm.columns import let, sanitize_text, with_struct_fields
from cartpulse.llm.corpus import read_table
from cartpulse.llm.decision_lists import DecisionList, learn_decision_list

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_LABELS = 20_000


def _count_words_in_repeated_windows(words: Column) -> Column:
    def build_window(word: Column, pos: Column) -> Column:
        # Trailing windows are truncated to distinct lengths, so they never match another window.
        return concat_ws(
            " ", word, *(get(words, pos + i) for i in range(1, WINDOW_WORDS))
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["text"].isin(
                get(sorted_windows, i - 1)["text"], get(sorted_windows, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), lit(WINDOW_WORDS))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(windows: Column) -> Column:
        indexed = transform(
            windows, lambda text, pos: struct(text.alias("text"), pos.alias("at"))
        )
        starts = let(sort_array(indexed), find_duplicate_starts)
        return when(
            _count_duplicates(windows) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    return let(transform(words, build_window), count_repeated_words)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def text_counts(text: Column) -> Column:
    """Return a struct of counts computed over an entire non-null text.

    Words are runs of anything but ASCII whitespace. ``word_chars`` counts their code points,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words inside five-word windows that occur at least twice, including the first occurrence.
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_short_words": size(
                F.filter(words, lambda word: length(word).between(2, 3))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def split_and_count(text: Column) -> Column:
        words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let(
            array(words, lines), lambda parts: build_counts(text, parts[0], parts[1])
        )

    return let(text, split_and_count)


def _quality_features(counts: Column) -> dict[str, Column]:
    """Return the features rules can test. Short words are a language-agnostic stop word proxy."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "repeat_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "short_word_share": ratio("n_short_words", "n_words"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": counts["n_words"],
    }


def _fails_base_checks(counts: Column) -> Column:
    n_words = counts["n_words"]
    n_repeat_words = counts["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DecisionList:
    """Learn rules that identify documents whose ``quality`` label is 0.

    Rules are fitted on at most ``max_labels`` labelled documents, sampled by a hash of their id.
    Sampled documents that fail the base checks are excluded, since the rules never apply to them.
    Labels with a null id or quality, or without a matching document, are ignored; if an id has
    several labels, the lowest is used. No rules are learned unless both classes are present.
    """
    id_hash = xxhash64("doc_id")
    valid_labels = labels.select("doc_id", "quality").dropna()
    # Downsample to about twice the labels needed, so the sort stays small for any input size.
    sample_fraction = 2 * max_labels / max(valid_labels.count(), 1)
    sample = (
        valid_labels.where(id_hash / 2.0**64 + 0.5 <= sample_fraction)
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_poor"))
        .orderBy(id_hash)
        .limit(max_labels)
    )
    counts_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select(
            "doc_id",
            "is_poor",
            explode(array(text_counts(sanitize_text()))).alias("counts"),
        )
        .where(~_fails_base_checks(col("counts")))
    )
    features = _quality_features(col("counts"))
    # The second limit keeps the collected sample bounded when many documents share an id.
    rows = (
        counts_df.orderBy(id_hash, "counts")
        .limit(max_labels)
        .withColumns(features)
        .collect()
    )
    examples = {name: np.array([row[name] for row in rows], float) for name in features}
    return learn_decision_list(
        examples, np.array([row["is_poor"] for row in rows], bool)
    )


def _evaluate_quality(rules: DecisionList) -> Column:
    def apply_rules(counts: Column) -> Column:
        failed = _fails_base_checks(counts)
        matched_rule = rules.first_match(_quality_features(counts))
        result = counts.withField("base_failed", failed).withField(
            "kept", ~failed & matched_rule.isNull()
        )
        return result.withField(
            "rejected_by", when(failed, "base checks").otherwise(matched_rule)
        )

    return let(text_counts(sanitize_text()), apply_rules)


def with_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the :func:`text_counts`, ``base_failed``, ``kept`` and the reason ``rejected_by``.

    A text fails the base checks if it has fewer than 10 words, or over 20% of its words are in
    repeated windows. Any other text is kept unless a rule matches. Null text is treated as empty
    and so fails. Rows are evaluated independently and in full, regardless of id or length, so
    duplicates get the same result and empty input gives empty output. New columns replace input
    columns of the same names.
    """
    # Filters are not pushed down through a generator, so they don't recompute the counts.
    return with_struct_fields(docs, explode(array(_evaluate_quality(rules))))


def drop_low_quality_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that :func:`with_quality` marks as ``kept``, with their columns unchanged."""
    return docs.where(_evaluate_quality(rules)["kept"])


def judge_quality(
    spark: SparkSession, data_dir: str, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Learn quality rules from the labelled documents, and apply them to every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"), max_labels)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return with_quality(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )
