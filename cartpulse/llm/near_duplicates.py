"""Groups near-duplicate documents using banded DartMinHash signatures and exact verification.

Two texts share an edge if the weighted Jaccard similarity of their word shingles reaches a
threshold, and each connected component is a duplicate class. Identical texts are deduplicated
first, and :mod:`cartpulse.llm.bucket_search` finds the edges between the remaining texts. Pairs
within a class are never enumerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnull,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from cartpulse.llm.blocks import with_block_columns
from cartpulse.llm.bucket_search import BucketSearch
from cartpulse.llm.columns import sanitize_text
from cartpulse.llm.corpus import read_table
from cartpulse.llm.scratch import compact_scratch_storage
from cartpulse.llm.similarity import TEXT_BLOCK_BYTES, SimilarityConfig
from cartpulse.operators.joins import SkewedKey, lookup
from cartpulse.operators.ranking import get_top_k_per_group
from cartpulse.sources.workspace import materialize, materialize_result


def with_signatures(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add or replace ``signature``. The fraction of matching bytes estimates pairwise similarity."""
    inputs = [sanitize_text()]
    return with_block_columns(
        docs, inputs, similarity.sign, "signature binary", TEXT_BLOCK_BYTES
    )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest id in its duplicate class.

    Words are split on ASCII whitespace and lowercased, and texts are never truncated. A text
    shorter than a shingle matches only texts with the same words; null, empty and blank texts form
    one class. Rows are grouped by text, so duplicate and null ids are allowed; a class with only
    null ids has a null ``class_id``. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_duplicate_classes(docs, similarity).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per class of :func:`near_duplicate_classes`, with all its columns unchanged.

    The row with the lowest id is kept (nulls last), with ties broken by the lowest text digest.
    Any remaining ties are broken arbitrarily.
    """
    classified = _assign_duplicate_classes(docs, similarity)
    skewed_key = SkewedKey(classified, "row_key")
    canonical_keys = _deduplicate_hot_keys(
        classified.where("is_kept").select("row_key"), skewed_key
    )
    keyed_docs = docs.select(
        _row_key(_text_digest()).alias("row_key"), struct("*").alias("row")
    )
    canonical_docs = _deduplicate_hot_keys(keyed_docs, skewed_key).join(
        canonical_keys, "row_key", "left_semi"
    )
    return _deduplicate_rows(canonical_docs).select("row.*")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document the id of its class of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256))


def _row_key(digest: Column) -> Column:
    """Build a non-null row key from the text digest and the document id."""
    return concat(digest, concat_ws("", col("doc_id").cast("string")).cast("binary"))


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    return get_top_k_per_group(df, ["row_key"], ["row_key"], 1).drop("rank")


def _deduplicate_hot_keys(df: DataFrame, skewed_key: SkewedKey) -> DataFrame:
    """Deduplicate rows with hot keys, which would otherwise overload a single task in a join."""
    if (is_hot := skewed_key.is_hot) is None:
        return df
    return df.where(~is_hot).union(_deduplicate_rows(df.where(is_hot)))


def _min_by_doc_id(*columns: str) -> Column:
    return F.min(
        struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key", *columns)
    )


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def classify() -> DataFrame:
        texts = docs.select(
            "doc_id", sanitize_text().alias("text"), _text_digest().alias("digest")
        )
        texts = texts.withColumn("row_key", _row_key(col("digest")))
        signatures = materialize(with_signatures(texts, similarity).drop("text"))
        distinct = signatures.groupBy("digest").agg(
            _min_by_doc_id("signature").alias("first")
        )
        ordered = distinct.select("digest", "first.*").orderBy(
            "lacks_id", "doc_id", "row_key"
        )
        nodes = materialize(ordered.withColumn("node", monotonically_increasing_id()))

        texts = _deduplicate_hot_keys(
            texts.select("row_key", "text"), SkewedKey(signatures, "row_key")
        )
        search = BucketSearch(nodes, texts, similarity)
        labelled = search.with_labels(
            nodes.select("digest", "doc_id", "row_key", "node")
        )
        canonical_docs = labelled.groupBy("label").agg(_min_by_doc_id().alias("first"))
        classes = lookup(labelled.select("digest", "label"), canonical_docs, "label")
        return lookup(signatures.drop("signature"), classes, "digest").select(
            "doc_id",
            "row_key",
            col("first.doc_id").alias("class_id"),
            (col("row_key") == col("first.row_key")).alias("is_kept"),
        )

    with compact_scratch_storage(docs.sparkSession):
        return materialize_result(classify)
