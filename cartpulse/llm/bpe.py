"""Encodes documents as BPE token ids and decodes them again, in one scan without a shuffle.

Each row is processed independently and in full, regardless of its id or length, so duplicate rows
give identical results and empty input gives empty output. Output columns overwrite input columns
of the same name.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, make_valid_utf8, sha2, size

from cartpulse.llm.blocks import with_block_columns
from cartpulse.llm.columns import sanitize_text
from cartpulse.llm.corpus import read_table
from cartpulse.llm.tokenizer import BpeTokenizer


def with_token_ids(docs_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. Null or empty text produces no tokens.

    Ties in merge rank are broken by merging the leftmost pair first.
    """
    return with_block_columns(
        docs_df,
        [sanitize_text()],
        lambda texts: [tokenizer.encode(texts)],
        "token_ids array<int>",
    )


def with_decoded_text(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    sequences are replaced with U+FFFD.
    """
    decoded_df = with_block_columns(
        df, [col("token_ids")], lambda ids: [tokenizer.decode(ids)], "decoded binary"
    )
    return decoded_df.withColumn("decoded", _decode_utf8("decoded"))


def with_round_trip(docs_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Combine :func:`with_token_ids` and :func:`with_decoded_text` in a single Python UDF."""

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = tokenizer.encode(texts)
        return ids, tokenizer.decode(ids)

    schema = "token_ids array<int>, decoded binary"
    round_trip_df = with_block_columns(docs_df, [sanitize_text()], round_trip, schema)
    return round_trip_df.withColumn("decoded", _decode_utf8("decoded"))


def _decode_utf8(column: str) -> Column:
    return make_valid_utf8(col(column).cast("string"))


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Compute each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents")
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return with_round_trip(docs_df, BpeTokenizer(tokenizer_path)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
