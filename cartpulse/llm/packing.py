"""Packs documents into training sequences by best fit, splitting only oversized documents.

Best-fit decreasing treats equal-length pieces alike, so it can run on the histogram of lengths
(Krell et al., 2021). The plan's size depends only on the sequence length, not on the corpus. Each
piece is then assigned a slot by its rank among the pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from cartpulse.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    get_lengths,
    concat_ranges,
)
from cartpulse.llm.blocks import with_block_columns
from cartpulse.llm.columns import unique_column_name, sanitize_text, with_struct_fields
from cartpulse.llm.corpus import read_table
from cartpulse.llm.tokenizer import BpeTokenizer
from cartpulse.operators.ranking import with_global_row_number
from cartpulse.sources.workspace import materialize, drop_scratch_tables

SEQUENCE_CAPACITY = 2048
END_ID = 0
ID_BYTES = 4


class Run(NamedTuple):
    """Equal-length pieces with consecutive ranks, assigned to consecutive, equally full sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_CAPACITY
) -> list[Run]:
    """Run best-fit decreasing on a histogram of piece lengths; ties go to the earliest sequence.

    Sequences with equal contents are tracked as one group. Each length splits at most two groups,
    and a group holds fewer than sqrt(2 * capacity) distinct lengths, which bounds the plan size:
    260,000 runs for a capacity of 2048.
    """
    plan = []
    groups = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, group_size = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            n_used = min(group_size, (count - rank) // per_sequence)
            plan.append(
                Run(
                    length,
                    rank,
                    n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            insort(groups, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < group_size:
                insort(
                    groups, (free_space, first_sequence + n_used, group_size - n_used)
                )
            rank += n_used * per_sequence
    return plan


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds the capacity.

    Each piece is a row with the document's columns except ``text``, plus ``piece`` (zero-based),
    ``start``, ``length`` and its ``ids`` as little-endian 32-bit integers. These replace columns of
    the same names. A null or empty text yields one piece containing only the end id. Rows with null
    or duplicate ids are processed normally, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")

    def encode_and_split(texts: pa.Array) -> list[pa.Array]:
        encoded = tokenizer.encode(texts)
        sizes = get_lengths(encoded)
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(sizes), end_id).astype(
            "<u4"
        )
        counts = sizes // capacity + 1
        piece = concat_ranges(0, counts)
        start = piece * capacity
        length = np.minimum(np.repeat(sizes + 1, counts) - start, capacity)
        ids = to_binary_array(ids, ID_BYTES * length)
        return [
            to_list_array(
                to_struct_array(piece=piece, start=start, length=length, ids=ids),
                counts,
            )
        ]

    pieces_col = unique_column_name(docs, "pieces")
    schema = f"{pieces_col} array<struct<piece:int, start:bigint, length:bigint, ids:binary>>"
    pieces = with_block_columns(docs, [sanitize_text()], encode_and_split, schema).drop(
        "text"
    )
    return with_struct_fields(pieces, explode(pieces_col)).drop(pieces_col)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` that leaves no gaps.

    Pieces of equal ``length`` are ranked by ``doc_id`` (nulls first) and ``piece``; the ranking is
    distributed across tasks even when lengths are skewed. Duplicate rows each get a slot. Input
    columns are preserved unless a new column has the same name. Empty input gives empty output; a
    length that is null or outside 1 to ``capacity`` raises ``ValueError``.
    """
    length = col("length").cast("long")
    # Without a tiebreaker, all pieces of a heavily duplicated row would be sorted by one task.
    tiebreaker = monotonically_increasing_id().alias("tie")
    materialized = materialize(
        pieces.select(length.alias("length"), tiebreaker, struct("*").alias("row"))
    )
    valid_length = when(length.between(1, capacity), length)
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long"
        )
    numbered = with_global_row_number(
        materialized, ["length", "row.doc_id", "row.piece", "tie"]
    )
    drop_scratch_tables(materialized)

    cumulative_counts = accumulate(
        (histogram.get(size, 0) for size in range(capacity)), initial=0
    )
    runs = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Run._fields)
    )
    columns = [*runs.T, np.fromiter(cumulative_counts, np.int64)[runs[:, 0]]]
    plan = pieces.sparkSession.createDataFrame(
        pa.table(columns, [*Run._fields, "shorter"])
    )

    rank = col("position") - 1 - col("shorter")
    rank_in_run = rank - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_run, col("per_sequence")
    )
    offset = col("first_offset") + rank_in_run % col("per_sequence") * length
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    slots = numbered.join(broadcast(plan), "length").where(
        rank_in_run.between(0, col("pieces") - 1)
    )
    return slots.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer: BpeTokenizer, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(docs.select("doc_id", "text"), tokenizer, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Bin-pack all documents into training sequences, and return the packing manifest."""
    docs = read_table(spark, data_dir, "documents")
    return build_packing_manifest(docs, BpeTokenizer(tokenizer_path), capacity)
