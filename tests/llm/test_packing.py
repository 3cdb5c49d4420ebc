"""Test the histogram packing plan against naive best-fit decreasing, and sequence round trips."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import input_file_name

from cartpulse.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_packing,
    tokenize_into_pieces,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)

CAPACITY = 64
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(n, n % 23)) for n in range(80)),
    *((100 + num_words, "the " * num_words) for num_words in (62, 63, 64, 127, 128)),
    *((1000 + n, "one common length") for n in range(60)),
]


@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_matches_best_fit_decreasing(lengths):
    bin_loads, expected = [], []
    for length in sorted(lengths, reverse=True):
        candidates = [n for n, load in enumerate(bin_loads) if load + length <= 20]
        sequence_id = max(candidates, key=bin_loads.__getitem__, default=len(bin_loads))
        bin_loads += [0] * (not candidates)
        expected.append((length, sequence_id, bin_loads[sequence_id]))
        bin_loads[sequence_id] += length
    assert expected == [
        (
            length,
            first_sequence + n // per_sequence,
            first_offset + n % per_sequence * length,
        )
        for length, _, num_pieces, first_sequence, per_sequence, first_offset in plan_packing(
            Counter(lengths), 20
        )
        for n in range(num_pieces)
    ]


def test_sequences_contain_each_token_exactly_once(spark, tokenizer, library_tokenizer):
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, ROWS), tokenizer, CAPACITY), CAPACITY
    )
    pieces = packed_df.collect()
    assert_extra_columns_preserved(
        pieces, "piece", "start", "length", "ids", "sequence_id", "offset"
    )
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }

    expected = Counter()
    for doc_id, text in ROWS:
        ids = [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), CAPACITY)):
            expected[doc_id, piece, start, tuple(ids[start : start + CAPACITY])] += 1
    assert expected == Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            tuple(sequences[p.sequence_id][p.offset :][: p.length]),
        )
        for p in pieces
    )
    sizes = [len(sequences[sequence_id]) for sequence_id in range(len(sequences))]
    assert max(sizes) == CAPACITY and sum(sizes) == sum(
        piece.length for piece in pieces
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert len(sizes) <= sum(sizes) / CAPACITY + 2


def test_hot_key_is_ranked_across_multiple_tasks(spark, without_coalescing):
    pieces_df = spark.range(4000).selectExpr(
        "1L AS doc_id", "0 AS piece", "16L AS length"
    )
    packed_df = pack_pieces(pieces_df, CAPACITY)
    rows = packed_df.select(
        "sequence_id", "offset", input_file_name().alias("file")
    ).collect()
    global_offsets = sorted(CAPACITY * row.sequence_id + row.offset for row in rows)
    assert global_offsets == list(range(0, 16 * 4000, 16))
    assert max(Counter(row.file for row in rows).values()) < 2000


def test_handles_empty_input_and_rejects_oversized_pieces(
    spark, tokenizer, no_documents
):
    assert pack_pieces(tokenize_into_pieces(no_documents, tokenizer)).collect() == []
    with pytest.raises(ValueError):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
