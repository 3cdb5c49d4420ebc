"""Test encoding and decoding against the tokenizers library, and merges against naive BPE."""

from __future__ import annotations

import json
import os
import random
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartpulse.llm.arrays import to_list_array
from cartpulse.llm.bpe import with_decoded_text, with_round_trip, with_token_ids
from cartpulse.llm.merge_trees import MergeRules
from cartpulse.llm.tokenizer import BpeTokenizer
from tests.llm.samples import EDGE_CASE_ROWS, assert_extra_columns_preserved, documents

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext"),
    (2, "a" * 5001 + " " + "=" * 777),
    (3, "they'll DON'T 'sam ''s x y\x85z\x1cw ́ ﬁ Å 12.5% </w>"),
]


def test_round_trip_matches_library(spark, tokenizer, library_tokenizer):
    rows = with_round_trip(documents(spark, ROWS), tokenizer).collect()
    assert len(rows) == len(ROWS)
    assert_extra_columns_preserved(rows, "token_ids", "decoded")
    for row in rows:
        ids = library_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library_tokenizer.decode(ids, skip_special_tokens=False)


def test_encoding_matches_library_across_unicode(tokenizer, library_tokenizer):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 97)]
    texts = [f"a{chr(code_point)}b {chr(code_point)}" for code_point in code_points]
    expected = library_tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_byte_level_round_trip_is_lossless(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = BpeTokenizer(path)
    reference = Tokenizer.from_file(path)
    encoded_df = with_token_ids(documents(spark, ROWS), tokenizer)
    for row in with_decoded_text(encoded_df, tokenizer).collect():
        assert row.decoded == (row.text or "")
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )


def test_handles_invalid_token_ids_and_empty_input(spark, tokenizer, no_documents):
    rows = [(None,), ([],), ([0, None, -1, 10**6, 2],)]
    decoded_df = with_decoded_text(
        spark.createDataFrame(rows, "token_ids array<int>"), tokenizer
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "! #"]
    assert with_round_trip(no_documents, tokenizer).collect() == []
    assert tokenizer.encode(pa.array(["", " "])).to_pylist() == [[], []]


@pytest.mark.parametrize("pieces", [1, 400])
def test_merges_leftmost_lowest_rank_pair_first(pieces):
    rng = random.Random(pieces)
    pairs = rng.sample([(a, b) for a in range(6) for b in range(6)], 20)
    merges = [(*pair, rng.randrange(6)) for pair in pairs]

    def apply_merges(ids):
        while ranked := [
            (pairs.index(p), n) for n, p in enumerate(pairwise(ids)) if p in pairs
        ]:
            rank, pos = min(ranked)
            ids = [*ids[:pos], merges[rank][2], *ids[pos + 2 :]]
        return ids

    inputs = [rng.choices(range(6), k=70 - n % 70) for n in range(pieces)]
    actual = MergeRules(merges).apply(
        np.concatenate(inputs), np.array([len(ids) for ids in inputs])
    )
    assert to_list_array(*actual).to_pylist() == [apply_merges(ids) for ids in inputs]


def test_rejects_unsupported_tokenizer(tmp_path, library_tokenizer):
    config = json.loads(library_tokenizer.to_str()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        BpeTokenizer(str(tmp_path / "other.json"))
