"""Test job reports on the sample corpus against expected values computed in Python."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartpulse.cli import build_parser, build_job_arguments
from cartpulse.llm.__main__ import JOBS
from cartpulse.llm.bpe import encode_and_decode
from cartpulse.llm.html_extraction import extract_page_texts
from cartpulse.llm.lm_scoring import score_documents
from cartpulse.llm.near_duplicates import find_near_duplicates
from cartpulse.llm.packing import pack_documents
from cartpulse.llm.quality_rules import judge_quality
from cartpulse.llm.repeated_passages import measure_repeated_passages
from cartpulse.llm.sharding import shard_documents
from tests.llm.brute_force import (
    reference_duplicate_classes,
    reference_text_stats,
    reference_removal_masks,
)


@pytest.fixture(scope="module")
def texts(small_shop):
    columns = pq.read_table(f"{small_shop}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def index_by_id(report_df):
    rows = report_df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1:] for row in rows}


def test_judge_quality(spark, small_shop, texts):
    actual = {
        doc_id: row[:5]
        for doc_id, row in index_by_id(judge_quality(spark, small_shop)).items()
    }
    assert actual == {
        doc_id: reference_text_stats(text)[:5] for doc_id, text in texts.items()
    }


def test_measure_repeated_passages(spark, small_shop, texts):
    expected = {}
    for (doc_id, text), mask in reference_removal_masks(texts.items(), 50).items():
        deduplicated = np.frombuffer(text.encode(), np.uint8)[~mask].tobytes()
        num_spans = np.diff(mask, prepend=False, append=False).sum() // 2
        expected[doc_id] = (
            len(mask),
            mask.sum(),
            num_spans,
            sha256(deduplicated).hexdigest(),
        )
    assert index_by_id(measure_repeated_passages(spark, small_shop)) == expected


def test_find_near_duplicates(spark, small_shop, texts):
    actual = Counter(map(tuple, find_near_duplicates(spark, small_shop).collect()))
    assert actual == reference_duplicate_classes(list(texts.items()))


def test_encode_and_decode(spark, small_shop, texts, library_tokenizer):
    expected = {}
    for doc_id, text in texts.items():
        ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        outputs = (
            " ".join(map(str, ids)),
            library_tokenizer.decode(ids, skip_special_tokens=False),
        )
        expected[doc_id] = (
            len(ids),
            *(sha256(output.encode()).hexdigest() for output in outputs),
        )
    assert index_by_id(encode_and_decode(spark, small_shop)) == expected


def test_pack_documents(spark, small_shop, texts, library_tokenizer):
    pieces = pack_documents(spark, small_shop).collect()
    end_offsets = Counter()
    ids = {
        n: [*library_tokenizer.encode(texts[n], add_special_tokens=False).ids, 0]
        for n in texts
    }
    for row in sorted(pieces, key=lambda row: row.offset):
        piece_tokens = np.array(ids[row.doc_id][2048 * row.piece :][:2048], "<u4")
        assert (row.length, row.ids_crc32) == (
            len(piece_tokens),
            zlib.crc32(piece_tokens.tobytes()),
        )
        assert (row.start, row.offset) == (
            2048 * row.piece,
            end_offsets[row.sequence_id],
        )
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) == 2048
    assert (
        0.97 * 2048 * len(end_offsets)
        < end_offsets.total()
        == sum(map(len, ids.values()))
    )


def test_shard_documents(spark, small_shop, texts):
    actual = index_by_id(shard_documents(spark, small_shop))
    for doc_id, text in texts.items():
        assert actual[doc_id][:3] == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "rows",
        )
    assert sorted(8 * slot + shard for *_, shard, slot, _ in actual.values()) == [
        *range(len(texts))
    ]


def test_extract_page_texts(spark, small_shop):
    expected = {}
    for page in pq.read_table(f"{small_shop}/pages.parquet").to_pylist():
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert index_by_id(extract_page_texts(spark, small_shop)) == expected


def test_score_documents(spark, small_shop, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    tokens = {
        doc_id: [*text.encode().lower().split(), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    actual = index_by_id(score_documents(spark, small_shop))
    total = counts.total()
    for doc_id in texts:
        freqs = np.array([counts[token] for token in tokens[doc_id]])
        baseline = pytest.approx(
            np.log10((freqs + 1) / (total + len(counts) + 1)).sum()
        )
        assert actual[doc_id][:5] == (
            held_out[doc_id],
            len(freqs),
            (freqs > 0).sum(),
            total,
            baseline,
        )


def test_cli_parses_job_arguments():
    parser = build_parser({job.__name__: job for job in JOBS})
    args = parser.parse_args(
        "pack_documents data --tokenizer-path t.json --capacity 8".split()
    )
    assert build_job_arguments(args) == {"tokenizer_path": "t.json", "capacity": 8}
