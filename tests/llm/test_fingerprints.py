"""Test fingerprints, span hashes and longest common extensions against direct string comparison."""

from __future__ import annotations

from itertools import product
from os.path import commonprefix

import pytest
from pyspark.sql.functions import col, lit, overlay

from cartpulse.llm.fingerprints import (
    MODULI,
    with_common_extensions,
    with_fingerprints,
    with_span_hashes,
)
from tests.llm.samples import EDGE_CASE_ROWS, assert_extra_columns_preserved, documents

TEXT = "abaab😀abaab\x00ab"
OTHER = "baab😀ab\x00\x00"


def reference_fingerprint(text):
    combined_hash = 0
    for prime, base in MODULI:
        partial_hash = 0
        for char in reversed(text):
            partial_hash = (partial_hash * base + ord(char) + 1) % prime
        combined_hash = combined_hash << 31 | partial_hash
    return f"{len(text):08x}{combined_hash:016x}"


def test_fingerprints_and_similarity_match_reference(spark):
    variants = {"same": col("text"), "edited": overlay("text", lit("§§"), 9, 1)}
    rows = with_fingerprints(
        documents(spark, EDGE_CASE_ROWS).withColumns(variants), list(variants)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(rows, "fingerprint")
    for row in rows:
        text, edited, match = row.text or "", row.edited or "", row.edited_match
        assert row.fingerprint == reference_fingerprint(text)
        assert row.same_match == (row.fingerprint, len(text), len(text), 1.0)
        prefix, suffix = (
            len(commonprefix([text[::step], edited[::step]])) for step in (1, -1)
        )
        assert match[:3] == (reference_fingerprint(edited), prefix, suffix)
        assert match.likeness == pytest.approx(
            (prefix + suffix) / len(edited) if edited else 1
        )


def test_span_hashes_match_iff_substrings_match(spark):
    spans = list(product([None, -1, *range(17)], repeat=2))
    schema = "text string, spans array<struct<start:int, end:int>>"
    rows = [(TEXT, spans), (OTHER, spans), (None, spans), ("x", None)]
    df = spark.createDataFrame(rows, schema)
    pairs = {
        ((row.text or "")[max(start or 0, 0) : max(end or 0, 0)], span_hash)
        for row in with_span_hashes(df.coalesce(1)).collect()
        for (start, end), span_hash in zip(
            row.spans or [], row.span_hashes, strict=True
        )
    }
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({span_hash for _, span_hash in pairs})
        > 50
    )


def test_common_extensions_match_reference_for_all_offset_pairs(spark):
    pairs = list(product(range(16), range(11)))
    schema = (
        "text string, other string, pairs array<struct<start:int, other_start:int>>"
    )
    rows = [
        (TEXT, OTHER, pairs),
        (TEXT, TEXT, pairs),
        (None, OTHER, pairs),
        (TEXT, None, None),
    ]
    df = spark.createDataFrame(rows, schema).coalesce(1)
    for row in with_common_extensions(df, "other").collect():
        text, other = row.text or "", row.other or ""
        expected = [
            len(commonprefix([text[a:], other[b:]])) for a, b in row.pairs or []
        ]
        assert row.extensions == expected


def test_handles_empty_input(no_documents):
    assert with_fingerprints(no_documents, ["text"]).collect() == []
