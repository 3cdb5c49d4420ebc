"""Test maximal repeat detection and removal against a brute-force reference."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartpulse.llm import repeated_passages
from cartpulse.llm.arrays import flatten_bytes, get_lengths, get_parent_indices
from cartpulse.llm.repeated_passages import (
    remove_repeated_passages,
    find_repeat_groups,
    with_repeated_spans,
)
from cartpulse.llm.suffix_arrays import split_into_segments, find_maximal_repeats
from tests.llm.brute_force import reference_removal_masks
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_hot_row,
    replace_words,
)

PASSAGE = generate_text("passage", 80)
DIGITS = "".join(map(str, range(100, 140)))
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, f"{generate_text(n, 20)} {PASSAGE} {generate_text(-n, 20)}")
        for n in (30, 10, 20)
    ),
    *((40 + n, replace_words(PASSAGE, {n, 3 * n + 20})) for n in range(12)),
    (60, DIGITS),
    (61, f"x{DIGITS[:49]}x{DIGITS[60:110]}x"),
    (62, DIGITS[60:110] + DIGITS[:50]),
    (63, generate_text(63) * 3),
    (64, "a" * 70),
    (65, "a" * 500),
    (66, "ab\x00" * 90),
    (67, "b\x00a" * 40),
    (
        9008,
        generate_text("one id") + generate_text("two texts") + generate_text("no id"),
    ),
    (9008, PASSAGE),
    (9009, generate_text("long", 30_000)),
    (None, PASSAGE),
]
SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from(b"\x00ab"), min_size=3, max_size=12
).map(bytes)


def assert_spans_are_exact(actual, input_rows, window):
    masks = reference_removal_masks(input_rows, window)
    assert len(actual) == len(input_rows)
    for row in actual:
        data = np.frombuffer((row.text or "").encode(), np.uint8)
        mask = masks[row.doc_id, row.text]
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        assert [
            boundary for span in row.spans for boundary in span
        ] == boundaries.tolist()
        assert (row.n_bytes, row.kept_bytes) == (len(data), data[~mask].tobytes())


def test_spans_match_brute_force(spark):
    actual = with_repeated_spans(documents(spark, ROWS)).collect()
    assert_spans_are_exact(actual, ROWS, 50)
    assert_extra_columns_preserved(actual, "spans")


def test_spans_match_brute_force_with_hot_segments_and_anchors(
    spark, without_broadcast, monkeypatch
):
    for name, value in (
        ("_SAMPLE_FRACTION", 1.0),
        ("_MANY_COPIES", 3),
        ("_MANY_SEGMENTS", 6),
    ):
        monkeypatch.setattr(repeated_passages, name, value)
    rng = random.Random(1)
    rows = [
        (n // 2, "".join(rng.choices("ab", k=60)) + DIGITS[: n % 40]) for n in range(90)
    ]
    assert_spans_are_exact(
        with_repeated_spans(documents(spark, rows), 14).collect(), rows, 14
    )


def test_anchors_per_row_stay_bounded_for_hot_doc_id(
    spark, without_broadcast, monkeypatch
):
    original_extract = repeated_passages._extract_segments

    def checked_extract(window, doc_ids, variants, texts, anchors, is_hot):
        if (get_lengths(anchors) > get_lengths(texts)).any():
            raise ValueError("a text has more anchors than bytes")
        return original_extract(window, doc_ids, variants, texts, anchors, is_hot)

    monkeypatch.setattr(repeated_passages, "_extract_segments", checked_extract)
    rows = [(1, PASSAGE), *((2, f"{n}{PASSAGE[n:]}") for n in range(200))]
    docs = with_hot_row(documents(spark, rows), 2, PASSAGE, 5000).select(
        "doc_id", "text"
    )
    spans_df = with_repeated_spans(docs)
    actual = spans_df.groupBy(spans_df.columns).count().collect()
    assert_spans_are_exact(actual, [*rows, (2, PASSAGE)], 50)
    assert sum(row["count"] for row in actual) == len(rows) + 5000


def test_groups_list_all_occurrences(spark):
    texts = {
        doc_id: text.encode() for doc_id, text in ROWS if doc_id and 0 < doc_id < 63
    }
    groups_df = find_repeat_groups(
        documents(spark, [(n, data.decode()) for n, data in texts.items()])
    )
    group_sizes = set()
    for _, group in groupby(sorted(groups_df.collect()), lambda row: row.repeat_id):
        first, *others = group
        repeat = texts[first.doc_id][first.start : first.start + first.length]
        occurrences = sorted(
            (n, data.index(repeat)) for n, data in texts.items() if repeat in data
        )
        assert [(row.doc_id, row.start) for row in (first, *others)] == occurrences
        assert first.first_doc_id == first.doc_id and first.length >= 50
        group_sizes.add(len(occurrences))
    assert min(group_sizes) == 2 and max(group_sizes) == 15


def test_long_repeat_forms_single_group(spark):
    long_text = generate_text("one", 400)
    short_text = generate_text("other", 30)
    texts = {
        1: f"A{long_text}B{short_text}C",
        2: f"D{long_text}E{short_text}F",
        3: f"GG{long_text}H{long_text}",
        4: generate_text(4),
    }
    groups = defaultdict(list)
    docs = documents(spark, [*texts.items(), (2, texts[2])])
    for row in sorted(find_repeat_groups(docs).collect()):
        repeat = texts[row.doc_id].encode()[row.start : row.start + row.length].decode()
        groups[row.repeat_id].append((row.doc_id, repeat))
    expected = [
        [(1, long_text), (2, long_text), (3, long_text), (3, long_text)],
        [(1, short_text), (2, short_text)],
    ]
    assert sorted(groups.values()) == sorted(expected)


def test_groups_are_correct_and_complete_for_edge_case_rows(spark, without_broadcast):
    # Groups identify a text by doc_id alone, so exclude IDs that map to different texts.
    rows = [row for row in ROWS if row[0] not in (9007, 9008)]
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    repeats_by_id = {}
    masks = {doc_id: np.zeros(len(data), bool) for doc_id, data in texts.items()}
    for row in find_repeat_groups(documents(spark, rows)).collect():
        span = slice(row.start, row.start + row.length)
        repeat = texts[row.doc_id][span]
        assert (
            repeats_by_id.setdefault(row.repeat_id, repeat) == repeat
            and len(repeat) == row.length
        )
        masks[row.doc_id][span] |= row.first_doc_id < row.doc_id
    for (doc_id, _), expected in reference_removal_masks(rows, 50).items():
        assert doc_id is None or (masks[doc_id] == expected).all()


def test_removal_does_not_split_multibyte_characters(spark):
    rows = [
        (1, f"é{DIGITS}é"),
        (2, f"ok ũ{DIGITS}è end"),
        (3, None),
        (4, f"é{DIGITS}é"),
    ]
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert {row.doc_id: row.text for row in actual} == {
        1: rows[0][1],
        2: "ok  end",
        3: None,
        4: "",
    }
    assert_extra_columns_preserved(actual)


def test_empty_input_and_invalid_window(no_documents):
    assert with_repeated_spans(no_documents).collect() == []
    assert find_repeat_groups(no_documents).collect() == []
    with pytest.raises(ValueError):
        with_repeated_spans(no_documents, 0)


@settings(deadline=None)
@given(st.dictionaries(SMALL_ALPHABET_BYTES, st.booleans(), min_size=1, max_size=6))
def test_maximal_repeats_match_brute_force(has_duplicate):
    strings = list(has_duplicate)
    occurrences = defaultdict(set)
    left_contexts = defaultdict(set)
    right_contexts = defaultdict(set)
    for index, string in enumerate(strings):
        for copy in range(1 + has_duplicate[string]):
            for start in range(len(string)):
                for end in range(start + 3, len(string) + 1):
                    occurrences[string[start:end]].add((index, start))
                    left_contexts[string[start:end]].add(
                        string[:start][-1:] or (index, copy)
                    )
                    right_contexts[string[start:end]].add(
                        string[end : end + 1] or (index, copy)
                    )
    expected = {
        key: positions
        for key, positions in occurrences.items()
        if len(left_contexts[key]) > 1 < len(right_contexts[key])
    }

    repeats = find_maximal_repeats(
        pa.array(strings), np.array(list(has_duplicate.values())), 3
    )
    groups = {}
    for length, index, start in zip(
        repeats.length[get_parent_indices(repeats.count)],
        repeats.string,
        repeats.offset,
    ):
        groups.setdefault(strings[index][start : start + length], set()).add(
            (index, start)
        )
    assert groups == expected and len(repeats.length) == len(expected)


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=5), st.integers(1, 20))
def test_segments_cover_each_window_once_with_consistent_anchor(texts, window):
    seen, anchors = [], {}
    for text_index, start, size, anchor in zip(
        *split_into_segments(*flatten_bytes(pa.array(texts)), window)
    ):
        for offset in range(start, start + size - window + 1):
            seen.append((text_index, offset))
            assert (
                anchors.setdefault(texts[text_index][offset : offset + window], anchor)
                == anchor
            )
    assert seen == [
        (n, offset)
        for n, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]
