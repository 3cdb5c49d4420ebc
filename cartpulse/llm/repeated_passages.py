"""Finds byte strings that several documents share, and removes all but their earliest occurrence.

A corpus-wide suffix array is too large for one task, so suffixes are partitioned by anchor (see
:mod:`cartpulse.llm.suffix_arrays`):

1. Shuffle only the anchors to find those that occur in more than one document.
2. Extract the segments for those anchors, deduplicate them within each block of documents, and
   shuffle them by anchor along with their locations.
3. In each task, build enhanced suffix arrays over the segments and scan them for maximal repeats.

Hashes are only used for partitioning; matches compare the actual bytes and are exact. Group sizes
stay bounded under skew: duplicate rows are read once, a hot segment is scanned using two
placeholder locations, and a hot anchor (one with many distinct segments) is split by window.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartpulse.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten_bytes,
    get_lengths,
    get_parent_indices,
    find_runs,
)
from cartpulse.llm.blocks import map_blocks, map_groups
from cartpulse.llm.columns import let, unique_column_name, with_struct_fields
from cartpulse.llm.corpus import read_table
from cartpulse.llm.repeat_chains import merge_repeat_chains
from cartpulse.llm.scratch import compact_scratch_storage
from cartpulse.llm.suffix_arrays import (
    split_into_segments,
    find_maximal_repeats,
    split_by_window,
)
from cartpulse.operators.joins import SkewedKey, lookup
from cartpulse.session import get_shuffle_partitions
from cartpulse.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_result,
)

MIN_BYTES = 50

# These settings only affect partitioning, never which bytes are removed.
_TEXT_BYTES_PER_BUCKET = 4 << 20
_MANY_COPIES = 1_000
_MANY_SEGMENTS = 10_000
_SAMPLE_FRACTION = 0.01

_LOCATIONS_SCHEMA = "places array<struct<doc_id:bigint, variant:bigint, start:int>>"
_REPEATS_SCHEMA = "repeats array<struct<repeat_id:bigint, first_doc_id:bigint, offset:int, length:int>>"


def find_repeat_groups(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return every occurrence of each cross-document maximal repeat of at least ``min_bytes``.

    Each row has ``repeat_id``, the repeat's ``length``, the lowest id containing it as
    ``first_doc_id``, and the occurrence's ``doc_id`` and byte offset ``start``. A repeat of any
    length forms one group, unless a substring has additional occurrences: that substring forms its
    own group, and the longer repeat may be split there. Edge cases are handled as in
    :func:`with_repeated_spans`; occurrences in duplicate rows are listed once.
    """

    def build_fragments() -> DataFrame:
        texts, _ = _deduplicate_texts(docs)
        located = _locate_repeats(texts, min_bytes)
        occurrences = located.select("doc_id", "variant", "start", inline("repeats"))
        return occurrences.withColumn("start", col("start") + col("offset")).drop(
            "offset"
        )

    with compact_scratch_storage(docs.sparkSession):
        groups = materialize_result(
            lambda: merge_repeat_chains(materialize_result(build_fragments))
        )
    return groups.select("repeat_id", "length", "first_doc_id", "doc_id", "start")


def with_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Mark every substring of ``min_bytes`` that also occurs in a document with a lower id.

    Adds ``n_bytes``, the maximal marked ``spans`` (``start`` and ``end`` in UTF-8 bytes) and the
    remaining bytes as ``kept_bytes``. Substrings are matched against the original input and never
    cross document boundaries.

    Null text is treated as empty, and long texts are not truncated. Rows that share an id do not
    count as earlier than each other, and each gets the spans of its own text. Rows with a null id
    are not marked and do not affect other rows. Empty input gives empty output. Existing columns
    with the output names are replaced.
    """

    def build_fields(data: Column, spans: Column) -> Column:
        n_bytes = octet_length(data).cast("long").alias("n_bytes")
        return struct(
            n_bytes,
            spans.alias("spans"),
            _bytes_outside_spans(data, spans).alias("kept_bytes"),
        )

    return _with_span_fields(docs, min_bytes, build_fields)


def remove_repeated_passages(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by :func:`with_repeated_spans` from ``text``.

    Partially covered characters are removed entirely so the text remains valid UTF-8. All rows are
    kept, even if their text becomes empty. Null text stays null, and other columns are unchanged.
    """

    def build_fields(data: Column, spans: Column) -> Column:
        def widen_span(span: Column) -> Column:
            start = _snap_to_char_boundary(data, span["start"], -1).alias("start")
            return struct(
                start, _snap_to_char_boundary(data, span["end"], 1).alias("end")
            )

        text = _bytes_outside_spans(data, transform(spans, widen_span)).cast("string")
        return struct(when(isnotnull("text"), text).alias("text"))

    return _with_span_fields(docs, min_bytes, build_fields)


def measure_repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Report how much of each document repeats earlier ones, with a hash of the remaining bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_repeated_spans(docs, min_bytes).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _text_bytes() -> Column:
    return coalesce(col("text"), lit("")).cast("binary")


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, Column]:
    """Return the distinct texts per id, and the ``variant`` expression that distinguishes them.

    Only ids are shuffled to find duplicates, and only rows with a duplicate id are compared.
    """
    duplicate_ids = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    duplicate_ids, duplicate_count = materialize_with_count(duplicate_ids)
    variant = xxhash64("text") if duplicate_count else lit(0).cast("long")
    texts = docs.select("doc_id", variant.alias("variant"), _text_bytes().alias("data"))
    texts = texts.where(isnotnull("doc_id"))
    if not duplicate_count:
        return texts, variant
    join_key = SkewedKey(texts, "doc_id")
    deduplicated = materialize(
        join_key.lookup(texts, duplicate_ids, "left_semi").distinct()
    )
    return (
        join_key.lookup(texts, duplicate_ids, "left_anti").union(deduplicated),
        variant,
    )


def _locate_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Return the location and ``repeats`` of each segment that contains repeats."""
    if window < 1:
        raise ValueError("a repeat has at least one byte")
    segments = materialize_result(lambda: _find_shared_segments(texts, window))
    segments = segments.withColumn("hash", xxhash64("segment"))

    sample = segments.sample(_SAMPLE_FRACTION, seed=0)
    hot_hashes = _estimate_hot_keys(sample, "hash", F.sum(size("places")), _MANY_COPIES)
    hot_segments = lookup(segments, hot_hashes, "hash", "left_semi")
    cold_segments = lookup(segments, hot_hashes, "hash", "left_anti").drop("hash")
    doc_ids = col("places.doc_id")
    null_fields = [expr("bigint(null) AS variant"), expr("int(null) AS start")]
    id_bounds = (F.min(array_min(doc_ids)), F.max(array_max(doc_ids)))
    locations = array(
        *(struct(doc_id.alias("doc_id"), *null_fields) for doc_id in id_bounds)
    )
    placeholders = hot_segments.groupBy("anchor", "segment").agg(
        locations.alias("places")
    )
    scanned = _scan_segments(cold_segments.union(materialize(placeholders)), window)

    hot_repeats = materialize(
        scanned.select(col("stands_for").alias("segment"), "repeats").dropna()
    )
    hot_matches = lookup(hot_segments, hot_repeats, "segment").select(
        "places", "repeats"
    )
    return hot_matches.union(scanned.select(hot_matches.columns)).select(
        inline("places"), "repeats"
    )


def _scan_segments(segments: DataFrame, window: int) -> DataFrame:
    """Scan the anchors in two halves, so that only half of the largest shuffle is ever on disk."""
    schema = f"stands_for binary, {_REPEATS_SCHEMA}, {_LOCATIONS_SCHEMA}"
    lower, upper = (
        materialize(
            map_groups(
                segments.where(predicate), partial(_scan_segment_block, window), schema
            )
        )
        for predicate in ("anchor < 0", "anchor >= 0")
    )
    return lower.union(upper)


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor occurs in more than one text."""
    texts = texts.withColumn("text_id", col("doc_id").bitwiseXOR(col("variant")))
    total_bytes = texts.agg(F.sum(octet_length("data"))).first()[0] or 0
    buckets = max(
        4 * get_shuffle_partitions(texts.sparkSession),
        total_bytes // _TEXT_BYTES_PER_BUCKET,
    )
    bucketed_anchors = map_blocks(
        texts.select("text_id", "data"),
        partial(_partition_anchors, window, buckets),
        "bucket bigint, anchors array<bigint>, text_ids array<bigint>",
    )
    shared = map_groups(
        bucketed_anchors, _find_shared_anchors, "text_id bigint, anchor bigint"
    )
    anchors_by_text = (
        _with_hot_anchors(shared, texts, window)
        .repartition("text_id")
        .groupBy("text_id")
        .agg(
            collect_list("anchor").alias("anchors"),
            collect_list("crowded").alias("crowded"),
        )
    )
    return map_blocks(
        texts.join(materialize(anchors_by_text), "text_id").drop("text_id"),
        partial(_extract_segments, window),
        f"anchor bigint, segment binary, {_LOCATIONS_SCHEMA}",
    )


def _estimate_hot_keys(
    sample: DataFrame, key: str, count: Column, threshold: int
) -> DataFrame:
    """Return keys whose estimated count reaches ``threshold``, materialized so the size is known."""
    key_counts = sample.groupBy(key).agg(count.alias("count"))
    return materialize(
        key_counts.where(col("count") >= threshold * _SAMPLE_FRACTION).select(key)
    )


def _with_hot_anchors(shared: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add ``crowded``: the anchor if it has very many distinct segments, otherwise null."""

    def extract_all_segments(block: pa.Array) -> tuple:
        data, offsets = flatten_bytes(block)
        segments = split_into_segments(data, offsets, window)
        return segments.anchor, segments.contents(data, offsets)

    sample = texts.select("data").sample(_SAMPLE_FRACTION, seed=0)
    segments = map_blocks(sample, extract_all_segments, "anchor bigint, segment binary")
    hot_anchors = _estimate_hot_keys(
        segments, "anchor", count_distinct("segment"), _MANY_SEGMENTS
    )
    hot_anchors = hot_anchors.withColumn("crowded", col("anchor"))
    return SkewedKey(segments, "anchor").lookup(shared, hot_anchors, "left")


def _group_min_max(
    values: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)


def _group_by_anchor(
    anchors: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per anchor, sorted by anchor, and all indices of cross-document anchors."""
    order = np.argsort(anchors)
    starts, counts = find_runs(anchors[order])
    min_ids, max_ids = _group_min_max(doc_ids[order], starts)
    return order[starts], order[np.repeat(min_ids != max_ids, counts)]


def _partition_anchors(
    window: int, buckets: int, doc_ids: pa.Array, texts: pa.Array
) -> tuple:
    """Assign each distinct anchor in a block to its bucket.

    Anchors already shared within the block are also sent, with all their documents, to a bucket
    chosen per block. This keeps a hot anchor's documents from all landing in one bucket.
    """
    segments = split_into_segments(*flatten_bytes(texts), window)
    anchors = segments.anchor
    ids = doc_ids.to_numpy()[segments.text]
    distinct_idx, shared_idx = _group_by_anchor(anchors, ids)
    bucket = ((anchors[distinct_idx] >> 32) + (1 << 31)) * buckets >> 32
    starts, counts = find_runs(bucket)
    block_bucket = xxhash.xxh32_intdigest(ids[:1].tobytes()) % buckets
    output_idx, counts = np.append(distinct_idx, shared_idx), np.append(
        counts, len(shared_idx)
    )
    list_columns = (
        to_list_array(values[output_idx], counts) for values in (anchors, ids)
    )
    return np.append(bucket[starts], block_bucket), *list_columns


def _find_shared_anchors(
    _: pa.Array, anchor_lists: pa.Array, id_lists: pa.Array
) -> tuple:
    anchors = anchor_lists.flatten().to_numpy()
    doc_ids = id_lists.flatten().to_numpy()
    _, shared_idx = _group_by_anchor(anchors, doc_ids)
    return doc_ids[shared_idx], anchors[shared_idx]


def _extract_segments(
    window: int,
    doc_ids: pa.Array,
    variants: pa.Array,
    texts: pa.Array,
    *anchor_lists: pa.Array,
) -> tuple:
    """Return a block's distinct segments that have a shared anchor, with their locations."""
    data, offsets = flatten_bytes(texts)
    segments = split_into_segments(data, offsets, window)
    is_shared, is_hot = (
        pc.is_in(segments.anchor, anchors.flatten()).to_numpy(zero_copy_only=False)
        for anchors in anchor_lists
    )
    shared = segments.where(is_shared)
    shared = split_by_window(shared, is_hot[is_shared], data, offsets, window)
    encoded = shared.contents(data, offsets).dictionary_encode()
    order = np.argsort(encoded.indices.to_numpy(), kind="stable")
    run_starts, counts = find_runs(encoded.indices.to_numpy()[order])
    text_idx, start, _, anchor = (values[order] for values in shared)
    locations = to_struct_array(
        doc_id=doc_ids.take(text_idx), variant=variants.take(text_idx), start=start
    )
    return anchor[run_starts], encoded.dictionary, to_list_array(locations, counts)


def _scan_segment_block(
    window: int, _: pa.Array, segments: pa.Array, place_lists: pa.Array
) -> tuple:
    """Return the cross-document repeats and the locations of each distinct segment with repeats."""
    encoded, locations = segments.dictionary_encode(), place_lists.flatten()
    strings = encoded.dictionary
    string_idx = np.repeat(encoded.indices, get_lengths(place_lists))
    order = np.argsort(string_idx)
    min_ids, max_ids = _group_min_max(
        locations.field("doc_id").to_numpy()[order], find_runs(string_idx[order])[0]
    )
    repeats = _find_cross_document_repeats(strings, min_ids, max_ids, window)

    is_placeholder = locations.field("start").is_null().to_numpy(zero_copy_only=False)
    hot_segments = pc.if_else(
        np.bincount(string_idx, is_placeholder) > 0, strings, None
    )
    order = order[~is_placeholder[order]]
    locations = to_list_array(
        locations.take(order), np.bincount(string_idx[order], minlength=len(strings))
    )
    return tuple(
        column.filter(get_lengths(repeats) > 0)
        for column in (hot_segments, repeats, locations)
    )


def _find_cross_document_repeats(
    strings: pa.Array, min_doc_ids: np.ndarray, max_doc_ids: np.ndarray, window: int
) -> pa.Array:
    repeats = find_maximal_repeats(strings, min_doc_ids != max_doc_ids, window)
    repeat_idx = get_parent_indices(repeats.count)
    run_starts, _ = find_runs(repeat_idx)
    first_doc_ids = np.minimum.reduceat(min_doc_ids[repeats.string], run_starts)
    last_doc_ids = np.maximum.reduceat(max_doc_ids[repeats.string], run_starts)

    data, offsets = flatten_bytes(strings)
    data, byte_starts = (
        data.tobytes(),
        offsets[repeats.string[run_starts]] + repeats.offset[run_starts],
    )
    bounds = zip(byte_starts.tolist(), (byte_starts + repeats.length).tolist())
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(data[start:end], 42) for start, end in bounds),
        np.uint64,
    )

    occurrence_idx = np.flatnonzero((first_doc_ids != last_doc_ids)[repeat_idx])
    occurrence_idx = occurrence_idx[np.argsort(repeats.string[occurrence_idx])]
    records = to_struct_array(
        repeat_id=hashes.view(np.int64)[repeat_idx],
        first_doc_id=first_doc_ids[repeat_idx],
        offset=repeats.offset,
        length=repeats.length[repeat_idx],
    )
    counts_per_string = np.bincount(
        repeats.string[occurrence_idx], minlength=len(strings)
    )
    return to_list_array(records.take(occurrence_idx), counts_per_string)


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the maximal spans of repeated bytes for each text that has any."""
    earlier_repeats = F.filter(
        "repeats", lambda repeat: repeat["first_doc_id"] < col("doc_id")
    )
    located = _locate_repeats(texts, window)
    located = located.where(array_min("repeats.first_doc_id") < col("doc_id"))
    # Repeats within a segment always overlap, so their union is a single interval.
    ends = transform("repeats", lambda repeat: repeat["offset"] + repeat["length"])
    intervals = located.withColumn("repeats", earlier_repeats).select(
        "doc_id",
        "variant",
        (col("start") + array_min("repeats.offset")).alias("start"),
        (col("start") + array_max(ends)).alias("end"),
    )
    endpoints = (
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    )
    merged = arrays_zip(
        F.filter("start", lambda pos, i: (i == 0) | (pos > get("end", i - 1))),
        F.filter("end", lambda pos, i: coalesce(pos < get("start", i + 1), lit(True))),
    ).cast("array<struct<start:int, end:int>>")
    by_text = (
        intervals.repartition("doc_id", "variant")
        .groupBy("doc_id", "variant")
        .agg(*endpoints)
    )
    return by_text.select("doc_id", "variant", merged.alias("spans"))


def _with_span_fields(
    docs: DataFrame, window: int, build_fields: Callable[[Column, Column], Column]
) -> DataFrame:
    """Add the fields of the struct that ``build_fields`` returns for a row's bytes and spans."""
    with compact_scratch_storage(docs.sparkSession):
        texts, variant = _deduplicate_texts(docs)
        spans = materialize_result(lambda: _find_repeated_spans(texts, window))
    temp_name = unique_column_name(docs, "found")
    matched = col(temp_name)
    join_condition = (col("doc_id") == matched["doc_id"]) & (
        variant == matched["variant"]
    )
    joined = docs.join(
        spans.select(struct("*").alias(temp_name)), join_condition, "left"
    )
    record = let(
        _text_bytes(),
        lambda data: build_fields(data, coalesce(matched["spans"], array())),
    )
    return with_struct_fields(joined, record).drop(temp_name)


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes before, between and after the sorted spans."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(octet_length(data)))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _snap_to_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""
    candidates = [position + direction * distance for distance in range(4)]
    boundaries = (
        when(~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
        for pos in candidates
    )
    return coalesce(*boundaries, position)
