r"""Converts conversations into training examples, one per assistant reply, with native Spark functions.

Each turn is formatted as ``<|im_start|>role\ntext<|im_end|>\n``. Text is escaped by adding a
backslash between any ``<`` and ``|`` separated by zero or more backslashes, and roles are
percent-encoded. This prevents special token injection, and both encodings are lossless.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    inline,
    lead,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from cartpulse.llm.columns import let, sanitize_text
from cartpulse.session import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"

# Conversations with more examples than this are split across multiple tasks.
_EXAMPLES_PER_TASK = 32


def escape(text: Column) -> Column:
    """Escape text so that it contains no ``<|``. Reversible with :func:`unescape`."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(turn, "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return transform(regexp_extract_all(formatted, lit(pattern), 1), parse_turn)


def trainable_text() -> Column:
    """Return the part of an example's ``text`` selected by its loss mask, unescaped."""
    return unescape(substring("text", col("loss_start") + 1, col("loss_length")))


def expand_conversations(
    turns_df: DataFrame, keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per assistant reply, with all prior turns and only that reply trainable.

    The output has ``conv_id``, ``n_turns``, ``is_longest`` (within the conversation), the formatted
    ``text``, and the loss mask as ``loss_start`` and ``loss_length`` in code points. With
    ``keep_unanswered``, a conversation that does not end in a reply also produces an example with
    all of its turns and an empty mask.

    Turns are ordered by ``turn`` (nulls last), then role and text. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Nothing is truncated, so a conversation must fit in one row, as its last example
    does. Other input columns are ignored, and empty input produces empty output.
    """
    conversations_df = _repartition_long_conversations(
        _format_conversations(turns_df, keep_unanswered)
    )
    text = substring("transcript", 1, col("end_byte")).cast("string")
    return conversations_df.select(
        "conv_id", "transcript", "most_turns", inline("cuts")
    ).select(
        "conv_id",
        "n_turns",
        (col("n_turns") == col("most_turns")).alias("is_longest"),
        text.alias("text"),
        (col("end") - len(TURN_END) - col("loss_length")).alias("loss_start"),
        "loss_length",
    )


def _format_conversations(turns_df: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Format each conversation once and record the end offsets of its examples in ``cuts``."""
    role = url_encode(sanitize_text("role"))
    body = col("body")
    formatted = concat(lit(TURN_START), col("role"), lit("\n"), body, lit(TURN_END))
    escaped_df = turns_df.select(
        "conv_id", "turn", role.alias("role"), escape(sanitize_text()).alias("body")
    )

    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", body
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_reply = col("role") == ASSISTANT
    is_last = lead("role").over(turn_window).isNull()
    boundary = struct(
        row_number().over(turn_window).alias("n_turns"),
        F.sum(length(formatted)).over(cumulative_window).cast("int").alias("end"),
        F.sum(octet_length(formatted))
        .over(cumulative_window)
        .cast("int")
        .alias("end_byte"),
        when(is_reply, length(body)).otherwise(0).alias("loss_length"),
    )
    offsets_df = escaped_df.withColumns(
        {"cut": boundary, "is_end": is_reply | (is_last & keep_unanswered)}
    )

    sorted_turns = sort_array(
        collect_list(struct("cut.n_turns", formatted.alias("text")))
    )
    boundaries = collect_list(when(col("is_end"), col("cut")))
    return offsets_df.groupBy("conv_id").agg(
        array_join(sorted_turns["text"], "").cast("binary").alias("transcript"),
        sort_array(boundaries).alias("cuts"),
        array_max(boundaries["n_turns"]).alias("most_turns"),
    )


def _repartition_long_conversations(conversations_df: DataFrame) -> DataFrame:
    """Split long conversations across partitions to avoid skew: output is quadratic in length."""
    is_long = size("cuts") > _EXAMPLES_PER_TASK
    chunk_starts = explode(sequence(lit(1), size("cuts"), lit(_EXAMPLES_PER_TASK)))
    chunks_df = (
        conversations_df.where(is_long)
        .withColumn("first", chunk_starts)
        .withColumn("cuts", F.slice("cuts", col("first"), _EXAMPLES_PER_TASK))
        .withColumn(
            "transcript", substring("transcript", 1, array_max("cuts.end_byte"))
        )
        # An explicit count stops AQE from coalescing partitions that are small until exploded.
        .repartition(
            get_shuffle_partitions(conversations_df.sparkSession), "conv_id", "first"
        )
    )
    return conversations_df.where(~is_long).union(chunks_df.drop("first"))


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Parse formatted examples and return counts and SHA-256 digests for each conversation.

    Turn metrics come from the longest example. Loss metrics cover the trainable text of all the
    conversation's examples, concatenated in order.
    """

    def summarize_turns(turns: Column) -> Column:
        newline = lit("\n")
        lines = transform(
            turns, lambda turn: concat(turn["role"], newline, turn["text"], newline)
        )
        digest = sha2(array_join(lines, ""), 256)
        return struct(size(turns).cast("long").alias("count"), digest.alias("digest"))

    turn_summary = when(
        col("is_longest"), let(parse_turns(col("text")), summarize_turns)
    )
    parsed = struct(
        "loss_start", trainable_text().alias("loss"), turn_summary.alias("turns")
    )
    conversations_df = (
        examples_df.select(
            "conv_id", parsed.alias("read"), length("text").alias("chars")
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list("read")).alias("read"),
            F.sum("chars").alias("chars"),
        )
    )
    longest_summary = element_at("read", -1)["turns"]
    loss_text = array_join("read.loss", "")
    return conversations_df.select(
        "conv_id",
        longest_summary["count"].alias("n_turns"),
        longest_summary["digest"].alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        col("chars").alias("formatted_chars"),
    )
