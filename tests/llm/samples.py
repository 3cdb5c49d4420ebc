"""Synthetic documents for the corpus tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = "an ba ci do el fu ga hi jo ka lé mi no pü qua ri so tu ve wo".split()
COMMON_WORDS = "the of and to in is".split()

# The operators' intermediate and output columns. Added to every test DataFrame to catch collisions.
CONFLICTING_COLUMN_NAMES = (
    """anchor class_id copy data decoded fingerprint found ids input_0 is_training kept
    label length n_chars n_words node offset others piece pieces position record row row_key
    row_number score sequence_id shard signature SLOT spans start subwords tie token_ids variant
    _row _salt _slice""".split()
)
EXTRA_COLUMNS = [*CONFLICTING_COLUMN_NAMES, "odd.name"]


def generate_text(seed, num_words=60):
    """Generate deterministic text that mixes synthetic words with English stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(num_words)
    )


def replace_words(text, indices, prefix="changed"):
    return " ".join(
        f"{prefix}{n}" if n in indices else word for n, word in enumerate(text.split())
    )


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "Ünï ΣΊΣΥΦΟΣ İstanbul é 日本語 😀 \x00 it's 2025!"),
    (9005, generate_text("long", 40_000)),
    (9006, generate_text("twice")),
    (9006, generate_text("twice")),
    (9007, generate_text("one id")),
    (9007, generate_text("two texts")),
    (None, generate_text("no id")),
    (None, None),
    (-(2**62), "short"),
]


def documents(spark, rows, columns=("doc_id", "text")):
    """Create a DataFrame of IDs, texts and EXTRA_COLUMNS, coalesced to three partitions."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        [pa.array(ids, pa.int64()), pa.array(texts, pa.string())], list(columns)
    )
    extra_cols = (lit("extra").alias(name) for name in EXTRA_COLUMNS)
    return spark.createDataFrame(table).coalesce(3).select("*", *extra_cols)


def with_hot_row(df, doc_id, text, num_copies):
    """Simulate skew by appending copies of one row across eight additional partitions."""
    hot_df = documents(df.sparkSession, [(doc_id, text)])
    cols = [
        lit(val).cast(field.dataType)
        for val, field in zip(hot_df.first(), hot_df.schema)
    ]
    return df.union(df.sparkSession.range(0, num_copies, numPartitions=8).select(cols))


def assert_extra_columns_preserved(rows, *replaced):
    """Assert that column names are unique and extra columns not in ``replaced`` are unchanged."""
    for row in rows[:3]:
        names = [name.lower() for name in row.__fields__]
        assert len(names) == len(set(names))
        assert {
            row[name] for name in EXTRA_COLUMNS if name.lower() not in replaced
        } == {"extra"}
