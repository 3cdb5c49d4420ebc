"""Deterministically shuffles a corpus into shards using only Spark expressions.

Rows are numbered in id order, and a keyed permutation maps each row number to a shuffled position.
Positions are assigned to shards round-robin. The mapping from row number to shard and slot is
therefore invertible, and a different seed gives a different shuffle without sorting again.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cartpulse.llm.columns import let, with_struct_fields
from cartpulse.llm.corpus import read_table
from cartpulse.llm.scratch import compact_scratch_storage
from cartpulse.operators.ranking import with_global_row_number

SHARDS = 8
_FEISTEL_ROUNDS = 8


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of the integers in ``[0, size)`` (Black and Rogaway, 2002).

    Each integer is a cell in a nearly square grid. The Feistel network permutes the grid by
    shifting the row by a hash of the column and the column by a hash of the row. The few
    out-of-range results are permuted again ("cycle walking") until they are below ``size``.
    """

    size: int
    seed: int = 0

    @property
    def _grid(self) -> tuple[int, int]:
        num_columns = math.isqrt(self.size) + 1
        return max(1, -(-self.size // num_columns)), num_columns

    def forward(self, index: Column) -> Column:
        """Map an index to its permuted position."""
        return self._walk(index, lambda cell: self._network(cell, 1))

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its original index."""
        return self._walk(position, lambda cell: self._network(cell, -1))

    def _network(self, start: Column, direction: int) -> Column:
        num_rows, num_columns = self._grid

        def apply_round(cell: Column, round_idx: Column) -> Column:
            row = _integer_divide(cell, num_columns)
            column = cell % num_columns

            def shift_half(half: Column, other_half: Column, modulus: int) -> Column:
                round_hash = xxhash64(
                    lit(self.seed).cast("long"), round_idx, other_half
                )
                return pmod(half + direction * pmod(round_hash, modulus), modulus)

            row_shifted = shift_half(row, column, num_rows) * num_columns + column
            column_shifted = row * num_columns + shift_half(column, row, num_columns)
            return when(round_idx % 2 == 0, row_shifted).otherwise(column_shifted)

        rounds = list(range(_FEISTEL_ROUNDS))[::direction]
        return aggregate(lit(rounds), start.cast("long"), apply_round)

    def _walk(self, start: Column, network: Callable[[Column], Column]) -> Column:
        # Cycle walking never revisits an out-of-range cell, so their count bounds the iterations.
        iterations = array_repeat(lit(0), math.prod(self._grid) - self.size)

        def advance(cell: Column, _: Column) -> Column:
            return when(cell < self.size, cell).otherwise(network(cell))

        def cycle_walk(cell: Column) -> Column:
            return when(cell < self.size, cell).otherwise(
                aggregate(iterations, cell, advance)
            )

        return let(network(start), cycle_walk)


def with_row_numbers(docs: DataFrame) -> DataFrame:
    """Materialize rows with a contiguous 0-based ``row_number``, ordered by ``doc_id``, nulls last.

    Ties are broken by a hash of the text, and rows with the same id and text get consecutive
    numbers. Each task sorts only its own range, and a heavily duplicated row is spread over as
    many ranges as the input partitions it came from.
    """
    keyed = docs.select(
        "doc_id", xxhash64("text").alias("tie"), struct("*").alias("row")
    )
    keyed = keyed.withColumn("origin", spark_partition_id())
    with compact_scratch_storage(docs.sparkSession):
        numbered = with_global_row_number(
            keyed, [asc_nulls_last("doc_id"), "tie", "origin"]
        )
    row = col("row").withField("row_number", col("position") - 1)
    return numbered.select(row.alias("row")).select("row.*")


def assign_shards(
    numbered: DataFrame, shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` to the result of :func:`with_row_numbers`, without a shuffle."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def assign_round_robin(position: Column) -> Column:
        shard = (position % shards).cast("int").alias("shard")
        return struct(shard, _integer_divide(position, shards).alias("slot"))

    permutation = FeistelPermutation(numbered.count(), seed)
    return with_struct_fields(
        numbered, let(permutation.forward(col("row_number")), assign_round_robin)
    )


def with_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and the ``slot`` within the shard, all contiguous from 0.

    Shard sizes differ by at most one row. The result depends on the rows and the seed, not on the
    input partitioning. Every row gets its own slot, including duplicates and rows with a null id
    or a null, empty or very long text. Empty input gives empty output. Existing columns with the
    output names are replaced.
    """
    return assign_shards(with_row_numbers(docs), shards, seed)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard and sorted by slot."""
    sharded.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Shuffle all documents into shards balanced by row count, and return their assignments."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return with_shards(docs, shards, seed).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
