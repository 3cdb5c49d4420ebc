"""Runs vectorized kernels inside Spark tasks, on blocks of rows with a bounded size in bytes.

A kernel takes one Arrow array per input column and returns one array per output column. A block
exceeds its limit by at most one row or one group, so memory use is independent of partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartpulse.llm.arrays import get_lengths, slice_by_size
from cartpulse.llm.columns import with_struct_fields

Kernel = Callable[..., Sequence[Any]]
Batches = Iterable[pa.RecordBatch]

BLOCK_BYTES = 4 << 20


def with_block_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    kernel: Kernel,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the kernel's output columns to each row. Only ``inputs`` are serialized to Python."""
    output_type = StructType.fromDDL(schema)
    apply_kernel = _wrap_kernel(kernel, output_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for block in _iter_blocks(
            map(pa.RecordBatch.from_struct_array, batches), block_bytes
        ):
            yield apply_kernel(block).to_struct_array()

    # Mark the UDF as nondeterministic so that the optimizer does not re-evaluate it for a filter.
    kernel_udf = arrow_udf(compute, output_type).asNondeterministic()
    aliased_inputs = (column.alias(f"input_{i}") for i, column in enumerate(inputs))
    return with_struct_fields(df, kernel_udf(struct(*aliased_inputs)))


def map_blocks(
    df: DataFrame, kernel: Kernel, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply the kernel to each block of rows. The kernel may return any number of rows."""
    apply_kernel = _wrap_kernel(kernel, StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: map(apply_kernel, _iter_blocks(batches, block_bytes)), schema
    )


def map_groups(
    df: DataFrame, kernel: Kernel, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like :func:`map_blocks`, but each block holds complete groups, sorted by the grouping key.

    The key is the first column, which must be numeric and non-null. Many small groups can share a
    block. The caller must bound the size of a single group.
    """
    apply_kernel = _wrap_kernel(kernel, StructType.fromDDL(schema))
    sorted_df = df.repartition(df.columns[0]).sortWithinPartitions(df.columns[0])
    return sorted_df.mapInArrow(
        lambda batches: map(apply_kernel, _iter_group_blocks(batches, block_bytes)),
        schema,
    )


def _wrap_kernel(
    kernel: Kernel, output_type: StructType
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    schema = to_arrow_schema(output_type)

    def apply_kernel(block: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(list(kernel(*block.columns)), names=schema.names).cast(
            schema
        )

    return apply_kernel


def _iter_blocks(batches: Batches, block_bytes: int) -> Batches:
    for batch in batches:
        row_bytes = np.full(len(batch), 8 * batch.num_columns)
        for column in batch.columns:
            if not pa.types.is_primitive(column.type):
                row_bytes += get_lengths(column) * (
                    8 if pa.types.is_list(column.type) else 1
                )
        for row_slice in slice_by_size(row_bytes, block_bytes):
            yield batch[row_slice]
    # Python workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def _iter_group_blocks(batches: Batches, block_bytes: int) -> Batches:
    buffered, added_bytes = [], 0
    for batch in _iter_blocks(batches, block_bytes // 2):
        buffered.append(batch)
        added_bytes += batch.nbytes
        if added_bytes >= block_bytes // 2:
            block = pa.concat_batches(buffered)
            keys = block.column(0).to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield block[:last_group_start]
            buffered = [block[last_group_start:]]
            added_bytes = 0
    if buffered:
        yield pa.concat_batches(buffered)
