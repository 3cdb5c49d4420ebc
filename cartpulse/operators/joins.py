"""Skew-aware fact-to-dimension joins that stay balanced when a few keys hold most rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cartpulse.session import get_shuffle_partitions
from cartpulse.sources.workspace import cached, materialize

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize a small extract of a large table so that Spark does not overestimate its size.

    If it really is small, a lookup can then broadcast it and avoid shuffling the other side.
    """
    return df if fits_broadcast(df) else materialize(df)


def _sample_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).sample(_SAMPLE_FRACTION, seed=0)


class SkewedKey:
    """A key and its hot values: those that would fill at least half a shuffle partition.

    Hot values are detected lazily from a sample of ``df``. They affect only how work is
    distributed, never the result, so ``df`` can be any cheap table with the same skew as the one
    being processed, and one instance can be reused across joins. ``num_partitions`` is the number
    of partitions the key is distributed over, and defaults to the session's shuffle partitions.
    """

    def __init__(
        self, df: DataFrame, key: str | Sequence[str], num_partitions: int | None = None
    ) -> None:
        self.columns = [key] if isinstance(key, str) else list(key)
        self._tasks = num_partitions
        self._sample = lambda: _sample_columns(df, self.columns)

    @classmethod
    def several(cls, df: DataFrame, *keys: str | Sequence[str]) -> list[SkewedKey]:
        """Create one instance per key, sharing a sample so the table is scanned at most once."""
        skewed_keys = [cls(df, key) for key in keys]
        columns = sorted({column for key in skewed_keys for column in key.columns})
        shared_sample = cache(lambda: materialize(_sample_columns(df, columns)))
        for key in skewed_keys:
            key._sample = shared_sample
        return skewed_keys

    @cached_property
    def _loads(self) -> dict[int, float]:
        """A mapping from each hot value's hash to its row count, in units of half a partition."""
        sample = self._sample()
        max_hot_keys = 2 * max(
            self._tasks or 0, get_shuffle_partitions(sample.sparkSession)
        )
        counts = (
            sample.select(xxhash64(*self.columns).alias("hash")).rollup("hash").count()
        )
        # At most ``max_hot_keys`` values can be hot. The rollup's total (null hash) sorts first.
        top_counts = counts.orderBy(desc("count"), asc_nulls_first("hash")).take(
            max_hot_keys + 1
        )
        if not top_counts:
            return {}
        half_partition = top_counts[0]["count"] / max_hot_keys
        threshold = max(half_partition, _MIN_SAMPLED_ROWS)
        return {
            key_hash: count / half_partition
            for key_hash, count in top_counts[1:]
            if count >= threshold
        }

    @property
    def is_hot(self) -> Column | None:
        """A predicate that matches rows with a hot key, or None if there are no hot keys."""
        return xxhash64(*self.columns).isin(list(self._loads)) if self._loads else None

    def lookup(
        self, facts: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``facts`` to a ``dimension`` that has only a few rows per key.

        The dimension is broadcast if it is small enough. Otherwise, hot keys are salted to spread
        their rows over several tasks, and only the dimension rows of those keys are replicated.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be a {how} join")
        if fits_broadcast(dimension):
            return facts.join(broadcast(dimension), self.columns, how)
        if self.is_hot is None:
            return facts.join(dimension, self.columns, how)
        salted = self._salted(facts)
        replicated = self._copies(dimension)
        return salted.join(replicated, [*self.columns, "_salt"], how).drop("_salt")

    @contextmanager
    def lookups(self, facts: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function for repeated :meth:`lookup` joins, shuffling ``facts`` only once."""
        join_keys = [*self.columns, "_salt"]
        num_partitions = self._tasks or get_shuffle_partitions(facts.sparkSession)
        with cached(
            self._salted(facts).repartition(num_partitions, *join_keys)
        ) as cached_facts:
            # Spark only knows the partitioning of a cached DataFrame once it has been computed.
            cached_facts.count()

            def join_dimension(dimension: DataFrame) -> DataFrame:
                replicated = self._copies(dimension).repartition(
                    num_partitions, *join_keys
                )
                return cached_facts.join(
                    replicated.hint("shuffle_hash"), join_keys
                ).drop("_salt")

            yield join_dimension

    @property
    def _salts(self) -> Column:
        if (is_hot := self.is_hot) is None:
            return lit(1)
        return when(is_hot, 2 * math.ceil(max(self._loads.values()))).otherwise(1)

    def _salted(self, facts: DataFrame) -> DataFrame:
        # The partition id spreads duplicate rows and, unlike a random salt, is stable on retry.
        salt = pmod(F.hash(spark_partition_id(), *facts.columns), self._salts)
        return facts.withColumn("_salt", salt)

    def _copies(self, dimension: DataFrame) -> DataFrame:
        return dimension.withColumn("_salt", explode(sequence(lit(0), self._salts - 1)))

    def gathered(
        self, transform: Callable[..., DataFrame], *dfs: DataFrame
    ) -> DataFrame:
        """Apply a ``transform`` that processes each non-null key value independently to ``dfs``.

        Non-hot rows are repartitioned by key once, and all groupings that include the key reuse
        that partitioning. Hot rows stay distributed and are shuffled as each step requires.
        """
        num_partitions = self._tasks or get_shuffle_partitions(dfs[0].sparkSession)
        is_hot = self.is_hot
        non_hot_dfs = dfs if is_hot is None else (df.where(~is_hot) for df in dfs)
        result = transform(
            *(df.repartition(num_partitions, *self.columns) for df in non_hot_dfs)
        )
        if is_hot is None:
            return result
        return result.union(transform(*(df.where(is_hot) for df in dfs)))


def is_hot_in_any(*keys: SkewedKey) -> Column | None:
    """Combine with OR the :attr:`SkewedKey.is_hot` predicates of a key shared by several tables."""
    conditions = [is_hot for key in keys if (is_hot := key.is_hot) is not None]
    return reduce(or_, conditions) if conditions else None


def lookup(
    facts: DataFrame, dimension: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :meth:`SkewedKey.lookup` on facts that are cheap enough to sample directly."""
    return SkewedKey(facts, key).lookup(facts, dimension, how)


def prefilter_dimension(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Filter a large dimension to the keys in a small set of facts; return a small one unchanged.

    This lets each micro-batch scan a large table instead of shuffling all of it.
    """
    if fits_broadcast(dimension):
        return dimension
    fact_keys = materialize_for_size_estimate(facts.select(key).distinct())
    return materialize(dimension.join(fact_keys, key, "left_semi"))
