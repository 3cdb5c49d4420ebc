"""Find near-duplicate texts within LSH buckets, which group texts with a matching signature band.

1. Compare each text with the first in its bucket. This clusters duplicates in linear time.
2. A bucket may still be oversized, e.g. because many texts share a passage. Compute the exact
   shared shingle weight of its texts and prune those that overlap too little with other clusters
   to match. Compare the rest with the text that has the highest overlap. Repeat while this helps.
3. In each bucket, choose a set of *open* texts that covers every remaining edge, and compare them
   with all texts in other clusters so that no match is missed.

Comparisons run in tiles of bounded size. Each tile is prefiltered using full signatures, and texts
are fetched and verified only for the candidate pairs.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cartpulse.llm.blocks import map_blocks, map_groups
from cartpulse.llm.similarity import TEXT_BLOCK_BYTES, SimilarityConfig, as_stars
from cartpulse.operators.graph import connected_components
from cartpulse.operators.joins import SkewedKey, lookup
from cartpulse.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_result,
)

# These only affect how the work is distributed, never which texts match.
_TILE_SIDE = 256
_MANY_OPEN = 2048
_LINKS_PER_TASK = 200_000

# Floating-point rounding can underestimate a sum of normalized weights by this much.
_ROUNDING_TOLERANCE = 1e-9

# ``shared`` is an upper bound on the fraction of a text's weight shared with another cluster.
_MEMBER_COLUMNS = ["bucket", "band", "node", "label", "shared"]
_EDGE_SCHEMA = "source bigint, target bigint"


class BucketSearch:
    """LSH search over ``nodes``, each with a ``signature`` and the ``row_key`` of its text."""

    def __init__(
        self, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
    ) -> None:
        self._similarity, self._merges = similarity, []
        band = F.col("band")
        band_size = similarity.band_size
        bands = nodes.withColumn("band", explode(lit(list(range(similarity.bands)))))
        bucket = xxhash64(
            band, substring("signature", band * band_size + 1, band_size)
        ).alias("bucket")
        bands = bands.select(bucket, band, "node")
        self._by_bucket = SkewedKey(bands, "bucket")
        stars = self._as_stars(bands, F.min("node"))
        self._stars = materialize(stars).withColumns(
            {"label": F.col("node"), "shared": lit(1.0)}
        )

        candidate_nodes = nodes.join(self._stars.select("node").distinct(), "node")
        candidates = candidate_nodes.join(texts, "row_key").select(
            "row_key", "node", "signature", "text"
        )
        self._candidates = materialize(
            candidates.dropDuplicates(["row_key"]).drop("row_key")
        )

    def with_labels(self, rows: DataFrame) -> DataFrame:
        """Run the search and assign each row the ``label`` of its node's cluster."""
        members = _apply_label_merges(self._stars, self._merge(self._stars))
        is_oversized = F.col("open") > _MANY_OPEN
        previous_count = math.inf
        while True:
            unresolved, metrics = materialize_with_metrics(
                self._with_open_members(materialize(members.select(_MEMBER_COLUMNS))),
                crowded=count_if(is_oversized & F.col("is_open")),
            )
            if not 0 < metrics["crowded"] < 0.9 * previous_count:
                break
            previous_count = metrics["crowded"]
            remaining = materialize_result(
                partial(self._thinned_out, unresolved.where(is_oversized))
            )
            label_mapping = self._merge(
                self._as_stars(remaining, F.max(struct("shared", "node"))["node"])
            )
            members = _apply_label_merges(
                unresolved.where(~is_oversized)
                .select(_MEMBER_COLUMNS)
                .union(remaining),
                label_mapping,
            )
        self._merge(unresolved)
        return materialize(
            _apply_label_merges(rows.withColumnRenamed("node", "label"), *self._merges)
        )

    def _as_stars(self, members: DataFrame, centre: Column) -> DataFrame:
        """Drop singleton buckets and mark only the centre of each remaining bucket as open."""
        buckets = members.groupBy("bucket").agg(
            centre.alias("centre"), F.count("*").alias("size")
        )
        stars = self._by_bucket.lookup(members, materialize(buckets.where("size > 1")))
        return stars.withColumns({"is_open": expr("node = centre"), "open": lit(1)})

    def _with_open_members(self, members: DataFrame) -> DataFrame:
        """Keep buckets that may still contain matches and mark the smaller covering set as open.

        Every edge has an endpoint outside the bucket's largest cluster. Also, at threshold t, its
        lower-weight endpoint shares at least 2t / (1 + t) of its weight. Either set of endpoints
        covers all edges.
        """
        threshold = self._similarity.threshold
        has_high_overlap = (
            F.col("shared") >= 2 * threshold / (1 + threshold) - _ROUNDING_TOLERANCE
        )
        cluster_counts = members.groupBy("bucket", "label").agg(
            F.count("*").alias("count"), count_if(has_high_overlap).alias("sharing")
        )
        buckets = cluster_counts.groupBy("bucket").agg(
            F.sum("count").alias("size"),
            F.sum("sharing").alias("sharing"),
            (F.sum("count") - F.max("count")).alias("outside"),
            max_by("label", "count").alias("largest"),
        )
        buckets = buckets.withColumn("open", least("sharing", "outside")).where(
            "open > 0"
        )
        is_open = when(expr("sharing < outside"), has_high_overlap)
        is_open = is_open.otherwise(expr("label != largest"))
        return self._by_bucket.lookup(members, materialize(buckets)).withColumn(
            "is_open", is_open
        )

    def _thinned_out(self, members: DataFrame) -> DataFrame:
        """Keep members whose shingle weight shared with other clusters meets the threshold."""
        nodes = members.select("node", "label").distinct()
        schema = "node bigint, label bigint, shingle bigint, share double"
        texts = self._with_candidate(nodes, "text")
        shingles = map_blocks(
            texts, self._similarity.shingles, schema, TEXT_BLOCK_BYTES
        )
        shingles = materialize(shingles)
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min("label") < F.max("label")).alias("crosses")
        )
        shared_shingles = lookup(
            shingles,
            materialize(shingle_flags.where("crosses")),
            "shingle",
            "left_semi",
        )
        shared_weights = shared_shingles.groupBy("node").agg(
            F.sum("share").alias("shared")
        )
        eligible_nodes = shared_weights.where(
            F.col("shared") >= self._similarity.threshold - _ROUNDING_TOLERANCE
        )
        return (
            members.drop("shared").join(eligible_nodes, "node").select(_MEMBER_COLUMNS)
        )

    def _merge(self, members: DataFrame) -> DataFrame:
        """Compare each bucket's open members with all others and merge the labels of matches."""
        with_signatures = self._with_candidate(_seated(members), "signature")
        candidates = map_groups(
            with_signatures.select(
                "tile", "signature", "band", "node", "label", "is_open", "asks"
            ),
            self._similarity.screen,
            "tile bigint, node bigint, label bigint, partners array<bigint>",
        )
        edges = map_groups(
            self._with_candidate(candidates, "text").select(
                *candidates.columns, "text"
            ),
            self._similarity.verify,
            _EDGE_SCHEMA,
            TEXT_BLOCK_BYTES,
        )
        self._merges.append(_find_label_merges(edges))
        return self._merges[-1]

    def _with_candidate(self, df: DataFrame, column: str) -> DataFrame:
        # Force a sort-merge join: Spark underestimates the size of exploded rows and compressed
        # texts, and neither side is safe to broadcast.
        return df.join(self._candidates.select("node", column).hint("merge"), "node")


def _find_label_merges(edges: DataFrame) -> DataFrame:
    """Map each connected label to its merged label; unchanged labels may be omitted.

    Each task finds the connected components of a bounded partition of the edges. A distributed
    connected components run then merges the results across partitions.
    """
    edges, edge_count = materialize_with_count(edges)
    num_partitions = edge_count // _LINKS_PER_TASK + 1
    stars = (
        edges.repartition(num_partitions)
        .mapInArrow(as_stars, _EDGE_SCHEMA)
        .select("target", "source")
    )
    return connected_components(stars) if num_partitions > 1 else materialize(stars)


def _seated(members: DataFrame) -> DataFrame:
    """Assign members to tiles of their bucket's ``open`` by ``size`` comparison matrix."""
    num_rows, num_cols = (ceil(F.col(name) / _TILE_SIDE) for name in ("open", "size"))
    node_row, node_col = (
        pmod(xxhash64("node"), count) for count in (num_rows, num_cols)
    )

    def assign_tile(row: Column, col: Column, is_query: bool) -> Column:
        return struct(
            xxhash64("bucket", row, col).alias("tile"), lit(is_query).alias("asks")
        )

    target_tiles = transform(
        sequence(lit(0), num_rows - 1), lambda row: assign_tile(row, node_col, False)
    )
    query_tiles = transform(
        sequence(lit(0), num_cols - 1), lambda col: assign_tile(node_row, col, True)
    )
    assignments = when(F.col("is_open"), concat(target_tiles, query_tiles)).otherwise(
        target_tiles
    )
    return members.select("band", "node", "label", "is_open", inline(assignments))


def _apply_label_merges(df: DataFrame, *merges: DataFrame) -> DataFrame:
    for label_mapping in merges:
        joined = lookup(df, label_mapping.toDF("label", "merged_into"), "label", "left")
        df = joined.withColumn("label", coalesce("merged_into", "label")).drop(
            "merged_into"
        )
    return df
