"""Learns product embeddings in which co-occurring products are close together.

Product vectors are initialized randomly. Each iteration sets a basket's vector to the weighted mean
of its products, and a product's vector to the L2-normalized sum of its baskets (iterated random
projection; Chen et al., CIKM 2019). An iteration takes two joins and two aggregations, and is linear
in the number of basket items.

Vectors are wide, so shuffles are minimized. Baskets are partitioned into blocks once, and their
means stay local to the block. Only one vector per product and block is shuffled in each direction,
quantized to 16-bit integers with a shared scale factor. All sums use double precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cartpulse.operators.joins import lookup
from cartpulse.plans.baskets import Baskets
from cartpulse.registry import job
from cartpulse.session import estimate_task_count
from cartpulse.sources.folders import FolderTable
from cartpulse.sources.shop import ShopData
from cartpulse.sources.workspace import (
    cached,
    materialize,
    resolve_output_folder,
    drop_scratch_tables,
)

EMBEDDINGS_SCHEMA = "product_id bigint, basket_count bigint, embedding array<double>"

# Baskets with more products than this are split across blocks.
_MAX_UNSPLIT_BASKET_SIZE = 256
# Products in more baskets than this are not used as anchors, since they would skew their block.
_MAX_ANCHORED_BASKETS = 1024

_PRODUCT_COLUMNS = ["product_id", "basket_count"]


def embed_products(
    log: DataFrame, dimensions: int = 32, iterations: int = 3
) -> DataFrame:
    """Compute a unit ``embedding`` for each product sharing at least two daily baskets with another."""
    baskets = Baskets.per_day(log)
    num_blocks = estimate_task_count(log.sparkSession, baskets.rows.count())
    axes = [f"axis_{i}" for i in range(dimensions)]
    initial_values = {
        axis: xxhash64("product_id", lit(axis)) / 2.0**63 for axis in axes
    }
    norm = sqrt(expr(" + ".join(f"{axis} * {axis}" for axis in axes)))
    # Down-weight bestsellers so that the embeddings don't collapse toward them.
    weight = 1 / (norm * sqrt("basket_count"))

    vectors = checkpoint = baskets.product_counts().withColumns(initial_values)
    with cached(_partition_baskets(baskets, num_blocks)) as basket_items:
        # Populate the cache first: Spark only knows its partitioning once it has been computed.
        basket_items.count()
        block_vectors = (
            basket_items.select("block", *_PRODUCT_COLUMNS)
            .distinct()
            .withColumns(initial_values)
        )
        for _ in range(iterations):
            weighted = block_vectors.withColumn("weight", weight).drop("basket_count")
            partial_sums = _block_sums(
                basket_items, weighted, axes, baskets.largest > _MAX_UNSPLIT_BASKET_SIZE
            )
            sums = (
                _dequantize(
                    _quantize(partial_sums, axes).repartition(num_blocks, "product_id"),
                    axes,
                )
                .groupBy(*_PRODUCT_COLUMNS)
                .agg(
                    collect_set("block").alias("block"),
                    *(F.sum(a).alias(a) for a in axes),
                )
            )
            previous, checkpoint = checkpoint, materialize(
                _quantize(sums.where(norm > 0), axes)
            )
            drop_scratch_tables(previous)
            replicated = checkpoint.withColumn("block", explode("block"))
            block_vectors = _dequantize(
                replicated.repartitionById(num_blocks, "block"), axes
            )
            vectors = checkpoint.drop("block")

    paired_products = baskets.pairs(leaders=1).select(
        explode(array("product_a", "product_b"))
    )
    eligible = vectors.join(
        paired_products.toDF("product_id").distinct(), "product_id", "left_semi"
    )
    eligible = (_dequantize(eligible, axes) if iterations > 0 else eligible).withColumn(
        "length", norm
    )
    embedding = array(*(col(axis) / col("length") for axis in axes)).alias("embedding")
    return eligible.select(*_PRODUCT_COLUMNS, embedding)


def _partition_baskets(baskets: Baskets, num_blocks: int) -> DataFrame:
    """Return the items of multi-product baskets with the basket ``size``, partitioned by ``block``.

    A basket's partition key is its anchor: its most popular product, excluding bestsellers. Baskets
    with the same anchor tend to share other products too, so each block needs fewer vectors.
    """
    items = lookup(baskets.rows, baskets.product_counts(), "product_id")
    size = col("size")
    basket_count = col("basket_count")
    if baskets.largest > _MAX_UNSPLIT_BASKET_SIZE:
        sizes = baskets.rows.groupBy("basket").agg(count("*").alias("size"))
        items = lookup(
            items,
            materialize(sizes.where(size > _MAX_UNSPLIT_BASKET_SIZE)),
            "basket",
            "left",
        )
    else:
        items = items.withColumn("size", lit(None).cast("long"))
    basket_window = Window.partitionBy(
        "basket", when(size.isNotNull(), col("product_id"))
    )
    anchor = F.max(
        when(basket_count <= _MAX_ANCHORED_BASKETS, struct(basket_count, "product_id"))
    )
    items = items.withColumns(
        {
            "anchor": anchor.over(basket_window),
            "size": coalesce(size, count("*").over(basket_window)),
        }
    )
    block = pmod(xxhash64(coalesce("anchor.product_id", "basket")), num_blocks).cast(
        "int"
    )
    basket_items = items.where(size > 1).select(
        block.alias("block"), "basket", "size", *_PRODUCT_COLUMNS
    )
    return basket_items.repartitionById(num_blocks, "block")


def _block_sums(
    basket_items: DataFrame,
    vectors: DataFrame,
    axes: list[str],
    has_split_baskets: bool,
) -> DataFrame:
    """Sum the basket mean vectors per block and product. Only split baskets need a shuffle."""
    item_vectors = basket_items.join(
        vectors.hint("shuffle_hash"), ["block", "product_id"]
    )
    mean_exprs = [expr(f"sum({axis} * (weight / size)) AS {axis}") for axis in axes]
    is_split = col("size") > _MAX_UNSPLIT_BASKET_SIZE

    def sum_vectors(df: DataFrame) -> DataFrame:
        return df.groupBy("block", *_PRODUCT_COLUMNS).agg(
            *(F.sum(axis).alias(axis) for axis in axes)
        )

    means = item_vectors.where(~is_split).groupBy("block", "basket").agg(*mean_exprs)
    sums = sum_vectors(
        basket_items.join(means.hint("shuffle_hash"), ["block", "basket"])
    )
    if not has_split_baskets:
        return sums
    means = materialize(item_vectors.where(is_split).groupBy("basket").agg(*mean_exprs))
    return sums.union(
        sum_vectors(lookup(basket_items.where(is_split), means, "basket"))
    )


def _quantize(vectors: DataFrame, axes: list[str]) -> DataFrame:
    """Replace the axis columns with a scale factor (``unit``) and 16-bit integers (``multiples``)."""
    scale = expr(
        f"greatest(1e-300D, {', '.join(f'abs({axis})' for axis in axes)}) / 32767"
    )
    quantized = expr(
        f"array({', '.join(f'smallint(rint({axis} / unit))' for axis in axes)})"
    )
    return (
        vectors.withColumn("unit", scale).withColumn("multiples", quantized).drop(*axes)
    )


def _dequantize(vectors: DataFrame, axes: list[str]) -> DataFrame:
    axis_exprs = (f"multiples[{i}] * unit AS {axis}" for i, axis in enumerate(axes))
    return vectors.selectExpr("*", *axis_exprs).drop("unit", "multiples")


@job
def product_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: int = 32,
) -> DataFrame:
    """Learn product embeddings from shoppers' carts and publish them as a table."""
    table = FolderTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/embeddings",
        EMBEDDINGS_SCHEMA,
    )
    table.replace(embed_products(ShopData(spark, data_dir).tracking_log, dimensions))
    return table.read()
