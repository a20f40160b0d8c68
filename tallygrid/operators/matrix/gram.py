"""Inner products between the columns of a matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import truncating_div
from tallygrid.functions.vectors import array_from_exprs
from tallygrid.operators.kernels import tile_products
from tallygrid.operators.skew import skew_join, lookup_each
from tallygrid.storage.scratch import ScratchSpace, materialize

# Number of adjacent columns multiplied together as one tile.
TILE_COLUMNS = 8


def column_products(cells: DataFrame) -> DataFrame:
    """Return ``j1, j2, n_shared, dot`` for each pair of columns that share a row, with ``j1 <= j2``.

    Each row is split into non-empty tiles, and each tile is paired with itself and all later tiles. Tasks
    multiply the pairs densely and pre-aggregate them, so the final shuffle scales with the result size
    rather than the row count. The tile pairs of a very wide row are split across tasks.
    """
    values = array_from_exprs(
        f"min(if(j % {TILE_COLUMNS} = {offset}, v, NULL))"
        for offset in range(TILE_COLUMNS)
    )
    tile_start = truncating_div(F.col("j"), TILE_COLUMNS) * TILE_COLUMNS
    with ScratchSpace(cells.sparkSession, "tiles") as scratch:
        tiles = scratch.save(
            cells.groupBy("i", tile_start.alias("j")).agg(values.alias("values"))
        )
        products = (
            skew_join(
                tiles.toDF("i", "j1", "values1"), tiles.toDF("i", "j2", "values2"), "i"
            )
            .filter(F.col("j1") <= F.col("j2"))
            .drop("i")
            .sortWithinPartitions("j1", "j2")
            .mapInArrow(
                tile_products, "j1 bigint, j2 bigint, n_shared bigint, dot double"
            )
            .groupBy("j1", "j2")
            .agg(*(F.sum(name).alias(name) for name in ("n_shared", "dot")))
        )
        return materialize(products, "column-products")


def column_similarities(cells: DataFrame) -> DataFrame:
    """Return ``column_products`` with each pair's ``cosine`` similarity, which is null if either norm is 0."""
    products = column_products(cells)
    norms = products.filter(F.col("j1") == F.col("j2")).select(
        "j1", F.sqrt("dot").alias("length")
    )
    cosine = F.try_divide("dot", F.col("j1_length") * F.col("j2_length"))
    with_norms = lookup_each(products, norms, ("j1", "j2"))
    return with_norms.select(*products.columns, cosine.alias("cosine"))
