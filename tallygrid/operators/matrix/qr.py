"""Tall-and-skinny QR decomposition (TSQR) using a tree reduction.

See Demmel, Grigori, Hoemmen and Langou, "Communication-optimal Parallel and Sequential QR and LU
Factorizations" (2012). The Gram matrix is never formed, which preserves precision when one value is very large.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import truncating_div
from tallygrid.functions.vectors import array_from_exprs
from tallygrid.operators.kernels import local_qr
from tallygrid.storage.scratch import ScratchSpace

# Approximate number of blocks whose R factors are merged by one task.
FAN_IN = 256

_FACTORED = "id bigint, x array<double>, block bigint, triangle array<array<double>>"


def orthonormalise(
    vectors: DataFrame, width: int, scratch: ScratchSpace
) -> tuple[DataFrame, np.ndarray]:
    """Factor the ``id, x`` rows of a matrix into a DataFrame Q with orthonormal columns and a small triangular R.

    Each task factors its own row blocks. Their R factors are stacked and factored recursively, and each
    block's Q is multiplied by its part of the resulting Q. If there are only n < ``width`` rows, R also
    has n rows and the remaining columns of Q are zero.
    """
    local_factors, metrics = scratch.save_and_measure(
        vectors.select("id", "x").mapInArrow(local_qr, _FACTORED),
        n_blocks=F.count("triangle"),
        triangle=F.first("triangle", ignorenulls=True),
    )
    if metrics["n_blocks"] <= 1:
        return local_factors.select("id", "x"), np.reshape(
            metrics["triangle"] or [], (-1, width)
        )

    block, row_offset = F.col("block"), F.col("place")
    stacked_r = local_factors.select(
        block, F.posexplode("triangle").alias("place", "x")
    )
    stacked_r = stacked_r.repartition(math.ceil(metrics["n_blocks"] / FAN_IN), block)
    merged_q, r_factor = orthonormalise(
        stacked_r.withColumn("id", block * width + row_offset), width, scratch
    )
    block_transforms = merged_q.groupBy(
        truncating_div(F.col("id"), width).alias("block")
    ).agg(F.sort_array(F.collect_list(F.struct("id", "x")))["x"].alias("turn"))
    q_row = array_from_exprs(
        " + ".join(
            f"x[{k}] * coalesce(get(turn, {k})[{column}], 0)" for k in range(width)
        )
        for column in range(width)
    )
    return (
        local_factors.join(block_transforms, "block").select("id", q_row.alias("x")),
        r_factor,
    )
