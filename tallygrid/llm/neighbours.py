"""Approximate nearest neighbours by Euclidean distance."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from tallygrid.functions.numeric import hash_uniform
from tallygrid.llm.arrays import list_array
from tallygrid.llm.projected_index import (
    ProjectedIndex,
    KdTreePartitioner,
    chi_square_quantile,
    make_gaussian_projection,
)
from tallygrid.operators.skew import lookup
from tallygrid.storage.scratch import ScratchSpace, materialize

# Approximate shard and query block sizes, in vector components. A task searches one shard for one block.
COMPONENTS_PER_SHARD = 2**20
COMPONENTS_PER_QUERY_BLOCK = 2**19

# Maximum depth of the top-level kd-tree, and the maximum number of projected vectors sampled to fit it.
MAX_DEPTH = 14
SAMPLE_SIZE = 2**18

_CELL = ["dimension", "cell"]
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_PER_STEP = 32

# Pad the search radius so rounding error from re-squaring it cannot exclude vectors on the boundary.
_ROUNDING = 1 + 1e-12


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    confidence: float = 0.99,
    n_projections: int = 8,
    exclude_own_id: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Return each query's ``k`` nearest vectors found, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    distance in double precision. Ranks start at 1, with ties broken by the smaller id. Each true
    neighbour is found with probability at least ``confidence``.

    A top-level kd-tree, fitted on at most ``SAMPLE_SIZE`` projections, partitions the vectors into cells.
    Each query searches its own cell first. It is then replicated only to the cells whose bounding boxes
    pass the chi-square test for the k-th distance found there. This prunes most cells on clustered data,
    but almost none on unstructured data.

    A row is dropped if its id is null, or its vector is null, empty, zero or has a null or non-finite
    component. Only vectors of the same dimension are compared. Rows are deduplicated, and queries that
    share an id share one result list. A query with fewer than ``k`` candidates returns all of them.
    """
    if k < 1 or not 0 < confidence < 1 or n_projections not in range(2, 65, 2):
        raise ValueError(
            "k must be positive, the confidence in (0, 1), and the projections even, 2 to 64"
        )
    quantile = chi_square_quantile(confidence, n_projections)

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = np.empty((len(embeddings), n_projections))
        dimensions = embeddings.value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            points[mask] = make_gaussian_projection(dimension, n_projections, seed)(
                _to_matrix(embeddings.filter(mask))
            )
        return list_array(points.ravel(), np.arange(len(points) + 1) * n_projections)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = []
        if len(block) and len(shard):
            index = ProjectedIndex(
                shard["vec_id"].to_numpy(),
                _to_matrix(shard["embedding"]),
                n_projections,
                seed,
            )
            query_rows = zip(
                block["vec_id"].to_pylist(),
                _to_matrix(block["embedding"]),
                block["radius"].to_pylist(),
            )
            for query_id, query, radius in query_rows:
                ids, distances, _ = index.search(
                    query, k, quantile, query_id if exclude_own_id else None, radius
                )
                results.append(
                    pa.record_batch(
                        [np.full(len(ids), query_id), ids, distances], _FOUND
                    )
                )
        return pa.Table.from_batches(results, _FOUND).combine_chunks()

    with ScratchSpace(vectors.sparkSession, "neighbours") as scratch:
        queries = scratch.save(
            _filter_valid_vectors(queries)
            .distinct()
            .withColumn("point", project("embedding"))
        )
        vectors, metrics = scratch.save_and_measure(
            _limit_duplicate_vectors(_filter_valid_vectors(vectors), k + 1).withColumn(
                "point", project("embedding")
            ),
            n_vectors=F.count("*"),
            n_components=F.sum("dimension"),
        )
        partitioner = _fit_partitioner(
            vectors,
            metrics["n_vectors"],
            metrics["n_components"] or 0,
            n_projections,
            seed,
        )
        queries, vectors = _assign_cells(queries, partitioner), _assign_cells(
            vectors, partitioner
        )
        cells = scratch.save(_summarise_cells(vectors, n_projections))
        if len(boxes := cells.select("cell", "lows", "highs").toArrow()):
            partitioner.enclose(
                boxes["cell"].to_numpy(),
                _to_matrix(boxes["lows"]),
                _to_matrix(boxes["highs"]),
            )

        run_search = partial(
            _search_cells,
            vectors=vectors,
            cells=cells,
            search=search_shard,
            scratch=scratch,
        )
        local_top_k = scratch.save(
            _select_top_k(run_search(queries.withColumn("radius", F.lit(math.inf))), k)
        )
        radii = local_top_k.filter(F.col("rank") == k).select(
            "query_id", F.col("score") * _ROUNDING
        )
        queries = lookup(
            queries, radii.toDF("vec_id", "radius"), "vec_id", "left"
        ).fillna(math.inf, "radius")
        replicated = queries.mapInArrow(
            partial(_replicate_queries, top=partitioner, quantile=quantile),
            queries.schema,
        )
        return materialize(
            _select_top_k(local_top_k.drop("rank").union(run_search(replicated)), k),
            "nearest",
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and ``dimension`` for rows with an id and a finite, non-zero vector."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return df.filter(is_valid).selectExpr(
        "bigint(vec_id)", "embedding", "size(embedding) AS dimension"
    )


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep only the ``count`` smallest ids per distinct vector, since ties are broken by the smaller id."""
    rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= count)
        .drop("place")
    )


def _fit_partitioner(
    vectors: DataFrame, n_vectors: int, n_components: int, n_projections: int, seed: int
) -> KdTreePartitioner:
    depth = min(
        MAX_DEPTH, (max(n_components - 1, 0) // COMPONENTS_PER_SHARD).bit_length()
    )
    n_samples = min(SAMPLE_SIZE, 256 * 2**depth)
    sample = (
        vectors.filter(hash_uniform(seed, "vec_id") * n_vectors < n_samples)
        .select("point")
        .limit(n_samples)
        .toArrow()
    )
    return KdTreePartitioner(
        sample["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_projections),
        depth,
    )


def _assign_cells(df: DataFrame, top: KdTreePartitioner) -> DataFrame:
    @F.arrow_udf("bigint")
    def locate(points: pa.Array) -> pa.Array:
        return pa.array(top.locate(_to_matrix(points)))

    return df.withColumn("cell", locate("point"))


def _summarise_cells(vectors: DataFrame, n_projections: int) -> DataFrame:
    """Compute each non-empty cell's bounding box and shard count. Only oversized cells get multiple shards."""
    coordinates = [F.col("point")[axis] for axis in range(n_projections)]
    return vectors.groupBy(*_CELL).agg(
        F.array(*map(F.min, coordinates)).alias("lows"),
        F.array(*map(F.max, coordinates)).alias("highs"),
        F.ceil(F.sum("dimension") / (2 * COMPONENTS_PER_SHARD)).alias("n_shards"),
    )


def _replicate_queries(
    batches: Iterator[pa.RecordBatch], top: KdTreePartitioner, quantile: float
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every ``cell``, except its own, that may hold a vector within its ``radius``."""
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_STEP):
            queries = batch[start : start + _QUERIES_PER_STEP]
            rows, cells = top.within(
                _to_matrix(queries["point"]),
                quantile * queries["radius"].to_numpy() ** 2,
            )
            is_remote = cells != queries["cell"].to_numpy()[rows]
            yield queries.take(rows[is_remote]).set_column(
                batch.column_names.index("cell"), "cell", cells[is_remote]
            )


def _search_cells(
    queries: DataFrame,
    vectors: DataFrame,
    cells: DataFrame,
    search: Callable,
    scratch: ScratchSpace,
) -> DataFrame:
    """Search each query's assigned ``cell``. A cell's vectors are replicated once per query block."""
    block_counts = queries.groupBy(*_CELL).agg(
        F.ceil(F.sum("dimension") / COMPONENTS_PER_QUERY_BLOCK).alias("n_blocks")
    )
    layouts = scratch.save(block_counts.join(cells.select(*_CELL, "n_shards"), _CELL))

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        return (
            df.drop("point")
            .join(layouts.toDF(*layouts.columns), _CELL)
            .withColumn(
                salt_col,
                F.pmod(F.xxhash64("vec_id", "embedding"), F.col(f"n_{salt_col}s")),
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_col}s") - 1)),
            )
            .groupBy(*_CELL, "block", "shard")
        )

    cogrouped = salt_and_group(queries, "block", "shard").cogroup(
        salt_and_group(vectors, "shard", "block")
    )
    return cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    return pc.list_flatten(lists).cast(pa.float64()).to_numpy().reshape(len(lists), -1)
