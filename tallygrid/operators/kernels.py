"""NumPy kernels that run on executors, for the few operations with no built-in Spark equivalent."""

from __future__ import annotations

import sys
import unicodedata
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_QR = 100_000
_BLOCKS_PER_TASK = 2**20


def local_roots(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Find the connected components of ``src, dst`` edges as ``id, root`` rows, in chunks of about ``limit`` edges.

    A vertex's root is the smallest id it is connected to within the chunk.
    """
    return map(_find_roots, _coalesce_batches(batches, limit))


def local_forests(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum spanning forest of each chunk of about ``limit`` edges, with the chunk id as ``pass``.

    Edges connect ``src`` and ``dst``, and are ordered by ``v``, ``i`` and ``j``.
    """
    for chunk_id, edges in enumerate(
        _coalesce_batches(batches, limit),
        start=TaskContext.get().partitionId() * _BLOCKS_PER_TASK,
    ):
        edges = edges.sort_by([(name, "ascending") for name in "vij"])
        ids, left, right = _index_endpoints(edges)
        active = np.arange(len(edges))
        in_forest = np.zeros(len(edges), bool)
        root = np.arange(len(ids))
        while len(active):
            min_edge = np.full(len(ids), len(edges))
            for endpoints in (left, right):
                np.minimum.at(min_edge, root[endpoints[active]], active)
            selected = min_edge[min_edge < len(edges)]
            in_forest[selected] = True
            root = _union_roots(root, root[left[selected]], root[right[selected]])
            active = active[root[left[active]] != root[right[active]]]
        yield from edges.append_column("pass", [np.full(len(edges), chunk_id)]).filter(
            in_forest
        ).to_batches()


def local_lists(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent ``id, before, after, length`` linked-list segments, in chunks of about ``limit`` rows.

    Each segment gets the ``head`` of its run (null in a cycle) and its ``position`` in that run. The head also
    gets the ``after`` and ``length`` of the whole run.
    """
    for table in _coalesce_batches(batches, limit):
        ids, before, after, length = (
            column.combine_chunks() for column in table.columns
        )
        indices = np.arange(len(ids))
        length = length.to_numpy()
        previous = pc.index_in(before, after, skip_nulls=True).fill_null(-1).to_numpy()
        head = np.where(previous < 0, indices, previous)
        position = np.where(previous < 0, 0, length[previous])
        for _ in range(len(ids).bit_length()):
            if (previous[head] < 0).all():
                break
            head, position = head[head], position + position[head]
        is_last = np.ones(len(ids), bool)
        last = indices.copy()
        is_last[previous[previous >= 0]] = False
        last[head[is_last]] = indices[is_last]
        rank_cols = {
            "id": ids,
            "head": pa.array(ids.to_numpy()[head], mask=previous[head] >= 0),
            "position": position,
        }
        merged_cols = {
            "before": before,
            "after": after.take(last),
            "length": (position + length)[last],
        }
        yield pa.record_batch(rank_cols | merged_cols)


def local_routes(starts: pa.Table, links: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from ``id, cost`` sources over ``src, dst, v`` edges and return ``id, cost, sent``.

    ``sent`` equals ``cost`` if the vertex's outgoing edges were relaxed, and is null if it has none in ``links``.
    """
    out_edges = defaultdict(list)
    costs = dict(_iter_tuples(starts, "id", "cost"))
    for src, dst, weight in _iter_tuples(links, "src", "dst", "v"):
        out_edges[src].append((dst, weight))
    queue = sorted((cost, vertex) for vertex, cost in costs.items())
    while queue:
        cost, vertex = heappop(queue)
        if cost > costs[vertex]:
            continue
        for neighbour, weight in out_edges.get(vertex, ()):
            if neighbour not in costs or cost + weight < costs[neighbour]:
                costs[neighbour] = cost + weight
                heappush(queue, (cost + weight, neighbour))
    propagated_costs = pa.array(
        [cost if vertex in out_edges else None for vertex, cost in costs.items()],
        pa.float64(),
    )
    return pa.table(
        {"id": list(costs), "cost": list(costs.values()), "sent": propagated_costs}
    )


def local_cores(histograms: pa.Table, links: pa.Table) -> pa.Table:
    """Refine k-core estimates over local ``src, dst`` edges and return ``id, core`` for those that decreased.

    Estimates outside this subgraph are held fixed. ``histograms`` gives each vertex's neighbour count ``n`` per
    ``level``, summed across its rows; some of those rows also carry its current ``core``.
    """
    initial_cores = dict(
        _iter_tuples(histograms.select(["id", "core"]).drop_null(), "id", "core")
    )
    cores = dict(initial_cores)
    counts = defaultdict(Counter)
    neighbours = defaultdict(list)
    for vertex, level, n in _iter_tuples(histograms, "id", "level", "n"):
        counts[vertex][min(level, cores[vertex])] += n
    for src, dst in _iter_tuples(links, "src", "dst"):
        neighbours[src].append(dst)
    pending = deque(cores)
    while pending:
        vertex = pending.popleft()
        old_core = new_core = cores[vertex]
        while counts[vertex][new_core] < new_core:
            counts[vertex][new_core - 1] += counts[vertex].pop(new_core, 0)
            cores[vertex] = new_core = new_core - 1
        for neighbour in neighbours[vertex] if new_core < old_core else ():
            if cores.get(neighbour, 0) > new_core:
                counts[neighbour][min(old_core, cores[neighbour])] -= 1
                counts[neighbour][new_core] += 1
                pending.append(neighbour)
    decreased = np.array(
        [row for row in cores.items() if row[1] < initial_cores[row[0]]], np.int64
    ).reshape(-1, 2)
    return pa.table({"id": decreased[:, 0], "core": decreased[:, 1]})


def fold_spelling(texts: pa.Array) -> pa.Array:
    """Normalize strings: apply NFD decomposition, strip nonspacing marks, lowercase, and remove spaces."""

    def strip_accents(text: str) -> str:
        return "".join(
            char
            for char in unicodedata.normalize("NFD", text)
            if unicodedata.category(char) != "Mn"
        )

    is_non_ascii = pc.invert(pc.string_is_ascii(texts)).fill_null(False)
    normalized = pa.array(
        [
            strip_accents(text).lower()
            for text in texts.filter(is_non_ascii).to_pylist()
        ],
        texts.type,
    )
    return pc.replace_substring(
        pc.replace_with_mask(pc.ascii_lower(texts), is_non_ascii, normalized), " ", ""
    )


def local_qr(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """QR-factorize blocks of ``id, x`` rows. ``x`` becomes a row of Q; each block's first row also holds its R."""
    first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    for block_id, rows in enumerate(
        _coalesce_batches(batches, _ROWS_PER_QR), start=first_block_id
    ):
        matrix = _to_matrix(rows["x"].combine_chunks())
        # Sort rows by descending magnitude so Householder QR preserves the precision of the small ones.
        order = np.argsort(-np.abs(matrix).max(axis=1))
        q, r = np.linalg.qr(matrix[order])
        r_array = pa.array([r.tolist()])
        yield pa.record_batch(
            {
                "id": rows["id"].to_numpy()[order],
                "x": _to_list_array(np.pad(q, [(0, 0), (0, matrix.shape[1] - len(r))])),
                "block": np.full(len(rows), block_id),
                "triangle": pa.concat_arrays(
                    [r_array, pa.nulls(len(rows) - 1, r_array.type)]
                ),
            }
        )


def tile_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate tile pairs into partial ``j1, j2, n_shared, dot`` sums for each pair of their columns.

    The input must be sorted by the tiles' starting columns, ``j1`` and ``j2``. Missing cells are null.
    """
    for batch in batches:
        j1 = batch["j1"].to_numpy()
        j2 = batch["j2"].to_numpy()
        group_starts = np.flatnonzero(np.diff(j1, prepend=-1) | np.diff(j2, prepend=-1))
        terms = (
            _to_matrix(batch["values1"])[:, :, None]
            * _to_matrix(batch["values2"])[:, None, :]
        )
        is_present = ~np.isnan(terms)
        counts = np.add.reduceat(is_present, group_starts, dtype=np.int64)
        dots = np.add.reduceat(np.where(is_present, terms, 0), group_starts)
        pair, row, column = nonzero = np.nonzero(counts)
        j1 = j1[group_starts][pair] + row
        j2 = j2[group_starts][pair] + column
        yield pa.record_batch(
            {"j1": j1, "j2": j2, "n_shared": counts[nonzero], "dot": dots[nonzero]}
        ).filter(j1 <= j2)


def solve_linear_systems(matrices: pa.Array, vectors: pa.Array) -> pa.Array:
    """Solve ``matrix @ x = vector`` for each row; each matrix is a flat list in row-major order."""
    rhs = _to_matrix(vectors)
    lhs = _to_matrix(matrices).reshape(*rhs.shape, -1)
    return _to_list_array(np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0])


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.Table]:
    """Concatenate record batches into tables of about ``limit`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= limit:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _iter_tuples(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[column].to_numpy().tolist() for column in columns))


def _to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix, mapping null to NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    ids, left, right = _index_endpoints(edges)
    return pa.record_batch(
        [ids, ids[_union_roots(np.arange(len(ids)), left, right)]], names=["id", "root"]
    )


def _index_endpoints(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique vertex ids, and the index into them of each ``src`` and ``dst``."""
    ids, indices = np.unique(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    return ids, *indices.reshape(2, -1)


def _union_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the roots in ``left`` with those in ``right`` and return each vertex's smallest root."""
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return root
