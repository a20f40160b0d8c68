"""Pack documents into training sequences using best-fit vector bin packing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.arrays import binary_array, expand_ranges, steps
from tallygrid.llm.merging import PreTokenEncoder
from tallygrid.llm.rows import (
    ROW_COLUMN,
    text_or_empty,
    unwrap_rows,
    with_distribution_hash,
)
from tallygrid.llm.splitting import pre_tokenise
from tallygrid.llm.vocabulary import Vocabulary
from tallygrid.storage.scratch import materialize_with_metrics

# Approximate pieces per hash bucket (``lot``). One task packs each, leaving about one sequence partly filled.
PIECES_PER_LOT = 8192

# Token ids are stored in the format training data loaders read: little-endian uint32.
ID_TYPE = "<u4"

# tiktoken's regex engine fails on runs of a million similar characters.
_MAX_NATIVE_CHARS = 500_000


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on ``tokens``, ``documents`` and ``attention`` cost.

    A piece's attention cost is its length squared, as with document-masked attention. The default limit
    is the cost of one full-length piece. ``weights`` scale the remaining capacity in each of the three
    dimensions when choosing a sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)

    def __post_init__(self) -> None:
        if self.limits.min() < 1 or min(self.weights) < 0:
            raise ValueError(
                "capacities must be positive, and weights must not be negative"
            )

    @property
    def limits(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], np.int64)

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def tokenise_and_split(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, length: int = 2048
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it only if it exceeds ``length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Every piece except a document's first is full length. A null or empty
    text yields only the end id, and special-token strings are encoded as ordinary text. Every row is
    split independently, even if it is a duplicate or has a null id. Other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        partial(_split_batches, vocabulary=vocabulary, end_id=end_id, length=length),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_sequences(
    pieces: DataFrame, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into buckets so that each reflects the corpus's length distribution, and
    each bucket is packed with ``best_fit``. The result is independent of the input partitioning.
    Duplicate rows are all packed, and a null length counts as 0. A piece that cannot fit in any sequence
    fails the job. The new columns replace any of the same name; all others pass through.
    """
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0))
    wrapped = pieces.select(F.struct("*").alias(ROW_COLUMN), length.alias("length"))
    saved, metrics = materialize_with_metrics(wrapped, "pieces", n_pieces=F.count("*"))
    n_buckets = max(1, math.ceil(metrics["n_pieces"] / PIECES_PER_LOT))
    hashed = with_distribution_hash(
        saved, f"{ROW_COLUMN}.doc_id", f"{ROW_COLUMN}.piece", "length"
    )

    def pack_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("length", "descending"), ("ticket", "ascending")])
        sequences, offsets = best_fit(bucket["length"].to_numpy(), capacity)
        return pa.table(
            {
                ROW_COLUMN: bucket[ROW_COLUMN],
                "sequence_id": sequences * n_buckets + key[0].as_py(),
                "offset": offsets,
            }
        )

    schema = (
        saved.select(ROW_COLUMN).schema.add("sequence_id", "long").add("offset", "long")
    )
    buckets = hashed.withColumn("lot", F.pmod("ticket", F.lit(n_buckets))).groupBy(
        "lot"
    )
    return unwrap_rows(
        buckets.applyInArrow(pack_bucket, schema),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: its ``ids`` in offset order, and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces in the given order and return each one's sequence index and offset.

    Among the sequences where a piece fits all three limits, choose the one left with the smallest
    weighted norm of relative remaining capacity, breaking ties by the earliest. If the piece fits in
    none, open a new sequence.
    """
    if np.any((lengths < 0) | (lengths > capacity.longest_piece)):
        raise ValueError(f"a piece must have 0 to {capacity.longest_piece} tokens")
    limits = capacity.limits
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    n_open = 0
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    for piece, cost in enumerate(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    ):
        candidates = np.flatnonzero(remaining[0, :n_open] >= cost[0])
        residuals = remaining[:, candidates] - cost[:, None]
        norms = np.where(
            (residuals >= 0).all(axis=0), weights @ residuals.astype(float) ** 2, np.inf
        )
        best_sequence = (
            candidates[norms.argmin()] if np.isfinite(norms).any() else n_open
        )
        n_open = max(n_open, best_sequence + 1)
        sequences[piece], offsets[piece] = (
            best_sequence,
            limits[0] - remaining[0, best_sequence],
        )
        remaining[:, best_sequence] -= cost
    return sequences, offsets


def _split_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int, length: int
) -> Iterator[pa.RecordBatch]:
    native_encoder = tiktoken.Encoding(
        "bpe",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    fallback_encoder = PreTokenEncoder(vocabulary)
    end_token = np.array([end_id], ID_TYPE)

    def tokenise(text: str) -> np.ndarray:
        if len(text) <= _MAX_NATIVE_CHARS:
            return native_encoder.encode_to_numpy(text, disallowed_special=())
        pre_tokens = pa.array(
            pre_tokenise(regex.compile(vocabulary.pattern), text), pa.string()
        )
        return fallback_encoder.encode(pre_tokens).flatten().to_numpy().astype(ID_TYPE)

    for batch in steps(batches, "text"):
        token_ids = [
            np.concatenate([tokenise(text), end_token])
            for text in batch["text"].to_pylist()
        ]
        doc_lengths = np.array([len(ids) for ids in token_ids])
        n_pieces = -(-doc_lengths // length)
        pieces, rows = expand_ranges(np.zeros_like(n_pieces), n_pieces)
        stops = doc_lengths[rows] - (n_pieces[rows] - 1 - pieces) * length
        starts = np.maximum(stops - length, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": pieces.astype(np.int32),
                "start": starts,
                "length": stops - starts,
                "ids": binary_array(
                    np.concatenate(token_ids),
                    np.cumulative_sum(stops - starts, include_initial=True),
                ),
            }
        )
