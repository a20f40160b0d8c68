"""Score documents with an n-gram language model smoothed by deleted interpolation.

The method is from Jelinek and Mercer, "Interpolated Estimation of Markov Source Parameters from Sparse
Data" (1980). A token's probability is a weighted sum of the uniform distribution and the
maximum-likelihood estimates of every order. The weights depend on the token's bucket, defined by the
longest context seen in training and the base-2 logarithm of that context's count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.counting import concat_totals, compute_global_counts
from tallygrid.llm.ngrams import BLOCK_SCHEMA, Block, tokenise
from tallygrid.llm.rows import text_or_empty
from tallygrid.storage.scratch import ScratchSpace, materialize

# Approximate amount of text tokenised into each block.
BYTES_PER_BLOCK = 4 * 2**20

MAX_ORDER = 6

# Expectation-maximisation stops when an iteration gains less than this many nats per held-out token.
TOLERANCE = 1e-7

_LEVELS = 64
_STEPS_PER_OCTAVE = 2
_IMPOSSIBLE = 255


@dataclass(frozen=True)
class _CorpusStats:
    """The model order and the size of the training data."""

    order: int
    n_tokens: int
    n_documents: int


def score_documents(
    documents: DataFrame, held_out: Column | None = None, order: int = 3
) -> DataFrame:
    """Score every document with a model trained on the rows where ``held_out`` is not true.

    Tokens are the words with A-Z lower-cased, followed by an end token. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (the text's log10
    probability) and ``base_score`` (the same under an add-one smoothed unigram baseline).

    Interpolation weights are fitted on the training documents only, by leave-one-out estimation: each
    document is subtracted from the counts and predicted from the rest. Counts cover the whole corpus,
    are keyed by 64-bit hashes, and are never pruned, broadcast or collected to the driver.

    A null or empty text yields only the end token. Every row is counted and scored independently, even
    if it is a duplicate or has a null id. Without training documents all scores are 0. Other columns are
    ignored. A very long text is scored whole in its own block and must fit in a task's memory.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be 1 to {MAX_ORDER}")
    is_training = (
        F.lit(True) if held_out is None else ~F.coalesce(held_out, F.lit(False))
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        is_training.alias("is_training"),
        text_or_empty().alias("text"),
    )
    with ScratchSpace(documents.sparkSession, "language-model") as scratch:
        tokenised = texts.mapInArrow(
            partial(tokenise, bytes_per_block=BYTES_PER_BLOCK), BLOCK_SCHEMA
        )
        blocks, metrics = scratch.save_and_measure(
            tokenised.withColumn("block", F.monotonically_increasing_id()),
            n_blocks=F.count("*"),
            n_tokens=F.sum("train_tokens"),
            n_documents=F.sum("train_documents"),
        )
        stats = _CorpusStats(
            order, metrics["n_tokens"] or 0, metrics["n_documents"] or 0
        )
        totals_by_order = [
            _count_ngrams(blocks, n, metrics["n_blocks"], scratch)
            for n in range(1, order + 1)
        ]
        cogrouped = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, totals_by_order).groupBy("block")
        )

        events = cogrouped.applyInArrow(
            lambda block, totals: _count_held_out_events(block, totals, stats),
            "bucket bigint, cell bigint, n bigint, types double",
        )
        events, metrics = scratch.save_and_measure(
            events.groupBy("bucket", "cell").agg(
                F.sum("n").alias("n"), F.sum("types").alias("types")
            ),
            n_types=F.sum("types"),
        )
        n_types = round(metrics["n_types"] or 0)
        weights = _learn_weights(events, order, n_types)

        scores = cogrouped.applyInArrow(
            lambda block, totals: _score_block(block, totals, stats, n_types, weights),
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
            "base_score double, score double",
        )
        return materialize(scores, "scores")


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation, given per-event ``estimates`` and ``counts``.

    ``estimates`` has one row per component. Each component gets a pseudocount of 1, so no weight is zero.
    """
    n_components = len(estimates)
    total = counts.sum() + len(estimates)
    weights = np.full(n_components, 1 / n_components)
    prev_log_likelihood = -np.inf
    while True:
        probs = weights @ estimates
        log_likelihood = (counts @ np.log(probs) + np.log(weights).sum()) / total
        if log_likelihood - prev_log_likelihood < TOLERANCE:
            return weights
        weights = (weights * (estimates @ (counts / probs)) + 1) / total
        prev_log_likelihood = log_likelihood


def _count_ngrams(
    blocks: DataFrame, order: int, n_blocks: int, scratch: ScratchSpace
) -> DataFrame:
    """Count the n-grams of a single order, so executor disks hold only one order's keys at a time."""
    with ScratchSpace(blocks.sparkSession, "counts") as temp_scratch:
        totals = compute_global_counts(
            blocks,
            lambda row: Block.of(row).training_counts(order),
            n_blocks,
            temp_scratch,
        )
        return scratch.save(totals.withColumn("order", F.lit(order)))


def _token_counts(
    block: Block,
    totals: pa.Table,
    order: int,
    excluded_counts: Callable[[np.ndarray], np.ndarray | int],
) -> np.ndarray:
    """Return, per order, the training count of the n-gram ending at each token, minus ``excluded_counts``."""
    counts = np.empty((order, len(block.tokens)), np.int64)
    for n in range(1, order + 1):
        _, indices = block.ngrams(n)
        counts[n - 1] = concat_totals(totals.filter(pc.equal(totals["order"], n)))[
            indices
        ] - excluded_counts(indices)
    return counts


def _assign_buckets(context_counts: np.ndarray) -> np.ndarray:
    """Bucket tokens by depth (the number of orders with a seen context) and the longest context's log count."""
    depths = np.count_nonzero(context_counts, axis=0)
    longest_context_counts = context_counts[depths - 1, np.arange(len(depths))]
    return depths * _LEVELS + np.where(
        depths > 1, np.frexp(longest_context_counts)[1], 0
    )


def _count_held_out_events(
    row: pa.Table, totals: pa.Table, stats: _CorpusStats
) -> pa.Table:
    """Count a block's training tokens, grouped by bucket and by their leave-one-out estimates.

    A ``cell`` packs one byte per order, the quantised log of that order's estimate, so the number of
    cells is bounded regardless of corpus size. Each token also adds the reciprocal of its unigram count
    to ``types``, which sums to the vocabulary size over all blocks.
    """
    block = Block.of(row)
    is_training = block.per_token(block.is_training)
    counts = _token_counts(block, totals, stats.order, block.own_counts)
    context_counts = block.contexts(
        counts, stats.n_tokens - block.per_token(block.lengths), stats.n_documents - 1
    )
    keys = _assign_buckets(context_counts)[is_training]
    for count, context_count in zip(counts, context_counts):
        count = count[is_training]
        context_count = context_count[is_training]
        quantised = np.rint(
            _STEPS_PER_OCTAVE
            * np.log2(np.maximum(context_count, 1) / np.maximum(count, 1))
        )
        keys = keys << 8 | np.where(count > 0, quantised.astype(np.int64), _IMPOSSIBLE)
    keys, inverse, n = np.unique(keys, return_inverse=True, return_counts=True)
    fractions = 1 / _token_counts(block, totals, 1, lambda _: 0)[0, is_training]
    buckets, cells = np.divmod(keys, 256**stats.order)
    return pa.table(
        {
            "bucket": buckets,
            "cell": cells,
            "n": n,
            "types": np.bincount(inverse, fractions).astype(float),
        }
    )


def _learn_weights(events: DataFrame, order: int, n_types: int) -> np.ndarray:
    """Fit one row of interpolation weights per bucket: the uniform distribution first, then each order.

    Buckets are fitted on the executors. A bucket with no events falls back to the nearest fitted bucket
    of the same depth.
    """

    def fit_bucket(cells: pa.Table) -> pa.Table:
        bucket = cells["bucket"][0].as_py()
        quantised = cells["cell"].to_numpy() >> 8 * np.arange(order)[::-1, None] & 255
        estimates = np.where(
            quantised == _IMPOSSIBLE, 0, 2 ** (-quantised / _STEPS_PER_OCTAVE)
        )
        estimates = np.vstack(
            [np.full(len(cells), 1 / (n_types + 1)), estimates[: bucket // _LEVELS]]
        )
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [fit_mixture_weights(estimates, cells["n"].to_numpy())],
            }
        )

    fitted = dict(
        events.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
        .collect()
    )
    weights = np.zeros(((order + 1) * _LEVELS, order + 1))
    for bucket, row in enumerate(weights):
        depth = bucket // _LEVELS
        nearest = sorted(
            (abs(other - bucket), other)
            for other in fitted
            if other // _LEVELS == depth
        )
        row[: depth + 1] = fitted[nearest[0][1]] if nearest else 1 / (depth + 1)
    return weights


def _score_block(
    row: pa.Table,
    totals: pa.Table,
    stats: _CorpusStats,
    n_types: int,
    weights: np.ndarray,
) -> pa.Table:
    block = Block.of(row)
    counts = _token_counts(block, totals, stats.order, lambda _: 0)
    context_counts = block.contexts(counts, stats.n_tokens, stats.n_documents)
    buckets = _assign_buckets(context_counts)
    probs = weights[buckets, 0] / (n_types + 1)
    for n, (count, context_count) in enumerate(zip(counts, context_counts), start=1):
        probs += weights[buckets, n] * count / np.maximum(context_count, 1)
    add_one_probs = (counts[0] + 1) / (stats.n_tokens + n_types + 1)
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "held_out": ~block.is_training,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), stats.n_tokens),
            "base_score": np.add.reduceat(np.log10(add_one_probs), block.starts),
            "score": np.add.reduceat(np.log10(probs), block.starts),
        }
    )
