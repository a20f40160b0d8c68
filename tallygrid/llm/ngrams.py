"""Blocks of tokenised documents, and the n-gram counts used for maximum-likelihood estimates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallygrid.llm.arrays import mix64, steps
from tallygrid.llm.counting import compress_ints, decompress_ints
from tallygrid.llm.words import TokenizedTexts

# Each row holds several documents. Tokens are dictionary-encoded: ``codes`` index the hashes in ``vocabulary``.
BLOCK_SCHEMA = (
    "doc_ids array<bigint>, is_training array<boolean>, lengths array<bigint>, "
    "vocabulary binary, codes binary, train_documents bigint, train_tokens bigint"
)

_END, _BEFORE_START = np.uint64(1), np.uint64(2)


def tokenise(
    batches: Iterator[pa.RecordBatch], bytes_per_block: int
) -> Iterator[pa.RecordBatch]:
    """Tokenise ``doc_id, is_training, text`` rows into ``BLOCK_SCHEMA`` rows, adding an end token to each text."""
    for batch in steps(batches, "text", bytes_per_block):
        words = TokenizedTexts.of(batch["text"])
        tokens = pa.array(
            np.insert(words.hashes, words.offsets[1:], _END)
        ).dictionary_encode()
        lengths = np.diff(words.offsets) + 1
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        doc_columns = {
            "doc_ids": batch["doc_id"],
            "is_training": is_training,
            "lengths": lengths,
        }
        yield pa.record_batch(
            {
                **{
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in doc_columns.items()
                },
                "vocabulary": [compress_ints(tokens.dictionary.to_numpy())],
                "codes": [compress_ints(tokens.indices.to_numpy())],
                "train_documents": [int(is_training.sum())],
                "train_tokens": [int(lengths[is_training].sum())],
            }
        )


@dataclass(frozen=True)
class Block:
    """The concatenated token hashes of a batch of documents, with each document's length and training flag."""

    tokens: np.ndarray
    lengths: np.ndarray
    is_training: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> Block:
        """Decode a block from one ``BLOCK_SCHEMA`` row."""
        tokens = decompress_ints(row["vocabulary"][0].as_py(), np.uint64)[
            decompress_ints(row["codes"][0].as_py())
        ]
        doc_columns = (
            row[name][0].values.to_numpy(zero_copy_only=False)
            for name in ("lengths", "is_training")
        )
        return cls(tokens, *doc_columns)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each document's first token."""
        return np.cumsum(self.lengths) - self.lengths

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        """Repeat each document's value for all its tokens."""
        return np.repeat(doc_values, self.lengths)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        keys = self.tokens
        for _ in range(order - 1):
            contexts = np.roll(keys, 1)
            contexts[self.starts] = _BEFORE_START
            keys = mix64(contexts) + self.tokens
        return np.unique(keys, return_inverse=True)

    def training_counts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all of the block's n-gram hashes and their counts in its training documents."""
        keys, ngram_indices = self.ngrams(order)
        return keys, np.bincount(
            ngram_indices[self.per_token(self.is_training)], minlength=len(keys)
        )

    def own_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram ending at each token."""
        doc_ngram_keys = (
            self.per_token(np.arange(len(self.lengths))) * len(ngram_indices)
            + ngram_indices
        )
        _, inverse, counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        return counts[inverse]

    def contexts(
        self, counts: np.ndarray, n_tokens: np.ndarray | int, n_documents: int
    ) -> np.ndarray:
        """Derive context counts from n-gram ``counts``, with one row per order.

        A context is the (n-1)-gram ending at the previous token. The empty context has count
        ``n_tokens``, and the start-of-document context has count ``n_documents``.
        """
        context_counts = np.empty_like(counts)
        context_counts[0] = n_tokens
        context_counts[1:, 1:] = counts[:-1, :-1]
        context_counts[1:, self.starts] = n_documents
        return context_counts
