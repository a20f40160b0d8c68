"""Word tokenization and 64-bit hashing of words and shingles."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrid.llm.arrays import binary_array, expand_ranges, flatten_bytes, mix64

_LIMB = 8
_LIMB_MASKS = np.array([256**size - 1 for size in range(_LIMB + 1)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def build_translation_table(
    separators: str = string.whitespace, *, lower_case: bool = True
) -> bytes:
    """Build a translation table that maps ASCII ``separators`` to spaces and, by default, lowercases A-Z."""
    letters = string.ascii_lowercase if lower_case else string.ascii_uppercase
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (letters + " " * len(separators)).encode(),
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts stored in one contiguous buffer.

    Text ``t`` spans words ``offsets[t]`` to ``offsets[t + 1]``. ``starts`` and ``ends`` are byte offsets into the
    normalized buffer ``folded``, where text ``t`` begins at ``origins[t]`` and is followed by one separator byte.
    """

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, table: bytes = build_translation_table()
    ) -> TokenizedTexts:
        """Tokenize strings or UTF-8 bytes, splitting on bytes that ``table`` maps to spaces. Nulls yield no words."""
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, origins = flatten_bytes(delimited)
        normalized = data.tobytes().translate(table) + b" " * _LIMB
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
        )
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return cls(normalized, starts, ends, np.searchsorted(starts, origins), origins)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return _hash_words(self.folded, self.starts, self.ends)

    def spelled(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the normalized bytes of the words at ``word_indices``, or of all words by default."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), self.origins[-1]
        )
        words_and_separators = binary_array(
            np.frombuffer(self.folded, np.uint8), boundaries
        )
        return words_and_separators.take(
            2 * (np.arange(len(self.starts)) if word_indices is None else word_indices)
        )

    def byte_offsets(
        self, word_indices: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return each word's byte offset in its text. The index after a text's last word maps to the text's end."""
        starts = np.append(self.starts, self.origins[-1])[word_indices]
        return (
            np.minimum(starts, self.origins[text_indices + 1] - 1)
            - self.origins[text_indices]
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word. Shingles may cross text boundaries."""
        combined = self.hashes.copy()
        for shift in range(1, width):
            combined *= _HASH_MULTIPLIER
            combined[:-shift] += self.hashes[shift:]
        return mix64(combined)


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte limbs, each salted with the remaining byte count."""
    n_limbs = (ends - starts + _LIMB - 1) // _LIMB
    limb_indices, word_indices = expand_ranges(np.zeros_like(n_limbs), n_limbs)
    limb_offsets = starts[word_indices] + _LIMB * limb_indices
    remaining_bytes = ends[word_indices] - limb_offsets
    unaligned = np.ndarray(len(data) - _LIMB + 1, "<u8", data, strides=1)
    limbs = unaligned[limb_offsets] & _LIMB_MASKS[np.minimum(remaining_bytes, _LIMB)]
    return np.add.reduceat(
        mix64(limbs + remaining_bytes.view(np.uint64) * _HASH_MULTIPLIER),
        np.cumsum(n_limbs) - n_limbs,
    )
