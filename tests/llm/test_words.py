"""Tests for the tokenization and array utilities shared by the operators."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallygrid.llm.arrays import merge_ranges, sliding_argmin, iter_batch_bounds
from tallygrid.llm.words import TokenizedTexts
from tests.llm.corpus import words_of


@given(st.lists(st.none() | st.text("aAbé\0  \t\n\x1c", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert np.diff(tokenized.offsets).tolist() == [
        len(words_of(text)) for text in texts
    ]
    assert (
        len(set(zip(tokenized.hashes, expected)))
        == len(set(tokenized.hashes))
        == len(set(expected))
    )
    data = "".join(f"{text or ''} " for text in texts).encode().lower()
    assert [
        data[start:end].decode() for start, end in zip(tokenized.starts, tokenized.ends)
    ] == expected


@given(st.lists(st.integers(0, 5), min_size=9, max_size=40), st.integers(1, 9))
def test_sliding_argmin_returns_leftmost_minimum(values, width):
    expected = [
        start + np.argmin(values[start : start + width])
        for start in range(len(values) - width + 1)
    ]
    assert (
        sliding_argmin(np.array(values, np.uint64) << np.uint64(32), width).tolist()
        == expected
    )


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_ranges_preserve_coverage_and_are_not_adjacent(ranges):
    starts, lengths = np.array(ranges, np.int64).reshape(-1, 2).T
    merged = list(zip(*merge_ranges(starts, starts + lengths)))
    assert [n for span in merged for n in range(*span)] == sorted(
        {start + n for start, length in ranges for n in range(length)}
    )
    assert all(stop < start for (_, stop), (start, _) in pairwise(merged))


def test_batches_are_size_bounded_but_never_split_a_row():
    assert list(iter_batch_bounds(np.array([40, 40, 500, 0, 0]), 100)) == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]
    assert not list(iter_batch_bounds(np.array([]), 100))
