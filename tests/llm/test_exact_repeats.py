"""Test suffix arrays and exact substring deduplication against brute-force implementations."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallygrid.llm import exact_repeats, queries
from tallygrid.llm.exact_repeats import remove_exact_repeats
from tallygrid.llm.suffix_array import permuted_lcp, suffix_array
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    write_documents_table,
    generate_text,
    load_sample_documents,
    with_clashing_columns,
)


def brute_force_remove_repeats(rows, window):
    """Yield each document's ID, original bytes, removed spans and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        hash(data[i : i + window])
        for _, data in encoded
        for i in range(len(data) - window + 1)
    )
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                removal_mask[i : i + window] = b"x" * window
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        yield doc_id, data, spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_suffix_array_and_lcp(symbols):
    text = [*symbols, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text)).tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert permuted_lcp(np.array(text), np.array(expected))[expected].tolist() == [
        0,
        *expected_lcp,
    ]


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4))
def test_induced_sorting_matches_naive_sorting(symbols, repeats):
    assert_suffix_array_and_lcp(symbols * repeats)


def test_suffix_array_handles_deep_recursion_on_fibonacci_word():
    prev_word, word = [300], [300, 1]
    while len(word) < 900:
        prev_word, word = word, word + prev_word
    assert_suffix_array_and_lcp(word)


def test_query_matches_brute_force_on_samples_and_edge_cases(spark, data_dir, tmp_path):
    passage = generate_text(1, 200).encode("ascii", "replace").decode()
    boundary_cases = [
        f"<{passage[:400]}>",
        f"({passage[:400]})",
        f"<{passage[500:899]}>",
        f"({passage[500:899]})",
    ]
    halves = [passage[600:900], passage[900:1200], passage[600:1200]]
    rows = [
        *load_sample_documents(data_dir / "sf0.001"),
        *EDGE_CASE_DOCUMENTS,
        *enumerate(boundary_cases + halves, 5000),
    ]
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            bool(spans),
        )
        for doc_id, data, spans, kept_bytes in brute_force_remove_repeats(rows, 400)
    ]
    assert to_multiset(
        queries.suffix_array_dedup(spark, write_documents_table(tmp_path, rows))
    ) == to_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_frequent_passage_split_across_small_shards_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(exact_repeats, "SEGMENTS_PER_ANCHOR", 4)
    monkeypatch.setattr(exact_repeats, "BYTES_PER_SHARD", 800)
    rng = np.random.default_rng(0)
    padding = ["".join(rng.choice(list("aéè"), 25)) for _ in range(301)]
    rows = [
        (n, padding[n] + generate_text(1, 12) + padding[n + 1]) for n in range(300)
    ] + [(7, generate_text(2, 30))] * 100
    actual = remove_exact_repeats(
        with_clashing_columns(documents(spark, rows)), window=40
    ).collect()
    expected = [
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in brute_force_remove_repeats(rows, 40)
    ]
    assert to_multiset(
        (row.doc_id, tuple(map(tuple, row.removed)), row.kept_bytes) for row in actual
    ) == to_multiset(expected)
    assert {(row.data, row.spans, row["a.b"]) for row in actual} == {
        ("data", "spans", "a.b")
    }
