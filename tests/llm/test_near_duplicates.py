"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallygrid.llm import near_duplicates, queries
from tallygrid.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallygrid.llm.prefix_filter import build_prefix_groups
from tallygrid.llm.signatures import MinHashRule, full_sets
from tallygrid.storage.scratch import ScratchSpace
from tests import brute_force
from tests.helpers import (
    to_multiset,
    track_bytes_shuffled,
    create_df,
    track_rows_shuffled,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_words,
    write_documents_table,
    generate_text,
    load_sample_documents,
    with_clashing_columns,
    words_of,
)


def extract_shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicate_groups(rows):
    shingled_docs = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    docs_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingled_docs if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(docs_with_id, 2)
        if x and 7 * len(x & y) >= 3 * (len(x) + len(y))
    ]
    groups = brute_force.components(
        [*edges, *((doc_id, None) for doc_id, _ in docs_with_id)]
    )
    return [
        (doc_id, len(shingles), groups.get(doc_id), groups.get(doc_id) == doc_id)
        for doc_id, shingles in shingled_docs
    ]


def generate_templated_documents(n_rows, n_values):
    """Yield synthetic documents from a 200-word template with eight slots, each sampled from ``n_values`` values."""
    template = generate_text(1, 200).split()
    choices = np.random.default_rng(0).integers(n_values, size=(n_rows, 200))
    for n, slot_values in enumerate(choices):
        yield n, " ".join(
            f"slot{i}x{slot_values[i]}" if i % 24 == 12 else word
            for i, word in enumerate(template)
        )


def test_query_matches_brute_force_on_samples_and_edge_cases(spark, data_dir, tmp_path):
    at_threshold = generate_text(1, 104).split()
    below_threshold = generate_text(2, 104).split()
    chain = [
        " ".join(generate_text(3, 300).split()[start : start + 100])
        for start in range(0, 200, 10)
    ]
    synthetic_texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
        )
    ] + chain
    rows = [
        *load_sample_documents(data_dir / "sf0.001"),
        *EDGE_CASE_DOCUMENTS,
        *enumerate(synthetic_texts, 5000),
    ]
    assert to_multiset(
        queries.minhash_dedup(spark, write_documents_table(tmp_path, rows))
    ) == to_multiset(brute_force_duplicate_groups(rows))


def test_finds_all_duplicates_in_large_buckets_with_unmatched_leader(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "DOCUMENTS_PER_BLOCK", 8)
    template = generate_text(1, 100)
    non_duplicates = [
        f"{template} {generate_text(100 + n, 18 + n % 20)}" for n in range(80)
    ]
    duplicate_pairs = [
        f"{template} {generate_text(200 + n // 2, 5)} {generate_text(300 + n, 16)}"
        for n in range(20)
    ]
    rows = list(enumerate(non_duplicates + duplicate_pairs))
    expected = brute_force_duplicate_groups(rows)
    assert sum(not is_canonical for *_, is_canonical in expected) == 10
    assert to_multiset(find_near_duplicates(documents(spark, rows))) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_large_groups_deduplicate_to_one_row_each_with_linear_shuffle(spark):
    near_copies = [
        (n, replace_words(generate_text(1, 100), n % 100, mark=n)) for n in range(1000)
    ]
    exact_copies = [(n, generate_text(2, 100)) for n in range(1000, 2000)]
    edge_cases = [(5000, generate_text(3, 100))] * 500 + [
        (5000, generate_text(4, 100)),
        (None, generate_text(5, 100)),
        (6000, None),
    ]
    docs_df = with_clashing_columns(
        documents(spark, near_copies + exact_copies + edge_cases)
    )
    with track_rows_shuffled(spark) as shuffle_rows:
        deduped_df = drop_near_duplicates(docs_df)
        assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
            {near_copies[0], exact_copies[0], *edge_cases}
        )
    assert deduped_df.dtypes == docs_df.dtypes and max(shuffle_rows) < 40 * 2500


def test_prefix_filter_candidates_include_all_similar_pairs(spark):
    rng = np.random.default_rng(0)
    shingle_sets = [
        set(rng.zipf(1.4, rng.integers(1, 30)).clip(max=40).tolist())
        for _ in range(300)
    ]
    rows = [(n, n, list(shingles)) for n, shingles in enumerate(shingle_sets)]
    with ScratchSpace(spark, "prefixes") as scratch:
        members_df = build_prefix_groups(
            create_df(spark, "doc long, component long, shingles array<long>", rows),
            0.6,
            scratch,
        )
        candidates = members_df.filter("is_indexed").join(
            members_df.selectExpr("group", "doc AS other"), "group"
        )
        candidates = {
            frozenset(pair) for pair in candidates.select("doc", "other").collect()
        }
    pairs = combinations(enumerate(shingle_sets), 2)
    similar_pairs = {
        frozenset((a, b)) for (a, x), (b, y) in pairs if len(x & y) / len(x | y) >= 0.6
    }
    assert (
        len(similar_pairs) > 300
        and similar_pairs <= candidates
        and len(candidates) < 300 * 299 / 4
    )


def test_templated_document_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "DOCUMENTS_PER_BLOCK", 1)
    rows = list(generate_templated_documents(300, 25))
    expected = brute_force_duplicate_groups(rows)
    assert 50 < sum(is_canonical for *_, is_canonical in expected) < 250
    assert to_multiset(find_near_duplicates(documents(spark, rows))) == to_multiset(
        expected
    )


def test_shuffle_scales_linearly_on_templated_documents(spark):
    totals = []
    for n_rows in (2000, 4000):
        with track_bytes_shuffled(spark) as shuffle_bytes:
            find_near_duplicates(
                documents(spark, generate_templated_documents(n_rows, 300))
            )
        totals.append(sum(shuffle_bytes))
    assert totals[1] <= 2.3 * totals[0]


def test_signature_match_rate_estimates_jaccard_similarity():
    texts = [
        " ".join(generate_text(seed, 104).split()[:n_words])
        for seed in range(300)
        for n_words in (104, 79)
    ]
    (batch,) = full_sets(
        [pa.record_batch({"doc": range(600), "text": texts})], MinHashRule()
    )
    signatures = np.frombuffer(
        b"".join(batch["signature"].to_pylist()), np.uint32
    ).reshape(300, 2, 128)
    matches = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.75, abs=1)
    assert matches.std() == pytest.approx(np.sqrt(128 * 0.75 * 0.25), rel=0.15)


def test_pairs_are_pruned_when_posterior_is_below_miss_probability():
    similarities = np.linspace(0, 1, 200_001)

    def posterior(n_matches, n_hashes):
        likelihood = similarities**n_matches * (1 - similarities) ** (
            n_hashes - n_matches
        )
        return likelihood[similarities >= 0.75].sum() / likelihood.sum()

    bounds = MinHashRule(miss_probability=1e-4).fewest_matches()
    assert list(bounds) == [32, 64, 96, 128]
    assert all(
        posterior(min_matches - 1, n_hashes) < 1e-4 <= posterior(min_matches, n_hashes)
        for n_hashes, min_matches in bounds.items()
    )
