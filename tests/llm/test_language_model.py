"""Test the language model using reference counts, probability invariants and held-out documents."""

import random
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallygrid.llm import counting, language_model, queries
from tallygrid.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    write_documents_table,
    load_sample_documents,
    with_clashing_columns,
    words_of,
)

END_TOKEN = "the end"
IS_NEGATIVE = "doc_id < 0"


def generate_markov_text(seed, n_words):
    """Generate synthetic text in which each word is usually determined by the previous two."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(n_words):
        words.append(
            (words[-1] + 2 * words[-2] + 1) % 7
            if rng.random() < 0.7
            else rng.randrange(12)
        )
    return " ".join(f"w{word}" for word in words[2:])


def extract_trigrams(text):
    tokens = [None, None, *words_of(text), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def counts_of(text):
    """Count each n-gram and each context in the text. Context keys end with an Ellipsis."""
    return Counter(
        key
        for trigram in extract_trigrams(text)
        for n in range(3)
        for key in (trigram[n:], (*trigram[n:-1], ...))
    )


def fit_reference_model(train_texts):
    """Fit a dictionary-based deleted interpolation model and return a function that scores a text."""
    counts = sum(map(counts_of, train_texts), Counter())
    uniform = 1 / (
        len({trigram[-1] for text in train_texts for trigram in extract_trigrams(text)})
        + 1
    )

    def get_bucket_and_estimates(trigram, ngram_counts):
        context_counts = [
            n for start in (2, 1, 0) if (n := ngram_counts[*trigram[start:-1], ...])
        ]
        estimates = [
            ngram_counts[trigram[2 - order :]] / context_count
            for order, context_count in enumerate(context_counts)
        ]
        return (
            len(context_counts),
            context_counts[-1].bit_length() if len(context_counts) > 1 else 0,
        ), [uniform, *estimates]

    estimates_by_bucket = defaultdict(list)
    for text in train_texts:
        leave_one_out_counts = counts - counts_of(text)
        for bucket, estimates in (
            get_bucket_and_estimates(trigram, leave_one_out_counts)
            for trigram in extract_trigrams(text)
        ):
            estimates_by_bucket[bucket].append(estimates)
    weights = {
        bucket: fit_mixture_weights(np.array(samples).T, np.ones(len(samples)))
        for bucket, samples in estimates_by_bucket.items()
    }

    def interpolate(bucket, estimates):
        nearest_buckets = sorted(
            (abs(other[1] - bucket[1]), other)
            for other in weights
            if other[0] == bucket[0]
        )
        return (
            weights[nearest_buckets[0][1]] @ estimates
            if nearest_buckets
            else np.mean(estimates)
        )

    return lambda text: sum(
        log10(interpolate(*get_bucket_and_estimates(trigram, counts)))
        for trigram in extract_trigrams(text)
    )


@given(st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 300)))
def test_integer_compression_round_trips(values):
    assert (
        counting.decompress_ints(
            counting.compress_ints(np.array(values, np.uint64)), np.uint64
        ).tolist()
        == values
    )


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.array([[0.7, 0.2, 0.1, 0.0], [0.1, 0.1, 0.4, 0.4]])
    counts = 1e6 * np.array([0.3, 0.7]) @ components
    assert fit_mixture_weights(components, counts) == pytest.approx(
        [0.3, 0.7], abs=1e-3
    )


def test_query_reproduces_unigram_baseline_and_outperforms_it_on_held_out_documents(
    spark, data_dir, tmp_path
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = [*load_sample_documents(data_dir / "sf0.01"), *EDGE_CASE_DOCUMENTS]
    tokenised = [(doc_id, [*words_of(text), END_TOKEN]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenised
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    expected = defaultdict(list)
    for doc_id, tokens in tokenised:
        key = (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        expected[key].append(
            sum(
                log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            )
        )

    actual = queries.lm_scoring(spark, write_documents_table(tmp_path, rows)).collect()
    assert len(actual) == len(rows) and all(
        pytest.approx(row.base_score, 1e-12) in expected[row[:5]] for row in actual
    )
    held_out = [row for row in actual if row.held_out]
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )


def test_scores_match_reference_model_with_multilevel_aggregation(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BYTES_PER_BLOCK", 500)
    monkeypatch.setattr(counting, "FAN_IN", 4)
    texts = {n: generate_markov_text(n + 100, 60) for n in range(-10, 50)} | {
        -11: None,
        -12: "new words only",
    }
    actual = score_documents(
        with_clashing_columns(documents(spark, texts.items())), F.expr(IS_NEGATIVE)
    ).collect()
    score = fit_reference_model([text for n, text in texts.items() if n >= 0])
    assert {row.doc_id: row.score for row in actual} == pytest.approx(
        {n: score(t) for n, t in texts.items()}, rel=0.02
    )
    held_out = [row for row in actual if -10 <= row.doc_id < 0]
    assert sum(row.score for row in held_out) > 0.8 * sum(
        row.base_score for row in held_out
    )


def test_text_probabilities_sum_to_one(spark):
    train_texts, texts = ["a", "a b", "", "b", "a"] * 40, [""]
    for _ in range(6):
        texts = [
            "",
            *(f"{word} {text}" for word in ("a", "b", "unknown") for text in texts),
        ]
    rows = [*enumerate(train_texts), *enumerate(texts, -len(texts))]
    scores = (
        score_documents(documents(spark, rows), F.expr(IS_NEGATIVE))
        .filter("held_out")
        .collect()
    )
    assert 0.999 < sum(10**row.score for row in scores) <= 1


def test_scores_are_zero_without_training_documents(spark):
    result_df = score_documents(documents(spark, [(1, "a b")]), F.lit(True), order=2)
    assert result_df.collect() == [(1, True, 3, 0, 0, 0.0, 0.0)]
