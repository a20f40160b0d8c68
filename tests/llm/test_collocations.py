"""Test collocation mining against brute-force phrase counts in Python. All texts except the samples are synthetic."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallygrid.llm import (
    collocations,
    pair_tiles,
    phrase_counts,
    queries,
    rank_exchange,
)
from tallygrid.llm.collocations import PhraseRule, mine_collocations
from tallygrid.llm.pair_tiles import count_pairs
from tallygrid.llm.phrase_counts import count_phrases
from tallygrid.llm.queries_sql import PHRASE_COLLOCATIONS
from tallygrid.storage.scratch import ScratchSpace
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import to_multiset, record_calls, create_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, with_clashing_columns, words_of

TEXTS_SCHEMA = "lang string, text string"

rank_strategy = st.sampled_from([1, 2, 3, 5, 9, 70, 2**40])


def brute_force_collocations(rows, rule=PhraseRule(), top=2000):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for words in map(words_of, re.split(r"[.,;:!?\x0A-\x0D]", text or "")):
            for n in range(1, rule.max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[i:] for i in range(n)))
                )
    for lang, freq in counts.items():
        candidates = {
            phrase: count
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= rule.min_count
        }
        nested = {
            phrase[i : i + n]
            for phrase, count in candidates.items()
            for n in range(2, len(phrase))
            for i in range(len(phrase) - n + 1)
            if 100 * count >= rule.nested_percent * freq[phrase[i : i + n]]
        }
        scored, n_words = [], sum(
            count for phrase, count in freq.items() if len(phrase) == 1
        )
        for phrase in candidates.keys() - nested:
            count = freq[phrase]
            score, k = min(
                (10**6 * count * count // (freq[phrase[:k]] * freq[phrase[k:]]), k)
                for k in range(1, len(phrase))
            )
            scored.append(
                (
                    " ".join(phrase),
                    count,
                    freq[phrase[:k]],
                    freq[phrase[k:]],
                    n_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:top], start=1)
        )


@given(
    st.lists(st.tuples(rank_strategy, rank_strategy, st.integers(1, 2**40))),
    st.integers(0, 4),
)
def test_tiled_counting_sums_weights_per_pair(entries, tile_bits):
    left, right, weights = np.array(entries, np.int64).reshape(-1, 3).T
    actual = count_pairs(left, right, tile_bits, weights)
    expected = Counter()
    for *pair, weight in entries:
        expected[tuple(pair)] += weight
    assert sorted(zip(zip(actual.left, actual.right), actual.counts)) == sorted(
        expected.items()
    )
    assert (actual.left[actual.rows] == left).all() and (
        actual.right[actual.rows] == right
    ).all()


def test_most_pairs_of_ranked_words_are_counted_without_sorting(monkeypatch):
    ranks = np.random.default_rng(0).zipf(1.3, 200_000)
    sort_sizes = []
    count_by_sorting = pair_tiles._count_by_sorting

    def count_by_sorting_spy(coordinates, weights):
        sort_sizes.append(len(coordinates))
        return count_by_sorting(coordinates, weights)

    monkeypatch.setattr(pair_tiles, "_count_by_sorting", count_by_sorting_spy)
    assert count_pairs(ranks[:-1], ranks[1:], 6).counts.sum() == len(ranks) - 1
    assert 0 < sort_sizes[0] < len(ranks) / 2


def test_words_and_pairs_are_ranked_by_descending_count(spark):
    texts_df = create_df(
        spark, "lang string, data binary", [("en", b"c b a. b a b a. a rare")]
    )
    with ScratchSpace(spark, "ranks") as scratch:
        totals_df, (words_df, pairs_df) = count_phrases(texts_df, 2, 2, scratch)
        assert totals_df.collect() == [("en", 9)]
        assert to_multiset(
            words_df.selectExpr("rank", "string(word)", "count")
        ) == to_multiset([(1, "a", 4), (2, "b", 3)])
        assert pairs_df.select("rank", "left", "right", "count").collect() == [
            (1, 2, 1, 3)
        ]


def test_query_matches_sql_on_samples(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    assert_same_rows(
        queries.phrase_collocations(spark, input_dir),
        run_sql(input_dir, PHRASE_COLLOCATIONS),
    )


def test_edge_cases_ties_and_delimiters_match_brute_force(spark):
    texts = [
        "New\tYork  CITY",
        "new york",
        "x.y,z;w:v!u?t\vs\fr\rq\np",
        "É é",
        "é É",
        "\U0001f600 a1",
        "Ａ a2",
    ]
    rows = [
        (lang, text)
        for text in texts
        for lang in (None, "und", "", "en")
        for _ in range(10)
    ]
    rows += [(None, text) for _, text in EDGE_CASE_DOCUMENTS] + [("de", "nur neun")] * 9
    result_df = mine_collocations(
        with_clashing_columns(create_df(spark, TEXTS_SCHEMA, rows))
    )
    assert to_multiset(result_df) == to_multiset(brute_force_collocations(rows))
    assert {row.phrase for row in result_df.filter("lang = 'en'").collect()} == {
        "new york city",
        *texts[3:],
    }


@pytest.mark.usefixtures("as_if_large")
def test_long_phrases_are_counted_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "BYTES_PER_BLOCK", 3000)
    monkeypatch.setattr(phrase_counts, "ENTRIES_PER_TILE", 1000)
    rng = np.random.default_rng(1)
    texts = (
        " ".join(f"w{n}" if n % 11 else "." for n in rng.zipf(1.5, 80))
        for _ in range(400)
    )
    rows = [("ab"[n % 5 == 0], text) for n, text in enumerate(texts)] + [
        ("a", "one two three four five")
    ] * 30
    rows += [("a", None)] * 400
    rule = PhraseRule(max_words=4, min_count=3, nested_percent=40)
    assert to_multiset(
        mine_collocations(create_df(spark, TEXTS_SCHEMA, rows), rule, top=300)
    ) == to_multiset(brute_force_collocations(rows, rule, 300))


def test_task_fan_in_is_bounded_when_all_blocks_share_a_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "BYTES_PER_BLOCK", 1)
    monkeypatch.setattr(rank_exchange, "SENDERS_PER_LOT", 5)
    rng = np.random.default_rng(2)
    texts = [
        " ".join(f"w{n}" for n in rng.zipf(1.5, 60)) + ". all rights reserved"
        for _ in range(100)
    ]
    # This phrase reaches min_count only in the final aggregation.
    rows = [
        ("ab"[n % 2], f"{text}. thinly spread" if n % 10 == 0 else text)
        for n, text in enumerate(texts)
    ]
    rows += [("a", None), (None, "alone")]
    ranking_calls = record_calls(
        monkeypatch, rank_exchange.FrequencyRanking, "ranked_blocks"
    )
    monkeypatch.setattr(ScratchSpace, "remove_all_but", lambda scratch, latest: None)
    result_df = mine_collocations(create_df(spark, TEXTS_SCHEMA, rows))
    assert (
        to_multiset(result_df) == to_multiset(brute_force_collocations(rows))
        and result_df.filter("phrase = 'thinly spread'").count() == 1
    )
    hop_dfs = [hop_df for (ranking,) in ranking_calls for _, _, hop_df in ranking._hops]
    n_senders = [
        hop_df.selectExpr("max(size(senders))").first()[0] for hop_df in hop_dfs
    ]
    assert len(hop_dfs) == 2 * 3 and max(n_senders) <= 3 * 5


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**14
    left = 3 * 10**14 + 1
    right = 9 * 10**14
    schema = "lang string, words array<string>, count long, prefix_counts array<long>, suffix_counts array<long>"
    phrases_df = create_df(
        spark, schema, [("en", ["a", "b"], count, [left, count], [count, right])]
    )
    assert collocations._score_phrases(
        phrases_df
    ).first().score == 10**6 * count**2 // (left * right)


@pytest.mark.parametrize(
    "rows", [[], [("en", None), ("en", "...")]], ids=["no rows", "no words"]
)
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert mine_collocations(create_df(spark, TEXTS_SCHEMA, rows)).count() == 0


def test_rejects_invalid_phrase_rule():
    with pytest.raises(ValueError, match="two words"):
        PhraseRule(max_words=1)
