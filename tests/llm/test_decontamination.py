"""Test decontamination against a brute-force n-gram search. All documents and benchmark items are synthetic."""

import re
import string
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallygrid.llm import queries, winnowing
from tallygrid.llm.decontamination import (
    find_contamination,
    find_exposed_items,
    remove_contamination,
)
from tallygrid.llm.queries_sql import BENCHMARK_DECONTAMINATION
from tallygrid.llm.winnowing import BloomFilter, winnow
from tallygrid.llm.words import TokenizedTexts
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    to_multiset,
    track_bytes_shuffled,
    create_df,
    track_rows_shuffled,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    write_documents_table,
    generate_text,
    load_sample_documents,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"

letters = st.lists(st.sampled_from("abc"), max_size=25)


def tokenize_words(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(rows, items, window=10):
    """Yield each document's ID, word count, contaminated word positions and matching item IDs."""
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for i in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[i : i + window], set()).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        matches = [
            (i, n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in item_ids_by_ngram
        ]
        matched_positions = {pos for i, n in matches for pos in range(i, i + n)}
        item_ids = {
            item_id
            for i, n in matches
            for item_id in item_ids_by_ngram[words[i : i + n]]
        } - {None}
        yield doc_id, len(words), frozenset(matched_positions), tuple(sorted(item_ids))


def brute_force_exposure(rows, items, window=10):
    """Yield each item's ID, word count, exposed positions, max distinct texts per n-gram and lowest matching doc ID."""
    texts = [
        (doc_id, text, f" {' '.join(tokenize_words(text))} ") for doc_id, text in rows
    ]
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        exposed_positions = set()
        max_doc_freq = 0
        doc_ids = set()
        for i in range(max(len(words) - window + 1, bool(words))):
            passage = f" {' '.join(words[i : i + window])} "
            if matching_docs := [
                (doc_id, text)
                for doc_id, text, normalized in texts
                if passage in normalized
            ]:
                exposed_positions.update(range(i, min(i + window, len(words))))
                max_doc_freq = max(
                    max_doc_freq, len({text for _, text in matching_docs})
                )
                doc_ids.update(doc_id for doc_id, _ in matching_docs)
        yield item_id, len(words), frozenset(exposed_positions), max_doc_freq, min(
            doc_ids - {None}, default=None
        )


def collect_reported_matches(report_df):
    for row in report_df.collect():
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in zip(row.word_spans, row.word_spans[1:])
        )
        matched_positions = frozenset(
            pos for span in row.word_spans for pos in range(*span)
        )
        yield row.doc_id, row.n_words, matched_positions, tuple(row.item_ids)


@given(letters, letters, letters, st.integers(1, 12))
def test_window_fingerprint_is_independent_of_context(prefix, shared, suffix, length):
    def get_fingerprints_by_window(*texts):
        winnowed = winnow(
            TokenizedTexts.of(pa.array([" ".join(text) for text in texts])), length
        )
        return {
            i: fingerprint
            for fingerprint, first, last in winnowed.T.tolist()
            for i in range(first, last + 1)
        }

    standalone = get_fingerprints_by_window(shared)
    in_context = get_fingerprints_by_window(suffix, prefix + shared + suffix)
    assert list(standalone) == list(range(len(shared) - length + 1))
    assert all(
        in_context[len(suffix + prefix) + i] == fingerprint
        for i, fingerprint in standalone.items()
    )


def test_fingerprint_density_is_two_sevenths():
    assert winnow(TokenizedTexts.of(pa.array([generate_text(1, 20_000)])), 10).shape[
        1
    ] == pytest.approx(20_000 * 2 / 7, rel=0.03)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    fingerprints_df = spark.range(5000).selectExpr("xxhash64(id) AS fingerprint")
    bloom_filter = BloomFilter.of(fingerprints_df, 5000)
    assert bloom_filter.lets_through(
        fingerprints_df.toArrow()["fingerprint"].to_numpy()
    ).all()
    assert (
        bloom_filter.lets_through(
            np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
        ).mean()
        < 0.001
    )


def test_query_matches_sql_and_brute_force_on_samples_and_edge_cases(
    spark, data_dir, tmp_path
):
    long_text = dict(EDGE_CASE_DOCUMENTS)[9013].split()
    items = [
        tuple(row.values())
        for row in pq.read_table(data_dir / "sf0.001/benchmark.parquet").to_pylist()
    ]
    items += [
        (1000, None),
        (1001, "?!"),
        (1002, "ONE"),
        (1003, "la " * 30),
        (None, generate_text(9009, 12)),
    ]
    items += [
        (200, "It's 3,14"),
        (1004, " ".join(long_text[-15:])),
        (1004, "É é ß"),
        (1002, "ONE"),
    ]
    rows = [*load_sample_documents(data_dir / "sf0.001"), *EDGE_CASE_DOCUMENTS]
    input_dir = write_documents_table(tmp_path, rows)
    pq.write_table(
        create_df(spark, ITEMS_SCHEMA, items).toArrow(), tmp_path / "benchmark.parquet"
    )

    result_df = queries.benchmark_decontamination(spark, input_dir)
    assert to_multiset(result_df) == to_multiset(
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(positions),
        )
        for doc_id, n_words, positions, ids in brute_force_contamination(rows, items)
    )
    assert_same_rows(result_df, run_sql(input_dir, BENCHMARK_DECONTAMINATION))


@pytest.mark.usefixtures("as_if_large")
def test_saturated_bloom_filter_and_hash_ties_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "MAX_SIEVE_CELLS", 1)
    rng = np.random.default_rng(0)
    rows = [
        (n, " ".join(rng.choice(list("abc"), rng.integers(0, 80)))) for n in range(200)
    ]
    items = [
        (n, "-".join(rng.choice(list("abc"), rng.integers(4, 16)))) for n in range(40)
    ]
    rows += rows[:1] * 100
    result_df = find_contamination(
        documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items), window=7
    )
    assert to_multiset(collect_reported_matches(result_df)) == to_multiset(
        brute_force_contamination(rows, items, window=7)
    )


@pytest.mark.usefixtures("as_if_large")
def test_prefix_shared_by_all_items_and_documents_causes_no_join_explosion(spark):
    prefix = generate_text(1, 9)
    items = [(n, f"{prefix} q{n} {generate_text(1000 + n, 5)}") for n in range(500)]
    rows = [(n, f"{prefix} d{n} {generate_text(2000 + n, 5)}") for n in range(500)] + [
        (500, items[7][1])
    ]
    with track_rows_shuffled(spark) as shuffle_rows:
        result_df = find_contamination(
            documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items)
        )
    assert (
        to_multiset(collect_reported_matches(result_df))
        == to_multiset(brute_force_contamination(rows, items))
        and max(shuffle_rows) < 10 * 1000
    )


@pytest.mark.usefixtures("as_if_large")
def test_shuffle_scales_linearly_when_all_items_and_documents_share_an_instruction(
    spark,
):
    def measure_shuffle_bytes(size):
        instruction = generate_text(1, 20)
        items = [
            (7919 * n, f"{instruction} q{n} {generate_text(10_000 + n, 3)}")
            for n in range(size)
        ]
        rows = [(n, f"{instruction} d{n}") for n in range(size)] + [(size, items[7][1])]
        with track_bytes_shuffled(spark) as shuffle_bytes:
            result_df = find_contamination(
                documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items)
            )
        assert to_multiset(collect_reported_matches(result_df)) == to_multiset(
            brute_force_contamination(rows, items)
        )
        return sum(shuffle_bytes)

    assert measure_shuffle_bytes(1200) <= 2.3 * measure_shuffle_bytes(600)


def test_removes_contaminated_spans_and_preserves_other_columns(spark):
    item = generate_text(1, 30).split()
    texts = {
        1: f"Café: «x» {', '.join(item[:10])}!\nrest",
        2: " ".join(item[:9]),
        3: None,
        4: " ".join(item[5:]),
    }
    docs_df = with_clashing_columns(documents(spark, texts.items()))
    benchmark_df = with_clashing_columns(
        create_df(spark, "item_id string, text string", [("quiz/1", " ".join(item))])
    )
    actual = remove_contamination(docs_df, benchmark_df).collect()
    assert {row.doc_id: row.text for row in actual} == texts | {
        1: "Café: «x» rest",
        4: "",
    }
    assert {(row.spans, row["a.b"]) for row in actual} == {("spans", "a.b")}
    report = find_contamination(docs_df, benchmark_df).filter("doc_id = 4").first()
    assert report == (4, 25, [(0, 25)], [(0, len(texts[4].encode()))], ["quiz/1"])


@pytest.mark.usefixtures("without_broadcasts")
def test_removes_matches_created_by_earlier_removals(spark):
    items = [
        (1, "open shut"),
        (2, "what is two and two four"),
        (3, "think step by step"),
    ]
    texts = {
        1: "É: What is two and two? Think step by step. Four! Ünd so on",
        2: "keep open open open shut shut shut this, open shut; and this",
        3: f"lost {'open ' * 50}{'shut ' * 50}too",
        4: "open and shut",
        None: "ß open open shut shut",
    }
    rows = [*texts.items(), *[(1, texts[1])] * 40, (1, "open shut"), (5, None)]
    benchmark_df = create_df(spark, ITEMS_SCHEMA, items)
    actual = remove_contamination(
        with_clashing_columns(documents(spark, rows)), benchmark_df
    ).collect()
    expected = [(1, "É: Ünd so on")] * 41 + [
        (2, "keep this, and this"),
        (3, ""),
        (4, texts[4]),
        (None, "ß "),
    ]
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        [*expected, (1, ""), (5, None)]
    )
    assert not any(
        positions
        for _, _, positions, _ in brute_force_contamination(
            (row[:2] for row in actual), items
        )
    )
    assert [row.removed for row in actual if row.doc_id == 2] == [[(5, 35), (41, 52)]]
    assert remove_contamination(documents(spark, []), benchmark_df).count() == 0


@pytest.mark.usefixtures("as_if_large")
def test_exposed_items_match_brute_force_without_join_explosion(spark):
    instruction = generate_text(1, 11)
    question = generate_text(2, 40).split()
    items = [(n, f"{instruction} q{n}") for n in range(300)] + [
        (300, " ".join(question))
    ] * 50
    items += [
        (301, None),
        (302, "?!"),
        (303, "ONE"),
        (303, "la " * 30),
        (None, generate_text(9012, 12)),
        (304, generate_text(3, 20)),
    ]
    rows = [(n, f"d{n} {instruction}") for n in range(300)] + EDGE_CASE_DOCUMENTS
    rows += [
        (400 + n, " ".join(question[start : start + 10]))
        for n, start in enumerate((30, 0, 0, 7))
    ]
    with track_rows_shuffled(spark) as shuffle_rows:
        input_dfs = map(
            with_clashing_columns,
            (documents(spark, rows), create_df(spark, ITEMS_SCHEMA, items)),
        )
        actual = find_exposed_items(*input_dfs).collect()
    assert to_multiset(brute_force_exposure(rows, items)) == to_multiset(
        (
            *row[:2],
            frozenset(pos for span in row.word_spans for pos in range(*span)),
            *row[4:],
        )
        for row in actual
    )
    assert max(shuffle_rows) < 10 * len(rows + items)
    text = " ".join(question).encode()
    spans = next(row.byte_spans for row in actual if row.item_id == 300)
    assert [text[start:end].decode().split() for start, end in spans] == [
        question[:17],
        question[30:],
    ]


def test_find_exposed_items_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = create_df(spark, "item_id string, text string", [("quiz/1", "a")])
    assert find_exposed_items(docs_df.limit(0), items_df).collect() == [
        ("quiz/1", 1, [], [], 0, None)
    ]
    assert find_exposed_items(docs_df, items_df.limit(0)).count() == 0


def test_find_contamination_handles_empty_inputs_and_rejects_zero_window(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = create_df(spark, ITEMS_SCHEMA, [(1, "a")])
    assert find_contamination(docs_df, items_df.limit(0)).collect() == [
        (1, 2, [], [], [])
    ]
    assert find_contamination(docs_df.limit(0), items_df).count() == 0
    with pytest.raises(ValueError, match="window"):
        find_contamination(docs_df, items_df, window=0)
