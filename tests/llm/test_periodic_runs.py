"""Tests for periodic run detection against a brute-force search of all periods. The repetitive texts are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallygrid.llm.basic_factors import find_runs
from tallygrid.llm.periodic_runs import RunRule, collapse_periodic_runs
from tallygrid.llm.queries import periodic_run_report
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    load_sample_documents,
    with_clashing_columns,
)
from tests.llm.runs_by_hand import (
    brute_force_runs,
    expected_report_row,
    split_on_whitespace,
)

periodic_sequences = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.lists(st.tuples(inner, st.integers(1, 6)), max_size=3).map(
        lambda parts: [
            symbol for part, n_repeats in parts for symbol in part * n_repeats
        ][:2000]
    ),
)


def compute_runs(symbols, min_periods=4, min_words=6):
    starts, periods, lengths = find_runs(
        np.array(symbols, np.int32), min_periods, min_words
    ).tolist()
    return list(zip(starts, lengths, periods))


def fibonacci_word(length):
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word


@given(periodic_sequences, st.integers(2, 6), st.integers(1, 9))
def test_runs_match_brute_force_on_nested_repetitions(symbols, min_periods, min_words):
    assert compute_runs(symbols, min_periods, min_words) == brute_force_runs(
        symbols, min_periods, min_words
    )


@pytest.mark.parametrize("min_periods", [2, 3, 4])
def test_finds_all_short_patterns_repeated_exactly_min_periods_times(min_periods):
    for length in range(1, 11):
        for pattern in product((0, 1), repeat=length):
            symbols = [2, *pattern * min_periods, 3]
            assert compute_runs(symbols, min_periods, 1) == brute_force_runs(
                symbols, min_periods, 1
            )


def test_fibonacci_word_has_cubes_but_no_fourth_powers():
    word = fibonacci_word(3000)
    assert (
        compute_runs(word, 3) == brute_force_runs(word, 3) != []
        and compute_runs(word, 4) == []
    )


def test_finds_dense_squares_and_squares_with_periodic_halves():
    thue_morse = [n.bit_count() % 2 for n in range(1024)]
    interrupted_runs = [
        (pattern * 40 + pattern[:end]) * 2
        for pattern in ([0, 1], [0, 0, 1], [0, 1, 2, 1, 1])
        for end in (1, -1)
    ]
    random_words = np.random.default_rng(0).integers(2, size=(300, 60)).tolist()
    for word in (fibonacci_word(1000), thue_morse, *interrupted_runs, *random_words):
        assert compute_runs(word, 2, 1) == brute_force_runs(word, 2, 1) != []


def test_report_matches_brute_force_on_samples_and_edge_cases(spark, data_dir):
    synthetic_texts = [
        *(
            "a " * 5,
            "a " * 6,
            "a " * 3,
            "a " * 3,
            "a A " * 4,
            "a b " * 3 + "a",
            "x\ty\n\n" * 4 + "x",
        ),
        *(
            "a " * 8 + "b c " * 8,
            ("a " * 7 + "b ") * 7,
            f"{generate_text(1, 700)} " * 5 + generate_text(1, 300),
            " é  " * 9,
        ),
    ]
    rows = [
        *load_sample_documents(data_dir / "sf0.001"),
        *EDGE_CASE_DOCUMENTS,
        *enumerate(synthetic_texts, 5000),
    ]
    expected = [
        expected_report_row(doc_id, split_on_whitespace(text)) for doc_id, text in rows
    ]
    assert to_multiset(
        periodic_run_report(documents(spark, rows).coalesce(2))
    ) == to_multiset(expected)


def test_collapse_preserves_whitespace_and_other_columns(spark):
    texts = {
        1: "Hi,\n\nwe go on " + "and on " * 5 + "\tto the end.\n",
        2: None,
        3: "",
        4: " no  loop ",
    }
    docs_df = with_clashing_columns(documents(spark, texts.items())).selectExpr(
        "*", "1 AS runs"
    )
    result = {row.doc_id: row for row in collapse_periodic_runs(docs_df).collect()}
    assert {doc_id: row.text for doc_id, row in result.items()} == texts | {
        1: "Hi,\n\nwe go on and to the end.\n"
    }
    assert (result[1].runs, result[1].removed, result[2].runs) == (
        [(3, 11, 2)],
        [(18, 50)],
        [],
    )
    assert (result[1].data, result[1].row, result[1]["a.b"], result[1].notes) == (
        "data",
        "row",
        "a.b",
        {"key": None},
    )


def test_collapses_million_word_repetition_as_single_run_without_shuffle(spark, capsys):
    result_df = collapse_periodic_runs(
        documents(spark, [(1, "so it goes on " * 250_000)]), RunRule(min_periods=3)
    )
    assert result_df.select("text", "runs").collect() == [
        ("so it goes on ", [(0, 1_000_000, 4)])
    ]
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_collapses_consecutive_duplicate_paragraphs(spark):
    paragraph = f"{generate_text(1, 300)}.\n\n"
    docs_df = documents(
        spark,
        [
            (1, f"Title\n{paragraph * 2}End"),
            (2, paragraph),
            (3, paragraph),
            (4, "he had had it"),
        ],
    )
    result = (
        collapse_periodic_runs(docs_df.coalesce(1), RunRule(min_periods=2))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        f"Title\n{paragraph}End",
        paragraph,
        paragraph,
        "he had had it",
    ]
    assert [row.runs for row in result] == [[(1, 600, 300)], [], [], []]


def test_empty_input_returns_no_rows_and_single_period_is_rejected(spark):
    assert periodic_run_report(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="two periods"):
        RunRule(min_periods=1)
