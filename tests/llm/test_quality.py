"""Tests for quality rules against SQL and Python references, and on synthetic texts that each fail one rule."""

from collections import Counter

import pytest

from tallygrid.llm import queries
from tallygrid.llm.quality import QualityRule, assess_quality, drop_low_quality
from tallygrid.llm.queries_sql import QUALITY_RULES
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    write_documents_table,
    generate_text,
    load_sample_documents,
    with_clashing_columns,
)

TEXT_BY_FAILED_RULE = {
    "": generate_text(1, 50),
    "length": generate_text(1, 49),
    "word_length": f"{generate_text(2, 60)} {'x' * 400}",
    "symbols": f"{generate_text(3, 60)} a#*$%&|<>",
    "stop_words": generate_text(4, 60).replace(" ", "s "),
    "letters": " ".join([generate_text(5, 60), *map(str, range(1000, 1020))]),
    "repeated_words": " ".join(
        [generate_text(6, 20), generate_text(7, 39), generate_text(6, 20)]
    ),
    "repeated_lines": generate_text(8, 90) + "\nmenu\n \n" * 4,
    "bullets": "\n".join(f"•{generate_text(seed, 12)}" for seed in range(10, 16)),
    "ellipses": "\n".join(f"{generate_text(seed, 12)}... " for seed in range(20, 26)),
}


def expected_quality_metrics(doc_id, text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_chars, n_symbols = len(b"".join(words).decode()), sum(
        map(data.count, b"#*$%&|<>")
    )
    has_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        has_failed,
    )


def test_metrics_and_rule_results_match_sql_and_python_references(
    spark, data_dir, tmp_path
):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c a b c",
        "a b A a b a",
        "a b a b a x",
        "a\r\na\na\n\n\n",
    ]
    rows = [
        *load_sample_documents(data_dir / "sf0.001"),
        *EDGE_CASE_DOCUMENTS,
        *enumerate([*TEXT_BY_FAILED_RULE.values(), *repetitive_texts], 5000),
    ]
    input_dir = write_documents_table(tmp_path, rows)
    result_df = queries.quality_rules(spark, input_dir)
    assert_same_rows(result_df, run_sql(input_dir, QUALITY_RULES))
    assert to_multiset(result_df.drop("kept", "failed_rules")) == to_multiset(
        expected_quality_metrics(*row) for row in rows
    )


def test_reports_each_failed_rule_in_isolation(spark):
    result = assess_quality(
        documents(spark, enumerate(TEXT_BY_FAILED_RULE.values()))
    ).collect()
    assert {row.text: ",".join(row.failed_rules) for row in result} == {
        text: name for name, text in TEXT_BY_FAILED_RULE.items()
    }


def test_supports_custom_rules(spark):
    docs_df = documents(spark, enumerate(["ja ja nee", "nee nee ja", None]))
    rules = [QualityRule("agreeable", "n_stop_words", per="n_words", at_least=0.5)]
    assert [
        row.doc_id for row in drop_low_quality(docs_df, rules, {"ja"}).collect()
    ] == [0]
    assert drop_low_quality(docs_df, []).count() == 3
    with pytest.raises(ValueError, match="unknown counts"):
        QualityRule("typo", "n_wrods")


def test_filter_tokenizes_once_without_python_udfs_or_shuffle(spark, data_dir, capsys):
    drop_low_quality(
        queries.table(spark, str(data_dir / "sf0.001"), "documents")
    ).explain()
    plan = capsys.readouterr().out
    # Expect one regex extraction each for words, symbols and words containing a letter.
    assert plan.count("regexp_extract_all(coalesce(text") == 3
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_clashing_columns_are_preserved_by_filter_and_overwritten_by_metrics(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(1, generate_text(1, 60)), (2, None)])
    )
    assert drop_low_quality(docs_df).collect() == docs_df.filter("doc_id = 1").collect()
    assert assess_quality(docs_df).select("n_words", "kept", "row").collect() == [
        (60, True, "row"),
        (0, False, "row"),
    ]
