"""Tests for compact windows against a full Cartesian tree, and for passage deduplication on synthetic cases."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallygrid.llm import passages, queries, region_search
from tallygrid.llm.arrays import odd_multipliers
from tallygrid.llm.compact_windows import find_wide_nodes
from tallygrid.llm.passage_check import PassageRule
from tallygrid.llm.passage_tiles import search_tiles
from tallygrid.llm.passages import remove_repeated_passages
from tallygrid.llm.region_search import search_regions
from tallygrid.llm.rows import SPANS_TYPE
from tallygrid.llm.stretches import find_stretches
from tallygrid.llm.words import TokenizedTexts
from tallygrid.storage.scratch import ScratchSpace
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


def cartesian_tree(values, left, right):
    """Yield (subtree start, node index, subtree end) for each node, in order."""
    if left <= right:
        root = min(range(left, right + 1), key=values.__getitem__)
        yield from cartesian_tree(values, left, root - 1)
        yield left, root, right
        yield from cartesian_tree(values, root + 1, right)


def brute_force_repeated_positions(rows, width):
    """Map each document ID to the word positions covered by ``width``-word n-grams seen in an earlier document."""
    seen, covered = set(), {}
    for doc_id, text in sorted(rows):
        words = words_of(text)
        ngram_hashes = [
            hash(tuple(words[start : start + width]))
            for start in range(len(words) - width + 1)
        ]
        covered[doc_id] = {
            start + offset
            for start, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen
            for offset in range(width)
        }
        seen.update(ngram_hashes)
    return covered


def get_covered_word_positions(text, spans):
    """Return the word positions covered by the given byte ranges."""
    data = text.encode()
    return {
        position
        for span in spans
        for position in range(*(len(data[:offset].split()) for offset in span))
    }


def brute_force_near_duplicate_positions(rows, rule, agreeing):
    """Map each document ID to the word positions in near duplicates with at least ``agreeing`` matching MinHashes."""
    seen, covered = [], {}
    for doc_id, text in sorted(rows):
        shingles, doc_windows, covered[doc_id] = (
            TokenizedTexts.of(pa.array([text])).shingles(rule.shingle_words),
            [],
            set(),
        )
        for start in range(len(shingles) - rule.words + 1):
            window = shingles[start : start + rule.shingles]
            shingle_set = set(window.tolist())
            signature = (window[:, None] * odd_multipliers(rule.n_hashes)).min(axis=0)
            doc_windows.append((shingle_set, signature))
            for other_set, other_signature in seen:
                n_common = len(shingle_set & other_set)
                is_similar = (
                    n_common / (len(shingle_set) + len(other_set) - n_common)
                    >= rule.similarity
                )
                if is_similar and sum(signature == other_signature) >= agreeing:
                    common_positions = [
                        start + offset
                        for offset, shingle in enumerate(window.tolist())
                        if shingle in other_set
                    ]
                    covered[doc_id].update(
                        range(
                            common_positions[0],
                            common_positions[-1] + rule.shingle_words,
                        )
                    )
        seen += doc_windows
    return covered


@given(st.lists(st.integers(1, 10**6), unique=True, max_size=80), st.integers(1, 12))
def test_wide_nodes_match_top_of_cartesian_tree(values, width):
    nodes = find_wide_nodes(np.array(values, np.uint64) << np.uint64(32), width)
    expected = [
        node
        for node in cartesian_tree(values, 0, len(values) - 1)
        if node[2] - node[0] + 1 >= width
    ]
    assert list(zip(nodes.left, nodes.first, nodes.right)) == expected


def test_periodic_text_yields_few_windows_of_bounded_length():
    nodes = find_wide_nodes(
        np.tile(np.array([5, 3, 9], np.uint64) << np.uint64(32), 1000), 30
    )
    assert (
        nodes.first.tolist() == list(range(1, 3000, 30))
        and max(nodes.last - nodes.first) < 30
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 3), st.booleans()), min_size=1
    ),
    st.integers(1, 3),
    st.integers(1, 9),
)
def test_find_stretches_applies_overlap_threshold_regardless_of_batch_size(
    windows, depth, batch_size
):
    rows = [
        {
            "doc": doc,
            "variant": 0,
            "first_start": 100 * position,
            "last_start": 100 * position + 5,
            "is_inherited": is_inherited,
        }
        for doc, position, is_inherited in sorted(windows)
    ]
    batches = find_stretches(pa.Table.from_pylist(rows).to_batches(batch_size), depth)
    result = pa.Table.from_batches(batches).to_pylist()
    for kind, kind_rows in {
        "shared": rows,
        "inherited": [row for row in rows if row["is_inherited"]],
    }.items():
        ranges = [
            (row["doc"], row["first_start"], row["last_start"] + 1) for row in kind_rows
        ]
        expected = sorted({span for span in ranges if ranges.count(span) >= depth})
        assert [
            (row["doc"], *stretch.values()) for row in result for stretch in row[kind]
        ] == expected


def test_removes_duplicate_passages_from_later_documents_only(spark, tmp_path):
    exact_passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    near_passage = generate_text(3, 120)
    self_repeated = generate_text(4, 80)
    long_doc_excerpt = " ".join(dict(EDGE_CASE_DOCUMENTS)[9013].split()[39_000:39_070])
    unchanged_rows = [
        (
            1,
            f"{generate_text(10, 30)} {exact_passage} {generate_text(11, 30)} {short_passage} {generate_text(12, 30)}",
        ),
        (2, near_passage),
        (3, f"{generate_text(13, 40)} {short_passage} {generate_text(14, 40)}"),
        (4, f"{self_repeated} {generate_text(15, 20)} {self_repeated}"),
        (5, replace_words(near_passage, *range(0, 120, 12))),
        *EDGE_CASE_DOCUMENTS,
    ]
    case_variant = exact_passage.replace("the", "THE")
    cases = {
        10_001: (
            f"{generate_text(16, 40)}\n{case_variant}\n{generate_text(17, 40)}",
            f"{generate_text(16, 40)}\n{generate_text(17, 40)}",
        ),
        10_002: (
            f"{replace_words(near_passage, 30, 85)} {generate_text(18, 9)}",
            generate_text(18, 9),
        ),
        10_003: (
            f"{exact_passage} {generate_text(19, 60)} {long_doc_excerpt}",
            f"{generate_text(19, 60)} ",
        ),
        10_004: (near_passage, ""),
        10_005: ("la " * 90, ""),
    }
    rows = unchanged_rows + [(doc_id, text) for doc_id, (text, _) in cases.items()]
    result = queries.substring_dedup(
        spark, write_documents_table(tmp_path, rows)
    ).collect()
    assert to_multiset(row[:2] for row in result if not row.has_repeats) == to_multiset(
        unchanged_rows
    )
    assert {
        row.doc_id: (row.text, row.n_removed) for row in result if row.has_repeats
    } == {
        doc_id: (expected_text, len(text.encode()) - len(expected_text.encode()))
        for doc_id, (text, expected_text) in cases.items()
    }


def test_removes_all_exact_duplicates_in_samples_and_preserves_unrelated_documents(
    spark, data_dir
):
    rows = load_sample_documents(data_dir / "sf0.01")
    texts = dict(rows)
    repeated = brute_force_repeated_positions(rows, 50)
    related = brute_force_repeated_positions(rows, 20)
    for row in queries.substring_dedup(spark, str(data_dir / "sf0.01")).collect():
        removed_positions = get_covered_word_positions(texts[row.doc_id], row.removed)
        assert repeated[row.doc_id] <= removed_positions
        assert len(removed_positions) <= 2 * len(related[row.doc_id])


def test_removes_duplicate_whose_minhashes_first_occur_in_shorter_quote(spark):
    passage = generate_text(1, 50)
    quote = passage.rsplit(" ", 1)[0]
    earlier_rows = [
        (1, f"{quote} {generate_text(2, 1)}"),
        (2, f"{generate_text(3, 20)} {passage}"),
    ]
    result_df = remove_repeated_passages(
        documents(spark, [*earlier_rows, (3, f"{passage} {generate_text(4, 20)}")])
    )
    assert to_multiset(result_df.drop("removed")) == to_multiset(
        [*earlier_rows, (3, generate_text(4, 20))]
    )


def test_removes_near_duplicate_whose_shingles_first_occur_in_unrelated_documents(
    spark,
):
    # The texts and the edit are synthetic.
    passage = generate_text(1, 70)
    quotes = [" ".join(passage.split()[start : start + 5]) for start in range(66)]
    earlier_rows = [
        (n, f"{generate_text(100 + n, 45)} x{n} {quote} y{n}")
        for n, quote in enumerate(quotes * 8)
    ]
    earlier_rows.append((1000, passage))
    near_duplicate = (1001, f"{replace_words(passage, 35)} \n{generate_text(2, 9)}")
    result_df = remove_repeated_passages(
        documents(spark, [*earlier_rows, near_duplicate])
    )
    assert to_multiset(result_df.drop("removed")) == to_multiset(
        [*earlier_rows, (1001, generate_text(2, 9))]
    )


@pytest.mark.usefixtures("as_if_large")
def test_detects_chained_near_duplicates_across_tiles(spark, monkeypatch):
    # Synthetic data: each text differs from the previous one by a single word.
    rule = PassageRule()
    texts = {0: generate_text(1, 60)}
    for n in range(1, 60):
        texts[n] = replace_words(texts[n - 1], (15, 30, 45)[n % 3], mark=n)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 2000)
    result = remove_repeated_passages(documents(spark, texts.items())).collect()
    expected = brute_force_near_duplicate_positions(texts.items(), rule, rule.agreeing)
    assert sum(len(positions) == 60 for positions in expected.values()) > 50
    assert {
        row.doc_id: get_covered_word_positions(texts[row.doc_id], row.removed)
        for row in result
    } == expected


@given(
    st.lists(
        st.lists(st.sampled_from("abcd"), min_size=8, max_size=24).map(" ".join),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([0.4, 0.6, 0.75, 1]),
    st.integers(0, 8),
)
def test_tile_search_matches_brute_force(texts, similarity, n_settled):
    rule = PassageRule(8, 2, similarity)
    settled_spans = [{"start": 0, "end": max(0, 2 * n_settled - 1)}]
    common_fields = {"tile": 0, "variant": 0, "start": 0, "settled": settled_spans}
    regions = [
        {"doc": n, "data": text.encode(), **common_fields}
        for n, text in enumerate(texts)
    ]
    result = search_tiles(pa.Table.from_pylist(regions[::-1]), rule).to_pylist()
    for n, positions in brute_force_near_duplicate_positions(
        enumerate(texts), rule, agreeing=0
    ).items():
        spans = [(row["start"], row["end"]) for row in result if row["doc"] == n]
        assert get_covered_word_positions(texts[n], spans) == positions - set(
            range(n_settled)
        )


@pytest.mark.usefixtures("as_if_large")
def test_exact_dedup_matches_brute_force_on_texts_built_from_common_phrases(spark):
    phrases = [generate_text(seed, 9 + seed) for seed in range(12)]
    rng = np.random.default_rng(0)
    texts = {
        n: " ".join(rng.permutation(phrases)[: rng.integers(2, 12)]) for n in range(400)
    }
    result = remove_repeated_passages(
        documents(spark, texts.items()), PassageRule(similarity=1)
    ).collect()
    expected = brute_force_repeated_positions(texts.items(), 50)
    assert sum(map(bool, expected.values())) > 100
    assert {
        row.doc_id: get_covered_word_positions(texts[row.doc_id], row.removed)
        for row in result
    } == expected


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_passage_shared_by_all_documents_with_linear_shuffle(spark):
    passage = generate_text(1, 60)
    rows = [
        (n, f"{passage} {generate_text(100 + n, 8)}")
        for n in [*range(600), *[0, 1] * 150]
    ]
    with track_rows_shuffled(spark) as rows_shuffled:
        result = remove_repeated_passages(
            with_clashing_columns(documents(spark, rows))
        ).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (n, generate_text(100 + n, 8) if n else text) for n, text in rows
    )
    assert {(row.candidates, row.Excerpt, row["a.b"]) for row in result} == {
        ("candidates", "Excerpt", "a.b")
    }
    assert max(rows_shuffled) < 40 * len(rows)


def test_region_search_matches_brute_force_on_large_group(spark, monkeypatch):
    monkeypatch.setattr(region_search, "FIRST_SOURCES", 2)
    rule = PassageRule(8, 2, 0.6)
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(list("abcdefghij"[: 2 + n % 9]), rng.integers(8, 24)))
        for n in range(90)
    ]
    regions = [
        (7, n, 0, 0, text.encode(), [(0, max(0, 2 * (n % 7) - 1))])
        for n, text in enumerate(texts)
    ]
    schema = f"group bigint, doc bigint, variant bigint, start int, data binary, settled {SPANS_TYPE}"
    with ScratchSpace(spark, "regions") as scratch:
        result = search_regions(
            create_df(spark, schema, regions), rule, 300, scratch
        ).collect()
    for n, positions in brute_force_near_duplicate_positions(
        enumerate(texts), rule, agreeing=0
    ).items():
        assert get_covered_word_positions(
            texts[n], [row[2:] for row in result if row.doc == n]
        ) == positions - set(range(n % 7))


def test_shuffle_bytes_scale_linearly_with_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_BYTES", 30_000)
    boilerplate = [generate_text(1, 35), generate_text(2, 47)]
    shuffle_totals = []
    for n_rows in (1000, 2000):
        rows = [
            (
                n,
                f"{generate_text(10 + n, 40)} a{n} {boilerplate[n % 2]} b{n} {generate_text(9000 + n, 40)}",
            )
            for n in range(n_rows)
        ]
        with track_bytes_shuffled(spark) as bytes_shuffled:
            assert to_multiset(
                remove_repeated_passages(documents(spark, rows)).drop("removed")
            ) == to_multiset(rows)
        shuffle_totals.append(sum(bytes_shuffled))
    assert shuffle_totals[1] <= 2.3 * shuffle_totals[0]


def test_long_texts_with_many_shared_phrases_shuffle_only_short_excerpts(
    spark, monkeypatch
):
    phrases = [generate_text(seed, 20) for seed in range(2000)]
    rows = [
        (n, " ".join(np.random.default_rng(n).permutation(phrases))) for n in (1, 2)
    ]
    max_lengths = []
    original_excerpts = passages._excerpts

    def excerpts_spy(candidates, strings):
        max_lengths.append(
            candidates.selectExpr("max(source_end - source_start)").first()[0]
        )
        return original_excerpts(candidates, strings)

    monkeypatch.setattr(passages, "_excerpts", excerpts_spy)
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows)).drop("removed")
    ) == to_multiset(rows)
    assert max_lengths[0] < 2 * passages.SECTION_BYTES


def test_passage_rule_rejects_invalid_parameters():
    with pytest.raises(ValueError, match="shingle"):
        PassageRule(words=4)
    with pytest.raises(ValueError, match="agreeing"):
        PassageRule(n_hashes=2, agreeing=3)
