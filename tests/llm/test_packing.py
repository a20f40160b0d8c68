"""Test tokenised pieces against the tokenizers library, and packing against capacity limits and a naive best-fit."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallygrid.llm import packing, queries
from tallygrid.llm.packing import (
    ID_TYPE,
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    tokenise_and_split,
    pack_sequences,
)
from tallygrid.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    write_documents_table,
    load_sample_documents,
    with_clashing_columns,
)


def expected_pieces(rows):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        bounds = sorted({0, *range(len(ids), 0, -2048)})
        for piece, (start, stop) in enumerate(pairwise(bounds)):
            yield doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])


def sequence_lengths(packed_rows):
    """Return the piece lengths for each sequence, asserting that the pieces are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length or 0)
    return list(sequences.values())


def test_query_packs_each_token_once_into_nearly_full_sequences(
    spark, data_dir, tmp_path
):
    boundary_cases = [
        (5000, " a" * 2047),
        (5001, " a" * 2048),
        (5002, "\n" * 1_100_000 + "end\u088f's"),
    ]
    rows = [
        *load_sample_documents(data_dir / "sf0.001"),
        *EDGE_CASE_DOCUMENTS,
        *boundary_cases,
    ]
    packed_rows = queries.best_fit_packing(
        spark, write_documents_table(tmp_path, rows)
    ).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        expected_pieces(rows)
    )
    sizes = list(map(sum, sequence_lengths(packed_rows)))
    assert max(sizes) <= 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1


@given(
    st.lists(st.integers(0, 8), max_size=40),
    st.tuples(*[st.sampled_from([0.0, 1.0, 4.0])] * 3),
)
def test_best_fit_selects_feasible_sequence_with_least_weighted_residual_capacity(
    lengths, weights
):
    limits, loads, expected = np.array([16, 4, 64]), [], []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        residuals = {
            n: 1 - (load + demand) / limits
            for n, load in enumerate(loads)
            if all(load + demand <= limits)
        }
        sequence_id = min(
            residuals,
            key=lambda n: np.dot(weights, residuals[n] ** 2),
            default=len(loads),
        )
        loads += [np.zeros(3)] * (sequence_id == len(loads))
        expected.append((sequence_id, loads[sequence_id][0]))
        loads[sequence_id] = loads[sequence_id] + demand
    assert (
        list(
            zip(
                *best_fit(
                    np.array(lengths, np.int64), SequenceCapacity(16, 4, 64, weights)
                )
            )
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_batched_packing_respects_limits_with_duplicate_rows_and_clashing_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_LOT", 100)
    rows = (
        [(n, 0, 1 + n * 7 % 40) for n in range(400)]
        + [(None, 0, 9)] * 200
        + [(1, None, None)]
    )
    pieces_df = with_clashing_columns(
        create_df(spark, "doc_id bigint, piece int, length bigint", rows)
    )
    packed_rows = pack_sequences(
        pieces_df, SequenceCapacity(tokens=64, documents=4, attention=1700)
    ).collect()
    assert to_multiset(row[:3] for row in packed_rows) == to_multiset(rows) and {
        row.lot for row in packed_rows
    } == {"lot"}
    for lengths in sequence_lengths(packed_rows):
        assert (
            sum(lengths) <= 64
            and len(lengths) <= 4
            and sum(n * n for n in lengths) <= 1700
        )
    assert len({row.sequence_id % 7 for row in packed_rows if row.doc_id is None}) > 1


def test_packing_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_LOT", 100)
    pieces_df = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 9 * 200 AS length"
    )
    assert to_multiset(pack_sequences(pieces_df)) == to_multiset(
        pack_sequences(pieces_df.repartition(3))
    )


def test_assembled_sequences_keep_documents_intact(spark):
    vocabulary = Vocabulary({bytes([n]): n for n in range(256)})
    texts = ["abcde", "fg", None, "hijk", "l"]
    pieces_df = tokenise_and_split(
        with_clashing_columns(documents(spark, enumerate(texts))),
        vocabulary,
        ord("|"),
        8,
    )
    actual = {}
    for sequence in assemble_sequences(
        pack_sequences(pieces_df, SequenceCapacity(tokens=8))
    ).collect():
        text, bounds = sequence.ids.decode("utf-32-le"), pairwise(
            accumulate(sequence.lengths, initial=0)
        )
        actual |= {
            doc_id: text[start:stop]
            for doc_id, (start, stop) in zip(sequence.doc_ids, bounds)
        }
    assert actual == {n: f"{text or ''}|" for n, text in enumerate(texts)}


def test_rejects_oversized_piece_and_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="0 to 10 tokens"):
        best_fit(np.array([11]), SequenceCapacity(tokens=64, attention=100))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_file(get_tokenizer_path("word_bpe_49k.json"))
