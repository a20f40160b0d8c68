"""Tests that chunked BPE matches tiktoken and round-trips exactly."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallygrid.llm import bpe, queries
from tallygrid.llm.merging import PreTokenEncoder
from tallygrid.llm.splitting import pre_tokenise
from tallygrid.llm.vocabulary import GPT2_PATTERN, Vocabulary, get_tokenizer_path
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    write_documents_table,
    load_sample_documents,
    with_clashing_columns,
)

# Groups digits in threes, so a chunk starting inside a long number splits it differently from the adjacent chunk.
GROUPED_DIGITS_PATTERN = r"'ll|'s| ?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_ranks_file(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=GPT2_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return PreTokenEncoder(vocabulary)


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "pattern", [GPT2_PATTERN, GROUPED_DIGITS_PATTERN], ids=["gpt2", "grouped digits"]
)
@given(
    st.lists(
        st.sampled_from(
            [
                "'",
                "l",
                "ll",
                "s",
                " ",
                "   ",
                "\n",
                "1",
                "12345678",
                "!",
                "é",
                "wordword",
            ]
        )
    ),
    st.integers(1, 12),
    st.integers(0, 12),
)
def test_merged_chunk_pre_tokens_match_unchunked_pre_tokens(
    pattern, parts, stride, overlap
):
    text = "".join(parts)
    compiled = regex.compile(pattern)
    chunks = [
        text[start : start + stride + overlap] for start in range(0, len(text), stride)
    ]
    lengths = [list(map(len, compiled.findall(chunk))) for chunk in chunks]
    assert sum(
        bpe.merge_chunk_pre_tokens(chunks, lengths, stride, compiled), []
    ) == compiled.findall(text)


@given(
    st.lists(
        st.tuples(
            st.text("aehtnrsü日本", min_size=1, max_size=30),
            st.sampled_from([1, 1, 3, 40]),
        )
    )
)
def test_encoding_short_and_long_words_matches_tiktoken(
    encoder, expected_ids, word_repeats
):
    words = [word * repeats for word, repeats in word_repeats]
    assert encoder.encode(pa.array(words, pa.string())).to_pylist() == list(
        map(expected_ids, words)
    )


def test_pre_tokenisation_matches_tiktoken_for_all_assigned_characters(
    encoder, expected_ids
):
    characters = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(0x110000)))
    )
    # The apostrophe starts a contraction after a letter or number; otherwise it groups with the preceding character.
    text = "'s".join(characters)
    pre_tokens = pa.array(pre_tokenise(regex.compile(GPT2_PATTERN), text), pa.string())
    assert np.array_equal(encoder.encode(pre_tokens).flatten(), expected_ids(text))


def test_chunked_encoding_matches_tiktoken_for_new_unicode_letters(
    spark, vocabulary, expected_ids
):
    rows = [(repeats, "a\u088f's \U000323b0'll " * repeats) for repeats in (1, 2, 30)]
    encoded = bpe.encode(
        documents(spark, rows), vocabulary, chunk_chars=13, overlap_chars=0
    )
    assert dict(encoded.collect()) == {
        doc_id: expected_ids(text) for doc_id, text in rows
    }


def test_round_trip_query_matches_tiktoken_on_samples_and_edge_cases(
    spark, data_dir, tmp_path, expected_ids
):
    long_run_docs = [
        (5000, "x" * 70_000),
        (5001, " " * 70_000 + "end"),
        (5002, "a😀" * 40_000),
    ]
    rows = [
        *load_sample_documents(data_dir / "sf0.001"),
        *EDGE_CASE_DOCUMENTS,
        *long_run_docs,
    ]
    expected = [
        (doc_id, len(ids), digest(np.array(ids, "<u4")), digest((text or "").encode()))
        for doc_id, text in rows
        for ids in [expected_ids(text)]
    ]
    assert to_multiset(
        queries.bpe_round_trip(spark, write_documents_table(tmp_path, rows))
    ) == to_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_small_chunks_preserve_token_ids(spark, vocabulary, expected_ids):
    encoded = bpe.encode(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCUMENTS)), vocabulary, 23, 9
    )
    expected = [(doc_id, *expected_ids(text)) for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert to_multiset(
        (doc_id, *ids) for doc_id, ids in encoded.collect()
    ) == to_multiset(expected)


def test_decode_returns_raw_bytes_and_skips_unknown_ids(spark, vocabulary):
    df = create_df(
        spark,
        "ids array<int>",
        [([vocabulary.ranks[b"\xc3"], 10**6, -1, None],), (None,)],
    )
    assert df.select(bpe.decode(F.col("ids"), vocabulary)).collect() == [
        (b"\xc3",),
        (None,),
    ]
