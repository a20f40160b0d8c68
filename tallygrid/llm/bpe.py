"""Byte-level BPE encoding and decoding. Long documents are encoded in overlapping chunks."""

from __future__ import annotations

import base64
import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.arrays import steps
from tallygrid.llm.merging import PreTokenEncoder
from tallygrid.llm.rows import text_or_empty
from tallygrid.llm.splitting import mask_unknown_characters, pre_tokenise
from tallygrid.llm.vocabulary import Vocabulary

# A task encodes about this many pre-tokens at a time.
PRE_TOKENS_PER_BATCH = 2**20

# A document's id and its pre-tokens.
_DocumentPreTokens = tuple[int | None, pa.Array]

# A chunk boundary may truncate the last pre-token and change the one before it, as in "we'l|l".
_UNSTABLE_PRE_TOKENS = 2


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Tokenise each document, returning its ``doc_id`` and an array of token ``ids``.

    Texts longer than ``chunk_chars`` are split into overlapping chunks and pre-tokenised in separate
    tasks. Chunks are merged where their pre-token boundaries align, so the ids match those of the
    unsplit text regardless of chunk size. Shorter texts are not shuffled.

    Null or empty text produces no ids. Invalid UTF-8 is replaced with U+FFFD, and there are no special
    tokens. Each input row produces one output row, even duplicates and rows with a null id. Other
    columns are ignored.
    """
    if not 0 <= overlap_chars <= chunk_chars or chunk_chars < 1:
        raise ValueError("a chunk must not be empty, nor shorter than the overlap")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    is_long = F.length("text") > chunk_chars
    pattern = regex.compile(vocabulary.pattern)

    @F.arrow_udf("array<int>")
    def compute_pre_token_lengths(chunks: pa.Array) -> pa.Array:
        lengths = [
            np.fromiter(map(len, pre_tokenise(pattern, chunk.as_py())), np.int32)
            for chunk in chunks
        ]
        return pa.array(lengths, pa.list_(pa.int32()))

    def encode_rows(
        df: DataFrame, read_pieces: Callable[..., Iterator[_DocumentPreTokens]]
    ) -> DataFrame:
        kernel = partial(
            _encode,
            read_pieces=partial(read_pieces, pattern=pattern),
            vocabulary=vocabulary,
        )
        return df.mapInArrow(kernel, "doc_id bigint, ids array<int>")

    chunks = (
        _split_into_chunks(texts.filter(is_long), chunk_chars, overlap_chars)
        .withColumn("lengths", compute_pre_token_lengths("chunk"))
        .repartition("document")
        .sortWithinPartitions("document", "index")
    )
    return encode_rows(texts.filter(~is_long), _pre_tokenise_documents).union(
        encode_rows(chunks, partial(_pre_tokenise_from_chunks, stride=chunk_chars))
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids into their concatenated raw bytes, which may not be valid UTF-8.

    Null and out-of-vocabulary ids are skipped. A null array decodes to null.
    """
    return _ids_to_bytes(ids, vocabulary.tokens())


def as_little_endian(ids: Column, vocabulary: Vocabulary) -> Column:
    """Pack token ids into one binary value as little-endian uint32, the format training data loaders read."""
    return _ids_to_bytes(
        ids,
        [
            token_id.to_bytes(4, "little")
            for token_id in range(len(vocabulary.tokens()))
        ],
    )


def merge_chunk_pre_tokens(
    chunks: list[str], lengths: Iterable[list[int]], stride: int, pattern: regex.Pattern
) -> Iterator[list[str]]:
    """Reconstruct a text's pre-tokens from the pre-token ``lengths`` of chunks that start ``stride`` apart.

    A pattern match depends only on its start position, so once a full-text boundary aligns with one in the
    next chunk, that chunk's later boundaries are also correct. If the overlap is too short for this, such as
    inside a very long word, matching resumes from the last confirmed boundary until the two align.
    """
    text = "".join(chunk[:stride] for chunk in chunks)
    masked_text = mask_unknown_characters(text)
    last_offset = 0
    for index, pre_token_lengths in enumerate(lengths):
        chunk_offsets = list(accumulate(pre_token_lengths, initial=index * stride))
        if chunk_offsets[-1] < len(text):
            del chunk_offsets[-_UNSTABLE_PRE_TOKENS:]
        offsets = [last_offset]
        while (pos := bisect_left(chunk_offsets, offsets[-1])) < len(
            chunk_offsets
        ) and chunk_offsets[pos] != offsets[-1]:
            offsets.append(pattern.match(masked_text, offsets[-1]).end())
        offsets += chunk_offsets[pos + 1 :]
        last_offset = offsets[-1]
        yield [text[start:end] for start, end in pairwise(offsets)]


def _ids_to_bytes(ids: Column, bytes_by_id: Sequence[bytes]) -> Column:
    lookup_json = json.dumps(
        [base64.b64encode(token_bytes).decode() for token_bytes in bytes_by_id]
    )
    # array_join only accepts strings, but these casts preserve the bytes even if they are not valid UTF-8.
    lookup_table = F.from_json(F.lit(lookup_json), "array<binary>").cast(
        "array<string>"
    )
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(lookup_table, token_id)), ""
    ).cast("binary")


def _split_into_chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split each ``document`` into chunks shuffled across tasks. ``copies`` counts duplicates per input partition."""
    parts = F.col("parts")
    chunks = F.transform(
        parts,
        lambda part, i: F.concat_ws(
            "", part, F.left(F.get(parts, i + 1), F.lit(overlap))
        ),
    )
    return (
        texts.select(
            "doc_id",
            F.concat_ws(
                ":", F.spark_partition_id(), F.sha2("text", 256), "doc_id"
            ).alias("document"),
            F.regexp_extract_all("text", F.lit(f"(?s).{{1,{size}}}+"), 0).alias(
                "parts"
            ),
        )
        .select("doc_id", "document", F.posexplode(chunks).alias("index", "chunk"))
        .groupBy("doc_id", "document", "index", "chunk")
        .agg(F.count("*").alias("copies"))
    )


def _encode(
    batches: Iterator[pa.RecordBatch],
    read_pieces: Callable[..., Iterator[_DocumentPreTokens]],
    vocabulary: Vocabulary,
) -> Iterator[pa.RecordBatch]:
    encoder = PreTokenEncoder(vocabulary)
    for batch in _batch_pre_tokens(read_pieces(batches)):
        doc_ids, pre_tokens = zip(*batch)
        ids_per_pre_token = encoder.encode(pa.concat_arrays(pre_tokens))
        doc_offsets = ids_per_pre_token.offsets.take(
            list(accumulate(map(len, pre_tokens), initial=0))
        )
        ids = pa.ListArray.from_arrays(doc_offsets, ids_per_pre_token.values)
        yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "ids": ids})


def _batch_pre_tokens(
    documents: Iterator[_DocumentPreTokens],
) -> Iterator[list[_DocumentPreTokens]]:
    pending, batch_size = [], 0
    for doc_id, pre_tokens in documents:
        pending.append((doc_id, pre_tokens))
        batch_size += len(pre_tokens) + 1
        if batch_size >= PRE_TOKENS_PER_BATCH:
            yield pending
            pending, batch_size = [], 0
    if pending:
        yield pending


def _pre_tokenise_documents(
    batches: Iterator[pa.RecordBatch], pattern: regex.Pattern
) -> Iterator[_DocumentPreTokens]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            yield doc_id, pa.array(pre_tokenise(pattern, text.as_py()), pa.string())


def _pre_tokenise_from_chunks(
    batches: Iterator[pa.RecordBatch], pattern: regex.Pattern, stride: int
) -> Iterator[_DocumentPreTokens]:
    for _, group in groupby(_iter_chunk_rows(batches), itemgetter("document")):
        rows = list(group)
        pre_token_lists = merge_chunk_pre_tokens(
            [row["chunk"] for row in rows],
            (row["lengths"].tolist() for row in rows),
            stride,
            pattern,
        )
        pre_tokens = pa.concat_arrays(
            [
                pa.array(pre_token_list, pa.string())
                for pre_token_list in pre_token_lists
            ]
        )
        yield from repeat((rows[0]["doc_id"], pre_tokens), rows[0]["copies"])


def _iter_chunk_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in steps(batches, "chunk"):
        for row, lengths in zip(
            batch.drop_columns("lengths").to_pylist(), batch["lengths"]
        ):
            yield row | {"lengths": lengths.values.to_numpy()}
