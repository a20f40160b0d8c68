"""Tests for the corpus pipeline on synthetic documents, and for every query on empty tables."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallygrid.llm import queries
from tallygrid.storage.scratch import materialize
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    write_documents_table,
    generate_text,
    with_clashing_columns,
)

PASSAGE = generate_text(1, 60)
PLANTED_DOCUMENTS = [
    (1, f"{PASSAGE} {generate_text(2, 200)}"),
    (2, replace_words(f"{PASSAGE} {generate_text(2, 200)}", 100)),
    (3, f"{generate_text(3, 100)} {PASSAGE} {generate_text(4, 100)}"),
    (4, PASSAGE),
    (5, generate_text(5, 80).replace(" ", "## ")),
    (6, generate_text(6, 3000)),
]


def test_each_stage_consumes_previous_output_and_preserves_schema(spark, tmp_path):
    input_dir = write_documents_table(tmp_path, PLANTED_DOCUMENTS + EDGE_CASE_DOCUMENTS)
    docs_df = input_df = with_clashing_columns(
        queries.table(spark, input_dir, "documents")
    )
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    edge_case_ids = [2**62, 9009, 9010, 9010, None, 9013]
    for (_, stage), expected_ids in zip(
        cleaning_stages, ([1, 2, 3, 4, 6, 9009], [1, 3, 4, 6], [1, 3, 6]), strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir), "stage")
        assert docs_df.dtypes == input_df.dtypes
        assert to_multiset(docs_df.select("doc_id", "removed", "kept")) == to_multiset(
            (n, "removed", "kept") for n in expected_ids + edge_case_ids
        )
    expected_text = f"{generate_text(3, 100)} {generate_text(4, 100)}"
    assert docs_df.filter("doc_id = 3").select("text", "n_chars").collect() == [
        (expected_text, len(expected_text))
    ]
    assert to_multiset(
        packing_stage(spark, docs_df, input_dir).filter("piece = 0").select("doc_id")
    ) == to_multiset(docs_df.select("doc_id"))


def test_pipeline_packs_cleaned_documents(spark, tmp_path_factory):
    packed_df = corpus_pipeline.run(
        spark, write_documents_table(tmp_path_factory.mktemp("raw"), PLANTED_DOCUMENTS)
    )
    cleaned_rows = [
        PLANTED_DOCUMENTS[0],
        (3, f"{generate_text(3, 100)} {generate_text(4, 100)}"),
        PLANTED_DOCUMENTS[5],
    ]
    assert to_multiset(packed_df) == to_multiset(
        queries.best_fit_packing(
            spark, write_documents_table(tmp_path_factory.mktemp("clean"), cleaned_rows)
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.best_fit_packing,
        queries.lm_scoring,
        queries.suffix_array_dedup,
        queries.bpe_round_trip,
        queries.approximate_neighbours,
        queries.balanced_shards,
        queries.chat_perspectives,
        queries.minhash_dedup,
        queries.quality_rules,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, data_dir, tmp_path, query):
    for name in ("documents.parquet", "embeddings.parquet", "conversations.parquet"):
        pq.write_table(
            pq.read_schema(data_dir / "sf0.001" / name).empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []
