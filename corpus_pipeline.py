"""Corpus pipeline: quality filtering, MinHash and substring deduplication, and sequence packing.

Each stage takes a SparkSession, the previous stage's output, and the table directory.
All stages except the last preserve the input columns. See each stage's underlying operator for
how it handles nulls, duplicate rows and other edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.llm.near_duplicates import drop_near_duplicates
from tallygrid.llm.passages import remove_repeated_passages
from tallygrid.llm.quality import drop_low_quality
from tallygrid.llm.queries import packing_layout, table
from tallygrid.llm.rows import ROW_COLUMN, unwrap_rows
from tallygrid.storage.scratch import ScratchSpace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Long texts are compared without truncation. Documents with null text or no words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, dropping documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Long texts are searched without truncation.
    """
    row_metadata = F.struct("*").withField("text", F.lit(""))
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", row_metadata.alias(ROW_COLUMN))
    )
    is_changed = F.size("removed") > 0
    columns = {"text": F.col("text")}
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        columns["n_chars"] = F.when(
            is_changed, F.length("text").cast(n_chars_type)
        ).otherwise(F.col(ROW_COLUMN)["n_chars"])
    return unwrap_rows(
        deduped_df.filter(~is_changed | F.col("text").rlike(r"\S")), **columns
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document chunk."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, materializing each result as Parquet."""
    docs = table(spark, sf_dir, "documents")
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in STAGES:
            docs, _ = scratch.advance(stage(spark, docs, sf_dir))
        scratch.keep_last()
    return docs
