"""Named queries that run each corpus operator with its production settings on a full table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygrid.functions.numeric import truncating_div
from tallygrid.llm import bpe
from tallygrid.llm.chat import render_per_participant
from tallygrid.llm.collocations import mine_collocations
from tallygrid.llm.decontamination import find_contamination
from tallygrid.llm.exact_repeats import remove_exact_repeats
from tallygrid.llm.language_model import score_documents
from tallygrid.llm.near_duplicates import find_near_duplicates
from tallygrid.llm.neighbours import nearest_neighbours
from tallygrid.llm.packing import SequenceCapacity, tokenise_and_split, pack_sequences
from tallygrid.llm.passages import remove_repeated_passages
from tallygrid.llm.periodic_runs import collapse_periodic_runs, most_repetitive_run
from tallygrid.llm.quality import assess_quality
from tallygrid.llm.rows import span_bytes, text_bytes, text_or_empty
from tallygrid.llm.sharding import assign_shards
from tallygrid.llm.vocabulary import Vocabulary, get_tokenizer_path
from tallygrid.storage.scratch import materialize
from tallygrid.storage.tables import load_table

# Per-record overhead in a shard: an 8-byte id and an 8-byte length.
RECORD_HEADER_BYTES = 16


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return load_table(spark, f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that have a near duplicate in an earlier document."""
    removed_spans = F.col("removed")
    return remove_repeated_passages(_texts(spark, folder)).select(
        "doc_id",
        "text",
        (F.size(removed_spans) > 0).alias("has_repeats"),
        F.size(removed_spans).cast("bigint").alias("n_spans"),
        span_bytes(removed_spans).alias("n_removed"),
        removed_spans,
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return each chunk's position."""
    return packing_layout(_texts(spark, folder))


def packing_layout(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack the documents' GPT-2 tokens into sequences, replacing each chunk's token ids with a checksum."""
    vocabulary = Vocabulary.from_tokenizer_file(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_folder)
    )
    capacity = SequenceCapacity(tokens=2048)
    chunks = tokenise_and_split(
        documents, vocabulary, end_id=0, length=capacity.longest_piece
    )
    return pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on six of seven folds."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_documents(_texts(spark, folder), held_out=fold == 2, order=3)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each text is covered by duplicate 400-byte substrings, with a hash of the remainder."""
    return remove_exact_repeats(_texts(spark, folder), window=400).select(
        "doc_id",
        F.octet_length(text_bytes()).cast("bigint").alias("n_bytes"),
        span_bytes(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.size("removed") > 0).alias("has_repeats"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode each text with multilingual BPE and return hashes of the token ids and the decoded bytes."""
    vocabulary = Vocabulary.from_ranks_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_folder)
    )
    ids = F.col("ids")
    return bpe.encode(_texts(spark, folder), vocabulary).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(bpe.as_little_endian(ids, vocabulary), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 10 approximate nearest neighbours of each one whose id is divisible by 100."""
    embeddings = table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 100 == 0), embeddings, k=10
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    records = _texts(spark, folder).select(
        "doc_id",
        (F.octet_length(text_bytes()).cast("bigint") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )
    assignments = assign_shards(
        materialize(records, "records"), F.col("size"), F.col("text_hash"), n_shards=40
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as ChatML once per participant, with the spans to train on."""
    return render_per_participant(table(spark, folder, "conversations"))


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.75."""
    return find_near_duplicates(_texts(spark, folder))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and rule results; ``base_failed`` flags short or repetitive text."""
    base_failed = F.arrays_overlap("failed_rules", F.lit(["length", "repeated_words"]))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(_texts(spark, folder)).select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and hash of the matching items."""
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        _texts(spark, folder), table(spark, folder, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        span_bytes(F.col("word_spans")).alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("word_spans") > 0).alias("contaminated"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` the counts of its parts, and ``n`` the language's total word count.
    """
    collocations = mine_collocations(table(spark, folder, "documents"), top=2000)
    column_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "n_words": "n",
    }
    return collocations.withColumn(
        "rank", F.col("rank").cast("bigint")
    ).withColumnsRenamed(column_aliases)


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's run count and most repetitive run, with hashes of all runs and the collapsed text."""
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    collapsed = collapse_periodic_runs(documents.select("doc_id", "text"))
    return collapsed.withColumn("strongest", most_repetitive_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        truncating_div(
            1000 * F.col("strongest.length"), F.col("strongest.period")
        ).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents").select("doc_id", "text")
