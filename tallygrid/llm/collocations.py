"""Collocation mining: find the phrases in each language whose parts rarely occur separately."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygrid.llm.phrase_counts import count_phrases
from tallygrid.llm.rows import mark_as_large, text_bytes
from tallygrid.operators.relational import union_all
from tallygrid.operators.skew import find_hot_keys, lookup
from tallygrid.session import setting
from tallygrid.storage.scratch import ScratchSpace, materialize

UNKNOWN_LANGUAGE = "und"

# The score of a phrase whose parts occur only within that phrase.
MAX_SCORE = 1_000_000

_SCORE_BUCKETS_PER_OCTAVE = 32


@dataclass(frozen=True)
class PhraseRule:
    """Thresholds for selecting candidate phrases.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is dropped
    if it is nested in a longer candidate with at least ``nested_percent`` percent of its count.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError(
                "a phrase must have at least two words, and occur at least once"
            )


def mine_collocations(
    documents: DataFrame, rule: PhraseRule = PhraseRule(), top: int = 2000
) -> DataFrame:
    """Return the ``top`` phrases per ``lang``, ranked by descending score, descending count, then byte order.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Phrases never span a line break or any of
    ``.,;:!?``, and overlapping occurrences are all counted. A phrase's ``score`` is the minimum of
    ``MAX_SCORE * count ** 2 // (left_count * right_count)`` over all two-way splits, computed exactly, with
    ties going to the first split. Returns ``lang``, a 1-based ``rank``, ``phrase``, ``count``,
    ``left_count``, ``right_count``, the language's ``n_words``, and ``score``.

    All counts are exact and cover all documents; see ``phrase_counts``. A null ``lang`` becomes
    ``UNKNOWN_LANGUAGE``, null text is treated as empty, and duplicate rows are each counted. Languages
    without candidates produce no rows. Other columns are ignored. A very long text gets its own block.
    """
    spark = documents.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = documents.select(lang.alias("lang"), text_bytes().alias("data"))
    with ScratchSpace(spark, "collocations") as scratch:
        totals, (words, *ngram_counts) = count_phrases(
            texts, rule.max_words, rule.min_count, scratch
        )
        levels = [_words_to_phrases(words)]
        for pairs in ngram_counts:
            levels.append(scratch.save(_resolve_phrase_words(pairs, levels[-1])))
        filtered_levels = [
            _drop_nested_phrases(phrases, longer, rule.nested_percent)
            for phrases, longer in pairwise(levels[1:])
        ]
        scored = scratch.save(_score_phrases(union_all(*filtered_levels, levels[-1])))

        rank_window = Window.partitionBy("lang").orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        ranked = (
            lookup(
                scored,
                scratch.save(_find_cutoff_buckets(scored, top).join(totals, "lang")),
                "lang",
            )
            .filter(_score_bucket() >= F.col("lowest_grade"))
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= top)
            .select(
                "lang",
                "rank",
                "phrase",
                "count",
                "left_count",
                "right_count",
                "n_words",
                "score",
            )
        )
        # Push down the window limit so each task emits only its top rows, however many phrases tie.
        with setting(
            spark, "spark.sql.optimizer.windowGroupLimitThreshold", max(top, 1)
        ):
            return materialize(ranked, "collocations")


def _words_to_phrases(words: DataFrame) -> DataFrame:
    counts = F.array("count")
    word_array = F.array(F.col("word").cast("string")).alias("words")
    return words.select(
        "rank",
        "lang",
        word_array,
        counts.alias("prefix_counts"),
        counts.alias("suffix_counts"),
    )


def _resolve_phrase_words(pairs: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Add each pair's ``words``, prefix counts (shortest first) and suffix counts (longest first)."""
    prefixes = subphrases.select(
        F.col("rank").alias("left"), "lang", "words", "prefix_counts"
    )
    suffixes = subphrases.select(
        F.col("rank").alias("right"),
        F.element_at("words", -1).alias("last"),
        "suffix_counts",
    )
    joined = find_hot_keys(pairs, "left").join(pairs, mark_as_large(prefixes))
    joined = find_hot_keys(pairs, "right").join(joined, mark_as_large(suffixes))
    updated_columns = {
        "words": F.array_append("words", F.col("last")),
        "prefix_counts": F.array_append("prefix_counts", F.col("count")),
        "suffix_counts": F.array_prepend("suffix_counts", F.col("count")),
    }
    return joined.withColumns(updated_columns).drop("last")


def _drop_nested_phrases(
    phrases: DataFrame, longer_phrases: DataFrame, nested_percent: int
) -> DataFrame:
    """Drop phrases nested in a longer phrase with at least ``nested_percent`` percent of their count.

    Only phrases one word longer need checking, since extending a phrase cannot increase its count.
    """
    prefix_and_suffix = F.stack(
        F.lit(2),
        "left",
        F.element_at("prefix_counts", -2),
        "right",
        F.element_at("suffix_counts", 2),
    )
    subphrases = longer_phrases.select(
        "count", prefix_and_suffix.alias("rank", "inner_count")
    )
    nested = (
        subphrases.filter(100 * F.col("count") >= nested_percent * F.col("inner_count"))
        .select("rank")
        .distinct()
    )
    return phrases.join(mark_as_large(nested), "rank", "left_anti")


def _score_phrases(phrases: DataFrame) -> DataFrame:
    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(19)")

    def score_split(index: Column) -> Column:
        left = F.col("prefix_counts")[index - 1]
        right = F.col("suffix_counts")[index]
        count = F.col("count")
        score = F.call_function(
            "div",
            to_decimal(count) * to_decimal(count) * MAX_SCORE,
            to_decimal(left) * to_decimal(right),
        )
        return F.struct(
            score.alias("score"),
            index.alias("k"),
            left.alias("left_count"),
            right.alias("right_count"),
        )

    min_split = F.array_min(
        F.transform(F.sequence(F.lit(1), F.size("words") - 1), score_split)
    )
    return phrases.select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        "count",
        F.inline(F.array(min_split)),
    )


def _score_bucket() -> Column:
    """Map ``score`` monotonically to one of a few hundred log-scale buckets."""
    return F.floor(F.log2(F.col("score") + 1) * _SCORE_BUCKETS_PER_OCTAVE)


def _find_cutoff_buckets(scored: DataFrame, top: int) -> DataFrame:
    """Return the lowest score bucket among the ``top`` phrases per ``lang``, as ``lowest_grade``.

    Phrases in lower buckets do not need to be sorted.
    """
    bucket_counts = scored.groupBy("lang", _score_bucket().alias("grade")).agg(
        F.count("*").alias("n_phrases")
    )
    n_better = F.sum("n_phrases").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    ) - F.col("n_phrases")
    top_buckets = bucket_counts.withColumn("n_better", n_better).filter(
        F.col("n_better") < top
    )
    return top_buckets.groupBy("lang").agg(F.min("grade").alias("lowest_grade"))
