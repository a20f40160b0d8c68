"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.llm.rows import ROW_COLUMN, text_or_empty, unwrap_rows


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of the ``COUNTS``, or on its ratio to another, ``per``.

    A ratio to a count of zero is zero.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per} - {*QUALITY_METRICS, None}:
            raise ValueError(
                f"rule {self.name} names unknown counts: {sorted(unknown)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Whether a struct of counts lies outside the bounds."""
        value = counts[self.count]
        if self.per is not None:
            value = F.coalesce(F.try_divide(value, counts[self.per]), F.lit(0.0))
        too_low = F.lit(False) if self.at_least is None else value < self.at_least
        return too_low if self.at_most is None else too_low | (value > self.at_most)


QUALITY_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_stop_words": "words that are stop words, in any case",
    "n_letter_words": "words that hold a letter",
    "n_repeat_words": "words in a three-word window that the text holds more than once",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# Bounds for running prose, after Rae et al., "Scaling Language Models" (2021), appendix A.
PROSE_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("letters", "n_letter_words", per="n_words", at_least=0.8),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullets", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipses", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

# The commonest function words of English, German, French and Spanish, a line each.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au avec dans de des du en est et la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_FROM_FIRST_LETTER = r"\p{L}[^\x20\x09-\x0D]*"
_BULLET = r"^\s*[-*•‣◦▪]"
_ELLIPSIS = r"(?:\.\.\.|…)\s*+\z"
_WINDOW = 3


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` of each ``text``, the names of its ``failed_rules``, and ``kept`` if there are none.

    Each row is judged alone, without a shuffle or Python, so repeated rows get the same verdict and
    ids may be anything. A null or empty text has counts of zero. A text of n words takes n log n
    steps. The new columns replace any of the same name; all others pass through.
    """

    def verdict(counts: Column) -> Column:
        broken = [F.when(rule.is_broken(counts), rule.name) for rule in rules]
        return counts.withField(
            "failed_rules", F.array_compact(F.array(*broken).cast("array<string>"))
        )

    judged = _let(_counts(text_or_empty(), stop_words), verdict)
    # As the output of a generator, the counts are not computed anew for a filter on the verdict.
    rows = documents.select(F.struct("*").alias(ROW_COLUMN), F.inline(F.array(judged)))
    added = {name: F.col(name) for name in [*QUALITY_METRICS, "failed_rules"]}
    return unwrap_rows(rows, **added, kept=F.size("failed_rules") == 0)


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with their own columns only and all unchanged."""
    wrapped = documents.select("text", F.struct("*").alias(ROW_COLUMN))
    return unwrap_rows(assess_quality(wrapped, rules, stop_words).filter("kept"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _counts(text: Column, stop_words: Collection[str]) -> Column:
    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
            ),
            "n_letter_words": F.regexp_count(text, F.lit(_FROM_FIRST_LETTER)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(_BULLET))),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS))
            ),
        }
        return F.struct(
            *(counts[name].cast("bigint").alias(name) for name in QUALITY_METRICS)
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return _let(
        all_words, lambda words: _let(worded_lines, lambda lines: count(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows, so that equal ones are neighbours, and count the words that those cover."""
    n_windows = F.size(words) - (_WINDOW - 1)
    shifts = range(_WINDOW)
    shifted = [
        F.slice(words, shift + 1, n_windows).alias(f"word{shift}") for shift in shifts
    ]

    def count_covered(windows: Column) -> Column:
        def equals_previous(at: Column) -> Column:
            same = [
                windows[at][f"word{shift}"] == windows[at - 1][f"word{shift}"]
                for shift in shifts
            ]
            return reduce(and_, same)

        def covered(at: Column) -> Column:
            return F.array(
                *(
                    windows[at - back]["place"] + shift
                    for back in (0, 1)
                    for shift in shifts
                )
            )

        repeats = F.filter(F.sequence(F.lit(1), n_windows - 1), equals_previous)
        return F.size(F.array_distinct(F.flatten(F.transform(repeats, covered))))

    places = F.sequence(F.lit(1), n_windows).alias("place")
    return _let(F.sort_array(F.arrays_zip(*shifted, places)), count_covered)
