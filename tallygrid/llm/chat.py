"""Chat formatting: render a multi-party dialogue from each participant's perspective."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numeric import truncating_div
from tallygrid.llm.rows import SPANS_TYPE, text_or_empty
from tallygrid.operators.ordering import with_rank
from tallygrid.operators.skew import lookup
from tallygrid.storage.scratch import materialize

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering chat messages. Defaults to ChatML.

    Each message is rendered as ``opening``, role and name, a newline, content, ``closing`` and ``separator``.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    separator: str = "\n"

    def header(self, message: Column) -> Column:
        """Render the message header, which is always excluded from the training loss."""
        name = F.concat(
            F.lit("name="), F.regexp_replace(self._defused(message["name"]), r"\s", "_")
        )
        return F.concat(
            F.lit(self.opening), F.concat_ws(" ", message["role"], name), F.lit("\n")
        )

    def body(self, message: Column) -> Column:
        """Render the message content followed by the closing marker."""
        return F.concat(self._defused(message["content"]), F.lit(self.closing))

    def _defused(self, text: Column) -> Column:
        """Escape markers by inserting a space, so the text cannot inject another speaker's turn."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def render_per_participant(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    speaker: str = "role",
    narrators: Collection[str] = ("system",),
    turns_per_part: int | None = None,
    repeat_opening: bool = False,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as assistant and the rest as named users.

    ``turns`` must have ``conv_id``, an integer ``turn``, ``text`` and the ``speaker`` column; other columns
    are ignored. Turns by ``narrators`` are always rendered as system messages. Returns ``conv_id``,
    ``part``, ``perspective``, ``messages`` (``role``, ``name``, ``content``, ``trained``), the rendered
    ``text``, and the loss mask ``loss_spans``: the code point ranges covering the assistant's content and
    closing markers.

    By default each dialogue produces one row per participant, with ``part`` 0, and must fit in task memory.
    Set ``turns_per_part`` to split larger dialogues into consecutive parts for each participant, whose
    texts and masks combine to match the unsplit output exactly. With ``repeat_opening``, each part is
    instead self-contained and starts with the narrator turns that precede the first participant turn.

    Null text is treated as empty, and long text is never truncated. Null speakers become
    ``UNKNOWN_SPEAKER``, null turn numbers sort last, and null IDs are grouped into one dialogue. Ties on
    turn number are broken by a content hash. Rows are deduplicated before they are shuffled or counted.
    A dialogue with only narrators has no perspective and produces no rows.
    """
    if turns_per_part is not None and turns_per_part < 1:
        raise ValueError("a part must have at least one turn")
    speaker_name = F.coalesce(F.col(speaker).cast("string"), F.lit(UNKNOWN_SPEAKER))
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).cast(
        "decimal(19)"
    )
    sort_key = turn_number * 2**32 + F.hash(speaker_name, text_or_empty())
    normalized = turns.select(
        "conv_id",
        sort_key.alias("place"),
        speaker_name.alias("speaker"),
        text_or_empty().alias("content"),
    )
    parts = (
        _group_dialogue_parts(normalized, narrators, turns_per_part, repeat_opening)
        if turns_per_part
        else _group_full_dialogues(normalized, narrators)
    )

    def to_message(turn: Column) -> Column:
        is_assistant = turn["speaker"] == F.col("perspective")
        is_narrator = turn["speaker"].isin(*narrators)
        return F.struct(
            F.when(is_assistant, "assistant")
            .when(is_narrator, "system")
            .otherwise("user")
            .alias("role"),
            F.when(~is_assistant & ~is_narrator, turn["speaker"]).alias("name"),
            turn["content"].alias("content"),
            is_assistant.alias("trained"),
        )

    def render_message(message: Column) -> Column:
        return F.concat(
            template.header(message), template.body(message), F.lit(template.separator)
        )

    return (
        parts.select(
            "conv_id",
            "part",
            "perspective",
            F.transform("turns", to_message).alias("messages"),
        )
        .withColumn("text", F.array_join(F.transform("messages", render_message), ""))
        .withColumn("loss_spans", _loss_spans(F.col("messages"), template))
    )


def _group_full_dialogues(turns: DataFrame, narrators: Collection[str]) -> DataFrame:
    """Group each dialogue's ``turns`` into a single ``part``, with one row per ``perspective``."""
    speakers = F.filter(
        F.array_distinct("turns.speaker"), lambda name: ~name.isin(*narrators)
    )
    dialogues = turns.groupBy("conv_id").agg(
        _collect_sorted_turns(F.lit(True)).alias("turns")
    )
    return dialogues.withColumn("part", F.lit(0)).withColumn(
        "perspective", F.explode(speakers)
    )


def _group_dialogue_parts(
    turns: DataFrame,
    narrators: Collection[str],
    turns_per_part: int,
    repeat_opening: bool,
) -> DataFrame:
    """Group ``turns`` by ``part``, repeating each part for every ``perspective`` in the full dialogue."""

    def part_index(rank: Column) -> Column:
        return truncating_div(rank - 1, turns_per_part).cast("int")

    turns = materialize(turns.distinct(), "turns")
    ranked = with_rank(turns, "conv_id", "place").withColumn(
        "part", part_index(F.col("rank"))
    )
    parts = ranked.groupBy("conv_id", "part").agg(
        _collect_sorted_turns(F.lit(True)).alias("turns")
    )

    # Wrap the ID in a struct to make the join key null-safe.
    dialogue_key = F.struct("conv_id").alias("dialogue")
    is_participant = ~F.col("speaker").isin(*narrators)
    turns = turns.select("*", dialogue_key)
    first_participant_turn = F.min(F.when(is_participant, F.col("place"))).alias(
        "first_spoken"
    )
    dialogue_stats = turns.groupBy("dialogue").agg(
        part_index(F.count("*")).alias("last_part"), first_participant_turn
    )
    contexts = (
        lookup(turns, materialize(dialogue_stats, "dialogues"), "dialogue")
        .groupBy("dialogue", "last_part")
        .agg(
            _collect_sorted_turns(
                (F.col("place") < F.col("first_spoken")) & repeat_opening
            ).alias("opening"),
            F.collect_set(F.when(is_participant, F.col("speaker"))).alias(
                "participants"
            ),
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), "last_part")))
    )
    opening_turns = F.filter(
        "opening", lambda turn: turn["place"] < F.col("turns")[0]["place"]
    )
    return (
        parts.select("*", dialogue_key)
        .join(contexts, ["dialogue", "part"])
        .withColumn("turns", F.concat(opening_turns, "turns"))
        .select(
            "conv_id", "part", "turns", F.explode("participants").alias("perspective")
        )
    )


def _collect_sorted_turns(condition: Column) -> Column:
    """Aggregate the distinct turns matching ``condition`` into an array sorted in turn order."""
    return F.sort_array(
        F.collect_set(F.when(condition, F.struct("place", "speaker", "content")))
    )


def _loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(template.header(message))
        end = start + F.length(template.body(message))
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    initial_state = F.struct(
        F.lit(0).cast("bigint").alias("length"),
        F.array().cast(SPANS_TYPE).alias("spans"),
    )
    return F.aggregate(messages, initial_state, accumulate_spans)["spans"]
