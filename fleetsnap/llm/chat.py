"""Convert multi-party conversations into chat training examples, rendered from each participant's perspective."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fleetsnap.operators.keyed import skew_safe_join
from fleetsnap.operators.ordered import with_running_sums

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"
# ChatML message delimiters.
START, END = "<|im_start|>", "<|im_end|>"


def _escape_markers(text: Column) -> Column:
    """Insert a space into each ``<|`` in ``text`` to prevent injection of ChatML markers."""
    return replace(text, lit("<|"), lit("< |"))


def _render_header() -> Column:
    name = _escape_markers(
        regexp_replace(coalesce("speaker", lit(UNKNOWN_SPEAKER)), r"[\x00-\x20]", "_")
    )
    role = (
        when(col("speaker") == SYSTEM_SPEAKER, SYSTEM_SPEAKER)
        .when(col("trained"), "assistant")
        .otherwise(concat(lit("user name="), name))
    )
    return concat(lit(START), role, lit("\n"))


def render_turns(conversations: DataFrame, speaker_col: str = "role") -> DataFrame:
    """Render one row per participant and turn.

    Returns ``conv_id, perspective, turn, speaker, trained, header, message, offset``. ``message`` is the rendered turn,
    which begins with ``header``, and ``offset`` is its start position in the rendered conversation. Offsets are
    computed over range partitions, so no task needs to hold a whole conversation.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        col(speaker_col).cast("string").alias("speaker"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    participants = turns.filter(col("speaker") != SYSTEM_SPEAKER).select(
        "conv_id", col("speaker").alias("perspective")
    )
    perspective_turns = (
        skew_safe_join(turns.distinct(), participants.distinct(), "conv_id", "inner")
        .withColumns(
            {
                "trained": col("speaker").eqNullSafe(col("perspective")),
                "unnumbered": isnull("turn"),
            }
        )
        .withColumn("header", _render_header())
    )
    message = concat("header", _escape_markers(col("text")), lit(END + "\n"))
    order_cols = ["unnumbered", "turn", "speaker", "text"]
    with_offsets = with_running_sums(
        perspective_turns, ["conv_id", "perspective"], order_cols, stop=length(message)
    )
    with_offsets = with_offsets.withColumn("message", message).withColumn(
        "offset", col("stop") - length("message")
    )
    return with_offsets.select(
        "conv_id",
        "perspective",
        "turn",
        "speaker",
        "trained",
        "header",
        "message",
        "offset",
    )


def rotate_perspectives(
    conversations: DataFrame, speaker_col: str = "role", part_chars: int = 32_768
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    Takes ``conv_id, turn, text`` and ``speaker_col``, and returns ``conv_id, perspective, part, n_turns, text, mask``.

    Every speaker except ``system`` is a participant. System turns keep their role, and other speakers become named
    users. ``mask`` is the loss mask: the ``(start, end)`` code point spans of ``text`` that cover the assistant's
    messages, including the end marker but excluding the header.

    Long conversations are split into parts at turn boundaries, with each turn assigned to part
    ``offset // part_chars``. Concatenating the parts in order gives the full conversation. Turns are ordered by number
    with nulls last, then by speaker and text. Duplicate rows are dropped. Null text is treated as empty, a null speaker
    is rendered as the user ``unknown`` and is not a participant, and rows with a null ``conv_id`` form one
    conversation. A conversation without participants produces no rows. Other columns are ignored.
    """
    turns = render_turns(conversations, speaker_col).withColumn(
        "part", floor(col("offset") / part_chars)
    )
    sorted_turns = sort_array(
        collect_list(struct("offset", "trained", "header", "message"))
    )
    parts = turns.groupBy("conv_id", "perspective", "part").agg(
        sorted_turns.alias("turns"), F.min("offset").alias("base")
    )

    def get_mask_span(turn: Column) -> Column:
        start = turn["offset"] - col("base")
        end = start + length(turn["message"]) - 1
        return struct((start + length(turn["header"])).alias("start"), end.alias("end"))

    return parts.select(
        "conv_id",
        "perspective",
        "part",
        size("turns").alias("n_turns"),
        array_join("turns.message", "").alias("text"),
        transform(F.filter("turns", lambda turn: turn["trained"]), get_mask_span).alias(
            "mask"
        ),
    )
