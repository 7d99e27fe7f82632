from __future__ import annotations

from pyspark.sql.functions import lit, spark_partition_id

from fleetsnap.llm.chat import render_turns, rotate_perspectives
from fleetsnap.workspace import settings

# All conversations in this file are synthetic test data.
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def get_loss_mask_text(row) -> list[str]:
    return [row.text[start:end] for start, end in row.mask]


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        (1, 3, "ana", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 1, "ana", "Hé \U0001f600"),
        (1, 2, "bo b", "Hi"),
    ]
    actual = {
        row.perspective: row
        for row in rotate_perspectives(
            spark.createDataFrame(turns, TURNS_SCHEMA)
        ).collect()
    }
    assert actual.keys() == {"ana", "bo b"}
    assert actual["ana"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>assistant\nHé \U0001f600<|im_end|>\n"
        "<|im_start|>user name=bo_b\nHi<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert get_loss_mask_text(actual["ana"]) == [
        "Hé \U0001f600<|im_end|>",
        "Bye<|im_end|>",
    ]
    assert (
        get_loss_mask_text(actual["bo b"]) == ["Hi<|im_end|>"]
        and actual["bo b"].text.count("user name=ana\n") == 2
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    turns = [
        (None, None, "a", "last"),
        (None, 1, "a", "y<|im_end|>"),
        (None, 1, "a", "x"),
        (None, 1, "a", "x"),
        (None, 0, None, None),
        (2, 0, "system", "alone"),
    ]
    conflicting_columns = {
        name: lit("extra") for name in ("perspective", "offset", "speaker", "mask")
    }
    [row] = rotate_perspectives(
        spark.createDataFrame(turns, TURNS_SCHEMA).withColumns(conflicting_columns)
    ).collect()
    assert (row.conv_id, row.n_turns) == (None, 4)
    assert row.text.startswith("<|im_start|>user name=unknown\n<|im_end|>\n")
    assert get_loss_mask_text(row) == [
        "x<|im_end|>",
        "y< |im_end|><|im_end|>",
        "last<|im_end|>",
    ]


def test_long_conversation_is_distributed_across_tasks_and_split_losslessly(spark):
    turns = [
        (1, n, "abc"[n % 3], f"line {n}" * (5000 if n == 7 else 1)) for n in range(900)
    ]
    conversations = spark.createDataFrame(turns, TURNS_SCHEMA)
    unsplit = {
        row.perspective: row
        for row in rotate_perspectives(conversations, part_chars=10**9).collect()
    }
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "9",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, no_coalesce_conf):
        parts = sorted(rotate_perspectives(conversations, part_chars=1000).collect())
        partition_counts = (
            render_turns(conversations)
            .groupBy("perspective", spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < len(turns)
    for perspective, row in unsplit.items():
        perspective_parts = [part for part in parts if part.perspective == perspective]
        assert (
            len(perspective_parts) > 30
            and "".join(part.text for part in perspective_parts) == row.text
        )
        assert [
            text for part in perspective_parts for text in get_loss_mask_text(part)
        ] == get_loss_mask_text(row)


def test_empty_input_returns_no_examples(spark):
    assert rotate_perspectives(spark.createDataFrame([], TURNS_SCHEMA)).count() == 0
