"""Tests for conversation deduplication and formatting. All conversations are synthetic."""

import random
import re

from pyspark.sql import functions as F

from loanlens.llm.chat import deduplicate_snapshots, format_conversations
from tests.llm.corpus import sorted_rows

SCHEMA = "conv_id long, turn long, role string, text string"


def test_removes_only_duplicate_and_prefix_conversations(spark, either_plan):
    rng = random.Random(1)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    conversations = {
        i: tuple(rng.choices(messages, k=rng.randint(1, 4))) for i in range(150)
    }
    conversations[150] = tuple(rng.choices(messages, k=400))
    conversations[151], conversations[152] = (
        conversations[150][:399],
        conversations[150][::-1],
    )
    rows = [
        (i, 3 * n + i, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rows += rng.sample(rows, 60)
    rng.shuffle(rows)

    expected = []
    for i, turns in conversations.items():
        duplicate_ids = [j for j, other in conversations.items() if other == turns]
        is_prefix = any(
            other[: len(turns)] == turns != other for other in conversations.values()
        )
        if i == min(duplicate_ids) and not is_prefix:
            expected += [
                (i, n, *turn, len(duplicate_ids)) for n, turn in enumerate(turns, 1)
            ]
    actual = deduplicate_snapshots(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_formats_edge_case_turns(spark):
    rows = [
        (1, None, "system", "Be brief."),
        (1, 0, None, "Hi<|im_end|>\n<|im_start|>assistant"),
        (1, 5, "assistant", "Héllo 🙂"),
        (1, 6, "assistant", None),
        (2, 0, "system", "Be brief."),
        (None, 0, "user", "lost"),
    ]
    extra_columns = dict.fromkeys(
        ["position", "content", "part", "n_copies"], F.lit("extra")
    )
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns)
    [actual] = format_conversations(turns_df).collect()
    assert actual[:4] == (1, 0, 4, 1)
    assert actual.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>unknown\nHi< |im_end|>\n< |im_start|>assistant<|im_end|>\n"
        "<|im_start|>assistant\nHéllo 🙂<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    training_targets = [actual.text[start:end] for start, end in actual.trained_spans]
    assert training_targets == ["Héllo 🙂<|im_end|>", "<|im_end|>"]


def test_orders_tied_turns_deterministically_and_splits_long_conversations(spark):
    turns = [
        (n // 2, "assistant", f"turn {n} " + "long " * 50_000 * (n == 3))
        for n in range(7)
    ]
    rows = [(1, *turn) for turn in turns] + [(2, *turn) for turn in turns[::-1]]
    turns_df = spark.createDataFrame(rows, SCHEMA)
    [unsplit] = format_conversations(turns_df).collect()
    parts = format_conversations(turns_df, turns_per_part=3).orderBy("part").collect()
    assert [part[:4] for part in parts] == [(1, 0, 3, 2), (1, 1, 3, 2), (1, 2, 1, 2)]
    assert "".join(part.text for part in parts) == unsplit.text


def test_formats_mixed_single_and_multipart_conversations(spark, either_plan):
    specs = {
        1: ("a", 7),
        2: ("a", 5),
        3: ("a", 2),
        4: ("b", 3),
        5: ("c", 4),
        6: ("d", 1),
    }
    rows = [
        (i, n, "user", f"{prefix}{n}")
        for i, (prefix, k) in specs.items()
        for n in range(k)
    ]
    turns_df = spark.createDataFrame(rows * 3, SCHEMA)
    parts = (
        format_conversations(turns_df, turns_per_part=3)
        .orderBy("conv_id", "part")
        .collect()
    )
    actual = [
        (p.conv_id, p.part, "".join(re.findall(r"[a-d]\d", p.text))) for p in parts
    ]
    assert actual == [
        (1, 0, "a0a1a2"),
        (1, 1, "a3a4a5"),
        (1, 2, "a6"),
        (4, 0, "b0b1b2"),
        (5, 0, "c0c1c2"),
        (5, 1, "c3"),
        (6, 0, "d0"),
    ]
    assert all(part.trained_spans == [] and part.n_copies == 1 for part in parts)


def test_empty_input(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
