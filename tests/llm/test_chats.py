"""Test chat formatting and deduplication to the longest snapshot. All turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha224

import pytest

from tests.llm import corpus
from tests.support import collect_sorted_rows
from turnout.llm.chats import ChatTemplate, format_chats
from turnout.llm.queries import chat_transcripts, read

SCHEMA = "conv_id long, turn long, role string, text string"


def render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("turns_per_part", [4096, 2])
def test_matches_brute_force_prefix_deduplication(spark, turns_per_part):
    rng = random.Random(0)
    choices = [("user", "hi"), ("assistant", "hi"), ("assistant", "né 🚒")]
    chats = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(150)]
    rows = [
        (conv_id, number, *turn)
        for conv_id, chat in enumerate(chats)
        for number, turn in zip(sorted(rng.sample(range(-50, 10**6), len(chat))), chat)
    ]
    rng.shuffle(rows)
    expected = {
        (chats.index(chat), chats.count(chat)): chat
        for chat in chats
        if not any(other != chat and other[: len(chat)] == chat for other in chats)
    }

    texts = defaultdict(str)
    loss_texts = defaultdict(list)
    formatted = format_chats(
        corpus.table(spark, rows, SCHEMA), turns_per_part=turns_per_part
    )
    for row in sorted(formatted.collect()):
        texts[row.conv_id, row.n_copies] += row.text
        loss_texts[row.conv_id, row.n_copies] += [
            row.text[start:end] for start, end in row.loss_spans
        ]
    assert texts == {key: render_chatml(chat) for key, chat in expected.items()}
    for key, chat in expected.items():
        assert loss_texts[key] == [
            f"{text}<|im_end|>" for role, text in chat if role == "assistant"
        ]


def test_splits_long_conversation_and_deduplicates_its_snapshots(spark, as_if_huge):
    sizes = enumerate([3, 1000, 700])
    rows = [
        (conv_id, n, "user", f"turn {n}")
        for conv_id, size in sizes
        for n in range(size)
    ]
    formatted = format_chats(corpus.table(spark, rows, SCHEMA), turns_per_part=100)
    assert collect_sorted_rows(formatted, "conv_id", "part", "n_turns") == [
        (1, n, 100) for n in range(10)
    ]


@pytest.mark.parametrize(
    "numbers",
    [[None] * 600, [7] * 600, [*range(599), 2**62]],
    ids=["all null", "all equal", "one far out"],
)
def test_part_size_is_bounded_with_skewed_turn_numbers(
    spark, configure, as_if_huge, numbers
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(1, number, "user", f"turn {n}") for n, number in enumerate(numbers)]
    parts = sorted(
        format_chats(corpus.table(spark, rows * 2, SCHEMA), turns_per_part=50).collect()
    )
    assert [(row.part, row.n_turns) for row in parts] == [(n, 50) for n in range(12)]
    rows.sort(key=lambda row: (row[1] or 0, sha224(row[3].encode()).digest()))
    assert "".join(row.text for row in parts) == render_chatml(row[2:] for row in rows)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        *[(1, 0, "user", "sent twice")] * 2,
        (1, None, "assistant", None),
        (1, 5, None, ""),
        (None, 0, "user", "nobody's"),
        (2, 0, "user", long_text),
        (2, 0, "system", "tied"),
        (3, 0, "user", "sent twice, and more"),
    ]
    turns = corpus.with_conflicting_columns(
        corpus.table(spark, rows, SCHEMA), "part", "place", "prefix"
    )
    assert collect_sorted_rows(format_chats(turns), "conv_id", "text") == [
        (
            1,
            render_chatml([("user", "sent twice"), ("unknown", ""), ("assistant", "")]),
        ),
        (2, render_chatml([("system", "tied"), ("user", long_text)])),
        (3, render_chatml([("user", "sent twice, and more")])),
    ]
    assert format_chats(turns.limit(0)).collect() == []


def test_applies_custom_template(spark):
    turns = corpus.table(spark, [(1, 0, "Q", "why"), (1, 1, "A", "so")], SCHEMA)
    row = format_chats(turns, ChatTemplate("", ": ", "</s>", " ", ("A",))).first()
    assert (row.text, [tuple(span) for span in row.loss_spans]) == (
        "Q: why</s> A: so</s> ",
        [(14, 20)],
    )


def test_query_renders_every_turn_without_python_udfs(spark, delivered_dir):
    transcripts = chat_transcripts(spark, delivered_dir)
    assert not corpus.uses_python_udf(transcripts)
    n_turns = sum(row.n_turns for row in transcripts.collect())
    assert n_turns == read(spark, delivered_dir, "conversations").count()
