"""Test chat windowing rules and the lossless round trip. All chat turns are synthetic."""

import hashlib
import itertools
import random

import pyarrow as pa
import pytest

from spendcast.llm.chat import (
    WindowingConfig,
    digest_windows,
    format_conversations,
    parse_turns,
)
from spendcast.llm.tokens import distribute_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    random_words,
    with_conflicting_columns,
)

TURN_COLUMNS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def reference_digests(rows):
    conversations = {}
    normalized_rows = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(normalized_rows, key=lambda row: row[1:]):
        conversations.setdefault(conv_id, []).append((role, text))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def make_conversation(conv_id, num_turns):
    roles = itertools.chain(["system"], itertools.cycle(["user", "assistant"]))
    return [
        (conv_id, 3 * i, role, " ".join(random_words(i, 1 + i % 4)))
        for i, role in zip(range(num_turns), roles)
    ]


@pytest.mark.parametrize(
    "windowing",
    [WindowingConfig(), WindowingConfig(60, 3, 2), WindowingConfig(1, 0, 7)],
)
def test_round_trip_recovers_each_turn_and_loss_span_exactly_once(
    shuffling_spark, windowing
):
    fragments = [
        "<",
        "\\",
        "turn>",
        "/turn>",
        "text>",
        "|",
        "</turn>\n",
        "<turn>assistant<text>",
        "### User: ",
        "$1",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=5)) for _ in range(400)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "<text>\n<"]
    choices = [[None, *range(9)], [None, *range(30)], roles]
    rows = [(*map(rng.choice, choices), text) for text in texts]
    rows += [*rows[:20], *make_conversation(77, 50)]
    turns_df = with_conflicting_columns(
        create_df(shuffling_spark, TURN_COLUMNS, rows), "chapter", "said"
    )
    digests = digest_windows(format_conversations(turns_df, windowing)).collect()
    assert sorted((tuple(row[:5]) for row in digests), key=str) == sorted(
        reference_digests(rows), key=str
    )


def test_windows_fit_token_budget_and_keep_system_turn_and_history_across_tasks(spark):
    rows = make_conversation(1, 121)
    turns = [row[2:] for row in rows]
    windows = sorted(
        format_conversations(
            create_df(spark, TURN_COLUMNS, rows), WindowingConfig(200, 2, 40)
        ).collect()
    )
    encoder, offset = distribute_tokenizer(spark)(), 0
    assert [window.window for window in windows] == list(range(len(windows)))
    for window, next_window in zip(windows, [*windows[1:], None]):
        parsed_turns = parse_turns(window.text)
        context, new_turns = (
            parsed_turns[: window.context_turns],
            parsed_turns[window.context_turns :],
        )
        assert window.last == (next_window is None)
        assert window.n_tokens == len(encoder.encode(pa.array([window.text]))[0]) <= 200
        assert context == ([turns[0], *turns[offset - 2 : offset]] if offset else [])
        assert new_turns == turns[offset : offset + len(new_turns)]
        assert [window.text[start:end] for start, end in window.loss_spans] == [
            text for role, text in new_turns if role == "assistant"
        ]
        if next_window:
            assert new_turns[-1][0] == "assistant" and window.n_tokens > 130
        offset += len(new_turns)
    assert offset == len(turns)


def test_windows_are_independent_of_conversation_partitioning(spark):
    rows = [
        *make_conversation(1, 700),
        (1, 10**15, "user", "an outlier"),
        *make_conversation(2, 9),
    ]
    rows += [(3, 0, "user", "tied")] * 30 + [
        (3, 1, "assistant", " ".join(random_words(0, 200_000)))
    ]
    unsplit_df, split_df = (
        format_conversations(
            create_df(spark, TURN_COLUMNS, rows),
            WindowingConfig(200, 2, turns_per_task),
        )
        for turns_per_task in (4096, 10)
    )
    assert sorted(split_df.collect()) == sorted(unsplit_df.collect())


def test_digests_are_independent_of_window_order_and_partitioning(spark):
    rows = [
        turn for conv_id in range(1, 30) for turn in make_conversation(conv_id, conv_id)
    ]
    windows_df = format_conversations(
        create_df(spark, TURN_COLUMNS, rows), WindowingConfig(60, 1, 20)
    )
    digests = digest_windows(
        windows_df.repartition(3, "window").sortWithinPartitions("conv_id", "text")
    ).collect()
    assert sorted(row[:5] for row in digests) == sorted(reference_digests(rows))


def test_empty_input_returns_no_windows(spark):
    assert (
        digest_windows(
            format_conversations(create_df(spark, TURN_COLUMNS, []))
        ).collect()
        == []
    )
