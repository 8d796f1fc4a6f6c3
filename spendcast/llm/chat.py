"""Format conversations as training windows within a token budget.

Each turn is formatted as ``<turn>role<text>text</turn>`` followed by a newline. Windows contain whole turns, and
each starts with the conversation's system turn and the most recent preceding turns. These repeated turns are
context only: the loss mask covers every assistant text exactly once, in the window where it first appears.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from spendcast.functions.sql import literal, named_columns
from spendcast.llm.batches import iter_text_slices
from spendcast.llm.tokens import Encoder, distribute_tokenizer
from spendcast.operators.joins import join_lookup
from spendcast.operators.ordering import add_row_numbers
from spendcast.sources.staging import materialize, materialize_with_metrics

_OPEN = "<turn>"
_SAYS = "<text>"
_CLOSE = "</turn>\n"
# Escaping inserts a backslash after the "<" of a control string or special token, even if it is already escaped.
_CONTROL_PATTERN = r"\\*+(?:/?turn>|text>|\|)"
_ESCAPED_PATTERN = re.compile(rf"<\\(?={_CONTROL_PATTERN})")
_TURN_PATTERN = re.compile(f"{_OPEN}(.*?){_SAYS}(.*?){_CLOSE}", re.DOTALL)

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "window": pa.int64(),
        "last": pa.bool_(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "context_turns": pa.int64(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_WINDOW_OR_DIGEST_SCHEMA = _WINDOW_SCHEMA.append(
    pa.field("digest", pa.struct(_DIGEST_SCHEMA))
)
_TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "role": pa.string(),
        "turn_no": pa.int64(),
        "tokens": pa.int64(),
    }
)
_WINDOW_ASSIGNMENT_SCHEMA = pa.schema(
    {
        "window": pa.int64(),
        "last": pa.bool_(),
        "is_context": pa.bool_(),
        "turn_no": pa.int64(),
        "tokens": pa.int64(),
    }
)
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class WindowingConfig:
    """The token ``budget`` per window, and the maximum number of history turns repeated besides the system turn.

    Conversations with more than ``turns_per_task`` turns are split across tasks, which does not affect the output.
    """

    budget: int = 2048
    history_turns: int = 2
    turns_per_task: int = 4096
    tokenizer_path: str | None = None


class _Turn(NamedTuple):
    """A conversation turn. ``marked`` is its formatted text, or its turn number when only assigning windows."""

    role: str
    marked: str | int
    tokens: int


def format_conversations(
    turns: DataFrame, config: WindowingConfig = WindowingConfig()
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per ``conv_id`` and 0-based ``window``.

    Each window has its ``text``, ``n_tokens``, the number of leading ``context_turns``, the ``loss_spans``
    (code point offsets, end exclusive) and a ``last`` flag for the conversation's final window. Windows end after
    an assistant turn where possible. History is dropped to make room for new turns, but turns are never truncated:
    a turn too long to fit alongside the system turn produces a window that exceeds the budget.

    Null roles and texts are treated as empty, null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns
    are ignored.
    """
    encoder_factory = distribute_tokenizer(turns.sparkSession, config.tokenizer_path)

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for *window_key, context, new_turns in _iter_window_spans(
            _with_token_counts(batches, encoder_factory), config
        ):
            yield *window_key, *_render_window(context, new_turns)

    turn_struct = "struct(turn IS NULL AS last, bigint(turn) AS turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    turns = turns.select(*named_columns(conv_id="bigint(conv_id)", said=turn_struct))
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids, metrics = materialize_with_metrics(
        turn_counts.where(f"count > {config.turns_per_task}").drop("count"),
        any="count(*)",
    )
    short_convs = (
        join_lookup(turns, long_conv_ids, "conv_id", ["said"], "anti")
        if metrics["any"]
        else turns
    )
    sorted_turns = short_convs.repartition("conv_id").sortWithinPartitions(
        "conv_id", "said"
    )
    windows = _map_partitions(
        sorted_turns.selectExpr("conv_id", "said.role", _format_turn("said")),
        build_windows,
        _WINDOW_SCHEMA,
    )
    if not metrics["any"]:
        return windows
    long_convs = join_lookup(turns, long_conv_ids, "conv_id", ["said"], "semi")
    return windows.union(
        _format_long_conversations(long_convs, config, encoder_factory)
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into the original, unescaped ``(role, text)`` of each turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def unescape(text: str) -> str:
    """Undo the escaping of control strings."""
    return _ESCAPED_PATTERN.sub("<", text)


def digest_windows(windows: DataFrame) -> DataFrame:
    """Aggregate windows into one row per conversation, with digests to verify that nothing was lost or duplicated.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline; ``loss_sha256`` covers the
    text under the loss mask. Windows may arrive in any order. A conversation that is complete and ordered within
    one partition and has at most ``_ROWS_PER_BATCH`` windows is hashed map-side; only the windows of the others
    are shuffled. Hashing is order-dependent, so a single task then streams over each of those conversations, one
    window at a time.
    """

    def digest_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, group in itertools.groupby(
            _iter_rows(batches), itemgetter("conv_id")
        ):
            buffered = list(itertools.islice(group, _ROWS_PER_BATCH))
            expected_keys = [
                (window_no, window_no + 1 == len(buffered))
                for window_no in range(len(buffered))
            ]
            if list(map(itemgetter("window", "last"), buffered)) == expected_keys:
                buffered = [
                    {
                        "conv_id": conv_id,
                        "digest": _digest_conversation(conv_id, buffered),
                    }
                ]
            yield from (
                tuple(map(row.get, _WINDOW_OR_DIGEST_SCHEMA.names))
                for row in itertools.chain(buffered, group)
            )

    def digest_remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, digest), group in itertools.groupby(
            _iter_rows(batches), itemgetter("conv_id", "digest")
        ):
            yield from (
                (tuple(digest.values()) for _ in group)
                if digest
                else [_digest_conversation(conv_id, group)]
            )

    partial_df = _map_partitions(
        windows.select(_WINDOW_SCHEMA.names), digest_map_side, _WINDOW_OR_DIGEST_SCHEMA
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "window"
    )
    return _map_partitions(sorted_df, digest_remaining, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        new_turns = parse_turns(window["text"])[window["context_turns"] :]
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(new_turns)
        loss_chars += len(loss_text)
        formatted_chars += len(window["text"])
        n_windows += 1
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )


def _escape_control_strings(text_expr: str) -> str:
    pattern = f"<(?={_CONTROL_PATTERN})"
    replacement = r"<\\"
    return f"regexp_replace({text_expr}, {literal(pattern)}, {literal(replacement)})"


def _format_turn(turn_col: str) -> str:
    role = _escape_control_strings(f"{turn_col}.role")
    text = _escape_control_strings(f"{turn_col}.text")
    return f"concat({literal(_OPEN)}, {role}, {literal(_SAYS)}, {text}, {literal(_CLOSE)}) AS marked"


def _format_long_conversations(
    turns: DataFrame, config: WindowingConfig, encoder_factory: Callable[[], Encoder]
) -> DataFrame:
    """Build windows for long conversations, range-partitioning to count tokens and hash-partitioning to render.

    Each window boundary depends on all earlier ones, so window assignment streams over a whole conversation in
    one task. That step reads only roles and token counts, not the text.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            (*turn, n_tokens)
            for *turn, _, n_tokens in _with_token_counts(batches, encoder_factory)
        )

    def assign_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        turn_rows = (
            turn for batch in batches for turn in zip(*batch.to_pydict().values())
        )
        for _, window_no, is_last, context, new_turns in _iter_window_spans(
            turn_rows, config
        ):
            for i, (_, turn_no, n_tokens) in enumerate(context + new_turns):
                yield window_no, is_last, i < len(context), turn_no, n_tokens

    def render_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for window_key, rows in itertools.groupby(
            _iter_rows(batches), itemgetter("conv_id", "window", "last")
        ):
            context, new_turns = [], []
            for row in rows:
                (context if row["is_context"] else new_turns).append(
                    _Turn(row["role"], row["text"], row["tokens"])
                )
            yield *window_key, *_render_window(context, new_turns)

    # The input partition id breaks ties between identical turns, whose relative order does not affect the output.
    ranked = add_row_numbers(
        turns.selectExpr("*", "spark_partition_id() AS part"),
        ["conv_id", "said", "part"],
        "turn_no",
    )
    numbered = materialize(
        ranked.selectExpr("conv_id", "said.role", "turn_no", _format_turn("said"))
    )
    token_counts = (
        _map_partitions(numbered, count_tokens, _TOKEN_COUNT_SCHEMA)
        .repartition("conv_id")
        .sortWithinPartitions("turn_no")
    )
    assigned = _map_partitions(
        token_counts, assign_windows, _WINDOW_ASSIGNMENT_SCHEMA
    ).join(numbered.hint("merge"), "turn_no")
    by_window = assigned.repartition("conv_id", "window").sortWithinPartitions(
        "conv_id", "window", "turn_no"
    )
    return _map_partitions(
        by_window.withColumnRenamed("marked", "text"), render_windows, _WINDOW_SCHEMA
    )


def _with_token_counts(
    batches: Iterator[pa.RecordBatch], encoder_factory: Callable[[], Encoder]
) -> Iterator[tuple]:
    """Yield each row as a tuple, with the token count of its ``marked`` text appended."""
    encoder = None
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["marked"])
    ):
        encoder = encoder or encoder_factory()
        yield from zip(
            *batch.to_pydict().values(), np.diff(encoder.encode(batch["marked"])[1])
        )


def _iter_window_spans(
    turns: Iterable[tuple], config: WindowingConfig
) -> Iterator[tuple]:
    """Yield ``(conv_id, window_no, is_last, context, new_turns)`` per window from sorted ``(conv_id, *turn)`` rows."""
    for conv_id, rows in itertools.groupby(turns, itemgetter(0)):
        spans = itertools.chain(
            _split_into_windows((_Turn(*row[1:]) for row in rows), config), [None]
        )
        for window_no, (span, next_span) in enumerate(itertools.pairwise(spans)):
            yield conv_id, window_no, not next_span, *span


def _split_into_windows(
    turns: Iterator[_Turn], config: WindowingConfig
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield the context turns and new turns of each window, buffering only about one window at a time."""
    first_turn = next(turns)
    system_turns = [first_turn] if first_turn.role == "system" else []
    history = []
    pending = []

    def update_history(emitted_turns: list[_Turn]) -> None:
        history.extend(
            turn for turn in emitted_turns if not (system_turns and turn is first_turn)
        )
        del history[: max(len(history) - config.history_turns, 0)]

    def pop_window() -> tuple[list[_Turn], list[_Turn]]:
        system_prefix = [] if pending[0] is first_turn else system_turns
        remaining_budget = config.budget - sum(turn.tokens for turn in system_prefix)
        cum_tokens = list(itertools.accumulate(turn.tokens for turn in pending))
        assistant_ends = [
            i + 1
            for i, turn in enumerate(pending)
            if turn.role == "assistant" and cum_tokens[i] <= remaining_budget
        ]
        # Budget priority: new turns through the first assistant turn, then history, then further new turns.
        cum_history_tokens = list(
            itertools.accumulate((turn.tokens for turn in reversed(history)), initial=0)
        )
        n_history = max(
            bisect.bisect_right(
                cum_history_tokens,
                remaining_budget
                - cum_tokens[assistant_ends[0] - 1 if assistant_ends else 0],
            )
            - 1,
            0,
        )
        max_new = max(
            bisect.bisect_right(
                cum_tokens, remaining_budget - cum_history_tokens[n_history]
            ),
            1,
        )
        n_new = max((end for end in assistant_ends if end <= max_new), default=max_new)
        context = system_prefix + history[len(history) - n_history :]
        new_turns = pending[: n_new if max_new < len(pending) else None]
        del pending[: len(new_turns)]
        update_history(new_turns)
        return context, new_turns

    pending_tokens = 0
    for turn in itertools.chain([first_turn], turns):
        pending.append(turn)
        pending_tokens += turn.tokens
        while pending_tokens > config.budget:
            yield pop_window()
            pending_tokens = sum(turn.tokens for turn in pending)
    while pending:
        yield pop_window()


def _render_window(
    context: list[_Turn], new_turns: list[_Turn]
) -> tuple[str, int, int, list[tuple[int, int]]]:
    turns = context + new_turns
    offsets = list(
        itertools.accumulate((len(turn.marked) for turn in turns), initial=0)
    )
    loss_spans = [
        (offsets[i] + len(f"{_OPEN}assistant{_SAYS}"), offsets[i + 1] - len(_CLOSE))
        for i, turn in enumerate(new_turns, len(context))
        if turn.role == "assistant"
    ]
    return (
        "".join(turn.marked for turn in turns),
        sum(turn.tokens for turn in turns),
        len(context),
        loss_spans,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
        for row in batch[row_slice].to_pylist()
    )


def _map_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's Arrow batches. It must yield tuples matching ``schema``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(partition_fn(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
