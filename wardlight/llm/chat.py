r"""Render conversations as training text, with round-trip validation that it parses back to the same turns.

    text = { turn }
    turn = "<|im_start|>" role "\n" content "<|im_end|>" "\n"

Roles and content must not contain control tokens, and roles must not contain newlines. In both, ``&lt;|``, ``&#10;``
and ``&amp;`` encode ``<|``, a newline and ``&``. Only turns that would otherwise fail to round-trip are escaped.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from hashlib import sha256
from itertools import batched, groupby, starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.batches import SLICE_BYTES, Batches, map_batches, slice_text_batches
from wardlight.llm.corpus import sanitize_text

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_CONTROL_TOKEN_PATTERN = re.compile(f"{re.escape(TURN_START)}|{re.escape(TURN_END)}")
_UNESCAPE_MAP = {"&lt;|": "<|", "&#10;": "\n", "&amp;": "&"}
_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, _UNESCAPE_MAP)))
_VERBATIM, _CONTROLS_ESCAPED, _ESCAPES_ESCAPED = range(3)


class Turn(NamedTuple):
    role: str
    content: str


class ChatSyntaxError(ValueError):
    """Raised when text does not match the chat grammar."""


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPE_MAP[match[0]], text)


def parse(text: str) -> list[tuple[Turn, tuple[int, int]]]:
    """Parse text into turns and their content spans in a single left-to-right pass, without backtracking."""
    turns, pos = [], 0
    while pos < len(text):
        if not text.startswith(TURN_START, pos):
            raise ChatSyntaxError(f"expected {TURN_START} at {pos}")
        role_start = pos + len(TURN_START)
        end_match = _CONTROL_TOKEN_PATTERN.search(text, role_start)
        if end_match is None or not text.startswith(f"{TURN_END}\n", end_match.start()):
            raise ChatSyntaxError(f"the turn at {pos} is not closed")
        role_end = text.find("\n", role_start, end_match.start())
        if role_end < 0:
            raise ChatSyntaxError(f"the turn at {pos} has no line for its role")
        turn = Turn(
            unescape(text[role_start:role_end]),
            unescape(text[role_end + 1 : end_match.start()]),
        )
        turns.append((turn, (role_end + 1, end_match.start())))
        pos = end_match.end() + 1
    return turns


def _render_turn(turn: Turn, escape_level: int) -> str:
    role, content = turn
    if escape_level >= _ESCAPES_ESCAPED:
        role, content = (
            _ESCAPE_PATTERN.sub(lambda match: f"&amp;{match[0][1:]}", field)
            for field in (role, content)
        )
    if escape_level >= _CONTROLS_ESCAPED:
        role, content = (
            _CONTROL_TOKEN_PATTERN.sub(lambda match: f"&lt;{match[0][1:]}", field)
            for field in (role, content)
        )
        role = role.replace("\n", "&#10;")
    return f"{TURN_START}{role}\n{content}{TURN_END}\n"


def _round_trip_spans(text: str, turns: Sequence[Turn]) -> list[tuple[int, int]] | None:
    try:
        parsed = parse(text)
    except ChatSyntaxError:
        return None
    return (
        [span for _, span in parsed]
        if [turn for turn, _ in parsed] == list(turns)
        else None
    )


def render(turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]], int]:
    """Return the rendered text, the parsed content span of each turn, and the number of escaped turns.

    The text is parsed and compared with `turns`. Turns that fail to round-trip are re-rendered at the next escape
    level until the two match.
    """
    rendered = [_render_turn(turn, _VERBATIM) for turn in turns]
    escaped_indices = set()
    remaining_levels = iter((_CONTROLS_ESCAPED, _ESCAPES_ESCAPED))
    while (spans := _round_trip_spans(text := "".join(rendered), turns)) is None:
        if (escape_level := next(remaining_levels, None)) is None:
            raise ChatSyntaxError(
                "a conversation does not read back even when fully escaped"
            )
        for index, turn in enumerate(turns):
            if _round_trip_spans(rendered[index], [turn]) is None:
                rendered[index] = _render_turn(turn, escape_level)
                escaped_indices.add(index)
    return text, spans, len(escaped_indices)


def _partition_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    """Partition and sort turns by conversation and turn range (``stretch``), flagging short chats as ``whole``."""
    bucketed = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        sanitize_text("role"),
        sanitize_text(),
    ).withColumn("stretch", F.expr(f"coalesce(turn div {part_turns}, {2**63 - 1})"))
    # A null-role marker row in range 0 flags conversations that have other ranges. A join would shuffle the text.
    markers = (
        bucketed.filter("stretch != 0")
        .selectExpr("conv_id", "0L AS stretch")
        .distinct()
    )
    range_window = Window.partitionBy("conv_id", "stretch")
    is_only_range = (F.col("stretch") == 0) & F.bool_and(F.isnotnull("role")).over(
        range_window
    )
    return (
        bucketed.unionByName(markers, allowMissingColumns=True)
        .repartition("conv_id", "stretch")
        .withColumn(
            "whole", is_only_range & (F.count("*").over(range_window) <= part_turns)
        )
        .filter("role IS NOT NULL")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
        .select("conv_id", "stretch", "whole", "role", "text")
    )


def format_conversations(
    turns: DataFrame,
    trained_roles: Collection[str] = ("assistant",),
    part_turns: int = 64,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text, ordered by ``turn``.

    The result has ``conv_id``, ``part``, ``text``, ``n_turns``, ``n_escaped`` and ``loss_spans``. Each loss span holds
    the ``start`` and exclusive ``end`` code point offsets of the content of a turn whose role is in `trained_roles`.

    A conversation produces one row if its turn numbers are in ``[0, part_turns)``. Longer conversations are split
    across tasks into rows of at most `part_turns` turns, whose texts concatenate in ``part`` order.
    The ``whole`` column flags rows of the first kind.

    Null roles and texts are treated as empty, and long texts are not truncated. Null turn numbers sort last, and ties
    are broken by role and text. Duplicate rows become duplicate turns. Rows with a null ID form one conversation.
    Empty input produces no rows. Other columns are ignored.
    """

    def format_parts(batches: Batches) -> Iterator[list[tuple]]:
        rows = (
            row
            for batch in slice_text_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        buffer, buffered_chars = [], 0
        for (conv_id, range_id, is_whole), group in groupby(rows, lambda row: row[:3]):
            for chunk_index, chunk in enumerate(
                batched((Turn(*row[3:]) for row in group), part_turns)
            ):
                text, spans, n_escaped = render(chunk)
                loss_spans = [
                    span
                    for turn, span in zip(chunk, spans)
                    if turn.role in trained_roles
                ]
                buffer.append(
                    (
                        conv_id,
                        (range_id, chunk_index),
                        text,
                        len(chunk),
                        n_escaped,
                        loss_spans,
                        is_whole,
                    )
                )
                if (buffered_chars := buffered_chars + len(text)) >= SLICE_BYTES:
                    yield buffer
                    buffer, buffered_chars = [], 0
        yield buffer

    schema = (
        "conv_id bigint, part struct<stretch: bigint, piece: bigint>, text string, n_turns bigint, n_escaped bigint, "
        "loss_spans array<struct<start: int, end: int>>, whole boolean"
    )
    return map_batches(_partition_turns(turns, part_turns), format_parts, schema)


def audit(formatted: DataFrame) -> DataFrame:
    """Parse and checksum formatted conversations, for comparing an export with its source or another export.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256``, over each turn's role and content, each followed by a
    newline; ``loss_chars`` and ``loss_sha256``, over the unescaped text under the loss mask; ``formatted_chars``; and
    ``n_escaped``.

    Scans `formatted` twice. Conversations flagged ``whole`` are hashed without a shuffle. The rest are shuffled
    because hashing is order-dependent: each conversation's parts stream sequentially through a single task.
    """

    def hash_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = n_escaped = 0
        for part in parts:
            for (role, content), _ in parse(part["text"]):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(part["text"])
            n_escaped += part["n_escaped"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
            n_escaped,
        )

    def hash_batches(batches: Batches) -> Iterator[Sequence[tuple]]:
        parts = (
            part for batch in slice_text_batches(batches) for part in batch.to_pylist()
        )
        return batched(
            starmap(hash_conversation, groupby(parts, lambda part: part["conv_id"])),
            10_000,
        )

    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, n_escaped bigint"
    )
    multipart = (
        formatted.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_batches(formatted.filter("whole"), hash_batches, schema).union(
        map_batches(multipart, hash_batches, schema)
    )
