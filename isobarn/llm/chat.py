r"""Format conversations as training windows with a token limit.

A turn is serialized as `<turn>`, its role, a line feed, its text, `</turn>` and a line feed. Roles and texts are escaped
by doubling backslashes and inserting one after the `<` of any delimiter; line feeds in a role become `\n`. Content can
therefore never be mistaken for a delimiter, and the format round-trips losslessly.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from isobarn.functions import exprs
from isobarn.llm.arrays import sizes_to_bounds, split_text_batches
from isobarn.llm.documents import CLEAN_TEXT_EXPR
from isobarn.llm.piece_model import PieceModel, read_model

_OPEN, _CLOSE = "<turn>", "</turn>\n"
_TURN = re.compile(f"{_OPEN}(.*?)\n(.*?){_CLOSE}", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

_MAX_POSITION = 2**63 - 1
# How a section uses a turn. The values also define the sort order within the section.
_AS_SYSTEM, _AS_HISTORY, _AS_OWN = range(3)
_ROWS_PER_BATCH = 256

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "window_no": pa.int64(),
        "text": pa.string(),
        "repeated_turns": pa.int32(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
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


class WindowBudget(NamedTuple):
    """Limits a window to `tokens`. Up to `history_turns` earlier turns may use half of what the system turn leaves.

    Conversations are partitioned into sections of `section_turns` turn numbers, to spread long ones across tasks.
    """

    tokens: int = 2048
    history_turns: int = 2
    section_turns: int = 512


DEFAULT_BUDGET = WindowBudget()


def build_chat_windows(
    turns: DataFrame,
    budget: WindowBudget = DEFAULT_BUDGET,
    model_path: str | None = None,
) -> DataFrame:
    """Split conversations (conv_id, turn, role, text) into windows at turn boundaries.

    Every turn is new in exactly one window. New turns are preceded by `repeated_turns` turns of context: the
    conversation's first system turn and the most recent history. Only new assistant text contributes to the loss:
    `loss_spans` marks it as code point offsets into `text`, and `loss_mask` marks it in the SentencePiece `ids`. A turn
    that exceeds the budget is not truncated; it gets its own window, flagged `over_budget`. A conversation's windows are
    ordered by section and window_no.

    Null roles and texts become empty strings. Turns are sorted by number (nulls last), role and text; duplicate rows are
    kept. History only crosses a section boundary for consecutive turn numbers. Rows with a null conv_id are dropped.
    """
    if (
        not 0 <= budget.history_turns <= budget.section_turns
        or budget.section_turns < 1
    ):
        raise ValueError("a section must hold a turn, and all the history")
    model = PieceModel(read_model(model_path))
    partition_keys = ["conv_id", "section"]
    partitioned = (
        _assign_sections(turns, budget)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "use", "place", "role", "text")
    )
    return partitioned.mapInArrow(
        partial(_format_windows, model, budget), from_arrow_schema(_WINDOW_SCHEMA)
    )


def parse_window(text: str) -> list[tuple[str, str]]:
    """Parse a window's text into one (role, text) pair per turn."""
    return [
        (unescape(role), unescape(content)) for role, content in _TURN.findall(text)
    ]


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums of the window contents, for reconciliation with the source.

    turns_sha256 covers the role, line feed, text and line feed of each new turn; loss_sha256 covers the unescaped loss
    spans. Hashing is order-dependent, so each conversation streams through a single task, one window at a time.
    """
    sort_keys = ["conv_id", "section", "window_no"]
    projected = windows.select(*sort_keys, "text", "repeated_turns", "loss_spans")
    return (
        projected.repartition("conv_id")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))
    )


def escape(text: str) -> str:
    """Escape backslashes and turn delimiters so the text can be embedded in a window."""
    return (
        text.replace("\\", "\\\\")
        .replace("<turn>", r"<\turn>")
        .replace("</turn>", r"<\/turn>")
    )


def unescape(text: str) -> str:
    """Restore an escaped role or text to its original value."""
    return _ESCAPED.sub(lambda match: "\n" if match[1] == "n" else match[1], text)


def _assign_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to its section, and replicate it to sections that need it as their system turn or history."""
    section_size = budget.section_turns
    cleaned = turns.where("conv_id IS NOT NULL").selectExpr(
        "CAST(conv_id AS BIGINT) AS conv_id",
        f"coalesce(CAST(turn AS BIGINT), {_MAX_POSITION}) AS place",
        "coalesce(make_valid_utf8(role), '') AS role",
        CLEAN_TEXT_EXPR,
    )
    assigned = cleaned.selectExpr(
        "*",
        f"(place - pmod(place, {section_size})) DIV {section_size} AS section",
        f"{_AS_OWN} AS use",
    )
    boundary_turns = assigned.where(
        f"pmod(place, {section_size}) >= {section_size - budget.history_turns}"
    )
    history = boundary_turns.selectExpr(
        *cleaned.columns, "section + 1 AS section", f"{_AS_HISTORY} AS use"
    )

    first_turn_expr = "min(struct(section AS home, place, role, text)) AS first"
    system_turns = (
        assigned.where("role = 'system'")
        .groupBy("conv_id")
        .agg(*exprs(first_turn_expr))
        .select("conv_id", "first.*")
    )
    system_replicas = (
        assigned.select("conv_id", "section")
        .distinct()
        .join(system_turns, "conv_id")
        .where("section > home")
    )
    return assigned.union(history).union(
        system_replicas.selectExpr(*cleaned.columns, "section", f"{_AS_SYSTEM} AS use")
    )


@dataclass
class _EncodedTurn:
    """A turn's header, escaped text and closing delimiter, each stored as text and as token ids."""

    section: tuple[int, int] = field(compare=False)
    use: int = field(compare=False)
    place: int
    role: str
    parts: tuple[str, str, str]
    ids: list[np.ndarray] = field(compare=False)

    @property
    def tokens(self) -> int:
        return sum(map(len, self.ids))


def _format_windows(
    model: PieceModel, budget: WindowBudget, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    windows = (
        {
            "conv_id": conv_id,
            "section": section,
            "window_no": window_no,
            **_render_window(context_turns, new_turns, model.begin_id, budget),
        }
        for (conv_id, section), turns in groupby(
            _encode_turns(model, batches), attrgetter("section")
        )
        for window_no, (context_turns, new_turns) in enumerate(
            _split_into_windows(turns, budget)
        )
    )
    return _to_record_batches(windows, _WINDOW_SCHEMA)


def _encode_turns(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[_EncodedTurn]:
    for batch in split_text_batches(batches):
        rows = batch.to_pylist()
        parts = [
            (
                f"{_OPEN}{escape(row['role']).replace('\n', r'\n')}\n",
                escape(row["text"]),
                _CLOSE,
            )
            for row in rows
        ]
        encoded = model.encode(
            pa.array([part for turn_parts in parts for part in turn_parts]), whole=False
        )
        token_ids = batched(
            np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]), 3
        )
        for row, turn_parts, turn_token_ids in zip(rows, parts, token_ids, strict=True):
            yield _EncodedTurn(
                (row["conv_id"], row["section"]),
                row["use"],
                row["place"],
                row["role"],
                turn_parts,
                [*turn_token_ids],
            )


def _split_into_windows(
    section: Iterable[_EncodedTurn], budget: WindowBudget
) -> Iterator[tuple[list[_EncodedTurn], list[_EncodedTurn]]]:
    """Yield each window's context turns and new turns. Memory stays bounded even if many rows share a turn number."""
    system_turns, turns = [], []
    for chunk in batched(section, 2 * budget.section_turns + 1):
        system_turns += [turn for turn in chunk if turn.use == _AS_SYSTEM]
        turns = turns[max(len(turns) - budget.history_turns, 0) :] + [
            turn for turn in chunk if turn.use != _AS_SYSTEM
        ]
        token_offsets = sizes_to_bounds([turn.tokens for turn in turns])
        first_new = len(turns) - sum(turn.use == _AS_OWN for turn in chunk)
        while first_new < len(turns):
            available_tokens = (
                budget.tokens - 1 - sum(turn.tokens for turn in system_turns)
            )
            history_budget = max(
                min(available_tokens // 2, available_tokens - turns[first_new].tokens),
                0,
            )
            start = max(
                first_new - budget.history_turns,
                token_offsets.searchsorted(token_offsets[first_new] - history_budget),
            )
            # Start the history after the system turn to avoid including it twice, even if that drops earlier turns.
            start = max(
                [
                    start,
                    *(
                        index + 1
                        for index in range(start, first_new)
                        if turns[index] in system_turns
                    ),
                ]
            )
            stop = max(
                first_new + 1,
                token_offsets.searchsorted(
                    token_offsets[start] + available_tokens, "right"
                )
                - 1,
            )
            if stop < len(turns):
                # Prefer ending on an assistant turn, so a prompt stays in the same window as its response.
                stop = next(
                    (
                        end
                        for end in range(stop, first_new, -1)
                        if turns[end - 1].role == "assistant"
                    ),
                    stop,
                )
            yield system_turns + turns[start:first_new], turns[first_new:stop]
            system_turns = (
                system_turns
                or [turn for turn in turns[first_new:stop] if turn.role == "system"][:1]
            )
            first_new = stop


def _render_window(
    context_turns: list[_EncodedTurn],
    new_turns: list[_EncodedTurn],
    bos_id: int,
    budget: WindowBudget,
) -> dict:
    parts = [part for turn in context_turns + new_turns for part in turn.parts]
    token_ids = [
        part_ids for turn in context_turns + new_turns for part_ids in turn.ids
    ]
    target_indices = [
        3 * index + 1
        for index, turn in enumerate(new_turns, len(context_turns))
        if turn.role == "assistant"
    ]
    char_offsets = sizes_to_bounds([len(part) for part in parts])
    loss_mask = np.repeat(
        np.bincount(np.array(target_indices, int), minlength=len(parts)) > 0,
        [len(part_ids) for part_ids in token_ids],
    )
    return {
        "text": "".join(parts),
        "repeated_turns": len(context_turns),
        "loss_spans": [
            {"start": char_offsets[index], "end": char_offsets[index + 1]}
            for index in target_indices
        ],
        "ids": np.concatenate([[bos_id], *token_ids], dtype=np.int32),
        "loss_mask": np.append(False, loss_mask),
        "over_budget": len(loss_mask) + 1 > budget.tokens,
    }


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    windows = (
        window for batch in split_text_batches(batches) for window in batch.to_pylist()
    )
    return _to_record_batches(
        (
            _summarize_conversation(*group)
            for group in groupby(windows, itemgetter("conv_id"))
        ),
        _DIGEST_SCHEMA,
    )


def _summarize_conversation(conv_id: int, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        new_turns = parse_window(window["text"])[window["repeated_turns"] :]
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        for name, increment in zip(
            counts,
            (len(new_turns), len(loss_text), len(window["text"]), 1),
            strict=True,
        ):
            counts[name] += increment
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(rows, _ROWS_PER_BATCH)
    )
