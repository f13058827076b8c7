"""Fallback JSON validation in Python, for the few documents too large or deeply nested for Spark's parser."""

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_STRING_OR_BRACKET = re.compile(rf"{_STRING}|(?P<opens>[\[{{])|(?P<closes>[\]}}])")
_STRING_OR_NUMBER = re.compile(
    rf"(?P<string>{_STRING})(?P<colon>\s*+:)?|-?\d[\d.eE+-]*+"
)

# Well within the limits of both the Spark and Python parsers.
_DEPTH = 100
_NUMBER_LENGTH = 300
_KEY_LENGTH = 10_000
_STRING_LENGTH = 4_000_000


class CheckedRecord(NamedTuple):
    """A raw record and its ingestion metadata. `sound` means it is exactly one JSON value with no duplicate keys."""

    text: str
    sound: bool
    is_object: bool
    local_time: str | None


def check_record(text: str) -> CheckedRecord:
    """Validate one JSON record and extract `location.localtime` if present."""
    try:
        *_, root = map(_parse_strictly, _split_by_depth(text))
    except ValueError:
        return CheckedRecord(text, False, False, None)
    location = root.get("location") if isinstance(root, dict) else None
    local_time = location.get("localtime") if isinstance(location, dict) else None
    return CheckedRecord(
        text,
        True,
        isinstance(root, dict),
        local_time if isinstance(local_time, str) else None,
    )


def check_lines(text: str) -> Iterator[CheckedRecord]:
    """Validate each non-blank line as a JSON record."""
    return (check_record(line) for line in text.split("\n") if line.strip(" \t\r"))


def has_key(text: str, key: str) -> bool | None:
    """Return whether the text is an object containing `key`, or None for invalid JSON. Duplicate keys are allowed."""
    try:
        *_, root = map(_parse, _split_by_depth(text))
    except ValueError:
        return None
    return isinstance(root, dict) and key in root


def within_limits(text: str) -> str:
    """Rewrite valid JSON to fit Spark's parser limits.

    Deeply nested values and oversized strings become null, long keys get placeholders, and long numbers are quoted.
    """

    def sanitize_token(token: re.Match) -> str:
        if token["colon"]:
            return (
                token[0]
                if len(token[0]) <= _KEY_LENGTH
                else f'"long key at {token.start()}":'
            )
        if token["string"]:
            return token[0] if len(token[0]) <= _STRING_LENGTH else "null"
        return token[0] if len(token[0]) <= _NUMBER_LENGTH else f'"{token[0]}"'

    *_, root_json = _split_by_depth(text)
    return _STRING_OR_NUMBER.sub(sanitize_token, root_json)


def _split_by_depth(text: str) -> Iterator[str]:
    """Split JSON into fragments every `_DEPTH` levels, replacing nested fragments with null. The root comes last."""
    stack, depth, cursor = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        depth += token.lastgroup == "opens"
        if token.lastgroup and depth > 0 and depth % _DEPTH == 0:
            if token.lastgroup == "opens":
                stack[-1] += [text[cursor : token.start()], " null "]
                stack.append([])
                cursor = token.start()
            else:
                yield "".join(stack.pop()) + text[cursor : token.end()]
                cursor = token.end()
        depth -= token.lastgroup == "closes"
    yield "".join(chain(*stack[:1])) + (text[cursor:] if len(stack) == 1 else "")


def _parse_strictly(text: str) -> object:
    def reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict:
        if len(entries := dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return entries

    return _parse(text, reject_duplicate_keys)


def _parse(
    text: str, to_object: Callable[[list[tuple[str, object]]], dict] = dict
) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text,
        object_pairs_hook=to_object,
        parse_int=float,
        parse_constant=reject_constant,
    )
