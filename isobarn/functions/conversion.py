"""Parse the flat table's string columns as numbers and timestamps. Invalid input returns null instead of raising."""

from collections.abc import Sequence

from isobarn.schemas import DECIMAL, TIMESTAMP

_NUMBER = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_PLAIN_NUMBER = r"-?+\d{1,9}+(?:\.\d++)?+"
_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d?:\d\d\z"
_CLOCK = r"\A(?:0[1-9]|1[0-2]):[0-5]\d [AP]M\z"
_EPOCH = r"\A\d{1,12}\z"


def to_decimal(text: str) -> str:
    """Parse a decimal, rounding half away from zero; null on overflow.

    A sign, an exponent and surrounding spaces are allowed.
    """
    return f"CASE WHEN {text} RLIKE r'{_NUMBER}' THEN {checked_decimal(text)} END"


def checked_decimal(text: str) -> str:
    """Like `to_decimal`, for a string already validated as numeric.

    Rescaling a value such as 1e-999999999 would stall the task, so values in scientific notation are first cast to
    double to check their magnitude: zero or tiny values return 0.00, and huge values return null.
    """
    is_plain = f"NOT (contains({text}, 'e') OR contains({text}, 'E'))"
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    bounded = f"CASE WHEN {is_plain} THEN {text} WHEN {magnitude} < 1e-3 THEN '0' WHEN {magnitude} < 1e11 THEN {text} END"
    return f"try_cast({bounded} AS {DECIMAL})"


def all_decimals(columns: Sequence[str]) -> str:
    """Check that every column is null or parseable by `to_decimal`.

    Nearly all rows contain only short, plain numbers, so the fast path is a single regex match over the concatenated
    values, with no casts. Other rows fall back to checking each value.
    """
    joined = "concat_ws('|', {}, '')".format(
        ", ".join(f"coalesce({column}, '0')" for column in columns)
    )
    all_plain = rf"{joined} RLIKE r'\A(?:{_PLAIN_NUMBER}\|){{{len(columns)}}}+\z'"
    all_parseable = f"forall(array({', '.join(columns)}), item -> item IS NULL OR {to_decimal('item')} IS NOT NULL)"
    return f"({all_plain} OR {all_parseable})"


def to_time(text: str) -> str:
    """Parse a valid `yyyy-MM-dd H:mm` string as a timestamp without time zone."""
    return f"CASE WHEN {text} RLIKE r'{_TIME}' THEN try_cast({text} AS {TIMESTAMP}) END"


def to_epoch(text: str) -> str:
    """Parse 1 to 12 ASCII digits as Unix epoch seconds."""
    return f"CASE WHEN {text} RLIKE r'{_EPOCH}' THEN try_cast({text} AS BIGINT) END"


def clock_to_minutes(text: str) -> str:
    """Convert a 12-hour time such as '06:12 PM' to minutes since midnight; '12:05 AM' returns 5."""
    hours = f"try_cast(substring({text}, 1, 2) AS INT) % 12 + if(endswith({text}, 'PM'), 12, 0)"
    return f"CASE WHEN {text} RLIKE r'{_CLOCK}' THEN ({hours}) * 60 + try_cast(substring({text}, 4, 2) AS INT) END"
