"""Strict JSON validation and schemaless access to parsed documents (VARIANT values).

Extracting part of a variant as a variant copies it, so the helpers take a path and, where useful, a target type.
"""

from collections.abc import Iterable

EMPTY_STRUCT = "STRUCT< >"
"""Target type for counting values without reading their fields. The space keeps it from lexing as `<>`."""

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_DECIMAL_DIGITS = 38
_NO_EXTENSIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def _wrap_with_checksum(text: str) -> str:
    """Wrap the text in a JSON array with its checksum: `[text, xxhash64(text)]`.

    Spark's parsers stop after the first value and ignore trailing content. In this array, the second element equals
    the checksum only if the text is exactly one value.
    """
    return f"concat('[', {text}, ',', CAST(xxhash64({text}) AS STRING), ']')"


def parse_strict(text: str) -> str:
    """Parse JSON into a variant with the value at path `$[0]`.

    Returns null unless the text is exactly one JSON value with no duplicate keys in any object.
    """
    checksum_matches = f"try_variant_get(pair, '$[1]', 'BIGINT') = xxhash64({text})"
    return f"get(filter(array(try_parse_json({_wrap_with_checksum(text)})), pair -> {checksum_matches}), 0)"


def is_json(text: str) -> str:
    """Check whether the text is exactly one JSON value, allowing duplicate keys. Never null."""
    pair = f"from_json({_wrap_with_checksum(text)}, 'ARRAY<STRING>', {_NO_EXTENSIONS})"
    return f"(get({pair}, 1) <=> CAST(xxhash64({text}) AS STRING))"


def parse(text: str) -> str:
    """Parse an already validated JSON document into a variant."""
    return f"try_parse_json({text})"


def parse_for_text(text: str) -> str:
    """Like `parse`, for documents whose numbers will be cast to strings.

    A number in scientific notation is stored as a double and would render as '1.0E7'. In the rare documents that may
    contain one, exponents are expanded first so the numbers parse as decimals. JSON strings are unchanged.
    """
    tokens = rf"""regexp_extract_all({text}, r'{_STRING}|\d[\d.]*+(?:[eE][+-]?\d++)?|[^"\d]++', 0)"""
    rewritten = rf"transform({tokens}, token -> if(token RLIKE r'\A[\d.]++[eE]', {_expand_exponent('token')}, token))"
    return parse(
        f"if({text} RLIKE '[0-9][eE][-+0-9]', concat_ws('', {rewritten}), {text})"
    )


def _expand_exponent(number: str) -> str:
    """Convert an unsigned number from scientific to plain notation, unless no decimal type could hold it."""
    integer, fraction, exponent = (
        rf"regexp_extract({number}, r'(\d+)\.?(\d*)[eE](.+)', {n})" for n in (1, 2, 3)
    )
    zeros = f"'{'0' * _DECIMAL_DIGITS}'"
    point_pos = f"{_DECIMAL_DIGITS + 1} + length({integer}) + int({exponent})"
    shifted = f"overlay(concat({zeros}, {integer}, {fraction}, {zeros}) PLACING '.' FROM {point_pos} FOR 0)"
    trimmed = rf"regexp_replace({shifted}, r'\A0+(?=\d)|\.?0*+\z', '')"
    return rf"""CASE WHEN {number} RLIKE r'\A[0.]++[eE]' THEN '0'
        WHEN abs(double({exponent})) <= {_DECIMAL_DIGITS} THEN {trimmed} ELSE {number} END"""


def may_exceed_parser_limits(text: str) -> str:
    """Check whether the text may exceed Spark's parser limits on size, nesting depth, or number or key length."""
    long_token = r'\d{300}|(?<!\\)"(?:[^"\\]|\\.){10000,}+"\s*+:'
    return f"(octet_length({text}) > 4000000 OR regexp_count({text}, r'[\\[{{]') > 990 OR {text} RLIKE r'{long_token}')"


def non_blank_lines(text: str) -> str:
    """Split the text into lines, keeping those with anything besides spaces, tabs and carriage returns."""
    return rf"filter(split({text}, r'\n'), line -> line RLIKE r'[^ \t\r]')"


def variant_at(variant: str, path: str) -> str:
    """Extract the variant at a case-sensitive path. A missing path returns SQL null; a JSON null is preserved."""
    return f"try_variant_get({variant}, '{path}')"


def read_as(variant: str, path: str, kind: str) -> str:
    """Extract the value at `path` as Spark type `kind`. Values that fail to cast, at any depth, become null."""
    return f"try_variant_get({variant}, '{path}', '{kind}')"


def members(variant: str, path: str = "$", kind: str = "VARIANT") -> str:
    """Extract the array elements or object values at `path` as `kind`; other types return an empty array."""
    return f"coalesce({read_as(variant, path, f'ARRAY<{kind}>')}, map_values({entries(variant, path, kind)}), array())"


def member_count(variant: str) -> str:
    """Count the variant's array elements or object values (see `members`)."""
    return f"size({members(variant, kind=EMPTY_STRUCT)})"


def entries(variant: str, path: str = "$", kind: str = "VARIANT") -> str:
    """Extract the object at `path` as a map; null for non-objects."""
    return read_as(variant, path, f"MAP<STRING, {kind}>")


def string_struct_type(keys: Iterable[str]) -> str:
    """Build a struct type that reads the given object keys as strings.

    Strings are unchanged, numbers lose trailing fractional zeros, booleans and nested values become JSON strings, and
    missing keys and JSON nulls become null.
    """
    return "STRUCT<{}>".format(", ".join(f"{key}: STRING" for key in keys))


def is_object(variant: str, path: str = "$") -> str:
    """Check whether the value at `path` is a JSON object. Never null."""
    return f"({read_as(variant, path, EMPTY_STRUCT)} IS NOT NULL)"


def as_string(variant: str) -> str:
    """Cast the variant to string if it is a JSON string; null otherwise."""
    return f"CASE WHEN schema_of_variant({variant}) = 'STRING' THEN CAST({variant} AS STRING) END"


def as_number(variant: str) -> str:
    """Cast the variant to double if it is a JSON number; null otherwise, including for quoted numbers."""
    return f"CASE WHEN schema_of_variant({variant}) NOT IN ('STRING', 'BOOLEAN') THEN try_cast({variant} AS DOUBLE) END"


def json_type(text: str) -> str:
    """Return the type of a value serialized as compact JSON: object, array, string, boolean, null or number."""
    return f"""CASE substring({text}, 1, 1)
        WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"""


def variant_type(variant: str) -> str:
    """Return the `json_type` of a variant; null if the input is SQL null."""
    non_object_type = json_type(f"to_json({variant})")
    return f"CASE WHEN {is_object(variant)} THEN 'object' WHEN {variant} IS NOT NULL THEN {non_object_type} END"
