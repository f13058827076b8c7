"""PII candidate span generation and feature extraction in Spark SQL."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from isobarn.llm.boosting import LEVELS

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

_OCTET = r"0*+(?:25[0-5]|2[0-4]\d|1?\d?\d)?"


class CandidateGenerator(NamedTuple):
    """A regex, a cheap prefilter every matching text passes (`hint`), and a rule that confirms PII (`certain`)."""

    kind: str
    pattern: str
    hint: str = "has_digit"
    certain: str = "false"


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long runs of characters.
GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="contains(text, '@')",
        certain="true",
    ),
    CandidateGenerator(
        "ip",
        r"(?<!\d)\d++\.\d++\.\d++\.\d++",
        certain=rf"value RLIKE r'\A(?:{_OCTET}\.){{3}}{_OCTET}\z'",
    ),
    CandidateGenerator(
        "card", r"\d(?:[ -]?\d)++", certain="luhn AND length(digits) >= 16"
    ),
    CandidateGenerator(
        "phone", r"\+\d[ ().0-9-]+\d", certain="length(digits) BETWEEN 8 AND 15"
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        hint="contains(text, 'at]') OR contains(text, 'at)')",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        hint="contains(text, ':')",
    ),
    CandidateGenerator("card", r"(?<![\d-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{3,7}+(?!\d)"),
    CandidateGenerator(
        "phone", r"(?<![\w+-])\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]\d{3,4}+(?!\d)"
    ),
    CandidateGenerator("national_id", r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)"
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]{16,}+"
    ),
)

_CONTEXT_CHARACTERS = 32
_PII_CUES = (
    "call|tel|phone|mobile|fax|contact|e?mail|card|visa|amex|ssn|security|iban|account|ip|host|address|"
    "token|secret|key|password|bearer"
)
_NON_PII_CUES = "order|invoice|tracking|serial|part|isbn|ref|sku|version|build|commit|checksum|sha\\d*|md5|total|page"
_UNITS = "%|kg|km|ms|bytes|items|units|people|dollars|euros"


def _preceded_by_cue(cues: str) -> str:
    return rf"before RLIKE r'(?i)(?<![a-z])(?:{cues})(?![a-z])\W*+(?:[a-z]{{1,6}}+\W*+){{0,2}}\z'"


_FEATURE_EXPRS = (
    *(f"generator = {i}" for i in range(len(GENERATORS))),
    "base",
    "luhn",
    "length(value)",
    "length(digits)",
    *(
        f"regexp_count(value, r'[{char_class}]')"
        for char_class in ("a-f", "g-z", "A-Z", " ", ".", "-", ":", "(")
    ),
    "contains(value, '::')",
    _preceded_by_cue(_PII_CUES),
    _preceded_by_cue(_NON_PII_CUES),
    r"before RLIKE r'[=:] ?[\x22\x27]?\z'",
    r"before RLIKE r'[\w.+-]\z'",
    r"after RLIKE r'\A[.:-]?\w'",
    rf"after RLIKE r'\A (?:{_UNITS})(?!\w)'",
)
FEATURES = tuple(f"feature_{i}" for i in range(len(_FEATURE_EXPRS)))


def find_candidates(texts: DataFrame) -> DataFrame:
    """Return doc_id, kind, start, end (code points, end exclusive), `base` and `FEATURES` for every generator match.

    Each generator's matches are leftmost and non-overlapping, but matches from different generators may overlap. `base`
    flags rule-confirmed matches. Offsets are running sums of match and gap lengths, so full texts are never shuffled.
    """

    def case_by_generator(branches: list[str]) -> str:
        return f"CASE generator {' '.join(f'WHEN {i} THEN {branch}' for i, branch in enumerate(branches))} END"

    prefilters = ", ".join(
        f"if({generator.hint}, {i}, NULL)" for i, generator in enumerate(GENERATORS)
    )
    values = case_by_generator(
        [
            f"regexp_extract_all(text, r'{generator.pattern}', 0)"
            for generator in GENERATORS
        ]
    )
    gaps = case_by_generator(
        [f"split(text, r'{generator.pattern}')" for generator in GENERATORS]
    )
    matches = (
        texts.selectExpr("doc_id", "text", "text RLIKE '[0-9]' AS has_digit")
        .selectExpr("doc_id", "text", f"explode(array({prefilters})) AS generator")
        .filter("generator IS NOT NULL")
        # Exploding single-element arrays prevents the optimizer from re-evaluating the regex in the filter and each use.
        .selectExpr("*", f"explode(array({values})) AS value")
        .filter("size(value) > 0")
        .selectExpr("doc_id", "generator", "value", f"explode(array({gaps})) AS gaps")
        .selectExpr(
            "*",
            "slice(gaps, 1, size(value)) AS before",
            "slice(gaps, 2, size(value)) AS after",
        )
        .selectExpr(
            "doc_id",
            "generator",
            "posexplode(arrays_zip(before, value, after)) AS (number, found)",
        )
    )
    with_offsets = (
        matches.selectExpr(
            "* EXCEPT (found)",
            "found.value",
            "length(found.before) + length(found.value) AS advance",
            f"right(found.before, {_CONTEXT_CHARACTERS}) AS before",
            f"left(found.after, {_CONTEXT_CHARACTERS}) AS after",
        )
        .repartition("doc_id")
        .selectExpr(
            "*",
            "sum(advance) OVER (PARTITION BY doc_id, generator ORDER BY number) AS end",
        )
    )
    luhn_term = "if(place % 2 = 0, int(digit), int(digit) * 2 - if(digit > '4', 9, 0))"
    luhn_sum = f"aggregate(transform(split(reverse(digits), ''), (digit, place) -> {luhn_term}), 0, (a, b) -> a + b)"
    validated = (
        with_offsets.selectExpr("*", "regexp_replace(value, '[^0-9]+', '') AS digits")
        .selectExpr(
            "*",
            f"if(length(digits) BETWEEN 13 AND 19, {luhn_sum} % 10 = 0, false) AS luhn",
        )
        .selectExpr(
            "*",
            f"{case_by_generator([generator.certain for generator in GENERATORS])} AS base",
        )
    )
    features = (
        f"least(int({expr}), {LEVELS - 1}) AS {name}"
        for expr, name in zip(_FEATURE_EXPRS, FEATURES)
    )
    kind = case_by_generator([f"'{generator.kind}'" for generator in GENERATORS])
    return validated.selectExpr(
        "doc_id",
        f"{kind} AS kind",
        "end - length(value) AS start",
        "end",
        "base",
        *features,
    )
