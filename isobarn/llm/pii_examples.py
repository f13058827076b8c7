"""Synthetic training data for when no real annotations are available: fake PII, hard negatives and filler words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

# Characters to sample for each template placeholder. All other characters are literals.
_ALPHABETS = {
    "#": "0123456789",
    "h": "0123456789abcdef",
    "l": "abcdefghijklmnopqrstuvwxyz",
    "U": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "z": "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
}

_CARDS = ["#" * 16, "#### #### #### ####", "####-####-####-####", "3" + "#" * 14]
_PHONES = ["(###) ###-####", "###-###-####", "###.###.####", "0## #### ####"]
_KEYS = [
    "h" * 32,
    "h" * 40,
    "h" * 64,
    "z" * 24,
    "sk_" + "z" * 32,
    "UUUU#UU#UUU##UUU#UUU",
]

# Each entry is (PII label, value templates, cues that may precede the value).
_PATTERNS = (
    (
        True,
        ["llll.##@lllll.com", "lllll [at] llll [dot] org", "l.llll(at)lllll.net"],
        ["", "", "mail ", "contact: "],
    ),
    (
        True,
        ["1##.##.1##.#", "2001:db8:hhhh::hh:hhhh", ":".join(["hhhh"] * 8)],
        ["", "", "host ", "IP address "],
    ),
    (True, _CARDS, ["", "", "", "card ", "Visa: ", "card number is "]),
    (
        True,
        [*_PHONES, "+1 (###) 555-####", "+## ## #### ####"],
        ["", "", "call ", "Tel: ", "phone me on "],
    ),
    (True, ["###-##-####"], ["", "SSN ", "social security no. "]),
    (
        True,
        ["DE## #### #### #### #### ##", "GB##UUUU##############"],
        ["", "IBAN ", "account: "],
    ),
    (
        True,
        _KEYS,
        [
            'token = "',
            "api_key=",
            "secret: ",
            "Bearer ",
            "password is ",
            "ACCESS_KEY='",
        ],
    ),
    (
        False,
        [*_CARDS, *_PHONES, "###-##-####"],
        ["order ", "Invoice no. ", "tracking: ", "serial ", "part #", "ref "],
    ),
    (False, _KEYS, ["commit ", "checksum: ", "sha256=", "build ", "md5 ", ""]),
    (
        False,
        [
            "##",
            "###",
            "19##",
            "#####",
            "#.#",
            "##.##",
            "#,###,###",
            "########",
            "###-###",
            "## ## ##",
        ],
        [""],
    ),
    (
        False,
        ["20##-0#-1#", "19##-20##", "20##-0#-1# 1#", "1#:3#:0#", "978-#-###-#####-#"],
        ["", "", "on "],
    ),
    (
        False,
        ["19## 19## 20## 20##", "### ### ###", "# ### ### ###"],
        ["total ", "page "],
    ),
    (
        False,
        [
            "#.#.9###.##",
            "##.#.3####.###",
            "#." + "#" * 15,
            "1" + "#" * 9,
            "1" + "#" * 12,
        ],
        ["", "", "version "],
    ),
    (
        False,
        [
            "lllll-llllll-20##-lll",
            "lll/lllllll/llll_##",
            "llllllllllllllll#",
            "#" * 24,
            "## " * 9 + "#",
        ],
        [""],
    ),
)
_PREFIXES = [
    "",
    "Ullll ll llllll ",
    "lll, lllll. ",
    "lllll.\n",
    "llll | ",
    "UUUU!! ",
    "lll*** ",
    "lllll (",
]
_SUFFIXES = [
    "",
    " lll lllll.",
    ". Ulll ll",
    ", llll",
    "\nUllll",
    " | lll",
    "!! UUU",
    "%%% ll",
    '" llll',
    ") lll",
]


def generate_synthetic_annotations(
    spark: SparkSession, count: int = 12_000
) -> DataFrame:
    """Deterministically generate `count` short documents with doc_id, text and PII `spans` (start, end)."""

    def pick_sql(column: str, salt: str) -> str:
        return f"{column}[pmod(xxhash64(id, '{salt}'), size({column}))]"

    def fill_template_sql(column: str) -> str:
        char_hash = f"xxhash64(id, '{column}', place)"
        when_clauses = " ".join(
            f"WHEN '{placeholder}' THEN substr('{alphabet}', int(pmod({char_hash}, {len(alphabet)})) + 1, 1)"
            for placeholder, alphabet in _ALPHABETS.items()
        )
        template_chars = f"split({pick_sql(column, column)}, '')"
        return f"concat_ws('', transform({template_chars}, (mark, place) -> CASE mark {when_clauses} ELSE mark END))"

    patterns = array(*(struct(*map(lit, pattern)) for pattern in _PATTERNS))
    typed_patterns = patterns.cast(
        "ARRAY<STRUCT<personal: BOOLEAN, formats: ARRAY<STRING>, cues: ARRAY<STRING>>>"
    )
    options = {
        "patterns": typed_patterns,
        "openings": lit(_PREFIXES),
        "closings": lit(_SUFFIXES),
    }
    sampled = (
        spark.range(count)
        .withColumns(options)
        .selectExpr("*", f"inline(array({pick_sql('patterns', 'pattern')}))")
    )
    parts = sampled.selectExpr(
        "id",
        "personal",
        f"concat({fill_template_sql('openings')}, {pick_sql('cues', 'cue')}) AS lead",
        f"{fill_template_sql('formats')} AS value",
        f"{fill_template_sql('closings')} AS rest",
    )
    span = "named_struct('start', length(lead), 'end', length(lead) + length(value))"
    spans = f"if(personal, array({span}), array()) AS spans"
    return parts.selectExpr("id AS doc_id", "concat(lead, value, rest) AS text", spans)
