"""Builders for small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size count token tokens place line lines words row original bucket block anchor start end ids kept score stratum "
    "copies component_id n_shingles n_words quality removed_lines spans kind rank section"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "One",
    "two  words",
    "two\twords\n",
    "É é nbsp em \x1c\x85 ▁marked ▁",
    "\x00\x00 nul \x00",
    "🌧️ 雨が降る \U0001f9ff �",
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate `count` words from random syllables. A few short words occur frequently."""
    syllables = ["ka", "lo", "mi", "nu", "pé", "ra", "si", "to", "vü", "ze", "an", "or"]
    return [
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))
        for _ in range(count)
    ]


def paragraphs(rng: random.Random, count: int) -> str:
    """Generate `count` words of text, split into sentences and lines."""
    words, sentences = generate_words(rng, count), []
    while words:
        sentence_length = rng.randint(5, 14)
        sentences.append(
            " ".join(words[:sentence_length]).capitalize() + "." + rng.choice("  \n")
        )
        words = words[sentence_length:]
    return "".join(sentences).strip()


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    result = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(result) + 1)
        result[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return result


def junk(rng: random.Random, count: int) -> str:
    """Generate all-caps, symbol-heavy or tabular text that is long and varied enough to pass the base rules."""
    words = generate_words(rng, count)
    return rng.choice(
        [
            " ".join(f"{word.upper()}!!" for word in words),
            "### ".join(words),
            " | ".join(words),
        ]
    )


def documents(
    spark: SparkSession,
    texts: list[str | None] | dict[int, str | None],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a documents DataFrame with `lang`, `source` and the conflicting columns.

    Document ids are the keys of a dict, or the zero-based positions in a list.
    """
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").coalesce(
        num_partitions
    )
    return with_conflicting_columns(
        df.withColumns({"lang": lit("xx"), "source": lit("web")})
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns. Operators must ignore them."""
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def with_duplicate_and_null_ids(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Duplicate every row and add a third copy with a null id."""
    return df.union(df).unionByName(df.withColumn(id_column, lit(None).cast("bigint")))
