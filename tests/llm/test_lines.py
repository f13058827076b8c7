"""Tests for line deduplication against a brute-force reference that compares each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from isobarn.llm.lines import dedup_lines, drop_duplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_duplicate_and_null_ids,
    split_words,
)


def brute_force_all_pairs(texts, width=5, threshold=Fraction(4, 5)):
    seen, results = [], []
    for doc_id in sorted(texts):
        lines, removed = [] if texts[doc_id] is None else texts[doc_id].split("\n"), []
        for position, line in enumerate(lines):
            if words := split_words(line):
                shingles = {
                    tuple(words[start : start + width])
                    for start in range(max(len(words) - width + 1, 1))
                }
                if any(
                    len(shingles & other) >= threshold * len(shingles | other)
                    for other in seen
                    if shingles & other
                ):
                    removed.append(position)
                seen.append(shingles)
        text = (
            "\n".join(
                line for position, line in enumerate(lines) if position not in removed
            )
            if lines
            else None
        )
        results.append((doc_id, text, len(lines), removed))
    return results


def generate_overlapping_lines(seed):
    rng = random.Random(seed)
    lines = ["", " ", "Menu", "menu", "Menu\r", "a a a a a a a a", "a a a a a"] * 3
    for length in (3, 6, 9, 14, 24, 45, 60, 130):
        original = shifted = generate_words(rng, length)
        lines += [
            rng.choice(" \t").join(apply_random_edits(rng, original, rng.randint(0, 3)))
            for _ in range(12)
        ]
        lines += [
            " ".join(
                shifted := shifted[1 + length // 15 :]
                + generate_words(rng, 1 + length // 15)
            )
            for _ in range(6)
        ]
        lines += [
            " ".join(original[: round(length * ratio)])
            for ratio in (0.7, 0.8, 0.85, 0.9)
        ]
        lines += ["  ".join(original * repeats) for repeats in (2, 7)]
    lines += [" ".join(apply_random_edits(rng, original, 3)) for _ in range(60)]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)),
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (1, 0.8), (2, 0.5)])
def test_removed_lines_match_brute_force(spark, monkeypatch, width, threshold):
    # Lower the limit so that some token counts are broadcast and the rest are shuffled.
    monkeypatch.setattr("isobarn.llm.lines._FREQUENT_TOKENS", 20)
    texts = generate_overlapping_lines(width)
    actual = dedup_lines(documents(spark, texts), width, threshold).collect()
    assert sorted(map(tuple, actual)) == brute_force_all_pairs(
        texts, width, Fraction(str(threshold))
    )


@pytest.mark.parametrize("width", [5, 6])
def test_prefilter_has_no_false_negatives_at_threshold(spark, width):
    # Varying word lengths put local minima at all positions, including line ends. The ids are the BIGINT min and max.
    rng, pairs = random.Random(width), []
    for _ in range(300):
        num_trimmed = rng.randint(1, 4)
        line = [
            f"{rng.getrandbits(rng.randint(16, 60)):x}"
            for _ in range(5 * num_trimmed + width - 1)
        ]
        start = rng.randint(0, num_trimmed)
        trimmed_line = line[
            start : len(line) - num_trimmed + start - rng.choice((0, 0, 1))
        ]
        pairs.append(rng.sample([" ".join(line), " ".join(trimmed_line)], 2))
    texts = dict(
        zip(
            (-(2**63), 2**63 - 1), map("\n".join, zip(*pairs, strict=True)), strict=True
        )
    )
    expected = brute_force_all_pairs(texts, width)
    assert 150 < len(expected[1][3]) < 250
    assert (
        sorted(map(tuple, dedup_lines(documents(spark, texts), width).collect()))
        == expected
    )


def test_handles_very_long_lines_and_documents_with_many_lines(spark):
    words = [f"w{i}" for i in range(50_004)]
    texts = [
        " ".join(words),
        " ".join(words[:40_004]),
        " ".join(words[10_001:]),
        "\n".join(words[:10_000] * 2),
    ]
    texts += [" ".join([*"abcdefghijklmn", letter * 300_000]) for letter in "xy"]
    actual = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [
        texts[0],
        "",
        texts[2],
        "\n".join(words[:10_000]),
        texts[4],
        "",
    ]


def test_preserves_columns_and_drops_only_documents_emptied_by_dedup(spark):
    docs_df = documents(spark, ["a\nb", "b\n\na", "b\nc", None, ""])
    deduped_df = drop_duplicate_lines(with_duplicate_and_null_ids(docs_df))
    assert deduped_df.columns == docs_df.columns
    expected = [
        (0, "a\nb", "clash"),
        (2, "c", "clash"),
        (3, None, "clash"),
        (4, "", "clash"),
    ]
    assert (
        sorted((row.doc_id, row.text, row.lines) for row in deduped_df.collect())
        == expected
    )


def test_empty_input_produces_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
