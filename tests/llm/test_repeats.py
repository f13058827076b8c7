"""Test substring deduplication against a brute-force sliding window, and suffix sorting against `sorted`."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isobarn.llm.repeats import remove_duplicate_substrings
from isobarn.llm.suffix_sort import SuffixSorter
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    with_duplicate_and_null_ids,
)


def find_repeats_brute_force(texts, length=100):
    seen, results = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], kept_bytes)
        )
    return results


def collect_repeats(docs, **options):
    rows = remove_duplicate_substrings(docs, **options).collect()
    return sorted(
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed],
            bytes(row.kept),
        )
        for row in rows
    )


def generate_repetitive_texts(seed):
    rng = random.Random(seed)
    original = generate_words(rng, 150)
    phrase = " ".join(generate_words(rng, 30)).encode()[:90].decode(errors="ignore")
    window = "".join(rng.choices("abcdefgh", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        window,
        f"<{window}>",
        f"[{window[:99]}]",
        window[:50],
        window[50:],
        window + window + "." + window,
    ]
    texts += [
        "a" * 99,
        "a" * 100,
        "b" * 101,
        "\0" * 700,
        "é" * 400,
        "xy" * 50 + "x",
        "雨が降る " * 90,
    ]
    texts += [
        " ".join(apply_random_edits(rng, original, n_edits))
        for n_edits in (0, 0, 1, 2, 5, 20)
    ]
    texts += [
        " ".join(
            [
                *generate_words(rng, rng.randint(0, 9)),
                phrase,
                *generate_words(rng, rng.randint(0, 9)),
            ]
        )
        for _ in range(120)
    ]
    texts += [
        " ".join(generate_words(rng, period) * 12) for period in (1, 3, 8, 17, 40)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(100, 400_000), (100, 300), (32, 2_000)]
)
def test_substring_deduplication_matches_brute_force(spark, length, bucket_suffixes):
    texts = generate_repetitive_texts(bucket_suffixes)
    actual = collect_repeats(
        documents(spark, texts), length=length, bucket_suffixes=bucket_suffixes
    )
    assert actual == find_repeats_brute_force(texts, length)


def test_finds_duplicate_substrings_throughout_long_texts(spark):
    rng = random.Random(4)
    original = generate_words(rng, 40_000)
    texts = {
        0: " ".join(original + apply_random_edits(rng, original, 900)),
        1: " ".join(apply_random_edits(rng, original, 3_000)),
    }
    assert collect_repeats(documents(spark, texts)) == find_repeats_brute_force(texts)


def test_duplicate_rows_do_not_count_as_duplicate_substrings(spark):
    texts = {0: "".join(map(str, range(80))), 1: None}
    assert collect_repeats(
        with_duplicate_and_null_ids(documents(spark, texts))
    ) == find_repeats_brute_force(texts)


def test_split_utf8_sequence_decodes_to_replacement_character(spark):
    prefix = "".join(map(str, range(80)))
    rows = (
        remove_duplicate_substrings(documents(spark, [prefix + "é", prefix + "è!"]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [prefix + "é", "�!"]


def test_empty_input_returns_no_rows(spark):
    assert collect_repeats(documents(spark, [])) == []


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("\0ab", min_size=1, max_size=5), st.integers(1, 60)),
        min_size=1,
    ),
    st.integers(1, 4),
)
def test_sorts_suffixes_with_long_common_prefixes(fragments, step):
    text = "".join(fragment * count for fragment, count in fragments).encode()
    suffix_array = SuffixSorter(np.frombuffer(text, np.uint8)).sort(
        np.arange(0, len(text), step)
    )
    assert suffix_array.tolist() == sorted(
        range(0, len(text), step), key=lambda start: text[start:]
    )
