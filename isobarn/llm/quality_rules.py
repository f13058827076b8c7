"""Quality rules with cutoffs calibrated to bound the false rejection rate, following "Learn then Test" (2021).

Labelled texts are split in two. The proposal split defines, per stratum, a grid of increasingly strict cutoffs for all
rules at once. The holdout split tests each grid level's false rejection rate with an exact binomial test. Within a
stratum, fixed-sequence testing stops at the first failing level and needs no multiple-testing correction; across
strata, a Bonferroni correction applies. The passing level with the fewest misclassifications is selected.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from isobarn.functions import exprs
from isobarn.llm.arrays import Words, segment_sums, split_text_batches
from isobarn.llm.documents import (
    CLEAN_TEXT_EXPR,
    deduplicate_by_id,
    quality_labels,
    filter_by_ids,
)
from isobarn.llm.signals import WordSignals
from isobarn.session import checkpoint

FAILS_BASE_RULES = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_shouted",
    "n_letterless",
)

# Each rule's metric (higher is worse) and the minimum spread assumed for it among good documents.
_RULES = {
    "symbols": ("n_symbols / n_words", 0.05),
    "repeated_lines": ("n_dup_lines / n_lines", 0.15),
    "repeated_words": ("n_repeat_words / n_words", 0.15),
    "shouting": ("n_shouted / n_words", 0.05),
    "few_letters": ("n_letterless / n_words", 0.05),
    "long_words": ("word_chars / n_words", 1.0),
    "short_words": ("-word_chars / n_words", 1.0),
}
# Cutoff grid: each cutoff is this many spreads (99th percentile minus median) above the median.
_CUTOFF_LEVELS = (16, 11, 8, 6, 5, 4, 3.5, 3, 2.5, 2.25, 2, 1.75, 1.5, 1.25, 1)
_POOLED_GROUP = -1


class RiskGuarantee(NamedTuple):
    """With probability `confidence`, no stratum loses more than `risk` of its good texts that pass the base rules.

    The `most_strata` largest strata with at least `least_labels` good texts are calibrated separately. All others are
    pooled into one group.
    """

    risk: float = 0.05
    confidence: float = 0.95
    least_labels: int = 300
    most_strata: int = 50


DEFAULT_GUARANTEE = RiskGuarantee()


class CalibrationResult(NamedTuple):
    """A stratum's cutoffs by rule, with the numbers of good holdout texts rejected and tested."""

    cutoffs: dict[str, float]
    rejected: int
    tested: int


class QualityRules(NamedTuple):
    """The separately calibrated strata and results by group id. Groups without a result use only the base rules."""

    strata: Sequence[str | None]
    certificates: dict[int, CalibrationResult]

    @classmethod
    def calibrate(
        cls,
        metrics_df: DataFrame,
        labels: DataFrame,
        guarantee: RiskGuarantee = DEFAULT_GUARANTEE,
    ) -> "QualityRules":
        """Calibrate cutoffs on all labelled rows from `measure_documents`. Duplicate texts count as one sample."""
        labelled = metrics_df.filter(f"NOT {FAILS_BASE_RULES}").join(
            quality_labels(labels), "doc_id"
        )
        labelled = checkpoint(labelled.drop("doc_id").distinct())
        stratum_counts = (
            labelled.filter("good")
            .groupBy("stratum")
            .count()
            .filter(f"count >= {guarantee.least_labels}")
        )
        strata = [
            row.stratum
            for row in stratum_counts.orderBy(desc("count"), "stratum").take(
                guarantee.most_strata
            )
        ]

        grouped = labelled.withColumns(
            {
                "group": _stratum_group_id(strata),
                "proposes": expr("pmod(fingerprint, 3) = 0"),
            }
        )
        grids = _build_cutoff_grids(grouped.filter("proposes AND good"))
        level_counts = _count_levels_passed(
            grouped.filter("NOT proposes"), grids
        ).collect()
        alpha = (1 - guarantee.confidence) / max(len(grids), 1)
        results = {
            group: _calibrate_cutoffs(
                grid,
                [row for row in level_counts if row.group == group],
                guarantee.risk,
                alpha,
            )
            for group, grid in grids.items()
        }
        return cls(
            strata, {group: result for group, result in results.items() if result}
        )

    def judge(self, metrics_df: DataFrame) -> DataFrame:
        """Add `base_failed`, `broken_rules` (rules whose cutoff is exceeded; empty if `base_failed`) and `kept`."""
        cutoffs = {
            group: [*result.cutoffs.values()]
            for group, result in self.certificates.items()
        }
        rule_checks = (
            f"if({rule[0]} > cutoffs[{i}], '{name}', NULL)"
            for i, (name, rule) in enumerate(_RULES.items())
        )
        violations_expr = f"if({FAILS_BASE_RULES}, array(), array_compact(array({', '.join(rule_checks)})))"
        return (
            metrics_df.withColumn("group", _stratum_group_id(self.strata))
            .selectExpr(
                "*", f"{_lookup_group_array(cutoffs, 'ARRAY<DOUBLE>')} AS cutoffs"
            )
            .selectExpr(
                "* EXCEPT (group, cutoffs)",
                f"{FAILS_BASE_RULES} AS base_failed",
                f"{violations_expr} AS broken_rules",
            )
            .selectExpr("*", "NOT base_failed AND size(broken_rules) = 0 AS kept")
        )


def measure_documents(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return doc_id, stratum, a text fingerprint and `COUNT_COLUMNS` for each row.

    Null is a stratum of its own, and null text is treated as empty.
    """
    df = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        f"CAST({stratum} AS STRING) AS stratum",
        CLEAN_TEXT_EXPR,
    )
    columns_ddl = ", ".join(
        f"{name} BIGINT" for name in ("fingerprint", *COUNT_COLUMNS)
    )
    df = df.selectExpr("*", "xxhash64(text) AS fingerprint")
    return df.mapInArrow(
        _count_signals, f"doc_id BIGINT, stratum STRING, {columns_ddl}"
    )


def evaluate_documents(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: RiskGuarantee = DEFAULT_GUARANTEE,
) -> DataFrame:
    """Calibrate and apply the rules with a single scan of the texts. Every row is evaluated, regardless of its id."""
    metrics_df = checkpoint(measure_documents(docs, stratum))
    return (
        QualityRules.calibrate(metrics_df, labels, guarantee)
        .judge(metrics_df)
        .drop("fingerprint")
    )


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    guarantee: RiskGuarantee = DEFAULT_GUARANTEE,
) -> DataFrame:
    """Return the documents that pass `evaluate_documents`, with all their columns.

    For null and duplicate ids, see `deduplicate_by_id`.
    """
    docs = deduplicate_by_id(docs)
    return filter_by_ids(
        docs, evaluate_documents(docs, labels, stratum, guarantee).filter("kept")
    )


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return P(X <= successes) for X ~ Binomial(trials, probability)."""
    k = np.arange(successes)
    log_ratios = np.log((trials - k) / (k + 1) * probability / (1 - probability))
    return math.exp(
        np.logaddexp.reduce(
            np.cumsum(np.append(trials * math.log1p(-probability), log_ratios))
        )
    )


def _count_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = Words.of(batch["text"])
        signals = WordSignals.of(batch["text"], words)
        per_word = (
            signals.characters,
            signals.symbols,
            signals.opens_line & signals.in_repeated_line,
            signals.in_repeated_triple,
            signals.opens_line,
            signals.shouted,
            signals.letterless,
        )
        counts = [
            np.diff(words.bounds),
            *(segment_sums(values, words.bounds) for values in per_word),
        ]
        keys = batch.drop_columns("text")
        yield pa.record_batch(
            [*keys.columns, *counts], names=[*keys.column_names, *COUNT_COLUMNS]
        )


def _build_cutoff_grids(good_df: DataFrame) -> dict[int, np.ndarray]:
    """Return each group's cutoffs by level and rule. Metrics are quantized to keep exact percentiles cheap."""
    quantized = (
        f"round(least(greatest({metric}, -50), 50), 2)" for metric, _ in _RULES.values()
    )
    percentile_exprs = ", ".join(
        f"percentile({metric}, array(0.5, 0.99))" for metric in quantized
    )
    grids = {}
    for group, percentiles in (
        good_df.groupBy("group").agg(*exprs(f"array({percentile_exprs})")).collect()
    ):
        medians, p99 = np.transpose(percentiles)
        spreads = np.maximum(
            p99 - medians, [min_spread for _, min_spread in _RULES.values()]
        )
        grids[group] = medians + np.outer(_CUTOFF_LEVELS, spreads)
    return grids


def _count_levels_passed(
    holdout_df: DataFrame, grids: dict[int, np.ndarray]
) -> DataFrame:
    """Count `texts` by group, label and number of cutoff levels passed, starting from the least strict."""
    grid_expr = _lookup_group_array(
        {group: grid.tolist() for group, grid in grids.items()}, "ARRAY<ARRAY<DOUBLE>>"
    )
    within_cutoffs = " AND ".join(
        f"{metric} <= cutoffs[{i}]" for i, (metric, _) in enumerate(_RULES.values())
    )
    levels_passed = expr(
        f"size(filter({grid_expr}, cutoffs -> {within_cutoffs})) AS passed"
    )
    return holdout_df.groupBy("group", "good", levels_passed).agg(
        *exprs("count(*) AS texts")
    )


def _calibrate_cutoffs(
    grid: np.ndarray, level_counts: list[Row], risk: float, alpha: float
) -> CalibrationResult | None:
    def count_rejected(level: int, is_good: bool) -> int:
        return sum(
            row.texts
            for row in level_counts
            if row.good == is_good and row.passed <= level
        )

    num_tested = sum(row.texts for row in level_counts if row.good)
    valid_levels = takewhile(
        lambda level: binomial_cdf(count_rejected(level, True), num_tested, risk)
        <= alpha,
        range(len(grid)),
    )
    best_level = min(
        valid_levels,
        key=lambda level: count_rejected(level, True) - count_rejected(level, False),
        default=None,
    )
    if best_level is None:
        return None
    return CalibrationResult(
        dict(zip(_RULES, grid[best_level].tolist(), strict=True)),
        count_rejected(best_level, True),
        num_tested,
    )


def _stratum_group_id(strata: Sequence[str | None]) -> Column:
    matches = (
        when(col("stratum").eqNullSafe(name), index)
        for index, name in enumerate(strata)
    )
    return coalesce(*matches, lit(_POOLED_GROUP))


def _lookup_group_array(arrays: dict[int, list], data_type: str) -> str:
    """Build a SQL expression that returns the array for the row's group, or null if it has none."""
    cases = " ".join(
        f"WHEN {group} THEN from_json('{values}', '{data_type}')"
        for group, values in arrays.items()
    )
    return f"CASE group {cases} END" if arrays else f"CAST(NULL AS {data_type})"
