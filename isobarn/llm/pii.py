"""PII detection and redaction. All corpus processing runs in Spark SQL.

High-recall patterns generate candidate spans (see `pii_candidates`). Those that pass a checksum or range rule are always
redacted. For the rest, boosted trees over format and context features predict a calibrated probability, and a span is
redacted if it reaches the threshold where false negatives and false positives have equal expected cost.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from isobarn.functions import exprs
from isobarn.llm.boosting import BoostedTrees
from isobarn.llm.documents import deduplicate_by_id, select_texts
from isobarn.llm.pii_candidates import FEATURES, KINDS, find_candidates

# Cost of a false negative relative to a false positive, per PII kind.
FALSE_NEGATIVE_COSTS = {
    "email": 2,
    "ip": 1,
    "card": 3,
    "phone": 2,
    "national_id": 3,
    "iban": 3,
    "secret": 3,
}

_SPAN_FIELDS = ("start", "end", "kind", "base", "probability")
_PRECEDING_SPANS_WINDOW = """PARTITION BY doc_id ORDER BY start, end DESC, base DESC, probability DESC, kind
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""


@dataclass(frozen=True)
class PiiModel:
    """Calibrated boosted trees and the false negative costs that set each PII kind's decision threshold."""

    trees: BoostedTrees
    miss_costs: Mapping[str, float] = field(default_factory=FALSE_NEGATIVE_COSTS.copy)

    @classmethod
    def fit(cls, annotated: DataFrame, max_candidates: int = 50_000) -> "PiiModel":
        """Train on documents (doc_id, text) whose `spans` give the start and end of every PII occurrence.

        A candidate is labelled positive if its intersection over union with an annotated span is at least 0.8. Up to
        `max_candidates` are sampled by hash; those from about a third of the documents are held out for calibration.
        """
        annotated = deduplicate_by_id(annotated.select("doc_id", "text", "spans"))
        intersection = "least(span.end, end) - greatest(span.start, start)"
        union = "greatest(span.end, end) - least(span.start, start)"
        candidates = find_candidates(select_texts(annotated)).join(
            annotated.drop("text"), "doc_id"
        )
        examples = candidates.selectExpr(
            "xxhash64(doc_id, kind, start, end) AS lot",
            "int(pmod(xxhash64(doc_id, 'calibrates'), 3) = 0)",
            f"int(exists(spans, span -> 5 * ({intersection}) >= 4 * ({union})) IS TRUE)",
            *FEATURES,
        )
        rows = examples.orderBy("lot", *FEATURES).take(max_candidates)
        matrix = np.array([tuple(row) for row in rows], np.int64).reshape(
            -1, len(examples.columns)
        )
        holdout = matrix[:, 1] == 1
        labels = matrix[:, 2]
        features = matrix[:, 3:]
        return cls(
            BoostedTrees.fit(features[~holdout], labels[~holdout]).calibrated(
                features[holdout], labels[holdout]
            )
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and the detected `spans` (start, end, kind, base, probability) per document, sorted by start.

        Offsets are in code points, end exclusive. Rule-confirmed (`base`) spans are always kept and may overlap; other
        spans are dropped if contained in a kept span. A null text has no spans. See `deduplicate_by_id` for how null
        and duplicate ids are handled.
        """
        texts = deduplicate_by_id(select_texts(docs))
        return self._beside(texts.select("doc_id"), texts)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return the output of `find` plus the redacted `text`.

        Each group of overlapping spans is replaced with the kind of its first span, e.g. [EMAIL].
        """
        texts = deduplicate_by_id(select_texts(docs))
        with_spans = self._beside(texts, texts, "covered")

        def substring_sql(start: str, end: str) -> str:
            # UTF-32 is fixed-width, so an offset can be located without scanning from the start of the text.
            return f"decode(substring(wide, int(4 * {start} + 1), int(4 * ({end} - {start}))), 'UTF-32')"

        fragment = f"concat({substring_sql('span.covered', 'span.start')}, '[', upper(span.kind), ']')"
        fragments = f"transform(filter(spans, span -> span.start >= span.covered), span -> {fragment})"
        full_text = f"concat_ws('', {fragments}, {substring_sql('array_max(spans.end)', 'length(text)')})"
        redacted = f"if(size(spans) = 0, text, transform(array(encode(text, 'UTF-32')), wide -> {full_text})[0]) AS text"
        spans = f"transform(spans, span -> struct({', '.join(f'span.{name} AS {name}' for name in _SPAN_FIELDS)})) AS spans"
        return with_spans.selectExpr("doc_id", spans, redacted)

    def _beside(
        self, docs: DataFrame, texts: DataFrame, *extra_fields: str
    ) -> DataFrame:
        thresholds = " ".join(
            f"WHEN '{kind}' THEN {1 / (1 + self.miss_costs[kind])!r}D" for kind in KINDS
        )
        # Exploding a single-element array prevents the optimizer from inlining the tree expression into the filter.
        scored = find_candidates(texts).selectExpr(
            "*", f"explode(array({self.trees.as_sql(FEATURES)})) AS probability"
        )
        detected = (
            scored.filter(f"base OR probability >= CASE kind {thresholds} END")
            .selectExpr(
                "doc_id",
                *_SPAN_FIELDS,
                f"coalesce(max(end) OVER ({_PRECEDING_SPANS_WINDOW}), 0) AS covered",
            )
            .filter("base OR end > covered")
        )
        spans_agg = f"sort_array(collect_list(struct({', '.join([*_SPAN_FIELDS, *extra_fields])}))) AS spans"
        joined = docs.join(
            detected.groupBy("doc_id").agg(*exprs(spans_agg)).hint("shuffle_hash"),
            "doc_id",
            "left",
        )
        return joined.selectExpr(*docs.columns, "coalesce(spans, array()) AS spans")
