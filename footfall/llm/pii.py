"""PII detection and redaction as a single SQL expression per text, with no Python on executors and no shuffle.

Spans in standard formats are always treated as PII. High-recall generators produce further candidates,
boosted trees score each one on its format and context, and a calibrated per-kind threshold filters them.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.barrier import evaluate_once
from footfall.llm.boosting import BoostedTrees
from footfall.llm.corpus import doc_id, text_or_empty
from footfall.llm.isotonic import Calibration
from footfall.llm.pii_candidates import (
    BASE_RULES,
    FEATURES,
    GENERATORS,
    PII_TYPES,
    feature_array,
    candidate_spans,
)
from footfall.llm.span_sql import running_max_ends, let, replace_spans
from footfall.runtime.scratch import materialize

# Minimum intersection over union with a ground-truth span of the same kind for a candidate to be labelled positive.
_MIN_OVERLAP = 0.8


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees that score candidate spans, with a log-odds acceptance threshold for each kind of PII."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        min_probability: float = 0.7,
        max_examples: int = 50_000,
    ) -> "PiiModel":
        """Train on rows of `text` and ground-truth `spans` (kind, start, end), using at most `max_examples` candidates.

        Three quarters of the texts train the trees. The rest are held out for calibration, so that a candidate is
        accepted once its probability reaches `min_probability`. Kinds with no held-out candidates accept none.
        """
        intersection = "LEAST(truth.end, span.end) - GREATEST(truth.start, span.start)"
        union = "GREATEST(truth.end, span.end) - LEAST(truth.start, span.start)"
        is_match = (
            f"truth.kind = span.kind AND {intersection} >= {_MIN_OVERLAP} * ({union})"
        )
        is_positive = f"EXISTS(spans, truth -> {is_match}) IS TRUE"
        texts = materialize(examples.select(text_or_empty(), "spans"))
        candidates = texts.selectExpr(
            "spans",
            "XXHASH64(text) AS draw",
            f"EXPLODE({candidate_spans(GENERATORS)}) AS span",
        )
        labelled = candidates.selectExpr(
            "draw",
            "span.kind",
            f"{is_positive} AS label",
            f"{feature_array()} AS features",
        )
        rows = labelled.orderBy(*labelled.columns).limit(max_examples).collect()

        features = np.array([row.features for row in rows], int).reshape(
            -1, len(FEATURES)
        )
        labels = np.array([row.label for row in rows], float)
        kinds = np.array([row.kind for row in rows], str)
        is_held_out = np.array([row.draw % 4 == 0 for row in rows], bool)
        trees = BoostedTrees.fit(features[~is_held_out], labels[~is_held_out])

        def calibrate_threshold(mask: np.ndarray) -> float:
            calibration = Calibration.fit(
                trees.margins(features[mask]), labels[mask], np.ones(mask.sum())
            )
            # Require a non-negative margin even if every held-out candidate was positive.
            return (
                max(0.0, calibration.least_score_for(min_probability))
                if mask.any()
                else np.inf
            )

        return cls(
            trees,
            {
                kind: calibrate_threshold(is_held_out & (kinds == kind))
                for kind in PII_TYPES
            },
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `spans` (kind, start, end, is_base), sorted by start, with code point offsets.

        Candidates contained in another span are dropped. For identical ranges, the base span is kept, or else the
        highest-scoring one. Null or empty text has no spans, and long texts are searched in full. Duplicate rows
        and null doc_ids are processed normally. Other columns are ignored. Empty input returns no rows.
        """
        texts = docs.select(doc_id(), text_or_empty())
        return texts.select(
            "doc_id", evaluate_once(F.expr(self._spans())).alias("spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span detected by `find` with a placeholder for its kind, such as [PHONE]. Null text stays null."""
        return docs.withColumn(
            "text", F.expr(let("spans", self._spans(), replace_spans("text", "spans")))
        )

    def _spans(self) -> str:
        def build_sortable_spans(generators: tuple, negated_score: str) -> str:
            fields = f"span.start, -span.end AS shortness, {negated_score} AS doubt, span.kind, span.end"
            return f"TRANSFORM({candidate_spans(generators)}, span -> STRUCT({fields}))"

        base_sentinel = "DOUBLE('-inf')"
        threshold_entries = ", ".join(
            f"'{kind}', DOUBLE('{-threshold}')"
            for kind, threshold in self.thresholds.items()
        )
        scored = build_sortable_spans(
            GENERATORS,
            "-" + let("features", feature_array(), self.trees.sql("features")),
        )
        accepted = f"FILTER({scored}, span -> span.doubt <= MAP({threshold_entries})[span.kind])"
        outermost = f"FILTER(ordered, (span, i) -> span.doubt = {base_sentinel} OR span.end > reached[i])"
        output_struct = f"STRUCT(span.kind, span.start, span.end, span.doubt = {base_sentinel} AS is_base)"
        output_spans = let(
            "reached",
            running_max_ends("ordered"),
            f"TRANSFORM({outermost}, span -> {output_struct})",
        )
        return let(
            "ordered",
            f"SORT_ARRAY(CONCAT({build_sortable_spans(BASE_RULES, base_sentinel)}, {accepted}))",
            output_spans,
        )
