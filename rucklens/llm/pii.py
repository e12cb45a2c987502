"""Finding and redacting personal data, by boosted trees over generously proposed spans.

Strict formats, such as an e-mail address or a card number with a valid checksum, are always taken.
Loose generators propose many more spans. Trees judge those by format and context, and a threshold
per kind, calibrated on held-back examples, selects among them.

The trees become one SQL expression, so the operator is a projection of built-in Spark functions:
no shuffle, and no Python on the executors.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.llm.boosting import BoostedTrees
from rucklens.llm.frames import unique_column_name, text_or_empty
from rucklens.llm.pii_candidates import (
    KINDS,
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    features,
    find_candidate_spans,
)
from rucklens.llm.text_spans import replace_spans, with_max_preceding_end

_CALIBRATION_STRIDE = 4
_REJECT_ALL_THRESHOLD = 1e9


@dataclass(frozen=True)
class SpanClassifier:
    """Boosted ``trees`` over the named ``features``, with a log-odds threshold per PII kind."""

    features: tuple[str, ...]
    trees: BoostedTrees
    thresholds: tuple[float, ...]

    def selection(self, spans_col: str) -> Column:
        """Filter the featurized spans in ``spans_col`` to those that meet their threshold."""
        margin = self.trees.as_sql([f"span.features.{name}" for name in self.features])
        thresholds = ", ".join(f"{threshold!r}D" for threshold in self.thresholds)
        return F.expr(
            f"filter({spans_col}, span -> {margin} >= array({thresholds})[span.kind])"
        )


def train_span_classifier(
    labelled: DataFrame, max_training_spans: int = 20_000, fn_cost: float = 2.0
) -> SpanClassifier:
    """Train the classifier on up to ``max_training_spans`` candidates, sampled by hash.

    ``labelled`` has ``text`` and ground-truth ``spans``: structs of ``kind``, ``start`` and
    ``end``. Candidates from about a quarter of the texts are held out to calibrate the minimum-cost
    threshold for each kind, where a false negative costs ``fn_cost`` times as much as a false
    positive. A kind with no positive held-out examples is never selected.
    """
    span = F.col("span")

    def matches_candidate(gold: Column) -> Column:
        same_offsets = (gold["start"] == span["start"]) & (gold["end"] == span["end"])
        return same_offsets & (gold["kind"] == _kind_name(span))

    examples = (
        labelled.select(
            "text",
            "spans",
            F.explode(find_candidate_spans(text_or_empty(), LOOSE_GENERATORS)).alias(
                "span"
            ),
        )
        .orderBy(F.xxhash64("text", "span"))
        .limit(max_training_spans)
        .select(
            span["kind"],
            F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_STRIDE)),
            F.zeroifnull(F.exists("spans", matches_candidate).cast("int")),
            F.inline(F.array(features(span))),
        )
    )
    data = np.array(examples.collect(), np.int64).reshape(-1, len(examples.columns))
    (kinds, folds, labels), feature_matrix = data.T[:3], data[:, 3:]
    trees = BoostedTrees.fit(feature_matrix[folds > 0], labels[folds > 0])
    margins = trees.margins(feature_matrix)
    holdout_masks = [(folds == 0) & (kinds == kind) for kind in range(len(KINDS))]
    thresholds = (
        _min_cost_threshold(margins[m], labels[m], fn_cost) for m in holdout_masks
    )
    return SpanClassifier(tuple(examples.columns[3:]), trees, tuple(thresholds))


def detect_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add the ``spans`` of personal data in ``text``, and the ``redacted`` text.

    A span has ``kind``, ``start`` and ``end`` in code points, and whether its format is ``strict``.
    Spans are sorted by start and may overlap, but a loose one inside another is left out. In
    ``redacted`` a span reads like ``[EMAIL]``. A null or empty text has none and stays as it is.
    Each row is judged alone, so repeated rows agree and an empty table stays empty. Other columns
    pass through unless an added one has their name.
    """
    candidates_col = unique_column_name(docs, "proposed")
    featurized = F.transform(
        find_candidate_spans(text_or_empty(), LOOSE_GENERATORS),
        lambda span: span.withField("features", features(span)),
    )
    selected = F.concat(
        _to_sortable_spans(
            find_candidate_spans(text_or_empty(), STRICT_GENERATORS), loose=False
        ),
        _to_sortable_spans(classifier.selection(candidates_col), loose=True),
    )
    outermost = F.filter(
        with_max_preceding_end(F.sort_array(selected)),
        lambda span: ~span["loose"] | (span["end"] > span["reached"]),
    )

    def to_output_span(span: Column) -> Column:
        return F.struct(
            _kind_name(span).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (~span["loose"]).alias("strict"),
        )

    def format_placeholder(span: Column) -> Column:
        return F.format_string("[%S]", span["kind"])

    return (
        docs.withColumn(candidates_col, featurized)
        .withColumn("spans", F.transform(outermost, to_output_span))
        .withColumn(
            "redacted", replace_spans(F.col("text"), F.col("spans"), format_placeholder)
        )
        .drop(candidates_col)
    )


def _to_sortable_spans(spans: Column, loose: bool) -> Column:
    """Convert spans to structs that sort by start, then longest first, then strict first."""

    def to_sortable(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longer_first"),
            F.lit(loose).alias("loose"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    return F.transform(spans, to_sortable)


def _kind_name(span: Column) -> Column:
    return F.lit(list(KINDS))[span["kind"]]


def _min_cost_threshold(
    margins: np.ndarray, labels: np.ndarray, fn_cost: float
) -> float:
    """Return the lowest-cost threshold, midway between adjacent margins or outside their range."""
    if not labels.any():
        return _REJECT_ALL_THRESHOLD
    values, inverse = np.unique(margins, return_inverse=True)
    thresholds = np.concatenate(
        [values[:1] - 1, (values[:-1] + values[1:]) / 2, values[-1:] + 1]
    )
    rejection_costs = np.bincount(inverse, np.where(labels, fn_cost, -1.0))
    return float(thresholds[np.concatenate([[0], np.cumsum(rejection_costs)]).argmin()])
