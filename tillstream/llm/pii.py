"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Generators produce overlapping candidate spans (``pii_candidates``), boosted trees score each by format and context,
and calibrated thresholds select what to redact. The trees compile to a SQL expression, so a scan uses only SQL
functions, runs row by row and requires no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    create_map,
    exists,
    exp,
    inline,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from tillstream.llm.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    fit_calibration,
    sigmoid,
)
from tillstream.llm.columns import let, named_struct, text_or_empty, with_struct_fields
from tillstream.llm.pii_candidates import KINDS, find_candidates
from tillstream.llm.spans import drop_nested_spans, redact, sort_by_keys

_CALIBRATE_EVERY = 3
_THRESHOLD_RANGE = (0.1, 0.5)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, their calibration ``slope`` and ``intercept``, and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def fit_pii_model(
    annotated_docs: DataFrame, recall: float = 0.99, max_candidates: int = 50_000
) -> PiiModel:
    """Train on ``text`` with ground-truth ``spans``, e.g. from ``pii_examples.generate_synthetic_annotations``.

    A candidate is positive if it exactly matches a ground-truth span. At most ``max_candidates`` are sampled by hash.
    Candidates from a third of the texts are held out to calibrate the scores and to set each kind's threshold for
    the target ``recall``, clipped to a probability of 0.1 to 0.5. Raises ``ValueError`` unless the training set has
    both positive and negative candidates.
    """

    def matches_candidate(span: Column) -> Column:
        return (
            (span["start"] == col("start"))
            & (span["end"] == col("end"))
            & (span["kind"] == col("kind"))
        )

    candidates = annotated_docs.select(
        "text", "spans", inline(find_candidates(text_or_empty()))
    )
    is_positive = coalesce(exists("spans", matches_candidate), lit(False))
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATE_EVERY)) == 0
    sample_key = xxhash64("text", "start", "end", "kind")
    sample = candidates.select(
        "features",
        "kind",
        is_positive.alias("right"),
        is_holdout.alias("held"),
        sample_key.alias("draw"),
    )
    rows = sample.orderBy("draw", "features").limit(max_candidates).collect()
    if len({row.right for row in rows if not row.held}) < 2:
        raise ValueError(
            "the annotated texts must give both right and wrong candidates"
        )

    features, kinds, labels, is_holdout, _ = map(np.array, zip(*rows, strict=True))
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    slope, intercept = fit_calibration(
        trees.margins(features[is_holdout]), labels[is_holdout]
    )
    probabilities = sigmoid(slope * trees.margins(features) + intercept)

    def compute_threshold(kind: str) -> float:
        positive_scores = np.append(
            probabilities[is_holdout & labels & (kinds == kind)], 1.0
        )
        return float(
            np.clip(
                np.quantile(positive_scores, 1 - recall, method="lower") - 1e-9,
                *_THRESHOLD_RANGE,
            )
        )

    return PiiModel(
        trees, slope, intercept, {kind: compute_threshold(kind) for kind in KINDS}
    )


def scan_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``pii`` column with the PII spans in the full ``text``, sorted by ``KINDS`` order and then by start.

    Each span has ``start``, ``end``, ``kind``, ``certain`` and ``probability``. Spans that are certain from their format
    are always reported. Others must meet their kind's threshold and are dropped if nested in a reported span.

    Null or empty text has no spans. Rows are scanned independently, so other columns and duplicate rows have no effect.
    """
    return with_struct_fields(
        docs, named_struct(pii=find_pii_spans(text_or_empty(), model))
    )


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each ``scan_pii`` span in ``text`` with a placeholder. All rows are kept, and null text stays null."""
    return docs.withColumn(
        "text",
        let(
            find_pii_spans(text_or_empty(), model),
            lambda spans: redact(col("text"), spans),
        ),
    )


def find_pii_spans(text: Column, model: PiiModel) -> Column:
    """Return the spans described in ``scan_pii`` as a column expression."""

    def score_span(span: Column) -> Column:
        log_odds = (
            model.slope * model.trees.margin_column(span["features"]) + model.intercept
        )
        probability = when(span["certain"], 1.0).otherwise(1 / (1 + exp(-log_odds)))
        return named_struct(
            **{name: span[name] for name in ("start", "end", "kind", "certain")},
            probability=probability,
        )

    thresholds = create_map(
        *[lit(item) for pair in model.thresholds.items() for item in pair]
    )
    accepted_spans = F.filter(
        transform(find_candidates(text), score_span),
        lambda span: span["probability"] >= thresholds[span["kind"]],
    )
    spans = drop_nested_spans(accepted_spans, stays=lambda span: span["certain"])
    return sort_by_keys(
        spans,
        lambda span: array_position(lit(list(KINDS)), span["kind"]),
        lambda span: span["start"],
    )
