"""Detect and redact PII by generating candidate spans and classifying them with boosted trees.

Applying a detector is a single projection of built-in functions and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import with_computed_once
from crossfoot.llm.boosting import BoostedTrees
from crossfoot.llm.expressions import (
    let,
    merge_spans,
    coalesce_to_empty,
    substrings_outside_spans,
)
from crossfoot.llm.pii_candidates import (
    GENERATORS,
    KINDS,
    is_decisive,
    generate_candidates,
)

MAX_CANDIDATES = 50_000
# One in this many labelled texts is held out of training for calibration.
HELD_OUT_EVERY = 3


@dataclass(frozen=True)
class Detector:
    """A calibrated boosted-tree model with a probability threshold per candidate generator."""

    model: BoostedTrees
    thresholds: Sequence[float]

    def spans(self, text: Column) -> Column:
        """Return the ``kind``, ``start``, ``end`` and ``probability`` of each PII span."""

        def score_candidate(candidate: Column) -> Column:
            model_score = self.model.probability(candidate.features)
            rule_score = F.when(
                is_decisive(candidate.generator), candidate.valid.cast("double")
            )
            fields = (
                candidate[name].alias(name) for name in ("start", "generator", "end")
            )
            return F.struct(
                *fields, rule_score.otherwise(model_score).alias("probability")
            )

        def with_kind(span: Column) -> Column:
            fields = (
                span[name].alias(name) for name in ("start", "end", "probability")
            )
            return F.struct(F.lit(list(KINDS))[span.generator].alias("kind"), *fields)

        accepted = F.filter(
            F.transform(generate_candidates(text), score_candidate),
            lambda span: span.probability
            >= F.lit(list(self.thresholds))[span.generator],
        )
        return F.transform(F.sort_array(accepted), with_kind)


def redact(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add PII ``spans``, and ``redacted_text`` with each span replaced by a tag like ``<EMAIL>``.

    Offsets are in code points. Spans are sorted by start, then in ``KINDS`` order, and always
    include valid matches from decisive generators. Overlapping or adjacent spans are replaced by a
    single tag, taken from the first span.

    Null or empty texts have no spans and are unchanged. Long texts are not truncated. Each row's
    result depends only on its text. Other columns are preserved unless they share a name with an
    output column. Empty input gives empty output.
    """
    text = coalesce_to_empty("text")
    spans = F.col("spans")

    def replace_with_tags(merged: Column) -> Column:
        def with_tag(part: Column, span: Column) -> Column:
            return F.concat_ws(
                "", part, F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            )

        return F.array_join(
            F.zip_with(substrings_outside_spans(text, merged), merged, with_tag), ""
        )

    detections = with_computed_once(
        documents.drop("spans"), "spans", detector.spans(text)
    )
    redacted = F.when(F.size(spans) > 0, let(merge_spans(spans), replace_with_tags))
    return detections.withColumn("redacted_text", redacted.otherwise(F.col("text")))


def fit_detector(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = MAX_CANDIDATES
) -> Detector:
    """Fit on rows of ``text`` whose ``spans`` (``kind``, ``start``, ``end``) label all its PII.

    A candidate is positive if it overlaps a labelled span of the same kind. At most
    ``max_candidates`` are used. Held-out candidates calibrate the probabilities and set each
    generator's threshold to the lowest value of at least 0.5 that reaches ``precision``.
    """
    text = coalesce_to_empty("text")
    is_positive = F.exists(
        "spans",
        lambda span: (span.kind == F.lit(list(KINDS))[F.col("generator")])
        & (span.start < F.col("end"))
        & (span.end > F.col("start")),
    )
    sample = (
        examples.select(
            F.xxhash64(text).alias("draw"), "spans", F.inline(generate_candidates(text))
        )
        .filter(~is_decisive(F.col("generator")))
        .select("draw", "generator", "start", "features", is_positive.eqNullSafe(True))
        .orderBy("draw", "generator", "start")
        .take(max_candidates)
    )
    if not sample:
        raise ValueError("The examples hold no candidate to learn from")
    text_hashes, generator_ids, _, features, labels = map(np.array, zip(*sample))
    held_out = text_hashes % HELD_OUT_EVERY == 0
    model = BoostedTrees.fit(features[~held_out], labels[~held_out])
    model = model.calibrated(features[held_out], labels[held_out])
    masks = (held_out & (generator_ids == i) for i in range(len(GENERATORS)))
    scores = model.predict(features)
    return Detector(
        model,
        [
            _threshold_for_precision(scores[mask], labels[mask], precision)
            for mask in masks
        ],
    )


def accuracy_by_kind(examples: DataFrame, detector: Detector) -> DataFrame:
    """Return ``labelled`` and ``found`` span counts, ``recall`` and ``precision`` per ``kind``.

    ``examples`` has the same schema as in ``fit_detector``; null spans are treated as empty. A
    labelled span counts as recalled if it is fully redacted, under any tag. A detected span is a
    true positive if it overlaps a labelled one.
    """
    detections = with_computed_once(
        examples.select("text", "spans"),
        "found",
        detector.spans(coalesce_to_empty("text")),
    )

    def build_outcome(span: Column, is_label: bool, is_hit: Column) -> Column:
        hit = is_hit.eqNullSafe(True).cast("int").alias("hit")
        return F.struct(span.kind.alias("kind"), F.lit(is_label).alias("is_label"), hit)

    def check_label(label: Column) -> Column:
        merged = merge_spans(F.col("found"))
        covered = F.exists(
            merged, lambda span: (span.start <= label.start) & (span.end >= label.end)
        )
        return build_outcome(label, True, covered)

    def check_detection(span: Column) -> Column:
        overlaps = F.exists(
            "spans", lambda label: (label.start < span.end) & (label.end > span.start)
        )
        return build_outcome(span, False, overlaps)

    outcomes = F.array(
        F.transform("spans", check_label), F.transform("found", check_detection)
    )
    is_label, hit = F.col("is_label"), F.col("hit")
    return (
        detections.select(F.inline(F.flatten(F.array_compact(outcomes))))
        .groupBy("kind")
        .agg(
            F.count_if(is_label).alias("labelled"),
            F.count_if(~is_label).alias("found"),
            F.avg(F.when(is_label, hit)).alias("recall"),
            F.avg(F.when(~is_label, hit)).alias("precision"),
        )
    )


def _threshold_for_precision(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.linspace(0.5, 1, 100, endpoint=False).tolist():
        accepted_labels = labels[scores >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return threshold
    return 1.0
