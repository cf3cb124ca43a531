"""PII detection and redaction using only native Spark expressions, with no shuffle.

Generators produce candidate spans, which may overlap. Matches of the four strict formats (email, IPv4,
card number with a valid check digit, international phone) are marked `certain`. Boosted trees score the
rest from their format and context, and each PII kind has a threshold calibrated on held-out examples.
"""

from dataclasses import dataclass
from itertools import groupby
from operator import add, attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from sheetpanel.llm.boosting import Forest, fit_forest
from sheetpanel.llm.expressions import let, evaluate_once, prefix_scan
from sheetpanel.llm.pii_formats import (
    GENERATORS,
    PII_KINDS,
    CandidateGenerator,
    extract_span_features,
)

MAX_TRAINING_CANDIDATES = 100_000
MIN_PRECISION = 0.95

_CONTEXT_CHARS = 32
_CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """A boosted tree classifier and the minimum probability for redaction for each of the `PII_KINDS`."""

    forest: Forest
    thresholds: list[float]


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's `doc_id`, the PII `spans` detected in its full text, and the `redacted` text.

    A span has `kind`, `start`, `end` (code point offsets, end exclusive), `certain` and `score`. Spans
    are sorted by start, then in `PII_KINDS` order. `certain` spans are always kept; any other span is
    dropped if a retained span contains it. Redaction replaces a span with a placeholder like `<EMAIL>`.

    Rows are processed independently regardless of id, so duplicate rows are preserved. Null text is
    treated as empty. Empty input returns no rows.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    with_spans = texts.withColumn(
        "spans", evaluate_once(detect_pii_spans(col("text"), model))
    )
    return with_spans.select(
        "doc_id", "spans", redacted(col("text"), col("spans")).alias("redacted")
    )


def fit_span_model(
    examples: DataFrame,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
    min_precision: float = MIN_PRECISION,
) -> SpanModel:
    """Train the candidate classifier on rows of `text` and ground-truth `spans` (`kind`, `start`, `end`).

    Up to `max_candidates` candidates are sampled by hash. Those from three quarters of the texts train
    the trees. The rest are held out to select each kind's threshold, maximizing F1 subject to
    `min_precision`.
    """
    candidates = examples.select(
        "text", "spans", inline(_find_candidates(col("text"), certain=False))
    )
    span = struct(lit(list(PII_KINDS))[col("kind")].alias("kind"), "start", "end")
    labeled_candidates = candidates.select(
        xxhash64("text", span).alias("lot"),
        extract_span_features(*map(col, ("kind", "value", "before", "after"))),
        coalesce(array_contains("spans", span), lit(False)),
        pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) > 0,
        "kind",
    )
    sample = labeled_candidates.orderBy("lot").limit(max_candidates).collect()
    if not sample:
        raise ValueError("The examples hold no candidate spans to learn from.")
    _, features, labels, is_training, kinds = map(np.array, zip(*sample))
    forest, scores = fit_forest(features, labels, is_training)
    holdout_masks = (~is_training & (kinds == kind) for kind in range(len(PII_KINDS)))
    return SpanModel(
        forest,
        [
            calibrate_threshold(scores[mask], labels[mask], min_precision)
            for mask in holdout_masks
        ],
    )


def calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the threshold that maximizes F1 subject to `min_precision`, breaking ties by proximity to 0.5."""

    def evaluate_threshold(threshold: float) -> tuple:
        predictions = scores >= threshold
        true_positives = np.count_nonzero(predictions & labels)
        f1 = 2 * true_positives / max(predictions.sum() + labels.sum(), 1)
        return (
            true_positives >= min_precision * predictions.sum(),
            f1,
            -abs(threshold - 0.5),
        )

    return max((step / 20 for step in range(1, 21)), key=evaluate_threshold)


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return the PII spans in non-null `text`, as described in `find_pii`."""

    def score_candidate(candidate: Column) -> Column:
        features = extract_span_features(
            *(candidate[name] for name in ("kind", "value", "before", "after"))
        )
        return _span_struct(
            candidate, let(features, model.forest.probability), certain=False
        )

    certain_spans = transform(
        _find_candidates(text, certain=True),
        lambda candidate: _span_struct(candidate, lit(1.0), certain=True),
    )
    scored_spans = transform(_find_candidates(text, certain=False), score_candidate)
    accepted_spans = F.filter(
        scored_spans, lambda span: span["score"] >= lit(model.thresholds)[span["kind"]]
    )
    spans = sort_array(_drop_contained_spans(concat(certain_spans, accepted_spans)))
    return transform(
        spans, lambda span: span.withField("kind", lit(list(PII_KINDS))[span["kind"]])
    )


def redacted(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a placeholder for its kind. `spans` must be sorted by start and may overlap."""
    byte_order_mark = lit(b"\x00\x00\xfe\xff")

    def replace_spans(utf32_bytes: Column, max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not need to scan the preceding text.
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    byte_order_mark,
                    substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def redact_through_span(span: Column, index: Column) -> Column:
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["end"] > max_ends[index],
                concat(slice_text(max_ends[index], span["start"]), placeholder),
            )

        return concat_ws(
            "",
            transform(spans, redact_through_span),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    redacted_text = let(
        encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            _running_max_end(spans),
            lambda max_ends: replace_spans(utf32_bytes, max_ends),
        ),
    )
    return when(size(spans) > 0, redacted_text).otherwise(text)


def _find_candidates(text: Column, certain: bool) -> Column:
    """Return candidate spans from the strict generators if `certain` is set, or from the remaining ones otherwise.

    Trigger regexes act as a prefilter, so most patterns are skipped for most texts.
    """
    generators = [
        generator for generator in GENERATORS if bool(generator.is_valid) == certain
    ]
    matches_by_trigger = [
        when(
            text.rlike(trigger),
            concat(*(_matches(text, generator) for generator in group)),
        ).otherwise(array())
        for trigger, group in groupby(
            sorted(generators, key=attrgetter("trigger")), attrgetter("trigger")
        )
    ]
    return concat(*matches_by_trigger)


def _matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's regex matches with their offsets and context.

    Spark does not expose match offsets, so they are computed as a running sum of gap and match lengths.
    """

    def build_candidates(values: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, add),
            lambda end, index: struct(
                lit(PII_KINDS.index(generator.kind)).alias("kind"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[index + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    matched_values = regexp_extract_all(text, lit(generator.pattern), 0)
    matches = let(
        matched_values,
        lambda values: let(
            split(text, generator.pattern), lambda gaps: build_candidates(values, gaps)
        ),
    )
    return (
        F.filter(matches, lambda match: generator.is_valid(match["value"]))
        if generator.is_valid
        else matches
    )


def _span_struct(candidate: Column, score: Column, certain: bool) -> Column:
    span_fields = (candidate[name].alias(name) for name in ("start", "kind", "end"))
    return struct(*span_fields, lit(certain).alias("certain"), score.alias("score"))


def _drop_contained_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return struct(span["start"], -span["end"], -span["score"], span.alias("span"))

    def drop_contained(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, index: span["certain"] | (span["end"] > max_ends[index]),
        )

    sorted_spans = sort_array(transform(spans, add_sort_key))["span"]
    return let(
        sorted_spans,
        lambda ordered: let(
            _running_max_end(ordered),
            lambda max_ends: drop_contained(ordered, max_ends),
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)
