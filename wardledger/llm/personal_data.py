"""PII detection and redaction: high-recall patterns generate candidate spans, and boosted trees classify them.

Addresses and numbers in standard formats are always reported. The model adds what those patterns miss, such as
national phone numbers and obfuscated addresses. It is fitted once on a bounded set of labelled texts. After that,
detection, including tree inference, is a single Spark expression per row, with no shuffle and no Python UDF.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    concat,
    concat_ws,
    create_map,
    exp,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardledger.llm.boosting import (
    Split,
    fit_boosted_trees,
    fit_platt_scaling,
    margin_expression,
    predict_margins,
)
from wardledger.llm.frames import sanitized_text
from wardledger.llm.ordinal import sigmoid
from wardledger.llm.personal_formats import (
    CERTAIN_PATTERNS,
    CONTEXT_CHARS,
    PREFILTER_PATTERNS,
    PII_KINDS,
    CANDIDATE_PATTERNS,
    PiiPattern,
    extract_candidate_features,
)
from wardledger.llm.spans import max_preceding_end, let, find_matches, redact_documents

MAX_CANDIDATES = 100_000

# One in this many texts is held out from training and used for calibration.
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class SpanModel:
    """PII span classifier: boosted trees, Platt scaling parameters and a probability threshold for each kind."""

    trees: list[Split | float]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability that a candidate with these features is PII."""
        return 1 / (
            1
            + exp(
                -(self.slope * margin_expression(self.trees, features) + self.intercept)
            )
        )


def fit_span_model(
    examples_df: DataFrame,
    min_precision: float = 0.95,
    max_candidates: int = MAX_CANDIDATES,
    num_trees: int = 40,
    max_depth: int = 5,
    learning_rate: float = 0.4,
) -> SpanModel:
    """Fit a span classifier on ``text`` and its ground-truth ``spans``. Only exact matches are labelled positive.

    At most ``max_candidates`` candidates are sampled by hash. Each kind's threshold is the lowest probability, at
    least 0.5, at which held-out candidates reach ``min_precision``. The model does not report a kind that never
    reaches it, such as one with no examples.
    """
    true_span_keys = transform(
        "spans", lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    candidates = let(
        _evaluate_prefilters(col("text")),
        lambda prefilters: _find_candidate_spans(col("text"), prefilters),
    )
    rows = (
        examples_df.select(
            sanitized_text().alias("text"), true_span_keys.alias("truth")
        )
        .select(xxhash64("text").alias("draw"), "truth", inline(candidates))
        .orderBy("draw", "start", "end", "kind")
        .select(
            "draw",
            "kind",
            "features",
            array_contains("truth", concat_ws(":", "kind", "start", "end")),
        )
        .take(max_candidates)
    )
    if not rows:
        return SpanModel([0.0], 0.0, 0.0, {})
    text_hashes, kinds, features, labels = map(np.array, zip(*rows, strict=True))
    labels = labels.astype(bool)
    is_holdout = text_hashes % _HOLDOUT_MODULUS == 0

    trees = fit_boosted_trees(
        features[~is_holdout], labels[~is_holdout], num_trees, max_depth, learning_rate
    )
    margins = predict_margins(trees, features[is_holdout])
    labels = labels[is_holdout]
    kinds = kinds[is_holdout]
    slope, intercept = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)

    thresholds = {}
    for threshold in np.linspace(0.99, 0.5, 50).tolist():
        for kind in PII_KINDS:
            accepted_labels = labels[(kinds == kind) & (probabilities >= threshold)]
            if len(accepted_labels) and accepted_labels.mean() >= min_precision:
                thresholds[kind] = threshold
    return SpanModel(trees, slope, intercept, thresholds)


def detect_pii_spans(text: Column, model: SpanModel) -> Column:
    """Return the PII spans in a non-null text: ``kind``, ``start``, ``end``, ``is_certain`` and ``probability``.

    Spans are sorted by kind, then start. Certain spans are always kept. A predicted span is dropped if it is nested in
    another span; among spans with identical offsets, the one with the highest probability is kept.
    """
    thresholds = create_map(
        *(
            lit(item)
            for kind in PII_KINDS
            for item in (kind, model.thresholds.get(kind, 2.0))
        )
    )

    def score_candidate(candidate: Column) -> Column:
        return _build_span(
            candidate["kind"],
            candidate,
            False,
            model.probability(candidate["features"]),
        )

    def find_spans(text: Column, prefilters: Column) -> Column:
        scored = transform(_find_candidate_spans(text, prefilters), score_candidate)
        accepted = F.filter(
            scored, lambda span: span["probability"] >= thresholds[span["kind"]]
        )
        return concat(
            *(
                _find_certain_spans(text, prefilters, pii_pattern)
                for pii_pattern in CERTAIN_PATTERNS
            ),
            accepted,
        )

    spans = let(
        text,
        lambda text: let(
            _evaluate_prefilters(text), lambda prefilters: find_spans(text, prefilters)
        ),
    )
    sorted_spans = _sort_spans(
        spans,
        lambda span: [
            span["start"],
            -span["end"],
            ~span["is_certain"],
            -span["probability"],
        ],
    )
    return _sort_spans(
        let(sorted_spans, _drop_nested_spans),
        lambda span: [array_position(lit([*PII_KINDS]), span["kind"])],
    )


def find_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each row.

    A null or empty text has no spans. Duplicate rows and null ids are preserved.
    """
    return docs_df.select(
        "doc_id", detect_pii_spans(sanitized_text(), model).alias("spans")
    )


def redact_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with its kind in brackets. Null texts and texts without PII are unchanged."""
    return redact_documents(docs_df, detect_pii_spans(sanitized_text(), model))


def _evaluate_prefilters(text: Column) -> Column:
    return struct(
        *(
            text.rlike(pattern).alias(name)
            for name, pattern in PREFILTER_PATTERNS.items()
        )
    )


def _find_pattern_matches(
    text: Column, prefilters: Column, pii_pattern: PiiPattern, context_chars: int = 0
) -> Column:
    return when(
        prefilters[pii_pattern.hint],
        find_matches(text, pii_pattern.pattern, context_chars),
    ).otherwise(array())


def _build_span(
    kind: Column, match: Column, is_certain: bool, probability: Column
) -> Column:
    return struct(
        kind.alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        lit(is_certain).alias("is_certain"),
        probability.alias("probability"),
    )


def _find_certain_spans(
    text: Column, prefilters: Column, pii_pattern: PiiPattern
) -> Column:
    matches = _find_pattern_matches(text, prefilters, pii_pattern)
    if pii_pattern.is_valid:
        matches = F.filter(matches, lambda match: pii_pattern.is_valid(match["value"]))
    return transform(
        matches, lambda match: _build_span(lit(pii_pattern.kind), match, True, lit(1.0))
    )


def _find_candidate_spans(text: Column, prefilters: Column) -> Column:
    """Return the matches of all candidate patterns as structs of ``kind``, ``start``, ``end`` and ``features``."""

    def find_tagged_matches(pii_pattern: PiiPattern) -> Column:
        matches = _find_pattern_matches(text, prefilters, pii_pattern, CONTEXT_CHARS)
        return transform(
            matches, lambda match: match.withField("kind", lit(pii_pattern.kind))
        )

    def build_candidate(match: Column) -> Column:
        span_fields = (match[name].alias(name) for name in ("kind", "start", "end"))
        return struct(
            *span_fields,
            extract_candidate_features(match["kind"], match).alias("features"),
        )

    return transform(
        concat(*map(find_tagged_matches, CANDIDATE_PATTERNS)), build_candidate
    )


def _sort_spans(spans: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    keyed_spans = transform(
        spans,
        lambda span: struct(struct(*key_func(span)).alias("key"), span.alias("span")),
    )
    return sort_array(keyed_spans)["span"]


def _drop_nested_spans(spans: Column) -> Column:
    return let(
        max_preceding_end(spans),
        lambda max_ends: F.filter(
            spans, lambda span, i: span["is_certain"] | (span["end"] > get(max_ends, i))
        ),
    )
