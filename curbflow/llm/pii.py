"""Finding and redacting personal data with generators of candidates and boosted trees, in DataFrame functions only.

Strict patterns find what is certain. Loose ones propose many more spans, which trees judge by format and context. The
trees are part of the same column expression, so a table is read once, without a shuffle and without leaving the JVM.
"""

import codecs
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.adam import sigmoid
from curbflow.llm.arrays import let, prefix_scan
from curbflow.llm.boosting import (
    Tree,
    fit_trees,
    margin_column,
    predict_margins,
    fit_platt_scaling,
)
from curbflow.llm.corpus import null_to_empty
from curbflow.llm.pii_candidates import (
    KINDS,
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    candidate_features,
    prefilter_flags,
    generate_candidates,
)

MAX_CANDIDATES = 20_000
_TREES, _DEPTH = 30, 4
_CALIBRATION_SHARE = 4


class Detector(NamedTuple):
    """A candidate is redacted if the logistic of ``slope`` * margin + ``intercept`` reaches its kind's threshold."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: list[float]


def train_detector(
    examples: DataFrame, miss_cost: float = 2.0, max_candidates: int = MAX_CANDIDATES
) -> Detector:
    """Fit the trees to at most ``max_candidates`` candidates of labelled texts, chosen by hash.

    ``examples`` has a ``text`` and the ``kind``, ``start`` and ``end`` of the one piece of personal data in it, or
    nulls. A quarter of the texts is kept back to calibrate the scores, and to give each kind the threshold at which
    its errors cost least, a miss counting ``miss_cost`` times a false alarm.
    """
    text = null_to_empty("text")
    proposed = examples.select(
        "*",
        F.explode(
            generate_candidates(text, prefilter_flags(text), LOOSE_GENERATORS)
        ).alias("candidate"),
    )
    candidate = F.col("candidate")
    overlap = F.least(candidate.end, "end") - F.greatest(candidate.start, "start")
    is_true = (F.lit(list(KINDS))[candidate.kind] == F.col("kind")) & (
        2 * overlap > F.col("end") - F.col("start")
    )
    key = F.xxhash64("text").alias("key")
    table = proposed.select(
        key,
        candidate.kind,
        is_true.eqNullSafe(True),
        candidate_features(candidate).alias("features"),
    )
    rows = table.orderBy("key", "features").limit(max_candidates).collect()
    if len({(row.key % _CALIBRATION_SHARE == 0, row[2]) for row in rows}) < 4:
        raise ValueError(
            "The examples are too few: both true and false candidates are needed to fit and to calibrate."
        )

    keys, kinds, labels, values = map(np.array, zip(*rows))
    back = keys % _CALIBRATION_SHARE == 0
    trees = fit_trees(values[~back], labels[~back], _TREES, _DEPTH)
    margins, kinds, labels = (
        predict_margins(trees, values[back]),
        kinds[back],
        labels[back],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    chances = sigmoid(slope * margins + intercept)
    thresholds = [
        _select_min_cost_threshold(
            chances[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in range(len(KINDS))
    ]
    return Detector(trees, slope, intercept, thresholds)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``spans``, and the ``redacted`` text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, whether a ``strict`` pattern found it,
    and its ``probability``. Spans are ordered by kind as in ``KINDS``, then by start. Strict spans always stay, and
    others unless they lie within another span. Redacting replaces all that the spans cover by marks like ``[EMAIL]``.

    The whole text is searched, and a null text counts as empty. Repeated rows and rows without an id are treated like
    any other, and an empty table gives no rows.
    """
    texts = docs.select(
        "doc_id", F.make_valid_utf8(null_to_empty("text")).alias("text")
    )
    # Behind a generator the spans are found once, however many columns or filters use them.
    found = texts.withColumn(
        "spans",
        F.explode(
            F.array(let(F.col("text"), lambda text: _detect_spans(text, detector)))
        ),
    )
    return found.select(
        "doc_id",
        "spans",
        _redact_spans(F.col("text"), F.col("spans")).alias("redacted"),
    )


def _select_min_cost_threshold(
    chances: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Of equally cheap thresholds, the one nearest to that which is best for perfectly calibrated chances."""

    def cost(threshold: float) -> tuple[float, float]:
        errors = miss_cost * np.sum(labels & (chances < threshold)) + np.sum(
            ~labels & (chances >= threshold)
        )
        return errors, abs(threshold - 1 / (1 + miss_cost))

    return float(min(np.arange(1, 20) / 20, key=cost))


def _detect_spans(text: Column, detector: Detector) -> Column:
    def entry(candidate: Column, strict: bool, probability: Column) -> Column:
        """Sorts so that a span comes before those within it, and the surest of equal spans first."""
        order = (candidate.start, -candidate.end, F.lit(not strict), -probability)
        span = F.struct(
            candidate.kind, candidate.start, candidate.end, F.lit(strict), probability
        )
        return F.struct(*order, span).cast(
            "struct<start:int,reach:int,loose:boolean,doubt:double,"
            "span:struct<kind:int,start:int,end:int,strict:boolean,probability:double>>"
        )

    def judged(candidate: Column) -> Column:
        margin = let(
            candidate_features(candidate),
            lambda values: margin_column(detector.trees, values),
        )
        probability = 1 / (1 + F.exp(-(detector.slope * margin + detector.intercept)))
        return let(probability, lambda known: entry(candidate, False, known))

    def accepted(each: Column) -> Column:
        return each.span.probability >= F.lit(detector.thresholds)[each.span.kind]

    def entries(needles: Column) -> Column:
        certain = F.transform(
            generate_candidates(text, needles, STRICT_GENERATORS),
            lambda candidate: entry(candidate, True, F.lit(1.0)),
        )
        return F.concat(
            certain,
            F.filter(
                F.transform(
                    generate_candidates(text, needles, LOOSE_GENERATORS), judged
                ),
                accepted,
            ),
        )

    def outermost(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda covered: F.filter(
                spans, lambda span, number: span.strict | (span.end > covered[number])
            ),
        )

    kept = let(F.sort_array(let(prefilter_flags(text), entries)).span, outermost)
    return F.transform(
        F.sort_array(kept),
        lambda span: span.withField("kind", F.lit(list(KINDS))[span.kind]),
    )


def _running_max_end(spans: Column) -> Column:
    """For spans ordered by start: how far those before each one reach, and then how far all do."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans.end), F.greatest)


def _redact_spans(text: Column, spans: Column) -> Column:
    def rebuilt(wide: Column, ordered: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            """In UTF-32 an offset needs no search. The byte order mark keeps one in the text from being dropped."""
            piece = F.substring(wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), piece), "UTF-32")

        def up_to_end_of(span: Column, number: Column) -> Column:
            mark = F.format_string("[%s]", F.upper(span.kind))
            return F.when(
                span.end > covered[number],
                F.concat(between(covered[number], span.start), mark),
            )

        rest = between(F.element_at(covered, -1), F.length(text))
        return F.concat(F.array_join(F.transform(ordered, up_to_end_of), ""), rest)

    def in_text_order(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            -span.end,
            span.end.alias("end"),
            span.kind.alias("kind"),
        )

    def from_ordered(ordered: Column) -> Column:
        given = F.struct(
            F.encode(text, "UTF-32").alias("wide"),
            _running_max_end(ordered).alias("covered"),
        )
        return let(given, lambda known: rebuilt(known.wide, ordered, known.covered))

    return F.when(
        F.size(spans) > 0,
        let(F.sort_array(F.transform(spans, in_text_order)), from_ordered),
    ).otherwise(text)
