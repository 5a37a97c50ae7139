"""Score toxicity with a weighted lexicon, and train the lexicon on labelled documents."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.adam import Adam, sigmoid
from curbflow.llm.batches import chunk_by_weight, map_batches, map_records, iter_records
from curbflow.llm.corpus import null_to_empty
from curbflow.llm.lexicon import CharacterFoldingTable, Lexicon, Matcher
from curbflow.operators.frames import broadcast_if_small
from curbflow.scratch import checkpoint_to_parquet

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
MAX_TERMS = 1000

# Allowlist of common phrases in which a potentially abusive word is harmless.
HARMLESS_PHRASES = (
    "class clown",
    "clown fish",
    "dumb waiter",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_LONGEST_TERM = 40
_CHARACTERS_PER_COUNT = 4 << 20
# Divided by each term's squared evidence, so spurious terms shrink to zero and well-supported ones keep their weight.
_L1_PENALTY = 16.0
_L2_PENALTY = 0.02
# Fraction of matches in toxic texts masked at each step, so that a term can't rely on co-occurring terms.
_DROPOUT = 0.2
_TRAINING_STEPS = 400


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``) for each input row.

    The score depends only on the full text. Null or empty text gets the same score as text with no matches.
    Duplicate rows and rows with a null id are scored normally, and empty input returns no rows.
    """
    scored = docs.select("doc_id", _score(lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(_score(lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn terms and weights from the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Up to ``max_examples`` labelled ids are sampled by hash. The ``max_terms`` words and prefixes most strongly
    associated with toxic documents are weighted by a sparse, non-negative logistic regression.

    Null labels and ids are skipped, an id or text with conflicting labels counts as toxic, an id with several texts
    uses the last in sort order, and texts are deduplicated. If either class has no examples, the lexicon is empty
    and rejects nothing.
    """
    examples = checkpoint_to_parquet(
        _sample_training_examples(docs, labels, max_examples)
    )
    num_toxic, num_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not num_toxic or not num_clean:
        return Lexicon({}, math.log(0.01), tuple(exceptions))
    evidence = _select_terms(examples, num_toxic, num_clean, max_terms)
    weights, bias = _fit(
        _extract_term_features(examples, list(evidence), exceptions),
        np.array(list(evidence.values())),
    )
    positive_weights = {
        term: float(weight) for term, weight in zip(evidence, weights) if weight > 0
    }
    return Lexicon(positive_weights, bias, tuple(exceptions))


def _score(lexicon: Lexicon) -> Column:
    weights = list(lexicon.weights.values())

    @F.arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon.weights, lexicon.exceptions)
        for texts in batches:
            hits_per_text = (matcher.strengths(text.as_py()) for text in texts)
            weighted_sums = [
                sum(weights[term] * strength for term, strength in hits.items())
                for hits in hits_per_text
            ]
            yield pa.array(sigmoid(lexicon.bias + np.array(weighted_sums, float)))

    return toxicity_udf(F.make_valid_utf8(null_to_empty("text")))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = deduplicated_labels.orderBy(F.xxhash64("doc_id")).limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, max_examples), "doc_id"
    )
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return texts.groupBy(F.make_valid_utf8(null_to_empty("text")).alias("text")).agg(
        F.max("toxic").alias("toxic")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield per-chunk document frequencies of each word and prefix, separately for toxic and clean texts."""
    folding_table = CharacterFoldingTable()
    for chunk in chunk_by_weight(
        iter_records(batches),
        _CHARACTERS_PER_COUNT,
        lambda example: len(example[0]) + 1,
    ):
        counts_by_label = {True: Counter(), False: Counter()}
        for text, is_toxic in chunk:
            words = set(folding_table.words(text))
            counts_by_label[is_toxic].update(
                word for word in words if len(word) <= _LONGEST_TERM
            )
            for length in _STEM_LENGTHS:
                counts_by_label[is_toxic].update(
                    {word[:length] + "*" for word in words if len(word) >= length}
                )
        for is_toxic, doc_frequencies in counts_by_label.items():
            yield list(doc_frequencies), [is_toxic] * len(doc_frequencies), list(
                doc_frequencies.values()
            )


def _select_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, max_terms: int
) -> dict[str, float]:
    """Select the top terms by evidence: the log-likelihood ratio of a term's toxic rate against the prior.

    A prefix is dropped if a longer term occurs in as many toxic texts, since it could only add false positives.
    """
    counts = map_batches(
        examples, _count_terms, "term string, toxic boolean, texts long"
    )
    totals = counts.groupBy("term").agg(
        F.expr("sum(if(toxic, texts, 0)) AS bad"), F.sum("texts").alias("texts")
    )
    prior = num_toxic / (num_toxic + num_clean)
    toxic_rate = F.col("bad") / F.col("texts")
    kl_divergence = toxic_rate * F.log(toxic_rate / prior) + F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - prior)), F.lit(0.0)
    )
    candidates = totals.filter((F.col("bad") >= 2) & (toxic_rate > prior)).withColumn(
        "evidence", F.col("texts") * kl_divergence
    )
    top_terms = (
        candidates.filter("evidence > 0")
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    )
    redundant_prefixes = {
        (row.term[:size] + "*", row.bad)
        for row in top_terms
        for size in _STEM_LENGTHS
        if row.term[size:] != "*"
    }
    return {
        row.term: row.evidence
        for row in top_terms
        if (row.term, row.bad) not in redundant_prefixes
    }


def _extract_term_features(
    examples: DataFrame, terms: list[str], exceptions: Sequence[str]
) -> pa.Table:
    """Collect each example's label and term match strengths into an Arrow table."""

    def match_terms(records: Iterator[tuple]) -> Iterator[tuple]:
        matcher = Matcher(terms, exceptions)
        for text, is_toxic, key in records:
            hits = matcher.strengths(text)
            yield key, is_toxic, list(hits), list(hits.values())

    schema = "key long, toxic boolean, terms array<int>, strengths array<float>"
    return (
        map_records(examples.withColumn("key", F.xxhash64("text")), match_terms, schema)
        .toArrow()
        .sort_by("key")
    )


def _fit(features: pa.Table, evidence: np.ndarray) -> tuple[np.ndarray, float]:
    labels = features["toxic"].to_numpy().astype(float)
    rows = np.repeat(
        np.arange(len(labels)), pc.list_value_length(features["terms"]).to_numpy()
    )
    terms, all_strengths = (
        pc.list_flatten(features[name]).to_numpy() for name in ("terms", "strengths")
    )
    weights = np.zeros(len(evidence))
    bias = np.log([labels.mean() / (1 - labels.mean())])
    optimiser = Adam({"weights": weights, "bias": bias})
    rng = np.random.default_rng(0)
    for step in range(_TRAINING_STEPS):
        strengths = all_strengths * (rng.random(len(rows)) >= _DROPOUT * labels[rows])
        errors = (
            sigmoid(bias + np.bincount(rows, weights[terms] * strengths, len(labels)))
            - labels
        )
        gradients = (
            np.bincount(terms, errors[rows] * strengths, len(weights))
            + _L1_PENALTY / evidence**2
            + _L2_PENALTY * weights
        )
        optimiser.step(
            {"weights": gradients, "bias": errors.sum(keepdims=True)},
            0.3 * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
