"""Toxicity detection for passages and documents, trained on labelled examples.

Each word is scored as its signed ``log_odds`` minus a fixed cost. The maximal scoring segments of a
text are its candidate passages. In clean text the top segment score follows an extreme-value
distribution (Karlin and Altschul, 1990), which gives the expected number of chance passages
(E-value) for a text of that length. Logistic regression maps the evidence from a document's
significant passages to a probability.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.llm import batches, hashing
from aeromart.llm.log_odds import Vocabulary, WordCounts, count_words
from aeromart.llm.segments import ClampedPrefixSums
from aeromart.storage.scratch import Workspace, eager_shuffle_cleanup

MAX_EXAMPLES = 50_000
# Candidate per-word penalties, in log-odds. Training selects the one with the lowest loss.
WORD_COSTS = (0.0, 0.25, 0.5, 1.0, 2.0)
# A passage is significant if its E-value in a clean text of the same length is below this.
SIGNIFICANCE_LEVEL = 0.05
# Scores are summed as fixed-point integers, so no sum depends on the other texts in the batch.
FIXED_POINT_SCALE = 1 << 16

_COPY_SHINGLE = 5
_COPY_SIMILARITY = 0.8
_COPY_HASHES = 4
_DECAY_GRID = np.geomspace(0.02, 20, 301)

_PASSAGE_TYPE = "struct<start: int, end: int, log_odds: double, evidence: double>"
_SCAN_SCHEMA = f"n_words long, passages array<{_PASSAGE_TYPE}>, evidence double"


@dataclass(frozen=True)
class Calibration:
    """Parameters for scoring passages and converting their scores to probabilities.

    A clean text of n words is expected to have ``(1 + rate * n) * exp(-decay * s)`` passages that
    score s or more. The log-odds of a toxic text are ``intercept + slope * asinh(evidence)``.
    """

    word_cost: float = WORD_COSTS[-1]
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0

    def chance_level(self, n_words: np.ndarray) -> np.ndarray:
        """Return the score with an E-value of 1 in clean texts of the given lengths."""
        return np.log1p(self.rate * n_words) / self.decay


@dataclass(frozen=True)
class ToxicityModel:
    """Model returned by :func:`fit_toxicity`. Its size is independent of the training data."""

    counts: WordCounts
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on the ``docs`` (``doc_id``, ``text``) that ``labels`` mark as ``toxic`` 0 or 1.

    At most ``max_examples`` labels are sampled, by a hash of their ids. Texts are never truncated.
    The word cost and calibration are fitted on the same examples using leave-one-out scoring.

    Repeated rows, exact duplicates and verified near-duplicates with the same label count as one
    example, and a null or empty text is an example with no words. Labels with a null id or a value
    other than 0 or 1 are ignored, conflicting labels resolve to 1, and other columns are not read.
    If either class has no examples, all texts get the same score: the smoothed fraction of toxic
    examples, which is 0.25 if there are no examples at all.
    """
    spark = docs.sparkSession
    with Workspace(spark) as workspace, eager_shuffle_cleanup(spark):
        labelled = workspace.store(_labelled(docs, labels, max_examples), "labelled")
        duplicates = workspace.store(_copies(labelled), "copies")
        # There are fewer duplicates than examples, which bounds the broadcast size.
        examples = labelled.join(F.broadcast(duplicates), "doc_id", "left_anti").select(
            "toxic", "text"
        )
        counts = count_words(examples)
        n_clean, n_toxic = examples.agg(
            *[F.count_if(F.col("toxic") == label) for label in (0, 1)]
        ).first()
        if not counts.totals.all():
            intercept = float(np.log((n_toxic + 0.5) / (n_clean + 1.5)))
            return ToxicityModel(counts, Calibration(intercept=intercept))

        broadcast_counts = spark.sparkContext.broadcast(counts)
        peak_scores = _evaluate_held_out(
            examples,
            partial(_compute_peak_scores, broadcast_counts),
            "n_words long, best array<double>",
        )
        calibration = _select_calibration(peak_scores)
        scan_fn = partial(_scan_passages, broadcast_counts, calibration)
        held_out = _evaluate_held_out(examples, scan_fn, "evidence double").sort_by(
            "evidence"
        )
        broadcast_counts.unpersist()
    intercept, slope, _ = _fit_logistic_regression(
        held_out["evidence"].to_numpy(), held_out["toxic"].to_numpy()
    )
    return ToxicityModel(counts, replace(calibration, intercept=intercept, slope=slope))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5) and ``passages``.

    Each significant passage has ``start`` and ``end`` offsets in code points, its ``log_odds``, and
    its ``evidence``, the negative log of its E-value. The document-level ``evidence`` is the sum
    over those passages or, if there are none, the evidence of the top-scoring segment. ``n_words``
    is also added. No shuffle is required.

    A null or empty text has no passages and an evidence of 0. Texts are never truncated. Scores
    depend only on the text, so duplicate rows get identical results and other columns may hold
    anything; columns with the same name as an output are overwritten. Empty input gives empty
    output.
    """
    fit = model.calibration
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(model.counts)
    scan_fn = partial(_scan_passages, broadcast_counts, fit, None)
    scanned = batches.with_computed_columns(
        docs, batches.sanitize_text(text), scan_fn, _SCAN_SCHEMA
    )
    log_odds = fit.intercept + fit.slope * F.asinh("evidence")
    scored = scanned.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _labelled(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return one text per sampled label, with a short MinHash signature in ``families``."""

    def compute_signatures(texts: pa.Array) -> dict[str, list]:
        shingles = hashing.word_shingles(texts, _COPY_SHINGLE)
        return {
            "families": hashing.minhash_signatures(*shingles, _COPY_HASHES).tolist()
        }

    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    sampled_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = sampled_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.select("doc_id", batches.sanitize_text("text").alias("text"))
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        "doc_id", "toxic"
    )
    examples = examples.agg(F.max("text").alias("text"))
    return batches.with_computed_columns(
        examples, F.col("text"), compute_signatures, "families array<long>"
    )


def _copies(labelled: DataFrame) -> DataFrame:
    """Return the ids of near-duplicates of the lowest-id example sharing a label and a MinHash."""

    def verify_pairs(texts: pa.Array, canonical_texts: pa.Array) -> pa.Array:
        return pa.array(map(_are_near_duplicates, texts, canonical_texts), pa.bool_())

    buckets = labelled.select("doc_id", "toxic", F.explode("families").alias("family"))
    canonical_ids = buckets.groupBy("family", "toxic").agg(
        F.min("doc_id").alias("first_id")
    )
    pairs = buckets.join(canonical_ids, ["family", "toxic"]).where(
        F.col("first_id") < F.col("doc_id")
    )
    pairs = pairs.groupBy("doc_id").agg(F.min("first_id").alias("first_id"))
    texts = labelled.select("doc_id", "text")
    # There are fewer candidate pairs than examples, which bounds the size of both broadcasts.
    canonical_docs = texts.toDF("first_id", "first").join(
        F.broadcast(pairs), "first_id", "left_semi"
    )
    pairs = texts.join(F.broadcast(pairs), "doc_id").join(canonical_docs, "first_id")
    return pairs.where(F.arrow_udf(verify_pairs, "boolean")("text", "first")).select(
        "doc_id"
    )


def _are_near_duplicates(text: pa.Scalar, other: pa.Scalar) -> bool:
    if text == other:
        return True
    shingles, offsets = hashing.word_shingles(pa.array([text, other]), _COPY_SHINGLE)
    intersection = np.intersect1d(*np.split(shingles, offsets[1:2]))
    return len(intersection) / len(np.unique(shingles)) >= _COPY_SIMILARITY


def _build_prefix_sums(
    log_odds: np.ndarray, offsets: np.ndarray, word_cost: float
) -> ClampedPrefixSums:
    return ClampedPrefixSums(
        np.rint((log_odds - word_cost) * FIXED_POINT_SCALE).astype(np.int64), offsets
    )


def _compute_peak_scores(counts: Broadcast, counted_as: int, texts: pa.Array) -> dict:
    """Return each text's word count and its ``best`` segment score for each word cost."""
    vocabulary = Vocabulary.of(texts)
    log_odds = counts.value.log_odds(vocabulary, counted_as)
    offsets = vocabulary.words.offsets
    best_scores = [
        _build_prefix_sums(log_odds, offsets, cost).best / FIXED_POINT_SCALE
        for cost in WORD_COSTS
    ]
    return {"n_words": np.diff(offsets), "best": np.stack(best_scores, axis=1).tolist()}


def _scan_passages(
    counts: Broadcast, fit: Calibration, counted_as: int | None, texts: pa.Array
) -> dict:
    vocabulary = Vocabulary.of(texts)
    words = vocabulary.words
    n_words = np.diff(vocabulary.words.offsets)
    prefix_sums = _build_prefix_sums(
        counts.value.log_odds(vocabulary, counted_as), words.offsets, fit.word_cost
    )
    chance_levels = fit.chance_level(n_words)
    thresholds = (
        chance_levels - np.log(SIGNIFICANCE_LEVEL) / fit.decay
    ) * FIXED_POINT_SCALE
    text_indices, first_words, last_words, scores = prefix_sums.segments_above(
        thresholds
    )
    evidence = fit.decay * (scores / FIXED_POINT_SCALE - chance_levels[text_indices])
    passages = {
        "start": words.code_points(words.starts, first_words).astype(np.int32),
        "end": words.code_points(words.ends, last_words).astype(np.int32),
        "log_odds": scores / FIXED_POINT_SCALE,
        "evidence": evidence,
    }
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    peak_evidence = fit.decay * (prefix_sums.best / FIXED_POINT_SCALE - chance_levels)
    return {
        "n_words": n_words,
        "passages": batches.to_list_array(
            pa.record_batch(passages).to_struct_array(), offsets
        ),
        "evidence": np.where(
            np.diff(offsets),
            np.bincount(text_indices, evidence, len(texts)),
            peak_evidence,
        ),
    }


def _evaluate_held_out(
    examples: DataFrame, metric_fn: Callable[..., dict], schema: str
) -> pa.Table:
    """Collect each example's label and leave-one-out metrics; ``max_examples`` bounds the size."""
    clean_df, toxic_df = (
        batches.with_computed_columns(
            examples.where(F.col("toxic") == label),
            F.col("text"),
            partial(metric_fn, label),
            schema,
        )
        for label in (0, 1)
    )
    return clean_df.union(toxic_df).drop("text").toArrow()


def _select_calibration(peak_scores: pa.Table) -> Calibration:
    """Select the word cost and tail distribution whose peak scores give the lowest log loss."""
    labels = peak_scores["toxic"].to_numpy()
    n_words = peak_scores["n_words"].to_numpy()
    candidates = []
    for cost, best_scores in zip(
        WORD_COSTS, np.array(peak_scores["best"].to_pylist()).T
    ):
        fit = Calibration(
            cost,
            *_fit_tail_distribution(best_scores[labels == 0], n_words[labels == 0]),
        )
        *_, loss = _fit_logistic_regression(
            fit.decay * (best_scores - fit.chance_level(n_words)), labels
        )
        candidates.append((loss, fit))
    return min(candidates, key=lambda candidate: candidate[0])[1]


def _fit_tail_distribution(
    best_scores: np.ndarray, n_words: np.ndarray
) -> tuple[float, float]:
    """Fit rate and decay in ``P(best <= s) = exp(-rate n exp(-decay s))`` by maximum likelihood.

    Only the upper half of the scores has to follow the distribution; the rest are left-censored at
    the median. A pseudo-observation just above the median keeps the fit finite if all scores are
    equal.
    """
    median = np.median(best_scores)
    excess = np.append(np.maximum(best_scores - median, 0), 1)
    n_words, n_tail = np.append(n_words, n_words.mean()), np.count_nonzero(excess)
    exposures = np.array([n_words @ np.exp(-decay * excess) for decay in _DECAY_GRID])
    mle_index = np.argmax(
        n_tail * np.log(_DECAY_GRID / exposures) - _DECAY_GRID * excess.sum()
    )
    decay = float(_DECAY_GRID[mle_index])
    return (
        float(n_tail / exposures[mle_index] * np.exp(min(decay * median, 500))),
        decay,
    )


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Fit by Newton's method and return the intercept, slope and log loss.

    A ridge penalty keeps the coefficients finite when the classes are perfectly separable.
    """
    design = np.stack([np.ones_like(evidence), np.arcsinh(evidence)], axis=1)
    ridge, weights = np.diag([1e-3, 1.0]), np.zeros(2)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (labels - probs) - ridge @ weights
        hessian = design.T * (probs * (1 - probs)) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(np.abs(step).max(), 1)
    if weights[1] < 0:
        weights = np.array([np.log(labels.mean() / (1 - labels.mean())), 0])
    loss = np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
    return (
        round(float(weights[0]), 9),
        round(float(weights[1]), 9),
        round(float(loss), 6),
    )
