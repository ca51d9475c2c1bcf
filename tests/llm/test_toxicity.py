"""Test toxicity scoring on held-out data and against brute force. Insults and labels are synthetic."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aeromart.llm import hashing, log_odds, queries, toxicity
from aeromart.llm.segments import ClampedPrefixSums, find_maximal_segments
from aeromart.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    replace_random_words,
    preserves_extra_columns,
    generate_text,
    read_sample_rows,
)
from tests.support import get_data_folder, create_df, collect_sorted

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grumpkin", "snarkface", "blorter"]
SCORES = st.lists(st.sampled_from([-3, -1, -1, 0, 1, 2, 5]), max_size=25)


def best_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the maximum-sum segment (shortest on ties), then recurse to its left and right."""
    prefix_sums = np.array([0, *accumulate(scores)])
    span_sums = np.triu(prefix_sums - prefix_sums[:, None])
    if span_sums.max() <= 0:
        return []
    start, end = min(
        np.argwhere(span_sums == span_sums.max()).tolist(),
        key=lambda span: span[1] - span[0],
    )
    left = best_segments(scores[:start], offset)
    right = best_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end - 1, int(span_sums.max())), *right]


def compute_auc(scores, labels) -> float:
    differences = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


@given(SCORES)
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(scores) == best_segments(scores)


@given(st.lists(st.tuples(SCORES, st.integers(0, 6)), min_size=1, max_size=5))
def test_batched_search_finds_all_segments_above_thresholds(cases):
    sequences, thresholds = zip(*cases)
    offsets = [0, *accumulate(map(len, sequences))]
    prefix_sums = ClampedPrefixSums(
        np.array(sum(sequences, []), np.int64), np.array(offsets)
    )
    expected = list(map(best_segments, sequences, offsets))
    assert prefix_sums.best.tolist() == [
        max((s[2] for s in segments), default=0) for segments in expected
    ]
    assert prefix_sums.segments_above(np.array(thresholds)).T.tolist() == [
        [i, *segment]
        for i, segments in enumerate(expected)
        for segment in segments
        if segment[2] > thresholds[i]
    ]


def test_tail_and_logistic_fits_recover_known_parameters():
    rng = np.random.default_rng(1)
    n_words = rng.integers(50, 5000, 20_000)
    max_scores = rng.gumbel(np.log(0.1 * n_words) / 1.5, 1 / 1.5)
    rate, decay = toxicity._fit_tail_distribution(max_scores, n_words)
    assert (rate, decay) == (pytest.approx(0.1, rel=0.2), pytest.approx(1.5, rel=0.03))
    evidence = rng.normal(0, 5, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(2 - 1.5 * np.arcsinh(evidence)))
    assert toxicity._fit_logistic_regression(evidence, labels * 1)[:2] == pytest.approx(
        (-2, 1.5), rel=0.05
    )


class ReferenceModel:
    """Word-by-word reference model that reuses the library's slots, segment search and curve fits."""

    def __init__(self, examples: list[tuple[str, int]]):
        self.uses = [Counter(), Counter()]
        for text, label in examples:
            self.uses[label] += self.uses_in(text)
        class_totals = [
            sum(len(set(self.words(t))) for t, y in examples if y == n) for n in (0, 1)
        ]
        self.overall = (class_totals[1] + 1) / (sum(class_totals) + 2)

        leave_one_out_odds = [self.log_odds(*example) for example in examples]
        labels = [y for _, y in examples]
        labels = np.array(labels)
        n_words = np.array(list(map(len, leave_one_out_odds)))
        fits = []
        for self.cost in toxicity.WORD_COSTS:
            max_scores = np.array(
                [max(self.segments(odds)) for odds in leave_one_out_odds]
            )
            rate, decay = toxicity._fit_tail_distribution(
                max_scores[labels == 0], n_words[labels == 0]
            )
            loss = toxicity._fit_logistic_regression(
                decay * max_scores - np.log1p(rate * n_words), labels
            )[2]
            fits.append((loss, self.cost, rate, decay))
        _, self.cost, self.rate, self.decay = min(fits)
        evidence = np.array([self.evidence(odds) for odds in leave_one_out_odds])
        self.intercept, self.slope, _ = toxicity._fit_logistic_regression(
            evidence, labels
        )

    def words(self, text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())

    def slots(self, text: str) -> dict[str, list[int]]:
        words = sorted(set(self.words(text)))
        vocab = log_odds.Vocabulary.of(pa.array(words, pa.string()))
        levels = [
            1 + sum(len(word.encode()) > n for n in log_odds.STEM_BYTES)
            for word in words
        ]
        return {
            word: row[:n]
            for word, row, n in zip(words, vocab.slots[vocab.entries].tolist(), levels)
        }

    def uses_in(self, text: str) -> Counter:
        return Counter(slot for slots in self.slots(text).values() for slot in slots)

    def log_odds(self, text: str, label: int | None = None) -> list[float]:
        doc_counts, odds = self.uses_in(text), {}
        for word, slots in self.slots(text).items():
            toxic_prob = self.overall
            for slot in slots:
                clean_count, toxic_count = (
                    self.uses[n][slot] - (n == label) * doc_counts[slot] for n in (0, 1)
                )
                prior_weight = log_odds.PRIOR_COUNT
                toxic_prob = (toxic_count + prior_weight * toxic_prob) / (
                    clean_count + toxic_count + prior_weight
                )
            odds[word] = math.log(
                toxic_prob / (1 - toxic_prob) / self.overall * (1 - self.overall)
            )
        return [odds[word] for word in self.words(text)]

    def segments(self, odds: list[float]) -> list[float]:
        scores = [
            round((word_odds - self.cost) * toxicity.FIXED_POINT_SCALE)
            for word_odds in odds
        ]
        return [
            0,
            *[
                score / toxicity.FIXED_POINT_SCALE
                for _, _, score in find_maximal_segments(scores)
            ],
        ]

    def evidence(self, odds: list[float]) -> float:
        scores = [
            self.decay * s - math.log1p(self.rate * len(odds))
            for s in self.segments(odds)
        ]
        return sum(
            score for score in scores if math.exp(-score) < toxicity.SIGNIFICANCE_LEVEL
        ) or max(scores)

    def score(self, text: str) -> float:
        scaled_evidence = math.asinh(self.evidence(self.log_odds(text)))
        return 1 / (1 + math.exp(-self.intercept - self.slope * scaled_evidence))


def deduplicate_examples(examples: list[tuple[str, int]]) -> list[tuple[str, int]]:
    first_index_by_bucket = {}
    shingle_sets = []
    unique_examples = []
    for i, (text, label) in enumerate(examples):
        shingles = hashing.word_shingles(pa.array([text]), 5)
        shingle_sets.append(current := set(shingles[0].tolist()))
        (signature,) = hashing.minhash_signatures(*shingles, 4)
        candidate = shingle_sets[
            min(
                first_index_by_bucket.setdefault((minhash, label), i)
                for minhash in signature
            )
        ]
        if (
            candidate is current
            or len(candidate & current) / len(candidate | current) < 0.8
        ):
            unique_examples.append((text, label))
    return unique_examples


def test_query_scores_match_reference_model(spark):
    data_dir = str(get_data_folder("sf0.001"))
    docs = dict(read_sample_rows(data_dir, "documents", "doc_id", "text"))
    labels = sorted(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    train_labels = [
        (doc_id, label)
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 5
    ]
    model = ReferenceModel(
        deduplicate_examples([(docs[doc_id], label) for doc_id, label in train_labels])
    )
    scores = dict(
        collect_sorted(
            queries.document_toxicity(spark, data_dir).select("doc_id", "score")
        )
    )
    assert scores == pytest.approx(
        {doc_id: model.score(text) for doc_id, text in docs.items()}, abs=1e-6
    )
    assert len(set(scores.values())) > len(set(docs.values())) / 2
    assert (
        np.mean([scores[doc_id] >= 0.5 for doc_id, label in train_labels if label])
        >= 0.8
    )


def test_held_out_accuracy(spark):
    data_dir = str(get_data_folder("sf0.1"))
    scored_df = queries.document_toxicity(spark, data_dir).drop("passages")
    eval_df = scored_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id", "left"
    )
    eval_df = eval_df.toArrow().to_pandas()
    assert len(eval_df) == 10_000 and eval_df.score.between(0, 1).all()
    assert (eval_df.predicted == (eval_df.score >= 0.5)).all()
    held_out_df = eval_df[eval_df.held_out & eval_df.toxic.notna()]
    assert compute_auc(held_out_df.score, held_out_df.toxic) >= 0.96
    assert held_out_df.predicted[held_out_df.toxic == 1].mean() >= 0.9
    assert held_out_df.predicted[held_out_df.toxic == 0].mean() <= 0.01


def test_detects_toxic_span_of_individually_benign_words(spark):
    rng = random.Random(3)
    common_words = generate_text(1, 300).split()
    signal_words = generate_text(2, 20).split()

    def generate_document(toxic: bool) -> str:
        words = rng.choices(common_words, k=200)
        words[::40] = rng.choices(signal_words, k=5)
        start = rng.randrange(200)
        words[start:start] = rng.choices(signal_words if toxic else common_words, k=10)
        return " ".join(words)

    docs_df = documents(
        spark, [(n, generate_document(n % 8 == 0)) for n in range(3000)]
    )
    labels_df = create_df(
        spark, [(n, int(n % 8 == 0)) for n in range(2000)], LABELS_SCHEMA
    )
    scored_df = score_toxicity(
        docs_df.where("doc_id >= 2000"), fit_toxicity(docs_df, labels_df)
    )
    predictions = collect_sorted(scored_df.select("doc_id", "predicted"))
    assert (
        np.mean([predicted for doc_id, predicted in predictions if doc_id % 8 == 0])
        >= 0.98
    )
    assert (
        np.mean([predicted for doc_id, predicted in predictions if doc_id % 8]) <= 0.01
    )


@pytest.fixture(scope="module")
def model(spark):
    random_choice = random.Random(1).choice
    insults = [random_choice(INSULTS) if n % 8 == 0 else "" for n in range(800)]
    rows = [
        (n, f"{generate_text(n, 30)} {insult} {generate_text(-n, 9)}")
        for n, insult in enumerate(insults)
    ]
    # Duplicates of a toxic document must not teach the model that its benign words are toxic.
    rows += [(n, f"{generate_text(5000, 30)} grumpkin") for n in range(800, 850)]
    rows += [
        (n, f"{replace_random_words(generate_text(5001, 300), n, 1)} grumpkin")
        for n in range(850, 900)
    ]
    labels = [(n, int(n % 8 == 0 or n >= 800)) for n in range(900)] + [
        (None, 1),
        (1, None),
        (8, 0),
    ]
    return fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), documents(spark, labels, LABELS_SCHEMA)
    )


def test_finds_all_toxic_passages_regardless_of_position(spark, model):
    text = f"É 𠂋 Grumpkin, you SNARKFACE! {VERY_LONG_TEXT} blorters grumpkin blorter."
    result_df = score_toxicity(
        documents(spark, [(1, text), (2, generate_text(5000, 30))]), model
    )
    toxic_row, clean_row = result_df.orderBy("doc_id").collect()
    passage_texts = [
        text[passage.start : passage.end] for passage in toxic_row.passages
    ]
    assert passage_texts == ["Grumpkin, you SNARKFACE", "blorters grumpkin blorter"]
    assert (toxic_row.predicted, clean_row.predicted, clean_row.passages) == (1, 0, [])


@pytest.mark.parametrize(
    "copied", [generate_text(5000, 30), generate_text(5001, 300)], ids=["exact", "near"]
)
def test_duplicates_count_as_one_training_example(model, copied):
    slots = log_odds.Vocabulary.of(pa.array([copied])).slots
    assert np.median(model.counts.uses[1, slots[:, 1]]) == 1


def test_scores_edge_case_rows(spark, model):
    result_df = score_toxicity(documents(spark, EDGE_CASE_ROWS), model)
    scores = collect_sorted(result_df.select("score", "predicted"))
    assert scores == [(pytest.approx(0, abs=0.1), 0)] * len(EDGE_CASE_ROWS)
    assert (
        collect_sorted(result_df.where("n_words = 0").select("evidence", "passages"))
        == [(0, [])] * 4
    )
    assert preserves_extra_columns(result_df, replaced=("score", "passages", "n_words"))
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 0.25), ([(1, 0), (2, 0), (3, 0)], 0.1)])
def test_insufficient_labels_produce_constant_score(spark, labels, score):
    docs_df = documents(spark, [(n, generate_text(n, 10)) for n in range(4)])
    result_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert collect_sorted(result_df.select("score")) == [(pytest.approx(score),)] * 4
