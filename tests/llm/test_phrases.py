"""Test collocation mining against its SQL equivalent and brute-force n-gram counts in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from aeromart.llm import pair_tiles, queries
from aeromart.llm.phrases import PhraseConfig, mine_phrases
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import sort_rows, collect_sorted

SCHEMA = "doc_id long, text string, lang string"


def find_phrases_brute_force(rows: list[tuple], config: PhraseConfig) -> list[tuple]:
    def extract_ngrams(words: tuple) -> list[tuple]:
        lengths = range(1, config.max_words + 1)
        return [words[i : i + n] for n in lengths for i in range(len(words) - n + 1)]

    counts_by_lang, result = defaultdict(Counter), []
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            counts_by_lang["und" if lang is None else lang].update(
                extract_ngrams(tuple(segment.split()))
            )

    for lang, freq in counts_by_lang.items():
        candidates = [p for p in freq if len(p) > 1 and freq[p] >= config.min_count]
        nested = {
            subphrase
            for candidate in candidates
            for subphrase in extract_ngrams(candidate)
            if subphrase != candidate
            and 100 * freq[candidate] >= config.nested_percent * freq[subphrase]
        }
        scored = []
        total_words = sum(freq[p] for p in freq if len(p) == 1)
        for p in set(candidates) - nested:
            split_points = range(1, len(p))
            score, k = min(
                (2_000_000 * freq[p] // (freq[p[:k]] + freq[p[k:]]), k)
                for k in split_points
            )
            scored.append((-score, -freq[p], b" ".join(p), freq[p[:k]], freq[p[k:]]))
        for rank, (score, negated_count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            result.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -negated_count,
                    left_count,
                    right_count,
                    total_words,
                    -score,
                )
            )
    return sort_rows(result)


def generate_random_documents(count: int) -> list[tuple]:
    rng = random.Random(count)
    words = [
        "the",
        "The",
        "of",
        "É",
        "é",
        "a\xa0b",
        "\x00",
        "𠂋",
        "ｚ",
        "new york city",
        "ad hoc",
    ]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\n", "\v", "?!"]
    langs = ["en", "en", "en", "und", None, "", "a b\nc"]
    choice = rng.choice
    return [
        (
            n,
            "".join(
                choice(words) + choice(separators) for _ in range(rng.randrange(90))
            ),
            choice(langs),
        )
        for n in range(count)
    ]


def test_counts_pairs_in_both_dense_and_sparse_tiles(monkeypatch):
    left, right = np.random.default_rng(1).zipf(1.2, (2, 200_000)).clip(max=2**31) - 1
    sort_input_sizes = []
    original_by_sorting = pair_tiles._by_sorting
    monkeypatch.setattr(
        pair_tiles,
        "_by_sorting",
        lambda a, b: sort_input_sizes.append(len(a)) or original_by_sorting(a, b),
    )
    pairs = pair_tiles.count_pairs(left, right)
    assert 0.1 < sort_input_sizes[0] / len(left) < 0.9
    expected = Counter(zip(left, right))
    assert len(pairs.counts) == len(expected)
    assert dict(zip(zip(pairs.left, pairs.right), pairs.counts)) == expected
    assert (pairs.left[pairs.numbers] == left).all() and (
        pairs.right[pairs.numbers] == right
    ).all()


def test_handles_edge_case_rows_across_many_blocks_and_partitions(large):
    skewed_rows = [
        (9, "so " * 30_000, "en"),
        *[(9, "one two three four five six", "de")] * 4,
    ]
    rows = [
        *generate_random_documents(300),
        *[(*row, None) for row in EDGE_CASE_ROWS],
        *skewed_rows,
    ]
    config = PhraseConfig(max_words=5, min_count=3, top=150)
    result_df = mine_phrases(
        documents(large, rows, SCHEMA), config, 3000, keys_per_part=2000
    )
    assert collect_sorted(result_df) == find_phrases_brute_force(rows, config)


def test_ranks_all_phrases_when_top_is_none(spark):
    rows = generate_random_documents(40)
    config = PhraseConfig(max_words=3, min_count=1, nested_percent=50, top=None)
    result_df = mine_phrases(documents(spark, rows, SCHEMA), config)
    assert collect_sorted(result_df) == find_phrases_brute_force(rows, config)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "?!", "en"), (3, "word. " * 40, "en")]]
)
def test_returns_empty_result_without_phrases(spark, rows):
    assert mine_phrases(documents(spark, rows, SCHEMA)).count() == 0
