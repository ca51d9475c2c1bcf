"""Test the vectorized hashing and batching helpers against pure Python equivalents."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from aeromart.llm import batches, hashing

TEXTS = st.lists(st.text("ab é\n\x00𠂋", max_size=30), min_size=1, max_size=6)


def hashes_match_one_to_one(hashes, values):
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@given(TEXTS)
def test_splits_and_hashes_words(texts):
    spans = hashing.split(pa.array(["skipped", *texts])[1:], hashing.WHITE_SPACE)
    expected_words = [re.findall(r"[^ \n]+", text) for text in texts]
    span_indices = np.arange(len(spans.starts))
    starts, ends = (
        spans.code_points(byte_offsets, span_indices)
        for byte_offsets in (spans.starts, spans.ends)
    )
    actual_words = [
        texts[text_idx][a:b] for text_idx, a, b in zip(spans.owners(), starts, ends)
    ]
    assert [actual_words[a:b] for a, b in pairwise(spans.offsets)] == expected_words
    assert hashes_match_one_to_one(spans.hashes().tolist(), actual_words)
    assert hashes_match_one_to_one(
        spans.hashes(4).tolist(), [word.encode()[:4] for word in actual_words]
    )


@given(TEXTS, st.integers(1, 9))
def test_hashes_word_and_character_shingles(texts, length):
    for shingler, tokenize in (
        (hashing.word_shingles, str.split),
        (hashing.character_shingles, list),
    ):
        hashes, offsets = shingler(pa.array(texts), length)
        expected = [
            [
                tuple(tokens[i : i + length])
                for i in range(max(len(tokens) - length + 1, 1))
            ]
            for tokens in map(tokenize, texts)
        ]
        assert np.diff(offsets).tolist() == list(map(len, expected))
        assert hashes_match_one_to_one(hashes.tolist(), sum(expected, []))


def test_minhash_approximates_jaccard_similarity():
    shingles = hashing.mix64(np.r_[0:90, 10:100].astype(np.uint64))
    signature_a, signature_b = hashing.minhash_signatures(
        shingles, np.array([0, 90, 180]), 4000
    )
    assert abs((signature_a == signature_b).mean() - 0.8) < 0.025


@given(st.lists(st.integers(0, 9), max_size=12))
def test_slices_cover_all_rows_within_size_limit(sizes):
    bounds = list(batches.slice_bounds(np.array(sizes, np.int64), 7))
    assert [row for start, stop in bounds for row in range(start, stop)] == list(
        range(len(sizes))
    )
    assert all(
        stop == start + 1 or sum(sizes[start:stop]) <= 7 for start, stop in bounds
    )
