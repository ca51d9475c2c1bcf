"""Test the repetition rules against SQL and brute-force references on synthetic text."""

import random

import pytest

from aeromart.llm import queries
from aeromart.llm.repetition import NGRAM_LIMITS, add_repetition_metrics
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted


def shares(df):
    return [name for name in df.columns if name.endswith("_share")]


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices(["a ", "éé ", "ccc ", "a\n"], [6, 2, 1, 2], k=rng.randrange(90))
        )
        for _ in range(60)
    ]
    result_df = add_repetition_metrics(documents(spark, list(enumerate(texts))))
    for doc_id, *actual in result_df.select("doc_id", *shares(result_df)).collect():
        words, lines = texts[doc_id].split(), [
            line for line in texts[doc_id].split("\n") if line.split()
        ]
        total_chars = max(len("".join(words)), 1)
        duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
        duplicate_chars = len("".join(" ".join(duplicate_lines).split()))
        expected = [
            len(duplicate_lines) / max(len(lines), 1),
            duplicate_chars / total_chars,
        ]
        for n in NGRAM_LIMITS:
            ngrams = [words[i : i + n] for i in range(len(words) - n + 1)]
            duplicate_starts = [
                i for i, ngram in enumerate(ngrams) if ngram in ngrams[:i]
            ]
            covered_positions = {
                start + offset for start in duplicate_starts for offset in range(n)
            }
            expected.append(sum(len(words[i]) for i in covered_positions) / total_chars)
        assert actual == pytest.approx(expected)


def test_rejects_repeated_lines_that_pass_base_rule(spark):
    lines = generate_text(1, 100, per_line=10).split("\n")
    text_with_boilerplate = "\n".join(f"{line}\nHome" for line in lines)
    result_df = add_repetition_metrics(
        documents(spark, [(1, "\n".join(lines)), (2, text_with_boilerplate)])
    )
    flags_df = result_df.select("doc_id", "base_failed", "kept")
    assert collect_sorted(flags_df) == [(1, False, True), (2, False, False)]
