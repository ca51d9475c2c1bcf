"""Test benchmark decontamination against SQL, using synthetic items and contaminated documents."""

import re

import pytest

from aeromart.llm import decontamination, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    documents,
    preserves_extra_columns,
    generate_text,
)
from tests.support import create_df, sort_rows, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "What is the one and only answer to this very long question, Alice?"
BENCHMARK = [
    (10, QUESTION),
    (9, f"Well: {QUESTION}"),
    (9, "Short É item"),
    (None, "nameless"),
    (2, None),
    (3, "?!"),
    (4, VERY_LONG_TEXT[-100:]),
]
CONTAMINATED_ROWS = [
    (11, f"-- Before. {QUESTION.upper()} After, and {QUESTION.replace(' ', '_')}\nend"),
    (12, "what is the one and only answer to this"),
    (13, "a short É item; short é item"),
    (None, "Nameless!"),
    (11, "the same id, but clean"),
]


@pytest.mark.parametrize("broadcast_hashes", [1000, 4])
def test_large_benchmark_is_broadcast_in_batches(large, broadcast_hashes):
    docs_df = documents(large, CONTAMINATED_ROWS + CONTAMINATED_ROWS[2:3])
    benchmark_df = create_df(large, BENCHMARK, ITEMS_SCHEMA)
    result_df = decontamination.find_contamination(
        docs_df, benchmark_df, broadcast_hashes=broadcast_hashes
    )
    assert collect_sorted(
        result_df.select("doc_id", "n_words", "item_ids", "hit_words")
    ) == [
        (11, 30, ["10", "9"], [*range(2, 15), *range(17, 30)]),
        (11, 5, [], []),
        (12, 9, [], []),
        (13, 7, ["9"], [2, 3, 4]),
        (13, 7, ["9"], [2, 3, 4]),
        (None, 1, [], [1]),
    ]


def test_plan_tokenizes_once_and_broadcasts_only_hashes(large):
    result_df = decontamination.find_contamination(
        documents(large, CONTAMINATED_ROWS), create_df(large, BENCHMARK, ITEMS_SCHEMA)
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_") == 1 and plan.count("BroadcastExchange") == 2
    assert re.search(
        r"BroadcastExchange.*\n.*Filter.*\n.*ReadSchema: struct<hash:bigint>", plan
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_scan_emits_only_windows_matching_a_benchmark_hash(spark):
    windows = decontamination._benchmark_windows(
        create_df(spark, BENCHMARK, ITEMS_SCHEMA), 10
    )
    docs_df = documents(
        spark,
        [
            (1, f"short {generate_text(1, 500)} short É item too"),
            (2, generate_text(2, 500)),
        ],
    )
    candidates_df = decontamination._find_candidate_matches(
        docs_df, windows, 10, every_document=True
    )
    expected = [(1, 1, None), (1, 502, ["short", "É", "item"]), (2, 1, None)]
    assert collect_sorted(candidates_df.select("doc_id", "start", "seen")) == expected


def test_removes_contaminated_spans_and_documents(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS + CONTAMINATED_ROWS)
    benchmark_df = create_df(spark, BENCHMARK, ITEMS_SCHEMA)
    clean_rows = [row for row in EDGE_CASE_ROWS if row[0] != 5] + [
        CONTAMINATED_ROWS[1],
        CONTAMINATED_ROWS[4],
    ]
    filtered_df = decontamination.drop_contaminated_documents(docs_df, benchmark_df)
    assert collect_sorted(filtered_df.select("doc_id", "text")) == sort_rows(clean_rows)
    assert preserves_extra_columns(filtered_df)

    redacted_df = decontamination.remove_contaminated_spans(docs_df, benchmark_df)
    contaminated_suffix = VERY_LONG_TEXT[-100:].partition(" ")[2]
    redacted_rows = [
        (11, "-- Before. After, and end"),
        (13, "a short é item"),
        (None, ""),
    ]
    redacted_rows.append((5, VERY_LONG_TEXT.removesuffix(contaminated_suffix)))
    assert collect_sorted(redacted_df.select("doc_id", "text")) == sort_rows(
        clean_rows + redacted_rows
    )
    assert preserves_extra_columns(redacted_df, replaced=("n_words", "contaminated"))


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, generate_text(1, 20))])
    empty_df = documents(spark, [])
    assert decontamination.find_contamination(
        empty_df, create_df(spark, BENCHMARK, ITEMS_SCHEMA)
    ).isEmpty()
    result_df = decontamination.find_contamination(
        docs_df, create_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted(result_df.select("n_words", "contaminated")) == [(20, False)]
