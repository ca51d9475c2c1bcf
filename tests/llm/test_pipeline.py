"""Corpus pipeline tests with injected cases. All documents, insults and labels are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from aeromart.llm import chunks, queries
from aeromart.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import create_df, sort_rows, collect_sorted

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(7000, 60)
ITEM = generate_text(7001, 12)
ESSAY = generate_text(7002, 200, per_line=20)
LABELLED_ROWS = [
    (n, generate_text(n, 30) + " grumpkin" * (n % 5 == 0)) for n in range(100, 400)
]
PLANTED_DOCS = {
    "toxic": (20, f"{generate_text(20, 40)} grumpkin {generate_text(21, 9)} grumpkin"),
    "original": (21, f"{generate_text(22, 200)}\n{PASSAGE}"),
    "shares a line": (
        22,
        f"{replace_random_words(PASSAGE, 1, 1)}\n{generate_text(23, 30)}",
    ),
    "copy": (23, f"{generate_text(22, 200)}\n{PASSAGE}"),
    "rewrapped": (
        24,
        f"{generate_text(22, 200, per_line=7)} {PASSAGE.replace(' ', '  ')}",
    ),
    "leak": (25, f"{generate_text(24, 30)} {ITEM.replace(' ', ', ')}"),
    "essay": (26, f"{ESSAY}\n{generate_text(26, 20)}"),
    "copy with an edited line": (27, f"{ESSAY}\n{generate_text(27, 20)}"),
    "mostly boilerplate": (28, f"{generate_text(28, 8)}\n{PASSAGE}"),
}
ROWS = [
    (*row, None, "web", None)
    for row in EDGE_CASE_ROWS + LABELLED_ROWS + list(PLANTED_DOCS.values())
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in LABELLED_ROWS]
    tables = {
        "documents": documents(spark, ROWS, SCHEMA),
        "labels": create_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    dropped_ids_by_stage = {
        "toxicity": {20, *range(100, 400, 5)},
        "line_dedup": {23, 27, 2**63 - 1},
        "jaccard_join": {2, 3, 24},
        "decontamination": {25},
    }
    docs_df, expected_ids = queries.read_corpus_table(spark, data_dir, "documents"), {
        row[0] for row in ROWS
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        expected_ids -= dropped_ids_by_stage[name]
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert {
            doc_id for (doc_id,) in collect_sorted(docs_df.select("doc_id"))
        } == expected_ids, name
    deduped_text = generate_text(23, 30)
    assert collect_sorted(docs_df.where("doc_id = 22")) == [
        (22, deduped_text, None, "web", len(deduped_text))
    ]
    assert docs_df.where("doc_id = 4").count() == 2

    reference_tokenizer = SentencePieceProcessor(
        model_file=chunks.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = [
        (row.doc_id, reference_tokenizer.encode(row.text or ""))
        for row in docs_df.collect()
    ]
    assert collect_sorted(corpus_pipeline.run(spark, data_dir)) == sort_rows(
        (doc_id, len(token_ids), token_ids, True) for doc_id, token_ids in encoded
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, data_dir, stage):
    assert stage(spark, documents(spark, [], SCHEMA), data_dir).isEmpty()


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = queries.read_corpus_table(spark, data_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids",
        "round_trip",
    ]
