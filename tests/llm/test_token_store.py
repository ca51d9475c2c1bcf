"""Token store tests, using the tokenizers library as the reference implementation."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from aeromart.llm import chunks, queries, token_store
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows
from tests.support import collect_sorted

TOKENIZER_FILE = chunks.resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
ENCODER = token_store.text_encoder(Path(TOKENIZER_FILE).read_text("utf-8"))
TEXT_FRAGMENTS = [*"aZ1é×中.,!'s<|  \n\r\t\x1c\x85  ", "'ll", "<|endoftext|>", "word"]


def ids_of(text, tokenizer=REFERENCE_TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(texts):
    assert ENCODER(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_full_text_fallback_matches_reference_with_cache_eviction(monkeypatch):
    monkeypatch.setattr(chunks, "_MEMORY_BYTES", 0)
    tokenizer_config = json.loads(REFERENCE_TOKENIZER.to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = token_store.text_encoder(json.dumps(tokenizer_config))
    tokenizer = Tokenizer.from_str(json.dumps(tokenizer_config))
    for texts in (["a, b.", "c"], ["c", "d\ne"], ["a, b."]):
        assert encoder(pa.array(texts)).to_pylist() == [
            ids_of(text, tokenizer) for text in texts
        ]


def test_token_files_query_round_trips_all_documents_in_order(large, sample):
    docs = sorted(read_sample_rows(sample, "documents", "doc_id", "text"))
    encoded_docs = [ids_of(text) + [queries.END_OF_DOCUMENT_ID] for _, text in docs]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    assert sorted(collect_sorted(queries.token_files(large, sample))) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), start, token_ids in zip(docs, offsets, encoded_docs)
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_round_trips_edge_case_rows(large, tmp_path, rows):
    token_store.write_tokens(documents(large, rows), str(tmp_path), TOKENIZER_FILE, 2)
    stored_rows = (
        token_store.read_tokens(large, str(tmp_path)).orderBy("start").collect()
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert sorted(row.ids for row in stored_rows) == sorted(
        ids_of(text) + [2] for _, text in rows
    )
    offsets = list(accumulate((row.n_tokens for row in stored_rows), initial=0))
    assert [row.start for row in stored_rows] == offsets[:-1]


def test_stripes_are_read_in_parallel_and_pruned_by_id(spark, tmp_path):
    docs_df = documents(spark, [(2 * n, generate_text(n, 40)) for n in range(3000)])
    token_store.write_tokens(
        docs_df,
        str(tmp_path),
        TOKENIZER_FILE,
        2,
        stripe_bytes=20_000,
        index_stride=1000,
    )
    files = [orc.ORCFile(path) for path in tmp_path.glob("tokens/part-*")]
    assert sum(file.nstripes for file in files) > len(files)
    assert {file.row_index_stride for file in files} == {1000}

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(tmp_path / "tokens")).where(
            f"doc_id = {doc_id}"
        )
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # ID 3001 is absent but within a stripe's min/max range, so only the Bloom filter can prune it.
    assert 1 <= count_scanned_rows(3000) <= 1000 and count_scanned_rows(3001) == 0
    lookup_df = token_store.read_tokens(spark, str(tmp_path)).where("doc_id = 3000")
    assert (
        "EqualTo(doc_id,3000)"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )
