"""Test SentencePiece encoding against the reference library and brute-force implementations."""

import math
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from aeromart.llm import chunks, queries
from aeromart.llm.pieces import PieceModel, decode_pieces, encode_pieces
from aeromart.llm.viterbi import BpeMergeRules, ViterbiSegmenter
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    preserves_extra_columns,
    read_sample_rows,
)
from tests.support import create_df, sort_rows, collect_sorted

MODEL_FILE = chunks.resolve_tokenizer_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_FILE)
MODEL = PieceModel(Path(MODEL_FILE).read_bytes())
TEXT_FRAGMENTS = [
    *"aetnioé1.=-*\n\r▁中𠂋\x00",
    " ",
    " ",
    "     ",
    "tion",
    "the",
    "<s>",
    "<0x41>",
    "====",
]

# Synthetic vocabularies that include tied scores and pieces that score higher than their substrings.
PIECES = [
    "".join(letters) for size in (2, 3, 4) for letters in product("ab", repeat=size)
]
SCORES = st.dictionaries(st.sampled_from(PIECES), st.integers(-6, -1)).map(
    lambda scores: {"a": -3, "b": -4, **scores}
)
WORDS = st.sets(st.text("ab", min_size=1, max_size=9), max_size=12).map(sorted)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_reference_tokenizer(texts):
    ids = MODEL.encode(pa.array(texts))
    assert ids.to_pylist() == [REFERENCE_TOKENIZER.encode(text) for text in texts]
    assert MODEL.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@given(SCORES, WORDS)
def test_unigram_segmentation_maximizes_score(scores, words):
    def compute_best_score(word):
        prefixes = [
            word[:end] for end in range(1, len(word) + 1) if word[:end] in scores
        ]
        return max(
            (
                scores[prefix] + compute_best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    for word, pieces in zip(
        words, ViterbiSegmenter(scores).segment(words), strict=True
    ):
        assert "".join(pieces) == word and sum(
            map(scores.get, pieces)
        ) == compute_best_score(word)


@settings(max_examples=300)
@given(SCORES, WORDS)
def test_constrained_viterbi_matches_bpe_merges(scores, words):
    def apply_merges(symbols):
        merge_positions = [
            i for i in range(len(symbols) - 1) if symbols[i] + symbols[i + 1] in scores
        ]
        if not merge_positions:
            return symbols
        i = max(merge_positions, key=lambda i: scores[symbols[i] + symbols[i + 1]])
        return apply_merges(
            [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]
        )

    segmentations = ViterbiSegmenter(scores, BpeMergeRules(scores)).segment(words)
    assert list(segmentations) == [apply_merges(list(word)) for word in words]


def build_model_without_byte_fallback(unigram: bool, excluded_chars: str) -> bytes:
    """Serialize a model with a subset of the reference vocabulary in protobuf wire format."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    vocab = map(
        REFERENCE_TOKENIZER.id_to_piece,
        range(259, REFERENCE_TOKENIZER.get_piece_size()),
    )
    vocab = [
        t
        for n, t in enumerate(vocab)
        if (n < 3000 or len(t) == 1) and not {*t} & {*excluded_chars}
    ]
    # Synthetic scores: negated ranks, or log-ranks in steps of 1/16 so that float sums are exact.
    scores = [
        round(-16 * math.log(n + 9)) / 16 if unigram else -n for n in range(len(vocab))
    ]
    serialized_pieces = b"".join(
        encode_piece(text, score, 1) for text, score in zip(vocab, scores)
    )
    return (
        encode_piece("<unk>", 0, 2)
        + serialized_pieces
        + encode_field(2, bytes([24, 1 if unigram else 2]))
    )


@pytest.mark.parametrize("lacking", ["héß.", "hé▁"])
@pytest.mark.parametrize("unigram", [False, True], ids=["byte-pair", "unigram"])
def test_consecutive_unknown_characters_collapse_to_one_id_like_reference(
    sample, unigram, lacking
):
    serialized = build_model_without_byte_fallback(unigram, lacking)
    reference_tokenizer = SentencePieceProcessor(model_proto=serialized)
    texts = [text for (text,) in read_sample_rows(sample, "documents", "text")[:200]]
    texts += ["hé", "hé hé", "", "𠂋𠂋a𠂋"]
    ids = PieceModel(serialized).encode(pa.array(texts)).to_pylist()
    assert ids == reference_tokenizer.encode(texts)
    assert ids[-1].count(reference_tokenizer.unk_id()) == 2


def test_piece_encoding_query_matches_reference_tokenizer(spark, sample):
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    encoded_rows = [(doc_id, REFERENCE_TOKENIZER.encode(text)) for doc_id, text in rows]
    expected = sort_rows((doc_id, len(ids), ids, True) for doc_id, ids in encoded_rows)
    assert collect_sorted(queries.piece_encoding(spark, sample)) == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip(spark, rows):
    encoded_df = encode_pieces(documents(spark, rows), MODEL_FILE)
    decoded_df = decode_pieces(encoded_df.drop("text"), MODEL_FILE)
    expected = [
        (doc_id, text or "", REFERENCE_TOKENIZER.encode(text or ""), True)
        for doc_id, text in rows
    ]
    assert collect_sorted(
        decoded_df.select("doc_id", "text", "ids", "round_trip")
    ) == sort_rows(expected)
    assert not rows or preserves_extra_columns(encoded_df, replaced=("ids",))


def test_decodes_null_control_and_invalid_ids(spark):
    word_id = REFERENCE_TOKENIZER.piece_to_id("▁the")
    invalid_byte_id = REFERENCE_TOKENIZER.piece_to_id("<0xFF>")
    rows = [
        (1, None),
        (2, [1, word_id, 2]),
        (3, [word_id, None, 10**6, -1]),
        (4, [invalid_byte_id]),
    ]
    decoded_df = decode_pieces(
        create_df(spark, rows, "n long, ids array<int>"), MODEL_FILE
    ).drop("ids")
    assert collect_sorted(decoded_df) == [
        (1, ""),
        (2, "the"),
        (3, "the" + " ⁇ " * 3),
        (4, "�"),
    ]
