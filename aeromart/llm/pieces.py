"""Encoding and decoding with a SentencePiece model.

The sentencepiece library loads the model and normalises text; ``viterbi`` does the segmentation.
"""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aeromart.llm import batches, chunks
from aeromart.llm.viterbi import BpeMergeRules, ViterbiSegmenter

WORD_BOUNDARY_MARKER = "▁"


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add each text's token ``ids`` and ``round_trip``, true if they decode to the original text.

    Each task sorts its distinct uncached words, boundary markers included, and segments them as a
    trie, so no shuffle is needed. The ids match the sentencepiece library, except that a unigram
    model may pick a different path when scores differ only by rounding. Only the driver reads
    ``model_file``. User-defined symbols get no special treatment.

    A null or empty text has no ids. Texts and words are never truncated. Out-of-vocabulary
    characters fall back to bytes; if the model has no byte fallback, each run of them becomes one
    unknown id. A literal ``WORD_BOUNDARY_MARKER`` decodes as a space, as in the library. Rows are
    encoded independently, so duplicate rows get the same ids. Other columns pass through, unless
    an output column of the same name replaces them. Empty input gives empty output.
    """
    get_model = _broadcast_model(docs, model_file)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = get_model().encode(texts)
        # Unlike encoding, decoding does not benefit from large slices.
        bounds = batches.slice_bounds(batches.value_sizes(texts), batches.SLICE_SIZE)
        matches = [
            pc.equal(get_model().decode(ids[a:b]), texts[a:b].cast(pa.string()))
            for a, b in bounds
        ]
        return {"ids": ids, "round_trip": pa.concat_arrays(matches)}

    schema = "ids array<int>, round_trip boolean"
    return batches.with_computed_columns(
        docs, batches.sanitize_text(text), encode, schema, chunks.SLICE_SIZE
    )


def decode_pieces(df: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Decode each list of token ids into ``text``, replacing any existing column of that name.

    A null or empty list decodes to an empty string. Control ids are skipped, null or out-of-range
    ids are treated as the unknown id, and invalid UTF-8 bytes become U+FFFD.
    """
    get_model = _broadcast_model(df, model_file)
    id_lists = F.coalesce(F.col(ids), F.array()).cast("array<long>")
    return batches.with_computed_columns(
        df, id_lists, lambda batch: {"text": get_model().decode(batch)}, "text string"
    )


class PieceModel:
    """A SentencePiece model that is loaded from serialized bytes and operates on Arrow arrays."""

    def __init__(self, serialized: bytes):
        self._model = model = SentencePieceProcessor(model_proto=serialized)
        self._ids: dict[str, tuple[int, ...]] = {}
        self._byte_ids: dict[int, int] = {}
        scores, piece_bytes = {}, []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                piece_bytes.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                piece_bytes.append(model.decode([piece_id]).encode())
            else:
                piece_bytes.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
                if not model.is_unused(piece_id):
                    self._ids[piece], scores[piece] = (piece_id,), model.get_score(
                        piece_id
                    )
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._marks_first_word = model.normalize("a").startswith(WORD_BOUNDARY_MARKER)
        # BPE scores are integer merge ranks, whereas unigram scores are log probabilities.
        is_bpe = all(score.is_integer() for score in scores.values())
        self._segmenter = ViterbiSegmenter(
            scores, BpeMergeRules(scores) if is_bpe else None
        )
        self._spans_words = any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in scores
        )
        self._encoder = chunks.ChunkEncoder(self._word_starts, self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalized = [self._model.normalize(text) for text in texts.to_pylist()]
        id_lists = self._encoder(pa.array(normalized, pa.string()))
        return (
            id_lists
            if self._byte_ids
            else _collapse_unknown_runs(id_lists, self._model.unk_id())
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._model.unk_id()
        )
        offsets = batches.sizes_to_offsets(batches.value_sizes(id_lists))
        joined = pc.binary_join(
            batches.to_list_array(self._spellings.take(ids), offsets), b""
        )
        dummy_prefix = b" " if self._marks_first_word else b""
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _word_starts(self, data: bytes) -> np.ndarray:
        """Return a mask of the first byte of each run of word boundary markers."""
        byte_values, (first, second, third) = (
            np.frombuffer(data, np.uint8),
            WORD_BOUNDARY_MARKER.encode(),
        )
        is_start = np.zeros(len(byte_values), bool)
        if not self._spans_words:
            is_start[:-2] = (
                (byte_values[:-2] == first)
                & (byte_values[1:-1] == second)
                & (byte_values[2:] == third)
            )
            is_start[3:] &= ~is_start[:-3]
        return is_start

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        ids = [
            [
                piece_id
                for piece in pieces
                for piece_id in self._ids.get(piece) or self._spelt(piece)
            ]
            for pieces in self._segmenter.segment(words.take(order).to_pylist())
        ]
        return chunks.to_token_id_array(ids).take(pc.sort_indices(order))

    def _spelt(self, character: str) -> list[int]:
        if not self._byte_ids:
            return [self._model.unk_id()]
        return [self._byte_ids[byte] for byte in character.encode()]


def _collapse_unknown_runs(id_lists: pa.ListArray, unk_id: int) -> pa.ListArray:
    """Collapse each run of ``unk_id`` to a single id. A run may span words, but not texts."""
    ids = id_lists.flatten().to_numpy()
    offsets = batches.sizes_to_offsets(batches.value_sizes(id_lists))
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unk_id) | (ids[:-1] != unk_id)
    keep_mask[offsets] = True
    return batches.to_list_array(
        ids[keep_mask[:-1]], batches.sizes_to_offsets(keep_mask[:-1])[offsets]
    )


def _broadcast_model(df: DataFrame, model_file: str) -> Callable[[], PieceModel]:
    return batches.broadcast_per_worker(
        df.sparkSession, Path(model_file).read_bytes(), PieceModel
    )
