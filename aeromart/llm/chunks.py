"""Tokenization that encodes each distinct word once, since natural text repeats most words."""

import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aeromart.llm.batches import to_list_array, sizes_to_offsets, concat_list_groups
from aeromart.llm.hashing import to_utf8_buffer

# Larger slices contain a higher share of duplicate words.
SLICE_SIZE = 1 << 22

_MEMORY_BYTES = 1 << 25


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def to_token_id_array(rows: Sequence[Sequence[int]]) -> pa.ListArray:
    """Convert lists of token ids to an Arrow list array."""
    offsets = sizes_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
    return to_list_array(
        np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1]), offsets
    )


class ChunkEncoder:
    """Encodes texts chunk by chunk, keeping a bounded cache of encoded chunks between calls.

    ``find_boundaries`` flags the bytes that start a chunk; no token can cross such a boundary.
    ``encode`` returns the token ids of distinct chunks.
    """

    def __init__(
        self,
        find_boundaries: Callable[[bytes], np.ndarray],
        encode: Callable[[pa.Array], pa.ListArray],
    ):
        self._cuts, self._encode = find_boundaries, encode
        self._known = pa.array([], pa.string())
        self._known_ids = to_token_id_array([])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.append(self._cuts(data), True)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, *buffers
        ).dictionary_encode()
        token_ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return concat_list_groups(
            token_ids, np.searchsorted(chunk_offsets, text_offsets)
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.ListArray:
        cache_indices = (
            pc.index_in(distinct_chunks, self._known).fill_null(-1).to_numpy().copy()
        )
        is_new = cache_indices < 0
        new_chunks = distinct_chunks.filter(is_new)
        cache_indices[is_new] = len(self._known) + np.arange(len(new_chunks))
        self._known_ids = pa.concat_arrays([self._known_ids, self._encode(new_chunks)])
        self._known = pa.concat_arrays([self._known, new_chunks])
        token_ids = self._known_ids.take(cache_indices)
        if self._known.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            self._known, self._known_ids = distinct_chunks, token_ids
        return token_ids
