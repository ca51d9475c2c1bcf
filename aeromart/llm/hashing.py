"""Vectorized splitting of texts into words, lines and n-grams, as offsets and 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aeromart.llm.batches import to_binary_array, sizes_to_offsets, value_sizes

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in the buffer ``data``, whose texts start at the byte offsets ``bounds``.

    The spans of text i have indices from ``offsets[i]`` up to, but excluding, ``offsets[i + 1]``.
    """

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each span's bytes, or only its first ``prefix_length`` bytes."""
        lengths = self.ends - self.starts
        if prefix_length is not None:
            lengths = np.minimum(lengths, prefix_length)
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hash_sums = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        if len(long_spans := np.flatnonzero(lengths > 8)):
            chunk_counts = (lengths[long_spans] - 1) // 8
            chunk_offsets = sizes_to_offsets(chunk_counts)
            byte_offsets = 8 * (
                np.arange(chunk_offsets[-1])
                - np.repeat(chunk_offsets[:-1], chunk_counts)
                + 1
            )
            remaining_bytes = (
                np.repeat(lengths[long_spans], chunk_counts) - byte_offsets
            )
            chunks = uint64_view[
                np.repeat(self.starts[long_spans], chunk_counts) + byte_offsets
            ]
            chunks = (
                mix64(chunks & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
                + byte_offsets.view(np.uint64) * HASH_STEP
            )
            hash_sums[long_spans] += np.add.reduceat(mix64(chunks), chunk_offsets[:-1])
        return hash_sums + lengths.view(np.uint64) * HASH_STEP

    def values(self) -> pa.Array:
        """Return the bytes of each span."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        spans_and_gaps = to_binary_array(np.frombuffer(self.data, np.uint8), boundaries)
        return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return offsets_to_run_ids(self.offsets)

    def code_points(self, byte_offsets: np.ndarray, selected: np.ndarray) -> np.ndarray:
        """Convert the ``selected`` spans' ``starts`` or ``ends`` to per-text code point offsets."""
        continuation_positions = np.flatnonzero(
            byte_mask(self.data, CONTINUATION_BYTES)
        )
        offset_pairs = np.stack(
            [self.bounds[self.owners()[selected]], byte_offsets[selected]]
        )
        text_start, position = offset_pairs - np.searchsorted(
            continuation_positions, offset_pairs
        )
        return position - text_start


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate all texts into one byte buffer and return it with each text's offset."""
    single_list = pa.ListArray.from_arrays(
        pa.array([0, len(texts)], pa.int32()), texts.cast(pa.binary())
    )
    return pc.binary_join(single_list, b"")[0].as_py(), sizes_to_offsets(
        value_sizes(texts)
    )


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_set``."""
    lookup_table = bytearray(256)
    for code in byte_set:
        lookup_table[code] = 1
    return np.frombuffer(data.translate(lookup_table), bool)


def split(texts: pa.Array, separators: bytes) -> Spans:
    """Split each text on the ASCII ``separators`` and return the non-empty spans."""
    data, text_offsets = to_utf8_buffer(texts)
    in_span = ~byte_mask(data, separators)
    continues_span = np.zeros(len(data) + 1, bool)
    continues_span[1:-1] = in_span[:-1] & in_span[1:]
    continues_span[text_offsets] = False
    starts = np.flatnonzero(in_span & ~continues_span[:-1])
    ends = np.flatnonzero(in_span & ~continues_span[1:]) + 1
    return Spans(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash of every window of ``length`` values by repeated doubling."""
    hashes, width = values, 1
    for bit in bin(length)[3:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(int(HASH_STEP), width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * HASH_STEP + values[width:]
            width += 1
    return hashes


def word_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the shingles of ``length`` lowercased words; return the hashes and per-text offsets."""
    words = split(pc.utf8_lower(texts), WHITE_SPACE)
    return _hash_shingles(words.hashes(), words.offsets, length)


def character_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`word_shingles`, but for shingles of ``length`` code points."""
    lowered = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        to_utf8_buffer(lowered)[0].decode().encode("utf-32-le"), "<u4"
    )
    offsets = sizes_to_offsets(pc.utf8_length(lowered).to_numpy())
    return _hash_shingles(code_points + np.uint64(1), offsets, length)


def _hash_shingles(
    tokens: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's shingles, padding short texts so that every text has at least one."""
    counts = np.diff(offsets)
    if (padding := np.maximum(length - counts, 0)).any():
        tokens = np.insert(tokens, np.repeat(offsets[1:], padding), 0)
        counts = counts + padding
        offsets = sizes_to_offsets(counts)
    is_valid_start = np.ones(len(tokens), bool)
    is_valid_start[(offsets[1:, None] - np.arange(1, length)).ravel()] = False
    hashes = rolling_hashes(tokens, length)
    return mix64(hashes[is_valid_start[: len(hashes)]]), sizes_to_offsets(
        counts - length + 1
    )


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Compute one MinHash signature per text: a row with a 32-bit value per fixed permutation."""
    multipliers = mix64(
        np.arange(1, num_permutations + 1, dtype=np.uint64) * HASH_STEP
    ).astype(np.uint32) | np.uint32(1)
    values = shingles.astype(np.uint32) | np.uint32(1)
    permuted = np.empty_like(values)
    signatures = np.empty((num_permutations, len(offsets) - 1), np.uint32)
    for row, multiplier in zip(signatures, multipliers):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, offsets[:-1], out=row)
    return signatures.T


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand run offsets into the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of integers. An empty run sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_in_sorted(
    values: np.ndarray, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in ``sorted_hashes`` and return the matches' indices in both arrays."""
    shift = np.uint64(64 - min(max(len(sorted_hashes).bit_length() + 4, 10), 24))
    prefix_filter = np.zeros(1 << (64 - int(shift)), bool)
    prefix_filter[(sorted_hashes >> shift).view(np.int64)] = True
    candidate_indices = np.flatnonzero(prefix_filter[(values >> shift).view(np.int64)])
    sorted_indices = np.minimum(
        np.searchsorted(sorted_hashes, values[candidate_indices]),
        len(sorted_hashes) - 1,
    )
    is_match = sorted_hashes[sorted_indices] == values[candidate_indices]
    return candidate_indices[is_match], sorted_indices[is_match]
