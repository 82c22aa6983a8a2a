"""Vectorized word splitting, n-gram hashing and shingling, with no per-word Python objects."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanlens.llm import arrays
from loanlens.llm.arrays import GOLDEN_GAMMA, mix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word boundaries in ``data``, the UTF-8 bytes of all texts with a space after each.

    ``text_offsets`` and ``offsets`` index the first byte and the first word of each text.
    """

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split ``texts`` on ASCII whitespace, lowercasing A-Z first if ``lower`` is set."""
        texts = texts.cast(pa.string()).fill_null("")
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", " "
        )
        data, text_offsets = arrays.flatten_bytes(padded)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            in_word,
            starts,
            ends,
            text_offsets,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return all words as one Arrow array."""
        offsets = arrays.sizes_to_offsets(self.ends - self.starts)
        return arrays.to_binary_array(self.data[self.in_word], offsets).view(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and offsets of each text's sliding windows of ``width`` words."""
        return window_hashes(self.hashes(), self.offsets, width)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading it in 8-byte blocks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_block(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        block = uint64_view[positions] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(block + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    sizes = ends - starts
    hashes = hash_block(starts, sizes)
    multi_block_spans = np.flatnonzero(sizes > 8)
    extra_block_counts = (sizes[multi_block_spans] - 1) // 8
    span_indices = np.repeat(multi_block_spans, extra_block_counts)
    block_starts = starts[span_indices] + 8 * arrays.concat_ranges(
        1, extra_block_counts
    )
    np.add.at(
        hashes,
        span_indices,
        hash_block(block_starts, ends[span_indices] - block_starts),
    )
    return hashes


def window_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each row's sliding windows of ``width`` values."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return _sliding_hashes(hashes, width)[
        arrays.concat_ranges(offsets[:-1], counts)
    ], arrays.sizes_to_offsets(counts)


def _sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return hashes
    half_window_hashes = _sliding_hashes(hashes, (width + 1) // 2)
    shift = width // 2
    return mix64(
        half_window_hashes[:-shift] * GOLDEN_GAMMA + half_window_hashes[shift:]
    )


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's ``width``-word shingles, with A-Z lowercased.

    A text with fewer words is padded to one shingle, and a text without words has none.
    """
    words = Words.of(texts, lower=True)
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_counts), 0)
    return window_hashes(
        padded, arrays.sizes_to_offsets(words.counts + pad_counts), width
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingles``, but each text's hashes are deduplicated and sorted as signed integers."""
    hashes, offsets = shingles(texts, width)
    hashes = hashes.view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = arrays.run_start_mask(hashes, arrays.row_indices(offsets))
    return hashes[is_run_start], arrays.sizes_to_offsets(
        arrays.row_sums(is_run_start, offsets)
    )
