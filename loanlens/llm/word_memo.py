"""Cache tokenization results per distinct word, since most words in a corpus are repeats."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanlens.llm import arrays
from loanlens.llm.words import span_hashes

MAX_BYTES = 64 << 20
_SLOTS = 1 << 23


class WordCache:
    """Cache for ``compute``, which returns one ``dtype`` array per word, serialized as bytes.

    The cache is direct-mapped: each word hashes to a single slot. When the entries exceed
    ``max_bytes``, all but the oldest quarter are evicted, since frequent words show up early.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list[bytes]],
        dtype: np.typing.DTypeLike,
        max_bytes: int = MAX_BYTES,
    ) -> None:
        self._compute = compute
        self._dtype = dtype
        self._max_bytes = max_bytes
        self._words = _GrowableBinaryArray()
        self._results = _GrowableBinaryArray()
        self._slots: np.ndarray | None = None

    @property
    def n_bytes(self) -> int:
        """Total size of the cached words and results, in bytes."""
        return self._words.view().nbytes + self._results.view().nbytes

    def expand(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its values and return the flattened values with per-text offsets."""
        encoded = words.dictionary_encode()
        entry_indices = self._entries_of(encoded.dictionary)
        word_results = self._results.view().take(entry_indices).take(encoded.indices)
        while self.n_bytes > self._max_bytes:
            self._words.size = self._results.size = 1 + self._words.size // 4
            self._slots[self._slots >= self._words.size] = 0
        values, word_offsets = arrays.flatten_binary_values(word_results, self._dtype)
        return values, word_offsets[offsets]

    def _entries_of(self, distinct_words: pa.Array) -> np.ndarray:
        if self._slots is None:
            self._slots = np.zeros(_SLOTS, np.int32)
        data, offsets = arrays.flatten_bytes(distinct_words)
        slots = span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64) & (
            _SLOTS - 1
        )
        entry_indices = self._slots.take(slots)
        is_miss = pc.not_equal(
            self._words.view().take(entry_indices), distinct_words.cast(pa.binary())
        )
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        new_words = distinct_words.take(misses)
        results = self._compute(new_words.to_numpy(zero_copy_only=False).tolist())
        self._slots[slots[misses]] = entry_indices[misses] = (
            self._words.size + np.arange(len(misses))
        )
        self._words.extend(new_words)
        self._results.extend(pa.array(results, pa.large_binary()))
        return entry_indices


class _GrowableBinaryArray:
    """Binary array backed by data and offset buffers. Entry 0 is empty, so it matches no word."""

    def __init__(self) -> None:
        self.size = 1
        self._data = np.zeros(0, np.uint8)
        self._offsets = np.zeros(2, np.int64)

    def view(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self.size, buffers)

    def extend(self, values: pa.Array) -> None:
        data, offsets = arrays.flatten_bytes(values)
        used_bytes = self._offsets[self.size]
        self._data = _write_to_buffer(self._data, used_bytes, data)
        self._offsets = _write_to_buffer(self._offsets, self.size, used_bytes + offsets)
        self.size += len(values)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    end = start + len(values)
    if end > len(buffer):
        buffer = np.pad(buffer, (0, end + end // 4 - len(buffer)))
    buffer[start:end] = values
    return buffer
