"""Per-document statistics for detecting short, symbol-heavy or repetitive text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.llm import arrays
from loanlens.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics. All counts are 0 for null or empty text.

    - ``n_words``, ``word_chars``: number of words and their total length in code points.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that repeats within the text.
    """
    return F.arrow_udf(_compute_statistics, _SCHEMA)(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_offsets))

    word_bytes = arrays.row_sums(words.ends - words.starts, words.offsets)
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    return arrays.to_struct_array(
        n_words=words.counts,
        word_chars=word_bytes - count_per_text(words.data & 0xC0 == 0x80),
        n_symbols=count_per_text(_IS_SYMBOL[words.data]),
        n_dup_lines=np.fromiter(map(_count_duplicate_lines, raw_texts), np.int64),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, offsets = words.windows(REPEAT_WINDOW)
    salted_hashes = (
        hashes + arrays.row_indices(offsets).view(np.uint64) * arrays.GOLDEN_GAMMA
    )
    order = np.argsort(salted_hashes)
    duplicate_idx = order[
        arrays.duplicate_run_mask(arrays.run_start_mask(salted_hashes[order]))
    ]
    window_starts = arrays.concat_ranges(words.offsets[:-1], np.diff(offsets))[
        duplicate_idx
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[window_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return arrays.row_sums(is_repeated, words.offsets)
