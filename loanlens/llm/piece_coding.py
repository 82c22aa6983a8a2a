"""SentencePiece-compatible BPE encoding and decoding using a prefix table.

A sequence of pieces is the model's encoding if and only if every adjacent pair is *compatible*:
encoding their concatenated text returns the same two pieces. Each prefix of a text therefore has
one possible last piece: the one that ends there and is compatible with the preceding piece. An
automaton lists the pieces ending at each position, a table stores the compatible one, and the ids
are recovered by backtracking through the table. Runtime is linear in the text length, even for a
word of millions of characters.
"""

import codecs
from array import array
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm import arrays
from loanlens.llm.frames import extend, prepare_for_udf, prepare_session, text_or_empty
from loanlens.llm.vocabulary import PieceVocabulary, build_automaton, pretokenize
from loanlens.llm.word_memo import WordCache

_MAX_CACHED_PAIRS = 600_000
_NO_PIECE = -1

# SentencePiece emits one replacement character per byte of an invalid UTF-8 sequence.
_DECODE_ERROR_HANDLER = "loanlens.replace_each_byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


def encode_pieces(docs: DataFrame, model_file: str, add_end: bool = True) -> DataFrame:
    """Encode ``text`` into an ``ids`` column. A null or empty text yields only the end id."""
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        PrefixTable(PieceVocabulary.load(model_file))
    )

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder_bc.value.encode(texts, add_end)

    return extend(prepare_for_udf(docs), F.struct(encode(text_or_empty()).alias("ids")))


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column.

    A null list decodes to an empty string. Null and out-of-vocabulary ids map to the unknown token.
    """
    prepare_session(df.sparkSession)
    vocabulary = PieceVocabulary.load(model_file)
    decoder_bc = df.sparkSession.sparkContext.broadcast(PieceDecoder(vocabulary))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decoder_bc.value.decode(ids)

    return extend(df, F.struct(decode("ids").alias("decoded")))


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Fuse ``encode_pieces`` and ``decode_pieces`` to use one Python worker per task, not two."""
    vocabulary = PieceVocabulary.load(model_file)
    codec = PrefixTable(vocabulary), PieceDecoder(vocabulary)
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec_bc.value
        ids = encoder.encode(texts, add_end=True)
        return arrays.to_struct_array(ids=ids, decoded=decoder.decode(ids))

    return extend(prepare_for_udf(docs), round_trip(text_or_empty()))


class _MergeStep(NamedTuple):
    """One BPE merge state of a piece: its first and last parts, and the next merge's score."""

    first: str
    last: str
    next_score: float


class PrefixTable:
    """BPE encoder whose size depends only on the vocabulary."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._vocabulary = vocabulary
        self._pieces = {i: piece for piece, i in vocabulary.ids.items()}
        self._automaton = build_automaton(
            {p: (i, len(p)) for p, i in vocabulary.ids.items()}
        )
        self._steps: dict[int, list[_MergeStep]] = {}
        self._verdicts: dict[int, bool] = {}
        self._memo = WordCache(self._encode_words, np.int32)

    def encode(self, texts: pa.Array, add_end: bool) -> pa.Array:
        """Return the token ids of each text as an Arrow list array."""
        ids, offsets = self._memo.expand(*pretokenize(texts))
        if add_end:
            ids, offsets = arrays.append_to_rows(ids, offsets, self._vocabulary.end_id)
        return arrays.to_list_array(ids, offsets)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [self._read_backwards(word, self._last_pieces(word)) for word in words]

    def _last_pieces(self, word: str) -> list[int]:
        """Return the last piece of each prefix, or ``_NO_PIECE`` after an unknown character."""
        last_pieces = [_NO_PIECE] * (len(word) + 1)
        cache = self._verdicts
        n_ids = self._vocabulary.size
        resolved_end = -1
        for end, (piece, size) in self._automaton.iter(word):
            if end == resolved_end:
                continue
            previous = last_pieces[end + 1 - size]
            is_compatible = cache.get(previous * n_ids + piece)
            if is_compatible is None:
                if len(cache) == _MAX_CACHED_PAIRS:
                    cache.clear()
                is_compatible = cache[previous * n_ids + piece] = self._compatible(
                    previous, piece
                )
            if is_compatible:
                last_pieces[end + 1] = piece
                resolved_end = end
        return last_pieces

    def _read_backwards(self, word: str, last_pieces: list[int]) -> bytes:
        ids, end = array("i"), len(word)
        while end:
            piece = last_pieces[end]
            if piece == _NO_PIECE:
                end -= 1
                ids.extend(
                    self._vocabulary.byte_ids[byte] for byte in word[end].encode()[::-1]
                )
            else:
                ids.append(piece)
                end -= len(self._pieces[piece])
        ids.reverse()
        return ids.tobytes()

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether two adjacent pieces both form before any merge crosses their boundary.

        The highest-scoring merge is applied first, with ties going to the leftmost.
        """
        right_steps = self._steps_to(right)
        if right_steps[-1].first != self._pieces[right]:
            return False
        if left == _NO_PIECE:
            return True
        left_iter = iter(self._steps_to(left))
        right_iter = iter(right_steps)
        left_step = next(left_iter)
        right_step = next(right_iter)
        while left_step:
            boundary_score = self._vocabulary.scores.get(
                left_step.last + right_step.first, -inf
            )
            if (
                boundary_score > left_step.next_score
                and boundary_score >= right_step.next_score
            ):
                return False
            if left_step.next_score >= right_step.next_score:
                left_step = next(left_iter, None)
            else:
                right_step = next(right_iter)
        return True

    def _steps_to(self, piece: int) -> list[_MergeStep]:
        """Return the merge steps for a piece's characters when encoded in isolation."""
        if piece not in self._steps:
            steps, parts = [], list(self._pieces[piece])
            while True:
                scores = [
                    self._vocabulary.scores.get(a + b, -inf) for a, b in pairwise(parts)
                ]
                best_score = max(scores, default=-inf)
                steps.append(_MergeStep(parts[0], parts[-1], best_score))
                if best_score == -inf:
                    break
                index = scores.index(best_score)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._steps[piece] = steps
        return self._steps[piece]


class PieceDecoder:
    """Decodes ids to text. Control ids produce no output, and the dummy prefix space is removed."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        surfaces = [b""] * vocabulary.size
        surfaces[vocabulary.unknown_id] = vocabulary.unknown_text.encode()
        for byte, i in enumerate(vocabulary.byte_ids):
            surfaces[i] = bytes([byte])
        self._opens_word = np.zeros(vocabulary.size, bool)
        for piece, i in vocabulary.ids.items():
            surfaces[i] = piece.encode()
            self._opens_word[i] = piece.startswith(" ")
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown_id = vocabulary.unknown_id

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to a string."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, id_offsets = arrays.flatten_bytes(self._surfaces.take(ids))
        offsets = id_offsets[
            arrays.sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        first_nonempty = np.searchsorted(id_offsets, offsets[:-1], side="right") - 1
        # A control id emits no bytes, but still splits a byte-fallback UTF-8 sequence.
        control_offsets = id_offsets[1:][np.diff(id_offsets) == 0]
        row_splits = np.split(
            control_offsets, control_offsets.searchsorted(offsets[1:-1], side="right")
        )
        texts = []
        for first, (start, end), splits in zip(
            first_nonempty, pairwise(offsets), row_splits
        ):
            start += start < end and self._opens_word[ids[first]]
            spans = pairwise([start, *splits[splits > start], end])
            texts.append(
                "".join(
                    str(data[a:b], "utf-8", _DECODE_ERROR_HANDLER) for a, b in spans
                )
            )
        return pa.array(texts, pa.string())
