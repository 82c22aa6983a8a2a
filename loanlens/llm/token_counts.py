"""Count the tokens a unigram tokenizer would produce, without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word. For each prefix, the Viterbi
recursion stores only the best score and the number of pieces on that path, so no lattice or
backtracking is needed. The rules match those of unigram tokenizers:

- A path replaces another only if its score is strictly higher. Paths are evaluated in order of
  their last piece's start position, so ties go to the path with the longer last piece.
- An out-of-vocabulary character scores 10 below the lowest piece score and counts one token per byte.

Scores are single-precision values summed in double precision. This is exact for typical input
sizes, so a word's best path does not depend on the preceding words.
"""

from array import array
from collections.abc import Mapping
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm import arrays
from loanlens.llm.frames import extend, prepare_for_udf, text_or_empty
from loanlens.llm.vocabulary import PieceVocabulary, build_automaton, pretokenize
from loanlens.llm.word_memo import WordCache

UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens`` and ``path_score``: the length and score of each text's best segmentation.

    Pieces and scores come from a SentencePiece model. BOS and EOS tokens are not counted,
    so both values are 0 for null or empty text.
    """
    scores = PieceVocabulary.load(model_file).scores
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(ViterbiCounter(scores))

    @F.arrow_udf("n_tokens long, path_score double")
    def count(texts: pa.Array) -> pa.Array:
        return broadcast_counter.value.count(texts)

    return extend(prepare_for_udf(docs), count(text_or_empty()))


class ViterbiCounter:
    """Unigram token counter. Every character of a vocabulary piece must itself be a piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._automaton = build_automaton(
            {p: (len(p), score) for p, score in scores.items()}
        )
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._memo = WordCache(
            self._count_words, np.dtype([("score", "f8"), ("count", "f8")])
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``n_tokens`` and ``path_score`` for each text."""
        word_stats, offsets = self._memo.expand(*pretokenize(texts))
        return arrays.to_struct_array(
            n_tokens=arrays.row_sums(word_stats["count"], offsets).astype(np.int64),
            path_score=arrays.row_sums(word_stats["score"], offsets),
        )

    def _count_words(self, words: list[str]) -> list[bytes]:
        is_known = self._alphabet.issuperset
        paths = (
            self._best_path(w) if is_known(w) else self._around_unknown(w)
            for w in words
        )
        return [array("d", path).tobytes() for path in paths]

    def _best_path(self, word: str) -> tuple[float, int]:
        best_scores = [0.0] + [-inf] * len(word)
        counts = [0] * (len(word) + 1)
        # Matches are ordered by end position, then longest first.
        for last_idx, (length, score) in self._automaton.iter(word):
            end = last_idx + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                counts[end] = counts[end - length] + 1
        return best_scores[-1], counts[-1]

    def _around_unknown(self, word: str) -> tuple[float, int]:
        """Split at unknown characters, which no piece can span, and score each part separately."""
        paths, start = [], 0
        for i, character in enumerate(word):
            if character not in self._alphabet:
                paths.append(self._best_path(word[start:i]))
                paths.append((self._unknown_score, len(character.encode())))
                start = i + 1
        scores, counts = zip(*paths, self._best_path(word[start:]))
        return sum(scores), sum(counts)
