"""Subword tokenization using ``tokenizers`` and SentencePiece, cached per distinct word."""

import re
from array import array

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loanlens.llm import arrays
from loanlens.llm.word_memo import WordCache
from loanlens.llm.words import Words

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]{{0,3}})")


class WordTokenizer:
    """Encode text word by word with a ``tokenizers`` model, which must discard whitespace.

    Normalisation and pre-tokenization dominate the library's runtime. Words made of Latin-1 letters
    and trailing punctuation take a fast path that skips both steps, provided a probe confirms that
    they only map individual letters and split off the punctuation.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._marks = {"": b""}
        sample = "It's two  lines,\n\tof 12 words. "
        if b"".join(self._in_full(sample.split())) != self._in_full([sample])[0]:
            raise ValueError(f"{tokenizer_file} must not make tokens of white space")
        self._spellings = {ord(letter): self._respelled(letter) for letter in _LETTERS}
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_words = [
            _LETTERS,
            *added_tokens,
            *(f"aWord{a}{b}" for a in _PUNCTUATION for b in _PUNCTUATION),
        ]
        use_fast_path = self._skipping_steps(probe_words) == self._in_full(probe_words)
        self._memo = WordCache(
            self._skipping_steps if use_fast_path else self._in_full, np.uint32
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending ``end_id`` to each text."""
        words = Words.of(texts)
        return arrays.append_to_rows(
            *self._memo.expand(words.strings(), words.offsets), end_id
        )

    def _respelled(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(p for p, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _in_full(self, words: list[str]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(word, add_special_tokens=False) for word in words
        )
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _skipping_steps(self, words: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        results = []
        for word in words:
            if match := _PLAIN_WORD.fullmatch(word):
                letters, punctuation = match.groups()
                if punctuation not in self._marks:
                    [self._marks[punctuation]] = self._in_full([punctuation])
                ids = [
                    token.id for token in tokenize(letters.translate(self._spellings))
                ]
                results.append(array("I", ids).tobytes() + self._marks[punctuation])
            else:
                results += self._in_full([word])
        return results


class LowerCasePieceTokenizer:
    """Encode ASCII-lowercased words with a SentencePiece model of up to 65,536 ids."""

    def __init__(self, model_file: str) -> None:
        self._model = SentencePieceProcessor(model_file=model_file)
        self.n_ids, self.end_id = len(self._model), self._model.eos_id()
        if self.n_ids > 1 << 16 or self.end_id < 0:
            raise ValueError(f"{model_file} needs an end id and at most 65,536 pieces")
        self._memo = WordCache(self._encode_words, np.uint16)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending the EOS id to each text."""
        words = Words.of(texts, lower=True)
        return arrays.append_to_rows(
            *self._memo.expand(words.strings(), words.offsets), self.end_id
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        return [
            array("H", ids).tobytes()
            for ids in self._model.encode(words, num_threads=1)
        ]
