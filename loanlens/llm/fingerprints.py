"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts.

Each shingle is hashed once and assigned to a bin by its hash, and each bin keeps its minimum
(Li, Owen and Zhang, NIPS 2012). Densification fills an empty bin by probing the others in a fixed
per-bin random order and copying the first non-empty one (Shrivastava, ICML 2017). Only the low bits
of each bin are stored, and the estimate corrects for chance collisions (Li and König, WWW 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm import arrays
from loanlens.llm.arrays import GOLDEN_GAMMA, mix64
from loanlens.llm.frames import extend, prepare_for_udf, text_or_empty
from loanlens.llm.words import shingles

_EMPTY = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OnePermutationHash:
    """A b-bit one-permutation hasher. Defaults give 128-byte fingerprints, accurate to about 0.03."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.bins < 1 or self.bins * self.bits % 32:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins * bits a multiple of 32"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute a text's binary fingerprint. Nulls and texts without words get the same one."""
        return F.arrow_udf(
            lambda texts: self._packed(self.signatures(texts)), "binary"
        )(text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints. Identical ones give 1."""
        low_bit_mask = sum(1 << offset for offset in range(0, 32, self.bits))

        def add_differing_bins(acc: Column, start: Column) -> Column:
            hex_words = (
                F.hex(F.substring(fingerprint, start, 4))
                for fingerprint in (left, right)
            )
            a, b = (F.conv(word, 16, 10).cast("long") for word in hex_words)
            return acc + F.bit_count(
                self._any_bit(a.bitwiseXOR(b)).bitwiseAND(low_bit_mask)
            )

        word_starts = F.sequence(F.lit(1), F.lit(self.bins * self.bits // 8), F.lit(4))
        n_differing = F.aggregate(word_starts, F.lit(0), add_differing_bins)
        estimate = 1 - n_differing / (self.bins * (1 - 2.0**-self.bits))
        return F.when(
            left.isNotNull() & right.isNotNull(), F.greatest(estimate, F.lit(0.0))
        )

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute densified MinHash signatures, one row of ``bins`` values per text."""
        hashes, offsets = shingles(texts, self.shingle_words)
        bins = ((hashes >> 32) * np.uint64(self.bins) >> 32).view(np.int64)
        minima = np.full((len(texts), self.bins), _EMPTY)
        np.minimum.at(
            minima.reshape(-1), arrays.row_indices(offsets) * self.bins + bins, hashes
        )

        dense = minima.copy()
        text_idx, empty_bins = np.nonzero(
            (minima == _EMPTY) & (np.diff(offsets) > 0)[:, None]
        )
        random_keys = mix64(
            np.arange(1, self.bins**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        for probe_bins in random_keys.reshape(self.bins, self.bins).argsort(axis=0):
            if not len(text_idx):
                break
            values = dense[text_idx, empty_bins] = minima[
                text_idx, probe_bins[empty_bins]
            ]
            text_idx = text_idx[values == _EMPTY]
            empty_bins = empty_bins[values == _EMPTY]
        return dense

    def _packed(self, signatures: np.ndarray) -> pa.Array:
        # Salt by bin so copied values get independent low bits, or chance collisions would cluster.
        salted = mix64(
            signatures + np.arange(self.bins, dtype=np.uint64) * GOLDEN_GAMMA
        )
        bits = np.unpackbits(salted.astype(np.uint8)[..., None], axis=2)[
            ..., -self.bits :
        ]
        offsets = np.arange(len(signatures) + 1) * (self.bins * self.bits // 8)
        return arrays.to_binary_array(np.packbits(bits), offsets)

    def _any_bit(self, word: Column) -> Column:
        """Return ``word`` with the lowest bit of each bin set if any bit in that bin is set."""
        shifts = F.lit([shift for shift in (4, 2, 1) if shift < self.bits]).cast(
            "array<int>"
        )
        return F.aggregate(
            shifts,
            word,
            lambda acc, shift: acc.bitwiseOR(F.call_function("shiftright", acc, shift)),
        )


def add_fingerprints(
    docs: DataFrame, hasher: OnePermutationHash = OnePermutationHash()
) -> DataFrame:
    """Add a ``fingerprint`` column. It depends only on the text's shingles, and is never null."""
    fingerprint = hasher.fingerprint(text_or_empty()).alias("fingerprint")
    return extend(prepare_for_udf(docs), F.struct(fingerprint))
