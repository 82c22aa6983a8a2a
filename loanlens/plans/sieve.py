"""Pre-filter a large table with a Bloom filter when the other join side is too big to broadcast."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.bits import POSITION_BITS, bit_mask

# Each key sets one bit in each word of its block. The false positive rate is about 0.5%.
_WORDS_PER_BLOCK = 6
_KEYS_PER_BLOCK = 32
# Caps the broadcast size. Above 33 million keys the blocks saturate and false positives increase.
_MAX_BLOCKS = 2**20


class BloomSplit(NamedTuple):
    """A table split into possible matches and definite non-matches. Equal keys stay together."""

    possible: DataFrame
    unmatched: DataFrame


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> BloomSplit:
    """Split ``df``, without shuffling it, by whether each row's ``keys`` may be in ``keys_df``.

    Broadcasts a null-safe Bloom filter built from ``keys_df``. The possible matches include false
    positives, so an exact check must follow. Both inputs are read more than once and should be
    materialized.
    """
    build_keys = keys_df.select(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    n_blocks = min(build_keys.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    block_index, masks = _signature(keys, n_blocks)
    word_masks = {f"_word_{index}": mask for index, mask in enumerate(masks)}
    bloom_filter = build_keys.groupBy(block_index.alias("_block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in word_masks.items())
    )
    join_conditions = [block_index == F.col("_block")]
    join_conditions += [
        F.col(word).bitwiseAND(mask) != 0 for word, mask in word_masks.items()
    ]
    return BloomSplit(
        possible=df.join(F.broadcast(bloom_filter), join_conditions, "left_semi"),
        unmatched=df.join(F.broadcast(bloom_filter), join_conditions, "left_anti"),
    )


def _signature(keys: Sequence[str], n_blocks: int) -> tuple[Column, list[Column]]:
    """Derive a key's block index and per-word bit masks from disjoint bit ranges of one hash."""
    *positions, high_bits = (
        F.shiftrightunsigned(F.xxhash64(*keys), index * POSITION_BITS)
        for index in range(_WORDS_PER_BLOCK + 1)
    )
    return high_bits % n_blocks, [bit_mask(position) for position in positions]
