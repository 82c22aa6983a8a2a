"""Find candidate pairs of similar sets within each tile using a bitmap filter.

A set's bitmap is built by flipping one bit per member (Sandes, Teodoro and Melo, Information
Systems 2020). Shared members cancel under XOR, so the Hamming distance between two bitmaps is at
most the size of the sets' symmetric difference. This gives an upper bound on their overlap, so the
filter has no false negatives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm import arrays
from loanlens.llm.frames import join_aggregate_skew_aware

# Approximate number of sets per side that a task compares at a time.
BLOCK_SETS = 1024
_BITS_PER_MEMBER = 3
_MAX_BITS = 1 << 16


def bitmap(members: np.ndarray) -> bytes:
    """Build the bitmap of a set of 64-bit hashes. Its width is a power of two based on set size."""
    width = min(max(64, 1 << (_BITS_PER_MEMBER * len(members)).bit_length()), _MAX_BITS)
    return np.packbits(
        np.bincount(members & (width - 1), minlength=width) & 1
    ).tobytes()


def meets_jaccard_threshold(overlap, size_sum, percent: int):
    """Check whether the Jaccard similarity is at least ``percent``. Accepts columns or arrays."""
    return 100 * overlap >= percent * (size_sum - overlap)


def find_candidate_pairs(
    tile_assignments: DataFrame, sets: DataFrame, percent: int, limit: int | None
) -> DataFrame:
    """Return the pairs (a, b, has_more) within each tile that pass the bitmap filter.

    ``tile_assignments`` has tile, set_id, group and is_host. Each pair has one set from the build
    side (``is_host``) and one from the probe side; sets in the same group are not paired. ``sets``
    has set_id, size and bitmap. Large tiles are partitioned into a grid of build and probe blocks.

    ``limit`` caps the candidates per probe set in each block, keeping the best match and a random
    sample of the others. ``has_more`` tells the caller that the block's results were truncated.
    """
    is_build = F.col("is_host")

    def count_blocks(is_on_side: Column) -> Column:
        return F.ceil(F.count_if(is_on_side) / BLOCK_SETS).cast("int")

    grid_sizes = (
        tile_assignments.groupBy("tile")
        .agg(
            count_blocks(is_build).alias("rows"),
            count_blocks(~is_build).alias("columns"),
        )
        .filter((F.col("rows") > 0) & (F.col("columns") > 0))
    )

    def assign_blocks(is_partitioned: Column, count_col: str) -> Column:
        hash_bucket = F.array(F.pmod(F.hash("set_id"), count_col))
        return F.explode(
            F.when(is_partitioned, hash_bucket).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    return (
        join_aggregate_skew_aware(tile_assignments, grid_sizes, "tile")
        .join(sets.select("set_id", "size", "bitmap"), "set_id")
        .withColumn("row", assign_blocks(is_build, "rows"))
        .withColumn("column", assign_blocks(~is_build, "columns"))
        .drop("rows", "columns")
        .groupBy("tile", "row", "column")
        .applyInArrow(
            lambda block: _find_block_candidates(block, percent, limit),
            "a long, b long, has_more boolean",
        )
    )


def overlap_upper_bounds(
    sizes: np.ndarray, words: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the overlap of each set in ``rows`` with each in ``columns``."""
    if len(rows) > len(columns):
        return overlap_upper_bounds(sizes, words, columns, rows).T
    column_words = np.ascontiguousarray(words[columns].T)
    hamming_distances = np.stack(
        [
            np.bitwise_count(column_words ^ words[row, :, None]).sum(0, np.int32)
            for row in rows
        ]
    )
    row_sizes = sizes[rows, None]
    column_sizes = sizes[columns]
    bitmap_bounds = (row_sizes + column_sizes - hamming_distances) // 2
    return np.minimum(bitmap_bounds, np.minimum(row_sizes, column_sizes))


def fold_bitmaps(bitmaps: pa.Array) -> np.ndarray:
    """XOR-fold the bitmaps to the narrowest width, returning one row of 64-bit words for each."""
    words, offsets = arrays.flatten_binary_values(bitmaps, np.uint64)
    width = np.diff(offsets).min()
    return np.bitwise_xor.reduceat(words.reshape(-1, width), offsets[:-1] // width)


def _find_block_candidates(
    block: pa.Table, percent: int, limit: int | None
) -> pa.Table:
    block = block.sort_by("set_id")
    ids, groups, sizes, is_build = (
        block[name].to_numpy() for name in ("set_id", "group", "size", "is_host")
    )
    probe_rows = np.flatnonzero(~is_build)
    build_rows = np.flatnonzero(is_build)
    bounds = overlap_upper_bounds(
        sizes, fold_bitmaps(block["bitmap"].combine_chunks()), probe_rows, build_rows
    )
    size_sums = sizes[probe_rows, None] + sizes[build_rows]
    is_candidate = meets_jaccard_threshold(bounds, size_sums, percent) & (
        groups[probe_rows, None] != groups[build_rows]
    )

    has_more = limit is not None and is_candidate.sum(1).max() > limit
    if has_more:
        priority = (
            np.random.default_rng(limit).random(is_candidate.shape) * is_candidate
        )
        priority[
            np.arange(len(probe_rows)), (is_candidate * bounds / size_sums).argmax(1)
        ] = 1
        np.put_along_axis(
            is_candidate,
            priority.argpartition(-limit, axis=1)[:, :-limit],
            False,
            axis=1,
        )
    probe_idx, build_idx = np.nonzero(is_candidate)
    pair_ids = ids[probe_rows[probe_idx]], ids[build_rows[build_idx]]
    return pa.table(
        {
            "a": np.minimum(*pair_ids),
            "b": np.maximum(*pair_ids),
            "has_more": np.full(len(probe_idx), has_more),
        }
    )
