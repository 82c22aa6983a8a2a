"""Exact Jaccard self-join of document shingle sets, partitioned into tiles by size band.

1. Filter out documents with too many unique shingles to be similar to any other document, then
   deduplicate the remaining sets.
2. Assign sets to tiles by size band and rare shingle (length and prefix filtering). Similar sets
   have similar sizes and share one of their rarest shingles (Bayardo, Ma and Srikant, WWW 2007).
3. Within a tile, upper-bound each overlap using popcounts of hashed bitmaps (``bitmaps``).
4. Verify the remaining candidate pairs by intersecting their sorted arrays.

No step introduces false negatives. Shingles are compared by 64-bit hashes. A text shorter than a
shingle counts as one shingle. A text without words matches nothing, not even an identical text.
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from loanlens.llm import arrays
from loanlens.llm.bitmaps import bitmap, meets_jaccard_threshold, find_candidate_pairs
from loanlens.llm.frames import (
    TEXT_KEY,
    extend,
    enrich_from_lookup,
    prepare_for_udf,
    join_aggregate_skew_aware,
    alias_columns,
    stage,
    materialize_and_cleanup,
    text_key,
    text_or_empty,
)
from loanlens.llm.repeats import repeated_runs
from loanlens.llm.words import shingle_sets
from loanlens.plans.components import connected_components
from loanlens.plans.lineage import new_staging_path, staging

# The sizes in one band differ by at most this factor.
_BAND_RATIO = 1.25
# Tiles with more sets than this get an initial pass against about _FIRST_HOSTS sampled sets.
_CROWDED = 8
_FIRST_HOSTS = 64

_DESCRIPTION = pa.struct(
    {
        "size": pa.int64(),
        "digest": pa.binary(),
        "bitmap": pa.binary(),
        "shingles": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold: documents match if they share at least ``percent`` of their shingle union."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle at least one word"
            )


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum doc_id in the connected component.

    Every row is treated as a document, regardless of its id. The minimum ignores nulls, so
    ``component_id`` is null only if all ids in the component are null. Already connected pairs are
    skipped, so a group of n near duplicates takes about n comparisons rather than n squared.
    """

    def label_texts() -> DataFrame:
        join = _JaccardJoin(docs, similarity)
        sets = join.sets.select("set_id", "digest", "doc_id")
        linked = sets.join(join.components().toDF("set_id", "group"), "set_id")
        min_ids = linked.groupBy("group").agg(F.min("doc_id").alias("linked_id"))
        labels = join_aggregate_skew_aware(
            linked.select("digest", "group"), min_ids, "group"
        )
        texts = join.classes().join(labels, "digest", "left")
        component_id = F.coalesce("linked_id", "class_id").alias("component_id")
        return texts.select(*TEXT_KEY, "size", component_id)

    return _extend_by_text(
        docs, materialize_and_cleanup(docs.sparkSession, label_texts), "component_id"
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents labeled by set.

    The first result has class_a, class_b, n_shared and n_union. The second is ``docs`` with
    ``n_shingles`` and ``class_id``, the minimum doc_id with the same set. A group of n near
    duplicates yields O(n^2) pairs; use ``near_duplicate_groups`` if only the groups matter.
    """
    pairs_path, classes_path = (new_staging_path(docs.sparkSession) for _ in range(2))
    with staging(docs.sparkSession):
        join = _JaccardJoin(docs, similarity)
        pairs = join.all_links().select("class_a", "class_b", "n_shared", "n_union")
        classes = stage(join.classes(), classes_path)
        return stage(pairs, pairs_path), _extend_by_text(docs, classes, "class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum id in each group of near duplicates.

    Rows with the same id and text are deduplicated, even if they have no words. Distinct texts
    that share the minimum id are all kept. A null id is the minimum only if all ids in the group
    are null.
    """
    groups = near_duplicate_groups(docs.select("doc_id", "text"), similarity)
    dedup_key = {"id": F.struct("doc_id"), **text_key()}
    canonical_keys = (
        groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(*alias_columns(dedup_key))
        .distinct()
    )
    keyed_docs = docs.select(*alias_columns(dedup_key), F.struct("*"))
    deduplicated = keyed_docs.toDF(*dedup_key, "row").dropDuplicates(list(dedup_key))
    return deduplicated.join(canonical_keys, list(dedup_key), "left_semi").select(
        "row.*"
    )


def _extend_by_text(
    docs: DataFrame, text_labels: DataFrame, label_col: str
) -> DataFrame:
    def build_fields(match: Column) -> Column:
        label = F.when(match["size"] == 0, F.col("doc_id")).otherwise(match[label_col])
        return F.struct(match["size"].alias("n_shingles"), label.alias(label_col))

    return enrich_from_lookup(docs, text_labels, text_key(), build_fields)


class _JaccardJoin:
    """Staged intermediate tables for one Jaccard self-join.

    - ``described``: each row's text key, doc_id, size and digest, plus its set if it could match.
    - ``sets``: each distinct set that could match, with a set_id and its minimum doc_id.
    - ``members``: tile, set_id and can_host. Each tile compares its hosts (the build side) with its
      probe side. A pair is found if either set is on the build side and the other probes it.
    """

    def __init__(self, docs: DataFrame, similarity: Similarity) -> None:
        self._percent = similarity.percent
        self.described = stage(self._describe(docs, similarity))
        self.sets = stage(
            self.described.filter(F.isnotnull("bitmap"))
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                *(F.first(name).alias(name) for name in ("size", "bitmap", "shingles")),
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        self.members = stage(self._tiles(stage(self._rare_shingles())))

    def classes(self) -> DataFrame:
        """Return each text's size, digest and class_id (the minimum id with the same set)."""
        min_ids = self.described.groupBy("digest").agg(
            F.min("doc_id").alias("class_id")
        )
        texts = self.described.select(*TEXT_KEY, "size", "digest", "doc_id")
        return (
            join_aggregate_skew_aware(texts, min_ids, "digest")
            .drop("doc_id")
            .distinct()
        )

    def all_links(self) -> DataFrame:
        """Return every similar pair of sets."""
        assignments = _assign_tile_roles(
            self.members.withColumn("group", F.col("set_id")), F.col("can_host")
        )
        return self._verify(
            find_candidate_pairs(assignments, self.sets, self._percent, limit=None)
        )

    def components(self) -> DataFrame:
        """Return (node, component) for each set with at least one match.

        A cheap initial pass connects sets in large tiles. Each later pass screens all pairs still
        in different components with a higher per-set candidate limit, until none are truncated.
        """
        seed_pairs = find_candidate_pairs(
            self._first_seats(), self.sets, self._percent, limit=2
        )
        edges = stage(self._verify(seed_pairs).select("a", "b"))
        components = connected_components(edges)
        for power in count(1):
            assignments = self._open_seats(components)
            pairs = stage(
                find_candidate_pairs(
                    assignments, self.sets, self._percent, limit=64**power
                )
            )
            new_edges = stage(self._verify(pairs).select("a", "b"))
            if not new_edges.isEmpty():
                components = connected_components(new_edges.union(components))
            if pairs.filter("has_more").isEmpty():
                return components

    def _describe(self, docs: DataFrame, similarity: Similarity) -> DataFrame:
        df = prepare_for_udf(docs).select(
            *alias_columns(text_key()), text_or_empty().alias("text"), "doc_id"
        )
        width = similarity.shingle_words
        runs = repeated_runs(
            df.drop("doc_id"), lambda texts: shingle_sets(texts, width)
        )
        n_shared = F.aggregate("sizes", F.lit(0), lambda total, size: total + size)
        shared_counts = stage(runs.select(*TEXT_KEY, n_shared.alias("n_shared")))
        describe = F.arrow_udf(
            lambda texts, counts: _describe_shingle_sets(texts, counts, similarity),
            "size long, digest binary, bitmap binary, shingles array<long>",
        )
        described = extend(
            df.join(shared_counts, TEXT_KEY, "left"), describe("text", "n_shared")
        )
        return described.drop("text", "n_shared")

    def _rare_shingles(self) -> DataFrame:
        """Return each set's rarest shared shingles, once per band that could hold a smaller match.

        ``depth`` ranks a set's shingles by descending frequency. The rarest shingle shared by a
        similar pair has a depth of at least their overlap. For threshold t, that overlap is at
        least t times the larger size and at least 2t / (1 + t) times the smaller size.
        """
        size = F.col("size")
        depth = F.col("depth")
        percent = self._percent
        postings = self.sets.select(
            "set_id", "size", F.explode("shingles").alias("shingle")
        )
        frequencies = postings.groupBy("shingle").count().filter(F.col("count") > 1)
        frequency_window = Window.partitionBy("set_id").orderBy(
            F.desc("count"), "shingle"
        )
        bands = F.sequence(_size_band(F.ceil(size * percent / 100)), _size_band(size))
        can_host = (F.col("band") == _size_band(size)) & (
            (100 + percent) * depth >= 2 * percent * size
        )
        return (
            join_aggregate_skew_aware(postings, frequencies, "shingle")
            .withColumn("depth", F.row_number().over(frequency_window).cast("long"))
            .filter(100 * depth >= percent * size)
            .withColumn("band", F.explode(bands))
            .select("shingle", "band", "set_id", can_host.alias("can_host"))
        )

    def _tiles(self, rare: DataFrame) -> DataFrame:
        """Assign each (shingle, band) to a tile keyed by its lowest-hashing build-side set_id.

        Near duplicates share many rare shingles, so this collapses those into a few tiles.
        """
        tiles = (
            rare.filter("can_host")
            .groupBy("shingle", "band")
            .agg(F.min_by("set_id", F.xxhash64("set_id")).alias("tile"))
        )
        return (
            join_aggregate_skew_aware(rare, tiles, "shingle", "band")
            .groupBy("tile", "set_id")
            .agg(F.bool_or("can_host").alias("can_host"))
        )

    def _first_seats(self) -> DataFrame:
        """Assign each set to probe its two largest oversized tiles, sampling the build side."""
        large_tiles = (
            self.members.groupBy("tile")
            .agg(F.count("*").alias("n_sets"), F.count_if("can_host").alias("n_hosts"))
            .filter(F.col("n_sets") > _CROWDED)
        )
        tile_size_window = Window.partitionBy("set_id").orderBy(
            F.desc("n_sets"), "tile"
        )
        is_sampled = F.pmod(F.xxhash64("tile", "set_id"), "n_hosts") < _FIRST_HOSTS
        top_tiles = (
            join_aggregate_skew_aware(self.members, large_tiles, "tile")
            .withColumns(
                {
                    "rank": F.row_number().over(tile_size_window),
                    "group": F.col("set_id"),
                }
            )
            .filter(F.col("rank") <= 2)
        )
        return stage(_assign_tile_roles(top_tiles, F.col("can_host") & is_sampled))

    def _open_seats(self, components: DataFrame) -> DataFrame:
        """Assign roles that cover all pairs in a tile except those within its largest component.

        Each tile is split in two. In one, sets outside the largest component form the build side
        and all sets probe. In the other, that component forms the build side and the rest probe.
        """
        grouped = self.members.join(
            components.toDF("set_id", "group"), "set_id", "left"
        )
        grouped = stage(grouped.withColumn("group", F.coalesce("group", "set_id")))
        multi_component_tiles = (
            grouped.groupBy("tile", "group")
            .count()
            .groupBy("tile")
            .agg(
                F.max(F.struct("count", "group"))["group"].alias("largest"),
                F.count("*").alias("n"),
            )
            .filter(F.col("n") > 1)
        )
        outside_largest = F.col("group") != F.col("largest")
        largest_builds = F.col("insiders_host")
        split_tiles = (
            join_aggregate_skew_aware(grouped, multi_component_tiles, "tile")
            .withColumn("insiders_host", F.explode(F.lit([False, True])))
            .withColumn("tile", 2 * F.col("tile") + largest_builds.cast("long"))
        )
        is_build = F.col("can_host") & (outside_largest != largest_builds)
        return stage(
            _assign_tile_roles(split_tiles, is_build, outside_largest | ~largest_builds)
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("a", "b").distinct()
        for side in "ab":
            sets = self.sets.select("set_id", "doc_id", "size", "shingles")
            pairs = pairs.join(
                sets.toDF(side, f"class_{side}", f"size_{side}", f"set_{side}"), side
            )
        n_shared = F.arrow_udf(_intersection_sizes, "long")("set_a", "set_b")
        total_size = F.col("size_a") + F.col("size_b")
        return (
            extend(pairs, F.struct(n_shared.alias("n_shared")))
            .filter(
                meets_jaccard_threshold(F.col("n_shared"), total_size, self._percent)
            )
            .withColumn("n_union", total_size - F.col("n_shared"))
        )


def _size_band(size: Column) -> Column:
    return F.floor(F.log(_BAND_RATIO, size)).cast("int")


def _assign_tile_roles(
    members: DataFrame, is_build: Column, is_probe: Column | bool = True
) -> DataFrame:
    roles = F.array_compact(
        F.array(F.when(is_build, True), F.when(F.lit(is_probe), False))
    )
    return members.select("tile", "set_id", "group", F.explode(roles).alias("is_host"))


def _describe_shingle_sets(
    texts: pa.Array, shared_counts: pa.Array, similarity: Similarity
) -> pa.Array:
    hashes, offsets = shingle_sets(texts, similarity.shingle_words)
    rows = []
    for (start, end), n_shared in zip(
        pairwise(offsets), shared_counts.fill_null(0).to_pylist()
    ):
        shingles = hashes[start:end]
        is_candidate = 100 * n_shared >= similarity.percent * len(shingles) > 0
        details = (bitmap(shingles), shingles) if is_candidate else (None, None)
        rows.append((len(shingles), xxh3_128_digest(shingles.tobytes()), *details))
    return pa.array(rows, _DESCRIPTION)


def _intersection_sizes(sets_a: pa.Array, sets_b: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of non-empty arrays sorted in ascending order."""
    (flat_a, offsets_a), (flat_b, offsets_b) = arrays.flatten_lists(
        sets_a
    ), arrays.flatten_lists(sets_b)
    pairs = zip(np.split(flat_a, offsets_a[1:-1]), np.split(flat_b, offsets_b[1:-1]))
    overlaps = [
        np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b) for a, b in pairs
    ]
    return pa.array(overlaps, pa.int64())
