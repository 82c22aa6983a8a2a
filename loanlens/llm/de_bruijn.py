"""Remove passages that also occur in an earlier document, by compacting a de Bruijn graph.

Every window of k words is an edge, from the node of its first k - 1 words to the node of its last.

1. Filter to repeated edges, which reduces each document to a set of walks over those edges.
   Walks with identical words are traversed only in the first document that contains them.
2. Aggregate all node visits to find the junctions: nodes where walks fork, merge, begin or end.
3. Join the junctions back to split each walk into nonbranching paths. A walk that contains one
   edge of such a path contains all of them, so a path represents all its windows.
4. Verify each occurrence of a path against its own text. It counts as a duplicate only if the
   SHA-256 of its words matches that at the source position, in an earlier document. A hash
   collision in the graph therefore never removes a word.

Paths are not traversed iteratively, so the number of shuffles does not depend on passage length.
All aggregates combine map-side, and skewed node and path keys are split in every join.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm import arrays
from loanlens.llm.frames import (
    enrich_from_lookup,
    prepare_for_udf,
    join_aggregate_skew_aware,
    alias_columns,
    stage,
    materialize_and_cleanup,
    text_or_empty,
)
from loanlens.llm.repeats import repeated_runs
from loanlens.llm.words import Words, window_hashes

_DOCUMENT_KEY = ["doc_id", "version"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "starts", "n_words", "source_doc_id", "source_start"]
_PATH_DIGEST_SCHEMA = (
    "doc_id long, version long, starts array<int>, n_words int, digest binary"
)


def repeated_spans(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Find spans of at least ``window_words`` that also occur in a document with a smaller id.

    In each row, the ``n_words`` words at each of the document's ``starts`` match those at
    ``source_start`` in ``source_doc_id``. Spans may overlap. ``version`` is a hash of the text,
    which distinguishes different texts with the same id. Documents with a null id are ignored.
    """
    if window_words < 2:
        raise ValueError("a window needs at least two words")
    texts = prepare_for_udf(docs).select(
        *alias_columns(_document_key()), text_or_empty().alias("text")
    )
    texts = texts.filter(F.isnotnull("doc_id"))

    def find_spans() -> DataFrame:
        runs = stage(
            repeated_runs(texts, lambda batch: Words.of(batch).windows(window_words))
        )
        raw_walks = texts.join(runs, _DOCUMENT_KEY).mapInArrow(
            partial(_extract_walks, window_words),
            f"{_PATH_DIGEST_SCHEMA}, words string",
        )
        walks = _with_first_occurrence(stage(raw_walks))
        is_duplicate = F.col("doc_id") > F.col("source_doc_id")
        source_walks = walks.filter(~is_duplicate).select(
            F.monotonically_increasing_id().alias("walk"),
            *_DOCUMENT_KEY,
            "starts",
            "words",
        )
        paths = _with_first_occurrence(
            stage(_nonbranching_paths(stage(source_walks), window_words))
        )
        return (
            walks.select(_SPAN_COLUMNS)
            .union(paths.select(_SPAN_COLUMNS))
            .filter(is_duplicate)
        )

    return materialize_and_cleanup(docs.sparkSession, find_spans)


def remove_repeated_spans(docs: DataFrame, window_words: int = 13) -> DataFrame:
    """Add ``clean_text`` with ``repeated_spans`` removed, along with ``n_words`` and ``n_removed``.

    A word and its trailing whitespace are removed if it lies in a window that also occurs in a
    document with a smaller id. Windows are matched on the original input. Repeats within one id
    are kept, so duplicate rows get identical results. Documents with a null id are left intact. A
    null text becomes an empty string.
    """
    spans = (
        repeated_spans(docs, window_words)
        .groupBy(_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("starts", "n_words")).alias("spans"))
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "clean_text string, n_words long, n_removed long"
    )
    return enrich_from_lookup(
        prepare_for_udf(docs),
        spans,
        _document_key(),
        lambda match: remove_spans_udf(text_or_empty(), match["spans"]),
    )


def _document_key() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id").cast("long"), "version": F.xxhash64("text")}


def _with_first_occurrence(spans: DataFrame) -> DataFrame:
    """Add ``source_doc_id`` and ``source_start``, the first occurrence of each span's digest."""
    first_start = F.col("starts")[0].alias("source_start")
    location = F.struct(F.col("doc_id").alias("source_doc_id"), first_start)
    sources = spans.groupBy("digest").agg(F.min(location).alias("source"))
    return join_aggregate_skew_aware(
        spans, sources.select("digest", "source.*"), "digest"
    )


def _nonbranching_paths(walks: DataFrame, k: int) -> DataFrame:
    transitions = walks.select("walk", "words").mapInArrow(
        partial(_extract_node_transitions, k), "walk long, node long, passage long"
    )
    junctions = (
        transitions.groupBy("node")
        .agg((F.min("passage") != F.max("passage")).alias("branches"))
        .filter("branches")
    )
    walk_junctions = (
        join_aggregate_skew_aware(transitions.select("walk", "node"), junctions, "node")
        .groupBy("walk")
        .agg(F.collect_list("node").alias("junctions"))
    )
    return walks.join(walk_junctions, "walk", "left").mapInArrow(
        partial(_split_walks_into_paths, k), _PATH_DIGEST_SCHEMA
    )


def _extract_walks(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of repeated edges, with its words joined by single spaces."""
    for batch in batches:
        words = Words.of(batch["text"])
        starts, offsets = arrays.flatten_lists(batch["starts"])
        sizes = arrays.flatten_lists(batch["sizes"])[0] + (k - 1)
        row_idx = arrays.row_indices(offsets)
        walk_words = words.strings().take(
            arrays.concat_ranges(words.offsets[row_idx] + starts, sizes)
        )
        walk_texts = pc.binary_join(
            arrays.to_list_array(walk_words, arrays.sizes_to_offsets(sizes)), " "
        )
        digests = [
            _digest(walk_text) for walk_text in walk_texts.cast(pa.binary()).to_pylist()
        ]
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in _DOCUMENT_KEY},
                "starts": arrays.to_list_array(starts, np.arange(len(starts) + 1)),
                "n_words": sizes,
                "digest": pa.array(digests, pa.binary()),
                "words": walk_texts,
            }
        )


def _extract_node_transitions(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each walk's distinct node transitions, as hashes of the incoming and outgoing edge."""
    for batch in batches:
        nodes, offsets = Words.of(batch["words"]).windows(k - 1)
        edges, edge_offsets = window_hashes(nodes, offsets, 2)
        edge_in = np.insert(edges, edge_offsets[:-1], 0)
        edge_out = np.insert(edges, edge_offsets[1:], 0)
        transitions = edge_in * arrays.GOLDEN_GAMMA + edge_out
        row_idx = arrays.row_indices(offsets)
        unique_idx = np.sort(
            np.unique(transitions + row_idx.view(np.uint64), return_index=True)[1]
        )
        yield pa.record_batch(
            {
                "walk": batch["walk"].take(row_idx[unique_idx]),
                "node": nodes[unique_idx].view(np.int64),
                "passage": transitions[unique_idx].view(np.int64),
            }
        )


def _split_walks_into_paths(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split walks at their junctions, emitting one row per distinct path in each walk."""
    for batch in batches:
        words = Words.of(batch["words"])
        nodes, offsets = words.windows(k - 1)
        is_boundary = pc.is_in(nodes.view(np.int64), batch["junctions"].flatten())
        is_boundary = is_boundary.to_numpy(zero_copy_only=False, writable=True)
        is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - 1] = True
        boundaries = np.flatnonzero(is_boundary)
        boundary_rows = arrays.row_indices(offsets)[boundaries]
        within_walk = np.flatnonzero(boundary_rows[:-1] == boundary_rows[1:])
        row_idx = boundary_rows[within_walk]
        sizes = np.diff(boundaries)[within_walk] + (k - 1)
        local_starts = boundaries[within_walk] - offsets[row_idx]
        first_words = words.offsets[row_idx] + local_starts
        bounds = words.starts[first_words], words.ends[first_words + sizes - 1]
        starts = arrays.flatten_lists(batch["starts"])[0][row_idx] + local_starts

        text, paths = words.data.tobytes(), defaultdict(list)
        for walk, size, start, low, high in np.column_stack(
            [row_idx, sizes, starts, *bounds]
        ).tolist():
            paths[walk, size, text[low:high]].append(start)
        walk_rows = pa.array([walk for walk, _, _ in paths], pa.int64())
        yield pa.record_batch(
            {
                **{name: batch[name].take(walk_rows) for name in _DOCUMENT_KEY},
                "starts": pa.array(paths.values(), pa.list_(pa.int32())),
                "n_words": pa.array([size for _, size, _ in paths], pa.int32()),
                "digest": pa.array(
                    [_digest(path_text) for _, _, path_text in paths], pa.binary()
                ),
            }
        )


def _digest(text: bytes) -> bytes:
    return sha256(text).digest()[:16]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    starts_lists, sizes = spans.flatten().flatten()
    starts, offsets = arrays.flatten_lists(starts_lists)
    span_idx = arrays.row_indices(offsets)
    first_words = (
        words.offsets[spans.value_parent_indices().to_numpy()[span_idx]] + starts
    )
    coverage_deltas = np.bincount(first_words, minlength=len(words.starts) + 1)
    np.subtract.at(coverage_deltas, first_words + sizes.to_numpy()[span_idx], 1)
    is_removed = coverage_deltas.cumsum()[:-1] > 0

    text_ends = words.text_offsets[1:] - 1
    next_starts = np.append(words.starts, len(words.data))[1:]
    byte_lengths = (
        np.minimum(next_starts, text_ends.repeat(words.counts)) - words.starts
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        arrays.concat_ranges(words.starts[is_removed], byte_lengths[is_removed])
    ] = False
    keep_mask[text_ends] = False
    clean_sizes = text_ends - words.text_offsets[:-1]
    clean_sizes -= arrays.row_sums(byte_lengths * is_removed, words.offsets)
    clean_texts = arrays.to_binary_array(
        words.data[keep_mask], arrays.sizes_to_offsets(clean_sizes)
    )
    return arrays.to_struct_array(
        clean_text=clean_texts.view(pa.string()),
        n_words=words.counts,
        n_removed=arrays.row_sums(is_removed, words.offsets),
    )
