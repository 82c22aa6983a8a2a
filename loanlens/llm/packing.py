"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, JACM 2006) tracks the number of
partially filled windows at each fill level. Each document is placed at the level that minimizes the
sum of squared counts, which keeps a range of gap sizes available for later documents to fill.

Each task tokenizes and packs its own partition in a streaming pass. No shuffle is needed, and a
task holds only its open windows in memory.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanlens.llm.frames import prepare_session, text_or_empty
from loanlens.llm.subwords import WordTokenizer
from loanlens.plans.sizing import estimated_bytes

# A task flushes its open windows once their total capacity reaches this many tokens.
_MAX_OPEN_TOKENS = 1 << 24
# Each partition ends with a partially filled window, so small partitions are coalesced.
_MIN_PARTITION_BYTES = 4 << 20
_TOKENS_PER_OUTPUT_BATCH = 1 << 19

_PIECES = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> "Piece":
        """Return a slice of this piece, copied so that the source array can be freed."""
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.005,
) -> DataFrame:
    """Return one row per document piece, with its position in the document and in its sequence.

    The columns are doc_id, start, length, ids (little-endian uint32), doc_tokens, sequence_id and
    offset. ``end_id`` is appended to each document, so a null or empty text has one token. Every
    row is treated as a separate document, including duplicates and rows with a null id.

    Documents longer than ``capacity`` are split. Further splits are made only to fill the windows
    still open at the end of a partition, until its padding ratio is at most ``max_padding`` or no
    more windows can be eliminated. Set ``max_padding`` to 1 to disable those splits.
    """
    spark = docs.sparkSession
    prepare_session(spark)
    tokenizer_bc = spark.sparkContext.broadcast(WordTokenizer(tokenizer_file))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            ids, offsets = tokenizer_bc.value.encode(batch["text"], end_id)
            for doc_id, (start, end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets)
            ):
                yield Piece(doc_id, end - start, 0, ids[start:end])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << 32)
        windows = zip(sequence_ids, pack(tokenize(batches), capacity, max_padding))
        while window_batch := list(
            islice(windows, 1 + _TOKENS_PER_OUTPUT_BATCH // capacity)
        ):
            yield _to_record_batch(window_batch)

    # Sort so that packing is deterministic across task retries, regardless of input order.
    return (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .coalesce(min(1 + estimated_bytes(docs) // _MIN_PARTITION_BYTES, 2**31 - 1))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_PIECES))
    )


def pack(
    documents: Iterable[Piece], capacity: int, max_padding: float
) -> Iterator[Window]:
    """Pack documents one at a time, yielding each window as soon as it is complete."""
    packer = SumOfSquaresPacker(capacity)
    for document in documents:
        for start in range(0, len(document.ids), capacity):
            if full_window := packer.place(document.part(start, start + capacity)):
                yield full_window
        if packer.n_open * capacity >= _MAX_OPEN_TOKENS:
            yield from packer.finish(max_padding)
            packer = SumOfSquaresPacker(capacity)
    yield from packer.finish(max_padding)


class SumOfSquaresPacker:
    """Online bin packer that tracks partially filled windows and their counts by fill level."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int32)
        self.n_open = 0
        self._n_tokens = 0
        self._open: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the best level for ``size`` tokens (0 is a new window). Ties go to the fullest."""
        n_source = self.levels[: self.capacity - size + 1]
        n_target = self.levels[size:]
        cost_delta = np.where(
            n_source > 0, 2 * (n_target - n_source + 1), np.iinfo(np.int32).max
        )
        # Empty and full windows are not counted, so level 0 and the top level add no cost.
        cost_delta[0] = 2 * n_target[0] + 1
        cost_delta[-1] -= 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to a window, and return that window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = self._open[level].pop() if level else []
        if level:
            self.levels[level] -= 1
            self.n_open -= 1
        window.append(piece)
        level += len(piece.ids)
        self._n_tokens += len(piece.ids)
        if level == self.capacity:
            return window
        self._open[level].append(window)
        self.levels[level] += 1
        self.n_open += 1
        return None

    def finish(self, max_padding: float) -> Iterator[Window]:
        """Flush the open windows, redistributing the emptiest into the largest remaining gaps."""
        gaps = [
            (self.capacity - n, window)
            for n in sorted(self._open)
            for window in self._open[n]
        ]
        padding = sum(gap for gap, _ in gaps)
        excess = max(padding - max_padding * (self._n_tokens + padding), 0)
        n_excess_windows = (
            math.ceil(excess / (self.capacity * (1 - max_padding))) if excess else 0
        )
        n_redistributed = min(n_excess_windows, padding // self.capacity)
        pending = [piece for _, window in gaps[:n_redistributed] for piece in window]
        for gap, window in gaps[n_redistributed:]:
            while pending and gap:
                piece = pending.pop()
                if len(piece.ids) > gap:
                    pending.append(piece.part(gap))
                window.append(piece.part(0, gap))
                gap -= len(window[-1].ids)
            yield window


def _to_record_batch(windows: list[tuple[int, Window]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in windows:
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    ids.tobytes(),
                    doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            offset += len(ids)
    return pa.record_batch(list(zip(*rows)), schema=_PIECES)
