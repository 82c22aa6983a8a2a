"""Find the positions of duplicate keys, such as word n-gram hashes, in a corpus.

There is one key per word and most are unique, so this prefilter runs before any row-level work.
It has no false negatives. The false positive rate is about 1 in 2,000 positions at any corpus size,
and exact matching downstream removes those.

Each batch of texts shuffles its keys into bounded-size buckets, as packed records of about ten
compressed bytes. Duplicates are then routed to the batch's origin bucket and matched to its text
ids. Keys are deduplicated within each batch before the shuffle, so even a passage that appears in
a third of all documents does not cause bucket skew.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm import arrays
from loanlens.plans.sizing import shuffle_partitions

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# About one million records per bucket for prose, and at most three million.
_TEXT_BYTES_PER_BUCKET = 6 << 20
_BUCKETS_PER_TASK = 4
# Above this limit, packed rows would hold too few records, so an intermediate shuffle merges them.
MAX_DIRECT_BUCKETS = 1 << 14

_PACKS = "stop int, records binary"
# "place" is the key's index in its batch. High-cardinality fields come first to help compression.
_RECORD = np.dtype(
    [
        ("check", "<u4"),
        ("place", "<i4"),
        ("bucket", "<i4"),
        ("batch", "<i8"),
        ("name", "<i8"),
    ]
)
# An odd "check" is a key fingerprint. Even values are record type tags: one for each half of the id
# of the text that starts at "place", and one for a known duplicate position.
_FIRST_NAME, _SECOND_NAME, _REPEAT = 0, 2, 4


def repeated_runs(texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Return the ``starts`` and ``sizes`` of duplicate-key runs for each text that has any.

    ``texts`` has three columns: two non-null numbers that form a composite id, and the text.
    Rows with the same id may or may not count as duplicates of each other. ``extract_keys`` returns
    the 64-bit keys and per-text offsets for a batch of texts.
    """
    *id_cols, text_col = texts.columns
    n_bytes = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_buckets = max(
        shuffle_partitions(texts), math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET)
    )
    router = _ShuffleRouter(
        n_buckets, 1 if n_buckets <= MAX_DIRECT_BUCKETS else math.isqrt(n_buckets)
    )

    def emit_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            batches, TaskContext.get().partitionId() << 32
        ):
            yield from router.pack(
                _build_records(batch, batch_id, extract_keys, n_buckets)
            ).to_batches()

    def emit_duplicates(records: np.ndarray) -> pa.Table:
        return router.pack(_route_duplicates_to_origin(records, n_buckets))

    # Sort so that task retries produce the same batches, and therefore the same records.
    packed = texts.sortWithinPartitions(id_cols).mapInArrow(emit_records, _PACKS)
    duplicates = router.receive(packed, emit_duplicates, _PACKS)
    runs = router.receive(
        duplicates, _build_runs, "a long, b long, starts array<int>, sizes array<int>"
    )
    return runs.toDF(*id_cols, "starts", "sizes").dropDuplicates(id_cols)


class _ShuffleRouter:
    """Route records to buckets. Every ``n_relays`` buckets share that many intermediate groups."""

    def __init__(self, n_buckets: int, n_relays: int) -> None:
        self._n_buckets = n_buckets
        self._n_relays = n_relays

    def pack(self, records: np.ndarray) -> pa.Table:
        """Pack records into one row per first-stage shuffle key. The salt is order-independent."""
        salt = int(records["place"].sum() + records["batch"].sum()) % self._n_relays
        return _pack_records(
            records, records["bucket"] // self._n_relays * self._n_relays + salt
        )

    def receive(
        self, packed: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle records to their buckets and apply ``func`` to each bucket."""
        if self._n_relays > 1:
            packed = self._at_stops(
                packed,
                lambda records: _pack_records(records, records["bucket"]),
                _PACKS,
            )
        return self._at_stops(packed, func, schema)

    def _at_stops(
        self, packed: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        def process_group(group: pa.Table) -> pa.Table:
            chunks = group["records"].chunks
            return func(
                np.concatenate([arrays.flatten_bytes(c)[0] for c in chunks]).view(
                    _RECORD
                )
            )

        n_partitions = max(
            shuffle_partitions(packed), self._n_buckets // _BUCKETS_PER_TASK
        )
        return (
            packed.repartitionById(n_partitions, "stop")
            .groupBy("stop")
            .applyInArrow(process_group, schema)
        )


def _pack_records(records: np.ndarray, shuffle_keys: np.ndarray) -> pa.Table:
    order = _stable_argsort(shuffle_keys)
    shuffle_keys = shuffle_keys[order]
    offsets = arrays.run_offsets(arrays.run_start_mask(shuffle_keys))
    packed = arrays.to_binary_array(records.take(order), offsets)
    return pa.table({"stop": shuffle_keys[offsets[:-1]], "records": packed})


def _build_records(
    batch: pa.RecordBatch, number: int, extract_keys: KeyExtractor, n_buckets: int
) -> np.ndarray:
    """Build a batch's shuffle records.

    Distinct keys go to their hash buckets. Text ids and local duplicates go to the origin bucket.
    """
    first_ids, second_ids, texts = batch.columns
    keys, offsets = extract_keys(texts)
    keys, order = keys.view(np.uint64), np.argsort(keys)
    is_first = arrays.run_start_mask(keys[order])
    distinct_idx = np.sort(order[is_first])
    duplicate_idx = np.sort(order[arrays.duplicate_run_mask(is_first)])
    origin = _origin_bucket(np.array([number]), n_buckets)
    nonempty_rows = np.flatnonzero(np.diff(offsets))

    def serialize(
        check: np.ndarray | int, positions: np.ndarray, bucket: np.ndarray, id_part=0
    ) -> np.ndarray:
        records = np.empty(len(positions), _RECORD)
        for field, values in zip(
            _RECORD.names, (check, positions, bucket, number, id_part)
        ):
            records[field] = values
        return records.view(np.uint8)

    parts = [
        serialize(
            keys[distinct_idx].astype(np.uint32) | 1,
            distinct_idx,
            _bucket(keys[distinct_idx], n_buckets),
        ),
        serialize(_REPEAT, duplicate_idx, origin),
        serialize(
            _FIRST_NAME,
            offsets[nonempty_rows],
            origin,
            first_ids.to_numpy()[nonempty_rows],
        ),
        serialize(
            _SECOND_NAME,
            offsets[nonempty_rows],
            origin,
            second_ids.to_numpy()[nonempty_rows],
        ),
    ]
    return np.concatenate(parts).view(_RECORD)


def _route_duplicates_to_origin(records: np.ndarray, n_buckets: int) -> np.ndarray:
    """Drop keys that occur once in a bucket and route all other records to their origin buckets."""
    checks = np.ascontiguousarray(records["check"])
    order = _stable_argsort(checks)
    should_forward = checks % 2 == 0
    should_forward[
        order[arrays.duplicate_run_mask(arrays.run_start_mask(checks[order]))]
    ] = True
    forwarded = records.compress(should_forward)
    forwarded["check"][forwarded["check"] % 2 == 1] = _REPEAT
    forwarded["bucket"] = _origin_bucket(forwarded["batch"], n_buckets)
    return forwarded


def _build_runs(records: np.ndarray) -> pa.Table:
    """Match duplicates to their text ids by sorting, then merge consecutive positions into runs."""
    records = records.take(
        np.lexsort([records[field] for field in ("check", "place", "batch")])
    )
    is_text_start = records["check"] == _FIRST_NAME
    is_duplicate = records["check"] == _REPEAT
    text_idx = is_text_start.cumsum()[is_duplicate] - 1
    positions = (
        records["place"][is_duplicate] - records["place"][is_text_start][text_idx]
    )
    is_run_start = arrays.run_start_mask(text_idx)
    is_run_start[1:] |= np.diff(positions) > 1
    bounds = arrays.run_offsets(is_run_start)
    starts = positions[bounds[:-1]]
    run_text_idx = text_idx[bounds[:-1]]
    offsets = arrays.run_offsets(arrays.run_start_mask(run_text_idx))
    return pa.table(
        {
            "a": records["name"][is_text_start][run_text_idx[offsets[:-1]]],
            "b": records["name"][records["check"] == _SECOND_NAME][
                run_text_idx[offsets[:-1]]
            ],
            "starts": arrays.to_list_array(starts, offsets),
            "sizes": arrays.to_list_array(
                positions[bounds[1:] - 1] - starts + 1, offsets
            ),
        }
    )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of unsigned 32-bit integers using the much faster ``np.sort``."""
    indexed_values = values.astype(np.uint64) << 32 | np.arange(
        len(values), dtype=np.uint64
    )
    return (np.sort(indexed_values) & 0xFFFFFFFF).view(np.int64)


def _bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes >> 32) * np.uint64(n_buckets) >> 32


def _origin_bucket(batches: np.ndarray, n_buckets: int) -> np.ndarray:
    # Fibonacci hashing distributes consecutive batch ids more evenly than a random hash.
    return _bucket(batches.view(np.uint64) * arrays.GOLDEN_GAMMA, n_buckets)
