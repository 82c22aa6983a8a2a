"""Remove per-host boilerplate lines and flag documents with too little content.

Menus, footers and notices repeat across a site. Lines are normalised before comparison: case,
whitespace and ASCII punctuation are ignored, and every digit is mapped to 0.

Counting lines shuffles only their hashes. If the boilerplate table is small enough to broadcast,
the texts are not shuffled. Otherwise a shuffle join is used, with large hosts salted.
"""

import string
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from loanlens.llm.frames import (
    extend,
    enrich_from_lookup,
    prepare_for_udf,
    stage,
    materialize_and_cleanup,
    text_or_empty,
)
from loanlens.llm.text_statistics import text_statistics
from loanlens.plans.joins import lookup

_DIGITS_TO_ZERO = bytes.maketrans(string.digits.encode(), b"0" * 10)
_IGNORED_BYTES = (string.punctuation + string.whitespace.replace("\n", "")).encode()
_STRIP_RESULT_TYPE = pa.struct(
    {
        "clean_text": pa.string(),
        "n_removed_lines": pa.int64(),
        "n_removed_words": pa.int64(),
    }
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate and rejecting documents.

    A line is boilerplate for a host if it appears in more than ``line_documents`` of the host's
    documents and in more than ``line_percent`` percent of them.
    """

    line_documents: int = 5
    line_percent: float = 1.0
    max_removed_percent: int = 50
    min_words: int = 50
    max_repeated_percent: int = 50


def find_boilerplate_lines(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each host's boilerplate as (host_key, line, n_documents); the first two are hashes.

    Documents are identified by their text. Duplicate rows and exact copies count once, so a widely
    copied article is left for deduplication rather than stripped. Null hosts form a single group.
    """
    texts = prepare_for_udf(docs).select(
        _host_key(host).alias("host_key"),
        F.xxhash64(text_or_empty()).alias("document"),
        text_or_empty().alias("text"),
    )
    # Append a null sentinel line to every document. Its count is the host's document count.
    line_hashes = F.array_append(
        F.arrow_udf(_distinct_line_hashes, "array<long>")("text"), F.lit(None)
    )
    line_counts = stage(
        texts.select("host_key", "document", F.explode(line_hashes).alias("line"))
        .groupBy("host_key", "line")
        .agg(F.count_distinct("document").alias("n_documents"))
        .filter(F.col("n_documents") > limits.line_documents)
    )
    host_sizes = line_counts.filter(F.isnull("line")).select(
        "host_key", F.col("n_documents").alias("size")
    )
    return (
        lookup(line_counts.filter(F.isnotnull("line")), host_sizes, "host_key")
        .filter(100 * F.col("n_documents") > limits.line_percent * F.col("size"))
        .drop("size")
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the input text's ``text_statistics``, the text without boilerplate, and quality flags.

    - ``clean_text``, ``n_removed_lines``, ``n_removed_words``: non-boilerplate lines are preserved,
      including those that are empty after normalisation. Null text becomes an empty string.
    - ``base_failed``: the input text has too few words or too many repeated words. Null and
      empty texts fail.
    - ``depleted``: too many of its words were removed as boilerplate.
    - ``kept``: neither flag is set. Ids are not used, and identical rows get identical results.
    """

    def build_boilerplate_lookup() -> DataFrame:
        # Each list is bounded by 100 / line_percent times the host's average lines per document.
        by_host = find_boilerplate_lines(docs, host, limits).groupBy("host_key")
        return by_host.agg(F.collect_list("line").alias("lines"))

    boilerplate = materialize_and_cleanup(docs.sparkSession, build_boilerplate_lookup)
    strip_udf = F.arrow_udf(
        _strip_boilerplate,
        "clean_text string, n_removed_lines long, n_removed_words long",
    )

    def compute_metrics(match: Column) -> Column:
        stats = text_statistics(text_or_empty())
        stripped = strip_udf(text_or_empty(), match["lines"])
        stat_names = docs.select(stats).schema[0].dataType.names
        return F.struct(
            *(stats[name].alias(name) for name in stat_names),
            *(stripped[name].alias(name) for name in _STRIP_RESULT_TYPE.names),
        )

    join_keys = {"host_key": _host_key(host)}
    enriched = enrich_from_lookup(
        prepare_for_udf(docs), boilerplate, join_keys, compute_metrics, join=lookup
    )
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > limits.max_repeated_percent * n_words
    )
    base_failed = (n_words < limits.min_words) | is_repetitive
    has_excess_boilerplate = (
        100 * F.col("n_removed_words") > limits.max_removed_percent * n_words
    )
    quality_flags = F.struct(
        base_failed.alias("base_failed"),
        has_excess_boilerplate.alias("depleted"),
        (~base_failed & ~has_excess_boilerplate).alias("kept"),
    )
    return extend(enriched, quality_flags)


def _host_key(host: str) -> Column:
    return F.xxhash64(F.col(host).cast("string"))


def _line_hashes(texts: pa.Array) -> list[list[int | None]]:
    """Return a signed hash of each normalised line in each text, or None if that line is empty."""
    return [
        [
            xxh3_64_intdigest(line) - (1 << 63) if line else None
            for line in text.translate(_DIGITS_TO_ZERO, _IGNORED_BYTES).split(b"\n")
        ]
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]


def _distinct_line_hashes(texts: pa.Array) -> pa.Array:
    distinct_hashes = [list(set(hashes) - {None}) for hashes in _line_hashes(texts)]
    return pa.array(distinct_hashes, pa.list_(pa.int64()))


def _strip_boilerplate(texts: pa.Array, boilerplate: pa.Array) -> pa.Array:
    results = []
    raw_texts = texts.cast(pa.binary()).to_pylist()
    boilerplate_lists = boilerplate.to_numpy(zero_copy_only=False)
    for text, hashes, host_hashes in zip(
        raw_texts, _line_hashes(texts), boilerplate_lists
    ):
        boilerplate_hashes = set() if host_hashes is None else set(host_hashes.tolist())
        clean_lines, removed_lines = [], []
        for line, line_hash in zip(text.split(b"\n"), hashes):
            (removed_lines if line_hash in boilerplate_hashes else clean_lines).append(
                line
            )
        results.append(
            (
                b"\n".join(clean_lines),
                len(removed_lines),
                len(b" ".join(removed_lines).split()),
            )
        )
    return pa.array(results, _STRIP_RESULT_TYPE)
