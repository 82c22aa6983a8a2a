from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanlens.llm.fingerprints import OnePermutationHash, add_fingerprints
from loanlens.llm.frames import prepare_for_udf
from loanlens.llm.words import shingles
from tests.llm.corpus import (
    apply_random_edits,
    edge_case_rows,
    generate_text,
    shingles_of,
)


def test_bins_hold_min_hash_and_empty_bins_are_densified():
    texts = pa.array([generate_text(n, n) for n in (1, 8, 40, 900)])
    hashes, offsets = shingles(texts, 5)
    for row, signature in enumerate(
        OnePermutationHash(bins=64).signatures(texts).tolist()
    ):
        row_hashes = sorted(
            hashes[offsets[row] : offsets[row + 1]].tolist(), reverse=True
        )
        minima = {value >> 58: value for value in row_hashes}
        assert all(signature[bin_index] == value for bin_index, value in minima.items())
        assert set(signature) == set(minima.values())


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bits):
    cases = [(6, 6), (20, 1), (60, 2), (1000, 20), (1000, 90), (1000, 1000)]
    rows = []
    for case, (n_words, n_edits) in enumerate(cases):
        for seed in range(60):
            texts = generate_text(seed, n_words), apply_random_edits(
                generate_text(seed, n_words), n_edits, seed
            )
            a, b = map(shingles_of, texts)
            rows.append((case, *texts, len(a & b) / len(a | b)))
    hasher = OnePermutationHash(bins=512, bits=bits)
    pairs_df = prepare_for_udf(
        spark.createDataFrame(rows, "case int, a string, b string, truth double")
    )
    fingerprints_df = pairs_df.withColumns(
        {side: hasher.fingerprint(F.col(side)) for side in "ab"}
    )
    error = hasher.likeness(F.col("a"), F.col("b")) - F.col("truth")
    for _, errors in (
        fingerprints_df.groupBy("case").agg(F.collect_list(error)).collect()
    ):
        assert abs(mean(errors)) < 0.025
        assert max(map(abs, errors)) < 0.16


def test_edge_case_fingerprints_map_one_to_one_to_shingle_sets(odd_docs):
    rows = add_fingerprints(odd_docs).select("text", "fingerprint").collect()
    assert [len(row.fingerprint) for row in rows] == [128] * len(edge_case_rows())
    pairs = {
        (frozenset(shingles_of(text)), bytes(fingerprint)) for text, fingerprint in rows
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_self_similarity_is_one_and_nulls_propagate(odd_docs):
    fingerprint = F.col("fingerprint")
    hasher = OnePermutationHash()
    similarities = hasher.likeness(fingerprint, fingerprint), hasher.likeness(
        fingerprint, F.lit(None).cast("binary")
    )
    assert add_fingerprints(odd_docs).select(*similarities).distinct().collect() == [
        (1.0, None)
    ]


def test_empty_input(no_docs):
    assert add_fingerprints(no_docs).collect() == []
