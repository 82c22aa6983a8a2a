from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from loanlens.llm import bitmaps, jaccard_join
from loanlens.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.corpus import (
    apply_random_edits,
    create_docs_df,
    edge_case_rows,
    generate_text,
    shingles_of,
    sorted_rows,
)


def expected_links(rows, similarity):
    shingle_sets = [shingles_of(text, similarity.shingle_words) for _, text in rows]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            yield i, j, overlap, len(a) + len(b) - overlap


def expected_groups(rows, similarity=Similarity()):
    components = [{i} for i in range(len(rows))]
    for i, j, _, _ in expected_links(rows, similarity):
        if components[i] is not components[j]:
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    component_ids = (
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    )
    shingle_counts = (
        len(shingles_of(text, similarity.shingle_words)) for _, text in rows
    )
    return sorted_rows(
        zip((doc_id for doc_id, _ in rows), shingle_counts, component_ids)
    )


def groups(docs_df, similarity=Similarity()):
    groups_df = near_duplicate_groups(docs_df, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )
    return sorted_rows(groups_df.collect())


def near_duplicate_rows():
    """Generate a dense cluster around the threshold, a chain, nested prefixes and isolated pairs."""
    base = generate_text("base", 200)
    words = generate_text("ribbon", 500).split()
    footer = generate_text("footer", 30)
    texts = [apply_random_edits(base, seed % 7, seed) for seed in range(140)]
    texts += [" ".join(words[start : start + 94]) for start in range(100, 400, 10)]
    texts += [
        " ".join(words[:size]) for size in (1, 2, 4, 5, 6, 8, 9, 12, 14, 20, 24, 44, 55)
    ]
    texts += [
        apply_random_edits(generate_text(n, n), edits, n)
        for n in range(40, 400, 23)
        for edits in (0, n // 45)
    ]
    texts += [f"{generate_text(n, n % 9)} {footer}" for n in range(30)] + [
        base.upper(),
        "A  b",
        "a\nB",
    ]
    return [(i * 37 % 1009, text) for i, text in enumerate(texts)]


SETS = strategies.sets(
    strategies.integers(0, 300) | strategies.integers(-(2**63), 2**63 - 1)
)


@given(strategies.lists(SETS, min_size=2, max_size=5))
@settings(deadline=None)
def test_bitmaps_never_underestimate_overlap(sets):
    bitmap_words = bitmaps.fold_bitmaps(
        pa.array([bitmaps.bitmap(np.fromiter(s, np.int64)) for s in sets])
    )
    indices = np.arange(len(sets))
    bounds = bitmaps.overlap_upper_bounds(
        np.array(list(map(len, sets))), bitmap_words, indices, indices[1:]
    )
    assert (bounds >= [[len(a & b) for b in sets[1:]] for a in sets]).all()


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(percent=55, shingle_words=9)]
)
def test_groups_match_brute_force(spark, similarity):
    rows = near_duplicate_rows()
    assert groups(create_docs_df(spark, rows), similarity) == expected_groups(
        rows, similarity
    )


def test_groups_are_complete_with_small_blocks_and_no_first_pass(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(bitmaps, "BLOCK_SETS", 40)
    monkeypatch.setattr(jaccard_join, "_CROWDED", 10_000)
    rows = near_duplicate_rows()
    assert groups(create_docs_df(spark, rows).repartition(5)) == expected_groups(rows)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = near_duplicate_rows()
    edges_df, members_df = similar_pairs(create_docs_df(spark, rows))
    class_ids = dict(members_df.select("doc_id", "class_id").collect())
    expected, exact_matches = set(), set()
    for i, j, overlap, union in expected_links(rows, Similarity()):
        endpoints = frozenset(class_ids[rows[index][0]] for index in (i, j))
        (exact_matches if overlap == union else expected).add(
            (endpoints, overlap, union)
        )
    actual = [(frozenset(edge[:2]), *edge[2:]) for edge in edges_df.collect()]
    assert len(actual) == len(expected) and set(actual) == expected
    assert exact_matches and all(
        len(endpoints) == 1 for endpoints, _, _ in exact_matches
    )
    assert any(5 * overlap == 4 * union for _, overlap, union in actual)


def test_edge_case_rows(odd_docs):
    assert groups(odd_docs) == expected_groups(edge_case_rows())


def test_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    expected = set(edge_case_rows()) - {(None, generate_text("twice", 70))}
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_rows(expected)


def test_empty_input(no_docs):
    assert groups(no_docs) == []
