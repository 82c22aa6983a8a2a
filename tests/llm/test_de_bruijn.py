import random

import pytest

from loanlens.llm import repeats
from loanlens.llm.de_bruijn import remove_repeated_spans, repeated_spans
from tests.llm.corpus import (
    apply_random_edits,
    create_docs_df,
    edge_case_rows,
    generate_text,
    sorted_rows,
    split_words,
)


def expected_removal(rows, k):
    def extract_ngrams(text):
        words = split_words(text)
        return [tuple(words[start : start + k]) for start in range(len(words) - k + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in extract_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        seen = (
            []
            if doc_id is None
            else [first_doc_ids[ngram] < doc_id for ngram in extract_ngrams(text)]
        )
        removed = {
            start + offset
            for start, is_repeat in enumerate(seen)
            if is_repeat
            for offset in range(k)
        }
        retained = [
            word for index, word in enumerate(split_words(text)) if index not in removed
        ]
        results.append((doc_id, len(split_words(text)), len(removed), retained))
    return sorted_rows(results)


def run_removal(docs_df, k):
    rows = remove_repeated_spans(docs_df, k).collect()
    return sorted_rows(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.clean_text)) for r in rows
    )


def small_vocabulary_rows(vocab_size):
    """Generate rows from a small vocabulary so the de Bruijn graph has many branches and cycles."""
    rng = random.Random(vocab_size)
    vocabulary = "abcdefgh"[:vocab_size]
    texts = (
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(150)
    )
    return [(rng.randrange(120), text) for text in texts]


def duplicate_span_rows():
    base = generate_text("base", 300)
    passage = generate_text("passage", 60)
    rows = [(100 - i, apply_random_edits(base, i % 5, i)) for i in range(30)]
    rows += [
        (200 + i, f"{generate_text(i, i)}\n{passage}\t{generate_text(-i - 1, 30)}")
        for i in range(30)
    ]
    return rows + [
        (300, f"{base} {base}"),
        (301, "loop de " * 40),
        (302, "de loop " * 90),
    ]


@pytest.mark.parametrize("n_words, k", [(2, 9), (3, 6), (8, 2)])
def test_graphs_with_branches_and_cycles_match_brute_force(spark, n_words, k):
    rows = small_vocabulary_rows(n_words)
    assert run_removal(create_docs_df(spark, rows), k) == expected_removal(rows, k)


@pytest.mark.parametrize("max_direct_buckets", [1000, 2])
def test_deduplication_across_partitions_matches_brute_force(
    spark, many_partitions, monkeypatch, max_direct_buckets
):
    monkeypatch.setattr(repeats, "MAX_DIRECT_BUCKETS", max_direct_buckets)
    rows = duplicate_span_rows() + edge_case_rows()
    assert run_removal(
        create_docs_df(spark, rows).repartition(7), 13
    ) == expected_removal(rows, 13)


def test_edge_case_rows_with_clashing_columns(odd_docs):
    assert run_removal(odd_docs, 13) == expected_removal(edge_case_rows(), 13)


def test_spans_reference_matching_source_text(spark):
    words = {doc_id: split_words(text) for doc_id, text in duplicate_span_rows()}
    spans = repeated_spans(create_docs_df(spark, duplicate_span_rows())).collect()
    for span in spans:
        source = words[span.source_doc_id][span.source_start :][: span.n_words]
        assert span.source_doc_id < span.doc_id and len(source) == span.n_words >= 13
        assert all(
            words[span.doc_id][start:][: span.n_words] == source
            for start in span.starts
        )
    assert [span.n_words for span in spans if span.doc_id == 201] == [60]


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, " a  b\nc "), (2, "x\t\ta b c\n\ny  é a b c"), (3, "a\nb\nc")]
    result = (
        remove_repeated_spans(create_docs_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.clean_text for row in result] == [" a  b\nc ", "x\t\ty  é ", ""]


def test_empty_input(no_docs):
    assert run_removal(no_docs, 13) == []
