"""End-to-end pipeline tests on the sample corpus with injected synthetic documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanlens.llm.frames import stage
from loanlens.llm.queries import read_corpus_table
from tests.llm.corpus import (
    create_docs_df,
    edge_case_rows,
    with_clashing_columns,
    split_words,
)

ORIGINAL, COPY, NEAR_COPY, QUOTER, SHOUTER, STUB, *FOOTED = range(1000, 1013)
FOOTER = "All rights reserved."


@pytest.fixture(scope="module")
def stages(spark, sample_extract):
    """Return the input DataFrame followed by the output of each stage."""
    sample_df = read_corpus_table(spark, sample_extract)
    labelled_df = sample_df.join(
        read_corpus_table(spark, sample_extract, "labels"), "doc_id"
    )
    longest_docs = (
        labelled_df.filter("quality = 1 AND lang = 'en'")
        .orderBy(F.desc("n_chars"))
        .take(10)
    )
    # Reversed texts still pass the quality filters but share no passages with the sample.
    reversed_texts = list(
        dict.fromkeys(" ".join(split_words(row.text)[::-1]) for row in longest_docs)
    )
    word_pool = " ".join(reversed_texts).split()
    unique_texts = iter(
        " ".join(word_pool[start : start + 300]) for start in range(0, 3000, 300)
    )
    original = next(unique_texts)
    injected_rows = [
        (ORIGINAL, original),
        (ORIGINAL, original),
        (COPY, original),
        (NEAR_COPY, original + " one more word"),
        (QUOTER, " ".join([next(unique_texts), *original.split()[100:160]])),
        (SHOUTER, next(unique_texts).upper().replace(" ", "!! ")),
        (STUB, "Too short."),
        *((doc_id, f"{next(unique_texts)}\n{FOOTER}", "one site") for doc_id in FOOTED),
        *((doc_id and doc_id + 5000, text) for doc_id, text in edge_case_rows()),
    ]
    docs_df = sample_df.unionByName(
        create_docs_df(spark, injected_rows), allowMissingColumns=True
    )
    results = [with_clashing_columns(docs_df)]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], sample_extract)))
    return results


def collect_injected_docs(docs_df):
    return sorted(
        docs_df.filter("doc_id BETWEEN 1000 AND 1999")
        .select("doc_id", "text")
        .collect()
    )


def test_each_stage_drops_expected_documents(stages):
    retained_ids = [
        [doc_id for doc_id, _ in collect_injected_docs(docs_df)]
        for docs_df in stages[1:5]
    ]
    assert retained_ids == [
        [ORIGINAL, ORIGINAL, COPY, NEAR_COPY, QUOTER, SHOUTER, *FOOTED],
        [ORIGINAL, ORIGINAL, COPY, NEAR_COPY, QUOTER, *FOOTED],
        [ORIGINAL, QUOTER, *FOOTED],
        [ORIGINAL, QUOTER, *FOOTED],
    ]


def test_removes_only_boilerplate_and_duplicate_passages(stages):
    before = dict(collect_injected_docs(stages[0]))
    after = dict(collect_injected_docs(stages[4]))
    assert after[ORIGINAL] == before[ORIGINAL]
    assert split_words(after[QUOTER]) == split_words(before[QUOTER])[:-60]
    assert all(f"{after[doc_id]}\n{FOOTER}" == before[doc_id] for doc_id in FOOTED)


def test_preserves_columns_and_updates_text_length(stages):
    for docs_df in stages[1:5]:
        assert docs_df.dtypes == stages[0].dtypes
        checks_df = docs_df.select(
            "SCORE", "kept", "n_words", F.length("text") == F.col("n_chars")
        )
        assert checks_df.distinct().collect() == [
            ("extra SCORE", "extra kept", "extra n_words", True)
        ]


def test_packed_documents_match_retained_documents(stages):
    packed_df = stages[5].filter("start = 0").select("doc_id")
    assert packed_df.count() == stages[4].count()
    assert stages[4].select("doc_id").exceptAll(packed_df).isEmpty()


def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, odd_docs, sample_extract
):
    rule_filtered, classifier_filtered, deduplicated, span_deduplicated, pieces = (
        transform(spark, odd_docs, sample_extract).collect()
        for _, transform in corpus_pipeline.STAGES
    )
    assert sorted(len(split_words(row.text)) for row in rule_filtered) == [
        70,
        70,
        70,
        70,
        30_000,
    ]
    assert {(row.doc_id, row.text) for row in classifier_filtered} <= set(
        edge_case_rows()
    )
    assert len(deduplicated) == len(set(edge_case_rows())) - 1
    assert sorted(row.text for row in span_deduplicated) == sorted(
        text or "" for _, text in edge_case_rows()
    )
    assert sum(piece.start == 0 for piece in pieces) == len(edge_case_rows())


def test_empty_corpus_produces_empty_output(spark, sample_extract, tmp_path):
    for name in ("documents", "labels"):
        empty_df = read_corpus_table(spark, sample_extract, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
