"""Test the predefined corpus queries against their reference SQL or public tokenizer libraries."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from loanlens.llm import queries
from loanlens.llm.vocabulary import tokenizer_file
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def texts(spark, sample_extract):
    return dict(
        queries.read_corpus_table(spark, sample_extract)
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "name",
    ["quality_rule_verdicts", "deduplicated_passages", "near_duplicate_components"],
)
def test_query_matches_reference_sql(spark, medium_extract, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_extract}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            getattr(queries, f"{name.upper()}_SQL")
        ).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, medium_extract), expected)


def test_round_trip_digests(spark, sample_extract, texts, sentencepiece):
    def compute_digests(text):
        ids = sentencepiece.encode(text, add_eos=True)
        payloads = " ".join(map(str, ids)), sentencepiece.decode(ids)
        return len(ids), *(sha256(payload.encode()).hexdigest() for payload in payloads)

    actual = {
        row[0]: row[1:]
        for row in queries.piece_round_trip(spark, sample_extract).collect()
    }
    assert actual == {doc_id: compute_digests(text) for doc_id, text in texts.items()}


def test_packed_checksums_and_padding(spark, sample_extract, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids = {doc_id: encoding.ids + [2] for doc_id, encoding in zip(texts, encodings)}
    pieces = queries.packed_sequences(spark, sample_extract).collect()
    for piece in pieces:
        expected_ids = np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
    n_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-n_tokens // 4096)


def test_language_model_held_out_perplexity(spark, medium_extract):
    scored_df = queries.language_model_scores(spark, medium_extract).filter("held_out")
    totals_df = scored_df.groupBy().sum("score", "base_score", "n_subwords")
    score, baseline_score, n_subwords = totals_df.first()
    assert 10 ** (-score / n_subwords) < 80
    # Unlike the unigram baseline, the model incurs loss on each subword of an out-of-vocabulary word.
    assert score > 1.15 * baseline_score
