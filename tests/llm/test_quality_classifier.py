import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanlens.llm import queries
from loanlens.llm.byte_cnn import CHUNK_STRIDE, FILTER_BYTES, ByteConvNet, chunk_texts
from loanlens.llm.quality_classifier import (
    TrainingConfig,
    classify_quality,
    train_quality_classifier,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    edge_case_rows,
    generate_text,
)
from tests.llm.gradients import assert_gradients, perturb_weights

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def network():
    return ByteConvNet(perturb_weights(ByteConvNet.untrained().weights))


@pytest.mark.parametrize(
    "size", [0, 1, CHUNK_STRIDE - FILTER_BYTES + 1, CHUNK_STRIDE, 1000]
)
def test_chunks_cover_every_byte_window(size):
    text = generate_text(size, 300).encode()[:size]
    chunks, offsets = chunk_texts(pa.array([b"BEFORE", text, b"AFTER"]))
    text_chunks = [
        bytes(chunk[chunk < 256].tolist()) for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    for start in range(size):
        assert (
            text[start : start + FILTER_BYTES]
            in text_chunks[(start + FILTER_BYTES - 1) // CHUNK_STRIDE]
        )


def test_gradients_match_finite_differences(network):
    network.weights["output"] *= 0.05
    texts = pa.array(EDGE_CASE_TEXTS)
    labels = np.arange(len(EDGE_CASE_TEXTS)) % 2

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    assert_gradients(network.weights, network.gradients(texts, labels), compute_loss)


def test_long_text_score_uses_trailing_bytes_and_is_independent_of_batching(network):
    network.weights["output"] *= 0.05
    long_text = generate_text("long", 50_000)
    plain_score, symbol_score, _ = network.probabilities(
        pa.array([long_text + "abc", long_text + "#$%", "next"])
    )
    assert plain_score != symbol_score
    assert network.probabilities(pa.array([long_text + "#$%"])) == pytest.approx(
        [symbol_score]
    )


def test_held_out_accuracy(spark, medium_extract):
    scored_df = queries.quality_scores(spark, medium_extract).filter("held_out")
    labelled_df = scored_df.join(
        queries.read_corpus_table(spark, medium_extract, "labels"), "doc_id"
    )
    acceptance_rates = dict(labelled_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.35


def test_trains_only_on_unambiguous_labels_within_sample_limits(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(ByteConvNet, "train", lambda _, *args: samples.append(args[:2]))
    rows = [(i, f"text {i}") for i in range(30)] + [
        (0, "text 0"),
        (30, "x" * 99),
        (None, "no id"),
    ]
    label_rows = [
        (0, 0),
        (0, 0),
        (30, 0),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (99, 0),
    ]
    labels_df = spark.createDataFrame(
        label_rows + [(i, 1) for i in range(10, 30)], LABEL_SCHEMA
    )
    config = TrainingConfig(max_documents=5, max_bytes=28, max_document_bytes=20)
    train_quality_classifier(create_docs_df(spark, rows), labels_df, training=config)
    [(texts, sampled_labels)] = samples
    assert sampled_labels.tolist() == [0, 1, 1, 1, 1] and texts[0].as_py() == "text 0"


def test_edge_case_rows(spark, odd_docs):
    labels_df = spark.createDataFrame([(i, i % 2) for i in range(14)], LABEL_SCHEMA)
    classifier = train_quality_classifier(
        odd_docs, labels_df, training=TrainingConfig(steps=5)
    )
    rows = classify_quality(odd_docs, classifier).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1


def test_single_class_training_predicts_the_prior(spark, odd_docs, no_docs):
    labels_df = spark.createDataFrame([(4, 1), (5, 1)], LABEL_SCHEMA)
    scored_df = classify_quality(
        odd_docs, train_quality_classifier(odd_docs, labels_df)
    )
    assert scored_df.select(F.round("score", 4)).distinct().collect() == [(0.75,)]
    assert (
        classify_quality(
            no_docs, train_quality_classifier(no_docs, labels_df)
        ).collect()
        == []
    )
