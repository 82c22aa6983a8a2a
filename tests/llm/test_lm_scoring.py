import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import attention, lm_scoring, word_frequencies
from loanlens.llm.attention import OVERLAP, STRIDE, WINDOW, AttentionModel
from loanlens.llm.lm_scoring import TrainingSchedule, score_documents
from tests.llm.corpus import (
    ascii_lower,
    create_docs_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.llm.gradients import assert_gradients, perturb_weights

EOS_ID = 2


@pytest.fixture(scope="module")
def model():
    counts = np.append(3000 // np.arange(1, 201), np.zeros(20, int))
    untrained = AttentionModel.from_counts(counts, EOS_ID)
    return replace(untrained, weights=perturb_weights(untrained.weights))


def logs(model, *sequences):
    offsets = np.cumsum([0, *map(len, sequences)])
    return model.log_probabilities(np.concatenate(sequences).astype(np.uint16), offsets)


def random_ids(size, seed=0):
    return np.random.default_rng(seed).integers(0, 200, size)


@pytest.mark.parametrize("length", [0, 3, STRIDE, 2 * STRIDE + 5])
def test_next_token_probabilities_sum_to_one(model, length):
    sequences = [np.append(random_ids(length), next_id) for next_id in range(220)]
    assert np.exp(logs(model, *sequences)[length :: length + 1]).sum() == pytest.approx(
        1
    )


def test_each_token_is_scored_once_independently_of_batching(model):
    sequences = [
        random_ids(size, size) for size in (1, STRIDE - 1, STRIDE, STRIDE + 1, 20_000)
    ]
    unbatched = [logs(model, sequence) for sequence in sequences]
    assert [len(scores) for scores in unbatched] == [
        len(sequence) for sequence in sequences
    ]
    assert logs(model, *sequences) == pytest.approx(np.concatenate(unbatched))


def test_attention_is_causal_and_crosses_window_boundaries(model):
    sequence = random_ids(100)
    position = 2 * STRIDE - 1
    perturbed = sequence.copy()
    perturbed[position] += 1
    affected = np.flatnonzero(
        np.abs(logs(model, sequence) - logs(model, perturbed)) > 1e-12
    )
    assert affected.min() == position
    assert position + OVERLAP < affected.max() <= position + WINDOW


def test_gradients_match_finite_differences(model):
    ids = random_ids(90).astype(np.uint16)
    offsets = np.array([0, 5, 90])
    gradients = model.gradients(model.windows(ids, offsets))
    assert_gradients(
        model.weights, gradients, lambda: -model.log_probabilities(ids, offsets).sum()
    )


def test_scores_and_gradients_are_independent_of_block_size(model, monkeypatch):
    ids = random_ids(500).astype(np.uint16)
    offsets = np.array([0, 5, 90, 500])

    def compute_scores_and_gradients():
        gradients = model.gradients(model.windows(ids, offsets))
        return [model.log_probabilities(ids, offsets), *gradients.values()]

    baseline = compute_scores_and_gradients()
    monkeypatch.setattr(attention, "_WINDOWS_AT_ONCE", 3)
    monkeypatch.setattr(attention, "_TOKENS_AT_ONCE", 7)
    for actual, expected in zip(compute_scores_and_gradients(), baseline, strict=True):
        assert actual == pytest.approx(expected)


@pytest.mark.parametrize("max_frequent_tokens", [1 << 22, 100, 1])
def test_unigram_scores_for_edge_case_rows(
    odd_docs, piece_model, monkeypatch, max_frequent_tokens
):
    monkeypatch.setattr(word_frequencies, "MAX_FREQUENT_TOKENS", max_frequent_tokens)
    short_schedule = TrainingSchedule(phases=1, max_passes=1)
    rows = score_documents(
        odd_docs, piece_model, F.col("doc_id") < 9, short_schedule
    ).collect()

    def tokenize(text):
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(
        t
        for i, text in edge_case_rows()
        if i is not None and i < 9
        for t in tokenize(text)
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        token_counts = [counts[token] for token in tokenize(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / denominator) for n in token_counts)
        )
        assert -math.inf < row.score < 0 and row.ids == "extra ids"


def test_averaged_replicas_learn_word_order(
    spark, piece_model, many_partitions, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "_MODELS_PER_AVERAGE", 2)
    phrases = ["red is hot", "blue is cold", "green is fresh", "black is dark"]
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(phrases, 500))) for i in range(600)]
    rows += [(-1, "red is hot blue is cold " * 9), (-2, "red is cold blue is hot " * 9)]
    schedule = TrainingSchedule(phases=2, max_passes=5, min_task_tokens=1000)
    scored_df = score_documents(
        create_docs_df(spark, rows), piece_model, F.col("doc_id") >= 0, schedule
    )
    swapped, correct = scored_df.filter(F.col("doc_id") < 0).orderBy("doc_id").collect()
    # Distinguishing these documents requires attending to the word two positions back.
    assert correct.base_score == pytest.approx(swapped.base_score)
    assert correct.score > swapped.score + 15


def test_empty_training_set_gives_uniform_distribution(spark, piece_model):
    [row] = score_documents(
        create_docs_df(spark, [(1, generate_text(1, 20))]), piece_model, False
    ).collect()
    assert row.score == pytest.approx(-row.n_subwords * math.log10(32_000))
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, pytest.approx(0))


def test_empty_input(no_docs, piece_model):
    assert score_documents(no_docs, piece_model).collect() == []
