from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from loanlens.llm.token_counts import ViterbiCounter, count_tokens
from tests.llm.corpus import ANY_TEXT, edge_case_rows, generate_text, sorted_rows


def unigram_tokenizer(scores):
    """Return a reference token counter that runs ``tokenizers``' Viterbi search on whole texts."""
    min_score = min(scores.values())
    pieces = [("unknown", min_score), *scores.items()]
    model = Unigram(pieces, unk_id=0, byte_fallback=False)

    def get_token_count(text):
        tokens = model.tokenize(" " + text.replace("▁", " ")) if text else []
        return sum(1 if token.id else len(token.value.encode()) for token in tokens)

    return get_token_count


@pytest.fixture(scope="module")
def library_count(piece_vocabulary):
    return unigram_tokenizer(piece_vocabulary.scores)


@pytest.fixture(scope="module")
def counter(piece_vocabulary):
    return ViterbiCounter(piece_vocabulary.scores)


def get_token_counts(counter, texts):
    return counter.count(pa.array(texts, pa.string())).field("n_tokens").to_pylist()


@given(strategies.lists(ANY_TEXT, min_size=1, max_size=5))
@settings(deadline=None, max_examples=300)
def test_counts_match_tokenizers_library(counter, library_count, texts):
    assert get_token_counts(counter, texts) == [library_count(text) for text in texts]


@given(
    strategies.dictionaries(
        strategies.text("ab", min_size=2, max_size=4), strategies.integers(1, 4)
    ),
    strategies.text("aaabbb c", max_size=30),
)
@settings(deadline=None, max_examples=500)
def test_tie_breaking_matches_tokenizers_library(costs, text):
    scores = {
        piece: -float(cost) for piece, cost in {**costs, " ": 1, "a": 1, "b": 1}.items()
    }
    assert get_token_counts(ViterbiCounter(scores), [text]) == [
        unigram_tokenizer(scores)(text)
    ]


def test_counts_match_sentencepiece_in_unigram_mode(counter, piece_model):
    # Append a protobuf field that sets trainer_spec.model_type to UNIGRAM.
    unigram_proto = Path(piece_model).read_bytes() + b"\x12\x02\x18\x01"
    texts = [generate_text(seed, 20) for seed in range(200)]
    expected = SentencePieceProcessor(model_proto=unigram_proto).encode(texts)
    assert get_token_counts(counter, texts) == [len(ids) for ids in expected]


def test_count_tokens_handles_edge_cases(odd_docs, piece_model, library_count):
    actual = count_tokens(odd_docs, piece_model).select("doc_id", "n_tokens").collect()
    assert sorted_rows(actual) == sorted_rows(
        (i, library_count(text)) for i, text in edge_case_rows()
    )


def test_count_tokens_handles_empty_input(no_docs, piece_model):
    assert count_tokens(no_docs, piece_model).collect() == []
