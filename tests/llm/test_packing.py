from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from loanlens.llm import packing
from loanlens.llm.packing import Piece, SumOfSquaresPacker, pack, pack_documents
from loanlens.llm.queries import WORD_TOKENIZER
from loanlens.llm.subwords import WordTokenizer
from loanlens.llm.vocabulary import tokenizer_file
from tests.llm.corpus import (
    ANY_TEXT,
    create_docs_df,
    edge_case_rows,
    generate_text,
    sorted_rows,
)


def documents(sizes):
    return [Piece(i, size, 0, np.arange(size)) for i, size in enumerate(sizes)]


@given(strategies.lists(strategies.integers(1, 12), max_size=80))
@settings(deadline=None)
def test_each_placement_minimizes_sum_of_squares(sizes):
    packer, open_levels = SumOfSquaresPacker(12), Counter()
    for document, size in zip(documents(sizes), sizes):

        def simulate_placement(level):
            updated_levels = open_levels - Counter([level]) + Counter([level + size])
            return Counter({fill: n for fill, n in updated_levels.items() if fill < 12})

        candidates = [level for level in {0, *open_levels} if level + size <= 12]
        best = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level).values()),
                -level,
            ),
        )
        assert packer.best_level(size) == best
        assert bool(packer.place(document)) == (best + size == 12)
        open_levels = simulate_placement(best)


@given(
    strategies.lists(strategies.integers(1, 90), max_size=60),
    strategies.sampled_from([0, 0.1, 1]),
)
@settings(deadline=None)
def test_packs_every_token_once_within_padding_limit(sizes, max_padding):
    windows = list(pack(documents(sizes), 32, max_padding))
    pieces = [piece for window in windows for piece in window]
    assert all(0 < sum(len(piece.ids) for piece in window) <= 32 for window in windows)
    assert all(piece.start == piece.ids[0] for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids
    )
    assert packed_tokens == [
        (i, token) for i, size in enumerate(sizes) for token in range(size)
    ]
    padding = 32 * len(windows) - sum(sizes)
    assert padding < 32 or padding <= max_padding * 32 * len(windows) + 1e-9
    if max_padding == 1:
        assert len(pieces) == sum(-(-size // 32) for size in sizes)


def test_open_windows_are_bounded_when_no_documents_fit_together(monkeypatch):
    monkeypatch.setattr(packing, "_MAX_OPEN_TOKENS", 100)
    remaining = iter(documents([6] * 1000))
    next(pack(remaining, 10, 1))
    assert len(list(remaining)) == 990


@pytest.fixture(scope="module")
def both_tokenizers():
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    return WordTokenizer(tokenizer_path), Tokenizer.from_file(tokenizer_path)


@given(ANY_TEXT | strategies.text(strategies.characters(max_codepoint=255), max_size=6))
@settings(deadline=None, max_examples=1000)
def test_per_word_encoding_matches_full_text_encoding(both_tokenizers, text):
    word_tokenizer, reference_tokenizer = both_tokenizers
    expected = reference_tokenizer.encode(
        f"{text} {text}.", add_special_tokens=False
    ).ids + [2]
    assert (
        word_tokenizer.encode(pa.array([f"{text} {text}."]), 2)[0].tolist() == expected
    )


def test_edge_case_token_ids_match_reference_tokenizer(odd_docs):
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    pieces = pack_documents(odd_docs, tokenizer_path, end_id=2, capacity=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in edge_case_rows():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.update(
            (doc_id, len(ids), position, token_id)
            for position, token_id in enumerate(ids)
        )
    assert expected == Counter(
        (piece.doc_id, piece.doc_tokens, position, token_id)
        for piece in pieces
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 256


def test_packing_is_independent_of_row_order(spark):
    rows = [(i, generate_text(i, 5 + i % 40)) for i in range(100)]
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    forward_result, reversed_result = (
        pack_documents(
            create_docs_df(spark, ordered_rows), tokenizer_path, 2, 128
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    assert sorted_rows(forward_result) == sorted_rows(reversed_result)


def test_rejects_whitespace_preserving_tokenizer(no_docs):
    with pytest.raises(ValueError, match="white space"):
        pack_documents(no_docs, tokenizer_file("byte_bpe_50k.json"), 50256)


def test_empty_input(no_docs):
    assert pack_documents(no_docs, tokenizer_file(WORD_TOKENIZER), 2).collect() == []
