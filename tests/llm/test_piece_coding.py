import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies

from loanlens.llm.piece_coding import (
    PieceDecoder,
    PrefixTable,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import ANY_TEXT, edge_case_rows, sorted_rows


@pytest.fixture(scope="module")
def table(piece_vocabulary):
    return PrefixTable(piece_vocabulary)


@pytest.fixture(scope="module")
def decoder(piece_vocabulary):
    return PieceDecoder(piece_vocabulary)


@given(strategies.lists(ANY_TEXT, min_size=1, max_size=5))
@example([" " * n + suffix for n in range(70) for suffix in ("", "the", "x")])
@example(
    [unit * n for unit in ("a", "-", "=", "ab", ".", "\r", "*/") for n in range(1, 50)]
)
@settings(deadline=None, max_examples=300)
def test_encoding_matches_sentencepiece(table, sentencepiece, texts):
    assert table.encode(
        pa.array(texts), add_end=False
    ).to_pylist() == sentencepiece.encode(texts)


def test_single_and_concatenated_pieces_match_sentencepiece(
    table, sentencepiece, piece_vocabulary
):
    pieces = list(piece_vocabulary.ids)
    texts = pieces + [a + b.strip() for a, b in zip(pieces, pieces[7:])]
    assert table.encode(
        pa.array(texts), add_end=False
    ).to_pylist() == sentencepiece.encode(texts)


@given(
    strategies.lists(
        strategies.integers(0, 270) | strategies.integers(0, 31_999), max_size=12
    )
)
@example([1, 28705, 272, 2, 272])
@example([35, 272, 0, 233, 191, 2, 165, 233, 191, 165])
@settings(deadline=None, max_examples=1000)
def test_decoding_matches_sentencepiece(decoder, sentencepiece, ids):
    sequences = [ids, [], ids[::-1]]
    actual = decoder.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist()
    assert actual == [sentencepiece.decode(sequence) for sequence in sequences]


def test_edge_case_rows_round_trip(odd_docs, piece_model, sentencepiece):
    result_df = decode_pieces(encode_pieces(odd_docs, piece_model), piece_model)
    encoded = [
        (i, sentencepiece.encode(text or "", add_eos=True))
        for i, text in edge_case_rows()
    ]
    expected = [(i, ids, sentencepiece.decode(ids), "extra a.b") for i, ids in encoded]
    actual = result_df.select("doc_id", "ids", "decoded", "`a.b`").collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_null_and_out_of_range_ids_decode_as_unknown(spark, piece_model):
    ids_df = spark.createDataFrame([(None,), ([None, -1, 32_000],)], "ids array<int>")
    assert [row.decoded for row in decode_pieces(ids_df, piece_model).collect()] == [
        "",
        " ⁇ " * 3,
    ]


def test_empty_input(no_docs, piece_model):
    assert (
        decode_pieces(encode_pieces(no_docs, piece_model), piece_model).collect() == []
    )
