from itertools import pairwise

import pyarrow as pa
from hypothesis import example, given, settings, strategies

from loanlens.llm.word_memo import WordCache
from loanlens.llm.words import Words, shingle_sets
from tests.llm.corpus import (
    ANY_TEXT,
    EDGE_CASE_TEXTS,
    generate_text,
    shingles_of,
    split_words,
)

BATCHES = strategies.lists(strategies.none() | ANY_TEXT, max_size=6)


@given(BATCHES)
@example(EDGE_CASE_TEXTS)
@example(["a a\x00 a\x00\x00 12345678 123456789 12345678abcdefgh abcdefgh12345678"])
@settings(deadline=None)
def test_words_match_regex_split_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@given(BATCHES)
@example(EDGE_CASE_TEXTS + ["A b", "a B", "b a", "a b c d e f", "b c d e f"])
@settings(deadline=None)
def test_hashed_shingle_sets_preserve_intersection_sizes(texts):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), 5)
    actual = [hashes[start:end].tolist() for start, end in pairwise(offsets)]
    assert all(values == sorted(set(values)) for values in actual)
    expected = [shingles_of(text) for text in texts]
    overlaps = [len(a & b) for a in expected for b in expected]
    assert [len(set(a) & set(b)) for a in actual for b in actual] == overlaps


def test_full_cache_respects_size_limit_and_returns_correct_values():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words)
        return [word.encode() for word in words]

    cache = WordCache(encode_words, "u1", max_bytes=3000)
    for seed in range(30):
        text = "common " + generate_text(seed, 40)
        words = Words.of(pa.array([text]))
        values, offsets = cache.expand(words.strings(), words.offsets)
        assert values.tobytes() == text.replace(" ", "").encode()
        assert offsets.tolist() == [0, len(values)]
        assert cache.n_bytes <= 3000
    assert cache_misses.count("common") == 1
