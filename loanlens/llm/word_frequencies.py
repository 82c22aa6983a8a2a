"""Score texts with a unigram word-frequency model, as a baseline for the full language model.

Each text is tokenized into ASCII-lowercased words followed by an EOS token. Tokens are counted by
64-bit hash across all training texts. Frequent tokens would be hot join keys, but are few enough
to broadcast. Only occurrences of rare tokens are joined to their counts.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm import arrays
from loanlens.llm.frames import TEXT_KEY, extend, stage
from loanlens.llm.words import Words

SMOOTHING = 0.5
# Tokens with a relative frequency of at least 1 / this value are broadcast, using at most 64 MB.
MAX_FREQUENT_TOKENS = 1 << 22
_BATCHES_COUNTED_TOGETHER = 16
_END_TOKEN = 0


def frequency_scores(texts: DataFrame) -> DataFrame:
    """Return n_tokens, n_known, train_tokens and base_score for each text key.

    ``texts`` must contain the ``TEXT_KEY`` columns, text and is_training.
    """
    training_texts = texts.filter("is_training").select("text")
    partial_counts = training_texts.mapInArrow(
        _count_token_frequencies, "token long, n long"
    )
    token_counts = stage(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    total, vocab_size = token_counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    frequent_counts = (
        token_counts.filter(F.col("n") >= total / MAX_FREQUENT_TOKENS)
        .toArrow()
        .sort_by("token")
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (
            frequent_counts["token"].to_numpy(),
            np.log10(frequent_counts["n"].to_numpy() + SMOOTHING),
        )
    )

    @F.arrow_udf("n_tokens long, frequent_sum double, rare array<long>")
    def sum_frequent(batch: pa.Array) -> pa.Array:
        return _sum_frequent(batch, *broadcast_lookup.value)

    partial_scores = extend(texts, sum_frequent("text")).drop("text", "is_training")
    partial_scores = stage(partial_scores.dropDuplicates(TEXT_KEY))
    rare_scores = (
        partial_scores.select(*TEXT_KEY, F.explode("rare").alias("token"))
        .join(token_counts, "token", "left")
        .groupBy(TEXT_KEY)
        .agg(
            F.count_if(F.isnull("n")).alias("n_unknown"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_sum"),
        )
    )
    n_tokens = F.col("n_tokens")
    log_total = np.log10(total + SMOOTHING * (vocab_size + 1)).item()
    return (
        partial_scores.join(rare_scores, TEXT_KEY, "left")
        .fillna(0, ["n_unknown", "rare_sum"])
        .select(
            *TEXT_KEY,
            n_tokens,
            (n_tokens - F.col("n_unknown")).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("frequent_sum") + F.col("rare_sum") - n_tokens * log_total).alias(
                "base_score"
            ),
        )
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, lower=True)
    return arrays.append_to_rows(
        words.hashes().view(np.int64), words.offsets, _END_TOKEN
    )


def _count_token_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenized = (_tokenize(batch["text"])[0] for batch in batches)
    while token_batches := list(islice(tokenized, _BATCHES_COUNTED_TOGETHER)):
        yield pa.record_batch(
            list(np.unique_counts(np.concatenate(token_batches))), ["token", "n"]
        )


def _sum_frequent(
    texts: pa.Array, frequent_tokens: np.ndarray, log_counts: np.ndarray
) -> pa.Array:
    tokens, offsets = _tokenize(texts)
    distinct_tokens, inverse_idx = np.unique_inverse(tokens)
    positions = frequent_tokens.searchsorted(distinct_tokens)
    is_frequent = (
        frequent_tokens.searchsorted(distinct_tokens, side="right") > positions
    )
    token_scores = np.zeros(len(distinct_tokens))
    token_scores[is_frequent] = log_counts[positions[is_frequent]]
    is_rare = ~is_frequent[inverse_idx]
    return arrays.to_struct_array(
        n_tokens=np.diff(offsets),
        frequent_sum=arrays.row_sums(token_scores[inverse_idx], offsets),
        rare=arrays.to_list_array(
            tokens[is_rare], arrays.sizes_to_offsets(arrays.row_sums(is_rare, offsets))
        ),
    )
