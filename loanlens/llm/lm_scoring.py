"""Train a small attention model on a corpus, and score every document by its probability.

Texts are tokenized once. Training uses local SGD with model averaging (Stich, ICLR 2019), in phases
that double in size. In each phase, every task starts from the same weights and trains on its own
partition, and a tree aggregation averages the results. Every training token is used at least once,
regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm import arrays
from loanlens.llm.adam import Adam, Weights
from loanlens.llm.attention import AttentionModel
from loanlens.llm.frames import (
    TEXT_KEY,
    enrich_from_lookup,
    prepare_for_udf,
    alias_columns,
    materialize_and_cleanup,
    text_key,
    text_or_empty,
)
from loanlens.llm.subwords import LowerCasePieceTokenizer
from loanlens.llm.word_frequencies import frequency_scores
from loanlens.plans.lineage import new_staging_path

_MODELS_PER_AVERAGE = 16
_WARM_UP_STEPS = 10
_REPLICAS = "replica int, n_tokens long, weights binary"


@dataclass(frozen=True)
class TrainingSchedule:
    """Training hyperparameters.

    A corpus with fewer than ``wanted_tokens`` is trained for several epochs, up to ``max_passes``.
    The number of tasks per phase is capped so that each has ``min_task_tokens`` to train on.
    """

    phases: int = 5
    learning_rate: float = 0.02
    wanted_tokens: int = 3_000_000
    max_passes: int = 6
    min_task_tokens: int = 1_000_000


def score_documents(
    docs: DataFrame,
    model_file: str,
    is_training: Column | bool = True,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and add these columns to every row:

    - ``score``: the attention model's log10 probability of the text including its end token, and
      ``n_subwords``, the number of SentencePiece ids it is summed over.
    - ``base_score``: the unigram log10 probability, with ``n_tokens`` (words plus the end token),
      ``n_known`` (those seen in training) and ``train_tokens``.

    Both models lowercase A-Z. A null or empty text has only the end token. Duplicate rows are
    trained on once per occurrence. Without training rows, all ids are equally likely.
    """
    spark = docs.sparkSession
    texts = prepare_for_udf(docs).select(
        *alias_columns(text_key()),
        text_or_empty().alias("text"),
        F.lit(is_training).eqNullSafe(True).alias("is_training"),
    )
    tokenizer = LowerCasePieceTokenizer(model_file)

    def compute_attention_scores() -> DataFrame:
        tokens = _tokenize_by_phase(texts, tokenizer, schedule.phases)
        return _score_tokens(
            tokens, train(tokens.filter(F.col("phase") > 0), tokenizer, schedule)
        )

    def compute_scores() -> DataFrame:
        return materialize_and_cleanup(spark, compute_attention_scores).join(
            frequency_scores(texts), TEXT_KEY
        )

    return enrich_from_lookup(
        docs,
        materialize_and_cleanup(spark, compute_scores),
        text_key(),
        lambda match: match,
    )


def train(
    tokens: DataFrame, tokenizer: LowerCasePieceTokenizer, schedule: TrainingSchedule
) -> AttentionModel:
    """Fit a model on all of ``tokens``, with columns ids (packed uint16) and phase (1-based)."""
    counts = _count_token_ids(tokens, tokenizer.n_ids)
    model = AttentionModel.from_counts(counts, tokenizer.end_id)
    n_tokens = int(counts.sum())
    if not n_tokens:
        return model
    n_epochs = min(-(-schedule.wanted_tokens // n_tokens), schedule.max_passes)
    phases = [
        (
            tokens.filter(F.col("phase") == phase + 1),
            2**phase / (2**schedule.phases - 1),
        )
        for phase in range(schedule.phases)
    ] + [(tokens, 1.0)] * (n_epochs - 1)
    epochs_done = 0.0
    for phase_tokens, fraction in phases:
        rate = schedule.learning_rate * min(
            1, 2 * (1 - (epochs_done + fraction / 2) / n_epochs)
        )
        n_tasks = max(int(fraction * n_tokens) // schedule.min_task_tokens, 1)
        model = _train_phase(model, phase_tokens.coalesce(n_tasks), rate)
        epochs_done += fraction
    return model


def _tokenize_by_phase(
    texts: DataFrame, tokenizer: LowerCasePieceTokenizer, phases: int
) -> DataFrame:
    """Tokenize each row and stage the ids partitioned by training phase. Phase 0 is only scored."""
    tokenizer_bc = texts.sparkSession.sparkContext.broadcast(tokenizer)
    encode = F.arrow_udf(
        lambda batch: arrays.to_binary_array(*tokenizer_bc.value.encode(batch)),
        "binary",
    )
    training_phase = F.length(F.bin(1 + F.pmod(TEXT_KEY[0], 2**phases - 1)))
    phase = F.when(F.col("is_training"), training_phase).otherwise(0)
    tokens = texts.select(*TEXT_KEY, encode("text").alias("ids"), phase.alias("phase"))
    path = new_staging_path(texts.sparkSession)
    tokens.write.partitionBy("phase").parquet(path)
    return texts.sparkSession.read.schema(tokens.schema).parquet(path)


def _count_token_ids(tokens: DataFrame, n_ids: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            id_counts += np.bincount(
                arrays.flatten_binary_values(batch["ids"], np.uint16)[0],
                minlength=n_ids,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(id_counts), "n": id_counts[id_counts > 0]}
        )

    counts = np.zeros(n_ids, np.int64)
    partial_counts = tokens.select("ids").mapInArrow(count_partition, "id long, n long")
    for token_id, n in partial_counts.groupBy("id").sum("n").collect():
        counts[token_id] = n
    return counts


def _train_phase(
    model: AttentionModel, tokens: DataFrame, rate: float
) -> AttentionModel:
    """Train a replica of ``model`` on each partition of ``tokens`` and average the weights."""
    model_bc = tokens.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = _with_weights(
            model_bc.value, _flatten_weights(model_bc.value.weights)
        )
        optimizer = Adam(replica.weights)
        rng = np.random.default_rng(0)
        n_tokens = 0
        steps = 0
        for batch in batches:
            ids, offsets = arrays.flatten_binary_values(batch["ids"], np.uint16)
            windows = replica.windows(ids, offsets)
            for minibatch in windows.batches(rng.permutation(len(windows.symbols))):
                steps += 1
                optimizer.step(
                    replica.gradients(minibatch), rate * min(steps / _WARM_UP_STEPS, 1)
                )
                replica.keep_in_bounds()
            n_tokens += len(ids)
        if n_tokens:
            partition_id = TaskContext.get().partitionId()
            yield from _serialize_replica(
                partition_id, n_tokens, _flatten_weights(replica.weights)
            ).to_batches()

    replicas = tokens.select("ids").mapInArrow(train_partition, _REPLICAS)
    n_replicas = tokens.rdd.getNumPartitions()
    while n_replicas > _MODELS_PER_AVERAGE:
        parent_id = (F.col("replica") / _MODELS_PER_AVERAGE).cast("int")
        rekeyed = replicas.withColumn("replica", parent_id)
        replicas = rekeyed.groupBy("replica").applyInArrow(_average_replicas, _REPLICAS)
        n_replicas = -(-n_replicas // _MODELS_PER_AVERAGE)
    collected = replicas.toArrow()
    model_bc.destroy()
    if not collected.num_rows:
        return model
    return _with_weights(
        model,
        np.frombuffer(_average_replicas(collected)["weights"][0].as_py(), np.float32),
    )


def _average_replicas(replicas: pa.Table) -> pa.Table:
    weights = arrays.flatten_binary_values(
        replicas["weights"].combine_chunks(), np.float32
    )[0]
    n_tokens = replicas["n_tokens"].to_numpy()
    mean = np.average(weights.reshape(len(n_tokens), -1), axis=0, weights=n_tokens)
    return _serialize_replica(
        replicas["replica"][0].as_py(), n_tokens.sum(), mean.astype(np.float32)
    )


def _serialize_replica(number: int, n_tokens: int, weights: np.ndarray) -> pa.Table:
    replica = pa.array([number], pa.int32())
    return pa.table(
        {"replica": replica, "n_tokens": [n_tokens], "weights": [weights.tobytes()]}
    )


def _flatten_weights(weights: Weights) -> np.ndarray:
    return np.concatenate([values.ravel() for values in weights.values()])


def _with_weights(model: AttentionModel, flat_weights: np.ndarray) -> AttentionModel:
    shapes = {name: values.shape for name, values in model.weights.items()}
    parts = np.split(
        flat_weights, np.cumsum([values.size for values in model.weights.values()])
    )
    return replace(
        model, weights={n: p.reshape(s) for (n, s), p in zip(shapes.items(), parts)}
    )


def _score_tokens(tokens: DataFrame, model: AttentionModel) -> DataFrame:
    model_bc = tokens.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def log10_probability(batch: pa.Array) -> pa.Array:
        ids, offsets = arrays.flatten_binary_values(batch, np.uint16)
        log_probs = model_bc.value.log_probabilities(ids, offsets)
        return pa.array(arrays.row_sums(log_probs, offsets) / np.log(10))

    return tokens.select(
        *TEXT_KEY,
        log10_probability("ids").alias("score"),
        (F.octet_length("ids") / 2).cast("long").alias("n_subwords"),
    ).dropDuplicates(TEXT_KEY)
