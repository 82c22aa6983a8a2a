"""Train a document quality classifier on labelled data and score every document in a corpus.

The network (``byte_cnn``) is trained on a bounded sample. Scoring is a single pass over the full
texts, with no shuffle. Scores depend only on the text.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.byte_cnn import ByteConvNet
from loanlens.llm.frames import extend, prepare_for_udf, stage, text_or_empty
from loanlens.plans.lineage import staging


@dataclass(frozen=True)
class TrainingConfig:
    """Per-class sample limits and training hyperparameters.

    Documents larger than ``max_document_bytes`` are excluded from training but are still scored.
    """

    max_documents: int = 3000
    max_bytes: int = 16 << 20
    max_document_bytes: int = 256 << 10
    steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.01


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> ByteConvNet:
    """Train the network on the ``docs`` whose doc_id has a ``label_col`` of 0 or 1 in ``labels``.

    Null ids, other label values and ids with conflicting labels are ignored, and duplicate rows
    count once. If either class has no examples, the model always predicts the smoothed class prior.
    """
    spark = docs.sparkSession
    key_cols = ["doc_id", "version"]
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.col("text")
    )
    consistent_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    doc_sizes = texts.select(
        *key_cols, F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes")
    )
    with staging(spark):
        labelled = stage(doc_sizes.distinct().join(consistent_labels, "doc_id"))
        class_counts = dict(labelled.groupBy("label").count().collect())
        class_samples = [
            _sample_training_rows(labelled.filter(F.col("label") == label), training)
            for label in (0, 1)
        ]
    prior = (class_counts.get(1, 0) + 1) / (sum(class_counts.values()) + 2)
    if not all(class_samples):
        return ByteConvNet.untrained(prior)

    sampled_keys = spark.createDataFrame(
        pa.Table.from_pylist(class_samples[0] + class_samples[1])
    )
    sample = (
        texts.join(F.broadcast(sampled_keys), key_cols)
        .dropDuplicates(key_cols)
        .select(*key_cols, "label", text_or_empty().alias("text"))
        .toArrow()
        .sort_by([(name, "ascending") for name in key_cols])
    )
    network = ByteConvNet.untrained()
    network.train(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        training.steps,
        training.batch_size,
        training.learning_rate,
    )
    # Training batches are class-balanced, so add the prior log-odds to match the corpus.
    network.weights["output_bias"] += np.log(prior / (1 - prior))
    return network


def classify_quality(
    docs: DataFrame, network: ByteConvNet, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null text is scored as an empty string.
    """
    score_udf = F.arrow_udf(
        lambda texts: pa.array(network.probabilities(texts).round(6)), "double"
    )
    scored = extend(
        prepare_for_udf(docs), F.struct(score_udf(text_or_empty()).alias("score"))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_training_rows(labelled: DataFrame, training: TrainingConfig) -> list[dict]:
    """Return a deterministic pseudo-random sample within the document and byte limits."""
    rows = (
        labelled.filter(F.col("n_bytes") <= training.max_document_bytes)
        .orderBy(F.xxhash64("doc_id", "version"))
        .limit(training.max_documents)
        .collect()
    )
    cumulative_bytes = accumulate(row.n_bytes for row in rows)
    return [
        row.asDict()
        for row, total in zip(rows, cumulative_bytes)
        if total <= training.max_bytes
    ]
