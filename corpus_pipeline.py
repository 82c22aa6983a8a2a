"""From raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

Each stage consumes the output of the previous stage. All but the last preserve the input columns,
regardless of their names, and update ``n_chars`` when the text changes. Texts are processed in
full, null text is treated as empty, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.de_bruijn import remove_repeated_spans
from loanlens.llm.frames import apply_operator, materialize_and_cleanup
from loanlens.llm.jaccard_join import drop_near_duplicates
from loanlens.llm.quality_classifier import classify_quality
from loanlens.llm.quality_rules import apply_quality_rules
from loanlens.llm.queries import (
    pack_for_training,
    fit_quality_network,
    read_corpus_table,
)


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate and drop short, repetitive or boilerplate-heavy documents.

    Empty texts fail the length check. Null sources are grouped as one host, and duplicate rows
    are either all kept or all dropped.
    """
    return apply_operator(
        docs, apply_quality_rules, keep=F.col("kept"), text=F.col("clean_text")
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Predictions depend only on the text, even if it is empty. Without labels, all rows are kept.
    """
    model = fit_quality_network(spark, sf_dir)
    return apply_operator(
        docs, lambda df: classify_quality(df, model), keep=F.col("predicted") == 1
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate cluster.

    Duplicate rows are kept once, null ids sort last, and empty texts never match other documents.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text spans that already appear in an earlier document.

    All rows are kept, even if their text becomes empty. Equal or null ids have no relative order.
    """
    return apply_operator(docs, remove_repeated_spans, text=F.col("clean_text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences.

    All rows are packed, including duplicates and null ids. Empty text yields a single end token.
    """
    return pack_for_training(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``sf_dir`` corpus, materializing to Parquet in the shared directory."""
    *cleaning_stages, (_, final_stage) = STAGES

    def apply_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir)
        for _, stage in cleaning_stages:
            docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_and_cleanup(spark, apply_stages)
