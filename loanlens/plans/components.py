"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each node merges into its lowest-ranked neighbour, itself included, under a random ordering. The
graph shrinks by a constant factor per ordering, so a chain of n nodes takes about log n passes.
Each ordering is used for two passes: a high-degree node takes a low rank in the first, and so
absorbs its remaining neighbours in the second. A pass is one aggregation and two skew-safe joins;
no component is ever collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.plans.joins import lookup
from loanlens.plans.lineage import materialize, get_shared_folder
from loanlens.sources.files import Scratch

_PASSES_PER_ORDER = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) labels for the undirected graph given by ``edges`` (a, b).

    Each component is identified by one of its nodes. Nodes with only self-loops are omitted.
    """
    spark = edges.sparkSession
    with Scratch(spark, get_shared_folder(spark)) as scratch:
        remaining_edges = materialize(_normalize_edges(edges), scratch.new_path())
        mappings = []
        while not remaining_edges.isEmpty():
            targets = _choose_targets(
                remaining_edges, seed=len(mappings) // _PASSES_PER_ORDER
            )
            mapping = materialize(targets, scratch.new_path())
            remaining_edges = materialize(
                _contract_edges(remaining_edges, mapping), scratch.new_path()
            )
            mappings.append(mapping)

        labels = (
            mappings.pop() if mappings else _choose_targets(remaining_edges, seed=0)
        )
        for mapping in reversed(mappings):
            labels = materialize(_compose_mappings(mapping, labels), scratch.new_path())
        return materialize(labels.withColumnRenamed("target", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(rank_a <= rank_b, F.col("a"))
            .otherwise(F.col("b"))
            .alias("candidate"),
            F.least(rank_a, rank_b).alias("rank"),
        )
        .groupBy("node")
        .agg(F.min_by("candidate", "rank").alias("target"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges
    for endpoint in ("a", "b"):
        remapped = lookup(
            remapped,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            keys_from=edges,
        )
    return _normalize_edges(
        remapped.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    )


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    return lookup(
        mapping, next_mapping.toDF("target", "final"), "target", "left"
    ).select("node", F.coalesce("final", "target").alias("target"))
