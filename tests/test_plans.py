"""Tests comparing the skew-resistant operators with simple reference implementations."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.plans.components import connected_components
from loanlens.plans.concurrency import run_concurrently
from loanlens.plans.joins import lookup, prune
from loanlens.plans.lineage import get_shared_folder
from loanlens.plans.numbering import assign_surrogate_keys, assign_unique_ids
from loanlens.plans.ordered import (
    forward_fill,
    running_maximum,
    running_totals,
    with_previous,
)
from loanlens.plans.sieve import split_by_bloom_filter
from tests.support import assert_same_rows, physical_plan, normalize_rows, settings

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where key 0 and the null key each have a third of the rows."""
    bucket = F.col("id") % 3
    return spark.range(N_ROWS).select(
        "id",
        F.when(bucket == 0, 0).when(bucket == 1, F.col("id") % 700).alias("key"),
        F.nullif(F.pmod(F.hash("id"), F.lit(4)), F.lit(0)).alias("day"),
        F.when(F.pmod(F.xxhash64("id"), F.lit(900)) == 0, F.col("id") - 15_000).alias(
            "value"
        ),
    )


@pytest.fixture
def fixed_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def max_task_row_fraction(df):
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_ordered_scans_match_window_functions(skewed, either_plan):
    keys = ["key"]
    order_by = ["day", "id"]
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy(*order_by)
    assert_same_rows(
        running_totals(skewed, keys, order_by, total=value, turn=F.lit(1)),
        skewed.withColumns(
            {"total": F.sum(value).over(window), "turn": F.count("*").over(window)}
        ),
    )
    assert_same_rows(
        forward_fill(skewed, keys, order_by, latest=value),
        skewed.withColumn("latest", F.last(value, ignorenulls=True).over(window)),
    )
    assert_same_rows(
        with_previous(skewed, keys, order_by, ["id", "day"]).select(
            "previous.*", "key"
        ),
        skewed.select(
            *(F.lag(name).over(window).alias(name) for name in ("id", "day")), "key"
        ),
    )


def test_single_group_scan_is_spread_across_tasks(
    skewed, large_plans, fixed_partitions
):
    single_group_df = skewed.withColumn("key", F.col("id") * 0)
    totals_df = running_totals(single_group_df, ["key"], ["id"], turn=F.lit(1))
    assert max_task_row_fraction(totals_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, large_plans, how):
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "-id AS found")
    assert_same_rows(
        lookup(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_hot_and_null_join_keys_are_spread_across_tasks(
    spark, skewed, large_plans, fixed_partitions
):
    lookup_df = spark.range(500).toDF("key").withColumn("found", F.lit(True))
    assert max_task_row_fraction(skewed.join(lookup_df, "key", "left")) > 0.33
    assert max_task_row_fraction(lookup(skewed, lookup_df, "key", "left")) < 0.2


def test_small_key_set_prunes_large_table_without_shuffle(spark, tmp_path):
    spark.range(200_000).toDF("key").write.parquet(str(tmp_path / "table"))
    large_df = spark.read.parquet(str(tmp_path / "table"))
    keys_df = spark.range(70, 91, 10).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        in_filtered_df = prune(large_df, keys_df, "key")
        assert "In(key, [70,80,90])" in physical_plan(in_filtered_df)
        assert "Join" not in physical_plan(in_filtered_df)
        assert normalize_rows(in_filtered_df) == [(70,), (80,), (90,)]
        range_filtered_df = prune(
            large_df, spark.range(70, 7001, 10).toDF("key"), "key"
        )
        assert "GreaterThanOrEqual(key,70), LessThanOrEqual(key,7000)" in physical_plan(
            range_filtered_df
        )
        assert "BroadcastHashJoin" in physical_plan(range_filtered_df)
        assert normalize_rows(range_filtered_df) == [
            (key,) for key in range(70, 7001, 10)
        ]
        assert prune(large_df, keys_df.limit(0), "key").isEmpty()


def test_surrogate_keys_are_contiguous_ordered_and_independent_of_partitioning(
    skewed, fixed_partitions
):
    df = skewed.select("key", "day")
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.orderBy("key", "day")) + 2**40
    )
    for input_df in (df, df.repartition(23)):
        assert_same_rows(
            assign_surrogate_keys(input_df, "n", ["key", "day"], after=2**40),
            expected_df,
        )


def test_surrogate_key_assignment_spreads_identical_rows_across_tasks(
    spark, fixed_partitions
):
    duplicates_df = spark.range(N_ROWS, numPartitions=16).select(
        (F.col("id") * 0).alias("same")
    )
    assert (
        max_task_row_fraction(assign_surrogate_keys(duplicates_df, "n", ["same"])) < 0.3
    )


def test_connected_components_match_reference_implementation(spark):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1_000, node) for node in range(1_000, 1_200)]
    sparse = [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(180)
    ]
    edges = chain + star + star + sparse + [(-7, -7)]

    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    expected = sorted(map(sorted, set(component_by_node.values())))
    assert sorted(sorted(nodes) for _, nodes in components) == expected


def test_running_maximum_matches_window_function(skewed, either_plan):
    actual_df = running_maximum(skewed, ["key"], ["day", "id"], most=F.col("value"))
    window = Window.partitionBy("key").orderBy("day", "id")
    assert_same_rows(actual_df, skewed.withColumn("most", F.max("value").over(window)))


def test_unique_ids_are_nearly_dense_and_do_not_depend_on_row_order(
    skewed, either_plan
):
    baseline_df, repartitioned_df = (
        assign_unique_ids(df, "n", "id", 50) for df in (skewed, skewed.repartition(5))
    )
    assert "rangepartitioning" not in physical_plan(baseline_df)
    assert_same_rows(baseline_df, repartitioned_df)
    ids = {n for (n,) in normalize_rows(baseline_df, "n")}
    assert len(ids) == N_ROWS and min(ids) == 51 and max(ids) < 1.1 * N_ROWS


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:/shared"})
        )
        == "hdfs:/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


@pytest.mark.parametrize("keys", [["id"], ["key", "day"]])
def test_bloom_filter_split_preserves_rows_with_few_false_positives(skewed, keys):
    keys_df = skewed.filter("id % 50 = 0").select(
        *(F.col(key).cast("int") for key in keys)
    )
    target_keys = set(normalize_rows(keys_df))
    candidates_df, unmatched_df = split_by_bloom_filter(skewed, keys_df, keys)
    assert_same_rows(candidates_df.union(unmatched_df), skewed)
    assert target_keys.isdisjoint(normalize_rows(unmatched_df, *keys))
    assert (
        sum(key not in target_keys for key in normalize_rows(candidates_df, *keys))
        < N_ROWS / 50
    )
