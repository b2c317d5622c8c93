"""Join and ranking operators return correct results and stay balanced under key skew."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, when

from millrace.operators.joins import balanced_join, repeated_join
from millrace.operators.ranking import latest_per_key, top_per_group, with_dense_ids
from tests.support import largest_task_share, get_physical_plan, collect_rows, settings


@pytest.fixture
def unmerged_tasks(spark):
    """Disable AQE partition coalescing so small shuffle partitions behave like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    """Skewed data: a third of the rows are duplicates with key 0, and a third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 0).when(bucket == 1, col("id") % 500)
    payload = when(bucket != 0, col("id"))
    return spark.range(30_000, numPartitions=32).select(
        key.alias("key"), payload.alias("payload")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_standard_join(table, skewed, no_broadcast, how):
    right = table(
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (-1, "e")], "key bigint, tag string"
    )
    joined = balanced_join(skewed, right, ["key"], how)
    assert collect_rows(joined) == collect_rows(skewed.join(right, "key", how))


def test_balanced_join_distributes_hot_and_null_keys(
    spark, skewed, no_broadcast, unmerged_tasks
):
    right = spark.range(500).select(col("id").alias("key"), col("id").alias("tag"))
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert largest_task_share(skewed.join(right, "key", "left")) > 0.33
        assert largest_task_share(balanced_join(skewed, right, ["key"], "left")) < 0.1


def test_precomputed_counts_distribute_hot_key(skewed, no_broadcast, unmerged_tasks):
    non_null_df = skewed.filter("key IS NOT NULL")
    with settings(skewed.sparkSession, {"spark.sql.shuffle.partitions": "64"}):
        joined = balanced_join(
            non_null_df, non_null_df.groupBy("key").count(), ["key"], counted_in="count"
        )
        assert joined.count() == 20_000 and largest_task_share(joined) < 0.15


def test_balanced_join_broadcasts_small_side_without_shuffle(table, skewed):
    plan = get_physical_plan(
        balanced_join(skewed, table([(0,)], "key bigint"), ["key"])
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_balanced_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="unmatched"):
        balanced_join(skewed, skewed, ["key"], "full")


def test_repeated_join_reuses_and_releases_cache(spark, table, skewed, no_broadcast):
    with repeated_join(skewed, ["key"]) as join:
        for tag in "ab":
            right = table([(0, tag), (1, tag)], "key bigint, tag string")
            assert collect_rows(join(right)) == collect_rows(skewed.join(right, "key"))
        assert "InMemoryTableScan" in get_physical_plan(join(right))
    assert "InMemoryTableScan" not in get_physical_plan(join(right))


def test_latest_per_key_returns_entire_latest_row(table):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 0, None),
        ("a", 2, -1, "tie"),
        (None, 1, 1, "only"),
    ]
    versions = table(rows, "key string, major int, minor int, note string")
    latest = latest_per_key(versions, ["key"], ["major", "minor"])
    assert set(collect_rows(latest)) == {rows[1], rows[3]}


def test_top_per_group_limits_rows_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], [desc("payload")], 2)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert collect_rows(top_df.filter("key IS NULL")) == [
        (None, 29_996, 2),
        (None, 29_999, 1),
    ]


@given(st.sets(st.text(st.characters(codec="utf-8"), max_size=4), min_size=20))
def test_dense_ids_follow_code_point_order_across_partitions(spark, table, names):
    df = table([(name,) for name in names], "name string")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = with_dense_ids(df, "id", ["name"], first=5)
    assert sorted(collect_rows(indexed_df)) == list(enumerate(sorted(names), 5))
