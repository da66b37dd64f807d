"""Test the generic operators against brute-force implementations on random data with a hot key."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan
from tests.made_up import OPEN_END
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.dedup import (
    deduplicate_by_max,
    deduplicate_by_min,
    top_n_per_group,
)
from tillhouse.operators.history import join_as_of, build_scd2_versions
from tillhouse.operators.joins import (
    JoinSpec,
    join_all,
    join_many_to_many,
    skew_safe_join,
)
from tillhouse.operators.numbering import (
    with_consecutive_ids,
    with_offset_ids,
    with_surrogate_ids,
)
from tillhouse.operators.running import (
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
)

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def timestamp_at(minutes: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(minutes=minutes)


def test_deduplicate_sorts_nulls_lowest_and_breaks_ties_on_remaining_columns(spark):
    df = spark.createDataFrame(
        [("a", None, "z"), ("a", 2, "x"), ("a", 2, "y"), (None, 1, "n")],
        "key string, rank int, note string",
    )
    assert set(deduplicate_by_max(df, ["key"], ["rank"]).collect()) == {
        ("a", 2, "y"),
        (None, 1, "n"),
    }
    assert set(deduplicate_by_min(df, ["key"], ["rank"]).collect()) == {
        ("a", None, "z"),
        (None, 1, "n"),
    }


def test_deduplicate_and_top_n_reduce_rows_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert "partial_max" in get_physical_plan(deduplicate_by_max(df, ["key"], ["id"]))
    assert "Partial" in get_physical_plan(top_df)
    assert set(top_df.collect()) == {(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 7 in a third of the rows and a null key in a tenth of the rest."""
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 10 != 1, F.col("id") % 5000
    )
    return spark.range(30_000, numPartitions=8).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, settings, skewed, how):
    settings(NO_BROADCAST)
    lookup_df = spark.range(3000).select(
        (F.col("id") % 2000).cast("int").alias("key"), F.col("id").alias("member")
    )
    salted_df = skew_safe_join(skewed, lookup_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert Counter(salted_df.collect()) == Counter(
        skewed.join(lookup_df, "key", how).collect()
    )


def test_salted_join_supports_null_safe_equality(spark, settings, skewed):
    settings(NO_BROADCAST)
    lookup_df = spark.createDataFrame([(None,), (7,)], "key bigint")
    unmatched_df = join_all(
        skewed, [JoinSpec(lookup_df, ["key"], "left_anti", nulls_equal=True)]
    )
    assert sorted(unmatched_df.collect()) == sorted(skewed.filter("key <> 7").collect())


def test_salting_spreads_hot_key_across_partitions(spark, settings, skewed):
    settings(NO_BROADCAST | {"spark.sql.shuffle.partitions": "32"})
    joined_df = skew_safe_join(skewed, spark.range(5000).toDF("key"), ["key"])
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 0.15 * 30_000


def test_many_to_many_join_spreads_hot_keys_on_both_sides(spark, settings, skewed):
    settings(NO_BROADCAST | {"spark.sql.shuffle.partitions": "32"})
    right_df = skewed.select(
        (F.col("key") + 1).cast("int").alias("key"), F.col("id").alias("other")
    )
    joined_rows = (
        join_many_to_many(skewed, right_df, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:3] for row in joined_rows) == Counter(
        skewed.join(right_df, "key").collect()
    )
    for hot_key in (7, 8):
        partition_sizes = Counter(row.task for row in joined_rows if row.key == hot_key)
        assert max(partition_sizes.values()) < 0.2 * partition_sizes.total()


def test_small_lookup_is_broadcast_without_salting(spark, skewed):
    plan = get_physical_plan(
        skew_safe_join(skewed, spark.range(10).toDF("key"), ["key"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize(
    ("how", "expected"), [("left", [(-5,), (5,)]), ("left_anti", [(-5,)])]
)
def test_small_batch_prefilters_large_table_with_semi_join(spark, how, expected):
    joined_df = skew_safe_join(
        spark.range(-5, 6, 10), spark.range(5_000_000), ["id"], how
    )
    assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
    assert sorted(joined_df.collect()) == expected


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(150_000).select(F.col("id").cast("string").alias("key"))
    first_df, second_df = (
        with_surrogate_ids(df, ["key"], "id", above=41)
        for df in (keys_df, keys_df.repartition(3))
    )
    assert tuple(first_df.agg(F.count_distinct("id"), F.min("id") > 41).first()) == (
        150_000,
        True,
    )
    assert first_df.exceptAll(second_df).isEmpty()
    assert "SinglePartition" not in get_physical_plan(first_df)


def test_offset_ids_avoid_shuffle_and_reject_negative_keys(spark):
    ids_df = with_offset_ids(spark.range(3), ["id"], "surrogate", above=10)
    assert [row.surrogate for row in ids_df.collect()] == [
        11,
        12,
        13,
    ] and "Exchange" not in get_physical_plan(ids_df)
    with pytest.raises(Exception, match="must not be negative"):
        with_offset_ids(spark.range(-2, 0), ["id"], "surrogate", above=10).collect()


def test_consecutive_ids_follow_key_order_across_partitions(spark, settings):
    settings(NO_BROADCAST)
    keys_df = spark.range(5000).select(F.md5(F.col("id").cast("string")).alias("key"))
    numbered_rows = with_consecutive_ids(keys_df, ["key"], "id", above=100).collect()
    assert [row.id for row in sorted(numbered_rows, key=lambda row: row.key)] == list(
        range(101, 5101)
    )


def test_running_aggregates_span_hour_boundaries_and_exclude_ties(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("aaab"),
            timestamp_at(rng.randrange(0, 600, 7)),
            rng.choice([None, *range(50)]),
        )
        for _ in range(200)
    ]
    result = with_running_aggregates(
        spark.createDataFrame(rows, "key string, time timestamp, value int"),
        ["key"],
        "time",
        highest=max_before(F.col("value")),
        lowest=min_after(F.col("value")),
        earlier=count_before(),
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        preceding = [
            value for key, time, value in rows if key == row.key and time < row.time
        ]
        following = [
            value for key, time, value in rows if key == row.key and time > row.time
        ]
        assert row.highest == max(
            (value for value in preceding if value is not None), default=None
        )
        assert row.lowest == min(
            (value for value in following if value is not None), default=None
        )
        assert row.earlier == len(preceding)


def test_scd2_creates_version_for_reverted_value_and_treats_nulls_as_equal(spark):
    rows = [
        ("a", timestamp_at(minutes), pay)
        for minutes, pay in [(0, None), (10, None), (90, 5), (200, 5), (400, None)]
    ]
    observations_df = spark.createDataFrame(
        rows, "key string, observed_ts timestamp, pay int"
    )
    assert sorted(build_scd2_versions(observations_df, ["key"], ["pay"]).collect()) == [
        ("a", timestamp_at(0), timestamp_at(90), False, 1, None),
        ("a", timestamp_at(90), timestamp_at(400), False, 2, 5),
        ("a", timestamp_at(400), OPEN_END, True, 3, None),
    ]


def test_as_of_join_picks_latest_overlapping_version(spark):
    rng = random.Random(2)
    versions = [
        (
            key,
            timestamp_at(start),
            timestamp_at(start + rng.choice([-5, 0, 1, 3, 20, 150, 900])),
            f"{key}{start}",
        )
        for key, count in (("hot", 150), ("calm", 3))
        for start in rng.sample(range(1000), count)
    ]
    events = [
        (
            i,
            rng.choice(["hot", "hot", "calm", "absent"]),
            timestamp_at(rng.randrange(-10, 2000)),
        )
        for i in range(1500)
    ]
    joined_df = join_as_of(
        spark.createDataFrame(events, "no int, key string, time timestamp"),
        spark.createDataFrame(
            versions, "key string, start_dt timestamp, end_dt timestamp, name string"
        ),
        ["key"],
        "time",
        "version",
    )

    def find_expected_version(key: str, time: datetime) -> str | None:
        matches = [
            (start, name)
            for row_key, start, end, name in versions
            if row_key == key and start <= time < end
        ]
        return max(matches)[1] if matches else None

    assert sorted(joined_df.select("no", "version.name").collect()) == [
        (event_id, find_expected_version(key, time)) for event_id, key, time in events
    ]


def test_connected_components_handle_long_chains_hubs_and_loops(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, spoke) for spoke in range(400, 600)),
        *((rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)),
        (950, 950),
    ]
    expected_roots = {node: node for edge in edges for node in edge}
    while any(expected_roots[left] != expected_roots[right] for left, right in edges):
        for left, right in edges:
            expected_roots[left] = expected_roots[right] = min(
                expected_roots[left], expected_roots[right]
            )
    roots = find_connected_components(
        spark.createDataFrame(edges, "node int, root int")
    ).collect()
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )
