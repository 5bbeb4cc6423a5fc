"""Test code paths for large or skewed data by forcing them on small datasets."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from placegraph.functions import clock
from placegraph.operators import relational, stations
from placegraph.plans.festival import FestivalData
from placegraph.session import overridden
from tests.support.session import executed_plan
from tests.support.tables import assert_same_rows, values

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return spark.range(30_000, numPartitions=8).withColumn("key", key)


def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(spark, lopsided):
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()
    with overridden(spark, SKEW_JOIN_CONF):
        baseline_df = lopsided.join(lookup_df, "key", "left")
        joined_df = relational.lookup_join(lopsided, lookup_df, ["key"], "left")
        assert "skew=true" not in executed_plan(baseline_df)
        assert "skew=true" in executed_plan(joined_df)
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").agg(F.sum("id"), F.sum("count"))
        )
        assert_same_rows(joined_df, baseline_df)


def test_scan_is_repartitioned_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    for num_partitions, expected in (
        (1, parallelism),
        (parallelism + 3, parallelism + 3),
    ):
        df = relational.repartition_small_scan(
            spark.range(100, numPartitions=num_partitions)
        )
        assert (df.rdd.getNumPartitions(), df.count()) == (expected, 100)


def test_salted_join_salts_every_hot_key(spark):
    right_df = spark.range(240_000).withColumn("key", col("id") % 120_000)
    joined_df = relational.salted_join(
        spark.range(120_000).toDF("key"), right_df, ["key"], 1
    )
    assert joined_df.count() == 240_000
    assert not re.search(
        "TakeOrdered|Limit", executed_plan(joined_df.groupBy().count())
    )


def test_lookup_join_accepts_mixed_int_and_bigint_keys(spark):
    int_keys_df = spark.range(3).select(col("id").cast("int"))
    assert relational.lookup_join(spark.range(5), int_keys_df, ["id"]).count() == 3


def test_top_n_per_key_applies_partial_limit_before_shuffle(lopsided):
    top_df = relational.top_n_per_key(lopsided, ["key"], ["id"], 2)
    assert re.search(r"WindowGroupLimit .*Partial", executed_plan(top_df))
    assert values(top_df.filter("key = 0"), "rank", "id") == [(1, 0), (2, 3)]


def test_running_totals_continue_across_range_partitions(spark):
    numbers_df = spark.range(400).withColumn("key", when(col("id") % 4 == 0, "few"))
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = relational.with_running_totals(
            numbers_df, ["key"], [desc("id")], {"sum": col("id")}
        )
    expected = {}
    for is_small_group in (True, False):
        ids = [n for n in reversed(range(400)) if (n % 4 == 0) == is_small_group]
        expected |= zip(ids, accumulate(ids))
    assert dict(values(totals_df, "id", "sum")) == expected


@pytest.mark.parametrize("block", [clock.MINUTE, 5 * clock.HOUR, 400 * clock.DAY])
def test_outages_are_independent_of_block_length(spark, data_dir, database, block):
    readings_df = stations.deduplicate_valid_polls(
        FestivalData(spark, data_dir).inputs.read("station_polls")
    )
    assert_same_rows(
        stations.detect_outages(readings_df, block), database.table("station_outages")
    )
