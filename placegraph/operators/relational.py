"""Relational operators that stay parallel under data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from placegraph.workspace import stage, stage_with_count

SortOrder = Sequence[Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based `rank`.

    Spark applies the limit before the shuffle as well as after it (a partial WindowGroupLimit),
    so each task shuffles at most `n` rows per key, regardless of its input size.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key, deduplicating within each task before the shuffle."""
    return top_n_per_key(df, keys, order_by, 1).drop("rank")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` table with few rows per key, allowing AQE to split skewed keys.

    Adaptive query execution (AQE) splits a skewed partition only if the join has its own shuffles.
    It silently skips the optimisation when an input is already partitioned by the join key, as any
    deduplicated or aggregated table is, or when the next step groups by that key. Adding a hash of
    the key to the join condition prevents both cases.
    """
    key_types = {key: df.schema[key].dataType for key in keys}
    key_hash = xxhash64(*(col(key).cast(key_types[key]) for key in keys))
    join_keys = ["_key_hash", *keys]
    if isinstance(key_types[keys[0]], IntegralType):
        # Integers sort as fast as their hash, so keep one bit; all 8 bytes would bloat the shuffle.
        key_hash = key_hash.bitwiseAND(1)
        join_keys = [*keys, "_key_hash"]
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup.withColumn("_key_hash", key_hash), join_keys, how)
        .drop("_key_hash")
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Perform a many-to-many inner join, salting the skewed keys of `right`.

    AQE detects skew by input size, so it misses keys with little input but a large join fan-out.
    Each skewed key is split into salt buckets, and its left rows are replicated to every bucket.
    """
    key_hash = xxhash64(*keys).alias("_key_hash")
    skewed_keys, num_skewed_keys = stage_with_count(
        right.groupBy(key_hash)
        .agg(ceil(count("*") / rows_per_bucket).alias("_slices"))
        .filter(col("_slices") > 1)
    )
    if not num_skewed_keys:
        return left.join(right, list(keys))
    num_buckets = coalesce("_slices", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.select("*", key_hash).join(
            skewed_keys, "_key_hash", "left"
        )
        return with_bucket_counts.select(*df.columns, salt.alias("_salt"))

    replicated_left = with_salt(left, explode(sequence(lit(0), num_buckets - 1)))
    salted_right = with_salt(right, pmod(xxhash64(*right.columns), num_buckets))
    return replicated_left.join(salted_right, [*keys, "_salt"]).drop("_salt")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a running total of each amount per key, without sending a whole key to one task.

    Rows are range-partitioned evenly. Running totals are computed within each partition and then
    offset by the totals of the preceding partitions.
    """
    partitioned = stage(
        df.withColumns(dict(amounts))
        .repartitionByRange(*keys, *order_by)
        .withColumns({"_key": struct(*keys), "_range": spark_partition_id()})
    )
    offset_window = (
        Window.partitionBy("_key")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy("_key", "_range").agg(
        struct(
            *(F.sum(F.sum(name)).over(offset_window).alias(name) for name in amounts)
        ).alias("_base")
    )
    running_window = (
        Window.partitionBy("_key", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.sum(name).over(running_window) + zeroifnull(f"_base.{name}")
        for name in amounts
    }
    return (
        partitioned.join(offsets, ["_key", "_range"])
        .withColumns(totals)
        .drop("_key", "_range", "_base")
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    A small file is often one row group, which a single task reads. Larger scans are unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() <= parallelism
    )
    return df.repartition(parallelism) if is_small_scan else df
