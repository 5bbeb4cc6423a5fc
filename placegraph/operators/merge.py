"""Operators that merge a batch into a stored table by key.

`replace_rows`, `patch_rows` and `insert_distinct_rows` never delete rows. They return the full
merged table with an `outcome` per row: inserted, modified or unchanged for keys in the batch, and
null otherwise. All three are idempotent. `filter_newer_rows`, `merge_aggregates` and
`compute_changeset` return only the rows to write, for incrementally updated tables.

Keys must be non-null and, unless documented otherwise, unique within each input.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from placegraph.operators.relational import SortOrder, first_per_key


def replace_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the batch, including its nulls. Columns missing from the batch are preserved."""
    return _merge(stored, batch, keys, lambda new, old: new)


def patch_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the batch, keeping the stored value wherever the batch value is null."""
    return _merge(stored, batch, keys, coalesce)


def insert_distinct_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert rows, deduplicating on all columns. `times_given` counts occurrences in the batch."""
    combined = stored.withColumn("_stored", lit(True)).unionByName(
        batch.withColumn("_stored", lit(False))
    )
    outcome = when(~bool_or("_stored"), "inserted").when(
        ~bool_and("_stored"), "unchanged"
    )
    batch_count = count_if(~col("_stored")).alias("times_given")
    return combined.groupBy(*stored.columns).agg(outcome.alias("outcome"), batch_count)


def _merge(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in stored.columns if name not in keys]
    update_cols = [name for name in value_cols if name in batch.columns]
    old = col("_old")
    new = col("_new")
    merged = col("_merged")
    combined = struct(
        *(
            (combine(new[name], old[name]) if name in update_cols else old[name]).alias(
                name
            )
            for name in value_cols
        )
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(merged != old, "modified")
        .when(new.isNotNull(), "unchanged")
    )
    return (
        stored.select(*keys, struct(*value_cols).alias("_old"))
        .join(
            batch.select(*keys, struct(*update_cols).alias("_new")), list(keys), "full"
        )
        .withColumn("_merged", when(new.isNull(), old).otherwise(combined))
        .select(*keys, "_merged.*", outcome.alias("outcome"))
    )


def is_changed() -> Column:
    """Return a predicate matching rows that the merge inserted or modified."""
    return col("outcome").isin("inserted", "modified")


def compact_patches(
    patches: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Compact patches to one per key, taking each column's last non-null value by `order_by`."""
    sort_key = struct(*order_by)
    return patches.groupBy(*keys).agg(
        *(
            max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
            for name in value_cols
        )
    )


def filter_newer_rows(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first batch row per key by `order_by`, unless the stored row ties or precedes it.

    Late-arriving data never overwrites a newer row.
    """
    latest = first_per_key(batch.select(*stored.columns), keys, order_by)
    matched = stored.join(latest, list(keys), "left_semi").withColumn(
        "_arrived", lit(False)
    )
    candidates = matched.unionByName(latest.withColumn("_arrived", lit(True)))
    deduplicated = first_per_key(candidates, keys, [*order_by, "_arrived"])
    return deduplicated.filter("_arrived").drop("_arrived")


def merge_aggregates(
    stored: DataFrame,
    partial: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return updated totals for the keys in `partial`, using each column's aggregate function."""
    matched = stored.join(partial, list(keys), "left_semi").select(*keys, *aggregations)
    return (
        matched.unionByName(partial)
        .groupBy(*keys)
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregations.items()))
    )


def compute_changeset(
    stored: DataFrame, desired: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upserts and deletes (flagged `deleted`) that turn `stored` into `desired`."""
    merged = replace_rows(stored, desired, keys).withColumn(
        "deleted", col("outcome").isNull()
    )
    return merged.filter(col("deleted") | is_changed()).drop("outcome")
