"""Raw data profiling to detect schema drift and data quality issues before they break a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    map_entries,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from placegraph import schemas
from placegraph.functions.json_values import Json
from placegraph.operators.batches import JSON_FEEDS, is_http_success, with_feed_records
from placegraph.operators.relational import repartition_small_scan

_OBJECT_TYPE = "map<string, variant>"

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def profile_feed_fields(payloads: DataFrame) -> DataFrame:
    """Count the records and towns for each combination of feed, field and JSON type.

    Fields are a record's top-level keys and keys nested one level deep, written as parent.child.
    """

    def encode_field(value: Column, *path: Column) -> Column:
        return concat_ws(":", Json(value).type_name(), concat_ws(".", *path))

    def encode_with_children(parent: Column) -> Column:
        children = transform(
            coalesce(map_entries(parent["value"].try_cast(_OBJECT_TYPE)), array()),
            lambda child: encode_field(child["value"], parent["key"], child["key"]),
        )
        return array_append(children, encode_field(parent["value"], parent["key"]))

    fields = array_distinct(
        flatten(transform(map_entries("record"), encode_with_children))
    )
    responses = repartition_small_scan(
        payloads.filter(col("feed").isin(*JSON_FEEDS) & is_http_success())
    )
    parts = split("sighting", ":", 2)
    return (
        with_feed_records(responses, _OBJECT_TYPE)
        .select("feed", "town_id", explode("records").alias("record"))
        .select("feed", "town_id", explode(fields).alias("sighting"))
        .groupBy("feed", "sighting", "town_id")
        .count()
        .groupBy("feed", parts[1].alias("field"), parts[0].alias("json_type"))
        .agg(F.sum("count").alias("occurrences"), count("*").alias("towns"))
    )


def profile_text_fields(bronze: DataFrame, dataset: str) -> DataFrame:
    """Profile string columns per date: nulls, blanks, max length and approximate distinct count."""

    def profile_column(name: str) -> Column:
        value = col(name)
        # HLL sketches ignore empty strings, so hash the values first.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
        return struct(
            lit(name).alias("field"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(trim(value) == "").alias("blank_count"),
            F.max(length(value)).alias("max_length"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    string_cols = [
        name
        for name, data_type in schemas.RAW[dataset].items()
        if data_type == "string"
    ]
    return (
        bronze.groupBy("snapshot_date")
        .agg(array(*map(profile_column, string_cols)).alias("profiles"))
        .select(lit(dataset).alias("dataset"), "snapshot_date", inline("profiles"))
    )
