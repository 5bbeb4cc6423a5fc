"""DataFrame helpers shared by the readers and writers."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from placegraph import schemas
from placegraph.schemas import Schema
from placegraph.sources.folders import writer_with_success_marker


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, filling any missing from `df` with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_columns else 'NULL'} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    return conform_to_schema(spark.range(0).limit(0).drop("id"), schema)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from a job's summary rows."""
    row_array = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(row_array.cast(schemas.to_array_ddl(schema)))
    )


def write_and_count(df: DataFrame, save: Callable[[DataFrameWriter], None]) -> int:
    """Write `df` using `save` and return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    save(writer_with_success_marker(observed_df))
    return observation.get["rows"]
