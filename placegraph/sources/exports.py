"""JSON and CSV exports that round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json

from placegraph import schemas
from placegraph.schemas import Schema

FORMATS = ("json", "csv")

# Escape quotes by doubling them, as other tools expect, and preserve surrounding whitespace. An
# explicit line separator stops the reader from normalising line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, schema: Schema, path: str, file_format: str) -> None:
    """Export a table to a folder that must not already exist.

    In CSV, nulls are empty fields, empty strings are a pair of quotes, and arrays are JSON strings.
    """
    df = df.select(*schema)
    if _validate_format(file_format) == "json":
        df.write.json(path, ignoreNullFields=False)
    else:
        csv_df = df.withColumns(
            {name: to_json(name) for name in _get_array_columns(schema)}
        )
        csv_df.write.options(**_CSV_OPTIONS).csv(path)


def read_export(
    spark: SparkSession, schema: Schema, path: str, file_format: str
) -> DataFrame:
    """Read a table exported by `write_export`."""
    if _validate_format(file_format) == "json":
        return spark.read.json(path, schemas.to_ddl(schema), mode="FAILFAST")
    csv_schema = {**schema, **dict.fromkeys(_get_array_columns(schema), "string")}
    # By default `""` is also read as null. A null sentinel absent from the data prevents that.
    df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schemas.to_ddl(csv_schema),
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
    )
    return df.withColumns(
        {name: from_json(name, schema[name]) for name in _get_array_columns(schema)}
    )


def _get_array_columns(schema: Schema) -> list[str]:
    return [name for name, data_type in schema.items() if data_type.startswith("array")]


def _validate_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown export format {file_format!r}; choose from {FORMATS}."
        )
    return file_format
