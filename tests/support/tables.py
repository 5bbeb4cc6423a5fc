"""Helpers for writing input tables and collecting tables and results as lists of dicts."""

import math
import os
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from placegraph import schemas
from placegraph.plans import sql

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "map<string, string>": pa.map_(pa.string(), pa.string()),
    "struct<lat: double, lon: double>": pa.struct(
        {"lat": pa.float64(), "lon": pa.float64()}
    ),
}


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(schema: schemas.Schema, records: list[dict]) -> pa.Table:
    """Build an Arrow table from records, filling missing fields with null."""
    fields = {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_dataframe(
    spark: SparkSession, schema: schemas.Schema, records: list[dict | tuple]
) -> DataFrame:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema, row)) for row in records
    ]
    return spark.createDataFrame(create_arrow_table(schema, row_dicts))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, records in tables.items():
        pq.write_table(
            create_arrow_table(schemas.INPUTS[name], records),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def rows(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect rows as dicts, converting timestamps to naive UTC datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = table.to_pylist()
    return [
        {name: _normalise_value(value) for name, value in row.items()} for row in table
    ]


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def values(table: DataFrame | list[dict], *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted(
        (tuple(row[name] for name in columns) for row in rows(table)), key=repr
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""

    def sort_rows(table):
        return sorted(rows(table), key=_sort_key)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = actual_row.keys() == expected_row.keys() and all(
            _is_close(actual_row[n], expected_row[n]) for n in expected_row
        )
        assert (
            matches
        ), f"found {actual_row}\nwanted {expected_row}\nof {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple:
    cells = [row[name] for name in sorted(row)]
    non_floats = [repr(cell) for cell in cells if not isinstance(cell, float)]
    return non_floats, [f"{cell:.4f}" for cell in cells if isinstance(cell, float)]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


class DuckDBDatabase:
    """DuckDB connection with a view for each Parquet input table in a directory."""

    def __init__(self, data_dir: str) -> None:
        self._connection = duckdb.connect()
        for name in schemas.INPUTS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                self._connection.read_parquet(str(path)).create_view(name)

    def table(self, name: str) -> pa.Table:
        """Return an input table or the result of one of the library's SQL statements."""
        query = f"FROM {name}" if name in schemas.INPUTS else sql.build_statement(name)
        return self._connection.sql(query).to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        return rows(self.table(name))
