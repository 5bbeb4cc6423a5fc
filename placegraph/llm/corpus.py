"""Shared helpers for corpus operators: document column expressions and Arrow batch processing."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    transform,
    unhex,
)

from placegraph.llm.arrays import bounded_slices, lengths_to_offsets
from placegraph.session import overridden

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Small enough that the arrays derived from a batch of text fit in the CPU cache.
_MAX_BATCH_BYTES = 1 << 19


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_digest() -> Column:
    """Return the SHA-256 content hash of the sanitized text."""
    return unhex(sha2(sanitized_text(), 256)).alias("digest")


def row_key() -> Column:
    """Return a join key of id and text digest, to distinguish rows with null or duplicate ids."""
    return struct(doc_id(), text_digest()).alias("row")


def id_fold(num_folds: int) -> Column:
    """Return a deterministic fold number for each `doc_id`, or null if the id is null."""
    return crc32(col("doc_id").cast("string")) % num_folds


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` references it inside array functions."""
    return transform(array(value), lambda x: body(x))[0]


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply an Arrow function to the `text` column in chunks of bounded byte size."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in _slice_by_bytes(texts, _MAX_BATCH_BYTES)]
        )

    return arrow_udf(apply_in_chunks, return_type)(sanitized_text())


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `max_bytes` bytes of `text`."""
    for batch in batches:
        for rows in _slice_by_bytes(batch["text"], max_bytes):
            yield batch[rows]


def _slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), max_bytes
    )


def eager_shuffle_cleanup(df: DataFrame) -> AbstractContextManager:
    """Return a context in which Spark deletes a step's shuffle files once its output is written.

    Spark otherwise keeps them until garbage collection, so a chain of steps would leave
    several copies of the corpus on the executors' disks.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return overridden(df.sparkSession, {config_key: "true"})
