"""Shuffle large numbers of small records by packing those with the same destination into one row.

Spark's per-row overhead far exceeds the cost of a word or hash. Each task therefore sorts its
records by destination `group` and emits one row per group, with one binary value per field and its
own id as `origin`. Spark shuffles the rows, and `map_groups` passes each group to a function that
may pack results for other groups. Groups read records in origin order, so responses sent one per
record arrive in request order and need no join keys.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from placegraph.llm.arrays import binary_column, to_byte_buffers, run_offsets
from placegraph.llm.corpus import split_batches
from placegraph.operators.relational import union_all
from placegraph.workspace import stage_with_metrics

PACKED_SCHEMA = "kind string, group long, origin long, fields array<binary>"

# Block ids reserve enough low bits to address a terabyte of text per partition.
_PARTITION_SHIFT = 40


class RecordType(NamedTuple):
    """Schema of a packed record: its `kind` tag and the NumPy dtypes of its fields."""

    kind: str
    types: tuple[str, ...]

    def pack(
        self, origin: int, groups: np.ndarray | int, *fields: np.ndarray
    ) -> pa.RecordBatch:
        """Pack records into one row per group. `groups` must be sorted ids or a single id."""
        if np.isscalar(groups):
            offsets, groups = np.array([0, len(fields[0])]), np.array([groups])
        else:
            offsets = run_offsets(groups)
            groups = groups[offsets[:-1]]
        typed_fields = (
            np.asarray(field, dtype)
            for field, dtype in zip(fields, self.types, strict=True)
        )
        packed_fields = pa.concat_arrays(
            [binary_column(field, offsets) for field in typed_fields]
        )
        row_major_indices = (
            np.arange(len(packed_fields)).reshape(len(fields), len(groups)).T.ravel()
        )
        row_offsets = np.arange(len(groups) + 1, dtype=np.int32) * len(fields)
        return pa.record_batch(
            {
                "kind": pa.repeat(self.kind, len(groups)),
                "group": groups.astype(np.int64),
                "origin": np.full(len(groups), origin, np.int64),
                "fields": pa.ListArray.from_arrays(
                    row_offsets, packed_fields.take(row_major_indices)
                ),
            }
        )

    def read(self, rows: pa.Table) -> list[np.ndarray]:
        """Unpack a group's records of this type into one array per field."""
        packed_fields = self._own(rows)["fields"]
        return [
            to_byte_buffers(pc.list_element(packed_fields, index))[0].view(dtype)
            for index, dtype in enumerate(self.types)
        ]

    def origins(self, rows: pa.Table) -> np.ndarray:
        """Return the origin id of each record, in the same order as `read`."""
        matching_rows = self._own(rows)
        byte_lengths = pc.binary_length(
            pc.list_element(matching_rows["fields"], 0)
        ).to_numpy()
        return np.repeat(
            matching_rows["origin"].to_numpy(),
            byte_lengths // np.dtype(self.types[0]).itemsize,
        )

    def of(self, packed_df: DataFrame) -> DataFrame:
        return packed_df.filter(col("kind") == self.kind)

    def _own(self, rows: pa.Table) -> pa.Table:
        return rows.filter(pc.equal(rows["kind"], self.kind)).sort_by("origin")


class SumMetric(NamedTuple):
    """An integer metric emitted by each group and summed by Spark."""

    name: str

    def pack(self, origin: int, value: int) -> pa.RecordBatch:
        digits = np.frombuffer(str(int(value)).encode(), np.uint8)
        return RecordType(self.name, ("u1",)).pack(origin, origin, digits)

    def sum(self) -> Column:
        value = col("fields")[0].cast("string").cast("long")
        return zeroifnull(F.sum(when(col("kind") == self.name, value)))


_BLOCK = RecordType("block", ("u1",))
_BLOCK_BYTES = SumMetric("block_bytes")


def map_groups(
    packed_dfs: Iterable[DataFrame],
    func: Callable[[int, pa.Table], Iterable[pa.RecordBatch]],
    schema: str = PACKED_SCHEMA,
) -> DataFrame:
    """Call `func` with the id and packed rows of each group."""

    def process_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(func(key[0].as_py(), rows)))

    return union_all(packed_dfs).groupBy("group").applyInArrow(process_group, schema)


def map_blocks(
    blocks: DataFrame, func: Callable[[int, pa.Table], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Apply `func` like `map_groups`, but without a shuffle since each block is a single row."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["group"].to_pylist()):
                yield from func(
                    block_id, pa.Table.from_batches([batch.slice(row_index, 1)])
                )

    return blocks.mapInArrow(process_partition, PACKED_SCHEMA)


def route_to_origin(packed_df: DataFrame) -> DataFrame:
    """Swap `group` and `origin` to route rows back to the groups that sent them."""
    swapped = col("origin").alias("group"), col("group").alias("origin")
    return packed_df.select("kind", *swapped, "fields")


def stage_blocks(documents: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Stage documents as compressed blocks, one per group; also return their uncompressed byte size.

    Materializing the blocks keeps their ids stable across later retries. Ids follow row order and
    advance by each block's size in bytes, so a block id plus an offset into its texts gives a
    globally ordered position in the corpus.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for block in _rebatch(batches, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as stream:
                stream.write_batch(block)
            yield _BLOCK.pack(
                block_id, block_id, np.frombuffer(sink.getvalue(), np.uint8)
            )
            yield _BLOCK_BYTES.pack(block_id, block.nbytes)
            block_id += block.nbytes

    blocks, metrics = stage_with_metrics(
        documents.mapInArrow(serialize_blocks, PACKED_SCHEMA), size=_BLOCK_BYTES.sum()
    )
    return _BLOCK.of(blocks), metrics["size"]


def read_block(rows: pa.Table) -> pa.RecordBatch:
    """Deserialize a block's documents from the packed rows of its group."""
    [payload] = _BLOCK.read(rows)
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(pa.py_buffer(payload), options=options).read_next_batch()


def _rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for chunk in split_batches(batches, target_bytes // 8):
        pending.append(chunk)
        if sum(batch.nbytes for batch in pending) >= target_bytes:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)
