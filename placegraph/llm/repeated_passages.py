"""Exact substring deduplication using suffix arrays built column by column.

A single suffix array over the whole corpus cannot be built column-wise in parallel, so the corpus
is first partitioned into collections such that identical text windows are always co-located:

1. Each window selects an anchor, a shorter substring, based only on its content. Consecutive
   windows with the same anchor form a fragment.
2. A fragment with a unique anchor cannot contain a duplicate. The others are candidates.
3. Identical candidates are deduplicated to the earliest before the shuffle, however many copies
   there are, then partitioned by anchor into collections of bounded size.
4. `bwt.build_index` sorts each collection's suffixes. Adjacent suffixes whose common prefix covers
   a whole window are identical windows, and the earliest is the first occurrence. Sorting is
   quadratic in string length, so anchors are replaced with short codes, and fragments that share
   their anchor with no other are skipped.
5. Every candidate window that is not a first occurrence is removed.

Hashes are used only for partitioning. Removal is decided by comparing bytes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from placegraph.llm.arrays import (
    HASH_MULTIPLIER,
    binary_column,
    to_byte_buffers,
    uint64_windows,
    run_offsets,
    stable_argsort,
    list_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    struct_column,
    true_runs,
)
from placegraph.llm.bwt import MAX_LCP, build_index, pass_files
from placegraph.llm.corpus import (
    SPANS_TYPE,
    doc_id,
    eager_shuffle_cleanup,
    sanitized_text,
)
from placegraph.llm.packed import (
    PACKED_SCHEMA,
    RecordType,
    map_blocks,
    map_groups,
    read_block,
    stage_blocks,
)
from placegraph.workspace import (
    release_staged,
    releases_stages,
    new_scratch_path,
    stage,
    stage_with_count,
)

_ANCHORS = RecordType(
    "anchors", ("u8", "u4", "u1", "?")
)  # anchor, start, window count, is candidate
_CANDIDATES = RecordType("suspects", ("u8", "u4", "u1"))  # anchor, start, window count
_FIRST_OCCURRENCES = RecordType(
    "originals", ("u4", "u4")
)  # start and exclusive end of a run of windows

_MIN_WINDOW = 8
# An encoded anchor is a marker byte that never occurs in UTF-8, then an id in three 7-bit digits.
_ANCHOR_MARK = 0xFE
_CODE_BYTES = 4
_WINDOWS_PER_SLICE = 1 << 15
_FRAGMENTS_PER_BATCH = 1 << 13


@releases_stages
def remove_repeats(
    documents: DataFrame,
    window: int = 100,
    collection_size: int = 8192,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also starts at an earlier position.

    Earlier means in a document with a smaller `doc_id`, or at a lower offset in the same document.
    Substrings never cross documents, may overlap, and are compared on the original input. Null ids
    sort last. Rows with the same id are ordered by a hash of their text, so one of two identical
    rows keeps the text. Nothing is removed from text that is null or shorter than the window.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans as UTF-8 byte offsets, and the `kept`
    bytes, which need not end or resume on a character boundary. `collection_size` (in fragments)
    and `block_bytes` control task size and do not affect the result.
    """
    if not _MIN_WINDOW <= window <= MAX_LCP:
        raise ValueError(f"The window must be from {_MIN_WINDOW} to {MAX_LCP} bytes.")
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    texts = documents.select(doc_id(), sanitized_text())
    with eager_shuffle_cleanup(documents):
        blocks, total_bytes = stage_blocks(
            texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            block_bytes,
        )
        buckets = total_bytes // block_bytes + 1
        anchors = map_blocks(blocks, partial(_emit_anchors, window, buckets))
        candidates = stage(map_groups([anchors], _emit_candidates))
        fragments = map_groups(
            [blocks, candidates],
            partial(_extract_fragments, window),
            "anchor long, fragment binary, block long, position long",
        )
        first_occurrences = stage(
            _find_first_occurrences(fragments, window, collection_size)
        )
    return map_groups(
        [blocks, candidates, first_occurrences],
        partial(_remove_repeats, window),
        f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
    )


def _find_first_occurrences(
    fragments: DataFrame, window: int, collection_size: int
) -> DataFrame:
    earliest = F.min("block").alias("block"), F.min("position").alias("position")
    # Fragments overlap and compress well in text order. Staging them frees the blocks' shuffle.
    fragments = stage(fragments)
    distinct, count = stage_with_count(
        fragments.groupBy("anchor", "fragment").agg(*earliest)
    )
    release_staged(fragments)
    hot_anchors = stage(
        distinct.groupBy("anchor").count().filter(col("count") > collection_size)
    )
    scratch_dir = new_scratch_path(fragments.sparkSession, "columns")

    def deduplicate_collection(collection: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_earliest_windows(collection, window, scratch_dir)]
        )

    collection_results = (
        distinct.join(hot_anchors, "anchor", "left_anti")
        .groupBy(pmod("anchor", lit(max(1, math.ceil(count / collection_size)))))
        .applyInArrow(deduplicate_collection, PACKED_SCHEMA)
    )
    # Boilerplate can give one anchor more distinct fragments than a collection holds. To avoid skew,
    # explode those into single windows, which distribute evenly, and keep each first occurrence.
    shift = explode(sequence(lit(0), length("fragment") - window)).alias("shift")
    hot_windows = (
        distinct.join(hot_anchors, "anchor", "left_semi")
        .select("*", shift)
        .withColumn("position", col("position") + col("shift"))
        .groupBy(substring("fragment", col("shift") + 1, lit(window)))
        .agg(*earliest)
        .select("block", "position")
    )

    def pack_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pack_first_occurrences(
                batch["block"].to_numpy(), batch["position"].to_numpy()
            )

    return collection_results.unionByName(
        hot_windows.mapInArrow(pack_windows, PACKED_SCHEMA)
    )


def _anchor_bytes(window: int) -> int:
    return max(_MIN_WINDOW, window // 2)


def _split_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor offset, first window offset and window count of each fragment.

    A window's anchor starts at its minimizer: the leftmost position with the lowest 8-byte hash.
    """
    n_positions = window - _anchor_bytes(window) + 1
    chunks = uint64_windows(data)
    position_mask = np.uint64(2 * _WINDOWS_PER_SLICE - 1)
    positions = np.arange(position_mask, dtype=np.uint64)
    anchor_offsets = np.zeros(len(data) + 1, np.uint8)
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_SLICE):
        keys = (
            chunks[start : start + _WINDOWS_PER_SLICE + n_positions - 1]
            * HASH_MULTIPLIER
        )
        keys = keys & ~position_mask | positions[: len(keys)]
        covered = 1
        while covered < n_positions:
            step = min(covered, n_positions - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        anchor_offsets[start : start + len(keys)] = keys - positions[: len(keys)]

    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.concatenate(
        [[True], anchor_offsets[1:] + 1 != anchor_offsets[:-1]]
    )
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    in_bounds = (
        boundaries[:-1]
        < window_ends[np.searchsorted(offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][in_bounds]
    return starts + anchor_offsets[starts], starts, np.diff(boundaries)[in_bounds]


def _hash_anchors(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    chunks = uint64_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, size - 8, 8), size - 8):
        hashes = mix64(hashes + chunks[starts + offset])
    return hashes


def _emit_anchors(
    window: int, buckets: int, block: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Route one representative fragment per anchor to that anchor's bucket.

    The block's other fragments with that anchor are already known candidates and can go to any
    bucket. This limits skew: a hot anchor adds only one record per block to its own bucket.
    """
    data, offsets = to_byte_buffers(read_block(rows)["text"])
    anchor_starts, starts, window_counts = _split_fragments(data, offsets, window)
    anchors = _hash_anchors(data, anchor_starts, _anchor_bytes(window))
    distinct, inverse, counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    representatives = np.empty(len(distinct), np.int64)
    representatives[inverse] = np.arange(len(anchors))
    bucket_ids = mix64((block + starts).astype(np.uint64))
    bucket_ids[representatives] = distinct
    bucket_ids %= np.uint64(buckets)
    order = stable_argsort(bucket_ids)
    fields = anchors, starts, window_counts, counts[inverse] > 1
    yield _ANCHORS.pack(block, bucket_ids[order], *(field[order] for field in fields))


def _emit_candidates(bucket: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    anchors, starts, window_counts, is_known_candidate = _ANCHORS.read(rows)
    _, inverse, counts = np.unique(anchors, return_inverse=True, return_counts=True)
    mask = is_known_candidate | (counts[inverse] > 1)
    blocks = _ANCHORS.origins(rows)[mask]
    yield _CANDIDATES.pack(
        bucket, blocks, anchors[mask], starts[mask], window_counts[mask]
    )


def _extract_fragments(
    window: int, block: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of a block's candidate fragments, keeping the first copy in each batch."""
    data, _ = to_byte_buffers(read_block(rows)["text"])
    max_length_slices = sliding_window_view(np.pad(data, (0, 2 * window)), 2 * window)
    anchors, starts, window_counts = _CANDIDATES.read(rows)
    for batch in np.array_split(
        np.argsort(starts), len(starts) // _FRAGMENTS_PER_BATCH + 1
    ):
        batch_starts = starts[batch].astype(np.int64)
        lengths = window_counts[batch].astype(np.int64) + window - 1
        fragment_bytes = max_length_slices[batch_starts][
            np.arange(2 * window) < lengths[:, None]
        ]
        fragments = binary_column(fragment_bytes, lengths_to_offsets(lengths))
        _, first_idx = np.unique(
            fragments.dictionary_encode().indices.to_numpy(), return_index=True
        )
        yield pa.record_batch(
            {
                "anchor": anchors[batch][first_idx].view(np.int64),
                "fragment": fragments.take(first_idx),
                "block": np.full(len(first_idx), block),
                "position": block + batch_starts[first_idx],
            }
        )


def _earliest_windows(
    collection: pa.Table, window: int, scratch_dir: str
) -> pa.RecordBatch:
    data, offsets = to_byte_buffers(collection["fragment"])
    window_counts = np.diff(offsets) - window + 1
    positions = concat_ranges(collection["position"].to_numpy(), window_counts)
    shares_anchor, strings, string_offsets = _encode_anchors(data, offsets, window)
    with pass_files(scratch_dir) as files:
        index = build_index(strings, string_offsets, files)

    encoded_window = window - _anchor_bytes(window) + _CODE_BYTES
    rows = np.flatnonzero(index.lengths >= encoded_window)
    last_windows = np.cumsum(window_counts)[shares_anchor] - 1
    suffix_order = last_windows[index.strings[rows]] - (
        index.lengths[rows] - encoded_window
    )
    is_group_start = index.lcp[rows] < encoded_window
    earliest = np.minimum.reduceat(
        positions[suffix_order], np.flatnonzero(is_group_start)
    )
    is_first = np.ones(len(positions), bool)
    is_first[suffix_order] = (
        positions[suffix_order] == earliest[np.cumsum(is_group_start) - 1]
    )
    blocks = np.repeat(collection["block"].to_numpy(), window_counts)
    return _pack_first_occurrences(blocks[is_first], positions[is_first])


def _encode_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return a mask of the fragments that share an anchor, and their encoded bytes and offsets.

    Each anchor is replaced with a short code. Every window contains its whole anchor, so two
    windows are equal if and only if their encoded forms are.
    """
    size = _anchor_bytes(window)
    positions = _split_fragments(data, offsets, window)[0][:, None] + np.arange(size)
    anchors = binary_column(data[positions].ravel(), np.arange(len(offsets)) * size)
    anchor_ids = anchors.dictionary_encode().indices.to_numpy()
    shares_anchor = np.bincount(anchor_ids)[anchor_ids] > 1

    encoded = data.copy()
    keep_mask = np.repeat(shares_anchor, np.diff(offsets))
    encoded[positions[:, 0]] = _ANCHOR_MARK
    encoded[positions[:, 1:_CODE_BYTES]] = anchor_ids[:, None] >> [14, 7, 0] & 0x7F
    keep_mask[positions[:, _CODE_BYTES:]] = False
    return (
        shares_anchor,
        encoded[keep_mask],
        lengths_to_offsets(np.diff(offsets)[shares_anchor] - size + _CODE_BYTES),
    )


def _pack_first_occurrences(
    blocks: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    """Pack first-occurrence windows as runs of consecutive positions, keyed by block."""
    blocks = np.sort(blocks)
    positions = np.sort(positions)
    runs = run_offsets(positions - np.arange(len(positions)))
    starts = (positions - blocks)[runs[:-1]]
    return _FIRST_OCCURRENCES.pack(0, blocks[runs[:-1]], starts, starts + np.diff(runs))


def _remove_repeats(
    window: int, block: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    documents = read_block(rows)
    data, offsets = to_byte_buffers(documents["text"])
    _, candidate_starts, window_counts = _CANDIDATES.read(rows)
    is_duplicate = _coverage_mask(
        len(data), candidate_starts, candidate_starts + window_counts
    )
    is_duplicate &= ~_coverage_mask(len(data), *_FIRST_OCCURRENCES.read(rows))

    starts, ends = true_runs(is_duplicate)
    ends += window - 1
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    doc_idx = doc_idx[is_boundary[:-1]]

    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    spans = struct_column(start=starts - offsets[doc_idx], end=ends - offsets[doc_idx])
    remaining_bytes = data[~_coverage_mask(len(data), starts, ends)]
    yield pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": list_column(doc_idx, len(documents), spans),
            "kept": binary_column(remaining_bytes, offsets - removed_before),
        }
    )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by the ranges, which must not overlap."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
