"""Column-wise construction of the Burrows-Wheeler transform (BWT) of a collection of strings.

Implements the method of Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for
next-generation sequencing datasets" (2012). Pass `j` inserts the suffix of length `j` of every
string. It streams the partial BWT and longest common prefix (LCP) array from one file to the next,
keeping only one chunk and a few integers per string in memory.

Strings are UTF-8, which never contains 0xFF. A symbol is a byte plus one, and 0 is the terminator.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow import NativeFile
from pyarrow.fs import FileSystem, SubTreeFileSystem

from placegraph.llm.arrays import lengths_to_offsets

# LCP values are stored in one byte and saturate at this limit.
MAX_LCP = 255

_CHUNK_CELLS = 1 << 17


class SuffixIndex(NamedTuple):
    """All suffixes of a collection in sorted order, starting with each string's empty suffix."""

    bwt: np.ndarray  # Symbol preceding each suffix
    lcp: np.ndarray  # LCP with the previous suffix in sorted order
    strings: np.ndarray  # Index of the source string
    lengths: np.ndarray


class _InsertionBatch(NamedTuple):
    """The entries inserted by one pass, in ascending order of `rows`."""

    rows: np.ndarray
    symbols: np.ndarray
    above: np.ndarray  # LCP with the previous row
    below: np.ndarray  # LCP with the next row


@contextmanager
def pass_files(shared_folder: str) -> Iterator[FileSystem]:
    """Create a per-attempt temporary directory prefixed with `shared_folder`; delete it on exit."""
    fs, prefix = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", shared_folder))
    temp_dir = f"{prefix}-{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        yield SubTreeFileSystem(temp_dir, fs)
    finally:
        fs.delete_dir(temp_dir)


def build_index(
    data: np.ndarray,
    offsets: np.ndarray,
    fs: FileSystem,
    chunk_cells: int = _CHUNK_CELLS,
) -> SuffixIndex:
    """Build the suffix index of the strings concatenated in `data`."""
    num_strings = len(offsets) - 1
    preceding = np.concatenate([[0], data + 1], dtype=np.uint8, casting="unsafe")
    starts, cursors = offsets[:-1], offsets[1:]
    rows = np.arange(num_strings)
    lcp_above = lcp_below = np.zeros(num_strings, np.uint8)
    size = 0
    fs.open_output_stream(f"cells-{size}").close()
    while len(rows):
        symbols = preceding[cursors] * (cursors > starts)
        batch = _InsertionBatch(rows, symbols, lcp_above, lcp_below)
        source_path = f"cells-{size}"
        size = size + len(rows)
        with fs.open_input_stream(source_path) as source:
            with fs.open_output_stream(f"cells-{size}") as sink:
                chunks = _merge_insertions(batch, source, sink, size, chunk_cells)
                symbol_counts, ranks, lcp_above, lcp_below = _compute_ranks_and_lcps(
                    chunks, len(rows)
                )
        fs.delete_file(source_path)

        # LF mapping: prepending a symbol moves a suffix to that symbol's bucket, preserving order.
        symbol_counts[0] = num_strings
        active = np.argsort(symbols, kind="stable")[np.count_nonzero(symbols == 0) :]
        rows = (lengths_to_offsets(symbol_counts)[symbols] + ranks)[active]
        starts = starts[active]
        cursors = cursors[active] - 1
        lcp_above = lcp_above[active]
        lcp_below = lcp_below[active]

    with fs.open_input_stream(f"cells-{size}") as final_file:
        bwt, lcp = _unpack(np.frombuffer(final_file.read(), np.uint16))
    return SuffixIndex(bwt, lcp, *_invert(bwt, num_strings))


def _unpack(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return cells.astype(np.uint8), (cells >> 8).astype(np.uint8)


def _merge_insertions(
    batch: _InsertionBatch,
    source: NativeFile,
    sink: NativeFile,
    size: int,
    chunk_cells: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Merge `batch` with `source` and write the result to `sink`.

    Yields each chunk's symbols and LCP values, plus the chunk positions and batch indices of its
    inserted cells.
    """
    inserted = batch.symbols | batch.above.astype(np.uint16) << 8
    lcp_below = batch.below.astype(np.uint16) << 8
    for start in range(0, size, chunk_cells):
        end = min(start + chunk_cells, size)
        batch_slice = slice(*np.searchsorted(batch.rows, [start, end]))
        positions = batch.rows[batch_slice] - start
        is_existing = np.ones(end - start, bool)
        is_existing[positions] = False
        cells = np.empty(end - start, np.uint16)
        cells[is_existing] = np.frombuffer(
            source.read(2 * (len(cells) - len(positions))), np.uint16
        )
        cells[positions] = inserted[batch_slice]

        predecessors = slice(*np.searchsorted(batch.rows, [start - 1, end - 1]))
        successors = batch.rows[predecessors] + 1 - start
        cells[successors] = cells[successors] & 0xFF | lcp_below[predecessors]
        sink.write(cells)
        yield *_unpack(cells), positions, np.arange(batch_slice.start, batch_slice.stop)


def _compute_ranks_and_lcps(
    chunks: Iterable[tuple[np.ndarray, ...]], batch_size: int
) -> tuple[np.ndarray, ...]:
    """Compute symbol counts, and each inserted cell's rank and LCP values for the next pass.

    The rank is taken among cells with the same symbol. The LCP values come from range minimum
    queries to the nearest such cell above and below. A chunk needs only the last cell of each
    symbol from earlier chunks, so those cells are carried over and prepended to it.
    """
    ranks = np.zeros(batch_size, np.int64)
    lcp_above, lcp_below = np.zeros((2, batch_size), np.uint8)
    rank_offsets = symbol_counts = np.zeros(256, np.int64)
    carry_symbols = carry_lcp = np.zeros(0, np.uint8)
    carry_ids = np.zeros(0, np.int32)
    for symbols, lcp, positions, inserted_ids in chunks:
        symbols = np.concatenate([carry_symbols, symbols])
        lcp = np.concatenate([carry_lcp, lcp, np.zeros(1, np.uint8)])
        ids_by_row = np.full(len(symbols), -1, np.int32)
        ids_by_row[: len(carry_ids)] = carry_ids
        ids_by_row[positions + len(carry_ids)] = inserted_ids

        order = np.argsort(symbols, kind="stable")
        bucket_starts = np.searchsorted(
            symbols, np.arange(256, dtype=np.uint8), sorter=order
        )
        bucket_ends = np.append(bucket_starts[1:], len(symbols))
        pos = np.flatnonzero((ids_by_row >= 0).take(order))
        rows = order[pos]
        symbol = symbols[rows].astype(np.intp)
        ids = ids_by_row[rows].astype(np.intp)
        ranks[ids] = (rank_offsets - bucket_starts)[symbol] + pos
        mask = pos > bucket_starts[symbol]
        lcp_above[ids[mask]] = _increment_lcp(
            _range_min(lcp, order[pos[mask] - 1], rows[mask])
        )
        mask = pos + 1 < bucket_ends[symbol]
        lcp_below[ids[mask]] = _increment_lcp(
            _range_min(lcp, rows[mask], order[pos[mask] + 1])
        )

        symbol_counts = rank_offsets + bucket_ends - bucket_starts
        rank_offsets = symbol_counts - (bucket_ends > bucket_starts)
        last_rows = np.sort(order[bucket_ends[bucket_ends > bucket_starts] - 1])
        carry_symbols = symbols[last_rows]
        carry_ids = ids_by_row[last_rows]
        carry_lcp = _range_min(lcp, np.append(-1, last_rows[:-1]), last_rows)
    return symbol_counts, ranks, lcp_above, lcp_below


def _range_min(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum of each range `(left, right]`.

    Ranges are processed in reverse so that `reduceat` skips the gaps between them.
    """
    bounds = np.column_stack([left, right])[::-1].ravel() + 1
    return np.minimum.reduceat(values, bounds)[0::2][::-1]


def _increment_lcp(lcp: np.ndarray) -> np.ndarray:
    return np.minimum(lcp, MAX_LCP - 1) + 1


def _invert(bwt: np.ndarray, num_strings: int) -> tuple[np.ndarray, np.ndarray]:
    """Recover each suffix's string index and length by following the LF mapping."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    string_ids, lengths = np.empty((2, len(bwt)), np.int32)
    rows = np.arange(num_strings)
    active_ids = np.arange(num_strings)
    length = 0
    while len(rows):
        string_ids[rows], lengths[rows] = active_ids, length
        is_active = bwt[rows] != 0
        rows = lf_mapping[rows[is_active]]
        active_ids = active_ids[is_active]
        length = length + 1
    return string_ids, lengths
