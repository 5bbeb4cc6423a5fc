"""Best-fit packing of documents into training sequences, under conflict constraints.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer truncations improve
language modeling", 2024). The pieces are hash-partitioned into shards of bounded size, which spreads
a skewed source or cluster evenly, and each shard is packed independently.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from placegraph.llm.arrays import (
    HASH_MULTIPLIER,
    mix64,
    parent_indices,
    concat_ranges,
    struct_column,
)
from placegraph.llm.corpus import doc_id, apply_text_udf
from placegraph.llm.tokens import word_tokens
from placegraph.llm.words import split_at_whitespace
from placegraph.workspace import releases_stages, stage, stage_with_count

_MEASUREMENT_SCHEMA = "cluster long, n_tokens long"
_PIECE_SCHEMA = "doc_id long, source string, cluster long, piece long, token_start long, n_tokens long"

# Number of low bits of a bin id that hold its index within the shard. The high bits hold the shard.
_BIN_BITS = 24


@dataclass
class _Bin:
    clusters: int = 0  # Bitmask of the duplicate clusters in this bin
    sources: int = 0  # Bitmask of the sources that have reached their quota in this bin
    per_source: Counter = field(default_factory=Counter)


def measure_documents(documents: DataFrame) -> DataFrame:
    """Compute the token counts and duplicate clusters needed to pack documents with a `source`.

    Counts one token per word plus an end token. Texts with the same words, ignoring whitespace and
    ASCII case, share a `cluster`. Null texts and texts without words have one token and no cluster.
    """
    measurements = apply_text_udf(_measure_texts, _MEASUREMENT_SCHEMA).alias("measured")
    return documents.select(doc_id(), "source", measurements).select(
        "doc_id", "source", "measured.*"
    )


def pack(
    items: DataFrame, capacity: int = 2048, per_source: int = 2, shard_size: int = 4096
) -> DataFrame:
    """Pack items (`doc_id`, `source`, `cluster`, `n_tokens`) into bins of `capacity` tokens.

    Each bin holds at most one piece per cluster and `per_source` pieces per source. Null sources
    and clusters never conflict. Duplicate rows are packed separately. An item with a null, zero or
    negative length yields one empty piece. Ties are broken by `doc_id`, then by the oldest bin.

    Returns one row per piece: its item's `doc_id`, `source` and `cluster`; its `piece` index,
    `token_start` and `n_tokens`; and its `bin_id`, its `bin_offset` and the `bin_tokens` in use.
    """
    if min(capacity, per_source, shard_size) < 1:
        raise ValueError(
            "The capacity, the quota per source and the shard size must be positive."
        )
    length = greatest(col("n_tokens").cast("long"), lit(0))
    starts = sequence(lit(0).cast("long"), greatest(length - 1, lit(0)), lit(capacity))
    pieces, piece_count = stage_with_count(
        items.select(
            doc_id(),
            col("source").cast("string"),
            col("cluster").cast("long"),
            length.alias("length"),
            posexplode(starts).alias("piece", "token_start"),
        ).select(
            "doc_id",
            "source",
            "cluster",
            col("piece").cast("long"),
            "token_start",
            least(col("length") - col("token_start"), lit(capacity)).alias("n_tokens"),
        )
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in shard.column_names])
        columns = (
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        )
        bin_ids, offsets = pack_best_fit(*columns, capacity, per_source)
        bin_tokens = np.bincount(bin_ids, shard["n_tokens"].to_numpy()).astype(np.int64)
        return (
            shard.append_column(
                "bin_id", pa.array(key[0].as_py() << _BIN_BITS | bin_ids)
            )
            .append_column("bin_offset", pa.array(offsets))
            .append_column("bin_tokens", pa.array(bin_tokens[bin_ids]))
        )

    shard_id = pmod(
        xxhash64(*pieces.columns), lit(max(1, math.ceil(piece_count / shard_size)))
    )
    return pieces.groupBy(shard_id).applyInArrow(
        pack_shard, f"{_PIECE_SCHEMA}, bin_id long, bin_offset long, bin_tokens long"
    )


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
    per_source: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a bin and an offset within it, using best-fit decreasing.

    Bins are sorted by remaining capacity. The search starts at the fullest bin that fits the piece
    and continues until it finds one whose bitmasks show no conflict.
    """
    source_bits = _conflict_masks(sources)
    cluster_bits = _conflict_masks(clusters)
    # Pack a source first if its quota spreads it over most bins. Otherwise its small pieces would
    # come last, hit the quota in every bin, and open new bins with nothing left to fill them.
    half_bin_count = sum(sizes) / capacity / 2
    skewed_sources = {
        bit
        for bit, n in Counter(source_bits).items()
        if bit and n > per_source * half_bin_count
    }
    order = sorted(
        range(len(sizes)),
        key=lambda i: (source_bits[i] not in skewed_sources, -sizes[i]),
    )

    bins: list[_Bin] = []
    bins_by_free_space: list[tuple[int, int]] = []
    bin_ids, offsets = np.zeros((2, len(sizes)), np.int64)
    for piece in order:
        size = sizes[piece]
        source_bit = source_bits[piece]
        cluster_bit = cluster_bits[piece]
        for index in range(
            bisect_left(bins_by_free_space, (size, 0)), len(bins_by_free_space)
        ):
            bin_ = bins[bins_by_free_space[index][1]]
            if not (bin_.sources & source_bit or bin_.clusters & cluster_bit):
                free_space, bin_id = bins_by_free_space.pop(index)
                break
        else:
            free_space = capacity
            bin_id = len(bins)
            bin_ = _Bin()
            bins.append(bin_)
        bin_.clusters |= cluster_bit
        bin_.per_source[source_bit] += 1
        if bin_.per_source[source_bit] >= per_source:
            bin_.sources |= source_bit
        bin_ids[piece], offsets[piece] = bin_id, capacity - free_space
        insort(bins_by_free_space, (free_space - size, bin_id))
    return bin_ids, offsets


def build_sequences(
    documents: DataFrame, placements: DataFrame, end: str = "<|end|>"
) -> DataFrame:
    """Assemble the `tokens` of each `bin_id`.

    Documents must have unique ids and must have been sized by `measure_documents`.
    """
    items = documents.select(
        doc_id(), doc_id().alias("origin"), word_tokens(end).alias("tokens")
    )
    return _assemble_sequences(items, placements).select("bin_id", "tokens")


@releases_stages
def training_sequences(
    documents: DataFrame, tokens: Column, capacity: int = 2048, per_source: int = 2
) -> DataFrame:
    """Tokenize documents once, using an expression from the `tokens` module, and `pack` them.

    Clusters are defined as in `measure_documents`. Every row is packed in full, even if its id is
    null or duplicated.

    Returns one row per `bin_id` with its `tokens` and the ordered `doc_ids` and `lengths` of its
    pieces, from which a trainer can build the attention mask.
    """
    items = stage(
        documents.select(
            doc_id().alias("origin"),
            "source",
            apply_text_udf(_measure_texts, _MEASUREMENT_SCHEMA)["cluster"].alias(
                "cluster"
            ),
            tokens.alias("tokens"),
        ).withColumns(
            {"doc_id": monotonically_increasing_id(), "n_tokens": F.size("tokens")}
        )
    )
    return _assemble_sequences(items, pack(items, capacity, per_source))


def _assemble_sequences(items: DataFrame, placements: DataFrame) -> DataFrame:
    """Build sequences, slicing `tokens` before the shuffle by bin so each token is sent only once."""

    def attach_tokens(placement: Column) -> Column:
        tokens = F.slice(
            "tokens",
            placement["token_start"].cast("int") + 1,
            placement["n_tokens"].cast("int"),
        )
        return placement.withField("tokens", tokens)

    placements_by_doc = placements.groupBy("doc_id").agg(
        collect_list(struct("bin_id", "bin_offset", "token_start", "n_tokens")).alias(
            "cuts"
        )
    )
    sorted_pieces = sort_array(
        collect_list(struct("bin_offset", "origin", "n_tokens", "tokens"))
    )
    return (
        items.join(placements_by_doc, "doc_id")
        .select("origin", inline(transform("cuts", attach_tokens)))
        .groupBy("bin_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "bin_id",
            flatten("pieces.tokens").alias("tokens"),
            col("pieces.origin").alias("doc_ids"),
            col("pieces.n_tokens").alias("lengths"),
        )
    )


def _conflict_masks(values: Sequence[Hashable]) -> list[int]:
    """Assign a distinct bit to each repeated value. Unique and null values cannot conflict and get 0."""
    repeated = (
        value for value, n in Counter(values).items() if n > 1 and value is not None
    )
    bits = {value: 1 << index for index, value in enumerate(repeated)}
    return [bits.get(value, 0) for value in values]


def _measure_texts(texts: pa.Array) -> pa.Array:
    words = split_at_whitespace(texts)
    lengths = np.diff(words.offsets)
    positional_hashes = mix64(
        words.hashes + concat_ranges(0, lengths).astype(np.uint64) * HASH_MULTIPLIER
    )
    text_hashes = np.zeros(len(texts), np.uint64)
    np.add.at(text_hashes, parent_indices(words.offsets), positional_hashes)
    cluster_ids = pa.array(text_hashes.view(np.int64), mask=lengths == 0)
    return struct_column(cluster=cluster_ids, n_tokens=lengths + 1)
