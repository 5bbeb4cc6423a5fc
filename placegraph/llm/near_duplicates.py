"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Index every distinct text by each (coordinate, value) pair of its signature. Two texts collide
   on a coordinate with probability equal to the Jaccard similarity of their shingles.
2. Apply prefix filtering. A pair needs `threshold` collisions, so each text can skip its
   `threshold - 1` longest posting lists, which hold the boilerplate, and still share one of the
   remaining lists (its prefix) with every match.
3. Merge the prefix lists. Skipped lists are only probed, using a sketch of one byte per coordinate
   stored with each posting, and counting stops early for pairs that cannot reach the threshold
   (based on Sarawagi and Kirpal, "Efficient set joins on similarity predicates", 2004).
4. Group pairs that reach the threshold into candidate clusters (`families`) and verify them on
   their full shingle sets. The connected components of the verified edges are the final classes.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    zeroifnull,
)

from placegraph.llm.arrays import (
    HASH_MULTIPLIER,
    binary_column,
    run_offsets,
    hash_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    struct_column,
)
from placegraph.llm.corpus import (
    doc_id,
    split_batches,
    eager_shuffle_cleanup,
    row_key,
    text_digest,
    apply_text_udf,
    unique_column_name,
    sanitized_text,
)
from placegraph.llm.list_merging import link_members
from placegraph.llm.words import split_at_whitespace
from placegraph.operators.networks import connected_components
from placegraph.operators.relational import lookup_join
from placegraph.workspace import releases_stages, stage

# During verification, this many shingles count as one unit of a task's `cell_size`.
_SHINGLES_PER_LOAD_UNIT = 512


class SimilarityConfig(NamedTuple):
    """Similarity threshold and recall settings for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle. A shorter text forms a single shingle.
        percent: minimum Jaccard similarity of two shingle sets, in percent, to link their texts.
        coordinates: length of the MinHash signature.
        miss_rate: maximum false negative probability for a pair that is exactly `percent` similar.
            It drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 1e-6

    @property
    def threshold(self) -> int:
        """The highest collision count that can be required without exceeding the miss rate."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )


@releases_stages
def near_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_size: int = 1024,
) -> DataFrame:
    """Group documents into classes, the connected components of the near-duplicate graph.

    Text is split on ASCII whitespace, with A to Z lowercased. Null texts and texts without words
    are never linked. Duplicate rows get the same result.

    Returns `doc_id`, the text's `digest`, `n_shingles` (distinct count), `component_id` (the
    minimum id in the class; null only if all ids are null) and `kept` (whether the row has that
    id). `cell_size`, the number of texts a task compares at a time, does not affect the result.
    """
    rows = documents.select(doc_id(), text_digest(), sanitized_text())
    signatures = apply_text_udf(
        partial(_compute_signatures, similarity),
        "n_shingles long, signature array<long>, sketch binary",
    )
    with eager_shuffle_cleanup(documents):
        texts = stage(
            rows.groupBy("digest")
            .agg(F.min("doc_id").alias("first_id"), first("text").alias("text"))
            .select("*", signatures.alias("signed"))
            .select("digest", "first_id", "text", "signed.*")
            .withColumn("node", monotonically_increasing_id())
        ).filter(col("n_shingles") > 0)
        candidate_clusters = _find_candidate_clusters(texts, similarity, cell_size)
        verified_clusters = _verify_clusters(
            texts, candidate_clusters, similarity, cell_size
        )

    labelled = texts.join(verified_clusters, "node", "left").select(
        "digest", "n_shingles", coalesce("least_id", "first_id").alias("component_id")
    )
    component_id = coalesce("component_id", "doc_id")
    return lookup_join(rows.drop("text"), labelled, ["digest"], "left").select(
        "doc_id",
        "digest",
        zeroifnull("n_shingles").alias("n_shingles"),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each class and drop duplicate rows."""
    key_col = unique_column_name(documents, "row")
    representatives = near_duplicate_classes(documents, similarity).filter("kept")
    return (
        documents.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(
            representatives.select(struct("doc_id", "digest").alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col)
    )


@releases_stages
def _find_candidate_clusters(
    texts: DataFrame, similarity: SimilarityConfig, cell_size: int
) -> DataFrame:
    """Return the cluster (`list`) and `centrality` of each `node` that has a candidate match."""
    postings = texts.select("node", explode("signature").alias("list"))
    list_sizes = stage(postings.groupBy("list").count().filter(col("count") > 1))
    node_window = Window.partitionBy("node")
    prefixes = (
        postings.join(list_sizes, "list")
        .withColumn(
            "rank", row_number().over(node_window.orderBy(desc("count"), "list"))
        )
        .withColumn("centrality", F.sum("count").over(node_window))
        .filter(col("rank") >= similarity.threshold)
    )
    members = stage(
        prefixes.join(texts, "node").select(
            "list",
            "node",
            "centrality",
            "n_shingles",
            "sketch",
            lit(1 / cell_size).alias("load"),
        )
    )
    clusters = connected_components(
        link_members(members, partial(_collision_matcher, similarity))
    )
    centrality = members.groupBy("node").agg(F.max("centrality").alias("centrality"))
    return stage(
        clusters.withColumnRenamed("component", "list").join(centrality, "node")
    )


@releases_stages
def _verify_clusters(
    texts: DataFrame, families: DataFrame, similarity: SimilarityConfig, cell_size: int
) -> DataFrame:
    """Return the minimum id (`least_id`) in the class of each `node` that has a verified match."""
    load_units = greatest(col("n_shingles") / _SHINGLES_PER_LOAD_UNIT, lit(1))
    load = least(load_units / cell_size, lit(0.5)).alias("load")
    members = stage(
        families.join(texts, "node").select(
            *families.columns, "n_shingles", "sketch", "text", load
        )
    )
    components = connected_components(
        link_members(members, partial(_overlap_matcher, similarity))
    )
    components = stage(components.join(texts.select("node", "first_id"), "node"))
    min_ids = components.groupBy("component").agg(F.min("first_id").alias("least_id"))
    return stage(
        lookup_join(components, min_ids, ["component"]).select("node", "least_id")
    )


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text."""
    words = split_at_whitespace(texts)
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(lengths + padding - width + 1, 0)
    shingles = hash_windows(padded, width)[
        concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
    ]

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute each text's posting keys, one per (coordinate, value), and their low-byte sketch."""
    shingles, sizes = _shingle_sets(texts, similarity.shingle_words)
    nonempty_indices = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[nonempty_indices]
    multipliers = (
        mix64(
            np.arange(1, similarity.coordinates + 1, dtype=np.uint64) * HASH_MULTIPLIER
        )
        | 1
    )
    minhashes = np.zeros((len(texts), similarity.coordinates), np.uint64)
    for coordinate, multiplier in enumerate(multipliers):
        minhashes[nonempty_indices, coordinate] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    postings = mix64(minhashes + multipliers).ravel()
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * similarity.coordinates
    return struct_column(
        n_shingles=sizes,
        signature=pa.ListArray.from_arrays(offsets, postings.view(np.int64)),
        sketch=binary_column(postings.astype(np.uint8), offsets),
    )


def _collision_matcher(similarity: SimilarityConfig, rows: pa.RecordBatch) -> Callable:
    """Build a matcher for pairs that pass the size filter and meet the collision threshold.

    Comparing sketch bytes can overcount collisions but never undercounts them.
    """
    sizes = rows["n_shingles"].to_numpy()
    threshold = similarity.threshold
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(
        len(rows), -1
    )
    halves = np.array_split(sketches, 2, axis=1)

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
        is_candidate = 100 * smaller >= similarity.percent * larger
        max_collisions = np.full(len(left), similarity.coordinates)
        for half in halves:
            max_collisions[is_candidate] -= np.count_nonzero(
                half[left[is_candidate]] != half[right[is_candidate]], axis=1
            )
            is_candidate &= max_collisions >= threshold
        return is_candidate

    return match_pairs


def _overlap_matcher(similarity: SimilarityConfig, rows: pa.RecordBatch) -> Callable:
    """Build a matcher that verifies candidate pairs by Jaccard similarity of full shingle sets."""
    match_candidates = _collision_matcher(similarity, rows)
    shingle_chunks = [
        _shingle_sets(batch["text"], similarity.shingle_words)[0]
        for batch in split_batches([rows])
    ]
    encoded = pa.array(np.concatenate(shingle_chunks)).dictionary_encode()
    shingles = encoded.indices.to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    shingles_by_row = np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    in_probe = np.zeros(len(encoded.dictionary), bool)

    def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matched = match_candidates(left, right)
        pair_indices = np.flatnonzero(matched)
        for start, end in pairwise(run_offsets(left[pair_indices]).tolist()):
            probe, candidates = (
                left[pair_indices[start]],
                right[pair_indices[start:end]],
            )
            in_probe[shingles_by_row[probe]] = True
            hits = in_probe.take(
                np.concatenate([shingles_by_row[row] for row in candidates.tolist()])
            )
            in_probe[shingles_by_row[probe]] = False
            intersection = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[probe] + sizes[candidates] - intersection
            matched[pair_indices[start:end]] = (
                100 * intersection >= similarity.percent * union
            )
        return matched

    return match_pairs
