"""Find the most similar shows within each town by TF-IDF cosine similarity.

A self-join on shared words would emit nearly every pair in a town, since almost all shows share
common words. Instead, texts are deduplicated and each town's distinct texts are split into blocks
of bounded size, each with an inverted index. A query looks up only its rare terms in the index.
The top candidates on those terms give a lower bound on its top scores, and the contribution of
common terms is at most the product of the two common-term norms (Cauchy-Schwarz). A pair is fully
scored only if it can still reach that lower bound, so the result is exact.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_join,
    array_union,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sha1,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from placegraph.functions import text
from placegraph.operators.relational import lookup_join, top_n_per_key
from placegraph.workspace import (
    releases_stages,
    stage,
    stage_with_count,
    stage_with_metrics,
)

# Pickle the scoring functions by value, so executors do not need this module installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXT_KEY = ["town_id", "text"]
_TILE_KEY = ["town_id", "share", "block"]
_TEXTS_PER_BLOCK = 65_536
_TEXTS_PER_QUERY_SHARD = 4_096
_WORDS_PER_TASK = 500_000
_COMMON_TERMS = 64
_CANDIDATES_PER_MATCH = 8
_TIE_DECIMALS = 9
_TIE_TOLERANCE = 1e-8


@releases_stages
def similar_shows(
    shows: DataFrame,
    count: int = 3,
    texts_per_block: int = _TEXTS_PER_BLOCK,
    words_per_task: int = _WORDS_PER_TASK,
) -> DataFrame:
    """Return each show's `count` most similar other shows in its town, breaking ties by lowest id.

    `shows` has `id`, `town_id`, `title` and `description`. IDF is computed across all towns.
    Word-level steps process about `words_per_task` words per task, so the number of tasks scales
    with the corpus size.
    """
    bag_of_words = sort_array(text.words(concat_ws(" ", "title", "description")))
    fingerprint = unhex(sha1(array_join("words", " ")))
    shows, totals = stage_with_metrics(
        shows.select("id", "town_id", bag_of_words.alias("words")).withColumn(
            "text", fingerprint
        ),
        shows=F.count("*"),
        words=zeroifnull(F.sum(size("words"))),
    )
    vectors = _build_unit_vectors(
        shows, totals["shows"], totals["words"], words_per_task
    )

    # Keep one extra match throughout, because self-matches are only filtered out at the end.
    keep = count + 1
    ranking_order = [F.round("similarity", _TIE_DECIMALS).desc(), "similar_id"]
    matches = (
        _build_tiles(vectors, texts_per_block, words_per_task)
        .groupBy(*_TILE_KEY)
        .applyInArrow(
            lambda tile: _find_top_matches(tile, keep),
            "town_id bigint, text binary, other_text binary, similar_id string, similarity double",
        )
    )
    top_texts = top_n_per_key(matches, _TEXT_KEY, ranking_order, keep).drop(
        "rank", "similar_id"
    )
    lowest_ids = top_n_per_key(shows.drop("words"), _TEXT_KEY, ["id"], keep).select(
        "town_id", col("text").alias("other_text"), col("id").alias("similar_id")
    )
    match = struct(-F.round("similarity", _TIE_DECIMALS), "similar_id", "similarity")
    top_shows = (
        lookup_join(top_texts, lowest_ids, ["town_id", "other_text"])
        .groupBy(*_TEXT_KEY)
        .agg(sort_array(collect_list(match)).alias("matches"))  # at most keep * keep
    )
    non_self_matches = F.filter(
        "matches", lambda candidate: candidate["similar_id"] != col("id")
    )
    return (
        lookup_join(shows, top_shows, _TEXT_KEY)
        .select(
            "id",
            posexplode(F.slice(non_self_matches, 1, count)).alias("index", "match"),
        )
        .select(
            col("id").alias("show_id"),
            (col("index") + 1).alias("rank"),
            "match.similar_id",
            "match.similarity",
        )
    )


def _repartition_by_word_count(
    df: DataFrame, keys: list[str], words: int, words_per_task: int
) -> DataFrame:
    """Size partitions by word count, since shuffle size greatly underestimates memory use."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, words // words_per_task + 1), *keys)


def _build_unit_vectors(
    shows: DataFrame, total: int, words: int, words_per_task: int
) -> DataFrame:
    """Return the lowest show id, `terms` and L2-normalised TF-IDF `weights` per town and text."""
    key = [*_TEXT_KEY, "id"]

    def repartition_by_key(df: DataFrame) -> DataFrame:
        return _repartition_by_word_count(df, key, words, words_per_task)

    idf, vocabulary_size = stage_with_count(
        shows.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .agg(log(total / F.count("*")).alias("rarity"))
        .filter(col("rarity") > 0)
    )
    if vocabulary_size > words_per_task:
        idf = idf.hint(
            "shuffle_hash"
        )  # a sort-merge join would sort every term occurrence
    lowest_ids = shows.groupBy(*_TEXT_KEY).agg(F.min("id").alias("id"))
    term_frequencies = (
        repartition_by_key(shows)
        .join(repartition_by_key(lowest_ids).hint("shuffle_hash"), key)
        .groupBy(*key)
        .agg(any_value("words").alias("words"))
        .select(*key, explode("words").alias("word"))
        .groupBy(*key, "word")
        .count()
    )
    tf_idf = col("count") * col("rarity")
    entry = struct(xxhash64("word").alias("term"), tf_idf.alias("weight"))
    return stage(
        repartition_by_key(lookup_join(term_frequencies, idf, ["word"]))
        .groupBy(*key)
        .agg(
            collect_list(entry).alias("entries"),
            sqrt(F.sum(tf_idf * tf_idf)).alias("norm"),
        )
        .select(
            *_TEXT_KEY,
            "id",
            col("entries.term").alias("terms"),
            transform("entries.weight", lambda value: value / col("norm")).alias(
                "weights"
            ),
        )
    )


def _build_tiles(
    vectors: DataFrame, texts_per_block: int, words_per_task: int
) -> DataFrame:
    """Replicate vectors into one tile per query shard and index block. Small towns get one tile."""
    sizes = vectors.groupBy("town_id").agg(
        ceil(F.count("*") / min(texts_per_block, _TEXTS_PER_QUERY_SHARD)).alias(
            "shares"
        ),
        ceil(F.count("*") / texts_per_block).alias("blocks"),
        F.sum(size("terms")).alias("words"),
    )
    replicated_words = col("words") * (col("shares") + col("blocks") - 1)
    sizes, totals = stage_with_metrics(sizes, words=zeroifnull(F.sum(replicated_words)))
    shard, block = (pmod(xxhash64("text"), col(name)) for name in ("shares", "blocks"))

    def tile_key(shard_id: Column, block_id: Column) -> Column:
        return struct(shard_id.alias("share"), block_id.alias("block"))

    tiles = array_union(
        transform(sequence(lit(0), col("blocks") - 1), lambda i: tile_key(shard, i)),
        transform(sequence(lit(0), col("shares") - 1), lambda i: tile_key(i, block)),
    )
    replicated = (
        lookup_join(vectors, sizes.drop("words"), ["town_id"])
        .select("*", inline(tiles))
        .withColumns(
            {"searches": col("share") == shard, "is_indexed": col("block") == block}
        )
    )
    return _repartition_by_word_count(
        replicated, _TILE_KEY, totals["words"], words_per_task
    )


def _find_top_matches(tile: pa.Table, keep: int) -> pa.Table:
    """Return the top `keep` indexed documents for each query, breaking ties by lowest id."""
    queries = tile.filter(tile["searches"])
    docs = tile.filter(tile["is_indexed"]).sort_by("id")
    query_rows, doc_rows, similarities = [], [], []
    for row, (candidates, scores) in enumerate(
        _generate_candidates(queries, docs, keep)
    ):
        top_indices = np.argsort(-scores.round(_TIE_DECIMALS), kind="stable")
        top_indices = top_indices[scores[top_indices] > 0][:keep]
        query_rows += [row] * len(top_indices)
        doc_rows += candidates[top_indices].tolist()
        similarities += scores[top_indices].tolist()
    queries = queries.select(_TEXT_KEY).take(pa.array(query_rows, pa.int64()))
    docs = docs.select(["text", "id"]).take(pa.array(doc_rows, pa.int64()))
    return (
        queries.append_column("other_text", docs["text"])
        .append_column("similar_id", docs["id"])
        .append_column("similarity", pa.array(similarities, pa.float64()))
    )


def _generate_candidates(
    queries: pa.Table, docs: pa.Table, keep: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's candidate row indices in `docs`, ascending, with cosine similarities."""
    terms, counts = np.unique(
        pc.list_flatten(docs["terms"]).to_numpy(), return_counts=True
    )
    common_terms = np.sort(terms[np.argsort(-counts)[:_COMMON_TERMS]])
    query_dense, query_rows, terms, weights = _split_dense_sparse(queries, common_terms)
    doc_dense, *postings = _split_dense_sparse(docs, common_terms)
    term_order = np.argsort(postings[1])
    doc_rows, doc_terms, doc_weights = (column[term_order] for column in postings)
    starts = np.searchsorted(doc_terms, terms, "left")
    lengths = np.searchsorted(doc_terms, terms, "right") - starts
    query_norms, doc_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (query_dense, doc_dense)
    )
    norm_order = np.argsort(doc_norms)
    sorted_norms = doc_norms[norm_order]
    sparse_scores = np.zeros(len(docs))

    for row, span in enumerate(
        pairwise(np.searchsorted(query_rows, np.arange(len(queries) + 1)))
    ):
        span = slice(*span)
        offsets = np.repeat(
            starts[span] + lengths[span] - lengths[span].cumsum(), lengths[span]
        )
        offsets += np.arange(len(offsets))
        hits = doc_rows[offsets]
        np.add.at(
            sparse_scores,
            hits,
            np.repeat(weights[span], lengths[span]) * doc_weights[offsets],
        )
        hits = _deduplicate_sorted(hits)
        top_hits = hits[
            sparse_scores[hits]
            >= _nth_largest(sparse_scores[hits], _CANDIDATES_PER_MATCH * keep)
        ]
        threshold = (
            _nth_largest(
                sparse_scores[top_hits] + doc_dense[top_hits] @ query_dense[row], keep
            )
            - _TIE_TOLERANCE
        )
        candidates = hits[
            sparse_scores[hits] + query_norms[row] * doc_norms[hits] >= threshold
        ]
        if query_norms[row]:
            dense_candidates = norm_order[
                np.searchsorted(sorted_norms, threshold / query_norms[row]) :
            ]
            candidates = _deduplicate_sorted(
                np.concatenate([candidates, dense_candidates])
            )
        yield candidates, sparse_scores[candidates] + doc_dense[
            candidates
        ] @ query_dense[row]
        sparse_scores[hits] = 0


def _split_dense_sparse(
    vectors: pa.Table, common_terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a dense matrix of common-term weights, and row, term and weight arrays of the rest."""
    rows = pc.list_parent_indices(vectors["terms"]).to_numpy().astype(np.int32)
    terms, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    is_common = np.isin(terms, common_terms)
    dense = np.zeros((len(vectors), len(common_terms)))
    dense[rows[is_common], np.searchsorted(common_terms, terms[is_common])] = weights[
        is_common
    ]
    return dense, rows[~is_common], terms[~is_common], weights[~is_common]


def _deduplicate_sorted(indices: np.ndarray) -> np.ndarray:
    indices = np.sort(indices)
    return np.concatenate([indices[:1], indices[1:][indices[1:] != indices[:-1]]])


def _nth_largest(scores: np.ndarray, n: int) -> float:
    return np.partition(scores, -n)[-n] if len(scores) >= n else 0.0
