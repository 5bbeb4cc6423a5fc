"""Text scoring with a hierarchical Pitman-Yor bigram language model trained on the corpus.

Every word is the context of a Chinese restaurant process whose customers are the words that follow
it. Each table contributes one customer to a parent restaurant shared by all contexts. The parent's
base distribution is uniform over the training vocabulary plus one unknown word (Teh,
"A hierarchical Bayesian language model based on Pitman-Yor processes", 2006).

The model stores every word and bigram, and stays distributed. Words are hash-partitioned into
slices. Bigrams are partitioned by both words into a square grid of shards, which limits skew by
spreading a very frequent context across a whole grid row. Each block of documents pre-aggregates
its word and bigram counts before the shuffle. A Gibbs sweep resamples the bigram table counts in
each shard, then the parent's in each slice; only a few totals are collected to the driver.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from placegraph.llm.arrays import stable_argsort
from placegraph.llm.corpus import doc_id, eager_shuffle_cleanup, sanitized_text
from placegraph.llm.packed import (
    RecordType,
    SumMetric,
    map_blocks,
    map_groups,
    read_block,
    route_to_origin,
    stage_blocks,
)
from placegraph.llm.seating import PitmanYorPrior
from placegraph.llm.words import split_at_whitespace
from placegraph.operators.relational import repartition_small_scan
from placegraph.workspace import (
    release_staged,
    releases_stages,
    stage,
    stage_with_metrics,
)

# Requests from blocks to slices, and their responses.
_WORDS = RecordType("words", ("u8", "u4"))  # hash, training count
_WORD_INDICES = RecordType("numbers", ("u4",))  # the word's index within its slice
_WORD_TERMS = RecordType(
    "word_terms", ("i8", "f4", "f4")
)  # count, parent weight, parent probability
# Requests from blocks to shards, and their responses.
_PAIRS = RecordType("pairs", ("u4", "u4", "u4"))  # context, word, training count
_SLOTS = RecordType(
    "slots", ("u4",)
)  # 0 if unseen, 1 if seen once, else 2 + repeated bigram index
_PAIR_TERMS = RecordType("pair_terms", ("f4",))  # customers - discount * tables
# From shards to slices: word index, table count as a context, table count as a predicted word.
_SINGLE_TABLES = RecordType("single_tables", ("u4", "u4", "u4"))
_TABLES = RecordType("tables", ("u4", "i8", "i8"))
# Per-shard state: the repeated bigrams, the only ones whose table counts can vary.
_WORD_TABLE_COUNTS = RecordType(
    "dishes", ("u4", "u4", "i8")
)  # context, word (`_SHARD_VOCABULARY` indices), customers
_SHARD_VOCABULARY = RecordType(
    "menu", ("i8",)
)  # ids of the words in those bigrams, sorted by slice
# Per-slice state for each word: its count, both table counts from singleton bigrams, and sums over
# the samples of its table count as a context and of its weight in the parent.
_VOCABULARY = RecordType("vocabulary", ("i8", "i8", "i8", "i8", "f8"))

_CUSTOMERS = SumMetric("customers")
_OCCUPIED = SumMetric("occupied")

# The end-of-text token, which is also the context of a text's first word.
_END_TOKEN = np.uint64(0)


class _ParentTotals(NamedTuple):
    """Total customer and table counts of the parent restaurant."""

    customers: float
    tables: float


class _Model(NamedTuple):
    """Model hyperparameters and partitioning scheme.

    A word's id is `index * slices + slice`, and its grid row or column is `id % grid`.
    """

    contexts: PitmanYorPrior
    parent: PitmanYorPrior
    seed: int
    grid: int
    slices: int
    uniform: float = 1.0

    def slice_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map hashes to slices monotonically, so sorted hashes are already grouped by slice."""
        return ((hashes >> 32) * np.uint64(self.slices) >> 32).astype(np.int64)

    def parent_probability(
        self, weights: np.ndarray, totals: _ParentTotals
    ) -> np.ndarray:
        backoff_mass = self.parent.parent_weight(totals.tables) * self.uniform
        return (weights + backoff_mass) / (self.parent.strength + totals.customers)


def _draw_records(sweep: int) -> RecordType:
    """Return the record type for the draws that slices send to shards in a sweep.

    Each record holds a word's new-table rate factor as a context and its weight in the parent.
    """
    return RecordType(f"draws_{sweep}", ("f4", "f4"))


@releases_stages
def score_documents(
    documents: DataFrame,
    learn_from: Column,
    contexts: PitmanYorPrior = PitmanYorPrior(discount=0.9, strength=1.0),
    parent: PitmanYorPrior = PitmanYorPrior(discount=0.7, strength=1.0),
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Train on the rows for which `learn_from` is true (not null), and score every row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is
    appended, so a null or empty text has one token. Duplicate rows are counted each time. Without
    training rows, every token is the unknown word and all scores are 0.

    After `burn_in` Gibbs sweeps, predictive probabilities are averaged over `samples` more sweeps,
    separately for each level of the hierarchy. The result is deterministic for a given `seed` and
    `block_bytes`, the amount of text that a task processes at a time.

    Returns `doc_id`, `learned`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    the model's log10 probability of the text as `score`, its `perplexity`, and the baseline
    `unigram_score`, the log10 probability under a unigram model with add-one smoothing.
    """
    if samples < 1 or not all(0 < d < 1 and s > 0 for d, s in (contexts, parent)):
        raise ValueError(
            "Discounts must be between 0 and 1, strengths and samples positive."
        )
    is_training = coalesce(learn_from, lit(False)).alias("learned")
    texts = repartition_small_scan(
        documents.select(doc_id(), is_training, sanitized_text())
    )
    with eager_shuffle_cleanup(documents):
        blocks, total_bytes = stage_blocks(texts, block_bytes)
        grid_size = math.isqrt(total_bytes // block_bytes) + 1
        model = _Model(
            contexts, parent, seed, grid_size, grid_size * math.ceil(grid_size / 3)
        )

        word_counts = map_blocks(blocks, partial(_count_words, model))
        indexed_words, (train_tokens, vocab_size) = _stage_totals(
            map_groups([word_counts], _index_words)
        )
        word_indices = _WORD_INDICES.of(indexed_words)
        model = model._replace(uniform=1 / (vocab_size + 1))
        pair_counts = map_groups([blocks, word_indices], partial(_count_pairs, model))
        shards = stage(map_groups([pair_counts], partial(_init_restaurants, model)))
        shard_state = shards.filter(
            col("kind").isin(_WORD_TABLE_COUNTS.kind, _SHARD_VOCABULARY.kind)
        )

        state, totals = indexed_words, _ParentTotals(train_tokens, vocab_size)
        tables = shards.filter(col("kind").isin(_TABLES.kind, _SINGLE_TABLES.kind))
        states, totals_history = [], []
        for sweep in range(burn_in + samples + 1):
            rate_factor = parent.draw_appetite(
                totals.tables, np.random.default_rng([seed, sweep])
            )
            resample = partial(
                _resample_parent, model, sweep, sweep > burn_in, rate_factor
            )
            state, totals = _stage_totals(
                map_groups([_VOCABULARY.of(state), tables], resample)
            )
            states.append(state)
            totals_history.append(totals)
            release_staged(*states[: min(sweep, burn_in)])
            resample = partial(_resample_contexts, model, sweep, totals)
            tables = map_groups([shard_state, _draw_records(sweep).of(state)], resample)

        # Each sweep's draws determine the table counts that the next sweep records as a sample.
        sampled = {
            sweep: totals_history[sweep] for sweep in range(burn_in, burn_in + samples)
        }
        draws = [_draw_records(sweep).of(states[sweep]) for sweep in sampled]
        pair_requests = route_to_origin(_SLOTS.of(shards))
        pair_terms = stage(
            map_groups(
                [pair_requests, shard_state, *draws],
                partial(_compute_pair_terms, model, sampled),
            )
        )

    mean_totals = _ParentTotals(*np.mean(totals_history[-samples:], axis=0))
    word_terms = map_groups(
        [route_to_origin(word_indices), _VOCABULARY.of(state)],
        partial(_compute_word_terms, model, samples, mean_totals),
    )
    scores = map_groups(
        [blocks, word_indices, word_terms, pair_terms],
        partial(_score_block, model, train_tokens + vocab_size + 1),
        "doc_id long, learned boolean, n_tokens long, n_known long, unigram_score double, "
        "score double",
    )
    return scores.withColumns(
        {
            "train_tokens": lit(train_tokens).cast("long"),
            "perplexity": F.pow(lit(10.0), -col("score") / col("n_tokens")),
        }
    )


def _stage_totals(packed: DataFrame) -> tuple[DataFrame, _ParentTotals]:
    staged, totals = stage_with_metrics(
        packed, customers=_CUSTOMERS.sum(), tables=_OCCUPIED.sum()
    )
    return staged, _ParentTotals(**totals)


class _Block:
    """A block of documents, with tokens encoded as indices into its sorted local vocabulary."""

    def __init__(self, rows: pa.Table) -> None:
        self.documents = read_block(rows)
        words = split_at_whitespace(self.documents["text"])
        self.offsets = words.offsets + np.arange(len(words.offsets))
        tokens = np.insert(words.hashes, words.offsets[1:], _END_TOKEN)
        self.words, self.tokens = np.unique(tokens, return_inverse=True)

    def training_counts(self, indices: np.ndarray, size: int) -> np.ndarray:
        """Count occurrences of each index in the training documents, given one index per token."""
        is_training = self.documents["learned"].to_numpy(zero_copy_only=False)
        return np.bincount(
            indices[np.repeat(is_training, np.diff(self.offsets))], minlength=size
        )

    def pairs(self, model: _Model, word_indices: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each token's bigram index, then each bigram's shard, context and word.

        Bigrams are sorted by shard.
        """
        word_ids = word_indices.astype(np.int64) * model.slices + model.slice_of(
            self.words
        )
        local_ids, grid_coords = (
            part.astype(np.uint32) for part in np.divmod(word_ids, model.grid)
        )
        pair_keys = np.roll(self.tokens, 1) << 32 | self.tokens
        pair_keys, pair_indices = np.unique(pair_keys, return_inverse=True)
        contexts = pair_keys >> 32
        words = pair_keys & 0xFFFFFFFF
        shards = grid_coords[contexts] * model.grid + grid_coords[words]
        order = stable_argsort(shards)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return (
            ranks[pair_indices],
            shards[order],
            local_ids[contexts][order],
            local_ids[words][order],
        )


def _count_words(
    model: _Model, number: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    block = _Block(rows)
    counts = block.training_counts(block.tokens, len(block.words))
    yield _WORDS.pack(number, model.slice_of(block.words), block.words, counts)


def _index_words(slice_: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    hashes, block_counts = _WORDS.read(rows)
    words, word_indices = np.unique(hashes, return_inverse=True)
    counts = _sum_by_index(word_indices, block_counts, len(words))
    yield _WORD_INDICES.pack(slice_, _WORDS.origins(rows), word_indices)
    yield _VOCABULARY.pack(slice_, slice_, counts, *np.zeros((4, len(words))))
    yield _CUSTOMERS.pack(slice_, counts.sum())
    yield _OCCUPIED.pack(slice_, np.count_nonzero(counts))


def _count_pairs(
    model: _Model, number: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    block = _Block(rows)
    pair_indices, shards, contexts, words = block.pairs(
        model, *_WORD_INDICES.read(rows)
    )
    counts = block.training_counts(pair_indices, len(shards))
    yield _PAIRS.pack(number, shards, contexts, words, counts)


def _init_restaurants(
    model: _Model, shard: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Aggregate a shard's bigram counts and initialize each training bigram with one table."""
    contexts, words, block_counts = _PAIRS.read(rows)
    pair_keys, pair_indices = np.unique(
        contexts.astype(np.uint64) << 32 | words, return_inverse=True
    )
    customers = _sum_by_index(pair_indices, block_counts, len(pair_keys))
    is_repeated = customers > 1
    slots = np.where(is_repeated, np.cumsum(is_repeated) + 1, customers)
    yield _SLOTS.pack(shard, _PAIRS.origins(rows), slots[pair_indices])

    singletons = _build_shard_vocabulary(model, shard, pair_keys[customers == 1])
    yield _pack_table_counts(_SINGLE_TABLES, model, shard, *singletons, None)
    vocabulary, contexts, words = _build_shard_vocabulary(
        model, shard, pair_keys[is_repeated]
    )
    yield _pack_table_counts(_TABLES, model, shard, vocabulary, contexts, words, None)
    yield _SHARD_VOCABULARY.pack(shard, shard, vocabulary)
    yield _WORD_TABLE_COUNTS.pack(shard, shard, contexts, words, customers[is_repeated])


def _build_shard_vocabulary(
    model: _Model, shard: int, pair_keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct word ids sorted by slice, and each bigram's two indices into them."""
    row, column = divmod(shard, model.grid)
    pair_word_ids = [
        (pair_keys >> 32) * model.grid + row,
        (pair_keys & 0xFFFFFFFF) * model.grid + column,
    ]
    word_indices, slices = np.divmod(
        np.concatenate(pair_word_ids).astype(np.int64), model.slices
    )
    vocab_keys, vocab_indices = np.unique(
        slices << 32 | word_indices, return_inverse=True
    )
    word_ids = (vocab_keys & 0xFFFFFFFF) * model.slices + (vocab_keys >> 32)
    return word_ids, vocab_indices[: len(pair_keys)], vocab_indices[len(pair_keys) :]


def _pack_table_counts(
    record_type: RecordType,
    model: _Model,
    shard: int,
    vocabulary: np.ndarray,
    contexts: np.ndarray,
    words: np.ndarray,
    tables: np.ndarray | None,
) -> pa.RecordBatch:
    """Sum bigram table counts (one each if None) per word and pack them for the word's slice."""
    word_indices, slices = np.divmod(vocabulary, model.slices)
    sums = (
        _sum_by_index(indices, tables, len(vocabulary)) for indices in (contexts, words)
    )
    return record_type.pack(shard, slices, word_indices, *sums)


def _resample_parent(
    model: _Model,
    sweep: int,
    is_sample: bool,
    appetite: float,
    slice_: int,
    rows: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Resample a slice's parent table counts and emit the draws needed to resample the contexts."""
    rng = np.random.default_rng([model.seed, sweep, 1, slice_])
    counts, context_singletons, word_singletons, table_sum, weight_sum = (
        _VOCABULARY.read(rows)
    )
    word_indices, context_tables, word_tables = _SINGLE_TABLES.read(rows)
    context_singletons = context_singletons + _sum_by_index(
        word_indices, context_tables, len(counts)
    )
    word_singletons = word_singletons + _sum_by_index(
        word_indices, word_tables, len(counts)
    )
    word_indices, context_tables, word_tables = _TABLES.read(rows)
    context_tables = context_singletons + _sum_by_index(
        word_indices, context_tables, len(counts)
    )
    customers = word_singletons + _sum_by_index(word_indices, word_tables, len(counts))

    rates = np.full(len(counts), appetite * model.uniform)
    parent_tables = model.parent.draw_tables(customers, rates, rng)
    weights = customers - model.parent.discount * parent_tables
    if is_sample:
        table_sum = table_sum + context_tables
        weight_sum = weight_sum + weights
    yield _VOCABULARY.pack(
        slice_,
        slice_,
        counts,
        context_singletons,
        word_singletons,
        table_sum,
        weight_sum,
    )
    yield _CUSTOMERS.pack(slice_, customers.sum())
    yield _OCCUPIED.pack(slice_, parent_tables.sum())
    draws = model.contexts.draw_appetite(context_tables, rng), rng.gamma(weights)
    yield _draw_records(sweep).pack(
        slice_, _TABLES.origins(rows), *(draw[word_indices] for draw in draws)
    )


def _sample_context_tables(
    model: _Model, sweep: int, totals: _ParentTotals, shard: int, rows: pa.Table
) -> np.ndarray:
    """Sample a shard's table counts given the draws of a sweep.

    Sampling is seeded, so the result can be recomputed instead of stored.
    """
    contexts, words, customers = _WORD_TABLE_COUNTS.read(rows)
    rate_factors, weights = _draw_records(sweep).read(rows)
    rates = (
        rate_factors[contexts]
        * model.parent_probability(weights.astype(float), totals)[words]
    )
    rng = np.random.default_rng([model.seed, sweep, 2, shard])
    return model.contexts.draw_tables(customers, rates, rng)


def _resample_contexts(
    model: _Model, sweep: int, totals: _ParentTotals, shard: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    contexts, words, _ = _WORD_TABLE_COUNTS.read(rows)
    tables = _sample_context_tables(model, sweep, totals, shard, rows)
    yield _pack_table_counts(
        _TABLES, model, shard, *_SHARD_VOCABULARY.read(rows), contexts, words, tables
    )


def _compute_pair_terms(
    model: _Model, sampled: dict[int, _ParentTotals], shard: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    *_, customers = _WORD_TABLE_COUNTS.read(rows)
    table_sum = sum(
        _sample_context_tables(model, *sample, shard, rows)
        for sample in sampled.items()
    )
    discount = model.contexts.discount
    weights = np.concatenate(
        [[0, 1 - discount], customers - discount * table_sum / len(sampled)]
    )
    [slots] = _SLOTS.read(rows)
    yield _PAIR_TERMS.pack(shard, _SLOTS.origins(rows), weights[slots])


def _compute_word_terms(
    model: _Model, samples: int, totals: _ParentTotals, slice_: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    counts, _, _, table_sum, weight_sum = _VOCABULARY.read(rows)
    terms = (
        counts,
        model.contexts.parent_weight(table_sum / samples),
        model.parent_probability(weight_sum / samples, totals),
    )
    [word_indices] = _WORD_INDICES.read(rows)
    yield _WORD_TERMS.pack(
        slice_, _WORD_INDICES.origins(rows), *(term[word_indices] for term in terms)
    )


def _score_block(
    model: _Model, smoothed_total: int, number: int, rows: pa.Table
) -> Iterator[pa.RecordBatch]:
    block = _Block(rows)
    pair_indices = block.pairs(model, *_WORD_INDICES.read(rows))[0]
    counts, parent_weights, parent_probabilities = _WORD_TERMS.read(rows)
    [pair_weights] = _PAIR_TERMS.read(rows)
    words = block.tokens
    contexts = np.roll(block.tokens, 1)
    backoff_mass = parent_weights[contexts] * parent_probabilities[words]
    # Every training token has one successor, so a word's count is its restaurant's customer count.
    normalizer = model.contexts.strength + counts[contexts]
    probabilities = (pair_weights[pair_indices] + backoff_mass) / normalizer

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, block.offsets[:-1])

    yield pa.record_batch(
        {
            "doc_id": block.documents["doc_id"],
            "learned": block.documents["learned"],
            "n_tokens": np.diff(block.offsets),
            "n_known": sum_per_document(np.sign(counts)[words]),
            "unigram_score": sum_per_document(
                np.log10((counts + 1) / smoothed_total)[words]
            ),
            "score": sum_per_document(np.log10(np.minimum(probabilities, 1))),
        }
    )


def _sum_by_index(
    indices: np.ndarray, weights: np.ndarray | None, size: int
) -> np.ndarray:
    return np.bincount(indices, weights, size).astype(np.int64)
