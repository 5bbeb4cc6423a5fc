import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from placegraph.llm import queries
from placegraph.llm.language_model import score_documents
from placegraph.llm.seating import RESTAURANT_CAPACITY, PitmanYorPrior
from tests.llm.support import make_documents_df, make_edge_case_documents, sample

END_TOKEN = None


def tokens(text):
    return [
        *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
        END_TOKEN,
    ]


def unigram_scores(documents, is_training):
    counts = Counter(
        t for doc_id, text in documents if is_training(doc_id) for t in tokens(text)
    )
    total = counts.total()
    for doc_id, text in documents:
        frequencies = [counts[token] for token in tokens(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        yield doc_id or 0, len(frequencies), sum(map(bool, frequencies)), total, score


def assert_scores_close(actual, expected):
    for row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert tuple(row[:-1]) == expected_row[:-1] and row[-1] == pytest.approx(
            expected_row[-1]
        )


class ChineseRestaurantProcess:
    """Reference sampler that adds or removes one customer at a time."""

    def __init__(self, prior, parent, uniform, rng):
        self.prior = prior
        self.parent = parent
        self.uniform = uniform
        self.draw = rng
        self.tables = defaultdict(list)
        self.customers = 0
        self.occupied = 0

    def new_table_weight(self, word):
        base_probability = (
            self.parent.probability(word) if self.parent else self.uniform
        )
        return self.prior.parent_weight(self.occupied) * base_probability

    def probability(self, word):
        discounted_count = sum(self.tables[word]) - self.prior.discount * len(
            self.tables[word]
        )
        return (discounted_count + self.new_table_weight(word)) / (
            self.prior.strength + self.customers
        )

    def move(self, word, delta):
        tables = self.tables[word]
        weights = [
            *(n - self.prior.discount for n in tables),
            self.new_table_weight(word),
        ]
        weights = weights if delta > 0 else list(tables)
        [table] = self.draw.choices(range(len(weights)), weights)
        num_tables_before = len(tables)
        tables.append(0)
        tables[table] += delta
        tables[:] = filter(None, tables)
        self.customers += delta
        self.occupied += len(tables) - num_tables_before
        if len(tables) != num_tables_before and self.parent:
            self.parent.move(word, delta)


def sequential_gibbs_scores(train_texts, test_texts, context_prior, parent_prior):
    rng = random.Random(0)
    train_bigrams = [
        bigram
        for text in train_texts
        for bigram in pairwise([END_TOKEN, *tokens(text)])
    ]
    parent = ChineseRestaurantProcess(
        parent_prior, None, 1 / (len({w for _, w in train_bigrams}) + 1), rng
    )
    contexts = defaultdict(
        lambda: ChineseRestaurantProcess(context_prior, parent, None, rng)
    )
    test_bigrams = [list(pairwise([END_TOKEN, *tokens(text)])) for text in test_texts]
    mean_probs = dict.fromkeys(
        (bigram for bigrams in test_bigrams for bigram in bigrams), 0.0
    )
    for sweep in range(30):
        for context, word in train_bigrams:
            if sweep:
                contexts[context].move(word, -1)
            contexts[context].move(word, 1)
        for context, word in mean_probs if sweep >= 10 else ():
            mean_probs[context, word] += contexts[context].probability(word) / 20
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in bigrams)
        for bigrams in test_bigrams
    ]


def generate_markov_text(seed, length=30):
    """Generate text in which each word depends mostly on the previous word."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(length):
        state = (3 * state + rng.choice([1, 1, 1, 2, rng.randrange(40)])) % 40
        words.append(f"w{state}")
    return " ".join(words)


def test_scores_match_sequential_sampler_and_beat_unigram_baseline(spark):
    documents = [(n, generate_markov_text(n)) for n in range(100)]
    priors = PitmanYorPrior(0.6, 2.0), PitmanYorPrior(0.5, 1.0)
    is_training = col("doc_id") < 80
    scores_df = score_documents(
        make_documents_df(spark, documents),
        is_training,
        *priors,
        4,
        5,
        block_bytes=1200,
    )
    held_out = sorted(scores_df.filter(~col("learned")).collect())
    texts = [text for _, text in documents]
    expected = sequential_gibbs_scores(texts[:80], texts[80:], *priors)
    assert [row.score for row in held_out] == pytest.approx(expected, rel=0.03)
    assert sum(row.score for row in held_out) == pytest.approx(sum(expected), rel=0.005)
    assert all(row.score > row.unigram_score for row in held_out)


def test_edge_case_documents_are_counted_and_scored(spark):
    documents = make_edge_case_documents()
    rows = score_documents(
        make_documents_df(spark, documents), col("doc_id") > 0, burn_in=0, samples=1
    )
    rows = rows.collect()
    assert_scores_close(
        [
            (r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.unigram_score)
            for r in rows
        ],
        unigram_scores(documents, lambda doc_id: (doc_id or 0) > 0),
    )
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in rows)


@pytest.mark.parametrize("documents", [[], [(1, "never learned")]])
def test_empty_training_set_yields_zero_scores(spark, documents):
    rows = score_documents(
        make_documents_df(spark, documents), lit(False), burn_in=0, samples=1
    ).collect()
    assert [(row.n_known, row.score) for row in rows] == [(0, 0.0)] * len(documents)


def test_report_base_scores_match_unigram_reference_on_sample_data(spark, small_dir):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = queries.language_model_scores(spark, small_dir).collect()
    assert all(row.held_out != is_training(row.doc_id) for row in rows)
    assert_scores_close(
        [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows],
        unigram_scores(sample("documents", "doc_id", "text"), is_training),
    )


def test_sampled_table_counts_match_exact_distribution():
    prior = PitmanYorPrior(0.3, 1.0)
    rate = 0.8
    rng = np.random.default_rng(0)
    weights = np.array([0.7 * 1.7 * rate, 3 * 0.7 * rate**2, rate**3])
    table_counts = prior.draw_tables(np.full(50_000, 3), np.full(50_000, rate), rng)
    assert np.bincount(table_counts)[1:] / 50_000 == pytest.approx(
        weights / weights.sum(), abs=0.01
    )

    customer_counts = np.array([0, 1, RESTAURANT_CAPACITY, 10**12])
    table_counts = prior.draw_tables(customer_counts, np.full(4, rate), rng)
    assert (
        (np.minimum(customer_counts, 1) <= table_counts)
        & (table_counts <= customer_counts)
    ).all()
