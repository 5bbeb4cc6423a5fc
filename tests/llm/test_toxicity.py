import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from placegraph.llm import crf, queries, toxicity
from placegraph.llm.corpus import SPANS_TYPE
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sample,
)
from tests.support.tables import sample_dir

# Synthetic toxic phrase for these tests.
TOXIC_PHRASE = "grobble snarf"


def insulting(seed):
    prefix = generate_text(seed, random.Random(seed).randrange(40))
    return f"{prefix}{TOXIC_PHRASE} {generate_text(-seed - 1000, 20)}", (
        len(prefix),
        len(prefix) + len(TOXIC_PHRASE),
    )


@pytest.mark.parametrize("copies", [1, 300])
def test_forward_backward_matches_sum_over_all_tag_sequences(copies):
    emissions = np.random.default_rng(0).normal(size=7) * 2
    linked = np.array([False, True, True, False, True, True, True])
    coupling = 1.3
    tags = np.array(list(product([0, 1], repeat=7)))
    pair_counts = (tags[:, 1:] * tags[:, :-1] * linked[1:]).sum(axis=1)
    weights = np.exp(tags @ emissions + coupling * pair_counts)

    actual = crf.forward_backward(
        np.tile(emissions, copies), np.tile(linked, copies), coupling
    )
    assert actual.marginals == pytest.approx(
        np.tile(weights @ tags / weights.sum(), copies)
    )
    assert actual.tagged_pairs == pytest.approx(
        copies * weights @ pair_counts / weights.sum()
    )
    assert actual.log_partition == pytest.approx(copies * math.log(weights.sum()))


def test_model_trained_on_spans_predicts_correct_offsets(spark):
    annotated = [
        *((text, [span]) for text, span in map(insulting, range(40))),
        *((generate_text(n, 50), None) for n in range(100, 140)),
        (None, [None, (None, 3)]),
    ]
    train_df = spark.createDataFrame(annotated, f"text string, spans {SPANS_TYPE}")
    model = toxicity.train_from_spans(train_df)
    assert model.coupling > 0

    text, span = insulting(500)
    prefix = "😀 " + generate_text(7, 50_000)
    documents_df = make_documents_df(
        spark, [(1, text), (2, prefix + TOXIC_PHRASE.upper())]
    )
    first, second = sorted(toxicity.score_documents(documents_df, model).collect())
    assert list(map(tuple, first.spans)) == [span]
    assert list(map(tuple, second.spans)) == [
        (len(prefix), len(prefix) + len(TOXIC_PHRASE))
    ]
    assert min(first.score, second.score) > 0.9


def test_model_trained_on_labels_drops_toxic_documents_and_keeps_edge_cases(spark):
    clean_docs = [
        *((n, generate_text(n, 50)) for n in range(100, 200)),
        *make_edge_case_documents(),
    ]
    documents_df = make_documents_df(
        spark, [*((n, insulting(n)[0]) for n in range(40)), *clean_docs]
    )
    valid_labels = [*((n, 1) for n in range(30)), *((n, 0) for n in range(100, 190))]
    edge_case_labels = [(0, 0), (None, 1), (31, None), (9001, 1), (9006, 0), (777, 1)]
    labels_df = spark.createDataFrame(
        valid_labels + edge_case_labels, "doc_id long, toxic int"
    )
    filtered_df = toxicity.drop_toxic(
        documents_df, toxicity.train_from_labels(documents_df, labels_df)
    )
    assert filtered_df.columns == documents_df.columns
    assert row_multiset(row[:2] for row in filtered_df.collect()) == row_multiset(
        clean_docs
    )


@pytest.mark.parametrize("documents", [[], [(1, TOXIC_PHRASE), (2, None)]])
def test_scores_are_zero_without_labels(spark, documents):
    documents_df = make_documents_df(spark, documents)
    model = toxicity.train_from_labels(
        documents_df, documents_df.withColumn("toxic", lit(1)).limit(0)
    )
    scores = [
        row.score for row in toxicity.score_documents(documents_df, model).collect()
    ]
    assert scores == pytest.approx([0] * len(documents))


def test_held_out_accuracy_on_sample_data(spark):
    labels = dict(sample("labels", "doc_id", "toxic", size="sf0.1"))
    rows = (
        queries.toxicity_scores(spark, sample_dir("sf0.1")).filter("held_out").collect()
    )
    confusion_matrix = row_multiset(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 0
    )
    assert confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
