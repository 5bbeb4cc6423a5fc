import random
import re
from itertools import combinations

import pytest

from placegraph.llm import queries
from placegraph.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sample,
)


def shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_near_duplicates(documents, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for _, text in documents]
    clusters = [{index} for index in range(len(documents))]
    for a, b in combinations(range(len(documents)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for index in merged:
                clusters[index] = merged
    for (doc_id, _), doc_shingles, cluster in zip(
        documents, shingle_sets, clusters, strict=True
    ):
        min_doc_id = min(
            (documents[i][0] for i in cluster if documents[i][0] is not None),
            default=None,
        )
        yield doc_id, len(doc_shingles), min_doc_id, doc_id == min_doc_id


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_clusters_match_brute_force_when_groups_exceed_cell_size(spark):
    words = [f"w{n}" for n in range(400)]
    documents = [
        *((n, mutate_text(generate_text(1, 150), n, n % 12)) for n in range(100, 190)),
        # Transitive matches: each document in this chain is similar only to its neighbours.
        *((200 + n, " ".join(words[8 * n : 8 * n + 100])) for n in range(30)),
        *((n, generate_text(2, 50)) for n in range(300, 340)),
        (1, "a b c d e"),
        (2, "A  b\tc d e f"),
        (3, "a b c d e x y"),
        (4, "ONE"),
        (5, "É"),
        (6, "é"),
        *make_edge_case_documents(),
    ]
    clusters_df = near_duplicate_classes(
        make_documents_df(spark, documents), SimilarityConfig(2), cell_size=16
    )
    assert row_multiset(clusters_df.drop("digest").collect()) == row_multiset(
        brute_force_near_duplicates(documents, 2)
    )


def test_report_matches_brute_force_on_sample_data(spark, small_dir):
    expected = row_multiset(
        brute_force_near_duplicates(sample("documents", "doc_id", "text"), 2)
    )
    assert row_multiset(queries.near_duplicates(spark, small_dir).collect()) == expected
    assert not all(is_canonical for *_, is_canonical in expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(3, 300)
    documents = [
        (2, text),
        (1, mutate_text(text, 1, 2)),
        (3, mutate_text(text, 2, 40)),
        *make_edge_case_documents(),
    ]
    documents_df = make_documents_df(spark, documents)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert row_multiset(row[:2] for row in deduplicated_df.collect()) == row_multiset(
        set(documents) - {(2, text)}
    )


def test_empty_table_has_no_clusters(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(("percent", "threshold"), [(80, 79), (100, 128), (1, 1)])
def test_match_threshold_is_derived_from_false_negative_rate(percent, threshold):
    assert SimilarityConfig(percent=percent).threshold == threshold
