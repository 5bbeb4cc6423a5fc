import re

import pytest

from placegraph.llm import queries
from placegraph.llm.decontamination import contamination_report, drop_contaminated
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    sample,
)

# Synthetic benchmark questions written for these tests.
QUESTION_TEMPLATE = (
    "{0} has {2} of apples and gives some of them to {1} at the market. How many apples are left "
    "for {3} if {4} walks home with {5} of them?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "12 kg", "Alice", "Bob", "5 kg"
)
SUBSTITUTED_ITEM = QUESTION_TEMPLATE.format(
    "Mary Jane", "Émile", "3.5 pounds", "Mary Jane", "Émile", "two pounds"
)
INCONSISTENTLY_SUBSTITUTED_ITEM = QUESTION_TEMPLATE.format(
    "Ann", "Ben", "7 kg", "Carl", "Dora", "7 miles"
)
SHORT_BENCHMARK_ITEM = "which river crosses seven borders"

CONTAMINATED_DOCS = [
    (1, f"é😀 intro, {BENCHMARK_ITEM} and more"),
    (2, BENCHMARK_ITEM.upper().replace(" ", "  ")),
    (3, f"{generate_text(3, 30_000)} quiz, {SUBSTITUTED_ITEM}"),
    (4, f"“{SHORT_BENCHMARK_ITEM}?”"),
    (4, f"“{SHORT_BENCHMARK_ITEM}?”"),
    (None, BENCHMARK_ITEM),
]
CLEAN_DOCS = [
    (4, "a clean text with the same id"),
    (5, INCONSISTENTLY_SUBSTITUTED_ITEM),
    (6, BENCHMARK_ITEM[:50]),
    *make_edge_case_documents(),
]


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (11, SHORT_BENCHMARK_ITEM),
        (12, None),
        (13, "one"),
        (None, generate_text(1, 20)),
    ]
    return spark.createDataFrame(rows, "item_id long, text string")


def test_detects_verbatim_and_consistently_substituted_items(spark, items):
    rows = contamination_report(
        make_documents_df(spark, CONTAMINATED_DOCS + CLEAN_DOCS), items
    ).collect()
    assert row_multiset(
        (row.doc_id, row.contaminated, *row.item_ids) for row in rows
    ) == row_multiset(
        [
            *(
                (doc_id, True, 11 if doc_id == 4 else 10)
                for doc_id, _ in CONTAMINATED_DOCS
            ),
            *((doc_id, False) for doc_id, _ in CLEAN_DOCS),
        ]
    )
    passages = {
        (row.doc_id, leak.verbatim): dict(CONTAMINATED_DOCS)[row.doc_id][
            leak.start : leak.end
        ]
        for row in rows
        for leak in row.leaks
    }
    assert passages[1, True] == BENCHMARK_ITEM[:-1]
    assert passages[3, False] == SUBSTITUTED_ITEM[:-1] and (3, True) not in passages


def test_drops_only_contaminated_rows(spark, items):
    documents_df = make_documents_df(spark, CONTAMINATED_DOCS + CLEAN_DOCS)
    clean_df = drop_contaminated(documents_df, items)
    assert clean_df.columns == documents_df.columns
    assert row_multiset(row[:2] for row in clean_df.collect()) == row_multiset(
        CLEAN_DOCS
    )


def test_handles_empty_benchmark_or_corpus(spark, items):
    assert drop_contaminated(
        make_documents_df(spark, CONTAMINATED_DOCS), items.limit(0)
    ).count() == len(CONTAMINATED_DOCS)
    assert contamination_report(make_documents_df(spark, []), items).collect() == []


def test_report_matches_naive_13_gram_overlap_on_sample_data(spark, small_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in sample("benchmark", "text"))
    )
    expected = {
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in sample("documents", "doc_id", "text")
    }
    assert {
        row[:2] for row in queries.benchmark_leaks(spark, small_dir).collect()
    } == expected
    assert any(is_contaminated for _, is_contaminated in expected)


def test_detects_items_with_substituted_names_and_pronouns(spark):
    template = (
        "{0} has {1} pears in {3} bag. {2} gives {5} to {3} aunt, who thanks {4}. "
        "{2} then eats one on {3} way home. How many are left to {4}?"
    )
    item = template.format("Tom", 12, "He", "his", "him", 5)
    documents = [
        (1, generate_text(1, 30) + template.format("Ada", 30, "She", "her", "her", 7)),
        (
            2,
            "She has her bag, and he has his. They thank them on their way home to her aunt.",
        ),
    ]
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = sorted(
        contamination_report(
            make_documents_df(spark, documents), benchmark_df
        ).collect()
    )
    assert [row.item_ids for row in rows] == [[1], []]
