import hashlib
import re

import pytest
from pyspark.sql.functions import col

from placegraph.llm.merkle import (
    fingerprints,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.session import executed_plan


def root_hash(text):
    def hash_node(level, parts):
        return hashlib.sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()

    sections = [[]]
    for paragraph in re.split(r"(?<=\n)(?!\Z)", text or ""):
        sentences = re.split(r"(?<=[.!?] )(?!\Z)", paragraph)
        sections[-1].append(
            hash_node("paragraph", (hash_node("sentence", [s]) for s in sentences))
        )
        if len(paragraph) == 1 or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "document", (hash_node("section", section) for section in sections if section)
    )


def test_root_hashes_match_reference_without_python_udfs(spark):
    documents = [
        (1, "a\n\nb. c"),
        (2, "a\n\nb. c\n"),
        (3, "\n\n"),
        *make_edge_case_documents(),
    ]
    roots_df = fingerprints(make_documents_df(spark, documents)).select(
        "doc_id", "tree.hash", "tree.size"
    )
    expected = (
        (doc_id, root_hash(text), len(text or "")) for doc_id, text in documents
    )
    assert row_multiset(roots_df.collect()) == row_multiset(expected)
    assert not re.search("EvalPython|InArrow|InPandas", executed_plan(roots_df))


def test_similarity_is_length_weighted_sentence_overlap(spark):
    cases = [
        ("aaa. bb. c", "aaa. bb. c", 1.0),
        ("aaa. bb. c", "aaa. bb. ddddd", 9 / 15),
        ("aaa", "bbb", 0.0),
        ("aaa", "", 0.0),
        (None, "", 1.0),
    ]
    pairs_df = spark.createDataFrame(cases, "a string, b string, expected double")
    similarity = tree_similarity(merkle_tree(col("a")), merkle_tree(col("b")))
    for expected, actual in pairs_df.select("expected", similarity).collect():
        assert actual == pytest.approx(expected)


def test_tree_diff_locates_edited_sentences(spark):
    prefix = generate_text(1, 900) + "\n"
    suffix = "\n" + generate_text(2, 900)
    old_texts = {
        1: f"{prefix}Kept. Old é. End.{suffix}",
        2: "a\nb\n",
        3: "Gone.",
        5: None,
    }
    new_texts = {
        1: f"Intro\n{prefix}Kept. New 😀. End.{suffix}",
        2: "b\na\n",
        4: "Fresh.",
        5: "Filled.",
    }
    before_df, after_df = (
        fingerprints(
            make_documents_df(
                spark, [*texts.items(), *texts.items(), *make_edge_case_documents()]
            )
        )
        for texts in (old_texts, new_texts)
    )
    texts_by_change = {"removed": old_texts, "added": new_texts}
    edits = locate_edits(before_df, after_df).collect()
    actual = [
        (e.doc_id, e.change, texts_by_change[e.change][e.doc_id][e.start : e.end])
        for e in edits
    ]
    assert sorted(actual) == [
        (1, "added", "Intro\n"),
        (1, "added", "New 😀. "),
        (1, "removed", "Old é. "),
        (3, "removed", "Gone."),
        (4, "added", "Fresh."),
        (5, "added", "Filled."),
    ]
    assert all(len(edit.path) == 3 for edit in edits)


def test_empty_tables_have_no_fingerprints_or_edits(spark):
    empty_df = fingerprints(make_documents_df(spark, []))
    assert empty_df.collect() == locate_edits(empty_df, empty_df).collect() == []
