from collections import Counter

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from placegraph.llm.tokens import word_tokens
from placegraph.workspace import stage
from tests.llm.support import (
    row_multiset,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

# The toxic word and the password are synthetic test data.
BENCHMARK_ITEM = generate_text(5000, 25)
TOXIC_DOCS = [
    (n, f"{generate_text(n, 20)} grobble {generate_text(n + 700, 20)}")
    for n in range(30)
]
CLEAN_DOCS = [(n, generate_text(n, 200)) for n in range(100, 160)]
DUPLICATE_DOCS = [
    (200, generate_text(100, 200)),
    (201, generate_text(101, 200) + "more"),
]
CONTAMINATED_DOCS = [(202, generate_text(202, 50) + BENCHMARK_ITEM)]
DOC_WITH_SECRET = (203, "use password=hunter22 now")


@pytest.fixture
def tables(spark, tmp_path):
    documents_df = make_documents_df(
        spark,
        [
            *TOXIC_DOCS,
            *CLEAN_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            DOC_WITH_SECRET,
            *make_edge_case_documents(),
        ],
    )
    labels = [*((n, 1) for n, _ in TOXIC_DOCS[:25]), *((n, 0) for n, _ in CLEAN_DOCS)]
    for name, df in {
        "documents": documents_df.withColumn("n_chars", length("text").cast("long")),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_rows(spark, tables):
    documents_df = spark.read.parquet(f"{tables}/documents.parquet")
    duplicate_rows = row_multiset(make_edge_case_documents()) - row_multiset(
        set(make_edge_case_documents())
    )
    removals_by_stage = [
        row_multiset(TOXIC_DOCS),
        row_multiset(DUPLICATE_DOCS) + duplicate_rows,
        row_multiset(CONTAMINATED_DOCS),
        row_multiset([DOC_WITH_SECRET]),
    ]
    for (_, stage_fn), expected_removed in zip(
        corpus_pipeline.STAGES, removals_by_stage
    ):
        output_df = stage(stage_fn(spark, documents_df, tables))
        assert output_df.dtypes == documents_df.dtypes
        before, after = (
            row_multiset(df.select("doc_id", "text").collect())
            for df in (documents_df, output_df)
        )
        assert before - after == expected_removed
        documents_df = output_df

    assert after - before == row_multiset([(203, "use [REDACTED] now")])
    assert documents_df.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()
    first_chunks_df = corpus_pipeline.pack_sequences(
        spark, documents_df, tables
    ).filter("piece = 0")
    assert row_multiset(first_chunks_df.select("doc_id").collect()) == row_multiset(
        documents_df.select("doc_id").collect()
    )


def test_export_writes_redacted_documents_and_all_their_tokens(spark, tables):
    corpus_pipeline.export(spark, tables, f"{tables}/out", word_tokens("$"))
    documents, sequences = (
        spark.read.parquet(f"{tables}/out/{name}.parquet").collect()
        for name in ("documents", "sequences")
    )
    assert {row.doc_id for row in documents} == {
        n for n, _ in [*CLEAN_DOCS, DOC_WITH_SECRET, *make_edge_case_documents()]
    }
    token_counts = Counter(token for row in sequences for token in row.tokens)
    word_counts = Counter(
        word.decode() for row in documents for word in (row.text or "").encode().split()
    )
    assert token_counts == word_counts + Counter({"$": len(documents)})
    assert token_counts["[REDACTED]"] == 1


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name, schema in {
        "documents": "doc_id long, text string, source string",
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
