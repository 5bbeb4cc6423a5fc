"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. Every stage except the last returns the retained rows with the same columns as its input.
Null and empty texts pass every filter, and an empty input produces an empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from placegraph.llm import packing
from placegraph.llm.corpus import eager_shuffle_cleanup, read_table, unique_column_name
from placegraph.llm.decontamination import drop_contaminated
from placegraph.llm.near_duplicates import drop_near_duplicates
from placegraph.llm.queries import toxicity_model
from placegraph.llm.secret_ledger import Ledger
from placegraph.llm.tokens import token_ids, word_tokens
from placegraph.llm.toxicity import drop_toxic
from placegraph.session import get_session
from placegraph.workspace import (
    release_staged,
    releases_stages,
    new_scratch_path,
    stage,
)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle overlap, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets without dropping rows, and recompute `n_chars` where the text changed."""
    original_hash_col = unique_column_name(docs, "text_before")
    ledger = Ledger(spark, new_scratch_path(spark, "ledger"))
    redacted_df = ledger.redact(docs.withColumn(original_hash_col, xxhash64("text")))
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        text_changed = xxhash64("text") != col(original_hash_col)
        n_chars = when(text_changed, text_length).otherwise(col("n_chars"))
        redacted_df = redacted_df.withColumn("n_chars", n_chars)
    return redacted_df.drop(original_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, each with mixed sources and no duplicates."""
    return packing.pack(packing.measure_documents(docs))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_per_class),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


@releases_stages
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet for the next stage."""
    return _run_stages(STAGES, spark, sf_dir)


@releases_stages
def export(spark: SparkSession, sf_dir: str, output: str, tokens: Column) -> None:
    """Write the cleaned `documents` and their training `sequences` under `output`."""
    cleaned_df = _run_stages(STAGES[:-1], spark, sf_dir)
    cleaned_df.write.parquet(f"{output}/documents.parquet")
    packing.training_sequences(cleaned_df, tokens).write.parquet(
        f"{output}/sequences.parquet"
    )


def _run_stages(
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
    spark: SparkSession,
    sf_dir: str,
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in stages:
        docs, previous_df = _run_stage_with_cleanup(stage_fn, docs, sf_dir), docs
        release_staged(previous_df)
    return docs


@releases_stages
def _run_stage_with_cleanup(
    function: Callable[..., DataFrame], docs: DataFrame, sf_dir: str
) -> DataFrame:
    with eager_shuffle_cleanup(docs):
        return stage(function(docs.sparkSession, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "inputs", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the kept documents and their sequences"
    )
    parser.add_argument(
        "--vocabulary", help="a tokenizer's JSON file; by default tokens are words"
    )
    parser.add_argument(
        "--end", default="<|endoftext|>", help="the token that ends each document"
    )
    args = parser.parse_args()
    spark = get_session()
    tokens = (
        token_ids(args.vocabulary, args.end)
        if args.vocabulary
        else word_tokens(args.end)
    )
    export(spark, args.inputs, args.output, tokens)


if __name__ == "__main__":
    main()
