"""Predefined reports, each applying one corpus operator to the tables in a directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from placegraph.llm import language_model, packing, toxicity
from placegraph.llm.corpus import doc_id, id_fold, read_table
from placegraph.llm.crf import ChainModel
from placegraph.llm.decontamination import contamination_report
from placegraph.llm.licenses import scan_licenses
from placegraph.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from placegraph.llm.personal_data import SEED_RULES, find_personal_data
from placegraph.llm.repeated_passages import remove_repeats
from placegraph.llm.secret_ledger import BASE_RULES, Ledger
from placegraph.workspace import new_scratch_path


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger.

    Counts and `base_sha256` cover the three base rules; `spans` lists the findings of all rules.
    """
    documents = read_table(spark, sf_dir, "documents").select(doc_id(), "text")
    scanned = Ledger(spark, new_scratch_path(spark, "ledger")).scan(documents)
    return scanned.select(
        "doc_id", *_span_summary("secrets", [r.kind for r in BASE_RULES])
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of each document chunk in 2,048-token training sequences."""
    return packing.pack(
        packing.measure_documents(read_table(spark, sf_dir, "documents"))
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document repeats an earlier 100-byte window, and hash the rest."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, verbatim or with substituted values."""
    documents, benchmark = (
        read_table(spark, sf_dir, t) for t in ("documents", "benchmark")
    )
    spans = transform(
        "leaks", lambda leak: concat_ws(":", leak.item_id, leak.start, leak.end)
    )
    return contamination_report(documents, benchmark).select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("long").alias("n_items"),
        array_join(array_distinct(spans), ",").alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 80% of their word bigrams."""
    documents = read_table(spark, sf_dir, "documents")
    return near_duplicate_classes(documents, SimilarityConfig(shingle_words=2)).drop(
        "digest"
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> ChainModel:
    """Train the toxicity tagger on `documents` and `labels`, holding out one of five folds."""
    documents, labels = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return toxicity.train_from_labels(documents, labels.filter(~_label_is_held_out()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic spans, and whether its label was held out."""
    documents = read_table(spark, sf_dir, "documents")
    spans = transform("spans", lambda span: concat_ws(":", span.start, span.end))
    return toxicity.score_documents(documents, toxicity_model(spark, sf_dir)).select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join(spans, ",").alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds.

    `base_score` is the log10 probability under a unigram model with add-one smoothing.
    """
    documents = read_table(spark, sf_dir, "documents")
    return language_model.score_documents(documents, ~id_fold(7).eqNullSafe(2)).select(
        "doc_id",
        (~col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licenses each document mentions (`base_labels`); `labels` adds those it grants."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions")).alias("base_labels"),
        format_labels(concat("mentions", "licenses")).alias("labels"),
        "score",
    )


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the personal data in each document.

    Counts and `base_sha256` cover the seeds. `spans` also lists matches of learned patterns, under
    kinds such as `likely_phone`.
    """

    def prefix_learned_kind(span: Column) -> Column:
        kind = when(span.seed, span.kind).otherwise(concat(lit("likely_"), span.kind))
        return span.withField("kind", kind)

    findings = find_personal_data(read_table(spark, sf_dir, "documents"))
    return findings.withColumn("spans", transform("spans", prefix_learned_kind)).select(
        "doc_id", *_span_summary("spans", [rule.kind for rule in SEED_RULES])
    )


def _label_is_held_out() -> Column:
    return id_fold(5).eqNullSafe(0)


def _span_summary(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return counts per base kind, a hash of the base spans and all spans as `kind:start:end,...`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    ]
