"""Incremental secret scanning over every version of every file, with a ledger of scanned blobs.

Texts are keyed by SHA-256, and rules by a hash of their definition. The ledger records which rule
versions each blob has been scanned with, and where they matched. It stores only offsets, never
secret values. A scan processes only new (blob, rule) pairs: new content, or existing content under
a new rule.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from placegraph.llm.corpus import text_digest, unique_column_name, sanitized_text
from placegraph.llm.masking import masked_text
from placegraph.sources import folders
from placegraph.workspace import releases_stages, stage, stage_with_metrics

_FINDING_TYPE = pa.struct(
    [("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_ENTRY_SCHEMA = (
    "digest binary, rules array<string>, "
    "findings array<struct<rule: string, start: long, end: long>>"
)
_SECRETS_TYPE = "array<struct<kind: string, start: long, end: long>>"


class Rule(NamedTuple):
    """A detection rule that finds the leftmost non-overlapping matches of a regex.

    The pattern must be valid in both RE2 and `re`. A match whose last group has fewer than
    `min_value_length` characters is dropped.
    """

    kind: str
    pattern: str
    min_value_length: int = 0

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[match.lastindex or 0]) >= self.min_value_length:
                yield match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_value_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[0-9][A-Za-z0-9-]{16,}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s:/@]{1,64}:[^\s/@]{4,128}@"),
)


@dataclass(frozen=True)
class Ledger:
    """Scan history stored as one Parquet table per completed scan. Interrupted scans are ignored."""

    spark: SparkSession
    folder: str
    rules: Sequence[Rule] = RULES

    def entries(self) -> DataFrame:
        """Return one row per blob and scan: its `digest`, the `rules` applied and their `findings`."""
        scans = folders.list_committed_subfolders(self.spark, self.folder, "scan-*")
        if not scans:
            return self.spark.createDataFrame([], _ENTRY_SCHEMA).limit(0)
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            *(f"{self.folder}/{s}" for s in scans)
        )

    @releases_stages
    def update(self, versions: DataFrame) -> int:
        """Scan the `text` column incrementally and return the number of new (blob, rule) pairs."""
        applied_rules = (
            self.entries()
            .groupBy("digest")
            .agg(_flatten_distinct("rules").alias("seen"))
        )
        current_rules = array(*(lit(rule.version) for rule in self.rules))
        pending_rules = array_except(current_rules, coalesce("seen", array())).alias(
            "rules"
        )
        pending, metrics = stage_with_metrics(
            versions.select(text_digest())
            .distinct()
            .join(applied_rules, "digest", "left")
            .select("digest", pending_rules)
            .filter(size("rules") > 0),
            pairs=zeroifnull(F.sum(size("rules"))),
        )
        if metrics["pairs"]:
            # Deduplicate before the shuffle. If few blobs are pending, Spark pushes the semi join
            # below the deduplication, so previously scanned texts are not shuffled at all.
            blobs = (
                versions.select(text_digest(), sanitized_text())
                .dropDuplicates(["digest"])
                .join(pending, "digest", "left_semi")
                .join(pending, "digest")
            )
            scanned = blobs.mapInArrow(
                partial(_scan_blobs, tuple(self.rules)), _ENTRY_SCHEMA
            )
            folders.writer_with_success_marker(scanned).parquet(
                f"{self.folder}/scan-{uuid.uuid4().hex}"
            )
        return metrics["pairs"]

    def scan(self, versions: DataFrame, output_col: str = "secrets") -> DataFrame:
        """Update the ledger and add a column listing the secrets in each row's `text`.

        Rows are file versions and may have any other columns, such as path and commit. All rows are
        preserved, including duplicates; only an existing `output_col` is replaced. That column lists
        each secret's `kind`, `start` and exclusive `end` in code points, sorted by start and then by
        rule order. Null or empty text has no secrets.
        """
        self.update(versions)
        key_col = unique_column_name(versions, f"{output_col}_digest")
        secrets_by_digest = stage(
            self.entries()
            .filter(size("findings") > 0)
            .groupBy(col("digest").alias(key_col))
            .agg(self._current_secrets(_flatten_distinct("findings")).alias(output_col))
        )
        keyed = versions.withColumn(key_col, text_digest()).drop(output_col)
        no_secrets = array().cast(_SECRETS_TYPE)
        joined = keyed.join(secrets_by_digest, key_col, "left").drop(key_col)
        return joined.withColumn(output_col, coalesce(output_col, no_secrets))

    def redact(self, documents: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
        """Replace each secret in `text`, or each group of overlapping secrets, with `mask`.

        All rows and columns are preserved. Text without secrets is unchanged, and nulls stay null.
        """
        secrets_col = unique_column_name(documents, "secrets")
        text = masked_text(col(secrets_col), lambda _: lit(mask))
        return (
            self.scan(documents, secrets_col).withColumn("text", text).drop(secrets_col)
        )

    def _current_secrets(self, findings: Column) -> Column:
        """Drop findings from outdated rule versions, then sort the rest and label them by kind."""
        rule_versions = array(*(lit(rule.version) for rule in self.rules))
        kinds = array(*(lit(rule.kind) for rule in self.rules))
        ranked = transform(
            findings,
            lambda f: struct(
                f.start.alias("start"),
                (array_position(rule_versions, f.rule) - 1).cast("int").alias("rank"),
                f.end.alias("end"),
            ),
        )
        return transform(
            sort_array(F.filter(ranked, lambda f: f.rank >= 0)),
            lambda f: struct(get(kinds, f.rank), f.start, f.end),
        ).cast(_SECRETS_TYPE)


def _flatten_distinct(array_col: str) -> Column:
    """Aggregate a blob's arrays, one per scan, into a single array of distinct elements."""
    return array_distinct(flatten(collect_list(array_col)))


def _scan_blobs(
    rules: Sequence[Rule], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        findings: list[list[tuple]] = [[] for _ in range(len(batch))]
        blob_indices = pc.list_parent_indices(batch["rules"])
        pending_rules = batch["rules"].flatten()
        for rule in rules:
            version = rule.version
            rows = blob_indices.filter(pc.equal(pending_rules, version))
            texts = batch["text"].take(rows)
            # Use RE2 as a fast prefilter, then get the offsets with `re` on the matching texts only.
            has_match = pc.match_substring_regex(texts, rule.pattern)
            for row, text in zip(
                rows.filter(has_match), texts.filter(has_match), strict=True
            ):
                findings[row.as_py()] += [
                    (version, *span) for span in rule.spans(text.as_py())
                ]
        findings_array = pa.array(findings, pa.list_(_FINDING_TYPE))
        yield batch.select(["digest", "rules"]).append_column(
            "findings", findings_array
        )
