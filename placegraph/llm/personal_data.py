"""Detect personal data (PII) by bootstrapping from seed entities, using only DataFrame operations.

Seeds are values that pass strict format validation as an e-mail address, IP address, card number
or phone number. Their context words are lexical patterns. Patterns and instances form a bipartite
graph that is scored iteratively (after Agichtein and Gravano, "Snowball", 2000): a pattern's
confidence for a kind comes from the distinct instances it matches, and an instance's confidence
comes from the reliable patterns around it. Reliable patterns then label identifiers that no format
covers, such as a phone number without its country code after "call me on".
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    format_string,
    get,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    ltrim,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from placegraph.llm.corpus import row_key, unique_column_name, sanitized_text
from placegraph.llm.masking import masked_text
from placegraph.operators.relational import lookup_join
from placegraph.workspace import releases_stages, stage, stage_with_count


class SeedRule(NamedTuple):
    """A regex whose leftmost non-overlapping matches are seeds if they pass `is_valid`."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


class BootstrapConfig(NamedTuple):
    """Settings that control how confidence propagates from the seeds.

    Attributes:
        iterations: the number of pattern scoring rounds, each using the instances found so far.
        min_confidence: the minimum confidence for a pattern to count as reliable.
        doubt: a smoothing pseudo-count of unrelated instances added to every pattern.
        damping: the maximum confidence of a learned instance; a seed has confidence 1.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    doubt: float = 2.0
    damping: float = 0.95


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return concat(value, lit(".")).rlike(
        r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){4}$"
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(
        regexp_extract_all(reverse(value), lit("[0-9]"), lit(0)), luhn_term
    )
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_digits(value)).between(13, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows on very long runs of letters or digits.
SEED_RULES = (
    SeedRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    SeedRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    SeedRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    SeedRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_digits(value)).between(9, 15),
    ),
)

# Candidates for learned patterns: groups of digits, or a single word containing a digit or an @.
_IDENTIFIER = (
    r"(?<![\w@.+%/-])(?:\(?[0-9]++(?:\)?[ ./-]\(?[0-9]++)++(?![\w@])"
    r"|(?=[\w.+%/-]*?[0-9@])[\w@]++(?:[.+%/-][\w@]++)*+)"
)
_IDENTIFIER_LENGTHS = (6, 64)
_MIN_IDENTIFIER_DIGITS = 4

_CONTEXT_CHARACTERS = 64

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, seed: boolean, confidence: double>>"


@releases_stages
def find_personal_data(
    documents: DataFrame, bootstrapping: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` of personal data in its text.

    A span has a `kind`, `start` and exclusive `end` in code points, a `seed` flag and a
    `confidence`. Seeds come first, and each group is sorted by kind (in `SEED_RULES` order), then
    by start. Seeds of different kinds may overlap. Learned spans never overlap another span, and
    ties between kinds go to the earlier rule. Null or empty text has no spans. Duplicate texts do
    not increase a pattern's support.
    """
    return (
        documents.select(row_key())
        .join(_spans_by_row(documents, bootstrapping), "row", "left")
        .select(
            "row.doc_id", coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
        )
    )


@releases_stages
def redact_personal_data(
    documents: DataFrame, bootstrapping: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Mask each span that `find_personal_data` detects in `text` with its kind, such as `[PHONE]`.

    Overlapping spans share one mask. All rows and columns are preserved. Text without personal
    data is unchanged, and null text stays null.
    """
    key_col = unique_column_name(documents, "row")
    spans_col = unique_column_name(documents, "spans")
    text = masked_text(
        col(spans_col), lambda span: format_string("[%s]", upper(span["kind"]))
    )
    return (
        documents.withColumn(key_col, row_key())
        .join(
            _spans_by_row(documents, bootstrapping).toDF(key_col, spans_col),
            key_col,
            "left",
        )
        .withColumn("text", text)
        .drop(key_col, spans_col)
    )


def _spans_by_row(documents: DataFrame, bootstrapping: BootstrapConfig) -> DataFrame:
    """Return the `spans` for each `row` key that has at least one."""
    mentions = stage(find_mentions(documents))
    patterns = learn_patterns(mentions, bootstrapping)
    rank = array_position(array(*(lit(rule.kind) for rule in SEED_RULES)), col("kind"))
    best_match = F.max(struct("confidence", (-rank).alias("precedence"), "kind"))
    learned_spans = (
        mentions.filter(col("kind").isNull())
        .select("row", "start", "end", explode("patterns").alias("pattern"))
        .join(patterns, "pattern")
        .groupBy("row", "start", "end")
        .agg(
            best_match["kind"].alias("kind"),
            best_match["confidence"].alias("confidence"),
        )
        .withColumn("seed", lit(False))
    )
    seed_spans = mentions.filter(col("kind").isNotNull()).select(
        "row",
        "start",
        "end",
        "kind",
        lit(1.0).alias("confidence"),
        lit(True).alias("seed"),
    )
    span = struct("kind", "start", "end", "seed", "confidence").alias("span")
    sorted_spans = sort_array(collect_list(struct(~col("seed"), rank, span)))["span"]
    return stage(
        seed_spans.unionByName(learned_spans)
        .groupBy("row")
        .agg(sorted_spans.alias("spans"))
    )


def find_mentions(documents: DataFrame) -> DataFrame:
    """Extract all seeds, plus candidate identifiers (with a null `kind`) that overlap no seed.

    Returns the document's `row` key, `kind`, `start`, `end`, a hash of the value as `instance`,
    and its context `patterns`. Raw values are not included.
    """
    text, value = col("text"), col("value")
    searches = [
        *((rule.kind, rule.pattern) for rule in SEED_RULES),
        (None, _IDENTIFIER),
    ]
    matches = (
        documents.select("doc_id", sanitized_text())
        .filter(text.rlike("[0-9@]"))
        .select(row_key(), "text")
        .select(
            "row", inline(array(*(_find_matches(text, *search) for search in searches)))
        )
        .select("row", "kind", inline_outer(transform("values", _with_context)))
        .filter(value.isNotNull())
        .dropDuplicates(["row", "kind", "number"])
        .repartition("row")
    )
    # A match's end offset is the running total of the gap and match lengths for its regex.
    running_window = Window.partitionBy("row", "kind").orderBy("number")
    valid_matches = (
        matches.withColumn(
            "end", F.sum(col("gap") + length(value)).over(running_window)
        )
        .withColumn("start", col("end") - length(value))
        .filter(_is_valid(col("kind"), value, SEED_RULES))
    )
    is_seed = col("kind").isNotNull()
    row_window = Window.partitionBy("row")
    max_seed_end = F.max(when(is_seed, col("end"))).over(row_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        row_window.orderBy(desc("start"))
    )
    overlaps_seed = (max_seed_end > col("start")) | (next_seed_start < col("end"))
    return (
        valid_matches.withColumn("overlaps", coalesce(overlaps_seed, lit(False)))
        .filter(is_seed | ~col("overlaps"))
        .select(
            "row",
            "kind",
            "start",
            "end",
            xxhash64(lower(value)).alias("instance"),
            _context_patterns(col("before"), col("after")).alias("patterns"),
        )
    )


@releases_stages
def learn_patterns(
    mentions: DataFrame, bootstrapping: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each reliable `pattern` with the `kind` it predicts and its `confidence`."""
    edges = stage(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    degrees = edges.groupBy("pattern").agg(count("*").alias("instances"))
    seeds = mentions.filter(col("kind").isNotNull())
    seeds = seeds.select("instance", "kind", lit(1.0).alias("confidence"))

    def select_reliable_patterns(evidence: DataFrame) -> tuple[DataFrame, int]:
        instances = evidence.groupBy("instance", "kind").agg(
            F.max("confidence").alias("known")
        )
        support = lookup_join(edges, instances, ["instance"]).groupBy("pattern", "kind")
        confidence = col("support") / (col("instances") + bootstrapping.doubt)
        return stage_with_count(
            support.agg(F.sum("known").alias("support"))
            .join(degrees, "pattern")
            .select("pattern", "kind", F.round(confidence, 9).alias("confidence"))
            .filter(col("confidence") >= bootstrapping.min_confidence)
        )

    patterns, pattern_count = select_reliable_patterns(seeds)
    for _ in range(bootstrapping.iterations - 1 if pattern_count else 0):
        noisy_or = 1 - product(1 - col("confidence"))
        learned_instances = (
            edges.join(patterns, "pattern")
            .groupBy("instance", "kind")
            .agg((bootstrapping.damping * noisy_or).alias("confidence"))
        )
        patterns, _ = select_reliable_patterns(seeds.unionByName(learned_instances))
    return patterns


def _find_matches(text: Column, kind: str | None, pattern: str) -> Column:
    """Return the regex matches and the unmatched text before, between and after them."""
    return struct(
        lit(kind).cast("string").alias("kind"),
        regexp_extract_all(text, lit(pattern), lit(0)).alias("values"),
        split(text, pattern).alias("gaps"),
    )


def _with_context(value: Column, number: Column) -> Column:
    before = get("gaps", number)
    after = get("gaps", number + 1)
    return struct(
        number.alias("number"),
        value.alias("value"),
        length(before).alias("gap"),
        F.right(before, lit(_CONTEXT_CHARACTERS)).alias("before"),
        F.left(after, lit(_CONTEXT_CHARACTERS)).alias("after"),
    )


def _is_valid(kind: Column, value: Column, rules: Sequence[SeedRule]) -> Column:
    is_candidate = value.contains("@") | (
        length(_digits(value)) >= _MIN_IDENTIFIER_DIGITS
    )
    valid = when(
        kind.isNull(), length(value).between(*_IDENTIFIER_LENGTHS) & is_candidate
    )
    for rule in rules:
        valid = valid.when(kind == rule.kind, rule.is_valid(value))
    return valid


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns: one or two words before, one on each side, and two after.

    Only words on the same line are used. An underscore is the placeholder for the mention.
    """
    line = substring_index(before, "\n", -1), substring_index(after, "\n", 1)
    left, right = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), lit(0)) for side in line
    )

    def build_pattern(*offsets: int) -> Column:
        words = [
            (
                try_element_at(left if offset < 0 else right, lit(offset))
                if offset
                else lit("_")
            )
            for offset in offsets
        ]
        return ltrim(concat(*(part for word in words for part in (lit(" "), word))))

    templates = (-1, 0), (-2, -1, 0), (-1, 0, 1), (0, 1, 2)
    return array_compact(array(*(build_pattern(*template) for template in templates)))
