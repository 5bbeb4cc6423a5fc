"""Benchmark contamination detection that is robust to substituted numbers, names and units.

Documents and benchmark items are tokenized twice: as lowercase words, and as a template in which
every number, name and unit is a typed slot. Sliding windows of both tokenizations are joined on
their hashes. Matching windows with the same offset between document and item position form a
passage. A passage is a leak if it is long enough and its slot values map consistently to the
item's: equal values stay equal, and distinct values stay distinct.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from placegraph.llm.arrays import (
    hash_windows,
    list_column,
    lengths_to_offsets,
    parent_indices,
)
from placegraph.llm.corpus import (
    split_batches,
    row_key,
    unique_column_name,
    sanitized_text,
)
from placegraph.llm.words import Words, hash_words, split_at_punctuation
from placegraph.operators.relational import repartition_small_scan
from placegraph.workspace import releases_stages, stage, stage_with_metrics

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money, etc. They are recognized only directly after a
# number, with or without a plural "s".
UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches foot feet ft yard mile mph mg g kg gram kilogram ton tonne ounce oz pound lb
    ml l liter litre gallon quart pint cup second minute hour day week month year
    cent dollar euro yen rupee usd eur percent degree watt volt joule calorie
""".split()

# Words that often start a sentence, so they are not treated as names even when capitalized.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does during each every
    find for from given how i if in is it its of on so solve suppose that the then there these this
    to we what when where which while who why with you
""".split()

# Pronouns change when a name is substituted, so templates normalize them to a single token. They
# are not slots, since "his" and "him" may both map to "her".
PRONOUNS = """
    he him his himself she her hers herself they them their theirs themselves
""".split()

_LITERAL, _NUMBER, _NAME, _UNIT, _PRONOUN, _OPENER = range(6)
_PLACEHOLDERS = hash_words(["", "<number>", "<name>", "<unit>", "<pronoun>"])
_LEXICON = {
    **dict.fromkeys(SENTENCE_OPENERS, _OPENER),
    **dict.fromkeys(PRONOUNS, _PRONOUN),
    **dict.fromkeys([*UNITS, *(f"{unit}s" for unit in UNITS)], _UNIT),
    **dict.fromkeys(NUMBER_WORDS, _NUMBER),
}

# Minimum item length, in words, needed to distinguish a leak from a chance match.
MIN_ITEM_WORDS = 4

# Maximum size, in 64-bit words (16 MiB), of the Bloom filter that prunes windows before the join.
_MAX_FILTER_WORDS = 1 << 21

_WINDOW_SCHEMA = (
    "hash long, verbatim boolean, width long, position long, start long, end long, "
    "slots array<long>"
)


class MatchConfig(NamedTuple):
    """Thresholds for reporting a passage as a leak.

    Attributes:
        window: window size in tokens. A shorter item forms a single window.
        min_windows: minimum number of aligned windows, capped at the item's window count.
            The defaults correspond to thirteen consecutive tokens.
        min_consistency: minimum fraction of slot value pairs consistent with a one-to-one mapping.
    """

    window: int = 8
    min_windows: int = 6
    min_consistency: float = 0.9


@releases_stages
def find_leaks(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document passage that matches a benchmark item (`item_id`, `text`).

    Case, punctuation and whitespace are ignored. Null texts and items with fewer than
    `MIN_ITEM_WORDS` words never match. Passages of duplicate documents or items are reported once.

    Returns the document's `row` key, `item_id`, `start` and exclusive `end` in code points,
    `n_windows`, `consistency`, and whether the passage matched `verbatim` or by template.
    """
    items = benchmark.select("item_id", sanitized_text()).distinct()
    items = items.select(
        struct("item_id", xxhash64("text").alias("text")).alias("row"), "text"
    )
    item_windows, metrics = stage_with_metrics(
        _extract_windows(items, partial(_item_windows, matching.window)),
        count=count("*"),
        widths=collect_set("width"),
    )
    item_windows = item_windows.select(
        col("row").alias("item"),
        "hash",
        "verbatim",
        col("position").alias("item_position"),
        col("slots").alias("item_slots"),
    )
    window_counts = item_windows.groupBy("item", "verbatim").agg(
        count("*").alias("item_windows")
    )
    bloom_filter = _bloom_filter(item_windows, metrics["count"])
    document_windows = _extract_windows(
        repartition_small_scan(documents.select(row_key(), sanitized_text())),
        partial(_document_windows, sorted(metrics["widths"]), bloom_filter),
    )

    shift = (col("position") - col("item_position")).alias("shift")
    slot_pairs = array_distinct(
        flatten(collect_list(arrays_zip("item_slots", "slots")))
    )
    n_distinct = (
        F.size(array_distinct(f"fillings.{side}")) for side in ("item_slots", "slots")
    )
    consistency = coalesce(try_divide(least(*n_distinct), F.size("fillings")), lit(1.0))
    return (
        document_windows.join(item_windows, ["hash", "verbatim"])
        .groupBy("row", "item", "verbatim", shift)
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            count("*").alias("n_windows"),
            slot_pairs.alias("fillings"),
        )
        .join(stage(window_counts), ["item", "verbatim"])
        .filter(col("n_windows") >= least("item_windows", lit(matching.min_windows)))
        .withColumn("consistency", consistency)
        .filter(col("consistency") >= matching.min_consistency)
        .select(
            "row",
            "item.item_id",
            "start",
            "end",
            "n_windows",
            "consistency",
            "verbatim",
        )
    )


@releases_stages
def contamination_report(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, sorted `item_ids` and `leaks` for each input row."""
    passage = struct("start", "end", "item_id", "verbatim")
    leaks = find_leaks(documents, benchmark, matching)
    leaks = stage(
        leaks.groupBy("row").agg(sort_array(collect_list(passage)).alias("leaks"))
    )
    leaks_or_empty = coalesce("leaks", array())
    return (
        documents.select(row_key())
        .join(leaks, "row", "left")
        .select(
            "row.doc_id",
            col("leaks").isNotNull().alias("contaminated"),
            sort_array(array_distinct(leaks_or_empty["item_id"])).alias("item_ids"),
            leaks_or_empty.alias("leaks"),
        )
    )


@releases_stages
def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all columns."""
    join_key = unique_column_name(documents, "row")
    leak_keys = find_leaks(documents, benchmark, matching).select(
        col("row").alias(join_key)
    )
    keyed_documents = documents.withColumn(join_key, row_key())
    return keyed_documents.join(
        stage(leak_keys.distinct()), join_key, "left_anti"
    ).drop(join_key)


class _Tokenization(NamedTuple):
    """A batch of tokenized texts. A slot may span several words, such as a first and last name."""

    verbatim: bool
    tokens: np.ndarray
    values: np.ndarray  # hash of each token's underlying words
    is_slot: np.ndarray
    word_offsets: np.ndarray  # token boundaries, as word indices
    offsets: np.ndarray  # text boundaries, as token indices


def _tokenize(texts: pa.Array) -> tuple[Words, list[_Tokenization]]:
    words = split_at_punctuation(pc.utf8_lower(texts))
    n_words = len(words.hashes)
    lexicon_idx = pc.index_in(words.hashes, value_set=pa.array(hash_words(_LEXICON)))
    lexicon_types = np.array([*_LEXICON.values(), _LITERAL], np.uint8)[
        lexicon_idx.fill_null(-1).to_numpy()
    ]
    is_text_start = np.zeros(n_words + 1, bool)
    is_text_start[words.offsets] = True

    types = np.zeros(n_words, np.uint8)
    types[
        (split_at_punctuation(texts).hashes != words.hashes)
        & (lexicon_types != _OPENER)
    ] = _NAME
    types[(words.data[words.starts] - ord("0") < 10) | (lexicon_types == _NUMBER)] = (
        _NUMBER
    )
    types[
        (lexicon_types == _UNIT) & (np.roll(types, 1) == _NUMBER) & ~is_text_start[:-1]
    ] = _UNIT
    types[lexicon_types == _PRONOUN] = _PRONOUN

    is_token_start = is_text_start.copy()
    is_token_start[:-1] |= (types == _LITERAL) | (types != np.roll(types, 1))
    word_offsets = np.flatnonzero(is_token_start)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes)])
    values = np.diff(prefix_sums[word_offsets])
    types = types[word_offsets[:-1]]
    is_slot = (types != _LITERAL) & (types != _PRONOUN)
    tokens = np.where(types == _LITERAL, values, _PLACEHOLDERS[types])
    offsets = np.searchsorted(word_offsets, words.offsets)
    no_slots = np.zeros(n_words, bool)
    verbatim_offsets = np.arange(n_words + 1)
    return words, [
        _Tokenization(
            True, words.hashes, words.hashes, no_slots, verbatim_offsets, words.offsets
        ),
        _Tokenization(False, tokens, values, is_slot, word_offsets, offsets),
    ]


def _item_windows(
    window: int, reading: _Tokenization
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield item windows, masking out those that are mostly slots and would match anything."""
    widths = np.minimum(np.diff(reading.offsets), window)
    cumulative_slots = lengths_to_offsets(reading.is_slot)
    for width in np.unique(widths[widths >= min(window, MIN_ITEM_WORDS)]).tolist():
        hashes = hash_windows(reading.tokens, width)
        has_width = widths[parent_indices(reading.offsets)][: len(hashes)] == width
        slot_counts = cumulative_slots[width:] - cumulative_slots[:-width]
        yield width, hashes, has_width & (2 * slot_counts <= width)


def _document_windows(
    widths: Sequence[int], wanted: np.ndarray, reading: _Tokenization
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield document windows with a mask of those that pass the Bloom filter `wanted`."""
    for width in widths:
        hashes = hash_windows(reading.tokens, width)
        bits = wanted[(hashes >> 12 & np.uint64(len(wanted) - 1)).view(np.int64)]
        yield width, hashes, (
            bits >> (hashes & 63) & bits >> (hashes >> 6 & 63) & 1
        ) == 1


def _bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter that sets two bits of one 64-bit word per window hash.

    A saturated filter slows the join but does not affect correctness.
    """
    size = min(1 << (8 * n_windows).bit_length(), _MAX_FILTER_WORDS)
    bitmask_expr = "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(hash >>> 6 & 63))"
    filter_words = (
        windows.groupBy(
            shiftrightunsigned("hash", 12).bitwiseAND(size - 1).alias("index")
        )
        .agg(bit_or(expr(bitmask_expr)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(size, np.uint64)
    bitset[filter_words["index"].to_numpy()] = (
        filter_words["bits"].to_numpy().view(np.uint64)
    )
    return bitset


def _extract_windows(texts: DataFrame, select_windows: partial) -> DataFrame:
    """Tokenize `texts` (`row`, `text`) both ways and return one row per selected window."""

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, tokenizations = _tokenize(batch["text"])
            for tokenization in tokenizations:
                for width, hashes, mask in select_windows(tokenization):
                    yield _build_window_batch(
                        batch["row"], words, tokenization, width, hashes, mask
                    )

    return texts.mapInArrow(
        extract_batches,
        f"row {texts.schema['row'].dataType.simpleString()}, {_WINDOW_SCHEMA}",
    )


def _build_window_batch(
    row_keys: pa.Array,
    words: Words,
    reading: _Tokenization,
    width: int,
    hashes: np.ndarray,
    mask: np.ndarray,
) -> pa.RecordBatch:
    indices = np.flatnonzero(mask)
    indices = indices[
        indices + width
        <= reading.offsets[np.searchsorted(reading.offsets, indices, "right")]
    ]
    first_word = reading.word_offsets[indices]
    last_word = reading.word_offsets[indices + width] - 1
    text_indices, starts, ends = words.locate(first_word, last_word)
    token_indices = indices[:, None] + np.arange(width)
    is_slot = reading.is_slot[token_indices]
    slot_values = pa.array(reading.values[token_indices[is_slot]].view(np.int64))
    return pa.record_batch(
        {
            "row": row_keys.take(text_indices),
            "hash": hashes[indices].view(np.int64),
            "verbatim": np.full(len(indices), reading.verbatim),
            "width": np.full(len(indices), width),
            "position": indices - reading.offsets[text_indices],
            "start": starts,
            "end": ends,
            "slots": list_column(np.nonzero(is_slot)[0], len(indices), slot_values),
        }
    )
