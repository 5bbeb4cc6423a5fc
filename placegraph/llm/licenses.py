"""Licence detection that runs template automata over every document in a corpus."""

from collections import defaultdict
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import size, when

from placegraph.llm.arrays import hash_windows, list_column, struct_column
from placegraph.llm.corpus import doc_id, apply_text_udf
from placegraph.llm.license_markup import Automaton
from placegraph.llm.license_texts import MENTIONS, TEMPLATES
from placegraph.llm.words import Words, split_at_ascii_punctuation, split_at_punctuation
from placegraph.operators.relational import repartition_small_scan

_MATCHES_TYPE = "array<struct<label: string, word: long, start: long, end: long>>"


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    mentions: Iterable[tuple[str, str]] = MENTIONS,
) -> DataFrame:
    """Find the licences that each document grants or mentions.

    `templates` and `mentions` are (label, markup) pairs; see `license_markup`. Mentions are matched
    on words split at ASCII punctuation. Template matching also splits at typographic quotes and
    dashes. A null or empty text has no words and no matches. Matches that start at the same word
    are returned in template order.

    Returns `doc_id`; `n_words`; `mentions` and `licenses`, both arrays of `label`, zero-based first
    `word` index, and `start` and exclusive `end` in code points; and a `score` that is 1 if a
    template matched, 0.5 if a licence is only mentioned, and 0 otherwise.
    """
    scan_result = apply_text_udf(
        partial(_scan, _Scanner(mentions), _Scanner(templates)),
        f"n_words long, mentions {_MATCHES_TYPE}, licenses {_MATCHES_TYPE}",
    )
    score = (
        when(size("licenses") > 0, 1.0).when(size("mentions") > 0, 0.5).otherwise(0.0)
    )
    return (
        repartition_small_scan(documents.select(doc_id(), "text"))
        .select("doc_id", scan_result.alias("found"))
        .select("doc_id", "found.*")
        .withColumn("score", score)
    )


class _Scanner:
    """Automata indexed by their leading bigrams, so each runs only at candidate positions."""

    def __init__(self, templates: Iterable[tuple[str, str]]) -> None:
        self.by_opening = defaultdict(list)
        for label, markup in templates:
            automaton = Automaton(markup)
            for bigram in automaton.openings():
                [bigram_hash] = hash_windows(np.array(bigram, np.uint64), 2).tolist()
                self.by_opening[bigram_hash].append((label, automaton))

    def matches(self, words: Words) -> pa.Array:
        bigram_hashes = hash_windows(words.hashes, 2)
        is_candidate = pc.is_in(
            bigram_hashes, value_set=pa.array(self.by_opening, pa.uint64())
        )
        starts = np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False))
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        labels, spans = [], []
        for start, text_end in zip(starts.tolist(), text_ends.tolist(), strict=True):
            for label, automaton in self.by_opening[int(bigram_hashes[start])]:
                if length := automaton.longest_match(words.hashes[start:text_end]):
                    labels.append(label)
                    spans.append((start, start + length - 1))
        first_word, last_word = np.array(spans, np.int64).reshape(-1, 2).T
        text_indices, start, end = words.locate(first_word, last_word)
        word_indices = first_word - words.offsets[text_indices]
        match_structs = struct_column(
            label=pa.array(labels, "string"), word=word_indices, start=start, end=end
        )
        return list_column(text_indices, len(words.offsets) - 1, match_structs)


def _scan(mentions: _Scanner, templates: _Scanner, texts: pa.Array) -> pa.Array:
    words = split_at_ascii_punctuation(texts)
    return struct_column(
        n_words=np.diff(words.offsets),
        mentions=mentions.matches(words),
        licenses=templates.matches(split_at_punctuation(pc.utf8_lower(texts))),
    )
