"""Licence templates in SPDX-style markup, compiled into word-level automata.

    <<beginOptional>> ... <<endOptional>>    optional region; may be nested
    <<var;name="holder";words=1-20>>         any 1 to 20 words
    <<var;name="verb";match="is|are">>       one of the phrases that the pattern expands to
    <<var;name="year";match=".{0,20}">>      free text: any words, or none

Patterns made of literals, groups, `|` and `?` are expanded into phrases. Any other pattern matches
free text of up to forty words, or one word per five characters for `.{m,n}`. The `original`
attribute used in SPDX License List templates is ignored.

All other text is mandatory and must match word for word. Punctuation, whitespace and case are
ignored, following the SPDX matching guidelines. If free text, such as a copyright line, precedes
the first mandatory word, the match begins at that word.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa

from placegraph.llm.words import split_at_punctuation

# Wildcard transition key that matches any word. No word has this hash in practice.
ANY_WORD = 0

_FREE_TEXT_WORDS = 40
_CHARACTERS_PER_WORD = 5

_WORD_COUNT_TAG = re.compile(r'var;name="\w+";words=(\d+)-(\d+)')
_REPLACEABLE_TAG = re.compile(r'var;.*;\s*match="(.*)"\s*', re.DOTALL)
_TEMPLATE_SUFFIX = ".template.txt"


def read_templates(directory: str) -> list[tuple[str, str]]:
    """Return the label and markup of each `<label>.template.txt` in a local directory."""
    files = sorted(
        file
        for file in Path(directory).iterdir()
        if file.name.endswith(_TEMPLATE_SUFFIX)
    )
    return [
        (f.name.removesuffix(_TEMPLATE_SUFFIX).lower(), f.read_text("utf-8"))
        for f in files
    ]


class Automaton:
    """A position automaton with one state per template word. State 0 is the start state."""

    def __init__(self, markup: str) -> None:
        self.moves: list[dict[int, set[int]]] = [defaultdict(set)]
        frontier, optional_stack = {0}, []
        for index, part in enumerate(_split_markup(markup)):
            if index % 2 == 0:
                frontier = self._chain(frontier, _word_hashes(part))
            elif part.startswith("beginOptional"):
                optional_stack.append(frontier)
            elif part == "endOptional" and optional_stack:
                frontier = frontier | optional_stack.pop()
            elif count_range := _word_count_range(part):
                frontier = tail = self._chain(frontier, [ANY_WORD] * count_range[0])
                for _ in count_range[1:]:
                    tail = self._chain(tail, [ANY_WORD])
                    frontier = frontier | tail
            elif phrases := _accepted_phrases(part):
                frontier = set().union(
                    *(self._chain(frontier, _word_hashes(phrase)) for phrase in phrases)
                )
            else:
                raise ValueError(f"Unexpected markup in a licence template: <<{part}>>")
        self.accepting = frontier
        if optional_stack:
            raise ValueError("An optional region of a licence template is not closed.")
        if any(ANY_WORD in bigram for bigram in self.openings()) or frontier & {
            0,
            *self._seconds(),
        }:
            raise ValueError("A licence template must begin with two given words.")

    def openings(self) -> set[tuple[int, int]]:
        """Return the bigrams that can start a match."""
        return {
            (first, second)
            for first, states in self.moves[0].items()
            for state in states
            for second in self.moves[state]
        }

    def longest_match(self, words: Sequence[int]) -> int:
        """Return the length of the longest accepted prefix of `words`, or 0 if there is none."""
        states, longest = {0}, 0
        for length, word in enumerate(map(int, words), 1):
            states = {
                target
                for state in states
                for key in (word, ANY_WORD)
                for target in self.moves[state].get(key, ())
            }
            if not states:
                break
            if states & self.accepting:
                longest = length
        return longest

    def _seconds(self) -> set[int]:
        return set().union(*self.moves[0].values())

    def _chain(self, frontier: set[int], words: Iterable[int]) -> set[int]:
        for word in words:
            for state in frontier:
                self.moves[state][word].add(len(self.moves))
            frontier = {len(self.moves)}
            self.moves.append(defaultdict(set))
        return frontier


def _split_markup(markup: str) -> list[str]:
    """Split markup into alternating text and tags, dropping the header if it contains free text."""
    parts = re.split("<<(.*?)>>", markup, flags=re.DOTALL)
    depth = 0
    for index, part in enumerate(parts):
        if index % 2:
            depth += part.startswith("beginOptional") - (part == "endOptional")
        elif not depth and _word_hashes(part):
            return (
                parts[index:]
                if any(map(_word_count_range, parts[1:index:2]))
                else parts
            )
    return parts


def _word_count_range(tag: str) -> range | None:
    """Return the range of word counts that a free-text tag allows, or None for any other tag."""
    if count_match := _WORD_COUNT_TAG.fullmatch(tag):
        return range(int(count_match[1]), int(count_match[2]) + 1)
    if not (tag_match := _REPLACEABLE_TAG.fullmatch(tag)) or _accepted_phrases(tag):
        return None
    limit = re.fullmatch(r"\.\{\d+,(\d+)\}", tag_match[1])
    max_words = (
        math.ceil(int(limit[1]) / _CHARACTERS_PER_WORD) if limit else _FREE_TEXT_WORDS
    )
    return range(max_words + 1)


def _accepted_phrases(tag: str) -> list[str]:
    """Return the phrases a replaceable tag accepts, or an empty list if it cannot be expanded."""
    if not (tag_match := _REPLACEABLE_TAG.fullmatch(tag)):
        return []
    pattern = re.sub(r"\\s\*", " ?", tag_match[1].replace("(?:", "("))
    pattern = re.sub(r"\\s\+?|\\\W", " ", pattern)
    if re.search(r"[\\*+\[{]|\(\?", pattern):
        return []
    return sorted(_expand_pattern("(" + re.sub(r"([^)])\?", r"(\1)?", pattern) + ")"))


def _expand_pattern(pattern: str) -> set[str]:
    innermost = re.search(r"\(([^()]*)\)(\?)?", pattern)
    if not innermost:
        return {pattern}
    prefix = pattern[: innermost.start()]
    suffix = pattern[innermost.end() :]
    options = innermost[1].split("|") + ([""] if innermost[2] else [])
    return set().union(
        *(_expand_pattern(prefix + option + suffix) for option in options)
    )


def _word_hashes(text: str) -> list[int]:
    return split_at_punctuation(pa.array([text.lower()])).hashes.tolist()
