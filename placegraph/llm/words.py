"""Splitting a column of texts into hashed words inside a task, without a loop over the texts."""

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placegraph.llm.arrays import to_byte_buffers, hash_slices, true_runs

# For each byte value, whether it belongs to a word.
_NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class Words(NamedTuple):
    """The words of several texts, laid end to end."""

    data: np.ndarray  # the UTF-8 bytes of the texts, each followed by a line break
    text_offsets: np.ndarray  # which bytes belong to which text
    offsets: np.ndarray  # which words belong to which text
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def locate(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """For runs of words: their text, and their start and exclusive end in code points."""
        texts = np.searchsorted(self.offsets, first, "right") - 1
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        origin, start, end = (
            position - np.searchsorted(continuations, position)
            for position in (
                self.text_offsets[texts],
                self.starts[first],
                self.ends[last],
            )
        )
        return texts, start - origin, end - origin


def split_at_whitespace(texts: pa.Array) -> Words:
    """Words between ASCII white space, with A to Z in lower case."""
    return _split(pc.ascii_lower(texts), _NON_WHITESPACE)


def split_at_ascii_punctuation(texts: pa.Array) -> Words:
    """Words of ASCII letters, digits and all that is not ASCII, with A to Z in lower case."""
    return _split(pc.ascii_lower(texts), _ALPHANUMERIC)


def split_at_punctuation(texts: pa.Array) -> Words:
    """Words in their own case, between ASCII, Latin-1 and typographic punctuation or spaces."""
    return _split(texts, _ALPHANUMERIC, typographic=True)


def hash_words(words: Iterable[str]) -> np.ndarray:
    """The hashes that these words have when a text is split."""
    data, offsets = to_byte_buffers(pa.array(list(words), pa.string()))
    return hash_slices(data, offsets[:-1], np.diff(offsets))


def _split(texts: pa.Array, word_bytes: bytes, typographic: bool = False) -> Words:
    nothing = pa.scalar("", texts.type)
    line_break = pa.scalar("\n", texts.type)
    data, text_offsets = to_byte_buffers(
        pc.binary_join_element_wise(texts, nothing, line_break)
    )
    in_word = np.frombuffer(bytearray(data).translate(word_bytes), bool)
    if typographic:
        # In UTF-8, U+0080 to U+00BF begin with C2, and U+2000 to U+2FFF with E2.
        for lead, length in ((0xC2, 2), (0xE2, 3)):
            marks = np.flatnonzero(data == lead)
            in_word[marks[:, None] + np.arange(length)] = False
    starts, ends = true_runs(in_word)
    offsets = np.searchsorted(starts, text_offsets)
    hashes = hash_slices(data, starts, ends - starts)
    return Words(data, text_offsets, offsets, starts, ends, hashes)
