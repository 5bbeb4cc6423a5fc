"""Replacing spans of a text by masks, with SQL functions alone and in linear time."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    decode,
    element_at,
    encode,
    get,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from placegraph.llm.corpus import let, sanitized_text

# With four bytes to every code point, an offset is found without reading the text up to it.
_ENCODING, _WIDTH = "UTF-32", 4


def masked_text(spans: Column, mask: Callable[[Column], Column]) -> Column:
    """The `text` with each span (`start`, exclusive `end`; code points) replaced by its mask.

    Spans may come in any order. A run of overlapping ones gets one mask: that of the first to
    start, and among those the longest. A text with null or no spans is untouched, also a null one.
    """

    def sortable(span: Column) -> Column:
        longest_first = (-span["end"]).alias("precedence")
        return struct(
            span["start"].alias("start"), longest_first, mask(span).alias("mask")
        )

    layout = struct(
        encode(sanitized_text(), _ENCODING).alias("wide"),
        sort_array(transform(spans, sortable)).alias("openings"),
        sort_array(spans["end"]).alias("ends"),
    )
    return when(array_size(spans) > 0, let(layout, _apply_masks)).otherwise(col("text"))


def _apply_masks(layout: Column) -> Column:
    """A span opens a run if it starts once as many spans have ended as have started before it."""
    wide, ends = layout["wide"], layout["ends"]

    def between(start: Column, end: Column) -> Column:
        place = (_WIDTH * start + 1).cast("int")
        size = (_WIDTH * (end - start)).cast("int")
        # The decoder swallows a leading byte order mark, which must not be one of the text's own.
        return decode(
            concat(lit(codecs.BOM_UTF32_BE), wide.substr(place, size)), _ENCODING
        )

    def up_to_mask(span: Column, index: Column) -> Column:
        done = zeroifnull(get(ends, index - 1))
        return when(
            span["start"] >= done, concat(between(done, span["start"]), span["mask"])
        )

    rest = between(element_at(ends, -1), length(wide) / _WIDTH)
    return concat(array_join(transform(layout["openings"], up_to_mask), ""), rest)
