"""Parse and clean raw strings. Invalid values become null instead of raising errors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    create_map,
    format_string,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

# Patterns end in \z because $ would also match before a trailing newline.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"\A[0-9]{2}:[0-9]{2}\z"
_CLOCK_TIME = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def parse_number(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(value) < math.inf), value)


def parse_integer(text: Column) -> Column:
    """Parse a number and truncate it toward zero. Return null on 32-bit overflow."""
    return parse_number(text).try_cast("int")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(DATE_PATTERN) & (text >= "0001"), text.try_cast("date"))


def parse_minute_of_day(text: Column) -> Column:
    """Parse a time in strict HH:mm format into minutes since midnight."""
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int")
    return when(text.rlike(_CLOCK_TIME), minutes)


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only spaces. Tabs and other whitespace are not blank."""
    return text.isNull() | (trim(text) == "")


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` removes only spaces."""
    return regexp_replace(text, _OUTER_WHITE_SPACE, "")


def title_case(text: Column) -> Column:
    """Capitalise each sequence of letters, e.g. taxi_ranks becomes Taxi_Ranks."""
    segments = split(text, r"(?<=\P{L})(?=\p{L})")
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def words(text: Column) -> Column:
    """Tokenise text into lowercase words of Unicode letters, preserving order and duplicates."""
    letters_only = regexp_replace(text, r"\P{L}+", " ")
    return array_remove(split(lower(letters_only), " "), "")


def numbered_id(prefix: str, town_id: Column, number: Column) -> Column:
    """Build an id such as velo_12_07. The number is zero-padded to two digits, never truncated."""
    return format_string(f"{prefix}_%d_%02d", town_id, number)


def look_up(key: Column, mapping: dict) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is not found."""
    literals = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*literals), key)
