"""Type-aware access to JSON stored as Spark variants.

Feeds mix types freely, and `0`, `"0"` and `false` have different meanings. Variants preserve
these distinctions, which would be lost by reading every value as a string.
"""

import json
import sys
import uuid
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from placegraph.functions.text import look_up

# Pickle the fallback parser by value so executors do not need this module installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Random sentinel that will not collide with payload content.
_LITERAL_MARKER = uuid.uuid4().hex
# Captures everything before the next unquoted number or boolean, then the literal itself.
_NEXT_LITERAL = r'\G((?:[^"0-9tf-]++|"(?:[^"\\]++|\\.)*+")*+)(true|false|[0-9eE.+-]++)'

_EMPTY_JSON = ("null", '""', "[]", "{}")
_FALSY_JSON = (*_EMPTY_JSON, "false", "0", "0.0", "-0.0")

# Maps `schema_of_variant` prefixes to JSON types. Numbers are omitted: they have many SQL types.
_TYPE_PREFIXES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}


def parse(text: Column) -> Column:
    """Parse exactly one JSON value, or return null. Read the result with `Json.parsed`.

    Spark's parser ignores trailing content, such as an appended error page. To detect it, the text
    is wrapped in an array followed by a sentinel, which must be parsed as the second element.
    Spark also rejects duplicate keys and very large values; `with_records` handles those cases.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_LITERAL_MARKER}"]')))
    return get(
        F.filter(
            array(wrapped),
            lambda value: Json(value)[1].cast("string") == _LITERAL_MARKER,
        ),
        0,
    )


def with_records(
    df: DataFrame, body: Column, key: Column | str | None, record_type: str = "variant"
) -> DataFrame:
    """Add `answer` (the body in the format returned by `parse`) and its `records` array.

    If `key` is null, the body itself is the array. Otherwise the array is read from that key of an
    object, and a missing or null value is treated as empty. `records` is null for any other body
    structure, and elements that cannot be cast to `record_type` are null. Duplicate keys resolve
    to the last value.

    Only bodies that Spark's parser rejects fall back to a Python UDF, which splits the valid ones
    into individual records, so there is no limit on body size.
    """
    key = lit(key).cast("string")
    response = Json.parsed(col("answer"))
    path = concat_ws("", lit(response.path), concat(lit('["'), key, lit('"]')))
    is_missing = (
        response.is_object() & try_variant_get("answer", path, "string").isNull()
    )
    records = coalesce(
        transform(
            "_cut.records",
            lambda record: Json(try_parse_json(record)).cast(record_type),
        ),
        try_variant_get("answer", path, f"array<{record_type}>"),
        when(is_missing, array()),
    )
    split_udf = arrow_udf(_split_bodies, "rest string, records array<string>")
    return (
        df.withColumn("answer", parse(body))
        .withColumn("_cut", split_udf(when(col("answer").isNull(), body), key))
        .withColumn("answer", coalesce("answer", parse(col("_cut.rest"))))
        # The generator blocks predicate pushdown, which would make downstream filters re-parse.
        .withColumn("records", explode_outer(array(records)))
        .drop("_cut")
    )


def _split_bodies(bodies: pa.Array, keys: pa.Array) -> pa.Array:
    splits = map(_split_body, bodies.to_pylist(), keys.to_pylist())
    return pa.array(
        splits, pa.struct({"rest": pa.string(), "records": pa.list_(pa.string())})
    )


def _split_body(
    body: str | None, key: str | None
) -> tuple[str, list[str] | None] | None:
    """Split a body into its JSON envelope (records removed) and one JSON string per record."""

    def parse_clamped_float(number: str) -> float:
        return max(-sys.float_info.max, min(float(number), sys.float_info.max))

    try:
        # `int` rejects NaN and Infinity, which are not valid JSON.
        payload = json.loads(
            body or "", parse_float=parse_clamped_float, parse_constant=int
        )
    except (ValueError, RecursionError):
        return None
    container = payload if key and isinstance(payload, dict) else {None: payload}
    if not isinstance(records := container.get(key), list):
        return json.dumps(payload), None
    json_records = [json.dumps(record) for record in records]
    records.clear()
    return json.dumps(payload), json_records


def quote_literals(text: Column) -> Column:
    """Quote and mark the numbers and booleans in valid JSON so parsing preserves their text."""
    return regexp_replace(text, _NEXT_LITERAL, f'$1"{_LITERAL_MARKER}$2"')


def raw_text(field: Column) -> Column:
    """Restore the original literals in a string field parsed from `quote_literals` output."""
    unquoted = regexp_replace(field, f'"?{_LITERAL_MARKER}([^"]*)"?', "$1")
    return when(field.contains(_LITERAL_MARKER), unquoted).otherwise(field)


def raw_boolean(field: Column) -> Column:
    """Decode a boolean quoted by `quote_literals`, or return null for any other value."""
    return look_up(
        field, {f"{_LITERAL_MARKER}true": True, f"{_LITERAL_MARKER}false": False}
    )


@dataclass(frozen=True)
class Json:
    """Lazy accessor for a path in a variant. Only the final requested value is extracted.

    Keys must match exactly. Accessors return null if the value is missing or has a different type.
    """

    root: Column
    path: str = "$"

    @classmethod
    def parsed(cls, column: Column) -> "Json":
        """Return an accessor for the value in a `parse` result."""
        return cls(column)[0]

    def __getitem__(self, segment: str | int) -> "Json":
        suffix = f"[{segment}]" if isinstance(segment, int) else f'["{segment}"]'
        return Json(self.root, self.path + suffix)

    def cast(self, data_type: str) -> Column:
        """Cast the value to `data_type`, using Spark's usual coercion between scalar types."""
        return try_variant_get(self.root, self.path, data_type)

    def text(self) -> Column:
        return when(self._sql_type() == "STRING", self.cast("string"))

    def boolean(self) -> Column:
        return when(self._sql_type() == "BOOLEAN", self.cast("boolean"))

    def number(self) -> Column:
        return when(~self._sql_type().isin("STRING", "BOOLEAN"), self.cast("double"))

    def integer(self) -> Column:
        """Return the value if it is a whole number that fits in 32 bits."""
        number = self.number()
        return when(number % 1 == 0, number.try_cast("int"))

    def big_integer(self) -> Column:
        """Return the value if it is a 64-bit integer written without a fraction or exponent."""
        return when(self._sql_type() == "BIGINT", self.cast("bigint"))

    def text_list(self) -> Column:
        """Return the value if it is an array containing only strings and nulls."""
        is_string_array = self._sql_type().isin("ARRAY<STRING>", "ARRAY<VOID>")
        return when(is_string_array, self.cast("array<string>"))

    def entries(self, element_type: str = "variant") -> Column:
        """Return the array's elements. With a struct `element_type`, non-objects become null."""
        return self.cast(f"array<{element_type}>")

    def entries_under(self, key: str, element_type: str = "variant") -> Column:
        """Return the array at an object's `key`, or an empty array if it is missing or null."""
        is_missing = self.is_object() & self[key].cast("string").isNull()
        return coalesce(self[key].entries(element_type), when(is_missing, array()))

    def first_truthy(self, *keys: str) -> Column:
        """Return the first value among `keys` that is not missing, false, zero or empty, as text."""
        values = [self[key] for key in keys]
        return coalesce(
            *(
                when(~v._json_text().isin(*_FALSY_JSON), v.cast("string"))
                for v in values
            )
        )

    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    def is_filled(self) -> Column:
        """Check that the value exists and is not null or an empty string, array or object."""
        return ~coalesce(self._json_text(), lit("null")).isin(*_EMPTY_JSON)

    def type_name(self) -> Column:
        """Return the JSON type: string, number, boolean, null, array or object."""
        json_type = look_up(self._sql_type().substr(1, 3), _TYPE_PREFIXES)
        return when(self._variant().isNotNull(), coalesce(json_type, lit("number")))

    def _variant(self) -> Column:
        return self.root if self.path == "$" else self.cast("variant")

    def _sql_type(self) -> Column:
        return schema_of_variant(self._variant())

    def _json_text(self) -> Column:
        return to_json(self._variant())
