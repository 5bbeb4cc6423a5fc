import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from placegraph.functions import clock, geo, text
from placegraph.functions.json_values import Json, parse
from tests.support.tables import create_dataframe, rows


def assert_expression_results(spark, expression, cases: dict, data_type="string"):
    input_df = create_dataframe(
        spark, {"value": data_type}, [(value,) for value in cases]
    )
    result = rows(input_df.withColumn("result", expression(col("value"))))
    assert {row["value"]: row["result"] for row in result} == cases


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"12": 12.0, " -1.5 ": -1.5, "+.5": 0.5, "9.": 9.0, "1E2": 100.0}
    invalid = (
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "12,50",
        "5d",
        "0x10",
        "\t7",
        "7\n",
        "٣",
    )
    assert_expression_results(spark, text.parse_number, valid | dict.fromkeys(invalid))


def test_parse_integer_truncates_and_rejects_32_bit_overflow(spark):
    valid = {"12.7": 12, "-0.9": 0, "1e2": 100, "2147483647.9": 2**31 - 1}
    assert_expression_results(
        spark, text.parse_integer, valid | dict.fromkeys(("2147483648", "200-300"))
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = (
        "2026-7-5",
        "2026-02-29",
        "2026-07-05 ",
        "2026-07-05\n",
        "0000-01-01",
        "2026",
    )
    assert_expression_results(
        spark,
        text.parse_date,
        {"2028-02-29": date(2028, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_minute_of_day_accepts_only_valid_hh_mm(spark):
    invalid = dict.fromkeys(("24:00", "9:30", "20:60", "20:00:00", "20h00"))
    assert_expression_results(
        spark, text.parse_minute_of_day, {"00:00": 0, "23:59": 1439} | invalid
    )


def test_only_spaces_are_blank_but_all_whitespace_is_stripped(spark):
    assert_expression_results(
        spark,
        text.is_blank,
        {None: True, "": True, "  ": True, "\t": False, "\u00a0": False},
    )
    assert_expression_results(
        spark, text.strip, {"\u00a0\t a b\u3000\n": "a b", " ": "", None: None}
    )


def test_words_and_title_case_split_on_non_letters(spark):
    assert_expression_results(
        spark, text.words, {"L'Été, 2x ÉTÉ!": ["l", "été", "x", "été"], "42": []}
    )
    assert_expression_results(
        spark,
        text.title_case,
        {"taxi_ranks": "Taxi_Ranks", "BIG2été": "Big2Été", "": ""},
    )


def test_numbered_id_zero_pads_without_truncating(spark):
    cases = {7: "velo_3_07", 1234: "velo_3_1234"}
    assert_expression_results(
        spark, lambda number: text.numbered_id("velo", lit(3), number), cases, "int"
    )


def test_json_must_be_exactly_one_value(spark):
    malformed = (
        None,
        "",
        "[1",
        "[1]]",
        '{"a":1}}',
        "[1] <html>",
        "[1],[2]",
        "{'a':1}",
        "NaN",
    )
    malformed += ('{"a":1}}]<html>', '{"a":1},"x":1', '{"a":1}]<html>', '{"a":1},"x"')
    cases = {" [1] \n": "array", "null": "null"} | dict.fromkeys(malformed)
    assert_expression_results(
        spark, lambda body: Json.parsed(parse(body)).type_name(), cases
    )


def test_first_truthy_distinguishes_numbers_from_strings(spark):
    falsy = ("null", "false", "0", "0.0", "-0e3", '""', "[]", "{}")
    cases = {f'{{"a": {value}, "A": 5}}': "5" for value in falsy}
    cases |= {'{"a": "0"}': "0", '{"a": "false"}': "false", "{}": None, "[1]": None}
    assert_expression_results(
        spark, lambda body: Json.parsed(parse(body)).first_truthy("a", "A"), cases
    )


def test_text_list_accepts_only_string_and_null_elements(spark):
    invalid = dict.fromkeys(('["a", 1]', '[true, "a"]', '[["a"]]', '"[]"', "null"))
    cases = {'["a", null]': ["a", None], "[null]": [None], "[]": []} | invalid
    assert_expression_results(
        spark, lambda body: Json.parsed(parse(body)).text_list(), cases
    )


def test_date_extraction_and_timestamp_rounding_use_utc(spark):
    end_of_day = datetime(2026, 7, 5, 23, 59, 59)
    pre_epoch = datetime(1969, 12, 31, 0, 30)
    hour_cases = {
        end_of_day: datetime(2026, 7, 5, 23),
        pre_epoch: datetime(1969, 12, 31),
    }
    minute_cases = {end_of_day: datetime(2026, 7, 6), pre_epoch: pre_epoch}
    assert_expression_results(
        spark,
        clock.utc_day,
        {end_of_day: end_of_day.date(), pre_epoch: pre_epoch.date()},
        "timestamp",
    )
    assert_expression_results(
        spark, lambda ts: clock.floor_to(ts, clock.HOUR), hour_cases, "timestamp"
    )
    assert_expression_results(
        spark, lambda ts: clock.ceil_to(ts, clock.MINUTE), minute_cases, "timestamp"
    )


@pytest.mark.parametrize(
    "a, b, degrees_of_arc",
    [
        ((12.5, 40.0), (12.5, 40.0), 0),
        ((45.0, 5.0), (45.001, 5.0), 0.001),
        ((0.0, 179.5), (0.0, -179.5), 1),
        ((89.0, 0.0), (89.0, 180.0), 2),
        ((30.0, 10.0), (-30.0, -170.0), 180),
    ],
)
def test_haversine_returns_symmetric_great_circle_distance(spark, a, b, degrees_of_arc):
    forward, reverse = (geo.haversine_m(*map(lit, coords)) for coords in (a + b, b + a))
    expected = pytest.approx(math.radians(degrees_of_arc) * geo.EARTH_RADIUS_M)
    assert tuple(spark.range(1).select(forward, reverse).first()) == (
        expected,
        expected,
    )
