"""Typing and cleaning rules on hand-written values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.functions import dates, parse, text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


def many(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r["out"] for r in df.select(F.monotonically_increasing_id().alias("i"),
                                         expr.alias("out")).orderBy("i").collect()]


def test_clean_id_deletes_every_quote_then_trims(spark):
    assert one(spark, text.clean_id("v"), ' "a"b" ') == "ab"
    assert one(spark, text.clean_id("v"), '""') == ""
    assert one(spark, text.clean_id("v", strip_cr=True), '"x1"\r') == "x1"


def test_integers_are_sign_and_digits_only(spark):
    assert many(spark, parse.to_int("v"), [" 13 ", "4.0", "n/a", "", None, "-7", "+3",
                                           "99999999999"]) == [13, None, None, None, None, -7, 3,
                                                               None]


def test_zip_loses_quotes_and_leading_zeros(spark):
    assert many(spark, parse.to_zip("v"), ['"01037"', "", "abc", "s/n"]) == [1037, None, None, None]


def test_coordinates_beyond_two_integer_digits_are_null(spark):
    assert many(spark, parse.to_coordinate("v"), ["-46.5", "-123.5", "-23.123456789"]) == [
        -46.5, None, -23.12345679]


def test_money_rounds_half_up_and_ignores_trailing_cr(spark):
    assert many(spark, parse.to_money("v"), ["1.005", "-1.005", "12.50\r", " ", "x"]) == [
        Decimal("1.01"), Decimal("-1.01"), Decimal("12.50"), None, None]


def test_timestamps_need_the_export_layout_and_a_real_date(spark):
    out = many(spark, parse.to_timestamp("v"), ["2018-02-30 10:00:00", "not a date",
                                                "0000-00-00 00:00:00", "2018-01-31 23:59:59.6",
                                                "2018-1-1 1:1:1", "2018-03-01"])
    assert out == [None, None, None, dt.datetime(2018, 1, 31, 23, 59, 59, 600000), None, None]


def test_round_to_second_is_half_up(spark):
    expr = parse.round_to_second(parse.to_timestamp("v"))
    assert many(spark, expr, ["2018-01-31 23:59:59.6", "2018-01-31 23:59:59.4",
                              "2018-01-31 23:59:59.5", "2018-01-31 23:59:59"]) == [
        dt.datetime(2018, 2, 1, 0, 0, 0), dt.datetime(2018, 1, 31, 23, 59, 59),
        dt.datetime(2018, 2, 1, 0, 0, 0), dt.datetime(2018, 1, 31, 23, 59, 59)]


def test_standardise_trims_lowers_and_blanks_to_null(spark):
    assert many(spark, text.standardise("v"), [" Rio ", "  ", "SÃO Paulo", None]) == [
        "rio", None, "são paulo", None]


def test_strip_end_quotes_keeps_inner_quotes(spark):
    assert one(spark, text.strip_end_quotes("v"), '"a"b"') == 'a"b'


def test_category_cleaning_deletes_control_characters_and_trims_right_only(spark):
    assert one(spark, text.clean_category("v"), " Toys\r") == " toys"
    assert one(spark, text.clean_category("v"), "Casa\t   ") == "casa"


def test_text_length_ignores_trailing_spaces_and_counts_code_points(spark):
    assert many(spark, text.text_length("v"), ["ação  ", None, "  a"]) == [4, 0, 3]


def test_week_of_year_starts_on_sunday_with_january_first_in_week_one(spark):
    d = F.to_date("v")
    assert many(spark, dates.week_of_year(d), ["2016-01-01", "2016-01-03", "2018-12-31",
                                               "2017-01-01"]) == [1, 2, 53, 1]
    assert many(spark, dates.weekday_name(d), ["2016-01-01"]) == ["Friday"]
    assert many(spark, dates.is_weekend(d), ["2016-01-01", "2016-01-03", "2016-01-02"]) == [
        False, True, True]


def test_hours_and_midnights_count_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1, 10, 59), dt.datetime(2018, 1, 1, 11, 1)),
                                (dt.datetime(2018, 1, 1, 23, 59), dt.datetime(2018, 1, 2, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    out = df.select(dates.hours_crossed("a", "b").alias("h"),
                    dates.midnights_crossed("a", "b").alias("d")).collect()
    assert [(r.h, r.d) for r in out] == [(1, 0), (1, 1)]


def test_date_key_is_yyyymmdd(spark):
    assert many(spark, dates.date_key(F.to_date("v")), ["2018-02-01", None]) == [20180201, None]
    assert many(spark, dates.date_key_or_zero(F.to_date("v")), [None]) == [0]


def test_int_div_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (5, 0), (9, 3)], "a long, b long")
    out = [r.q for r in df.select(parse.int_div(F.col("a"), F.col("b")).alias("q")).collect()]
    assert out == [3, -3, None, 3]
