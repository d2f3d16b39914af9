"""Scalar column builders on small rows built here, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sightline.functions import columns as C


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    (None, 1), ("7", 7), ("3/1", 3), ("2,5", 2), ("7.9", 7), ("7/2", 7), ("0", 0), ("12,0", 12),
])
def test_individual_count(spark, text, expected):
    assert one(spark, C.individual_count, text) == expected


def test_individual_count_rejects_junk(spark):
    with pytest.raises(Exception):
        one(spark, C.individual_count, "mange")


@pytest.mark.parametrize("text,expected", [
    ("123", 123), (" 42 ", 42), ("12a", None), ("NaN", None), ("", None), (" ", None), ("n/a", None),
    (None, None), ("99999999999999999999", None), ("ikke-id", None),
])
def test_species_id(spark, text, expected):
    assert one(spark, C.species_id, text) == expected


@pytest.mark.parametrize("text,expected", [
    (None, True), ("", True), ("   ", True), ("\t", True), (" ", True), ("ærfugl", False), (" x ", False),
])
def test_is_blank(spark, text, expected):
    assert one(spark, C.is_blank, text) == expected


@pytest.mark.parametrize("text,expected", [(" gråtrost\t", "gråtrost"), (" navn ", "navn"), (None, None)])
def test_trim_unicode(spark, text, expected):
    assert one(spark, C.trim_unicode, text) == expected


@pytest.mark.parametrize("text,expected", [("60,123456", 60.123456), ("10.5", 10.5), (None, None)])
def test_decimal_comma(spark, text, expected):
    assert one(spark, C.decimal_comma, text) == pytest.approx(expected) if expected else one(
        spark, C.decimal_comma, text) is None


@pytest.mark.parametrize("text", ["60,1d", "NaN", "", "1,2,3"])
def test_decimal_comma_refuses_other_text(spark, text):
    with pytest.raises(Exception, match="unreadable value"):
        one(spark, C.decimal_comma, text)


def test_month_and_year_labels(spark):
    df = spark.createDataFrame([([12, 1, 5, 1, None], 2018, 2021), ([3], 2020, 2020)], "m array<int>, a int, b int")
    rows = df.select(C.month_list_label(F.col("m")).alias("m"), C.year_span_label(F.col("a"), F.col("b")).alias("y")
                     ).collect()
    assert rows[0]["m"] == "Jan, Mai, Des" and rows[0]["y"] == "2018-2021"
    assert rows[1]["m"] == "Mar" and rows[1]["y"] == "2020"


def test_ordinal_rank_and_label(spark):
    df = spark.createDataFrame([("VU", 3), ("XX", 1), (None, 2)], "c string, n int")
    out = df.select(C.ordinal_rank(F.col("c"), ["CR", "EN", "VU"]).alias("r"),
                    C.category_label(F.col("c"), F.col("n")).alias("l")).collect()
    assert [r["r"] for r in out] == [2, 999, 999]
    assert out[0]["l"] == "Sårbar [VU]; 3" and out[1]["l"] == "XX [XX]; 1"


def test_common_date_keeps_leap_day(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.date(2020, 2, 29),), (dt.date(2021, 3, 1),)], "d date")
    out = [r[0] for r in df.select(C.common_date(F.col("d"))).collect()]
    assert out == [dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
