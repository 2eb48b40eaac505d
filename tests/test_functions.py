"""Edge cases of the cleaning expressions, evaluated by Spark on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from waitlens.functions.numbers import coerce_number, parse_percent, within
from waitlens.functions.periods import month_index, parse_period, period_key, period_of_index
from waitlens.functions.text import display_name, entity_key, title_case, utrim


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("202407", dt.date(2024, 7, 1)),
        ("2024-07", dt.date(2024, 7, 1)),
        ("7/2024", dt.date(2024, 7, 1)),
        ("07/2024", dt.date(2024, 7, 1)),
        ("Jul 2024", dt.date(2024, 7, 1)),
        ("July 2024", dt.date(2024, 7, 1)),
        (" 202407 ", dt.date(2024, 7, 1)),
        ("2024-07-15", dt.date(2024, 7, 15)),
        ("2024/7/15", dt.date(2024, 7, 15)),
        ("20240715", dt.date(2024, 7, 15)),
        ("7/15/2024", dt.date(2024, 7, 15)),
        ("202413", None),
        ("13/2024", None),
        ("00/2020", None),
        ("2024-02-30", None),
        ("n/a", None),
        ("", None),
        (None, None),
        ("Q3 2022", None),
        ("FY2023", None),
    ],
)
def test_parse_period(spark, raw, expected):
    assert one(spark, parse_period, raw) == expected


def test_period_key_keeps_unparsed_text(spark):
    df = spark.createDataFrame([(" 202413 ",), ("2024-07-15",)], "p string")
    rows = df.select(period_key("p", parse_period("p")).alias("k")).collect()
    assert [r.k for r in rows] == ["202413", "202407"]


@pytest.mark.parametrize(
    "raw, expected",
    [("1e3", 1000.0), ("4200.0", 4200.0), (" 3.5 ", 3.5), (".5", 0.5), ("-1.0", -1.0), ("1,200", None), ("1.5d", None),
     ("nan", None), ("NaN", None), ("inf", None), ("0x1p3", None), ("", None), ("#VALUE!", None), ("3.5h", None), (None, None)],
)
def test_coerce_number(spark, raw, expected):
    assert one(spark, coerce_number, raw) == expected


@pytest.mark.parametrize("raw, expected", [("70%", 70.0), (" 88 % ", 88.0), ("0.87", 0.87), ("abc", None), ("%", None)])
def test_parse_percent(spark, raw, expected):
    assert one(spark, parse_percent, raw) == expected


@pytest.mark.parametrize("value, kept", [(0.0, True), (72.0, True), (-0.01, False), (72.01, False)])
def test_range_keeps_bounds(spark, value, kept):
    assert one(spark, lambda c: within(c, 0.0, 72.0), value, "double") == (value if kept else None)


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("\tAlpha  General ", "alpha general"),
        ("  ALPHA\t\tGEN ", "alpha gen"),
        (None, ""),
        ("　", ""),
    ],
)
def test_entity_key(spark, raw, expected):
    assert one(spark, entity_key, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("north-east", "North-East"), ("o'neil's", "O'Neil'S"), ("bay and lake", "Bay And Lake"), ("CÔTE-BLANCHE", "Côte-Blanche"), ("3rd st", "3Rd St")],
)
def test_title_case(spark, raw, expected):
    assert one(spark, title_case, raw) == expected


@pytest.mark.parametrize(
    "key, expected",
    [
        ("gamma of the lake and bay", "Gamma of The Lake and Bay"),
        ("st. michael's", "St. Michael's"),
        ("st michaels", "St. Michael's"),
        ("st michaels hospital of erie", "St. Michael's Hospital of Erie"),
        ("o'neil's", "O'Neil'S"),
    ],
)
def test_display_name(spark, key, expected):
    assert one(spark, display_name, key) == expected


def test_utrim_removes_unicode_spaces_only_at_ends(spark):
    assert one(spark, utrim, " \t a  b  ") == "a  b"


def test_month_index_round_trip(spark):
    df = spark.createDataFrame([("202401",), ("202312",)], "p string")
    rows = df.select(month_index("p").alias("m"), period_of_index(month_index("p") - 1).alias("prev")).collect()
    assert rows[0].m - rows[1].m == 1
    assert [r.prev for r in rows] == ["202312", "202311"]
