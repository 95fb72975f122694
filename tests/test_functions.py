"""Lenient parsing and label normalisation on hand-picked edge values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.functions import  parse_day, parse_double, parse_whole


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_parse_double(spark):
    values = ["100", "100.50", " 10 ", "1e2", "-5", "+3.5", ".5", "NaN", "", "$12.00", "1,234.50", "10%", "ten",
              "12.3.4", "−40.00", None, "1.5d", "Infinity"]
    got = [r[0] for r in _one_column(spark, values).select(parse_double("v")).collect()]
    expected = [100.0, 100.5, 10.0, 100.0, -5.0, 3.5, 0.5, "nan", None, None, None, None, None, None, None, None,
                None, None]
    for g, e, v in zip(got, expected, values):
        if e == "nan":
            assert g != g, v
        else:
            assert g == e, v


def test_parse_whole(spark):
    values = ["2.7", "-2.7", "2.0", ".5", "1e2", "3000000000", " 3", "many", "", None, "-1", "+4", "-.5"]
    expected = [2, -2, 2, 0, None, None, 3, None, None, None, -1, 4, 0]
    got = [r[0] for r in _one_column(spark, values).select(parse_whole("v")).collect()]
    assert got == expected


def test_parse_day(spark):
    values = ["03/04/2024", "15/01/2024", "2024-01-08", "3/4/2024", "02/30/2024", "2024-02-30",
              "2024-04-03 10:00:00", "n/a", "", None, " 2024-01-08", "13/13/2024", "29/02/2024"]
    expected = [dt.date(2024, 3, 4), dt.date(2024, 1, 15), dt.date(2024, 1, 8), None, None, None, None, None, None,
                None, None, None, dt.date(2024, 2, 29)]
    got = [r[0] for r in _one_column(spark, values).select(parse_day("v")).collect()]
    assert got == expected


def test_parse_day_ignores_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got = _one_column(spark, ["2024-03-10"]).select(parse_day("v")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == dt.date(2024, 3, 10)
