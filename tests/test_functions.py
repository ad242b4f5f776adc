"""Column expressions on small made-up values, including malformed text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parbook.functions import credit_score, days_since, file_id, iso_date, loan_date, round_money, us_date, utc_date


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2/5/2022", dt.date(2022, 2, 5)),
        ("02/05/2022", dt.date(2022, 2, 5)),
        ("12/31/2023", dt.date(2023, 12, 31)),
        ("2/29/2023", None),
        ("6/31/2023", None),
        ("2024-08-13", None),
        ("13/1/2022", None),
        ("1/1/20222", None),
        (" 1/1/2022", None),
        ("1/1/2022\n", None),
        ("", None),
        (None, None),
    ],
)
def test_us_date(spark, text, expected):
    assert _one(spark, us_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2022-02-05", dt.date(2022, 2, 5)),
        ("2022-02-05 00:00:00", dt.date(2022, 2, 5)),
        ("2022-02-05T00:00:00", dt.date(2022, 2, 5)),
        ("2023-02-30", None),
        ("2/5/2022", None),
        ("2022-2-5", None),
        ("", None),
        (None, None),
    ],
)
def test_iso_date(spark, text, expected):
    assert _one(spark, iso_date, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2022-01-10", dt.date(2022, 1, 10)),
        ("2022-01-10 00:00:00", dt.date(2022, 1, 10)),
        ("6/6/2023", dt.date(2023, 6, 6)),
        ("28/12/2022", None),
        ("TBD", None),
        ("", None),
    ],
)
def test_loan_date(spark, text, expected):
    assert _one(spark, loan_date, text) == expected


@pytest.mark.parametrize(
    "value, expected",
    [(100.004, Decimal("100.00")), (100.005, Decimal("100.01")), (-0.125, Decimal("-0.13")), (None, None)],
)
def test_round_money_halves_away_from_zero(spark, value, expected):
    assert _one(spark, round_money, value, "double") == expected


@pytest.mark.parametrize(
    "url, expected",
    [
        ("https://example.com/file/d/a_B-1/view", "a_B-1"),
        ("https://example.com/x", None),
        ("https://example.com/file/d//view#d/x", None),
        ("https://example.com/d/abc/d/def", "abc"),
    ],
)
def test_file_id(spark, url, expected):
    assert _one(spark, file_id, url) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("612", 612), ("  612", 612), ("0612", 612), ("612.0", None), ("N/A", None), ("a", None), ("", None), (None, None)],
)
def test_credit_score(spark, text, expected):
    assert _one(spark, credit_score, text) == expected


def test_days_since_is_fractional_and_zone_independent(spark):
    as_of = dt.datetime(2022, 6, 15, 12, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = spark.createDataFrame([(dt.date(2022, 4, 10),)], "d date").select(days_since("d", as_of)).first()[0]
            assert got == 66.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_utc_date_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    moment = dt.datetime(2022, 6, 15, 23, 30, tzinfo=dt.timezone.utc)
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([(moment,)], "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2022, 6, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_before_as_of_and_days_between(spark):
    from parbook.functions import before_as_of, days_between

    as_of = dt.datetime(2022, 6, 15, 12, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(dt.date(2022, 6, 14), dt.date(2022, 2, 10)), (dt.date(2022, 6, 15), None), (None, None)], "d date, s date"
    )
    got = [tuple(r) for r in df.select(before_as_of("d", as_of), days_between("d", "s")).collect()]
    assert got == [(True, 124), (False, None), (None, None)]


def test_only_a_time_may_follow_an_iso_date(spark):
    texts = ["2023-01-01 junk", "2023-01-01 00:00:00", "2023-01-01T00:00:00", "2023-01-01T07:30Z", "2023-01-01 "]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    got = [row[0] is not None for row in df.orderBy("i").select(iso_date("text")).collect()]
    assert got == [False, True, True, True, False]
