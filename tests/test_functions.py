"""Column functions: labels, UTC days, strict parsing."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedstar.functions.dates import calendar_columns, utc_day
from feedstar.functions.labels import resolve_author, resolve_product
from feedstar.functions.parse import parse_instant, parse_score

UTC = dt.timezone.utc


def one_col(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_resolve_author(spark):
    names = [" Ada ", "ada", "", "   ", "\tAda", "Ada ", "Autor desconocido", None, "José"]
    got = one_col(spark, names, "v string", resolve_author)
    assert got == ["Ada", "ada", "Autor desconocido", "Autor desconocido", "\tAda", "Ada ",
                   "Autor desconocido", "Autor desconocido", "José"]


def test_resolve_product(spark):
    maps = [
        {"product": " Kit ", "area": "Sales"},
        {"product": "", "area": " Sales "},
        {"area": "", "postId": " 3 "},
        {"postId": ""},
        {"contact": None},
        {"product": None, "area": None, "postId": "1"},
        {"product": "PAGOS"},
        {},
    ]
    got = one_col(spark, maps, "v map<string,string>", resolve_product)
    assert got == ["Kit", "Sales", "Publicación 3", "No especificado", "No especificado", "Publicación 1",
                   "PAGOS", "No especificado"]


def test_utc_day_ignores_session_zone(spark):
    instants = [
        dt.datetime(2026, 8, 1, 2, 30, tzinfo=UTC),  # 22:30 at -04:00 on 31 July
        dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        dt.datetime(2024, 2, 29, 0, 0, tzinfo=UTC),
    ]
    want = [dt.date(2026, 8, 1), dt.date(1969, 12, 31), dt.date(2024, 2, 29)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Caracas", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one_col(spark, instants, "v timestamp", utc_day) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_columns(spark):
    df = spark.createDataFrame([(dt.date(2026, 8, 2),)], "v date")
    r = df.select(*[c.alias(n) for n, c in calendar_columns(F.col("v")).items()]).first()
    assert (r.date_key, r.month_name, r.day_name, r.day_of_week_number, r.is_weekend, r.quarter_number) == (
        20260802, "August", "Sunday", 7, True, 3)


@pytest.mark.parametrize(
    "text,want",
    [
        (" 4 ", Decimal("4.00")),
        ("4.50", Decimal("4.50")),
        ("4.005", Decimal("4.01")),
        ("-0.005", Decimal("-0.01")),
        ("\t9\t", Decimal("9.00")),
        ("+3", Decimal("3.00")),
        ("999.994", Decimal("999.99")),
        ("999.995", None),
        ("1000", None),
        ("abc", None),
        ("", None),
        ("4,5", None),
        ("4.", None),
        ("1e3", None),
        (None, None),
    ],
)
def test_parse_score(spark, text, want):
    assert one_col(spark, [text], "v string", parse_score) == [want]


@pytest.mark.parametrize(
    "text,want",
    [
        ("2026-07-31T22:30:00-04:00", dt.datetime(2026, 8, 1, 2, 30)),
        ("2026-07-31T22:30:00Z", dt.datetime(2026, 7, 31, 22, 30)),
        ("2026-07-31T22:30:00", dt.datetime(2026, 7, 31, 22, 30)),
        ("2026-07-31 22:30:00+02:00", dt.datetime(2026, 7, 31, 20, 30)),
        (" 2026-07-31T22:30:00.250-05:00 ", dt.datetime(2026, 8, 1, 3, 30, 0, 250000)),
        ("2026-02-30T10:00:00Z", None),
        ("ayer", None),
        ("2026-07-31", None),
        ("", None),
    ],
)
def test_parse_instant(spark, text, want):
    got = one_col(spark, [text], "v string", parse_instant)[0]
    if want is None:
        assert got is None
    else:
        assert got.replace(tzinfo=None) == want
