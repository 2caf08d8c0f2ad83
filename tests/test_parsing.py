"""Golden cases for normalisation and parsing (values made up for the test)."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stocktally.functions import (key_digits, lenient_clean, lenient_date, lenient_decimal, norm, strict_date,
                                  strict_decimal)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_quantity(spark):
    cases = {"12.34567": "12.345", "12,5": "125", "1.234,56": "1.234", "R$ 9.99": "9.99", "-5": "0",
             ".5": "0.5", "7.": "7", "0.0009": "0", "1.2.3": "1.2", "5-3": "5", "1E3": "13", "ABC": "0",
             None: "0", "": "0", " 0.001 ": "0.001"}
    got = _one_col(spark, list(cases), lambda c: strict_decimal(norm(c), 3))
    assert got == [Decimal(v) for v in cases.values()]


def test_strict_quantity_too_large_is_null(spark):
    assert _one_col(spark, ["9" * 40], lambda c: strict_decimal(norm(c), 3)) == [None]


def test_strict_cost(spark):
    cases = {"2.25": "2.25", "-1.50": "0", "R$ 3.10": "3.1", "9,99": "999", "12.3456789": "12.345678"}
    got = _one_col(spark, list(cases), lambda c: strict_decimal(norm(c), 6))
    assert got == [Decimal(v) for v in cases.values()]


def test_lenient_numbers(spark):
    qty = {"12,5": "12.5", "1.239": "1.239", " 7 ": "7", "-2": "-2", "1.23456": "1.234"}
    assert _one_col(spark, list(qty), lambda c: lenient_decimal(c, 3)) == [Decimal(v) for v in qty.values()]
    cost = {"-1.50": "-1.50", "1.239": "1.23", "0,5": "0.5"}
    assert _one_col(spark, list(cost), lambda c: lenient_decimal(c, 2)) == [Decimal(v) for v in cost.values()]
    bad = ["R$ 9.99", "1.234.5", "", "abc", "1E3", None, "12."]
    assert _one_col(spark, bad, lambda c: lenient_decimal(c, 3)) == [None] * len(bad)


def test_lenient_number_overflow_is_null(spark):
    assert _one_col(spark, ["123456789012345"], lambda c: lenient_decimal(c, 3)) == [None]


def test_strict_dates(spark):
    import datetime as dt
    valid = _one_col(spark, ["2024-02-29", "2024-01-31 10:00:00", " 2024-01-31 "], lambda c: strict_date(norm(c)))
    assert valid == [dt.date(2024, 2, 29), dt.date(2024, 1, 31), dt.date(2024, 1, 31)]
    invalid = ["2024-02-30", "2024-1-5", "2024/01/31", "31/01/2024", "0000-01-01", None, ""]
    assert _one_col(spark, invalid, lambda c: strict_date(norm(c))) == [None] * len(invalid)


def test_lenient_dates(spark):
    import datetime as dt
    assert _one_col(spark, ["2024/01/31", "2024-01-31"], lenient_date) == [dt.date(2024, 1, 31)] * 2
    invalid = ["2024-01-31 10:00:00", "31/01/2024", "2024-02-30", " 2024-01-3", ""]
    assert _one_col(spark, invalid, lenient_date) == [None] * len(invalid)


def test_norm(spark):
    values = ["null", " Null ", "", "cpd", "ç", "  a  b ", None, "\tx"]
    got = _one_col(spark, values, norm)
    assert got == [None, None, None, "CPD", "Ç", "A  B", None, "\tX"]
    twice = _one_col(spark, values, lambda c: norm(norm(c)))
    assert twice == got


def test_key_digits(spark):
    got = _one_col(spark, ["E1", "1.0", " 007", "NULL", "9" * 25, "", None], key_digits)
    assert got == [1, 10, 7, None, None, None, None]


def test_lenient_clean(spark):
    got = _one_col(spark, ["NULL", " NULL", "nan", "#N/A", None, "x"], lenient_clean)
    assert got == ["", " NULL", "", "", "", "x"]


@pytest.mark.parametrize("text,expected", [("5000329", "5000329"), ("0.001", "0.001")])
def test_strict_quantity_keeps_plain_numbers(spark, text, expected):
    assert _one_col(spark, [text], lambda c: strict_decimal(norm(c), 3)) == [Decimal(expected)]


def test_utc_day_ignores_session_zone(spark):
    import datetime as dt
    from stocktally.functions import utc_day
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.sql("select timestamp'2024-01-31 23:30:00 UTC' as ts")
        assert df.select(utc_day("ts")).collect()[0][0] == dt.date(2024, 1, 31)
        df2 = spark.sql("select timestamp'2024-02-01 01:30:00 UTC' as ts")
        assert df2.select(utc_day("ts")).collect()[0][0] == dt.date(2024, 2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
