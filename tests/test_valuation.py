import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from renewbook.functions.valuation import (
    agreement_label,
    annualize,
    fx_rate,
    line_value,
    monthly_commitment,
    round_money,
    term_months,
)


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).collect()[0]["x"]


TS2 = "s timestamp_ntz, e timestamp_ntz"


@pytest.mark.parametrize(
    "start,end,expected",
    [
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31), D("12.0")),
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 14), D("1.5")),
        (dt.datetime(2024, 1, 15), dt.datetime(2027, 1, 14), D("36.0")),
        (dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 1), D("0.0")),
        (dt.datetime(2025, 1, 1), dt.datetime(2026, 12, 31), D("24.0")),
        (dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 28), D("1.0")),
        (dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 1), D("-0.3")),
        (dt.datetime(2024, 1, 1), None, None),
    ],
)
def test_term_months(spark, start, end, expected):
    assert one(spark, term_months("s", "e"), TS2, (start, end)) == expected


def test_term_months_matches_spark_months_between_on_whole_seconds(spark):
    # Made-up timestamps covering month ends, leap days and times of day.
    base = dt.datetime(2023, 1, 1)
    rows = []
    for i in range(0, 900, 7):
        for j in (0, 1, 27, 29, 30, 31, 45, 180, 365, 366):
            s = base + dt.timedelta(days=i, hours=(i * 5) % 24, seconds=(i * 37) % 60)
            e = s + dt.timedelta(days=j, hours=(j * 7) % 24 - 3, minutes=j % 60)
            rows.append((s, e))
    df = spark.createDataFrame(rows, TS2)
    ours = term_months("s", "e")
    spark_rule = F.round(F.months_between(F.col("e") + F.expr("INTERVAL 1 DAY"), F.col("s")), 1).cast("decimal(5,1)")
    bad = df.where(~ours.eqNullSafe(spark_rule)).count()
    assert bad == 0


def test_line_value_fallback(spark):
    schema = "x decimal(18,4), q decimal(9,0), u decimal(18,4)"
    assert one(spark, line_value("x", "q", "u"), schema, (None, D(3), D("10.50"))) == D("31.5000")
    assert one(spark, line_value("x", "q", "u"), schema, (D(0), D(3), D("10.50"))) == D("0.0000")
    assert one(spark, line_value("x", "q", "u"), schema, (D("-5"), D(3), D("10.50"))) == D("-5.0000")
    assert one(spark, line_value("x", "q", "u"), schema, (None, None, D("10.50"))) is None


def test_annualize_multiplies_before_dividing(spark):
    schema = "v decimal(20,4), l decimal(5,1)"
    assert one(spark, annualize("v", "l"), schema, (D("300000"), D("36.0"))) == D("100000.00")
    assert one(spark, annualize("v", "l"), schema, (D("1000"), D("1.5"))) == D("8000.00")
    assert one(spark, annualize("v", "l"), schema, (D("1000"), D("0.0"))) is None
    assert one(spark, annualize("v", "l"), schema, (None, D("12.0"))) is None


def test_monthly_commitment(spark):
    schema = "v decimal(18,4), l decimal(5,1)"
    assert one(spark, monthly_commitment("v", "l"), schema, (D("1200"), D("12.0"))) == D("100.00")
    assert one(spark, monthly_commitment("v", "l"), schema, (D("1200"), D("1.5"))) == D("800.00")
    assert one(spark, monthly_commitment("v", "l"), schema, (D("1200"), D("0.0"))) is None
    assert one(spark, monthly_commitment("v", "l", strict=True), schema, (None, D("0.0"))) is None
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        one(spark, monthly_commitment("v", "l", strict=True), schema, (D("1200"), D("0.0")))


def test_rounding_is_half_away_from_zero(spark):
    schema = "v decimal(20,4)"
    assert one(spark, round_money("v"), schema, (D("0.0050"),)) == D("0.01")
    assert one(spark, round_money("v"), schema, (D("-0.0050"),)) == D("-0.01")
    assert one(spark, round_money("v"), schema, (D("0.0049"),)) == D("0.00")


@pytest.mark.parametrize(
    "currency,expected",
    [("GBP", D("1280.00")), ("EUR", D("1122.81")), ("JPY", D("1000.00")), (None, D("1000.00")),
     ("gbp", D("1000.00")), ("GBP ", D("1000.00"))],
)
def test_usd_conversion(spark, currency, expected):
    schema = "c string, v decimal(20,4)"
    assert one(spark, round_money(fx_rate("c") * F.col("v")), schema, (currency, D("1000"))) == expected


def test_agreement_label(spark):
    schema = "n string, r int"
    assert one(spark, agreement_label("n", "r"), schema, ("A1", 2)) == "A1:2"
    assert one(spark, agreement_label("n", "r"), schema, ("A1", None)) == "A1:"
