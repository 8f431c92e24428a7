"""Property checks: exact money, exact terms, and plan-independent results."""

import calendar
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal as D
from fractions import Fraction

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from renewbook.functions.valuation import annualize, fx_rate, round_money, term_months
from renewbook.operators.aggregates import agg_agreement_totals
from renewbook.plans.lines import agreement_totals, product_lines
from tests.builders import base_config, multiset, rows_copy, to_tables, ts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _seconds_of_day(t: dt.datetime) -> int:
    return t.hour * 3600 + t.minute * 60 + t.second


def exact_months(start: dt.datetime, end: dt.datetime) -> D:
    e = end + dt.timedelta(days=1)
    whole = 12 * (e.year - start.year) + e.month - start.month
    last_e = e.day == calendar.monthrange(e.year, e.month)[1]
    last_b = start.day == calendar.monthrange(start.year, start.month)[1]
    if e.day == start.day or (last_e and last_b):
        frac = Fraction(0)
    else:
        frac = Fraction((e.day - start.day) * 86400 + _seconds_of_day(e) - _seconds_of_day(start), 31 * 86400)
    value = Fraction(whole) + frac
    return (D(value.numerator) / D(value.denominator)).quantize(D("0.1"), rounding=ROUND_HALF_UP) if value else D("0.0")


def cents(value: Fraction) -> D:
    q = D(value.numerator) / D(value.denominator) if value.denominator != 1 else D(value.numerator)
    return q.quantize(D("0.01"), rounding=ROUND_HALF_UP)


stamps = st.datetimes(min_value=dt.datetime(2019, 1, 1), max_value=dt.datetime(2031, 12, 31)).map(
    lambda t: t.replace(microsecond=0)
)


@SETTINGS
@given(st.lists(st.tuples(stamps, st.integers(0, 1200), st.integers(0, 86399)), min_size=1, max_size=60))
def test_term_months_is_exact(spark, pairs):
    rows = [(s, s + dt.timedelta(days=d, seconds=sec)) for s, d, sec in pairs]
    got = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz").select(term_months("s", "e").alias("m")).collect()
    for (s, e), r in zip(rows, got):
        expected = exact_months(s, e)
        assert r["m"] == expected, (s, e, r["m"], expected)


amounts = st.decimals(min_value=D("-99999999.9999"), max_value=D("99999999.9999"), places=4, allow_nan=False)
terms = st.integers(-400, 400).map(lambda n: D(n) / 10)


@SETTINGS
@given(st.lists(st.tuples(amounts, terms, st.sampled_from(["GBP", "EUR", "USD", None])), min_size=1, max_size=80))
def test_money_matches_exact_fractions(spark, rows):
    df = spark.createDataFrame(rows, "v decimal(20,4), l decimal(5,1), c string")
    rate = fx_rate("c")
    got = df.select(
        annualize("v", "l").alias("a"),
        annualize(rate * F.col("v"), "l").alias("au"),
        round_money(rate * F.col("v")).alias("u"),
    ).collect()
    rates = {"GBP": Fraction("1.28"), "EUR": Fraction("1.12281")}
    for (v, l, c), r in zip(rows, got):
        fv, fl, fr = Fraction(v), Fraction(l), rates.get(c, Fraction(1))
        assert r["u"] == cents(fr * fv)
        if fl == 0:
            assert r["a"] is None and r["au"] is None
        else:
            assert r["a"] == cents(fv * 12 / fl)
            assert r["au"] == cents(fr * fv * 12 / fl)


def _fanned_rows(n_lines, n_items, n_quotes, n_contacts, null_value):
    rows = rows_copy()
    base_line, base_item, base_quote = rows["order_item"][0], rows["renewal_item"][0], rows["renewal_quote"][0]
    rows["product"].append(dict(rows["product"][0], product_id=51, product_code="PRD-200001"))
    rows["order_item"] = [
        dict(base_line, order_item_id=900 + i, product_id=50 + i % 2,
             extended_price=None if (null_value and i == 0) else D(100 + i))
        for i in range(n_lines)
    ]
    rows["renewal_quote"] = [
        dict(base_quote, renewal_quote_id=100 + q, renewal_end_ts=ts(2026, 12, 31) if q % 2 == 0 else ts(2025, 12, 31))
        for q in range(n_quotes)
    ]
    rows["renewal_item"] = [
        dict(base_item, renewal_item_id=1000 + 10 * q + j, renewal_quote_id=100 + q, product_id=50 + j % 2,
             extended_price=D(200 + j))
        for q in range(n_quotes) for j in range(n_items)
    ]
    rows["contact"] += [dict(rows["contact"][1], contact_id=43 + k) for k in range(n_contacts - 1)]
    return rows


@SETTINGS
@given(st.integers(1, 4), st.integers(0, 3), st.integers(0, 3), st.integers(1, 2), st.booleans())
def test_pre_aggregated_totals_equal_line_level_sums(spark, n_lines, n_items, n_quotes, n_contacts, null_value):
    tables = to_tables(spark, _fanned_rows(n_lines, n_items, n_quotes, n_contacts, null_value))
    cfg = base_config()
    fast = agreement_totals(tables, cfg).drop("lines")
    slow = agg_agreement_totals(product_lines(tables, cfg))
    assert multiset(fast.collect()) == multiset(slow.select(*fast.columns).collect())


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from renewbook import queries
    from renewbook.plans import reports

    tables = queries._tables(spark, f"{data_dir}/odd")
    few = {k: v.coalesce(1) for k, v in tables.items()}
    many = {k: v.repartition(7) for k, v in tables.items()}
    cfg = queries.CONFIG
    for build in (reports.report_product_level, reports.report_agreement_level):
        assert multiset(build(few, cfg).collect()) == multiset(build(many, cfg).collect())
