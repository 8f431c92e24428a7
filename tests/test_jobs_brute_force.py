"""Queries without a DuckDB statement, checked against plain Python over the same tables."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from renewbook import queries
from renewbook.plans import reports
from renewbook.schemas import AGREEMENT_LAYOUT, DATE_COLUMNS, MONEY_COLUMNS, PRODUCT_LAYOUT
from tests.builders import multiset


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _text(value):
    if value is None or value == "":
        return None
    if isinstance(value, bool):
        return "True" if value else None
    if isinstance(value, (int, float, Decimal)):
        return None if value == 0 else (format(value, "f") if isinstance(value, Decimal) else str(value))
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    return str(value)


def test_column_widths(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {(r["sheet"], r["position"]): (r["label"], r["width"]) for r in queries.column_widths(spark, folder).collect()}
    for sheet, layout, build in (
        ("Agreement Level", AGREEMENT_LAYOUT, queries.agreement_level_report),
        ("Product Level", PRODUCT_LAYOUT, queries.product_level_report),
    ):
        rows = build(spark, folder).collect()
        for i, (name, label) in enumerate(layout, start=1):
            longest = max([len(label)] + [len(t) for t in (_text(r[name]) for r in rows) if t is not None])
            assert got[(sheet, i)] == (label, longest + 5), (sheet, name)
    assert got[("Agreement Level", 10)] == ("Sub Start", 24)


def test_display_views_format_dates_and_money(spark, data_dir):
    folder = f"{data_dir}/odd"
    for build, display in (
        (queries.agreement_level_report, queries.agreement_level_display),
        (queries.product_level_report, queries.product_level_display),
    ):
        raw, shown = build(spark, folder).collect(), display(spark, folder).collect()
        assert len(raw) == len(shown)
        expected = Counter()
        for r in raw:
            out = []
            for name, value in r.asDict().items():
                if name in DATE_COLUMNS:
                    out.append("" if value is None else value.strftime("%d-%b-%y"))
                elif name in MONEY_COLUMNS:
                    if value is None:
                        out.append("")
                    elif value == 0:
                        out.append("-")
                    else:
                        whole = int(value.quantize(Decimal(1), rounding="ROUND_HALF_UP"))
                        out.append(f"{whole:,}")
                else:
                    out.append(value)
            expected[tuple(out)] += 1
        assert multiset(shown) == expected


def test_approx_distinct_accounts_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r["business_unit_id"]: r["accounts"] for r in queries.active_book_by_unit(spark, folder).collect() if r["agreements"]}
    approx = {r["business_unit_id"]: r["approx_accounts"] for r in queries.approx_distinct_accounts_by_unit(spark, folder).collect()}
    assert set(approx) == set(exact)
    for unit, n in exact.items():
        assert abs(approx[unit] - n) <= 0.05 * n


def test_sort_positions_follow_the_report_order(spark, data_dir):
    rows = sorted(queries.sort_product_lines(spark, f"{data_dir}/sf0.01").collect(), key=lambda r: r["sort_position"])
    assert [r["sort_position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [tuple((r[k] is None, r[k]) for k in ("account_code", "end_ts", "start_ts", "agreement_number", "revision", "product_code")) for r in rows]
    assert keys == sorted(keys)


def test_strict_mode_fails_only_with_a_zero_term(spark, data_dir):
    for sf in ("sf0.001", "sf0.01"):
        folder = f"{data_dir}/{sf}"
        lenient = queries.agreement_level_report(spark, folder).collect()
        zero = [r for r in lenient if r["term_months"] == 0 and r["contract_value"] is not None]
        if zero:
            with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
                queries.strict_zero_term_failure(spark, folder).collect()
        else:
            assert multiset(queries.strict_zero_term_failure(spark, folder).collect()) == multiset(lenient)


def test_all_units_slice_equals_single_unit_report(spark, data_dir):
    folder = f"{data_dir}/odd"
    tables = queries._tables(spark, folder)
    cfg = queries.CONFIG
    for all_units, single in (
        (reports.report_agreement_all_units, reports.report_agreement_level),
        (reports.report_product_all_units, reports.report_product_level),
    ):
        uk = all_units(tables, cfg).where("business_unit_name = 'United Kingdom'").drop("business_unit_id", "business_unit_name")
        assert multiset(uk.collect()) == multiset(single(tables, cfg).collect())
