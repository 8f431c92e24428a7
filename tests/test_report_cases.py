"""Hand-worked cases on tables the tests build, for both reports."""

from decimal import Decimal as D

import pytest

from renewbook.plans import reports
from tests.builders import base_config, rows_copy, to_tables, ts


def run(spark, rows, config=None):
    tables = to_tables(spark, rows)
    cfg = config or base_config()
    product = [r.asDict() for r in reports.report_product_level(tables, cfg).collect()]
    agreement = [r.asDict() for r in reports.report_agreement_level(tables, cfg).collect()]
    return product, agreement


def test_base_case_values(spark):
    product, agreement = run(spark, rows_copy())
    assert len(product) == 1 and len(agreement) == 1
    a = agreement[0]
    assert a["term_months"] == D("12.0")
    assert a["monthly_commitment"] == D("100.00")
    assert (a["value_doc"], a["annualized_doc"], a["renewal_doc"], a["annualized_renewal_doc"]) == (
        D("1000.00"), D("1000.00"), D("2400.00"), D("1200.00"))
    assert (a["value_usd"], a["annualized_usd"], a["renewal_usd"], a["annualized_renewal_usd"]) == (
        D("1280.00"), D("1280.00"), D("3072.00"), D("1536.00"))
    p = product[0]
    assert p["value_doc"] == D("1000.0000") and p["renewal_doc"] == D("2400.0000")
    assert p["agreement_label"] == "A1:1" and p["owner_job_title"] == "Account Manager"
    assert len(p) == 38 and len(a) == 30


def test_zero_term_gives_null_measures(spark):
    rows = rows_copy()
    rows["agreement"][0].update(start_ts=ts(2024, 7, 1), end_ts=ts(2024, 7, 1))
    _, agreement = run(spark, rows)
    a = agreement[0]
    assert a["term_months"] == D("0.0")
    assert a["monthly_commitment"] is None and a["annualized_doc"] is None and a["annualized_usd"] is None
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run(spark, rows, base_config(strict=True))


def test_no_quote_keeps_row_with_null_renewal(spark):
    rows = rows_copy()
    rows["renewal_quote"] = []
    rows["renewal_item"] = []
    product, agreement = run(spark, rows)
    assert len(product) == 1
    a = agreement[0]
    assert a["renewal_doc"] is None and a["annualized_renewal_doc"] is None
    assert a["renewal_usd"] is None and a["annualized_renewal_usd"] is None
    assert a["value_doc"] == D("1000.00")


def test_second_identical_quote_doubles_the_agreement_row(spark):
    rows = rows_copy()
    rows["renewal_quote"].append(dict(rows["renewal_quote"][0], renewal_quote_id=101, quote_number="Q-2"))
    rows["renewal_item"].append(dict(rows["renewal_item"][0], renewal_item_id=111, renewal_quote_id=101))
    product, agreement = run(spark, rows)
    assert len(product) == 2 and len(agreement) == 1
    assert agreement[0]["value_doc"] == D("2000.00") and agreement[0]["renewal_doc"] == D("4800.00")


def test_second_quote_with_other_dates_splits_the_row(spark):
    rows = rows_copy()
    rows["renewal_quote"].append(dict(rows["renewal_quote"][0], renewal_quote_id=101, renewal_end_ts=ts(2025, 12, 31)))
    rows["renewal_item"].append(dict(rows["renewal_item"][0], renewal_item_id=111, renewal_quote_id=101))
    _, agreement = run(spark, rows)
    assert len(agreement) == 2
    assert {a["value_doc"] for a in agreement} == {D("1000.00")}
    assert sorted(a["annualized_renewal_doc"] for a in agreement) == [D("1200.00"), D("2400.00")]


def test_repeated_order_line_fans_out(spark):
    rows = rows_copy()
    rows["order_item"].append(dict(rows["order_item"][0]))
    product, agreement = run(spark, rows)
    assert len(product) == 2
    assert agreement[0]["value_doc"] == D("2000.00") and agreement[0]["renewal_doc"] == D("4800.00")


def test_quote_line_for_product_not_ordered_is_ignored(spark):
    rows = rows_copy()
    rows["product"].append(dict(rows["product"][0], product_id=51, product_code="PRD-200001"))
    rows["renewal_item"].append(dict(rows["renewal_item"][0], renewal_item_id=111, product_id=51))
    product, agreement = run(spark, rows)
    assert len(product) == 1 and agreement[0]["renewal_doc"] == D("2400.00")


@pytest.mark.parametrize("flag,kept", [(None, True), ("", True), ("N", True), ("Y", False), ("n", False), ("No", False)])
def test_trial_flag(spark, flag, kept):
    rows = rows_copy()
    rows["agreement"][0]["trial_flag"] = flag
    product, agreement = run(spark, rows)
    assert (len(product) == 1) is kept and (len(agreement) == 1) is kept


@pytest.mark.parametrize("as_of,kept", [(ts(2024, 12, 31), False), (ts(2023, 1, 1), True), (ts(2024, 12, 30, 23, 59, 59), True)])
def test_expiry_uses_as_of(spark, as_of, kept):
    product, _ = run(spark, rows_copy(), base_config(as_of=as_of))
    assert (len(product) == 1) is kept


@pytest.mark.parametrize("code", [None, "", "PRD-299999"])
def test_missing_or_excluded_code_drops_everything(spark, code):
    rows = rows_copy()
    rows["product"][0]["product_code"] = code
    product, agreement = run(spark, rows)
    assert product == [] and agreement == []


@pytest.mark.parametrize("table,change", [
    ("sales_position", {"employee_id": None}),
    ("account", {"position_id": 99}),
    ("agreement", {"person_id": 99}),
    ("agreement", {"status": "Active "}),
    ("business_unit", {"business_unit_name": "united kingdom"}),
])
def test_missing_owner_contact_or_mismatch_drops(spark, table, change):
    rows = rows_copy()
    rows[table][0].update(change)
    product, agreement = run(spark, rows)
    assert product == [] and agreement == []


def test_null_revision_label(spark):
    rows = rows_copy()
    rows["agreement"][0]["revision"] = None
    product, agreement = run(spark, rows)
    assert product[0]["agreement_label"] == "A1:" and agreement[0]["agreement_label"] == "A1:"


def test_rounding_after_summing_differs_from_line_sum(spark):
    rows = rows_copy()
    rows["agreement"][0]["currency"] = "EUR"
    rows["product"].append(dict(rows["product"][0], product_id=51, product_code="PRD-200001"))
    rows["order_item"] = [
        dict(rows["order_item"][0], extended_price=D("1.00")),
        dict(rows["order_item"][0], order_item_id=91, product_id=51, extended_price=D("1.00")),
    ]
    product, agreement = run(spark, rows)
    assert [p["value_usd"] for p in product] == [D("1.12"), D("1.12")]
    assert agreement[0]["value_usd"] == D("2.25")


def test_sort_order_revisions_numeric_nulls_last(spark):
    rows = rows_copy()
    base = rows["agreement"][0]
    rows["agreement"] = [
        dict(base, agreement_id=60 + i, revision=r, order_id=70) for i, r in enumerate([10, None, 2])
    ]
    _, agreement = run(spark, rows)
    assert [a["agreement_label"] for a in agreement] == ["A1:2", "A1:10", "A1:"]


def test_two_contact_rows_for_one_person(spark):
    rows = rows_copy()
    rows["contact"].append(dict(rows["contact"][1], contact_id=42, last_name="Buyer", first_name="Ben"))
    product, agreement = run(spark, rows)
    assert len(product) == 2 and len(agreement) == 2
    rows["contact"][-1]["first_name"] = "Bea"
    product, agreement = run(spark, rows)
    assert len(agreement) == 1 and agreement[0]["value_doc"] == D("2000.00")
