"""Account history: hand-worked cases and estimates against exact counts."""

import datetime as dt
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from renewbook import queries
from renewbook.plans import history
from tests.builders import base_config, rows_copy, to_tables, ts


def test_last_price_takes_the_latest_before_the_renewal(spark):
    rows = rows_copy()
    first = rows["agreement"][0]
    rows["agreement"] = [
        first,
        first | {"agreement_id": 61, "order_id": 71, "quote_id": None, "start_ts": ts(2024, 6, 1), "currency": "USD"},
        first | {"agreement_id": 62, "order_id": 72, "quote_id": None, "start_ts": ts(2025, 1, 1)},  # starts with the renewal, so too late
    ]
    line = rows["order_item"][0]
    rows["order_item"] = [line, line | {"order_item_id": 91, "order_id": 71, "unit_price": D("7")}, line | {"order_item_id": 92, "order_id": 71, "unit_price": D("8")},
                          line | {"order_item_id": 93, "order_id": 71, "unit_price": None}, line | {"order_item_id": 94, "order_id": 72}]
    item = rows["renewal_item"][0] | {"unit_price": D("10")}
    rows["renewal_item"] = [item, item, item | {"renewal_item_id": 111, "product_id": 51}, item | {"renewal_item_id": 112, "unit_price": None}]
    found = {r["renewal_item_id"]: tuple(r)[1:] for r in history.last_price_before_renewal(to_tables(spark, rows), base_config()).collect()}
    assert found == {
        110: (60, 92, ts(2024, 6, 1), D("12.80"), D("8.00"), D("4.80")),
        111: (60, None, None, D("12.80"), None, None),
        112: (60, 92, ts(2024, 6, 1), None, D("8.00"), None),
    }


def test_terms_overlap_and_leave_gaps(spark):
    rows = rows_copy()
    base = rows["agreement"][0] | {"currency": "USD", "contract_value": D("12")}
    spans = [("A", 1, 1, 3, 31), ("A", 3, 1, 4, 30), ("B", 3, 31, 5, 31), ("C", 6, 1, 6, 30), ("D", 8, 1, 8, 31)]
    rows["agreement"] = [base | {"agreement_id": i, "agreement_number": n, "start_ts": ts(2024, a, b), "end_ts": ts(2024, c, d)} for i, (n, a, b, c, d) in enumerate(spans)]
    rows["agreement"] += [base | {"agreement_id": 8, "status": "Draft"}, base | {"agreement_id": 9, "start_ts": ts(2024, 5, 2), "end_ts": ts(2024, 5, 1)}]
    tables = to_tables(spark, rows)
    found = {r["agreement_id"]: (r["overlapping"], r["overlapping_monthly_usd"]) for r in history.overlapping_terms(tables, base_config()).collect()}
    assert found == {0: (1, D("6.00")), 1: (1, D("6.00")), 2: (2, D("10.00")), 3: (0, D("0.00")), 4: (0, D("0.00"))}
    gaps = sorted(tuple(r)[1:] for r in history.paid_coverage_gaps(tables).collect())
    assert gaps == [(dt.date(2024, 1, 1), dt.date(2024, 6, 30), 4, 31), (dt.date(2024, 8, 1), dt.date(2024, 8, 31), 1, None)]


def test_survival_treats_running_agreements_as_unfinished(spark):
    rows = rows_copy()
    base = rows["agreement"][0] | {"start_ts": ts(2023, 11, 1)}
    ends = [("A", ts(2023, 12, 31)), ("B", ts(2024, 6, 1)), ("C", ts(2023, 11, 30)), ("C", ts(2023, 12, 15)), ("D", None)]
    rows["agreement"] = [base | {"agreement_id": i, "agreement_number": n, "end_ts": e} for i, (n, e) in enumerate(ends)]
    found = [tuple(r) for r in history.agreement_survival_curve(to_tables(spark, rows), base_config()).orderBy("months").collect()]
    assert found == [(2023, 0, 3, 0, 0, 1.0), (2023, 1, 3, 1, 0, pytest.approx(2 / 3)), (2023, 2, 2, 1, 1, pytest.approx(1 / 3))]


@pytest.mark.parametrize("bits", [16, 12])
def test_kept_accounts_are_near_exact_counts(spark, data_dir, monkeypatch, bits):
    monkeypatch.setattr(history, "SKETCH_BITS", bits)
    folder = f"{data_dir}/sf0.01"
    units = set(pq.read_table(f"{folder}/business_unit.parquet")["business_unit_id"].to_pylist())
    known = {r["account_id"] for r in pq.read_table(f"{folder}/account.parquet").to_pylist() if r["business_unit_id"] in units}
    months = [dt.datetime(2019 + i // 12, i % 12 + 1, 1) for i in range(84)]
    live = {m: set() for m in months}
    for r in pq.read_table(f"{folder}/agreement.parquet").to_pylist():
        if r["trial_flag"] in (None, "", "N") and r["status"] in ("Active", "Expired") and r["end_ts"] and r["account_id"] in known:
            for m in months:
                if r["start_ts"] <= m < r["end_ts"]:
                    live[m].add(r["account_id"])
    found = queries.accounts_kept_between_months(spark, folder).collect()
    assert len(found) == 84 * 83 // 2
    for r in found:
        a, b = (live[dt.datetime.combine(r[c], dt.time())] for c in ("from_month", "to_month"))
        for estimate, exact in ((r["kept"], a & b), (r["lost"], a - b), (r["won"], b - a)):
            assert abs(estimate - len(exact)) <= 0.03 * len(a | b)
