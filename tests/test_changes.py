"""Hand-worked cases: report changes, renewal quotes by product, the monthly revenue bridge, and audits."""

import datetime as dt
from decimal import Decimal as D

from renewbook.plans import book, changes
from tests.builders import base_config, rows_copy, to_tables, ts


def test_renewal_quote_explained_by_product(spark):
    rows = rows_copy()
    rows["renewal_quote"][0]["renewal_end_ts"] = ts(2025, 12, 31)
    for i in (51, 52, 53):
        rows["product"].append(rows["product"][0] | {"product_id": i, "product_code": f"PRD-2000{i}"})
    rows["product"][-1]["product_code"] = "PRD-299999"  # excluded
    line, item = rows["order_item"][0], rows["renewal_item"][0]
    rows["order_item"] = [line, line, line | {"order_item_id": 91, "product_id": 51, "extended_price": D("100")},
                          line | {"order_item_id": 92, "product_id": 53}]
    rows["renewal_item"] = [item | {"extended_price": D("1500")}, item | {"renewal_item_id": 111, "product_id": 52, "extended_price": D("10")}]
    (row,) = changes.renewal_change_by_quote(to_tables(spark, rows), base_config()).collect()
    assert tuple(row) == (60, 100, "A1:1", D("1408.00"), D("640.00"), D("-128.00"), D("12.80"), D("1932.80"))
    rows["renewal_quote"][0]["renewal_end_ts"] = None
    (row,) = changes.renewal_change_by_quote(to_tables(spark, rows), base_config()).collect()
    assert tuple(row)[3:] == (None,) * 5


def test_revenue_bridge_follows_an_account(spark):
    rows = rows_copy()
    first = rows["agreement"][0] | {"end_ts": ts(2024, 12, 31), "currency": "USD"}  # 12 months of 100, live at month starts 1 to 12
    more = first | {"agreement_id": 61, "start_ts": ts(2024, 3, 15), "end_ts": ts(2024, 6, 14), "contract_value": D("30")}  # 3 months of 10
    rows["agreement"] = [first, more, first | {"agreement_id": 62, "status": "Draft"}, first | {"agreement_id": 63, "end_ts": None},
                         first | {"agreement_id": 64, "start_ts": None}]
    rows["business_unit"].append({"business_unit_id": 2, "business_unit_name": None})
    found = {(r["month"], r["business_unit_id"]): tuple(r)[2:] for r in changes.recurring_revenue_bridge(to_tables(spark, rows), base_config()).collect()}
    zero = (0,) * 6
    assert len(found) == 2 * 84 and found[dt.date(2024, 1, 1), 2] == zero
    moved = {m: v for (m, unit), v in found.items() if unit == 1 and v != zero}
    assert moved[dt.date(2023, 12, 1)] == (0, 100, 0, 0, 0, 100)
    assert moved[dt.date(2024, 3, 1)] == (100, 0, 10, 0, 0, 110)
    assert moved[dt.date(2024, 6, 1)] == (110, 0, 0, -10, 0, 100)
    assert moved[dt.date(2024, 12, 1)] == (100, 0, 0, 0, -100, 0)
    assert len(moved) == 13 and all(sum(v[:5]) == v[5] for v in moved.values())


def test_changes_between_two_runs(spark):
    rows = rows_copy()
    old = rows["agreement"][0]
    rows["agreement"] = [
        old,
        old | {"agreement_id": 61, "agreement_number": "A2", "last_upd_ts": ts(2024, 2, 1)},  # entered later
        old | {"agreement_id": 62, "agreement_number": "A3", "end_ts": ts(2024, 2, 15)},  # expires in between
        old | {"agreement_id": 63, "agreement_number": "A4", "order_id": 71},
    ]
    rows["sales_order"].append({"order_id": 71, "order_number": "O-2", "order_type": "New"})
    line = rows["order_item"][0] | {"order_id": 71}
    rows["order_item"] += [line | {"order_item_id": 91}, line | {"order_item_id": 92, "last_upd_ts": ts(2024, 2, 1)}]
    tables = to_tables(spark, rows)
    config = base_config(as_of=ts(2024, 3, 1))
    found = {r[0]: tuple(r)[1:6] for r in changes.report_changes_since(tables, config, ts(2024, 1, 1)).collect()}
    assert found == {
        "A2:1": ("added", 0, 1, None, D("1280.00")),
        "A3:1": ("dropped", 1, 0, D("1280.00"), None),
        "A4:1": ("changed", 1, 1, D("1280.00"), D("2560.00")),
    }


def test_month_end_series_counts_until_the_end(spark):
    rows = rows_copy()
    rows["agreement"][0].update(end_ts=ts(2024, 3, 1), currency="USD")  # no longer live at 2024-03-01 00:00
    found = book.active_book_month_end_series(to_tables(spark, rows), base_config()).collect()
    assert len(found) == 36
    assert [(r["as_of_ts"], r["monthly_value_usd"]) for r in found if r["agreements"]] == [(ts(2024, 2, 1), D("1200.00"))]
