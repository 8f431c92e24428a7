"""Small source tables built row by row for hand-worked cases.

All names, codes and amounts here are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt
from collections import Counter
from decimal import Decimal as D

from renewbook.config import ReportConfig
from renewbook.schemas import SOURCE_SCHEMAS

TABLE_NAMES = (
    "business_unit", "account", "sales_position", "contact", "product",
    "product_mapping", "agreement", "sales_order", "order_item", "renewal_quote", "renewal_item",
)


def ts(y, m, d, hh=0, mm=0, ss=0):
    return dt.datetime(y, m, d, hh, mm, ss)


def base_rows() -> dict[str, list[dict]]:
    """One live agreement with an owner, a contact, one order line and one renewal quote line."""
    return {
        "business_unit": [{"business_unit_id": 1, "business_unit_name": "United Kingdom"}],
        "account": [{
            "account_id": 10, "account_code": "C1", "account_name": "Acme Ltd", "subclass": "Legal",
            "secondary_subclass": "Firm", "business_unit_id": 1, "position_id": 20,
        }],
        "sales_position": [{"position_id": 20, "employee_id": 30, "position_name": "UK Rep"}],
        "contact": [
            {"contact_id": 30, "person_id": 31, "last_name": "Owner", "first_name": "Olive",
             "job_title": "Account Manager", "email": "olive@example.com", "phone": "555-0100"},
            {"contact_id": 40, "person_id": 41, "last_name": "Buyer", "first_name": "Bea",
             "job_title": None, "email": "bea@example.com", "phone": "555-0101"},
        ],
        "product": [{
            "product_id": 50, "product_code": "PRD-200000", "product_name": "Research", "product_class": "Core",
            "gtm_type": "Direct", "item_type": "Content", "package_level": "L1", "product_type": "Platform",
        }],
        "agreement": [{
            "agreement_id": 60, "agreement_number": "A1", "revision": 1, "account_id": 10, "order_id": 70,
            "person_id": 41, "quote_id": 80, "status": "Active", "trial_flag": "N",
            "start_ts": ts(2024, 1, 1), "end_ts": ts(2024, 12, 31), "multi_term_flag": "N",
            "multi_term_end_ts": None, "term_type": "Fixed", "aar_pct": D("3.00"), "currency": "GBP",
            "contract_value": D("1200"), "last_upd_ts": ts(2023, 12, 1),
        }],
        "sales_order": [{"order_id": 70, "order_number": "O-1", "order_type": "New"}],
        "order_item": [{
            "order_item_id": 90, "order_id": 70, "product_id": 50, "extended_price": D("1000"),
            "quantity": D("1"), "unit_price": D("1000"), "last_upd_ts": ts(2023, 12, 1),
        }],
        "renewal_quote": [{
            "renewal_quote_id": 100, "quote_number": "Q-1", "related_quote_id": 80, "quote_status": "Open",
            "renewal_start_ts": ts(2025, 1, 1), "renewal_end_ts": ts(2026, 12, 31),
        }],
        "renewal_item": [{
            "renewal_item_id": 110, "renewal_quote_id": 100, "product_id": 50, "extended_price": D("2400"),
            "quantity": D("1"), "unit_price": D("2400"),
        }],
        "product_mapping": [],
    }


def rows_copy() -> dict[str, list[dict]]:
    return copy.deepcopy(base_rows())


def base_config(**changes) -> ReportConfig:
    cfg = ReportConfig(as_of=ts(2024, 1, 1), excluded_products=("PRD-299999",))
    return cfg.with_(**changes) if changes else cfg


def to_tables(spark, rows: dict[str, list[dict]]):
    out = {}
    for name, schema in SOURCE_SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows[name]]
        out[name] = spark.createDataFrame(data, schema)
    return out


def multiset(rows) -> Counter:
    return Counter(tuple(r) for r in rows)
