"""Customers behind accounts: chains of duplicates, and estimated follow-ups against what happened."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from renewbook import queries
from renewbook.operators.components import connected_components
from renewbook.plans import customers
from tests.builders import base_config, rows_copy, to_tables, ts

SPLIT, FIRST, LAST = dt.datetime(2024, 10, 3), dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(3, 9), (9, 7), (5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {3: 3, 7: 3, 9: 3}


def test_accounts_of_a_customer_are_found_through_chains(spark):
    rows = rows_copy()
    account, agreement = rows["account"][0], rows["agreement"][0]
    names = [(1, "X1", "Acme"), (2, " x1 ", "Bolt"), (3, None, "bolt "), (4, "", "Bolt"), (5, " ", "Çelik"), (6, None, "Celik"), (7, None, None), (8, None, None)]
    rows["account"] = [account | {"account_id": i, "account_code": c, "account_name": n} for i, c, n in names]
    people = [(2, 41), (3, 41), (3, 41), (4, None), (5, 41), (6, 41), (7, 41), (8, 41)]
    rows["agreement"] = [agreement | {"agreement_id": k, "account_id": i, "person_id": p, "status": "Draft"} for k, (i, p) in enumerate(people)]
    found = {tuple(r) for r in customers.duplicate_customers(to_tables(spark, rows)).collect()}
    assert found == {(1, 1, 3), (2, 1, 3), (3, 1, 3)} | {(i, i, 1) for i in (4, 5, 6, 7, 8)}


def test_offers_come_from_accounts_with_the_same_products(spark):
    rows = rows_copy()
    account, agreement, line, product = (rows[t][0] for t in ("account", "agreement", "order_item", "product"))
    baskets = {i: (1, 2) for i in range(5)} | {5: (1, 3), 6: (1, 1), 7: (2,), 8: (4,)}
    rows["account"] = [account | {"account_id": i} for i in baskets]
    rows["agreement"] = [agreement | {"agreement_id": i, "account_id": i, "order_id": i} for i in baskets]
    rows["order_item"] = [line | {"order_item_id": 10 * i + k, "order_id": i, "product_id": p} for i, held in baskets.items() for k, p in enumerate(held)]
    rows["product"] = [product | {"product_id": p} for p in (1, 2, 3, 4)]
    found = {tuple(r) for r in customers.products_to_offer(to_tables(spark, rows), base_config()).collect()}
    assert found == {(5, 1, 2, 5 / 7, 1), (6, 1, 2, 5 / 7, 1), (7, 1, 1, 5 / 6, 2)}


def _counted(folder):
    rows = pq.read_table(f"{folder}/agreement.parquet").to_pylist()
    return [r for r in rows if r["trial_flag"] in (None, "", "N") and r["status"] in ("Active", "Expired") and r["end_ts"]]


def _followed(row, by_account):
    at = row["end_ts"] + dt.timedelta(days=90)
    return any(o["agreement_number"] != row["agreement_number"] and o["start_ts"] <= at < o["end_ts"] for o in by_account[row["account_id"]])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_estimates_beat_the_overall_share(spark, data_dir, scale):
    counted = _counted(f"{data_dir}/{scale}")
    by_account = {}
    for r in counted:
        by_account.setdefault(r["account_id"], []).append(r)
    expected = {r["agreement_id"]: _followed(r, by_account) for r in counted if FIRST <= r["end_ts"] < LAST}
    found = queries.renewal_likelihood(spark, f"{data_dir}/{scale}").collect()
    assert {r["agreement_id"]: r["followed_up"] for r in found} == expected and len(found) == len(expected)
    past = [_followed(r, by_account) for r in counted if r["end_ts"] < SPLIT]
    share = sum(past) / len(past)
    error = sum((r["likelihood"] - r["followed_up"]) ** 2 for r in found)
    assert error <= 0.6 * sum((share - r["followed_up"]) ** 2 for r in found)


def test_estimates_use_nothing_that_starts_in_the_year(spark, data_dir):
    tables = dict(queries._tables(spark, f"{data_dir}/sf0.01"))
    full = {r["agreement_id"]: r["likelihood"] for r in customers.renewal_likelihood(tables).collect()}
    tables["agreement"] = tables["agreement"].where("start_ts < timestamp_ntz '2025-01-01'")
    earlier = {r["agreement_id"]: r["likelihood"] for r in customers.renewal_likelihood(tables).collect()}
    assert earlier and earlier == {k: full[k] for k in earlier}


def test_no_earlier_agreements_leave_the_likelihood_open(spark):
    rows = rows_copy()
    rows["agreement"][0] |= {"start_ts": ts(2025, 2, 1), "end_ts": ts(2025, 12, 31)}
    assert [tuple(r) for r in customers.renewal_likelihood(to_tables(spark, rows)).collect()] == [(60, False, 0.5)]
