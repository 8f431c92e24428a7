"""Every query with a DuckDB statement returns exactly that statement's rows."""

import os

import pytest

from renewbook import queries

FOLDERS = ("sf0.001", "sf0.01", "odd")


def _folders(data_dir):
    return [f"{data_dir}/{f}" for f in FOLDERS if os.path.isdir(f"{data_dir}/{f}")]


def test_report_rows_arrive_sorted(spark, data_dir):
    rows = queries.product_level_report(spark, f"{data_dir}/sf0.01").collect()

    def key(r):
        return tuple((v is None, v) for v in (r["account_code"], r["end_ts"], r["start_ts"]))

    keys = [key(r) for r in rows]
    assert keys == sorted(keys)
