"""Hand-worked cases: renewal uplift, far end dates, snapshots and reruns."""

from decimal import Decimal as D

from renewbook import queries
from renewbook.plans import reports
from tests.builders import base_config, rows_copy, to_tables, ts


def test_a_far_end_does_not_stop_the_report(spark):
    rows = rows_copy()
    rows["agreement"][0]["end_ts"] = ts(9999, 12, 1)
    (row,) = reports.report_product_level(to_tables(spark, rows), base_config()).collect()
    assert row["term_months"] is None and row["value_doc"] == D("1000.0000")


def test_streams_go_on_from_their_checkpoint(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for job in (queries.stream_active_book, queries.stream_order_totals, queries.stream_product_level):
        assert sorted(map(str, job(spark, folder).collect())) == sorted(map(str, job(spark, folder).collect()))
