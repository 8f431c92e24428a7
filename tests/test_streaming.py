"""Streaming jobs end where the batch jobs do, across restarts and batchings."""

import os
import uuid

from pyspark.sql import functions as F

from renewbook import queries
from renewbook.functions.valuation import line_value
from renewbook.plans import book, reports
from renewbook.schemas import SOURCE_SCHEMAS
from renewbook.streaming import common, jobs
from tests.builders import multiset


def _split(spark, source, folder, parts):
    df = spark.read.schema(SOURCE_SCHEMAS[os.path.basename(source).split(".")[0]]).parquet(source)
    paths = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        path = f"{folder}/part-{i:03d}"
        piece.write.parquet(path)
        paths.append(path)
    return paths


def _move_into(spark, src_paths, stream_dir):
    for p in src_paths:
        spark.read.parquet(p).write.mode("append").parquet(stream_dir)


def test_order_totals_survive_restart_without_double_counting(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001/order_item.parquet"
    pieces = _split(spark, source, f"{scratch}/pieces", 4)
    stream_dir, ck, out = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out"
    _move_into(spark, pieces[:2], stream_dir)
    jobs.stream_order_totals(spark, stream_dir, ck, out, max_files_per_trigger=1)
    _move_into(spark, pieces[2:], stream_dir)
    got = jobs.stream_order_totals(spark, stream_dir, ck, out, max_files_per_trigger=1)
    # Rerunning with nothing new must change nothing.
    again = jobs.stream_order_totals(spark, stream_dir, ck, out)
    items = spark.read.parquet(source)
    expected = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_value("extended_price", "quantity", "unit_price")).cast("decimal(30,4)").alias("order_value"),
        F.max("last_upd_ts").alias("last_update"),
    )
    assert multiset(got.collect()) == multiset(expected.collect()) == multiset(again.collect())


def test_stream_active_book_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    pieces = _split(spark, f"{folder}/agreement.parquet", f"{scratch}/pieces", 3)
    stream_dir = f"{scratch}/in"
    _move_into(spark, pieces, stream_dir)
    tables = queries._tables(spark, folder)
    cfg = queries.CONFIG
    got = jobs.stream_active_book(spark, stream_dir, tables, cfg, f"{scratch}/ck", f"{scratch}/out", max_files_per_trigger=1)
    assert multiset(got.collect()) == multiset(book.active_book_by_unit(tables, cfg).collect())


def test_stream_product_level_equals_batch_after_restart(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    pieces = _split(spark, f"{folder}/order_item.parquet", f"{scratch}/pieces", 3)
    stream_dir, ck, out = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out-{uuid.uuid4().hex}"
    tables = queries._tables(spark, folder)
    cfg = queries.CONFIG
    _move_into(spark, pieces[:1], stream_dir)
    jobs.stream_product_level(spark, stream_dir, tables, cfg, ck, out)
    _move_into(spark, pieces[1:], stream_dir)
    got = jobs.stream_product_level(spark, stream_dir, tables, cfg, ck, out, max_files_per_trigger=1)
    expected = reports.report_product_level(tables, cfg)
    assert multiset(got.collect()) == multiset(expected.collect())
    assert got.columns == expected.columns


def test_registered_stream_jobs_match_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert multiset(queries.stream_product_level(spark, folder).collect()) == multiset(
        queries.product_level_report(spark, folder).collect()
    )
    assert multiset(queries.stream_active_book(spark, folder).collect()) == multiset(
        queries.active_book_by_unit(spark, folder).collect()
    )


def _in_batches(spark, source, scratch, run):
    """``run(stream folder)`` after the first pieces of a table and again after all: a stop and a restart."""
    pieces = _split(spark, source, f"{scratch}/pieces", 4)
    _move_into(spark, pieces[2:][::-1], f"{scratch}/in")
    run(f"{scratch}/in")
    _move_into(spark, pieces[:2], f"{scratch}/in")
    return run(f"{scratch}/in")


def test_latest_revision_survives_any_order_and_a_restart(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001/agreement.parquet"
    got = _in_batches(spark, source, scratch, lambda folder: jobs.stream_latest_revision(
        spark, folder, queries.CONFIG, f"{scratch}/ck", f"{scratch}/out", max_files_per_trigger=1))
    assert multiset(got.collect()) == multiset(queries.stream_latest_revision(spark, f"{data_dir}/sf0.001").collect())


def test_months_are_published_when_over_and_corrected_by_late_rows(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    tables = queries._tables(spark, folder)
    got = _in_batches(spark, f"{folder}/agreement.parquet", scratch, lambda stream: jobs.stream_monthly_revisions(
        spark, stream, tables, queries.CONFIG, f"{scratch}/ck", f"{scratch}/out", f"{scratch}/published", max_files_per_trigger=1))
    final = {(r["business_unit_id"], r["month"]): r["revisions"] for r in got.collect()}
    assert multiset(got.collect()) == multiset(queries.stream_monthly_revisions(spark, folder).collect())
    history = spark.read.parquet(f"{scratch}/published").orderBy("batch_id").collect()
    shown, corrections = {}, 0
    for r in history:
        key = (r["business_unit_id"], r["month"])
        corrections += key in shown
        assert r["revisions"] > shown.get(key, 0)  # published again only with more rows
        shown[key] = r["revisions"]
    latest = max(month for _, month in final)
    assert corrections > 0 and shown == {k: n for k, n in final.items() if k[1] < latest}


def test_merged_snapshots_replace_the_older_ones(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(common, "MERGE_AFTER", 2)
    source = f"{data_dir}/sf0.001/agreement.parquet"
    out = f"{scratch}/out"
    got = _in_batches(spark, source, scratch, lambda folder: jobs.stream_latest_revision(
        spark, folder, queries.CONFIG, f"{scratch}/ck", out, max_files_per_trigger=1))
    assert multiset(got.collect()) == multiset(queries.stream_latest_revision(spark, f"{data_dir}/sf0.001").collect())
    again = jobs.stream_latest_revision(spark, f"{scratch}/in", queries.CONFIG, f"{scratch}/ck", out)
    assert multiset(again.collect()) == multiset(got.collect())
    assert all("/_merged/" in path for path in again.inputFiles())
    # A merge that was cut short has no success marker and is passed over.
    os.makedirs(f"{out}/_merged/999_cut")
    assert common._latest_merge(spark, out)[0] < 999
