"""The reports plan as built-in operators: no Python, no pair-producing joins, filters pushed to the scan."""

import pytest

from renewbook import queries
from renewbook.plans import reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "product_level_report", "agreement_level_report",
    "active_book_month_end_series", "sort_agreements",
])
def test_no_python_or_cartesian_operators(spark, data_dir, name):
    plan = executed_plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    for word in FORBIDDEN:
        assert word not in plan, f"{name} uses {word}"


def test_agreement_filters_reach_the_parquet_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = queries.product_level_report(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "agreement.parquet" in line]
    assert scans
    assert all("GreaterThan(end_ts" in s and "EqualTo(status,Active)" in s for s in scans)


def test_order_lines_are_read_with_only_needed_columns(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = queries.agreement_level_report(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "order_item.parquet" in line]
    assert scans and all("last_upd_ts" not in s and "order_item_id" not in s for s in scans)


def test_building_a_report_runs_no_job(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    queries.product_level_report(spark, folder)
    spark.sparkContext.setJobGroup("build", "building reports")
    tables = queries._tables(spark, folder)
    read = len(spark.sparkContext.statusTracker().getJobIdsForGroup("build"))
    for build in (reports.report_product_level, reports.report_agreement_level):
        build(tables, queries.CONFIG)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("build")) == read
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_order_lines_get_a_runtime_bloom_filter_beyond_the_broadcast_limit(spark, data_dir):
    # Without the broadcast id set, a large order_item scan is pruned by a Bloom
    # filter of the live book's order ids.  The scan-size threshold is lowered so
    # the small test tables count as large.
    from renewbook import standard_config
    from renewbook.plans import reports
    from renewbook.session import apply_required_conf
    from renewbook.sources import parquet_locations, read_raw_tables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1",
    }
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        apply_required_conf(spark)
        for k, v in settings.items():
            spark.conf.set(k, v)
        tables = read_raw_tables(spark, parquet_locations(f"{data_dir}/sf0.001"))
        df = reports.report_product_level(tables, standard_config())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    pruned = [line for line in plan.splitlines() if "might_contain" in line and "order_id" in line]
    assert pruned


@pytest.mark.parametrize("name", ["renewal_change_by_quote"])
def test_repeated_lines_are_sought_among_the_books_orders_only(spark, data_dir, name):
    plan = executed_plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning(order_id" in plan and "hashpartitioning(order_item_id" not in plan
