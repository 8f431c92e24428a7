"""Reports renewed in parts equal reports built anew, after every delivery."""

from pyspark.sql import functions as F

from renewbook.config import standard_config
from renewbook.plans import refresh, reports
from renewbook.plans.lines import agreement_side
from renewbook.schemas import AGREEMENT_COLUMNS
from renewbook.sources.tables import parquet_locations, read_raw_tables
from tests.builders import base_config, multiset, rows_copy, to_tables


def published(spark, root):
    return [multiset(refresh.published_report(spark, root, f).collect()) for f in (refresh.PRODUCT_FOLDER, refresh.AGREEMENT_FOLDER)]


def test_each_delivery_gives_what_a_full_build_gives(spark, data_dir, scratch):
    tables, config = read_raw_tables(spark, parquet_locations(f"{data_dir}/sf0.01")), standard_config()
    # Two large deliveries and a small one, all made by id.
    dealt = tables["order_item"].withColumn("n", F.when(F.col("order_id") % 97 == 1, 2).otherwise(F.col("order_item_id") % 2))
    versions = 0
    for n in range(3):
        so_far = {**tables, "order_item": dealt.where(F.col("n") <= n).drop("n")}
        new = dealt.where(F.col("n") == n).drop("n")
        changed = refresh.refresh_reports(so_far, new, f"delivery {n}", config, scratch)
        full = [multiset(reports.product_level_rows(so_far, config).collect()), multiset(reports.agreement_level_rows(so_far, config).select(*AGREEMENT_COLUMNS).collect())]
        assert changed > 0 and published(spark, scratch) == full
        renewed = refresh.delivery_index(spark, scratch).where(F.col("place") == n).count()
        assert renewed <= changed
        versions += renewed
    assert renewed < refresh.PARTS / 4  # the small delivery left most parts alone
    # A repeated delivery changes nothing, and neither does one without report rows.
    assert refresh.refresh_reports(so_far, new, "delivery 1", config, scratch) == 0
    assert refresh.refresh_reports(so_far, new.where("false"), "nothing", config, scratch) == 0
    assert published(spark, scratch) == full
    assert refresh.delivery_index(spark, scratch).count() == versions + 1


def test_reports_may_start_empty(spark, scratch):
    rows = rows_copy()
    tables, config = to_tables(spark, rows), base_config()
    none = {**tables, "order_item": tables["order_item"].where("false")}
    assert refresh.refresh_reports(none, none["order_item"], "first", config, scratch) == 0
    assert [len(r) for r in published(spark, scratch)] == [0, 0]
    assert refresh.refresh_reports(tables, tables["order_item"], "second", config, scratch) == 1
    assert [len(r) for r in published(spark, scratch)] == [1, 1]


def test_a_delivery_writes_changed_agreements_only(spark, data_dir, scratch):
    tables, config = read_raw_tables(spark, parquet_locations(f"{data_dir}/sf0.01")), standard_config()
    late = F.col("order_id") % 7 == 1
    before = {**tables, "order_item": tables["order_item"].where(~late)}
    refresh.refresh_reports(before, before["order_item"], "first", config, scratch)
    refresh.refresh_reports(tables, tables["order_item"].where(late), "second", config, scratch)
    version = refresh.delivery_index(spark, scratch).where("place = 1").first()["version"]
    numbers = agreement_side(tables, config).where(late).select("agreement_number")
    wanted = {f"{r[0] or ''}" for r in numbers.collect()}
    for folder in (refresh.PRODUCT_FOLDER, refresh.AGREEMENT_FOLDER):
        written = spark.read.parquet(f"{scratch}/{folder}").where(F.col("version") == version)
        found = {r["agreement_label"].rsplit(":", 1)[0].strip() for r in written.select("agreement_label").collect()}
        assert found and found <= wanted
