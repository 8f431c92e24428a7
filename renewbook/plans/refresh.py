"""Both published reports kept up to date while order lines are delivered.

The reports are published in parts, dealt by agreement number so finely that
hardly two numbers share one.  A delivery changes only agreements whose orders
it has lines for.  Their parts are built again, from their own order and quote
lines, and written together as a new version; the others stay as they are.
An index, written last, names the delivery's version, so readers see the reports
before a delivery or after it, never in between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewbook.config import ReportConfig
from renewbook.operators.bitmaps import among
from renewbook.plans.lines import Tables, agreement_side, product_lines, reported_products
from renewbook.plans.reports import agreement_level_rows
from renewbook.schemas import AGREEMENT_COLUMNS, PRODUCT_COLUMNS
from renewbook.session import staged
from renewbook.streaming.common import path_exists

PARTS = 1 << 40
PRODUCT_FOLDER, AGREEMENT_FOLDER, PARTS_FOLDER, INDEX_FOLDER = "product_level", "agreement_level", "parts", "index"
INDEX_SCHEMA = "place int, delivery string, version string, parts long"


def _part() -> Column:
    return F.pmod(F.xxhash64(F.coalesce("agreement_number", F.lit(""))), F.lit(PARTS))


def _deliveries(spark: SparkSession, root: str) -> DataFrame:
    """A row for each delivery: its ``place`` in their order, its version and how many parts that has."""
    folder = f"{root}/{INDEX_FOLDER}"
    return spark.read.schema(INDEX_SCHEMA).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], INDEX_SCHEMA)


def delivery_index(spark: SparkSession, root: str) -> DataFrame:
    """The parts that each delivery renewed, in the order of ``place``; a row without a part where there were none."""
    deliveries = _deliveries(spark, root)
    none = deliveries.where("parts = 0").select("place", "delivery", F.lit(None).cast("long").alias("part"), "version")
    if not path_exists(spark, f"{root}/{PARTS_FOLDER}"):
        return none
    parts = spark.read.parquet(f"{root}/{PARTS_FOLDER}").join(F.broadcast(deliveries), "version")
    return parts.select("place", "delivery", "part", "version").unionAll(none)


def published_report(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The current rows of a published report (``PRODUCT_FOLDER`` or ``AGREEMENT_FOLDER``), unordered."""
    rows = spark.read.parquet(f"{root}/{folder}")
    current = delivery_index(spark, root).where("part is not null").groupBy("part").agg(F.max_by("version", "place").alias("version"))
    return rows.join(current, ["part", "version"]).drop("part", "version")


def refresh_reports(tables: Tables, delivered: DataFrame, delivery: str, config: ReportConfig, root: str, side: DataFrame | None = None) -> int:
    """Renew the reports under ``root`` for the order lines of one delivery; returns how many agreements have new report rows.

    ``tables`` hold all order lines so far, those of the delivery included.  The first delivery publishes
    the reports as a whole.  A ``delivery`` that the index already names changes nothing and returns 0.
    ``side`` may be a precomputed :func:`renewbook.plans.lines.agreement_side`, shared by several deliveries.
    """
    spark = delivered.sparkSession
    last, known = _deliveries(spark, root).agg(F.max("place"), F.bool_or(F.col("delivery") == delivery)).first()
    if known:
        return 0
    side = (agreement_side(tables, config) if side is None else side).withColumn("part", _part())
    # Every line of a reported product gives its agreement at least one report row.
    lines = delivered.select("order_id", "product_id").join(reported_products(tables["product"], config).select("product_id"), "product_id")
    orders = staged(lines.select("order_id").distinct(), "delivered_orders")
    changed = staged(among(side.select("part", "agreement_id", "order_id"), orders, "order_id").select("part", "agreement_id").distinct(), "changed_agreements")
    agreements, n_parts = changed.agg(F.count(F.lit(1)), F.count_distinct("part")).first()
    version = f"v{uuid.uuid4().hex}"
    if agreements or last is None:
        parts = changed.select("part").distinct()
        some = staged(among(side, parts, "part"), "changed_side")
        of_parts = dict(tables)
        for name, key in (("order_item", "order_id"), ("renewal_item", "renewal_quote_id")):
            of_parts[name] = staged(among(tables[name], some.select(key).distinct(), key), f"changed_{name}")
        written = {
            PRODUCT_FOLDER: product_lines(of_parts, config, some).select("part", *PRODUCT_COLUMNS),
            AGREEMENT_FOLDER: agreement_level_rows(of_parts, config, some).select(_part().alias("part"), *AGREEMENT_COLUMNS),
            PARTS_FOLDER: parts,
        }
        for folder, rows in written.items():
            rows.write.parquet(f"{root}/{folder}/version={version}")
    index = spark.createDataFrame([(0 if last is None else last + 1, delivery, version, n_parts)], INDEX_SCHEMA)
    index.coalesce(1).write.mode("append").parquet(f"{root}/{INDEX_FOLDER}")
    return agreements
