"""Streaming jobs: running order totals, the per-unit active book, and the product report."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from renewbook.config import ReportConfig
from renewbook.functions.valuation import convert_currency, line_value, round_money
from renewbook.operators.filters import status_predicate, unexpired_predicate
from renewbook.operators.joins import account_columns, join_renewal_items, order_line_columns
from renewbook.plans.book import VALUE_SUM_TYPE
from renewbook.plans.lines import agreement_side, live_agreements, reported_products, with_line_measures
from renewbook.schemas import PRODUCT_COLUMNS, SOURCE_SCHEMAS
from renewbook.sources.tables import blank_to_null
from renewbook.streaming.common import latest_values, read_stream, run_update_aggregation, snapshot_writer

ORDER_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("order_value", T.DecimalType(30, 4)),
        T.StructField("last_update", T.TimestampNTZType()),
    ]
)


def stream_order_totals(
    spark: SparkSession, order_item_location: str, checkpoint: str, output: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep lines, value and latest update per order while order lines stream in.

    Returns the current totals once the available input has been processed.
    Rows delivered twice count twice, as in the reports.
    """
    items = read_stream(spark, order_item_location, SOURCE_SCHEMAS["order_item"], max_files_per_trigger)
    totals = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_value("extended_price", "quantity", "unit_price")).cast("decimal(30,4)").alias("order_value"),
        F.max("last_upd_ts").alias("last_update"),
    )
    run_update_aggregation(totals, checkpoint, output)
    return latest_values(spark, output, ["order_id"], ["lines", "order_value", "last_update"], ORDER_TOTALS_SCHEMA)


BOOK_STATE_SCHEMA = T.StructType(
    [
        T.StructField("business_unit_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("usd", T.DecimalType(38, 9)),
    ]
)


def stream_active_book(
    spark: SparkSession,
    agreement_location: str,
    tables: Mapping[str, DataFrame],
    config: ReportConfig,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-unit active book kept current as agreement revisions stream in.

    Streamed agreements pass the trial, expiry and status rules and meet
    the static accounts; state is kept per (unit, account), so distinct
    accounts stay exact and no unit's rows gather in one task.  Late rows
    are counted whenever they arrive: no watermark drops them.
    """
    agreements = read_stream(spark, agreement_location, SOURCE_SCHEMAS["agreement"], max_files_per_trigger)
    agreements = live_agreements(agreements, config).select("account_id", "currency", "contract_value")
    accounts = account_columns(blank_to_null(tables["account"])).select("account_id", "business_unit_id")
    state = (
        agreements.join(accounts, "account_id")
        .groupBy("business_unit_id", "account_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(convert_currency("contract_value", "currency", config.fx_rates, config.default_rate))
            .cast("decimal(38,9)")
            .alias("usd"),
        )
    )
    run_update_aggregation(state, checkpoint, output)
    current = latest_values(spark, output, ["business_unit_id", "account_id"], ["n", "usd"], BOOK_STATE_SCHEMA)
    per_unit = current.groupBy("business_unit_id").agg(
        F.sum("n").alias("agreements"), F.count(F.lit(1)).alias("accounts"), F.sum("usd").alias("usd")
    )
    units = blank_to_null(tables["business_unit"].select("business_unit_id", "business_unit_name"))
    return units.join(per_unit, "business_unit_id", "left").select(
        "business_unit_id",
        "business_unit_name",
        F.coalesce("agreements", F.lit(0)).cast("long").alias("agreements"),
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        F.coalesce(round_money("usd"), F.lit(0)).cast(VALUE_SUM_TYPE).alias("monthly_value_usd"),
    )


def stream_product_level(
    spark: SparkSession,
    order_item_location: str,
    tables: Mapping[str, DataFrame],
    config: ReportConfig,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append product-report rows to a Parquet table as order lines stream in.

    Each arriving line meets the other nine tables as they stand (a
    stream-static join), is filtered and valued as in the product report,
    and is appended by the file sink, whose commit log makes every row
    appear exactly once across restarts.  Returns the table read back.
    """
    items = order_line_columns(
        read_stream(spark, order_item_location, SOURCE_SCHEMAS["order_item"], max_files_per_trigger)
    )
    # Staged once a run, so a micro-batch reads these instead of joining all tables again.
    side = agreement_side(tables, config).checkpoint(eager=True)
    lines = items.join(side, "order_id").join(reported_products(tables["product"], config), "product_id")
    lines = with_line_measures(join_renewal_items(lines, blank_to_null(tables["renewal_item"])), config)
    rows = lines.select(*PRODUCT_COLUMNS)
    query = (
        rows
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(rows.schema).parquet(output)


REVISION_STATE_SCHEMA = T.StructType(
    [
        T.StructField("agreement_number", T.StringType()),
        T.StructField("agreement_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("live_until", T.TimestampNTZType()),
    ]
)


def stream_latest_revision(
    spark: SparkSession, agreement_location: str, config: ReportConfig, checkpoint: str, output: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep each agreement number's current revision, and when its last live revision ends, while revisions stream in.

    The state of a number is its highest revision so far (NULL is lowest; ties go to the later update, then
    the larger id) and the latest end of its live ones.  Both are maxima, so neither batching nor the order of
    arrival matters, and a late older revision never replaces a newer one.
    """
    agreements = read_stream(spark, agreement_location, SOURCE_SCHEMAS["agreement"], max_files_per_trigger)
    state = agreements.groupBy("agreement_number").agg(
        F.max(F.struct("revision", "last_upd_ts", "agreement_id", "status")).alias("newest"),
        F.max(F.when(status_predicate(config.status), F.col("end_ts"))).alias("live_until"),
    )
    columns = ["agreement_id", "revision", "status", "live_until"]
    run_update_aggregation(state.select("agreement_number", "newest.agreement_id", "newest.revision", "newest.status", "live_until"), checkpoint, output)
    current = latest_values(spark, output, ["agreement_number"], columns, REVISION_STATE_SCHEMA)
    return current.withColumn("ended", ~F.coalesce(unexpired_predicate(config.as_of, "live_until"), F.lit(False)))


MONTH_KEYS, MONTH_VALUES = ["business_unit_id", "month"], ["revisions", "usd"]
MONTH_STATE_SCHEMA = T.StructType(
    [
        T.StructField("business_unit_id", T.LongType()),
        T.StructField("month", T.DateType()),
        T.StructField("revisions", T.LongType()),
        T.StructField("usd", T.DecimalType(38, 9)),
    ]
)


def month_publisher(output: str, published: str):
    """foreachBatch function that keeps the state of every month and publishes the months that are over.

    A month is over once the stream holds a row of a later one.  Its figures are then added to ``published``
    under the batch's id, and again whenever late rows change them.
    """
    keep, publish = snapshot_writer(output), snapshot_writer(published)

    def write(batch: DataFrame, batch_id: int) -> None:
        keep(batch, batch_id)
        spark = batch.sparkSession
        current = latest_values(spark, output, MONTH_KEYS, MONTH_VALUES, MONTH_STATE_SCHEMA)
        over = current.join(F.broadcast(current.agg(F.max("month").alias("latest"))), F.col("month") < F.col("latest")).drop("latest")
        due = over.exceptAll(latest_values(spark, published, MONTH_KEYS, MONTH_VALUES, MONTH_STATE_SCHEMA))
        publish(due, batch_id)

    return write


def stream_monthly_revisions(
    spark: SparkSession,
    agreement_location: str,
    tables: Mapping[str, DataFrame],
    config: ReportConfig,
    checkpoint: str,
    output: str,
    published: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Count revisions and their USD contract value per unit and month of update while agreements stream in.

    Every row counts in the month of its own update, however late it arrives: no watermark drops it.  Months
    that are over are published while the stream runs, see :func:`month_publisher`.  Returns the figures of
    all months once the available input has been processed.
    """
    agreements = blank_to_null(read_stream(spark, agreement_location, SOURCE_SCHEMAS["agreement"], max_files_per_trigger))
    units = tables["business_unit"].select("business_unit_id")
    accounts = account_columns(blank_to_null(tables["account"])).join(units, "business_unit_id", "left_semi").select("account_id", "business_unit_id")
    usd = convert_currency("contract_value", "currency", config.fx_rates, config.default_rate)
    state = agreements.join(accounts, "account_id").groupBy("business_unit_id", F.trunc(F.to_date("last_upd_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("revisions"), F.sum(usd).cast("decimal(38,9)").alias("usd")
    )
    run_update_aggregation(state, checkpoint, output, month_publisher(output, published))
    current = latest_values(spark, output, MONTH_KEYS, MONTH_VALUES, MONTH_STATE_SCHEMA)
    return current.select(*MONTH_KEYS, "revisions", F.coalesce(round_money("usd"), F.lit(0)).cast(VALUE_SUM_TYPE).alias("contract_value_usd"))
