"""The joined, filtered book that both reports are built from.

The plan has two halves:

* the agreement side: each live agreement revision of the chosen unit(s)
  with its account, owner, order type, contact persons and renewal quotes.
  It has agreement grain and is small next to the order lines;
* the line side: order lines (the largest table) and renewal-quote lines.

The product report joins the two halves line by line.  The agreement report
never materialises the line-by-line fan-out: it first sums order lines per
(order, product) and quote lines per (quote, product) — partial aggregation
on each partition — and combines those narrow sums with the agreement side,
so a hot order or product never meets the 23 wide grouping columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewbook.config import ReportConfig
from renewbook.functions.valuation import (
    RATE_TYPE,
    agreement_label,
    annualize,
    fx_rate,
    line_value,
    monthly_commitment,
    round_money,
    term_months,
)
from renewbook.operators.aggregates import SUM_TYPE
from renewbook.operators.filters import (
    active_book_predicate,
    business_unit_predicate,
    included_product_predicate,
)
from renewbook.operators.joins import (
    PRODUCT_COLUMNS,
    account_columns,
    agreement_contact_columns,
    join_order,
    join_renewal_items,
    join_renewal_quote,
    order_line_columns,
    owner_columns,
)
from renewbook.schemas import AGREEMENT_GROUP_KEYS
from renewbook.sources.tables import blank_to_null

Tables = Mapping[str, DataFrame]

AGREEMENT_FIELDS = (
    "agreement_id", "agreement_number", "revision", "account_id", "order_id", "person_id",
    "quote_id", "start_ts", "end_ts", "multi_term_flag", "multi_term_end_ts", "term_type",
    "aar_pct", "currency", "contract_value",
)

UNIT_KEYS = ("business_unit_id", "business_unit_name")


def _clean(tables: Tables, name: str) -> DataFrame:
    return blank_to_null(tables[name])


def live_agreements(agreement: DataFrame, config: ReportConfig) -> DataFrame:
    """Agreement rows that are non-trial, unexpired and of the live status.

    The predicate runs on the scan (values as stored), so Parquet receives
    the end-date and status filters; blanks are read as NULL afterwards.
    """
    return blank_to_null(agreement.where(active_book_predicate(config.as_of, config.status)))


def units(business_unit: DataFrame, config: ReportConfig, all_units: bool = False) -> DataFrame:
    """The selected unit by exact name, or every unit that has a name."""
    if all_units:
        bu = business_unit.where(F.col("business_unit_name").isNotNull() & (F.col("business_unit_name") != ""))
    else:
        bu = business_unit.where(business_unit_predicate(config.business_unit))
    return blank_to_null(bu.select(*UNIT_KEYS))


def unit_accounts(tables: Tables, config: ReportConfig, all_units: bool = False) -> DataFrame:
    """Accounts of the unit(s), each with its business unit (inner join)."""
    return account_columns(_clean(tables, "account")).join(units(tables["business_unit"], config, all_units), "business_unit_id")


def agreement_book(tables: Tables, config: ReportConfig, all_units: bool = False) -> DataFrame:
    """The active book at agreement grain: live revisions of the unit(s) with their account."""
    agr = live_agreements(tables["agreement"], config).select(*AGREEMENT_FIELDS)
    return agr.join(unit_accounts(tables, config, all_units), "account_id")


def agreement_side(tables: Tables, config: ReportConfig, all_units: bool = False) -> DataFrame:
    """Live agreements of the unit(s) with account, owner, order, contacts and quotes.

    Account-level joins (unit, owner) run on accounts before agreements
    meet them, which keeps the wider join inputs small.
    """
    accounts = unit_accounts(tables, config, all_units).join(
        owner_columns(_clean(tables, "sales_position"), _clean(tables, "contact")), "position_id"
    )
    agr = live_agreements(tables["agreement"], config).select(*AGREEMENT_FIELDS)
    side = agr.join(accounts, "account_id")
    side = join_order(side, _clean(tables, "sales_order"))
    side = side.join(agreement_contact_columns(_clean(tables, "contact")), "person_id")
    return join_renewal_quote(side, _clean(tables, "renewal_quote"))


def book_quote_pairs(tables: Tables, config: ReportConfig, all_units: bool = False) -> DataFrame:
    """Distinct (order, renewal quote) pairs of the live book of the unit(s).

    A superset of the pairs of :func:`agreement_side`, built without its
    owner, order and contact joins: values are computed per pair, and a pair
    the side lacks simply finds no agreement row later.
    """
    book = agreement_book(tables, config, all_units).select("order_id", "quote_id")
    pairs = join_renewal_quote(book, _clean(tables, "renewal_quote"))
    return pairs.select("order_id", "renewal_quote_id").distinct()


def reported_products(product: DataFrame, config: ReportConfig) -> DataFrame:
    """Catalogue rows whose code is present and not excluded."""
    return blank_to_null(product.where(included_product_predicate(config.excluded_products))).select(*PRODUCT_COLUMNS)


def product_lines(tables: Tables, config: ReportConfig, side: DataFrame | None = None, all_units: bool = False) -> DataFrame:
    """One row per surviving order line and renewal match, with every measure.

    ``side`` may be a precomputed :func:`agreement_side` (for example a
    checkpointed one shared by several reports of one run).
    """
    side = agreement_side(tables, config, all_units) if side is None else side
    lines = side.join(order_line_columns(_clean(tables, "order_item")), "order_id")
    lines = lines.join(reported_products(tables["product"], config), "product_id")
    lines = join_renewal_items(lines, _clean(tables, "renewal_item"))
    return with_line_measures(lines, config)


def core_orders(tables: Tables, config: ReportConfig) -> DataFrame:
    """Distinct order ids with a reported line of a core product.

    An agreement's other joins keep or drop all its lines together, so its
    order alone tells whether it holds a core product.
    """
    core = reported_products(tables["product"], config).where(F.col("product_code").isin(list(config.core_products)))
    return _clean(tables, "order_item").select("order_id", "product_id").join(core.select("product_id"), "product_id").select("order_id").distinct()


def with_core_flag(lines: DataFrame, orders: DataFrame, flag: str) -> DataFrame:
    """The lines with ``flag``: 'Y' where the line's order is among ``orders``, else 'N'."""
    held = lines.join(orders.withColumn("_holds", F.lit("Y")), "order_id", "left")
    return held.select(*lines.columns, F.coalesce("_holds", F.lit("N")).alias(flag))


def with_line_measures(lines: DataFrame, config: ReportConfig) -> DataFrame:
    """Add the label, terms and the per-line values in billing currency and USD."""
    v = line_value("extended_price", "quantity", "unit_price")
    r = line_value("renewal_extended_price", "renewal_quantity", "renewal_unit_price")
    rate = fx_rate("currency", config.fx_rates, config.default_rate)
    out = lines.select(
        "*",
        agreement_label("agreement_number", "revision").alias("agreement_label"),
        term_months("start_ts", "end_ts").alias("term_months"),
        term_months("renewal_start_ts", "renewal_end_ts").alias("renewal_term_months"),
        v.alias("order_value"),
        r.alias("renewal_value"),
        rate.alias("fx_rate"),
    )
    return out.select(
        "*",
        monthly_commitment("contract_value", "term_months", config.strict).alias("monthly_commitment"),
        F.col("order_value").alias("value_doc"),
        annualize("order_value", "term_months").alias("annualized_doc"),
        F.col("renewal_value").alias("renewal_doc"),
        annualize("renewal_value", "renewal_term_months").alias("annualized_renewal_doc"),
        round_money(F.col("fx_rate") * F.col("order_value")).alias("value_usd"),
        annualize(F.col("fx_rate") * F.col("order_value"), "term_months").alias("annualized_usd"),
        round_money(F.col("fx_rate") * F.col("renewal_value")).alias("renewal_usd"),
        annualize(F.col("fx_rate") * F.col("renewal_value"), "renewal_term_months").alias("annualized_renewal_usd"),
    )


def order_product_sums(tables: Tables, config: ReportConfig, rates: Sequence[Decimal] = ()) -> DataFrame:
    """Order lines summed per (order, product) for reported products.

    For each of ``rates``, ``converted_0`` and on sum the values converted at it and rounded line by line.

    n_lines counts rows (copies included); sv sums line values, NULL when
    every value is NULL.  A product id held by several catalogue rows
    multiplies, exactly as the line join does.
    """
    items = _clean(tables, "order_item").select(
        "order_id", "product_id", line_value("extended_price", "quantity", "unit_price").alias("v")
    )
    converted = [F.sum(round_money(F.lit(rate).cast(RATE_TYPE) * F.col("v"))).alias(f"converted_{i}") for i, rate in enumerate(rates)]
    sums = items.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("v").alias("sv"), *converted
    )
    return sums.join(reported_products(tables["product"], config).select("product_id"), "product_id")


def quote_product_sums(tables: Tables) -> DataFrame:
    """Renewal-quote lines summed per (quote, product)."""
    items = _clean(tables, "renewal_item").select(
        "renewal_quote_id", "product_id",
        line_value("extended_price", "quantity", "unit_price").alias("r"),
    )
    return items.groupBy("renewal_quote_id", "product_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("r").alias("sr")
    )


def order_quote_values(tables: Tables, config: ReportConfig, pairs: DataFrame, rates: Sequence[Decimal] = ()) -> DataFrame:
    """Order and renewal values of each (order, quote) pair, as the line join would sum them.

    With m order lines and n quote lines of one product, the line join gives
    m × n rows: order values count n times (once when unmatched) and quote
    values m times.  The sums below reproduce that without building the rows.
    """
    matched = (
        pairs.join(order_product_sums(tables, config, rates), "order_id")
        .join(quote_product_sums(tables), ["renewal_quote_id", "product_id"], "left")
    )
    fan = F.coalesce(F.col("n_items"), F.lit(1))
    return matched.groupBy("order_id", "renewal_quote_id").agg(
        F.sum(F.col("sv") * fan).alias("sum_v"),
        F.sum(F.col("sr") * F.col("n_lines")).alias("sum_r"),
        F.sum(F.col("n_lines") * fan).alias("n_rows"),
        *[F.sum(F.col(f"converted_{i}") * fan).alias(f"converted_{i}") for i in range(len(rates))],
    )


def with_order_quote_values(side: DataFrame, values: DataFrame) -> DataFrame:
    """The agreement side with the values of each row's order and quote; rows without reported lines are left out."""
    named = values.withColumnsRenamed({"order_id": "_oid", "renewal_quote_id": "_qid"})
    return side.join(named, (side["order_id"] == named["_oid"]) & side["renewal_quote_id"].eqNullSafe(named["_qid"]))


def agreement_totals(
    tables: Tables,
    config: ReportConfig,
    side: DataFrame | None = None,
    all_units: bool = False,
    keys=AGREEMENT_GROUP_KEYS,
) -> DataFrame:
    """Order and renewal values per group of the 23 agreement values.

    Returns the keys, order_value_sum, renewal_value_sum (unrounded, NULL
    when nothing non-NULL was summed) and lines (report lines in the group).
    """
    if side is None:
        side = agreement_side(tables, config, all_units)
        pairs = book_quote_pairs(tables, config, all_units)
    else:
        # A given side is usually a checkpointed snapshot, cheap to read again.
        pairs = side.select("order_id", "renewal_quote_id").distinct()
    joined = with_order_quote_values(side, order_quote_values(tables, config, pairs))
    group = list(keys) + (list(UNIT_KEYS) if all_units else [])
    return joined.groupBy(*group).agg(
        F.sum("sum_v").cast(SUM_TYPE).alias("order_value_sum"),
        F.sum("sum_r").cast(SUM_TYPE).alias("renewal_value_sum"),
        F.sum("n_rows").alias("lines"),
    )
