"""What changed: between two report runs, from month to month, and from an agreement to its renewal quote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewbook.config import ReportConfig
from renewbook.functions.valuation import (
    agreement_label,
    annualize,
    convert_currency,
    fx_rate,
    line_value,
    monthly_commitment,
    round_money,
    term_months,
)
from renewbook.operators.filters import non_trial_predicate
from renewbook.operators.joins import account_columns
from renewbook.plans.book import month_starts
from renewbook.plans.lines import Tables, agreement_book, reported_products
from renewbook.plans.reports import agreement_level_rows
from renewbook.schemas import AGREEMENT_COLUMNS
from renewbook.sources.tables import blank_to_null

SUM_TYPE = "decimal(30,2)"


def _or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(SUM_TYPE)


def extract_before(tables: Tables, instant: dt.datetime) -> Tables:
    """The tables with only the agreements and order lines last updated before ``instant``."""
    older = F.col("last_upd_ts") < F.lit(instant).cast("timestamp_ntz")
    return {**tables, "agreement": tables["agreement"].where(older), "order_item": tables["order_item"].where(older)}


def report_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Agreement labels whose report rows differ between two agreement reports.

    Equal rows of both reports are counted together first.  A label whose
    counts agree for every row is unchanged and left out.
    """
    both = current.select(*AGREEMENT_COLUMNS, F.lit(1).alias("_now"), F.lit(0).alias("_before")).unionAll(
        previous.select(*AGREEMENT_COLUMNS, F.lit(0).alias("_now"), F.lit(1).alias("_before"))
    )
    counted = both.groupBy(*AGREEMENT_COLUMNS).agg(F.sum("_now").alias("_now"), F.sum("_before").alias("_before"))

    def total(measure: str, rows: str) -> Column:
        return F.sum(F.when(F.col(rows) > 0, F.col(measure) * F.col(rows))).cast(SUM_TYPE)

    labels = counted.groupBy("agreement_label").agg(
        F.sum("_before").alias("previous_rows"),
        F.sum("_now").alias("current_rows"),
        total("value_usd", "_before").alias("previous_value_usd"),
        total("value_usd", "_now").alias("current_value_usd"),
        total("renewal_usd", "_before").alias("previous_renewal_usd"),
        total("renewal_usd", "_now").alias("current_renewal_usd"),
        F.bool_or(F.col("_now") != F.col("_before")).alias("_differs"),
    )
    change = F.when(F.col("previous_rows") == 0, "added").when(F.col("current_rows") == 0, "dropped").otherwise("changed")
    return labels.where("_differs").select("agreement_label", change.alias("change"), *labels.columns[1:-1])


def report_changes_since(tables: Tables, config: ReportConfig, previous_run: dt.datetime) -> DataFrame:
    """The agreement report against that of an earlier run, over what had been entered by then."""
    before = agreement_level_rows(extract_before(tables, previous_run), config.with_(as_of=previous_run))
    return report_changes(agreement_level_rows(tables, config), before)


def renewal_change_by_quote(tables: Tables, config: ReportConfig) -> DataFrame:
    """How each renewal quote changes its agreement's annual USD value: repriced, dropped and added products.

    Values are summed per product on each side before the sides meet, so
    repeated products do not multiply.  A line delivered twice counts once.
    """
    products = reported_products(tables["product"], config).select("product_id")

    quotes = blank_to_null(tables["renewal_quote"]).select(
        "renewal_quote_id", F.col("related_quote_id").alias("quote_id"), "renewal_start_ts", "renewal_end_ts"
    )
    pairs = agreement_book(tables, config).join(quotes, "quote_id").select(
        "agreement_id", "renewal_quote_id", "order_id",
        agreement_label("agreement_number", "revision").alias("agreement_label"),
        fx_rate("currency", config.fx_rates, config.default_rate).alias("rate"),
        term_months("start_ts", "end_ts").alias("term"),
        term_months("renewal_start_ts", "renewal_end_ts").alias("renewal_term"),
    )
    def product_sums(name: str, line: str, parent: str) -> DataFrame:
        # The book's own lines first: only those are looked through for repeated ones.
        own = blank_to_null(tables[name]).join(pairs.select(parent), parent, "left_semi").dropDuplicates([parent, line])
        value = F.coalesce(line_value("extended_price", "quantity", "unit_price"), F.lit(0))
        return own.join(products, "product_id", "left_semi").groupBy(parent, "product_id").agg(F.sum(value).alias("value"))

    key = ("agreement_id", "renewal_quote_id")
    none = F.lit(None).cast("decimal(20,2)")
    ordered = pairs.join(product_sums("order_item", "order_item_id", "order_id"), "order_id").select(
        *key, "product_id", annualize(F.col("rate") * F.col("value"), "term").alias("current"), none.alias("renewal")
    )
    quoted = pairs.join(product_sums("renewal_item", "renewal_item_id", "renewal_quote_id"), "renewal_quote_id").select(
        *key, "product_id", none.alias("current"), annualize(F.col("rate") * F.col("value"), "renewal_term").alias("renewal")
    )
    current, renewal = F.col("current"), F.col("renewal")
    changes = (
        ordered.unionByName(quoted).groupBy(*key, "product_id").agg(F.max("current").alias("current"), F.max("renewal").alias("renewal"))
        .groupBy(*key).agg(
            F.sum(current).alias("current_usd"),
            F.sum(renewal - current).alias("repriced_usd"),
            F.sum(F.when(renewal.isNull(), -current)).alias("dropped_usd"),
            F.sum(F.when(current.isNull(), renewal)).alias("added_usd"),
            F.sum(renewal).alias("renewal_usd"),
        )
    )
    measured = (F.col("term") != 0) & (F.col("renewal_term") != 0)
    return pairs.join(changes, list(key), "left").select(
        *key, "agreement_label", *[F.when(measured, _or_zero(F.col(c))).alias(c) for c in changes.columns[2:]]
    )


def recurring_agreements(tables: Tables, config: ReportConfig, instants: list[dt.datetime]) -> DataFrame:
    """``(account_id, usd, first, last, business_unit_id)``: monthly USD value of paid agreements that are live at one of ``instants`` or more.

    ``instants`` are consecutive month starts.  An agreement is live from its start to before its end,
    so at the instants numbered ``first`` to ``last``.  Its account and unit exist.
    """
    start = instants[0]

    def month_starts_before(ts: str) -> Column:
        """How many month starts since the first lie before the time."""
        c = F.col(ts)
        whole = (F.year(c) - start.year) * 12 + F.month(c) - start.month
        return F.greatest(whole + F.when(c == F.trunc(F.to_date(c), "month").cast("timestamp_ntz"), 0).otherwise(1), F.lit(0))

    value = round_money(
        convert_currency(monthly_commitment("contract_value", term_months("start_ts", "end_ts")), "currency", config.fx_rates, config.default_rate)
    )
    counted = tables["agreement"].where(
        non_trial_predicate() & F.col("status").isin("Active", "Expired") & F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
    )
    live = blank_to_null(counted).select(
        "account_id", _or_zero(value).alias("usd"),
        month_starts_before("start_ts").alias("first"), (F.least(month_starts_before("end_ts"), F.lit(len(instants))) - 1).alias("last"),
    ).where("first <= last")
    units = tables["business_unit"].select("business_unit_id")
    accounts = account_columns(blank_to_null(tables["account"])).join(units, "business_unit_id", "left_semi")
    return live.join(accounts.select("account_id", "business_unit_id"), "account_id")


def recurring_revenue_bridge(
    tables: Tables, config: ReportConfig, first_month: dt.date = dt.date(2019, 1, 1), months: int = 84
) -> DataFrame:
    """Monthly recurring USD revenue per unit from opening to closing value, by what its accounts did.

    An agreement counts at every month start from its start to before its end.  It adds its value at the
    first and takes it away after the last, so an account has rows only for months in which it changed.
    Whether an account is new, lost or still there is told by its number of live agreements, as values may be zero.
    """
    instants = [dt.datetime(first_month.year, first_month.month, 1), *month_starts(first_month, months)]
    account = ["business_unit_id", "account_id"]

    usd = F.col("usd").cast(SUM_TYPE)
    steps = F.array(
        F.struct(F.col("first").alias("k"), usd.alias("usd"), F.lit(1).alias("n")),
        F.struct((F.col("last") + 1).alias("k"), (-usd).alias("usd"), F.lit(-1).alias("n")),
    )
    changed = (
        recurring_agreements(tables, config, instants).select(*account, F.inline(steps))
        .groupBy(*account, "k").agg(F.sum("usd").cast(SUM_TYPE).alias("usd"), F.sum("n").alias("n"))
    )
    live_after = F.sum("n").over(Window.partitionBy(*account).orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    there_before, there_after, change = F.col("live") > F.col("n"), F.col("live") > 0, F.col("usd")
    # A change at month start k happened in the month before it, number k - 1.
    moved = (
        changed.withColumn("live", live_after).groupBy("business_unit_id", (F.col("k") - 1).alias("m")).agg(
            F.sum(F.when(~there_before, change)).alias("new_usd"),
            F.sum(F.when(there_before & there_after & (change > 0), change)).alias("expansion_usd"),
            F.sum(F.when(there_before & there_after & (change < 0), change)).alias("contraction_usd"),
            F.sum(F.when(~there_after, change)).alias("lost_usd"),
            F.sum(change).alias("net"),
        )
    )
    # The row before the first month holds what was live when it began.
    series = F.array(*[F.struct(F.lit(i - 1).alias("m"), F.lit(day).alias("month")) for i, day in enumerate([None, *(t.date() for t in instants[:-1])])])
    grid = tables["business_unit"].select("business_unit_id", F.inline(series))
    closing = F.sum(_or_zero(F.col("net"))).over(Window.partitionBy("business_unit_id").orderBy("m"))
    bridge = grid.join(moved, ["business_unit_id", "m"], "left").withColumn("closing_usd", closing)
    opening = F.col("closing_usd") - _or_zero(F.col("net"))
    parts = [_or_zero(F.col(c)).cast(SUM_TYPE).alias(c) for c in ("new_usd", "expansion_usd", "contraction_usd", "lost_usd")]
    return bridge.where("month is not null").select(
        "month", "business_unit_id", opening.cast(SUM_TYPE).alias("opening_usd"), *parts, F.col("closing_usd").cast(SUM_TYPE).alias("closing_usd")
    )
