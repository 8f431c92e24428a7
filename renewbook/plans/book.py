"""The active book at agreement grain: sizes per unit, a month-end series, renewals due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewbook.config import ReportConfig
from renewbook.functions.valuation import (
    agreement_label,
    convert_currency,
    monthly_commitment,
    percent_of,
    round_money,
    term_months,
)
from renewbook.operators.filters import non_trial_predicate, status_predicate
from renewbook.operators.joins import account_columns, owner_columns
from renewbook.plans.lines import Tables, agreement_book, live_agreements
from renewbook.sources.tables import blank_to_null

VALUE_SUM_TYPE = "decimal(30,2)"


def active_book_agreements(tables: Tables, config: ReportConfig) -> DataFrame:
    """Live revisions of the unit with term and monthly commitment, before any line join."""
    book = agreement_book(tables, config)
    terms = term_months("start_ts", "end_ts")
    return book.select(
        "agreement_id",
        agreement_label("agreement_number", "revision").alias("agreement_label"),
        "account_code",
        "start_ts",
        "end_ts",
        "currency",
        "contract_value",
        terms.alias("term_months"),
        monthly_commitment("contract_value", terms, config.strict).alias("monthly_commitment"),
    )


def _usd_contract_value(config: ReportConfig):
    return convert_currency("contract_value", "currency", config.fx_rates, config.default_rate)


def _per_unit(per_account: DataFrame, business_unit: DataFrame, keys=()) -> DataFrame:
    """Fold (unit, account) partial sums into one row per unit row, zeros included."""
    per_unit = per_account.groupBy("business_unit_id", *keys).agg(
        F.sum("n").alias("agreements"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("usd").alias("usd"),
    )
    units = blank_to_null(business_unit.select("business_unit_id", "business_unit_name"))
    return units.join(per_unit, "business_unit_id", "left")


def active_book_by_unit(tables: Tables, config: ReportConfig) -> DataFrame:
    """Per business unit: live agreement rows, distinct accounts, monthly value in USD.

    Distinct accounts come from a two-step aggregation, (unit, account) then
    unit, both partially aggregated, so a large unit is never one task's work.
    """
    agr = live_agreements(tables["agreement"], config).select("account_id", "currency", "contract_value")
    accounts = account_columns(blank_to_null(tables["account"])).select("account_id", "business_unit_id")
    per_account = (
        agr.join(accounts, "account_id")
        .groupBy("business_unit_id", "account_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_usd_contract_value(config)).alias("usd"))
    )
    out = _per_unit(per_account, tables["business_unit"])
    return out.select(
        "business_unit_id",
        "business_unit_name",
        F.coalesce("agreements", F.lit(0)).cast("long").alias("agreements"),
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        F.coalesce(round_money("usd"), F.lit(0)).cast(VALUE_SUM_TYPE).alias("monthly_value_usd"),
    )


def month_starts(first_month: dt.date, months: int) -> list[dt.datetime]:
    """The as-of instants of a month-end series: the first instant after each month."""
    out, y, m = [], first_month.year, first_month.month
    for _ in range(months):
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.datetime(y, m, 1))
    return out


def active_book_month_end_series(
    tables: Tables, config: ReportConfig, first_month: dt.date = dt.date(2024, 1, 1), months: int = 36
) -> DataFrame:
    """Active book per unit at each month end, from one pass over the agreements.

    An agreement counts at every as-of instant before its end, that is at
    a prefix 0..K-1 of the series.  Agreements are summed per (unit, K) —
    at most units × (months + 1) groups — and only those small groups are
    spread over the series points they count in.
    """
    starts = month_starts(first_month, months)
    base = starts[0]
    agr = tables["agreement"].where(non_trial_predicate() & status_predicate(config.status))
    agr = blank_to_null(agr.select("account_id", "end_ts", "currency", "contract_value"))
    end = F.col("end_ts")
    month_index = (F.year(end) - base.year) * 12 + (F.month(end) - base.month)
    at_month_start = end == F.trunc(F.to_date(end), "month").cast("timestamp_ntz")
    reach = F.least(F.greatest(month_index + F.when(at_month_start, 0).otherwise(1), F.lit(0)), F.lit(months))
    accounts = account_columns(blank_to_null(tables["account"])).select("account_id", "business_unit_id")
    by_reach = (
        agr.where(end.isNotNull())
        .join(accounts, "account_id")
        .groupBy("business_unit_id", reach.alias("reach"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(_usd_contract_value(config)).alias("usd"))
        .where(F.col("reach") > 0)
    )
    spread = (
        by_reach.select("business_unit_id", "n", "usd", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)).alias("k"))
        .groupBy("business_unit_id", "k")
        .agg(F.sum("n").alias("agreements"), F.sum("usd").alias("usd"))
    )
    series = F.array(*[F.struct(F.lit(i).alias("k"), F.lit(ts).cast("timestamp_ntz").alias("as_of_ts")) for i, ts in enumerate(starts)])
    grid = tables["business_unit"].select("business_unit_id", F.explode(series).alias("p")).select(
        "business_unit_id", "p.k", "p.as_of_ts"
    )
    return grid.join(spread, ["business_unit_id", "k"], "left").select(
        "as_of_ts",
        "business_unit_id",
        F.coalesce("agreements", F.lit(0)).cast("long").alias("agreements"),
        F.coalesce(round_money("usd"), F.lit(0)).cast(VALUE_SUM_TYPE).alias("monthly_value_usd"),
    )


def renewals_due(tables: Tables, config: ReportConfig, days: int = 90) -> DataFrame:
    """Active-book revisions ending within ``days`` after as_of, and whether a renewal quote exists."""
    horizon = config.as_of + dt.timedelta(days=days)
    book = agreement_book(tables, config).where(F.col("end_ts") <= F.lit(horizon).cast("timestamp_ntz"))
    quoted = (
        tables["renewal_quote"].select(F.col("related_quote_id").alias("quote_id")).where(F.col("quote_id").isNotNull())
        .distinct()
        .withColumn("_quoted", F.lit(True))
    )
    return book.join(quoted, "quote_id", "left").select(
        "agreement_id",
        agreement_label("agreement_number", "revision").alias("agreement_label"),
        "account_code",
        "end_ts",
        F.datediff(F.to_date("end_ts"), F.lit(config.as_of.date())).cast("int").alias("days_to_end"),
        F.coalesce("_quoted", F.lit(False)).alias("has_renewal_quote"),
    )


def approx_distinct_accounts_by_unit(tables: Tables, config: ReportConfig, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct accounts per unit's active book."""
    agr = live_agreements(tables["agreement"], config).select("account_id")
    accounts = account_columns(blank_to_null(tables["account"])).select("account_id", "business_unit_id")
    units = tables["business_unit"].select("business_unit_id").distinct()
    return (
        agr.join(accounts, "account_id")
        .join(units, "business_unit_id")
        .groupBy("business_unit_id")
        .agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_accounts"))
    )


def approx_annualized_quantiles(all_units_report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of annualized USD per unit.

    ``percentile_approx`` keeps a mergeable sketch per unit, so the rank
    error stays within n / accuracy without sorting any unit's values.
    """
    rows = all_units_report.where(F.col("annualized_usd").isNotNull())
    return rows.groupBy("business_unit_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("annualized_usd", 0.5, accuracy).cast("decimal(20,2)").alias("p50"),
        F.percentile_approx("annualized_usd", 0.9, accuracy).cast("decimal(20,2)").alias("p90"),
    )


def renewal_coverage_by_unit(tables: Tables, config: ReportConfig) -> DataFrame:
    """Share of each unit's active book that already has a renewal quote.

    Per business unit row (zeros included): live agreement rows and their
    monthly USD value, and how much of both has at least one renewal quote
    pointing back at the agreement's quote.
    """
    agr = live_agreements(tables["agreement"], config).select("account_id", "quote_id", "currency", "contract_value")
    quoted = (
        tables["renewal_quote"].select(F.col("related_quote_id").alias("quote_id")).where(F.col("quote_id").isNotNull())
        .distinct()
        .withColumn("_quoted", F.lit(1))
    )
    accounts = account_columns(blank_to_null(tables["account"])).select("account_id", "business_unit_id")
    usd = _usd_contract_value(config)
    has_quote = F.col("_quoted").isNotNull()
    per_account = (
        agr.join(quoted, "quote_id", "left")
        .join(accounts, "account_id")
        .groupBy("business_unit_id", "account_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(has_quote, 1).otherwise(0)).alias("nq"),
            F.sum(usd).alias("usd"),
            F.sum(F.when(has_quote, usd)).alias("usd_q"),
        )
    )
    per_unit = per_account.groupBy("business_unit_id").agg(
        F.sum("n").alias("agreements"), F.sum("nq").alias("quoted"), F.sum("usd").alias("usd"), F.sum("usd_q").alias("usd_q")
    )
    units = blank_to_null(tables["business_unit"].select("business_unit_id", "business_unit_name"))
    total = F.coalesce(round_money("usd"), F.lit(0)).cast(VALUE_SUM_TYPE)
    covered = F.coalesce(round_money("usd_q"), F.lit(0)).cast(VALUE_SUM_TYPE)
    return units.join(per_unit, "business_unit_id", "left").select(
        "business_unit_id",
        "business_unit_name",
        F.coalesce("agreements", F.lit(0)).cast("long").alias("agreements"),
        F.coalesce("quoted", F.lit(0)).cast("long").alias("quoted_agreements"),
        total.alias("monthly_value_usd"),
        covered.alias("quoted_monthly_value_usd"),
        percent_of("usd_q", "usd").alias("coverage_pct"),
    )


BOOK_LEVELS = {  # what each level of the drill-down groups by
    "total": (),
    "unit": ("business_unit_id",),
    "owner": ("business_unit_id", "owner_contact_id"),
    "account": ("business_unit_id", "owner_contact_id", "account_id"),
    "currency": ("business_unit_id", "currency"),
}


def book_totals_by_level(tables: Tables, config: ReportConfig) -> DataFrame:
    """The active book of all units totalled at every level of one drill-down, see ``BOOK_LEVELS``.

    Agreements are summed per account and currency first, and all levels come
    from those sums at once.  ``level`` tells a column that a level does not
    group by from a missing value: both are NULL.
    """
    agreements = live_agreements(tables["agreement"], config).select("account_id", "currency", "contract_value")
    sums = agreements.groupBy("account_id", "currency").agg(F.count(F.lit(1)).alias("n"), F.sum(_usd_contract_value(config)).alias("usd"))
    owners = owner_columns(tables["sales_position"], tables["contact"]).select("position_id", "owner_contact_id")
    accounts = account_columns(blank_to_null(tables["account"])).join(tables["business_unit"].select("business_unit_id"), "business_unit_id", "left_semi")
    accounts = accounts.join(owners, "position_id", "left").select("account_id", "business_unit_id", "owner_contact_id")
    columns = ("business_unit_id", "owner_contact_id", "account_id", "currency")
    # Counted apart from the grouping columns, which are NULL at the levels that do not use them.
    book = sums.join(accounts, "account_id").withColumn("counted_account", F.col("account_id"))
    grouped = book.groupingSets([[F.col(c) for c in used] for used in BOOK_LEVELS.values()], *columns).agg(
        F.grouping_id(*columns).alias("used"),
        F.sum("n").alias("agreements"),
        F.countDistinct("counted_account").alias("accounts"),
        F.coalesce(round_money(F.sum("usd")), F.lit(0)).cast(VALUE_SUM_TYPE).alias("monthly_value_usd"),
    )
    level = F.lit(None).cast("string")
    for name, used in BOOK_LEVELS.items():
        unused = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in used)
        level = F.when(F.col("used") == unused, name).otherwise(level)
    return grouped.select(level.alias("level"), *columns, "agreements", "accounts", "monthly_value_usd").where("agreements > 0")
