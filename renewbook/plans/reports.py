"""The two renewal reports, their per-unit variants and display views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewbook.config import ReportConfig
from renewbook.functions.display import format_accounting, format_date
from renewbook.functions.valuation import (
    agreement_label,
    annualize,
    fx_rate,
    monthly_commitment,
    round_money,
    term_months,
)
from renewbook.operators.projection import project_report_columns
from renewbook.operators.sorts import AGREEMENT_SORT_KEYS, PRODUCT_SORT_KEYS
from renewbook.plans.lines import (
    UNIT_KEYS,
    Tables,
    agreement_totals,
    core_orders,
    product_lines,
    with_core_flag,
)
from renewbook.schemas import (
    AGREEMENT_COLUMNS,
    AGREEMENT_LAYOUT,
    DATE_COLUMNS,
    MONEY_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCT_LAYOUT,
)

# Rows equal on every report key may come in any order.  Ordering them by the
# line ids too makes reruns identical and lets the range-partitioned sort
# split a run of equal keys (one agreement's repeated lines) across tasks.
LINE_TIE_BREAKERS: tuple[str, ...] = ("order_item_id", "renewal_item_id")

AGREEMENT_VALUE_TYPE = "decimal(20,2)"
LINE_VALUE_TYPE = "decimal(20,4)"


def _ordered(df: DataFrame, keys) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def product_level_rows(
    tables: Tables, config: ReportConfig, side: DataFrame | None = None, all_units: bool = False, extra=()
) -> DataFrame:
    """Product report rows (38 columns, plus ``extra``), unordered."""
    lines = product_lines(tables, config, side, all_units)
    lead = list(UNIT_KEYS) if all_units else []
    return lines.select(*lead, *PRODUCT_COLUMNS, *extra)


def report_product_level(tables: Tables, config: ReportConfig, side: DataFrame | None = None) -> DataFrame:
    """One row per surviving order line and renewal match, in report order."""
    lines = product_lines(tables, config, side)
    return _ordered(lines, PRODUCT_SORT_KEYS + LINE_TIE_BREAKERS).select(*PRODUCT_COLUMNS)


def agreement_level_rows(
    tables: Tables, config: ReportConfig, side: DataFrame | None = None, all_units: bool = False
) -> DataFrame:
    """Agreement report rows with the sort keys kept, unordered."""
    totals = agreement_totals(tables, config, side, all_units)
    rate = fx_rate("currency", config.fx_rates, config.default_rate)
    sv, sr = F.col("order_value_sum"), F.col("renewal_value_sum")
    with_terms = totals.select(
        "*",
        agreement_label("agreement_number", "revision").alias("agreement_label"),
        term_months("start_ts", "end_ts").alias("term_months"),
        term_months("renewal_start_ts", "renewal_end_ts").alias("renewal_term_months"),
        rate.alias("fx_rate"),
    )
    return with_terms.select(
        "*",
        monthly_commitment("contract_value", "term_months", config.strict).alias("monthly_commitment"),
        round_money(sv).alias("value_doc"),
        annualize(sv, "term_months").alias("annualized_doc"),
        round_money(sr).alias("renewal_doc"),
        annualize(sr, "renewal_term_months").alias("annualized_renewal_doc"),
        round_money(F.col("fx_rate") * sv).alias("value_usd"),
        annualize(F.col("fx_rate") * sv, "term_months").alias("annualized_usd"),
        round_money(F.col("fx_rate") * sr).alias("renewal_usd"),
        annualize(F.col("fx_rate") * sr, "renewal_term_months").alias("annualized_renewal_usd"),
    )


def report_agreement_level(tables: Tables, config: ReportConfig, side: DataFrame | None = None) -> DataFrame:
    """Order lines summed per agreement revision and renewal period, in report order."""
    rows = agreement_level_rows(tables, config, side)
    return _ordered(rows, AGREEMENT_SORT_KEYS).select(*AGREEMENT_COLUMNS)


def order_unit_agreements(rows: DataFrame) -> DataFrame:
    """Agreement report rows of several units, by unit name and then in report order."""
    return _ordered(rows, ("business_unit_name",) + AGREEMENT_SORT_KEYS).select(*UNIT_KEYS, *AGREEMENT_COLUMNS)


def order_unit_lines(rows: DataFrame) -> DataFrame:
    """Product report rows of several units, by unit name and then in report order."""
    return _ordered(rows, ("business_unit_name",) + PRODUCT_SORT_KEYS + LINE_TIE_BREAKERS).select(*UNIT_KEYS, *PRODUCT_COLUMNS)


def report_agreement_all_units(tables: Tables, config: ReportConfig, side: DataFrame | None = None) -> DataFrame:
    """The agreement report of every named unit, tagged with its unit, in one job."""
    return order_unit_agreements(agreement_level_rows(tables, config, side, all_units=True))


def report_product_all_units(tables: Tables, config: ReportConfig, side: DataFrame | None = None) -> DataFrame:
    """The product report of every named unit, tagged with its unit, in one job."""
    return order_unit_lines(product_lines(tables, config, side, all_units=True))


def report_product_with_core_flag(tables: Tables, config: ReportConfig, side: DataFrame | None = None) -> DataFrame:
    """The product report with a 39th column: does the line's agreement hold a core product?"""
    flagged = with_core_flag(product_lines(tables, config, side), core_orders(tables, config), "has_core_feature")
    return _ordered(flagged, PRODUCT_SORT_KEYS + LINE_TIE_BREAKERS).select(*PRODUCT_COLUMNS, "has_core_feature")


def display_view(report: DataFrame) -> DataFrame:
    """Dates as 'dd-MMM-yy' and money as accounting text; other columns unchanged."""
    cols = []
    for name in report.columns:
        if name in DATE_COLUMNS:
            cols.append(format_date(name).alias(name))
        elif name in MONEY_COLUMNS:
            cols.append(format_accounting(name).alias(name))
        else:
            cols.append(F.col(name))
    return report.select(*cols)


def labelled_product_sheet(report: DataFrame) -> DataFrame:
    """The product report under its 38 sheet labels."""
    return project_report_columns(report, PRODUCT_LAYOUT, labelled=True)


def labelled_agreement_sheet(report: DataFrame) -> DataFrame:
    """The agreement report under its 30 sheet labels."""
    return project_report_columns(report, AGREEMENT_LAYOUT, labelled=True)
