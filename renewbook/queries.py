"""Ready-to-run jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds one Parquet file per source table (``<table>.parquet``).
Every job reads the whole tables and uses the standard run parameters
(:func:`renewbook.config.standard_config`): the United Kingdom book as of
2026-01-01 00:00 with product codes PRD-100001..PRD-100016 excluded.
Jobs that stream or publish write below the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from renewbook.config import standard_config
from renewbook.operators.aggregates import agg_column_widths
from renewbook.plans import book, changes, customers, history, operator_views as views, quality, reports
from renewbook.plans.lines import agreement_totals as _agreement_totals
from renewbook.schemas import AGREEMENT_LAYOUT, AGREEMENT_SHEET, MAPPING_TABLE, PRODUCT_LAYOUT, PRODUCT_SHEET
from renewbook.session import apply_required_conf, standing_folder
from renewbook.sources.tables import parquet_locations, read_raw_tables, source_tables
from renewbook.streaming import jobs as streams
from renewbook.streaming.common import stream_folder


def _tables(spark: SparkSession, folder: str):
    apply_required_conf(spark)
    return read_raw_tables(spark, parquet_locations(folder))


CONFIG = standard_config()
PREVIOUS_RUN = dt.datetime(2025, 12, 1)

# Reports ---------------------------------------------------------------------


def product_level_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_product_level(_tables(spark, folder), CONFIG)


def agreement_level_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_agreement_level(_tables(spark, folder), CONFIG)


def labelled_agreement_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return reports.labelled_agreement_sheet(reports.report_agreement_level(_tables(spark, folder), CONFIG))


def labelled_product_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return reports.labelled_product_sheet(reports.report_product_level(_tables(spark, folder), CONFIG))


def strict_zero_term_failure(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_agreement_level(_tables(spark, folder), CONFIG.with_(strict=True))


def product_level_with_core_flag(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_product_with_core_flag(_tables(spark, folder), CONFIG)


def has_product_flag(spark: SparkSession, folder: str) -> DataFrame:
    return views.core_product_flags(_tables(spark, folder), CONFIG)


def product_level_display(spark: SparkSession, folder: str) -> DataFrame:
    return reports.display_view(product_level_report(spark, folder))


def agreement_level_display(spark: SparkSession, folder: str) -> DataFrame:
    return reports.display_view(agreement_level_report(spark, folder))


def column_widths(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    agreement = agg_column_widths(reports.report_agreement_level(tables, CONFIG), AGREEMENT_LAYOUT, sheet=AGREEMENT_SHEET)
    product = agg_column_widths(reports.report_product_level(tables, CONFIG), PRODUCT_LAYOUT, sheet=PRODUCT_SHEET)
    return product.unionByName(agreement)


# Publication ---------------------------------------------------------------------


def typed_source_load(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    return quality.typed_source_load(source_tables(spark, parquet_locations(folder)))


# Active book -----------------------------------------------------------------------


def active_book_agreements(spark: SparkSession, folder: str) -> DataFrame:
    return book.active_book_agreements(_tables(spark, folder), CONFIG)


def active_book_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    return book.active_book_by_unit(_tables(spark, folder), CONFIG)


def active_book_month_end_series(spark: SparkSession, folder: str) -> DataFrame:
    return book.active_book_month_end_series(_tables(spark, folder), CONFIG)


def renewals_due(spark: SparkSession, folder: str) -> DataFrame:
    return book.renewals_due(_tables(spark, folder), CONFIG)


def approx_distinct_accounts_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    return book.approx_distinct_accounts_by_unit(_tables(spark, folder), CONFIG)


def approx_annualized_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    rows = reports.agreement_level_rows(_tables(spark, folder), CONFIG, all_units=True)
    return book.approx_annualized_quantiles(rows)


# Summaries ----------------------------------------------------------------------------


def _agreement_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agreement_level_rows(_tables(spark, folder), CONFIG)


def renewal_coverage_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    return book.renewal_coverage_by_unit(_tables(spark, folder), CONFIG)


# Changes --------------------------------------------------------------------------------


def report_changes_since_last_run(spark: SparkSession, folder: str) -> DataFrame:
    return changes.report_changes_since(_tables(spark, folder), CONFIG, PREVIOUS_RUN)


def renewal_change_by_quote(spark: SparkSession, folder: str) -> DataFrame:
    return changes.renewal_change_by_quote(_tables(spark, folder), CONFIG)


def recurring_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return changes.recurring_revenue_bridge(_tables(spark, folder), CONFIG)


# Accounts over time --------------------------------------------------------------------


def last_price_before_renewal(spark: SparkSession, folder: str) -> DataFrame:
    return history.last_price_before_renewal(_tables(spark, folder), CONFIG)


def overlapping_terms(spark: SparkSession, folder: str) -> DataFrame:
    return history.overlapping_terms(_tables(spark, folder), CONFIG)


def paid_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.paid_coverage_gaps(_tables(spark, folder))


def agreement_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    return history.agreement_survival_curve(_tables(spark, folder), CONFIG)


def accounts_kept_between_months(spark: SparkSession, folder: str) -> DataFrame:
    return history.accounts_kept_between_months(_tables(spark, folder), CONFIG)


def book_totals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return book.book_totals_by_level(_tables(spark, folder), CONFIG)


# Customers -------------------------------------------------------------------------------


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.duplicate_customers(_tables(spark, folder))


def products_to_offer(spark: SparkSession, folder: str) -> DataFrame:
    return customers.products_to_offer(_tables(spark, folder), CONFIG)


def renewal_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    return customers.renewal_likelihood(_tables(spark, folder))


# Audits ----------------------------------------------------------------------------------


# Data quality ------------------------------------------------------------------------------


def source_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_validation(_tables(spark, folder))


def agreement_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.agreement_rule_violations(_tables(spark, folder)["agreement"])


# Single operators over whole tables ------------------------------------------------------------


def filter_business_unit(spark: SparkSession, folder: str) -> DataFrame:
    return views.business_unit_accounts(_tables(spark, folder), CONFIG)


def filter_non_trial(spark: SparkSession, folder: str) -> DataFrame:
    return views.non_trial_agreements(_tables(spark, folder))


def filter_unexpired(spark: SparkSession, folder: str) -> DataFrame:
    return views.unexpired_agreements(_tables(spark, folder), CONFIG)


def filter_active_status(spark: SparkSession, folder: str) -> DataFrame:
    return views.status_agreements(_tables(spark, folder), CONFIG)


def filter_excluded_products(spark: SparkSession, folder: str) -> DataFrame:
    return views.included_order_lines(_tables(spark, folder), CONFIG)


def join_account_unit(spark: SparkSession, folder: str) -> DataFrame:
    return views.agreements_with_unit(_tables(spark, folder))


def join_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return views.agreement_order_lines(_tables(spark, folder))


def join_account_owner(spark: SparkSession, folder: str) -> DataFrame:
    return views.account_owners(_tables(spark, folder))


def join_agreement_contact(spark: SparkSession, folder: str) -> DataFrame:
    return views.agreement_contacts(_tables(spark, folder))


def join_renewal_quote(spark: SparkSession, folder: str) -> DataFrame:
    return views.agreement_renewal_quotes(_tables(spark, folder))


def join_renewal_items(spark: SparkSession, folder: str) -> DataFrame:
    return views.order_line_renewal_matches(_tables(spark, folder))


def agreement_label(spark: SparkSession, folder: str) -> DataFrame:
    return views.agreement_labels(_tables(spark, folder))


def agreement_term_months(spark: SparkSession, folder: str) -> DataFrame:
    return views.agreement_terms(_tables(spark, folder))


def quote_term_months(spark: SparkSession, folder: str) -> DataFrame:
    return views.quote_terms(_tables(spark, folder))


def order_line_values(spark: SparkSession, folder: str) -> DataFrame:
    return views.order_line_values(_tables(spark, folder))


def monthly_commitment(spark: SparkSession, folder: str) -> DataFrame:
    return views.agreement_monthly_commitments(_tables(spark, folder), CONFIG)


def annualized_line_values(spark: SparkSession, folder: str) -> DataFrame:
    return views.annualized_line_values(_tables(spark, folder))


def usd_line_values(spark: SparkSession, folder: str) -> DataFrame:
    return views.usd_line_values(_tables(spark, folder), CONFIG)


def display_dates(spark: SparkSession, folder: str) -> DataFrame:
    return views.agreement_date_display(_tables(spark, folder))


def display_accounting(spark: SparkSession, folder: str) -> DataFrame:
    return views.order_line_accounting_display(_tables(spark, folder))


def sort_agreements(spark: SparkSession, folder: str) -> DataFrame:
    return views.sorted_agreements(_tables(spark, folder))


def sort_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    return views.sorted_product_lines(_tables(spark, folder), CONFIG)


# Streams -------------------------------------------------------------------------------------


def stream_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    work = stream_folder(spark, "streams/order_totals", parquet_locations(folder)["order_item"])
    return streams.stream_order_totals(
        spark, parquet_locations(folder)["order_item"], f"{work}/checkpoint", f"{work}/state"
    )


def stream_active_book(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    work = stream_folder(spark, "streams/active_book", parquet_locations(folder)["agreement"])
    return streams.stream_active_book(
        spark, parquet_locations(folder)["agreement"], tables, CONFIG, f"{work}/checkpoint", f"{work}/state"
    )


def stream_product_level(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    work = stream_folder(spark, "streams/product_level", parquet_locations(folder)["order_item"])
    return streams.stream_product_level(
        spark, parquet_locations(folder)["order_item"], tables, CONFIG, f"{work}/checkpoint", f"{work}/report"
    )


def stream_latest_revision(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    location = parquet_locations(folder)["agreement"]
    work = stream_folder(spark, "streams/latest_revision", location)
    return streams.stream_latest_revision(spark, location, CONFIG, f"{work}/checkpoint", f"{work}/state")


def stream_monthly_revisions(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    location = parquet_locations(folder)["agreement"]
    work = stream_folder(spark, "streams/monthly_revisions", location)
    return streams.stream_monthly_revisions(
        spark, location, tables, CONFIG, f"{work}/checkpoint", f"{work}/state", f"{work}/published"
    )
