"""Each operator of the reports applied on its own to whole source tables.

These views let a data team inspect one step of the report in isolation:
which rows a filter keeps, what a join returns, how a value is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewbook.config import ReportConfig
from renewbook.functions.display import format_accounting, format_date
from renewbook.functions.valuation import (
    agreement_label,
    annualize,
    fx_rate,
    line_value,
    monthly_commitment,
    round_money,
    term_months,
)
from renewbook.operators.filters import (
    filter_business_unit,
    filter_excluded_products,
    filter_non_trial,
    filter_status,
    filter_unexpired,
)
from renewbook.operators.joins import (
    join_account,
    join_account_owner,
    join_agreement_contact,
    join_order_lines,
    join_renewal_items,
    join_renewal_quote,
    order_line_columns,
)
from renewbook.operators.sorts import AGREEMENT_SORT_KEYS, PRODUCT_SORT_KEYS, with_sort_position
from renewbook.plans.lines import core_orders, with_core_flag, Tables, product_lines
from renewbook.sources.tables import blank_to_null


def _t(tables: Tables, name: str) -> DataFrame:
    return blank_to_null(tables[name])


# Filters --------------------------------------------------------------------


def business_unit_accounts(tables: Tables, config: ReportConfig) -> DataFrame:
    units = filter_business_unit(tables["business_unit"], config.business_unit).select("business_unit_id")
    return _t(tables, "account").join(units, "business_unit_id").select("account_id", "account_code", "business_unit_id")


def non_trial_agreements(tables: Tables) -> DataFrame:
    return blank_to_null(filter_non_trial(tables["agreement"]).select("agreement_id", "trial_flag"))


def unexpired_agreements(tables: Tables, config: ReportConfig) -> DataFrame:
    return filter_unexpired(tables["agreement"], config.as_of).select("agreement_id", "end_ts")


def status_agreements(tables: Tables, config: ReportConfig) -> DataFrame:
    return filter_status(tables["agreement"], config.status).select("agreement_id", "status")


def included_order_lines(tables: Tables, config: ReportConfig) -> DataFrame:
    lines = tables["order_item"].select("order_item_id", "product_id").join(
        tables["product"].select("product_id", "product_code"), "product_id"
    )
    return filter_excluded_products(lines, config.excluded_products).select("order_item_id", "product_id", "product_code")


# Joins ----------------------------------------------------------------------

_AGREEMENT_KEYS = ("agreement_id", "account_id", "order_id", "person_id", "quote_id")


def agreements_with_unit(tables: Tables) -> DataFrame:
    agr = tables["agreement"].select(*_AGREEMENT_KEYS)
    return join_account(agr, _t(tables, "account"), _t(tables, "business_unit")).select(
        "agreement_id", "account_id", "account_code", "business_unit_id", "business_unit_name"
    )


def agreement_order_lines(tables: Tables) -> DataFrame:
    agr = tables["agreement"].select(*_AGREEMENT_KEYS)
    return join_order_lines(agr, tables["sales_order"], tables["order_item"], _t(tables, "product")).select(
        "agreement_id", "order_id", "order_item_id", "product_id", "product_code",
        "extended_price", "quantity", "unit_price",
    )


def account_owners(tables: Tables) -> DataFrame:
    accounts = tables["account"].select("account_id", "position_id")
    return join_account_owner(accounts, tables["sales_position"], _t(tables, "contact")).select(
        "account_id", "position_id", "owner_contact_id", "owner_last_name", "owner_first_name", "owner_job_title"
    )


def agreement_contacts(tables: Tables) -> DataFrame:
    agr = tables["agreement"].select("agreement_id", "person_id")
    return join_agreement_contact(agr, _t(tables, "contact")).select(
        "agreement_id",
        F.col("agreement_contact_id").alias("contact_id"),
        "contact_last_name", "contact_first_name", "contact_email", "contact_phone",
    )


def agreement_renewal_quotes(tables: Tables) -> DataFrame:
    agr = tables["agreement"].select("agreement_id", "quote_id")
    return join_renewal_quote(agr, tables["renewal_quote"]).select(
        "agreement_id", "renewal_quote_id", "renewal_start_ts", "renewal_end_ts"
    )


def _all_agreement_lines(tables: Tables) -> DataFrame:
    agr = tables["agreement"].select(*_AGREEMENT_KEYS, "start_ts", "end_ts", "currency")
    lines = join_order_lines(agr, tables["sales_order"], tables["order_item"], _t(tables, "product"))
    lines = join_renewal_quote(lines, tables["renewal_quote"])
    return join_renewal_items(lines, tables["renewal_item"])


def order_line_renewal_matches(tables: Tables) -> DataFrame:
    return _all_agreement_lines(tables).select(
        "agreement_id", "order_item_id", "renewal_quote_id", "renewal_item_id",
        "renewal_extended_price", "renewal_quantity", "renewal_unit_price",
    )


# Scalar functions -------------------------------------------------------------


def agreement_labels(tables: Tables) -> DataFrame:
    agr = _t(tables, "agreement")
    return agr.select("agreement_id", agreement_label("agreement_number", "revision").alias("agreement_label"))


def agreement_terms(tables: Tables) -> DataFrame:
    return tables["agreement"].select("agreement_id", term_months("start_ts", "end_ts").alias("term_months"))


def quote_terms(tables: Tables) -> DataFrame:
    return tables["renewal_quote"].select(
        "renewal_quote_id", term_months("renewal_start_ts", "renewal_end_ts").alias("term_months")
    )


def order_line_values(tables: Tables) -> DataFrame:
    return tables["order_item"].select(
        "order_item_id", line_value("extended_price", "quantity", "unit_price").alias("line_value")
    )


def agreement_monthly_commitments(tables: Tables, config: ReportConfig) -> DataFrame:
    terms = term_months("start_ts", "end_ts")
    return tables["agreement"].select(
        "agreement_id",
        terms.alias("term_months"),
        monthly_commitment("contract_value", terms, config.strict).alias("monthly_commitment"),
    )


def annualized_line_values(tables: Tables) -> DataFrame:
    agr = tables["agreement"].select("agreement_id", "order_id", term_months("start_ts", "end_ts").alias("l"))
    lines = agr.join(tables["sales_order"].select("order_id"), "order_id").join(
        order_line_columns(tables["order_item"]), "order_id"
    )
    v = line_value("extended_price", "quantity", "unit_price")
    return lines.select("agreement_id", "order_item_id", annualize(v, "l").alias("annualized_doc"))


def usd_line_values(tables: Tables, config: ReportConfig) -> DataFrame:
    lines = _all_agreement_lines(tables)
    v = line_value("extended_price", "quantity", "unit_price")
    r = line_value("renewal_extended_price", "renewal_quantity", "renewal_unit_price")
    rate = fx_rate(F.when(F.col("currency") != "", F.col("currency")), config.fx_rates, config.default_rate)
    measured = lines.select(
        "agreement_id", "order_item_id", "renewal_item_id",
        v.alias("v"), r.alias("r"), rate.alias("rate"),
        term_months("start_ts", "end_ts").alias("l"),
        term_months("renewal_start_ts", "renewal_end_ts").alias("lr"),
    )
    rv, rr = F.col("rate") * F.col("v"), F.col("rate") * F.col("r")
    return measured.select(
        "agreement_id", "order_item_id", "renewal_item_id",
        round_money(rv).alias("value_usd"),
        annualize("v", "l").alias("annualized_doc"),
        annualize(rv, "l").alias("annualized_usd"),
        round_money(rr).alias("renewal_usd"),
        annualize("r", "lr").alias("annualized_renewal_doc"),
        annualize(rr, "lr").alias("annualized_renewal_usd"),
    )


def agreement_date_display(tables: Tables) -> DataFrame:
    return tables["agreement"].select(
        "agreement_id",
        format_date("start_ts").alias("start_display"),
        format_date("end_ts").alias("end_display"),
        format_date("multi_term_end_ts").alias("multi_term_end_display"),
    )


def order_line_accounting_display(tables: Tables) -> DataFrame:
    v = line_value("extended_price", "quantity", "unit_price")
    return tables["order_item"].select("order_item_id", v.alias("line_value"), format_accounting(v).alias("display"))


# Sorts and flags --------------------------------------------------------------


def sorted_agreements(tables: Tables) -> DataFrame:
    agr = _t(tables, "agreement").select("agreement_id", "account_id", "end_ts", "start_ts", "agreement_number", "revision")
    rows = agr.join(_t(tables, "account").select("account_id", "account_code"), "account_id")
    return with_sort_position(rows, AGREEMENT_SORT_KEYS, tie_breakers=("agreement_id",)).select(
        "agreement_id", "account_code", "end_ts", "start_ts", "agreement_number", "revision", "sort_position"
    )


def sorted_product_lines(tables: Tables, config: ReportConfig) -> DataFrame:
    lines = product_lines(tables, config).select(*PRODUCT_SORT_KEYS, "agreement_label", "order_item_id", "renewal_item_id")
    ranked = with_sort_position(lines, PRODUCT_SORT_KEYS, tie_breakers=("order_item_id", "renewal_item_id"))
    return ranked.select(*PRODUCT_SORT_KEYS, "agreement_label", "sort_position")


def core_product_flags(tables: Tables, config: ReportConfig) -> DataFrame:
    lines = product_lines(tables, config).select("order_id", "agreement_id", "order_item_id", "product_code")
    return with_core_flag(lines, core_orders(tables, config), "has_core_product").drop("order_id")
