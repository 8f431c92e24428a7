"""Declared schemas of the source tables and layouts of the two reports."""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
TEXT = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 4)
QUANTITY = T.DecimalType(9, 0)
PERCENT = T.DecimalType(9, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "business_unit": _struct(("business_unit_id", ID), ("business_unit_name", TEXT)),
    "account": _struct(
        ("account_id", ID), ("account_code", TEXT), ("account_name", TEXT),
        ("subclass", TEXT), ("secondary_subclass", TEXT),
        ("business_unit_id", ID), ("position_id", ID),
    ),
    "sales_position": _struct(("position_id", ID), ("employee_id", ID), ("position_name", TEXT)),
    "contact": _struct(
        ("contact_id", ID), ("person_id", ID), ("last_name", TEXT), ("first_name", TEXT),
        ("job_title", TEXT), ("email", TEXT), ("phone", TEXT),
    ),
    "product": _struct(
        ("product_id", ID), ("product_code", TEXT), ("product_name", TEXT),
        ("product_class", TEXT), ("gtm_type", TEXT), ("item_type", TEXT),
        ("package_level", TEXT), ("product_type", TEXT),
    ),
    "agreement": _struct(
        ("agreement_id", ID), ("agreement_number", TEXT), ("revision", T.IntegerType()),
        ("account_id", ID), ("order_id", ID), ("person_id", ID), ("quote_id", ID),
        ("status", TEXT), ("trial_flag", TEXT), ("start_ts", TS), ("end_ts", TS),
        ("multi_term_flag", TEXT), ("multi_term_end_ts", TS), ("term_type", TEXT),
        ("aar_pct", PERCENT), ("currency", TEXT), ("contract_value", MONEY),
        ("last_upd_ts", TS),
    ),
    "sales_order": _struct(("order_id", ID), ("order_number", TEXT), ("order_type", TEXT)),
    "order_item": _struct(
        ("order_item_id", ID), ("order_id", ID), ("product_id", ID),
        ("extended_price", MONEY), ("quantity", QUANTITY), ("unit_price", MONEY),
        ("last_upd_ts", TS),
    ),
    "renewal_quote": _struct(
        ("renewal_quote_id", ID), ("quote_number", TEXT), ("related_quote_id", ID),
        ("quote_status", TEXT), ("renewal_start_ts", TS), ("renewal_end_ts", TS),
    ),
    "renewal_item": _struct(
        ("renewal_item_id", ID), ("renewal_quote_id", ID), ("product_id", ID),
        ("extended_price", MONEY), ("quantity", QUANTITY), ("unit_price", MONEY),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

MAPPING_TABLE = "product_mapping"
MAPPING_SCHEMA = _struct(
    ("product_code", TEXT), ("reporting_group", TEXT),
    ("weight_pct", T.IntegerType()), ("comment", TEXT),
)

# Report columns: (our name, sheet label).  The labels are the headings of the
# published sheets, in sheet order.
AGREEMENT_LAYOUT: tuple[tuple[str, str], ...] = (
    ("account_code", "Customer"),
    ("account_name", "Customer Name"),
    ("subclass", "Subclass"),
    ("secondary_subclass", "Secondary Subclass"),
    ("owner_last_name", "Last Name"),
    ("owner_first_name", "First Name"),
    ("agreement_label", "Agreement"),
    ("multi_term_flag", "MYD"),
    ("multi_term_end_ts", "MYD End"),
    ("start_ts", "Sub Start"),
    ("end_ts", "Sub End"),
    ("contact_last_name", "Contact Last Name"),
    ("contact_first_name", "Contact First Name"),
    ("contact_email", "Contact Email"),
    ("contact_phone", "Contact Phone"),
    ("term_months", "Length"),
    ("term_type", "Term"),
    ("aar_pct", "AAR%"),
    ("order_type", "Order Type"),
    ("currency", "FX"),
    ("contract_value", "Total Agreement Value"),
    ("monthly_commitment", "Monthly Commitment"),
    ("value_doc", "Value (Doc)"),
    ("annualized_doc", "Annualized (Doc)"),
    ("renewal_doc", "Renewal (Doc)"),
    ("annualized_renewal_doc", "Annualized Renewal (Doc)"),
    ("value_usd", "Value (USD)"),
    ("annualized_usd", "Annualized (USD)"),
    ("renewal_usd", "Renewal (USD)"),
    ("annualized_renewal_usd", "Annualized Renewal (USD)"),
)

PRODUCT_LAYOUT: tuple[tuple[str, str], ...] = (
    AGREEMENT_LAYOUT[:6]
    + (("owner_job_title", "Position"),)
    + AGREEMENT_LAYOUT[6:19]
    + (
        ("product_code", "Product PGUID"),
        ("product_name", "Product Name"),
        ("product_class", "Product Class"),
        ("gtm_type", "GTM Type"),
        ("item_type", "Item Type"),
        ("package_level", "Package Level"),
        ("product_type", "Product Type"),
    )
    + AGREEMENT_LAYOUT[19:]
)

AGREEMENT_COLUMNS: tuple[str, ...] = tuple(name for name, _ in AGREEMENT_LAYOUT)
PRODUCT_COLUMNS: tuple[str, ...] = tuple(name for name, _ in PRODUCT_LAYOUT)

# The three agreement dates and the ten money columns, by name.
DATE_COLUMNS: tuple[str, ...] = ("multi_term_end_ts", "start_ts", "end_ts")
MONEY_COLUMNS: tuple[str, ...] = AGREEMENT_COLUMNS[20:]

# Sheet names of a published bundle, in publication order.
PRODUCT_SHEET = "Product Level"
AGREEMENT_SHEET = "Agreement Level"
MAPPING_SHEET = "Mapping"
BUNDLE_ORDER: tuple[str, ...] = (PRODUCT_SHEET, AGREEMENT_SHEET, MAPPING_SHEET)

# The 23 values the agreement report groups lines by.  The renewal period is
# a grouping value although it is not an output column.
AGREEMENT_GROUP_KEYS: tuple[str, ...] = (
    "account_code", "account_name", "subclass", "secondary_subclass",
    "owner_last_name", "owner_first_name",
    "agreement_number", "revision", "multi_term_flag", "multi_term_end_ts",
    "start_ts", "end_ts", "renewal_start_ts", "renewal_end_ts",
    "contact_last_name", "contact_first_name", "contact_email", "contact_phone",
    "term_type", "aar_pct", "order_type", "currency", "contract_value",
)
