"""The equi-joins from an agreement revision to everything the reports show.

Each join renames the joined table's columns to their role first, so the
same ``contact`` table can serve as account owner and as agreement contact.
NULL keys never match.  No algorithm is forced: Spark broadcasts a side
whose measured size is under its threshold and sort-merges otherwise, and
adaptive execution splits skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCOUNT_COLUMNS = (
    "account_id", "account_code", "account_name", "subclass", "secondary_subclass",
    "business_unit_id", "position_id",
)


def account_columns(account: DataFrame) -> DataFrame:
    return account.select(*ACCOUNT_COLUMNS)


def join_account(df: DataFrame, account: DataFrame, business_unit: DataFrame) -> DataFrame:
    """Inner joins: agreement → account → the account's business unit."""
    unit = business_unit.select("business_unit_id", "business_unit_name")
    return df.join(account_columns(account), "account_id").join(unit, "business_unit_id")


def join_order(df: DataFrame, sales_order: DataFrame) -> DataFrame:
    """Inner join: agreement → its order (adds the order type)."""
    return df.join(sales_order.select("order_id", "order_type"), "order_id")


def order_line_columns(order_item: DataFrame) -> DataFrame:
    return order_item.select(
        "order_item_id", "order_id", "product_id", "extended_price", "quantity", "unit_price"
    )


PRODUCT_COLUMNS = (
    "product_id", "product_code", "product_name", "product_class", "gtm_type",
    "item_type", "package_level", "product_type",
)


def join_lines(df: DataFrame, order_item: DataFrame, product: DataFrame) -> DataFrame:
    """Inner joins: order → its lines → each line's product; one row per line."""
    return df.join(order_line_columns(order_item), "order_id").join(
        product.select(*PRODUCT_COLUMNS), "product_id"
    )


def join_order_lines(df: DataFrame, sales_order: DataFrame, order_item: DataFrame, product: DataFrame) -> DataFrame:
    """Agreement → order → lines → product, all inner."""
    return join_lines(join_order(df, sales_order), order_item, product)


def owner_columns(sales_position: DataFrame, contact: DataFrame) -> DataFrame:
    """Account position → primary employee, by the contact's own id."""
    owner = contact.select(
        F.col("contact_id").alias("employee_id"),
        F.col("last_name").alias("owner_last_name"),
        F.col("first_name").alias("owner_first_name"),
        F.col("job_title").alias("owner_job_title"),
    )
    return (
        sales_position.select("position_id", "employee_id")
        .join(owner, "employee_id")
        .select(
            "position_id",
            F.col("employee_id").alias("owner_contact_id"),
            "owner_last_name",
            "owner_first_name",
            "owner_job_title",
        )
    )


def join_account_owner(df: DataFrame, sales_position: DataFrame, contact: DataFrame) -> DataFrame:
    """Inner joins: account → primary position → the employee contact."""
    return df.join(owner_columns(sales_position, contact), "position_id")


def agreement_contact_columns(contact: DataFrame) -> DataFrame:
    return contact.select(
        "person_id",
        F.col("contact_id").alias("agreement_contact_id"),
        F.col("last_name").alias("contact_last_name"),
        F.col("first_name").alias("contact_first_name"),
        F.col("email").alias("contact_email"),
        F.col("phone").alias("contact_phone"),
    )


def join_agreement_contact(df: DataFrame, contact: DataFrame) -> DataFrame:
    """Inner join to every contact row whose parent person id is the agreement's."""
    return df.join(agreement_contact_columns(contact), "person_id")


def renewal_quote_columns(renewal_quote: DataFrame) -> DataFrame:
    return renewal_quote.select(
        "renewal_quote_id",
        F.col("related_quote_id").alias("quote_id"),
        "renewal_start_ts",
        "renewal_end_ts",
    )


def join_renewal_quote(df: DataFrame, renewal_quote: DataFrame) -> DataFrame:
    """Left join to every quote pointing back at the agreement's quote."""
    return df.join(renewal_quote_columns(renewal_quote), "quote_id", "left")


def renewal_item_columns(renewal_item: DataFrame) -> DataFrame:
    return renewal_item.select(
        "renewal_item_id",
        "renewal_quote_id",
        "product_id",
        F.col("extended_price").alias("renewal_extended_price"),
        F.col("quantity").alias("renewal_quantity"),
        F.col("unit_price").alias("renewal_unit_price"),
    )


def join_renewal_items(df: DataFrame, renewal_item: DataFrame) -> DataFrame:
    """Left join on the quote's id and the order line's product.

    m order lines and n quote lines of one product and quote give m × n rows.
    """
    return df.join(renewal_item_columns(renewal_item), ["renewal_quote_id", "product_id"], "left")
