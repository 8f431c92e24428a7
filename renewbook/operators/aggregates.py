"""Aggregations: agreement totals over report lines, and display widths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from renewbook.schemas import AGREEMENT_GROUP_KEYS

SUM_TYPE = "decimal(30,4)"


def agg_agreement_totals(
    lines: DataFrame,
    keys: Sequence[str] = AGREEMENT_GROUP_KEYS,
    order_value: str = "order_value",
    renewal_value: str = "renewal_value",
) -> DataFrame:
    """Sum order and renewal line values per group of ``keys``.

    NULL keys group together; NULL values are skipped and an all-NULL group
    sums to NULL.  Nothing is deduplicated.  Spark aggregates partially on
    each partition before the shuffle, so a large group never travels whole.
    """
    return lines.groupBy(*keys).agg(
        F.sum(order_value).cast(SUM_TYPE).alias("order_value_sum"),
        F.sum(renewal_value).cast(SUM_TYPE).alias("renewal_value_sum"),
    )


def text_form(column: str, dtype: T.DataType) -> Column:
    """The text a sheet cell shows for a value, or NULL when the cell is blank.

    Blank cells are NULL, '' and numeric zero.  Timestamps print as
    'yyyy-MM-dd HH:mm:ss'; decimals in plain notation with their scale.
    """
    c = F.col(column)
    if isinstance(dtype, T.StringType):
        return F.when(c != F.lit(""), c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True"))
    if isinstance(dtype, T.NumericType):
        return F.when(c != F.lit(0), c.cast("string"))
    return c.cast("string")


def agg_column_widths(
    df: DataFrame,
    layout: Sequence[tuple[str, str]],
    padding: int = 5,
    sheet: str | None = None,
) -> DataFrame:
    """Width per column: the longest text among its label and values, plus ``padding``.

    One aggregation pass computes every column's longest value; the result
    has one row per column: (sheet, position, label, width).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    longest = df.agg(
        *[F.max(F.length(text_form(name, types[name]))).alias(f"w{i}") for i, (name, _) in enumerate(layout)]
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(label).alias("label"),
            (F.greatest(F.coalesce(F.col(f"w{i}"), F.lit(0)), F.lit(len(label))) + F.lit(padding)).alias("width"),
        )
        for i, (_, label) in enumerate(layout)
    ]
    out = longest.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    if sheet is not None:
        out = out.select(F.lit(sheet).alias("sheet"), "*")
    return out.select(
        *(["sheet"] if sheet is not None else []),
        F.col("position").cast("int").alias("position"),
        "label",
        F.col("width").cast("int").alias("width"),
    )
