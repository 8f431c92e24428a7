"""The five row filters of the active book.

Every predicate gives the same answer on values as stored and on values
with '' read as NULL, so the filters can run straight on the scans, where
Spark pushes them into the Parquet reader, before blanks are normalised.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _exact(column: str, value: str) -> Column:
    if value is None or value == "":
        # An empty name can never match: '' is read as NULL.
        return F.lit(False)
    return F.col(column) == F.lit(value)


def business_unit_predicate(name: str, column: str = "business_unit_name") -> Column:
    return _exact(column, name)


def filter_business_unit(df: DataFrame, name: str, column: str = "business_unit_name") -> DataFrame:
    """Rows whose unit name equals ``name`` exactly (case and spaces count)."""
    return df.where(business_unit_predicate(name, column))


def non_trial_predicate(column: str = "trial_flag") -> Column:
    c = F.col(column)
    return c.isNull() | (c == F.lit("N")) | (c == F.lit(""))


def filter_non_trial(df: DataFrame, column: str = "trial_flag") -> DataFrame:
    """Keep a trial flag of NULL, '' or exactly 'N'; drop every other value."""
    return df.where(non_trial_predicate(column))


def as_of_literal(as_of: dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def unexpired_predicate(as_of: dt.datetime, column: str = "end_ts") -> Column:
    return F.col(column) > as_of_literal(as_of)


def filter_unexpired(df: DataFrame, as_of: dt.datetime, column: str = "end_ts") -> DataFrame:
    """Keep an end strictly after ``as_of``; a NULL end is dropped."""
    return df.where(unexpired_predicate(as_of, column))


def status_predicate(status: str = "Active", column: str = "status") -> Column:
    return _exact(column, status)


def filter_status(df: DataFrame, status: str = "Active", column: str = "status") -> DataFrame:
    """Keep rows whose status equals ``status`` exactly."""
    return df.where(status_predicate(status, column))


def included_product_predicate(codes: Iterable[str], column: str = "product_code") -> Column:
    codes = list(codes)
    if any(code is None for code in codes):
        raise ValueError("exclusion codes must not contain None")
    c = F.col(column)
    keep = c.isNotNull() & (c != F.lit(""))
    return keep & ~c.isin(codes) if codes else keep


def filter_excluded_products(df: DataFrame, codes: Iterable[str], column: str = "product_code") -> DataFrame:
    """Keep lines whose product code is present and not exactly one of ``codes``."""
    return df.where(included_product_predicate(codes, column))


def active_book_predicate(as_of: dt.datetime, status: str = "Active") -> Column:
    """The three agreement-level rules of the active book, ANDed."""
    return non_trial_predicate() & unexpired_predicate(as_of) & status_predicate(status)
