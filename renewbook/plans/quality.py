"""Data-quality checks over the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from renewbook.schemas import SOURCE_SCHEMAS

# Foreign-key links checked by source_validation: (child table, column, parent table, column).
LINKS: tuple[tuple[str, str, str, str], ...] = (
    ("account", "business_unit_id", "business_unit", "business_unit_id"),
    ("account", "position_id", "sales_position", "position_id"),
    ("sales_position", "employee_id", "contact", "contact_id"),
    ("agreement", "account_id", "account", "account_id"),
    ("agreement", "order_id", "sales_order", "order_id"),
    ("agreement", "person_id", "contact", "person_id"),
    ("order_item", "order_id", "sales_order", "order_id"),
    ("order_item", "product_id", "product", "product_id"),
    ("renewal_quote", "related_quote_id", "agreement", "quote_id"),
    ("renewal_item", "renewal_quote_id", "renewal_quote", "renewal_quote_id"),
    ("renewal_item", "product_id", "product", "product_id"),
)

KNOWN_CURRENCIES = ("GBP", "EUR", "USD")
KNOWN_TRIAL_FLAGS = ("N", "Y")
KNOWN_STATUSES = ("Active", "Expired", "Superseded", "Cancelled", "Pending", "Draft")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_validation(tables: Mapping[str, DataFrame], links=LINKS) -> DataFrame:
    """Per link: child rows, NULL keys, and non-NULL keys no parent row holds."""
    frames = []
    for child, column, parent, parent_column in links:
        keys = (
            tables[parent].select(F.col(parent_column).alias("_k")).where(F.col("_k").isNotNull())
            .distinct().withColumn("_held", F.lit(True))
        )
        # Counted per key before the join, so a frequent key is one row in it.
        counts = tables[child].groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("n")).join(keys, "_k", "left")
        frames.append(
            counts.agg(
                F.sum("n").alias("child_rows"),
                F.sum(F.when(F.col("_k").isNull(), F.col("n"))).alias("null_keys"),
                F.sum(F.when(F.col("_k").isNotNull() & F.col("_held").isNull(), F.col("n"))).alias("orphan_rows"),
            ).select(
                F.lit(f"{child}.{column}->{parent}.{parent_column}").alias("relation"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("child_rows", "null_keys", "orphan_rows")],
            )
        )
    return _union(frames)


# Exact distinct counts of several columns at once copy every row once per column.
DISTINCT_COLUMNS_AT_ONCE = 3
PROFILE_COUNTS = ("rows", "null_count", "blank_count", "distinct_count")


def _profile_rows(name: str, df: DataFrame, counts: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """One aggregation of ``df`` as a row per column, with 0 for the counts it does not take."""
    columns = list(counts)
    wide = df.agg(*[value.alias(f"{kind}{i}") for i, c in enumerate(columns) for kind, value in counts[c].items()])
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[(F.coalesce(F.col(f"{kind}{i}"), F.lit(0)) if kind in counts[c] else F.lit(0)).cast("long").alias(kind) for kind in PROFILE_COUNTS],
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries)))


def _profile_table(name: str, df: DataFrame) -> list[DataFrame]:
    """Rows, NULLs and blanks in one pass; distinct values in passes over a few columns each."""
    plain = {
        f.name: {
            "rows": F.count(F.lit(1)),
            "null_count": F.count_if(F.col(f.name).isNull()),
            "blank_count": F.count_if(F.col(f.name) == "") if isinstance(f.dataType, T.StringType) else F.lit(0),
        }
        for f in df.schema.fields
    }
    passes = [_profile_rows(name, df, plain)]
    for at in range(0, len(df.columns), DISTINCT_COLUMNS_AT_ONCE):
        some = df.columns[at : at + DISTINCT_COLUMNS_AT_ONCE]
        passes.append(_profile_rows(name, df, {c: {"distinct_count": F.countDistinct(F.col(c))} for c in some}))
    return passes


def source_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact '' values and distinct non-NULL values of every column, as stored."""
    passes = _union([p for name, df in tables.items() for p in _profile_table(name, df)])
    return passes.groupBy("table_name", "column_name").agg(*[F.sum(c).alias(c) for c in PROFILE_COUNTS])


def repeated_rows_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, and first-column values held by several rows."""
    frames = []
    for name, df in tables.items():
        first = df.columns[0]
        tag = F.lit(name).alias("table_name")
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        counts = copies.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(tag, "*")
        per_key = df.groupBy(first).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
        repeated = per_key.agg(
            F.count(F.lit(1)).alias("repeated_keys"), F.sum("n").alias("rows_with_repeated_key")
        ).select(tag, "*")
        frames.append(
            counts.join(repeated, "table_name").select(
                "table_name",
                *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "distinct_rows", "repeated_keys", "rows_with_repeated_key")],
            )
        )
    return _union(frames)


def agreement_rule_violations(agreement: DataFrame) -> DataFrame:
    """One row per agreement row and basic data rule it breaks, on values as stored.

    '' is a value here, not a NULL: an empty currency is unknown and an empty
    trial flag is nonstandard.
    """
    c = F.col
    rules = [
        ("missing end", c("end_ts").isNull()),
        ("end before start", c("end_ts") < c("start_ts")),
        ("missing revision", c("revision").isNull()),
        ("unknown currency", c("currency").isNull() | ~c("currency").isin(list(KNOWN_CURRENCIES))),
        ("nonstandard trial flag", c("trial_flag").isNotNull() & ~c("trial_flag").isin(list(KNOWN_TRIAL_FLAGS))),
        ("nonstandard status", c("status").isNull() | ~c("status").isin(list(KNOWN_STATUSES))),
        ("negative contract value", c("contract_value") < 0),
    ]
    broken = F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules])
    return (
        agreement.select("agreement_id", F.explode(broken).alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def typed_source_load(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column of the loaded tables: declared type and NULLs after loading."""
    frames = []
    for name, df in tables.items():
        declared = {f.name: f.dataType for f in SOURCE_SCHEMAS[name].fields}
        wide = df.agg(*[F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f)).alias(f"n{i}") for i, f in enumerate(df.columns)])
        entries = [
            F.struct(
                F.lit(f).alias("column_name"),
                F.lit(declared[f].simpleString()).alias("data_type"),
                (F.col("_rows") - F.col(f"n{i}")).alias("null_count"),
            )
            for i, f in enumerate(df.columns)
        ]
        frames.append(
            wide.select(F.explode(F.array(*entries)).alias("e")).select(
                F.lit(name).alias("table_name"), "e.column_name", "e.data_type",
                F.col("e.null_count").cast("long").alias("null_count"),
            )
        )
    return _union(frames)
