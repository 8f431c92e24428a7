"""Typed scans of the ten source tables.

Each table is read with its declared schema (never inferred).  String values
that are exactly '' are read as NULL, as the source system treats them; text
is otherwise kept as stored, case and spaces included.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from renewbook.schemas import MAPPING_TABLE, SOURCE_SCHEMAS, SOURCE_TABLES


def parquet_locations(folder: str, tables=SOURCE_TABLES + (MAPPING_TABLE,)) -> dict[str, str]:
    """Map each table name to ``<folder>/<name>.parquet``."""
    base = folder.rstrip("/")
    return {name: f"{base}/{name}.parquet" for name in tables}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn every '' in a string column into NULL; strings of spaces stay."""
    exprs = [
        f"CASE WHEN {_quoted(f.name)} <> '' THEN {_quoted(f.name)} END AS {_quoted(f.name)}"
        if isinstance(f.dataType, T.StringType)
        else _quoted(f.name)
        for f in df.schema.fields
    ]
    return df.selectExpr(*exprs)


def _read_declared(spark: SparkSession, location, schema: T.StructType, fmt: str) -> DataFrame:
    if not isinstance(location, DataFrame):
        # The reader applies the declared schema itself: names, order and types.
        return spark.read.format(fmt).schema(schema).load(location)
    # A loaded DataFrame (for example from JDBC) is cast to the declared schema.
    return location.selectExpr(
        *[f"CAST({_quoted(f.name)} AS {f.dataType.simpleString()}) AS {_quoted(f.name)}" for f in schema.fields]
    )


def read_raw_tables(
    spark: SparkSession,
    locations: Mapping[str, object],
    fmt: str = "parquet",
    tables=SOURCE_TABLES,
) -> dict[str, DataFrame]:
    """Scan the tables with declared types, values exactly as stored.

    ``locations`` maps a table name to a path or to an already loaded
    DataFrame (for example one read through :func:`source_jdbc`).
    """
    return {name: _read_declared(spark, locations[name], SOURCE_SCHEMAS[name], fmt) for name in tables}


def source_tables(
    spark: SparkSession,
    locations: Mapping[str, object],
    fmt: str = "parquet",
    tables=SOURCE_TABLES,
) -> dict[str, DataFrame]:
    """Scan the tables with declared types and '' read as NULL."""
    raw = read_raw_tables(spark, locations, fmt, tables)
    return {name: blank_to_null(df) for name, df in raw.items()}
