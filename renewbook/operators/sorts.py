"""Report orderings and stable sort positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AGREEMENT_SORT_KEYS: tuple[str, ...] = ("account_code", "end_ts", "start_ts", "agreement_number", "revision")
PRODUCT_SORT_KEYS: tuple[str, ...] = AGREEMENT_SORT_KEYS + ("product_code",)


def _ascending_nulls_last(keys: Sequence[str]):
    return [F.col(k).asc_nulls_last() for k in keys]


def sort_agreements(df: DataFrame, keys: Sequence[str] = AGREEMENT_SORT_KEYS) -> DataFrame:
    """Ascending by account code, end, start, agreement number, revision; NULLs last."""
    return df.orderBy(*_ascending_nulls_last(keys))


def sort_product_lines(df: DataFrame, keys: Sequence[str] = PRODUCT_SORT_KEYS) -> DataFrame:
    """As :func:`sort_agreements`, then by product code."""
    return df.orderBy(*_ascending_nulls_last(keys))


def with_sort_position(
    df: DataFrame, keys: Sequence[str], column: str = "sort_position", tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Attach the 1-based place of each row in the order of ``keys``.

    ``tie_breakers`` order rows equal on every key, so reruns number them alike.

    The rows are range-partitioned and sorted by the keys, then written to the
    checkpoint folder so the partition layout is fixed.  Each row's position
    is its partition's offset (from one small count per partition) plus its
    index inside the partition.  No step gathers the rows in one task.
    """
    order = _ascending_nulls_last(list(keys) + list(tie_breakers))
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this small window is cheap.
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(column, (F.col("_off") + local + F.lit(1)).cast("long"))
        .drop("_pid", "_mid", "_off")
    )
