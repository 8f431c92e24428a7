"""Parallel reads from a relational database through Spark's JDBC source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def source_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Load the result of ``query`` from a database.

    Without a partition column the query runs as one read.  With one, the
    query is wrapped as a derived table and Spark splits it into
    ``num_partitions`` ranges of that numeric column between the bounds; the
    first and last ranges are open-ended, so rows outside the bounds and rows
    with a NULL partition value are still read exactly once.  Credentials
    (``user``, ``password``) and the driver class come from ``options``,
    which the caller supplies.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partition_column is None:
        return reader.option("query", query).load()
    if None in (lower_bound, upper_bound, num_partitions):
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return (
        reader.option("dbtable", f"({query}) extract_src")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .load()
    )
