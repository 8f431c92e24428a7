"""Two extracts of one table compared: which rows were added, dropped or changed, and in which columns.

Extracts of consecutive days are mostly equal.  So a tree of checksums over key
ranges comes first: every range of keys gets a row count and two sums of row
hashes from each extract.  Only ranges whose checksums differ are read again.
Where many differ, wider ranges of the tree bound the scan.  In those ranges one
hash for each row tells which keys differ, and only the rows of such keys are
compared column by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewbook.operators.bitmaps import among, likely_among
from renewbook.session import staged

RANGE_KEYS = 4096
TREE_STEP_BITS = 3
SCANNED_RANGES = 256


def _hash(columns: Sequence[str], seed: int = 0) -> Column:
    """64-bit hash of the values; a NULL differs from every value and from a NULL in another column."""
    values = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(F.lit(seed), *values, *[v.isNull() for v in values])


def range_checksums(rows: DataFrame, key: str, range_keys: int = RANGE_KEYS) -> DataFrame:
    """``(range, n, sum_1, sum_2)``; equal rows in any order give equal checksums, repeated rows counted."""
    sums = [F.sum(_hash(rows.columns, seed).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return rows.groupBy(F.floor(F.col(f"`{key}`") / range_keys).alias("range")).agg(F.count(F.lit(1)).alias("n"), *sums)


def differing_ranges(new: DataFrame, old: DataFrame, key: str, range_keys: int = RANGE_KEYS) -> DataFrame:
    """The ranges in which the extracts are not equal."""
    both = range_checksums(new, key, range_keys).unionAll(range_checksums(old, key, range_keys))
    counted = both.groupBy("range", "n", "sum_1", "sum_2").agg(F.count(F.lit(1)).alias("extracts"))
    return counted.where("extracts = 1").select("range").distinct()


def covering_ranges(ranges: DataFrame, most: int = SCANNED_RANGES) -> list[tuple[int, int]]:
    """At most ``most`` stretches (first, last) of range numbers that hold all ``ranges``."""
    nodes, level = ranges, 0
    while nodes.limit(most + 1).count() > most:
        level += TREE_STEP_BITS
        nodes = ranges.select(F.shiftright("range", level).alias("range")).distinct()
    stretches: list[tuple[int, int]] = []
    for node in sorted(r["range"] for r in nodes.collect()):
        first, last = node << level, ((node + 1) << level) - 1
        if stretches and stretches[-1][1] + 1 == first:
            first = stretches.pop()[0]
        stretches.append((first, last))
    return stretches


def rows_in_ranges(rows: DataFrame, key: str, ranges: DataFrame, stretches: Sequence[tuple[int, int]], range_keys: int = RANGE_KEYS) -> DataFrame:
    """The rows of the given ranges, and a few others; the stretches are bounds on the key that reach the scan."""
    inside = F.lit(False)
    for first, last in stretches:
        inside = inside | F.col(f"`{key}`").between(first * range_keys, (last + 1) * range_keys - 1)
    number = F.floor(F.col(f"`{key}`") / range_keys)
    return likely_among(rows.where(inside).withColumn("_range", number), ranges.withColumnRenamed("range", "_range"), "_range").drop("_range")


def differing_keys(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """``row_id`` of every key whose rows are not the same in both extracts, repeated rows counted."""

    def hashed(rows: DataFrame, n: int) -> DataFrame:
        return rows.select(F.col(f"`{key}`").cast("long").alias("row_id"), _hash(new.columns).alias("row"), F.lit(n).alias("n"))

    surplus = hashed(new, 1).unionAll(hashed(old, -1)).groupBy("row_id", "row").agg(F.sum("n").alias("n"))
    return surplus.where("n <> 0").select("row_id").distinct()


def compare_extracts(new: DataFrame, old: DataFrame, key: str, range_keys: int = RANGE_KEYS) -> DataFrame:
    """``(row_id, change, old_rows, new_rows, changed_columns)`` for every key whose rows differ.

    Both extracts have the same columns, of which ``key`` is a whole number; rows without it are left
    out.  All columns are compared, NULL equal to NULL, in any order of rows.  ``change`` is ``added``
    or ``dropped`` where one extract lacks the key, else ``changed``.  ``changed_columns`` names the
    columns that hold other values than before, in table order.
    """
    columns = [c for c in new.columns if c != key]
    new, old = (df.where(F.col(f"`{key}`").isNotNull()) for df in (new, old.select(*[f"`{c}`" for c in new.columns])))
    ranges = staged(differing_ranges(new, old, key, range_keys), "differing_ranges")
    stretches = covering_ranges(ranges)
    new, old = (rows_in_ranges(df, key, ranges, stretches, range_keys) for df in (new, old))
    differing = staged(differing_keys(new, old, key), "differing_keys")

    def side(rows: DataFrame, is_new: int) -> DataFrame:
        return rows.select(F.col(f"`{key}`").cast("long").alias("row_id"), F.array(*[_hash([c]) for c in columns]).alias("values"), F.lit(is_new).alias("is_new"))

    # Each different row once, with how often either extract has it.
    rows = among(side(new, 1).unionAll(side(old, 0)), differing, "row_id")
    counted = staged(rows.groupBy("row_id", "values").agg(F.sum(1 - F.col("is_new")).alias("old"), F.sum("is_new").alias("new")), "differing_rows")
    keys = counted.groupBy("row_id").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"))
    changed = keys.where("old_rows > 0 and new_rows > 0").select("row_id")
    names = F.array(*[F.lit(c) for c in columns])
    held = (
        counted.join(changed, "row_id").select("row_id", "old", "new", F.posexplode("values").alias("place", "value"))
        .groupBy("row_id", "place", "value").agg((F.max("old") > 0).alias("before"), (F.max("new") > 0).alias("now"))
        .where("before <> now")
        .groupBy("row_id").agg(F.array_sort(F.collect_set("place")).alias("places"))
    )
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "dropped").otherwise("changed")
    return keys.join(held, "row_id", "left").select(
        "row_id", change.alias("change"), "old_rows", "new_rows",
        F.coalesce(F.transform("places", lambda i: F.element_at(names, i + 1)), F.array().cast("array<string>")).alias("changed_columns"),
    )
