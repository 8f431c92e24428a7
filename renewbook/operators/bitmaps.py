"""Which rows of a large table may be among given ids, told without moving the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of 64 bits in the bitmap: 2 MB, however many ids there are.
BITMAP_WORDS = 1 << 18


def mark_likely(rows: DataFrame, ids: DataFrame, flag: str = "likely", key: str = "id") -> DataFrame:
    """The rows with a boolean ``flag``: false only where ``key`` is certainly not in ``ids``, which has it as a column too.

    Each id sets one of 2**24 bits.  The bits are at most 2**18 rows of 64, so
    they can be broadcast; the more ids there are, the more other rows are marked too.
    """
    place = F.xxhash64(key)
    word, bit = F.shiftright(place, 6).bitwiseAND(F.lit(BITMAP_WORDS - 1)), F.expr(f"shiftleft(1L, cast(xxhash64(`{key}`) & 63 as int))")
    bits = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    met = rows.withColumn("word", word).join(F.broadcast(bits), "word", "left")
    return met.withColumn(flag, F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))).drop("word", "bits")


def likely_among(rows: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """The rows whose ``key`` is in ``ids``, and a few others."""
    return mark_likely(rows, ids, key=key).where("likely").drop("likely")


def among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Exactly the rows whose ``key`` is in ``ids``; few others are moved to tell."""
    return likely_among(rows, ids, key).join(ids, key, "left_semi")
