"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source has a word budget.  Complete passes over the source come first;
the rest of the budget goes to documents in the order of an exponential key
scaled by their quality weight, so better documents are likelier to be taken
once more.  Only built-in functions are used, and no source is ever sorted as a
whole: keys fall into ranges, ranges are summed, and only the one range in
which a source's budget ends is put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewbook.session import staged

# Ranges for each unit of the key.  Whatever the quality weights are, no range holds more than about 0.04 % of a source.
KEY_RANGES = 1000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return; 0 for null."""
    spaces = list(" \t\n\x0b\f\r")
    # Splitting gives an empty piece where the text begins or ends with a space.
    pieces = F.size(F.split(text, "[ \\t-\\r]+"))
    edges = F.substring(text, 1, 1).isin(spaces).cast("int") + F.substring(text, -1, 1).isin(spaces).cast("int")
    return F.when(F.length(text) > 0, pieces - edges).otherwise(0).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_epochs: float = 2.0
) -> DataFrame:
    """Word budget of every source, from one row per source ``(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn.  They
    split ``share`` times all words by weight; no budget exceeds ``most_epochs``
    times its source, and what is cut off is split again by weight among the
    others.  That is solved at once: sources sorted by the level at which they
    fill up are full up to some place, and the level of the rest follows from
    running sums.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    weighed = (
        sizes.withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")))
        .withColumn("_w", F.when(F.col("source_size") > 0, F.col("_w")).otherwise(0.0))
        .withColumn("_most", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("_full_at", F.when(F.col("_w") > 0, F.col("_most") / F.col("_w")).otherwise(0.0))
        .withColumn("_total", F.least(F.sum("source_size").over(everything) * share, F.sum("_most").over(everything)))
    )
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("_total") - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_w").over(
        filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    leveled = weighed.withColumn("_level", F.when(F.col("_w") > 0, level))
    # The level is right at the first source that does not fill up at it.
    final = F.min(F.when(F.col("_level") < F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)["_level"]
    target = F.least(F.col("_most"), F.coalesce(final * F.col("_w"), F.col("_most")))
    return leveled.select("source", "source_size", target.alias("target"))


def sampling_key(identity: Column, quality: Column, seed: int) -> Column:
    """Logarithm of the exponential key -ln(u) / quality; the smallest keys are taken first.

    ``u`` is a hash of the identity, so reruns agree.  On this scale, another quality
    shifts the keys but crowds them nowhere.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), identity), F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    return F.ln(-F.ln(u)) - F.ln(F.greatest(quality, F.lit(1e-3)))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_epochs: float = 2.0,
    quality: Column | None = None,
    identity: Column | None = None,
    text: str = "text",
    size: Column | None = None,
    source: str = "source",
    seed: int = 17,
) -> DataFrame:
    """Each document with how many times the mix takes it.

    Returns ``document`` (a struct of all input columns, so no name can clash),
    ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``most_epochs``).
    ``size`` is the number of words where that is known already; else ``text`` is counted.
    A source's taken words miss its target by at most half of one document.
    Null quality counts as 1.  Null text has size 0 and is taken with its
    source's complete passes only.  Rows equal in identity share one key and are
    taken or left together.
    """
    identity = F.col("doc_id") if identity is None else identity
    quality = F.lit(1.0) if quality is None else F.coalesce(quality.cast("double"), F.lit(1.0))
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
        F.col(source).alias("source"),
        (word_count(F.col(text)) if size is None else size.cast("long")).alias("size"),
        sampling_key(identity, quality, seed).alias("_key"),
    ).withColumn("_range", F.floor(F.col("_key") * KEY_RANGES))
    ranges = rows.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, most_epochs)
    budgets = targets.withColumn("_epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    budgets = budgets.withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
    # Some ten thousand rows a source: the range in which the rest of its budget ends.
    passed = F.sum("_words").over(Window.partitionBy("source").orderBy("_range"))
    last = (
        ranges.withColumn("_passed", passed)
        .join(budgets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .where((F.col("_passed") - F.col("_words") < F.col("_rest")) & (F.col("_rest") <= F.col("_passed")))
        .select("source", F.col("_range").alias("_last"), (F.col("_rest") - F.col("_passed") + F.col("_words")).alias("_left"))
    )
    # Inside that range, documents in key order until half of the next one no longer fits.
    inner = Window.partitionBy("source").orderBy("_key")
    cut = (
        rows.select("source", "size", "_key", "_range")
        .join(last.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_last")))
        .withColumn("_upto", F.sum("size").over(inner))
        .where(F.col("_upto") - F.col("size") / 2 <= F.col("_left"))
        .groupBy("source")
        .agg(F.max("_key").alias("_cut_key"))
    )
    plan = (
        budgets.join(last.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
        .join(cut.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
        .withColumnRenamed("source", "_s")
    )
    # Written and read again, the plan has a known size, by which Spark picks the join.
    plan = staged(plan, "mixing_plan")
    again = (F.col("size") > 0) & (
        (F.col("_range") < F.col("_last")) | ((F.col("_range") == F.col("_last")) & (F.col("_key") <= F.col("_cut_key")))
    )
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_s"))).select(
        "document", "size", "source_size", "target", (F.col("_epochs") + F.coalesce(again, F.lit(False)).cast("long")).alias("copies")
    )
