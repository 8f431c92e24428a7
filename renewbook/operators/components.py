"""Connected components of a graph whose links live in a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewbook.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``).

    The component is the smallest node reachable.  Each round points every node
    at its smallest neighbour, follows those pointers once more, and merges the
    nodes that point alike; links inside a merged node vanish.  The number of
    nodes that are left falls at least by half a round, so few rounds suffice.
    All state is in tables; nothing is gathered on the driver.
    """
    spark = links.sparkSession
    there, back = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = staged(links.where("a <> b").select(F.explode(F.array(there, back)).alias("link")).select("link.*").distinct(), "links")
    roots: DataFrame | None = None
    while not both.isEmpty():
        pointer = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("to"))
        onward = pointer.select(F.col("node").alias("to"), F.col("to").alias("root"))
        pointer = staged(pointer.join(onward, "to").select("node", "root"), "pointers")
        if roots is None:
            roots = pointer
        else:
            moved = pointer.select(F.col("node").alias("root"), F.col("root").alias("to"))
            roots = staged(roots.join(moved, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        both = (
            both.join(pointer.select(F.col("node").alias("a"), F.col("root").alias("ra")), "a")
            .join(pointer.select(F.col("node").alias("b"), F.col("root").alias("rb")), "b")
            .where("ra <> rb")
            .select(F.col("ra").alias("a"), F.col("rb").alias("b"))
            .distinct()
        )
        both = staged(both, "links")
    if roots is None:
        return spark.createDataFrame([], f"node {links.schema['a'].dataType.simpleString()}, component {links.schema['a'].dataType.simpleString()}")
    return roots.withColumnRenamed("root", "component")
