"""Exact top-k search by inner product with MaxScore pruning.

A vector is a document whose terms are its components.  Each shard knows the
best that a component can add to a query's score.  Components are split into
essential ones and the rest: the rest cannot lift any vector into the top k by
themselves.  A vector's essential components are summed first; the others are
looked up only for vectors that can still compete.  Shards are merged last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 4096
PROBED_AT_ONCE = 8


class Shard:
    """Vectors of one shard, component by component, with each component's extremes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.postings = np.ascontiguousarray(vectors.T)  # components x vectors
        self.highest = self.postings.max(1, initial=0)
        self.lowest = self.postings.min(1, initial=0)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best other vectors, ties to the smaller id."""
        bound = np.maximum(query * self.highest, query * self.lowest)  # never below 0
        order = np.argsort(-bound, kind="stable")
        rest = np.r_[np.cumsum(bound[order][::-1])[::-1], 0]
        other = self.ids != query_id
        # Exact scores of a few vectors that score well on the strongest components give a first threshold.
        start = query[order[:PROBED_AT_ONCE]] @ self.postings[order[:PROBED_AT_ONCE]]
        start = np.where(other, start, -np.inf if start.dtype.kind == "f" else np.iinfo(np.int64).min)
        seeds = np.argpartition(-start, min(4 * k, len(start) - 1))[: 4 * k] if len(start) else np.zeros(0, np.int64)
        seeds = seeds[other[seeds]]
        known = np.sort(query @ self.postings[:, seeds])
        threshold = known[-k] if len(known) >= k else None
        essential = len(order) if threshold is None else int(np.argmax(rest < threshold)) if (rest < threshold).any() else len(order)
        done = min(PROBED_AT_ONCE, len(order))
        alive, score = np.flatnonzero(other), start[other]
        while done < len(order):
            if threshold is not None and done >= essential:
                compete = score + rest[done] >= threshold
                alive, score = alive[compete], score[compete]
            some = order[done : done + PROBED_AT_ONCE]
            score = score + query[some] @ (self.postings[some] if len(alive) == len(self.ids) else self.postings[np.ix_(some, alive)])
            done += len(some)
            if threshold is not None:
                compete = score + rest[done] >= threshold
                alive, score = alive[compete], score[compete]
        best = np.lexsort((self.ids[alive], -score))[:k]
        return self.ids[alive[best]], score[best]


def quantised(vector: Column) -> Column:
    """floor(256 * x) of every component x, taken as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * 256))


def _usable(vector: Column) -> Column:
    infinite = F.lit(float("inf"))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == infinite))
    return vector.isNotNull() & ~odd


def top_k_search(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k highest inner products of each query row with every other row.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id.  Vectors that are null or hold null or non-finite components
    take no part; neither do rows without a key.  A key that is repeated counts
    once, and missing last components count as 0.  ``is_query`` is evaluated over the input.

    Vectors are dealt into shards and queries into blocks; each block meets each
    shard once, so a task holds one of either at any table size.
    """
    rows = vectors.where(F.col(key).isNotNull() & _usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), quantised(F.col(vector)).alias("v"), is_query.alias("q")
    )
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("q")).first()
    shards, blocks = max(1, -(-n // SHARD_ROWS)), max(1, -(-n_queries // QUERY_ROWS))
    dealt = F.xxhash64("id")
    sharded = rows.groupBy(F.pmod(dealt, F.lit(shards)).alias("shard")).agg(F.collect_list(F.struct("id", "v")).alias("vectors"))
    asked = rows.where("q").groupBy(F.pmod(dealt, F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "v")).alias("queries"))
    meetings = sharded.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("block", F.col("block").cast("long"))
    met = meetings.join(asked, "block").select("vectors", "queries")

    def table(cell: pa.StructArray, width: int) -> tuple[np.ndarray, np.ndarray]:
        ids, lists = np.asarray(cell.field("id")), cell.field("v")
        lengths = np.asarray(lists.value_lengths())
        out = np.zeros((len(ids), width), np.int64)
        out[np.arange(width) < lengths[:, None]] = np.asarray(lists.flatten())
        once = np.unique(ids, return_index=True)[1]
        return ids[once], out[once]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cells = [batch.column(c)[i].values for c in range(2)]
                width = max(int(np.asarray(c.field("v").value_lengths()).max(initial=0)) for c in cells)
                (ids, values), (query_ids, queries) = (table(c, width) for c in cells)
                # Doubles add whole numbers below 2**53 exactly, and faster.
                exact = width * float(np.abs(values).max(initial=0)) * float(np.abs(queries).max(initial=0)) < 2**53
                kind = np.float64 if exact else np.int64
                shard, found = Shard(ids, values.astype(kind)), []
                for q, query in zip(query_ids, queries.astype(kind), strict=True):
                    names, scores = shard.top(int(q), query, k)
                    found.append((np.full(len(names), q), names, scores.astype(np.int64)))
                columns = [np.concatenate([f[c] for f in found]) if found else np.zeros(0, np.int64) for c in range(3)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    merged = met.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")  # k rows a shard for each query
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
