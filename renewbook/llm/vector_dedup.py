"""Near-duplicate embeddings, found exactly, by a pigeonhole join over subspaces.

Unit vectors with a cosine of at least s are at most 2 - 2s apart, squared.
Turned at random and split into blocks of few dimensions, two such vectors must
be close in at least one block: within that block's part of the distance, in
proportion to its dimensions.  So each block gets a range join of its own, over
a grid on its first coordinates, and every pair that it finds is verified on
the whole vectors.

Nothing is emitted for single pairs.  A task compares the vectors of one grid
cell and returns, for each vector, how many others it links with and one vector
of its connected group.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewbook.llm.arrays import list_array
from renewbook.operators.components import connected_components
from renewbook.session import staged

BLOCK_DIMENSIONS = 8
# Groups with more vectors get a finer grid; cells that still hold more are compared in several parts.
CELL_VECTORS = 4096
COMPARED_AT_ONCE = 512
SLACK = 1 + 1e-6


@functools.cache
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, so that no block holds more of the distance than another on average."""
    return np.linalg.qr(np.random.default_rng(12).normal(size=(dimensions, dimensions)))[0]


def blocks(dimensions: int) -> np.ndarray:
    """First dimension of each block, and the end of the last."""
    n = -(-dimensions // BLOCK_DIMENSIONS)
    return np.arange(n + 1) * dimensions // n


def turned(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, rotated."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ rotation(vectors.shape[1])


def reach(edges: np.ndarray, block: int, similarity: float) -> float:
    """How far apart two linked vectors are, at most, in a block that has its part of their distance or less."""
    return float(np.sqrt((2 - 2 * similarity) * (edges[block + 1] - edges[block]) / edges[-1])) * SLACK + 1e-7


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Vectors of equal length, scaled so that their squares neither overflow nor vanish."""
    flat = np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)
    return np.ldexp(flat, -np.frexp(np.abs(flat).max(1, initial=0))[1][:, None])


def _cells(vector: Column, axes: Column, similarity: float) -> Column:
    """The grid cells in which a vector may meet a near one: array of (block, at).

    Two vectors meet in the cell of the point halfway between them, which is at
    most half the reach from either.  Cells are twice the reach wide.
    """

    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lists, depths in batches:
            lengths, depths = np.asarray(lists.value_lengths(), np.int64), np.asarray(depths, np.int64)
            owner, block_of, places = [], [], []
            for size, depth in np.unique(np.c_[lengths, depths], axis=0):
                some = np.flatnonzero((lengths == size) & (depths == depth))
                points, edges = turned(_matrix(lists.take(pa.array(some)))), blocks(size)
                for block in range(len(edges) - 1):
                    r = reach(edges, block, similarity)
                    x = points[:, edges[block] : min(edges[block + 1], edges[block] + depth)]
                    low, high = np.floor((x - r / 2) / (2 * r)), np.floor((x + r / 2) / (2 * r))
                    at, who = np.zeros((len(some), 0)), np.arange(len(some))
                    for axis in range(x.shape[1]):
                        both = np.flatnonzero(high[who, axis] > low[who, axis])
                        at = np.r_[np.c_[at, low[who, axis]], np.c_[at[both], high[who[both], axis]]]
                        who = np.r_[who, who[both]]
                    owner.append(some[who])
                    block_of.append(np.full(len(who), block))
                    places += list(at.astype(np.int32))
            owner = np.concatenate([*owner, np.zeros(0, np.int64)])
            order = np.argsort(owner, kind="stable")
            flat = np.concatenate([*(places[i] for i in order), np.zeros(0, np.int32)])
            each = pa.StructArray.from_arrays(
                [pa.array(np.concatenate([*block_of, np.zeros(0, np.int64)])[order].astype(np.int32)), list_array(flat, [len(places[i]) for i in order])], ["block", "at"]
            )
            yield pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(owner, minlength=len(lists)))].astype(np.int32)), each)

    return F.arrow_udf(place, "array<struct<block int, at array<int>>>")(vector, axes)


def compare_cell(
    vectors: np.ndarray, copies: np.ndarray, part: np.ndarray, parts: tuple[int, int], block: int, at: np.ndarray, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each member of a cell, its links that are counted here, and the place of one member of its linked group.

    A pair is counted in the first block that it is close in, in the cell halfway between the two.
    Only pairs between the two ``parts`` of the cell are compared.
    """
    points, lengths, edges = turned(vectors), np.linalg.norm(vectors, axis=1), blocks(vectors.shape[1])
    squares = np.add.reduceat(points**2, edges[:-1], axis=1)

    def close(rows: np.ndarray, columns: np.ndarray, b: int) -> np.ndarray:
        x, y = (points[some, edges[b] : edges[b + 1]] for some in (rows, columns))
        return squares[rows, b][:, None] + squares[columns, b] - 2 * (x @ y.T) <= reach(edges, b, similarity) ** 2

    links, group = np.zeros(len(vectors)), np.arange(len(vectors))
    left, right = np.flatnonzero(part == parts[0]), np.flatnonzero(part == parts[1])
    for start in range(0, len(left), COMPARED_AT_ONCE):
        rows = left[start : start + COMPARED_AT_ONCE]
        columns = right[right > rows[0]] if parts[0] == parts[1] else right
        near = close(rows, columns, block)
        if parts[0] == parts[1]:
            near &= columns > rows[:, None]
        # Most vectors are near none: only the others are looked at again.
        some, others = near.any(1), near.any(0)
        rows, columns, near = rows[some], columns[others], near[np.ix_(some, others)]
        for axis, cell in enumerate(at):
            middle = points[rows, edges[block] + axis][:, None] + points[columns, edges[block] + axis]
            near &= np.floor(middle / (4 * reach(edges, block, similarity))) == cell
        near &= vectors[rows] @ vectors[columns].T / (lengths[rows][:, None] * lengths[columns]) >= similarity
        for earlier in range(block):
            if near.any():
                near &= ~close(rows, columns, earlier)
        linked = near.astype(np.float64)
        links[rows] += linked @ copies[columns]
        links[columns] += copies[rows] @ linked
        for row, found in zip(rows, near, strict=True):
            met = group[columns[found]]
            for other in np.unique(met[met != group[row]]):
                group[group == other] = group[row]
    return links.astype(np.int64), group


def near_duplicate_vectors(
    vectors: DataFrame, similarity: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row.

    Two vectors are linked when their labels are equal and their cosine is at least ``similarity``,
    which must be above 0.  ``n_links`` counts the vectors that one is linked with directly;
    ``component_id`` is the smallest key that links reach, and that vector is kept.

    Vectors that are null, all zero, or hold null or non-finite components are linked with nothing, and
    so are vectors without a label or key.  Vectors of different length are never linked.  A row that
    repeats a key is one more vector of that name.  Equal vectors are compared once.
    """
    infinite = F.lit(float("inf"))
    rows = vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").alias("v"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == infinite))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & ~odd & F.exists("v", lambda x: x != 0), F.lit(False))
    kind = ("label", "size")
    named = rows.where(usable).withColumn("size", F.size("v"))
    entries = staged(named.groupBy(*kind, "v").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")

    # Each coordinate on the grid about halves a cell, so a group gets as many as bring its cells down to size.
    axes = F.greatest(F.lit(0), F.ceil(F.log2(F.count(F.lit(1)) / CELL_VECTORS))).cast("int")
    sizes = entries.groupBy(*kind).agg(F.least(axes, F.lit(BLOCK_DIMENSIONS)).alias("axes"))
    # A key may name several vectors, so each entry gets a number that only it has.
    entry = F.struct("id", F.xxhash64("label", "v").alias("name"))
    cells = entries.join(sizes, list(kind)).select(*kind, entry.alias("entry"), F.explode(_cells(F.col("v"), F.col("axes"), similarity)).alias("c"))
    cells = staged(cells.select(F.struct(*kind, "c.block", "c.at").alias("cell"), "entry"), "cells")
    crowded = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_VECTORS).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("entry"), parts).cast("int")
    meetings = F.transform(
        F.sequence(F.lit(0), parts - 1),
        lambda other: F.struct("cell", F.least(own, other).alias("a"), F.greatest(own, other).alias("b"), own.alias("own")),
    )
    visits = cells.join(crowded, "cell", "left").select("entry", F.explode(meetings).alias("visit")).groupBy("entry").agg(F.collect_list("visit").alias("visits"))
    met = (
        entries.select(entry.alias("entry"), "copies", "v").join(visits, "entry")
        .select("entry", "copies", "v", F.inline("visits"))
        .groupBy("cell", "a", "b").agg(F.collect_list(F.struct("entry", "copies", "v", "own")).alias("members"))
        .select("cell.block", "cell.at", "a", "b", "members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, at, a, b, members in zip(*batch.columns, strict=True):
                held = members.values
                links, group = compare_cell(
                    _matrix(held.field("v")), np.asarray(held.field("copies"), np.float64), np.asarray(held.field("own")),
                    (a.as_py(), b.as_py()), block.as_py(), np.asarray(at.values), similarity,
                )
                linked = np.flatnonzero(links)
                names = held.field("entry")
                yield pa.RecordBatch.from_arrays([names.take(pa.array(linked)), names.take(pa.array(group[linked])), pa.array(links[linked])], ["entry", "other", "links"])

    name = "struct<id: long, name: long>"
    found = staged(met.mapInArrow(compare, f"entry {name}, other {name}, links long"), "vector_links")
    groups = connected_components(found.select(F.col("entry").alias("a"), F.col("other").alias("b"))).select(F.col("node").alias("entry"), F.col("component.id").alias("component"))
    totals = found.groupBy("entry").agg(F.sum("links").alias("links")).join(groups, "entry", "left")
    # Only equal vectors and linked ones have anything to look up.
    known = entries.select(*kind, "v", "copies", entry.alias("entry")).join(totals, "entry", "left").where("copies > 1 or links > 0")
    known = known.select(*kind, "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "entry.id").alias("component_id"))
    linked = named.join(known, [*kind, "v"], "left").select("id", "n_links", "component_id")
    every = linked.unionByName(rows.where(~usable).select("id", F.lit(None).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component_id")))
    result = every.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return result.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
