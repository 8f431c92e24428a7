"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its word shingles; its sketch holds the k smallest
hashes of the set.  Inverted lists of retained hashes bring together documents
that may be alike, the sketch of their union estimates how alike they are, and
the full sets confirm every link.

Three things keep the work in proportion to the input.  Documents with equal
sets are one entry from the start.  Of each sketch only its rarest hashes are
looked up: two documents over the threshold share so many hashes that they must
meet in one of those, among documents of about their size.  And documents of a list are not paired with each other
but gathered around the list's first document; inside such a star, all that
link to its centre are already one component, and only the rest is compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewbook.llm.arrays import list_array, mix64, run_hashes, runs, text_slices
from renewbook.operators.bitmaps import likely_among
from renewbook.operators.components import connected_components
from renewbook.session import staged

SKETCH_SIZE = 64
# Chance that a pair right at the threshold shares fewer sketch hashes than asked for.
MISSED = 1e-6
# A star with more hashes than this is compared in several blocks.
BLOCK_HASHES = 400_000
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_hashes(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every whole text.

    Words are runs of characters other than space and tab to carriage return,
    A-Z lower-cased.  A text of fewer than ``words`` words is one shingle; a null
    or blank text has none.
    """
    encoded = [t.encode("utf-8", "surrogatepass").translate(_LOWER) if t else b"" for t in texts]
    data = np.frombuffer(b" ".join(encoded), np.uint8)
    starts, ends = runs(~_SPACE[data])
    word = run_hashes(data, starts, ends)
    first = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in encoded)]))
    full = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for i in range(words):
        full = mix64(full + word[i : i + len(full)] + np.uint64(i + 1))
    found = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= words:
            found.append(np.unique(full[a : b - words + 1]))
        else:
            value = np.zeros(min(1, b - a), np.uint64)
            for i in range(b - a):
                value = mix64(value + word[a + i] + np.uint64(i + 1))
            found.append(value)
    return found


def least_shared(size: int, similarity: float = 0.8, missed: float = MISSED) -> int:
    """Hashes that the sketches of a pair at the threshold share, but for a chance of ``missed``."""
    shared, chance = 0, 0.0
    while True:
        chance += math.comb(size, shared) * similarity**shared * (1 - similarity) ** (size - shared)
        if chance > missed:
            return shared
        shared += 1


def _sketches(text: Column, words: int) -> Column:
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, names, kept = [], [], []
            for some in text_slices(batch):
                for own in shingle_hashes(some.to_pylist(), words):
                    sizes.append(len(own))
                    names.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    kept.append(own[:SKETCH_SIZE].astype(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), list_array(np.concatenate([*kept, np.zeros(0, np.int64)]), [len(k) for k in kept])],
                ["n_shingles", "set_id", "sketch"],
            )

    return F.arrow_udf(sketch, "n_shingles long, set_id binary, sketch array<long>")(text)


def _full_sets(text: Column, words: int) -> Column:
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [own.astype(np.int64) for some in text_slices(batch) for own in shingle_hashes(some.to_pylist(), words)]
            yield list_array(np.concatenate([*found, np.zeros(0, np.int64)]), [len(s) for s in found])

    return F.arrow_udf(sets, "array<long>")(text)


def _overlaps(values: np.ndarray, owner: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """How many values each left member shares with each right one."""
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.r_[True, values[1:] != values[:-1]] if len(values) else np.zeros(0, bool)
    number = np.cumsum(new) - 1
    common = np.bincount(number, minlength=1)[number] > 1 if len(values) else new
    owner, number = owner[common], np.unique(number[common], return_inverse=True)[1]
    shared = np.zeros((len(left), len(right)), np.float32)
    width = 8192
    edges = np.searchsorted(number, np.arange(0, (number[-1] if len(number) else -1) + width + 1, width))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        held = np.zeros((n, width), np.float32)
        held[owner[a:b], number[a:b] % width] = 1.0
        shared += held[left] @ held[right].T
    return shared


def _alike(sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float, sketched: bool) -> np.ndarray:
    """Which left and right members are alike: by full sets exactly, by sketches as far as they can tell."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = _overlaps(np.concatenate(sets), owner, left, right, len(sets)).astype(np.int64)
    a, b = sizes[left][:, None], sizes[right][None, :]
    percent = round(100 * similarity)
    near = 100 * np.minimum(a, b) >= percent * np.maximum(a, b)
    if not sketched:
        return near & (100 * shared >= percent * (a + b - shared))
    # The sketch of the union: hashes up to where the shorter-reaching sketch ends.
    ends = np.array([s[-1] if len(s) == SKETCH_SIZE else np.iinfo(np.uint64).max for s in sets], np.uint64)
    reach = np.minimum(ends[left][:, None], ends[right][None, :])
    below_a = np.stack([np.searchsorted(sets[i], reach[k], "right") for k, i in enumerate(left)])
    below_b = np.stack([np.searchsorted(sets[j], reach[:, k], "right") for k, j in enumerate(right)], 1)
    union = np.maximum(below_a + below_b - shared, 1)
    whole = (a <= SKETCH_SIZE) & (b <= SKETCH_SIZE)
    limit = least_shared(SKETCH_SIZE, similarity) / SKETCH_SIZE
    return near & np.where(whole, 100 * shared >= percent * union, shared >= limit * union)


def _rest_links(ids: np.ndarray, sets: list[np.ndarray], sizes: np.ndarray, rest: np.ndarray, group: np.ndarray, similarity: float, sketched: bool) -> list[tuple[int, int]]:
    """Links of the members at ``rest`` to all, as far as they join different groups."""
    links = []
    for at in range(0, len(rest), 512):
        some = rest[at : at + 512]
        for i, row in zip(some, _alike(sets, sizes, some, np.arange(len(ids)), similarity, sketched), strict=True):
            for j in np.flatnonzero(row & (group != group[i])):
                if group[i] != group[j]:
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[i]] = group[j]
    return links


def _star_links(members: list[dict], centre: int, meeting: str, similarity: float, sketched: bool) -> list[tuple[int, int]]:
    """Links among the members of a star: all of a spanning set, so no component is split.

    Members alike to the centre are one component at once; each other member is
    compared with all.  At a meeting of one ``block`` of a larger star, members
    unlike the centre are only named, as links to themselves; those marked
    ``left`` are compared with all at the meetings of the ``rest``.
    """
    members = sorted(members, key=lambda m: m["id"])
    ids = np.array([m["id"] for m in members])
    sets = [np.array(m["hashes"], np.int64).astype(np.uint64) for m in members]
    sizes = np.array([m["n"] for m in members], np.int64)
    everyone = np.arange(len(ids))
    if meeting == "rest":
        group = np.where([m["unlike"] for m in members], everyone, -1)
        return _rest_links(ids, sets, sizes, np.flatnonzero([m["left"] for m in members]), group, similarity, sketched)
    middle = np.searchsorted(ids, centre)
    first = _alike(sets, sizes, np.array([middle]), everyone, similarity, sketched)[0]
    first[middle] = True
    links = [(int(centre), int(ids[i])) for i in np.flatnonzero(first) if i != middle]
    rest = np.flatnonzero(~first)
    if meeting == "block":
        return links + [(int(ids[i]), int(ids[i])) for i in rest]
    return links + _rest_links(ids, sets, sizes, rest, np.where(first, middle, everyone), similarity, sketched)


def _compare(stars: DataFrame, members: DataFrame, hashes: Column, size: Column, similarity: float, sketched: bool) -> DataFrame:
    """Links ``(centre, a, b)`` found inside stars ``(centre, id, n)``.

    ``members`` has a row for each ``id``; ``hashes`` and ``size`` are made from it once it
    has met its stars, so what it holds crosses the network once before that.

    A star is cut into blocks by its members' total number of hashes, and each
    block meets the centre.  Only members unlike the centre then meet the other
    blocks, so a task holds two blocks however large the star is, and a large
    group of near copies is compared in one pass over it.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for k in range(batch.num_rows):
                centre, meeting = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                found += [(centre, a, b) for a, b in _star_links(batch.column(2)[k].as_py(), centre, meeting, similarity, sketched)]
            columns = np.array(found, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([pa.array(columns[:, i]) for i in range(3)], ["centre", "a", "b"])

    def meet(visits: DataFrame) -> DataFrame:
        met = (
            visits.groupBy("id").agg(F.flatten(F.collect_list("visits")).alias("visits"))
            .join(members, "id")
            .withColumn("hashes", hashes)
            .select("id", size.cast("long").alias("n"), "hashes", F.explode("visits").alias("visit"))
            .groupBy("visit.at")
            .agg(F.collect_list(F.struct("id", "n", "hashes", "visit.unlike", "visit.left")).alias("members"))
        )
        return met.select("at.centre", "at.meeting", "members").mapInArrow(link, "centre long, a long, b long")

    def visit(meeting: Column, i: Column, j: Column, unlike: Column, left: Column) -> Column:
        return F.struct(F.struct("centre", meeting.alias("meeting"), i.alias("i"), j.alias("j")).alias("at"), unlike.alias("unlike"), left.alias("left"))

    no, yes = F.lit(False), F.lit(True)
    blocks = stars.groupBy("centre").agg(F.ceil(F.sum("n") / BLOCK_HASHES).cast("int").alias("blocks"))
    placed = stars.join(blocks, "centre").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    meeting = F.when(F.col("blocks") == 1, "star").otherwise("block")
    where = F.when(F.col("id") == F.col("centre"), every).otherwise(F.array("own"))
    found = staged(meet(placed.select("id", F.transform(where, lambda j: visit(meeting, F.lit(0), j, no, no)).alias("visits"))), "star_links")
    links, unlike = found.where("a <> b"), found.where("a = b").select("centre", F.col("a").alias("id"))
    if unlike.isEmpty():
        return links

    parts = unlike.join(stars, ["centre", "id"]).groupBy("centre").agg(F.ceil(F.sum("n") / BLOCK_HASHES).cast("int").alias("parts"))
    again = placed.join(parts, "centre").join(unlike.withColumn("unlike", yes), ["centre", "id"], "left")
    again = again.withColumn("unlike", F.coalesce("unlike", no)).withColumn("part", F.pmod(F.xxhash64(F.lit(1), "id"), F.col("parts")).cast("int"))
    rest, is_unlike = F.lit("rest"), F.col("unlike")
    met_by_parts = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: visit(rest, i, F.col("own"), is_unlike, is_unlike & (F.col("part") == i)))
    other_blocks = F.transform(F.filter(every, lambda j: is_unlike & (j != F.col("own"))), lambda j: visit(rest, F.col("part"), j, is_unlike, yes))
    return links.unionAll(meet(again.select("id", F.concat(met_by_parts, other_blocks).alias("visits"))))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every document.

    Two documents are linked when their shingle sets have a Jaccard similarity of
    at least ``similarity`` (in whole percent); a component is what links reach,
    named by its smallest key, and that document is kept.  A null or blank text is
    linked with nothing.  Repeated rows of a key are one document and give one
    row; a null key is never merged with other documents.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), _sketches(F.col(text), words).alias("s")).select("id", "s.*")
    rows = staged(rows, "sketches")
    # One entry for each distinct set, named by its smallest id.
    named = rows.where("id is not null and n_shingles > 0")
    sets = staged(named.groupBy("set_id").agg(F.min(F.struct("id", "n_shingles", "sketch")).alias("s")).select("set_id", "s.*"), "sets")
    entries = sets.select("id", F.col("n_shingles").alias("n"), F.col("sketch").alias("hashes"))

    # The rarest hashes of each sketch.  Hashes that no other sketch has come first, and need no lookup.
    postings = entries.select("id", F.explode("hashes").alias("hash"))
    common = postings.groupBy("hash").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    # A hash and its rank in one number: documents in the upper 15 bits, 48 bits of the hash below.
    rank = F.shiftleft(F.least(F.col("df"), F.lit((1 << 15) - 1)), 48).bitwiseOR(F.shiftrightunsigned("hash", 16))
    # Only up to this size is the sketch of every set that may be alike sure to be the whole set.
    both_whole = F.col("n") * 100 <= round(100 * similarity) * SKETCH_SIZE
    shared = F.when(both_whole, F.ceil(F.col("n") * F.lit(round(100 * similarity)) / 100)).otherwise(F.lit(least_shared(SKETCH_SIZE, similarity)))
    # Sets over the threshold differ in size by one level at most, so each hash has a list for every two neighbouring levels.
    level = F.floor(F.log("n") / F.lit(1.000001 * math.log(1 / similarity))) if similarity < 1 else F.col("n")
    looked_up = (
        postings.join(common, "hash")
        .select("id", rank.alias("hash"))
        .repartition("id")  # a row each is less to shuffle than many short lists
        .groupBy("id")
        .agg(F.array_sort(F.collect_list("hash")).alias("found"))
        .join(entries.select("id", "n"), "id")
        .withColumn("take", (F.size("found") - shared + 1).cast("int"))
        .where("take > 0")
        .select("id", level.alias("level"), F.explode(F.slice("found", F.lit(1), F.col("take"))).alias("hash"))
        .select("id", F.explode(F.array(F.xxhash64("hash", "level"), F.xxhash64("hash", F.col("level") + 1))).alias("list"))
    )
    looked_up = staged(looked_up, "lists")
    centres = looked_up.groupBy("list").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("df")).where("df > 1").drop("df")
    stars = staged(looked_up.join(centres, "list").select("centre", "id").distinct(), "stars")

    # Sketches tell which members of a star may be alike; full sets decide.
    maybe = _compare(stars.withColumn("n", F.lit(SKETCH_SIZE)), likely_among(entries, stars), F.col("hashes"), F.col("n"), similarity, sketched=True)
    alike = maybe.select("centre", F.explode(F.array("centre", "a", "b")).alias("id")).distinct()
    alike = staged(alike.join(entries.select("id", "n"), "id"), "alike")
    texts = likely_among(documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")), alike).dropDuplicates(["id"])
    links = _compare(alike, texts, _full_sets(F.col("text"), words), F.size("hashes"), similarity, sketched=False).select("a", "b")

    merged = connected_components(links).withColumnRenamed("node", "id")
    of_set = sets.select("set_id", "id").join(merged, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    found = rows.join(of_set, "set_id", "left").groupBy("id").agg(F.max("n_shingles").alias("n_shingles"), F.min("component").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id")).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
