"""How much the sources of each language differ in the words they use.

Identical texts of a language are one text with a count for each source, so
every text is split into terms once, however often it was copied.  Counts per
term then add up with those multiplicities.  A language keeps the terms that
are in enough of its documents; a source's share of a term is smoothed, so terms
it lacks have a small share too.  Two sources differ by the sum of the
differences of their shares over all kept terms.  That sum is evaluated from
the terms a source has: terms that it lacks all have the same share and need
no visit.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewbook.llm.arrays import list_array, text_slices
from renewbook.operators.bitmaps import mark_likely
from renewbook.session import staged

SHARE_UNIT = 1_000_000_000
TERMS_A_BLOCK = 4096
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_TERM = re.compile(rb"[a-z\x80-\xff]+")


def term_counts(text: Column) -> Column:
    """The terms of every whole text with how often each occurs: runs of A-Z, a-z and characters beyond ASCII.

    Only A-Z are lower-cased.  In UTF-8, every byte of a character beyond ASCII is at least 128.
    """

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            terms, counts, lengths = [], [], []
            for some in text_slices(batch):
                for encoded in some.cast(pa.binary()).to_pylist():
                    found = Counter(_TERM.findall((encoded or b"").translate(_LOWER)))
                    terms += found.keys()
                    counts += found.values()
                    lengths.append(len(found))
            each = pa.StructArray.from_arrays([pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["term", "n"])
            offsets = list_array(np.zeros(0, np.int64), lengths).offsets if not len(each) else pa.array(np.cumsum([0, *lengths]), pa.int32())
            yield pa.ListArray.from_arrays(offsets, each)

    return F.arrow_udf(count, "array<struct<term string, n long>>")(text)


def collapsed_texts(rows: DataFrame) -> DataFrame:
    """``(lang, text, held)``: every text of a language once; ``held`` has a count for each source.

    Only texts that may have copies move to meet them.  A text that is copied
    very often is counted on every partition before that.
    """
    numbered = rows.withColumn("id", F.xxhash64("lang", "text"))
    repeated = numbered.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = mark_likely(numbered, staged(repeated.select("id"), "repeated_texts"))
    alone = marked.where("not likely").select("lang", "text", F.array(F.struct("source", F.lit(1).cast("long").alias("n"))).alias("held"))
    named = marked.where("likely").withColumn("name", F.unhex(F.md5("text")))
    held = named.groupBy("lang", "name", "source").agg(F.count(F.lit(1)).alias("n"))
    held = held.groupBy("lang", "name").agg(F.collect_list(F.struct("source", "n")).alias("held"))
    texts = named.groupBy("lang", "name").agg(F.any_value("text").alias("text"))
    return alone.unionByName(texts.join(held, ["lang", "name"]).select("lang", "text", "held"))


def kept_terms(rows: DataFrame, least_documents: int) -> DataFrame:
    """``(lang, term, n, held)`` for terms in at least ``least_documents`` documents of the language; ``held`` as (source, n)."""
    found = collapsed_texts(rows).select("lang", "held", F.explode(term_counts(F.col("text"))).alias("t")).select("lang", F.explode("held").alias("h"), "t.*")
    by_source = found.groupBy("lang", F.col("h.source").alias("source"), "term").agg(
        F.sum(F.col("h.n") * F.col("n")).alias("n"), F.sum("h.n").alias("documents")
    )
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("held")
    )
    return terms.where(F.col("documents") >= least_documents).select("lang", "term", "n", "held")


def share(n: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """Smoothed share of a term in units of 1e-9, rounded down, plus 1; exact at any size."""
    above = (n + smoothing).cast("decimal(20,0)") * F.lit(SHARE_UNIT).cast("decimal(10,0)")
    below = (total + terms * smoothing).cast("decimal(20,0)")
    return F.call_function("div", above, below) + 1


def _shares(n: np.ndarray, total: np.ndarray, terms: int, smoothing: int) -> np.ndarray:
    """:func:`share` for arrays."""
    if n.max(initial=0) + smoothing > np.iinfo(np.int64).max // SHARE_UNIT:
        n, total = n.astype(object), total.astype(object)
    return ((n + smoothing) * SHARE_UNIT // (total + terms * smoothing) + 1).astype(np.int64)


def block_distances(term: np.ndarray, source: np.ndarray, p: np.ndarray, absent: np.ndarray, terms: int) -> np.ndarray:
    """Sum over a block's terms of how much the shares of every two sources differ.

    ``term``, ``source`` and ``p`` describe the occurring pairs of term and source, sorted by source;
    ``absent`` is each source's share of a term it lacks.
    """
    edges = np.searchsorted(source, np.arange(len(absent) + 1))
    out = np.zeros((len(absent), len(absent)), np.int64)
    for a, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        # As if every other source lacked all terms: from running sums over this source's sorted shares.
        own = np.sort(p[start:end])
        passed = np.r_[0, np.cumsum(own)]
        below = np.searchsorted(own, absent)
        out[a] = absent * below - passed[below] + (passed[-1] - passed[below]) - absent * (len(own) - below)
        out[a] += (terms - len(own)) * np.abs(absent[a] - absent)
        # What changes for the terms that the others do have.
        mine = np.full(terms, absent[a])
        mine[term[start:end]] = p[start:end]
        changed = np.r_[0, np.cumsum(np.abs(mine[term] - p) - np.abs(mine[term] - absent[source]))]
        out[a] += changed[edges[1:]] - changed[edges[:-1]]
    return out


def source_distances(kept: DataFrame, groups: DataFrame, smoothing: int) -> DataFrame:
    """``(lang, source, item, value)``: the distance of every two sources of a language.

    ``groups`` has ``(lang, source, total, terms)``.  Kept terms are dealt into blocks; a task holds one
    block and its language's list of sources, and returns one sum for every two sources.
    """
    sources = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"), F.max("terms").alias("terms"))
    sizes = sources.select("lang", F.ceil(F.col("terms") / TERMS_A_BLOCK).alias("blocks")).where("blocks > 0")
    blocks = kept.join(sizes, "lang").groupBy("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")).agg(F.collect_list("held").alias("held"))
    met = sources.join(blocks, "lang", "left").select("lang", "sources", "terms", F.coalesce("held", F.array()).alias("held"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, known, terms, held in zip(*batch.columns, strict=True):
                names, totals = known.values.field("source"), np.asarray(known.values.field("total"))
                lists = held.values
                entries = lists.flatten()
                term = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths(), np.int64))
                source = np.asarray(pc.index_in(entries.field("source"), value_set=names), np.int64)
                order = np.argsort(source, kind="stable")
                term, source, n = term[order], source[order], np.asarray(entries.field("n"), np.int64)[order]
                absent = _shares(np.zeros(len(names), np.int64), totals, max(1, terms.as_py()), smoothing)
                found = block_distances(term, source, _shares(n, totals[source], terms.as_py(), smoothing), absent, len(lists))
                a, b = np.nonzero(~np.eye(len(names), dtype=bool))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)), pa.array(found[a, b])],
                    ["lang", "source", "item", "value"],
                )

    partial = met.mapInArrow(measure, "lang string, source string, item string, value long")
    return partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence_audit(
    documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """How far each source of a language is from the others, and the terms it overuses.

    Returns ``(lang, source, part, item, value, rank)``.  Part ``pair`` has a row for each other source
    of the language, the most distant first; ``value`` is the summed difference of shares in units of 1e-9.
    Part ``term`` has up to ``top_terms`` kept terms whose share is higher in the source than in the whole
    language, by how much.  Equal values are ordered by item.

    Null text, lang and source count as empty ones.  Repeated rows each count.  A source without kept
    terms still has its pairs.  The result has a row for every two sources of a language, so sources
    should be few next to documents.
    """
    rows = documents.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for name, c in (("lang", lang), ("source", source), ("text", text))])
    kept = staged(kept_terms(rows, least_documents), "kept_terms")
    held = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("held"))
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("long")
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left").select(
        "lang", "source", *[F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total")]
    )
    groups = staged(groups, "source_groups")
    more = share(F.col("n"), F.col("total"), F.col("terms"), smoothing) - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"), smoothing)
    overused = held.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), more.alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(found: DataFrame, part: str) -> DataFrame:
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    # Spark keeps the first rows of each group on every partition before they meet.
    terms = ranked(overused, "term").where(F.col("rank") <= top_terms)
    return ranked(source_distances(kept, groups, smoothing), "pair").unionByName(terms)
