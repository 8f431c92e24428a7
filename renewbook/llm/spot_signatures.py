"""Document fingerprints from spot signatures, in built-in functions only.

Common words such as "the" or "und" mark spots in a text; the chain of content
words that follows a spot is a signature.  Banners and navigation hold few
common words, so the signatures speak for the running text.  A fingerprint is
the set of a text's signatures.  Lists, tables and texts in other languages have
few common words or none; there a signature starts at every word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

CHAIN = 2
# Common words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be but by for from had has have he her his in is it not of on or she that the their they this to was we were
which will with you
als am auf aus bei das dem den der des die ein eine einer er es für hat ich im ist mit nicht oder sich sie sind und von war wie zu zum zur
au aux avec ce cette dans de du elle en est et il je la le les leur mais ne nous ou par pas pour que qui sa se son sont sur un une vous
al como con del el ella entre era los las lo más no para pero por se sin su sus una y yo
""".split()


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """Sorted distinct signature hashes of a whole text.

    Words are runs of letters and digits in lower case.  A signature starts at
    every content word that follows a common word or opens the text, and takes
    the next content words up to ``chain + 1`` in all, fewer at the end.  Where there is one
    such spot only, or so few that their signatures reach less than half of the content
    words, a signature starts at every content word instead.  A text of common
    words alone has one signature, all of it; a null text or one without words has none.
    """
    common = sorted(set(COMMON_WORDS))
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))

    def content(text: Column) -> Column:
        words = F.transform(F.split(text, " "), lambda w, i: F.struct(w.alias("w"), i.alias("i")))
        return F.filter(words, lambda x: ~x["w"].isin(common))

    def chained(words: Column) -> Column:
        def start(x: Column, j: Column) -> Column:
            return F.xxhash64(x["w"], *[F.get(words, j + step)["w"] for step in range(1, chain + 1)])

        def enough(spots: Column) -> Column:
            few = (F.size(spots) == 1) | (F.size(spots) * 2 * (chain + 1) < F.size(words))
            return F.when(few, F.transform(words, start)).otherwise(spots)

        spots = F.transform(words, lambda x, j: F.when((j == 0) | (x["i"] - F.get(words, j - 1)["i"] > 1), start(x, j)))
        return F.array_sort(F.array_distinct(_let(F.filter(spots, lambda s: s.isNotNull()), enough)))

    def of(text: Column) -> Column:
        found = _let(content(text), chained)
        return F.when(text == "", F.array().cast("array<bigint>")).when(F.size(found) == 0, F.array(F.xxhash64(text))).otherwise(found)

    return _let(plain, of)


def fingerprint(found: Column) -> Column:
    """The signature set as text: 16 hexadecimal digits for each signature, in order."""
    return F.array_join(F.transform(found, lambda s: F.lpad(F.hex(s), 16, "0")), "")


def length_partition(found: Column, least: float) -> Column:
    """Number of the partition of set lengths; sets at least ``least`` alike lie in the same or in neighbouring ones."""
    return F.floor(F.log(F.greatest(F.size(found), F.lit(1)).cast("double")) / -math.log(least) + 1e-9)


def likeness(a: Column, b: Column, least: float = 0.05) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1.

    Sets whose length partitions are not neighbours cannot be ``least`` alike;
    they are not compared and count as 0.  Two empty sets are alike.
    """
    near = F.abs(length_partition(a, least) - length_partition(b, least)) <= 1
    shared = F.size(F.array_intersect(a, b))
    score = shared / (F.size(a) + F.size(b) - shared)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0) | ~near, 0.0).otherwise(score)
