"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two line boundaries into prefix, middle and suffix, and the
middle moves to the end, with markers in between.  Cuts are drawn as ranks of
lines and needed as offsets in code points.  An indexable skip list gives one
for the other: its express lanes carry how many lines and how many code points
each step passes, so a descent reaches any rank in a few steps.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from renewbook.llm.arrays import text_slices

PLAIN, PSM, SPM = "plain", "psm", "spm"
MARKERS = ("<P>", "<S>", "<M>")
LANE_STEP = 16


class SkipList:
    """Units in a row, with express lanes over them; ``widths`` are the units' sizes in code points."""

    def __init__(self, widths: Sequence[int]) -> None:
        self.n = len(widths)
        # Each lane is a list of nodes (units passed, code points passed), the fastest lane last.
        self.lanes = [[(1, w) for w in widths]]
        while len(self.lanes[-1]) > LANE_STEP:
            below = self.lanes[-1]
            groups = (below[i : i + LANE_STEP] for i in range(0, len(below), LANE_STEP))
            self.lanes.append([(sum(u for u, _ in g), sum(w for _, w in g)) for g in groups])

    def offset(self, rank: int) -> int:
        """Code points before the unit of this rank; of all units for a rank of ``n``."""
        node, units, points = 0, 0, 0
        for lane in reversed(self.lanes):
            while node < len(lane) and units + lane[node][0] <= rank:
                units += lane[node][0]
                points += lane[node][1]
                node += 1
            node *= LANE_STEP  # the same place, one lane down
        return points


def line_widths(text: str) -> list[int]:
    """Code points of every line, its line feed included."""
    widths = [len(line) + 1 for line in text.split("\n")]
    widths[-1] -= 1  # nothing follows the last one
    return widths if widths[-1] else widths[:-1]


def draws(key: str, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on key and seed only."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str, key: str, seed: int, percent: int, suffix_first: int, markers: Sequence[str]) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, code points of prefix and middle, and the rearranged text."""
    units = SkipList(line_widths(text))
    first, second, chance, order = draws(key, seed)
    if not text or any(m in text for m in markers) or chance % 100 >= percent:
        return units.n, PLAIN, None, None, text
    ranks = sorted((first % (units.n + 1), second % (units.n + 1)))
    a, b = units.offset(ranks[0]), units.offset(ranks[1])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = markers
    if order % 100 < suffix_first:
        return units.n, SPM, a, b - a, s + suffix + p + prefix + m + middle
    return units.n, PSM, a, b - a, p + prefix + s + suffix + m + middle


def fill_in_middle(
    text: Column, key: Column, percent: int = 50, suffix_first: int = 50, seed: int = 7, markers: Sequence[str] = MARKERS
) -> Column:
    """Struct of ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every whole text.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of those with the suffix in front
    (``spm``), the others with the prefix in front (``psm``).  Empty texts and texts that hold a marker
    stay as they are (``plain``), without ``prefix_chars`` and ``middle_chars``; null counts as empty.
    All is drawn from ``seed`` and ``key``, so reruns agree and rows that are equal in both key and text
    come out equal; a null key draws as an empty one.
    """

    def transform(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            found, names, at = [], keys.to_pylist(), 0
            for some in text_slices(texts):
                rows = [rearrange(t or "", k or "", seed, percent, suffix_first, markers) for t, k in zip(some.to_pylist(), names[at : at + len(some)], strict=True)]
                at += len(some)
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                found.append(pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], FIELDS))
            yield pa.concat_arrays(found) if found else pa.array([], KIND)

    return F.arrow_udf(transform, "n long, form string, prefix_chars long, middle_chars long, output string")(text, key.cast("string"))


FIELDS = ["n", "form", "prefix_chars", "middle_chars", "output"]
KIND = pa.struct(list(zip(FIELDS, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)))


def restore(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from.

    Markers must not be able to overlap each other, as ``<P>`` and ``<S>`` cannot.
    """
    pieces = F.split(output, "|".join(re.escape(m) for m in markers), -1)  # the first one is empty
    first, second, middle = (F.get(pieces, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == PSM, F.concat(first, middle, second)).when(form == SPM, F.concat(second, middle, first)).otherwise(output)
