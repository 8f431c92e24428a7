"""Toxicity severity by cumulative-link ordinal regression.

Severity grades are ordered: 0 is clean, higher is worse.  One weight per word
is shared by all grades, and ordered thresholds cut the weighted sum into
grades: P(grade > k) = sigmoid(weights . words - threshold k).  The output is
the expected severity, the sum of those probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewbook.llm.arrays import text_slices

_WORD = re.compile(r"[^\W\d_]+")
# Word beginnings of these lengths are features too, so forms of a stem share a weight.
STEMS = (4, 6)
# A text is called toxic from this expected severity on.
TOXIC_SEVERITY = 0.5


def features(text: str) -> set[str]:
    """What the model sees of a text: distinct lower-case words, their stems (``idio*``), and stems met again (``idio**``)."""
    words = Counter(_WORD.findall(text.lower()))
    stems: Counter[str] = Counter()
    for size in STEMS:
        for word, n in words.items():
            if len(word) >= size:
                stems[word[:size] + "*"] += n
    return words.keys() | stems.keys() | {s + "*" for s, n in stems.items() if n > 1}


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]  # ascending; one fewer than there are grades

    def expected_severity(self, text: str | None) -> float:
        """Sum over grades k of P(severity > k): 0 for a text without words."""
        found = features(text).intersection(self.weights) if text else ()
        score = sum(self.weights[w] for w in sorted(found))
        return float(sum(1.0 / (1.0 + np.exp(np.clip(t - score, -500, 500))) for t in self.thresholds)) if text else 0.0


def grade_by_density(texts: Sequence[str], toxic: Sequence[int]) -> list[int]:
    """Grades 0 to 2 from yes/no labels: clean, toxic, densely toxic.

    Stems at least ten times as common in toxic texts as in clean ones mark a
    text; a toxic text with more marked words than the median toxic text that
    has any gets grade 2.
    """

    def stems(text: str) -> Iterator[str]:
        return (w[: STEMS[0]] for w in _WORD.findall(text.lower()))

    bad, good = Counter(), Counter()
    for text, label in zip(texts, toxic, strict=True):
        (bad if label else good).update(set(stems(text)))
    n_bad, n_good = max(1, sum(map(bool, toxic))), max(1, len(toxic) - sum(map(bool, toxic)))
    marked = {w for w, n in bad.items() if n >= 5 and n / n_bad > 10 * (good[w] + 1) / n_good}
    hits = [sum(w in marked for w in stems(t)) if label else 0 for t, label in zip(texts, toxic, strict=True)]
    middle = np.median([h for h, label in zip(hits, toxic, strict=True) if label and h] or [0])
    return [int(bool(label)) + int(bool(label) and h > middle) for h, label in zip(hits, toxic, strict=True)]


def fit_severity_model(
    texts: Sequence[str], grades: Sequence[int], least_documents: int = 5, penalty: float = 7e-4, rounds: int = 250
) -> SeverityModel:
    """Proximal gradient descent on the ordinal likelihood with an L1 penalty.

    The penalty keeps the weights sparse: words that do not help are dropped,
    so a long clean text does not add up many tiny weights.  Without rows of at
    least two grades the model calls everything clean.
    """
    n_grades = max(grades, default=0) + 1
    if n_grades < 2 or min(grades) == max(grades):
        return SeverityModel({}, ())
    # Most features occur once.  Counting by a short hash first keeps them out of memory.
    seen = np.zeros(1 << 22, np.int32)
    for text in texts:
        np.add.at(seen, [zlib.crc32(f.encode()) & len(seen) - 1 for f in features(text)], 1)
    column: dict[str, int] = {}
    held = []
    for text in texts:
        own = [f for f in sorted(features(text)) if seen[zlib.crc32(f.encode()) & len(seen) - 1] >= least_documents]
        held.append(np.array([column.setdefault(f, len(column)) for f in own], np.int32))
    vocabulary = list(column)
    row = np.repeat(np.arange(len(held), dtype=np.int32), [len(h) for h in held])
    col = np.concatenate(held)
    # A hash may be shared: features of too few documents go now.
    enough = np.bincount(col, minlength=len(vocabulary))[col] >= least_documents
    row, col = row[enough], col[enough]
    y, n = np.asarray(grades), len(texts)
    above = y[:, None] > np.arange(n_grades - 1)  # documents x thresholds
    base = np.clip(above.mean(0), 1 / (2 * n), 1 - 1 / (2 * n))
    theta = np.log((1 - base) / base)
    weights, momentum, previous = np.zeros(len(vocabulary)), np.zeros(len(vocabulary)), 1.0
    # A step per word by how common it is: rare telling words move as fast as common ones.
    share = np.bincount(col, minlength=len(vocabulary)) / n
    step = 1.0 / (0.25 * (n_grades - 1) * (share * 12 + 1e-3))
    best = np.inf
    for _ in range(rounds):
        score = np.bincount(row, momentum[col], n)
        p = 1.0 / (1.0 + np.exp(np.clip(theta - score[:, None], -50, 50)))  # P(grade > k)
        upper = np.c_[np.ones(n), p]  # P(grade >= k)
        lower = np.c_[p, np.zeros(n)]  # P(grade > k)
        own = np.maximum(upper[np.arange(n), y] - lower[np.arange(n), y], 1e-12)
        loss = -np.log(own).mean() + penalty * np.abs(momentum).sum()
        if loss > best + 1e-9:  # overshot: go on from the last weights, in smaller steps
            momentum, previous, step, best = weights.copy(), 1.0, step / 2, np.inf
            continue
        best = loss
        slope_up = np.where(y > 0, upper[np.arange(n), y] * (1 - upper[np.arange(n), y]), 0.0)
        slope_down = np.where(y < n_grades - 1, lower[np.arange(n), y] * (1 - lower[np.arange(n), y]), 0.0)
        by_score = (slope_down - slope_up) / own  # of the negative log-likelihood
        gradient = np.bincount(col, by_score[row], len(vocabulary)) / n
        moved = momentum - step * gradient
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0.0)
        following = (1 + np.sqrt(1 + 4 * previous**2)) / 2
        momentum = new + (previous - 1) / following * (new - weights)
        weights, previous = new, following
        by_theta = np.array([np.sum(np.where(y == k + 1, slope_up / own, 0.0)) - np.sum(np.where(y == k, slope_down / own, 0.0)) for k in range(n_grades - 1)])
        theta = np.maximum.accumulate(theta - 2.0 * by_theta / n)
    kept = np.flatnonzero(weights)
    return SeverityModel({vocabulary[i]: float(weights[i]) for i in kept}, tuple(float(t) for t in theta))


def train_severity_model(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", labelled_rows: int = 4000
) -> SeverityModel:
    """Fit on about ``labelled_rows`` labelled documents, taken evenly by a hash of their key.

    Rows without key, label or text teach nothing; a key labelled twice counts as
    toxic if any of its labels says so.
    """
    known = labels.select(F.col(key).alias("key"), F.col(toxic).alias("toxic")).where("key is not null and toxic is not null")
    n = known.count()
    taken = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < 1_000_000 * min(1.0, labelled_rows / max(1, n)))
    taken = taken.groupBy("key").agg(F.max("toxic").alias("toxic"))
    # About labelled_rows keys of two numbers each: small by the bound above.
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(taken), "key")
    texts, toxic_flags = [], []
    for r in rows.select("text", "toxic").toLocalIterator():
        texts.append(r["text"])
        toxic_flags.append(int(r["toxic"] > 0))
    return fit_severity_model(texts, grade_by_density(texts, toxic_flags))


def expected_severity(model: SeverityModel, text: Column, df: DataFrame) -> Column:
    """Expected severity of every whole text, from 0 to the highest grade; 0 for null or empty text."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            found = [model.expected_severity(t) for some in text_slices(batch) for t in some.to_pylist()]
            yield pa.array(found, pa.float64())

    return F.arrow_udf(score, "double")(text)
