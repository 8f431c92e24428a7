"""Language identification by unigram pieces, summed over all segmentations.

Every language has its own probability for each piece of a fixed public
vocabulary.  A word's likelihood in a language is the sum, over every way to
cut the word into pieces, of the product of the pieces' probabilities; a
forward pass over the word's positions computes it without listing the cuts.
A text is scored by its words' log-likelihoods.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewbook.llm.arrays import KeyIndex, run_hashes, runs, text_slices

UNDETERMINED = "und"
WORD_START = "▁"
LONGEST_PIECE = 6
# Characters that are scored in one step: many short words, or a few long ones.
BATCH_CHARACTERS = 256_000
UNKNOWN_CHARACTER = 1e-7
CACHED_WORDS = 200_000
_STEP = 0x9E3779B97F4A7C15
# Characters beyond ASCII that are no letters; ASCII is told apart byte by byte.
_NO_LETTER = re.compile(r"[^\w\x00-\x7f]+")
_PLAIN = re.compile(r"[A-Za-z]")
_IS_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(128)] + [True] * 128)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    pieces: tuple[str, ...]
    probabilities: np.ndarray  # pieces x languages


def read_pieces(model_file: str) -> list[str]:
    """Letter pieces of a SentencePiece vocabulary, lower-cased, up to six characters."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= LONGEST_PIECE and p != WORD_START and p.removeprefix(WORD_START).isalpha())


def _by_length(words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words with their start mark as character codes, grouped by length, and each row's word."""
    alike: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        alike.setdefault(len(word) + 1, []).append(i)
    for length, owner in alike.items():
        rows = max(1, BATCH_CHARACTERS // length)
        for at in range(0, len(owner), rows):
            some = owner[at : at + rows]
            text = "".join(WORD_START + words[i] for i in some)
            yield np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length), np.array(some)


def _hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * _STEP + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
    return value


def _lattice(index: KeyIndex, codes: np.ndarray) -> list[np.ndarray]:
    """For each piece length from one, the vocabulary piece at every start (0: none, else its number plus 1)."""
    codes = codes.T.astype(np.uint64)  # positions x words
    rolling, found = np.zeros_like(codes), []
    for size in range(1, min(LONGEST_PIECE, len(codes)) + 1):
        rolling = rolling[: len(codes) - size + 1] * np.uint64(_STEP) + codes[size - 1 :] + np.uint64(1)
        found.append(index.find(rolling) + 1)
    return found


def _forward(found: list[np.ndarray], probabilities: np.ndarray) -> Iterator[list[np.ndarray]]:
    """The forward pass over all segmentations, as ratios that no word is too long for.

    At the end of each character, gives how likely the prefixes one, two and more
    characters shorter are in relation to the prefix up to here: words x languages each.
    Row 0 of ``probabilities`` stands for "no such piece".
    """
    length, n = found[0].shape
    same = np.ones((n, probabilities.shape[1]))
    shorter = [same]  # in relation to the prefix before this character
    for end in range(1, length + 1):
        now = same * UNKNOWN_CHARACTER
        for size, before in enumerate(shorter, 1):
            now += before * probabilities[found[size - 1][end - size]]
        ratios = [before / now for before in shorter]
        yield ratios
        shorter = [same, *ratios[: len(found) - 1]]


def _with_none(probabilities: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros((1, probabilities.shape[1])), probabilities])


def fit_language_model(word_counts: dict[str, dict[str, int]], pieces: Sequence[str], rounds: int = 4) -> LanguageModel:
    """Piece probabilities per language by expectation maximisation.

    ``word_counts`` maps each language to its words and their counts.  Each
    round counts every piece by the share of segmentation weight that passes
    through it, then normalises.  A thousandth of the mass is spread over all
    pieces, so no language rules a word out.
    """
    languages = tuple(sorted(word_counts))
    index = KeyIndex(np.array([_hash(p) for p in pieces], np.uint64))
    learned = np.full((len(pieces), len(languages)), 1.0 / max(1, len(pieces)))
    for column, language in enumerate(languages):
        words = sorted(word_counts[language])
        weights = np.array([word_counts[language][w] for w in words], float)
        groups = [(_lattice(index, codes), weights[owner]) for codes, owner in _by_length(words)]
        for _ in range(rounds if groups else 0):
            p = _with_none(learned[:, [column]])
            counts = np.zeros(len(p))
            for found, weight in groups:
                steps = list(_forward(found, p))
                # Share of the segmentation weight that has a cut at each position.
                cut = np.zeros((len(steps) + 1, len(weight)))
                cut[-1] = 1.0
                for end in range(len(steps), 0, -1):
                    for size, ratio in enumerate(steps[end - 1], 1):
                        ids = found[size - 1][end - size]
                        through = cut[end] * p[ids, 0] * ratio[:, 0]
                        counts += np.bincount(ids, weight * through, len(p))
                        cut[end - size] += through
                    cut[end - 1] += cut[end] * UNKNOWN_CHARACTER * steps[end - 1][0][:, 0]
            learned[:, column] = 0.999 * counts[1:] / max(counts[1:].sum(), 1e-300) + 0.001 / len(pieces)
    return LanguageModel(languages, tuple(pieces), learned)


class LanguageScorer:
    """Scores texts with a model; remembers the words it has met."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.index = KeyIndex(np.array([_hash(p) for p in model.pieces], np.uint64))
        self.probabilities = _with_none(model.probabilities)
        self.known: dict[int, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def word_scores(self, words: Sequence[str]) -> np.ndarray:
        """Log-likelihood of each word in each language."""
        scores = np.zeros((len(words), len(self.model.languages)))
        for codes, owner in _by_length(words):
            for shorter, *_ in _forward(_lattice(self.index, codes), self.probabilities):
                scores[owner] -= np.log(shorter)
        return scores

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Most likely language of each text, and its posterior probability."""
        lowered = [_NO_LETTER.sub(" ", t.lower()).encode("utf-8", "replace") if t else b"" for t in texts]
        data = np.frombuffer(b" ".join(lowered), np.uint8)
        starts, ends = runs(_IS_LETTER[data])
        first = np.cumsum([0, *(len(t) + 1 for t in lowered)])
        hashes, where, word = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.known, self.scores = {}, self.scores[:0]
        keys = hashes.tolist()
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if new:
            at = where[new]
            added = self.word_scores([bytes(data[s:e]).decode() for s, e in zip(starts[at], ends[at], strict=True)])
            self.known.update(zip([keys[i] for i in new], range(len(self.scores), len(self.scores) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, added])
        row = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        bounds = np.searchsorted(starts, first)
        languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if a < b and self.model.languages and (_PLAIN.search(texts[i]) or any(map(str.isalpha, texts[i]))):
                total = self.scores[row[word[a:b]]].sum(0)
                best = int(total.argmax())
                languages[i], scores[i] = self.model.languages[best], 1.0 / np.exp(total - total[best]).sum()
        return languages, scores


def train_language_model(
    labelled: DataFrame, pieces: Sequence[str], text: str = "text", lang: str = "lang", documents_per_language: int = 400
) -> LanguageModel:
    """Fit the model on about ``documents_per_language`` labelled rows of each language.

    Rows are taken by a hash of the text, evenly over the whole table, so the
    sample and its word counts stay bounded at any table size.  Each language has
    at least the text of its smallest hash.  Rows without text or language teach nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sizes = {r["lang"]: r for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).collect()}
    if not sizes:
        return LanguageModel((), tuple(pieces), np.zeros((len(pieces), 0)))
    limit = F.lit(0.0)
    for language, size in sizes.items():
        limit = F.when(F.col("lang") == language, F.lit(max(1e6 * min(1.0, documents_per_language / size["n"]), size["first"] + 1.0))).otherwise(limit)
    chosen = rows.where(place < limit)
    counted = (
        chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    words: dict[str, dict[str, int]] = {language: {} for language in sizes}
    for row in counted.toLocalIterator():
        words[row["lang"]][row["word"]] = row["n"]
    return fit_language_model(words, pieces)


def predict_language(model: LanguageModel, text: Column, df: DataFrame) -> Column:
    """Struct column ``(lang_pred string, score double)`` for every whole text.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = LanguageScorer(shared.value)
        for batch in batches:
            languages: list[str] = []
            scores: list[np.ndarray] = []
            for some in text_slices(batch):
                names, values = scorer.predict(some.to_pylist())
                languages += names
                scores.append(values)
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())], ["lang_pred", "score"]
            )

    return F.arrow_udf(score, "lang_pred string, score double")(text)
