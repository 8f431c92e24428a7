"""Byte-pair encoding and decoding of whole texts, exact to a tokenizer file.

The corpus's frequent words are compiled, with their token ids as output, into
a minimal acyclic automaton: words share beginnings and endings, and the
numbers along a word's path add up to its entry in the list of id sequences.
Tasks memory-map it and look up all words of a slice at once.  Words that it
lacks are merged pair by pair, also many at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewbook.llm.arrays import KeyIndex, run_hashes, text_slices
from renewbook.session import staged

WORD_END = "</w>"
LEXICON_WORDS = 32_768
CACHED_WORDS = 200_000
_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_CONTRACTED = re.compile("'(?:s|t|re|ve|m|ll|d)")


def byte_characters() -> list[str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """What encoding needs of a tokenizer file with word ends, no unknown token and no decoder."""

    tokens: list[str]
    first: np.ndarray  # id of each byte inside a word
    last: np.ndarray  # id of each byte at a word's end
    pairs: np.ndarray  # left id * 2**32 + right id, in merge order
    merged: np.ndarray
    special: dict[str, int]


def read_vocabulary(file: str) -> Vocabulary:
    with open(file, encoding="utf-8") as f:
        content = json.load(f)
    ids, special = content["model"]["vocab"], {t["content"]: t["id"] for t in content["added_tokens"]}
    tokens = [""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in [*ids.items(), *special.items()]:
        tokens[i] = token
    characters = byte_characters()
    merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
    return Vocabulary(
        tokens,
        np.array([ids[c] for c in characters], np.int64),
        np.array([ids[c + WORD_END] for c in characters], np.int64),
        np.array([(ids[a] << 32) + ids[b] for a, b in merges], np.uint64),
        np.array([ids[a + b] for a, b in merges], np.int64),
        special,
    )


def merge_words(vocabulary: Vocabulary, index: KeyIndex, words: Sequence[str]) -> list[np.ndarray]:
    """Token ids of each word, by repeatedly merging its earliest-learned pair, leftmost first."""
    encoded = [w.encode("utf-8", "surrogatepass") for w in words]
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(encoded):
        by_length.setdefault(len(word), []).append(i)
    for length, group in by_length.items():
        step = max(1, 400_000 // max(1, length))
        for at in range(0, len(group), step):
            rows = np.array(group[at : at + step])
            data = np.frombuffer(b"".join(encoded[i] for i in rows), np.uint8).reshape(len(rows), length)
            ids = np.concatenate([vocabulary.first[data[:, :-1]], vocabulary.last[data[:, -1:]]], 1)
            while len(rows):
                rank = index.find((ids[:, :-1].astype(np.uint64) << np.uint64(32)) + ids[:, 1:].astype(np.uint64)).astype(np.int64)
                rank[rank < 0] = len(vocabulary.merged)
                best = rank.min(1, initial=len(vocabulary.merged))
                open_ = best < len(vocabulary.merged)
                for i, own in zip(rows[~open_], ids[~open_], strict=True):
                    found[i] = own[own >= 0]
                rows, ids, rank, best = rows[open_], ids[open_], rank[open_], best[open_]
                if not len(rows):
                    break
                if ids.shape[1] > 64:  # long words one by one: all places of the pair at once
                    for i, own in zip(rows, ids, strict=True):
                        found[i] = _merge_long(vocabulary, index, own)
                    break
                place = rank.argmin(1)
                ids[np.arange(len(rows)), place] = vocabulary.merged[best]
                columns = np.arange(ids.shape[1] - 1)
                ids = np.take_along_axis(ids, columns + (columns > place[:, None]), 1)
    return found


def _merge_long(vocabulary: Vocabulary, index: KeyIndex, ids: np.ndarray) -> np.ndarray:
    """As above for one long word.  A merged token's own pairs are always learned later, so one pair's places go together."""
    while len(ids) > 1:
        rank = index.find((ids[:-1].astype(np.uint64) << np.uint64(32)) + ids[1:].astype(np.uint64)).astype(np.int64)
        rank[rank < 0] = len(vocabulary.merged)
        best = rank.min()
        if best == len(vocabulary.merged):
            break
        places = np.flatnonzero(rank == best)
        # Of places that overlap, every second one from the left.
        new_run = np.r_[True, np.diff(places) > 1]
        places = places[(np.arange(len(places)) - np.flatnonzero(new_run)[np.cumsum(new_run) - 1]) % 2 == 0]
        ids = ids.copy()
        ids[places] = vocabulary.merged[best]
        ids = np.delete(ids, places + 1)
    return ids


def compile_lexicon(words: Sequence[str], ids: Sequence[np.ndarray]) -> bytes:
    """Minimal acyclic automaton over the words' UTF-8 bytes, with id sequences as output.

    States with the same endings are one state.  An arc carries how many words
    come before those through it, so a path adds up to its word's place in sorted
    order.
    """
    entries = sorted({w.encode(): i for w, i in zip(words, ids, strict=True) if w}.items())
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...], int]] = []  # final, arcs, words below

    def close(node: tuple[bool, list[tuple[int, int]]]) -> int:
        signature = (node[0], tuple(node[1]))
        if signature not in known:
            known[signature] = len(states)
            states.append((*signature, int(node[0]) + sum(states[s][2] for _, s in node[1])))
        return known[signature]

    path: list[list] = [[False, []]]
    previous = b""
    for word, _ in [*entries, (b"", None)]:
        shared = next((i for i, (a, b) in enumerate(zip(word, previous, strict=False)) if a != b), min(len(word), len(previous)))
        for depth in range(len(previous), shared, -1):
            state = close(path.pop())
            path[-1][1].append((previous[depth - 1], state))
        path += [[False, []] for _ in word[shared:]]
        if word:
            path[-1][0] = True
        previous = word
    root = close(path[0])
    arcs = []
    for number, (final, own, _) in enumerate(states):
        before = int(final)
        for byte, to in own:
            arcs.append((number * 256 + byte, to, before))
            before += states[to][2]
    table = np.array(sorted(arcs), np.int64).reshape(-1, 3)
    final = np.array([s[0] for s in states], np.int64)
    lengths = np.array([len(i) for _, i in entries], np.int64)
    output = np.concatenate([*(i for _, i in entries), np.zeros(0, np.int64)]).astype(np.int64)
    head = np.array([root, len(table), len(final), len(lengths), len(output)], np.int64)
    return b"".join(x.tobytes() for x in (head, table.T.copy(), final, lengths, output))


class Lexicon:
    """A compiled automaton, memory-mapped from a file that is gone once it is closed."""

    def __init__(self, compiled: bytes) -> None:
        with tempfile.TemporaryFile() as file:
            file.write(compiled)
            file.flush()
            data = np.memmap(file, np.int64, "r")
        self.root, arcs, states, words, output = map(int, data[:5])
        parts = np.split(data[5:], np.cumsum([arcs, arcs, arcs, states, words]))
        self.keys, self.targets, self.before, self.final, self.lengths, self.output = parts
        self.offsets = np.r_[0, np.cumsum(self.lengths)]

    def find(self, words: Sequence[str]) -> np.ndarray:
        """Each word's place in the lexicon, or -1; all words walk the automaton together."""
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        lengths = np.array([len(w) for w in encoded], np.int64)
        starts = np.r_[0, np.cumsum(lengths)[:-1]] if len(words) else lengths
        data = np.frombuffer(b"".join(encoded), np.uint8)
        place, state = np.zeros(len(words), np.int64), np.full(len(words), self.root)
        alive, depth = np.arange(len(words)), 0
        result = np.full(len(words), -1)
        while len(alive) and len(self.keys):
            ended = lengths[alive] == depth
            done = alive[ended]
            done = done[self.final[state[done]] == 1]
            result[done] = place[done]
            alive = alive[~ended]
            wanted = state[alive] * 256 + data[starts[alive] + depth]
            arc = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            there = self.keys[arc] == wanted
            alive, arc = alive[there], arc[there]
            place[alive] += self.before[arc]
            state[alive] = self.targets[arc]
            depth += 1
        return result

    def ids(self, place: int) -> np.ndarray:
        return np.asarray(self.output[self.offsets[place] : self.offsets[place + 1]])


def _classes() -> np.ndarray:
    """Kind of every code point: white space, letter, digit or other."""
    everything = "".join(map(chr, range(0x110000)))
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", _LETTER), (r"\p{N}+", _DIGIT), (r"\p{White_Space}+", _SPACE)):
        for found in regex.finditer(pattern, everything):
            kinds[found.start() : found.end()] = kind
    return kinds


def _gather(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a ragged table one after another, and where each begins."""
    lengths = offsets[rows + 1] - offsets[rows]
    begins = np.r_[0, np.cumsum(lengths)]
    return values[np.repeat(offsets[rows] - begins[:-1], lengths) + np.arange(begins[-1])], begins


class Codec:
    """Encodes and decodes texts; remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary, lexicon: bytes | None = None) -> None:
        self.vocabulary = vocabulary
        self.index = KeyIndex(vocabulary.pairs)
        self.lexicon = Lexicon(lexicon or compile_lexicon([], []))
        self.kinds = _classes()
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, keys: list[int], words: list[str]) -> None:
        place = self.lexicon.find(words)
        unseen = np.flatnonzero(place < 0)
        found = [self.lexicon.ids(p) if p >= 0 else None for p in place]
        for i, ids in zip(unseen, merge_words(self.vocabulary, self.index, [words[i] for i in unseen]), strict=True):
            found[i] = ids
        self.known.update(zip(keys, range(len(self.offsets) - 1, len(self.offsets) - 1 + len(keys)), strict=True))
        self.offsets = np.r_[self.offsets, self.offsets[-1] + np.cumsum([len(f) for f in found], dtype=np.int64)]
        self.ids = np.concatenate([self.ids, *found]).astype(np.uint32)

    def _words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code points of a normalised text, and where its words start and end."""
        data = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = self.kinds[data]
        change = np.r_[True, (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)] if len(kind) else np.zeros(0, bool)
        starts = np.flatnonzero(change)
        ends = np.r_[starts[1:], len(data)].astype(np.int64)[: len(starts)]
        # An apostrophe alone before letters takes a contraction's letters with it.
        quote = np.flatnonzero((data[starts] == ord("'")) & (ends - starts == 1) & (ends < len(data)))
        for i in quote[kind[ends[quote] % max(1, len(data))] == _LETTER]:
            if found := _CONTRACTED.match(text, int(starts[i])):
                ends[i] = starts[i + 1] = found.end()
        inside = (kind[starts] != _SPACE) & (starts < ends) if len(starts) else np.zeros(0, bool)
        return data, starts[inside], ends[inside]

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Token ids of each whole text; a null text is empty."""
        texts = [t or "" for t in texts]
        if self.special and (marked := [i for i, t in enumerate(texts) if self.special.search(t)]):
            plain = self.encode(["" if i in set(marked) else t for i, t in enumerate(texts)])
            for i in marked:  # special tokens' own strings stand for them, wherever they are
                parts = self.special.split(texts[i])
                between = self.encode(parts[::2])
                tokens = [np.array([self.vocabulary.special[p]], np.uint32) for p in parts[1::2]]
                plain[i] = np.concatenate([x for pair in zip(between, [*tokens, np.zeros(0, np.uint32)], strict=True) for x in pair])
            return plain
        lowered = [t if t.isascii() else unicodedata.normalize("NFC", t).replace("Σ", "σ") for t in texts]
        lowered = [t.lower() for t in lowered]
        text = "\n".join(lowered)
        data, starts, ends = self._words(text)
        hashes, where, word = np.unique(run_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        keys = hashes.tolist()
        if new := [i for i, k in enumerate(keys) if k not in self.known]:
            at = where[new]
            self._learn([keys[i] for i in new], [text[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        rows = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[word]
        ids, begins = _gather(self.ids, self.offsets, rows)
        bounds = begins[np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in lowered)]))]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


class Decoder:
    """Turns ids back into text: tokens, special ones too, with a space between."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        encoded = [(t + " ").encode() for t in vocabulary.tokens]
        self.offsets = np.r_[0, np.cumsum([len(t) for t in encoded])]
        self.data = np.frombuffer(b"".join(encoded), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text in UTF-8."""
        return _gather(self.data, self.offsets, ids.astype(np.int64))[0][:-1].tobytes()


def frequent_words(documents: DataFrame, text: str = "text", n: int = LEXICON_WORDS) -> list[str]:
    """The words that occur most often in all texts, n at most; of words that occur equally often, all or none.

    How often that is comes from a table with a row for each count, so tasks send
    no other words to the driver.
    """
    words = documents.select(F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"))
    counted = staged(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "word_counts")
    down_to = F.sum("words").over(Window.orderBy(F.desc("n")))
    counts = counted.groupBy("n").agg(F.count(F.lit(1)).alias("words")).withColumn("down_to", down_to)
    least = counts.where(F.col("down_to") <= n).agg(F.min("n")).first()[0]
    return [] if least is None else sorted(r["word"] for r in counted.where(F.col("n") >= least).select("word").collect())


def own_words(vocabulary: Vocabulary) -> list[str]:
    """The words of letters that are a token of the vocabulary: what it was made for is frequent in most texts."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    words = (bytes(byte_of[c] for c in t.removesuffix(WORD_END)) for t in vocabulary.tokens if t.endswith(WORD_END) and t not in vocabulary.special)
    return [w for w in (word.decode("utf-8", "ignore") for word in words) if w.isalpha()]


def id_bytes(vocabulary: Vocabulary) -> int:
    """Bytes of an id at fixed width: 2 where the vocabulary allows it, else 4."""
    return 2 if len(vocabulary.tokens) <= 1 << 16 else 4


def encode_fixed_width(text: Column, vocabulary: Vocabulary, lexicon: bytes, df: DataFrame, end: int) -> Column:
    """Token ids of every whole text as little-endian integers of fixed width, with the id ``end`` after the last; null is empty."""
    shared, width = df.sparkSession.sparkContext.broadcast((vocabulary, lexicon)), f"<u{id_bytes(vocabulary)}"

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(*shared.value)
        for batch in batches:
            found = [np.r_[ids, end].astype(width).tobytes() for some in text_slices(batch) for ids in codec.encode(some.to_pylist())]
            yield pa.array(found, pa.binary())

    return F.arrow_udf(encode, "binary")(text)


def build_lexicon(vocabulary: Vocabulary, words: Sequence[str]) -> bytes:
    return compile_lexicon(words, merge_words(vocabulary, KeyIndex(vocabulary.pairs), words))


def encode_and_decode(text: Column, vocabulary: Vocabulary, lexicon: bytes, df: DataFrame, with_ids: bool = False) -> Column:
    """Struct of ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, if wanted, the ``ids`` of every whole text.

    Ids are hashed as little-endian unsigned 32-bit integers, the decoded text in UTF-8.
    """
    shared = df.sparkSession.sparkContext.broadcast((vocabulary, lexicon))
    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, lexicon = shared.value
        codec, decoder = Codec(vocabulary, lexicon), Decoder(vocabulary)
        for batch in batches:
            counts, names, decoded, kept = [], [], [], []
            for some in text_slices(batch):
                for ids in codec.encode(some.to_pylist()):
                    counts.append(len(ids))
                    names.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                    decoded.append(hashlib.sha256(decoder.decode(ids)).hexdigest())
                    if with_ids:
                        kept.append(ids.astype(np.int32))
            columns = [pa.array(counts, pa.int64()), pa.array(names, pa.string()), pa.array(decoded, pa.string())]
            if with_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256", "ids"][: len(columns)])

    return F.arrow_udf(encode, fields)(text)
