"""Source divergence, near-duplicate vectors and infilling against plain Python.  All texts and vectors are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from renewbook.llm import infilling, source_divergence, vector_dedup


def expected_divergence(rows, least, smoothing, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = ["".join(c.lower() if c < "\x80" else c for c in w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = [s for one, s in counts if one == lang]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + smoothing) // (total + smoothing * len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in sources if o != s)
            terms = sorted((whole[t] - own[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t])
            found |= {(lang, s, "pair", o, -v, i) for i, (v, _, o) in enumerate(pairs, 1)}
            found |= {(lang, s, "term", t, -v, i) for i, (v, _, t) in enumerate(terms[:top], 1)}
    return found


@pytest.mark.parametrize("block", [4096, 3])
def test_source_divergence_equals_plain_python(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "TERMS_A_BLOCK", block)
    rng = random.Random(3)
    words = ["Éclair", "éclair", "the", "THE", "of", "don't", "x1y", "ß", "日本", "a_b", "rare"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(1, 12))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "ä", None])) for _ in range(120)]
    rows += [("the of the", "en", "a")] * 50 + [("the of the", "en", "b")] * 9 + [(None, "en", "a"), ("", "fr", "only"), ("12 34", "en", "no terms")]
    df = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("n", F.lit(1)).withColumn("term", F.lit("clash")).repartition(5)
    found = [tuple(r) for r in source_divergence.divergence_audit(df, least_documents=5, smoothing=5, top_terms=4).collect()]
    assert set(found) == expected_divergence(rows, 5, 5, 4) and len(found) == len(set(found))
    assert source_divergence.divergence_audit(df.where("false")).count() == 0


def test_shares_are_exact_beyond_64_bits(spark):
    n, total = 123_456_789_012_345, 987_654_321_098_765
    exact = 10**9 * (n + 5) // (total + 35) + 1
    assert spark.range(1).select(source_divergence.share(F.lit(n), F.lit(total), F.lit(7), 5)).first()[0] == exact
    assert source_divergence._shares(np.array([n]), np.array([total]), 7, 5).tolist() == [exact]


def expected_groups(rows, similarity):
    links = {i: set() for i in range(len(rows))}
    for i, (_, a, one) in enumerate(rows):
        for j, (_, b, other) in enumerate(rows[:i]):
            if one is not None and one == other and a and b and len(a) == len(b) and all(np.isfinite(np.array(a + b, float))) and any(a) and any(b):
                x, y = np.array(a, float), np.array(b, float)
                if x @ y / (np.linalg.norm(x) * np.linalg.norm(y)) >= similarity:
                    links[i].add(j)
                    links[j].add(i)
    found = []
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        first = min(rows[k][0] for k in reached)
        found.append((rows[i][0], len(links[i]), first, rows[i][0] == first))
    return sorted(found)


@pytest.mark.parametrize("cell", [4096, 12])
def test_near_duplicate_vectors_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", cell)  # a finer grid, and cells compared in parts
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 20))
    near = [c + rng.normal(size=20) * spread for c, spread in zip(rng.choice(centres, 150), rng.choice([0.02, 0.1, 0.15], 150), strict=True)]
    tight = centres[0] + rng.normal(size=(40, 20)) * 1e-7
    vectors = [v.tolist() for v in [*near, *tight, *rng.normal(size=(60, 20))]]
    rows = [(i * 7 % 1000, v, int(rng.integers(2))) for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[3], 1) for i in range(30)] + [(2100, [2 * x for x in vectors[3]], 1), (2101, vectors[3], None), (2102, vectors[3][:9], 1), (2103, vectors[3][:9], 1)]
    rows += [(2200, [0.0] * 20, 1), (2201, [0.0] * 20, 1), (2202, [float("nan")] * 20, 1), (2203, [float("inf")] * 20, 1), (2204, [], 1), (2205, None, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("links", F.lit(1)).withColumn("v", F.lit("clash"))
    found = sorted(tuple(r) for r in vector_dedup.near_duplicate_vectors(df, similarity=0.98).collect())
    assert found == expected_groups(rows, 0.98)
    assert sum(links for _, links, _, _ in found) > 3000
    assert vector_dedup.near_duplicate_vectors(df.where("false")).count() == 0


def test_repeated_keys_and_null_components_of_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [1.0, 0.01], 1), (3, [0.01, 1.0], 1), (4, [None, 1.0], 1), (None, [1.0, 0.0], 1)]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert Counter(tuple(r) for r in found) == Counter([(1, 1, 1, True)] * 2 + [(2, 1, 1, False), (3, 1, 1, False), (4, 0, 4, True), (None, 0, None, True)])


def test_skip_list_finds_every_rank():
    rng = random.Random(2)
    for n in (0, 1, 15, 16, 17, 256, 257, 5000):
        widths = [rng.randint(1, 90) for _ in range(n)]
        units = infilling.SkipList(widths)
        assert [units.offset(r) for r in range(n + 1)] == [sum(widths[:r]) for r in range(n + 1)] if n < 300 else units.offset(n - 3) == sum(widths[: n - 3])


def expected_infilling(key, text, percent):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted(h % (len(lines) + 1) for h in (h1, h2))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(lines), "plain", None, None, text or ""
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_infilling_and_its_way_back(spark, percent):
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "é", "😀", "\n", "\r", "<", ">", "P"], k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n\n", "no end", "a <P> in it\n" * 3, "<<S\n>\n", "x\n" * 40_000, "same\ntext\n", "same\ntext\n"]
    rows = [*enumerate(texts), (None, "no\nkey\n"), (5, texts[5])]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("clash"))
    made = df.select("doc_id", "text", infilling.fill_in_middle(F.col("text"), F.col("doc_id"), percent=percent).alias("f"))
    found = made.select("doc_id", "text", "f.*", infilling.restore(F.col("f.output"), F.col("f.form")).alias("back")).collect()
    assert len(found) == len(rows) and all(r["back"] == (r["text"] or "") for r in found)
    assert all(tuple(r)[2:7] == expected_infilling(r["doc_id"], r["text"], percent) for r in found)
    assert df.where("false").select(infilling.fill_in_middle(F.col("text"), F.col("doc_id"))).count() == 0
