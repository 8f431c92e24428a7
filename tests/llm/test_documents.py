"""The text operators against plain Python, on small rows that hold odd cases."""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from renewbook.llm import bpe_codec, jobs, language_id, license_scan, minhash_dedup, mixing, spot_signatures, token_shards, toxicity

SCHEMA = "doc_id long, text string, source string, size string, component_id string"
WORDS = [f"w{i}" for i in range(60)]


def rows(texts, source="s"):
    """Documents with two extra columns whose names the operators also use."""
    return [(i, t, source, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies of one another, repeats, and odd ones."""
    rng = random.Random(3)
    found = [None, "", " \t\n", "one", "One", "ONE two", "ß Σας\u00a0x", "a b a b a b", "the the of the", "z" * 5000]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.randint(5, 120))]
        found.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            found.append(" ".join(copy))
    return found + found[10:14]


def split_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(spark, texts, words):
    sets = []
    for text in texts:
        own = split_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[i : i + words]) for i in range(len(own) - words + 1)} or ({tuple(own)} if own else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows(texts), SCHEMA), words=words).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_near_duplicates_of_null_keys_and_no_rows(spark):
    data = [(None, "a b c", "s", "", ""), (1, "a b c", "s", "", ""), (1, "a b c", "s", "", "")]
    found = minhash_dedup.near_duplicates(spark.createDataFrame(data, SCHEMA), words=2).collect()
    assert Counter((r["doc_id"], r["kept"]) for r in found)[(1, True)] == 1 and len(found) == 2
    assert minhash_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_around_the_sketch_size_are_linked(spark):
    texts = []
    for pair, (small, large) in enumerate([(62, 77), (63, 78), (64, 80)] * 10):
        own = [f"p{pair}w{i}" for i in range(large)]
        texts += [" ".join(own[:small]), " ".join(own)]
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows(texts), SCHEMA), words=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_documents_without_an_id_are_told_apart(spark):
    data = [(None, "a b c", "s", "", ""), (None, "d e f", "s", "", ""), (None, "d e f", "s", "", ""), (None, "g h i", "s", "", ""), (1, "a b c", "s", "", "")]
    found = corpus_pipeline.remove_near_duplicates(spark, spark.createDataFrame(data, SCHEMA), "")
    assert found.columns == ["doc_id", "text", "source", "size", "component_id"]
    assert sorted((r["text"], r["doc_id"]) for r in found.collect()) == [("a b c", 1), ("d e f", None), ("g h i", None)]


def test_star_blocks_find_the_same_links(spark, texts, monkeypatch):
    df = spark.createDataFrame(rows(texts), SCHEMA)
    whole = minhash_dedup.near_duplicates(df, words=2).collect()
    monkeypatch.setattr(minhash_dedup, "BLOCK_HASHES", 100)
    assert sorted(minhash_dedup.near_duplicates(df, words=2).collect()) == sorted(whole)


def test_compared_members_grow_with_a_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_HASHES", 640)
    own_links, read = minhash_dedup._star_links, {}
    for size in (100, 200):
        counted = spark.sparkContext.accumulator(0)

        def count(members, *others, counted=counted):
            counted.add(len(members))
            return own_links(members, *others)

        monkeypatch.setattr(minhash_dedup, "_star_links", count)
        common = " ".join(f"w{k}" for k in range(200))
        copies = spark.createDataFrame(rows([f"{common} x{i}" for i in range(size)]), SCHEMA).select("doc_id", "text")
        members = copies.select(F.col("doc_id").alias("id"), F.lit(64).alias("n"), minhash_dedup._sketches(F.col("text"), 1)["sketch"].alias("hashes"))
        stars = members.select(F.lit(0).cast("long").alias("centre"), "id", "n")
        links = minhash_dedup._compare(stars, members, F.col("hashes"), F.lit(201), 0.8, True).collect()
        assert {r["b"] for r in links} == set(range(1, size))
        read[size] = counted.value
    assert read[200] <= 2.2 * read[100]


def test_mixing_meets_targets(spark, texts):
    data = [(i, t, s, "", "") for s, part in (("b", texts), ("a", texts[:30]), (None, texts[20:])) for i, t in enumerate(part)]
    found = mixing.mix_sources(spark.createDataFrame(data, SCHEMA)).select("document.*", "source_size", "target", "copies", F.col("document.text")).toDF(
        "doc_id", "text", "source", "old_size", "component_id", "source_size", "target", "copies", "again"
    ).collect()
    assert len(found) == len(data) and {r["old_size"] for r in found} == {""}
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r["source"]] += len(split_words(r["text"]))
        taken[r["source"]] += r["copies"] * len(split_words(r["text"]))
        assert 0 <= r["copies"] <= 2
    targets = {r["source"]: r["target"] for r in found}
    assert {r["source"]: r["source_size"] for r in found} == dict(sizes)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in sizes)
    assert all(abs(taken[s] - targets[s]) <= 260 for s in sizes)  # repeated texts share a key, so two of them may go together
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_source_mix_prefers_good_documents(spark, scratch):
    spark.createDataFrame([(i, "some words here", "s") for i in range(400)], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    found = jobs.source_mix(spark, scratch).collect()
    assert all(r["size"] == 3 and r["taken"] == 3 * r["copies"] for r in found)
    again = Counter(r["doc_id"] % 2 for r in found if r["copies"] == 2)
    assert again[0] + again[1] == 200 and again[1] > 2 * again[0]


@pytest.mark.parametrize("quality", [0.01, 0.25, 1.0, 50.0])
def test_no_range_of_sampling_keys_is_crowded(spark, quality):
    keys = spark.range(200_000).select(F.floor(mixing.sampling_key(F.col("id"), F.lit(quality), 1) * mixing.KEY_RANGES).alias("range"))
    assert keys.groupBy("range").count().agg(F.max("count")).first()[0] < 200


def test_sampling_keys_keep_the_order_of_exponential_keys(spark):
    import math

    quality = F.when(F.col("id") % 2 == 0, 0.25).otherwise(1.0)
    u = (F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    found = spark.range(2000).select("id", u.alias("u"), mixing.sampling_key(F.col("id"), quality, 1).alias("key")).orderBy("key").collect()
    waits = [-math.log(r["u"]) / (1.0 if r["id"] % 2 else 0.25) for r in found]
    assert waits == sorted(waits)


def test_frequent_words_are_the_commonest(spark):
    df = spark.createDataFrame([("a a a b b b c c d d e",), (None,), ("A f",)], "text string")
    assert [bpe_codec.frequent_words(df, n=n) for n in (9, 4, 3, 2, 0)] == [["a", "b", "c", "d"], ["a", "b", "c", "d"], ["a", "b"], ["a", "b"], []]
    assert bpe_codec.frequent_words(df.where("false")) == []


def test_word_count(spark, texts):
    found = spark.createDataFrame(rows(texts + [" a  b ", "\n"]), SCHEMA).select("text", mixing.word_count(F.col("text")).alias("n")).collect()
    assert all(r["n"] == len(split_words(r["text"])) for r in found)


def test_codec_equals_the_tokenizer(spark, texts):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = tokenizers.Tokenizer.from_file(file)
    rng = random.Random(5)
    letters = "abc'sStmredlv 0129 ²½\n\t\x1c\x85\u3000ΣςİéñŃ中🙂ß!?-_<|>"
    odd = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(300)] + ["a<|endoftext|>B's 'super", "don't", "ab" * 300]
    df = spark.createDataFrame(rows(texts + odd), SCHEMA)
    vocabulary = bpe_codec.read_vocabulary(file)
    lexicon = bpe_codec.build_lexicon(vocabulary, bpe_codec.frequent_words(df, n=50))
    for r in df.select("text", bpe_codec.encode_and_decode(F.col("text"), vocabulary, lexicon, df, with_ids=True).alias("t")).collect():
        ids = expected.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["t"]["ids"] == ids, r["text"]
        assert r["t"]["decoded_sha256"] == hashlib.sha256(expected.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_lexicon_finds_exactly_its_words():
    words = ["a", "ab", "abc", "xbc", "être", "bc"]
    import numpy as np

    lexicon = bpe_codec.Lexicon(bpe_codec.compile_lexicon(words, [np.array([i, i + 1]) for i in range(len(words))]))
    places = lexicon.find([*words, "", "abcd", "b", "êtr"])
    assert [lexicon.ids(p).tolist() for p in places[: len(words)]] == [[i, i + 1] for i in range(len(words))]
    assert set(places[len(words) :]) == {-1}


def test_forward_pass_sums_all_segmentations():
    pieces = ["▁a", "b", "ab", "▁ab", "▁"]
    model = language_id.LanguageModel(("x",), tuple(pieces), __import__("numpy").array([[0.3], [0.2], [0.1], [0.25], [0.15]]))
    tiny = language_id.UNKNOWN_CHARACTER

    def likelihood(text):
        if not text:
            return 1.0
        known = sum(p * likelihood(text[len(piece) :]) for piece, p in zip(pieces, (0.3, 0.2, 0.1, 0.25, 0.15), strict=True) if text.startswith(piece))
        return known + tiny * likelihood(text[1:])

    for word in ("ab", "abab", "b", "zb"):
        assert language_id.LanguageScorer(model).word_scores([word])[0, 0] == pytest.approx(__import__("math").log(likelihood("▁" + word)))


def test_long_words_are_scored_as_a_whole():
    from fractions import Fraction
    from math import log2

    import numpy as np

    pieces = {"a": 0.01, "b": 0.002, "ab": 0.004, "bab": 0.001, "▁": 0.1}
    model = language_id.LanguageModel(("x",), tuple(pieces), np.array([[p] for p in pieces.values()]))
    for word in ("ab" * 50, "b" * 33, "abz" * 400):
        whole, likelihood = "▁" + word, [Fraction(1)]
        for end in range(1, len(whole) + 1):
            known = sum(Fraction(p) * likelihood[end - len(q)] for q, p in pieces.items() if len(q) <= end and whole[:end].endswith(q))
            likelihood.append(known + Fraction(language_id.UNKNOWN_CHARACTER) * likelihood[end - 1])
        top, bottom = likelihood[-1].numerator, likelihood[-1].denominator
        expected = (log2(top) - log2(bottom)) * np.log(2)
        assert language_id.LanguageScorer(model).word_scores([word, "ab"])[0, 0] == pytest.approx(expected)


def test_long_words_teach_pieces():
    model = language_id.fit_language_model({"x": {"ab" * 200: 3}, "y": {"c": 1}}, ["ab", "c", "▁"])
    assert model.probabilities[:, 0] == pytest.approx([0.999 * 200 / 201, 0, 0.999 / 201], abs=1e-3)


def test_a_language_of_one_repeated_text_is_learned(spark):
    df = spark.createDataFrame([("ein haus", "de")] * 3000 + [("the house", "en")] * 3000, "text string, lang string")
    model = language_id.train_language_model(df, ["ein", "the", "haus", "house", "▁"], documents_per_language=1)
    assert language_id.LanguageScorer(model).predict(["haus", "the"])[0] == ["de", "en"]


def test_languages_are_told_apart(spark):
    made = {"en": "the house and that other thing with words", "de": "das haus und ein anderes ding mit wörtern"}
    rng = random.Random(1)
    data = [(i, " ".join(rng.choices(made[lang].split(), k=12)), lang, "", "") for i in range(60) for lang in made]
    df = spark.createDataFrame(data, SCHEMA)
    model = language_id.train_language_model(df, sorted(set("▁abcdefghijklmnopqrstuvwxyzäöü") | {"th", "▁th", "ei", "sch"}), lang="source")
    odd = spark.createDataFrame(rows([None, "", "12 — !", "the thing", "ein haus"]), SCHEMA)
    found = odd.select("doc_id", language_id.predict_language(model, F.col("text"), odd).alias("p")).orderBy("doc_id").collect()
    assert [r["p"]["lang_pred"] for r in found] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r["p"]["score"] <= 1 for r in found)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(2)

    def text(toxic):  # made-up insults
        return " ".join(rng.choices(WORDS, k=80) + rng.choices(["grumblefoot", "snarkwit"], k=4 * toxic))

    data = [(i, text(i % 4 == 0)) for i in range(400)]
    df = spark.createDataFrame(data, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400, 2)] + [(None, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.train_severity_model(df, labels)
    found = df.select("doc_id", toxicity.expected_severity(model, F.col("text"), df).alias("s")).collect()
    assert all((r["s"] >= toxicity.TOXIC_SEVERITY) == (r["doc_id"] % 4 == 0) for r in found)
    assert list(model.thresholds) == sorted(model.thresholds)
    nothing = toxicity.train_severity_model(df, labels.where("false"))
    assert nothing.expected_severity("grumblefoot") == 0 == model.expected_severity(None)


def test_licenses(spark):
    mit = license_scan.KNOWN_TEXTS["MIT"][0]
    data = rows(["Copyright 2020 A. Author\n\n" + mit.upper(), "Text.\nlicensed under the apache LICENCE version 2\nMore.", "Text only", None, ""])
    found = {r["doc_id"]: (r["whole_text"], r["notices"]) for r in license_scan.scan_licenses(spark.createDataFrame(data, SCHEMA)).collect()}
    assert found == {0: ("MIT", ["MIT"]), 1: (None, ["Apache-2.0"]), 2: (None, []), 3: (None, []), 4: (None, [])}


def test_licenses_beside_their_copyright_notice_and_without_a_key(spark):
    mit = license_scan.KNOWN_TEXTS["MIT"][0]
    texts = [f"Copyright (c) 2020 A. Author {mit}", "© 2021 B. Writer, licensed under the ISC License", "Copyright 2020 C. Maker. All rights reserved."]
    found = license_scan.scan_licenses(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    assert {r["doc_id"]: (r["whole_text"], r["notices"]) for r in found} == {0: ("MIT", ["MIT"]), 1: ("ISC", ["ISC"]), 2: (None, [])}
    keyless = spark.createDataFrame([(None, t, "", "", "") for t in (mit, mit, "Other text", None)], SCHEMA)
    found = license_scan.scan_licenses(keyless).collect()
    assert Counter((r["doc_id"], r["whole_text"]) for r in found) == {(None, "MIT"): 1, (None, None): 2}
    assert license_scan.scan_licenses(keyless.where("false")).count() == 0


def test_license_files_in_their_usual_form(spark):
    mit = textwrap.fill(license_scan.KNOWN_TEXTS["MIT"][0], 78)
    files = dict(license_scan.license_files())
    bsd = files["BSD-3-Clause"].replace("the copyright holder nor", "Example Corp. nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")
    cases = [(f"MIT License\n\nCopyright (c) 2020 A. Author\n\n{mit}\n", "MIT"), (f"The MIT License (MIT)\n===\n{textwrap.fill(mit, 60)}", "MIT")]
    cases += [(text, name) for name, text in files.items()]
    cases += [(f"BSD 3-Clause License\n\nCopyright 2020, Example Corp.\nAll rights reserved.\n\n{bsd}", "BSD-3-Clause")]
    cases += [(files[n][: files[n].index("END OF TERMS AND CONDITIONS") + 27], n) for n in ("Apache-2.0", "GPL-2.0", "GPL-3.0")]
    for name in ("Apache-2.0", "MPL-2.0"):  # other line lengths below the heading
        heading, *parts = files[name].split("\n\n")
        cases.append(("\n\n".join([heading, *(textwrap.fill(part, 100) for part in parts)]), name))
    found = {r["doc_id"]: (r["whole_text"], r["notices"]) for r in license_scan.scan_licenses(spark.createDataFrame(rows([t for t, _ in cases]), SCHEMA)).collect()}
    assert {i: whole for i, (whole, _) in found.items()} == {i: name for i, (_, name) in enumerate(cases)}
    assert all(name in found[i][1] for i, (_, name) in enumerate(cases))
    wrapped = rows(["Some text.\n\nThis work is licensed under the GNU General Public License,\nversion 3.\n\nMore."])
    assert license_scan.scan_licenses(spark.createDataFrame(wrapped, SCHEMA)).first()["notices"] == ["GPL-3.0"]


def test_each_text_of_a_document_is_looked_up_for_licenses_once(spark):
    texts = ["One\ntwo\none line\ntwo", "A\nb\n\nc\nA", "Single line\n", "", None]
    found = spark.createDataFrame(rows(texts), SCHEMA).orderBy("doc_id").select(license_scan.texts_to_look_up(F.col("text"))).collect()
    assert [r[0] for r in found] == [[texts[0], "One", "two", "one line"], [texts[1], "A", "b", "c", "A\nb", "c\nA"], ["Single line\n"], [""], [None]]


def test_every_license_spelling_is_found_by_its_signs(spark):
    spelled = [
        "salt & pepper", "a licence", "non commercial", "a sub license", "the copyright owner", "the regents", "neither the name of it nor the names of its contributors",
        "in version 2", "in v3", "under 2 0 or", "at http example", "at https example", "and all rights reserved", "then 1 redistributions of", "or 4 neither name",
        "at 51 franklin street usa", "at 59 temple place usa", "at 675 mass ave usa", "and how to apply these terms to your programs",
        "and appendix how to apply the apache license to your work",
    ]
    found = spark.range(1).select(license_scan.canonical_texts(F.array(*map(F.lit, spelled)))).first()[0]
    assert [text for text, canonical in zip(spelled, found, strict=True) if text == canonical] == []


def test_signatures(spark, texts):
    df = spark.createDataFrame(rows(texts + ["The Cat, of sat down"]), SCHEMA)
    found = df.select("text", spot_signatures.signatures(F.col("text")).alias("s"), F.expr("xxhash64('cat', 'sat', 'down')").alias("cat"), F.expr("xxhash64('sat', 'down', cast(null as string))").alias("sat")).collect()
    assert sorted([found[-1]["cat"], found[-1]["sat"]]) == found[-1]["s"]
    assert all(bool(r["s"]) == bool(re.search(r"\w", r["text"] or "")) for r in found)
    pairs = df.limit(1).select(*[F.array(*map(F.lit, v)).cast("array<long>").alias(n) for n, v in (("a", [1, 2, 3]), ("b", [2, 3, 4]), ("c", []))])
    got = pairs.select(*[spot_signatures.likeness(F.col(x), F.col(y)) for x, y in ("aa", "ab", "ac", "cc")]).first()
    assert list(got) == [1.0, 0.5, 0.0, 1.0]


def test_signatures_reach_every_word_of_texts_without_common_words(spark):
    words = [f"item{i}" for i in range(30)]
    changed = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(30)]
    mixed = "the " + " ".join(words)
    texts = [" ".join(words), *changed, mixed + " old", mixed + " new", "drei kleine worte mehr", "drei kleine worte weniger"]
    found = spark.createDataFrame(rows(texts), SCHEMA).select(spot_signatures.fingerprint(spot_signatures.signatures(F.col("text"))).alias("f")).collect()
    assert len({r["f"] for r in found}) == len(texts)


def test_shards_hold_every_byte_in_permuted_order(spark, texts, scratch):
    import numpy as np

    slots = token_shards.training_slots(np.arange(1000), 1000, 7)
    assert sorted(slots) == list(range(1000)) and (slots != np.arange(1000)).any()
    df = spark.createDataFrame(rows(texts), SCHEMA)
    for _ in range(2):  # a second run gives the same files
        index = token_shards.write_token_shards(df, token_shards.byte_tokens(F.col("text")), f"{scratch}/shards", record_bytes=64, shard_records=20).collect()
    assert all(r["file"].startswith("file:///") for r in index)
    files = {r["file"]: open(r["file"].removeprefix("file://"), "rb").read() for r in index}
    assert all(len(v) % 64 == 0 and hashlib.sha256(v).hexdigest() == next(r["sha256"] for r in index if r["file"] == k) for k, v in files.items())
    assert all(r["shard"] == r["slot"] // 20 and r["position"] // 64 == r["slot"] % 20 for r in index)
    for i, text in enumerate(texts):
        own = sorted((r["piece"], files[r["file"]][r["position"] : r["position"] + r["n_bytes"]]) for r in index if r["doc_id"] == i)
        assert b"".join(b for _, b in own) == (text or "").encode() + b"\0"


def test_shards_need_partitions_that_stay_the_same(spark):
    import numpy as np
    import pyarrow as pa

    sizes, before = np.array([3, 0, 4]), np.array([100, 100, 100])
    batches = [tuple(pa.array(c) for c in (sizes, before, np.array([total] * 3))) for total in (14, 14)]
    assert [b.to_pylist() for b in token_shards.running_starts(iter(batches))] == [[100, 103, 103], [107, 110, 110]]
    with pytest.raises(RuntimeError, match="changed between two reads"):
        list(token_shards.running_starts(iter(batches[:1])))
    empty = spark.createDataFrame([], SCHEMA)
    folder = "/tmp/never-written"
    assert token_shards.write_token_shards(empty, token_shards.byte_tokens(F.col("text")), folder).count() == 0


def test_shards_decode_to_the_documents_token_ids(spark, texts, tmp_path):
    import numpy as np

    vocabulary = bpe_codec.read_vocabulary(jobs.tokenizer_file("word_bpe_49k.json"))
    lexicon, end = bpe_codec.build_lexicon(vocabulary, bpe_codec.own_words(vocabulary)), max(vocabulary.special.values())
    df = spark.createDataFrame(rows(texts), SCHEMA)
    # Written first, so that texts are encoded once although the shards read them twice.
    df.select("doc_id", bpe_codec.encode_fixed_width(F.col("text"), vocabulary, lexicon, df, end).alias("ids")).write.parquet(f"{tmp_path}/ids")
    index = token_shards.write_token_shards(spark.read.parquet(f"{tmp_path}/ids"), F.col("ids"), f"{tmp_path}/shards").collect()
    files = {r["file"]: open(r["file"].removeprefix("file://"), "rb").read() for r in index}
    pieces = {}
    for r in sorted(index, key=lambda r: r["piece"]):
        pieces[r["doc_id"]] = pieces.get(r["doc_id"], b"") + files[r["file"]][r["position"] : r["position"] + r["n_bytes"]]
    expected = bpe_codec.Codec(vocabulary).encode(texts)
    assert {i: np.frombuffer(b, "<u2").tolist() for i, b in pieces.items()} == {i: [*ids.tolist(), end] for i, ids in enumerate(expected)}
