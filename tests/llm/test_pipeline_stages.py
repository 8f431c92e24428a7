"""The stages of the corpus pipeline on small tables.  All documents are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, q int, quality_weight string, id string, document string"
ENGLISH = "the people of this town have been working on their gardens since early spring and they share what grows with each other".split()
FRENCH = "les gens de cette ville travaillent dans leurs jardins depuis le printemps et ils partagent ce qui pousse avec les autres".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with copies, odd rows and extra columns whose names the stages also use."""
    rng, rows = random.Random(6), []
    for i in range(160):
        words = ENGLISH if i % 3 else FRENCH
        text = " ".join(rng.choice(words) for _ in range(rng.randint(30, 60))) + ("" if i % 8 else " you idiot, shut up you stupid idiot" * 4)
        rows.append((i, text, "en" if i % 3 else "fr", f"s{i % 4}" if i % 5 else None, len(text)))
    rows += [(1000 + i, rows[i][1], *rows[i][2:]) for i in range(1, 40)] + [rows[7], rows[7], (None, rows[2][1], "en", "s1", 1), (None, "alone without id " * 9, "en", "s1", 1)]
    rows += [(2000, None, "en", "s1", None), (2001, "", None, "s1", 0), (2002, "12 34", "en", "s1", 5)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(*r, 1, "x", "y", "z") for r in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 7 > 0), int(i % 8 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_one_document_of_each_group_stays(spark, folder):
    docs = documents(spark, folder)
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, folder)
    assert kept.schema == docs.schema
    rows = kept.collect()
    texts = Counter(r["text"] for r in rows if r["text"])
    assert set(texts) == {r["text"] for r in docs.collect() if r["text"]} and max(texts.values()) == 1
    assert {2000, 2001} <= {r["doc_id"] for r in rows} and not any((r["doc_id"] or 0) in range(1000, 1100) for r in rows)
    assert set(rows) <= set(docs.collect())
    assert corpus_pipeline.remove_near_duplicates(spark, docs.where("false"), folder).count() == 0


def test_mix_repeats_whole_documents(spark, folder):
    docs = documents(spark, folder).dropDuplicates(["doc_id"])
    mixed = corpus_pipeline.mix_to_targets(spark, docs, folder)
    assert mixed.schema == docs.schema
    source, taken = {r["doc_id"]: r for r in docs.collect()}, mixed.collect()
    assert all(r == source[r["doc_id"]] for r in taken) and max(Counter(r["doc_id"] for r in taken).values()) <= 2
    sizes, words = Counter(), Counter()
    for rows, sums in ((source.values(), sizes), (taken, words)):
        for r in rows:
            sums[r["source"]] += len((r["text"] or "").split())
    total, longest = sum(sizes.values()), max(len((r["text"] or "").split()) for r in source.values())
    assert abs(sum(words.values()) - min(1.5 * total, 2 * total)) <= longest * len(sizes)
    assert all(words[s] <= 2 * sizes[s] for s in sizes)
    assert corpus_pipeline.mix_to_targets(spark, docs.where("false"), folder).count() == 0


def test_toxic_documents_and_those_without_words_go(spark, folder):
    docs = documents(spark, folder)
    calm = corpus_pipeline.remove_toxic(spark, docs, folder)
    assert calm.schema == docs.schema
    left = {r["doc_id"] for r in calm.collect()}
    assert not any(i in left for i in range(0, 160, 8)) and {i for i in range(160) if i % 8} <= left
    known = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert known.schema == docs.schema
    ids = {r["doc_id"] for r in known.collect()}
    assert set(range(160)) <= ids and not {2000, 2001, 2002} & ids


def test_whole_run(spark, folder):
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert tokens and all(r["n_tokens"] == len(r["ids"]) > 0 for r in tokens)
    assert not any((r["doc_id"] or 1) % 8 == 0 for r in tokens)
