"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept.  All but the last
return rows with the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewbook.llm import bpe_codec, jobs, language_id, minhash_dedup, mixing, toxicity
from renewbook.operators.bitmaps import mark_likely
from renewbook.session import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the severity from which a text counts as toxic."""
    model = toxicity.train_severity_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.expected_severity(model, F.col("text"), docs) < toxicity.TOXIC_SEVERITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told: those with a letter, surer of one language than of all others together."""
    pieces = language_id.read_pieces(jobs.tokenizer_file("piece_bpe_32k.model"))
    model = language_id.train_language_model(docs, pieces)
    return docs.where(language_id.predict_language(model, F.col("text"), docs)["score"] > 0.5)


def document_key(docs: DataFrame) -> Column:
    """The ``doc_id``, or for a document without one a number from 2**62 on, made from its text."""
    own = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(docs["doc_id"].cast("long"), own)


def with_key(docs: DataFrame) -> DataFrame:
    """``(document, id, text)``: each row as one struct, so that no column of it can clash, and its key."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), document_key(docs).alias("id"), "text")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, in five-word shingles.

    Rows that repeat a ``doc_id`` count once, and so do rows without one that repeat a text.
    Only documents that may have to go are moved.
    """
    keyed = with_key(docs)
    removed = staged(minhash_dedup.near_duplicates(keyed, key="id", words=5, similarity=0.8).where("not kept").select("id"), "removed")
    repeated = keyed.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    marked = mark_likely(keyed, staged(removed.unionByName(repeated), "moved"))
    moved = marked.where("likely").join(removed, "id", "left_anti").dropDuplicates(["id"])
    return marked.where("not likely").select("document").unionByName(moved.select("document")).select("document.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice.

    That is decided on ids, sources and word counts; each text moves once, to meet the decision.
    Rows that repeat a ``doc_id`` are taken alike.
    """
    words = mixing.word_count(F.col("text")).alias("words")
    counted = staged(docs.select(document_key(docs).alias("id"), "doc_id", "source", words), "word_counts")
    weighed = jobs.labelled_quality(counted, jobs.read_table(spark, sf_dir, "labels"))
    mixed = mixing.mix_sources(weighed, quality=F.col("quality_weight"), identity=F.col("id"), size=F.col("words"))
    taken = mixed.groupBy(F.col("document.id").alias("id")).agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    return with_key(docs).join(taken, "id").select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their count and digests."""
    vocabulary = bpe_codec.read_vocabulary(jobs.tokenizer_file("word_bpe_49k.json"))
    lexicon = bpe_codec.build_lexicon(vocabulary, bpe_codec.frequent_words(docs))
    return docs.select("doc_id", bpe_codec.encode_and_decode(F.col("text"), vocabulary, lexicon, docs, with_ids=True).alias("t")).select("doc_id", "t.*")


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_to_targets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again by the next."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"stage_{name}")
    return docs
