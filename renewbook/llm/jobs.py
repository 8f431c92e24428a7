"""The text operators applied to a folder of tables: one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewbook.llm import (
    bpe_codec,
    infilling,
    language_id,
    license_scan,
    minhash_dedup,
    mixing,
    page_labels,
    token_shards,
    toxicity,
    url_filter,
    vector_dedup,
    vector_search,
)
from renewbook.llm import source_divergence as divergence
from renewbook.session import apply_required_conf, fresh_folder, staged

HOST_RULES = (
    url_filter.HostRule("com/", url_filter.ALLOW),
    url_filter.HostRule("example.com/en/", url_filter.BLOCK),
    url_filter.HostRule("www.example.com/en/", url_filter.ALLOW),
    url_filter.HostRule("net/es/", url_filter.BLOCK),
    url_filter.HostRule("net/fr/", url_filter.BLOCK),
)
# Words by which hosts name what a corpus should not hold: adult content, gambling, pill shops, spam and advertising.
UNWANTED_HOST_WORDS = (
    "adult", "escort", "nude", "porn", "sex", "xxx", "bet", "bets", "betting", "casino", "gambling", "poker", "slots",
    "cialis", "pills", "viagra", "malware", "phishing", "spam", "warez", "ads", "adserver", "popups",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return apply_required_conf(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: F.Column) -> F.Column:
    """A third of all keys, by CRC-32 of their text; null keys are not held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from training."""
    documents = read_table(spark, folder, "documents")
    pieces = language_id.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    model = language_id.train_language_model(documents.where(~held_out(F.col("doc_id"))), pieces)
    found = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_id.predict_language(model, F.col("text"), documents).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked.

    Pages teach what to block by toxic text, an unwanted kind of host, or poor content.
    """
    pages = read_table(spark, folder, "pages")
    model = toxicity.train_severity_model(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    toxic = toxicity.expected_severity(model, url_filter.page_text(F.col("html")), pages) >= toxicity.TOXIC_SEVERITY
    unwanted = url_filter.names_any(url_filter.url_host(F.col("url")), UNWANTED_HOST_WORDS)
    labelled = staged(page_labels.label_pages(pages, unwanted=toxic | unwanted).select("page_id", "url", "label"), "page_labels")
    return url_filter.filter_urls(labelled, HOST_RULES, label=F.col("label"))


def url_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's own content speaks for allowing or blocking it, and why."""
    return page_labels.label_pages(read_table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def labelled_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with ``quality_weight``: 1 for good ones, a quarter for poor ones, else null."""
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("q"))
    return documents.join(marks, "doc_id", "left").withColumn("quality_weight", F.when(F.col("q") > 0, 1.0).when(F.col("q") == 0, 0.25)).drop("q")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of each document; good documents are likelier to be taken than poor ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    # Counted once, and no text has to move to meet its label.
    weighed = labelled_quality(staged(documents, "word_counts"), read_table(spark, folder, "labels"))
    mixed = mixing.mix_sources(weighed, quality=F.col("quality_weight"), size=F.col("words"))
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as byte-level token ids in training order; returns where each piece went."""
    documents = read_table(spark, folder, "documents")
    return token_shards.write_token_shards(documents, token_shards.byte_tokens(F.col("text")), fresh_folder(spark, "token_shards"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    return vector_search.top_k_search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text decoded from them."""
    documents = read_table(spark, folder, "documents")
    vocabulary = bpe_codec.read_vocabulary(tokenizer_file("word_bpe_49k.json"))
    lexicon = bpe_codec.build_lexicon(vocabulary, bpe_codec.frequent_words(documents))
    return documents.select("doc_id", bpe_codec.encode_and_decode(F.col("text"), vocabulary, lexicon, documents).alias("t")).select("doc_id", "t.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one of each that is kept."""
    return minhash_dedup.near_duplicates(read_table(spark, folder, "documents"), words=2, similarity=0.8)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of each document, and whether it is rejected."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train_severity_model(documents, read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", toxicity.expected_severity(model, F.col("text"), documents).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= toxicity.TOXIC_SEVERITY)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that each overuses."""
    return divergence.divergence_audit(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98, and the one of each that is kept."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"), similarity=0.98)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    documents = read_table(spark, folder, "documents")
    made = documents.select("doc_id", infilling.fill_in_middle(F.col("text"), F.col("doc_id"), percent=100).alias("f")).select("doc_id", "f.*")
    restored = infilling.restore(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )
