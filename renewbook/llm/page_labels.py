"""Labels for web pages, by what the pages themselves show.

A page speaks for ``block`` when it has hardly any text, consists mostly of
links, is full of symbols, or repeats passages that another host had first.
Passages are compared by hashes, so no text leaves the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewbook.llm.url_filter import ALLOW, BLOCK, url_host
from renewbook.session import staged

_HIDDEN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_BLOCK_TAG = r"(?i)</?(?:article|blockquote|body|br|div|footer|h[1-6]|head|header|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>"
_LINK = r"(?is)<a\b[^<>]*>(.*?)</a\s*>"
LEAST_PASSAGE_WORDS = 10


def _plain(markup: Column) -> Column:
    """Lower-case text without tags, each character reference as one ``&``, words one space apart."""
    text = F.regexp_replace(F.regexp_replace(markup, r"<[^<>]*>", " "), r"&#?\w+;", "&")
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def _words(text: Column) -> Column:
    return F.when(text == "", 0).otherwise(F.size(F.split(text, " ")))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.least(part / whole, F.lit(1.0))).otherwise(0.0)


def label_pages(
    pages: DataFrame, url: str = "url", html: str = "html", key: str = "page_id",
    unwanted: Column | None = None, least_words: int = 20, most_links: float = 0.5, most_symbols: float = 0.2, most_copied: float = 0.5,
) -> DataFrame:
    """``allow`` or ``block`` for every page, the reason, and the measures behind it.

    Returns ``key``, ``url``, ``words``, the shares ``links`` (words inside links), ``symbols``
    (characters that are neither letters, digits nor white space) and ``copied``, ``label`` and
    ``reason``: the first of ``unwanted``, ``little_text``, ``links``, ``symbols`` and ``copied`` that
    holds, else null.  ``unwanted`` is any further sign, a condition on the columns of ``pages``.

    ``copied`` is the share of words in passages of ten words or more that a page of another
    host with a smaller ``key`` holds too.  The first host is not blamed for its copies, and
    a passage repeated within one host is no copy.  A page whose html is null has no label unless it is unwanted.
    Repeated rows are labelled alike, each in its own row; other columns are not looked at.
    """
    visible = F.regexp_replace(F.col(html), _HIDDEN, " ")
    flag = F.lit(False) if unwanted is None else F.coalesce(unwanted, F.lit(False))
    read = pages.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("page"), F.col(url).alias("url"), flag.alias("unwanted"), visible.alias("visible"))
    # Each block is cleaned once; the whole text is put together from the clean blocks.
    cleaned = read.withColumn("blocks", F.filter(F.transform(F.split("visible", _BLOCK_TAG), _plain), lambda t: t != ""))
    cleaned = cleaned.withColumn("text", F.array_join("blocks", " "))
    sized = F.transform("blocks", lambda t: F.struct(F.xxhash64(t).alias("passage"), F.size(F.split(t, " ")).alias("n")))
    measured = cleaned.select(
        "row", "page", "url", "unwanted", url_host(F.col("url")).alias("host"), _words(F.col("text")).alias("words"),
        _words(_plain(F.array_join(F.regexp_extract_all("visible", F.lit(_LINK), F.lit(1)), " "))).alias("link_words"),
        F.length(F.replace("text", F.lit(" "))).alias("characters"),
        F.length(F.regexp_replace("text", r"[\p{L}\p{M}\p{N} ]+", "")).alias("symbols"),
        F.filter(sized, lambda p: p["n"] >= LEAST_PASSAGE_WORDS).alias("passages"),
    )
    # Written once: row numbers stay as they are, and every page is parsed a single time.
    measured = staged(measured, "page_measures")

    passages = measured.select("row", "page", "host", F.inline("passages"))
    spread = (
        passages.groupBy("passage").agg(F.min(F.struct("page", "host")).alias("first"), F.min("host").alias("low"), F.max("host").alias("high"))
        .where("low <> high").select("passage", F.col("first.host").alias("first_host"))
    )
    copied = passages.join(spread, "passage").where("host <> first_host").groupBy("row").agg(F.sum("n").alias("copied_words"))
    shares = measured.join(copied, "row", "left").select(
        "unwanted",
        F.col("page").alias(key), F.col("url").alias(url), "words",
        _share(F.col("link_words"), F.col("words")).alias("links"),
        _share(F.col("symbols"), F.col("characters")).alias("symbols"),
        _share(F.coalesce("copied_words", F.lit(0)), F.col("words")).alias("copied"),
    )
    reason = (
        F.when(F.col("unwanted"), "unwanted").when(F.col("words") < least_words, "little_text").when(F.col("links") > most_links, "links")
        .when(F.col("symbols") > most_symbols, "symbols").when(F.col("copied") > most_copied, "copied")
    )
    label = F.when(reason.isNotNull(), BLOCK).when(F.col("words").isNotNull(), ALLOW)
    return shares.withColumn("label", label).withColumn("reason", reason).drop("unwanted")
