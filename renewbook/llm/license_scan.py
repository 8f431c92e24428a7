"""Licence scanning by digests of canonical texts.

A text is brought to a canonical form in which case, punctuation, copyright
lines and equivalent spellings no longer matter.  Its digest is joined to the
digests of known licence texts and notices.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from importlib import resources
from operator import or_
from string import digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short public licence texts, and the notices by which texts usually name a licence.
KNOWN_TEXTS: Mapping[str, tuple[str, ...]] = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
        "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS "
        "ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE "
        "AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA "
        "OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE.",
        "Licensed under the ISC License.",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.", "SPDX-License-Identifier: Apache-2.0"),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License v3.0.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
}
# Lines that name who holds the copyright, up to where a licence begins on the same line.
# Wrapped licence texts have lines that begin with "copyright notice" and the like, too.
COPYRIGHT_LINE = (
    r"(?im)^\W*(?:copyright\b(?!\W+(?:and|or|in|on|is|of|for|to|the (?:software|program|library)|notices?|holders?|owners?|ownership|licen[cs]es?|laws?|"
    r"interests?|statements?|rights?|status|treat\w*|permission|disclaimer|infringement|material|protect\w*)\b)|\(c\)\W*(?:copyright\b|\d{4}|[\[<])|©)"
    r".*?(?:$|(?=\b(?:permission (?:is hereby|to use)|redistribution and use|(?:licen[cs]ed|released) under|this (?:project|work|program|software|library) is)\b))"
)
# A heading such as "The MIT License (MIT)" on the first of several lines, but no sentence such as "Licensed under the MIT License".
TITLE_LINE = r"(?i)\A(?=[^\r\n]*[\r\n])\W*(?!.*\b(?:under|licen[cs]ed|this|is|to|by)\b).{0,80}?\b(?:licen[cs]e|clause)\b.{0,30}[\r\n]"
# Spellings taken as one: pattern and what stands for it, in lower-case words a space apart.  Before them stand the signs of
# which a text has at least one wherever the pattern fits; finding none is far quicker than trying the pattern everywhere.
SPELLINGS = (
    (("&",), r" ?& ?", " and "),
    (("licence",), r"\blicence", "license"),
    (("non ", "sub "), r"\b(non|sub) (?=commercial|license)", "$1"),
    (("copyright ", "regents"), r"\b(?:copyright (?:owner|holder)s?|regents)\b", "copyright holder"),
    (("neither the name ",), r"\bneither the name .{1,150}? nor the names of .{0,30}?contributors\b", "neither name"),
    # What differs between copies of one text: version marks, list numbers, old addresses, and the advice that may follow the terms.
    (
        (*digits, "http", "all rights reserved", "how to apply"),
        r"\b(?:(?:version |v)(?=\d)|(?<=\d )0\b ?|https? |all rights reserved\b ?|[1-4] (?=redistributions |neither name)|"
        r"(?:51 franklin|59 temple|675 mass) .{0,45}? usa\b ?|(?:appendix )?how to apply (?:these terms|the apache license) to your .{0,3500}$)",
        "",
    ),
)


def plain_words(text: Column) -> Column:
    """The text without its title and copyright lines, in lower case, words a space apart."""
    plain = F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, " "), TITLE_LINE, " ")
    return F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}&]+", " ")


def respelled(texts: Column, signs: tuple[str, ...], pattern: str, spelling: str) -> Column:
    """The array's texts with ``spelling`` for ``pattern``, which is tried only on texts that have one of the signs."""
    return F.transform(
        texts, lambda text: F.when(reduce(or_, [text.contains(sign) for sign in signs]), F.regexp_replace(text, pattern, spelling)).otherwise(text)
    )


def canonical_texts(texts: Column) -> Column:
    """The plain words of each text of an array, in one spelling."""
    plain = F.transform(texts, plain_words)
    for signs, pattern, spelling in SPELLINGS:
        plain = respelled(plain, signs, pattern, spelling)
    return F.transform(plain, lambda text: F.trim(text))


def text_digests(texts: Column) -> Column:
    """SHA-256 of the canonical form of each text of an array."""
    return F.transform(canonical_texts(texts), lambda text: F.sha2(text, 256))


def texts_to_look_up(text: Column) -> Column:
    """The text as a whole, then its lines and its paragraphs of several lines, each different one once.

    A text of one line is looked up only as a whole.
    """
    lines = F.filter(F.split(text, r"[\r\n]+"), lambda line: F.length(F.trim(line)) > 0)
    wrapped = F.filter(F.split(text, r"\r?\n[ \t]*\r?\n\s*"), lambda part: F.trim(part).rlike(r"\S[ \t]*[\r\n]+\s*\S"))
    parts = F.when(F.size(lines) > 1, F.concat(lines, wrapped)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(text), parts))


def license_files() -> list[tuple[str, str]]:
    """``(license, text)`` of the full licence texts that come with the package."""
    folder = resources.files("renewbook.llm") / "licenses"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def known_digests(spark: SparkSession, texts: Mapping[str, tuple[str, ...]] = KNOWN_TEXTS) -> DataFrame:
    """``(digest, license)`` for every known text, those of the package's licence files included."""
    rows = [(name, text) for name, own in texts.items() for text in own] + license_files()
    return spark.createDataFrame(rows, "license string, text string").select(text_digests(F.array("text"))[0].alias("digest"), "license").distinct()


def scan_licenses(documents: DataFrame, known: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, whole_text, notices)`` for every document.

    ``whole_text`` is the licence whose text the document is as a whole, else
    null.  ``notices`` lists, sorted, the licences that have a known text as the
    whole document, one of its paragraphs or one of its lines.  A null or empty text
    has neither.  Repeated rows of a key give one row, and so do rows without a key that repeat a text.
    """
    # The package's few digests go to the documents, so that those of the documents need not move.
    known = F.broadcast(known_digests(documents.sparkSession)) if known is None else known
    keyless = F.when(F.col(key).isNull(), F.xxhash64(F.col(text)))
    looked_up = F.posexplode(text_digests(texts_to_look_up(F.col(text)))).alias("place", "digest")
    found = documents.select(F.col(key).alias("key"), keyless.alias("keyless"), looked_up).join(known, "digest", "left")
    # Partial aggregation leaves one small row for each document before anything moves.
    return found.groupBy("key", "keyless").agg(
        F.min(F.when(F.col("place") == 0, F.col("license"))).alias("whole_text"), F.array_sort(F.collect_set("license")).alias("notices")
    ).drop("keyless").withColumnRenamed("key", key)
