"""Licence texts and notices found by digests of their canonical form."""

from __future__ import annotations

import re
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Customary one-line notices, by the licence that they name.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "MIT License"),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", "Licensed under the BSD 3-Clause License."),
    "MPL-2.0": ("Licensed under the Mozilla Public License, Version 2.0.",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU GPL v3.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC0-1.0": ("Released under CC0 1.0.", "Dedicated to the public domain under CC0 1.0."),
}
# Spellings that mean the same in a licence, each with the one that stands for it.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "organisation": "organization",
    "whilst": "while",
    "per cent": "percent",
    "released under": "licensed under",
    "this work is licensed": "licensed",
    "version ": "v",
    "https ": "http ",
}
# Titles that files put above short licence texts; longer texts come with theirs.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'),
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# A line that names a sign, a year or an owner is no part of the terms.  Wrapped terms may
# start a line with "copyright" too, and go on with one of the words listed here.
COPYRIGHT_LINE = (
    r"(?m)^[^\S\n]*(?:©|copyright[^\S\n]*(?:\(c\)|©|[\[<{:]|[0-9]{4})|\(c\)[^\n]*\b(?:19|20)[0-9]{2}\b"
    r"|copyright[^\S\n]+(?!(?:notices?|holders?|owners?|licen[cs]es?|laws?|statements?|interests?|permissions?|rights?"
    r"|protection|disclaimers?|terms|treaty|status|and|or|on|in|of|to|is|as|by|for|that|this|with|under)\b)[\p{L}]"
    r"|all rights reserved\W*$)[^\n]*$"
)


def _bare(text: Column) -> Column:
    """Lower case without copyright lines and punctuation; line ends stay."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")


def _spelled(bare: Column) -> Column:
    return reduce(lambda t, s: F.replace(t, F.lit(s[0]), F.lit(s[1])), SPELLINGS.items(), F.btrim(bare))


def _one_line(bare: Column) -> Column:
    return F.regexp_replace(bare, " ?\n[ \n]*", " ")


def canonical(text: Column) -> Column:
    """A text in lower case and one spelling, without copyright lines, punctuation and line ends."""
    return _spelled(_one_line(_bare(text)))


def _forms(name: str, text: str) -> set[str]:
    """A licence text as files give it: with and without title, appendix and clause numbers."""
    text = text.strip()
    if name in TITLES:
        bodies = {text, re.sub(r"(?m)^[0-9]\. ", "* ", text)}
        return bodies | {f"{title}\n\n{body}" for title in TITLES[name] for body in bodies}
    terms, end, _ = text.partition(END_OF_TERMS)
    wholes = {text, terms, terms + end}
    return wholes | {re.split(r"\n\s*\n", whole, maxsplit=n)[n] for whole in wholes for n in (1, 2)}


def known_licenses(spark: SparkSession) -> DataFrame:
    """license and text of the licence texts and notices that come with the library.

    What follows an underscore in a file's name tells apart texts of one licence.
    """
    files = sorted((Path(__file__).parent / "licenses").glob("*.txt"))
    named = [(p.stem.partition("_")[0], p.read_text(encoding="utf-8")) for p in files]
    texts = [(name, form) for name, text in named for form in sorted(_forms(name, text))]
    notices = [(name, line) for name, lines in NOTICES.items() for line in lines]
    return spark.createDataFrame(texts + notices, "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame, max_known: int = 100_000) -> DataFrame:
    """Name the licence that a whole text is, and those that its lines give notice of.

    Returns doc_id, license (null if the text as a whole is none) and notices
    (sorted names, empty if no line is a notice), one row per input row.  Only
    entire texts and entire lines match, after both sides are brought into
    canonical form.  Null and empty texts match nothing; neither do entries of
    ``known`` that are empty in canonical form.  Of several licences with the
    same terms the first by name counts.

    ``known`` (license, text) may hold up to ``max_known`` texts, which bounds
    the table of digests that each task gets.
    """
    terms = known.select("license", canonical(F.col("text")).alias("terms")).where("terms <> ''")
    digests = terms.groupBy(F.sha2("terms", 256).alias("digest")).agg(F.min("license").alias("name"))
    if digests.count() > max_known:
        raise ValueError(f"more than {max_known} known licences")
    text = F.coalesce("text", F.lit(""))
    # The whole text comes first, then its lines; each is looked up by the digest of its terms.
    bare = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), _bare(text).alias("bare")
    )
    units = bare.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.concat(F.array(_one_line(F.col("bare"))), F.split("bare", "\n"))).alias("place", "unit"),
    )
    looked_up = units.select(
        "doc_id", "text_hash", "place", F.sha2(_spelled(F.col("unit")), 256).alias("digest")
    ).join(F.broadcast(digests), "digest")
    found = looked_up.groupBy("doc_id", "text_hash").agg(
        F.min(F.when(F.col("place") == 0, F.col("name"))).alias("license"),
        F.array_sort(F.collect_set(F.when(F.col("place") > 0, F.col("name")))).alias("notices"),
    )
    every = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    none = F.array().cast("array<string>")
    return every.join(found, same, "left").select(
        F.col("id").alias("doc_id"), "license", F.coalesce("notices", none).alias("notices")
    )
