"""Licence scan by canonical digests.

Texts that differ only in case, punctuation, white space, title, copyright
statements or British and American spelling get the same canonical form.  The
digests of whole texts and of their single lines are joined to the digests of
known licences and notices.  Only built-in functions run on the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.llm.license_texts import LICENSES

# Spellings that count as the same word.
SPELLINGS = {"licence": "license", "organisation": "organization", "favour": "favor",
             "authorised": "authorized", "recognised": "recognized", "modelled": "modeled",
             "acknowledgement": "acknowledgment", "merchantibility": "merchantability",
             "noncommercially": "noncommercial", "cancelled": "canceled"}


# A line that states a copyright: the word or sign, then a year, a sign or an owner.  Lines of a
# licence that speak of copyright ("copyright notice", "COPYRIGHT HOLDERS") are none.
STATEMENT = (
    r"^[^\p{L}\p{N}]*(?:(?i:copyright)[\s:]*(?:(?i:\(c\))|[©\[{<]|[0-9]{4}|(?i:by\s)|(?!(?i:also|and|are|"
    r"disclaimer|doctrines|holder|if|interest|law|license|licence|line|notice|on|or|owner|permission|"
    r"statement|the\s+software|the\s+library|treaty))\p{Lu})|©|(?i:\(c\))\s*(?:[0-9]{4}|(?i:copyright)|"
    r"(?!You\b|YOU\b)\p{Lu})|(?i:all rights reserved)[^\p{L}\p{N}]*$)")
# Titles that may stand before a licence, in canonical form.
TITLE = (
    "^(?:(?:the)?(?:mit|expat|isc|zlib|zliblibpng|(?:bsd)?(?:new|modified|revised|simplified|freebsd|"
    "original|neworrevised|zeroclause|[023]clause)*(?:bsd)?(?:neworrevised|new|revised|simplified|"
    "zeroclause|[023]clause)*)license(?:mit|expat|isc|0bsd|zlib|bsd[23]clause)?|"
    "apachelicense(?:version)?20(?:january2004)?(?:httpwwwapacheorglicenses)?|"
    "gnu(?:lesser|library)?generalpubliclicense(?:version[0-9]+(?:[0-9]{0,2}(?:june|february)[0-9]{4}))?|"
    "mozillapubliclicense(?:version)?(?:11|20)|"
    "(?:creativecommonslegalcode)?cc010universal|"
    "(?:creativecommons)?attributionsharealike40international(?!public))")
# How licences begin, and what a copyright statement before them can't hold, in canonical form.
BEGINS = ["permissionisherebygranted", "permissiontousecopy", "redistributionanduseinsource",
          "thissoftwareisprovidedasis", "everyoneispermittedtocopyanddistributeverbatim"]
TERMS = "maynot|mustnot|shallnot|condition|commercial|licens"


def _plain(text: Column) -> Column:
    """Letters and digits in lower case and one spelling."""
    plain = F.regexp_replace(F.lower(text), "[^\\p{L}\\p{N}]+", "")
    for one, other in SPELLINGS.items():
        plain = F.replace(plain, F.lit(one), F.lit(other))
    return plain


def canonical(line: Column) -> Column:
    """Letters and digits of a line in lower case and one spelling; empty for a copyright line."""
    return F.when(line.rlike(STATEMENT), "").otherwise(_plain(line))


def _without_head(plain: Column) -> Column:
    """A canonical text from where the licence begins, if only a copyright statement precedes it.

    This is for texts whose lines were broken anew; the statement may name any number of owners.
    """
    places = [F.when(F.locate(b, plain) > 0, F.locate(b, plain)) for b in BEGINS]
    start = F.least(*places)
    head = F.substring(plain, F.lit(1), start - 1)
    return F.when(plain.rlike("^(?:copyright|c[0-9]{4})"), F.when(~head.rlike(TERMS), F.substring(
        plain, start, F.length(plain)))).otherwise(plain)


def _units(text: Column) -> Column:
    """Canonical forms: the whole text without copyright lines, the whole text without the
    copyright statement before it, and the single lines."""
    lines = F.transform(F.split(text, "[\r\n]+"), canonical)
    by_line = F.regexp_replace(F.array_join(lines, ""), TITLE, "")
    plain = F.regexp_replace(_plain(text), TITLE, "")
    return F.concat(F.array(by_line, F.coalesce(_without_head(plain), plain)), lines)


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  known: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``license`` and ``notices``.

    ``license`` is the licence whose text is the whole document, or null.
    ``notices`` lists the licences that a line of the text names, in order and
    once each; empty if there are none, or the text is null or empty.  Rows
    that share a key get what any of them holds.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(known or LICENSES, "id string, kind string, text string")
    table = (table.select("id", F.explode(F.slice(_units(F.col("text")), 1, 2)).alias("form"))
             .select("id", F.sha2("form", 256).alias("digest")).dropDuplicates(["digest"]))
    units = (docs.select(F.col(key).alias("_key"), F.posexplode(_units(F.col(text))))
             .filter(F.col("col") != "")
             .select("_key", (F.col("pos") < 2).alias("whole"),
                     F.sha2("col", 256).alias("digest")))
    found = (units.join(F.broadcast(table), "digest")      # a fixed list, some 200 rows
             .groupBy("_key").agg(
                 F.min(F.when(F.col("whole"), F.col("id"))).alias("license"),
                 F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("id")))).alias("notices")))
    return (docs.select(F.col(key).alias("_key")).join(found, "_key", "left")
            .select(F.col("_key").alias(key), "license",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
