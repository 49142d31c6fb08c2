"""Known licence texts and notices found by a digest of their canonical wording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import renamed, restored, table
from roadlake.llm.license_texts import DIGESTS, LICENSES

# Spellings and words that copies of a licence use for the same thing, in lower case and without spaces.
SPELLINGS = {
    "licence": "license", "organisation": "organization", "authorised": "authorized", "recognised": "recognized",
    "utilisation": "utilization", "favour": "favor", "honour": "honor", "labour": "labor", "analyse": "analyze",
    "whilst": "while", "fulfill": "fulfil", "judgement": "judgment", "copyrightowner": "copyrightholder", "https": "http",
}

# Words with which a licence or notice goes on after its holder, where line breaks were lost.
OPENINGS = "|".join((
    "permission is hereby granted", "permission to use, copy", "redistribution and use in source", "everyone is permitted to copy",
    "(?:this (?:work|project) is )?licensed under ", "released under ", "released into the public domain", "spdx-license-identifier",
    "this (?:program|library) is free software", "this program comes with "))

# A full stop ends the statement, but not one after an initial or title, or before what still belongs to the name.
STOP = r"(?<!\b(?:\p{L}|dr|mr|mrs|ms|prof|st))\.(?=\s+(?!(?:and|or|ltd|inc|llc|corp|co|kg)\b|[&<(]))"

# A holder's statement: "Copyright (c) 2020 ..." up to such words, the end of its sentence or the line's end. Prose may say
# "copyright" too, and the long licences have items (c). The GPL's example for "year name of author" goes on to the text's end.
HOLDER = (r"(?s)(?:copyright\s*(?:\(c\)|©|\d{4}|[\[<{(](?:year|yyyy))"
          r"|^[ \t#*/;-]*(?:©|\(c\)\s(?!\s*(?:you must retain|the licenses granted|representations|under patent claims))))"
          rf"(?:\s*year name of author.*?(?:(?={OPENINGS})|\z)|.*?(?:(?={OPENINGS})|{STOP}|\z))(?:\s*all rights reserved\.?)?")


def bare_lines(text: Column) -> Column:
    """A text's lines in lower case, of letters and digits only, without statements of who holds the copyright."""
    def bare(line: Column) -> Column:
        named = line.contains("copyright") | line.contains("(c)") | line.contains("©")
        rest = F.when(named, F.regexp_replace(line, F.lit(HOLDER), F.lit(""))).otherwise(line)
        return F.regexp_replace(F.regexp_replace(rest, r"[^\p{L}\p{N}]+", ""), "^allrightsreserved$", "")

    return F.transform(F.split(F.lower(text), "\n"), bare)


def digest(bare: Column) -> Column:
    """Digest of a bare text in its usual spelling."""
    for variant, usual in SPELLINGS.items():
        bare = F.replace(bare, F.lit(variant), F.lit(usual))
    return F.sha2(bare, 256)


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]] = LICENSES,
                  digests: list[tuple[str, str]] = DIGESTS) -> DataFrame:
    """`license_id` and `digest` of each known text, given as text or digest; equal wordings count once."""
    texts = spark.createDataFrame(licenses, "license_id string, text string")
    made = texts.select("license_id", digest(F.array_join(bare_lines(F.col("text")), "")).alias("digest"))
    return made.union(spark.createDataFrame(digests, "license_id string, digest string")).groupBy("digest").agg(F.min("license_id").alias("license_id"))


def scan_licenses(texts: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """Rows of `texts` whose whole text, or one of its lines, is word for word a known licence text.

    Adds `license_id` and `line`: 0 where the whole text matches, else the line's number from 1. One row per match;
    a text of one line counts as whole. NULL and empty texts match nothing. `known` (see `known_digests`) is a short
    list kept with the library, so Spark broadcasts it; input columns of the added names are replaced.
    """
    plain, names = renamed(texts)
    kept = {old: new for old, new in names.items() if old not in (text, "license_id", "line")}
    keep = kept.values()
    lines = plain.select(*keep, bare_lines(F.col(names[text])).alias("_lines"))
    parts = F.when(F.size("_lines") > 1, F.concat(F.array(F.array_join("_lines", "")), "_lines")).otherwise(F.col("_lines"))
    pieces = lines.select(*keep, F.posexplode(parts).alias("line", "_piece")).where("length(_piece) > 0")
    found = pieces.withColumn("digest", digest(F.col("_piece"))).join(F.broadcast(known), "digest")
    return restored(found, {**kept, "license_id": "license_id", "line": "line"})


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that documents state, as their whole text or on a line of their own."""
    return scan_licenses(table(spark, tables, "documents").select("doc_id", "text"), known_digests(spark))
