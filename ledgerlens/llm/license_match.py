"""Documents that are a known licence text, found by a digest of their canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .license_texts import LICENSE_TEXTS

#: Spellings and titles that mean the same in licence texts.
EQUIVALENTS = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("acknowledgement", "acknowledgment"),
    ("copyright owner", "copyright holder"),
    ("copyright holders", "copyright holder"),
    ("the mit license", "mit license"),
    ("mit license mit", "mit license"),
)
#: Lines that name a holder: a copyright sign, year or placeholder after the word, or a rights notice.
_HOLDER_LINES = r"(?m)^\W*(?:copyright\s*(?:\(c\)|©|[0-9<\[{]).*|(?:\(c\)|©).*|all rights reserved\W*)$"


def canonical_text(text: str | Column) -> Column:
    """Lower-case words with single spaces, without holder lines, in one spelling."""
    words = F.regexp_replace(F.lower(text), _HOLDER_LINES, " ")
    words = F.trim(F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENTS:
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return words


def known_licenses(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """license_id and canonical digest of each known licence; ids with equal texts keep the first."""
    rows = spark.createDataFrame(sorted((texts or LICENSE_TEXTS).items()), "license_id string, text string")
    digests = rows.select("license_id", F.sha2(canonical_text("text"), 256).alias("license_digest"))
    return digests.groupBy("license_digest").agg(F.min("license_id").alias("license_id"))


def match_licenses(documents: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Per row: doc_id, the canonical digest of its whole text, and the licence it equals or NULL.

    ``licenses`` has license_id and license_digest, each digest once.  NULL texts have no digest;
    texts without words share the digest of the empty text, which is no licence.
    """
    known = known_licenses(documents.sparkSession) if licenses is None else licenses
    rows = documents.select("doc_id", F.sha2(canonical_text("text"), 256).alias("text_digest"))
    return rows.join(known, rows.text_digest == known.license_digest, "left").select(
        "doc_id", "text_digest", "license_id", F.col("license_id").isNotNull().alias("is_license")
    )
