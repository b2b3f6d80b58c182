"""Corpus jobs over a data folder, ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .chat_format import canonical_turns, format_conversations, read_back
from .corpus import read_table
from .decontamination import find_contamination
from .language import identify_languages
from .license_match import match_licenses
from .line_dedup import remove_repeated_units
from .line_quality import judge_documents
from .ngram_join import similar_documents
from .packing import pack_documents
from .personal_data import BASE_KINDS, find_personal_data, span_text
from .phrases import find_phrases
from .simhash import near_duplicates
from .token_counts import token_counts
from .turn_repair import repair_conversations

TOKEN_LIMIT = 4096
HELD_OUT_REMAINDER = 2


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether quality rules keep it."""
    verdicts = judge_documents(read_table(spark, data_dir, "documents"))
    return verdicts.select(
        "key.doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_words"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of three in four of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT_REMAINDER, F.lit(False))
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context window."""
    counts = token_counts(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of turns and loss text, read back from the formatted ``conversations`` (rows by turn)."""
    record = F.to_variant_object(F.struct("role", "text"))
    turns = canonical_turns(conversations.select("conv_id", "turn", record.alias("record")))
    back = read_back(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed ``pieces`` with the CRC-32 of their ids (little-endian, 32 bits each) in place of the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_numpy()
            digests = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            columns = [pa.array(np.array(digests, np.int64)) if n == "ids" else batch.column(n) for n in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, names=[n.replace("ids", "ids_crc32") for n in batch.schema.names])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return pieces.mapInArrow(run, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's token pieces in training sequences, with a digest of their ids."""
    return piece_digests(pack_documents(read_table(spark, data_dir, "documents")))


def license_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence that each document's whole text is, if any."""
    return match_licenses(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the pattern spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(BASE_KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text("spans").alias("spans"))


def _removed_characters(passage: bool) -> Column:
    own = F.filter("removed", lambda s: s["passage"] == passage)
    return F.aggregate(own, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and passages that came earlier: a digest of what stays, and what went."""
    kept = remove_repeated_units(read_table(spark, data_dir, "documents"))
    return kept.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("text", 256).alias("text_sha256"),
        *(_removed_characters(passage).alias(f"n_{name}_chars") for name, passage in (("line", False), ("passage", True))),
        F.array_join(F.transform("removed", lambda s: F.concat_ws(":", s["start"], s["end"])), ",").alias("removed"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies inside benchmark windows, and of which items."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("row_key.doc_id").alias("doc_id"),
        *("n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct word shingles of every document and the group of documents that share most of them."""
    return similar_documents(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of each language whose words occur together far more often than apart."""
    return find_phrases(read_table(spark, data_dir, "documents"))


def repair_digests(conversations: DataFrame) -> DataFrame:
    """Faults, cost and audit of every repaired conversation, with a digest of its turns."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(conversations).withColumn("repaired_sha256", F.sha2(said, 256)).drop("turns")
