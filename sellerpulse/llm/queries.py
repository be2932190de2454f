"""The corpus operators applied to whole tables of a folder, with production parameters.

Each function takes a session and a folder of Parquet tables (``documents``,
``labels``, ``pages``, ``benchmark``) and returns one result per document or page.
Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.llm.decontamination import find_benchmark_items
from sellerpulse.llm.frames import read_table
from sellerpulse.llm.language_model import score_texts
from sellerpulse.llm.near_duplicates import near_duplicate_classes
from sellerpulse.llm.pieces import PieceVocabulary, encode_texts, load_vocabulary
from sellerpulse.llm.quality import judge_quality, train_line_field
from sellerpulse.llm.repeated_passages import remove_repeated_passages
from sellerpulse.llm.shards import shard_by_size
from sellerpulse.llm.site_lines import drop_site_boilerplate
from sellerpulse.llm.source_divergence import audit_sources
from sellerpulse.llm.token_counts import encoded_lengths, length_histogram
from sellerpulse.llm.toxicity import score_categories, train_chain
from sellerpulse.llm.urls import SiteRule, judge_urls

URL_RULES = [
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
]
N_SHARDS = 8


def piece_vocabulary() -> PieceVocabulary:
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of each document, and whether it is worth keeping."""
    docs = read_table(spark, folder, "documents")
    field = train_line_field(docs, read_table(spark, folder, "labels"))
    return judge_quality(docs, field, carry=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "content_share")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so."""
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_chance")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in shards of equal bytes; equal texts lie side by side."""
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    placed = shard_by_size(read_table(spark, folder, "documents").select("doc_id", "text"), N_SHARDS,
                           F.xxhash64("text"), size, F.xxhash64("doc_id", "text"))
    return placed.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"),
                         F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is toxic, judged after how likely it is of low quality."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    chain = train_chain(docs, labels, ["low_quality", "toxic"])
    return score_categories(docs, chain, carry=["doc_id"]).select("doc_id", "toxic", "toxic_chance", "low_quality_chance")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of each document, named by its least document id."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id")


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of six sevenths of the corpus; the rest is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")

    def held_out(doc_id):
        return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))

    scored = score_texts(docs, docs.where(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents have each encoded length, and what each context limit would keep."""
    return length_histogram(encoded_lengths(read_table(spark, folder, "documents"), piece_vocabulary(), carry=[]))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many pages of their source share."""
    return drop_site_boilerplate(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length and checksums of each document's piece ids and of the text they decode to."""
    encoded = encode_texts(read_table(spark, folder, "documents"), piece_vocabulary(), carry=["doc_id"])
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word by word or reworded."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it an earlier document already holds, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_wording(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, how far each other source's wording is from it, and the terms typical of it."""
    return audit_sources(read_table(spark, folder, "documents"))
