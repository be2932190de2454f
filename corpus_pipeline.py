"""From raw documents to token ids: quality, site boilerplate, near duplicates, benchmark leaks, encoding.

Every stage works on all documents the one before kept.  Its result is written to
the shared checkpoint folder and read back, so a lost executor never repeats more
than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse.llm.decontamination import find_benchmark_items
from sellerpulse.llm.frames import broadcast_if_small, read_table, saved
from sellerpulse.llm.near_duplicates import without_near_duplicates
from sellerpulse.llm.pieces import encode_texts
from sellerpulse.llm.quality import judge_quality, train_line_field
from sellerpulse.llm.queries import piece_vocabulary
from sellerpulse.llm.site_lines import drop_site_boilerplate
from sellerpulse.session import run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Only documents that pass the quality rules and are mostly content."""
    field = train_line_field(docs, read_table(spark, folder, "labels"))
    rows = docs.select(F.struct("*").alias("row"))
    return judge_quality(rows, field, text="row.text").where("kept").select("row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines their source repeats; ``n_chars`` follows the text."""
    cleaned = drop_site_boilerplate(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item; they are told apart by their text."""
    keyed = docs.select("text", F.xxhash64("text").alias("key"))
    found = find_benchmark_items(keyed, read_table(spark, folder, "benchmark"), id_column="key")
    leaked = broadcast_if_small(saved(found.select("doc_id").distinct().withColumnRenamed("doc_id", "_leaked")))
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["_leaked"], "left_anti")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document, and the text they decode to."""
    return encode_texts(docs, piece_vocabulary(), carry=["doc_id", "lang", "source"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_leaked_documents),
    ("piece encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
