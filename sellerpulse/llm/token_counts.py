"""An exact histogram of encoded lengths and what it says about every context limit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.llm.frames import annotate, saved
from sellerpulse.llm.pieces import PieceVocabulary

_BLOCK = 1024


def encoded_lengths(docs: DataFrame, vocabulary: PieceVocabulary, text: str = "text",
                    carry: list[str] | None = None) -> DataFrame:
    """Append ``n_tokens``: the number of pieces of each whole text; 0 for null and empty."""
    def prepare():
        codec = vocabulary.codec()
        return lambda texts: [np.diff(codec.encode(texts)[1])]

    return annotate(docs, text, "n_tokens bigint", prepare, carry)


def length_histogram(lengths: DataFrame, column: str = "n_tokens") -> DataFrame:
    """One row per encoded length, with the answers for a context limit of that length.

    ``documents`` have exactly this length.  ``longer_documents`` and ``longer_tokens``
    are suffix sums over greater lengths, from which follow ``kept_tokens`` (the total
    if every text were truncated to the limit), ``cut_tokens`` and ``quantile`` (the
    share of documents that fit).  Null lengths are left out.

    Suffix sums run within blocks of lengths, then over the blocks' totals, so no
    task holds more than a block or one row per block.
    """
    counts = saved(lengths.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("long").alias("length"))
                   .agg(F.count("*").alias("documents")).withColumn("block", F.floor(F.col("length") / _BLOCK)))
    tokens = F.col("length") * F.col("documents")
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t")).select(
        "block", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("above_documents"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("above_tokens"))
    total = counts.agg(F.sum("documents").alias("all_documents"), F.sum(tokens).alias("all_tokens")).first()
    within = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    longer = counts.join(blocks, "block").select(
        "length", "documents",
        (F.col("above_documents") + F.coalesce(F.sum("documents").over(within), F.lit(0))).alias("longer_documents"),
        (F.col("above_tokens") + F.coalesce(F.sum(tokens).over(within), F.lit(0))).alias("longer_tokens"))
    cut = F.col("longer_tokens") - F.col("length") * F.col("longer_documents")
    return longer.select("*", (F.lit(total["all_tokens"]).cast("long") - cut).alias("kept_tokens"), cut.alias("cut_tokens"),
                         (1 - F.col("longer_documents") / F.lit(total["all_documents"]).cast("long")).alias("quantile"))
