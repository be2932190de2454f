"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellerpulse.llm.words import Texts, slices
from sellerpulse.session import shared_dir

#: A table of at most this many rows may be sent whole to every executor.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(frame: DataFrame) -> DataFrame:
    """Compute once, into the shared checkpoint folder, so lost executors cost no rerun."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def saved_without_shuffles(frame: DataFrame) -> DataFrame:
    """:func:`saved` for steps that shuffle much: their shuffle files go as soon as the result is stored."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    conf = frame.sparkSession.conf
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        # Only frames made while the setting is on follow it.
        return saved(frame.select("*"))
    finally:
        conf.set(setting, before)


def broadcast_if_small(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table for broadcast if its counted rows are within the bound."""
    return F.broadcast(frame) if frame.count() <= rows else frame


def map_batches(frame: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow``, with this package importable by workers started in another folder."""
    frame.sparkSession.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return frame.mapInArrow(run, schema)


def annotate(frame: DataFrame, text: str, schema: str, prepare: Callable[[], Callable[..., Iterable]],
             carry: Iterable[str] | None = None, beside: str | None = None) -> DataFrame:
    """Append columns computed from whole texts, some megabytes of rows at a time.

    ``prepare`` runs once per task and returns the function that turns a run of
    texts into one array per column of ``schema``.  ``carry`` names the input
    columns to keep (all by default); one that a new column is named like is
    replaced.  The function also gets the same rows of the column ``beside``, if named.
    Null texts count as empty.
    """
    added = StructType.fromDDL(schema)
    kept = [c for c in (frame.columns if carry is None else carry) if c not in added.names]
    out = StructType([frame.schema[c] for c in kept] + added.fields)
    source = frame.select(F.col(text).cast("string").alias("text"), F.struct(*kept).alias("kept")
                          if kept else F.lit(None).cast("struct<x:int>").alias("kept"),
                          *([F.col(beside).alias("beside")] if beside else []))

    def run(batches):
        work = prepare()
        for batch in batches:
            rest = batch.column(1)
            for at, to, texts in slices(batch.column(0)):
                columns = rest.slice(at, to - at).flatten() if kept else []
                yield pa.RecordBatch.from_arrays(
                    [*columns, *(x if isinstance(x, pa.Array) else pa.array(x) for x in work(texts, *(c.slice(at, to - at) for c in batch.columns[2:])))],
                    names=out.names)

    return map_batches(source, run, out)
