"""CSV files for spreadsheet users: UTF-8 with a byte-order mark.

Spark has no ``utf-8-sig`` encoding, so the mark is written as the first
character of the header (the same leading bytes).  A file without a header
carries the mark on its first value instead.  Quotes are doubled, surrounding spaces are kept,
a null is an empty field and an empty text is ``""``.

Every output is a folder of part files, so a detail file of any size is written in
parallel.  Quoted values may hold line breaks, so a reader takes each part file whole:
a part ends after ``ROWS_PER_FILE`` rows, and the task goes on with the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

ROWS_PER_FILE = 200_000
BOM = "﻿"
# Read-side marker for "no characters at all", so that an unquoted empty field
# is null while a quoted empty field stays an empty text.
_NO_VALUE = "\u0000"

_COMMON = {
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def _with_bom_header(frame: DataFrame, partition_by=()) -> DataFrame:
    first = next(c for c in frame.columns if c not in partition_by)
    return frame.withColumnRenamed(first, BOM + first)


def write_csv(frame: DataFrame, path: str, *, header: bool = True, partition_by=(),
              sort_by=()) -> int:
    """Write ``frame`` as CSV under ``path``, replacing all that was there.

    ``partition_by`` writes one sub-folder per value.  ``sort_by`` orders the rows
    across the part files; adaptive execution makes a small report a single part.
    Returns the rows written, counted by the write job itself.
    """
    ordered = frame.orderBy(*sort_by) if sort_by else frame
    if header:
        out = _with_bom_header(ordered, partition_by)
    else:
        if not sort_by or partition_by:
            raise ValueError("a headerless CSV carries its mark on its first row: name its order")
        # Numbers start at 0 in the first part, which holds the first rows of the order.
        first = F.col(frame.columns[0]).cast("string")
        marked = F.when(F.monotonically_increasing_id() == 0, F.concat(F.lit(BOM), first)).otherwise(first)
        out = ordered.withColumn(frame.columns[0], marked)
    observation = Observation()
    out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = out.write.mode("overwrite").options(**_COMMON).option("header", str(header).lower()).option(
        "partitionOverwriteMode", "static").option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return observation.get["rows"]


def read_csv(spark: SparkSession, path: str, schema: StructType, *, header: bool = True) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with its original schema."""
    reader = (spark.read.options(**_COMMON).option("header", str(header).lower())
              .option("multiLine", "true").option("nullValue", _NO_VALUE)
              .option("emptyValue", ""))
    if header:
        return reader.schema(schema).csv(path)
    first = schema.fields[0]
    text_first = StructType([first.__class__(first.name, StringType(), True)] + schema.fields[1:])
    raw = reader.schema(text_first).csv(path)
    unmarked = F.regexp_replace(F.col(first.name), "^" + BOM, "").cast(first.dataType)
    return raw.withColumn(first.name, unmarked)
