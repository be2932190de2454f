"""A lasting table of Parquet files in a shared folder, replaced without a gap for its readers.

A write first goes to a folder that no reader looks at.  Once it is complete, one more
line in the table's log makes that folder the current one.  A write that fails leaves
the old content as it was.  The log also keeps the column definitions of the first
write; later rows are cast to them, and a value that does not fit fails the write.

A table may consist of parts that are replaced one by one, such as the months of a
history or the batches of a stream.  Every part has two folders that take turns, so the
content before the last write stays on disk until the write after it.  One writer at a
time may change a table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG = "commit bigint, part string, folder string, clears boolean, definition string"
WHOLE = "whole"


@dataclass(frozen=True)
class FolderTable:
    """The table kept under ``path``, a folder that all executors reach."""

    path: str

    def replace(self, frame: DataFrame) -> DataFrame:
        """Make ``frame`` the whole content; returns the rows as stored."""
        return self._write(frame, WHOLE, clears=True)

    def put(self, part: str, frame: DataFrame, partition_by=()) -> DataFrame:
        """Make ``frame`` the content of one part and leave all others; returns it as stored."""
        return self._write(frame, part, partition_by=partition_by)

    def read(self, spark: SparkSession) -> DataFrame:
        log = self._log(spark)
        if not log:
            raise ValueError(f"no table was written to {self.path}")
        return self._open(spark, list(_current(log).values()), _definition(log))

    def _log(self, spark: SparkSession) -> list[Row]:
        log = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/log")
        files = log.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        if not files.exists(log):
            return []
        return spark.read.schema(_LOG).json(log.toString()).orderBy("commit").collect()

    def _open(self, spark: SparkSession, folders: list[str], definition: StructType) -> DataFrame:
        data = f"{self.path}/data"
        stored = spark.read.schema(definition).option("basePath", data)
        return stored.parquet(*[f"{data}/{folder}" for folder in folders]).select(*definition.names)

    def _write(self, frame: DataFrame, part: str, clears: bool = False, partition_by=()) -> DataFrame:
        spark = frame.sparkSession
        log = self._log(spark)
        definition = _definition(log) if log else frame.schema
        base = f"table_part={quote(part, safe='')}/table_turn="
        folder = base + ("1" if _current(log).get(part) == f"{base}0" else "0")
        rows = frame.select(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in definition])
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(f"{self.path}/data/{folder}")
        commit = log[-1]["commit"] + 1 if log else 0
        line = spark.createDataFrame([(commit, part, folder, clears, definition.json())], _LOG)
        line.coalesce(1).write.mode("append").json(f"{self.path}/log")
        return self._open(spark, [folder], definition)


def _current(log: list[Row]) -> dict[str, str]:
    """The folder of each part after the last commit."""
    folders: dict[str, str] = {}
    for row in log:
        if row["clears"]:
            folders.clear()
        folders[row["part"]] = row["folder"]
    return folders


def _definition(log: list[Row]) -> StructType:
    return StructType.fromJson(json.loads(log[0]["definition"]))
