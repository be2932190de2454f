"""The statement table kept in a database.

The table is replaced on every run.  Spark's JDBC writer truncates the table and
then inserts, keeping its column definitions.  Truncation happens before the
insert job runs, so the input is first computed completely and checkpointed to
the shared checkpoint folder: a failure while computing it leaves the old
content in place.  The write itself is not atomic, as in any truncate-and-load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from sellerpulse import config as C
from sellerpulse.session import reliable_checkpoint


@dataclass(frozen=True)
class JdbcTable:
    """A table in a database reached through JDBC."""

    url: str
    table: str = C.STATEMENT_TABLE
    properties: dict = field(default_factory=dict)
    # Rows per INSERT batch and parallel connections for large writes.
    batch_size: int = 10_000
    write_partitions: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        props = {"preferTimestampNTZ": "true", **self.properties}
        return spark.read.jdbc(self.url, self.table, properties=props)

    def replace(self, frame: DataFrame) -> DataFrame:
        """Truncate the table and insert ``frame``, computed first; returns the computed rows."""
        ready = reliable_checkpoint(frame)
        rows = ready.repartition(self.write_partitions) if self.write_partitions else ready
        (rows.write.mode("overwrite")
         .option("truncate", "true")
         .option("batchsize", str(self.batch_size))
         .jdbc(self.url, self.table, properties=dict(self.properties)))
        return ready
