"""Global row positions without gathering rows into one task.

``row_number()`` over a window with no partition moves every row to a single
task.  Instead the rows are range-partitioned and sorted by Spark and written
once to the shared checkpoint folder, which fixes which partition holds each
row.  Each task then numbers its own rows, and a tiny table of per-partition
counts (one row per partition) gives each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.session import reliable_checkpoint


def with_position(frame: DataFrame, order_by: list[str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order_by`` order (keys unique)."""
    placed = reliable_checkpoint(frame.orderBy(*order_by)).withColumn("_part", F.spark_partition_id())
    local = placed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order_by)))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part", "left")
    position = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int")
    return numbered.select(position.alias(name), *frame.columns)
