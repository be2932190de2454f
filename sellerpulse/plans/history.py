"""A lasting history of order lines, kept after the order tables move on to newer extracts.

Every extract is one part of the history, laid out by payment month.  Loading an
extract again replaces its part and no other.  Lines whose payment time cannot be read
belong to no month; they are kept beside the history as stored text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerpulse import config as C
from sellerpulse.functions.calendar import assignment_month
from sellerpulse.functions.parsing import parse_timestamp
from sellerpulse.sinks.folder_table import FolderTable
from sellerpulse.sources.orders import coerce_types, read_orders


@dataclass(frozen=True)
class OrderHistory:
    """The history table and the quarantine table of one folder."""

    root: str

    @property
    def lines(self) -> FolderTable:
        return FolderTable(f"{self.root.rstrip('/')}/order_history")

    @property
    def quarantine(self) -> FolderTable:
        return FolderTable(f"{self.root.rstrip('/')}/order_quarantine")


def extract_months(as_of: dt.date) -> dict[str, str]:
    """The month each order table was extracted for: the assignment month and the one before."""
    current = assignment_month(as_of)
    before = dt.datetime.strptime(current, "%Y%m") - dt.timedelta(days=1)
    return {C.CURRENT: current, C.PRIOR: before.strftime("%Y%m")}


def load_extract(orders: DataFrame, month: str, history: OrderHistory) -> DataFrame:
    """Replace one extract's part of the history and quarantine; returns its history rows."""
    readable = parse_timestamp(F.col("paid_at")).isNotNull()
    extract = F.lit(month).alias("extract_month")
    dated = coerce_types(orders.where(readable)).select(
        "*", extract, F.date_format("paid_at", "yyyyMM").alias("paid_month"))
    history.quarantine.put(month, orders.where(~readable).select("*", extract))
    return history.lines.put(month, dated, partition_by=["paid_month"])


def load_order_history(spark: SparkSession, tables, history: OrderHistory,
                       config: C.RunConfig = C.DEFAULT_CONFIG) -> DataFrame:
    """Load both order tables whole: all platforms, sites and SKUs, typed but by no business rule."""
    current, prior = (load_extract(read_orders(spark, tables, period), month, history)
                      for period, month in extract_months(config.as_of).items())
    return current.union(prior)
