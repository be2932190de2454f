"""Where one run writes: a folder of CSV outputs and the statement table."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sellerpulse import config as C
from sellerpulse.session import run_dir
from sellerpulse.sinks.folder_table import FolderTable
from sellerpulse.sinks.statement import JdbcTable

# JDBC driver of the embedded Derby database that ships with Spark.
DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


@dataclass(frozen=True)
class Outputs:
    """The output folder of the CSV files and the statement table of a run."""

    root: str
    statement: FolderTable | JdbcTable

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def embedded_statement_table(name: str = "sellerpulse") -> JdbcTable:
    """A statement table in an in-memory Derby database inside the Spark JVM.

    Only a local session can use it: executors elsewhere would not see it.  The
    database lives on the JVM heap, so every run with the same ``name`` replaces
    the one table rather than adding another copy.
    """
    return JdbcTable(f"jdbc:derby:memory:{name};create=true", C.STATEMENT_TABLE,
                     {"driver": DERBY_DRIVER, "isolationLevel": "NONE"})


def private_statement_table() -> JdbcTable:
    """An embedded statement table of its own, for a run that must not share one."""
    return embedded_statement_table(f"sellerpulse_{uuid.uuid4().hex}")


def folder_outputs(root: str) -> Outputs:
    """CSV files and the statement table side by side in one folder."""
    return Outputs(root, FolderTable(f"{root.rstrip('/')}/{C.STATEMENT_TABLE}"))


def default_outputs(spark: SparkSession) -> Outputs:
    """A fresh folder for all outputs under the shared folder."""
    return folder_outputs(run_dir(spark, "outputs"))
