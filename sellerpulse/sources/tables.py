"""Where the job's input tables live and how they are read.

The order system keeps its tables in a database; exports of them may also sit in
a folder as Parquet, ORC or CSV files.  :class:`TableSource` hides which, so every
job reads a table by its name.  All formats go through ``spark.read``, so column
pruning and filter pushdown reach the scan (JDBC included, for ``IN`` filters).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

FILE_FORMATS = ("parquet", "orc", "csv")


def text_columns(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


# Layouts of the lookup tables, all text as exported.  Order tables have no
# fixed names (they are bound by position), so their layout is read from the file.
LOOKUP_SCHEMAS = {
    "account_assign": text_columns("platform", "account", "performance", "createtime"),
    "product": text_columns("productSku", "productTitle", "uk_owner", "us_owner", "de_owner"),
    "sku_lists": text_columns("list_name", "scope", "item_key"),
    "clearance_batches": text_columns("batch", "starts_at"),
    "clearance_items": text_columns("batch", "sku"),
}


@dataclass(frozen=True)
class TableSource:
    """A set of named tables: files ``<root>/<name>.<format>`` or a JDBC database.

    For JDBC, ``root`` is the URL, ``options`` holds driver and credentials, and
    a large table is read by many tasks at once.  ``split_columns`` names a text column
    per table, from whose values ranges of about ``rows_per_task`` rows are found;
    ``partition_predicates`` may list WHERE clauses instead (one task per clause).
    """

    root: str
    format: str = "parquet"
    options: dict = field(default_factory=dict)
    partition_predicates: dict = field(default_factory=dict)
    split_columns: dict = field(default_factory=dict)
    rows_per_task: int = 1_000_000
    # Known layouts skip schema discovery; a table missing here is inspected.
    schemas: dict = field(default_factory=lambda: dict(LOOKUP_SCHEMAS))

    def read(self, spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
        if self.format == "jdbc":
            predicates = self.partition_predicates.get(name) or self._found_ranges(spark, name)
            if predicates:
                return spark.read.jdbc(self.root, name, predicates=list(predicates),
                                       properties=dict(self.options))
            return spark.read.jdbc(self.root, name, properties=dict(self.options))
        if self.format not in FILE_FORMATS:
            raise ValueError(f"unsupported table format {self.format!r}")
        reader = spark.read.options(**self.options)
        schema = schema or self.schemas.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        path = f"{self.root.rstrip('/')}/{name}.{self.format}"
        if self.format == "csv":
            # Exports are text: every column is read as a string, never inferred.
            return reader.option("header", "true").option("inferSchema", "false").csv(path)
        return reader.format(self.format).load(path)

    def _found_ranges(self, spark: SparkSession, name: str) -> list[str]:
        column = self.split_columns.get(name)
        if column is None:
            return []

        def count(length: int, within: str) -> list[tuple[str, int]]:
            """Counted and put in order by the database, whose collation decides what a range holds."""
            prefix = f"SUBSTRING({column}, 1, {length})"
            query = (f"(SELECT {prefix} AS prefix, COUNT(*) AS lines, ROW_NUMBER() OVER (ORDER BY {prefix}) AS place "
                     f"FROM {name} WHERE {column} IS NOT NULL AND SUBSTRING({column}, 1, {length - 1}) = {_quoted(within)} "
                     f"GROUP BY {prefix}) prefixes")
            rows = spark.read.jdbc(self.root, query, properties=dict(self.options)).toDF("prefix", "lines", "place").collect()
            return [(row["prefix"], int(row["lines"])) for row in sorted(rows, key=lambda row: row["place"])]

        return range_predicates(column, key_ranges(count, self.rows_per_task))

    def stream_path(self, name: str) -> str:
        """A path pattern a file stream can watch for the table's files.

        The pattern matches the table's folder or single file by its exact name.
        """
        if self.format == "jdbc":
            raise ValueError("a database table cannot be read as a file stream")
        return f"{self.root.rstrip('/')}/{name}.{self.format[:-1]}[{self.format[-1]}]"

    def layout(self, spark: SparkSession, name: str) -> StructType:
        return self.read(spark, name).schema


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def key_ranges(count: Callable[[int, str], list[tuple[str, int]]], rows_per_range: int, longest: int = 20) -> list[str]:
    """Where to cut a text column so that each range has about so many rows.

    ``count(length, within)`` gives the first ``length`` characters of the keys that start
    with ``within``, in order, with their rows.  Only beginnings with too many rows are
    looked at further, so common ones such as a year cost a few more counts.
    """
    def counted(length: int, within: str) -> list[tuple[str, int]]:
        found = []
        for prefix, rows in count(length, within):
            deeper = rows > rows_per_range and len(prefix) == length < longest
            found += counted(length + 1, prefix) if deeper else [(prefix, rows)]
        return found

    cuts, held = [], 0
    for prefix, rows in counted(1, ""):
        if held and held + rows > rows_per_range:
            cuts.append(prefix)
            held = 0
        held += rows
    return cuts


def range_predicates(column: str, cuts: list[str]) -> list[str]:
    """WHERE clauses of the ranges between the cuts: every row, null keys too, fits exactly one."""
    if not cuts:
        return []
    between = [f"{column} >= {_quoted(low)} AND {column} < {_quoted(high)}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} < {_quoted(cuts[0])} OR {column} IS NULL", *between, f"{column} >= {_quoted(cuts[-1])}"]


def as_source(tables) -> TableSource:
    """Accept a TableSource or a folder path of Parquet tables."""
    if isinstance(tables, TableSource):
        return tables
    return TableSource(str(tables))
