"""Joining order lines to lookups, with a checked choice of join strategy.

A lookup is shipped whole to every executor (broadcast hash join, no shuffle of
the order lines) only when its size is proven to be within the configured row
limit.  The proof is cheap: every lookup is a filter, projection, distinct or
unpivot of a few source tables, so it can never hold more rows than those
tables (times the unpivot width).  The source tables are counted together in
one Spark job, which reads only their row-group metadata.

A lookup that may be larger is joined by shuffling both sides on the key, and the
keys that would fill a task are split.  One pass over the key columns finds them with
a frequent-items sketch; each is then spread over as many pieces as its share of the
lines calls for, and only its own lookup rows are copied to these pieces.  Lines whose
key is null match nothing and are spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A split key gives each task about this many pieces, so that pieces even out.
PIECES_PER_TASK = 4
#: Columns that tell the lines of one key apart.
SPREAD_BY = ("order_code", "sku")


def count_rows(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one job: one scan stage, one tiny shuffle."""
    if not frames:
        return {}
    tagged = [frame.select(F.lit(name).alias("name")) for name, frame in frames.items()]
    counted = reduce(DataFrame.union, tagged).groupBy("name").count().collect()
    rows = {row["name"]: row["count"] for row in counted}
    return {name: rows.get(name, 0) for name in frames}


@dataclass(frozen=True)
class Lookup:
    """A lookup table, the source tables that bound its size, and its join keys.

    ``bound`` is ``{table: multiplier}``.  ``keys`` gives (line expression, lookup column)
    pairs; the lookup's columns must not occur among the lines' columns.
    """

    build: Callable[[], DataFrame]
    bound: dict[str, int]
    keys: Callable[[], list[tuple[Column, str]]]


class LookupSides:
    """Lookups of one plan with proven row bounds and the join strategy they allow.

    ``count_tables`` returns the row counts of named source tables.
    """

    def __init__(self, row_limit: int, count_tables: Callable[[list[str]], dict[str, int]]):
        self.row_limit = row_limit
        self._count_tables = count_tables
        self._lookups: dict[str, Lookup] = {}
        self._frames: dict[str, DataFrame] = {}

    def add(self, name: str, lookup: Lookup) -> None:
        self._lookups[name] = lookup

    def frame(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._lookups[name].build()
        return self._frames[name]

    def row_bounds(self, *names: str) -> dict[str, int]:
        """Upper bounds of the named lookups' row counts (all lookups if none named)."""
        names = names or tuple(self._lookups)
        tables = sorted({t for n in names for t in self._lookups[n].bound})
        counts = self._count_tables(tables)
        return {n: sum(counts[t] * k for t, k in self._lookups[n].bound.items()) for n in names}

    def join(self, lines: DataFrame, *names: str) -> DataFrame:
        """Left joins of the lines to the named lookups, one after the other."""
        bounds = self.row_bounds(*names)
        large = [name for name in names if bounds[name] > self.row_limit]
        pieces = key_pieces(lines, {name: _line_keys(self._lookups[name].keys()) for name in large})
        for name in names:
            side, keys = self.frame(name), self._lookups[name].keys()
            if name in large:
                lines = split_join(lines, side, keys, pieces[name])
            else:
                lines = lines.join(F.broadcast(side), _equal(keys, side), "left")
        return lines


def _line_keys(keys: list[tuple[Column, str]]) -> list[Column]:
    return [expression for expression, _ in keys]


def _equal(keys: list[tuple[Column, str]], side: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [expression == side[column] for expression, column in keys])


def key_pieces(lines: DataFrame, keys: dict[str, list[Column]]) -> dict[str, dict[int, int]]:
    """For each named key, {hash of a key value: pieces to split it into}.

    A value is split if it holds at least one task's fair share of the lines, so there
    are never more of them than tasks.  All keys are measured in one pass; a stream cannot
    be measured and its keys stay whole.
    """
    if not keys or lines.isStreaming:
        return {name: {} for name in keys}
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes = {name: F.when(~_any_null(columns), F.xxhash64(*columns)) for name, columns in keys.items()}
    frequent = [F.call_function("approx_top_k", value, F.lit(tasks), F.lit(tasks * 8)).alias(name)
                for name, value in hashes.items()]
    found = lines.agg(F.count("*").alias("_lines"), *frequent).first()
    return {name: {top["item"]: math.ceil(PIECES_PER_TASK * tasks * top["count"] / found["_lines"])
                   for top in found[name] or [] if top["item"] is not None and top["count"] * tasks >= found["_lines"]}
            for name in keys}


def _any_null(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [column.isNull() for column in columns])


def split_join(lines: DataFrame, side: DataFrame, keys: list[tuple[Column, str]], pieces: dict[int, int]) -> DataFrame:
    """Left join by shuffle in which each key of ``pieces`` is spread over that many pieces."""
    expressions = _line_keys(keys)
    spread = F.xxhash64(*SPREAD_BY, *expressions)
    whole = F.lit(0).cast("long")
    if pieces:
        split = lines.sparkSession.createDataFrame(list(pieces.items()), "_split_key long, _pieces int")
        lines = lines.join(F.broadcast(split), F.xxhash64(*expressions) == F.col("_split_key"), "left")
        piece = F.when(F.col("_pieces").isNotNull(), F.pmod(spread, F.col("_pieces"))).otherwise(whole)
        columns = [side[column] for _, column in keys]
        copied = side.join(F.broadcast(split), F.xxhash64(*columns) == F.col("_split_key"), "left")
        numbers = F.sequence(whole, F.coalesce(F.col("_pieces"), F.lit(1)).cast("long") - 1)
        side = copied.select(*side.columns, F.explode(numbers).alias("_piece"))
    else:
        # Exploded, as a plain constant would be left out of the keys that decide a line's task.
        piece, side = whole, side.select("*", F.explode(F.array(whole)).alias("_piece"))
    piece = F.when(_any_null(expressions), spread).otherwise(piece)
    joined = lines.join(side, _equal(keys, side) & (piece == side["_piece"]), "left")
    return joined.drop("_piece", "_split_key", "_pieces")
