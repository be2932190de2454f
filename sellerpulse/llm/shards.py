"""Cutting records into shards of near-equal bytes by sampled range splitters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.llm.frames import saved

RANGE_BYTES = 16 << 20
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 20


def weighted_splitters(sizes: DataFrame, ranges: int, samples_per_range: int = SAMPLES_PER_RANGE) -> np.ndarray:
    """Quantiles of ``key`` by ``size``, from a sample where a record's chance grows with its size.

    Each record draws an exponential time that passes faster the larger it is; the
    earliest records are the sample.  The draw is a hash, so a rerun gives the same.
    """
    chance = (F.shiftrightunsigned(F.xxhash64("key", "tie", F.lit("draw")), 11) + 0.5) * 2.0 ** -53
    drawn = sizes.select("key", (-F.log(chance) / F.col("size")).alias("time")).orderBy("time", "key").limit(
        ranges * samples_per_range)
    keys = np.sort(drawn.toArrow()["key"].to_numpy())
    return np.unique(keys[(np.arange(1, ranges) * len(keys)) // ranges]) if len(keys) else keys


def shard_by_size(records: DataFrame, n_shards: int, key: Column, size: Column, tie: Column,
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All rows and columns plus ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, 2, ... in the shard).

    Records go in ranges of ``key`` (any long) that hold about ``range_bytes`` each.  A
    range that is overfull, say because one key has a third of the data, is divided
    further by ``tie``, a hash that tells its records apart.  Shards are runs of
    ranges cut where their bytes are equal: they differ by about one record.  Each
    record moves once.  ``size`` must be positive; columns named like the new ones
    are replaced; an empty table gives none.
    """
    light = saved(records.select(key.cast("long").alias("key"), tie.cast("long").alias("tie"), size.cast("long").alias("size")))
    total = light.agg(F.sum("size")).first()[0] or 0
    ranges = int(min(max(4 * n_shards, total // range_bytes), MAX_RANGES))
    splitters = weighted_splitters(light, ranges)

    def placed(divisions: np.ndarray):
        first = np.cumsum(divisions) - divisions

        @F.pandas_udf("long")
        def place(keys: pd.Series, ties: pd.Series) -> pd.Series:
            at = np.searchsorted(splitters, keys.to_numpy(), "right")
            return pd.Series(first[at] + ties.to_numpy() % divisions[at])

        return place

    def totals(place) -> pd.DataFrame:
        return (light.groupBy(place("key", "tie").alias("part")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
                .toPandas().sort_values("part"))

    whole = np.ones(len(splitters) + 1, np.int64)
    sums = totals(placed(whole))
    goal = max(1, total / ranges)
    whole[sums["part"].to_numpy(np.int64)] = np.ceil(sums["bytes"].to_numpy(float) / (2 * goal)).astype(np.int64)
    place = placed(whole)
    sums = totals(place)
    parts, before_bytes = sums["part"].to_numpy(np.int64), (sums["bytes"].cumsum() - sums["bytes"]).to_numpy(np.int64)
    before_rows = (sums["rows"].cumsum() - sums["rows"]).to_numpy(np.int64)

    # Where each shard starts: look inside the few ranges that hold a boundary.
    bounds = np.array([total * k // n_shards for k in range(1, n_shards)], np.int64)
    cut = np.unique(np.searchsorted(before_bytes, bounds, "right") - 1) if len(parts) else np.zeros(0, np.int64)
    inside = light.select(place("key", "tie").alias("part"), "key", "tie", "size").where(F.col("part").isin(parts[cut].tolist()))
    run = Window.partitionBy("part").orderBy("key", "tie")
    ran = inside.select("part", F.sum("size").over(run.rowsBetween(Window.unboundedPreceding, 0)).alias("bytes"),
                        F.row_number().over(run).alias("row"))
    starts = [0]
    base = dict(zip(parts.tolist(), zip(before_bytes.tolist(), before_rows.tolist())))
    wanted = {k: parts[np.searchsorted(before_bytes, b, "right") - 1] for k, b in enumerate(bounds.tolist())} if len(parts) else {}
    if wanted:
        tests = [F.count(F.when((F.col("part") == int(p)) & (F.col("bytes") <= int(bounds[k]) - base[p][0]), 1)).alias(f"n{k}")
                 for k, p in wanted.items()]
        starts += [base[p][1] + n for p, n in zip(wanted.values(), ran.agg(*tests).first())]

    @F.pandas_udf("long")
    def rows_before(part: pd.Series) -> pd.Series:
        return pd.Series(before_rows[np.searchsorted(parts, part.to_numpy())])

    columns = [c for c in records.columns if c not in ("shard", "slot")]
    moved = records.select(F.struct(*columns).alias("record"), key.cast("long").alias("key"), tie.cast("long").alias("tie")).withColumn(
        "part", place("key", "tie"))
    position = rows_before("part") + F.row_number().over(Window.partitionBy("part").orderBy("key", "tie")) - 1
    begun = F.filter(F.lit(starts), lambda s: s <= F.col("position"))
    return moved.select("record", position.alias("position")).select(
        "record.*", (F.size(begun) - 1).alias("shard"), (F.col("position") - F.array_max(begun)).alias("slot"))
