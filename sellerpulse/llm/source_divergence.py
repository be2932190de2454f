"""How far the wording of sources differs, language by language, in exact whole numbers.

Each source gives every term of its language a share, smoothed by one count.  Two
sources are compared over the whole vocabulary, yet most terms are rare and have the
same counts everywhere.  So the vocabulary is reordered: terms with equal counts in all
sources come together, and each source's column becomes runs of one count.  A pair of
sources is read run by run: between two boundaries of either column, the difference of
one term times the number of terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerpulse.llm.frames import map_batches, saved

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000

#: ASCII letters in lower case; all other ASCII characters separate terms.
_TERM_BYTES = bytes(byte if byte >= 128 else ord(chr(byte).lower()) if chr(byte).isalpha() else 32
                    for byte in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents per source, counted batch by batch.

    All rows of a term come to one task, so what follows can look at the term as a whole.
    """
    def run(batches):
        for batch in batches:
            terms, holders = defaultdict(Counter), defaultdict(Counter)
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = text.encode().translate(_TERM_BYTES).split()
                terms[lang, source].update(words)
                holders[lang, source].update(set(words))
            for (lang, source), counts in terms.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(counts), pa.string()), pa.array([source] * len(counts), pa.string()),
                     pa.array([word.decode() for word in counts], pa.string()), pa.array(counts.values(), pa.int64()),
                     pa.array([holders[lang, source][word] for word in counts], pa.int64())],
                    names=["lang", "source", "term", "n", "docs"])

    partial = map_batches(docs.select("lang", "source", "text"), run,
                          "lang string, source string, term string, n long, docs long")
    return partial.repartition("term", "lang").groupBy("term", "lang", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / total), digit groups at a time so that nothing overflows."""
    share, rest = np.divmod(counts.astype(np.int64) + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digits
    return share + 1


def _pair_values(columns: dict, totals: dict, end: int) -> list[tuple[str, str, int]]:
    """Differences of all pairs over one stretch of the vocabulary; columns hold (starts, counts)."""
    encoded = {source: (starts, shares(counts, totals[source])) for source, (starts, counts) in columns.items()}
    values = []
    for source, other in permutations(encoded, 2):
        (own_starts, own), (other_starts, others) = encoded[source], encoded[other]
        cuts = np.union1d(own_starts, other_starts)
        p = own[np.searchsorted(own_starts, cuts, "right") - 1]
        q = others[np.searchsorted(other_starts, cuts, "right") - 1]
        values.append((source, other, int(((p - q) ** 2 // q * np.diff(cuts, append=end)).sum())))
    return values


def _run_lengths(lengths: np.ndarray, held: list, sources: list[str]) -> dict:
    """Each source's column over rows that stand for ``lengths`` terms: run starts and counts."""
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    filled: dict[str, tuple[list, list]] = {source: ([], []) for source in sources}
    for row, counts in enumerate(held):
        for entry in counts:
            filled[entry["source"]][0].append(row)
            filled[entry["source"]][1].append(entry["n"])
    columns = {}
    for source, (rows, counts) in filled.items():
        column = np.zeros(len(held), np.int64)
        column[rows] = counts
        changed = np.concatenate(([True], column[1:] != column[:-1]))
        columns[source] = starts[changed], column[changed]
    return columns


def compare_sources(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the difference of each pair of sources over all kept terms.

    ``groups`` has one row per language and source with its smoothed total.  It is sent to
    all tasks: the result holds every pair of its rows, so it is by far the smaller table.
    """
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for row in groups.select("lang", "source", "total").toLocalIterator():
        totals[row["lang"]][row["source"]] = row["total"]
    rows = kept.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("n", "source"))).alias("held"))
    alike = rows.groupBy("lang", "held").agg(F.count("*").alias("terms"))
    ordered = alike.repartitionByRange("lang", "held").sortWithinPartitions("lang", "held")

    def run(batches):
        summed: Counter = Counter()
        for batch in batches:
            listed = batch.to_pylist()
            for lang, part in groupby(listed, key=lambda row: row["lang"]):
                part = list(part)
                lengths = np.array([row["terms"] for row in part], np.int64)
                columns = _run_lengths(lengths, [row["held"] for row in part], list(totals[lang]))
                for source, other, value in _pair_values(columns, totals[lang], int(lengths.sum())):
                    summed[lang, source, other] += value
        if summed:
            keys = list(zip(*summed))
            yield pa.RecordBatch.from_arrays([*(pa.array(key, pa.string()) for key in keys),
                                              pa.array(summed.values(), pa.int64())], names=["lang", "source", "item", "value"])

    schema = "lang string, source string, item string, value long"
    other = groups.select("lang", F.col("source").alias("item"))
    none = groups.join(other, "lang").where("source != item").select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    return map_batches(ordered, run, schema).union(none).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): terms a source uses more than its language does.

    ``kept`` has each term's count in the source, ``n``, and in the language, ``lang_n``.
    """
    lang_totals = groups.groupBy("lang").agg((F.sum("words") + F.first("terms")).alias("lang_total"))

    def share(count: str, total: str):
        return F.expr(f"1 + cast({SCALE} as decimal(18,0)) * ({count} + 1) div {total}").cast("long")

    compared = (kept.join(groups, ["lang", "source"]).join(lang_totals, "lang")
                .select("lang", "source", F.col("term").alias("item"),
                        share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q")))
    return compared.where("p > q").selectExpr("lang", "source", "item", "(p - q) * (p - q) div q as value")


def audit_sources(docs: DataFrame) -> DataFrame:
    """Rank, per language and source, the other sources by difference and the typical terms.

    ``docs`` has text, lang and source; null counts as empty in each.  Terms are runs of
    letters and non-ASCII characters in at least 3 documents of the language.  Part ``pair``
    ranks all other sources of the language, part ``term`` the 200 most typical terms; ties
    go by name.  A source without terms still has its pairs, a lone source has none, and an
    empty table gives an empty result.  Repeated rows count each time.
    """
    filled = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    term = Window.partitionBy("term", "lang")
    counts = count_terms(filled).withColumns({"holders": F.sum("docs").over(term), "lang_n": F.sum("n").over(term)})
    kept = saved(counts.where(F.col("holders") >= MIN_DOCUMENTS).select("lang", "source", "term", "n", "lang_n"))
    words = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    terms = kept.groupBy("lang").agg(F.countDistinct("term").alias("terms"))
    groups = saved(filled.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(terms, "lang", "left")
                   .na.fill(0, ["words", "terms"]).withColumn("total", F.col("words") + F.col("terms")))
    pairs = compare_sources(kept, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    typical = typical_terms(kept, groups).select("lang", "source", F.lit("term").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    top = typical.withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS)
    return pairs.withColumn("rank", rank).union(top)
