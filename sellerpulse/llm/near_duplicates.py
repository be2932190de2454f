"""Near-duplicate classes from weighted minwise signatures made by hashed darts.

A text is the weighted set of its five-word shingles, each weighing as often as it
occurs.  Every unit of weight is a region into which darts fall at hashed times,
the same in every text.  Each dart hits one coordinate of the signature, and each
coordinate keeps the earliest dart, so two signatures agree there with the
probability of their weighted Jaccard similarity.  Texts that share a band of
coordinates are compared exactly, and linked texts form classes.  First each text is
compared with one pivot of its band; where that leaves several classes in a band,
all its texts of different classes are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.frames import annotate, map_batches, saved
from sellerpulse.llm.words import Texts, mix, slices, window_hashes

SHINGLE = 5
MIN_SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 6
#: Texts of a large band are compared in blocks of about so many bytes, counting TEXT_BYTES more for each text.
BLOCK_BYTES = 4 << 20
TEXT_BYTES = 4096
_COLUMNS = 8192
#: Links and roots are kept in partitions of about so many rows, so that few links take few tasks.
ROWS_PER_PARTITION = 250_000
_STEP = np.uint64(0xD1B54A32D192ED03)
_EMPTY = np.iinfo(np.uint64).max


def unit_regions(texts: Texts, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each unit of shingle weight; a text of fewer words is one shingle."""
    row, words = texts.words()
    windows = window_hashes(words, shingle)
    whole = np.flatnonzero(row[:len(windows)] == row[shingle - 1:])
    counts = np.bincount(row, minlength=len(texts))
    brief = np.flatnonzero((counts > 0) & (counts < shingle))
    firsts = np.cumsum(counts) - counts
    tiny = [window_hashes(words[firsts[r]:firsts[r] + counts[r]], int(counts[r]))[0] for r in brief]
    row = np.concatenate([row[whole], brief])
    values = np.concatenate([windows[whole], np.array(tiny, np.uint64)])
    keys = values ^ mix(np.arange(len(texts), dtype=np.uint64))[row]
    order = np.argsort(keys)
    starts = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]])[:len(row)])
    copy = np.empty(len(row), np.uint64)
    copy[order] = np.arange(len(row)) - np.repeat(starts, np.diff(np.append(starts, len(row))))
    return row, values + copy * _STEP


def signatures(row: np.ndarray, regions: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """The earliest dart at each of ``size`` coordinates, for every row that has regions."""
    out = np.full((n_rows, size), _EMPTY, np.uint64)
    weight = np.bincount(row, minlength=n_rows)
    until = (size * math.log(size) + 2 * size) / np.maximum(weight, 1)  # expect so many darts in all
    regions = mix(regions)
    while len(row):
        cells, owner, time, nth = regions, row, np.zeros(len(row)), 0
        while len(cells):
            many = 1 if nth < 4 else 16  # texts of few shingles need many darts of each
            darts = mix(cells[:, None] + np.arange(nth + 1, nth + many + 1, dtype=np.uint64) * _STEP)
            waits = -np.log(((darts >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53)
            waits[:, 0] += time
            times = np.cumsum(waits, 1)
            hit = times <= until[owner][:, None]
            who = np.repeat(owner, hit.sum(1))
            found, when = mix(darts[hit]), times[hit].astype(np.float32).view(np.uint32).astype(np.uint64)
            place = who * size + ((found >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(out.reshape(-1), place, (when << np.uint64(32)) | (found & np.uint64(0xFFFFFFFF)))
            go_on = hit[:, -1]
            cells, owner, time, nth = cells[go_on], owner[go_on], times[go_on, -1], nth + many
        lacking = (out == _EMPTY).any(1) & (weight > 0)  # rarely: let more time pass for these
        until = until * 2
        again = lacking[row]
        row, regions = row[again], regions[again]
    return out


def band_keys(docs: DataFrame, text: str, carry: list[str], bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Append ``bands``, one hash per band of the signature; empty where a text has no word."""
    def prepare():
        def work(texts: Texts):
            row, regions = unit_regions(texts)
            found = signatures(row, regions, len(texts), bands * band_rows).reshape(-1, bands, band_rows)
            keys = np.zeros(found.shape[:2], np.uint64)
            for k in range(band_rows):
                keys = mix(keys + found[:, :, k])
            keys = mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
            some = np.bincount(row, minlength=len(texts)) > 0
            bounds = np.append(0, np.cumsum(some * bands)).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[some].ravel()))]

        return work

    return annotate(docs, text, "bands array<bigint>", prepare, carry)


def similar_pairs(pairs: DataFrame, texts: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Of pairs (a, b) of text keys, those whose texts are at least that similar."""
    keys = pairs.select("a").union(pairs.select("b")).distinct()
    wanted = saved(texts.join(keys, texts["node"] == keys["a"], "left_semi").dropDuplicates(["node"]))
    both = (pairs.join(wanted.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(wanted.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))

    def run(batches):
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            for at, to, texts_a in slices(left):
                _, _, texts_b = next(slices(right.slice(at, to - at), 1 << 62))
                (row_a, a), (row_b, b) = unit_regions(texts_a), unit_regions(texts_b)
                rows = np.concatenate([row_a, row_b])
                keys = np.concatenate([a, b]) ^ mix(rows.astype(np.uint64))
                order = np.argsort(keys, kind="stable")
                shared = np.bincount(rows[order[1:][keys[order[1:]] == keys[order[:-1]]]], minlength=to - at)
                total = np.bincount(rows, minlength=to - at) - shared
                close = shared >= min_similarity * total - 1e-9
                yield batch.slice(at, to - at).select([0, 1]).filter(pa.array(close))

    return map_batches(both, run, "a binary, b binary")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the least node it reaches."""
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    parts = math.ceil((edges.count() + 1) / ROWS_PER_PARTITION)
    edges = saved(edges.coalesce(parts))
    roots = saved(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                  .select("node", F.least("node", "least").alias("root")).coalesce(parts))
    while True:
        told = (edges.join(roots.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("told")))
        nearer = roots.join(told, "node").select("node", F.col("root").alias("was"), F.least("root", "told").alias("via"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("beyond"))
        step = saved(nearer.join(jump, "via").select("node", "was", F.least("via", "beyond").alias("root")).coalesce(parts))
        roots = step.select("node", "root")
        if step.where("root <> was").isEmpty():
            return roots


def _band_members(rows: DataFrame) -> DataFrame:
    """(key, node, size, weight) of each text in each band that it shares; the weight counts the texts it meets there.

    The original of a group of edited copies is nearer to all of them than they are
    to one another, so it meets the most.
    """
    bands = (rows.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands"), F.first("size").alias("size"))
             .select("node", "size", F.explode("bands").alias("key")))
    shared = bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return saved(bands.join(shared, "key").groupBy("node")
                 .agg(F.first("size").alias("size"), F.sum("n").alias("weight"), F.collect_list("key").alias("keys"))
                 .select("node", "size", "weight", F.explode("keys").alias("key")))


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Each text with the pivot of its band, the text of most weight: this links most of a large group cheaply."""
    pivots = members.groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("pivot"))
    return members.join(pivots, "key").where("node <> pivot").select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()


def _block_pairs(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, i, j, node, root, left): the texts of every two blocks to compare, for bands still in several classes.

    The largest class of a band is never compared with itself, so its texts lie in
    blocks of their own and meet only the blocks of all other classes.  Bands of two
    texts are left out: the pivot was compared with the other.
    """
    rooted = members.join(roots, "node", "left").select("key", "node", "size", F.coalesce("root", "node").alias("root"))
    classes = rooted.groupBy("key", "root").agg(F.sum(F.col("size") + TEXT_BYTES).alias("bytes"), F.count("*").alias("n"))
    bands = (classes.groupBy("key").agg(F.max(F.struct("bytes", "root")).alias("main"), F.sum("bytes").alias("bytes"),
                                        F.sum("n").alias("n"), F.count("*").alias("classes"))
             .where("classes > 1 and n > 2"))
    blocks = lambda size: F.ceil(size / BLOCK_BYTES).cast("int")
    small = F.col("bytes") <= BLOCK_BYTES
    bands = saved(bands.select("key", F.when(~small, F.col("main.root")).alias("main"),
                               F.when(small, 1).otherwise(blocks(F.col("bytes") - F.col("main.bytes"))).alias("others"),
                               F.when(small, 0).otherwise(blocks(F.col("main.bytes"))).alias("mains")))
    is_main = F.coalesce(F.col("root") == F.col("main"), F.lit(False))
    salt = F.xxhash64("node", "key")
    placed = rooted.join(bands, "key").select(
        "key", "node", "root",
        F.when(is_main, F.col("others") + F.pmod(salt, "mains")).otherwise(F.pmod(salt, "others")).cast("int").alias("block"),
        F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains")).alias("meets"))
    return (placed.select("key", "node", "root", "block", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)).alias("other"))
            .select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "root",
                    (F.col("block") <= F.col("other")).alias("left")))


def joining_links(classes: np.ndarray, left: np.ndarray, texts: Texts, min_similarity: float) -> list[tuple[int, int]]:
    """Pairs of classes joined by similar texts, without those that earlier pairs imply.

    Every text on the left is compared with every one that is not, or with all if all are on the left.
    """
    row, regions = unit_regions(texts)
    total = np.bincount(row, minlength=len(texts)).astype(float)
    _, column, often = np.unique(regions, return_inverse=True, return_counts=True)
    common = often > 1
    number = np.cumsum(common) - 1
    row, column = row[common[column]], number[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    one = np.flatnonzero(left)
    two = one if left.all() else np.flatnonzero(~left)
    shared = np.zeros((len(one), len(two)))
    for low in range(0, int(common.sum()), _COLUMNS):
        begin, end = np.searchsorted(column, [low, low + _COLUMNS])
        has = np.zeros((len(texts), min(_COLUMNS, int(common.sum()) - low)), np.float32)
        has[row[begin:end], column[begin:end] - low] = 1
        shared += has[one] @ has[two].T
    close = shared >= min_similarity * (total[one][:, None] + total[two] - shared) - 1e-9
    a, b = np.nonzero(close & (classes[one][:, None] != classes[two]))
    above = list(range(int(classes.max(initial=0)) + 1))

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = above[above[x]]
            x = above[x]
        return x

    out = []
    for x, y in np.unique(np.stack([classes[one[a]], classes[two[b]]], 1), axis=0).tolist():
        if top(x) != top(y):
            above[top(x)] = top(y)
            out.append((x, y))
    return out


def _links_between_classes(members: DataFrame, roots: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Links (a, b) between the roots of classes that hold similar texts in one band."""
    blocks = saved(_block_pairs(members, roots))
    keys = blocks.select("node").distinct()
    wanted = texts.join(keys, "node", "left_semi").dropDuplicates(["node"])

    def compare(table: pa.Table) -> pa.Table:
        text = table["text"].combine_chunks()
        roots = table["root"].combine_chunks().dictionary_encode()
        _, _, whole = next(slices(text, 1 << 62))
        found = joining_links(roots.indices.to_numpy(), table["left"].to_numpy(), whole, min_similarity)
        names = roots.dictionary
        return pa.table({"a": names.take(pa.array([x for x, _ in found], pa.int64())),
                         "b": names.take(pa.array([y for _, y in found], pa.int64()))})

    return blocks.join(wanted, "node").groupBy("key", "i", "j").applyInArrow(compare, "a binary, b binary")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                           min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, its ``class_id`` and the ``node`` of its text.

    The class id is the least document id of the class.  Equal texts are one node
    and always one class, without comparing them.  Texts that share a band are compared
    with the one that meets most others; then, where a band still holds several classes,
    all its texts of different classes are compared.  A large group around one original thus
    costs comparisons in proportion to its size, and no link inside a band is missed.  A null
    text is alone in its class (node null); a text without words equals only its copies.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text).cast("string").alias("text"))
    texts = source.select("doc_id", "text", F.unhex(F.md5("text")).alias("node"), F.octet_length("text").alias("size"))
    rows = saved(band_keys(texts, "text", ["doc_id", "node", "size"]))
    members = _band_members(rows)

    by_node = texts.select("node", "text")
    links = saved(similar_pairs(_pivot_pairs(members), by_node, min_similarity))
    roots = components(links)
    more = saved(_links_between_classes(members, roots, by_node, min_similarity))
    if not more.isEmpty():
        roots = components(links.union(more))

    firsts = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    least = roots.join(firsts, "node").groupBy("root").agg(F.min("first_id").alias("class_id"))
    linked = roots.join(least, "root").select("node", "class_id")
    classes = saved(firsts.where("n > 1").join(linked, "node", "full_outer")
                    .select("node", F.coalesce("class_id", "first_id").alias("class_id")))
    return rows.select("doc_id", "node").join(classes, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "node")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                            min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row of every class: the one with the least id, with all its columns.

    Rows that repeat both id and text count as one.
    """
    classes = saved(near_duplicate_classes(docs, id_column, text, min_similarity))
    heads = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "node")).alias("head")).select("head.*")
    repeated = saved(classes.groupBy("doc_id", "node").count().where("count > 1").drop("count"))

    def matching(keys: DataFrame) -> DataFrame:
        node = F.unhex(F.md5(docs[text].cast("string")))
        return docs.join(keys, docs[id_column].eqNullSafe(keys["doc_id"]) & node.eqNullSafe(keys["node"]), "left_semi")

    if repeated.isEmpty():
        return matching(heads)
    again = heads.intersect(repeated)
    return matching(heads.subtract(repeated)).union(matching(again).dropDuplicates([id_column, text]))
