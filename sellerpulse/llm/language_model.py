"""An n-gram language model held in one log-frequency Bloom filter.

The filter stores, for each n-gram of the training texts, one entry per doubling
of its count.  Probing level after level until one is missing gives the count to
within a factor of two; smoothed probabilities are computed from such probes.  The
filter is built in hash ranges by many tasks and grows with the training texts.  It
is broadcast if its measured size is within a bound; a larger one stays where it is,
and each n-gram is sent once to the range that knows it.  Exact word counts give a
unigram base line beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from sellerpulse.llm.frames import annotate, map_batches, saved
from sellerpulse.llm.words import LOWER_CODES, SPACES, Texts, mix, slices, window_hashes

ORDER = 2
#: What the lower order weighs, in counts of the context; for single words it is one count per distinct word.
SMOOTHING = 30.0
BITS_PER_ENTRY = 10
#: The filter is broadcast up to this size; of a larger one, every range answers for its own n-grams.
MAX_FILTER_BYTES = 256 << 20
#: Texts that ask a larger filter do so in pieces of about so many bytes.
PIECE_BYTES = 4 << 20
#: One task answers about so many bytes of n-gram keys; a range that is asked for more answers in several tasks.
ASKED_BYTES = 64 << 20
#: Exact counts of at most so many frequent words are broadcast; all others are joined.
FREQUENT_WORDS = 1 << 19
_KEYS_AT_ONCE = 2_000_000
_LEVEL = 0xC2B2AE3D27D4EB4F
END = np.uint64(0x5851F42D4C957F2D)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of each lower-cased word, with one end after each text."""
    row, words = texts.words(SPACES, LOWER_CODES)
    ends = np.searchsorted(row, np.arange(len(texts)), "right")
    return np.insert(row, ends, np.arange(len(texts))), np.insert(words, ends, END)


def ngrams(row: np.ndarray, keys: np.ndarray, order: int) -> np.ndarray:
    """The key of the n-gram that ends at each token; before a text stand ends."""
    if order == 1:
        return keys
    padded = np.concatenate([np.full(order - 1, END), keys])
    # Tokens before a text's first are the previous text's last: replace all but its end.
    place = np.arange(len(row)) - np.searchsorted(row, row)
    parts = [np.where(place >= back, padded[order - 1 - back:len(padded) - back], END) for back in range(order - 1, -1, -1)]
    out = np.zeros(len(keys), np.uint64)
    for part in parts:
        out = mix(out + part)
    return out


def _distinct(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if counts is None:
        return keys[starts], np.diff(np.append(starts, len(keys)))
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _gathered(batches, make):
    """Keys of many slices of a text column, counted together some millions at a time."""
    held, size = [], 0
    for batch in batches:
        for _, _, texts in slices(batch.column(0)):
            held.append(make(texts))
            size += len(held[-1])
            if size >= _KEYS_AT_ONCE:
                yield _distinct(np.concatenate(held))
                held, size = [], 0
    if size:
        yield _distinct(np.concatenate(held))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, count) of every token of a one-column frame of texts."""
    def run(batches):
        for keys, counts in _gathered(batches, lambda t: tokens(t)[1]):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "count"])

    return map_batches(texts, run, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The hash range of each key."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash ranges that sorted keys fall into, and the places where one ends and the next begins."""
    part = _part_of(keys, parts)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    return part[starts], np.append(starts, len(part))


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The runs of values between the cuts, each as one binary value."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column, kind) -> np.ndarray:
    """All values of a column made by :func:`_packed`, in order."""
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in column)])


def _places(keys: np.ndarray, level: int, start, size) -> tuple[np.ndarray, np.ndarray]:
    """The filter word of each entry and its four bits there."""
    entry = mix(keys + np.uint64(level * _LEVEL % 2 ** 64))
    at = start + (((entry >> np.uint64(32)) * size) >> np.uint64(32))
    bits = np.zeros(len(keys), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << ((entry >> np.uint64(6 * k)) & np.uint64(63))
    return at.astype(np.int64), bits


@dataclass(frozen=True)
class FrequencyFilter:
    """The filter's words, cut into equal hash ranges that start at ``starts``; ranges not held are empty."""

    words: np.ndarray
    starts: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """How many entries each key has; 0 if it was never counted (but for rare errors) or its range is not held."""
        parts = len(self.starts) - 1
        part = _part_of(keys, parts)
        start, size = self.starts[part], (self.starts[part + 1] - self.starts[part])
        level, alive = np.zeros(len(keys), np.int64), np.flatnonzero(size > 0)
        while len(alive):
            at, bits = _places(keys[alive], int(level[alive[0]]) + 1, start[alive], size[alive])
            alive = alive[(self.words[at] & bits) == bits]
            level[alive] += 1
        return level.astype(np.uint8)

    def ngram_levels(self, row: np.ndarray, keys: np.ndarray, order: int) -> np.ndarray:
        """The levels of the n-grams of each order that end at each token: one row per token."""
        out = np.zeros((len(keys), order), np.uint8)
        for n in range(1, order + 1):
            each, which = np.unique(ngrams(row, keys, n), return_inverse=True)
            out[:, n - 1] = self.levels(each)[which]
        return out


def log_probability(row: np.ndarray, levels: np.ndarray, begin: np.ndarray, total: int, distinct: int,
                    smoothing: float) -> np.ndarray:
    """log10 of the smoothed probability of each token after the ones before it.

    ``begin`` has the levels of the n-grams of nothing but ends, which stand before every text.
    """
    def middle(level):  # of the counts that a level stands for
        return np.where(level > 0, 0.75 * 2.0 ** level - 0.5, 0.0)

    chance = np.full(len(row), 1.0 / (distinct + 1))
    context = np.full(len(row), float(total))
    first = np.append(True, row[1:] != row[:-1])
    for n in range(levels.shape[1]):
        count = middle(levels[:, n].astype(float))
        prior = smoothing if n else float(distinct + 1)
        chance = (np.minimum(count, context) + prior * chance) / (context + prior)
        # The next order's context is this n-gram ending one token earlier.
        context = np.append(count[-1:], count[:-1])
        context[first] = middle(float(begin[n]))
    return np.log10(chance)


def train_filter(texts: DataFrame, total: int, order: int = ORDER) -> tuple[DataFrame, int]:
    """Count all n-grams of the texts and build the filter, one hash range per task.

    Gives the table (part, words) of the ranges that hold any n-gram, and the number of ranges.
    """
    parts = max(8, -(-total * order // _KEYS_AT_ONCE))

    def count(batches):
        def make(part: Texts):
            row, keys = tokens(part)
            return np.concatenate([ngrams(row, keys, n) for n in range(1, order + 1)])

        for keys, counts in _gathered(batches, make):
            part, cuts = _by_part(keys, parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), _packed(keys, cuts), _packed(counts.astype(np.uint32), cuts)],
                names=["part", "keys", "counts"])

    def build(table: pa.Table) -> pa.Table:
        keys, counts = _distinct(_unpacked(table["keys"], np.uint64), _unpacked(table["counts"], np.uint32).astype(np.int64))
        levels = np.frexp(counts)[1]
        size = int(levels.sum()) * BITS_PER_ENTRY // 64 + 1
        words = np.zeros(size, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            np.bitwise_or.at(words, *_places(keys[levels >= level], level, np.uint64(0), np.uint64(size)))
        return pa.table({"part": table["part"][:1], "words": pa.array([words.tobytes()], pa.binary())})

    counted = map_batches(texts, count, "part bigint, keys binary, counts binary")
    return saved(counted.groupBy("part").applyInArrow(build, "part bigint, words binary")), parts


def load_filter(ranges: DataFrame, parts: int) -> FrequencyFilter:
    """The filter with the given ranges of :func:`train_filter`, in this process."""
    table = ranges.toArrow()
    words = [np.zeros(0, np.uint64)] * parts
    for part, value in zip(table["part"].to_pylist(), table["words"]):
        words[part] = np.frombuffer(value.as_buffer(), np.uint64)
    return FrequencyFilter(np.concatenate(words), np.cumsum([0, *map(len, words)]).astype(np.uint64))


def _asked(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of each token, the distinct n-grams, and which of them end at each token, by order."""
    row, keys = tokens(texts)
    each, which = np.unique(np.concatenate([ngrams(row, keys, n) for n in range(1, order + 1)]), return_inverse=True)
    return row, each, which.reshape(order, -1).T


def ask_ranges(source: DataFrame, ranges: DataFrame, parts: int, order: int) -> DataFrame:
    """Append ``levels`` to (doc_id, digest, text): one byte per token and order, in order.

    Texts are packed into pieces.  A piece asks each range once for all of its distinct
    n-grams there, so what is sent grows with the texts, whatever the filter's size.
    """
    kept = source.schema

    def pack(batches):
        for batch in batches:
            for at, to, _ in slices(batch.column(batch.schema.get_field_index("text")), PIECE_BYTES):
                rows = pa.StructArray.from_arrays([c.slice(at, to - at) for c in batch.columns], fields=list(batch.schema))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, to - at], pa.int32()), rows)], names=["rows"])

    def texts_of(rows: pa.StructArray) -> Texts:
        return next(slices(rows.field("text"), 1 << 62))[2]

    def ask(batches):
        for batch in batches:
            for piece, rows in zip(batch.column(0), batch.column(1)):
                keys = _asked(texts_of(rows.values), order)[1]
                part, cuts = _by_part(keys, parts)
                yield pa.RecordBatch.from_arrays([pa.array([piece.as_py()] * len(part), pa.int64()), pa.array(part), _packed(keys, cuts)],
                                                 names=["piece", "part", "keys"])

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        keys, words = _unpacked(asked["keys"], np.uint64), _unpacked(held["words"], np.uint64)
        levels = FrequencyFilter(words, np.array([0, len(words)], np.uint64)).levels(keys)
        cuts = np.cumsum([0, *(len(x.as_buffer()) // 8 for x in asked["keys"])])
        return pa.table({"piece": asked["piece"], "part": asked["part"], "levels": _packed(levels, cuts)})

    def unpack(batches):
        for batch in batches:
            for rows, told in zip(batch.column(0), batch.column(1)):
                texts = texts_of(rows.values)
                row, _, which = _asked(texts, order)
                levels = _unpacked(told.values, np.uint8)[which]  # keys and ranges have the same order
                cuts = np.append(0, np.cumsum(np.bincount(row, minlength=len(texts)))) * order
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), _packed(levels.reshape(-1), cuts)],
                                                 names=[*kept.names, "levels"])

    packed = map_batches(source, pack, StructType().add("rows", ArrayType(kept)))
    packed = saved(packed.select(F.monotonically_increasing_id().alias("piece"), "rows"))
    asked = saved(map_batches(packed, ask, "piece bigint, part bigint, keys binary"))
    most = asked.groupBy("part").agg(F.sum(F.octet_length("keys")).alias("size")).agg(F.max("size")).first()[0] or 0
    turns = most // ASKED_BYTES + 1
    held = ranges.select("part", "words", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    told = (asked.withColumn("turn", F.pmod(F.hash("piece"), F.lit(turns))).groupBy("part", "turn")
            .cogroup(held.groupBy("part", "turn")).applyInArrow(answer, "piece bigint, part bigint, levels binary")
            .groupBy("piece").agg(F.sort_array(F.collect_list(F.struct("part", "levels"))).alias("told")))
    whole = packed.join(told, "piece").select("rows", F.col("told.levels").alias("told"))
    return map_batches(whole, unpack, StructType([*kept.fields, StructField("levels", BinaryType())]))


def score_texts(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text: str = "text",
                order: int = ORDER, smoothing: float = SMOOTHING) -> DataFrame:
    """Score every whole text with a model learnt from all texts of ``training``.

    Gives per row ``n_tokens`` (lower-cased words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (exact add-one unigrams) and
    ``score`` (the filter's n-grams), both log10 of the text's probability.  A null
    text counts as empty, which is one end.  Without training texts nothing is known.
    """
    learnt = training.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    counts = saved(word_counts(learnt))
    step = F.floor(F.log2("count") * 4)
    told = sorted(counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("count").alias("tokens")).collect(),
                  reverse=True)
    distinct, total = sum(x["words"] for x in told), sum(x["tokens"] for x in told)
    room, least = FREQUENT_WORDS, float("inf")
    for x in told:
        room -= x["words"]
        if room < 0:
            break
        least = x["step"]
    # Arrow tables, not rows: the driver holds a few bytes per word and the filter once.
    frequent = counts.where(step >= F.lit(float(least))).toArrow().sort_by("word")
    source = docs.select(F.col(id_column).alias("doc_id"), F.unhex(F.md5(F.coalesce(F.col(text).cast("string"), F.lit("")))).alias("digest"),
                         F.col(text).cast("string").alias("text"))
    ranges, parts = train_filter(learnt, total, order)
    ends = np.concatenate([ngrams(np.zeros(order, np.int64), np.full(order, END), n)[-1:] for n in range(1, order + 1)])
    fits = (ranges.agg(F.sum(F.octet_length("words"))).first()[0] or 0) <= MAX_FILTER_BYTES
    filter_ = load_filter(ranges if fits else ranges.where(F.col("part").isin(_part_of(ends, parts).tolist())), parts)
    begin = filter_.levels(ends)
    if not fits:
        source = ask_ranges(source, ranges, parts, order)
    shared = docs.sparkSession.sparkContext.broadcast(
        (filter_ if fits else None, frequent["word"].to_numpy(), frequent["count"].to_numpy()))
    scale = np.log10(total + distinct + 1)

    def prepare():
        filter_, words, seen = shared.value

        def work(texts: Texts, told: pa.Array | None = None):
            row, keys = tokens(texts)
            levels = filter_.ngram_levels(row, keys, order) if told is None else _unpacked(told, np.uint8).reshape(-1, order)
            each, which = np.unique(keys.view(np.int64), return_inverse=True)
            at = np.minimum(np.searchsorted(words, each), max(len(words) - 1, 0))
            found = words[at] == each if len(words) else np.zeros(len(each), bool)
            base = np.where(found, np.log10((seen[at] if len(words) else np.zeros(len(each))) + 1.0), 0.0)[which]
            known = found[which]
            rare = ~known
            bounds = np.append(0, np.cumsum(np.bincount(row[rare], minlength=len(texts)))).astype(np.int32)
            score = np.bincount(row, log_probability(row, levels, begin, total, distinct, smoothing), len(texts))
            return (np.bincount(row, minlength=len(texts)), np.bincount(row[known], minlength=len(texts)),
                    np.bincount(row, base - scale, len(texts)), score,
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.view(np.int64)[rare])))

        return work

    scored = saved(annotate(source, "text", "n_tokens bigint, frequent bigint, base double, score double, rare array<bigint>",
                            prepare, ["doc_id", "digest"], beside=None if fits else "levels"))
    # Copies of a text have the same rare words: count them once per text.
    rare = (scored.where(F.size("rare") > 0).groupBy("digest").agg(F.first("rare").alias("rare"))
            .select("digest", F.explode("rare").alias("word")).groupBy("digest", "word").agg(F.count("*").alias("n")))
    more = rare.join(counts, "word").groupBy("digest").agg(F.sum("n").alias("more_known"),
                                                           F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("more_base"))
    return scored.drop("rare").join(more, "digest", "left").select(
        "doc_id", "n_tokens", (F.col("frequent") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score")
