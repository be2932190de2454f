"""Removal of passages that an earlier document already holds, byte for byte.

Suffixes are sorted by bucket pointers.  Every place of a text starts in the bucket of
its first 8 bytes; the bucket of a place and that of a later place together name the
bucket of the longer string, and so on up to the full length.  Pointers are fingerprints,
so tasks agree on them without exchanging ranks.

Only buckets that several documents share need refining, and few places must be looked
at to find them: each string of full length is filed under the least bucket of 24 bytes
inside it, and neighbouring strings mostly share that one.  Such a stretch is sent as
one entry of some 16 bytes; each task sorts one range of buckets.  Stretches that are equal as a whole are settled at once; only where stretches
differ but share their least bucket are the single strings compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.frames import annotate, map_batches, saved_without_shuffles
from sellerpulse.llm.words import Texts, mix, slices

LENGTH = 50
_FIRST = 8
_FILED = 24
_OWN = np.uint64(0x9E3779B97F4A7C15)
_LATER = np.uint64(0xC2B2AE3D27D4EB4F)
_SLICE = 256 << 10

#: Stretches are sorted in ranges of about so many, each in one task, and packed so many at a time.
_RANGE = 1_500_000
_AT_ONCE = 2_000_000
#: A bucket in which one batch has more stretches than this is refined without comparing them first.
CROWD = 64
_COMPARE, _REPEATED, _OPEN = range(3)
_PACKED = ("part long, state int, doc binary, mark binary, often binary, low binary, high binary, strings binary, "
           "filed binary, own binary")

# A stretch of a text in one number: its start and how many strings start in it.
_COUNT_BITS = 6


def text_mark(text: Column) -> Column:
    """Tells documents of one id apart."""
    return F.crc32(text).bitwiseAND(F.lit((1 << 31) - 1)).cast("int")


def _places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return (starts << _COUNT_BITS) | counts


def _starts_and_counts(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return places >> _COUNT_BITS, places & ((1 << _COUNT_BITS) - 1)


def _later(values: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(values)
    out[:-by] = values[by:]
    return out


def first_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of each place: its next 8 bytes as one number."""
    padded = np.concatenate((data, np.zeros(_FIRST, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def refine(buckets: np.ndarray, length: int, target: int) -> np.ndarray:
    """Buckets of strings of ``target`` bytes from those of ``length`` bytes.

    The bucket of a place and the one as far on as it reaches name a bucket of twice the
    length; these are refined in the same way.
    """
    while length < target:
        step = min(length, target - length)
        buckets = buckets * _OWN + _later(buckets, step) * _LATER
        buckets ^= buckets >> np.uint64(32)
        length += step
    return buckets


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values, _later(values, step))
        reach += step
    return values


def _string_starts(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every string of ``length`` bytes that ends inside its text."""
    counts = np.maximum(np.diff(texts.bounds) - length + 1, 0)
    rows = np.repeat(np.arange(len(texts)), counts)
    return rows, np.arange(counts.sum()) + np.repeat(texts.bounds[:-1] - np.cumsum(counts) + counts, counts)


def _stretches(texts: Texts, length: int):
    """Row, start, strings, filing bucket and own bucket of each stretch."""
    filed = refine(first_buckets(texts.data), _FIRST, _FILED)
    full = refine(filed, _FILED, length)
    rows, at = _string_starts(texts, length)
    least = _least(filed, length - _FILED + 1)[at]
    first = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])))) if len(at) else at
    # Long stretches, as in text of one repeated letter, are cut to what a place can state.
    counts = np.diff(np.append(first, len(at)))
    most = length - _FILED + 1
    pieces = -(-counts // most)
    first = np.repeat(first, pieces) + most * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    counts = np.diff(np.append(first, len(at)))
    own = mix(full[at[first]] * _OWN + full[at[first + counts - 1]] * _LATER + counts.astype(np.uint64))
    return rows[first], at[first] - texts.bounds[rows[first]], counts, mix(least[first]), own


def _strings(texts: Texts, length: int, places: pa.ListArray):
    """Row, start and bucket of every string in the listed stretches."""
    full = refine(refine(first_buckets(texts.data), _FIRST, _FILED), _FILED, length)
    listed = np.diff(places.offsets.to_numpy())
    starts, counts = _starts_and_counts(places.flatten().to_numpy())
    rows = np.repeat(np.repeat(np.arange(len(texts)), listed), counts)
    at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    buckets = mix(full[texts.bounds[rows] + at])
    return rows, at, np.ones(len(at), np.int64), buckets, buckets


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def _settle_early(filed: np.ndarray, own: np.ndarray, doc: np.ndarray, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """The state of each stretch of one batch, and which stretches stand for a crowded bucket.

    Of equal stretches only the least document's is compared with other batches; the rest
    are repeated.  Where a bucket holds many different ones, all are open at once, and those of
    its least and greatest document tell other batches so.  So no bucket gets more than a fixed
    number of different stretches from a batch, however frequent it is.
    """
    state = np.full(len(own), _COMPARE, np.int8)
    order = np.argsort(own)
    starts = _runs(own[order])
    if len(starts):
        least = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(np.append(starts, len(own))))
        state[order[doc[order] > least]] = _REPEATED
    left = np.flatnonzero(state == _COMPARE)
    buckets = np.sort(filed[order[starts]])
    full = _runs(buckets)
    full = buckets[full[np.diff(np.append(full, len(buckets))) > crowd]]
    crowded = left[np.isin(filed[left], full)] if len(full) else left[:0]
    state[crowded] = _OPEN
    crowded = crowded[np.lexsort((doc[crowded], filed[crowded]))]
    starts = _runs(filed[crowded])
    return state, np.stack([crowded[starts], crowded[np.append(starts[1:], len(crowded))[:len(starts)] - 1]])


def _pieces(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    ends = pa.py_buffer((cuts * values.itemsize).astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])


def _packed(filed, own, doc, mark, start, count, ranges: int, crowd: int) -> pa.RecordBatch:
    """One record for each range of buckets and state, with its stretches in order of document and start."""
    state, (first, last) = _settle_early(filed, own, doc, crowd)
    # The two that stand for a crowded bucket have no strings and differ from all others.
    extra = np.concatenate([first, last])
    own = np.concatenate([own, np.repeat(np.array([0, 2 ** 64 - 1], np.uint64), len(first))])
    filed, doc, mark, start = (np.concatenate([x, x[extra]]) for x in (filed, doc, mark, start))
    count = np.concatenate([count, np.zeros(len(extra), np.int64)])
    state = np.concatenate([state, np.full(len(extra), _COMPARE, np.int8)])
    spread = np.where(state == _COMPARE, filed, mix(doc.astype(np.uint64)))
    part = ((spread >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    # Texts come one after another, so a stable sort keeps their stretches together.
    order = np.argsort(part * 3 + state, kind="stable")
    filed, own, doc, mark, start, count, group = (x[order] for x in (filed, own, doc, mark, start, count, part * 3 + state))
    cuts = np.append(_runs(group), len(group))
    new = np.append(True, (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1]) | (group[1:] != group[:-1]))[:len(group)]
    texts = np.flatnonzero(new)
    text_cuts = np.searchsorted(texts, cuts)
    compared = group[cuts[:-1]] % 3 == _COMPARE
    sent = np.append(0, np.cumsum(np.diff(cuts) * compared))
    keep = group % 3 == _COMPARE
    return pa.RecordBatch.from_arrays(
        [pa.array(group[cuts[:-1]] // 3), pa.array((group[cuts[:-1]] % 3).astype(np.int32)),
         _pieces(doc[texts], text_cuts), _pieces(mark[texts].astype(np.int32), text_cuts),
         _pieces(np.diff(np.append(texts, len(group))).astype(np.uint32), text_cuts),
         _pieces((start & 0xFFFF).astype(np.uint16), cuts), _pieces((start >> 16).astype(np.uint16), cuts),
         _pieces(count.astype(np.uint8), cuts),
         _pieces(filed[keep].astype(np.uint32), sent), _pieces(own[keep], sent)], names=[field.split()[0] for field in _PACKED.split(", ")])


def _bucket_rows(docs: DataFrame, find, ranges: int, crowd: int, *beside: str) -> DataFrame:
    """What ``find`` returns for the texts, packed by range of buckets."""
    def run(batches):
        held, size = [], 0
        for batch in batches:
            docs_of, marks_of = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for at, to, texts in slices(batch.column(0), _SLICE):
                rows, starts, counts, filed, own = find(texts, *(column.slice(at, to - at) for column in batch.columns[3:]))
                held.append((filed, own, docs_of[at + rows], marks_of[at + rows], starts, counts))
                size += len(rows)
                if size >= _AT_ONCE:
                    yield _packed(*map(np.concatenate, zip(*held)), ranges, crowd)
                    held, size = [], 0
        if size:
            yield _packed(*map(np.concatenate, zip(*held)), ranges, crowd)

    return map_batches(docs.select("text", "doc", "mark", *beside), run, _PACKED)


def _unpacked(table: pa.Table, state: int, *names: str) -> list[np.ndarray]:
    """Document, mark, place and the named columns of all stretches in that state."""
    table = table.filter(pa.array(table["state"].to_numpy() == state))

    def column(name: str, kind) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in table[name])])

    often = column("often", np.uint32)
    starts = column("low", np.uint16).astype(np.int64) | column("high", np.uint16).astype(np.int64) << 16
    return [np.repeat(column("doc", np.int64), often), np.repeat(column("mark", np.int32), often),
            _places(starts, column("strings", np.uint8).astype(np.int64)),
            *(column(name, np.uint32 if name == "filed" else np.uint64) for name in names)]


def _compare(table: pa.Table) -> pa.Table:
    """(doc, mark, repeated, place): the stretches of a range that an earlier document has too, and the open ones.

    A stretch is open if other documents file other strings in its bucket.
    """
    doc, mark, place, filed, own = _unpacked(table, _COMPARE, "filed", "own")
    order = np.lexsort((own, filed))
    doc, mark, place, filed, own = (x[order] for x in (doc, mark, place, filed, own))
    repeated, mixed = np.zeros(len(doc), bool), np.zeros(len(doc), bool)
    if len(doc):
        buckets = _runs(filed)
        same = np.union1d(buckets, _runs(own))
        repeated = doc > np.repeat(np.minimum.reduceat(doc, same), np.diff(np.append(same, len(doc))))
        sizes = np.diff(np.append(buckets, len(doc)))
        several = (own[buckets] != own[buckets + sizes - 1]) & (np.minimum.reduceat(doc, buckets) != np.maximum.reduceat(doc, buckets))
        mixed = np.repeat(several, sizes)
    wanted = (repeated | mixed) & (_starts_and_counts(place)[1] > 0)
    settled, opened = _unpacked(table, _REPEATED), _unpacked(table, _OPEN)
    doc, mark, place = (np.concatenate([x[wanted], y, z]) for x, y, z in zip((doc, mark, place), settled, opened))
    repeated = np.concatenate([repeated[wanted], np.ones(len(settled[0]), bool), np.zeros(len(opened[0]), bool)])
    return pa.table({"doc": doc, "mark": mark, "repeated": repeated, "place": place})


def find_repeated_passages(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """(doc, mark, places): the stretches of each document that an earlier one holds.

    ``docs`` has doc, mark and text.
    """
    def settled(rows: DataFrame) -> DataFrame:
        """Per document, its repeated stretches and those to compare further, once and for all."""
        told = rows.groupBy("part").applyInArrow(_compare, "doc long, mark int, repeated boolean, place long")
        lists = [F.collect_list(F.when(wanted, F.col("place"))).alias(name) for name, wanted in (
            ("places", F.col("repeated")), ("open", ~F.col("repeated")))]
        return saved_without_shuffles(told.groupBy("doc", "mark").agg(*lists))

    def ranges(strings: int | None) -> int:
        return -(-(strings or 0) // _RANGE) + 1

    per_stretch = (length - _FILED + 2) // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    found = settled(_bucket_rows(docs, lambda texts: _stretches(texts, length), ranges((size or 0) // per_stretch), crowd))
    still = found.where(F.size("open") > 0).select("doc", "mark", "open")
    most = still.agg(F.sum(F.size("open"))).first()[0]
    partly = docs.join(still, ["doc", "mark"])
    single = settled(_bucket_rows(partly, lambda texts, places: _strings(texts, length, places),
                                  ranges((most or 0) * per_stretch), crowd, "open"))
    return found.union(single).groupBy("doc", "mark").agg(F.flatten(F.collect_list("places")).alias("places"))


def _cut(texts: Texts, places: pa.ListArray, length: int):
    """Remaining bytes, size, bytes removed and stretches removed of each text."""
    places = places.fill_null([]) if places.null_count else places
    rows = np.repeat(np.arange(len(texts)), np.diff(places.offsets.to_numpy()))
    starts, counts = _starts_and_counts(places.flatten().to_numpy())
    starts = starts + texts.bounds[rows]
    depth = np.bincount(starts, minlength=len(texts.data) + 1) - np.bincount(starts + counts - 1 + length, minlength=len(texts.data) + 1)
    gone = np.cumsum(depth)[:-1] > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    at_start = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    opens[at_start] = gone[at_start]
    sizes, removed = np.diff(texts.bounds), texts.per_row(gone)
    offsets = np.concatenate(([0], np.cumsum(sizes - removed))).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[~gone].tobytes())])
    return kept, sizes, removed, texts.per_row(opens)


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text: str = "text",
                             crowd: int = CROWD) -> DataFrame:
    """Drop every byte inside a string of ``length`` bytes that a document of smaller id also holds.

    Adds ``kept`` (the remaining bytes; a character may lose some of its own), ``n_bytes``,
    ``n_removed`` and ``n_spans``, and replaces columns of these names.  All strings are
    judged on the texts as given, within one document at a time.  A null text is empty, a
    null id counts as the greatest; rows of one id never count as earlier than each other, so
    equal rows get equal results.  An empty table stays empty.  ``length`` is 48 to 80 bytes.
    ``crowd`` bounds what one batch sends to one bucket; it never changes the result.
    """
    if not 2 * _FILED <= length <= _FILED + (1 << _COUNT_BITS) - 8:
        raise ValueError("length must be 48 to 80 bytes")
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    keys = [text_mark(content).alias("mark"), F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("doc")]
    places = find_repeated_passages(docs.select(content.alias("text"), *keys), length, crowd)
    marked = docs.select(F.struct("*").alias("row"), *keys).join(places, ["doc", "mark"], "left").select(
        "row", F.col("row").getField(text).alias("text"), "places")
    schema = "kept binary, n_bytes long, n_removed long, n_spans long"
    cut = annotate(marked, "text", schema, lambda: lambda texts, places: _cut(texts, places, length), ["row"], "places")
    new = cut.columns[1:]
    return cut.select(*(F.col("row").getField(name).alias(name) for name in docs.columns if name not in new), *new)
