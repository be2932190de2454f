"""Runs: stretches of a text in which the same words come round again and again.

A run of period q is a longest stretch in which words q apart are equal.  Every run
holds a Lyndon word of length q, its root, that is the longest one starting at its
place under one of two opposite orders of the words.  So the lengths of the longest
Lyndon words are found for both orders, by the grouping phase of Baier's suffix
sorter, and each is stretched to both sides as far as words q apart agree.

Most texts hold no run.  Words that do not recur soon enough for any run close the
stretches in which one could lie, and only what stays open is sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sellerpulse.llm.frames import annotate
from sellerpulse.llm.words import Texts, mix

MIN_WORDS = 6
MIN_TURNS = 4
_NEVER = np.iinfo(np.int64).max // 8


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word starting at each place; the end sorts before all.

    Suffixes are grouped by their first word.  Groups are taken from the greatest down.
    The nearest smaller suffix left of a group's member grows by that member's word, and
    moves into a new group just above its old one; more members mean a higher group.
    """
    n = len(ranks)
    order = sorted(range(n), key=ranks.__getitem__)
    place, group, size, length, smaller = [0] * n, [0] * n, [0] * (n + 1), [1] * n, [-1] * n
    for at, suffix in enumerate(order):
        place[suffix] = at
        same = at and ranks[order[at - 1]] == ranks[suffix]
        group[suffix] = group[order[at - 1]] if same else at
        size[group[suffix]] += 1
    top = n
    while top:
        start = group[order[top - 1]]
        members = sorted(order[start:top])
        grown: dict[int, int] = {}
        for suffix in members:
            left = suffix - 1
            while left >= 0 and group[left] >= start:
                left = smaller[left]
            smaller[suffix] = left
            if left >= 0:
                grown[left] = grown.get(left, 0) + 1
        step = length[members[0]]
        turns: dict[int, list[int]] = {}
        for suffix, count in grown.items():
            length[suffix] += count * step
            turns.setdefault(count, []).append(suffix)
        for count in sorted(turns, reverse=True):
            moved = turns[count]
            for suffix in moved:
                size[group[suffix]] -= 1
                to, at = group[suffix] + size[group[suffix]], place[suffix]
                other = order[to]
                order[to], order[at], place[suffix], place[other] = suffix, other, to, at
            for suffix in moved:
                group[suffix] += size[group[suffix]]
            for suffix in moved:
                size[group[suffix]] += 1
        top = start
    return length


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading values of the two arrays are equal."""
    limit, at, step = min(len(left), len(right)), 0, 16
    while at < limit:
        differ = left[at:at + step][:limit - at] != right[at:at + step][:limit - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 4
    return limit


def runs_in(words: np.ndarray, low: int, high: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs that lie in words[low:high]."""
    window = words[low:high]
    ranks = np.unique(window, return_inverse=True)[1]
    found = set()
    for ordered in (ranks, ranks.max() - ranks):
        periods = np.array(lyndon_lengths(ordered.tolist()))
        roots = np.arange(len(window))
        repeated = roots + periods < len(window)
        repeated[repeated] = window[roots[repeated]] == window[(roots + periods)[repeated]]
        reached: dict[int, int] = {}
        for root in np.flatnonzero(repeated).tolist():
            period, at = int(periods[root]), low + root
            if at + period < reached.get(period, 0):
                continue
            after = _agreement(words[at:], words[at + period:])
            before = _agreement(words[:at][::-1], words[:at + period][::-1])
            reached[period] = at + period + after
            length = before + period + after
            if length >= max(MIN_WORDS, MIN_TURNS * period):
                found.add((at - before, length, period))
    return found


def open_stretches(rows: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches that can hold all but the last period of a run.

    There every word comes again after q words at most, and the stretch is at least
    MIN_TURNS - 1 times as long as q.
    """
    keys = mix(words ^ mix(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    again = np.full(len(words), _NEVER)
    same = (keys[order[1:]] == keys[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    is_open = again < _NEVER
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate(([False], is_open, [False]))))
        starts, ends = edges[::2], edges[1::2]
        lengths = np.zeros(len(words), np.int64)
        lengths[is_open] = np.repeat(ends - starts, ends - starts)
        still = is_open & (again * (MIN_TURNS - 1) <= lengths) & (lengths >= MIN_WORDS - 1)
        if (still == is_open).all():
            return starts, ends
        is_open = still


def text_runs(texts: Texts) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, by start, then period."""
    rows, words = texts.words()
    first = np.searchsorted(rows, np.arange(len(texts) + 1))
    found: list[set] = [set() for _ in range(len(texts))]
    for start, end in zip(*open_stretches(rows, words)):
        row = int(rows[start])
        own = words[first[row]:first[row + 1]]
        low, high = start - first[row], end - first[row]
        found[row] |= runs_in(own, int(low), int(high + (high - low) // (MIN_TURNS - 1) + 1))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _strongest(runs):
    """The run with most turns; of equal ones the first, then the one of least period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def _without_turns(raw: bytes, runs) -> bytes:
    words = raw.split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[at] for at in np.flatnonzero(keep)]
    return b" ".join(words)


RUN = "struct<start:bigint,length:bigint,period:bigint>"


def collapse_runs(docs: DataFrame, text: str = "text", carry=None) -> DataFrame:
    """Find the runs of each whole text, and the text with each run's first turn only.

    Adds ``runs`` (by start, then period), ``strongest`` (the run with most turns, null
    if there is none) and ``collapsed``: the words kept, joined by single spaces.  A run
    has at least 6 words and 4 turns.  Null and empty texts have no run and collapse to
    an empty text; equal rows get equal results; an empty table stays empty.  Columns of
    the same names are replaced.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def prepare():
        def work(texts: Texts):
            runs = text_runs(texts)
            raw, bounds = texts.data.tobytes(), texts.bounds.tolist()

            def named(run):
                return run and dict(zip(("start", "length", "period"), run))

            return (pa.array([[named(run) for run in each] for each in runs], pa.list_(run_type)),
                    pa.array([named(_strongest(each)) for each in runs], run_type),
                    pa.array([_without_turns(raw[bounds[row]:bounds[row + 1]], each).decode()
                              for row, each in enumerate(runs)], pa.string()))
        return work

    return annotate(docs, text, f"runs array<{RUN}>, strongest {RUN}, collapsed string", prepare, carry)
