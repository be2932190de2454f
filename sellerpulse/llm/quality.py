"""Document quality: word and repetition rules, then a line-labelling random field.

A linear-chain conditional random field labels each line of a document content or
boilerplate; Viterbi decoding finds the best labelling, and the share of content
decides whether the document stays.  The field is fitted on labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.frames import annotate
from sellerpulse.llm.words import BYTE_CODES, SPACES, Texts, mix, span_hashes, window_hashes

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
#: The field is fitted on at most this many labelled documents per label, each of at most so many bytes.
SAMPLE_DOCS = 1500
SAMPLE_BYTES = 40_000


def _byte_class(members: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in members]] = True
    return table


_SYMBOLS = _byte_class("#*$%&|<>")
_NEWLINE = _byte_class("\n")
_CLASSES = (_SYMBOLS, _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _byte_class("0123456789"), _byte_class("!?{}[]=_/\\"))
N_FEATURES = 9


@dataclass
class Measures:
    """Per text: counts of the base rules.  Per line with a word: its text, words and features."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    line_row: np.ndarray
    line_words: np.ndarray
    features: np.ndarray


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which values occur twice or more."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = flags[order[:-1][same]] = True
    return flags


def measure(texts: Texts) -> Measures:
    n = len(texts)
    row, starts, ends = texts.spans(SPACES)
    codes = BYTE_CODES[texts.data]
    row_key = mix(np.arange(n, dtype=np.uint64))

    hashes = span_hashes(codes, starts, ends)
    echoes = np.append(0, np.cumsum(hashes[1:] == hashes[:-1]))
    windows = window_hashes(hashes, WINDOW)
    whole = np.flatnonzero(row[:len(windows)] == row[WINDOW - 1:])  # windows inside one text
    begun = whole[_repeats(windows[whole] ^ row_key[row[whole]])]
    cover = np.zeros(len(row) + 1, np.int32)
    cover[begun] = 1
    cover[begun + WINDOW] -= 1
    covered = np.cumsum(cover[:-1]) > 0

    line_row, line_start, line_end = texts.spans(_NEWLINE)
    first, last = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    worded = last > first
    line_row, line_start, line_end, first, last = (x[worded] for x in (line_row, line_start, line_end, first, last))
    line_keys = span_hashes(codes, line_start, line_end) ^ row_key[line_row]
    distinct = np.unique(line_keys, return_index=True)[1]
    lines = np.bincount(line_row, minlength=n)

    words, size = last - first, (line_end - line_start).astype(float)
    repeated = np.append(0, np.cumsum(covered))
    parts = [np.append(0, np.cumsum(c[texts.data], dtype=np.int64)) for c in _CLASSES]
    symbols, upper, digits, marks = ((p[line_end] - p[line_start]) / size for p in parts)
    features = np.stack([np.ones(len(words)), np.minimum(symbols * 8, 1), upper, digits, np.minimum(marks * 8, 1),
                         (repeated[last] - repeated[first]) / words, np.minimum(size / words / 20, 1),
                         np.minimum(np.log2(words + 1) / 10, 1), (echoes[last - 1] - echoes[first]) / words], 1)
    lead_bytes = ((texts.data & 0xC0) != 0x80) & ~SPACES[texts.data]
    return Measures(np.bincount(row, minlength=n), texts.per_row(lead_bytes), np.diff(parts[0][texts.bounds]),
                    lines - np.bincount(line_row[distinct], minlength=n), np.bincount(row[covered], minlength=n),
                    line_row, words, features.astype(np.float32))


class Steps:
    """Sequences of different lengths, walked in step: the lines at position 0, 1, 2, ... of all."""

    def __init__(self, lengths: np.ndarray):
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        self.at = [starts[order[:k]] + t for t, k in enumerate(alive)]


@dataclass(frozen=True)
class LineField:
    """Weights for label 1 (content) against 0 (boilerplate), and scores of label changes."""

    weights: np.ndarray
    moves: np.ndarray

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best labelling of each sequence; ties go to content."""
        gain = features @ self.weights
        back = np.zeros((len(gain), 2), np.int8)
        labels = np.zeros(len(gain), np.int8)
        steps = Steps(lengths).at
        best: list[np.ndarray] = []
        for t, at in enumerate(steps):
            if t:
                paths = best[-1][:len(at), :, None] + self.moves
                back[at] = paths[:, 1] >= paths[:, 0]
                best.append(paths.max(1))
            else:
                best.append(np.zeros((len(at), 2)))
            best[-1][:, 1] += gain[at]
        for t in range(len(steps) - 1, -1, -1):
            at = steps[t]
            labels[at] = best[t][:, 1] >= best[t][:, 0]
            if t + 1 < len(steps):
                after = steps[t + 1]
                labels[at[:len(after)]] = back[after, labels[after]]
        return labels


def fit_field(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray,
              rounds: int = 300, penalty: float = 1e-4) -> LineField:
    """Maximum likelihood by forward-backward gradients (Adam steps, full batches)."""
    steps = Steps(lengths).at
    features = features.astype(float)
    theta, mean, spread = (np.zeros(features.shape[1] + 4) for _ in range(3))
    told = labels @ features
    pairs = np.zeros(4)
    for a, b in zip(steps, steps[1:]):
        pairs += np.bincount(2 * labels[a[:len(b)]] + labels[b], minlength=4)
    told = np.append(told, pairs)
    for step in range(1, rounds + 1):
        gain, moves = features @ theta[:-4], theta[-4:].reshape(2, 2)
        ahead, behind = np.zeros((len(gain), 2)), np.zeros((len(gain), 2))
        for t, at in enumerate(steps):
            if t:
                ahead[at] = np.logaddexp.reduce(ahead[steps[t - 1][:len(at)], :, None] + moves, 1)
            ahead[at, 1] += gain[at]
        seen = np.zeros((2, 2))
        for t in range(len(steps) - 1, 0, -1):
            at, before = steps[t], steps[t - 1][:len(steps[t])]
            onward = behind[at] + np.stack([np.zeros(len(at)), gain[at]], 1)
            joint = ahead[before, :, None] + moves + onward[:, None]
            behind[before] = np.logaddexp.reduce(moves + onward[:, None], 2)
            seen += np.exp(joint - np.logaddexp.reduce(joint, (1, 2), keepdims=True)).sum(0)
        chance = 1 / (1 + np.exp(np.clip(ahead[:, 0] + behind[:, 0] - ahead[:, 1] - behind[:, 1], -500, 500)))
        slope = (told - np.append(chance @ features, seen.ravel())) / len(gain) - penalty * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        theta = theta + 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineField(theta[:-4], theta[-4:].reshape(2, 2))


def train_line_field(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                     label: str = "quality", sample_docs: int = SAMPLE_DOCS,
                     sample_bytes: int = SAMPLE_BYTES) -> LineField | None:
    """Fit the field on documents labelled good (1) or bad (0); their lines take their label.

    Takes at most ``sample_docs`` documents of each label, by hash order of the id,
    of at most ``sample_bytes`` bytes.  A document labelled both ways counts as bad.
    Returns None unless both labels occur: then nothing tells boilerplate apart.
    """
    judged = (labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg(F.min(label).alias("good")))
    order = F.xxhash64("id")
    picked = [judged.where(F.col("good") == y).orderBy(order, "id").limit(sample_docs) for y in (0, 1)]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where(
        F.octet_length("text").between(1, sample_bytes))
    sample = texts.join(F.broadcast(picked[0].union(picked[1])), "id")

    def prepare():
        def work(part: Texts):
            m = measure(part)
            size = np.bincount(m.line_row, minlength=len(part)) * N_FEATURES
            bounds = np.append(0, np.cumsum(size)).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(bounds), pa.array(m.features.ravel(), pa.float32()))]

        return work

    rows = annotate(sample, "text", "features array<float>", prepare, carry=["id", "good"]).where(
        F.size("features") > 0).toArrow().to_pandas().sort_values("id", kind="stable")
    if rows["good"].nunique() < 2:
        return None
    lengths = np.array([len(x) // N_FEATURES for x in rows["features"]])
    return fit_field(np.concatenate(rows["features"].to_list()).reshape(-1, N_FEATURES), lengths,
                     np.repeat(rows["good"].to_numpy().astype(np.int64), lengths))


def judge_quality(docs: DataFrame, field: LineField | None, text: str = "text",
                  min_content_share: float = MIN_CONTENT_SHARE, carry: list[str] | None = None) -> DataFrame:
    """Append the measures, the labels of the lines and the verdict ``kept`` to every row.

    Words are runs of anything but ASCII white space.  ``n_repeat_words`` counts
    words inside 8-word windows that occur twice or more in the text.
    ``line_is_content`` has a label for each line with a word; ``content_share`` is
    the share of words in content lines.  A null or empty text has no words, fails
    the base rules and is not kept.  Without a field all lines count as content.
    """
    def prepare():
        def work(part: Texts):
            m = measure(part)
            lines = np.bincount(m.line_row, minlength=len(part))
            label = field.viterbi(m.features, lengths=lines) if field else np.ones(len(m.line_row), np.int8)
            share = np.bincount(m.line_row, m.line_words * label, len(part)) / np.maximum(m.n_words, 1)
            failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
            bounds = np.append(0, np.cumsum(lines)).astype(np.int32)
            return (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, failed,
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(label.astype(bool))), share,
                    ~failed & (share >= min_content_share))

        return work

    return annotate(docs, text, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                    "n_repeat_words bigint, base_failed boolean, line_is_content array<boolean>, "
                    "content_share double, kept boolean", prepare, carry)
