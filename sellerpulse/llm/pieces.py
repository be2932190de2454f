"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

Texts become flat arrays of symbols.  They are cut wherever no piece of the
vocabulary spans two neighbouring characters, so no merge can cross a cut, and
each distinct segment is merged once.  In every round all segments merge their
best-ranked pair at once, leftmost first, until no pair is left; the result is
the one the sentencepiece library gives.  Decoding is the reverse gather.
"""

from __future__ import annotations

import codecs

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sellerpulse.llm.frames import annotate
from sellerpulse.llm.words import Texts, mix, span_hashes

_SPACE = 0x2581  # the character that stands for a space inside pieces
_NONE = np.iinfo(np.int32).max
_PAIR_BITS = 20
_JOIN_BITS = 21


def _replace_each_byte(error):
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace-each-byte", _replace_each_byte)


def _slots(left: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    key = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
    return ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)


class PieceVocabulary:
    """The tables of one model: characters, mergeable pairs with their ranks, piece bytes.

    Takes BPE models with byte fallback and without text normalisation or
    user-defined pieces; others are refused rather than encoded wrongly.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kinds = proto.normalizer_spec, [p.type for p in proto.pieces]
        if (proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.escape_whitespaces or not proto.trainer_spec.byte_fallback or {4, 5} & set(kinds)):
            raise ValueError("only plain BPE models with byte fallback and identity normalisation are supported")
        self.prefix = rules.add_dummy_prefix
        self.size = len(proto.pieces)
        self.begin, self.end = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        self.first_byte = next(i for i, p in enumerate(proto.pieces) if p.type == 6)
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == 1}
        order = {s: r for r, s in enumerate(sorted({proto.pieces[i].score for i in ids.values()}, reverse=True))}
        rank = {text: order[proto.pieces[i].score] for text, i in ids.items()}

        # Single characters that occur only inside longer pieces get symbols of their own.
        symbols = dict(ids)
        for char in sorted({c for text in ids for c in text} - set(ids)):
            symbols[char] = len(proto.pieces) + len(symbols) - len(ids)
        self.chars = np.array([[ord(t), i] for t, i in symbols.items() if len(t) == 1], np.int64)
        pairs, joined, eager = [], set(), set()
        for text, made in ids.items():
            joined.update(zip(text, text[1:]))
            for cut in range(1, len(text)):
                left, right = text[:cut], text[cut:]
                if left in symbols and right in symbols:
                    pairs.append((symbols[left], symbols[right], rank[text], made))
                    eager.update(x for x in (left, right) if rank.get(x, -1) >= rank[text])
        self.pairs = np.array(pairs, np.int64).reshape(-1, 4)
        self.joined = np.array([[ord(a), ord(b)] for a, b in joined], np.int64).reshape(-1, 2)
        #: Pieces that may at once merge further; their other occurrences must wait.
        self.eager = np.array(sorted(ids[x] for x in eager if x in ids), np.int64)

        surface = [b"" if p.type in (2, 3) else bytes([int(p.piece[1:-1], 16)]) if p.type == 6
                   else p.piece.replace(chr(_SPACE), " ").encode() for p in proto.pieces]
        self.bytes = np.frombuffer(b"".join(surface), np.uint8)
        self.byte_ends = np.cumsum([0, *map(len, surface)])
        self.spaced = np.array([p.type == 1 and p.piece[0] == chr(_SPACE) for p in proto.pieces])

    def codec(self) -> "PieceCodec":
        return PieceCodec(self)


class PieceCodec:
    """Encodes and decodes many texts at once; made once per task from the vocabulary."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.v = v = vocabulary
        self.symbol = -1 - np.arange(0x110000, dtype=np.int32)
        self.symbol[v.chars[:, 0]] = v.chars[:, 1]
        self.codes = mix(np.arange(1, 0x110001, dtype=np.uint64))
        self.joined = np.zeros(1 << _JOIN_BITS, bool)
        self.joined[_slots(v.joined[:, 0], v.joined[:, 1], _JOIN_BITS)] = True
        self.only_first = np.zeros(v.size, bool)
        self.only_first[v.eager] = True
        self.char_of = np.zeros(v.size + len(v.chars), np.int64)
        self.char_of[v.chars[:, 1]] = v.chars[:, 0]
        # Pairs by hash slot: rows of one slot are neighbours, found by a few steps.
        slot = _slots(v.pairs[:, 0], v.pairs[:, 1], _PAIR_BITS)
        order = np.argsort(slot, kind="stable")
        self.keys = (v.pairs[order, 0] << 32) | v.pairs[order, 1]
        self.rank_of = v.pairs[order, 2].astype(np.int32)
        self.made_of = v.pairs[order, 3].astype(np.int32)
        count = np.bincount(slot, minlength=1 << _PAIR_BITS)
        self.slot_at = (np.cumsum(count) - count).astype(np.int32)
        self.slot_size = count.astype(np.int8)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and resulting piece of each pair of symbols; no pair has the largest rank."""
        rank, made = np.full(len(left), _NONE, np.int32), np.zeros(len(left), np.int32)
        slot = _slots(left, right, _PAIR_BITS)
        size = self.slot_size[slot]
        todo = np.flatnonzero((size > 0) & (left >= 0) & (right >= 0))
        step = 0
        while len(todo):
            at = self.slot_at[slot[todo]] + step
            found = self.keys[at] == ((left[todo].astype(np.int64) << 32) | right[todo])
            rank[todo[found]], made[todo[found]] = self.rank_of[at[found]], self.made_of[at[found]]
            step += 1
            todo = todo[~found & (size[todo] > step)]
        return rank, made

    def _merged(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge symbols, grouped by ascending owner, until no pair is left in any group."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, made = self._ranks(symbols, np.append(symbols[1:], -1))
        rank[:-1][owner[:-1] != owner[1:]] = _NONE
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            size = np.diff(np.append(first, len(symbols)))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            if (over := best == _NONE).any():
                done.append((symbols[over], owner[over]))
                stay = ~over
                symbols, owner, rank, made, best = symbols[stay], owner[stay], rank[stay], made[stay], best[stay]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            # Of hits that overlap or whose piece may merge on at once, keep the leftmost.
            fresh = np.append(True, owner[hits[1:]] != owner[hits[:-1]])
            close = np.append(False, hits[1:] == hits[:-1] + 1) & ~fresh
            runs = np.flatnonzero(~close)
            place = np.arange(len(hits)) - np.repeat(runs, np.diff(np.append(runs, len(hits))))
            groups = np.flatnonzero(fresh)
            lone = np.maximum.reduceat(self.only_first[made[hits]] | (made[hits] != np.repeat(
                made[hits[groups]], np.diff(np.append(groups, len(hits))))), groups)
            hits = hits[np.where(np.repeat(lone, np.diff(np.append(groups, len(hits)))), fresh, place % 2 == 0)]
            symbols[hits] = made[hits]
            stay = np.ones(len(symbols), bool)
            stay[hits + 1] = False
            now = hits - np.arange(len(hits))
            symbols, owner, rank, made = symbols[stay], owner[stay], rank[stay], made[stay]
            stale = np.zeros(len(symbols) + 1, bool)
            stale[now] = stale[now - 1] = True
            redo = np.flatnonzero(stale[:-1])
            after = np.append(symbols, np.int32(-1))[redo + 1]
            rank[redo], made[redo] = self._ranks(symbols[redo], after)
            rank[redo[np.append(owner, -1)[redo + 1] != owner[redo]]] = _NONE
        if not done:
            return symbols, owner
        symbols, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _fall_back(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece as the pieces of their UTF-8 bytes."""
        odd = (symbols < 0) | (symbols >= self.v.size)
        if not odd.any():
            return symbols, owner
        char = np.where(symbols < 0, -1 - symbols, self.char_of[np.maximum(symbols, 0)])
        size = np.where(odd, 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF), 1)
        nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        symbols, owner, char, odd, size = (np.repeat(x, size) for x in (symbols, owner, char, odd, size))
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size]
        byte = np.where(nth == 0, lead | (char >> (6 * (size - 1))), 0x80 | ((char >> (6 * (size - 1 - nth))) & 0x3F))
        return np.where(odd, self.v.first_byte + byte, symbols).astype(np.int32), owner

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids of the texts, without begin and end, and each text's bounds in them."""
        chars = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        lengths = texts.per_row((texts.data & 0xC0) != 0x80)
        begins = np.cumsum(lengths) - lengths
        chars = np.where(chars == 32, np.uint32(_SPACE), chars)
        if self.v.prefix:
            chars = np.insert(chars, begins[lengths > 0], _SPACE)
            lengths = lengths + (lengths > 0)
        if not len(chars):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        bounds = np.append(0, np.cumsum(lengths))
        cut = np.ones(len(chars) + 1, bool)
        cut[1:-1] = ~self.joined[_slots(chars[:-1], chars[1:], _JOIN_BITS)]
        cut[bounds] = True
        starts = np.flatnonzero(cut)
        starts, ends = starts[:-1], starts[1:]
        _, one, which = np.unique(span_hashes(self.codes[chars], starts, ends), return_index=True, return_inverse=True)
        size = (ends - starts)[one]
        at = np.repeat(starts[one] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        pieces, owner = self._fall_back(*self._merged(self.symbol[chars[at]], np.repeat(np.arange(len(one)), size)))
        count = np.bincount(owner, minlength=len(one))
        begin, size = (np.cumsum(count) - count)[which], count[which]
        total = np.append(0, np.cumsum(size))
        ids = pieces[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, bounds)]

    def framed(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the begin and end ids around each text."""
        rows = np.arange(len(bounds) - 1)
        out = np.empty(len(ids) + 2 * len(rows), np.int32)
        inner = np.ones(len(out), bool)
        heads, tails = bounds[:-1] + 2 * rows, bounds[1:] + 2 * rows + 1
        inner[heads] = inner[tails] = False
        out[heads], out[tails], out[inner] = self.v.begin, self.v.end, ids
        return out, bounds + 2 * np.arange(len(bounds))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The text of each run of ids; unknown ids read as nothing, broken bytes as U+FFFD."""
        size = np.diff(self.v.byte_ends)[ids]
        total = np.append(0, np.cumsum(size))
        flat = self.v.bytes[np.repeat(self.v.byte_ends[ids] - total[:-1], size) + np.arange(total[-1])]
        ends = total[bounds]
        if self.v.prefix:  # the space put before the first piece goes again
            told = np.flatnonzero(size > 0)
            first = np.searchsorted(told, bounds[:-1])
            some = first < np.searchsorted(told, bounds[1:])
            lead = told[first[some]]
            drop = total[lead[self.v.spaced[ids[lead]]]]
            flat = np.delete(flat, drop)
            ends = ends - np.searchsorted(drop, ends)
        try:
            flat.tobytes().decode()
        except UnicodeDecodeError:
            return pa.array([flat[a:b].tobytes().decode(errors="replace-each-byte")
                             for a, b in zip(ends[:-1], ends[1:])], pa.string())
        return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(flat))


def load_vocabulary(path: str) -> PieceVocabulary:
    with open(path, "rb") as file:
        return PieceVocabulary(file.read())


def encode_texts(docs: DataFrame, vocabulary: PieceVocabulary, text: str = "text",
                 carry: list[str] | None = None) -> DataFrame:
    """Encode each whole text and decode it again.

    Adds ``n_tokens`` (ids with begin and end), ``ids`` (packed little-endian
    32-bit integers) and ``decoded``.  A null or empty text has the begin and end
    ids alone and decodes to the empty text.  Every row gives one row.
    """
    def prepare():
        codec = vocabulary.codec()

        def work(texts: Texts):
            ids, bounds = codec.framed(*codec.encode(texts))
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(texts), [
                None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            return np.diff(bounds), packed, codec.decode(ids, bounds)

        return work

    return annotate(docs, text, "n_tokens bigint, ids binary, decoded string", prepare, carry)
