"""Finding benchmark items in documents, copied or reworded, by latent semantic retrieval.

Documents are cut into passages.  A randomised singular value decomposition of
their TF-IDF matrix, summed up over all documents by many tasks, gives a latent
space in which every passage is compared with every benchmark item.  Close
passages are then read word by word: an item is found where the longest common
subsequence covers most of it, or half of it along with its answer.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.frames import map_batches, saved
from sellerpulse.llm.words import LOWER_CODES, PUNCTUATION, slices

#: Passages are two neighbouring blocks of so many words, so each block is in two of them.
BLOCK = 16
DIMENSIONS = 32
#: Words in more than this share of blocks tell passages apart too little to be terms.
MAX_BLOCK_SHARE = 0.02
#: Candidates are this close in the latent space and then by all their terms.  An item shorter
#: than a passage makes up less of it, so it need only come as close as its length allows.
MIN_COSINE = 0.35
MIN_TERM_COSINE = 0.18
MIN_COMMON = 0.6
MIN_COMMON_WITH_ANSWER = 0.5
MIN_ANSWER_WORDS = 3
#: Items are searched for in blocks of about so many bytes of text, as every task holds a whole block.
ITEM_BYTES = 128 << 10


@dataclass
class Blocks:
    """Texts as term numbers (0: no term) in blocks; ``row`` of each block, and its terms in order."""

    row: np.ndarray
    owner: np.ndarray
    term: np.ndarray

    @staticmethod
    def of(counts: np.ndarray, numbers: np.ndarray, useful: np.ndarray) -> "Blocks":
        """``counts`` words of each text; ``useful`` has the new number of each term, or -1."""
        blocks = -(-counts // BLOCK)
        size = np.full(blocks.sum(), BLOCK)
        last = np.cumsum(blocks)[counts > 0] - 1
        size[last] = (counts[counts > 0] - 1) % BLOCK + 1
        term = useful[numbers]
        known = term >= 0
        return Blocks(np.repeat(np.arange(len(counts)), blocks), np.repeat(np.arange(len(size)), size)[known], term[known])

    def project(self, space: np.ndarray) -> np.ndarray:
        """The sum of the space's columns over each block's terms: one row per dimension."""
        return np.array([np.bincount(self.owner, axis[self.term], len(self.row)) for axis in space]).reshape(
            len(space), len(self.row)).astype(np.float32)

    def joined(self) -> np.ndarray:
        """Which blocks have a next one in the same text: with it they make a passage."""
        return np.append(self.row[1:] == self.row[:-1], False)[:len(self.row)]

    def passages(self, vectors: np.ndarray) -> np.ndarray:
        """Unit vectors of the passage that begins at each block."""
        both = vectors.copy()
        both[:, :-1] += vectors[:, 1:] * self.joined()[:-1]
        return both / np.maximum(np.linalg.norm(both, axis=0), 1e-9)


def _common(pattern: dict[int, int], full: int, words: list[int]) -> int:
    """Length of the longest common subsequence, a word at a time on the bits of an integer."""
    state = full
    for hits in filter(None, map(pattern.get, words)):
        low = state & hits
        state = ((state + low) | (state - low)) & full
    return full.bit_count() - state.bit_count()


def _single_at_least(bounds: np.ndarray) -> np.ndarray:
    """The smallest single-precision numbers that reach the bounds: quick to compare with, and as strict."""
    single = bounds.astype(np.float32)
    return np.where(single < bounds, np.nextafter(single, np.float32(np.inf)), single)


def _contains(words: list[int], answer: list[int]) -> bool:
    n = len(answer)
    return any(words[i] == answer[0] and words[i:i + n] == answer for i in range(len(words) - n + 1))


def _texts_of(values: list[str | None]) -> list[np.ndarray]:
    """The word hashes of each text."""
    out = []
    for _, _, texts in slices(pa.array(values, pa.string())):
        row, words = texts.words(PUNCTUATION, LOWER_CODES)
        out += np.split(words, np.searchsorted(row, np.arange(1, len(texts))))
    return out


def numbered(texts: DataFrame, terms: np.ndarray) -> DataFrame:
    """Whole texts as packed term numbers, one per word: 1 for the first term, 0 for other words.

    Every later step reads this small form, so the texts are gone through once.
    """
    maybe = np.zeros(1 << 20, bool)
    maybe[(terms >> np.uint64(44)).astype(np.int64)] = True

    def run(batches):
        for batch in batches:
            for at, to, part in slices(batch.column(0)):
                row, words = part.words(PUNCTUATION, LOWER_CODES)
                out = np.zeros(len(words), _number_type(terms))
                likely = np.flatnonzero(maybe[(words >> np.uint64(44)).astype(np.int64)])
                place = np.minimum(np.searchsorted(terms, words[likely]), len(terms) - 1)
                out[likely] = np.where(terms[place] == words[likely], place + 1, 0)
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(part)))) * out.itemsize
                yield pa.RecordBatch.from_arrays(
                    [pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)]),
                     batch.column(1).slice(at, to - at)], names=["numbers", "doc_id"])

    return saved(map_batches(texts, run, "numbers binary, doc_id bigint"))


def _number_type(terms: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(terms))


def _unpacked(batches, kind: np.dtype):
    """Document ids, words per text and term numbers, some texts at a time."""
    for batch in batches:
        for at, to, part in slices(batch.column(0)):
            yield batch.column(1).slice(at, to - at), np.diff(part.bounds) // kind.itemsize, part.data.view(kind)


@dataclass(frozen=True)
class LatentSpace:
    """``useful``: new number of each term number, -1 for none; ``idf`` and ``axes`` by new number."""

    useful: np.ndarray
    idf: np.ndarray
    axes: np.ndarray


def latent_space(texts: DataFrame, terms: np.ndarray, dimensions: int = DIMENSIONS) -> LatentSpace:
    """The leading right singular vectors of the TF-IDF matrix of all blocks, times IDF.

    With A that matrix, one pass sums A'(A S) for a random S, and that sketch gives
    the singular vectors.  What tasks return has the size of terms x dimensions,
    whatever the number of documents, and is added up in a tree.
    """
    kind, every = _number_type(terms), np.arange(-1, len(terms))

    def frequencies(batches):
        found, blocks = np.zeros(len(terms), np.int64), 0
        for _, counts, numbers in _unpacked(batches, kind):
            b = Blocks.of(counts, numbers, every)
            pairs = np.sort(b.owner * len(terms) + b.term)
            found += np.bincount(pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]] % len(terms), minlength=len(terms))
            blocks += len(b.row)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(terms)), -1)), pa.array(np.append(found, blocks))],
                                         names=["term", "blocks"])

    told = dict(map_batches(texts, frequencies, "term bigint, blocks bigint").groupBy("term").agg(F.sum("blocks"))
                .toPandas().itertuples(index=False))
    n = max(1, told.get(-1, 0))
    found = np.array([told.get(k, 0) for k in range(len(terms))])
    kept = np.flatnonzero(found <= max(1, MAX_BLOCK_SHARE * n))
    useful = np.full(len(terms) + 1, -1)
    useful[kept + 1] = np.arange(len(kept))
    idf = np.log((n + 1) / (found[kept] + 1)) + 0.01
    size = min(dimensions + 8, len(kept))
    if not size:
        return LatentSpace(useful, idf, np.zeros((1, 0)))
    start = np.random.default_rng(7).standard_normal((size, len(kept)))

    def sketch(batches):
        total, first = np.zeros((size, len(kept))), start * idf
        for _, counts, numbers in _unpacked(batches, kind):
            b = Blocks.of(counts, numbers, useful)
            for k, axis in enumerate(b.project(first)):
                total[k] += np.bincount(b.term, axis[b.owner], len(kept))
        yield pa.RecordBatch.from_arrays([pa.array([(total * idf).tobytes()], pa.binary())], names=["sum"])

    sums = map_batches(texts, sketch, "sum binary").rdd.map(lambda x: np.frombuffer(x[0]))
    seen = sums.treeAggregate(np.zeros(size * len(kept)), np.add, np.add).reshape(size, len(kept)).T
    values, basis = np.linalg.eigh(start @ seen)
    good = values > max(values.max(), 1e-9) * 1e-9
    vectors = np.linalg.svd(seen @ (basis[:, good] / np.sqrt(values[good])), full_matrices=False)[0][:, :dimensions]
    return LatentSpace(useful, idf, vectors.T * idf if good.any() else idf[None, :])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
                         item_id: str = "item_id", item_text: str = "text", answer: str | None = None,
                         min_cosine: float = MIN_COSINE, min_common: float = MIN_COMMON) -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id``, ``common``.

    ``common`` is the largest share of the item's words that stand in the document in
    the same order, close together.  Case and punctuation don't count.  From half on, an
    item also counts as found if its ``answer`` (three words or more) stands there whole.
    A document that is repeated with its id counts once.  The benchmark is the query set:
    it is searched for in blocks of bounded size, each against all documents.  Items without
    words find nothing, nor do null or empty documents.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("string").alias("text"),
                             (F.col(answer) if answer else F.lit(None)).cast("string").alias("answer")).where("id is not null").distinct()
    size = items.agg(F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    block = F.pmod(F.xxhash64("id", "text", "answer"), F.lit(blocks))
    found = [_find_block(docs, items.where(block == k), id_column, text, min_cosine, min_common) for k in range(blocks)]
    # An id with several texts may stand in several blocks.
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("common").alias("common"))


def _find_block(docs: DataFrame, benchmark: DataFrame, id_column: str, text: str, min_cosine: float, min_common: float) -> DataFrame:
    """The items (id, text, answer) of one block found in each document; a pair may come more than once."""
    items = sorted(map(tuple, benchmark.collect()), key=repr)
    item_words, answers = _texts_of([x[1] for x in items]), _texts_of([x[2] for x in items])
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *item_words, *answers]))
    schema = "doc_id bigint, item_id bigint, common double"
    if not len(terms):
        return docs.sparkSession.createDataFrame([], schema)
    texts = numbered(docs.select(F.col(text).cast("string").alias("text"), F.col(id_column).cast("long").alias("doc_id")), terms)
    space, kind = latent_space(texts, terms), _number_type(terms)

    item_numbers = [np.searchsorted(terms, words) + 1 for words in item_words]
    queries = Blocks.of(np.array([len(x) for x in item_numbers]), np.concatenate(item_numbers), space.useful)
    # Every passage of an item is a query, but not the last block of a longer item on its own.
    asked = queries.joined() | ~np.append(False, queries.joined()[:-1])
    vectors, item_of = np.ascontiguousarray(queries.passages(queries.project(space.axes))[:, asked]), queries.row[asked]
    exact = np.zeros((len(space.idf), len(queries.row)))
    np.add.at(exact, (queries.term, queries.owner), space.idf[queries.term])
    # By term, then query: a passage is compared with many queries, and all of them read the rows of its few terms.
    exact = (queries.passages(exact)[:, asked] * space.idf[:, None]).ravel()
    reach = np.sqrt(np.minimum(1.0, np.array([len(x) for x in item_numbers])[item_of] / (2 * BLOCK)))
    least = _single_at_least(min_cosine * reach)
    patterns = []
    for numbers in item_numbers:
        pattern: dict[int, int] = {}
        for k, number in enumerate(numbers.tolist()):
            pattern[number] = pattern.get(number, 0) | 1 << k
        patterns.append((pattern, (1 << len(numbers)) - 1, len(numbers)))
    wanted = [(np.searchsorted(terms, words) + 1).tolist() for words in answers]

    def share(item: int, near: np.ndarray) -> float:
        pattern, everything, size = patterns[item]
        common = _common(pattern, everything, near.tolist()) / size
        told = (common >= MIN_COMMON_WITH_ANSWER and len(wanted[item]) >= MIN_ANSWER_WORDS
                and _contains(near.tolist(), wanted[item]))
        return common if common >= min_common or told else 0.0

    def close_pairs(blocks: Blocks):
        """Passages and queries that are close in the latent space, then by all their terms."""
        passages = blocks.passages(blocks.project(space.axes)).T
        norm = np.bincount(blocks.owner, space.idf[blocks.term] ** 2, len(blocks.row))
        norm[:-1] += norm[1:] * blocks.joined()[:-1]
        begins = np.searchsorted(blocks.owner, np.arange(len(blocks.row) + 1))
        ends = begins[np.arange(len(blocks.row)) + 1 + blocks.joined()]
        for low in range(0, len(passages), 2048):
            near = np.flatnonzero(passages[low:low + 2048] @ vectors >= least)
            block, query = np.divmod(near, len(least))
            block += low
            size = ends[block] - begins[block]
            at = np.repeat(begins[block] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            weights = exact[blocks.term[at] * len(least) + np.repeat(query, size)]
            dot = np.bincount(np.repeat(np.arange(len(block)), size), weights, len(block))
            sure = dot >= MIN_TERM_COSINE * reach[query] * np.sqrt(norm[block])
            yield from zip(block[sure].tolist(), item_of[query[sure]].tolist())

    def search(batches):
        for ids, counts, numbers in _unpacked(batches, kind):
            blocks = Blocks.of(counts, numbers, space.useful)
            firsts = np.append(0, np.cumsum(counts))
            nth = np.arange(len(blocks.row)) - np.searchsorted(blocks.row, blocks.row)
            best: dict[tuple[int, int], float] = {}
            for block, item in close_pairs(blocks):
                row, size = int(blocks.row[block]), patterns[item][2]
                begin = firsts[row] + nth[block] * BLOCK
                found = share(item, numbers[max(firsts[row], begin - size):min(firsts[row + 1], begin + 2 * BLOCK + size)])
                if found > best.get((row, item), 0.0):
                    best[row, item] = found
            if best:
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([r for r, _ in best])), pa.array([items[i][0] for _, i in best], pa.int64()),
                     pa.array(list(best.values()))], names=["doc_id", "item_id", "common"])

    return map_batches(texts, search, schema)
