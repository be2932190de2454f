"""Harm categories by a classifier chain over the words of a text.

Linear models predict the categories one after another; each also sees the
probabilities predicted for the categories before it.  In training those come from
models that have not seen the document (out of fold), as they will when scoring.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.frames import annotate
from sellerpulse.llm.words import LOWER_CODES, PUNCTUATION, Texts, mix

#: The chain is fitted on at most this many labelled documents, each of at most so many bytes.
SAMPLE_DOCS = 12_000
SAMPLE_BYTES = 40_000
VOCABULARY = 5_000
FOLDS = 4


def _distinct_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    row, words = texts.words(PUNCTUATION, LOWER_CODES)
    _, one = np.unique(words ^ mix(row.astype(np.uint64)), return_index=True)
    one.sort()
    return row[one], words[one].view(np.int64)


@dataclass(frozen=True)
class Linear:
    """Logistic regression on word flags, the earlier probabilities and a constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float

    def chance(self, row: np.ndarray, word: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        margin = np.bincount(row, self.words[word], len(earlier)) + earlier @ self.earlier + self.constant
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_linear(row: np.ndarray, word: np.ndarray, earlier: np.ndarray, label: np.ndarray, vocabulary: int,
               rows: np.ndarray, rounds: int = 150, penalty: float = 3e-5) -> Linear:
    """Fit on the documents marked in ``rows`` (Adam steps over full batches)."""
    theta, mean, spread = (np.zeros(vocabulary + earlier.shape[1] + 1) for _ in range(3))
    for step in range(1, rounds + 1):
        model = Linear(theta[:vocabulary], theta[vocabulary:-1], theta[-1])
        miss = (model.chance(row, word, earlier) - label) * rows / max(1, rows.sum())
        slope = np.concatenate([np.bincount(word, miss[row], vocabulary), miss @ earlier, [miss.sum()]])
        slope[:-1] += penalty * theta[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        theta = theta - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return Linear(theta[:vocabulary], theta[vocabulary:-1], theta[-1])


@dataclass(frozen=True)
class Chain:
    """The categories in order with their models, over one sorted vocabulary of word hashes."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    models: tuple[Linear, ...]
    #: From which chance on a category counts as present: the best F1 on unseen documents.
    cuts: tuple[float, ...] = ()

    def known(self, row: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.vocabulary, words), max(0, len(self.vocabulary) - 1))
        found = self.vocabulary[at] == words if len(self.vocabulary) else np.zeros(len(words), bool)
        return row[found], at[found]

    def chances(self, row: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        row, word = self.known(row, words)
        out = np.zeros((n, 0))
        for model in self.models:
            out = np.column_stack([out, model.chance(row, word, out)])
        return out


def best_cut(chance: np.ndarray, label: np.ndarray) -> float:
    """The threshold with the best F1; 0.5 if the category never occurs."""
    if not label.any():
        return 0.5
    order = np.argsort(-chance, kind="stable")
    f1 = 2 * np.cumsum(label[order]) / (np.arange(1, len(order) + 1) + label.sum())
    best = int(np.argmax(f1))
    after = chance[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((chance[order[best]] + after) / 2)


def telling_words(row: np.ndarray, words: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """The words whose document frequency differs most, in standard errors, in any category."""
    each, which = np.unique(words, return_inverse=True)
    found = np.bincount(which, minlength=len(each))
    best = np.zeros(len(each))
    for label in labels.T:
        share = label.mean()
        with_label = np.bincount(which, label[row], len(each))
        best = np.maximum(best, np.abs(with_label - share * found) / np.sqrt(found * share * (1 - share) + 1e-9 + 0.5))
    best[found < 3] = 0
    top = np.argsort(-best, kind="stable")[:size]
    return np.sort(each[top[best[top] > 4]])


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str], id_column: str = "doc_id", text: str = "text",
                sample_docs: int = SAMPLE_DOCS, sample_bytes: int = SAMPLE_BYTES) -> Chain:
    """Fit the chain on labelled documents; ``categories`` are 0/1 columns of ``labels``, in chain order.

    Rows with a null label are left out; a document labelled twice has a category if
    either row says so.  Takes at most ``sample_docs`` documents, by hash order of the id.
    """
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [id_column, *categories]])
    told = (labels.where(usable).groupBy(F.col(id_column).alias("id"))
            .agg(*[F.max(F.col(c).cast("int")).alias(f"label_{k}") for k, c in enumerate(categories)]))
    told = told.orderBy(F.xxhash64("id"), "id").limit(sample_docs)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")).where(
        F.octet_length("text").between(1, sample_bytes))

    def prepare():
        def work(part: Texts):
            row, words = _distinct_words(part)
            bounds = np.append(0, np.cumsum(np.bincount(row, minlength=len(part)))).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(bounds), pa.array(words))]

        return work

    names = [f"label_{k}" for k in range(len(categories))]
    sample = annotate(texts.join(F.broadcast(told), "id"), "text", "words array<bigint>", prepare,
                      ["id", *names]).toArrow().to_pandas().sort_values("id", kind="stable")
    label = sample[names].to_numpy(float)
    row = np.repeat(np.arange(len(sample)), [len(x) for x in sample["words"]])
    words = np.concatenate([np.zeros(0, np.int64), *sample["words"]])
    chain = Chain(tuple(categories), telling_words(row, words, label, VOCABULARY) if len(sample) else words, ())
    row, word = chain.known(row, words)
    fold = np.arange(len(sample)) % FOLDS
    earlier, models, cuts = np.zeros((len(sample), 0)), [], []
    for k in range(len(categories)):
        fit = lambda rows: fit_linear(row, word, earlier, label[:, k], len(chain.vocabulary), rows)
        models.append(fit(np.ones(len(sample), bool)))
        unseen = np.zeros(len(sample))
        for f in range(FOLDS):
            unseen[fold == f] = fit(fold != f).chance(row, word, earlier)[fold == f]
        earlier = np.column_stack([earlier, unseen])
        cuts.append(best_cut(unseen, label[:, k]))
    return Chain(chain.categories, chain.vocabulary, tuple(models), tuple(cuts))


def score_categories(docs: DataFrame, chain: Chain, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Append each ``<category>`` (boolean) and ``<category>_chance``, from the whole text.

    A null or empty text has no words and gets the chance of a text without telling words.
    """
    def prepare():
        def work(part: Texts):
            row, words = part.words(PUNCTUATION, LOWER_CODES)
            row, words = row.copy(), words.view(np.int64)
            at, found = chain.known(np.arange(len(row)), words)
            _, one = np.unique(row[at] * max(1, len(chain.vocabulary)) + found, return_index=True)
            chances = chain.chances(row[at[one]], words[at[one]], len(part)).T
            return [x for chance, cut in zip(chances, chain.cuts) for x in (chance >= cut, chance)]

        return work

    return annotate(docs, text, ", ".join(f"{c} boolean, {c}_chance double" for c in chain.categories), prepare, carry)
