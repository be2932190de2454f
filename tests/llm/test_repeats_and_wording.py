"""Runs, repeated passages and source wording against brute-force versions on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sellerpulse.llm.periodic_runs import collapse_runs, lyndon_lengths, text_runs
from sellerpulse.llm.repeated_passages import remove_repeated_passages
from sellerpulse.llm.source_divergence import audit_sources, count_terms, shares
from sellerpulse.llm.words import slices


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length, part = end + period - start, words[start:end + period]
            smaller = any(part[p:] == part[:-p] for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_lengths_equal_a_plain_search():
    pick = random.Random(1)
    for _ in range(500):
        word = [pick.randrange(3) for _ in range(pick.randrange(1, 16))]
        longest = [max(j - i for j in range(i + 1, len(word) + 1)
                       if all(word[i:j] < word[k:j] for k in range(i + 1, j))) for i in range(len(word))]
        assert lyndon_lengths(word) == longest


def test_runs_equal_a_plain_search():
    pick = random.Random(2)
    texts = []
    for _ in range(1500):
        words = [pick.choice("abcdef"[:pick.choice([1, 2, 6])]) for _ in range(pick.randrange(60))]
        if words and pick.random() < .6:
            at = pick.randrange(len(words))
            period = 1 + (len(words) - at) // pick.randrange(3, 11)
            words = [word if i < at else words[at + (i - at) % period] for i, word in enumerate(words)]
        texts.append(words)
    assert sum(map(len, map(plain_runs, texts))) > 500
    for at, to, part in slices(pa.array([" ".join(words) for words in texts]), 400):
        assert text_runs(part) == [plain_runs(words) for words in texts[at:to]]


def test_collapsed_texts(spark):
    turns = "one two " * 50_000
    rows = [(1, None, "x"), (2, "", "x"), (3, "so  it\tgoes " * 4 + "so on", "x"), (3, "so  it\tgoes " * 4 + "so on", "x"),
            (4, turns, None), (5, "a a a a a", None), (6, "é é é é é é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r.doc_id, r.collapsed, r.strongest and tuple(r.strongest)) for r in collapse_runs(docs).orderBy("doc_id").collect()]
    assert got == [(1, "", None), (2, "", None), (3, "so it goes on", (0, 13, 3)), (3, "so it goes on", (0, 13, 3)),
                   (4, "one two", (0, 100_000, 2)), (5, "a a a a a", None), (6, "é", (0, 6, 1))]
    assert collapse_runs(docs.limit(0)).collect() == []


def plain_removal(rows, length=50):
    first = {}
    for doc, text in rows:
        raw = (text or "").encode()
        for at in range(len(raw) - length + 1):
            first[raw[at:at + length]] = min(first.get(raw[at:at + length], doc), doc)
    out = []
    for doc, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            if first[raw[at:at + length]] < doc:
                gone[at:at + length] = b"x" * length
        kept = bytes(byte for byte, cut in zip(raw, gone) if not cut)
        out.append((doc, kept, len(raw), len(raw) - len(kept), len(re.findall(b"x+", gone))))
    return sorted(out)


@pytest.mark.parametrize("crowd", [1, 64])
def test_repeated_passages_equal_a_plain_search(spark, crowd):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(30)] + ["äö", "漢字", "a" * 40]
    sources = [" ".join(pick.choices(words, k=60)) for _ in range(6)]
    rows = []
    for doc in range(300):
        text = ""
        for _ in range(pick.randrange(4)):
            source = pick.choice(sources)
            at = pick.randrange(len(source))
            text += source[at:at + pick.randrange(30, 150)] + pick.choice(["", "a" * pick.randrange(150), " ".join(pick.choices(words, k=9))])
        rows.append((3 * doc + 1, text))
    # Missing, empty, repeated rows, one id with two texts, and a long text of one passage.
    rows += [(5000, None), (5001, ""), (7, rows[9][1]), (7, rows[9][1]), (7, sources[0]), (9999, sources[0] * 300)]
    docs = spark.createDataFrame([(doc, text, "mine", 1) for doc, text in rows], "doc_id long, text string, places string, n_bytes int")
    cut = remove_repeated_passages(docs.repartition(5), crowd=crowd)
    assert cut.columns == ["doc_id", "text", "places", "kept", "n_bytes", "n_removed", "n_spans"]
    got = sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in cut.collect())
    assert got == plain_removal(rows)
    assert sum(row[3] for row in got) > 10_000
    assert remove_repeated_passages(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_passages(docs, 20)


def plain_audit(rows):
    rows = [tuple(value or "" for value in row) for row in rows]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [term.translate(lower) for term in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        holders[lang].update(set(terms))
    out = []
    for lang, source in {row[:2] for row in rows}:
        kept = [term for term, n in holders[lang].items() if n >= 3]

        def share(held):
            total = sum(held[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (held[term] + 1) // total for term in kept}

        own, whole = share(counts[lang, source]), share(counts[lang])
        pairs = []
        for other in {row[1] for row in rows if row[0] == lang} - {source}:
            theirs = share(counts[lang, other])
            pairs.append((other, sum((own[term] - theirs[term]) ** 2 // theirs[term] for term in kept)))
        terms = [(term, (own[term] - whole[term]) ** 2 // whole[term]) for term in kept
                 if counts[lang, source][term] and own[term] > whole[term]]
        for part, values in (("pair", pairs), ("term", terms)):
            ranked = sorted(values, key=lambda item: (-item[1], item[0].encode()))
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)
                    if part == "pair" or rank <= 200]
    return sorted(out)


def test_source_wording_equals_a_plain_count(spark):
    pick = random.Random(4)
    words = [f"{a}{b}" for a in "ABcdé漢" for b in "abcdefghijklmnopqrstuvwxyz"] * 3 + ["the"] * 200
    rows = [(pick.choice(["en", "de"]), pick.choice(["s1", "s2", "s3", "s4"]), " 1,".join(pick.choices(words, k=60))) for _ in range(200)]
    # Missing values, a source without terms, a language whose terms are all too rare, a very long text.
    rows += [(None, None, None), ("en", "empty", ""), ("fr", "a", "seul"), ("fr", "b", ""), ("en", "s1", "over and over " * 30_000), rows[0]]
    docs = spark.createDataFrame([(*row, "mine") for row in rows], "lang string, source string, text string, item string")
    assert sorted(map(tuple, audit_sources(docs).collect())) == plain_audit(rows)
    assert audit_sources(docs.limit(0)).collect() == []


def test_rows_of_a_term_meet_in_one_task(spark):
    docs = spark.createDataFrame([("en", "a", "one two"), ("en", "b", "one")], "lang string, source string, text string")
    holders = count_terms(docs).groupBy("lang", "term").agg(F.sum("docs").alias("holders"))
    assert holders._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(row) for row in holders.collect()} == {("en", "one", 2), ("en", "two", 1)}


def test_shares_do_not_overflow():
    held = [0, 5, 10**14, 3 * 10**15]
    assert shares(np.array(held), 4 * 10**15).tolist() == [1 + 10**9 * (n + 1) // (4 * 10**15) for n in held]
