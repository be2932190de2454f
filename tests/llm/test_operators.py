"""The corpus operators against brute-force versions, exact round trips and held-out labels."""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from conftest import data_dir
from sellerpulse.llm import decontamination, language_model, near_duplicates, queries
from sellerpulse.llm.decontamination import _single_at_least, find_benchmark_items
from sellerpulse.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from sellerpulse.llm.pieces import encode_texts
from sellerpulse.llm.quality import judge_quality, train_line_field
from sellerpulse.llm.shards import shard_by_size
from sellerpulse.llm.site_lines import drop_site_boilerplate
from sellerpulse.llm.token_counts import length_histogram
from sellerpulse.llm.toxicity import score_categories, train_chain
from sellerpulse.llm.urls import judge_urls, known_label, matching_rule, with_block_chance, with_host_and_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Texts made up for the tests: missing, empty, odd white space, repeats and a very long one.
ODD = [None, "", " ", "\n\n", "a", "one two three", "x y  z", "same line\nsame line\nother", "tick tock " * 40,
       "  lead  and   gaps ", "\x00nul", "漢字 かな 👍🏽 é", "<s> </s> ▁ <0x41>", "w" * 5000, "long words here " * 20000]
SCHEMA = "doc_id bigint, text string, source string, kept string, shard string, bands string, n_tokens string"


def frame(spark, texts, source="site"):
    rows = [(i, t, source, "mine", "mine", "mine", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, covered, seen, repeated = Counter(windows), set(), set(), 0
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(i, i + 8))
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered))


def test_quality_counts_equal_a_plain_count(spark, docs):
    for table in (frame(spark, ODD), docs):
        for r in judge_quality(table, None).collect():
            got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
            assert got == counts(r["text"]), r["doc_id"]
            assert r["base_failed"] == (got[0] < 20 or 100 * got[4] > 30 * got[0])
            assert isinstance(r["kept"], bool)


def test_line_field_agrees_with_labels_it_has_not_seen(spark):
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    field = train_line_field(docs, labels.where("doc_id % 3 <> 0"))
    judged = judge_quality(docs, field, carry=["doc_id"]).join(labels.where("doc_id % 3 = 0"), "doc_id").where("not base_failed")
    right, total = judged.select(F.sum((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total
    assert train_line_field(docs, labels.where("quality = 1")) is None


def test_url_verdicts(spark):
    urls = ["http://A.example.com/en/1", "http://www.example.com/en/x", "https://b.org", "HTTP://x.net/es/?a=1#b", None, "no scheme",
            "http://x.com", "http://notexample.com/en/", "http://u:1@Ä.NET/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("host", F.lit("mine"))
    rows = {r["page_id"]: r for r in judge_urls(pages, queries.URL_RULES, trees=2, depth=2).collect()}
    assert [rows[i]["rule"] for i in range(9)] == ["example.com/en/", "www.example.com/en/", None, "net/es/", None, None, None,
                                                  "com/", "net/fr/"]
    assert (rows[3]["host"], rows[3]["path"], rows[8]["host"]) == ("x.net", "/es/", "u:1@Ä.net")
    assert (rows[5]["host"], rows[5]["path"]) == ("", "")
    assert {r["verdict"] for r in rows.values()} == {"allow", "block"}
    assert {r["verdict"] for r in judge_urls(pages.where("page_id = 2"), queries.URL_RULES).collect()} == {"allow"}


@pytest.mark.parametrize("hot", [False, True])
def test_shards_hold_equal_bytes(spark, docs, hot):
    table = docs.select("doc_id", F.when((F.col("doc_id") % 3 == 0) & F.lit(hot), "copy").otherwise(F.col("text")).alias("text"))
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    place = lambda t: shard_by_size(t, 8, F.xxhash64("text"), size, F.xxhash64("doc_id", "text"), range_bytes=10_000)
    rows = place(table).withColumn("size", size).toPandas()
    assert sorted(rows["doc_id"]) == sorted(r[0] for r in table.select("doc_id").collect())
    by = rows.groupby("shard")
    assert by["size"].sum().max() - by["size"].sum().min() <= 2 * rows["size"].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in by["slot"])
    assert place(table.limit(0)).count() == 0


def test_toxicity_on_unseen_labels(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.withColumn("low_quality", 1 - F.col("quality"))
    chain = train_chain(docs, labels.where("doc_id % 3 <> 0"), ["low_quality", "toxic"])
    scored = score_categories(docs, chain, carry=["doc_id"]).withColumnRenamed("toxic", "found")
    rows = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    hits = (rows["found"] & (rows["toxic"] == 1)).sum()
    assert hits >= 0.8 * (rows["toxic"] == 1).sum()
    assert hits >= 0.95 * rows["found"].sum()
    assert score_categories(frame(spark, ODD), chain).count() == len(ODD)


def shingles(text):
    words = (text or "").encode().split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similar(a, b):
    shared, total = sum((a & b).values()), sum((a | b).values())
    return total and shared >= 0.8 * total


def test_near_duplicates_equal_comparing_all_pairs(spark):
    random.seed(5)
    word = lambda: random.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(random.randint(0, 99))
    texts = list(ODD[:-1]) + [None, "", "one two three"]
    for _ in range(12):
        base = [word() for _ in range(150)]
        for edits in (0, 0, 1, 2, 3, 4, 6, 9):
            copy = list(base)
            for _ in range(edits):
                copy[random.randrange(150)] = word()
            texts.append(" ".join(copy))
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(range(len(texts)), 2):
        if texts[a] is not None and (texts[a] == texts[b] or texts[b] is not None and similar(sets[a], sets[b])):
            root[max(find(a), find(b))] = min(find(a), find(b))
    table = frame(spark, texts)
    rows = near_duplicate_classes(table).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: find(i) for i in range(len(texts))}
    kept = without_near_duplicates(table.union(table))
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({find(i) for i in range(len(texts))})


def test_copies_are_linked_without_their_original(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 600_000, raising=False)
    random.seed(11)
    base = [f"word{random.randint(0, 9999)}" for _ in range(400)]
    texts = []
    for _ in range(400):
        copy = list(base)
        for at in random.sample(range(400), random.randint(5, 7)):
            copy[at] = f"new{random.randint(0, 999_999)}"
        texts.append(" ".join(copy))
    table = frame(spark, texts)
    bands = {r["doc_id"]: set(r["bands"]) for r in near_duplicates.band_keys(table, "text", ["doc_id"]).collect()}
    sets, root = [set(shingles(t)) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if root[a] != root[b] and bands[a] & bands[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    rows = near_duplicate_classes(table).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == dict(enumerate(root))


def test_language_model_base_line_is_exact_and_beaten(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 500)
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "The the THE unseenword")], "doc_id bigint, text string"))
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {r["doc_id"]: WORD.findall((r["text"] or "").translate(lower)) + ["\n"] for r in docs.collect()}
    seen = Counter(w for i, words in tokens.items() if not held(i) for w in words)
    total, distinct = sum(seen.values()), len(seen)
    rows = language_model.score_texts(docs, docs.where(F.crc32(F.col("doc_id").cast("string")) % 7 != 2)).collect()
    assert len(rows) == len(tokens)
    base = score = 0.0
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in words))
        if held(r["doc_id"]):
            base, score = base + r["base_score"], score + r["score"]
    assert score > base
    nothing = language_model.score_texts(docs.limit(3), docs.limit(0)).collect()
    assert all(r["n_known"] == 0 and r["score"] <= 0 for r in nothing)


def test_scores_are_equal_whether_the_filter_is_broadcast_or_asked(spark, docs, monkeypatch):
    def scores(of):
        return {r["doc_id"]: r["score"] for r in language_model.score_texts(of, docs.where("doc_id % 7 <> 2")).collect()}

    odd = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(-1, None), (-2, ""), (-3, "never seen before"), (-4, "one long text " * 100_000)], "doc_id long, text string"))
    whole = scores(odd)
    monkeypatch.setattr(language_model, "MAX_FILTER_BYTES", 0)
    monkeypatch.setattr(language_model, "PIECE_BYTES", 40_000)
    monkeypatch.setattr(language_model, "ASKED_BYTES", 100_000)  # so that ranges answer in several tasks
    assert scores(odd) == pytest.approx(whole)
    assert scores(odd.limit(0)) == {}


def test_scores_equal_a_plain_bigram_model(spark, docs):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    texts = {r["doc_id"]: WORD.findall((r["text"] or "").translate(lower)) + ["\n"] for r in docs.collect()}
    ones, twos = Counter(), Counter()
    for words in texts.values():
        ones.update(words)
        twos.update(zip(["\n", *words], words))
    total, distinct = sum(ones.values()), len(ones)

    def known(count):  # a count as the filter tells it: the middle of its doubling
        return 0.75 * 2 ** count.bit_length() - 0.5 if count else 0.0

    def chance(before, word):
        alone = (min(known(ones[word]), total) + 1) / (total + distinct + 1)
        context = known(ones[before])
        return (min(known(twos[before, word]), context) + language_model.SMOOTHING * alone) / (context + language_model.SMOOTHING)

    found = {r["doc_id"]: r["score"] for r in language_model.score_texts(docs, docs).collect()}
    plain = {i: sum(math.log10(chance(a, b)) for a, b in zip(["\n", *words], words)) for i, words in texts.items()}
    # The filter may take a count for twice as high, which happens to few n-grams.
    assert found == pytest.approx(plain, rel=0.02, abs=0.5)


def test_site_boilerplate_leaves_columns_of_any_name_alone(spark):
    rows = [(i, "a", f"Menu\nline {i} of its own", i, "x", "y") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, _site long, _lines string, lines string")
    cleaned = drop_site_boilerplate(docs)
    assert cleaned.columns == docs.columns
    assert sorted(map(tuple, cleaned.collect())) == [(i, a, text.split("\n")[1], *rest) for i, a, text, *rest in rows]


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 1, 1, 5, 1023, 1024, 1025, 5000, 5000, None]
    rows = length_histogram(spark.createDataFrame([(x,) for x in lengths], "n_tokens bigint")).collect()
    known = [x for x in lengths if x is not None]
    assert {r["length"]: r["documents"] for r in rows} == Counter(known)
    for r in rows:
        assert r["kept_tokens"] == sum(min(x, r["length"]) for x in known)
        assert r["longer_documents"] == sum(x > r["length"] for x in known)
        assert r["quantile"] == pytest.approx(sum(x <= r["length"] for x in known) / len(known))


def test_site_boilerplate_goes_and_copies_stay(spark):
    texts = [f"Menu home about\nstory number {i} has its own words\nlast words of {i}" for i in range(40)]
    copies = ["A longer story that was published many times over\nwith a second line"] * 30
    rows = drop_site_boilerplate(frame(spark, texts + copies + [None, "", "Menu home about"])).orderBy("doc_id").collect()
    assert [r["text"] for r in rows[:40]] == [t.split("\n", 1)[1] for t in texts]
    assert [r["text"] for r in rows[40:]] == copies + [None, "", ""]
    assert drop_site_boilerplate(frame(spark, texts).withColumn("source", F.lit(None).cast("string"))).count() == 40


def test_pages_that_share_their_longest_line_are_counted_one_by_one(spark):
    notice = "This notice stands on nearly every page of the site and is longer than any other line " * 3
    texts = [f"Menu home about\nstory {i}\n{notice}" for i in range(190)]
    clean = [f"A line of three pages\nother story {i}" for i in range(3)] + [f"page {i}" for i in range(7)]
    rows = drop_site_boilerplate(frame(spark, texts + clean)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [f"story {i}" for i in range(190)] + clean


def test_encoding_equals_the_library(spark, docs):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    random.seed(3)
    mixed = ["".join(random.choice("aabcdeht  \n▁é漢1290.,!😀ing") for _ in range(60)) for _ in range(500)]
    for table in (frame(spark, ODD + ["ab" * 300, "a" * 999] + mixed), docs):
        for r in encode_texts(table, queries.piece_vocabulary()).collect():
            ids = library.encode(r["text"] or "", add_bos=True, add_eos=True)
            assert bytes(r["ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
            assert (r["n_tokens"], r["decoded"]) == (len(ids), library.decode(ids))


def test_benchmark_items_are_found_copied_and_reworded(spark):
    folder = data_dir("sf0.01")
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet").select(c, "text") for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    texts = {r["item_id"]: r["text"] for r in items.collect()}
    copied = {(r["doc_id"], i) for r in docs.collect() for i, t in texts.items() if t in (r["text"] or "")}
    longest = max(texts, key=lambda i: len(texts[i]))
    reworded = " ".join(w for k, w in enumerate(texts[longest].upper().split()) if k % 6)
    extra = spark.createDataFrame([(-1, "words before it " + reworded + " and after"), (-2, None), (-3, "")], "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(docs.union(extra), items).collect()}
    assert (-1, longest) in found
    assert len(copied & found) >= 0.97 * len(copied)
    assert len(found - copied) <= 2 + 0.03 * len(copied)
    assert find_benchmark_items(docs.limit(0), items).count() == find_benchmark_items(docs, items.limit(0)).count() == 0


def test_benchmark_items_are_found_in_any_number_of_blocks(spark, docs, monkeypatch):
    items = spark.read.parquet(data_dir("sf0.001") + "/benchmark.parquet").select("item_id", "text")
    texts = {r["item_id"]: r["text"] for r in items.collect()}
    filler = " ".join(f"plain{i % 97} filler{i % 89}" for i in range(200))
    planted = spark.createDataFrame([(-i - 1, f"{filler} {t} {filler}") for i, t in texts.items()], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "ITEM_BYTES", 4_000)
    # One id with two texts, and rows without an id or a text.
    odd = spark.createDataFrame([(0, "an item of other words under an id that is taken"), (None, "no id"), (10_000, None)],
                                "item_id long, text string")
    rows = find_benchmark_items(docs.select("doc_id", "text").union(planted), items.union(odd)).collect()
    pairs = [(r["doc_id"], r["item_id"]) for r in rows]
    assert len(pairs) == len(set(pairs))
    assert {(-i - 1, i) for i in texts} <= set(pairs)


def test_url_trees_on_unseen_hosts(spark):
    pages = with_host_and_path(spark.read.parquet(data_dir("sf0.1") + "/pages.parquet")).withColumn("_match", matching_rule(queries.URL_RULES))
    told = pages.select("url", "host", "path", known_label(queries.URL_RULES).alias("label")).where("label is not null")
    seen = F.pmod(F.xxhash64("host"), F.lit(2)) == 0
    judged = with_block_chance(told.where(~seen), told.where(seen))
    right = judged.agg(F.avg(((F.col("block_chance") > 0.5) == (F.col("label") == 1)).cast("double"))).first()[0]
    # The rules go by language folders, which looks tell only in part.
    assert right > 0.55
    rest = queries.page_verdicts(spark, data_dir("sf0.1")).where("rule is null and host like '%.net'")
    assert rest.where("verdict = 'block'").count() < 0.1 * rest.count()


def test_benchmark_answers_and_short_copies(spark):
    # Questions and answers made up for the test; the filler has none of their words.
    filler = " ".join(f"plain{i % 97} filler{i % 89}" for i in range(400))
    item = "which early river port shipped amber north before winter ice closed every harbour"
    half = "which early river port shipped amber north"
    docs = spark.createDataFrame([(1, f"{filler} {half} the old town of gdansk {filler}"), (2, f"{filler} {half} {filler}"),
                                  (3, f"{filler} {item} {filler}"), (4, filler), (5, f"{filler} the old town of gdansk {filler}")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, item, "old town of gdansk")], "item_id long, text string, answer string")
    found = find_benchmark_items(docs, bench, answer="answer")
    assert sorted(r.doc_id for r in found.collect()) == [1, 3]
    assert [r.doc_id for r in find_benchmark_items(docs, bench).collect()] == [3]


def test_single_precision_bounds_are_as_strict_as_the_double_ones():
    bounds = np.random.default_rng(3).random(1000)
    single = _single_at_least(bounds)
    assert single.dtype == np.float32
    assert (single >= bounds).all() and (np.nextafter(single, np.float32(-1)) < bounds).all()
