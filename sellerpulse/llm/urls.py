"""Allowing and blocking URLs: explicit site rules, then boosted trees on how a URL looks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerpulse.llm.frames import saved

#: The trees are fitted on at most this many labelled URLs of each kind.
SAMPLE_URLS = 10_000
HOST_FOLDS = 5
FEATURES = ("url_length", "host_length", "path_length", "depth", "host_depth", "digit_ratio", "host_digit_ratio",
            "hyphens", "entropy", "parameters", "suffix_blocked")


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host, its subdomains, and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Append ``host`` (A-Z lower-cased) and ``path``; both empty without a ``://``."""
    address = F.coalesce(F.when(F.col(url).contains("://"), F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")), F.lit(""))
    host = F.regexp_extract(address, r"(?s)\A[^/?#]*", 0)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(host, letters, letters.lower()),
                              "path": F.regexp_extract(address, r"(?s)\A[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: list[SiteRule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of rule and verdict; null if none."""
    def fits(rule: SiteRule) -> Column:
        host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        return host & F.col("path").startswith(rule.path)

    ordered = sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    found = [F.when(fits(r), F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def lexical_features(url: Column) -> dict[str, Column]:
    """How the URL looks: lengths, depths, shares of digits, entropy of its characters, parameters."""
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    size = F.greatest(F.length(url), F.lit(1))
    held = F.transform(F.array_distinct(F.split(url, "")), lambda c: F.length(url) - F.length(F.replace(url, c, F.lit(""))))
    entropy = F.log2(size) - F.aggregate(held, F.lit(0.0), lambda total, n: total + F.when(n > 0, n * F.log2(n)).otherwise(0.0)) / size
    return {
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": count(F.col("path"), "/"), "host_depth": count(F.col("host"), "[.]"),
        "digit_ratio": count(url, "[0-9]") / size,
        "host_digit_ratio": count(F.col("host"), "[0-9]") / F.greatest(F.length("host"), F.lit(1)),
        "hyphens": count(F.col("host"), "-"), "entropy": entropy,
        "parameters": F.when(url.contains("?"), 1 + count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "&")).otherwise(0),
    }


def known_label(rules: list[SiteRule]) -> Column:
    """1 for a URL that a rule blocks, 0 for one that a rule allows or leaves open; else null.

    A rule that blocks a part of a site leaves the rest of that site open.
    """
    def on_site(rule: SiteRule) -> Column:
        return (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)

    left_open = [F.when(on_site(rule), 0.0) for rule in rules if rule.verdict == "block" and rule.path != "/"]
    decided = F.when(F.col("_match").isNotNull(), (F.col("_match.verdict") == "block").cast("double"))
    return F.coalesce(decided, *left_open)


def with_block_chance(pages: DataFrame, labelled: DataFrame, url: str = "url", sample_urls: int = SAMPLE_URLS,
                      trees: int = 20, depth: int = 4) -> DataFrame:
    """Append ``block_chance``, learnt by boosted trees from ``labelled``; both have url, host and path.

    The suffix statistic is the smoothed share of blocked URLs per last part of the host.
    It is taken from other hosts than the one it describes: hosts are dealt into folds,
    and each sees the other folds only.
    """
    suffix, fold = F.substring_index("host", ".", -1), F.pmod(F.xxhash64("host"), F.lit(HOST_FOLDS)).cast("int")
    # Only suffixes named in rules can be labelled, so there are no more of them than rules.
    told = labelled.groupBy(suffix.alias("suffix"), fold.alias("fold")).agg(F.sum("label").alias("blocked"), F.count("*").alias("urls")).collect()
    blocked, urls = sum(x["blocked"] for x in told), sum(x["urls"] for x in told)
    if not 0 < blocked < urls:
        return pages.withColumn("block_chance", F.lit(float(blocked > 0)))
    prior, shares = blocked / urls, []
    for name, k in product(sorted({x["suffix"] for x in told}), range(HOST_FOLDS)):
        others = [x for x in told if x["suffix"] == name and x["fold"] != k]
        share = (sum(x["blocked"] for x in others) + 10 * prior) / (sum(x["urls"] for x in others) + 10)
        shares.append(F.when((suffix == name) & (fold == k), F.lit(share)))
    vector = VectorAssembler(inputCols=[f"_f_{f}" for f in FEATURES], outputCol="_features")

    def described(frame: DataFrame, share: Column) -> DataFrame:
        # The lambdas of the features need a column to refer to, not an expression to repeat.
        filled = frame.withColumn("_url", F.coalesce(F.col(url), F.lit("")))
        values = lexical_features(F.col("_url")) | {"suffix_blocked": share}
        return vector.transform(filled.withColumns({f"_f_{k}": v.cast("double") for k, v in values.items()}))

    sample = reduce(DataFrame.union, [labelled.where(F.col("label") == y).orderBy(F.xxhash64(url), url).limit(sample_urls) for y in (0, 1)])
    learner = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=trees, maxDepth=depth, seed=7)
    told_share, untold = F.coalesce(*shares, F.lit(prior)), F.lit(prior)
    # Each URL is also learnt as if its suffix were new, so that new suffixes are judged by looks.
    lessons = described(sample, told_share).union(described(sample, untold)).select("_features", "label")
    model = learner.fit(saved(lessons))
    model.setPredictionCol("_guess").setRawPredictionCol("_raw").setProbabilityCol("_chance")
    return model.transform(described(pages, told_share)).withColumn("block_chance", vector_to_array("_chance")[1])


def judge_urls(pages: DataFrame, rules: list[SiteRule], url: str = "url", sample_urls: int = SAMPLE_URLS,
               trees: int = 20, depth: int = 4) -> DataFrame:
    """All rows and columns plus ``host``, ``path``, ``rule``, ``block_chance`` and ``verdict``.

    The longest rule that fits decides.  Boosted trees decide the rest; they learn from
    URLs that a rule blocks, allows, or leaves open by blocking another part of the site,
    at most ``sample_urls`` of each kind, by hash order.  If the labelled URLs are all of one
    kind, the rest gets that verdict; without any, all are allowed.  Columns named like the
    new ones are replaced.
    """
    judged = with_host_and_path(pages, url).withColumn("_match", matching_rule(rules))
    labelled = judged.select(url, "host", "path", known_label(rules).alias("label")).where("label is not null")
    scored = with_block_chance(judged, labelled, url, sample_urls, trees, depth)
    verdict = F.coalesce(F.col("_match.verdict"), F.when(F.col("block_chance") > 0.5, "block").otherwise("allow"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "block_chance", "verdict")]
    return scored.select(*kept, "host", "path", F.col("_match.rule").alias("rule"), "block_chance", verdict.alias("verdict"))
