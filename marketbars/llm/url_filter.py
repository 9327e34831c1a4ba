"""Judges URLs by rules and, where no rule fits, by a model of their characters.

A rule names a host and the start of a path; it holds for the host's subdomains
too. All other URLs are scored by a logistic regression on the hashed character
n-grams of host and path, learnt from a small table of labelled URLs. Both run
as column expressions in the scan of the URLs, so no row moves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.common import once, table

GRAMS = (3, 4, 5)
BUCKETS = 1 << 14
STEPS = 12
RATE = 0.5
BLOCKED_SHARE = 0.2  # of all URLs, as the model assumes before it has seen any
BLOCK_FROM = 0.5

# Host and path starts with their verdicts. The longest rule that fits a URL decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Names of sites as they occur in URLs, to learn from: unwanted ones, then ordinary ones.
UNWANTED_SITES = """
casino-royal best-casino casino-online win-casino slots-win mega-jackpot poker-night online-poker free-bets
sports-betting bets-today lottery-win spam-mail spam-links link-farm content-farm seo-farm ads-server ads-click
ad-track track-click popup-ads banner-ads clicktracker adult-chat xxx-videos porn-tube sex-cams cheap-pills
viagra-shop pharma-pills payday-loans quick-loans free-crack warez-files torrent-crack keygen-free malware-load
phishing-login fake-login replica-watches miracle-diet get-rich-quick crypto-double
""".split()
ORDINARY_SITES = """
city-library national-museum river-news morning-herald science-review open-university school-garden
weather-report cooking-notes travel-diary history-archive music-lessons health-ministry public-records
bird-watchers mountain-club local-theatre chess-club math-forum code-handbook language-course book-reviews
farmers-market train-timetable art-gallery village-council family-recipes ocean-institute space-agency
engineering-notes philosophy-papers law-journal medical-library film-festival city-transport parish-church
thornton hartwell lindqvist moretti okafor tanaka thatcher rotherham northing southern-things other-thoughts
nation-today station-clock national-theatre thinking-aloud the-weather the-harbour together-there
""".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it has no ``://`` or is null."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + F.lit(3)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does.

    ``rules`` is a list kept by hand: every URL is compared with each of its entries.
    """
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule: string, verdict: string>")


def url_features(host: Column, path: Column) -> Column:
    """The distinct buckets of the URL's character n-grams; host and path are set off by a space."""
    def grams(letters: Column, n: int) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(letters) - n, F.lit(0)))
        return F.transform(places, lambda at: F.pmod(
            F.xxhash64(*(F.get(letters, at + k) for k in range(n))), F.lit(BUCKETS)).cast("int"))

    return once(F.split(F.concat(F.lit(" "), host, F.lit(" "), path, F.lit(" ")), ""),
                 lambda letters: F.array_distinct(F.concat(*(grams(letters, n) for n in GRAMS))))


def blocked_probability(features: Column, weights: list[float]) -> Column:
    """The model's probability; ``weights`` has one number for each bucket, then the constant."""
    # One text literal, which the optimizer turns into an array once.
    known = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    return once(features, lambda at: 1 / (1 + F.exp(-weights[-1] - F.aggregate(
        at, F.lit(0.0), lambda total, bucket: total + F.get(known, bucket)) / F.sqrt(F.size(at)))))


def fit_urls(labelled: DataFrame, steps: int = STEPS) -> list[float]:
    """Learn from columns url and blocked (boolean); rows with a null in either don't count.

    Each step is one aggregation over all rows, which returns a number for each
    bucket at most. A bucket's steps shrink as its gradients add up, so rare n-grams
    learn as fast as common ones. Without rows of both labels the model has no
    opinion: all 0.
    """
    weights, seen = [0.0] * (BUCKETS + 1), [1e-12] * (BUCKETS + 1)
    host, path = url_parts(F.col("url"))
    rows = labelled.dropna(subset=["url", "blocked"]).select(
        F.col("blocked").cast("double").alias("label"), url_features(host, path).alias("features"))
    n, n_blocked = rows.agg(F.count("*"), F.sum("label")).first()
    if not n_blocked or n_blocked == n:
        return weights
    share = F.when(F.col("label") == 1, BLOCKED_SHARE / n_blocked).otherwise((1 - BLOCKED_SHARE) / (n - n_blocked))
    rows = rows.withColumn("share", share).cache()
    for _ in range(steps):
        error = F.col("share") * (blocked_probability(F.col("features"), weights) - F.col("label"))
        parts = rows.select(error.alias("error"), F.sqrt(F.size("features")).alias("norm"), F.explode(
            F.concat("features", F.array(F.lit(BUCKETS)))).alias("bucket"))
        slope = F.when(F.col("bucket") == BUCKETS, F.col("error")).otherwise(F.col("error") / F.col("norm"))
        for bucket, gradient in parts.groupBy("bucket").agg(F.sum(slope)).collect():
            seen[bucket] += gradient * gradient
            weights[bucket] -= RATE * gradient / math.sqrt(seen[bucket])
    rows.unpersist()
    return weights


def labelled_sites(spark: SparkSession) -> DataFrame:
    """The labelled names as URLs, each with the same choice of hosts and paths around it."""
    names = spark.createDataFrame([(n, True) for n in UNWANTED_SITES] + [(n, False) for n in ORDINARY_SITES],
                                  "name string, blocked boolean")
    forms = ["https://www.{}.example.com/en/12", "http://{}.example.net/de/page.html", "https://m.{}.example.org/fr/7/"]
    return names.select(F.explode(F.array(*(
        F.concat(F.lit(a), "name", F.lit(b)) for a, b in (f.split("{}") for f in forms)))).alias("url"), "blocked")


def judged_urls(pages: DataFrame, weights: list[float], rules: dict[str, str] = RULES) -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and score to rows with a ``url``.

    ``score`` is the model's probability that the URL is unwanted; it decides where
    ``rule`` is null. Existing columns of these names are replaced, other columns
    and repeated rows stay. Null URLs and those without ``://`` have an empty host
    and path, which no rule fits and the model scores like any other.
    """
    added = ("host", "path", "rule", "verdict", "score")
    host, path = url_parts(F.col("url"))
    kept = [c for c in pages.columns if c.lower() not in added]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    parts = parts.withColumn("score", blocked_probability(url_features(F.col("host"), F.col("path")), weights))
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    return parts.select(
        *kept, "host", "path", found["rule"].alias("rule"),
        F.coalesce(found["verdict"], F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow")).alias("verdict"),
        "score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judged_urls(pages, fit_urls(labelled_sites(spark))).drop("url")
