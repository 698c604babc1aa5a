"""Allow or block web addresses: fixed rules first, then a classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses. All steps are column
expressions, so they run inside Spark's own engine.
"""

from __future__ import annotations

import itertools

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 14
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What sites are about: words of their names, and parts of their paths. All addresses made of them are invented.
UNWANTED = (
    ("casino poker jackpot slots roulette blackjack betting bet wager lottery gambling bingo",
     "casino-bonus free-spins live-betting poker-room jackpot"),
    ("pills viagra cialis pharmacy meds steroids diet slimming", "buy-pills cheap-meds no-prescription weight-loss"),
    ("adult porn xxx sex escort nude webcam erotic", "sex-videos xxx-clips adult-chat live-cams"),
    ("warez torrent crack keygen pirate serials nulled", "keygen-download full-crack torrent-files serial-keys"),
    ("loan payday credit cash forex profit crypto bonus", "payday-loans instant-cash get-rich double-profit"),
    ("spam ads adserver popup clicks tracker banner traffic backlinks linkfarm", "ad-click popunder track-banner buy-traffic buy-backlinks"),
    ("replica rolex fakebags knockoff counterfeit", "replica-watches fake-handbags"),
)
ORDINARY = (
    ("library museum archive history heritage castle monument", "collection exhibits opening-hours reading-room"),
    ("school university college faculty campus academy institute", "courses students admissions lecture-notes"),
    ("garden kitchen recipe bakery farm orchard flower", "recipes soups planting bread"),
    ("travel hotel station railway harbour island mountain", "timetable rooms hiking ferries"),
    ("news journal weather tidings daily herald observer", "politics local-news forecast letters"),
    ("science research nature physics biology climate ocean", "papers experiments species data-sets"),
    ("council city village parish county citizens services", "planning waste-collection meetings permits"),
    ("music theatre cinema gallery painting orchestra dance", "concerts tickets programme reviews"),
    ("software docs forum wiki developer linux network", "manual releases questions tutorial"),
    ("sports football cycling tennis rowing athletics health", "results fixtures training clinic"),
)
# Names that say nothing are ordinary; so are paths that do.
SYLLABLES = [a + b for a in "b br d dr f g h k l m n p r s st t th v w".split() for b in ("a", "en", "i", "or", "u")]
PLAIN_PATHS = ("", "/", "/en/{n}", "/de/{n}.html", "/index.php", "/{n}/", "/page/{n}", "/archive/2019/{n}")
FRONTS = ("", "www.", "m.", "blog.", "shop.")
DOMAINS = ("example", "test", "example.com", "example.org", "example.net", "co.example", "info.test", "invalid")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small training table, some 5,000 rows: ``url`` and ``blocked`` (1 or 0).

    Sites are named after one or two words of a subject. Half of their paths
    speak of it too.
    """
    rows = []
    name = lambda i: SYLLABLES[i % len(SYLLABLES)] + SYLLABLES[i * 7 // 5 % len(SYLLABLES)]

    def add(site: str, path: str, label: int) -> None:
        n = len(rows)
        front, domain = FRONTS[n % len(FRONTS)], DOMAINS[n // 3 % len(DOMAINS)]
        rows.append((f"http://{front}{site}.{domain}{path.format(n=n * 37 % 9973)}", label))

    for label, subjects in ((1, UNWANTED), (0, ORDINARY)):
        for names, topics in subjects:
            names, topics = names.split(), itertools.cycle(topics.split())
            pairs = itertools.permutations(names, 2)
            sites = names * 4 + [a + ("-" if i % 2 else "") + b for i, (a, b) in enumerate(pairs)]
            for i, site in enumerate(sites):
                add(site, PLAIN_PATHS[i % len(PLAIN_PATHS)], label)
                add(site, f"/{next(topics)}" + ("/{n}" if i % 2 else ""), label)
                # A telling path on a site whose name says nothing.
                add(name(len(rows)), f"/{next(topics)}", label)
    for i in range(1500):
        add(name(i), PLAIN_PATHS[i % len(PLAIN_PATHS)], 0)
    return spark.createDataFrame(rows, "url string, blocked int")


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or NULL.

    A rule such as ``example.net/en/`` fits its host and all its subdomains
    where the path starts with the rule's path. Rules are few and written by
    hand. Two rules with the same text contradict each other and are refused.
    """
    if len({rule for _, rule in rules}) < len(rules):
        raise ValueError("a rule is listed twice")
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | F.endswith(host, F.lit("." + site))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def ngrams(host: Column, path: Column) -> Column:
    """All character n-grams of host and path, with marks where the address begins and ends."""
    text = F.concat(F.lit("^"), host, path, F.lit("$"))

    def of_size(signs: Column, n: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(signs) - n, F.lit(0)))
        return F.transform(starts, lambda i: F.concat_ws("", *[F.get(signs, i + k) for k in range(n)]))

    def joined(signs: Column) -> Column:
        return F.concat(*[of_size(signs, n) for n in NGRAM_SIZES])

    # The outer transform splits an address once, however many n-grams it has.
    return F.flatten(F.transform(F.array(F.split(text, "")), joined))


def train(labelled: DataFrame, url: str = "url", label: str = "blocked") -> PipelineModel:
    """Fit the hashed n-grams' logistic regression to ``labelled``, a small table.

    Rows without an address or a label are left out.
    """
    rows = (labelled.where(F.col(url).isNotNull() & F.col(label).isNotNull())
            .select(ngrams(host_of(F.col(url)), path_of(F.col(url))).alias("ngrams"), F.col(label).cast("double").alias("label")))
    return Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=BUCKETS, binary=True),
        LogisticRegression(maxIter=30, regParam=0.001, standardization=False)]).fit(rows)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame, threshold: float = 0.5,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_probability`` of every page.

    A fitting rule decides; else the page is blocked when the classifier gives
    ``threshold`` or more. NULL and addresses without ``://`` have an empty
    host and path and are judged by the classifier like any other. Repeated
    rows are judged each, an empty table gives no rows, further columns are
    not read.
    """
    host, path = F.col("host"), F.col("path")
    parted = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = (train(labelled).transform(parted.withColumn("ngrams", ngrams(host, path)))
              .select(key, host, path, matching_rule(host, path, rules).alias("found"),
                      vector_to_array("probability")[1].alias("blocked_probability")))
    by_score = F.when(F.col("blocked_probability") >= threshold, "block").otherwise("allow")
    return judged.select(key, "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", by_score).alias("verdict"), "blocked_probability")
