from __future__ import annotations

from pyspark.sql import functions as F

from regiostat.llm import url_filter as U

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def test_rules_parts_and_classifier(spark):
    # All addresses are made up for the test.
    expected = {
        "http://a.Example.NET/en/1?x=/y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
        "https://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "x://example.com/de/#a://b": ("example.com", "/de/", "example.com/de/", "block"),
        "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://b.net": ("b.net", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://www.casino-win.example.com/en/1": ("www.casino-win.example.com", "/en/1", None, "block"),
        "http://m.free-poker.example.org/en/8": ("m.free-poker.example.org", "/en/8", None, "block"),
        "http://garden-school.example.com/en/" + "a" * 50_000: ("garden-school.example.com", "/en/" + "a" * 50_000, None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(expected)], "page_id long, url string, verdict string")
    judged = U.judge_urls(pages, RULES, U.labelled_urls(spark))
    rows = judged.orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(expected.values())
    assert "Python" not in judged._jdf.queryExecution().toString()
    assert U.judge_urls(pages.limit(0), RULES, U.labelled_urls(spark)).count() == 0


def test_recall_on_words_and_hosts_left_out_of_training(spark):
    """Every fifth word of site names is unknown to the classifier, with all hosts that hold it.

    Judged are those addresses whose path or second word still says what the site is about.
    """
    words = [w for subjects in (U.UNWANTED, U.ORDINARY) for names, _ in subjects for w in names.split()]
    topics = [t for subjects in (U.UNWANTED, U.ORDINARY) for _, paths in subjects for t in paths.split()]
    known = [w for i, w in enumerate(words) if i % 5]
    labelled = U.labelled_urls(spark)
    left_out = U.host_of(labelled.url).rlike("|".join(words[::5]))
    pages = labelled.where(left_out & labelled.url.rlike("|".join(known + topics))).withColumn("page_id", F.monotonically_increasing_id())
    judged = U.judge_urls(pages, [], labelled.where(~left_out))
    rows = judged.join(pages.select("page_id", "blocked"), "page_id").collect()
    blocked = {label: [r.verdict == "block" for r in rows if r.blocked == label] for label in (0, 1)}
    assert len(blocked[1]) > 300 and sum(blocked[1]) >= 0.9 * len(blocked[1])
    assert len(blocked[0]) > 300 and sum(blocked[0]) <= 0.05 * len(blocked[0])
