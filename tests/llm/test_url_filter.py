"""URL parts and rules by hand cases, the model by held-out site names. All URLs are made up for the tests."""

import pytest

from marketbars.llm import url_filter


@pytest.fixture(scope="module")
def weights(spark):
    return url_filter.fit_urls(url_filter.labelled_sites(spark))


def judged(spark, weights, urls, **more):
    rows = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, score string")
    return url_filter.judged_urls(rows, weights, **more).orderBy("page_id").collect()


def test_parts_and_rules(spark, weights):
    cases = {
        "https://Example.ORG/es/1?x=/y": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://www.example.org/en/19": ("www.example.org", "/en/19", "example.org/en/1", "block"),
        "http://www.example.org/en/2": ("www.example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "ftp://a.com/fr/x#y": ("a.com", "/fr/x", "com/fr/", "allow"),
        "ftp://a.com/de/x://b.org/": ("a.com", "/de/x://b.org/", "com/de/", "block"),
        "http://example.org": ("example.org", "", None, None),
        "http://ÄB.net?q": ("Äb.net", "", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "http://x.com/fr/\nnext": ("x.com", "/fr/\nnext", "com/fr/", "allow"),
        "http://x.net/" + "ab" * 50_000: ("x.net", "/" + "ab" * 50_000, None, None),
    }
    for got, want in zip(judged(spark, weights, cases), cases.values(), strict=True):
        assert (got.host, got.path, got.rule) == want[:3]
        assert got.verdict == want[3] if want[3] else got.verdict in ("allow", "block")
        assert 0 <= got.score <= 1


def test_unseen_sites(spark, weights):
    unwanted = ["casino-kings", "bets-365", "spam-depot", "cheap-viagra", "xxx-chat", "ads-tracker", "crack-keygen", "poker-win"]
    fine = ["river-museum", "school-library", "weather-archive", "garden-club", "hartley", "science-news", "law-library", "ocean-diary"]
    got = judged(spark, weights, [f"https://{name}.net/page/{i}" for i, name in enumerate(unwanted + fine)], rules={})
    verdicts = [r.verdict for r in got]
    assert verdicts[:8].count("block") >= 7 and verdicts[8:].count("allow") >= 7


def test_learning_needs_both_labels(spark, weights):
    urls = spark.createDataFrame([("http://a.net/", True), (None, False), ("http://b.net/", None)], "url string, blocked boolean")
    assert not any(url_filter.fit_urls(urls)) and not any(url_filter.fit_urls(urls.where("false")))
    assert url_filter.judged_urls(urls.where("false"), weights).count() == 0


def test_runs_without_python_workers(spark, weights):
    rows = url_filter.judged_urls(spark.createDataFrame([("http://a.net/",)], "url string"), weights)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
