"""URL verdicts against a rule-by-rule search."""

import random

from tiffin.llm.url_rules import DEFAULT_RULES, judge_urls

RULES = DEFAULT_RULES + [("blog.example.org", "/", "block"), ("example.org", "/en/1", "allow"), ("a.b", "/x", "block")]


def expected(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = path[:min([i for i in (path.find(c) for c in "?#") if i >= 0], default=len(path))]
    fits = [(len(h), len(p), verdict == "block", h + p, verdict) for h, p, verdict in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], best[4] if best else "allow"


def test_sweep_equals_search(spark):
    rng = random.Random(5)
    hosts = ["org", "Example.ORG", "www.example.org", "blog.example.org", "x.blog.example.org", "notexample.org",
             "example.com", "a.b", "b", "example.org.", "", "a.b:80", "exam-ple.org", "com", "é.com", "K.com"]
    paths = ["", "/", "/es/1", "/en/123", "/en/2", "/fr/x", "/de/", "/de", "/x?y=/es/", "#/es/", "?q", "/en/1#t", "/ES/"]
    urls = [None, "", "no scheme", "://", "mailto:a@b", "http://a.b://c/x"] + [
        f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(1500)]
    urls += ["http://www.example.org/es/same"] * 800
    pages = spark.createDataFrame([(i // 2, url, "x") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    got = judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    want = [(i // 2, *expected(url, RULES)) for i, url in enumerate(urls)]
    assert sorted(map(str, (tuple(row) for row in got))) == sorted(map(str, want))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(none, rules).count() == 0
    one = spark.createDataFrame([(None, "http://x.org/")], "page_id long, url string")
    assert judge_urls(one, rules.limit(0)).collect()[0].verdict == "allow"
