"""Url rules and the decisions that aliases share."""

from lakebatch.llm.url_filter import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def test_rules_and_aliases(spark):
    pages = [(1, "HTTPS://Www.Example.ORG/es/1?x#y"), (2, "http://a.org"), (3, "http://a.org/es/"), (4, "http://xcom/de/"),
             (5, "http://b.COM/de/x"), (6, "http://b.net/1"), (7, "http://c.net/1?r=1"), (8, "http://d.net/"), (9, None), (10, "no url"),
             (11, "http://e.net/a#b"), (None, "http://e.net/a?q"), (12, "http://example.org?/es/"), (12, "http://f.net/\né")]
    links = [("http://b.net/1", "http://c.net/1?r=1"), ("http://c.net/1?r=1#top", "http://b.com/de/x"),  # a chain to a blocked url
             ("http://e.net/a", "http://z.com/de/1"), ("http://z.com/fr/2", "http://e.net/a"),  # one allowed, one blocked
             (None, "http://d.net/"), ("no url", "http://z.com/de/1")]
    got = judge_urls(spark.createDataFrame([(i, u, "clash") for i, u in pages], "page_id long, url string, host string"),
                     spark.createDataFrame(RULES, "host string, path string, verdict string"),
                     spark.createDataFrame(links, "src string, dst string")).collect()
    assert sorted((r.page_id or 0, r.host, r.path, r.rule, r.verdict) for r in got) == sorted([
        (1, "www.example.org", "/es/1", "example.org/es/", "block"), (2, "a.org", "", None, "allow"),
        (3, "a.org", "/es/", "org/", "allow"), (4, "xcom", "/de/", None, "allow"), (5, "b.com", "/de/x", "com/de/", "block"),
        (6, "b.net", "/1", None, "block"), (7, "c.net", "/1", None, "block"), (8, "d.net", "/", None, "allow"),
        (9, "", "", None, "allow"), (10, "", "", None, "allow"), (11, "e.net", "/a", None, "allow"), (0, "e.net", "/a", None, "allow"),
        (12, "example.org", "", None, "allow"), (12, "f.net", "/\né", None, "allow")])


def test_one_path_redirects_to_unrelated_pages(spark):
    pages = [(1, "http://r.net/go?u=1"), (2, "http://r.net/go?u=2"), (3, "http://a.net/"), (4, "http://b.com/de/x"), (5, "http://r.net/go")]
    links = [("http://r.net/go?u=1", "http://b.com/de/x"), ("http://r.net/go?u=2", "http://a.net/")]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string"),
                     spark.createDataFrame(RULES, "host string, path string, verdict string"),
                     spark.createDataFrame(links, "src string, dst string")).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "allow"}
