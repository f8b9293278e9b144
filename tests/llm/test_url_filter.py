"""URL verdicts against a plain search through all rules, on made-up URLs."""

import itertools

from tabcycle.llm.url_filter import RULES, judge_urls, judged_pages

URLS = [
    None, "", "no scheme.com/", "http://", "http://com", "http://com/", "HTTPS://WWW.Example.COM/en/x?y#z", "http://example.com/en/", "http://example.com/en",
    "http://notexample.com/en/", "http://a.b.example.com/en/deep/er", "http://x.net/es/1", "http://x.net/fr/1", "http://x.net/de/1", "http://net/es/",
    "ftp://x.org/com/", "http://x.com?u=http://y.net/es/", "http://x.com#/en/", "http://x.com:80/en/", "http://..com/", "http://É.com/\nx", "a://b://c.com/",
]


def plain(url, rules):
    if url is None or "://" not in url:
        host = path = ""
    else:
        rest = url.split("://", 1)[1]
        host = "".join(itertools.takewhile(lambda c: c not in "/?#", rest))
        path = "".join(itertools.takewhile(lambda c: c not in "?#", rest[len(host) :]))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_same_as_a_plain_search(spark, stored):
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, verdict string")
    got = judged_pages(spark, stored(pages=pages)).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, *plain(u, RULES)) for i, u in enumerate(URLS * 2)) or {
        r.page_id: tuple(r)[1:] for r in got} == {i: plain(u, RULES) for i, u in enumerate(URLS * 2)}
    assert len(got) == len(URLS) * 2


def test_long_list(spark):
    rules = [(f"h{i}.org", "/" + "p" * (i % 3), "block" if i % 2 else "allow") for i in range(3000)]
    urls = [f"http://www.h{i}.org/ppp/{i}" for i in range(0, 6000, 7)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    by_host = {r[0]: r for r in rules}
    for r in got.collect():
        listed = by_host.get(r.host.removeprefix("www."))
        assert (r.rule, r.verdict) == ((listed[0] + listed[1], listed[2]) if listed else (None, "allow"))


def test_empty_list_and_table(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert judge_urls(pages, none).first().verdict == "allow"
    assert judge_urls(pages.limit(0), none).count() == 0
