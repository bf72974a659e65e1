"""Rule verdicts against trying every rule on every url."""

import random
import re

from tarmac.llm.urls import judge_urls

ORDER = "host string, path string, verdict string"


def expected(url, rules, default="allow"):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fit)[2:] if fit else (None, default)))


def test_verdicts_equal_trying_every_rule(spark):
    r = random.Random(3)
    hosts = ["com", "b.com", "a.b.com", "x.a.b.com", "bb.com", "net", "b.net", "m.b.net"]
    paths = ["/", "/en", "/en/", "/en/a", "/e", "", "/é"]
    rules = [(r.choice(hosts), r.choice(paths), r.choice(["allow", "block"])) for _ in range(25)]
    urls = [f"http{r.choice(['', 's'])}://{r.choice(['', 'w.', 'W3.'])}{r.choice(hosts)}{r.choice(paths)}{r.choice(['', 'n/b', '?q=/en', '#x'])}" for _ in range(400)]
    urls += [None, "", "b.com/en", "x://", "x://b.com.", "x://B.COM/EN://a.b.com/en", "x://b.com/" + "z" * 100_000] + ["http://b.com/en/"] * 300
    pages = spark.createDataFrame([(i, u, "k") for i, u in enumerate(urls)], "page_id long, url string, rule string").repartition(4)
    got = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in judge_urls(pages, spark.createDataFrame(rules, ORDER)).collect()}
    assert got == {i: expected(u, rules) for i, u in enumerate(urls)}


def test_odd_tables(spark):
    rules = spark.createDataFrame([("com", "/", "block"), (None, "/", "block"), ("net", None, "block")], ORDER)
    pages = spark.createDataFrame([(None, "http://a.com/"), (None, "http://a.com/"), (2, "http://a.net/")], "page_id long, url string")
    assert sorted(r.verdict for r in judge_urls(pages, rules).collect()) == ["allow", "block", "block"]
    assert [r.verdict for r in judge_urls(pages, rules.limit(0), default="block").collect()] == ["block"] * 3
    assert judge_urls(pages.limit(0), rules).count() == 0
