"""URL parts and rules against regular expressions, templates on made-up sites."""

import re

import pytest

from comorbid.llm.urls import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
URLS = [None, "", "no scheme/a", "http://", "HTTP://WWW.Example.NET/en/1?x=/de/", "ftp://net", "ftp://net/", "a://b://c/d", "x://example.com/de",
        "x://m.example.com/de/#/fr/", "x://notexample.com/de/1", "x://a.org/fr/" + "long/" * 5000, "x://É.ORG/fr/é", "x://internet/", "x://a.net#/", "x://a.net//"]


def _plain(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match("([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(URLS * 2)], "page_id int, url string, `_id` string")
    rows = judge_urls(pages, RULES).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(URLS) * 2))
    for r in rows:
        assert r._id == "mine" and (r.host, r.path, r.rule) == _plain(r.url)
        assert r.verdict == RULES.get(r.rule, "allow")
    assert judge_urls(pages.where("false"), RULES).count() == 0


@pytest.fixture(scope="module")
def verdicts(spark):
    """Shop: offers are bad, articles good.  Blog: years with little evidence each.  Plain: no evidence."""
    rows = [(f"x://shop.example/offer/{i}", True if i % 2 else None) for i in range(40)]
    rows += [(f"x://shop.example/article/{i}", False if i % 2 else None) for i in range(40)]
    rows += [(f"x://blog.example/{2000 + i % 8}/post/{i}", True if i < 16 else None) for i in range(48)]
    rows += [(f"x://plain.example/offer/{i}", None) for i in range(40)]
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    return {r.url: r.verdict for r in judge_urls(pages, {}, "bad").where("bad is null").collect()}


def test_templates_learn_from_known_urls(verdicts):
    assert verdicts["x://shop.example/offer/10"] == "block"
    assert verdicts["x://shop.example/article/10"] == "allow"
    assert verdicts["x://plain.example/offer/10"] == "allow"


def test_similar_branches_add_up(verdicts):
    """Two known URLs in each year are too few alone."""
    assert {v for u, v in verdicts.items() if "blog" in u} == {"block"}
