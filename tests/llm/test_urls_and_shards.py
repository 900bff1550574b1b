"""URL rules and shards against plain Python."""

import re
import zlib

from marketlake.llm.sharding import assign_shards
from marketlake.llm.url_filter import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("b.example.org", "/es/x", "allow"), ("com", "/de/", "block"), (None, "/", "block")]
URLS = [
    "http://example.org/es/a", "https://WWW.Example.ORG/en/12?x", "http://b.example.org/es/xy", "http://notexample.org/es/",
    "http://org/", "http://org", "http://a.com/de/?q", "http://a.com/en", "x://com/de/#f", "example.org/es/", "", None,
    "a://b://c/d", "http://.org/", "http://a..org/es/\n?x", "http://example.org/es/a",
]


def expected(url, rules):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = [(len(h + p), v, h + p) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, "allow", None))
    return host, path, best[2], best[1]


def test_urls_get_the_longest_fitting_rule(spark, with_odd_columns):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = with_odd_columns(spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string"))
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules, sweeps=3).collect()}
    assert found == {i: expected(u, RULES) for i, u in enumerate(URLS)}


def test_urls_without_rules_and_without_rows(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, none).collect()] == [(1, "a.org", "/", None, "allow")]
    assert judge_urls(pages.where("false"), none).count() == 0


def test_shards_are_contiguous_and_balanced(spark, with_odd_columns):
    texts = [None, "", "é" * 50, *("x" * (i % 37) for i in range(500))]
    docs = with_odd_columns(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(7))
    rows = sorted(assign_shards(docs, 8).collect())
    sizes = [len((t or "").encode()) + 1 for t in texts]
    assert [(r.size, r.text_crc32) for r in rows] == [(s, zlib.crc32((t or "").encode())) for s, t in zip(sizes, texts)]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - sum(sizes) / 8) <= max(sizes)


def test_shards_of_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    assert assign_shards(docs.where("false")).count() == 0
    assert len({(r.shard, r.slot) for r in assign_shards(docs, 2).collect()}) == 3
