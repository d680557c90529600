"""Shards against their limit, URLs against plain string handling; all rows are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orchard.llm.sharding import assign_shards
from orchard.llm.url_filter import RULES, judge_urls


def test_shards_keep_the_limit_and_split_only_where_needed(spark):
    rows = [(i, "é" * (i % 50)) for i in range(3000)] + [(None, None), (4, None), (7000, "x" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard_id", F.lit("clash"))
    got = assign_shards(docs, 2000).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    size, keys, total = Counter(), defaultdict(set), {}
    for r in got:
        size[r.shard_id] += len((r.text or "").encode())
        keys[r.shard_id].add(r.doc_id)
        total[r.shard_id] = r.shard_bytes
        assert r.shard_id >> r.shard_bits == 1
    assert dict(size) == total
    assert all(n <= 2000 or len(keys[s]) == 1 for s, n in size.items())
    for s in size:  # a shard exists only because its parent was too large
        parent = sum(n for t, n in size.items() if t >> max(t.bit_length() - s.bit_length() + 1, 0) == s >> 1)
        assert s == 1 or parent > 2000


def test_shards_of_equal_ids_and_of_nothing(spark):
    docs = spark.createDataFrame([(1, "x" * 100)] * 50, "doc_id long, text string")
    assert assign_shards(docs, 200).select("shard_id", "shard_bytes").distinct().count() == 1
    assert assign_shards(docs.limit(0), 200).count() == 0


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = rest[:cut].encode().lower().decode()
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return host, path, max(fits, key=lambda r: len(r[0] + r[1]), default=None)


def test_urls_equal_plain_rules_and_models_separate_the_rest(spark):
    urls = [None, "", "no scheme", "http://", "http://A.COM", "https://x.Com/a?b#c", "http://example.com/en/1", "http://www.example.com/en/1#/es/",
            "http://m.example.com/en", "http://q.net/es/É://x", "http://net/fr/", "http://xnet/fr/", "http://a.com?x=/en/", "http://a.net#f", "://b.com/\n/z"]
    good = [f"http://news{i}.com/story/{i}" for i in range(60)]
    bad = [f"http://cheap-pills{i}.net/es/buy-{i}" for i in range(60)]
    unseen = ["http://news7.org/story/5", "http://cheap-pills5.org/es/buy-3"]
    rows = list(enumerate(urls + good + bad + unseen)) + [(0, None), (None, unseen[0])]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit(1))
    got = judge_urls(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule = plain(r.url)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule[0] + rule[1])
        assert r.verdict in ("allow", "block") and (not rule or r.verdict == rule[2])
    verdicts = {r.url: r.verdict for r in got}
    assert [verdicts[u] for u in unseen] == ["allow", "block"]
    assert judge_urls(pages.limit(0)).count() == 0


def test_models_see_query_fragment_and_urls_without_a_scheme(spark):
    urls = [f"http://site.com/page?topic=news{i}" for i in range(60)] + [f"http://site.net/es/page?buy=pills{i}" for i in range(60)]
    unseen = {f"{start}{mark}{end}": verdict for start in ("http://place.org/page", "place.org/page") for mark in "?#"
              for end, verdict in (("topic=news5", "allow"), ("buy=pills5", "block"))}
    pages = spark.createDataFrame([(u,) for u in [*urls, *unseen]], "url string")
    assert {r.url: r.verdict for r in judge_urls(pages).collect() if r.url in unseen} == unseen


def test_a_very_long_url_and_columns_with_clashing_names(spark):
    urls = [f"http://site.com/news{c}" for c in "abcdefghijklmnopqrstuvwxyz"] + [f"http://site.net/es/pills{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
    long = "http://place.org/" + "news/" * 200_000
    rows = [(u, "kept", "too", 7) for u in [*urls, long]]
    got = judge_urls(spark.createDataFrame(rows, "url string, shape string, key string, choice int")).collect()
    assert len(got) == len(rows) and {(r["shape"], r.key, r.choice) for r in got} == {("kept", "too", 7)}
    assert {r.verdict for r in got if r.url == long} == {"allow"}
