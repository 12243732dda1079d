"""URL rules against a plain version; reputations on made-up hosts with known habits."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from caregap.llm.jobs import url_filter_job
from caregap.llm.url_reputation import host_reputation, judge_urls, owners

URLS = [
    "http://A.Example.NET/en/1", "https://example.net/en", "https://net/", "http://net", "https://x.net?a=/en/",
    "http://blog.example.com/de/3#x", "http://example.com/DE/3", "https://a.org/fr/", "https://org/fr/x?q",
    "https://fr.org/en/", None, "", "no scheme/net/", "a://b://c/d", "http://notexample.net/en/", "HTTP://É.ORG/fr/é",
    "http://example.net:80/en/", "x\n://two.net/\nlines", "://net/", "http://net./a", "//net/",
]


def plain(url: str | None) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    fits = [r for r in rules if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule)


def test_rules_equal_a_plain_version(spark, tmp_path):
    spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: r for r in url_filter_job(spark, str(tmp_path)).collect()}
    assert len(found) == len(URLS)
    for page, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert tuple(found[page])[1:4] == (host, path, rule), url
        assert found[page]["verdict"] == (verdict or found[page]["verdict"]) in ("allow", "block")


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    assert url_filter_job(spark, str(tmp_path)).collect() == []


def test_owners(spark):
    hosts = {"news.example.co.uk": ("example.co.uk", "co.uk"), "a.b.example.com": ("example.com", "com"),
             "localhost": ("localhost", "localhost"), "x.com:80": ("x.com", "com"), "": ("", "")}
    table = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", *owners(F.col("host")))
    assert {r[0]: tuple(r)[1:] for r in table.collect()} == hosts


def test_hosts_learn_from_their_domain(spark):
    rnd = random.Random(3)
    # Every domain has a habit that its hosts share; half of the pages show their outcome.
    habits = {f"site{i}.com": 0.95 if i % 4 == 0 else 0.02 for i in range(40)}
    pages = [(f"http://h{rnd.randrange(6)}.{domain}/{n}", rnd.random() < bad, rnd.random() < 0.5)
             for domain, bad in habits.items() for n in range(60)]
    pages += [(f"http://new.{domain}/", habits[domain] > 0.5, False) for domain in habits]
    table = spark.createDataFrame(pages, "url string, bad boolean, seen boolean")
    judged = judge_urls(table, rules=(), outcomes=F.when(F.col("seen"), F.col("bad"))).where("NOT seen")
    right = judged.agg(F.avg(((F.col("verdict") == "block") == F.col("bad")).cast("int"))).first()[0]
    fresh = judged.where("host LIKE 'new.%'").collect()
    assert right > 0.94
    assert all((r["verdict"] == "block") == r["bad"] for r in fresh) and len(fresh) == 40


def test_unknown_hosts_have_wide_bounds(spark):
    pages = spark.createDataFrame([("a.com", None), ("b.com", None), (None, None)], "host string, bad boolean")
    found = host_reputation(pages.where("host IS NOT NULL")).collect()
    assert len(found) == 2 and all(r["low"] < 0.5 < r["high"] for r in found)
