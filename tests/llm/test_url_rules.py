"""URL verdicts against trying every rule on every URL."""

from __future__ import annotations

import random
import re

from ratecraft.llm.url_rules import RULES, judge_urls, rule_table


def plain_verdict(url: str | None, rules) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages.repartition(5), rule_table(spark, rules)).collect()}
    assert rows == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def test_pages(spark, small_dir):
    urls = [
        None, "", "example.org/es/", "http://", "http://ORG/", "http://org", "https://www.Example.ORG/es/x?y#z", "a://example.org/en/1",
        "a://example.org/en/19/", "a://xexample.org/es/", "a://com/de/", "a://www.com/DE/", "a://b.com:80/de/", "a://u@b.com/fr/?://", "a://b.com?x=/fr/",
        "x\n://a\nb.com/fr/\n/é", "a://.com/fr/", "a://b.com./fr/", "a:///de/", "://com/de/#", "a://com/fr/" + "x" * 9000,
    ]
    urls += [r["url"] for r in spark.read.parquet(f"{small_dir}/pages.parquet").select("url").collect()]
    check(spark, urls, RULES)


def test_nested_rules_over_many_partitions(spark):
    rng = random.Random(5)
    name = lambda n: ".".join(rng.choices("ab", k=n))
    path = lambda n: "/" + "".join(rng.choices("xy", k=n))
    rules = {(name(rng.randint(1, 3)), path(rng.randrange(5))): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [f"s://{name(rng.randint(1, 5))}{path(rng.randrange(8))}" for _ in range(500)]
    rules = [(h, p, v) for (h, p), v in rules.items()]
    # Two rules of equal length can fit one URL only if they differ in how they divide it.
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in judge_urls(pages, rule_table(spark, rules)).collect():
        _, _, rule, verdict = plain_verdict(urls[r["page_id"]], rules)
        assert (r["rule"], r["verdict"]) == (rule, verdict)


def test_no_rules_and_no_pages(spark):
    check(spark, ["a://com/de/", None], [])
    none = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(none, rule_table(spark)).count() == 0
