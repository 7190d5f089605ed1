import re
from itertools import product

import pytest

from tests.llm import corpus
from tests.support.compare import assert_same_rows
from tickwright.llm import jobs, url_filter
from tickwright.llm.url_filter import RULE_SCHEMA, apply_url_rules


def expected_verdict(url, rules, default="allow"):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = corpus.lower_ascii(host), slash + path
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    rule, verdict = max(matching_rules, default=(None, default))[-2:]
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_verdicts_match_brute_force_reference(
    spark, as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_bytes)
    hosts = [
        "",
        "org",
        "Example.ORG",
        "a.b.example.org",
        "badexample.org",
        "example.org:80",
    ]
    hosts += ["example.org.", "Ü.com", ".com", "x." * 5000 + "com"]
    paths = [
        "",
        "/",
        "/en/",
        "/en/1",
        "/en/17?x=/es/",
        "/EN/1",
        "/es/é#top",
        "?/de/",
        "/de/\n",
    ]
    urls = [
        f"https://{host}{path}"
        for host, path in product(hosts, [*paths, "/fr/" * 9000])
    ]
    urls += [
        None,
        None,
        "",
        "example.org/es/",
        "://org/",
        "a://b.org/c://com/de/",
        urls[14],
    ]
    rules = [
        *jobs.URL_RULES,
        *jobs.URL_RULES,
        ("com", "/fr/", "block"),
        ("Ü.com", "", "block"),
    ]
    rules += [("b.example.org", "/en", "allow")]
    raw_rules = [
        *rules,
        (None, "/", "block"),
        ("org", "/en", "maybe"),
        ("Ü.COM", None, "block"),
    ]

    urls_df = corpus.with_conflicting_columns(
        spark.createDataFrame(zip(urls), "url string")
    )
    result_df = apply_url_rules(urls_df, spark.createDataFrame(raw_rules, RULE_SCHEMA))
    expected = [
        {"url": url, "choice": "own"} | expected_verdict(url, rules) for url in urls
    ]
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_hash_prefix_collision_does_not_cause_false_match(spark, monkeypatch):
    original_hashes = url_filter._hashes

    def hash_with_collisions(host, path):
        prefix, digest = original_hashes(host, path)
        return (prefix * 0).alias("prefix"), digest

    monkeypatch.setattr(url_filter, "_hashes", hash_with_collisions)
    urls_df = spark.createDataFrame(
        [("http://a.net/de/",), ("http://a.com/de/",)], "url string"
    )
    actual = apply_url_rules(
        urls_df, spark.createDataFrame(jobs.URL_RULES, RULE_SCHEMA)
    ).collect()
    assert {row.host: row.rule for row in actual} == {"a.net": None, "a.com": "com/de/"}


def test_handles_empty_rules_or_urls(spark):
    urls_df = spark.createDataFrame([("http://a.org/",)], "url string")
    rules_df = spark.createDataFrame(jobs.URL_RULES, RULE_SCHEMA)
    assert (
        apply_url_rules(urls_df, rules_df.limit(0), default="block").first().verdict
        == "block"
    )
    assert apply_url_rules(urls_df.limit(0), rules_df).isEmpty()


def test_verdicts_match_reference_on_sample_pages(spark, sample_dir):
    pages = corpus.read_rows(sample_dir, "pages")
    expected = [
        {"page_id": p["page_id"]} | expected_verdict(p["url"], jobs.URL_RULES)
        for p in pages
    ]
    assert_same_rows(jobs.url_verdicts(spark, sample_dir), expected)
