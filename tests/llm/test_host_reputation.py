"""Url parts, rules and reputations on small made-up page tables."""

from pyspark.sql import functions as F

from stockledger.llm.host_reputation import Rule, host_and_path, judge_pages, matching_rule

RULES = (Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"))


def test_host_path_and_longest_rule(spark):
    cases = {
        "http://WWW.Example.com/en/1?x=/y": ("www.example.com", "/en/1", "www.example.com/en/"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "x://notexample.com/en/#a": ("notexample.com", "/en/", "com/"),
        "http://a.org?q=http://b.com/": ("a.org", "", None),
        "http://com": ("com", "", None),
        "no scheme/com/": ("", "", None),
        None: ("", "", None),
        "://É.com//a\nb": ("É.com", "//a\nb", "com/"),
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    host, path = host_and_path(F.col("url"))
    rows = df.select("url", host, path, matching_rule(host, path, RULES)["rule"]).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == cases


def test_bad_hosts_are_blocked_and_unknown_ones_pass(spark):
    hosts = ["bad.site.org"] * 60 + ["good.site.org"] * 60 + ["new.other.org"] * 5 + ["one.third.org"]
    pages = spark.createDataFrame([(i, f"http://{h}/{i}", "clash") for i, h in enumerate(hosts)] + [(None, None, "")],
                                  "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(i, int(i < 58)) for i in range(120)] + [(125, 1), (None, 1), (3, None)],
                                     "page_id long, bad int")
    got = {r.page_id: r.verdict for r in judge_pages(pages, outcomes, RULES).collect()}
    assert {got[i] for i in range(60)} == {"block"}
    assert {got[i] for i in [*range(60, 126), None]} == {"allow"}


def test_without_outcomes_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    outcomes = spark.createDataFrame([], "page_id long, bad int")
    assert [r.verdict for r in judge_pages(pages, outcomes, RULES).collect()] == ["allow"]
    assert judge_pages(pages.limit(0), outcomes, RULES).count() == 0
