"""URL verdicts by rule and by model, on URLs made up for the test."""

from __future__ import annotations

import random

from orderrisk.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

RULES = [UrlRule(BLOCK, "bad"), UrlRule(ALLOW, "site.bad", "/en/"), UrlRule(ALLOW, "good")]
SCHEMA = "page_id long, url string, host int"


def test_rules_hosts_and_paths(spark):
    cases = [
        ("http://a.bad/x", "a.bad", "/x", "bad/", BLOCK),
        ("HTTP://WWW.Site.BAD/en/x?y#z", "www.site.bad", "/en/x", "site.bad/en/", ALLOW),
        ("http://site.bad/EN/x", "site.bad", "/EN/x", "bad/", BLOCK),
        ("http://notsite.bad/en/", "notsite.bad", "/en/", "bad/", BLOCK),
        ("http://a.good?http://b.bad/", "a.good", "", None, None),
        ("http://x.good/#/a", "x.good", "/", "good/", ALLOW),
        ("x://y://z.good/", "y:", "//z.good/", None, None),
        ("a.bad/x", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None),
    ]
    rows = spark.createDataFrame([(i, c[0], 0) for i, c in enumerate(cases)] * 2, SCHEMA)
    got = filter_urls(rows, RULES).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        _, host, path, rule, verdict = cases[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or verdict is None and r.verdict in (ALLOW, BLOCK)
    assert filter_urls(rows.limit(0), RULES).collect() == []


def test_model_judges_other_urls(spark):
    rng = random.Random(9)

    def url(domain, good):
        words = ["garden", "history", "science"] if good else ["casino", "pills", "winner"]
        return f"http://{rng.choice(words)}{rng.randrange(99)}.{domain}/{rng.choice(words)}/{rng.randrange(999)}"

    rows = [(i, url(("bad", "good")[i % 2], i % 2), 0) for i in range(600)]
    rows += [(1000 + i, url("new", i % 2), 0) for i in range(200)]
    got = filter_urls(spark.createDataFrame(rows, SCHEMA), RULES).where("rule is null").collect()
    assert len(got) == 200 and sum((r.verdict == ALLOW) == r.page_id % 2 for r in got) >= 190
