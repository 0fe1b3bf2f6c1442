"""Publisher domains by suffix rules of every kind, against a plain reading of the rules."""

from pathlib import Path

from wirelake.operators.publishers import articles_per_publisher, host_domains, read_suffix_rules
from wirelake.plans.operations import publisher_coverage
from wirelake.plans.headlines import headlines_scan
from wirelake.plans.feeds import rss_scan
from wirelake.plans.market import news_main

RULES = ["com", "uk", "co.uk", "*.ck", "!www.ck", "jp", "*.kawasaki.jp", "!city.kawasaki.jp", "a.*.b", "TEST"]
HOSTS = ["a.b.co.uk", "x.uk", "co.uk", "www.ck", "a.www.ck", "b.c.ck", "c.ck", "ck", "x.y.kawasaki.jp", "city.kawasaki.jp"]
HOSTS += ["my-news24.com", "one.a.x.b", "a.x.b", "lonely", "unknown.zone", "p.q.unknown.zone", "Big.Test", "1.2.3.4"]


def plain_domain(host, rules):
    labels, best = host.lower().split("."), (False, 1)
    for rule in rules:
        parts = rule.lower().lstrip("!").split(".")
        if len(parts) <= len(labels) and all(p in ("*", x) for p, x in zip(parts[::-1], labels[::-1])):
            best = max(best, (rule.startswith("!"), len(parts)))
    size = best[1] - best[0] + 1
    return ".".join(labels[-size:]) if len(labels) >= size else None


def test_the_longest_rule_wins_but_for_exceptions(spark):
    found = host_domains(spark.createDataFrame([(h,) for h in [*HOSTS, None, ""]], "host string"), RULES).collect()
    assert {r.host: r.domain for r in found} == {h.lower(): plain_domain(h, RULES) for h in HOSTS}
    names = {r.host: r.name for r in found}
    assert names["a.b.co.uk"] == "B" and names["my-news24.com"] == "My-News24" and names["co.uk"] is None


def test_no_rules(spark):
    found = host_domains(spark.createDataFrame([("a.b.co.uk",)], "host string"), []).collect()
    assert [r.domain for r in found] == ["co.uk"]


def test_rules_from_a_file(spark, scratch):
    Path(scratch, "rules.dat").write_text("// a list\n\ncom\n  *.ck  // any\n!www.ck\n", "utf-8")
    assert read_suffix_rules(spark, f"{scratch}/rules.dat") == ["com", "*.ck", "!www.ck"]


def test_links_are_counted_once(spark):
    rows = [("https://a.co.uk/1", True, False), ("https://a.co.uk/1", False, True), ("http://u@B.A.co.uk:80/2", True, False)]
    rows += [("https://a.co.uk/1", True, False), (None, True, False), ("no link", True, False), ("https://co.uk/x", True, False)]
    links = spark.createDataFrame(rows, "link string, first boolean, second boolean")
    assert [tuple(r) for r in articles_per_publisher(links, ["co.uk"]).collect()] == [("a.co.uk", "A", 2, 2, 1)]
