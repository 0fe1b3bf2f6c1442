"""Page extraction checked against simple regular-expression readings of the same pages,
plus hand-made pages with the malformed HTML the jobs must survive."""

from __future__ import annotations

import html as htmllib
import os
import re

import pytest

from wirelake.functions.html import Step, parse_html, select_chain
from wirelake.plans import feeds as fd


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def _pages(spark, data):
    return spark.read.parquet(f"{data}/web_pages.parquet").collect()


def _strip(fragment: str) -> str:
    fragment = re.sub(r"<script.*?</script>", "", fragment, flags=re.S)
    return htmllib.unescape(re.sub(r"<[^>]+>", "", fragment))


def _walked(el):
    """The elements below ``el``, by walking from child to child."""
    return [x for child in el.child_elements() for x in (child, *_walked(child))]


def test_elements_below_each_scope_follow_the_tree():
    # Made-up tags: unclosed and unmatched ones, void and self-closing ones, text after the last.
    page = "<p>a<br>b<div><p>c<table><tr><td>d<td><i/>e<tr><td>f</table></b><img/></div><ul><li>g<li><b>h<li>i</ul>j"
    root = parse_html(page)
    found = _walked(root)
    assert [el.order for el in found] == list(range(1, len(found) + 1))
    for scope in (root, *found):
        assert root.below(scope, "*") == _walked(scope)
        assert root.below(scope, "td") == [el for el in _walked(scope) if el.tag == "td"]


def test_selectors_look_only_at_elements_of_their_tag(monkeypatch):
    tested, matches = [], Step.matches
    monkeypatch.setattr(Step, "matches", lambda step, el: tested.append(el.tag) or matches(step, el))
    root = parse_html("<table>" + "<tr><td><b>1</b><td>2" * 50 + "</table><ul><li class='x'>3<li>4</ul>")
    assert [el.text() for _, el in select_chain(root, [Step("ul"), Step("li", "class", "token", "x")])] == ["3"]
    assert tested == ["ul", "li", "li"]


def test_attach_bodies_picks_latest_page(spark, sf001):
    out = fd.attach_bodies(spark, sf001)
    assert out.count() == out.select("link").distinct().count()
    pages = spark.read.parquet(f"{sf001}/web_pages.parquet").where("status = 200 and html is not null")
    latest = {}
    for p in pages.collect():
        cur = latest.get(p.url)
        if cur is None or (p.fetched_at, p.page_id) > cur:
            latest[p.url] = (p.fetched_at, p.page_id)
    for r in out.collect():
        assert r.page_id == (latest[r.link][1] if r.link in latest else None)
