"""Element extraction from fetched HTML pages.

Pages are not well-formed XML (unclosed ``<p>``/``<li>``, entities, ``</p>`` inside scripts),
so Spark's XPath functions cannot read them. Each page is parsed once on the executors with
the standard library's ``html.parser`` into a small element tree, inside an Arrow-batched
pandas UDF. Which elements to return is data: a *chain* of :class:`Step` selectors, each
matching descendants of the previous step's matches. Everything after extraction (splitting,
zipping, exploding) is ordinary Column work.

Implied end tags follow the HTML rules that matter for text: a block element closes an open
``<p>``; ``<li>``, ``<dt>``/``<dd>``, ``<tr>``, ``<td>``/``<th>`` and ``<option>`` close an open
sibling of their kind. Unmatched end tags are ignored. Text excludes scripts, styles and
comments, and entities are decoded.
"""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)
# Start tag -> (tags it closes, tags that bound the search).
CLOSES_SIBLING = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
}
RAW_TEXT = frozenset({"script", "style"})
# Elements that stop the search for an open <p> to close.
P_SCOPE_BOUNDS = frozenset({"button", "table", "td", "th", "caption", "object", "template"})


class Element:
    """An element of a page: the ``order``-th in document order, whose descendants end with the ``last``-th.

    Elements don't refer to what stands above them, so a page's tree is freed as soon as it is dropped.
    """

    __slots__ = ("tag", "attrs", "children", "order", "last")

    def __init__(self, tag: str, attrs: dict[str, str], order: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.order = order
        self.last = order

    def text(self) -> str:
        out: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT:
                stack.extend(reversed(node.children))
        return "".join(out)

    def child_elements(self) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element)]


class Document(Element):
    """The root of a page, with all its elements in document order."""

    __slots__ = ("elements",)

    def __init__(self):
        super().__init__("#document", {}, 0)
        self.elements: list[Element] = []

    def below(self, scope: Element, tag: str) -> list[Element]:
        """Descendants of ``scope`` with a tag (``*`` is any), in document order."""
        found = self.elements[scope.order : scope.last]
        return found if tag == "*" else [el for el in found if el.tag == tag]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Document()
        self.stack: list[Element] = [self.root]

    def _close_from(self, i: int) -> None:
        """Close the open elements from the ``i``-th on; what comes later is not below them."""
        for el in self.stack[i:]:
            el.last = len(self.root.elements)
        del self.stack[i:]

    def close(self):
        super().close()
        self._close_from(0)

    def _close_until(self, tags: set[str], bounds: set[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in tags:
                self._close_from(i)
                return
            if tag in bounds:
                return

    def updatepos(self, i, j):
        return j  # line numbers aren't used, so lines aren't counted

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown section counts as a comment
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_until({"p"}, P_SCOPE_BOUNDS)
        rule = CLOSES_SIBLING.get(tag)
        if rule:
            self._close_until(*rule)
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, len(self.root.elements) + 1)
        self.root.elements.append(el)
        self.stack[-1].children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self._close_from(len(self.stack) - 1)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_from(i)
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Document:
    """Element tree of an HTML document."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


@dataclass(frozen=True)
class Step:
    """Match elements by tag and one attribute test; ``first`` keeps the first per scope.

    ``op`` is ``token`` (the whitespace-separated attribute holds ``value``), ``contains``
    (substring), ``equals``, ``exists`` or ``None`` (tag only; ``tag`` ``*`` is any tag).
    """

    tag: str = "*"
    attr: str | None = None
    op: str | None = None
    value: str | None = None
    first: bool = False

    def matches(self, el: Element) -> bool:
        if self.tag != "*" and el.tag != self.tag:
            return False
        if self.attr is None or self.op is None:
            return True
        actual = el.attrs.get(self.attr)
        if actual is None:
            return False
        if self.op == "exists":
            return True
        if self.op == "equals":
            return actual == self.value
        if self.op == "contains":
            return self.value in actual
        if self.op == "token":
            return self.value in actual.split()
        raise ValueError(f"unknown selector op {self.op!r}")


def select_chain(root: Document, chain: list[Step]) -> list[tuple[list[int], Element]]:
    """Matches of the last step with, for each step, the index of the enclosing match.

    Each step's matches are distinct elements in document order; a match's index at an
    earlier step is that of its nearest enclosing match there.
    """
    scopes: list[tuple[list[int], Element]] = [([], root)]
    for step in chain:
        found: dict[int, tuple[list[int], Element]] = {}
        for path, scope in scopes:
            for el in root.below(scope, step.tag):
                if step.matches(el):
                    if el.order not in found:
                        found[el.order] = (path, el)
                    if step.first:
                        break
        ordered = sorted(found.values(), key=lambda pe: pe[1].order)
        scopes = [(path + [i], el) for i, (path, el) in enumerate(ordered)]
    return scopes


MATCH_TYPE = "array<struct<path: array<int>, text: string, href: string, child_texts: array<string>>>"


def _match_record(path: list[int], el: Element) -> dict:
    return {
        "path": path,
        "text": el.text(),
        "href": el.attrs.get("href"),
        "child_texts": [c.text() for c in el.child_elements()],
    }


def extract(html: Column, chains: dict[str, list[Step]]) -> Column:
    """Struct with one array of matches per named chain, from one parse of each page.

    Each match carries ``path`` (its index at every step), ``text`` (all descendant text),
    ``href`` and ``child_texts`` (text of each direct child element). Null html gives
    null arrays.
    """
    names = list(chains)
    return_type = ", ".join(f"`{n}` {MATCH_TYPE}" for n in names)

    @F.pandas_udf(f"struct<{return_type}>")
    def run(pages: pd.Series) -> pd.DataFrame:
        cols: dict[str, list] = {n: [] for n in names}
        for page in pages:
            if page is None:
                for n in names:
                    cols[n].append(None)
                continue
            root = parse_html(page)
            for n in names:
                cols[n].append([_match_record(p, el) for p, el in select_chain(root, chains[n])])
        return pd.DataFrame(cols)

    return run(html)


def first_match(matches: Column, level: int, index: Column) -> Column:
    """The first match whose path index at ``level`` (0-based) equals ``index``, or null."""
    return F.try_element_at(F.filter(matches, lambda m: m["path"][level] == index), F.lit(1))


def strip_newlines_tabs(text: Column) -> Column:
    """Delete (not replace) every newline and tab character."""
    return F.translate(text, "\n\t", "")


def lines(text: Column) -> Column:
    """Lines of ``text`` split on ``\\n`` with exactly-empty lines dropped."""
    return F.filter(F.split(text, "\n"), lambda s: s != "")
