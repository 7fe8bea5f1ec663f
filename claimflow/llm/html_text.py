"""Main text of web pages by scoring the page's tree.

Paragraphs give points for their length and commas to the elements that hold
them, less with each level. An element's points are discounted by the share of
its text inside links. The best element is kept together with its siblings that
look like text; menus, footers, forms, adverts and the like never count.

A class or id such as "sidebar" lowers the points of the text below. The text is
divided by the innermost element with such a name. The part with the most points
is read, with the text around it if it has such a name itself, as then the name
says little. A name counts by its main word: "site-sidebar" and "sidebar-box" do,
"has-sidebar" and "social-history" do not.

Pages are read in time that grows evenly with their length, however deep their
elements nest. NULL, empty pages and pages without text give an empty text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Elements that hold no article text.
LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe input map menu nav noscript "
    "object script select style svg template textarea title video".split())
ROLES_LEFT_OUT = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
    "toolbar".split())
# Words in class or id that hint at such elements when their tag does not.
NAMES_LOWERED = frozenset(
    "ad ads adbox advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notices outbrain pagination popup promo promoted related respond search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe taboola toolbar "
    "widget".split())
# Words that may follow the main word of a name, and words that make it speak of something else.
NAME_ENDINGS = frozenset(
    "area bar block body bottom box button buttons column container content group inner item items "
    "left link links list outer panel posts right row section slot stories text top unit wrap "
    "wrapper".split())
NAME_OPENINGS = frozenset("has hide no show with without".split())
FOREIGN = frozenset(("svg", "math"))  # only these may end in their own tag
# An open block of the key's kind ends when one of these starts.
ENDS = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
        "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
SHARES = (1.0, 0.5, 0.25)  # of a paragraph's points, for its parent and upwards
NAMED_SHARE = 1 / 3  # of the points left by each such name; an article or main element makes up for one


class _Node:
    """An element with what its place in the tree tells about its text."""

    __slots__ = ("tag", "parent", "depth", "block", "part", "names", "article", "out", "link", "points",
                 "chars", "linked")

    def __init__(self, tag: str, parent: _Node | None, out: bool = False, named: bool = False):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        self.block = self if parent is None or tag in BLOCKS else parent.block  # that holds its text
        self.part = self if parent is None or named else parent.part
        self.names = (parent.names if parent else 0) + named
        self.article = tag in ("article", "main") or (parent is not None and parent.article)
        self.out = out or (parent is not None and parent.out)
        self.link = tag == "a" or (parent is not None and parent.link)
        self.points, self.chars, self.linked = 0.0, 0, 0

    def up(self) -> Iterator[_Node]:
        node: _Node | None = self
        while node is not None:
            yield node
            node = node.parent


def _named(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in ("html", "body", "article", "main"):
        return False
    for name in " ".join(v for k, v in attrs if k in ("class", "id") and v).split():
        tokens = re.findall("[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())
        while len(tokens) > 1 and tokens[-1] in NAME_ENDINGS:
            tokens.pop()
        if tokens and tokens[-1] in NAMES_LOWERED and NAME_OPENINGS.isdisjoint(tokens):
            return True
    return False


def _left_out(tag: str, attrs: list[tuple[str, str | None]], parent: _Node) -> bool:
    if tag in LEFT_OUT:
        return True
    values = dict(attrs)
    return (values.get("role") in ROLES_LEFT_OUT
            or "hidden" in values or values.get("aria-hidden") == "true"
            or tag == "header" and not parent.article
            or tag == "article" and "comment" in (values.get("class") or "").lower())


class _Page(HTMLParser):
    """Collects the blocks of text with the element that holds each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("", None)
        self.nodes = [self.root]  # parents before children
        self.open: dict[str, list[_Node]] = defaultdict(list)
        self.blocks: list[tuple[_Node, str, int]] = []  # holder, text, characters in links
        self.text: list[str] = []
        self.linked = 0
        self.holder = self.root

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.holder, text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in BLOCKS:
            self.end_block()
        if tag in ENDS.get(self.at.block.tag, ()):  # an end that the page leaves out
            self.leave(self.at.block)
        if tag not in VOID:
            self.at = _Node(tag, self.at, _left_out(tag, attrs, self.at), _named(tag, attrs))
            self.nodes.append(self.at)
            self.open[tag].append(self.at)

    def leave(self, node: _Node) -> None:
        """Ends ``node`` and all that is open inside."""
        while self.at.depth >= node.depth and self.at.parent is not None:
            self.open[self.at.tag].pop()
            self.at = self.at.parent

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        # Ends inside a block do not reach out of it.
        if self.open[tag] and (tag in BLOCKS or self.open[tag][-1].depth > self.at.block.depth):
            self.leave(self.open[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.at.out:
            return
        if not self.text:
            self.holder = self.at.block
        self.text.append(data)
        if self.at.link:
            self.linked += len(data.strip())


def _score(node: _Node) -> float:
    return node.points * (1 - node.linked / node.chars) if node.chars else 0.0


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _main_part(blocks: list[tuple[_Node, str, int]]) -> list[tuple[_Node, str, int]]:
    """The blocks of the part with the most points and of those around it."""
    points: dict[_Node, float] = defaultdict(float)
    for holder, text, linked in blocks:
        points[holder.part] += (_points(text) * (1 - linked / len(text))
                                * NAMED_SHARE ** (holder.names - holder.article))
    part = max(points, key=points.__getitem__)
    around = {part}
    while part.parent is not None:
        part = part.parent.part
        around.add(part)
    return [block for block in blocks if block[0].part in around]


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty for a page without any."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    blocks = _main_part(page.blocks)
    candidates: dict[_Node, None] = {}
    for holder, text, linked in blocks:
        holder.chars += len(text)
        holder.linked += linked
        points = _points(text)
        paragraph = holder.tag in ("p", "pre", "blockquote", "li", "td", *HEADINGS)
        first = holder.parent if paragraph and holder.parent else holder
        for node, share in zip(first.up(), SHARES):
            node.points += points * share
            candidates[node] = None
    for node in reversed(page.nodes[1:]):
        node.parent.chars += node.chars
        node.parent.linked += node.linked
    best = max(candidates, key=_score)
    # An article element is its own best container: its headings and parts belong together.
    best = next((n for n in best.up() if n.tag in ("article", "main")), best)
    enough, siblings = 0.2 * _score(best), best.parent

    def like_text(node: _Node) -> bool:
        dense = node.chars and node.linked > 0.25 * node.chars
        return not dense and (node.tag in HEADINGS or node.tag == "p" or _score(node) >= enough)

    kept = {best}
    for node in page.nodes:
        if node.parent in kept or node.parent is siblings is not None and like_text(node):
            kept.add(node)
    return "\n".join(text for holder, text, linked in blocks
                     if holder in kept or holder is siblings and linked <= 0.25 * len(text))


def extract_main_text(html: Column) -> Column:
    """Main text of each page of an HTML column; NULL gives an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(html)
