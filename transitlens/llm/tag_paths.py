"""Main text of web pages, found by tag-path ratios.

A page's text falls into blocks, one per block-level element.  Blocks whose
elements have the same names from the root down share a tag path, and content
paths hold much text and punctuation per block, whereas menus hold little.
For each page the operator adds up text, punctuation and link text per path,
smooths both ratios over neighbouring blocks, fuses them into one score and
keeps the paths that reach a share of the best score.  They point at the
element that holds the article; its blocks, short ones included, are the main
text, but for those that markup declares to be something else (menus, adverts,
forms, comments and so on).  Such a mark does not count on an element that wraps
the article itself, as a form around the whole page does.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import dropwhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from transitlens.llm.tables import text_slices

SMOOTH = np.array([0.25, 0.5, 0.25])   # weights of the previous, own and next block
KEEP = 0.15                            # share of the best path score that a path must reach
HOLDS = 0.75                           # share of their text that the article's element holds
LINKS = 0.6                            # share of link text from which a block is a link
WRAPS = 0.5                            # share of the page's text from which an element wraps it

# Elements that are never part of an article, and those whose content is no markup.
APART = frozenset("nav footer aside form button select dialog menu iframe object".split())
RAW = "script|style|noscript|template|textarea|title|svg|math"
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                   "mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that one of the same group closes, unless a container lies between.
CLOSES = {"li": ("li", {"ul", "ol", "menu"}), "dt": ("dt dd", {"dl"}), "dd": ("dt dd", {"dl"}),
          "tr": ("tr", {"table"}), "td": ("td th", {"table", "tr"}),
          "th": ("td th", {"table", "tr"}), "option": ("option", {"select"})}
# Words in class, id and role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disclaimer discussion disqus footer "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promotion recommended related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar "
    "widget".split())
# Words that only name a part of a page.  A name counts if it has no others besides: "social-bar"
# does, "social-science" doesn't.
PARTS = frozenset(
    "area bar block body bottom box btn button buttons card cell column columns container content "
    "desktop element field first frame global group head heading holder icon icons inline inner item "
    "items last left link links list main mobile module outer page panel post posts primary region "
    "right row rows secondary section site slot small sticky text title top unit user wide wrap "
    "wrapper".split())
# Those of them that often hold more text than the article.
THREADS = frozenset("comment comments discussion disqus replies reply".split())

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{RAW})\b(?P<raw>)[^>]*>|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>",
    re.S | re.I)
_RAW_END = {t: re.compile(rf"</{t}\s*>", re.I) for t in RAW.split("|")}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*.?true", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


class _Element:
    """An element; ``path`` numbers its tag path, ``block`` is the innermost block-level tag of it."""

    __slots__ = ("tag", "path", "mark", "up", "link", "number", "depth", "block", "article", "listed")

    def __init__(self, tag: str, up: _Element | None, mark: str = "", number: int = 0, path: int = 0):
        self.tag, self.up, self.mark, self.number, self.path = tag, up, mark, number, path
        inline = tag in INLINE
        self.depth = up.depth + (not inline) if up else 0
        self.block = up.block if up and inline else tag
        self.link = tag == "a" or bool(up and up.link)
        self.article = tag in ("article", "main") or bool(up and up.article)
        self.listed = tag == "li" or bool(up and up.listed)


def _mark(tag: str, more: str, inside_article: bool) -> str:
    """What markup declares an element to be: "hidden", a "thread" of comments, other
    "surroundings" of an article, or nothing of these."""
    found = "surroundings" if tag in APART or tag == "header" and not inside_article else ""
    if not more or tag in ("html", "body", "main"):
        return found
    if tag != "article" and _HIDDEN.search(more):
        return "hidden"
    tokens = [{w.lower() for w in _WORD.findall(token)} for x in _NAMES.findall(more) for token in "".join(x).split()]
    names = {w for words in tokens if words <= SURROUNDINGS | PARTS for w in words}
    if names & THREADS:
        return "thread"
    return "surroundings" if tag != "article" and names & SURROUNDINGS else found


def _above(node: _Element | None) -> Iterator[_Element]:
    while node:
        yield node
        node = node.up


def _tree(nodes: Iterable[_Element]) -> list[_Element]:
    """The elements and all that hold them, outer ones first."""
    found: set[_Element] = set()
    for node in nodes:
        while node and node not in found:
            found.add(node)
            node = node.up
    return sorted(found, key=lambda n: n.number)


def _below(tree: list[_Element], tops: set[_Element]) -> set[_Element]:
    """The elements of a tree that are in ``tops`` or inside one of them."""
    found: set[_Element] = set()
    for n in tree:
        if n in tops or n.up in found:
            found.add(n)
    return found


def _held(tree: list[_Element], own: dict[_Element, int]) -> dict[_Element, int]:
    """What each element of a tree holds in all, inner ones first."""
    held = {n: own.get(n, 0) for n in reversed(tree)}
    for n in held:
        if n.up:
            held[n.up] += held[n]
    return held


def _without_surroundings(found: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """Blocks outside the elements that markup sets apart from the article.

    An element that holds the page's article, main part or only top heading, or most
    of its text, is not set apart, unless it is hidden.  A heading that is a link does
    not count here: in a page's header it is the name of the site.
    """
    tree = _tree(node for node, _, _ in found)
    marked = {n for n in tree if n.mark and n.tag != "article"}
    if not marked:
        return found
    landmarks = {n for n in tree if n.tag == "main" or n.tag == "article" and not n.mark}
    tops = {n for n in _tree(node for node, text, linked in found if linked <= LINKS * len(text))
            if n.tag == "h1"}
    wraps = {up for n in (tops if len(tops) == 1 else ()) for up in _above(n)}
    if landmarks <= _below(tree, marked):
        wraps |= set(_tree(landmarks))
        own: dict[_Element, int] = defaultdict(int)
        for node, text, linked in found:
            own[node] += max(len(text) - linked, 0)
        held, total = _held(tree, own), sum(own.values())
        wraps |= {n for n in marked if n.mark != "thread" and held[n] > WRAPS * total}
    apart = _below(tree, {n for n in marked if n.mark == "hidden" or n not in wraps})
    return [b for b in found if b[0] not in apart]


def blocks(html: str) -> list[tuple[_Element, str, int]]:
    """The page's blocks in order: innermost element, text, characters in links."""
    out, here = [], _Element("", None)
    paths: dict[tuple[int, str], int] = {}
    opened: Counter[str] = Counter()
    made = 0
    text: list[str] = []
    owner, linked, at = here, 0, 0

    def close_block():
        nonlocal linked
        if text and (joined := " ".join("".join(text).split())):
            out.append((owner, joined, linked))
        text.clear()
        linked = 0

    def add(raw: str):
        nonlocal owner, linked
        if not text:
            owner = here
        raw = unescape(raw)
        text.append(raw)
        linked += len(raw) if here.link else 0

    def leave(tags, containers=()):
        nonlocal here
        if not any(opened[t] for t in tags):
            return
        node = here
        while node.up and node.tag not in tags and node.tag not in containers:
            node = node.up
        if node.up and node.tag in tags:
            while here is not node.up:
                opened[here.tag] -= 1
                here = here.up

    while found := _MARKUP.search(html, at):
        if found.start() > at:
            add(html[at:found.start()])
        at = found.end()
        if found["raw"] is not None:
            tag = re.match(r"<(\w+)", found[0])[1].lower()
            end = _RAW_END[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if tag == "br":
            text.append(" ")
        if tag not in INLINE:
            close_block()
        if found["end"]:
            leave((tag,), () if tag not in INLINE else ("p", "div", "li", "td", "article"))
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            leave(("p",), ("article", "main", "div", "section", "td", "li"))
        if tag in CLOSES:
            same, containers = CLOSES[tag]
            leave(same.split(), containers)
        if not found["more"].endswith("/"):
            made += 1
            path = here.path if tag in INLINE else paths.setdefault((here.path, tag), len(paths) + 1)
            here = _Element(tag, here, _mark(tag, found["more"], here.article), made, path)
            opened[tag] += 1
    if at < len(html):
        add(html[at:])
    close_block()
    return out


def main_text(html: str | None) -> str:
    """The article's blocks joined by line ends; empty if the page has none."""
    found = _without_surroundings(blocks(html or ""))
    if not found:
        return ""
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(4))
    for node, text, linked in found:
        sums[node.path] += 1, len(text), len(_PUNCTUATION.findall(text)), linked
    ratios = np.array([sums[node.path][1:3] / sums[node.path][0] for node, _, _ in found])
    if len(found) > 2:
        padded = np.vstack([ratios[:1], ratios, ratios[-1:]])
        ratios = sum(w * padded[i:i + len(found)] for i, w in enumerate(SMOOTH))
    scores: dict[str, float] = defaultdict(float)
    for (node, _, _), (size, marks) in zip(found, ratios):
        n, chars, _, linked = sums[node.path]
        scores[node.path] += size * (1 + marks) * (1 - linked / chars) / n
    least = KEEP * max(scores.values())
    # The innermost element that holds most of what these paths hold, or its article.
    own: dict[_Element, int] = defaultdict(int)
    for node, text, _ in found:
        if scores[node.path] >= least:
            own[node] += len(text)
    tree, total = _tree(node for node, _, _ in found), sum(own.values())
    best = max((n for n, chars in _held(tree, own).items() if chars >= HOLDS * total),
               key=lambda n: (n.depth, n.tag in INLINE))
    if best.tag != "article":
        best = next((n for n in _above(best) if n.tag == "article"), None) or next(
            (n for n in reversed([*_above(best)]) if n.tag == "main"), best)
    if best.tag in ("p", "b", "h1", "") and best.up:
        best = best.up
    inside = _below(tree, {best})
    titles = [node for node, _, _ in found if node.block == "h1"]
    title = titles[0] if len(titles) == 1 else None      # may stand outside that element
    kept = [b for b in found if b[0] in inside or b[0] is title]
    if best.tag in ("", "html", "body"):        # the page itself: links listed first are its menu
        kept = list(dropwhile(lambda b: b[0].listed and b[2] > LINKS * len(b[1]), kept))
    return "\n".join(text for _, text, _ in kept)


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """Main text of every page: ``key`` and ``text``, one row per row of ``pages``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one line end.  A null or empty page, or
    one without an article, has an empty text.
    """
    schema = T.StructType([T.StructField(key, pages.schema[key].dataType),
                           T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_slices(batches, 8_000_000):
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array([main_text(t) for t in texts], pa.string())], [key, "text"])

    return pages.select(key, html).mapInArrow(extract, schema)
