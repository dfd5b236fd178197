"""HTML extraction: the main text of a web page, found by the ratios of its tag paths.

A page is a sequence of blocks of text (paragraphs, headings, list items, cells), each under a
path of tags from the root. Blocks on one path look alike on the page, so a path is judged as a
whole: by how much text of its own, outside links, and how many punctuation marks its blocks
have. Both ratios are smoothed over neighbouring blocks, as an article's short lines stand among
its long ones, and their product is the path's score. The article is the ``article`` or ``main``
element, if its score is not small, or else the deepest part of the page that holds most of the
score. Paths there that are mainly links fall out.

Pages also say themselves what is no content: by elements such as ``nav`` and ``footer``, and by
names such as ``sidebar`` or ``cookie-notice``. Such parts are left out before paths are judged.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.documents import free_name, small_batches

#: Elements that start and end a block of text; all others run on within a line.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
#: Elements without an end.
_EMPTY = frozenset(["hr"])
#: An element's start ends an open one of these kinds right above it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
         "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "tbody"}}
#: Elements that hold no article; forms may go round a whole page.
ASIDE = frozenset("nav footer aside dialog menu".split())
_FORM = frozenset(["form", "fieldset"])
ARTICLE = frozenset(["article", "main"])
#: Names (classes, ids, roles) of parts that hold no article: whole words, and parts of words.
ASIDE_WORDS = frozenset("""ad ads adbox adsense alert banner contentinfo complementary dialog legal login menu
    menubar modal nav notice overlay pager popup promo related search share sharing signup skip social toolbar""".split())
ASIDE_PARTS = re.compile("advert|breadcrumb|comment|consent|cookie|copyright|disclaimer|discussion|disqus|footer|masthead|"
                         "navbar|navigation|newsletter|pagination|paywall|promotion|recommend|sidebar|sponsor|subscri|topbar")
#: The rest of a name after these words speaks of something else than the part.
_BESIDE = frozenset("has with no without category tag type".split())
#: Names made of these words only are page headers, unlike an article's own header.
_PAGE_HEADER = frozenset("header site global top wrapper container inner".split())
_MARKS = re.compile(r"[.,;:!?…。，、；：！？]")
_DROPPED = "script|style|title|textarea|noscript|template|select|button|svg|iframe|object|canvas|audio|video"
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<dropped>" + _DROPPED + r")\b(?:[^>]*/>|.*?(?:</(?P=dropped)\s*>|\Z))|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/<>]*)(?P<more>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+|[^<>]*)(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*.?true", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Share of a part's score from which the search goes on in one part of it alone, and share of the
#: page's score from which an element made for articles is taken for one.
_MOST, _LITTLE = 0.7, 0.1


@dataclass
class _Path:
    """A path of tags from the root, and what its blocks add up to."""

    tag: str
    above: _Path | None = None
    below: dict[str, _Path] = field(default_factory=dict)
    blocks: int = 0
    own: int = 0  # characters outside links
    linked: int = 0
    marks: int = 0
    score: float = 0.0
    total: float = 0.0  # with all paths below

    def step(self, name: str, tag: str) -> _Path:
        if name not in self.below:
            self.below[name] = _Path(tag, self)
        return self.below[name]


@dataclass
class _Block:
    path: _Path
    text: str


def _is_aside(names: list[str]) -> bool:
    for name in names:
        words = list(takewhile(lambda w: w not in _BESIDE, map(str.lower, _WORDS.findall(name))))
        if not ASIDE_WORDS.isdisjoint(words) or ASIDE_PARTS.search("".join(words)) or (
                "header" in words and _PAGE_HEADER.issuperset(words)):
            return True
    return False


def _blocks(page: str) -> tuple[_Path, list[_Block]]:
    """The root path and all blocks with text, but those in parts that hold no article."""
    root = _Path("")
    # Tag, path, and whether it is aside: 1 by its name, 2 by an element that never holds an article.
    stack, opened = [("", root, 0)], Counter()
    out: list[_Block] = []
    parts: list[str] = []
    linked, link, seen_article, at = 0, 0, False, 0  # characters in links; depth of the open link

    def close_block() -> None:
        nonlocal linked
        _, path, aside = stack[-1]
        if parts and not aside and (text := " ".join("".join(parts).split())):
            path.blocks += 1
            path.linked += min(linked, len(text))
            path.own += len(text) - min(linked, len(text))
            path.marks += len(_MARKS.findall(text))
            out.append(_Block(path, text))
        parts.clear()
        linked = 0

    def close() -> str:
        name = stack.pop()[0]
        opened[name] -= 1
        return name

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(unescape(text) if "&" in text else text)
            if link:
                linked += len(parts[-1].strip())

    for tag in _TAG.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            link = 0 if tag["end"] else len(stack)
        if name not in BLOCKS:
            continue
        close_block()
        if tag["end"]:
            while opened[name] and close() != name:
                pass
        elif name not in _EMPTY:
            if stack[-1][0] == "p":
                close()
            while stack[-1][0] in _ENDS.get(name, ()):
                close()
            more = tag["more"]
            names = [n for m in _NAMES.findall(more) for n in "".join(m).split()] if "=" in more else []
            _, path, aside = stack[-1]
            if name in ASIDE or name == "header" and not opened["article"] + opened["main"]:
                aside = 2
            elif name in ARTICLE and not seen_article and aside < 2:
                seen_article, aside = True, 0
            elif name not in ("html", "body") and not aside:
                aside = int(name in _FORM or _is_aside(names) or bool(more and _HIDDEN.search(more)))
            kind = re.sub(r"[\d_-]+", "", names[0]) if names else ""
            stack.append((name, path.step(f"{name}.{kind}", name), aside))
            opened[name] += 1
        if link > len(stack):
            link = 0
    add(page[at:])
    close_block()
    return root, out


def _smooth(values: list[float]) -> list[float]:
    """Each value averaged with its neighbours, itself counting twice."""
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def _paths(root: _Path) -> list[_Path]:
    """All paths, each before those below it."""
    out = [root]
    for path in out:
        out += path.below.values()
    return out


def _content(paths: list[_Path]) -> _Path:
    """The part of the page that holds the article: an element made for it, or else the deepest part
    that holds most of the score."""
    root = paths[0]
    for tag in ("article", "main"):
        best = max((p for p in paths if p.tag == tag), key=lambda p: p.total, default=None)
        if best and best.total >= _LITTLE * root.total:
            return best
    part = root
    while True:
        # A path without others below it is a kind of block, not a part of the page.
        best = max((p for p in part.below.values() if p.below), key=lambda p: p.total, default=None)
        if best is None or best.total < _MOST * part.total:
            return part
        part = best


def main_text(page: str | None) -> str:
    """The main text of a page, its blocks in page order with an empty line between them."""
    root, blocks = _blocks(page or "")
    if not blocks:
        return ""
    lengths = _smooth([b.path.own / b.path.blocks for b in blocks])
    marks = _smooth([1 + b.path.marks / b.path.blocks for b in blocks])
    for block, length, mark in zip(blocks, lengths, marks):
        path = block.path
        path.score += length * mark * path.own / (path.own + path.linked)
    paths = _paths(root)
    for path in reversed(paths):
        path.total += path.score
        if path.above:
            path.above.total += path.total
    part = _content(paths)
    inside = {id(p) for p in _paths(part) if p.own >= p.linked}
    kept = [i for i, b in enumerate(blocks) if id(b.path) in inside]
    if kept and part.tag not in ARTICLE:  # the title may stand above the part that holds the text
        titles = [i for i in range(kept[0]) if blocks[i].path.tag == "h1"]
        kept = titles[-1:] + kept
    return "\n\n".join(blocks[i].text for i in kept)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add the main ``text`` of each page and its length ``n_chars``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments. Character references are decoded, white space
    within a block becomes one space, and blocks are joined by an empty line. A null or empty page,
    and one without an article, gives an empty text.
    """
    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(main_text)

    small_batches(pages)
    text = free_name(pages, "text")
    return pages.withColumn(text, extract(pages[f"`{html}`"])).withColumn(
        free_name(pages, "n_chars"), F.length(text).cast("long"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page: page_id, url, text and n_chars."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).drop("html")
