"""Main text of web pages by composite text density.

Menus, adverts and the like are taken out by tag, and by the names in class, id and role unless these
name much of the page. For every block, density is characters per tag, lowered where links hold much
of the text. A block that sums the densities of its children highest is the heart of the page; the
lowest density on the way from the body to it, with all that the page holds, is the bar for text
elsewhere. Where no element marks the article, other blocks with few links belong to it as well.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ship_package

#: Elements without page text of their own.
_SILENT = frozenset("script style noscript template head title iframe object svg math canvas audio video select "
                    "datalist textarea".split())
#: Elements for navigation, notices and input rather than the article.
_ASIDE = frozenset("nav footer aside button menu dialog".split())
#: Words in class, id or role that hint at such parts; so does a form.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs footer sidebar complementary aside comment comments disqus respond replies reply "
    "notice cookie cookies consent gdpr alert popup modal newsletter subscribe subscription signup login share "
    "sharing social related recommended pagination pager contentinfo masthead search skip toolbar widget".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark output q "
                    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that can stand in a head; the start of any other ends it.
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements whose id is no hint to their use: it often repeats a title or marks a place in the text.
_ANCHORS = _INLINE | frozenset("h1 h2 h3 h4 h5 h6 p li dt dd tr td th figure pre blockquote".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element that the start of another one ends.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
_SCOPE = frozenset("html body table ul ol dl div article section main td th".split())
#: Share of a block's text that links hold at most when it is part of an article.
LINKED = 1 / 3
#: Share of the path's threshold that a further part of an article reaches. Densities grow with the logarithm
#: of a block's size, and the threshold comes from blocks as large as the page.
PART = 1 / 2
_WITHIN_LINE = _INLINE | {"button"}
_NAME = re.compile(r"[a-z]+")


class _Block:
    """A block element: its text and child blocks in order, and what its density needs.

    ``hints`` are names that speak against it, ``titled`` those from a section's id, and ``aside`` says
    that it is left out. An inline element is a block of its own only if it may be left out.
    """

    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "density", "total",
                 "hints", "titled", "aside", "text", "articles")

    def __init__(self, tag: str, parent: _Block | None) -> None:
        self.tag, self.parent = tag, parent
        self.parts: list[str | _Block] = []
        self.hints: set[str] = set()
        self.titled: set[str] = set()
        self.aside = False
        self.text = self.articles = 0
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.density = self.total = 0.0


def _hints(value: str) -> set[str]:
    """The names in an attribute that contain a word for boilerplate, without their digits."""
    value = value.lower()
    if _ASIDE_NAMES.isdisjoint(_NAME.findall(value)):
        return set()
    names = (_NAME.findall(name) for name in value.split())
    return {"-".join(words) for words in names if not _ASIDE_NAMES.isdisjoint(words)}


class _Page(HTMLParser):
    """Builds the tree of blocks, with what hints at parts that are not the article's."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.block = _Block("body", None)
        self.blocks = [self.root]
        # Open elements: tag, whether it silences what it holds, and whether it is a block.
        self.open: list[tuple[str, bool, bool]] = []
        self.silent = self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[0][0] == "head" and tag not in _IN_HEAD:
            if tag != "body" and any(t in ("template", "noscript") for t, *_ in self.open):
                return
            self._close({"head"}, frozenset())
        if tag in ("html", "body") or tag == "head" and self.open:
            return
        if tag not in _INLINE and tag not in _SILENT:
            self._close({"p"}, _SCOPE)
            if tag in _ENDED_BY:
                self._close(_ENDED_BY[tag], frozenset({"table", "ul", "ol", "dl"}))
        elif tag == "br" and not self.silent:
            self.block.parts.append(" ")
        if tag in _VOID:
            if not self.silent:
                self.block.tags += 1
                if tag == "hr":
                    self.block.parts.append(_Block("hr", self.block))
            return
        silent, hints, titled = tag in _SILENT, {f"form {len(self.blocks)}"} if tag == "form" else set(), set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                found = _hints(value)
                if name != "id" or tag not in _ANCHORS and tag != "section":
                    hints |= found
                elif found and tag == "section" and not any(t in ("article", "main") for t, *_ in self.open):
                    titled |= found
            elif tag not in ("article", "main") and (name == "hidden" or name == "aria-hidden" and value == "true"):
                silent = True
        aside = tag in _ASIDE or (
            tag == "header" and not any(t in ("article", "main", "section") for t, *_ in self.open))
        is_block = tag not in _INLINE or bool(hints)
        self.open.append((tag, silent, is_block))
        self.silent += silent
        if self.silent:
            return
        if is_block:
            block = _Block(tag, self.block)
            block.aside = aside
            if tag in ("article", "main"):
                block.articles = int(tag == "main" or not hints)  # comments can be articles, too
            else:
                block.hints, block.titled = hints, titled
            self.block.parts.append(block)
            self.blocks.append(block)
            self.block = block
        else:
            self.block.tags += 1
        if tag == "a":
            self.links += 1
            self.block.link_tags += 1

    def _close(self, tags: set[str], scope: frozenset[str]) -> None:
        """Close the innermost open element with one of ``tags``, unless one of ``scope`` is nearer."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                while len(self.open) > at:
                    self._pop()
                return
            if self.open[at][0] in scope:
                return

    def _pop(self) -> None:
        tag, silent, is_block = self.open.pop()
        if not self.silent:
            if tag == "a":
                self.links -= 1
            if is_block:
                self.block = self.block.parent or self.root
        self.silent -= silent

    def handle_endtag(self, tag: str) -> None:
        if any(t == tag for t, *_ in self.open):
            self._close({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._pop()
        if self.silent:
            return
        self.block.parts.append(data)
        size = len(data.strip())
        self.block.chars += size
        if self.links:
            self.block.link_chars += size


def _set_aside(page: _Page) -> None:
    """Mark the blocks that are not the article's.

    Names are only hints: a block that holds an article stays, and a name whose blocks together hold
    most of the page's text says nothing there. Text of links does not count. Forms are judged one by one.
    """
    for block in reversed(page.blocks):
        block.text += block.chars - block.link_chars
        if block.parent is not None and not block.aside:
            block.parent.text += block.text
            block.parent.articles += block.articles
    most = page.root.text / 2
    held: dict[str, int] = {}
    above: dict[int, set[str]] = {id(page.root): set()}
    for block in page.blocks[1:]:
        if page.root.articles:
            block.hints |= block.titled
        outer = above[id(block.parent)]
        for name in block.hints - outer:
            held[name] = held.get(name, 0) + block.text
        above[id(block)] = outer | block.hints if block.hints and block.tag != "form" else outer
    for block in page.blocks[1:]:
        block.aside |= block.parent.aside or not block.articles and any(held[name] <= most for name in block.hints)


def _measure(page: _Page) -> None:
    """Density of every block, and the sum over its children; children come after their parents.

    Parts set aside count in the densities of the blocks around them, not in the sums.
    """
    for block in reversed(page.blocks):
        if block.parent is not None:
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(block.parent, name, getattr(block.parent, name) + getattr(block, name))
    body = page.root
    body_links = body.link_chars / max(body.chars, 1)
    for block in page.blocks:
        if not block.chars:
            continue
        plain = max(block.chars - block.link_chars, 1)
        base = math.log(block.chars / plain * block.link_chars + body_links * block.chars + math.e)
        ratio = block.chars / max(block.link_chars, 1) * block.tags / max(block.link_tags, 1)
        block.density = block.chars / block.tags * max(math.log(max(ratio, 1.0)) / math.log(max(base, 1.0 + 1e-9) + 1.0), 0.0)
        if block.parent is not None and not block.aside:
            block.parent.total += block.density


def _texts(block: _Block, kept: set[int]) -> Iterator[str]:
    """Text between block limits, in page order; ``kept`` names the blocks to enter."""
    run: list[str] = []
    entered = [(block, iter(block.parts))]  # pages nest deeper than calls can
    while entered:
        for part in entered[-1][1]:
            if isinstance(part, str):
                run.append(part)
                continue
            if part.tag not in _WITHIN_LINE:
                yield "".join(run)
                run = []
            if id(part) in kept:
                entered.append((part, iter(part.parts)))
                break
        else:
            if entered.pop()[0].tag not in _WITHIN_LINE:
                yield "".join(run)
                run = []


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space inside a block turned into one space."""
    page = _Page()
    page.feed(html or "")
    page.close()
    _set_aside(page)
    _measure(page)
    best = max((b for b in page.blocks if not b.aside), key=lambda b: b.total)
    bar, path = best.density, best
    while path is not None:
        bar = min(bar, path.density)
        path = path.parent
    # An article or main element around the densest part says itself where the text begins and ends.
    path, whole = best, best
    while path is not None:
        whole = path if path.tag in ("article", "main") else whole
        path = path.parent
    # Enter the blocks on the way to it and all that it holds. An article may come in several parts: beside
    # the densest one, a part is known by few links and by blocks of its own whose densities add up to the
    # path's threshold, which a lone notice or advert has not. The page's title may stand before the text.
    kept, inside, path = {id(page.root)}, {id(whole)}, whole
    while path is not None:
        kept.add(id(path))
        path = path.parent
    before, marked = True, whole.tag in ("article", "main")
    for block in page.blocks[1:]:
        before &= block is not whole
        if block.aside:
            continue
        part = block.link_chars <= LINKED * block.chars and (
            block.articles if marked else block.total >= PART * bar > 0)
        if id(block.parent) in inside or id(block.parent) in kept and part:
            inside.add(id(block))
            kept.add(id(block))
        elif id(block.parent) in kept and before and block.tag == "h1":
            kept.add(id(block))
    lines = (" ".join(text.split()) for text in _texts(page.root, kept))
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col``, the page's main text, in place of ``html_col``; empty if there is none.

    Null, empty and broken pages give what text they have; the whole page is read. An existing
    column named ``text_col`` is replaced.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*kept, extract(F.col(html_col)).alias(text_col))
