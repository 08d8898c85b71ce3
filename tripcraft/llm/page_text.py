"""Main text of web pages, with the parts that a site repeats on its pages removed.

Every element of a page gets a hash of its whole subtree: tags, classes and text.
Spark counts on how many pages of a host each hash occurs. A subtree that many
pages share is part of the site's template (menu, notice, advert, footer) and is
deleted with all it holds. On sites with few pages little recurs, so elements
whose tag or class names say what they are (``nav``, ``aside``, ``cookie-notice``)
go as well.

Sites also repeat whole articles and single sentences of them. Text inside an
``article`` or ``main`` element is therefore never judged by how often it recurs,
and a page that has one consists of it alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.text import stored

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody
    tfoot thead tr ul caption""".split())
# An element that starts before the end tag of one of these ends it.
ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table select".split())
# Elements that never hold text of an article.
NEVER_TEXT = frozenset("""script style head title noscript template nav aside footer form button select textarea label
    iframe object svg canvas audio video dialog menu""".split())
MAIN = frozenset(("article", "main"))
# Words in class, id or role that name a part of the page beside its article.
BESIDE = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar
    navigation menu breadcrumb breadcrumbs pagination pager sidebar aside complementary cookie cookies consent gdpr
    notice alert popup modal overlay newsletter subscribe signup login search share sharing social related
    recommended comment comments commentlist reply replies respond disqus footer contentinfo copyright skip""".split())
PAGE_HEADER = frozenset(("header", "masthead", "banner"))

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|</([A-Za-z][^\s/>]*)[^>]*>
                         |<([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S | re.X)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is no markup up to their end tag.
_RAW = {tag: re.compile(rf"</{tag}\b[^>]*>|\Z", re.I)
        for tag in ("script", "style", "title", "textarea", "noscript", "iframe")}
# Blocks that a new paragraph does not end.
_AROUND_P = BLOCKS - {"p"}
_MODULUS, _BASE = (1 << 61) - 1, 0x1D8AF066F5A1C3B


class Page:
    """One parsed page: its elements in order, their subtree hashes and the pieces of text between them.

    Missing and stray end tags are handled as browsers handle them in the common
    cases: a new paragraph or list item ends the one before.
    """

    def __init__(self, html: str):
        self.tags, self.parents, self.words, self.hashes = ["html"], [-1], [frozenset()], [0]
        self.pieces: list[tuple[int, str | None]] = []  # element and its text, or None where a block begins or ends
        self._open, self._counts = [0], Counter()
        self._prefix, self._power, self._from, self._texts = [0], [1], [0], [0]
        at = 0
        while found := _MARKUP.search(html, at):
            if found.start() > at:
                self._text(html[at:found.start()])
            at = found.end()
            if found[1]:
                tag = found[1].lower()
                self._end_through((tag,), () if tag in BLOCKS else BLOCKS)
            elif found[2]:
                tag = found[2].lower()
                self._start(tag, found[3])
                if tag in _RAW:
                    at = _RAW[tag].search(html, at).end()
                    self._end()
        if at < len(html):
            self._text(html[at:])
        while len(self._open) > 1:
            self._end()

    def _token(self, value: str) -> None:
        code = int.from_bytes(blake2b(value.encode("utf-8", "surrogatepass"), digest_size=7).digest(), "little")
        self._prefix.append((self._prefix[-1] * _BASE + code) % _MODULUS)
        self._power.append(self._power[-1] * _BASE % _MODULUS)

    def _text(self, markup: str) -> None:
        text = unescape(markup)
        line = " ".join(text.split())
        if line:
            self._token(line)
            line = " " * text[0].isspace() + line + " " * text[-1].isspace()
        self.pieces.append((self._open[-1], line or " "))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self._end_through(("p",), _AROUND_P)
        if tag in ENDED_BY_NEXT:
            self._end_through(ENDED_BY_NEXT[tag], LISTS)
        if tag in VOID:
            if tag in ("hr", "br"):
                self.pieces.append((self._open[-1], None if tag == "hr" else " "))
            return
        named = " ".join("".join(x) for x in _NAMES.findall(attributes)) if attributes else ""
        self._from.append(len(self._prefix) - 1)
        self._token(f"<{tag} {named}")
        self._open.append(len(self.tags))
        self._counts[tag] += 1
        if tag in BLOCKS:
            self.pieces.append((len(self.tags), None))
        elif tag in ("td", "th"):
            self.pieces.append((len(self.tags), " "))
        self._texts.append(len(self.pieces))
        self.parents.append(self._open[-2])
        self.tags.append(tag)
        self.words.append(frozenset(w.lower() for w in _WORD.findall(named)) if named else frozenset())
        self.hashes.append(0)

    def _end(self) -> None:
        """End the innermost open element; one that holds text gets its hash."""
        own = self._open.pop()
        self._counts[self.tags[own]] -= 1
        first, last = self._from[own], len(self._prefix) - 1
        if self._texts[own] < len(self.pieces):
            self.hashes[own] = (self._prefix[last] - self._prefix[first] * self._power[last - first]) % _MODULUS
        if self.tags[own] in BLOCKS:
            self.pieces.append((own, None))

    def _end_through(self, tags: Collection[str], within: Collection[str]) -> None:
        """End the innermost open element of ``tags`` and all in it, but none outside an element of ``within``."""
        if not any(self._counts[t] for t in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                while len(self._open) > depth:
                    self._end()
                return
            if tag in within:
                return

    def named_beside(self) -> tuple[list[bool], list[bool]]:
        """For every element, whether its names exclude it, and whether it lies in the main part of the page."""
        n = len(self.tags)
        around = [False] * n  # holds an article or main element, so its class describes the whole page
        for i in range(n - 1, 0, -1):
            if around[i] or self.tags[i] in MAIN:
                around[self.parents[i]] = True
        out, main = [False] * n, [False] * n
        for i in range(1, n):
            parent, tag, words = self.parents[i], self.tags[i], self.words[i]
            top = tag == "body" or around[i]
            header = tag == "header" or words & PAGE_HEADER
            out[i] = (out[parent] or tag in NEVER_TEXT or bool(words & BESIDE and not top)
                      or bool(header and not top and not main[parent] and tag not in MAIN))
            main[i] = main[parent] or (tag in MAIN or "main" in words and tag == "div") and not out[i]
        return out, main

    def recurring_parts(self) -> Iterator[tuple[int, int]]:
        """Subtree hash and that of the element around it, for all elements with text outside the main part."""
        main = self.named_beside()[1]
        for i in range(1, len(self.tags)):
            if self.hashes[i] and not main[i] and self.tags[i] not in ("body", "head", "script", "style"):
                yield self.hashes[i], self.hashes[self.parents[i]]

    def text(self, template: set[int]) -> str:
        """Blocks of the article, one on each line."""
        out, main = self.named_beside()
        repeated = [False] * len(self.tags)
        for i in range(1, len(self.tags)):
            repeated[i] = not main[i] and (repeated[self.parents[i]] or self.hashes[i] in template)
        has_main = any(main)
        kept = [not o and (m or not has_main and not r) for o, m, r in zip(out, main, repeated)]
        found = self._blocks(kept)
        if not found and not has_main:
            found = self._blocks([not o for o in out])
        return found

    def _blocks(self, kept: list[bool]) -> str:
        blocks, block = [], []
        for own, data in [*self.pieces, (0, None)]:
            if data is None:
                line = " ".join("".join(block).split())
                if line:
                    blocks.append(line)
                block = []
            elif kept[own]:
                block.append(data)
        return "\n".join(blocks)


def site_templates(pages: DataFrame, min_pages: int = 5, min_share: float = 0.01) -> DataFrame:
    """``host`` and ``template``, the hashes of the subtrees that its pages share.

    ``pages`` has ``host`` and ``html``. A subtree counts once for each page and
    belongs to the template when at least ``min_pages`` pages and the share
    ``min_share`` of the host's pages have it, so a host has at most
    1 / ``min_share`` times as many as its average page. Of subtrees that only
    occur inside one other, the outer one stands for all.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            host, part, around = [], [], []
            for name, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                found = dict(Page(html.as_py()).recurring_parts())
                host += [name] * (len(found) + 1)
                part += [0, *found]
                around += [0, *found.values()]
            yield pa.RecordBatch.from_arrays([pa.array(host, pa.string()), pa.array(part, pa.int64()),
                                              pa.array(around, pa.int64())], ["host", "part", "around"])

    counted = pages.where("host is not null and html is not null").select("host", "html") \
        .mapInArrow(parts, "host string, part long, around long") \
        .groupBy("host", "part").agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
    counted = stored(counted.where((F.col("n") >= min_pages) | (F.col("part") == 0)), "page-parts")
    totals = counted.where("part = 0").select("host", F.col("n").alias("pages"))
    shared = counted.where("part != 0 and a != b").join(totals, "host").where(F.col("n") >= min_share * F.col("pages"))
    return shared.groupBy("host").agg(F.collect_list("part").alias("template"))


def main_text(pages: DataFrame, min_pages: int = 5, min_share: float = 0.01,
              url: str = "url", html: str = "html") -> DataFrame:
    """All columns of ``pages`` but an older ``text``, with ``text``: the article of each page.

    White space inside a block becomes one space and blocks are joined by a line
    break. A null or empty page, or one without any text of its own, gives an empty
    text. Pages without a readable host are only judged by names. Repeated rows
    each get their text and count as pages of their own. If all that a page without
    ``article`` or ``main`` holds recurs, the page is a copy and keeps its text.
    """
    named = pages.select(F.struct(*[F.col(c) for c in pages.columns if c != "text"]).alias("page"),
                         F.lower(F.nullif(F.regexp_extract(url, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1),
                                          F.lit(""))).alias("host"), F.col(html).alias("html"))
    # The templates are a stored table of known size: Spark sends it to all tasks if it is small
    # and otherwise shuffles by host, splitting hosts with very many pages.
    templates = stored(site_templates(named, min_pages, min_share), "site-templates")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(page.as_py() or "").text(set(template.as_py() or ()))
                     for page, template in zip(batch.column("html"), batch.column("template"))]
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], ["page", "text"])

    joined = named.join(templates, "host", "left").select("page", "html", "template")
    result = joined.select("page", F.lit("").alias("text")).schema
    return joined.mapInArrow(read, result).select("page.*", "text")
