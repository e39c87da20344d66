"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides clear
blocks: many links or a place in a menu, footer, advert, form or comment area make
boilerplate; enough text with a natural share of stop words makes content. The
second pass gives every block left open, such as a heading or a short sentence, the
label of its nearest decided neighbour. The start and end of an article count as
decided content, those of the page as decided boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm.common import read_table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about all an and are as at be but by can for from has have he her his if in is it its more not
of on one or she so that the their there they this to was we were what when which who will with
you
aber als am auch auf aus bei das dass dem den der des die durch ein eine einem einen einer er es
für hat ich im ist mit nach nicht noch oder sich sie sind und von war wie wird zu zum zur über
au aux avec ce cette dans de du elle en est et il ils je la le les leur mais ne nous ou par pas
plus pour qu que qui sa se ses son sont sur un une vous
al como con del el ella ellos esta este ha hay las lo los más me mi muy no para pero por porque
su sus también una y ya
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main
menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT_TAGS = frozenset("""
audio button canvas datalist head iframe noscript object script select style svg template textarea
title video
""".split())
SIDE_TAGS = frozenset("aside dialog footer menu nav search".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Words in a class, id or role that name parts beside the article. "has-sidebar" and the like
#: tell about a wrapper, and Elementor calls every part of a page a widget.
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])"
    r"(?<!\belementor-)(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|"
    r"contentinfo|cookies?|disqus|footer|menu|nav|navbar|navigation|newsletter|notice|pager|"
    r"pagination|popup|promo|promoted|related|replies|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?=$|[\s_-])", re.IGNORECASE)

#: How sure an element lies beside the article: by its name, which a wrapper can have too, or its tag.
NAMED, CERTAIN = 1, 2

#: Open tags that a start tag ends, and the tags that keep them apart from it. Any
#: block-level tag also ends an open paragraph.
ENDED = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"}),
}
LINK_SHARE = 0.5
STOP_SHARE = 0.15
LONG_BLOCK = 60


@dataclass
class Block:
    text: str
    links: int
    side: bool
    article: int
    form: int = 0
    content: bool | None = None


@dataclass
class _Open:
    tag: str
    silent: bool
    side: int
    article: int
    form: int


@dataclass
class PageBlocks(HTMLParser):
    """Collects a page's blocks; unclosed and misplaced tags are tolerated."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", False, 0, 0, 0)]
        self.depth: Counter[str] = Counter()
        self.parts: list[str] = []
        self.links = self.anchors = self.articles = self.forms = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        if tag in BLOCK_TAGS:
            self.end_open({"p"}, BLOCK_TAGS)
        if tag in ENDED:
            self.end_open(*ENDED[tag])
        top, article = self.open[-1], self.open[-1].article
        if tag in ARTICLE_TAGS and not article:
            self.articles += 1
            article = self.articles
        form = top.form
        if tag == "form" and not form:
            self.forms += 1
            form = self.forms
        if tag in ARTICLE_TAGS and top.side == NAMED and (tag == "main" or not self.has_content()):
            for part in self.open:  # wrappers of the article, not parts beside it
                part.side = 0
        side = top.side
        if tag in SIDE_TAGS or (tag == "header" and not article) or any(
                name == "hidden" for name, _ in attrs):
            side = CERTAIN
        elif not side and tag not in ("html", "body", "form", *ARTICLE_TAGS) and any(
                value and SIDE_NAMES.search(value) for name, value in attrs
                if name in ("class", "id", "role")):
            side = NAMED
        self.anchors += tag == "a"
        if tag in BLOCK_TAGS or tag in SILENT_TAGS or side != top.side:
            self.open.append(_Open(tag, top.silent or tag in SILENT_TAGS, side, article, form))
            self.depth[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag == "a":
            self.anchors = max(0, self.anchors - 1)
        self.end_open({tag}, () if tag in ("html", "body") else ARTICLE_TAGS)

    def end_open(self, tags: set[str], edges: Collection[str]) -> None:
        """End the innermost open one of ``tags`` and all inside it, unless an edge lies between.

        Tags that are not open cost nothing, so stray ones are cheap at any depth.
        """
        if not any(map(self.depth.__getitem__, tags)):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.depth.subtract(part.tag for part in self.open[i:])
                del self.open[i:]
                break
            if self.open[i].tag in edges:
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            self.parts.append(data)
            self.links += len(data) if self.anchors else 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            top = self.open[-1]
            self.blocks.append(Block(text, self.links, top.side > 0, top.article, top.form))
        self.parts, self.links = [], 0
        if not self.open[-1].article:
            self.anchors = 0

    def has_content(self) -> bool:
        """Whether clear content came before."""
        return any(first_pass(block, True) for block in self.blocks)

    def judge_forms(self) -> None:
        """Mark forms as beside the article, except one that holds most of the page's text."""
        sizes = [0] * (self.forms + 1)
        for block in self.blocks:
            sizes[block.form] += len(block.text)
        total = sum(sizes)
        for block in self.blocks:
            block.side |= block.form > 0 and 2 * sizes[block.form] <= total


def first_pass(block: Block, known_words: bool) -> bool | None:
    """True for clear content, False for clear boilerplate, None where it stays open."""
    if block.side or block.links > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < LONG_BLOCK:
        return None
    words = block.text.lower().split()
    natural = sum(map(STOP_WORDS.__contains__, words)) >= STOP_SHARE * len(words)
    return True if natural or not known_words else None


def second_pass(blocks: list[Block]) -> list[bool]:
    """Label open blocks by the nearest decided one; equally near neighbours: content wins."""
    labels = [b.content for b in blocks]
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        distance, label, region = 0, False, 0
        for i in order:
            if blocks[i].article != region:
                distance, region = 0, blocks[i].article
                label = region > 0
            distance += 1
            if labels[i] is not None:
                distance, label = 0, labels[i]
            nearest[i].append((distance, not label))
    return [not min(near)[1] for near in nearest]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; '' if there is none."""
    if not html:
        return ""
    page = PageBlocks()
    page.feed(html)
    page.close()
    page.end_block()
    page.judge_forms()
    for block in page.blocks:
        block.content = first_pass(block, True)
    if not any(block.content for block in page.blocks) and all(
            STOP_WORDS.isdisjoint(block.text.lower().split()) for block in page.blocks):
        for block in page.blocks:  # a language without listed stop words
            block.content = first_pass(block, False)
    return "\n\n".join(b.text for b, keep in zip(page.blocks, second_pass(page.blocks)) if keep)


def main_text_column(html: Column) -> Column:
    """``main_text`` of every value of ``html``."""
    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in pages:
            yield pd.Series([main_text(p) for p in series], dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, root, "pages")
    texts = pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
