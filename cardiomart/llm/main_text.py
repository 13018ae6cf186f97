"""Main text of web pages by two-pass block rules.

The first pass judges each block by itself: by the share of links, its length,
the share of stop words, and the elements it lies in. In the second pass the
blocks still undecided, mostly short ones, take the label of their nearest
decided neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has he in is it its of on or that the this to was were which will with
aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für im ist mit nicht sich sie und von war wie zu
au aux avec ce dans de des du elle en est et il la le les mais ne ou par pas plus pour que qui se sur un une
al como con del el ella en era es esta la las lo los más no o para pero por que se sin su un una y
""".split())
#: Elements that never hold article text.
SKIPPED = frozenset("script style noscript template head svg math canvas iframe object audio video select textarea button".split())
#: Elements around an article, and tokens of class, id or role that mark such parts.
MARGINS = frozenset("nav footer aside dialog menu".split())
#: An element judged like those named after a margin, as some pages are one form from top to bottom.
FORM = "form"
MARGIN_NAMES = frozenset("""
ad ads advert advertisement advertising sponsored promo banner breadcrumb breadcrumbs nav navigation navbar menu sidebar
footer cookie cookies consent notice popup modal newsletter subscribe share sharing social related comment comments
disqus reply replies respond complementary contentinfo search widget
""".split())
#: Elements around the whole page: their classes tell which parts it has, such as "with-sidebar".
WHOLE_PAGE = frozenset(("html", "body"))
#: All that may stand in a head; any other element ends it, as HTML allows to leave out the end tag.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
#: Elements that run inside a line; all others end a block.
INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span
strike strong sub sup time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag that ends an open element of the same kind, as HTML allows to leave out the end tag.
IMPLIED_END = frozenset("p li dt dd tr td th option".split())

PUNCTUATION = ".,;:!?()\"'"
#: What ends a sentence in most scripts.
SENTENCE_END = re.compile(r"[.!?…。！？؟।](?=\s|[\"'»”」』)]|$|[⺀-鿿])")
#: Ideographs and the like, which say as much as several letters.
WIDE = re.compile(r"[⺀-鿿가-힯]")
MOST_LINKS = 0.5
SHORT, STOP_SHARE = 70, 0.25
#: Below this share of stop words in all its long blocks, a page is in a language that STOP_WORDS lacks.
KNOWN_SHARE = 0.05


@dataclass
class Block:
    """Text between two block borders, with the characters that are links and the part of the page it is in.

    ``named`` is the number of the innermost element around it that is named like a margin;
    ``foreign`` tells that its page is in a language without known stop words.
    """

    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    margin: bool = False
    named: int = 0
    article: int = 0
    foreign: bool = False


class BlockParser(HTMLParser):
    """Cuts a page into blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks = [Block()]
        self.open: list[tuple[str, bool, bool, int, int]] = []  # element, skipped, margin, number of the name and the article
        self.around = [0]  # for each element named like a margin, the next one around it
        self.articles = self.links = 0
        self.kinds = Counter()  # the open elements by name

    def state(self) -> tuple[bool, bool, int, int]:
        return self.open[-1][1:] if self.open else (False, False, 0, 0)

    def border(self) -> None:
        _, margin, named, article = self.state()
        self.blocks.append(Block(margin=margin, named=named, article=article))

    def end(self, tag: str) -> None:
        """End the innermost open element of this name, if there is one, and all in it."""
        while self.kinds[tag]:
            last = self.open.pop()[0]
            self.kinds[last] -= 1
            self.links -= last == "a"
            if last == tag:
                break

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.open and self.open[-1][0] == "head" and tag not in HEAD_PARTS:
            self.end("head")
        if tag in IMPLIED_END and self.open and self.open[-1][0] == tag:
            self.end(tag)
        if tag not in VOID:
            skipped, margin, named, article = self.state()
            names = {n for key, value in attrs if key in ("class", "id", "role") and value
                     for n in re.split(r"[^a-z]+", value.lower())}
            if (names & MARGIN_NAMES or tag == FORM) and tag not in WHOLE_PAGE:
                self.around.append(named)
                named = len(self.around) - 1
            margin = margin or tag in MARGINS or (tag == "header" and not article)
            if tag in ("article", "main") and not margin:
                self.articles += not article
                article = article or self.articles
            self.open.append((tag, skipped or tag in SKIPPED, margin, named, article))
            self.links += tag == "a"
            self.kinds[tag] += 1
        if tag not in INLINE:
            self.border()

    def handle_endtag(self, tag: str) -> None:
        self.end(tag)
        if tag not in INLINE:
            self.border()

    def handle_data(self, data: str) -> None:
        if not self.state()[0]:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].link_chars += len(data.strip()) if self.links else 0


def is_short(text: str) -> bool:
    return len(text) < SHORT and len(text) + 2 * len(WIDE.findall(text)) < SHORT


def stop_share(text: str) -> float:
    words = [w.strip(PUNCTUATION).lower() for w in text.split()]
    return sum(w in STOP_WORDS for w in words) / len(words)


def mark_foreign(blocks: list[tuple[Block, str]]) -> None:
    """Tell the blocks of a page whose long texts have next to no known stop words."""
    long = " ".join(text for b, text in blocks if not b.margin and b.link_chars <= MOST_LINKS * len(text) and not is_short(text))
    foreign = bool(long) and stop_share(long) < KNOWN_SHARE
    for b, _ in blocks:
        b.foreign = foreign


def first_pass(block: Block, text: str) -> bool | None:
    """Whether a block is main text, judged by itself; None if that is open.

    Prose is long and has many stop words, or whole sentences where the stop
    words of the language are not known. In an article, prose that is mostly a
    link is left open.
    """
    if block.margin:
        return False
    linked = block.link_chars > MOST_LINKS * len(text)
    if linked and not block.article:
        return False
    if is_short(text):
        return False if linked else None
    prose = bool(SENTENCE_END.search(text)) if block.foreign else stop_share(text) >= STOP_SHARE
    if linked:
        return None if prose and SENTENCE_END.search(text[-2:]) else False
    return True if prose or block.article else None


def mark_named_margins(blocks: list[tuple[Block, str]], around: list[int]) -> None:
    """Make blocks in elements named like a margin margins, but for wrappers of the story.

    A class such as "with-sidebar" tells what a wrapper has, not what it is. Of
    the elements with such names, the one with the most long text right in it,
    in one article or in none, may be such a wrapper. It is if less long text
    has no such name around it; outside an article, if less than a third has
    none and the element holds half of all text. The elements around it are
    wrappers too.
    """
    size, long = Counter(), Counter()
    for b, text in blocks:
        if not b.margin:
            size[b.named] += len(text)
            long[b.named, b.article] += len(text) if first_pass(b, text) else 0
    free = sum(n for (named, _), n in long.items() if not named)
    story, article = max((x for x in long if x[0]), key=long.get, default=(0, 0))
    wrappers = {0}
    if long[story, article] > free * (1 if article else 3) and (article or 2 * size[story] >= size.total()):
        while story:
            wrappers.add(story)
            story = around[story]
    for b, _ in blocks:
        b.margin = b.margin or b.named not in wrappers


def article_holds_story(blocks: list[tuple[Block, str]]) -> bool:
    """Whether an article has at least as much long text as all that is outside of articles."""
    long = Counter()
    for b, text in blocks:
        if not b.margin:
            long[b.article] += len(text) if first_pass(b, text) else 0
    return any(article and n >= long[0] for article, n in long.items())


def second_pass(labels: list[bool | None], articles: list[int]) -> list[bool]:
    """Give open blocks the label of the nearest decided block before or after them.

    If both are equally near, main text wins. Inside a marked article, whose
    borders count as main text, a block goes only if both neighbours do.
    """
    n = len(labels)
    near = [[(n + 1, False)] * n, [(n + 1, False)] * n]
    for side, order in enumerate((range(n), range(n - 1, -1, -1))):
        distance, label, last = n + 1, False, 0
        for i in order:
            if articles[i] != last:
                distance, label, last = 0, bool(articles[i]), articles[i]
            distance += 1
            if labels[i] is not None:
                distance, label = 0, labels[i]
            near[side][i] = distance, label
    return [a[1] or b[1] if article and label is None else min(a, b, key=lambda x: (x[0], not x[1]))[1]
            for a, b, article, label in zip(*near, articles, labels)]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by one space; empty if there is none.

    Where a page marks its story as an article, blocks outside it and inserts
    such as adverts and comments are left out before the others are judged.
    Marks on lesser parts, such as teasers beside the story, do not count.
    """
    parser = BlockParser()
    parser.feed(html or "")
    if not parser.rawdata.startswith("<"):  # the rest of a page cut off inside a tag is no text
        parser.close()
    blocks = [(b, text) for b in parser.blocks if (text := " ".join("".join(b.parts).split()))]
    mark_foreign(blocks)
    mark_named_margins(blocks, parser.around)
    if article_holds_story(blocks):
        blocks = [(b, text) for b, text in blocks if b.article and not b.margin]
    else:
        for b, _ in blocks:
            b.article = 0
    labels = [first_pass(b, text) for b, text in blocks]
    kept = second_pass(labels, [b.article for b, _ in blocks])
    return " ".join(text for (_, text), keep in zip(blocks, kept) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``; a null page has an empty text."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in html], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
