"""Extract the main text of web pages by how much text their lines hold per tag.

Parser events are turned into lines, one per block element, each with its characters and
its tags. Menus, forms, adverts, comments and the like are left out by their element names,
roles, classes and ids. Of the other lines, the ratio of text to tags is smoothed with a
Gaussian, and lines above a threshold make up the content cluster. The smallest element that
holds most of the cluster's text leads to the article, and all lines of that are kept, so that
short paragraphs and headings between long ones are not lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.sources.files import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em embed font i img input ins kbd label mark meta "
                    "nobr q rp rt ruby s samp small source span strike strong sub sup td th time tt u var wbr").split())
# Blocks of running text; an article is never just one of them.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table thead tbody tr figure figcaption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(("article", "main"))
# Start tags that end an open element of the listed kinds, which authors may leave unclosed.
CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}

# Elements whose text is never the article's.
HIDDEN_TAGS = frozenset(("title script style noscript template nav menu footer aside button select textarea dialog iframe object "
                         "svg canvas audio video").split())
HIDDEN_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu menubar alert".split())
# Words in classes and ids of what lies beside an article.
COMMENT_NAMES = frozenset("comment comments commentlist respond replies disqus".split())
BESIDE_NAMES = frozenset((
    "ad ads adv advert adverts advertisement advertising adsbygoogle adsense sponsor sponsored sponsors promo promotion banner "
    "cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup "
    "login nav navbar navigation menu menus breadcrumb breadcrumbs pagination pager masthead topbar footer sidebar sidebars aside "
    "widget widgets related recommended recommendations teaser teasers trending share sharing social toolbar search").split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar describe what is around an element.
_AROUND = frozenset("has with no without".split())

# Weights of the ratios of two lines before to two lines after.
GAUSSIAN = np.exp(-0.5 * np.arange(-2, 3) ** 2)
# Lines of this share of the mean smoothed ratio form the content cluster.
THRESHOLD = 0.5
# The article holds at least this share of the cluster's text.
MOST = 0.8


def _named(attributes: dict[str, str | None]) -> set[str]:
    """The words that an element's classes and id are made of."""
    found: set[str] = set()
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = [word.lower() for word in _NAME_WORDS.findall(name)]
        if words and words[0] not in _AROUND:
            found.update(words)
    return found


class PageLines(HTMLParser):
    """The elements of a page in page order, and its lines of text outside hidden elements.

    Per element: its ``parents``, ``tags``, whether its text is ``hidden``, and whether it looks like
    something ``beside`` the article. Per line: element, text, tags and characters inside links.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.hidden, self.beside = [0], ["html"], [False], [False]
        self.lines: list[tuple[int, str, int, int]] = []
        self._open, self._open_tags = [0], Counter()
        self._text: list[str] = []
        self._line_tags = self._link_chars = 0
        self.feed(html)
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.lines.append((self._open[-1], text, self._line_tags, self._link_chars))
                self._line_tags = 0
            self._text, self._link_chars = [], 0

    def _close(self, tag: str, through: frozenset[str] | None = None) -> None:
        """Close the innermost open ``tag``, if only elements of the kinds ``through`` are open inside it."""
        if not self._open_tags[tag]:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[depth]]
            if name == tag:
                self._open_tags.subtract(self.tags[element] for element in self._open[depth:])
                del self._open[depth:]
                return
            if through is not None and name not in through:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._line_tags += 1
        inline = tag in INLINE
        if tag in ("br", "td", "th"):
            self._text.append(" ")
        elif not inline:
            self._end_line()
            self._close("p", INLINE)
        for other in CLOSED_BY.get(tag, ()):
            self._close(other, INLINE | {"p"})
        if tag in VOID:
            return
        hidden, beside = tag in HIDDEN_TAGS, tag == "form"
        if attrs and tag not in ("html", "body", "main"):
            attributes = dict(attrs)
            names = _named(attributes)
            hidden |= bool(names & COMMENT_NAMES) or (attributes.get("role") or "").lower() in HIDDEN_ROLES
            beside |= bool(names & BESIDE_NAMES)
        # The header of an article holds its title.
        beside |= tag == "header" and not (self._open_tags["article"] or self._open_tags["main"])
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.hidden.append(self.hidden[self._open[-1]] or hidden or (beside and inline))
        self.beside.append(beside)
        self._open.append(len(self.tags) - 1)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._line_tags += 1
        if tag not in INLINE:
            self._end_line()
        if tag not in VOID:
            self._close(tag, INLINE if tag in INLINE else None)

    def handle_data(self, data: str) -> None:
        if not self.hidden[self._open[-1]]:
            self._text.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data)


def _without_what_is_beside(page: PageLines) -> list[tuple[int, str, int, int]]:
    """The page's lines, except those in elements that look like something beside the article.

    An element that holds an article is none of these, whatever it is called.
    """
    holds_article = [False] * len(page.tags)
    for element, tag in enumerate(page.tags):
        if tag in ARTICLES and not page.hidden[element] and not page.beside[element]:
            while element and not holds_article[element]:
                holds_article[element] = True
                element = page.parents[element]
    left_out = [False] * len(page.tags)
    for element in range(1, len(page.tags)):
        left_out[element] = left_out[page.parents[element]] or (page.beside[element] and not holds_article[element])
    return [line for line in page.lines if not left_out[line[0]]] or page.lines


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page has no text."""
    page = PageLines(html or "")
    lines = _without_what_is_beside(page)
    if not lines:
        return ""
    elements, texts, tags, link_chars = zip(*lines)
    lengths = np.array([len(text) for text in texts])
    ratios = np.maximum(lengths - link_chars, 0) / (np.array(tags) + 1)
    smooth = np.convolve(ratios, GAUSSIAN)[2:-2] / np.convolve(np.ones(len(lines)), GAUSSIAN)[2:-2]
    content = smooth >= THRESHOLD * smooth.mean()

    held = [0] * len(page.tags)
    for element, length in zip(elements, (lengths * content).tolist()):
        held[element] += length
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    # Elements that hold most of the text lie inside each other, the innermost last.
    article = max(element for element, length in enumerate(held) if length >= MOST * held[0])
    around = article
    while around and page.tags[around] not in ARTICLES:
        around = page.parents[around]
    if around:
        article = around
    else:
        # Step out of the paragraph or other element that holds text of its own.
        own_text = set(elements)
        while article and (article in own_text or page.tags[article] in TEXT_BLOCKS or page.tags[article] in INLINE):
            article = page.parents[article]

    inside = [article == 0] * len(page.tags)
    for element in range(article, len(inside)):
        inside[element] = element == article or inside[page.parents[element]]
    # Outside a marked article, lines of links below the threshold are menus.
    kept = [inside[element] and (bool(around) or dense or 2 * linked <= length)
            for element, dense, linked, length in zip(elements, content, link_chars, lengths)]
    # A heading just before the article is its title.
    first = kept.index(True) if True in kept else 0
    while first and page.tags[elements[first - 1]] in HEADINGS:
        first -= 1
        kept[first] = True
    return "\n".join(text for text, keep in zip(texts, kept) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined in page order by a line end. A NULL or empty page, or one without text, gives an
    empty text. Pages are judged one by one, so repeated rows give equal results; a very long
    page is parsed whole; an empty table gives no rows. All columns of ``pages`` but the page
    source stay; existing columns of the new names are replaced.
    """
    others = [name for name in pages.columns if name not in (html_col, "text", "n_chars")]

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    text = F.pandas_udf(extract, "string")(F.coalesce(F.col(html_col), F.lit("")))
    return pages.select(*others, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
