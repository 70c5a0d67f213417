"""The main text of web pages, found by scoring the page's tree.

Every paragraph earns points for its length and its commas and passes them on to
the element around it, which passes half of its own on in turn.  Elements whose
text is mostly links lose what they have earned.  The element with the most points
holds the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that run on within a line; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby
s samp small span strike strong sub sup time tt u var wbr""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that count as paragraphs: their points go to the element around them.
PARAGRAPHS = frozenset("p pre li dd dt blockquote figcaption h1 h2 h3 h4 h5 h6".split())
#: Never part of a text.
NEVER = frozenset("script style noscript template title svg math iframe object canvas audio video select option textarea button dialog nav footer aside menu".split())
#: Around the article rather than in it, unless the article stands inside.
AROUND = frozenset("header form".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar".split())
#: Class names and ids of what surrounds an article: ``ad``, ``reader-comments``, ``cookie_notice``, ``sidebar-2``.
SURROUNDINGS = re.compile(r"""(?xi) (?:^|\s) (?!(?:has|no|with|without)[-_]) (?:[a-z]+[-_]){0,2}
    (?: ads? | adverts? | advertisements? | advertising | sponsor(?:s|ed)? | promos? | banners? | cookies? | consent | gdpr | notices? | popups? | modals?
      | overlays? | navs? | navbar | navigation | menus? | breadcrumbs? | sidebars? | comments? | disqus | respond | repl(?:y|ies) | share | sharing | social
      | related | recommended | newsletters? | subscribe | signup | login | pagination | pager | toolbar | masthead | header | footer | widgets? )
    (?:[-_](?:[0-9]+|area|bar|block|body|box|container|content|form|inner|item|links?|list|main|notice|panel|section|slot|thread|top|unit|wrap|wrapper))* (?=\s|$)""")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_CUT_TAG = re.compile(r"<[a-zA-Z/][^<>]*\Z")

#: What an article element is worth by itself, in points.
ARTICLE_POINTS = 5.0
#: Neighbours of the best element are kept from this share of its score on.
SIBLING_SHARE = 0.2


class _Page(HTMLParser):
    """A page as flat lists: elements in order, each with its parent, and pieces of text with their block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.linked, self.never, self.around = ["body"], [0], [False], [False], [False]
        self.stack, self.open = [0], Counter()
        self.pieces: list[tuple[int, int, str]] = []
        self.block = 0
        self.feed(_CUT_TAG.sub("", html))
        self.close()

    def _close_to(self, depth: int) -> None:
        for i in self.stack[depth:]:
            self.open[self.tags[i]] -= 1
        del self.stack[depth:]

    def _depth_within_block(self, tag: str) -> int | None:
        """Where ``tag`` is open with nothing but inline elements inside."""
        for depth in range(len(self.stack) - 1, 0, -1):
            name = self.tags[self.stack[depth]]
            if name == tag:
                return depth
            if name not in INLINE:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = tag in INLINE
        if not inline and tag != "br":
            self.block += 1
            if self.open["p"] and (depth := self._depth_within_block("p")):
                self._close_to(depth)
        if tag in VOID:
            if tag == "br":
                self.pieces.append((self.stack[-1], self.block, " "))
            return
        if tag in ("html", "body"):
            return
        parent, of = self.stack[-1], dict(attrs)
        names = " ".join(filter(None, (of.get("class"), of.get("id"))))
        hidden = "hidden" in of or of.get("aria-hidden") == "true" or bool(of.get("style") and _HIDDEN.search(of["style"]))
        around = tag in AROUND and not self.open["article"] or (of.get("role") or "").lower() in ROLES or bool(names and SURROUNDINGS.search(names))
        self.stack.append(len(self.tags))
        self.open[tag] += 1
        self.tags.append(tag)
        self.parents.append(parent)
        self.linked.append(self.linked[parent] or tag == "a")
        self.never.append(self.never[parent] or tag in NEVER or hidden)
        self.around.append(around)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        inline = tag in INLINE
        if not inline:
            self.block += 1
        if self.open[tag] > 0:
            if inline:
                depth = self._depth_within_block(tag)
            else:
                depth = next(d for d in range(len(self.stack) - 1, 0, -1) if self.tags[self.stack[d]] == tag)
            if depth:
                self._close_to(depth)

    def handle_data(self, data: str) -> None:
        if not self.never[self.stack[-1]]:
            self.pieces.append((self.stack[-1], self.block, data))


def _left_out(page: _Page) -> list[bool]:
    """Elements that only surround the article, with all they hold."""
    n, out = len(page.tags), page.never.copy()
    holds = [tag in ("article", "main") and not around for tag, around in zip(page.tags, page.around, strict=True)]
    for i in range(n - 1, 0, -1):
        # What is named like a surrounding but has the article inside is a frame of the page.
        holds[page.parents[i]] |= holds[i] and not (page.around[i] and page.tags[i] == "article")
    for i in range(1, n):
        out[i] |= out[page.parents[i]] or (page.around[i] and not holds[i])
    return out


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by a space; ``""`` if there is none."""
    if not html:
        return ""
    page = _Page(html)
    n, out = len(page.tags), _left_out(page)
    blocks = []
    for _, pieces in groupby((p for p in page.pieces if not out[p[0]]), itemgetter(1)):
        pieces = list(pieces)
        text = " ".join("".join(p[2] for p in pieces).split())
        if text:
            element = pieces[0][0]
            while page.tags[element] in INLINE:
                element = page.parents[element]
            blocks.append((element, text, sum(len("".join(p[2].split())) for p in pieces if page.linked[p[0]])))
    if not blocks:
        return ""
    points, chars, links = [0.0] * n, [0] * n, [0] * n
    for element, text, linked in blocks:
        holder = page.parents[element] if page.tags[element] in PARAGRAPHS else element
        points[holder] += 1 + len(text) / 100 + text.count(",")
        chars[element] += len(text) - text.count(" ")
        links[element] += linked
    scores = [0.0] * n
    for i in range(n - 1, -1, -1):
        if chars[i]:
            scores[i] = (points[i] + ARTICLE_POINTS * (page.tags[i] in ("article", "main"))) * (1 - links[i] / chars[i])
        if i:
            parent = page.parents[i]
            points[parent] += points[i] / 2
            chars[parent] += chars[i]
            links[parent] += links[i]
    best = max(range(n), key=lambda i: (scores[i], page.tags[i] == "article"))
    if not scores[best] and page.tags[best] != "article":
        return ""
    # The article element around the best one is the article as its author marked it.
    above = best
    while above and page.tags[above] != "article":
        above = page.parents[above]
    kept = [False] * n
    if above:
        kept[above] = True
    else:
        kept[best] = True
        for i in range(1, n):
            if best and page.parents[i] == page.parents[best] and chars[i]:
                plain = page.tags[i] in PARAGRAPHS and links[i] < chars[i] / 2
                kept[i] |= plain or scores[i] >= SIBLING_SHARE * scores[best]
    for i in range(1, n):
        kept[i] |= kept[page.parents[i]]
    return " ".join(text for element, text, _ in blocks if kept[element])


def extract_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``name``; all rows and other columns stay.

    The text is the article without menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, hidden parts and reader comments.  Character
    references are decoded, white space inside a block becomes one space, and the
    blocks are joined by a space.  A null or empty page, or one without text, gives
    an empty string.  Pages that are cut off or badly nested are read as far as
    they go.
    """
    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn(name, texts(F.col(html_col)))
