"""The main text of web pages, found by how much text their lines hold per tag.

The standard library's parser streams over a page once and cuts its visible
text into lines, one for each run of text between two block elements.  What
names itself as page furniture (menus, footers, adverts, forms, comments) is
left out on the way.  The text-to-tag ratios of the remaining lines, smoothed
with a Gaussian, fall into a cluster of content and one of leftovers.  The
element that holds most of the content is the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cinespark.llm.texts import map_slices

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that can hold an article; of these, ARTICLES are meant to.
CONTAINERS = set("html body main article section div td center".split())
ARTICLES = {"article", "main"}
#: Elements that end a line of text and an open paragraph.
BLOCKS = CONTAINERS | set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hr li menu nav ol option p pre search summary table tbody tfoot th thead title tr ul".split()
)
#: Elements whose text is no part of an article.
FURNITURE = set(
    "head title script style noscript template svg math iframe object canvas audio video nav menu aside footer form search"
    " dialog button select option textarea label".split()
)
#: Words in a class, id or role that name page furniture.
FURNITURE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices paywall"
    " popup promo promoted promotion recommended related respond share sharing sidebar signup social sponsor sponsored"
    " subscribe subscription toolbar widget".split()
)
#: Words before a furniture word that turn it into a statement on the layout, as in "has-sidebar".
LAYOUT_WORDS = {"has", "no", "with", "without"}
#: An opening tag of the first kind ends an open element of the second, up to an element of the third.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}

NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Line(NamedTuple):
    text: str
    linked: int  # characters in links
    tags: int
    box: int  # the container that the line lies in


class Open(NamedTuple):
    tag: str
    box: int
    hidden: bool


def is_furniture(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element says that it is no part of an article."""
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if tag in {"html", "body"} | ARTICLES and not in_article:
        return False
    for name, value in attrs:
        if name in ("hidden", "aria-hidden") and value != "false":
            return True
        if name in ("class", "id", "role"):
            for one in (value or "").split():
                words = [word.lower() for word in NAME_PARTS.findall(one)]
                if any(b in FURNITURE_WORDS and a not in LAYOUT_WORDS for a, b in zip(["", *words], words)):
                    return True
    return False


class PageLines(HTMLParser):
    """Collects the lines of a page and the tree of its containers."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parents = [-1]  # of each container; the first stands for the page
        self.articles = [False]  # whether each container is, or lies in, an article element
        self._open = [Open("", 0, False)]
        self._counts: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = self._tags = 0

    @classmethod
    def read(cls, html: str) -> PageLines:
        page = cls()
        page.feed(html)
        page.close()
        page._end_line()
        return page

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # browsers do the same; the base class fails on unknown names

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers of the source are not needed

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag in BLOCKS or tag == "br":
            self._end_line()
            if tag in BLOCKS:
                self._close({"p"}, CONTAINERS)
            if tag in IMPLIED_ENDS:
                self._close(*IMPLIED_ENDS[tag])
        if tag in VOID:
            return
        _, box, hidden = self._open[-1]
        hidden = hidden or is_furniture(tag, attrs, self.articles[box])
        if tag in CONTAINERS:
            self.parents.append(box)
            self.articles.append(self.articles[box] or tag in ARTICLES)
            box = len(self.parents) - 1
        self._open.append(Open(tag, box, hidden))
        self._counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCKS:
            self._end_line()
            self._close({tag}, set())
        else:
            self._close({tag}, BLOCKS)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._text.append(data)
            if self._counts["a"]:
                self._linked += len(data)

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags`` with all that it holds, unless one of ``within`` is nearer."""
        if not any(map(self._counts.get, tags)):
            return
        for place in range(len(self._open) - 1, 0, -1):
            if self._open[place].tag in tags:
                for element in self._open[place:]:
                    self._counts[element.tag] -= 1
                del self._open[place:]
                return
            if self._open[place].tag in within:
                return

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(Line(text, min(self._linked, len(text)), self._tags, self._open[-1].box))
            self._tags = 0
        self._text.clear()
        self._linked = 0


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """``values`` under a Gaussian kernel that is cut at three ``sigma`` and weighs only what exists."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    full = slice(reach, reach + len(values))
    return np.convolve(values, kernel)[full] / np.convolve(np.ones(len(values)), kernel)[full]


def content_lines(page: PageLines, sigma: float, share: float) -> np.ndarray:
    """Which lines' smoothed ratio of unlinked text to tags reaches ``share`` of the page's mean ratio.

    Lines in an article element are content whatever their length.
    """
    ratios = np.array([(len(line.text) - line.linked) / max(line.tags, 1) for line in page.lines])
    level = smoothed(ratios, sigma)
    return (level >= share * ratios.mean()) | np.array([page.articles[line.box] for line in page.lines])


def main_text(html: str, sigma: float = 1.0, share: float = 0.5) -> str:
    """The lines of the page's article, joined by one space; empty if there is none."""
    page = PageLines.read(html)
    if not page.lines:
        return ""
    content = content_lines(page, sigma, share)
    in_article = any(page.articles[line.box] for line in page.lines)
    mass = np.zeros(len(page.parents))
    for line, chosen in zip(page.lines, content):
        if chosen and page.articles[line.box] == in_article:
            mass[line.box] += len(line.text)
    held = np.bincount([line.box for line, chosen in zip(page.lines, content) if chosen], minlength=len(mass)) > 0
    for box in range(len(mass) - 1, 0, -1):
        mass[page.parents[box]] += mass[box]
    # The innermost container with three quarters of the content; children come after their parents.
    article = int(np.flatnonzero(mass >= 0.75 * mass[0])[-1])
    inside = np.zeros(len(mass), bool)
    inside[article] = True
    for box in range(article + 1, len(mass)):
        inside[box] = inside[page.parents[box]]
    return " ".join(line.text for line in page.lines if inside[line.box] and held[line.box])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, its main ``text`` and that text's length ``n_chars``.

    A NULL or empty page, or one that holds nothing but page furniture, has an
    empty text.  Repeated rows are read alike; other columns are not read.
    """

    def work(batch):
        texts = [main_text(html.as_py() or "") for html in batch["html"]]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(text) for text in texts]}

    columns = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
    return map_slices(columns, "html", work, "page_id long, url string, text string, n_chars long")
