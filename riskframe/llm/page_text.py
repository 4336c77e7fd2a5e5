"""Main text of web pages by text-to-tag ratio.

The standard library's streaming parser cuts a page into lines, one for each
block of text.  A line's ratio is its characters for each tag met since the
line before.  Gaussian smoothing carries weight between neighbours, and regions
of the page whose smoothed ratio reaches the threshold are content.  The
threshold follows the ratio of the page's typical text, so a single very long
block does not set it.  Whole regions are kept, short lines included.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out by element and by class name.  An article element is
a hint, no more: its text is taken unless other text on the page is far longer, as
on pages that only mark their teasers as articles.  An article whose own or
wrapper's class name speaks against it must be the longest text.  Null or broken
pages never fail; without content the text is empty.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup td th time tt u var wbr".split())
LEFT_OUT = frozenset("head title script style noscript template nav aside footer form button select option textarea "
                     "input iframe object svg canvas menu dialog audio video map".split())
PARAGRAPH_ENDS = frozenset("p div ul ol table h1 h2 h3 h4 h5 h6 section article main blockquote pre footer header nav aside".split())
# Elements whose start ends an open one of these names, unless one of the others was opened since.
_ROWS, _LISTS = frozenset(("table",)), frozenset(("ul", "ol", "menu"))
ENDS = {
    "li": (frozenset(("li",)), _LISTS),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "option": (frozenset(("option",)), frozenset(("select", "datalist"))),
    "optgroup": (frozenset(("option", "optgroup")), frozenset(("select",))),
    "td": (frozenset(("td", "th")), _ROWS),
    "th": (frozenset(("td", "th")), _ROWS),
    "tr": (frozenset(("tr",)), _ROWS),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset(("tbody", "thead", "tfoot", "tr")), _ROWS)),
}
ARTICLE = frozenset(("article", "main"))
CONTAINERS = frozenset(("body", "div", "section", "table"))
# A class name is boilerplate when it says nothing else: "related-posts" is, "has-sidebar" is not.
BOILERPLATE = re.compile(
    r"ads?|advert[a-z]*|adsense|banner|sponsor[a-z]*|promo[a-z]*|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay"
    r"|newsletter|subscri[a-z]+|sidebar|rail|menu|nav|navbar|navigation|breadcrumbs?|masthead|footer|comments?|commentlist"
    r"|disqus|repl(?:y|ies)|shar(?:e|ing)|social|related|recommend[a-z]*|login|signup|search|widgets?|toolbar|pag(?:er|ination)", re.IGNORECASE)
PLACES = re.compile(
    r"site|page|main|top|bottom|left|right|primary|secondary|global|header|article|post|posts|entry|blog|user|reader|my|the|js|id"
    r"|list|items?|box|bar|wrap|wrapper|container|area|section|block|inner|outer|body|content|thread|form|buttons?|links?|icons?|media"
    r"|text|title|message|unit|slot|panel|column|col|row|group|stories|story|articles|[0-9x]*", re.IGNORECASE)
COMMENTS = re.compile(r"comments?|commentlist|disqus|repl(?:y|ies)", re.IGNORECASE)
HEADER = re.compile(r"(?:^|\s)(?:site-|page-|top-)?header(?:$|\s)", re.IGNORECASE)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

SMOOTHING = 2  # lines on either side
SHARE = 0.1  # of the smoothed ratio that half of the page's text reaches
HINT = 4  # text in article elements counts so many times when it competes with other text


@lru_cache(4096)
def _named(value: str) -> str:
    """What the names in a class, id or role say: "comments", "boilerplate" or nothing."""
    found = ""
    for name in value.split():
        parts = re.split("[_-]+", re.sub("(?i)side-bar", "sidebar", name))
        known = [part for part in parts if BOILERPLATE.fullmatch(part)]
        if known and all(part in known or PLACES.fullmatch(part) for part in parts):
            if any(COMMENTS.fullmatch(part) for part in known):
                return "comments"
            found = "boilerplate"
    return found


class _Lines(HTMLParser):
    """Collects (text, tags, region) lines while the page streams through."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.tags = 0
        self.serial = 0
        # Open elements: name, why left out (if at all), the region (serial number), whether within an article.
        self.open: list[tuple[str, str, int, bool]] = [("", "", 0, False)]
        self.places: defaultdict[str, list[int]] = defaultdict(list, {"": [0]})  # of the open elements, by name
        self.articles: set[int] = set()
        # Articles that a class name calls boilerplate, with the number of the wrapper so named (0: their own name).
        self.doubtful: dict[int, int] = {}
        self.wrappers = 0

    def last(self, names) -> int:
        """Place of the innermost open element with one of the names, or -1."""
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=-1)

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop()[0]].pop()

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.lines.append((text, self.tags, self.open[-1][2]))
            self.tags = 0

    def handle_starttag(self, tag, attrs) -> None:
        self.tags += not self.open[-1][1]
        if tag not in INLINE:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in PARAGRAPH_ENDS and self.open[-1][0] == "p":
            self.close_from(len(self.open) - 1)
        if tag in ENDS:
            names, within = ENDS[tag]
            limit = self.last(within)
            # The outermost of them: a group of rows ends with its last row.
            if ended := [self.places[name][-1] for name in names if self.places.get(name) and self.places[name][-1] > limit]:
                self.close_from(min(ended))
        _, out, region, inside = self.open[-1]
        wrapper = None
        if out in ("", "boilerplate"):
            why = ""
            if tag in LEFT_OUT or tag == "header" and not inside:
                why = "element"
            elif attrs and tag not in ("html", "body"):
                why = self._unwanted(attrs, inside)
            if tag in ARTICLE and not inside and why != "element":
                wrapper = self.wrappers if out else 0 if why else None
                out = ""
            else:
                self.wrappers += why == "boilerplate" and not out and not inside
                out = max(out, why)  # in the order of the alphabet the stricter reason comes last
        if tag in ARTICLE and not inside and not out or tag in CONTAINERS and not inside:
            self.serial += 1
            region = self.serial
            if tag in ARTICLE:
                inside = True
                if wrapper is None:
                    self.articles.add(region)
                else:
                    self.doubtful[region] = wrapper
        self.places[tag].append(len(self.open))
        self.open.append((tag, out, region, inside))

    @staticmethod
    def _unwanted(attrs, inside: bool) -> str:
        """Why an element is left out: "element" for good, "comments", or "boilerplate" but for articles in it."""
        found = ""
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true" or value and name == "style" and HIDDEN.search(value):
                return "element"
            if value and name in ("class", "id", "role"):
                found = max(found, _named(value) or ("boilerplate" if not inside and HEADER.search(value) else ""))
        return found

    def handle_startendtag(self, tag, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag) -> None:
        self.tags += not self.open[-1][1]
        if tag not in INLINE:
            self.end_line()
        place = self.last((tag,))
        if place > (self.last(ENDS[tag][1]) if tag in ENDS else 0):
            self.close_from(place)

    def handle_data(self, data) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Gaussian smoothing over neighbouring lines."""
    weights = np.exp(-0.5 * (np.arange(-SMOOTHING, SMOOTHING + 1) / (SMOOTHING / 2)) ** 2)
    return np.convolve(ratios, weights / weights.sum(), mode="full")[SMOOTHING:SMOOTHING + len(ratios)]


def typical(ratios: np.ndarray, sizes: np.ndarray) -> float:
    """The highest ratio that at least half of all characters reach."""
    order = np.argsort(-ratios, kind="stable")
    return float(ratios[order][np.searchsorted(np.cumsum(sizes[order]), sizes.sum() / 2)])


def main_text(html: str | None) -> str:
    """The page's article: its blocks in order, with an empty line between them."""
    parser = _Lines()
    parser.feed(html or "")
    if parser.rawdata.startswith("<!--"):
        parser.rawdata = ""  # a comment that never ends hides the rest
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    ratios = smoothed(np.array([len(text) / max(1, tags) for text, tags, _ in lines]))
    threshold = SHARE * typical(ratios, np.array([len(text) for text, _, _ in lines]))
    # Smoothing also lifts lines beside the article, so most of a region's text must reach the threshold.
    above: defaultdict[int, int] = defaultdict(int)
    for (text, _, region), ratio in zip(lines, ratios):
        above[region] += len(text) if ratio >= threshold else -len(text)
    content = {region for region, excess in above.items() if excess >= 0}
    # Articles, each oddly named wrapper's articles, and all other text compete by their length.
    groups: defaultdict[str | int, list[tuple[str, int, int]]] = defaultdict(list)
    for line in lines:
        if line[2] in content:
            groups["articles" if line[2] in parser.articles else parser.doubtful.get(line[2], "others")].append(line)
    sizes = {name: sum(len(text) for text, _, _ in group) * (HINT if name == "articles" else 1) for name, group in groups.items()}
    return "\n\n".join(text for text, _, _ in groups[max(sizes, key=sizes.get)])


@arrow_udf(StringType())
def extract_text(pages: pa.Array) -> pa.Array:
    """A column function: html -> main text."""
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())
