"""Web pages as a sequence of text blocks, each with the elements that enclose it.

Pages are read as browsers do: unclosed paragraphs and items end by themselves,
stray end tags do nothing, and a page may be cut off anywhere.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements whose content is not text of the page.
UNSEEN = frozenset("""script style noscript template textarea select datalist button title svg math iframe object audio
video canvas""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr img input""".split())
#: An opening tag ends these elements, if they are open within the nearest of the elements that follow.
ENDS = {
    "li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
    "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tbody": ("thead tbody tr td th", "table"),
    "tfoot": ("thead tbody tr td th", "table"),
}
#: Block elements, before which an open paragraph ends.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote center details dialog dir div dl fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section table ul""".split())
WHITE = re.compile(r"\s+")
#: A tag that the end of a page cuts off.
CUT_OFF = re.compile(r"<[!/a-zA-Z][^<>]*\Z")


@dataclass(frozen=True)
class Element:
    """An open element: its tag, and the words of its class, id and role."""

    tag: str
    words: tuple[str, ...] = ()


@dataclass
class TextBlock:
    """Text between two breaks of line, and how it stands in the page."""

    text: str
    path: tuple[Element, ...]
    """Enclosing elements, outermost first, without inline ones."""
    linked: int
    """How many of its characters are links."""


def _words(attributes: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """The words of naming attributes: ``siteFooter-links`` has ``site``, ``footer`` and ``links``."""
    named = " ".join(value for name, value in attributes if value and name in ("class", "id", "role", "itemprop", "aria-label"))
    return tuple(w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", named))[:12]


class _Reader(HTMLParser):
    """Collects the text blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.blocks: list[TextBlock] = []
        self.parts: list[str] = []
        self.linked = self.links = self.depth = 0
        self.unseen: str | None = None

    def break_line(self) -> None:
        """End the current block."""
        text = WHITE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append(TextBlock(text, tuple(self.open), min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def end_open(self, tags: str, within: str) -> None:
        """End the elements ``tags`` that are open inside the nearest of ``within``."""
        limit = next((i for i in reversed(range(len(self.open))) if self.open[i].tag in within.split()), -1)
        at = next((i for i in range(limit + 1, len(self.open)) if self.open[i].tag in tags.split()), None)
        if at is not None:
            self.break_line()
            del self.open[at:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            self.depth += tag == self.unseen
        elif tag in UNSEEN:
            self.unseen, self.depth = tag, 1
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            if tag in ENDS_PARAGRAPH:
                self.end_open("p", "article aside blockquote div footer header li main nav section td th")
            if tag in ENDS:
                self.end_open(*ENDS[tag])
            self.break_line()
            if tag not in VOID and tag not in ("html", "head", "body"):
                self.open.append(Element(tag, _words(attributes)))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.depth -= tag == self.unseen
            self.unseen = self.unseen if self.depth else None
        elif tag == "a":
            self.links = 0
        elif tag not in INLINE:
            at = next((i for i in reversed(range(len(self.open))) if self.open[i].tag == tag), None)
            if at is not None:
                self.break_line()
                del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) * self.links


def text_blocks(html: str | None) -> list[TextBlock]:
    """The text blocks of a page in page order. Null and empty pages, and pages without text, have none."""
    if not html:
        return []
    reader = _Reader()
    reader.feed(CUT_OFF.sub("", html))
    reader.close()
    reader.break_line()
    return reader.blocks
