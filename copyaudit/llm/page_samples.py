"""Labelled pages to learn extraction from: invented texts in many page layouts, with the article of each known.

The texts are made-up words, so nothing can be learnt from their content. What differs between an article and the rest
is what differs on real pages: enclosing elements and their names, length, links and punctuation.
"""

from __future__ import annotations

import random
from html import escape

SYLLABLES = "an ba ce di el fo gu hi in jo ka le mi no or pe qui ra so tu un ve wi xa yo zé ß ñu".split()
#: What the parts of a page are commonly called in element names, classes and ids.
NAMES = {
    "article": "article content post entry story text body main page-content post-body article-body entry-content prose",
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs tabs links toc pagination pager main-menu",
    "header": "header masthead site-header topbar logo branding site-title top",
    "footer": "footer copyright legal bottom credits site-footer colophon imprint",
    "side": "sidebar side widget related recommended popular trending rail more-stories read-next secondary",
    "notice": "cookie consent notice alert gdpr popup modal newsletter subscribe paywall disclaimer warning message",
    "advert": "ad ads advert advertisement sponsor sponsored promo promoted banner ad-slot teaser",
    "comments": "comments comment comment-list replies responses discussion respond disqus reader-comments feedback",
    "share": "share social tools tags post-meta toolbar actions author-box",
    "form": "search login signup contact search-form subscribe-form",
}
TAGS = {
    "article": "article main div div section", "menu": "nav nav div ul", "header": "header header div", "footer": "footer footer div",
    "side": "aside aside div section", "notice": "div div section dialog", "advert": "div div aside", "comments": "section div div ol",
    "share": "div ul", "form": "form form form div",
}
NEUTRAL = "container wrapper row col inner grid box css-1x8q block clearfix layout module".split()


class PageMaker:
    """Draws pages: each is HTML and the text of its article, one line for each block."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def words(self, low: int, high: int) -> list[str]:
        count = int(low * (high / low) ** self.draw.random())
        return ["".join(self.draw.choices(SYLLABLES, k=self.draw.randint(1, 4))) for _ in range(count)]

    def sentences(self, low: int, high: int) -> str:
        words, start = self.words(low, high), True
        for i, word in enumerate(words):
            ends = self.draw.random() < 0.1 or i == len(words) - 1
            words[i] = (word.capitalize() if start else word) + ("." if ends else "," if self.draw.random() < 0.08 else "")
            start = ends
        return " ".join(words)

    def element(self, part: str, inside: str, named: float = 0.8) -> str:
        """``inside`` in an element as is usual for ``part``; a plain ``div`` always bears a telling name."""
        tag = self.draw.choice(TAGS[part].split())
        telling = self.draw.random() < named or tag in ("div", "section", "ul", "ol") and part != "article"
        names = [self.draw.choice(NAMES[part].split())] if telling else []
        names += self.draw.choices(NEUTRAL, k=self.draw.randint(0, 2))
        attribute = f' {self.draw.choice(["class", "class", "id"])}="{" ".join(names)}"' if names else ""
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def links(self, separate: bool = True) -> str:
        items = [f'<a href="/{w}">{w}</a>' for w in self.words(3, 12)]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if separate else " | ".join(items)

    def prose(self, low: int = 1, high: int = 60) -> str:
        """Text as it also stands outside of articles."""
        text = self.sentences(low, high)
        return f"<p>{text}</p>" if self.draw.random() < 0.5 else text

    def other(self, part: str) -> str:
        """A part of the page that is no article text."""
        def comment() -> str:
            text = f"<b>{self.words(1, 2)[0]}</b><p>{self.sentences(3, 120)}</p>"
            return text if self.draw.random() < 0.4 else f'<div class="{self.draw.choice(["comment", "reply", "body", "text"])}">{text}</div>'

        inside = {
            "menu": lambda: self.links(self.draw.random() < 0.8),
            "header": lambda: f"<h1>{self.sentences(1, 5)}</h1>" * (self.draw.random() < 0.5) + self.prose(1, 12),
            "footer": lambda: f"&copy; {self.words(1, 3)[0]} &middot; {self.prose(1, 30)}",
            "side": lambda: f"<h3>{self.sentences(1, 4)}</h3>" + (self.links() if self.draw.random() < 0.6 else self.prose()),
            "notice": lambda: self.prose(4, 60), "advert": lambda: self.prose(2, 50),
            "comments": lambda: f"<h2>{self.sentences(1, 4)}</h2>" * (self.draw.random() < 0.6) + "".join(
                comment() for _ in range(self.draw.randint(1, 6))),
            "share": lambda: self.links(False) if self.draw.random() < 0.6 else self.prose(1, 8),
            "form": lambda: f"<label>{self.sentences(1, 6)}</label><input name=q><p>{self.sentences(1, 20)}</p>",
        }[part]()
        return self.element(part, inside)

    def article(self) -> tuple[str, list[str]]:
        """An article, at times with foreign parts between its paragraphs or after them, and its lines."""
        html, lines = [], []
        paragraph = "p" if self.draw.random() < 0.85 else "div"

        def add(tag: str, text: str) -> None:
            marked = f"<b>{escape(text)}</b>" if self.draw.random() < 0.1 else escape(text)
            linked = f'{marked} <a href="/x">link</a>' if tag == "p" and self.draw.random() < 0.1 else marked
            html.append(f"<{tag}>{linked}" + f"</{tag}>" * (tag not in ("p", "li") or self.draw.random() < 0.8))
            lines.append(text + " link" * (linked != marked))

        if self.draw.random() < 0.8:
            add("h1", self.sentences(2, 14))
            if self.draw.random() < 0.2:
                html[-1] = f"<header>{html[-1]}</header>"
        for _ in range(int(60 ** self.draw.random())):
            kind = self.draw.random()
            if kind < 0.06:
                add(self.draw.choice(["h2", "h3"]), self.sentences(1, 8))
            elif kind < 0.1:
                html.append("<ul>")
                for _ in range(self.draw.randint(2, 5)):
                    add("li", self.sentences(1, 20))
                html.append("</ul>")
            elif kind < 0.14:
                add(self.draw.choice(["blockquote", "pre", "figcaption"]), self.sentences(3, 40))
            elif kind < 0.17:
                html.append("<table>")
                for _ in range(self.draw.randint(2, 4)):
                    html.append("<tr>")
                    for _ in range(self.draw.randint(1, 3)):
                        add(self.draw.choice(["td", "td", "th"]), self.sentences(1, 9))
                    html.append("</tr>")
                html.append("</table>")
            elif kind < 0.3:
                html.append(self.other(self.draw.choice(["advert", "side", "notice", "share", "form"])))
            else:
                add(paragraph, self.sentences(1, 150))
        html += [self.other(p) for p in ("share", "side", "comments", "form") if self.draw.random() < 0.12]
        return "".join(html), lines

    def page(self) -> tuple[str, str]:
        """One page and the text of its article."""
        inside, lines = self.article()
        main = self.element("article", inside, named=0.7)
        if self.draw.random() < 0.3:
            main = self.element("article", main + self.other("comments") * (self.draw.random() < 0.4), named=0.7)
        if self.draw.random() < 0.05:
            main = inside
        parts = [self.other(p) for p in ("notice", "header", "menu", "advert", "form", "side") if self.draw.random() < 0.4]
        after = [self.other(p) for p in ("share", "side", "comments", "form", "advert", "menu", "footer", "notice")
                 if self.draw.random() < 0.35]
        body = "".join([*parts, main, *after])
        for _ in range(self.draw.randint(0, 2)):
            body = f'<div class="{self.draw.choice(NEUTRAL)}">{body}</div>'
        if self.draw.random() < 0.04:
            body = f"<form>{body}</form>"
        return f"<html><head><title>{escape(' '.join(self.words(1, 9)))}</title></head><body>{body}</body></html>", "\n".join(lines)


def labelled_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """``count`` pages with the text of their articles, always the same ones for a seed."""
    maker = PageMaker(seed)
    return [maker.page() for _ in range(count)]
