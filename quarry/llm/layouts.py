"""Invented web pages of many layouts, with the places of their main text.

They serve to fit the extraction of main texts: how a page was built tells
which of its elements belong to the text, whatever they are called.
"""

from __future__ import annotations

from random import Random

SYLLABLES = "an be cor da el fi gra hu in jo ka lem mi no os pre qui ra sto tu un ver wi xa yo zen é ü".split()
ARTICLES = ["article", "post", "entry-content", "story", "main-content", "post-body", "article-text", "content"]
NEUTRAL = ["", "", "c1", "col-8", "wrap", "inner", "x-block", "row", "box"]
# Names of what stands around the text, by kind.
AROUND = {
    "menu": ["nav", "main-menu", "site-navigation", "menu", "breadcrumbs", "topbar-menu"],
    "header": ["header", "site-header", "masthead", "page-banner"],
    "footer": ["footer", "site-footer", "colophon-footer", "copyright"],
    "sidebar": ["sidebar", "aside", "widget-area", "right-sidebar", "related-posts", "widget"],
    "notice": ["cookie-notice", "consent", "cookie-banner", "notice", "newsletter-popup", "alert-notice"],
    "advert": ["ad", "ads", "advertisement", "sponsored", "promo-box", "ad-slot"],
    "comments": ["comments", "comment-list", "replies", "discussion", "reader-comments", "comments-area"],
}
TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside"}


class Page:
    """The source of a page, with the spans of its main text."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.parts: list[str] = []
        self.size = 0
        self.main: list[tuple[int, int]] = []
        self._build()
        self.source = "".join(self.parts)

    def _add(self, *parts: str) -> None:
        self.parts += parts
        self.size += sum(map(len, parts))

    def _words(self, low: int, high: int) -> str:
        rnd = self.random
        return " ".join("".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 3))) for _ in range(rnd.randint(low, high)))

    def _sentences(self, low: int, high: int) -> str:
        return " ".join(self._words(4, 16).replace(" ", self.random.choice([" ", ", "]), 1).capitalize()
                        + self.random.choice("...?!") for _ in range(self.random.randint(low, high)))

    def _links(self, low: int, high: int) -> str:
        return "".join(f"<li><a href='/{i}'>{self._words(1, 4)}</a></li>" for i in range(self.random.randint(low, high)))

    def _text(self) -> None:
        """Some blocks of main text."""
        rnd, start = self.random, self.size
        for _ in range(rnd.randint(1, 4)):
            kind = rnd.random()
            if kind < 0.15:
                self._add(f"<h{rnd.randint(2, 4)}>{self._words(1, 8)}</h2>")
            elif kind < 0.25:
                self._add("<ul>", *(f"<li>{self._sentences(1, 2)}</li>" for _ in range(rnd.randint(2, 5))), "</ul>")
            elif kind < 0.32:
                self._add(f"<blockquote><p>{self._sentences(1, 3)}</p></blockquote>")
            elif kind < 0.4:
                self._add(f"<p>{self._words(1, 6)}</p>")
            elif kind < 0.5:
                self._add(f"<p>{self._sentences(1, 2)} <a href='/x'>{self._words(1, 6)}</a> {self._sentences(1, 2)}</p>")
            else:
                self._add(f"<p>{self._sentences(1, 9)}</p>")
        self.main.append((start, self.size))

    def _around(self, kind: str) -> None:
        rnd = self.random
        tag = TAGS[kind] if kind in TAGS and rnd.random() < 0.5 else rnd.choice(["div", "div", "section", "ul"])
        name = rnd.choice(AROUND[kind])
        named = "" if tag in TAGS.values() and rnd.random() < 0.5 else f" {rnd.choice(['class', 'id'])}='{name}'"
        self._add(f"<{tag}{named}>")
        if kind == "menu":
            self._add(f"<ul>{self._links(3, 12)}</ul>")
        elif kind == "comments":
            for _ in range(rnd.randint(1, 8)):
                inner = rnd.choice(["<div>", "<li>", "<div class='comment-body'>", "<div class='c'>", "<article class='comment'>"])
                self._add(inner, f"<b>{self._words(1, 2)}</b><p>{self._sentences(1, 5)}</p></{inner[1:].split()[0].strip('>')}>")
        else:
            if rnd.random() < 0.4:
                self._add(f"<h3>{self._words(1, 4)}</h3>")
            for _ in range(rnd.randint(1, 3)):
                self._add(rnd.choice([self._sentences(1, 3), f"<p>{self._sentences(1, 4)}</p>", f"<p>{self._words(2, 6)}</p>",
                                      f"<ul>{self._links(2, 6)}</ul>", f"<div>{self._sentences(1, 3)}</div>"]))
        self._add(f"</{tag}>")

    def _some(self, chance: float, *kinds: str) -> None:
        for kind in kinds:
            if self.random.random() < chance:
                self._around(kind)

    def _build(self) -> None:
        rnd = self.random
        self._add("<!DOCTYPE html><html><head><title>", self._words(2, 6), "</title></head><body>")
        # Wrappers around the whole page may be named after something in it.
        wrappers = [rnd.choice(["page", "with-sidebar", "layout has-ads", "site", "comments-open post"])
                    for _ in range(rnd.choice([0, 0, 1, 2]))]
        self._add(*(f"<div class='{w}'>" for w in wrappers))
        self._some(0.5, "header", "menu", "notice", "advert", "sidebar")
        tag, name = rnd.choice([("article", ""), ("main", ""), ("div", rnd.choice(ARTICLES)), ("div", rnd.choice(NEUTRAL)),
                                ("section", rnd.choice(NEUTRAL)), ("", "")])
        self._add(f"<{tag} class='{name}'>" if tag else "")
        start = self.size
        if rnd.random() < 0.8:
            self._add(f"<h1>{self._words(2, 9)}</h1>")
        self.main.append((start, self.size))
        for _ in range(rnd.randint(1, 4)):
            self._text()
            self._some(0.12, "advert", "notice", "sidebar")
        inside = rnd.random() < 0.5
        if inside:
            self._some(0.4, "comments", "sidebar")
        self._add(f"</{tag}>" if tag else "")
        self._some(0.2 if inside else 0.5, "comments", "sidebar", "notice", "advert")
        self._some(0.7, "footer")
        self._add("</div>" * len(wrappers), "</body></html>")

    def is_main(self, at: int) -> bool:
        """Whether an element whose content starts at ``at`` holds main text."""
        return any(start < at <= end for start, end in self.main)
