"""Labelled web pages to train the main-text extractor on.

Pages are put together from the layouts that sites commonly use.  Each text
block is labelled by the part it was made for: 1 for the article, 0 for the rest.
"""

from __future__ import annotations

import random

#: Marks the text of boilerplate blocks in the pages made here; never part of a feature.
MARK = ""

#: Elements and class names that hold an article.
ARTICLES = ["article", "main", "div class=content", "div class=post", "div class=article-body", "div id=main", "section class=entry", "div class=story", "div"]
#: Elements and class names of everything around or inside it that is not its text.
ASIDES = [
    "nav", "header", "footer", "aside", "form", "dialog", "menu",
    "div class=nav", "div class=navbar", "div class=menu", "div class=header", "div class=footer", "div class=sidebar",
    "div class=ad", "div class=ads", "div class=advert", "div class=advertisement", "div class=banner", "div class=sponsored", "div class=promo",
    "div class=cookie", "div class=notice", "div class=consent", "div class=popup", "div class=newsletter", "div class=subscribe",
    "div class=comments", "div class=comment", "section id=comments", "ol class=comment-list", "div class=reply", "div class=disqus",
    "div class=related", "div class=share", "div class=social", "div class=breadcrumb", "ul class=pagination", "div class=widget", "div class=copyright", "div class=login",
]
#: Nested tags of the blocks inside an article, and how many words they have.
CONTENT_BLOCKS = [("p", 8, 60)] * 8 + [
    ("p", 1, 8), ("h1", 2, 12), ("h2", 1, 8), ("h3", 1, 6), ("ul li", 1, 20), ("ul li", 1, 6), ("ol li", 1, 20), ("blockquote", 5, 40), ("blockquote p", 5, 40),
    ("pre", 3, 20), ("table tr td", 1, 6), ("figure figcaption", 3, 12), ("dl dd", 3, 15), ("div", 5, 40), ("section p", 8, 60),
]
ASIDE_BLOCKS = [("p", 1, 50), ("ul li", 1, 4), ("ul li", 1, 4), ("ul li", 1, 4), ("div", 1, 15), ("h3", 1, 4), ("table tr td", 1, 5), ("label", 1, 3)]


def _words(rnd: random.Random, low: int, high: int) -> str:
    return " ".join("".join(rnd.choice("aeinorst") for _ in range(rnd.randint(1, 9))) for _ in range(rnd.randint(low, high)))


def _element(kind: str, inside: str) -> str:
    return f"<{kind}>{inside}</{kind.split()[0]}>"


def _block(path: str, text: str) -> str:
    for tag in reversed(path.split()):
        text = _element(tag, text)
    return text


def _aside(rnd: random.Random) -> str:
    linked = rnd.random() < 0.5
    out = []
    for _ in range(rnd.randint(1, 6)):
        path, low, high = rnd.choice(ASIDE_BLOCKS)
        text = MARK + _words(rnd, low, high)
        out.append(_block(path, f"<a href=x>{text}</a>" if linked else text))
    inside = "".join(out) if rnd.random() < 0.7 else MARK + _words(rnd, 1, 30)
    return _element(rnd.choice(ASIDES), inside)


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """HTML pages whose boilerplate blocks start with ``MARK``."""
    rnd, pages = random.Random(seed), []
    for _ in range(count):
        body = []
        for _ in range(rnd.choice([1, 2, 5, 12])):
            path, low, high = rnd.choice(CONTENT_BLOCKS)
            body.append(_block(path, _words(rnd, low, high)))
            if rnd.random() < 0.15:
                body.append(_aside(rnd))
        around = [[_aside(rnd) for _ in range(rnd.randint(0, 3))] for _ in range(2)]
        pages.append("<html><body>" + "".join(around[0]) + _element(rnd.choice(ARTICLES), "".join(body)) + "".join(around[1]) + "</body></html>")
    return pages
