"""The blocks of text on a web page, without the parts beside the article.

A page is read once into pieces of text. Menus, forms, adverts and the like are
ranges of pieces, found by element or by class, id and role. They are dropped at
the end, when it is known what the page holds elsewhere: a form around the whole
page, or a story whose class sounds like a notice, is not beside the article but
holds it, and an element that is never closed ends where the article begins.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import accumulate
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_CLASS = re.compile(r"""(?<![\w-])class\s*=\s*["']?([a-zA-Z][a-zA-Z_-]*)""", re.I)

#: Elements that hold others and so can be tokens of a template.
CONTAINERS = frozenset("body div section article main table td nav aside header footer form menu dialog".split())
#: Elements that begin and end a block of text.
BLOCKS = CONTAINERS | frozenset(
    "html head p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd tr th thead tbody caption blockquote pre figure figcaption "
    "address fieldset details summary hr".split()
)
#: Elements inside a block that can be adverts, links or controls.
INLINE = frozenset("a span ins button select".split())
#: Elements whose start ends an open one of the given kinds; all end a paragraph and the head.
_ENDS = {"li": {"li"}, "tr": {"td", "th", "tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
#: Blocks that name what follows them.
LABELS = frozenset("h1 h2 h3 h4 h5 h6 th td dt caption summary".split())
#: Elements that show where the article is.
LANDMARKS = frozenset("main article h1".split())

#: Elements that never hold the article. A header inside an article is its own.
ASIDE = frozenset("head nav aside footer menu dialog button select".split())
#: Names of adverts, in any element.
ADVERTS = frozenset("ad ads adsbygoogle advert adverts advertisement sponsor sponsored promo".split())
#: Names of other parts beside the article.
ASIDE_NAMES = ADVERTS | frozenset(
    "banner cookie cookies consent notice notices alert popup modal newsletter subscribe subscription sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs footer comment comments commentlist disqus share sharing social related "
    "recommended widget toolbar pagination search login complementary contentinfo".split()
)
#: Words that say how a named part is laid out, as in "comment-list" or "ad-box".
_LAYOUT = frozenset(
    "area bar block body bottom box button buttons container content form group icons inner item items left link links "
    "list main outer panel posts right section signup slot thread top unit widget wrap wrapper".split()
)
#: Words that make a name tell what an element has beside it, as in "has-sidebar".
_BESIDE = frozenset("has no not with without".split())


class Block(NamedTuple):
    number: int  #: place on the page
    path: int  #: digest of the containers around it
    text: str
    until: int  #: first number after what a label can name, 0 if the block is no label


class _Open(NamedTuple):
    name: str
    block: str  # the innermost block element
    path: int
    holder: int  # the innermost container
    aside: int  # the part beside the article that begins here, or -1
    link: bool


class _Aside:
    def __init__(self, name: str, sure: bool, first: int, landmarks: int):
        self.name, self.sure, self.first, self.end = name, sure, first, first
        self.marks = [landmarks, landmarks]
        self.limit: tuple[int, int] | None = None  # where it ends if it is never closed


def digest(path: int, text: str) -> int:
    """A container or text inside the container ``path``, as a signed 64-bit number."""
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(f"{path}\0{text}".encode("utf-8", "replace")) - (1 << 63)


def is_aside_name(name: str, words: frozenset[str] = ASIDE_NAMES) -> bool:
    """Whether a class, id or role such as "siteFooter" or "comment-list" names one of
    ``words``: its last word counts, apart from words of layout."""
    parts = [p for p in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if len(p) > 1]
    while len(parts) > 1 and parts[-1] in _LAYOUT:
        parts.pop()
    return bool(parts) and parts[-1] in words and parts[0] not in _BESIDE


def _beside(name: str, attributes: str, in_article: bool) -> bool:
    if name == "form":
        return True
    if name in ("html", "body") or not attributes:
        return False
    words = ADVERTS if name in INLINE else ASIDE_NAMES if in_article else ASIDE_NAMES | {"header", "masthead"}
    return any(is_aside_name(n, words) for names in _NAMES.findall(attributes) for n in names.strip("\"'").split())


class _Reader:
    """Reads one page; ``blocks`` then gives its text."""

    def __init__(self, html: str):
        self.pieces: list[tuple[int, str, _Open]] = []  # (block, text, innermost element)
        self.asides: list[_Aside] = []
        self.stack = [_Open("", "", 0, 0, -1, False)]
        self.names: Counter = Counter()
        self.opened: Counter = Counter({0: 1})
        self.holders = [(0, 1 << 62)]  # (holder around it, first block after it)
        self.number = self.landmarks = at = 0
        self.unlimited: list[_Aside] = []
        for mark in _MARKUP.finditer(html):
            self.add(html[at : mark.start()])
            at = mark.end()
            name = (mark[3] or "").lower()
            if name == "br":
                self.add(" ")
            elif name in BLOCKS or name in INLINE:
                if mark[2]:
                    self.end(name)
                elif name == "hr" or mark[4].endswith("/") and name not in INLINE:
                    self.number += 1
                else:
                    self.begin(name, mark[4])
        self.add(html[at:])
        while len(self.stack) > 1:
            self.pop(closed=False)

    def add(self, text: str) -> None:
        if text:
            self.pieces.append((self.number, text, self.stack[-1]))

    def begin(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            ended = _ENDS.get(name, set()) | {"p", "head"}
            while (block := self.stack[-1].block) in ended:
                while self.pop(closed=True) != block:
                    pass
            self.number += 1
        elif name == "a" and self.stack[-1].name == "a":
            self.pop(closed=True)
        in_article = bool(self.names["article"] or self.names["main"])
        sure = name in ASIDE or name == "header" and not in_article
        around, aside = self.stack[-1], -1
        if name in LANDMARKS or name == "p":
            here = (len(self.pieces), self.landmarks)
            for part in self.unlimited:
                if name != "p" or part.name in ("nav", "menu"):
                    part.limit = part.limit or here
            if name != "p":
                self.unlimited.clear()
        if sure or _beside(name, attributes, in_article):
            aside = len(self.asides)
            self.asides.append(_Aside(name, sure, len(self.pieces), self.landmarks))
            self.unlimited.append(self.asides[-1])
        self.landmarks += name in LANDMARKS
        path, holder = around.path, around.holder
        if name in CONTAINERS:
            kind = _CLASS.search(attributes)
            path = digest(path, name + (f".{kind[1].lower()}" if kind else ""))
            self.opened[path] += 1
            holder = len(self.holders)
            self.holders.append((around.holder, 1 << 62))
        self.names[name] += 1
        self.stack.append(_Open(name, name if name in BLOCKS else around.block, path, holder, aside, around.link or name == "a"))

    def end(self, name: str) -> None:
        if self.names[name]:
            self.close(name)
        if name in BLOCKS:
            self.number += 1

    def close(self, name: str) -> None:
        if name in INLINE:  # it can't close an element outside of its block
            for item in reversed(self.stack):
                if item.name == name:
                    break
                if item.name not in INLINE:
                    return
        while self.pop(closed=self.stack[-1].name == name) != name:
            pass

    def pop(self, closed: bool) -> str:
        item = self.stack.pop()
        self.names[item.name] -= 1
        if item.name in CONTAINERS:
            self.holders[item.holder] = (self.holders[item.holder][0], self.number + 1)
        if item.aside >= 0:
            part = self.asides[item.aside]
            part.end, part.marks[1] = len(self.pieces), self.landmarks
            if not closed and part.limit:
                part.end, part.marks[1] = part.limit
            if self.unlimited and self.unlimited[-1] is part:
                self.unlimited.pop()
        return item.name

    def blocks(self) -> list[Block]:
        kept, marks = bytearray(b"\1") * len(self.pieces), bytearray(b"\1") * self.landmarks

        def drop(among: bytearray, first: int, end: int) -> None:
            if end > first and among[first]:  # else it is inside of a dropped part
                among[first:end] = bytes(end - first)

        for part in self.asides:
            if part.sure:
                drop(kept, part.first, part.end)
                drop(marks, *part.marks)
        marked = [0, *accumulate(marks)]
        sizes = (len(t.strip()) if k and not o.link else 0 for k, (_, t, o) in zip(kept, self.pieces, strict=True))
        words = [0, *accumulate(sizes)]
        for part in self.asides:
            if part.sure:
                continue
            inside = marked[part.marks[1]] - marked[part.marks[0]]
            has_article = inside == marked[-1] and (inside or part.name == "form" and self._has_paragraph(part))
            if not (has_article and 2 * (words[part.end] - words[part.first]) > words[-1]):
                drop(kept, part.first, part.end)

        found: list[Block] = []
        texts: list[str] = []
        for i, (number, text, item) in enumerate(self.pieces):
            if kept[i]:
                texts.append(text)
                last = item
            if texts and (i + 1 == len(self.pieces) or self.pieces[i + 1][0] != number):
                if block := " ".join(unescape("".join(texts)).split()):
                    holder = last.holder
                    if last.block == "td":  # a cell names what stands in the cells after it
                        holder = self.holders[holder][0]
                    is_label = last.block in LABELS and not last.link
                    found.append(Block(number, last.path, block, self.holders[holder][1] if is_label else 0))
                texts = []
        return found

    def _has_paragraph(self, part: _Aside) -> bool:
        return any(item.block == "p" for _, _, item in self.pieces[part.first : part.end])


def read_blocks(html: str | None) -> tuple[list[Block], Counter]:
    """The page's blocks of text outside of menus and the like, in page order, and
    how often each container's path occurs; 0 is the page itself."""
    page = _Reader(html or "")
    return page.blocks(), page.opened
