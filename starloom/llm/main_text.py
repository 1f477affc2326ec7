"""Main text of web pages by tag-path ratios.

Text blocks of a page are grouped by their path of tags from the root. A path's text length and
its punctuation, each per block, are smoothed over neighbouring paths, fused to one score and held
against a threshold: prose lies on few paths with long, punctuated blocks, page furniture on many
short ones. The element around all prose is the content, with its headings, lists, tables and short
lines. Lists of nothing but links are furniture wherever they stand. Elements that name themselves as furniture never take part.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import packed
from starloom.llm.words import pieces

#: Comments, declarations, tags (slash, name, attributes with quoted values) and text. Ends of input end what is open.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[a-zA-Z/][^>]*(?:>|\Z)|<|[^<]+""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is raw text up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
_RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I) for name in RAW}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that hold furniture of the page.
FURNITURE = {"head", "nav", "footer", "aside", "form", "button", "select", "svg", "canvas", "object", "dialog", "menu", "audio", "video"} | RAW
#: Words in a class, id or role that mark furniture.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related", "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Beginnings of class names that tell a state, a layout or a topic, not what the element is.
STATES = {"has", "with", "without", "no", "not", "is", "tag", "category", "cat", "post", "topic", "type", "format", "layout", "page", "js", "theme"}
#: Words that also mark a part of a line as furniture.
ADVERT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored"}
#: What an article element can be instead of the page's own text.
_OTHER_ARTICLES = {"comment", "comments", "related", "promo", "ad", "ads", "advert", "advertisement", "sponsored", "widget"}
#: Elements that authors put around the main text.
MAIN = {"article", "main"}
#: Elements that an equal one ends, as their own end tags may be left out.
_LOOSE = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}
#: Elements that can hold a whole text; others are parts of one.
_HOLDERS = {"html", "body", "div", "section", "center", "td"} | MAIN
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "header"}
_SPACE = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


@dataclass
class Block:
    """A text block: its elements from the root as (number, name), its text, whether an element marks it as main text,
    whether all of it is links, and how many elements around it are named like furniture."""

    elements: tuple[tuple[int, str], ...]
    text: str
    main: bool
    linked: bool
    doubts: int

    @property
    def path(self) -> str:
        return "/".join(name for _, name in self.elements)


def _named(attributes: str, words: set[str], whole: bool = False) -> bool:
    """Whether a class, id or role has one of the words as its name, or unless ``whole`` in it."""
    if "=" not in attributes:
        return False
    for name in " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split():
        parts = re.split(r"[^a-z]+", name)
        if name in words or not whole and parts[0] not in STATES and words & set(parts):
            return True
    return False


@dataclass
class _Element:
    """An open element: whether it hides its text, lies in a main element, is part of a line; its doubts and number."""

    name: str
    hides: bool
    main: bool
    doubts: int
    number: int
    inline: bool = False


_PAGE = _Element("", False, False, 0, 0)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page, without those that are furniture by their kind of element."""
    stack: list[_Element] = []
    found: list[Block] = []
    line: list[str] = []
    link, kinds, number = False, set(), 0  # whether inside a link, and the same of all words of the line

    def flush() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(line))).strip()
        line.clear()
        if text:
            around = [e for e in stack if not e.inline]
            within = around[-1] if around else _PAGE
            found.append(Block(tuple((e.number, e.name) for e in around), text, within.main, kinds == {True}, within.doubts))
        kinds.clear()

    at = 0
    while m := _MARKUP.match(page, at):
        at = m.end()
        closes, name, attributes = m[1], m[2], m[3]
        above = stack[-1] if stack else _PAGE
        if name is None:
            if not above.hides and (m[0] == "<" or m[0][0] != "<"):
                line.append(m[0])
                if any(c.isalnum() for c in m[0]):
                    kinds.add(link)
            continue
        name = name.lower()
        if name == "a":
            link = not closes
        if name in INLINE:
            if closes and above.inline and above.name == name:
                stack.pop()
            elif not closes and name not in VOID and (above.inline and above.name == name or _named(attributes, ADVERT_NAMES)):
                stack.append(_Element(name, True, above.main, above.doubts, 0, True))
            continue
        flush()
        if closes:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].name == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID:
            loose = _LOOSE.get(name) or ({"p"} if name in _ENDS_PARAGRAPH else ())
            if above.name in loose:
                stack.pop()
                above = stack[-1] if stack else _PAGE
            number += 1
            hides = above.hides or name in FURNITURE or name == "header" and not above.main
            if name in MAIN:
                doubt = name == "article" and _named(attributes, _OTHER_ARTICLES, whole=True)
            else:
                doubt = name not in ("html", "body") and _named(attributes, FURNITURE_NAMES)
            stack.append(_Element(name, hides, above.main or name in MAIN and not doubt, above.doubts + doubt, number))
            if name in RAW and not attributes.endswith("/"):  # what looks like a tag in it is none
                end = _RAW_ENDS[name].search(page, at)
                at = end.start() if end else len(page)
    flush()
    return found


def _smooth(values: np.ndarray) -> np.ndarray:
    """Each value with a quarter of its neighbours' weight from either side."""
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def _prose(found: list[Block]) -> list[Block]:
    """The blocks on paths that reach half of the mean score."""
    keys = [b.path for b in found]
    paths = {p: i for i, p in enumerate(dict.fromkeys(keys))}
    at = np.array([paths[k] for k in keys])
    number = np.bincount(at)
    length = np.bincount(at, [len(b.text) for b in found]) / number
    marks = np.bincount(at, [len(_PUNCTUATION.findall(b.text)) for b in found]) / number
    score = np.sqrt(_smooth(length) * length) * (0.1 + np.sqrt(_smooth(marks) * marks))
    content = score >= 0.5 * np.average(score)
    return [b for b, i in zip(found, at) if content[i]]


def _content(found: list[Block]) -> list[Block]:
    """All blocks in the element around the prose, and headings right above it."""
    prose = [b.elements for b in _prose(found)]
    shared = 0
    while all(len(e) > shared and e[shared] == prose[0][shared] for e in prose):
        shared += 1
    around = list(prose[0][:shared])
    while around and around[-1][1] not in _HOLDERS:
        around.pop()
    inside = [b for b in found if b.elements[: len(around)] == tuple(around)]
    while around:
        around.pop()
        wider = [b for b in found if b.elements[: len(around)] == tuple(around)]
        if any(b.elements[: len(around) + 1] != inside[0].elements[: len(around) + 1] and not _HEADINGS & {name for _, name in b.elements[len(around) :]} for b in wider):
            break
        inside = wider
    return inside


def _without_menus(found: list[Block]) -> list[Block]:
    """The blocks outside of menus: lists of links whose paths hold short texts without punctuation.

    A list that a heading or a colon introduces is part of the text.
    """
    lists: dict[tuple[int, str], list[int]] = {}
    for i, b in enumerate(found):
        if around := next((e for e in reversed(b.elements) if e[1] in ("ul", "ol")), None):
            lists.setdefault(around, []).append(i)
    gone: set[int] = set()
    for held in lists.values():
        before = found[held[0] - 1] if held[0] else None
        introduced = before and (before.text.endswith(":") or before.elements and before.elements[-1][1] in _HEADINGS)
        short = sum(len(found[i].text) for i in held) < 20 * len(held) and not any(_PUNCTUATION.search(found[i].text) for i in held)
        if all(found[i].linked for i in held) and short and not introduced:
            gone.update(held)
    return [b for i, b in enumerate(found) if i not in gone]


def _least_doubtful(found: list[Block]) -> list[Block]:
    """The blocks with so few doubts that there is a sentence among them; all if there is none."""
    for most in sorted({b.doubts for b in found}):
        chosen = [b for b in found if b.doubts <= most]
        if any(_PUNCTUATION.search(b.text) and b.text.count(" ") > 4 for b in chosen):
            return chosen
    return [b for b in found if not b.doubts] or found


def main_text(page: str | None) -> str:
    """Text of the content blocks, in page order, joined by spaces; empty for a null page.

    Where elements mark the main text, only what they hold can be content, and all of it is but menus.
    """
    found = _without_menus(blocks(page or ""))
    marked = [b for b in found if b.main]
    if marked:
        return " ".join(b.text for b in _least_doubtful(marked))
    found = _least_doubtful(found)
    return " ".join(b.text for b in (_content(found) if found else []))


def extract(pages: DataFrame, page: str = "html") -> DataFrame:
    """All columns of ``pages`` but ``page``, and ``text``, its main text (empty if there is none).

    Every row gives a row, repeated ones too; an empty table gives none. A column named ``text`` is replaced.
    """
    others = packed(pages, (page.lower(), "text"))
    source = pages.select(others, F.col(page).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = pa.array([main_text(p) for p in batch.column("text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return source.mapInArrow(read, source.schema).select("__row.*", "text")
