"""Main text of web pages by text density and the page's own sections.

The standard library's parser streams over the markup and yields one line per
block, with its characters and tags. Menus, footers, adverts and the like are
left out; a part that only looks like one by its class or id, but wraps an
article, is not. The characters per tag are smoothed with a Gaussian over
neighbouring lines; lines above a share of the page's mean form the content
regions, and the text runs from the first to the last of them. If the page's articles and
main part hold nearly all of the dense text, they mark its bounds instead, with a
headline and lead that stand before them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.text import slices

# Elements whose text is never part of an article.
ASIDE = frozenset("head title script style noscript template nav footer aside button select textarea iframe svg "
                  "canvas object audio video dialog menu".split())
# Words in class, id or role that mark such a part.
MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo promoted related "
                  "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Parts that hold no content unless an article lies in them, as on pages that are one form.
FRAMES = ("form", "header")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Characters in one block from which it is prose and not a label.
SENTENCES = 80
# Density of the first and last line of a text, as a share of that of its typical line.
LEAST_AT_ENDS = 0.3
STORIES = ("article", "main")
SECTIONS = (*STORIES, "body")
HEADINGS = {f"h{level}": level for level in range(1, 7)}
# An open paragraph or item ends where its next sibling begins, and never holds a section.
LOOSE = frozenset("p li dt dd tr td th thead tbody option h1 h2 h3 h4 h5 h6".split())


class Line(NamedTuple):
    """A block's text; ``sections`` and ``marks`` number the open sections and the open parts with a marked name."""

    text: str
    tags: int
    linked: int
    heading: int
    sections: tuple[int, ...]
    marks: tuple[int, ...]


def length(lines: list[Line]) -> int:
    return sum(len(line.text) for line in lines)


class Section(NamedTuple):
    """An article, main or body; ``own`` tells that it shares a mark with a part around it, as a comment does."""

    tag: str
    marks: tuple[int, ...]
    own: bool
    nested: bool


class Lines(HTMLParser):
    """Collects the lines and sections of a page outside the elements that never hold content."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = []
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = self.linked = self.heading = 0
        self.link = False
        self.hidden = 0
        self.inside: list[int] = []
        self.sections: list[Section] = []
        self.marks: list[int] = []
        self.names: list[set[str]] = []
        self.depth: Counter[str] = Counter()

    def cut(self) -> None:
        """End the current line."""
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, self.linked, self.heading, tuple(self.inside), tuple(self.marks)))
        self.parts, self.tags, self.linked, self.heading = [], 0, 0, 0

    def close_last(self) -> str:
        name, hide, section, marked = self.open.pop()
        self.hidden -= hide
        self.depth[name] -= 1
        if section:
            self.inside.pop()
        if marked:
            self.marks.pop()
        return name

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag not in INLINE and tag not in VOID and self.open and self.open[-1][0] in (tag, "p") \
                and self.open[-1][0] in LOOSE:
            self.cut()
            self.close_last()
        if tag == "br" or tag == "hr":
            self.parts.append(" ")
        if tag == "a":
            self.link = not (dict(attrs).get("href") or "#").startswith("#")
        if tag in VOID or tag in INLINE:
            return
        self.cut()
        self.heading = HEADINGS.get(tag, 0)
        if tag in LOOSE and not attrs:
            return
        words = set(re.split(r"[^a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()))
        hide = tag in ASIDE
        in_story = any(self.depth[t] for t in STORIES)
        names = {word.rstrip("s") for word in words & MARKS}
        if tag == "form" or (tag == "header" and not in_story):
            names.add(tag)
        section = tag in SECTIONS
        marked = bool(names) and not section
        if section:
            own = tag == "article" and any(names & self.names[mark] for mark in self.marks)
            nested = self.depth["article"] > 0
            self.inside.append(len(self.sections))
            self.sections.append(Section(tag, tuple(self.marks), own, nested))
        if marked:
            self.marks.append(len(self.names))
            self.names.append(names)
        self.open.append((tag, hide, section, marked))
        self.depth[tag] += 1
        self.hidden += hide

    def handle_endtag(self, tag):
        self.tags += 1
        if tag == "a":
            self.link = False
        if tag in INLINE:
            return
        self.cut()
        if self.depth[tag]:
            while self.close_last() != tag:
                pass

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) * self.link

    def without(self, aside: set[int]) -> list[Line]:
        """The lines outside the sections ``aside`` and outside marked parts, except those that wrap another section."""
        wraps = {mark for i, s in enumerate(self.sections) if i not in aside and not s.nested for mark in s.marks}
        return [line for line in self.lines if wraps.issuperset(line.marks) and aside.isdisjoint(line.sections)]

    def content(self) -> list[Line]:
        """The lines that are not menus, adverts, comments or teasers of other pages."""
        own = {i for i, s in enumerate(self.sections) if s.own}
        lines = self.without(own)
        if not lines:
            # Without an article, a form that holds whole sentences is the page itself.
            prose = [line for line in self.lines if all(self.names[m] <= set(FRAMES) for m in line.marks)]
            return prose if any(len(line.text) >= SENTENCES for line in prose) else []
        if own and 5 * length(lines) < length(everything := self.without(set())):
            # Hardly anything else is there: the article only shares a name with its wrapper.
            own, lines = set(), everything
        size, linked = [0] * len(self.sections), [0] * len(self.sections)
        for line in lines:
            for i in line.sections:
                size[i] += len(line.text)
                linked[i] += line.linked
        teasers = {i for i, s in enumerate(self.sections) if s.tag == "article" and 3 * linked[i] > size[i]}
        if teasers:
            # A page of nothing but teasers, or one long article full of links, is its own content.
            rest = self.without(own | teasers)
            if 2 * length(rest) >= length(lines):
                return rest
        return lines


def smooth(values: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Gaussian average over neighbouring lines."""
    reach = np.arange(-3, 4)
    weights = np.exp(-0.5 * (reach / width) ** 2)
    weights /= weights.sum()
    return np.convolve(np.pad(values, 3, mode="edge"), weights, mode="valid")


def main_text(html: str | None) -> str:
    """The main text of a page; empty if it has none."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.cut()
    lines = parser.content()
    if not lines:
        return ""
    density = smooth(np.array([len(line.text) / (1 + line.tags) for line in lines]))
    dense = density >= min(density.mean(), density.max())
    story = np.array([any(parser.sections[i].tag in STORIES for i in line.sections) for line in lines])
    size = np.array([len(line.text) for line in lines])
    if story.any() and size[story].sum() >= 4 * size[dense & ~story].sum():
        first = int(story.argmax())
        if not lines[first].heading and not any(line.heading == 1 for line, own in zip(lines, story) if own):
            # The headline and lead stand before the article.
            titles = [i for i in range(first) if lines[i].heading == 1]
            story[titles[-1] if titles else first:first] = True
        return " ".join(line.text for line, own in zip(lines, story) if own)
    # Plain pages have hardly any sparse lines, so that half the mean separates them from a menu too.
    region = density >= density.mean() / 2
    # Smoothing lifts the lines next to dense ones; at the ends of the text they must be dense themselves or a heading.
    own = np.array([len(line.text) / (1 + line.tags) for line in lines])
    ends = np.array([line.heading > 0 for line in lines]) | (own >= LEAST_AT_ENDS * np.median(own[region]))
    inside = np.flatnonzero(region & ends)
    return " ".join(line.text for line in lines[inside[0]:inside[-1] + 1])


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of pages (page_id, url, html); a null html gives an empty text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 4 << 20):
            texts = pa.array(map(main_text, batch.column("html").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts],
                                             names=["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html") \
        .mapInArrow(read, "page_id long, url string, text string")
