"""Extract the main text of web pages with block rules in two passes.

A page is cut into blocks of text.  The first pass decides the clear cases
by where a block stands, its share of links, its length and its share of stop
words.  Short blocks that stay open take the label of the nearest decided
neighbour in the second pass.

Names of classes also describe the layout, as in "no-sidebar" around a whole
page.  What holds the page's main text is therefore never taken for a frame.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has he in is it of on or that the this to was were which with you
au aux ce dans de des du elle en est et il la le les mais ne par pas pour que qui se sur un une
aber als auch auf das dem den der die ein eine für im ist mit nicht sich sie und von zu
al como con del el ella es lo los las más no para pero por se si su una y
""".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title textarea select button svg iframe object".split())
# Elements around the text, and names of classes, ids or roles that mark them.
FRAME = frozenset("nav header footer aside form dialog menu".split())
FRAME_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav\w*"
    r"|newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:$|[\s_-])")
# Names that mark a paragraph or a part of one as an advert or notice.
ASIDE_NAMES = re.compile(r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|notices?|promo\w*|sponsor\w*)(?:$|[\s_-])")
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")  # a page may end inside a tag
# What can stand in a head; any other element ends one that was left open.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
SURE_FRAME = frozenset("nav footer aside menu".split())
WHOLE = frozenset(("html", "body"))
CONTENT = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OUTWEIGHS = 4  # times the text outside frames, from which a frame's text is the main one
MAX_LINKS, LONG, SHORT, MANY_STOPS, FEW_STOPS = 0.5, 200, 70, 0.30, 0.15


@dataclass
class Box:
    """A frame or content element, or the page; ``plain`` counts its characters outside links and inner frames."""

    tag: str
    frame: bool
    around: int
    plain: int = 0


@dataclass
class Block:
    text: str
    linked: int
    box: int
    whole: bool  # a heading or paragraph, which may be one link
    aside: bool = False
    in_frame: bool = False
    in_content: bool = False


class _Blocks(HTMLParser):
    """Collects the blocks of a page; elements that are left open end with the element around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.boxes = [Box("", False, 0)]
        self.open: list[tuple[str, str]] = []
        self.hidden = self.box = 0
        self.whole = self.aside = self.link = False
        self.muted: tuple[str, int] | None = None  # an advert inside a block, and how deep its tag is nested
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.box, self.whole, self.aside))
            self.boxes[self.box].plain += 0 if self.aside else max(0, len(text) - self.linked)
        self.parts, self.linked, self.muted = [], 0, None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if tag in INLINE or tag in VOID:
            if tag == "a":  # one that is left open ends here; an anchor without a target is no link
                self.link = any(k == "href" for k, _ in attrs)
            if self.muted:
                self.muted = (self.muted[0], self.muted[1] + (tag == self.muted[0]))
            elif tag in INLINE and ASIDE_NAMES.search(names):
                self.muted = (tag, 1)
            return
        if tag not in IN_HEAD and any(name == "head" for name, _ in self.open):
            self.handle_endtag("head")
        self.end_block()
        self.whole, self.aside = tag == "p" or tag in HEADINGS, tag == "p" and bool(ASIDE_NAMES.search(names))
        part = "hidden" if tag in HIDDEN else "content" if tag in CONTENT else "" if tag in WHOLE else \
            "frame" if tag in FRAME or FRAME_NAMES.search(names) else ""
        if tag != "p":  # often left open
            self.open.append((tag, part))
            if part == "hidden":
                self.hidden += 1
            elif part:
                self.boxes.append(Box(tag, part == "frame", self.box))
                self.box = len(self.boxes) - 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            self.link = self.link and tag != "a"
            if self.muted and tag == self.muted[0]:
                self.muted = (tag, self.muted[1] - 1) if self.muted[1] > 1 else None
            return
        self.end_block()
        self.whole = self.aside = False
        if any(name == tag for name, _ in self.open):
            while True:
                name, part = self.open.pop()
                if part == "hidden":
                    self.hidden -= 1
                elif part:
                    self.box = self.boxes[self.box].around
                if name == tag:
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden and not self.muted:
            self.parts.append(data)
            if self.link:
                self.linked += len(data.strip())


def _place_blocks(blocks: list[Block], boxes: list[Box]) -> None:
    """Tell which blocks stand in frames and which in content.

    Elements around the largest article or main are no frames, nor is one
    beside which the page or the article has hardly any text.
    """
    for box in reversed(boxes[1:]):  # inner ones first
        if not box.frame:
            boxes[box.around].plain += box.plain

    def open_up(at: int) -> None:
        while at:
            boxes[at].frame = False
            at = boxes[at].around

    def framed_and_inside(top: int) -> tuple[list[bool], list[bool]]:
        framed, inside = [False], [top == 0]
        for i, box in enumerate(boxes[1:], 1):
            framed.append(box.frame or framed[box.around])
            inside.append(i == top or inside[box.around])
        return framed, inside

    content = [i for i, box in enumerate(boxes) if box.tag in CONTENT]
    top = max(content, key=lambda i: boxes[i].plain, default=0)
    if boxes[top].plain >= boxes[0].plain:
        open_up(top)
    elif framed_and_inside(0)[0][top]:
        top = 0  # a teaser or comment beside the text
    inside = framed_and_inside(top)[1]
    named = [i for i, box in enumerate(boxes) if box.frame and inside[i] and box.tag not in SURE_FRAME]
    largest = max(named, key=lambda i: boxes[i].plain, default=0)
    if boxes[largest].plain > OUTWEIGHS * boxes[top].plain and (not top or boxes[top].plain < LONG):
        open_up(largest)
    framed = framed_and_inside(0)[0]
    in_content = [False]
    for box in boxes[1:]:
        in_content.append(box.tag in CONTENT or in_content[box.around])
    for block in blocks:
        block.in_frame, block.in_content = framed[block.box] or block.aside, in_content[block.box]


def _first_pass(block: Block) -> bool | None:
    """Whether a block is main text; None if it is too short to tell."""
    links = block.linked / len(block.text)
    if block.in_frame:
        return False
    if links > MAX_LINKS and not (block.in_content and block.whole):
        return False
    if block.in_content:
        return True
    words = [w.strip(".,;:!?\"'()").lower() for w in block.text.split()]
    stops = sum(w in STOP_WORDS for w in words) / len(words)
    if len(block.text) < SHORT:
        return False if block.linked else None
    if stops >= MANY_STOPS or len(block.text) > LONG and stops >= FEW_STOPS:
        return True
    return None if stops >= FEW_STOPS else False


def _second_pass(labels: list[bool | None]) -> list[bool]:
    """Open labels follow the nearest decided one; between different ones at the same distance, the good one.

    If no block is surely text, all open ones are.
    """
    if True not in labels:
        return [label is None for label in labels]
    before, after = [(len(labels), False)] * len(labels), [(len(labels), False)] * len(labels)
    for order, found in ((range(len(labels)), before), (range(len(labels) - 1, -1, -1), after)):
        distance, label = len(labels), False
        for i in order:
            distance, label = (0, labels[i]) if labels[i] is not None else (distance + 1, label)
            found[i] = (distance, label)
    return [b[1] if b[0] < a[0] else a[1] if a[0] < b[0] else a[1] or b[1] for b, a in zip(before, after)]


def extract(html: str | None) -> str:
    """Main text of one page: its blocks in order, each on a line; empty if there is none."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(_CUT_TAG.sub("", html))
    parser.close()
    parser.end_block()
    _place_blocks(parser.blocks, parser.boxes)
    labels = _second_pass([_first_pass(b) for b in parser.blocks])
    return "\n".join(b.text for b, good in zip(parser.blocks, labels) if good)


def main_text(html: Column | str) -> Column:
    """Main text of pages; a null page has an empty one."""
    @F.pandas_udf("string")
    def extract_all(pages: pd.Series) -> pd.Series:
        return pd.Series([extract(page) for page in pages], dtype=object)

    return extract_all(html)
