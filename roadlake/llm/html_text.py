"""Visible text of web pages, laid out much as a browser shows it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm.common import table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp template".split())
UNSEEN = frozenset("head script style noscript iframe template title object audio video canvas datalist".split())
# What drawings (svg) and formulas (math) hold without showing it.
UNDRAWN = frozenset("annotation annotation-xml defs desc metadata symbol clippath mask marker pattern".split())
# Lines that a block keeps free before and after itself: 1 starts a new line, 2 leaves an empty line.
SPACING = dict.fromkeys("div section article header footer nav main aside form fieldset address figure figcaption li dt dd tr "
                        "option legend details summary body html".split(), 1) | dict.fromkeys(
    "p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote hr".split(), 2)
# Opening the first closes an open element of the second kind, unless one of the third lies between.
BLOCKS = frozenset(SPACING) - {"li", "dt", "dd", "tr", "option", "body", "html"}
IMPLIED_ENDS = {
    **dict.fromkeys(BLOCKS, (frozenset({"p"}), frozenset({"td", "th", "button", "table"}))),
    "li": (frozenset({"li"}), frozenset({"ul", "ol"})),
    **dict.fromkeys(("dt", "dd"), (frozenset({"dt", "dd"}), frozenset({"dl"}))),
    **dict.fromkeys(("td", "th"), (frozenset({"td", "th"}), frozenset({"table", "tr"}))),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (frozenset({"thead", "tbody", "tfoot", "tr"}), frozenset({"table"}))),
    "option": (frozenset({"option"}), frozenset({"select"})),
}
# What a head may hold. Anything else, text included, ends it and begins the body.
IN_HEAD = frozenset("title meta link base style script noscript template".split())
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
HIDING_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
# Cells wider than this are not padded and do not widen their column.
WIDEST_CELL = 40


def draws(tag: str, around: bool) -> bool:
    """Whether an element's content is a drawing or formula; `around` says so of the element that it lies in."""
    return tag in ("svg", "math") or around and tag != "foreignobject"


def elements(html: str) -> Iterator[tuple[str, str, str]]:
    """The document tree in order: ("open", tag, attributes), ("text", tag around it, text) and ("close", tag, "").
    Every open element is closed, also where the page leaves out end tags or nests them wrongly."""
    stack: list[str] = []
    still_open: Counter[str] = Counter()  # spares a look through the stack for what is not there
    drawn = [False]  # for the page and each open element
    at, end = 0, html.rfind(">") + 1

    def close_to(depth: int) -> Iterator[tuple[str, str, str]]:
        while len(stack) > depth:
            drawn.pop()
            still_open[stack[-1]] -= 1
            yield "close", stack.pop(), ""

    while at < end and (found := MARKUP.search(html, at, end)):
        if found.start() > at:
            if stack and stack[-1] == "head" and html[at:found.start()].strip():
                yield from close_to(len(stack) - 1)
            yield "text", stack[-1] if stack else "", html[at:found.start()]
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            limits = {"table"} if tag in ("td", "th", "tr", "li", "p") else ()
            for depth in range(len(stack) - 1, -1, -1) if still_open[tag] else ():
                if stack[depth] == tag:
                    yield from close_to(depth)
                    break
                if stack[depth] in limits:
                    break
            continue
        if stack and stack[-1] == "head" and tag not in IN_HEAD:
            yield from close_to(len(stack) - 1)
        ends, limits = IMPLIED_ENDS.get(tag, ((), ()))
        for depth in range(len(stack) - 1, -1, -1) if any(still_open[end] for end in ends) else ():
            if stack[depth] in limits:
                break
            if stack[depth] in ends:
                yield from close_to(depth)
                break
        yield "open", tag, attributes
        if tag in VOID or attributes.endswith("/") and draws(tag, drawn[-1]):
            yield "close", tag, ""
        elif tag in RAW:
            stop = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            yield "text", tag, html[at:stop.start() if stop else len(html)]
            yield "close", tag, ""
            at = stop.end() if stop else len(html)
        else:
            stack.append(tag)
            still_open[tag] += 1
            drawn.append(draws(tag, drawn[-1]))
    if at < len(html):
        if stack and stack[-1] == "head" and html[at:].strip():
            yield from close_to(len(stack) - 1)
        yield "text", stack[-1] if stack else "", html[at:]
    yield from close_to(0)


def hides(attributes: str) -> bool:
    """Whether an element's attributes hide it: one named hidden, or its style."""
    if "hidden" not in (lower := attributes.lower()) and "style" not in lower:
        return False
    values: dict[str, str] = {}
    for name, *quoted in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(quoted))
    return "hidden" in values or bool(HIDING_STYLE.search(unescape(values.get("style", ""))))


class Flow:
    """Text in lines: white space collapses, and blocks ask for new or empty lines between them."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.lines, self.space, self.mark = 0, False, ""

    def add(self, text: str, kept: bool = False) -> None:
        shown = text if kept else SPACE.sub(" ", text)
        core = shown if kept else shown.strip(" ")
        if core:
            lead = "\n" * self.lines if self.parts else ""
            if not lead and self.parts and (self.space or shown[0] == " ") and not kept:
                lead = " "
            self.parts += [lead, self.mark, core]
            self.lines, self.mark = 0, ""
            self.space = not kept and shown[-1] == " "
        elif shown:
            self.space = True

    def apart(self, lines: int) -> None:
        self.lines, self.space = max(self.lines, lines), False


def aligned(rows: list[list[str]]) -> str:
    """Table rows with their cells in columns, two spaces apart."""
    widths = [max((len(r[i]) for r in rows if i < len(r) and len(r[i]) <= WIDEST_CELL), default=0)
              for i in range(max(map(len, rows), default=0))]
    return "\n".join("  ".join(cell.ljust(w) for cell, w in zip(row, widths)).rstrip() for row in rows if any(row))


def visible_text(html: str | None) -> str:
    """All text of a page that its markup does not hide, in page order. Blocks start on new lines, paragraphs and
    headings stand apart, list items carry a dash or number, and table cells are lined up in columns."""
    flow, unseen, hidden, drawn, kept = Flow(), 0, [], [False], 0
    lists: list[int | None] = []
    tables: list[tuple[Flow, list[list[str]]]] = []  # flow around the table, its rows
    cells: list[Flow] = []  # flow around the cell's content
    for event, tag, value in elements(html or ""):
        if event == "text":
            if not unseen:
                flow.add(unescape(value), kept > 0)
            continue
        opening = event == "open"
        if tag == "pre":  # white space counts in all that it holds
            kept += 1 if opening else -1
        if tag not in VOID:  # hidden elements hide all that they hold
            if opening:
                hidden.append(tag in UNSEEN or drawn[-1] and tag in UNDRAWN or hides(value))
                unseen += hidden[-1]
                drawn.append(draws(tag, drawn[-1]))
            else:
                drawn.pop()
                if hidden.pop():
                    unseen -= 1
                    continue
        if unseen:
            continue
        if tag == "text" and drawn[-1]:  # a label of a drawing
            flow.apart(1)
        elif tag == "br":
            flow.apart(min(flow.lines + opening, 2))
        elif tag in ("td", "th") and tables:
            if opening:
                cells.append(flow)
                flow = Flow()
            else:
                content, flow = SPACE.sub(" ", "".join(flow.parts)), cells.pop()
                rows = tables[-1][1]
                rows[-1:] = [[*rows[-1], content]] if rows else [[content]]
        elif tag == "tr" and tables:
            if opening:
                tables[-1][1].append([])
        elif tag == "table":
            if opening:
                tables.append((flow, []))
                flow = Flow()
            else:
                loose, (around, rows) = "".join(flow.parts), tables.pop()
                flow = around
                for block in (loose, aligned(rows)):
                    flow.apart(2)
                    flow.add(block, True)
                flow.apart(2)
        else:
            if tag in SPACING:
                flow.apart(1 if lists and tag in ("ul", "ol") else SPACING[tag])
            if tag in ("ul", "ol"):
                lists.append(0 if tag == "ol" else None) if opening else lists.pop()
            elif tag == "li" and opening:
                if lists and lists[-1] is not None:
                    lists[-1] += 1
                flow.mark = "  " * (len(lists) - 1) + (f"{lists[-1]}. " if lists and lists[-1] else "- ")
    return "".join(flow.parts)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """`pages` with the column `text`, the page's visible text (see `visible_text`), replacing a column of that name.
    NULL and empty pages give an empty text."""
    @F.pandas_udf("string")
    def shown(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in batches:
            yield part.map(visible_text, na_action=None).astype(object)

    return pages.withColumn("text", shown(F.col(html)))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's visible text."""
    return extract_text(table(spark, tables, "pages")).select("page_id", "url", "text")
