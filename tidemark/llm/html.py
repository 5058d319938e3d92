"""The visible text of HTML pages, laid out as a browser would space it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.tables import table

TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
HIDDEN_MARK = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.I)
QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
FIRST_NUMBER = re.compile(r"(?:^|\s)(?:start|value)\s*=\s*[\"']?\s*(-?\d{1,9})", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = set("script style textarea title noscript iframe xmp".split())
UNSEEN = set(
    "head script style template noscript iframe title datalist object "
    "desc defs metadata symbol annotation annotation-xml".split())
#: Drawings and formulas: their elements may close themselves.
FOREIGN = {"svg", "math"}
TABLE_PARTS = set("table thead tbody tfoot tr".split())
CELLS = {"td", "th", "caption"}
#: Blocks with an empty line around them, and blocks on lines of their own.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | set(
    "html body div article section header footer nav aside main li dt dd tr caption form fieldset address "
    "figcaption details summary thead tbody tfoot option text foreignobject".split())
#: What the end tags of parts of tables, of other blocks and of inline elements do not reach beyond.
STOPS_TABLE, STOPS_BLOCK, STOPS_INLINE = {"table"}, CELLS | {"table"}, CELLS | BLOCKS
#: A start tag ends the open elements named here, up to the nearest of the second group.
ENDS = {
    **dict.fromkeys(BLOCKS - {"tr", "thead", "tbody", "tfoot", "option", "text", "foreignobject"}, ({"p"}, {"td", "th", "table", "button"})),
    "li": ({"p", "li"}, {"ul", "ol"}),
    "dt": ({"p", "dt", "dd"}, {"dl"}), "dd": ({"p", "dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "tr": ({"td", "th", "tr", "caption"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"td", "th", "tr", "caption", "thead", "tbody", "tfoot"}, {"table"})),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}


@dataclass(slots=True)
class Element:
    tag: str
    hidden: bool = False
    #: White space and line breaks stay as they are.
    kept: bool = False
    foreign: bool = False
    #: Inline text, or finished blocks as lists of lines.
    parts: list = field(default_factory=list)
    rows: list[list[str]] = field(default_factory=list)
    items: int = 0


def _lines(parts: list, kept: bool = False) -> list[str]:
    """Inline text folded to single spaces unless it is ``kept``, blocks on lines of their
    own, an empty line where a spaced block asks for one."""
    lines, inline = [], []

    def end_inline() -> None:
        text = "".join(inline).split("\n")
        if kept:
            text = [line.rstrip() for line in text]
            text = [line or " " for line in text[not text[0]:len(text) - (not text[-1])]]
        else:
            text = [" ".join(line.split()) for line in text]
        lines.extend(text if any(map(str.strip, text)) else [])
        inline.clear()

    for part in parts:
        if isinstance(part, str):
            inline.append(part)
            continue
        end_inline()
        for line in part:
            if line or (lines and lines[-1]):
                lines.append(line)
    end_inline()
    return lines


def _table(rows: list[list[str]]) -> list[str]:
    """One line for each row, its cells aligned in columns."""
    width = [0] * max(map(len, rows), default=0)
    for row in rows:
        width[:len(row)] = map(max, width, map(len, row))
    lines = ["  ".join(cell.ljust(n) for cell, n in zip(row, width)).rstrip() for row in rows]
    return [line for line in lines if line]


def _close(element: Element, parent: Element) -> None:
    """Lay out a finished element and hand it to the one around it."""
    tag = element.tag
    if element.hidden:
        return
    if tag in ("td", "th"):
        parent.rows.append([" ".join(filter(None, _lines(element.parts, element.kept) + _table(element.rows)))])
    elif tag == "tr" and parent.tag in ("table", "thead", "tbody", "tfoot"):
        parent.rows.append([cell for row in element.rows for cell in row])
        parent.parts.extend(element.parts)
    elif tag in ("thead", "tbody", "tfoot") and parent.tag == "table":
        parent.rows.extend(element.rows)
        parent.parts.extend(element.parts)
    elif tag in BLOCKS:
        lines = _lines(element.parts, element.kept)
        if tag == "li":
            parent.items += 1
            mark = f"{parent.items}. " if parent.tag == "ol" else "- "
            lines = [line for line in lines if line] or [""]
            lines = [mark + lines[0], *(" " * len(mark) + line for line in lines[1:])]
        lines += _table(element.rows)
        parent.parts.append(["", *lines, ""] if tag in SPACED else lines)
    else:
        parent.parts.extend(element.parts)
        parent.rows.extend(element.rows)


def visible_text(html: str | None) -> str | None:
    """All text of a page that a reader sees; null for a null page."""
    if html is None:
        return None
    stack, at, opened = [Element("")], 0, Counter()

    def begin(tag: str, marks: str = "") -> None:
        around = stack[-1]
        hidden = around.hidden or tag in UNSEEN or bool(
            marks and (HIDDEN_STYLE.search(marks) or HIDDEN_MARK.search(QUOTED.sub("", marks))))
        stack.append(Element(tag, hidden, around.kept or tag == "pre", around.foreign or tag in FOREIGN))
        opened[tag] += 1
        number = FIRST_NUMBER.search(marks) if tag in ("ol", "li") else None
        if number:
            (stack[-1] if tag == "ol" else around).items = int(number[1]) - 1

    def end(count: int) -> None:
        for _ in range(count):
            element = stack.pop()
            opened[element.tag] -= 1
            _close(element, stack[-1])

    def depth_of(tag: str) -> int:
        """How many elements an end tag closes.

        One inside a cell leaves the table around it open, and that of an inline
        element leaves the blocks open which began after it.
        """
        if opened[tag]:
            limits = STOPS_TABLE if tag in TABLE_PARTS or tag in CELLS else STOPS_BLOCK if tag in BLOCKS else STOPS_INLINE
            for i, element in enumerate(reversed(stack[1:]), 1):
                if element.tag == tag:
                    return i
                if element.tag in limits:
                    break
        return 0

    def add(text: str) -> None:
        if text and not stack[-1].hidden:
            text = unescape(text)
            stack[-1].parts.append(text.replace("\r\n", "\n") if stack[-1].kept else re.sub(r"\s+", " ", text))

    while match := TAG.search(html, at):
        add(html[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag, marks = match[2].lower(), match[3]
        if match[1]:
            end(depth_of(tag))
            continue
        if tag == "form" and stack[-1].tag in TABLE_PARTS or stack[-1].foreign and marks.endswith("/"):
            continue  # such elements hold nothing
        closes, within = ENDS.get(tag, ((), ()))
        depth = 0
        for i, element in enumerate(reversed(stack[1:]), 1) if any(opened[other] for other in closes) else ():
            if element.tag in within:
                break
            if element.tag in closes:
                depth = i
        end(depth)
        if tag in VOID:
            if not stack[-1].hidden and tag in ("br", "hr"):
                stack[-1].parts.append("\n" if tag == "br" else [""])
            continue
        if tag in ("td", "th") and stack[-1].tag in TABLE_PARTS - {"tr"}:
            begin("tr")
        begin(tag, marks)
        if tag in RAW:
            stop = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            add(html[at:stop.start() if stop else len(html)])
            at = stop.end() if stop else len(html)
            end(1)
    add(html[at:])
    end(len(stack) - 1)
    return "\n".join([*_lines(stack[0].parts), *_table(stack[0].rows)]).strip("\n")


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 200):
            part = batch[start:start + 200]
            texts = pa.array(map(visible_text, part.column(1).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), texts], ["page_id", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, text)`` for every row of ``pages (page_id, html)``.

    Missing end tags are supplied; scripts, styles and hidden elements are left out.
    Blocks stand on lines of their own, paragraphs, headings, lists and tables between
    empty lines; list items keep their marks, table cells are aligned in columns and
    preformatted text keeps its spaces and line breaks.  Text between the cells of a table
    stands before it.
    An empty page gives an empty text, a null page a null one.
    """
    rows = pages.selectExpr("CAST(page_id AS bigint) AS page_id", "CAST(html AS string) AS html")
    return rows.mapInArrow(_render, "page_id bigint, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(table(spark, folder, "pages"))
