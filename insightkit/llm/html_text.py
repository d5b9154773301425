"""Text of web pages as a reader sees it: blocks, lists and tables keep their layout, hidden parts go."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from insightkit.llm.shared import read_table


def _markup(attributes: str) -> re.Pattern:
    """Comments, declarations and tags. One that the page never closes reaches to its end, so no part is searched twice."""
    return re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({attributes})(>|\Z)", re.S)


_QUOTED = _markup(r"""(?>=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?|[^>=])*+""")
#: For the rest of a page whose quotes don't pair up.
_UNQUOTED = _markup("[^>]*+")
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_SPACE = re.compile(r"[ \t\n\r\f]+")
_INTEGER = re.compile(r"\s*([-+]?\d+)")
_CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = frozenset("head script style template title noscript iframe noembed noframes datalist object".split())
#: Parts of drawings and formulas that aren't drawn where they stand.
UNDRAWN = frozenset("defs metadata desc title style script symbol clippath mask marker pattern lineargradient radialgradient filter "
                    "annotation annotation-xml".split())
#: Elements in drawings and formulas that hold HTML again.
HTML_INSIDE = frozenset("foreignobject desc title mi mo mn ms mtext annotation-xml".split())
#: Blocks, with the empty lines around them.
BLOCKS = dict.fromkeys("address article aside body center details dd dialog dir div dl dt fieldset figcaption figure footer "
                       "form header html legend li main nav section summary tr option optgroup".split(), 0) | dict.fromkeys(
    "blockquote h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split(), 1)
#: Elements that may stand in a head; any other start tag, and text, ends it.
IN_HEAD = frozenset("html head base basefont bgsound link meta title style script noscript noframes template".split())
#: A start tag closes these open elements, but none beyond the given borders.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
#: End tags don't reach out of these elements.
SCOPES = frozenset("table td th foreignobject mi mo mn ms mtext annotation-xml".split())
#: HTML elements that end an open drawing or formula.
BREAKOUT = frozenset(BLOCKS) | frozenset("b big br code em embed head i img listing meta nobr ruby s small span strong strike sub sup tt u var "
                                         "td th thead tbody tfoot".split())
#: A column is as wide as its longest cell of at most ``COLUMN_WIDTH`` characters more than ``COLUMN_SPREAD`` times the mean.
#: Longer cells push the rest of their row to the right; padding for them could outgrow the page many times.
COLUMN_WIDTH = 40
COLUMN_SPREAD = 8
#: Columns that a cell may span, as in browsers.
MOST_SPANNED = 1000
#: Tables and lists nested deeper keep their text, but have no cells or indents of their own.
DEEPEST = 30


def _attributes(source: str) -> dict[str, str]:
    """Values by lower-case name; of repeated names, the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _visibility(source: str) -> tuple[bool, bool | None]:
    """Whether an element with these attributes is laid out at all, and whether it sets its text visible or invisible."""
    lower = source.lower()
    if "hidden" not in lower and "style" not in lower:
        return True, None
    attributes = _attributes(source)
    style: dict[str, tuple[bool, str]] = {}
    for declaration in _CSS_COMMENT.sub("", attributes.get("style", "")).lower().split(";"):
        name, _, value = declaration.partition(":")
        value, important, _ = value.partition("!")
        name = name.strip()
        if important or not style.get(name, (False,))[0]:  # the last one counts, but important ones before others
            style[name] = bool(important), value.strip()
    shown = "hidden" not in attributes and style.get("display", ("", ""))[1] != "none"
    return shown, {"visible": True, "hidden": False, "collapse": False}.get(style.get("visibility", ("", ""))[1])


def _number(attributes: dict[str, str], name: str, default: int) -> int:
    found = _INTEGER.match(attributes.get(name, "")[:20])
    return int(found[1]) if found else default


class _Lines:
    """Text under construction: words flow into the last line until a block begins or ends."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap = -1  # line ends owed before the next text; below zero: nothing stands yet
        self.space = False
        self.marked = False  # whether the line holds a list marker only, beside which the item's first block begins

    def text(self, value: str, kept: bool = False) -> None:
        if not kept:
            value = _SPACE.sub(" ", value)
            if self.gap or not self.parts or self.marked:
                value = value.lstrip(" ")
            elif value[:1] == " ":
                self.space, value = True, value[1:]
            if not value:
                return
        if self.gap > 0:
            self.parts.append("\n" * self.gap)
        elif self.space and self.gap == 0:
            self.parts.append(" ")
        self.marked = False
        self.gap, self.space = 0, not kept and value[-1:] == " "
        self.parts.append(value[:-1] if self.space else value)

    def marker(self, value: str) -> None:
        self.text(value, kept=True)
        self.marked = True

    def block(self, empty_lines: int) -> None:
        if self.marked:
            return
        self.space = False
        if self.gap >= 0:
            self.gap = max(self.gap, 1 + empty_lines)

    def line_end(self) -> None:
        self.space = False
        if self.gap >= 0:
            self.gap += 1

    def value(self) -> str:
        return "".join(self.parts)


class _Table:
    """Cells by row and column, with room left for those that span several."""

    def __init__(self) -> None:
        self.rows: list[list[list]] = []  # each cell: first column, number of columns, text
        self.taken: dict[int, int] = {}  # last row that a cell from above fills, by column
        self.next = 0

    def row(self) -> None:
        self.rows.append([])
        self.next = 0

    def cell(self, attributes: dict[str, str]) -> None:
        row = len(self.rows) - 1
        while self.taken.get(self.next, -1) >= row:
            self.next += 1
        columns = min(max(_number(attributes, "colspan", 1), 1), MOST_SPANNED)
        below = _number(attributes, "rowspan", 1) - 1
        if below > 0:
            self.taken.update((c, row + below) for c in range(self.next, min(self.next + columns, MOST_SPANNED)))
        self.rows[-1].append([self.next, columns, ""])
        self.next += columns

    def value(self) -> str:
        lengths: dict[int, list[int]] = {}
        for row in self.rows:
            for column, columns, text in row:
                lengths.setdefault(column, []).extend([len(text)] if columns == 1 else [])
        starts, at = {}, 0
        for column in sorted(lengths):
            starts[column] = at
            limit = COLUMN_WIDTH + COLUMN_SPREAD * sum(lengths[column]) / max(1, len(lengths[column]))
            at += max((n for n in lengths[column] if n <= limit), default=0) + 2
        lines = []
        for row in self.rows:
            parts, end = [], 0
            for column, _, text in row:
                space = max(starts[column] - end, 2 if parts else 0)
                parts += [" " * space, text]
                end += space + len(text)
            if any(text for _, _, text in row):
                lines.append("".join(parts).rstrip())
        return "\n".join(lines)


class _Page:
    """Builds the element tree's open path, with the tags that HTML implies, and renders each element as it closes."""

    def __init__(self) -> None:
        self.open: list[str] = []
        self.depths: dict[str, list[int]] = {}  # of the open elements, by tag
        self.hidden = 0  # depth at which a part that isn't laid out began, or 0
        self.visible = [(0, True)]  # depths at which text became visible or invisible
        self.out = [_Lines()]
        self.tables: list[_Table] = []
        self.lists: list[int | None] = []
        self.foreign: list[tuple[int, str]] = []  # depths at which drawings, their labels, formulas or HTML in them began

    def in_foreign(self) -> bool:
        """Whether the next element belongs to a drawing or formula rather than to HTML."""
        return bool(self.foreign) and self.foreign[-1][1] != "html"

    def _open(self, tag: str) -> None:
        self.open.append(tag)
        self.depths.setdefault(tag, []).append(len(self.open))

    def _deepest(self, tags: Iterable[str]) -> int:
        """Depth of the innermost open element of these, or 0."""
        return max([self.depths[t][-1] for t in tags if self.depths.get(t)], default=0)

    def _hide(self, tag: str, attributes: str, never: frozenset[str]) -> bool:
        """Notes what the newly opened element shows; returns whether it is laid out."""
        shown, visible = _visibility(attributes)
        if tag in never or not shown:
            self.hidden = len(self.open)
        elif visible is not None:
            self.visible.append((len(self.open), visible))
        return not self.hidden

    def _start_foreign(self, tag: str, attributes: str) -> None:
        last = None
        for last in _ATTRIBUTE.finditer(attributes):
            pass
        if attributes.endswith("/") and not (last and last.end() == len(attributes)):  # else the slash ends a value
            return
        self._open(tag)
        if tag in HTML_INSIDE:
            self.foreign.append((len(self.open), "html"))
        elif tag in ("svg", "math", "text"):
            self.foreign.append((len(self.open), tag))
        if not self.hidden and self._hide(tag, attributes, UNDRAWN) and tag == "text":
            self.out[-1].text(" ")

    def start(self, tag: str, attributes: str) -> None:
        if self.open and self.open[-1] == "head" and tag not in IN_HEAD:
            self._close()
        while tag in BREAKOUT and self.in_foreign():
            self._close()
        if tag in ("svg", "math") or self.in_foreign():
            self._start_foreign(tag, attributes)
            return
        if tag == "table" and len(self.tables) >= DEEPEST:
            tag = "div"
        if tag in IMPLIED_ENDS:
            self._imply_end(*IMPLIED_ENDS[tag])
        if tag in BLOCKS and tag not in ("tr", "option", "html", "body"):
            self._imply_end({"p"}, SCOPES)
        if tag in ("td", "th") and (not self.open or self.open[-1] != "tr") and self.tables:
            self.start("tr", "")
        if tag == "br" and not self.hidden and self.visible[-1][1]:
            self.out[-1].line_end()
        if tag in VOID:
            if tag == "hr" and not self.hidden:
                self.out[-1].block(1)
            return
        self._open(tag)
        if self.hidden or not self._hide(tag, attributes, UNSEEN):
            return
        if tag in ("ul", "ol", "menu"):
            self.out[-1].marked = False
        if tag in BLOCKS:
            nested = tag in ("ul", "ol", "menu") and self.lists
            self.out[-1].block(0 if nested else BLOCKS[tag])
        if tag in ("ul", "menu"):
            self.lists.append(None)
        elif tag == "ol":
            self.lists.append(_number(_attributes(attributes), "start", 1))
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            if number is not None:
                number = _number(_attributes(attributes), "value", number)
                self.lists[-1] = number + 1
            if self.visible[-1][1]:
                indent = "  " * min(len(self.lists) - 1, DEEPEST)
                self.out[-1].marker(indent + ("- " if number is None else f"{number}. "))
        elif tag == "table":
            self.tables.append(_Table())
        elif tag == "tr" and self.tables:
            self.tables[-1].row()
        elif tag in ("td", "th") and self.tables:
            self.tables[-1].cell(_attributes(attributes))
            self.out.append(_Lines())

    def end(self, tag: str) -> None:
        if tag == "p" and not self.depths.get("p"):
            self.start("p", "")
        inner = tag not in ("table", "tr", "tbody", "thead", "tfoot", "body", "html", "svg", "math")
        self._close_from(self._deepest([tag]), SCOPES if inner else ())

    def text(self, value: str) -> None:
        if self.open and self.open[-1] == "head" and value.strip(" \t\n\r\f"):
            self._close()
        if self.in_foreign() and (self.foreign[-1][1] == "svg" or not value.strip()):
            return  # drawings show text in labels only, and formulas no space between their parts
        if not self.hidden and value and self.visible[-1][1]:
            kept = bool(self.depths.get("pre") or self.depths.get("textarea"))
            self.out[-1].text(unescape(value) if "&" in value else value, kept)

    def finish(self) -> str:
        while self.open:
            self._close()
        return self.out[0].value()

    def _imply_end(self, tags: Iterable[str], borders: Iterable[str]) -> None:
        self._close_from(self._deepest(tags), borders)

    def _close_from(self, depth: int, borders: Iterable[str]) -> None:
        """Closes the element at this depth and all within it, unless a border lies between; depth 0 is none."""
        if depth and self._deepest(borders) <= depth:
            while len(self.open) >= depth:
                self._close()

    def _close(self) -> None:
        depth, tag = len(self.open), self.open.pop()
        self.depths[tag].pop()
        if self.foreign and self.foreign[-1][0] == depth:
            if self.foreign.pop()[1] == "text" and not self.hidden:
                self.out[-1].text(" ")
        if self.hidden:
            if self.hidden == depth:
                self.hidden = 0
            return
        if self.visible[-1][0] == depth:
            self.visible.pop()
        if tag in ("td", "th") and self.tables:
            cell = " ".join(self.out.pop().value().split())
            self.tables[-1].rows[-1][-1][2] = cell
        elif tag == "table":
            if text := self.tables.pop().value():
                self.out[-1].text(text, kept=True)
        elif tag in ("ul", "ol", "menu"):
            self.lists.pop()
        elif tag == "li":
            self.out[-1].marked = False
        if tag in BLOCKS:
            self.out[-1].block(0 if tag in ("ul", "ol", "menu") and self.lists else BLOCKS[tag])


def render(html: str | None) -> str:
    """Visible text of a page; a null or empty page has none. Broken markup is read as browsers read it, in the main."""
    page, at, html, markup = _Page(), 0, html or "", _QUOTED
    while tag := markup.search(html, at):
        if tag[2] and not tag[4]:
            if markup is _UNQUOTED:  # no tag ends from here on, so the rest is text
                break
            markup = _UNQUOTED
            continue
        page.text(html[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            page.end(name)
            continue
        raw = name in RAW and not page.in_foreign()
        page.start(name, tag[3])
        if raw:
            close = re.compile(rf"</{name}(?=[\s/>])[^>]*+(?:>|\Z)", re.I).search(html, at)
            page.text(html[at : close.start() if close else len(html)])
            page.end(name)
            at = close.end() if close else len(html)
    page.text(html[at:])
    return page.finish()


def visible_text(html: Column) -> Column:
    @F.pandas_udf("string")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(render)

    return rendered(html)


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """One row per page row: its id and its visible ``text``.

    Null and empty pages have an empty text. Repeated rows and rows without an id are rendered like any other.
    """
    return pages.select(F.col(id_column), visible_text(F.col(html_column)).alias("text"))


def run_extract_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_text(read_table(spark, data_dir, "pages"))
