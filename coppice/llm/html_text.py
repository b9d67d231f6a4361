"""Extract the visible text from HTML pages, preserving the rendered layout.

No boilerplate removal is applied: menus and footers are kept, and only content a browser would hide is dropped.
Paragraphs are separated by a blank line, list items get markers and indentation, and table cells are aligned.

The layout is independent of nesting depth, and output size is linear in input size. To guarantee this, wide
cells and very wide rows are wrapped, indentation is capped at the maximum cell width, and a row containing a
nested table is treated as page layout and has its cells stacked vertically.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import chain, count, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from coppice.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    build_tree,
    decode_references,
    tag_set,
)
from coppice.llm.text import map_texts

# Default styles from the HTML standard: hidden content, blocks with margins, and preserved whitespace.
HIDDEN_TAGS = tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title video"
)
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")

INDENT = "  "
CELL_SEPARATOR = " | "
MAX_CELL_WIDTH = 60
MAX_TABLE_COLUMNS = 64

_STYLE_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")

# A trampolined generator: it processes one element and yields generators for its children instead of recursing.
_Steps = Iterator["_Steps"]
_Row = list[tuple[Element, list[str]]]


class _RenderContext(NamedTuple):
    """State inherited from the parent element: visibility, whitespace handling and list markers."""

    visible: bool = True
    preformatted: bool = False
    markers: Iterator[str] | None = None


class _TextBuffer:
    """Accumulates output lines. Spaces, line breaks and markers are deferred until visible text follows."""

    def __init__(self):
        self.lines: list[list[str]] = []
        self.indent = ""
        self.marker = ""
        self.breaks = 0
        self.space = False

    def separate(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def put(self, text: str) -> None:
        if self.breaks or not self.lines:
            self.lines += [[] for _ in range(self.breaks - 1 if self.lines else 0)]
            self.lines.append([self.marker.ljust(len(self.indent))])
        elif self.space:
            self.lines[-1].append(" ")
        self.lines[-1].append(text)
        self.marker, self.breaks, self.space = "", 0, False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for line_index, line in enumerate(text.split("\n")):
                self.breaks += line_index > 0
                if line:
                    self.put(line)
            return
        if "  " in text or "\n" in text or "\t" in text or "\f" in text:
            text = _WHITESPACE_PATTERN.sub(" ", text)
        self.space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self.put(stripped)
            self.space = text.endswith(" ")

    def finished(self) -> list[str]:
        lines = ("".join(line).replace("\N{SOFT HYPHEN}", "") for line in self.lines)
        return [line.replace("\N{NO-BREAK SPACE}", " ").rstrip(" ") for line in lines]


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    digits = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(name, ""))
    return int(digits[1]) if digits else default


def _parse_style(element: Element) -> dict[str, str]:
    return (
        dict(_STYLE_PATTERN.findall(element.attributes["style"].lower()))
        if "style" in element.attributes
        else {}
    )


def _is_displayed(element: Element) -> bool:
    is_closed_dialog = element.tag == "dialog" and "open" not in element.attributes
    is_hidden = (
        "hidden" in element.attributes or _parse_style(element).get("display") == "none"
    )
    return not (element.tag in HIDDEN_TAGS or is_closed_dialog or is_hidden)


def _get_displayed_children(element: Element) -> list[Element | str]:
    children = [
        child
        for child in element.children
        if isinstance(child, str) or _is_displayed(child)
    ]
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in children
            if not isinstance(child, str) and child.tag == "summary"
        ][:1]
    if element.tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
        children[0] = children[0].removeprefix("\n")
    if element.tag == "input" and element.attributes.get("type", "text").lower() in (
        "text",
        "submit",
        "button",
    ):
        return [f" {decode_references(element.attributes.get('value', ''))} "]
    return children


def _inherit_context(element: Element, parent: _RenderContext) -> _RenderContext:
    style = _parse_style(element)
    markers = parent.markers
    if element.tag in LIST_TAGS:
        markers = (
            (f"{n}. " for n in count(_get_int_attribute(element, "start", 1)))
            if element.tag == "ol"
            else repeat("- ")
        )
    visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), parent.visible
    )
    white_space = style.get(
        "white-space",
        "pre" if parent.preformatted or element.tag in PREFORMATTED_TAGS else "normal",
    )
    return _RenderContext(visible, white_space.startswith("pre"), markers)


def _count_line_breaks(element: Element, parent: _RenderContext) -> int:
    """Count the line breaks on each side of an element: 0 for inline, 1 for a block, 2 for a block with margins."""
    display = _parse_style(element).get("display", "")
    if display.startswith("inline"):
        return 0
    if element.tag in PARAGRAPH_TAGS and not (
        element.tag in LIST_TAGS and parent.markers
    ):
        return 2
    is_block = (
        element.tag in BLOCK_TAGS
        or element.tag in TABLE_PART_TAGS
        or element.tag == "option"
    )
    return int(is_block or display in ("block", "flex", "grid", "list-item", "table"))


def _render(element: Element, parent: _RenderContext, buffer: _TextBuffer) -> _Steps:
    context = _inherit_context(element, parent)
    breaks = _count_line_breaks(element, parent)
    indent = buffer.indent
    buffer.separate(breaks)
    buffer.breaks += element.tag == "br"
    if element.tag == "li" and breaks:
        buffer.marker = buffer.marker.ljust(len(indent)) + next(
            context.markers or repeat("- ")
        )
        buffer.indent = " " * min(len(buffer.marker), MAX_CELL_WIDTH)
    elif element.tag in ("blockquote", "dd"):
        buffer.indent = (indent + INDENT)[:MAX_CELL_WIDTH]
    if element.tag == "table":
        yield _collect_table_rows(
            element, context._replace(markers=None), buffer, rows := []
        )
        _write_table_rows(rows, buffer)
    else:
        for node in _get_displayed_children(element):
            if not isinstance(node, str):
                yield _render(node, context, buffer)
            elif context.visible:
                buffer.write(node, context.preformatted)
    buffer.indent, buffer.marker = indent, buffer.marker[: len(indent)]
    buffer.separate(breaks)


def _width(text: str) -> int:
    """Return the display width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )


def _wrap_line(line: str) -> Iterator[str]:
    """Wrap a line to at most ``MAX_CELL_WIDTH`` columns, breaking at spaces where possible."""
    start, width, word_start = 0, 0, 0
    for index, char in enumerate(line) if _width(line) > MAX_CELL_WIDTH else ():
        width += _width(char)
        if char == " ":
            word_start = index + 1
        elif width > MAX_CELL_WIDTH:
            end = word_start if word_start > start else index
            yield line[start:end].rstrip(" ")
            start, width = end, _width(line[end : index + 1])
    yield line[start:]


def _collect_table_rows(
    element: Element, context: _RenderContext, buffer: _TextBuffer, rows: list[_Row]
) -> _Steps:
    """Append each row's rendered cells to ``rows``. Write captions and other non-cell content to ``buffer``."""
    cells = []
    for node in _get_displayed_children(element):
        if isinstance(node, str):
            buffer.write(node if context.visible else "", context.preformatted)
        elif node.holds_table:
            _write_table_rows(rows, buffer)
            rows.clear()
            yield _render(node, context, buffer)
        elif node.tag == "tr" or node.tag in ROW_GROUP_TAGS:
            yield _collect_table_rows(
                node, _inherit_context(node, context), buffer, rows
            )
        elif node.tag in CELL_TAGS:
            yield _render(node, context, cell := _TextBuffer())
            cells.append((node, cell.finished()))
        else:
            yield _render(node, context, buffer)
    if element.tag == "tr":
        # The last cell cannot misalign other cells, so it is not wrapped.
        rows.append(
            [(cell, [*chain(*map(_wrap_line, lines))]) for cell, lines in cells[:-1]]
            + cells[-1:]
        )


def _build_table_grid(rows: list[_Row]) -> list[list[tuple[range, list[str]]]]:
    """Assign each cell a column range, inserting empty cells where an earlier ``rowspan`` covers a column.

    Rows wrap after ``MAX_TABLE_COLUMNS`` columns so that padding cannot grow quadratically with page length.
    """
    grid, rowspan_ends = [], [0] * MAX_TABLE_COLUMNS
    for row_index, cells in enumerate(rows):
        grid.append([])
        column = 0
        for cell, lines in cells:
            while column < MAX_TABLE_COLUMNS and rowspan_ends[column] > row_index:
                grid[-1].append((range(column, column + 1), []))
                column += 1
            start = column % MAX_TABLE_COLUMNS
            columns = range(
                start,
                min(
                    start + max(_get_int_attribute(cell, "colspan", 1), 1),
                    MAX_TABLE_COLUMNS,
                ),
            )
            if column < MAX_TABLE_COLUMNS:
                rowspan_ends[start : columns.stop] = [
                    row_index + _get_int_attribute(cell, "rowspan", 1)
                ] * len(columns)
            elif not start:
                grid.append([])
            grid[-1].append((columns, lines))
            column += len(columns)
    return grid


def _write_table_rows(rows: list[_Row], buffer: _TextBuffer) -> None:
    """Write table rows to ``buffer``, padding each cell to its column width."""
    grid = _build_table_grid(rows)
    widths = [0] * MAX_TABLE_COLUMNS

    def get_span_width(columns: range) -> int:
        return sum(widths[column] for column in columns) + len(CELL_SEPARATOR) * (
            len(columns) - 1
        )

    for columns, lines in sorted(
        (cell for row in grid for cell in row), key=lambda cell: len(cell[0])
    ):
        required_width = min(max(map(_width, lines), default=0), MAX_CELL_WIDTH)
        widths[columns[-1]] += max(required_width - get_span_width(columns), 0)
    for row in grid:
        for i in range(max((len(lines) for _, lines in row), default=0)):
            while len(row[-1][1]) <= i:
                row.pop()
            texts = [
                (get_span_width(columns), lines[i] if i < len(lines) else "")
                for columns, lines in row
            ]
            buffer.separate(1)
            buffer.put(
                CELL_SEPARATOR.join(
                    text + " " * (width - _width(text)) for width, text in texts
                )
            )


def visible_text(html: str) -> str:
    """Render one HTML page as plain text. Inline styles are applied; style sheets and scripts are ignored."""
    stack = [_render(build_tree(html), _RenderContext(), buffer := _TextBuffer())]
    while stack:
        if child_steps := next(stack[-1], None):
            stack.append(child_steps)
        else:
            stack.pop()
    return "\n".join(buffer.finished()).strip("\n")


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with its visible ``text``, without shuffling or dropping rows.

    Null pages, empty pages and pages with no visible content produce an empty string. Malformed markup is
    repaired, and pages are never truncated, regardless of length or nesting depth. Duplicate rows and other
    columns are preserved, except that an existing ``text`` column is overwritten.
    """

    def render_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(map(visible_text, htmls.to_pylist()), pa.string())

    return pages_df.withColumn("text", map_texts(render_batch, "string", "html")).drop(
        "html"
    )
