"""Parse an HTML page into an element tree, inferring optional tags that were omitted.

The parser accepts any input and runs in linear time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set("iframe noembed noframes noscript script style xmp")
ESCAPABLE_TEXT_TAGS = tag_set("textarea title")
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
ROW_GROUP_TAGS = tag_set("tbody tfoot thead")
CELL_TAGS = tag_set("td th")
TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | tag_set("caption tr")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp"
)

_FORMATTING_TAGS = tag_set("a b big code em font i nobr s small strike strong tt u")
_SCOPE_TAGS = tag_set("button caption object table td template th")
_INLINE_SCOPE_TAGS = BLOCK_TAGS | _SCOPE_TAGS
_TABLE_SCOPE_TAGS = tag_set("table template")
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), LIST_TAGS | _SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), tag_set("dl") | _SCOPE_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | tag_set("caption"), _TABLE_SCOPE_TAGS)),
    "tr": (tag_set("caption tr"), _TABLE_SCOPE_TAGS),
    **dict.fromkeys(
        ROW_GROUP_TAGS | tag_set("caption"),
        (ROW_GROUP_TAGS | tag_set("caption"), _TABLE_SCOPE_TAGS),
    ),
    "option": (tag_set("option"), tag_set("select")),
    "optgroup": (tag_set("optgroup"), tag_set("select")),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), tag_set("ruby"))),
    "a": (tag_set("a"), _INLINE_SCOPE_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
         |(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?
         |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


def decode_references(text: str) -> str:
    """Decode HTML character references. Oversized numeric references become the Unicode replacement character."""
    if "&#" in text:
        text = re.sub(
            "&#[0-9]{8,}",
            lambda match: "&#" + (match[0][2:].lstrip("0")[:8] or "0"),
            text,
        )
    return unescape(text)


@dataclass
class Element:
    """A node in the HTML tree.

    ``holds_table`` marks a row containing a nested table. ``ended`` marks an element whose closing is deferred
    until the block inside it closes.
    """

    tag: str
    attributes: dict[str, str]
    children: list[Element | str]
    holds_table: bool = False
    ended: bool = False


class _TreeBuilder:
    """Maintains the stack of open elements, with positions indexed by tag so that lookups avoid scanning it."""

    def __init__(self):
        self.stack = [Element("html", {}, [])]
        self.places: dict[str, list[int]] = defaultdict(list)

    def innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self.places[tag][-1] for tag in tags if tag in self.places), default=0
        )

    def close_from(self, depth: int) -> None:
        while len(self.stack) > depth or self.stack[-1].ended:
            tag = self.stack.pop().tag
            self.places[tag].pop()
            if not self.places[tag]:
                del self.places[tag]

    def close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost element matching ``tags``, unless one of ``scope_tags`` is open inside it."""
        depth = self.innermost(tags)
        if in_scope := depth > 0 and depth >= self.innermost(scope_tags):
            self.close_from(depth)
        return in_scope

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes, [])
        self.stack[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.places[tag].append(len(self.stack))
            self.stack.append(element)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body", "colgroup") or (
            tag in TABLE_PART_TAGS and "table" not in self.places
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS and "p" in self.places:
            self.close(["p"], _SCOPE_TAGS)
        if tag in HEADING_TAGS and self.stack[-1].tag in HEADING_TAGS:
            self.close_from(len(self.stack) - 1)
        if tag == "table" and self.stack[-1].tag in _TABLE_STRUCTURE_TAGS:
            self.close(["table"], ())
        if tag == "table":
            self.stack[self.innermost(["tr"])].holds_table = True
        if tag in TABLE_PART_TAGS and self.innermost(["template"]) < (
            depth := self.innermost(_TABLE_STRUCTURE_TAGS)
        ):
            self.close_from(depth + 1)
            if (tag == "tr" or tag in CELL_TAGS) and self.stack[-1].tag == "table":
                self.open("tbody", {})
            if tag in CELL_TAGS and self.stack[-1].tag != "tr":
                self.open("tr", {})
        self.open(tag, attributes)

    def end(self, tag: str) -> None:
        if tag == self.stack[-1].tag and len(self.stack) > 1:
            self.close_from(len(self.stack) - 1)
        elif tag == "br":
            self.open(tag, {})
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self.close([tag], _TABLE_SCOPE_TAGS)
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            closed = self.close(
                HEADING_TAGS if tag in HEADING_TAGS else [tag],
                () if tag == "template" else _SCOPE_TAGS,
            )
            if tag == "p" and not closed:
                self.stack[-1].children.append(Element("p", {}, []))
        elif not self.close([tag], _INLINE_SCOPE_TAGS) and tag in _FORMATTING_TAGS:
            # An inline end tag never closes a block, so defer closing the formatting element until the block ends.
            self.stack[self.innermost([tag])].ended |= self.innermost(
                [tag]
            ) > self.innermost(_SCOPE_TAGS)


def build_tree(html: str) -> Element:
    """Parse a page and return its root ``html`` element.

    Comments and unmatched end tags are dropped, and any open elements are closed at the end of the input.
    """
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\N{BYTE ORDER MARK}")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.stack[-1].children.append(
                decode_references(html[position : markup.start()])
            )
        position, (closing_slash, name, attribute_text) = markup.end(), markup.groups()
        if not name:
            continue
        tag = name.lower()
        if closing_slash:
            builder.end(tag)
            continue
        attribute_matches = reversed(_ATTRIBUTE_PATTERN.findall(attribute_text))
        builder.start(
            tag, {key.lower(): "".join(values) for key, *values in attribute_matches}
        )
        if (
            attribute_text.endswith("/")
            and builder.innermost(["svg", "math"])
            and tag not in VOID_TAGS
        ):
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS or tag in ESCAPABLE_TEXT_TAGS:
            end = (
                re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                .search(html, position)
                .start()
            )
            content, position = html[position:end], end
            builder.stack[-1].children.append(
                decode_references(content) if tag in ESCAPABLE_TEXT_TAGS else content
            )
    if position < len(html):
        builder.stack[-1].children.append(decode_references(html[position:]))
    return builder.stack[0]
