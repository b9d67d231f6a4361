"""Tests for HTML text extraction against hand-written output and a recursive reference layout of well-formed trees."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm.html_text import (
    MAX_TABLE_COLUMNS,
    MAX_CELL_WIDTH,
    extract_text,
    visible_text,
)
from coppice.llm.queries import visible_page_text
from coppice.session import create_literal_table
from tests.llm.corpus import records, add_conflicting_columns

VISIBLE_TAGS = "p div b a ul ol li dl dd h1 h2 br pre table tbody tr td th caption select option button svg".split()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<h1>Title</h1><p>one  <b>t</b>wo\n three<p>four<br>five<br><br>six",
            "Title\n\none two three\n\nfour\nfive\n\nsix",
        ),
        (
            "<div>a</div> <div> b </div>c<span style='display:block'>d</span>",
            "a\nb\nc\nd",
        ),
        ("a &amp; b&nbsp;&nbsp;&lt;p&gt; &#233;&copy 1 < 2", "a & b  <p> é© 1 < 2"),
        ("<pre>\n  a\n\n  <i>b</i>\n</pre>c", "  a\n\n  b\n\nc"),
        (
            "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li><li>f</ul>g",
            "- a\n- b\n  9. c\n     d\n  10. e\n- f\n\ng",
        ),
        ("<b>one<p>two</b>three</p>", "one\n\ntwothree"),
        ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>", "a\n  b\nc\n\n  d"),
        ("<a title='1 > 0' href=/x>a</a><!-- <p>b --><?c?></ d>e</q></p>f", "ae\n\nf"),
    ],
)
def test_renders_blocks_and_lists(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<head><title>x</title><style>p{}</style><script>y='</p>'</SCRIPT><body>a",
            "a",
        ),
        (
            "<p hidden>x<p>a<span style='color:red; DISPLAY: none'>x<b>x</b></span>b",
            "ab",
        ),
        ("<ul><li hidden>x<li>a</ul>", "- a"),
        (
            "<div style='visibility:hidden'>x<i style='visibility:visible'>a</i></div>",
            "a",
        ),
        (
            "<details><summary>a</summary>x</details><details open><summary>b</summary>c</details>",
            "a\nb\nc",
        ),
        (
            "<template><p>x</template><noscript>x</noscript><dialog>x</dialog><svg><title/><text>a</text></svg>",
            "a",
        ),
        (
            "<input type=hidden value=x><input type=submit value=Go><textarea><b></textarea>",
            "Go <b>",
        ),
        ("<span><div hidden>x</span>y</div>z", "z"),
        ("<a hidden><div>x</a></div>z", "z"),
        ("a<!-- never closed <p>x", "a"),
    ],
)
def test_excludes_hidden_content(html, text):
    assert visible_text(html) == text


def test_table_cells_are_aligned():
    html = """<table><caption>Trees</caption><th>Name<th>Height<th>Note<tr><td>Oak<td rowspan=2>20<td>old<br>wide
              <tr><td>楓<td>red<tr hidden><td>x<tr><td colspan=2>All<td>two</table>after"""
    assert visible_text(html).split("\n") == [
        "Trees",
        "Name | Height | Note",
        "Oak  | 20     | old",
        "     |        | wide",
        "楓   |        | red",
        "All           | two",
        "",
        "after",
    ]


def test_wide_cell_wraps_and_preserves_alignment():
    words = " ".join(f"word{number}" for number in range(30))
    wide_chars = "楓" * 45
    lines = visible_text(
        f"<table><td>{words}<td>a<tr><td>{wide_chars}<td>b<tr><td>short<td>{words}"
    ).split("\n")
    cells = [line.replace("楓", "xx").split(" |")[0] for line in lines]
    assert [len(cell) for cell, line in zip(cells, lines) if "|" in line] == [
        max(map(len, cells))
    ] * 3
    assert len(cells[0]) == MAX_CELL_WIDTH and lines[-1].endswith(f"| {words}")
    assert " ".join(cells).split() == [*words.split(), "x" * 60, "x" * 30, "short"]


@pytest.mark.parametrize(
    "wrapper", ["<font>", "<div>", "<table><td>", "<section><span>"]
)
def test_output_is_independent_of_nesting_depth(wrapper):
    html = "<h1>Trees</h1><ol><li>a<ul><li>b</ul></ol><table><td>Name<td>Height<tr><td>Oak<td>20</table><dd>c"
    expected = "Trees\n\n1. a\n   - b\n\nName | Height\nOak  | 20\n\n  c"
    assert [visible_text(wrapper * depth + html) for depth in (0, 100, 5000)] == [
        expected
    ] * 3


def render_html(node) -> str:
    if isinstance(node, str):
        return f" {node} "
    tag, children = node
    if tag == "table":
        return (
            "<table>"
            + "".join("<tr><td>" + "<td>".join(row) for row in children)
            + "</table>"
        )
    item_tag = "<li>" if tag in ("ol", "ul") else ""
    return (
        f"<{tag}>"
        + "".join(item_tag + render_html(child) for child in children)
        + f"</{tag.split()[0]}>"
    )


def reference_layout(node, in_list: bool = False) -> tuple[int, list[str], int]:
    """Return a node's top margin, rendered lines and bottom margin, with margins measured in line breaks."""
    if isinstance(node, str):
        return 0, [node], 0
    tag, children = node
    if tag == "table":
        widths = [max(map(len, column)) for column in zip(*children)]
        return (
            2,
            [" | ".join(map(str.ljust, row, widths)).rstrip() for row in children],
            2,
        )
    is_list = tag in ("ol", "ul")
    boxes = [
        reference_layout(child, in_list or is_list)
        for child in children
        if child[0] != "div hidden"
    ]
    lines, pending_margin = [], 0
    for number, (top_margin, child_lines, bottom_margin) in enumerate(boxes, 1):
        marker = {"ol": f"{number}. ", "ul": "- "}.get(tag, "")
        child_lines = [
            marker + child_lines[0],
            *((" " * len(marker) + line).rstrip() for line in child_lines[1:]),
        ]
        if lines and not (gap := max(pending_margin, top_margin, is_list)):
            child_lines[0] = f"{lines.pop()} {child_lines[0]}"
        elif lines:
            lines += [""] * (gap - 1)
        lines, pending_margin = lines + child_lines, bottom_margin
    lines = [f"  {line}".rstrip() if tag == "blockquote" else line for line in lines]
    margin = 1 if tag == "div" or is_list and in_list else 2
    return max(margin, boxes[0][0]), lines, max(margin, pending_margin)


WORDS = st.text("abc", min_size=1, max_size=6)
TABLES = st.tuples(
    st.just("table"),
    st.lists(st.lists(WORDS, min_size=3, max_size=3), min_size=1, max_size=3),
)


def parents(children):
    child_lists = st.lists(children, min_size=1, max_size=4)
    with_hidden = st.builds(
        lambda visible, hidden: ("div", [*visible, ("div hidden", hidden), "z"]),
        child_lists,
        child_lists,
    )
    return (
        st.tuples(st.sampled_from(["div", "blockquote", "ol", "ul"]), child_lists)
        | with_hidden
    )


@settings(deadline=None, max_examples=200)
@given(st.recursive(WORDS | TABLES, parents, max_leaves=12))
def test_well_formed_pages_match_reference_layout(tree):
    assert visible_text(render_html(tree)) == "\n".join(reference_layout(tree)[1])


def test_row_exceeding_column_limit_wraps_in_reading_order():
    cells = [f"{number:03}" for number in range(MAX_TABLE_COLUMNS + 2)]
    lines = visible_text("<table><td>" + "<td>".join(cells) + "<tr><td>a<td>b").split(
        "\n"
    )
    assert lines == [" | ".join(cells[:-2]), " | ".join(cells[-2:]), "a   | b"]


@pytest.mark.parametrize(
    ("first", "then"),
    [
        ("<tr><td rowspan=9999>w", ""),
        ("<td rowspan=9999>w", "<tr><td>w"),
        ("<td>w", "<br>w"),
    ],
    ids=["staircase", "spans beside many rows", "tall cell after many"],
)
def test_table_padding_grows_linearly_with_input_size(first, then):
    pages = [
        "<table>" + first * repeats + then * repeats
        for repeats in (8 * MAX_TABLE_COLUMNS, 16 * MAX_TABLE_COLUMNS)
    ]
    small_text, large_text = map(visible_text, pages)
    assert large_text.count("w") == pages[1].count(">w") and len(
        large_text
    ) < 2.2 * len(small_text)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in VISIBLE_TAGS for slash in ("", "/")]
            + ["w"] * 20
        )
    )
)
def test_preserves_all_words_in_malformed_html(fragments):
    assert visible_text("".join(fragments)).count("w") == fragments.count("w")


@pytest.mark.parametrize(
    "unit",
    ["<div>w", "<b>w<p>", "<ul><li>w", "<table><td>w", "w<", "w</i>", "w&#" + "9" * 50],
)
def test_deeply_nested_or_malformed_pages_are_not_truncated(unit):
    assert (
        visible_text((unit + " ") * 5000 + "<i hidden>w</i>&#" + "1" * 5000).count("w")
        == 5000
    )


def test_corpus_extraction_preserves_rows_and_strips_markup(result, table):
    pages_df = result(visible_page_text).to_pandas()
    assert len(pages_df) == len(table("pages")) and list(pages_df.n_chars) == list(
        pages_df.text.str.len()
    )
    crawled_texts = pages_df[pages_df.page_id.between(0, 49)].text
    assert (
        crawled_texts.str.startswith("- ").all()
        and crawled_texts.str.contains("©").all()
    )
    assert not crawled_texts.str.contains(r"</|track\(|margin").any()


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [(None, "old"), ("", "old"), *[("<p>a", "old")] * 2]
    pages_df = add_conflicting_columns(
        create_literal_table(spark, rows, "html string, text string")
    )
    expected = [
        row | {"text": text}
        for row, text in zip(records(pages_df.drop("html")), ["", "", "a", "a"])
    ]
    assert records(extract_text(pages_df)) == expected
