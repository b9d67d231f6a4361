"""Find regex matches with their offsets and replace spans, using only SQL expressions.

Offsets are zero-based and measured in code points, with exclusive ends. These functions avoid slicing
the full text once per match, which would take quadratic time on a long text with many matches.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter where or how often the body references it."""
    return transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers with a stride-doubling prefix scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)


def find_all(text: Column, pattern: str) -> Column:
    """Find all leftmost non-overlapping matches.

    Each has the matched text ``hit``, its ``end`` offset, some context ``before`` and one character ``after``.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        ends = running(
            transform(matches, lambda match, i: length(gaps[i]) + length(match)), add
        )
        return transform(
            ends,
            lambda end, i: struct(
                matches[i].alias("hit"),
                end.alias("end"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(1)).alias("after"),
            ),
        )

    def locate_if_matched(matches: Column) -> Column:
        located = let(split(text, pattern), lambda gaps: locate_matches(matches, gaps))
        return when(size(matches) > 0, located).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_matched)


def with_running_max_end(spans: Column) -> Column:
    """Add ``reach``, the maximum end of all preceding spans, to each span. Spans must be sorted by ``start``."""

    def add_max_end(ordered: Column) -> Column:
        max_ends = running(concat(F.array(lit(0)), ordered["end"]), greatest)
        return let(
            max_ends,
            lambda ends: transform(
                ordered, lambda span, i: span.withField("reach", ends[i])
            ),
        )

    return let(spans, add_max_end)


def replace_spans(
    text: Column, spans: Column, placeholder: Callable[[Column], Column]
) -> Column:
    """Replace ``spans`` in the text with placeholders. Spans must be sorted by ``start`` and may overlap."""

    def rebuild_text(chars: Column) -> Column:
        def render_segment(span: Column) -> Column:
            prefix = F.slice(
                chars,
                span["reach"] + 1,
                greatest(span["start"] - span["reach"], lit(0)),
            )
            return when(
                span["end"] > span["reach"],
                concat(array_join(prefix, ""), placeholder(span)),
            )

        suffix = substr(text, array_max(spans["end"]) + 1)
        return concat(
            array_join(transform(with_running_max_end(spans), render_segment), ""),
            suffix,
        )

    return when(size(spans) > 0, let(split(text, ""), rebuild_text)).otherwise(text)
