"""Split CSV files into records in parallel, even when quoted values contain line breaks.

A line break ends a record unless it is inside a quoted value, and a quote opens such a value only at the start of a
field: the inch mark in a hand-typed ``5" pot`` is a literal. A task does not know the quote state at the start of its
split, so each line is evaluated for both starting states. If both give the same end state, the line *resets* the state;
otherwise it preserves or toggles it. One scan counts each input split's toggles since its last reset, and a prefix sum
over each file's splits determines which of them start inside a quoted value. Each task can then assemble its own lines
into records. Only the fragments of records that cross split boundaries are shuffled for reassembly.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    when,
)

from coppice.sources.schemas import SchemaError

Batches = Iterator[pa.RecordBatch]

# Possessive quantifiers let a line of any length match in one pass without recursion.
_OPEN_VALUE = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES = rf'\A(?:(?:{_OPEN_VALUE}")?+(?:[^",][^,]*+)?+,)*+{_OPEN_VALUE}\z'


class _Split(NamedTuple):
    """A split's byte offset and, if it starts mid-record, the ID of the split where that record began."""

    start: int
    continues: int | None


class CsvFiles:
    """A CSV file, or a directory of CSV files with matching headers. An unclosed quote raises ``SchemaError``.

    The driver retains three numbers per input split, which is comparable to Spark's own list of splits.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Pin this setting: it defaults to the core count, so executor loss would shift split boundaries between scans.
        if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
            spark.conf.set(
                "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
            )
        lines_df = spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length) AS split",
            "value AS line",
        )
        self._lines = _add_quote_transitions(lines_df)
        splits = _compute_split_states(self._lines).toArrow()
        if pc.any(splits["unclosed"]).as_py():
            raise SchemaError(f"a file of {path} ends inside a quoted value")
        if pc.count_distinct(splits["header"]).as_py() > 1:
            raise SchemaError(f"the files of {path} have different headers")
        self.n_splits = len(splits)
        self.single_lines = not pc.any(splits["broken"]).as_py()
        split_columns = (
            splits[name].to_pylist() for name in ("split", "start", "continues")
        )
        self._splits = {
            split: _Split(*fields) for split, *fields in zip(*split_columns)
        }

    def header(self) -> str:
        """Return the first line, including any carriage return, or an empty string if there is none."""
        return (self._lines.filter("start = 0").select("line").first() or [""])[0]

    def records(self) -> DataFrame:
        """Return each non-header record in a ``record`` column, without its trailing newline."""
        assemble = partial(_assemble_records, self._splits)
        schema = "began_in long, start long, record string"
        lines_df = self._lines.drop("file", "start")
        complete_df = lines_df.mapInArrow(assemble, schema).filter("began_in IS NULL")
        spanned_ids = {
            s
            for split, (_, origin) in self._splits.items()
            if origin is not None
            for s in (split, origin)
        }
        if not spanned_ids:
            return complete_df.select("record")
        spanned_lines_df = lines_df.filter(
            f"split IN ({', '.join(f'{split}L' for split in spanned_ids)})"
        )
        fragments_df = spanned_lines_df.mapInArrow(assemble, schema).filter(
            "began_in IS NOT NULL"
        )
        concat_expr = expr(
            r"array_join(sort_array(collect_list(struct(start, record))).record, '\n') AS record"
        )
        return complete_df.select("record").union(
            fragments_df.groupBy("began_in").agg(concat_expr).select("record")
        )


def _add_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Whether a line ends inside a quoted value if it begins outside one (``opens``), and if inside (``stays``)."""
    line = col("line")
    has_quote = line.contains('"')
    stays_quoted = ~has_quote | concat(lit('"'), line).rlike(_ENDS_IN_QUOTES)
    return lines_df.withColumns(
        {"opens": has_quote & line.rlike(_ENDS_IN_QUOTES), "stays": stays_quoted}
    )


def _compute_split_states(lines_df: DataFrame) -> DataFrame:
    """Return one row per split with the split whose record it ``continues``, a header hash and file format flags."""
    numbered_df = lines_df.withColumn("number", monotonically_increasing_id())
    split_stats_df = numbered_df.groupBy("file", "start", "split").agg(
        expr("max(if(opens = stays, number, -1)) AS settled_at"),
        expr("collect_list(if(opens, number, NULL)) AS openings"),
        expr("every(stays) AS never_closes"),
        expr(
            r"bool_or(contains(trim(TRAILING '\r' FROM line), '\r')) AS inner_returns"
        ),
        expr(
            r"""first(if(start = 0, xxhash64(lower(replace(line, '"'))), NULL)) AS header"""
        ),
    )
    file_window = Window.partitionBy("file").orderBy("start")
    since_reset_window = Window.partitionBy("file", "stretch").orderBy("start")
    toggles = expr("size(filter(openings, number -> number >= settled_at))")
    toggles_df = split_stats_df.withColumns(
        {"turns": toggles, "broken": expr("size(openings) > 0 OR inner_returns")}
    )
    states_df = (
        toggles_df.withColumn(
            "stretch", count_if(col("settled_at") >= 0).over(file_window)
        )
        .withColumn("ends_inside", F.sum("turns").over(since_reset_window) % 2 == 1)
        .withColumn("begins_inside", lag("ends_inside", 1, False).over(file_window))
    )
    origin_split = expr("if(begins_inside AND never_closes, NULL, split)")
    last_origin = last(origin_split, ignorenulls=True).over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return states_df.select(
        "split",
        "start",
        "header",
        "broken",
        when(col("begins_inside"), last_origin).alias("continues"),
        (col("ends_inside") & lead("split").over(file_window).isNull()).alias(
            "unclosed"
        ),
    )


def _compute_quote_states(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Whether each line ends inside a quoted value, given whether the first begins ``inside`` one."""
    opens_quote, stays_quoted = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays")
    )
    toggles = np.cumsum(opens_quote)
    base = np.maximum.accumulate(
        np.where(
            opens_quote == stays_quoted, toggles - opens_quote, -int(starts_in_quotes)
        )
    )
    return (toggles - base) % 2 == 1


def _runs(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        splits = batch["split"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(splits[1:] != splits[:-1]) + 1, len(batch)]
        ):
            yield int(splits[start]), batch[start:end]


def _assemble_records(splits: Mapping[int, _Split], batches: Batches) -> Batches:
    """Yield each split's complete records, plus record fragments tagged with their origin split (``began_in``)."""

    def build_batch(records: pa.Array, began_in: int | None = None) -> pa.RecordBatch:
        tags = {"began_in": began_in, "start": start}
        tag_columns = {
            name: pa.repeat(pa.scalar(value, pa.int64()), len(records))
            for name, value in tags.items()
        }
        return pa.record_batch({**tag_columns, "record": records})

    def join_lines(lines: pa.Array, end_offsets: np.ndarray | int) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, end_offsets), lines), "\n"
        )

    for split, runs in groupby(_runs(batches), itemgetter(0)):
        if split not in splits:
            raise RuntimeError(
                "the files, or the size of their splits, changed while they were being read"
            )
        start, origin = splits[split]
        in_quotes = origin is not None
        buffer = pa.array([], pa.string())
        at_start = True
        for _, lines in runs:
            ends_in_quotes = _compute_quote_states(lines, in_quotes)
            end_offsets = len(buffer) + np.flatnonzero(~ends_in_quotes) + 1
            in_quotes = ends_in_quotes[-1]
            buffer = pa.concat_arrays([buffer, lines["line"].cast(pa.string())])
            if len(end_offsets):
                records, buffer = (
                    join_lines(buffer, end_offsets),
                    buffer[end_offsets[-1] :],
                )
                if at_start and origin is not None:
                    yield build_batch(records[:1], origin)
                yield build_batch(
                    records[1:]
                    if at_start and (start == 0 or origin is not None)
                    else records
                )
                at_start = False
        if len(buffer):
            yield build_batch(
                join_lines(buffer, len(buffer)),
                origin if at_start and origin is not None else split,
            )
