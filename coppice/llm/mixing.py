"""Temperature-based mixing: flatten the sources' token shares and sample a token budget in those proportions.

A source's weight is its share raised to an exponent between 1 (proportional) and 0 (uniform). Its documents
are hashed into blocks, and each epoch iterates over a new permutation of the blocks until the source's quota
is met. As a result, no document repeats until every document in its source has been used once, and only
block totals are sorted. Each document gets a random position within its block's interval.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from coppice.llm.frames import join_lookup, unpack_row_struct
from coppice.session import materialise

logger = logging.getLogger(__name__)

# Minimum number of blocks per source, so that even a small source can match its token quota closely.
LEAST_BLOCKS = 2048


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, epoch limit and token budget for a mixture.

    ``entropy_gain`` interpolates the target entropy of the weights between that of the original source
    shares (0) and that of uniform weights (1). ``max_epochs`` caps the passes over any source and takes
    precedence over the entropy target. ``budget`` is the number of tokens to sample, by default the corpus total.
    """

    entropy_gain: float = 0.75
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self):
        if (
            not 0 <= self.entropy_gain <= 1
            or self.max_epochs <= 0
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "entropy_gain must lie in [0, 1], max_epochs be positive and budget not negative"
            )


def count_word_tokens(text: str = "text") -> Column:
    """Count tokens without a vocabulary: whitespace-separated words plus one end-of-text token."""
    return (
        coalesce(
            regexp_count(col(text).cast("string"), lit(r"[^\x20\x09-\x0D]+")), lit(0)
        )
        + 1
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the smallest exponent that satisfies ``predicate``, returning 1 if no smaller one does."""
    low, high = 0.0, 1.0
    if predicate(low):
        return low
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def solve_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, target: MixTarget
) -> tuple[float, float]:
    """Return the mixing exponent and the factor that scales ``size ** exponent`` to a source's token quota.

    ``n_sources`` holds the number of sources with each token total in ``sizes``.
    """
    total = float(sizes @ n_sources)
    budget = total if target.budget is None else target.budget
    if budget > target.max_epochs * total:
        raise ValueError(
            f"{budget:.0f} tokens cannot be drawn from {total:.0f} in {target.max_epochs} epochs"
        )

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ n_sources)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log(weights(exponent))) @ n_sources

    target_entropy = entropy(1) + target.entropy_gain * (entropy(0) - entropy(1))
    exponent = max(
        _find_min_exponent(lambda candidate: entropy(candidate) <= target_entropy),
        _find_min_exponent(
            lambda candidate: (budget * weights(candidate) / sizes).max()
            <= target.max_epochs
        ),
    )
    logger.info(
        "mixing with exponent %.4f: entropy %.4f, from %.4f",
        exponent,
        entropy(exponent),
        entropy(1),
    )
    return exponent, budget / float(sizes**exponent @ n_sources)


def _build_block_schedule(
    blocks: DataFrame, totals: DataFrame, target: MixTarget, seed: int
) -> DataFrame:
    """Return one row per sampled block and ``epoch``, with its ``start`` and ``width`` within the source's sample.

    A block is sampled if its midpoint falls within the source's token quota.
    """
    # Group sources by size to keep the collect small: n tokens allow fewer than sqrt(2 n) distinct sizes.
    sizes = np.array(sorted(totals.groupBy("size").count().collect()), float).reshape(
        -1, 2
    )
    exponent, factor = solve_exponent(*sizes.T, target) if len(sizes) else (1.0, 1.0)

    source_window = Window.partitionBy("origin")
    with_quota = blocks.withColumn(
        "quota", factor * F.pow("size", lit(exponent))
    ).filter("quota > 0")
    block_epochs = with_quota.withColumn(
        "epoch", explode(expr("sequence(0, int(ceil(quota / size)) - 1)"))
    )
    permuted_window = source_window.orderBy(
        "epoch", xxhash64(lit(seed), "origin", "epoch", "block"), "block"
    )
    with_start = block_epochs.withColumn(
        "start", F.sum("tokens").over(permuted_window) - col("tokens")
    )
    sampled = with_start.filter("start + tokens / 2 < quota")
    sampled_tokens = F.sum("tokens").over(source_window)
    interval_cols = (col("start") / sampled_tokens).alias("start"), (
        col("tokens") / sampled_tokens
    ).alias("width")
    return sampled.select("origin", "block", "epoch", *interval_cols)


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_tokens: int = 1 << 22,
    seed: int = 0,
) -> DataFrame:
    """Sample the mixture, returning one row per document occurrence with its zero-based ``epoch`` and ``position``.

    Sorting by ``position``, which lies in (0, 1), interleaves the sources evenly. Each source meets its token quota
    to within half a block, and has enough blocks to keep their mean size within ``block_tokens``. ``tokens`` is the
    document size and defaults to :func:`count_word_tokens`; nulls and sizes below one count as one.

    A null source is treated as a separate source. Blocks and positions are derived from a hash of ``doc_id``, or of
    the text if the id is null, so the result is independent of partitioning, and duplicate rows are sampled together
    and share a position. Long texts are never split. Existing ``epoch`` and ``position`` columns are replaced, and
    all others pass through. Empty input returns no rows.
    """
    doc_key = coalesce(col("doc_id").cast("string"), col("text").cast("string"))
    sampling_cols = array("source").alias("origin"), xxhash64(lit(seed), doc_key).alias(
        "lot"
    )
    token_count = greatest(
        count_word_tokens() if tokens is None else tokens, lit(1)
    ).alias("tokens")
    doc_sizes = materialise(docs.select(*sampling_cols, token_count))
    totals = materialise(doc_sizes.groupBy("origin").agg(F.sum("tokens").alias("size")))

    def assign_blocks(df: DataFrame) -> DataFrame:
        block = expr(
            f"pmod(lot, greatest(ceil(size / {block_tokens}), {LEAST_BLOCKS}))"
        )
        return join_lookup(df, totals, ["origin"]).withColumn("block", block)

    blocks = (
        assign_blocks(doc_sizes)
        .groupBy("origin", "size", "block")
        .agg(F.sum("tokens").alias("tokens"))
    )
    doc_structs = assign_blocks(docs.select(struct("*").alias("row"), *sampling_cols))
    sampled = join_lookup(
        doc_structs,
        _build_block_schedule(blocks, totals, target, seed),
        ["origin", "block"],
    )
    jitter = expr(f"(pmod(xxhash64(lot, epoch), {1 << 32}) + 0.5D) / {1 << 32}")
    return unpack_row_struct(
        sampled.withColumn("position", col("start") + jitter * col("width")),
        "epoch",
        "position",
    )
