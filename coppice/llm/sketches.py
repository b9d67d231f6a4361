"""Mergeable quantile sketches, stored as rows so that Spark can build and merge them by summing counts.

A sketch is a histogram of non-negative values with geometrically growing buckets (Masson, Rim and Lee,
"DDSketch", 2019). Its size is logarithmic in the value range regardless of row count, and the result does not
depend on partitioning. Merging the sketches of separate batches gives the sketch of their union.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, ln, when

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a sketch of ``value_col`` per group, as ``bucket`` and ``count`` rows. Null values are ignored."""
    bucket = when(
        col(value_col) > 0, ceil(ln(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and the quantiles named in ``probabilities``, accurate to ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cdf = sketches.withColumn(
        "share",
        F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window),
    )
    bucket_value = F.pow(lit(_BUCKET_GROWTH_FACTOR), col("bucket")) * (
        2 / (1 + _BUCKET_GROWTH_FACTOR)
    )
    estimates = (
        F.min(when(col("share") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    )
    return cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
