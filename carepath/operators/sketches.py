"""Bounded-memory frequency summaries.

``heavy_hitters`` is the mergeable Misra-Gries summary: each task keeps at
most ``k`` counters over its rows (vectorised per Arrow batch), the per-task
summaries are summed by key in Spark, and every estimate is low by at most
N / (k + 1), where N is the number of non-NULL values.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all
    and drop those that fall to zero (the Misra-Gries decrement step)."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summaries(k: int, col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for b in batches:
            vc = b[col].dropna().value_counts()
            summary = _reduce(summary.add(vc, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"value": summary.index.astype(str), "count": summary.values.astype("int64")})
    return run


def heavy_hitters(df: DataFrame, col: str, k: int = 1000, top: int = 20) -> DataFrame:
    """Approximate most frequent values of ``col``: (value, estimated_count),
    at most ``top`` rows, each estimate within N / (k + 1) of the truth."""
    parts = df.select(col).mapInPandas(_summaries(k, col), "value string, count long")
    merged = parts.groupBy("value").agg(F.sum("count").alias("estimated_count"))
    return merged.orderBy(F.desc("estimated_count"), F.asc("value")).limit(top)
