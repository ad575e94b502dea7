"""Heavy hitters in one pass with bounded memory: a mergeable Misra-Gries summary.

Each partition keeps at most ``k`` counters.  Arrow batches of the partition are counted with
pandas, added to the summary, and whenever the summary holds more than ``k`` items, the
``(k+1)``-th largest count is subtracted from every counter and the non-positive ones are dropped.
Each count is then under-estimated by at most ``n_partition / (k+1)``.  Summaries of different
partitions are added together; the errors add up to at most ``N / (k+1)`` for ``N`` rows overall
(Agarwal et al., "Mergeable summaries", PODS 2012).

With ``k = 4000`` the error is below ``N / 4000``.  Reporting items whose estimate reaches
``(share - 2/k) * N`` finds every item with a true share of at least ``share`` and none below
``share - 2/k``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.runtime import reliable_checkpoint

SUMMARY_SCHEMA = "item string, est long, rows long"


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def misra_gries_partitions(items: DataFrame, column: str, k: int) -> DataFrame:
    """Per partition, at most ``k`` (item, estimate) rows plus one row (item NULL) with the row count."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            values = pdf[column]
            n += len(values)
            batch = values.dropna().value_counts()
            summary = _reduce(summary.add(batch, fill_value=0).astype("int64"), k)
        out = pd.DataFrame({"item": summary.index.astype(str), "est": summary.values.astype("int64"), "rows": 0})
        total = pd.DataFrame({"item": [None], "est": [0], "rows": [n]})
        yield pd.concat([out, total], ignore_index=True)

    return items.select(F.col(column).cast("string").alias(column)).mapInPandas(summarize, SUMMARY_SCHEMA)


def heavy_hitters(items: DataFrame, column: str, share: float = 0.01, k: int = 4000) -> DataFrame:
    """Items holding at least ``share`` of the rows of ``items``, with estimated counts.

    The input is read once: the per-partition summaries (at most ``k`` rows per partition) are
    checkpointed, and the total row count comes from them.

    Output: ``item``, ``est`` (never above the true count, below it by at most ``N/(k+1)``) and
    ``n`` (the total row count).
    """
    parts = reliable_checkpoint(misra_gries_partitions(items, column, k))
    merged = parts.groupBy("item").agg(F.sum("est").alias("est"), F.sum("rows").alias("rows"))
    n = int(parts.agg(F.sum("rows")).first()[0] or 0)
    return (
        merged.filter(F.col("item").isNotNull() & (F.col("est") >= F.lit((share - 2.0 / k) * n)))
        .select("item", F.col("est").cast("long"), F.lit(n).cast("long").alias("n"))
    )
