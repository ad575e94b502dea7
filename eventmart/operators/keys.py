"""Dense, permanent surrogate keys assigned in parallel.

A new member or fact gets key ``start + rank``, its rank in a total order of its columns.  Ranking
with a global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id()`` alone leaves gaps and changes with the partitioning.  Instead:

1. range-partition the rows on the ordering columns and sort each partition;
2. checkpoint, so the sampled range bounds and row positions are fixed for the next steps (and a
   lost executor does not re-sample them);
3. count rows per partition: one small row per partition;
4. a running sum over those counts gives each partition's offset (a window over a table whose size
   is the number of partitions, broadcast back);
5. key = start + offset + position within the partition.

The rank depends only on the rows, not on how they were partitioned, so a rerun over the same input
gives the same keys.  Rows tied in every ordering column are identical, so their order cannot
change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.runtime import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id(): partition id in the upper bits, row number below


def assign_dense_keys(
    df: DataFrame, order_cols: list, key_col: str, start: int, num_partitions: int | None = None
) -> DataFrame:
    """Add ``key_col`` = ``start`` + 1-based rank of each row in the order of ``order_cols``.

    ``order_cols`` are column names or Column sort expressions; they should order the rows totally
    up to identical rows.
    """
    # Without a number, adaptive execution joins small neighbouring ranges: a few new members are one task, not hundreds.
    number = [num_partitions] if num_partitions else []
    ranged = (
        df.repartitionByRange(*number, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_kpart", F.spark_partition_id())
        .withColumn("_kpos", F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy("_kpart").agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.orderBy("_kpart").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_kpart", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_koff"))
    # One row per range partition: a bounded broadcast.
    keyed = ranged.join(F.broadcast(offsets), "_kpart")
    local = F.col("_kpos") - F.shiftleft(F.col("_kpart").cast("long"), _ROW_BITS)
    return keyed.withColumn(key_col, (F.lit(start) + F.col("_koff") + local + 1).cast("long")).drop(
        "_kpart", "_kpos", "_koff"
    )


def max_key(df: DataFrame, key_col: str) -> int:
    """The largest existing key, 0 for an empty table (one scalar to the driver)."""
    return int(df.agg(F.max(key_col)).first()[0] or 0)
