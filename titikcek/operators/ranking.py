"""Top-k per group without sorting a whole group in one task.

Rows are first ranked inside (group, bucket) slices, where the bucket comes
from a hash of the row, and only each slice's best ``k`` survive; a second
ranking over at most ``buckets * k`` rows per group picks the final ``k``.
A group holding a third of all rows is thus spread over ``buckets`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """Best ``k`` rows per group by ``order`` (ties must be broken by ``order`` itself)."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    w1 = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    pre = staged.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
