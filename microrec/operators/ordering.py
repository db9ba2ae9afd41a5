"""Ranking helpers that never pull an unbounded group into one task.

* :func:`top_k_per_group` keeps the k best rows of every group with one window.
* :func:`number_rows` numbers a globally sorted DataFrame 1..n without a
  single-partition window: rows are range-partitioned by the sort, each task
  counts its rows, and the (one row per partition) offsets are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microrec.session import cut_lineage


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, position: str = "position") -> DataFrame:
    """Keep the ``k`` first rows of every group under ``order``, numbered 1..k.

    Spark keeps each group's ``k`` first rows per task before the shuffle, so a group holding a
    third of all rows reaches its task as a few.  ``order`` must be a total order for the
    result to be deterministic.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position, F.row_number().over(window).cast("int")).where(F.col(position) <= k)


def number_rows(df: DataFrame, order: list[Column], position: str = "position") -> DataFrame:
    """Sort ``df`` by ``order`` and add ``position`` 1..n, computed in parallel.

    The sorted rows are checkpointed once so both the per-partition counts and the
    numbering read the same, stable partitioning.
    """
    sorted_df = df.orderBy(*order)
    tagged = cut_lineage(
        sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits and the
    # row's index within its partition in the lower 33 bits.
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid").select(
        "*", (F.coalesce(F.col("_off"), F.lit(0)) + within + 1).cast("int").alias(position)
    )
    return numbered.drop("_pid", "_mid", "_off")
