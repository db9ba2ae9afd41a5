"""Skew-aware equi-joins.

In a follow graph one account can receive a large share of all edges.  A plain
shuffle join would send all of that account's rows to one task.  The helpers here
find the *hot* keys of the large side once (keys whose rows alone would fill a
shuffle partition), join those rows against a broadcast of the matching rows of
the small side, and shuffle only the rest.

The broadcast holds at most ``partitions`` keys: a key is hot only when it has at
least ``rows / partitions`` rows, and at most ``partitions`` keys can.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Keys of a join column that each carry at least ``threshold`` weight."""

    column: str
    keys: tuple

    def is_hot(self, col: Column) -> Column:
        return col.isin(list(self.keys)) if self.keys else F.lit(False)


def find_hot_keys(df: DataFrame, key: str, weight: str | None = None, partitions: int | None = None) -> HotKeys:
    """Keys whose total weight (row count by default) reaches ``total / partitions``.

    At most ``partitions`` keys qualify, so the list brought to the driver is bounded
    by the shuffle width, not by the data.
    """
    partitions = partitions or shuffle_partitions(df)
    w = F.col(weight) if weight else F.lit(1)
    per_key = df.groupBy(key).agg(F.sum(w).alias("_w"))
    total = df.agg(F.sum(w).alias("t")).first()["t"] or 0
    threshold = max(1.0, total / max(partitions, 1))
    hot = per_key.where(F.col("_w") >= F.lit(threshold)).select(key)
    keys = tuple(r[0] for r in hot.limit(partitions + 1).collect())
    return HotKeys(key, keys)


def split_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, hot: HotKeys) -> DataFrame:
    """Inner join ``big.big_key = small.small_key`` with hot keys served by a broadcast.

    Rows of ``big`` with a hot key stay where they are and meet a broadcast copy of
    the (at most ``len(hot.keys)``) matching ``small`` rows; all other rows take the
    ordinary shuffle join.  Output columns are those of both sides.
    """
    cond_cold = big[big_key] == small[small_key]
    if not hot.keys:
        return big.join(small, cond_cold, "inner")
    big_hot = big.where(hot.is_hot(F.col(big_key)))
    big_cold = big.where(~hot.is_hot(F.col(big_key)))
    small_hot = small.where(hot.is_hot(F.col(small_key)))
    hot_part = big_hot.join(F.broadcast(small_hot), big_hot[big_key] == small_hot[small_key], "inner")
    cold_part = big_cold.join(small, big_cold[big_key] == small[small_key], "inner")
    return cold_part.unionByName(hot_part)
