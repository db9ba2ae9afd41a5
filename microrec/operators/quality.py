"""Health summaries of raw inputs, computed before the long-running jobs start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microrec.sources.follows import parse_follow_lines


def follow_graph_quality(lines: DataFrame) -> DataFrame:
    """One-row summary of a follow dump.

    ``lines``, ``malformed``, ``edges`` (lines = malformed + edges), ``pairs``
    (distinct edges), ``repeats`` (edges − pairs), ``self_follows``, ``users`` and
    ``silent_users`` (users without an out-edge).

    Lines are parsed once and summed up per pair, per user and in total.  A pair's figures travel with
    its follower; all malformed lines share one pair and one user without an id.
    """
    per_pair = parse_follow_lines(lines).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))

    def end(user: str, follows: bool) -> Column:
        """A pair as its follower (with the pair's figures) or its followee sees it."""
        n, pair = (F.col("n"), F.lit(1)) if follows else (F.lit(0), F.lit(0))
        own = F.when(F.col("src") == F.col("dst"), n).otherwise(0)
        values = (F.col(user), n, pair, own, F.lit(int(follows)))
        names = ("user", "n", "pairs", "self", "follows")
        return F.struct(*[v.cast("bigint").alias(name) for v, name in zip(values, names)])

    ends = per_pair.select(F.inline(F.array(end("src", True), end("dst", False))))
    per_user = ends.groupBy("user").agg(*[F.sum(c).alias(c) for c in ("n", "pairs", "self", "follows")])
    known = F.col("user").isNotNull()

    def total(c: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(c))), F.lit(0)).cast("bigint")

    return per_user.agg(
        total("n", F.lit(True)).alias("lines"),
        total("n", ~known).alias("malformed"),
        total("n", known).alias("edges"),
        total("pairs", known).alias("pairs"),
        (total("n", known) - total("pairs", known)).alias("repeats"),
        total("self", known).alias("self_follows"),
        F.count_if(known).alias("users"),
        F.count_if(known & (F.col("follows") == 0)).alias("silent_users"),
    )
