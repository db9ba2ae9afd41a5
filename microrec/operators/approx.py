"""Cheap approximate answers about the follow graph.

* :func:`graph_size` — distinct counts of users and follow pairs from theta sketches.
* :func:`follower_quantiles` — quantiles of in-edge counts from Spark's
  Greenwald–Khanna sketch, with the exact maximum.
* :func:`heavily_followed` — accounts receiving a given share of all edges, from a
  frequent-items sketch.
* :func:`approximate_pagerank` — fewer PageRank rounds plus a geometric estimate
  of the remaining ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microrec.operators import graph

# A theta sketch keeps 2 ** 16 hashes: relative error about 0.4%.
SKETCH_LOG_ENTRIES = 16
QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)
QUANTILE_ACCURACY = 10000


def graph_size(edges: DataFrame, log_entries: int = SKETCH_LOG_ENTRIES) -> DataFrame:
    """``(edges, users, pairs)``: exact edge count, estimated distinct users and pairs in one pass.

    Theta sketches hold ``2 ** log_entries`` hashes each; smaller counts are exact.
    """

    def sketch(column):
        return F.theta_sketch_agg(column, log_entries)

    found = edges.agg(
        F.count(F.lit(1)).alias("edges"),
        sketch("src").alias("src"),
        sketch("dst").alias("dst"),
        sketch(F.xxhash64("src", "dst")).alias("pairs"),
    )
    users = F.theta_sketch_estimate(F.theta_union("src", "dst", log_entries))
    pairs = F.least(F.theta_sketch_estimate("pairs"), F.col("edges"))
    return found.select("edges", users.alias("users"), pairs.alias("pairs"))


def follower_quantiles(edges: DataFrame, quantiles: tuple = QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(q, in_edges)``: in-edge counts per user (zeros included) at each quantile.

    Rank error is at most ``N / accuracy``; the row for ``q = 1.0`` is the exact maximum.
    """
    per_user = graph.follower_counts(edges)
    probs = [q for q in quantiles if q < 1.0]
    row = per_user.agg(
        F.percentile_approx("in_edges", probs, accuracy).alias("v"), F.max("in_edges").alias("top")
    ).first()
    values = dict(zip(probs, row["v"] or []))
    out = [(float(q), int(row["top"]) if q >= 1.0 else int(values[q])) for q in quantiles]
    return edges.sparkSession.createDataFrame(out, "q double, in_edges bigint")


def heavily_followed(edges: DataFrame, share: float = 0.005, error: float = 0.0005) -> DataFrame:
    """Users receiving at least ``share`` of all edges: ``(user_id, in_edges)``.

    A frequent-items sketch tracks several times ``1 / error`` users, so estimates are within
    ``error`` of all edges; users are reported from ``share - error`` on.  At most
    ``1 / (share - error)`` users can reach that.
    """
    tracked, most = math.ceil(5 / error), math.ceil(1 / (share - error))
    found = edges.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(dst, {most}, {tracked})").alias("top"))
    users = found.select("total", F.inline("top")).where(F.col("count") >= F.lit(share - error) * F.col("total"))
    return users.select(F.col("item").alias("user_id"), F.col("count").alias("in_edges"))


def approximate_pagerank(
    edges: DataFrame,
    rounds: int = graph.PAGERANK_ROUNDS,
    reset: float = graph.PAGERANK_RESET,
    min_rounds: int = 8,
    tolerance: float = 0.001,
    watch: int = 22,
) -> DataFrame:
    """Estimated PageRank ``(user_id, rank)`` after at most ``rounds`` rounds.

    After each round the remaining rounds are estimated geometrically: the last
    change is assumed to shrink by the ratio of the last two total changes each
    further round.  Iteration stops once the estimates of the ``watch`` best users
    moved by less than ``tolerance`` (relative) since the previous round; if they
    never settle, all ``rounds`` rounds run and the result is exact.  Each check
    reads the user values, never the edges.
    """
    history: list[graph.PageRankRound] = []
    estimate = None
    users = None
    steps = graph.pagerank_rounds(edges, reset, checkpoint_every=1, last=rounds, keep=3)
    for step in steps:
        if history:
            moved = step.values.join(history[-1].values.withColumnRenamed("value", "prev"), "user_id").agg(
                F.sum("value").alias("t"), F.sum(F.abs(F.col("value") - F.col("prev"))).alias("l1"), F.count(F.lit(1)).alias("n")
            ).first()
            step.total, step.l1_change, users = moved["t"], moved["l1"], moved["n"]
        history = (history + [step])[-3:]
        if step.round >= rounds:
            estimate = graph.scale_ranks(step.values)
            break
        if step.round < max(min_rounds, 3):
            continue
        now, before, older = history[-1], history[-2], history[-3]
        current = _extrapolate(now, before, users, rounds)
        previous = _extrapolate(before, older, users, rounds)
        if _settled(current, previous, watch, tolerance):
            estimate = current
            break
    steps.close()
    return estimate


def _extrapolate(now: "graph.PageRankRound", before: "graph.PageRankRound", users: int, rounds: int) -> DataFrame:
    ratio = min(now.l1_change / before.l1_change, 0.999) if before.l1_change else 0.0
    tail = sum(ratio**j for j in range(1, rounds - now.round + 1))
    joined = now.values.join(before.values.withColumnRenamed("value", "prev"), "user_id")
    est = joined.select("user_id", (F.col("value") + (F.col("value") - F.col("prev")) * F.lit(tail)).alias("value"))
    total = now.total + (now.total - before.total) * tail
    return est.select("user_id", (F.col("value") * F.lit(float(users)) / F.lit(float(total))).alias("rank"))


def _settled(current: DataFrame, previous: DataFrame, watch: int, tolerance: float) -> bool:
    top = current.orderBy(F.desc("rank"), F.asc("user_id")).limit(watch).collect()
    ids = [r["user_id"] for r in top]
    before = {r["user_id"]: r["rank"] for r in previous.where(F.col("user_id").isin(ids)).collect()}
    return all(u in before and abs(r - before[u]) <= tolerance * abs(r) for u, r in ((x["user_id"], x["rank"]) for x in top))
