"""Follow-graph analytics: users, degrees, PageRank and label propagation.

The graph is a directed multigraph of ``(src, dst)`` edges (src follows dst):
repeated lines are repeated edges and self-follows are edges.  Its users are the
distinct endpoints.

Both iterative algorithms are driver loops over DataFrames:

* the static part of the graph (weighted edge lists) is built once, partitioned and
  sorted by its join key and persisted;
* each round is a join against the current values plus an aggregation, in which an
  account followed by a large share of all edges never makes one huge group;
* values are always dealt to as many partitions as the edges, whatever the session's number
  of shuffle partitions is: otherwise Spark would shuffle all edges again in every round;
* edges of hot join keys are split off before anything is partitioned by that key: they
  lie spread by their other end and meet a broadcast of the few values that they need;
* rounds are cut with reliable checkpoints, so plans stay short and a lost executor recomputes
  little; the files of earlier rounds are deleted as the loop advances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from microrec.operators.skew import HotKeys, find_hot_keys
from microrec.session import RollingCheckpoints

PAGERANK_ROUNDS = 20
PAGERANK_RESET = 0.01
PROPAGATION_ROUNDS = 5
# Rounds between reliable checkpoints when no per-round figures are needed.
CHECKPOINT_EVERY = 5
# Edge rows per partition of the iterated graph state.
EDGES_PER_PARTITION = 2_000_000
# Rows that a task holds while it sums up what its edges pass on.
SUMS_AT_ONCE = 2_000_000


def loop_partitions(edges: DataFrame) -> int:
    """Partitions for a graph loop's state, from the number of edges.

    At least one per core, and as many as the edges need: every round repartitions
    explicitly (to keep edges and values co-partitioned), which adaptive execution
    neither shrinks nor splits.
    """
    spark = edges.sparkSession
    rows = edges.count()
    cores = spark.sparkContext.defaultParallelism
    wanted = -(-rows // EDGES_PER_PARTITION)
    return int(max(cores, wanted))


def follow_pairs(edges: DataFrame) -> DataFrame:
    """Repeated edges as one row: ``(src, dst, n)``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def graph_users(edges: DataFrame) -> DataFrame:
    """Every id at either end of an edge, once: ``(user_id)``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("user_id")).distinct()


def follower_counts(edges: DataFrame) -> DataFrame:
    """In- and out-edge counts of every user: ``(user_id, in_edges, out_edges)``.

    Multigraph counting: a repeated line counts each time, a self-follow once in
    each column.  One shuffle, with partial aggregation before it.
    """
    sides = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("user_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("src").alias("user_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("s")
    ).select("s.*")
    return sides.groupBy("user_id").agg(
        F.sum("i").cast("bigint").alias("in_edges"), F.sum("o").cast("bigint").alias("out_edges")
    )


# --------------------------------------------------------------------------- PageRank


@dataclass
class PageRankRun:
    """Result of :func:`pagerank`: final ``ranks`` and per-round convergence ``rounds``."""

    ranks: DataFrame  # user_id, rank (scaled to sum to N)
    values: DataFrame  # user_id, value (after the last round, unscaled)
    rounds: DataFrame  # round, l1_change, max_change, total


def transition_edges(pairs: DataFrame, hot: HotKeys) -> DataFrame:
    """``(src, dst, w)`` with ``w = multiplicity / outdegree(src)`` from pairs ``(src, dst, n)``.

    Pairs that lie by their source stay where they are; those of hot sources are never gathered.
    """
    degree = F.sum("n").over(Window.partitionBy("src"))
    edges = pairs.where(~hot.is_hot(F.col("src"))).select("src", "dst", (F.col("n") / degree).alias("w"))
    if not hot.keys:
        return edges
    popular = pairs.where(hot.is_hot(F.col("src")))
    degrees = popular.groupBy("src").agg(F.sum("n").alias("deg"))
    weighed = popular.join(F.broadcast(degrees), "src").select("src", "dst", (F.col("n") / F.col("deg")).alias("w"))
    return edges.unionByName(weighed)


def place_edges(edges: DataFrame, key: str, other: str, hot: HotKeys, partitions: int) -> tuple[DataFrame, DataFrame]:
    """Edges next to the values of their ``key``, and those of hot keys spread by their ``other`` end."""
    cold = edges.where(~hot.is_hot(F.col(key))).repartition(partitions, key)
    return cold, edges.where(hot.is_hot(F.col(key))).repartition(partitions, other)


def keep_edges(*tables: DataFrame) -> tuple[DataFrame, ...]:
    """Persist tables of :func:`place_edges` and fill them: Spark knows how they lie only from then on."""
    kept = tuple(table.persist(StorageLevel.MEMORY_AND_DISK) for table in tables)
    for table in kept:
        table.count()
    return kept


def meet_values(cold: DataFrame, popular: DataFrame, key: str, values: DataFrame, hot: HotKeys) -> DataFrame:
    """Both tables of :func:`place_edges` with the ``(user_id, ...)`` values of their ``key``."""
    met = cold.join(values, cold[key] == values["user_id"])
    if hot.keys:
        few = values.where(hot.is_hot(F.col("user_id")))  # at most one per partition
        met = met.unionByName(popular.join(F.broadcast(few), popular[key] == few["user_id"]))
    return met


def _sum_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of ``s`` by ``dst`` over the rows of one task."""

    def sums(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held).group_by("dst", use_threads=False).aggregate([("s", "sum")])
        return table.select(["dst", "s_sum"]).rename_columns(["dst", "s"]).to_batches()

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= SUMS_AT_ONCE:
            yield from sums(held)
            held, rows = [], 0
    if held:
        yield from sums(held)


def gather_sums(flow: DataFrame, partitions: int) -> DataFrame:
    """Sum of ``s`` for every ``dst``, dealt to ``partitions`` like the edges and values, in one shuffle.

    Tasks sum up their own rows first.  Spark does so too, but only before a shuffle to the session's number of
    partitions, after which the sums would have to move once more.
    """
    summed = flow.select("dst", "s").mapInArrow(_sum_in_task, "dst long, s double")
    return summed.repartition(partitions, "dst").groupBy("dst").agg(F.sum("s").alias("s"))


@dataclass
class PageRankRound:
    """Values after one round: ``values`` (user_id, value) and their sum."""

    round: int
    values: DataFrame
    total: float | None = None
    l1_change: float | None = None


def pagerank_rounds(
    edges: DataFrame,
    reset: float = PAGERANK_RESET,
    checkpoint_every: int = CHECKPOINT_EVERY,
    users: DataFrame | None = None,
    last: int | None = None,
    keep: int = 2,
):
    """Yield PageRank values round after round (values start at 1), up to round ``last``.

    The weighted edge list is built once and persisted.  Values are checkpointed every
    ``checkpoint_every`` rounds and in the last one; the files of all but the latest ``keep``
    checkpoints are deleted.  The caller may stop earlier.
    """
    # Repeated edges collapse into weights once; the weighted list is the only
    # copy of the graph the rounds read.
    pairs = follow_pairs(edges).persist(StorageLevel.MEMORY_AND_DISK)
    tables = [pairs]
    try:
        parts = loop_partitions(pairs)
        hot = find_hot_keys(pairs, "src", partitions=parts)
        near, spread = place_edges(pairs, "src", "dst", hot, parts)
        cold, popular = keep_edges(transition_edges(near, HotKeys("src", ())), transition_edges(spread, hot))
        if users is None:
            users = graph_users(pairs)
        # The user list is the static left side of every round, so a round reads the
        # previous round's values exactly once and unmaterialized rounds chain linearly.
        base = users.repartition(parts, "user_id").sortWithinPartitions("user_id").persist(StorageLevel.MEMORY_AND_DISK)
        tables += [cold, popular, base]
        checkpoints = RollingCheckpoints(keep)
        values = checkpoints.store(base.select("user_id", F.lit(1.0).alias("value")))
        yield PageRankRound(0, values)
        r = 0
        while last is None or r < last:
            r += 1
            flow = meet_values(cold, popular, "src", values, hot)
            incoming = gather_sums(flow.withColumn("s", F.col("w") * F.col("value")), parts)
            values = base.join(incoming, base["user_id"] == incoming["dst"], "left").select(
                "user_id",
                (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.col("s"), F.lit(0.0))).alias("value"),
            )
            # With hot keys a round reads the last one twice, so its plan must not grow.
            if hot.keys or r % checkpoint_every == 0 or r == last:
                values = checkpoints.store(values)
            yield PageRankRound(r, values)
    finally:
        for table in tables:
            table.unpersist()


def scale_ranks(values: DataFrame) -> DataFrame:
    """``rank = value * N / sum(values)``, so ranks sum to N."""
    totals = values.agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("t")).first()
    n, total = totals["n"], totals["t"]
    return values.select("user_id", (F.col("value") * F.lit(float(n)) / F.lit(float(total or 1.0))).alias("rank"))


def pagerank(
    edges: DataFrame,
    rounds: int = PAGERANK_ROUNDS,
    reset: float = PAGERANK_RESET,
    users: DataFrame | None = None,
    track_changes: bool = False,
    checkpoint_every: int = CHECKPOINT_EVERY,
) -> PageRankRun:
    """PageRank of a multigraph for exactly ``rounds`` rounds, values starting at 1.

    ``value(v) = reset + (1 - reset) * sum(value(u) * w(u, v))`` over edges into v,
    all users at once.  Value held by users with no out-edge is not passed on.  At
    the end ``rank = value * N / sum(values)``, so ranks sum to N.

    Values are checkpointed every ``checkpoint_every`` rounds (every round when
    ``track_changes`` asks for per-round convergence figures in ``rounds``).
    """
    every = 1 if track_changes else min(checkpoint_every, max(rounds, 1))
    stats = []
    previous = None
    for step in pagerank_rounds(edges, reset, every, users, last=rounds):
        if track_changes and previous is not None:
            moved = step.values.join(previous.withColumnRenamed("value", "prev"), "user_id")
            change = F.abs(F.col("value") - F.col("prev"))
            stats.append((step.round, *moved.agg(F.sum(change), F.max(change), F.sum("value")).first()))
        previous = step.values
    return PageRankRun(
        ranks=scale_ranks(previous),
        values=previous,
        rounds=edges.sparkSession.createDataFrame(stats, "round int, l1_change double, max_change double, total double"),
    )


# ------------------------------------------------------------------ label propagation


@dataclass
class PropagationRun:
    """Result of :func:`label_propagation`: final ``communities`` and per-round ``rounds``."""

    communities: DataFrame  # user_id, community
    rounds: DataFrame  # round, changed, communities


def vote_pairs(pairs: DataFrame) -> DataFrame:
    """Who votes for whom: ``(x, y, w)`` means x gets ``w`` votes for y's label.

    Direction is ignored: edge a→b gives a a vote for b's label and b a vote for
    a's.  A mutual follow is two votes and a self-follow two votes for one's own
    label, each in two rows.
    """
    mirrored = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("x"), F.col("dst").alias("y"), F.col("n").alias("w")),
                F.struct(F.col("dst").alias("x"), F.col("src").alias("y"), F.col("n").alias("w")),
            )
        ).alias("p")
    )
    return mirrored.select("p.*")


def elect_labels(votes: DataFrame, hot: HotKeys, partitions: int) -> DataFrame:
    """Every user's label with the most of the votes ``(x, label, w)``, the smallest on a tie: ``(user_id, label)``.

    Votes are shuffled once, to the user who gets them; those for hot users are summed up in every task first.
    """

    def elect(some: DataFrame) -> DataFrame:
        tally = some.groupBy("x", "label").agg(F.sum("w").alias("n"))
        best = tally.groupBy("x").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("label"))).alias("b"))
        return best.select(F.col("x").alias("user_id"), F.col("b.label").alias("label"))

    votes = votes.select("x", "label", "w")
    elected = elect(votes.where(~hot.is_hot(F.col("x"))).repartition(partitions, "x"))
    return elected.unionByName(elect(votes.where(hot.is_hot(F.col("x"))))) if hot.keys else elected


def label_propagation(
    edges: DataFrame,
    rounds: int = PROPAGATION_ROUNDS,
    track_changes: bool = False,
) -> PropagationRun:
    """Communities by synchronous majority vote over neighbours' labels.

    Every user starts with its own id as label; each round every user takes the
    label with the most votes, the smallest label on a tie, all at once.  Exactly
    ``rounds`` rounds run: labels need not settle.
    """
    pairs = follow_pairs(edges).persist(StorageLevel.MEMORY_AND_DISK)
    parts = loop_partitions(pairs)
    votes = vote_pairs(pairs)
    hot = find_hot_keys(votes, "y", partitions=parts)  # votes are mutual, so these also get the most
    # A popular account's voters are spread by voter; all others lie where their labels are.
    near, spread = (t.groupBy("x", "y").agg(F.sum("w").alias("w")) for t in place_edges(votes, "y", "x", hot, parts))
    cold, popular = keep_edges(near.sortWithinPartitions("y"), spread)

    checkpoints = RollingCheckpoints()
    users = graph_users(pairs).repartition(parts, "user_id")
    labels = checkpoints.store(users.select("user_id", F.col("user_id").alias("label")))
    stats = []
    for r in range(1, rounds + 1):
        previous = labels
        # Every user is an endpoint of some edge, so every user receives votes.
        labels = checkpoints.store(elect_labels(meet_values(cold, popular, "y", previous, hot), hot, parts))
        if track_changes:
            moved = labels.join(previous.withColumnRenamed("label", "prev"), "user_id")
            stats.append((r, *moved.agg(F.count_if(F.col("label") != F.col("prev")), F.count_distinct("label")).first()))
    for table in (pairs, cold, popular):
        table.unpersist()
    return PropagationRun(
        communities=labels.select("user_id", F.col("label").alias("community")),
        rounds=edges.sparkSession.createDataFrame(stats, "round int, changed bigint, communities bigint"),
    )
