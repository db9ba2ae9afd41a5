"""PageRank, label propagation and the user suggestions built on them."""

import math
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from microrec.operators import graph
from microrec.operators.skew import find_hot_keys
from microrec.session import checkpoint_dir

PAGERANK_EDGES = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 5), (5, 1)]
# Values after 20 rounds from Spark's own graph library, for reset 0.01 and 0.15.
PAGERANK_EXPECTED = {
    0.01: {1: 1.151059680897, 2: 0.963731199528, 3: 1.557014586836, 4: 0.977418906667, 5: 0.350775626071},
    0.15: {1: 1.146643383016, 2: 0.956207004561, 3: 1.444189972800, 4: 0.920235659296, 5: 0.532723980328},
}


def edges_df(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint")


@pytest.mark.parametrize("reset", [0.01, 0.15])
def test_pagerank_fixture(spark, reset):
    run = graph.pagerank(edges_df(spark, PAGERANK_EDGES), 20, reset)
    got = {r["user_id"]: r["rank"] for r in run.ranks.collect()}
    assert set(got) == set(PAGERANK_EXPECTED[reset])
    for u, v in PAGERANK_EXPECTED[reset].items():
        assert math.isclose(got[u], v, abs_tol=1e-9)
    assert math.isclose(sum(got.values()), 5.0, rel_tol=1e-12)


def test_pagerank_rounds_report(spark):
    run = graph.pagerank(edges_df(spark, PAGERANK_EDGES), 20, 0.01, track_changes=True)
    rounds = sorted(tuple(r) for r in run.rounds.collect())
    assert [r[0] for r in rounds] == list(range(1, 21))
    assert all(total <= 5.0 + 1e-9 for _, _, _, total in rounds)
    assert rounds[0][1] > rounds[-1][1]


def test_pagerank_matches_a_plain_python_recurrence(spark):
    import random

    rnd = random.Random(5)
    edges = [(rnd.randint(1, 40), rnd.choice([1, 2, 3, rnd.randint(1, 40)])) for _ in range(300)]
    run = graph.pagerank(edges_df(spark, edges), 7, 0.01)
    got = {r["user_id"]: r["rank"] for r in run.ranks.collect()}
    nodes = sorted({u for e in edges for u in e})
    out = {u: sum(1 for s, _ in edges if s == u) for u in nodes}
    value = {u: 1.0 for u in nodes}
    for _ in range(7):
        acc = {u: 0.0 for u in nodes}
        for s, d in edges:
            acc[d] += value[s] / out[s]
        value = {u: 0.01 + 0.99 * acc[u] for u in nodes}
    total = sum(value.values())
    for u in nodes:
        assert math.isclose(got[u], value[u] * len(nodes) / total, rel_tol=1e-9)


def test_edges_of_a_hot_source_are_spread(spark):
    edges = edges_df(spark, [(1, n) for n in range(2, 400)] + [(n, n % 50 + 1) for n in range(2, 700)])
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    hot = find_hot_keys(pairs, "src", partitions=8)
    assert hot.keys == (1,)
    cold, popular = graph.place_edges(graph.transition_edges(pairs, hot), "src", "dst", hot, 8)
    sizes = [r["count"] for r in popular.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 398 and len(sizes) == 8 and max(sizes) < 100
    assert cold.where("src = 1").isEmpty()
    got = {r["user_id"]: r["rank"] for r in graph.pagerank(edges, 3).ranks.collect()}
    value, out = dict.fromkeys(range(1, 700), 1.0), {1: 398}
    for _ in range(3):
        flow = dict.fromkeys(value, 0.0)
        for a, b in [(1, n) for n in range(2, 400)] + [(n, n % 50 + 1) for n in range(2, 700)]:
            flow[b] += value[a] / out.get(a, 1)
        value = {u: 0.01 + 0.99 * f for u, f in flow.items()}
    assert all(math.isclose(got[u], v * 699 / sum(value.values()), rel_tol=1e-9) for u, v in value.items())


@pytest.mark.parametrize("run", [lambda e: graph.pagerank(e, 12, checkpoint_every=2).ranks, lambda e: graph.label_propagation(e, 6).communities])
def test_loops_keep_two_rounds_on_disk(spark, run):
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir() or checkpoint_dir(spark)).path)
    before = set(folder.glob("rdd-*"))
    result = run(edges_df(spark, PAGERANK_EDGES))
    assert len(set(folder.glob("rdd-*")) - before) <= 2
    assert result.count() == 5


@pytest.fixture()
def other_width(spark):
    """A session whose shuffles are wider than the graph's own layout, and which never broadcasts by itself."""
    settings = {"spark.sql.shuffle.partitions": "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_pagerank_rounds_leave_the_edges_where_they_are(spark, other_width):
    edges = edges_df(spark, [(n, n * k % 97) for n in range(97) for k in (2, 3, 5)])
    for step in graph.pagerank_rounds(edges, checkpoint_every=5, last=5):
        if step.round == 3:
            plan = step.values._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin [src" in plan
            assert not re.search(r"Exchange hashpartitioning\(src#\d+L, \d+\), ENSURE_REQUIREMENTS", plan)


def test_sums_are_shuffled_once_after_each_task_summed_its_own(spark, other_width):
    pairs = spark.range(0, 12_000, 1, 3).select((F.col("id") % 5).alias("dst"), F.lit(0.5).alias("s"))
    sums = graph.gather_sums(pairs, 4)
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.index("Exchange") < plan.index("MapInArrow")
    assert sorted(map(tuple, sums.collect())) == [(user, 1200.0) for user in range(5)]


def test_votes_are_shuffled_once(spark, other_width):
    votes = spark.createDataFrame([(1, 7, 1), (1, 5, 1), (1, 5, 1), (2, 9, 2), (2, 4, 2)], "x bigint, label bigint, w bigint")
    for hot, shuffles in ((graph.HotKeys("x", ()), 1), (graph.HotKeys("x", (1,)), 3)):
        elected = graph.elect_labels(votes, hot, 8)
        plan = elected._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == shuffles
        assert {tuple(r) for r in elected.collect()} == {(1, 5), (2, 4)}


COMMUNITY_EDGES = (
    [(a, b) for a in range(1, 5) for b in range(1, 5) if a < b]
    + [(a, b) for a in range(5, 9) for b in range(5, 9) if a < b]
    + [(4, 5), (9, 10)]
)
LABELS_AFTER = {
    1: [2, 1, 1, 1, 4, 5, 5, 5, 10, 9],
    2: [1, 1, 1, 1, 5, 5, 5, 5, 9, 10],
    3: [1, 1, 1, 1, 5, 5, 5, 5, 10, 9],
    4: [1, 1, 1, 1, 5, 5, 5, 5, 9, 10],
    5: [1, 1, 1, 1, 5, 5, 5, 5, 10, 9],
}


@pytest.mark.parametrize("rounds", [1, 2, 3, 4, 5])
def test_label_propagation_fixture(spark, rounds):
    run = graph.label_propagation(edges_df(spark, COMMUNITY_EDGES), rounds)
    got = {r["user_id"]: r["community"] for r in run.communities.collect()}
    assert [got[u] for u in range(1, 11)] == LABELS_AFTER[rounds]


def test_label_changes(spark):
    run = graph.label_propagation(edges_df(spark, COMMUNITY_EDGES), 5, track_changes=True)
    rounds = {r["round"]: (r["changed"], r["communities"]) for r in run.rounds.collect()}
    assert rounds[1][1] == 6  # labels 1, 2, 4, 5, 9, 10
    assert rounds[5][0] == 2  # the lone pair keeps swapping


def test_popular_account_does_not_change_labels(spark):
    edges = [(i, 0) for i in range(1, 400)] + [(i, i % 7 + 1) for i in range(8, 400)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    labels = {i: i for i in range(400)}
    for _ in range(3):
        votes = {i: {} for i in labels}
        for a, b in edges:
            votes[a][labels[b]] = votes[a].get(labels[b], 0) + 1
            votes[b][labels[a]] = votes[b].get(labels[a], 0) + 1
        labels = {i: min(v, key=lambda x: (-v[x], x)) for i, v in votes.items()}
    got = graph.label_propagation(df, rounds=3).communities.collect()
    assert {r["user_id"]: r["community"] for r in got} == labels
