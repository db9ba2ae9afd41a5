"""Approximate graph answers stay within their stated error bounds."""

import math
import random

from microrec.operators import approx, graph


def skewed_edges(spark, n=20000, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        src = rnd.randint(1, 3000)
        r = rnd.random()
        if r < 0.10:
            dst = 1_000_000  # one account followed by a tenth of all edges
        elif r < 0.16:
            dst = 1_000_000 + rnd.randint(1, 6)
        else:
            dst = rnd.randint(1, 3000)
        rows.append((src, dst))
    rows += rows[:300]  # repeated lines
    return spark.createDataFrame(rows, "src bigint, dst bigint"), rows


def test_graph_size(spark):
    df, rows = skewed_edges(spark)
    got = approx.graph_size(df).first()
    users = len({u for e in rows for u in e})
    pairs = len(set(rows))
    assert got["edges"] == len(rows)
    assert abs(got["users"] - users) <= 0.02 * users
    assert abs(got["pairs"] - pairs) <= 0.02 * pairs
    assert got["pairs"] <= got["edges"]


def test_graph_size_is_exact_when_small(spark):
    rows = [(i, (i * 7) % 500) for i in range(900)]
    got = approx.graph_size(spark.createDataFrame(rows, "src bigint, dst bigint")).first()
    assert got["users"] == len({u for e in rows for u in e})
    assert got["pairs"] == len(set(rows))


def test_follower_quantiles(spark):
    df, rows = skewed_edges(spark)
    users = sorted({u for e in rows for u in e})
    indeg = {u: 0 for u in users}
    for _, d in rows:
        indeg[d] += 1
    values = sorted(indeg.values())
    n = len(values)
    got = {r["q"]: r["in_edges"] for r in approx.follower_quantiles(df).collect()}
    assert got[1.0] == values[-1]
    for q in (0.5, 0.9, 0.99, 0.999):
        lo, hi = values.index(got[q]), n - 1 - values[::-1].index(got[q])
        # some rank holding this value lies within 0.01 N of q N
        assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n


def test_heavily_followed(spark):
    df, rows = skewed_edges(spark)
    total = len(rows)
    exact = {}
    for _, d in rows:
        exact[d] = exact.get(d, 0) + 1
    got = {r["user_id"]: r["in_edges"] for r in approx.heavily_followed(df.repartition(6)).collect()}
    for u, c in exact.items():
        if c >= 0.005 * total:
            assert u in got
        if c < 0.004 * total:
            assert u not in got
    for u, c in got.items():
        assert abs(c - exact[u]) <= 0.001 * total


def test_approximate_pagerank(spark):
    df, _ = skewed_edges(spark, n=4000)
    exact = {r["user_id"]: r["rank"] for r in graph.pagerank(df).ranks.collect()}
    est = {r["user_id"]: r["rank"] for r in approx.approximate_pagerank(df).collect()}
    top = sorted(exact, key=lambda u: -exact[u])[:11]
    for u in top:
        assert math.isclose(est[u], exact[u], rel_tol=0.01)


def test_approx_neighbours_recall(spark, data_root):
    from microrec.operators import content
    from microrec.sources.topic_vectors import read_topic_vectors

    table = read_topic_vectors(spark, f"{data_root}/sf0.001/post_topics.parquet")
    exact, approx_rows = {}, {}
    for r in content.post_neighbours(table).collect():
        exact.setdefault(r["post_id"], set()).add(r["neighbour_id"])
    for r in content.approx_post_neighbours(table).collect():
        approx_rows.setdefault(r["post_id"], []).append((r["position"], r["neighbour_id"], r["cosine"]))
    recalls = [len(exact[p] & {n for _, n, _ in approx_rows.get(p, [])}) / len(exact[p]) for p in exact]
    assert sum(recalls) / len(recalls) >= 0.9
    for p, lst in approx_rows.items():
        assert all(n != p for _, n, _ in lst)
        if len({pos for pos, _, _ in lst}) < len(lst):
            continue  # an id with two vectors has two lists under the same id
        cos = [round(c, 12) for _, _, c in sorted(lst)]  # ranking compares 12 decimals
        assert cos == sorted(cos, reverse=True)


def test_index_search_equals_exact_top_posts(spark, tmp_path):
    import random

    from microrec.operators import content

    rnd = random.Random(4)
    rows = [(i, [rnd.choice([0.0, 0.05, 0.2, 0.7]) for _ in range(6)]) for i in range(400)] + [(999, [0.0] * 6)]
    table = spark.createDataFrame(rows, "post_id bigint, topics array<double>")
    seeds = spark.createDataFrame([(i,) for i in (1, 2, 3, 50)], "post_id bigint")
    profile, _ = content.profile_vector(table, seeds)
    content.build_topic_index(table, str(tmp_path / "index"))
    got = [(r["position"], r["post_id"]) for r in content.approx_top_posts(str(tmp_path / "index"), profile, seeds, 10).collect()]
    want = [(r["position"], r["post_id"]) for r in content.best_candidates(table, seeds, profile, 10).collect()]
    assert sorted(got) == sorted(want)
