"""Content recommendation: profiles, candidates, cosine scoring, top-k and text."""

import math
import random

import pytest
from pyspark.errors import PySparkException

from microrec.operators import content

TOPICS = [
    (1, [1.0, 0.0, 0.0]),
    (2, [0.0, 1.0, 0.0]),
    (3, [0.5, 0.5, 0.0]),
    (3, [0.5, 0.5, 0.0]),
    (4, [0.8, 0.1, 0.1]),
    (7, [1.0, 0.0, 0.0]),
    (8, [0.0, 1.0, 0.0]),
    (5, [0.0, 0.0, 1.0]),
    (6, [0.0, 0.0, 0.0]),
]


@pytest.fixture()
def topics(spark):
    return spark.createDataFrame(TOPICS, "post_id bigint, topics array<double>")


def seeds(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "post_id bigint")


def scores(spark, topics, ids):
    s = seeds(spark, ids)
    profile, _ = content.profile_vector(topics, s)
    return {r["post_id"]: r["cosine"] for r in content.score_posts(content.candidate_posts(topics, s), profile).collect()}


@pytest.mark.parametrize(
    "ids,expected",
    [
        ([1, 2], {3: 1.0, 4: 0.783349, 7: 0.707107, 8: 0.707107, 5: 0.0, 6: None}),
        ([1, 1, 2, 99], {3: 0.948683, 4: 0.935819, 7: 0.894427, 8: 0.447214, 5: 0.0, 6: None}),
    ],
)
def test_scores_and_order(spark, topics, ids, expected):
    got = scores(spark, topics, ids)
    assert set(got) == set(expected)
    for pid, value in expected.items():
        assert (got[pid] is None) if value is None else math.isclose(got[pid], value, abs_tol=1e-6)
    s = seeds(spark, ids)
    profile, _ = content.profile_vector(topics, s)
    top = content.top_posts(content.score_posts(content.candidate_posts(topics, s), profile), 10).collect()
    assert [r["post_id"] for r in top] == [3, 4, 7, 8, 5, 6]
    assert [r["position"] for r in top] == [1, 2, 3, 4, 5, 6]


def test_identical_rows_collapse(spark, topics):
    cands = content.candidate_posts(topics, seeds(spark, [1, 2])).collect()
    assert sorted(r["post_id"] for r in cands) == [3, 4, 5, 6, 7, 8]


def test_text_is_attached_after_the_limit(spark, topics):
    posts = spark.createDataFrame([(3, "three"), (7, "seven"), (7, "seven again"), (8, "eight")], "post_id bigint, content string")
    recs = content.recommend_posts(topics, seeds(spark, [1, 2]), posts, k=3).collect()
    # post 4 is among the three best but has no text, so it drops out; post 7 repeats
    assert sorted((r["post_id"], r["position"]) for r in recs) == [(3, 1), (7, 3), (7, 3)]


def test_no_matching_seed_fails(spark, topics):
    with pytest.raises(content.NoSeedVectorError):
        content.profile_vector(topics, seeds(spark, [99]))


def test_width_mismatch_fails(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0, 0.0])], "post_id bigint, topics array<double>")
    with pytest.raises(PySparkException, match="vector width"):
        content.score_posts(df, [1.0, 0.0]).collect()


def test_interest_profile_counts_repeats(spark, topics):
    row = content.interest_profile(topics, seeds(spark, [3, 1, 1])).first()
    # post 3 has two identical rows: both match; seed 1 is listed twice: both match
    assert row["matched"] == 4
    assert [round(v, 6) for v in row["profile"]] == [0.75, 0.25, 0.0]


def test_reader_profiles(spark, topics):
    s = spark.createDataFrame([(10, 1), (10, 2), (11, 99), (12, 4)], "reader_id bigint, post_id bigint")
    got = {r["reader_id"]: (r["matched"], [round(v, 6) for v in r["profile"]]) for r in content.reader_profiles(topics, s).collect()}
    assert got == {10: (2, [0.5, 0.5, 0.0]), 12: (1, [0.8, 0.1, 0.1])}


def test_dominant_topics_and_popularity(spark, topics):
    dom = {(r["post_id"], r["topic"], r["weight"]) for r in content.dominant_topics(topics).collect()}
    assert (3, 0, 0.5) in dom and (6, None, 0.0) in dom and (2, 1, 1.0) in dom
    pop = {r["topic"]: (r["posts"], r["share"]) for r in content.topic_popularity(topics).collect()}
    assert sum(p for p, _ in pop.values()) == 7
    assert math.isclose(sum(s for _, s in pop.values()), 1.0, abs_tol=1e-9)


def test_validate_post_topics(spark):
    rows = [
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [0.6, 0.6]),
        (3, [1.0]),
        (4, [-0.5, 1.5]),
        (5, [0.3, 0.7]),
        (5, [0.7, 0.3]),
        (6, [0.0, 0.0]),
        (7, [float("nan"), 1.0]),
    ]
    df = spark.createDataFrame(rows, "post_id bigint, topics array<double>")
    got = {r["post_id"]: r["problems"] for r in content.validate_post_topics(df, width=2).collect()}
    assert got == {2: ["sum"], 3: ["width"], 4: ["value"], 5: ["conflict"], 7: ["sum", "value"]}


def test_topic_top_posts_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for pid in range(200):
        v = [rnd.choice([0.0, 0.1, 0.2, 0.5]) for _ in range(4)]
        rows.append((pid, v))
        if pid % 17 == 0:
            rows.append((pid, v))  # an identical repeat
    df = spark.createDataFrame(rows, "post_id bigint, topics array<double>").repartition(5)
    got = sorted((r["topic"], r["position"], r["post_id"], r["weight"]) for r in content.topic_top_posts(df, 3).collect())
    distinct = sorted(set((p, tuple(v)) for p, v in rows))
    want = []
    for t in range(4):
        ranked = sorted((-v[t], p) for p, v in distinct if v[t] > 0)[:3]
        want += [(t, i + 1, p, -w) for i, (w, p) in enumerate(ranked)]
    assert got == sorted(want)


def test_best_candidates_equal_scoring_after_deduplication(spark):
    import random

    rnd = random.Random(9)
    rows = []
    for pid in range(300):
        v = [rnd.choice([0.0, 0.1, 0.3, 0.6]) for _ in range(4)]
        rows.append((pid, v))
        if pid % 7 == 0:
            rows.append((pid, v))  # identical repeat
        if pid % 31 == 0:
            rows.append((pid, [0.25, 0.25, 0.25, 0.25]))  # a second, different vector
    df = spark.createDataFrame(rows, "post_id bigint, topics array<double>").repartition(4)
    seed_ids = list(range(0, 300, 3))  # many seeds, some of them near the top
    s = seeds(spark, seed_ids)
    profile, _ = content.profile_vector(df, s)
    for k in (1, 10, 60):
        fast = [tuple(r) for r in content.best_candidates(df, s, profile, k).orderBy("position").collect()]
        slow = [tuple(r) for r in content.top_posts(content.score_posts(content.candidate_posts(df, s), profile), k).orderBy("position").collect()]
        assert [(p, i) for p, i, _ in fast] == [(p, i) for p, i, _ in slow]


def test_cosine_never_exceeds_one(spark):
    rnd = random.Random(9)
    vectors = [[rnd.random() for _ in range(50)] for _ in range(200)]
    for v in vectors[:5]:
        rows = [(i, [x * s for x in v]) for i, s in enumerate((1.0, 0.1, 0.3, 7.7))] + [(9, [0.0] * 50)]
        df = spark.createDataFrame(rows, "post_id bigint, topics array<double>")
        scores = {r["post_id"]: r["cosine"] for r in content.score_posts(df, v).collect()}
        assert scores.pop(9) is None and all(1 - 1e-12 <= s <= 1 for s in scores.values())
