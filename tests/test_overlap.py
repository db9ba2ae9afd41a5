"""Top overlaps against plain counting, with popular posts, busy readers and ties."""

import random
from collections import Counter, defaultdict

import pytest

from microrec.operators import overlap


def expected(links, onward, k, least, only_new):
    reached = defaultdict(set)
    for via, other in onward:
        reached[via].add(other)
    own = defaultdict(set)
    for item, via in links:
        own[item].add(via)
    rows = []
    for item, vias in own.items():
        shared = Counter(other for via in vias for other in reached[via] if other != item)
        fit = [(-n, other) for other, n in shared.items() if n >= least and not (only_new and other in vias)]
        rows += [(item, place + 1, other, -n) for place, (n, other) in enumerate(sorted(fit)[:k])]
    return sorted(rows)


@pytest.fixture(scope="module")
def likes():
    rng = random.Random(8)
    pairs = [(reader, rng.randint(1, 80)) for reader in range(200) for _ in range(rng.randint(1, 12))]
    pairs += [(reader, 500) for reader in range(0, 200, 3)]  # a post liked by a third of all readers
    pairs += [(999, post) for post in range(1, 120)]  # a reader who likes nearly everything
    return pairs + pairs[:50]


@pytest.mark.parametrize("meetings", [overlap.GROUP_MEETINGS, 1500, 0])
def test_also_liked_equals_plain_counts(spark, monkeypatch, likes, meetings):
    monkeypatch.setattr(overlap, "GROUP_MEETINGS", max(meetings, 1))
    monkeypatch.setattr(overlap, "LIST_LINKS", 16)
    monkeypatch.setattr(overlap, "HUBS", 15)
    table = spark.createDataFrame(likes, "reader long, post long")
    links, onward = table.selectExpr("post as item", "reader as via"), table.selectExpr("reader as via", "post as other")
    got = overlap.top_overlaps(links, onward, 10, least=2)
    assert sorted(map(tuple, got.collect())) == expected([(p, r) for r, p in likes], likes, 10, 2, False)


@pytest.mark.parametrize("meetings", [overlap.GROUP_MEETINGS, 40])
def test_new_others_only(spark, monkeypatch, meetings):
    monkeypatch.setattr(overlap, "GROUP_MEETINGS", meetings)
    rng = random.Random(9)
    follows = [(rng.randint(1, 60), rng.choice([1, 2, rng.randint(1, 70)])) for _ in range(500)]
    follows = [(a, b) for a, b in follows if a != b]
    table = spark.createDataFrame(follows, "src long, dst long")
    got = overlap.top_overlaps(table.toDF("item", "via"), table.toDF("via", "other"), 4, only_new=True)
    assert sorted(map(tuple, got.collect())) == expected(follows, follows, 4, 1, True)


def test_no_links(spark):
    nothing = spark.createDataFrame([], "a long, b long")
    assert overlap.top_overlaps(nothing.toDF("item", "via"), nothing.toDF("via", "other"), 3).count() == 0
