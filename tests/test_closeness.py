"""Triangles against plain counting, with an account that a third of all follows go to."""

import random
from itertools import combinations

from microrec.operators.closeness import triangle_counts


def expected(edges):
    contacts = {user: set() for edge in edges for user in edge}
    for a, b in edges:
        if a != b:
            contacts[a].add(b)
            contacts[b].add(a)
    rows = []
    for user, own in contacts.items():
        n, closed = len(own), sum(b in contacts[a] for a, b in combinations(own, 2))
        rows.append((user, n, closed, closed / (n * (n - 1) / 2) if n > 1 else None))
    return sorted(rows)


def test_equals_plain_counts_whatever_the_direction(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 60), 7 if rng.random() < 0.33 else rng.randint(1, 60)) for _ in range(500)]
    edges += [(100, 100), (101, 102)] + edges[:40]
    rows = sorted(map(tuple, triangle_counts(spark.createDataFrame(edges, "src long, dst long")).collect()))
    assert rows == expected(edges)
    assert sum(r[2] for r in rows) % 3 == 0
    turned = spark.createDataFrame([(b, a) for a, b in edges], "src long, dst long")
    assert sorted(map(tuple, triangle_counts(turned).collect())) == rows


def test_no_edges(spark):
    assert triangle_counts(spark.createDataFrame([], "src long, dst long")).count() == 0
