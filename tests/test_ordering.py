"""Ranking helpers against plain Python."""

import random

from pyspark.sql import functions as F

from microrec.operators.ordering import number_rows, top_k_per_group


def test_number_rows(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(7)
    got = [(r["position"], r["id"]) for r in number_rows(df, [F.desc("v"), F.asc("id")]).collect()]
    want = [(p, i) for p, (_, i) in enumerate(sorted((-v, i) for i, v in rows), start=1)]
    assert sorted(got) == want


def test_top_k_per_group_with_a_huge_group(spark):
    rnd = random.Random(2)
    rows = [(0 if i % 3 else rnd.randint(1, 20), i, rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "g bigint, id bigint, v double")
    got = sorted(
        (r["g"], r["position"], r["id"])
        for r in top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3).collect()
    )
    want = []
    for g in sorted({r[0] for r in rows}):
        best = sorted((-v, i) for gg, i, v in rows if gg == g)[:3]
        want += [(g, p + 1, i) for p, (_, i) in enumerate(best)]
    assert got == want
