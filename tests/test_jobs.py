"""Jobs from path to path: what they store, refuse and set aside, and their report lines."""

import pytest

from microrec.operators import quality
from microrec.plans import jobs, queries
from microrec.sources import sinks


def test_ingest_separates_malformed_lines(spark, lines_df, tmp_path):
    lines = ["1\thello", "2.0\t world \tmore", "2\t", "3", "", "mid\tcontent", "4.5\tx", "tail of a broken line"]
    lines_df(lines).write.parquet(f"{tmp_path}/lines.parquet")
    out = jobs.ingest_posts(spark, f"{tmp_path}/lines.parquet", f"{tmp_path}/posts")
    assert sorted(map(tuple, out.result.collect()), key=str) == [(1, "hello"), (2, "world"), (2, None), (3, None)]
    found = {r["line"]: r["reason"] for r in out.quarantine.collect()}
    assert set(found) == set(lines[4:]) and all(found.values())
    with pytest.raises(FileExistsError, match="posts table already exists"):
        jobs.ingest_posts(spark, f"{tmp_path}/lines.parquet", f"{tmp_path}/posts")
    assert out.result.count() == 4


def test_ingest_without_malformed_lines_or_any(spark, lines_df, tmp_path):
    lines_df(["1\ta"]).write.parquet(f"{tmp_path}/one.parquet")
    lines_df(["1\ta"]).where("false").write.parquet(f"{tmp_path}/none.parquet")
    for name, posts in (("one", 1), ("none", 0)):
        out = jobs.ingest_posts(spark, f"{tmp_path}/{name}.parquet", f"{tmp_path}/{name}-posts")
        assert (out.result.count(), out.quarantine.count()) == (posts, 0)


def test_graph_quality_scans_the_lines_once(spark, lines_df, tmp_path):
    lines_df(["1 2", "1 2", "2 2", "3 1", "x", "", "1  2"]).write.parquet(f"{tmp_path}/follows.parquet")
    found = quality.follow_graph_quality(spark.read.parquet(f"{tmp_path}/follows.parquet"))
    assert tuple(found.first()) == (7, 3, 4, 3, 1, 1, 3, 0)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert tuple(quality.follow_graph_quality(lines_df(["x"]).where("false")).first()) == (0,) * 8


def test_recommendation_report(spark, tmp_path):
    rows = [(2, 7, None, None), (1, 9, 0.5, "first"), (1, 9, 0.5, "again"), (3, 5, 1e-7, "tiny")]
    lines = sinks.recommendation_lines(spark.createDataFrame(rows, "position int, post_id bigint, cosine double, content string"))
    sinks.write_report(lines, f"{tmp_path}/report")
    assert [r.value for r in spark.read.text(f"{tmp_path}/report").collect()] == [
        "9\t0.500000000000000\tagain",
        "9\t0.500000000000000\tfirst",
        "7\t\t",
        "5\t0.000000100000000\ttiny",
    ]


def test_influencer_report(spark, tmp_path):
    top = spark.createDataFrame([(2, 7900002007, 1.25), (1, 7900001000, 12345.5)], "position int, user_id bigint, rank double")
    sinks.write_report(sinks.influencer_lines(top), f"{tmp_path}/report")
    assert [r.value for r in spark.read.text(f"{tmp_path}/report").collect()] == [
        "7900001000 has rank: 12345.500000000000",
        "7900002007 has rank: 1.250000000000",
    ]
