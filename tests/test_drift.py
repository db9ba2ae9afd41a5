"""Topic drift: pairing of renumbered topics, and profiles in the old numbering."""

import pytest

from microrec.operators.drift import pair_topics, topic_drift
from microrec.plans import queries

OLD = [(1, [0.8, 0.2, 0.0]), (2, [0.1, 0.9, 0.0]), (3, [0.0, 0.3, 0.7]), (3, [0.0, 0.3, 0.7]), (4, [0.0, 0.0, 0.0])]
ORDER = [2, 0, 1]  # new topic j is old topic ORDER[j]


@pytest.fixture()
def runs(spark):
    schema = "post_id bigint, topics array<double>"
    return spark.createDataFrame(OLD, schema), spark.createDataFrame([(p, [v[i] for i in ORDER]) for p, v in OLD], schema)


def test_renumbered_topics_are_paired(runs):
    assert pair_topics(*runs) == [1, 2, 0]


def test_renumbering_moves_no_profile(spark, runs):
    seeds = spark.createDataFrame([(7, 1), (7, 3), (8, 4), (9, 99)], "reader_id bigint, post_id bigint")
    found = {r["reader_id"]: r for r in topic_drift(*runs, seeds).collect()}
    assert set(found) == {7, 8}
    assert found[7]["before"] == pytest.approx(found[7]["after"]) and found[7]["cosine"] == pytest.approx(1)
    assert found[8]["cosine"] is None


def test_runs_without_common_posts(runs):
    old, new = runs
    assert pair_topics(old, new.where("post_id > 4")) == []


def test_every_reader_with_two_profiles(spark, data_root):
    rows = queries.topic_drift(spark, f"{data_root}/sf0.001").collect()
    assert rows and all(len(r["after"]) == 50 and None not in r["after"] for r in rows)
    assert sum(r["cosine"] for r in rows if r["cosine"] is not None) / len(rows) > 0.8
