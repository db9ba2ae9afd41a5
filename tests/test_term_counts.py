"""Terms of posts, the vocabulary's order, and lines that topic training can read."""

import pytest

from microrec.operators.term_counts import post_terms
from microrec.plans import jobs
from microrec.sources.libsvm import read_term_vectors


@pytest.mark.parametrize(
    "content, terms",
    [
        ("好好好", ["好好", "好好"]),
        ("今天，天气", ["今天", "天气"]),
        ("今天//@某人:天气", ["今天"]),
        ("今http://t.cn/天气 很好", ["很好"]),
        ("今https://t.cn/a　天气", ["天气"]),
        ("天#话题#气很#好", ["气很"]),
        ("今@某人：天气@某人 很好@末尾", ["天气", "很好"]),
        ("a今b天\U00020000气", []),
        ("", []),
        (None, []),
    ],
)
def test_terms_of_a_post(spark, content, terms):
    posts = spark.createDataFrame([(content,)], "content string")
    assert posts.select(post_terms(posts.content)).first()[0] == terms


def test_vocabulary_and_lines(spark, tmp_path):
    posts = [(1, "天气天气"), (1, "天气天气"), (2, "天气，今天"), (3, None), (4, "很好"), (5, "今天今天")]
    out = jobs.build_term_counts(spark.createDataFrame(posts, "post_id long, content string"), str(tmp_path), size=3)
    vocabulary = spark.read.parquet(f"{tmp_path}/vocabulary").orderBy("index").collect()
    # Two posts each have the first two terms; of those in one post, the lowest code points come first.
    assert [tuple(r) for r in vocabulary] == [(1, "今天", 2), (2, "天气", 2), (3, "天今", 1)]
    assert sorted(map(tuple, out.result.collect())) == [(1, "1 2:2"), (2, "2 1:1 2:1"), (3, "3"), (4, "4"), (5, "5 1:2 3:1")]
    read = read_term_vectors(spark.read.text(f"{tmp_path}/lines").withColumnRenamed("value", "line"))
    assert {r.post_id: (r.terms, r.counts) for r in read.collect()}[5] == ([0, 2], [2.0, 1.0])


def test_no_posts(spark, tmp_path):
    nothing = spark.createDataFrame([], "post_id long, content string")
    assert jobs.build_term_counts(nothing, str(tmp_path)).result.count() == 0
