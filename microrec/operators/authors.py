"""What authors and communities write about: stored topic mixtures joined with the follow graph.

``post_authors`` is ``(post_id, author_id)`` with one row per post, ``ranks`` the output of
PageRank and ``communities`` that of label propagation.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microrec.functions.vectors import is_all_zero
from microrec.operators.content import distinct_rows, dominant_topics
from microrec.operators.ordering import top_k_per_group
from microrec.operators.users import RANK_DIGITS

TOPIC_AUTHORS = 10


def influential_posts(post_topics: DataFrame, post_authors: DataFrame, ranks: DataFrame, k: int = TOPIC_AUTHORS) -> DataFrame:
    """For every topic, its k highest-ranked authors, each with their most typical post.

    ``(topic, position, author_id, rank, post_id, weight)``.  A post belongs to its dominant
    topic; the most typical one has the largest weight.  Ties go to the lower id.  Posts
    without an author and authors outside the follow graph are left out.
    """
    rows = dominant_topics(post_topics).where("topic is not null").join(post_authors, "post_id")
    # One row per author and topic is left before the ranks are joined.
    typical = rows.groupBy("topic", "author_id").agg(F.max(F.struct("weight", (-F.col("post_id")).alias("neg"))).alias("best"))
    ranked = typical.join(ranks.withColumnRenamed("user_id", "author_id"), "author_id")
    top = top_k_per_group(ranked, ["topic"], [F.round("rank", RANK_DIGITS).desc(), F.asc("author_id")], k)
    return top.select("topic", "position", "author_id", "rank", (-F.col("best.neg")).alias("post_id"), "best.weight")


def community_topics(post_topics: DataFrame, post_authors: DataFrame, communities: DataFrame) -> DataFrame:
    """Mean topic mixture of every community's posts: ``(community, authors, posts, topics)``.

    Every distinct non-zero topic row weighs the same.  Rows are averaged per author first, so
    that a large community costs one row per author and then one partial sum per task.
    """
    rows = distinct_rows(post_topics).where(~is_all_zero(F.col("topics"))).join(post_authors, "post_id")
    per_author = rows.groupBy(F.col("author_id").alias("user_id")).agg(
        Summarizer.mean(array_to_vector("topics")).alias("mean"), F.count(F.lit(1)).alias("n")
    )
    return (
        per_author.join(communities, "user_id")
        .groupBy("community")
        .agg(
            F.count(F.lit(1)).alias("authors"),
            F.sum("n").alias("posts"),
            vector_to_array(Summarizer.mean(F.col("mean"), F.col("n").cast("double"))).alias("topics"),
        )
    )
