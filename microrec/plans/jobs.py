"""The batch jobs of the recommender, from stored inputs to stored outputs.

Each job reads its inputs from paths, writes its results to paths and returns
the written results as DataFrames.  Malformed input lines never stop a job that
can set them aside: they go to a quarantine table ``(line, reason)``.

* :func:`ingest_posts` — raw post lines → posts table.
* :func:`build_term_counts` — posts → vocabulary and term-count lines.
* :func:`train_topics_job` — term-count lines → topic model, quality, topic
  descriptions and topic mixtures.
* :func:`recommend_posts_job` — topic mixtures, seeds and posts → top posts report.
* :func:`influential_users_job` — follow lines → PageRank top users report.
* :func:`related_users_job` — follow lines and a user id → community peers report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microrec.operators import content, graph, term_counts, topics, users
from microrec.session import cut_lineage, path_exists
from microrec.sources import sinks
from microrec.sources.follows import parse_follow_lines
from microrec.sources.libsvm import read_seeds, read_term_vectors
from microrec.sources.lines import read_lines
from microrec.sources.posts import parse_post_lines
from microrec.sources.topic_vectors import read_topic_vectors


@dataclass
class JobOutput:
    result: DataFrame
    quarantine: DataFrame | None = None


def ingest_posts(spark: SparkSession, lines_path: str, table_path: str, mode: str = "error") -> JobOutput:
    """Parse raw post lines into the posts table ``(post_id, content)`` and set malformed ones aside.

    Every line is parsed and written once: posts go to ``status=posts`` and malformed lines, with their
    reason, to ``status=malformed`` below ``table_path``.  With the default ``mode="error"`` an existing
    posts table is never replaced.
    """
    if mode == "error" and path_exists(spark, table_path):
        raise FileExistsError(f"posts table already exists: {table_path}")
    parsed = parse_post_lines(read_lines(spark, lines_path))
    malformed = F.col("reason").isNotNull()
    split = parsed.select(
        "post_id",
        "content",
        F.when(malformed, F.col("line")).alias("line"),
        "reason",
        F.when(malformed, "malformed").otherwise("posts").alias("status"),
    )
    split.write.mode(mode).partitionBy("status").parquet(table_path)
    stored = spark.read.schema(split.schema).parquet(table_path)
    return JobOutput(
        stored.where("status = 'posts'").select("post_id", "content"),
        stored.where("status = 'malformed'").select("line", "reason"),
    )


def build_term_counts(posts: DataFrame, path: str, size: int = term_counts.VOCABULARY_SIZE) -> JobOutput:
    """Write what topic training reads for ``posts (post_id, content)``; repeated rows count once.

    Below ``path``: ``lines`` as text, one line per post; ``vocabulary`` with each term's ``index`` and the
    ``posts`` that have it; and ``terms``, the terms of every post, which both are made from.  The result
    holds the written lines with their post ids: ``(post_id, line)``.
    """
    spark = posts.sparkSession
    found = posts.select("post_id", "content").distinct().select("post_id", term_counts.post_terms(F.col("content")).alias("terms"))
    found.write.parquet(f"{path}/terms")
    found = spark.read.schema("post_id bigint, terms array<string>").parquet(f"{path}/terms")
    term_counts.build_vocabulary(found, size).write.parquet(f"{path}/vocabulary")
    vocabulary = spark.read.schema("index int, term string, posts bigint").parquet(f"{path}/vocabulary")
    ordered = [r.term for r in vocabulary.orderBy("index").collect()]  # at most ``size`` terms
    term_counts.term_count_lines(found, ordered).write.text(f"{path}/lines")
    lines = spark.read.text(f"{path}/lines")
    return JobOutput(lines.select(F.substring_index("value", " ", 1).cast("bigint").alias("post_id"), F.col("value").alias("line")))


def _parsed_once(parsed: DataFrame) -> DataFrame:
    """Keep one parse of an input for both its good rows and its quarantine.

    Raw text is kept only for malformed lines, so the persisted copy is the typed
    table plus the (small) rejects.
    """
    slim = parsed.select(
        *[c for c in parsed.columns if c not in ("line", "reason")],
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
    )
    return slim.persist(StorageLevel.MEMORY_AND_DISK)


def parse_follows_with_quarantine(
    spark: SparkSession, follow_lines_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Parse follow lines once, write the malformed ones aside; return ``(edges, parsed)``.

    ``edges`` read the persisted ``parsed`` table; call ``parsed.unpersist()`` when done.
    """
    parsed = _parsed_once(parse_follow_lines(read_lines(spark, follow_lines_path)))
    sinks.write_table(parsed.where("reason IS NOT NULL").select("line", "reason"), quarantine_path)
    return parsed.where("reason IS NULL").select("src", "dst"), parsed


def train_topics_job(
    spark: SparkSession,
    term_lines_path: str,
    model_path: str,
    vectors_path: str,
    workdir: str,
    mode: str = "error",
    k: int = topics.TOPICS,
    max_iter: int = topics.ITERATIONS,
    seed: int = topics.SEED,
) -> topics.TrainedTopics:
    """Fit LDA on every term line and store the model and every line's topic mixture."""
    term_vectors = read_term_vectors(read_lines(spark, term_lines_path))
    return topics.train_topics(spark, term_vectors, workdir, model_path, vectors_path, mode, k, max_iter, seed)


def recommend_posts_job(
    spark: SparkSession,
    topics_path: str,
    seed_lines_path: str,
    posts_path: str,
    reader_id: int,
    report_path: str,
    k: int = content.DEFAULT_K,
) -> JobOutput:
    """Recommend k posts to one reader and write the tab-separated report, best first."""
    post_topics = read_topic_vectors(spark, topics_path)
    seed_lines = spark.read.parquet(seed_lines_path)
    seeds = content.seeds_of(read_seeds(seed_lines), reader_id)
    posts = spark.read.parquet(posts_path)
    recs = content.recommend_posts(post_topics, seeds, posts, k, reader_id)
    lines = sinks.recommendation_lines(recs)
    sinks.write_report(lines, report_path)
    return JobOutput(spark.read.text(report_path).withColumnRenamed("value", "line"))


def influential_users_job(
    spark: SparkSession,
    follow_lines_path: str,
    report_path: str,
    quarantine_path: str,
    n: int = users.INFLUENTIAL_COUNT,
    rounds: int = graph.PAGERANK_ROUNDS,
    reset: float = graph.PAGERANK_RESET,
) -> JobOutput:
    """Rank users by PageRank and write ``<id> has rank: <rank>`` for the n best."""
    edges, parsed = parse_follows_with_quarantine(spark, follow_lines_path, quarantine_path)
    try:
        run = graph.pagerank(edges, rounds, reset)
        top = cut_lineage(users.top_users(run.ranks, n))
    finally:
        parsed.unpersist()
    sinks.write_report(sinks.influencer_lines(top), report_path)
    return JobOutput(top, spark.read.parquet(quarantine_path))


def related_users_job(
    spark: SparkSession,
    follow_lines_path: str,
    user_id: int,
    report_path: str,
    quarantine_path: str,
    exclude_followed: bool = True,
    rounds: int = graph.PROPAGATION_ROUNDS,
) -> JobOutput:
    """List the user's community peers and write ``(id,community)`` lines in id order.

    Fails naming the user when the user is at no end of any valid edge.
    """
    edges, parsed = parse_follows_with_quarantine(spark, follow_lines_path, quarantine_path)
    try:
        run = graph.label_propagation(edges, rounds)
        related = cut_lineage(users.related_users(edges, run.communities, user_id, exclude_followed))
    finally:
        parsed.unpersist()
    sinks.write_report(sinks.related_user_lines(related), report_path)
    return JobOutput(related, spark.read.parquet(quarantine_path))
