"""Named queries over a folder of input tables (see :mod:`microrec.plans.catalog`).

Every function takes ``(spark, tables_dir)`` plus optional parameters with the
production defaults, reads the whole input tables and returns a DataFrame.
Queries whose job must store something (a table, a report, a model) write it
below the session's checkpoint folder and return what was written.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microrec.operators import approx, authors, closeness, content, drift, graph
from microrec.plans import jobs
from microrec.plans.catalog import Tables
from microrec.session import cut_lineage, path_exists, scratch_path, workspace_path
from microrec.sources import sinks
from microrec.sources.follows import malformed_follow_lines
from microrec.sources.libsvm import malformed_term_count_lines, read_term_vectors as _read_term_vectors
from microrec.sources.libsvm import read_seeds as _read_seeds
from microrec.sources.posts import malformed_post_lines, post_line_quality as _post_line_quality

READER = content.DEFAULT_READER


# ------------------------------------------------------------------ readers


def ingest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse post lines into a stored posts table (malformed lines quarantined)."""
    t = Tables(spark, tables_dir)
    return jobs.ingest_posts(spark, t.path("post_lines"), scratch_path(spark, "ingest-posts")).result


def validate_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_post_lines(Tables(spark, tables_dir).post_lines())


def post_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _post_line_quality(Tables(spark, tables_dir).post_lines())


def read_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).edges()


def validate_follow_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_follow_lines(Tables(spark, tables_dir).follow_lines())


def read_term_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_term_vectors(Tables(spark, tables_dir).term_count_lines())


def validate_term_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_term_count_lines(Tables(spark, tables_dir).term_count_lines())


def read_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read_seeds(Tables(spark, tables_dir).seed_lines())


# ------------------------------------------------------------------ content


def _reader(t: Tables, reader_id: int) -> DataFrame:
    return content.seeds_of(t.seeds(), reader_id)


def seed_vectors(spark: SparkSession, tables_dir: str, reader_id: int = READER) -> DataFrame:
    t = Tables(spark, tables_dir)
    return content.seed_vectors(t.post_topics(), _reader(t, reader_id))


def interest_profile(spark: SparkSession, tables_dir: str, reader_id: int = READER) -> DataFrame:
    t = Tables(spark, tables_dir)
    profile, matched = content.profile_vector(t.post_topics(), _reader(t, reader_id), reader_id)
    return spark.createDataFrame([(profile, matched)], "profile array<double>, matched bigint")


def reader_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return content.reader_profiles(t.post_topics(), t.seeds())


def candidate_posts(spark: SparkSession, tables_dir: str, reader_id: int = READER) -> DataFrame:
    t = Tables(spark, tables_dir)
    return content.candidate_posts(t.post_topics(), _reader(t, reader_id))


def score_posts(spark: SparkSession, tables_dir: str, reader_id: int = READER) -> DataFrame:
    t = Tables(spark, tables_dir)
    seeds = _reader(t, reader_id)
    profile, _ = content.profile_vector(t.post_topics(), seeds, reader_id)
    return content.score_posts(content.candidate_posts(t.post_topics(), seeds), profile)


def top_posts(spark: SparkSession, tables_dir: str, reader_id: int = READER, k: int = content.DEFAULT_K) -> DataFrame:
    t = Tables(spark, tables_dir)
    seeds = _reader(t, reader_id)
    profile, _ = content.profile_vector(t.post_topics(), seeds, reader_id)
    return content.best_candidates(t.post_topics(), seeds, profile, k)


def recommend_posts(spark: SparkSession, tables_dir: str, reader_id: int = READER, k: int = content.DEFAULT_K) -> DataFrame:
    """Top k posts for one reader with their text; the report is written as well."""
    t = Tables(spark, tables_dir)
    # k winners with their text: materialized once for both the report and the result
    recs = cut_lineage(content.recommend_posts(t.post_topics(), _reader(t, reader_id), t.posts(), k, reader_id))
    sinks.write_report(sinks.recommendation_lines(recs), scratch_path(spark, "recommendations"))
    return recs.select("post_id", "cosine", "content")


def export_recommendations(spark: SparkSession, tables_dir: str, reader_id: int = READER) -> DataFrame:
    t = Tables(spark, tables_dir)
    recs = content.recommend_posts(t.post_topics(), _reader(t, reader_id), t.posts(), content.DEFAULT_K, reader_id)
    path = scratch_path(spark, "recommendations")
    lines = sinks.recommendation_lines(recs)
    sinks.write_report(lines, path)
    return lines


def dominant_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content.dominant_topics(Tables(spark, tables_dir).post_topics())


def topic_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content.topic_popularity(Tables(spark, tables_dir).post_topics())


def unscored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return content.unscored_posts(t.posts(), t.post_topics())


def orphan_topic_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return content.orphan_topic_vectors(t.posts(), t.post_topics())


def validate_post_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content.validate_post_topics(Tables(spark, tables_dir).post_topics())


# ------------------------------------------------------------------ graph


def graph_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.graph_users(Tables(spark, tables_dir).edges())


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.follower_counts(Tables(spark, tables_dir).edges())


def follow_graph_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    from microrec.operators.quality import follow_graph_quality as _quality

    return _quality(Tables(spark, tables_dir).follow_lines())


def pagerank(spark: SparkSession, tables_dir: str, rounds: int = graph.PAGERANK_ROUNDS, reset: float = graph.PAGERANK_RESET) -> DataFrame:
    return graph.pagerank(Tables(spark, tables_dir).edges(), rounds, reset).ranks


def pagerank_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.pagerank(Tables(spark, tables_dir).edges(), track_changes=True).rounds


def label_propagation(spark: SparkSession, tables_dir: str, rounds: int = graph.PROPAGATION_ROUNDS) -> DataFrame:
    return graph.label_propagation(Tables(spark, tables_dir).edges(), rounds).communities


def label_changes_per_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.label_propagation(Tables(spark, tables_dir).edges(), track_changes=True).rounds


def _typed_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the follow lines once and keep the typed edges for several graph passes."""
    return cut_lineage(Tables(spark, tables_dir).edges())


def post_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content.post_neighbours(Tables(spark, tables_dir).post_topics())


def recommend_posts_all_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return content.recommend_posts_all_readers(t.post_topics(), t.seeds(), t.posts())


def topic_top_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content.topic_top_posts(Tables(spark, tables_dir).post_topics())


# ------------------------------------------------------------------ topic model


def _topic_workspace(spark: SparkSession, tables_dir: str, table: str = "term_count_lines") -> str:
    """Folder for what derives from a table as it is now: a changed table gets another one."""
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(20,0)"))).first()
    digest = hashlib.sha1(f"{path} {state[0]} {state[1]}".encode()).hexdigest()[:12]
    return workspace_path(spark, f"topics-{digest}")


# ------------------------------------------------------------------ streaming


def _stream_dirs(spark: SparkSession, name: str) -> dict[str, str]:
    base = scratch_path(spark, name)
    return {k: f"{base}/{k}" for k in ("table", "quarantine", "checkpoint", "work")}


# ------------------------------------------------------------------ approximate answers


def approx_graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.graph_size(Tables(spark, tables_dir).edges())


def approx_follower_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.follower_quantiles(Tables(spark, tables_dir).edges())


def approx_top_followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavily_followed(Tables(spark, tables_dir).edges())


def approx_post_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content.approx_post_neighbours(Tables(spark, tables_dir).post_topics())


def approx_recommend_posts(spark: SparkSession, tables_dir: str, reader_id: int = READER, k: int = content.DEFAULT_K) -> DataFrame:
    """Top k posts for one reader from the bucketed topic index (built once per application)."""
    t = Tables(spark, tables_dir)
    seeds = _reader(t, reader_id)
    profile, matched = content.profile_vector(t.post_topics(), seeds, reader_id)
    ws = _topic_workspace(spark, tables_dir, "post_topics") + "-index"
    if not path_exists(spark, f"{ws}/bounds/_SUCCESS"):
        content.build_topic_index(t.post_topics(), ws, mode="overwrite")
    return content.approx_top_posts(ws, profile, seeds, k, seed_rows=matched)


def similar_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reader's five readers with the closest interest profiles."""
    t = Tables(spark, tables_dir)
    return content.similar_readers(t.post_topics(), t.seeds())


def post_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers per post among everyone's ten best candidates."""
    t = Tables(spark, tables_dir)
    return content.post_reach(t.post_topics(), t.seeds())


# ------------------------------------------------------------------ authors, likes and later runs


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely each user's contacts know each other."""
    return closeness.triangle_counts(_typed_edges(spark, tables_dir))


def build_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the vocabulary and the term-count lines of all posts, and return the lines with their post ids."""
    t = Tables(spark, tables_dir)
    return jobs.build_term_counts(t.posts(), scratch_path(spark, "term-counts")).result


def influential_posts(spark: SparkSession, tables_dir: str, k: int = authors.TOPIC_AUTHORS) -> DataFrame:
    """Every topic's most influential authors, each with their most typical post."""
    t = Tables(spark, tables_dir)
    return authors.influential_posts(t.post_topics(), t.post_authors(), graph.pagerank(t.edges()).ranks, k)


def community_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each community of the follow graph writes about."""
    t = Tables(spark, tables_dir)
    return authors.community_topics(t.post_topics(), t.post_authors(), graph.label_propagation(t.edges()).communities)


def topic_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each reader's profile moves from one topic-model run to the next."""
    t = Tables(spark, tables_dir)
    return drift.topic_drift(t.post_topics(), t.post_topics_next(), t.seeds())
