"""Content-based post recommendation over stored topic mixtures.

A reader's *interest profile* is the element-wise mean of the topic mixtures of
the posts they liked (their seeds).  Every other post is scored by the cosine
similarity of its mixture to the profile, and the best ones are recommended.

Scale notes:

* The profile is one vector of the topic count's width (50), so it is brought to
  the driver and compiled into the scoring expression as constants: scoring is a
  narrow, code-generated projection over the candidate table with no join.
* The k best candidates are found with Spark's top-k operator (per-partition
  heaps merged on the driver side of the plan), never with a full sort.
* Post text is joined only to the k winners, which are broadcast (k rows).
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from microrec.functions.vectors import argmax, cosine_to_constant, is_all_zero
from microrec.operators.ordering import top_k_per_group
from microrec.operators.similarity import top_k_matches

DEFAULT_READER = 7900004021
DEFAULT_K = 10


class NoSeedVectorError(ValueError):
    """Raised when none of a reader's seed posts has a stored topic vector."""


def seeds_of(seeds: DataFrame, reader_id: int) -> DataFrame:
    """Seed post ids of one reader, one row per seed line: ``(post_id)``."""
    return seeds.where(F.col("reader_id") == F.lit(reader_id)).select("post_id")


def seed_vectors(post_topics: DataFrame, reader_seeds: DataFrame) -> DataFrame:
    """Inner match of seed lines with topic rows: a seed listed twice matches twice."""
    return post_topics.join(reader_seeds.select("post_id"), "post_id", "inner").select("post_id", "topics")


def _mean_vector(col: str = "topics"):
    return vector_to_array(Summarizer.mean(array_to_vector(F.col(col))))


def interest_profile(post_topics: DataFrame, reader_seeds: DataFrame) -> DataFrame:
    """One row ``(profile array<double>, matched bigint)``: the mean of the matched vectors.

    Lazily evaluated; no row at all when no seed has a vector (grouping on a
    constant key yields no group for an empty input).
    """
    matched = seed_vectors(post_topics, reader_seeds)
    return (
        matched.groupBy(F.lit(1).alias("_all"))
        .agg(_mean_vector().alias("profile"), F.count(F.lit(1)).alias("matched"))
        .drop("_all")
    )


def profile_vector(post_topics: DataFrame, reader_seeds: DataFrame, reader_id: int | None = None) -> tuple[list[float], int]:
    """Compute a reader's profile and bring it to the driver (one vector of topic width).

    Raises :class:`NoSeedVectorError` when no seed has a vector.
    """
    row = interest_profile(post_topics, reader_seeds).first()
    if row is None or row["matched"] == 0:
        who = "" if reader_id is None else f" of reader {reader_id}"
        raise NoSeedVectorError(f"no seed post{who} has a stored topic vector; cannot build an interest profile")
    return [float(v) for v in row["profile"]], int(row["matched"])


def reader_profiles(post_topics: DataFrame, seeds: DataFrame) -> DataFrame:
    """Profiles of every reader in one pass: ``(reader_id, profile, matched)``.

    Readers without a matched vector get no row.  The mean is a partial
    aggregate, so a reader with a huge seed list costs one buffer per task.
    """
    return (
        seeds.select("reader_id", "post_id")
        .join(post_topics, "post_id", "inner")
        .groupBy("reader_id")
        .agg(_mean_vector().alias("profile"), F.count(F.lit(1)).alias("matched"))
    )


def candidate_posts(post_topics: DataFrame, reader_seeds: DataFrame) -> DataFrame:
    """Topic rows whose post is none of the reader's seeds, identical rows collapsed.

    A set difference on whole rows: a different post with a seed's vector stays.
    """
    seed_ids = reader_seeds.select("post_id").distinct()
    return post_topics.join(seed_ids, "post_id", "left_anti").distinct()


def score_posts(candidates: DataFrame, profile: list[float]) -> DataFrame:
    """``(post_id, cosine)`` for every candidate; NULL when a vector is all zeros."""
    return candidates.select("post_id", cosine_to_constant(F.col("topics"), profile).alias("cosine"))


# Scores are compared at this many decimals, so that cosines which are equal in exact
# arithmetic but differ in their last bits (summation order) still tie on the id.
SCORE_DIGITS = 12


def ranking_order(score: str = "cosine", key: str = "post_id") -> list:
    """Best first: highest score, NULL scores last, ties to the lower id."""
    return [F.round(F.col(score), SCORE_DIGITS).desc_nulls_last(), F.asc(key)]


def top_posts(scored: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k best scored posts with ``position`` 1..k: ``(position, post_id, cosine)``."""
    top = scored.orderBy(*ranking_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*ranking_order())).cast("int").alias("position"),
        "post_id",
        "cosine",
    )


def best_candidates(
    post_topics: DataFrame, reader_seeds: DataFrame, profile: list[float], k: int = DEFAULT_K
) -> DataFrame:
    """The same rows as ``top_posts(score_posts(candidate_posts(...)), k)``.

    Rows are scored before repeated ones collapse, so the shuffle carries an id, a score
    and a hash per row instead of whole vectors.
    """
    seed_ids = reader_seeds.select("post_id").distinct()
    scored = post_topics.select(
        "post_id", cosine_to_constant(F.col("topics"), profile).alias("cosine"), F.xxhash64("topics").alias("_vector")
    )
    return top_posts(scored.join(seed_ids, "post_id", "left_anti").distinct(), k)


def attach_content(top: DataFrame, posts: DataFrame) -> DataFrame:
    """Join post text to the winners only; a missing post drops out, a repeated one repeats."""
    return posts.join(F.broadcast(top), "post_id", "inner")


def recommend_posts(
    post_topics: DataFrame,
    reader_seeds: DataFrame,
    posts: DataFrame,
    k: int = DEFAULT_K,
    reader_id: int | None = None,
) -> DataFrame:
    """The k candidates closest to the reader's profile, with their text.

    ``(position, post_id, cosine, content)``; text is attached after the limit.
    """
    profile, _ = profile_vector(post_topics, reader_seeds, reader_id)
    top = best_candidates(post_topics, reader_seeds, profile, k)
    return attach_content(top, posts).select("position", "post_id", "cosine", "content")


def dominant_topics(post_topics: DataFrame) -> DataFrame:
    """Main topic of every distinct topic row: ``(post_id, topic, weight)``.

    ``topic`` is the zero-based position of the largest value (lowest on a tie),
    NULL for an all-zero vector, whose weight is 0.
    """
    rows = post_topics.select("post_id", "topics").distinct()
    return rows.select("post_id", argmax(F.col("topics")).alias("topic"), F.array_max("topics").alias("weight"))


def topic_popularity(post_topics: DataFrame) -> DataFrame:
    """Corpus coverage of every topic: ``(topic, posts, share)``.

    Over distinct, non-zero rows: ``posts`` counts rows whose dominant topic is the
    topic, ``share`` is the mean weight of the topic.
    """
    rows = post_topics.select("post_id", "topics").distinct().where(~is_all_zero(F.col("topics")))
    counts = rows.groupBy(argmax(F.col("topics")).alias("topic")).agg(F.count(F.lit(1)).alias("posts"))
    means = (
        rows.groupBy(F.lit(1).alias("_all"))
        .agg(_mean_vector().alias("mean"))
        .select(F.posexplode("mean").alias("topic", "share"))
    )
    return (
        means.join(F.broadcast(counts), "topic", "left")
        .select(F.col("topic").cast("int"), F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"), "share")
    )


def unscored_posts(posts: DataFrame, post_topics: DataFrame) -> DataFrame:
    """Distinct ids of posts with text but no stored topic vector: ``(post_id)``."""
    return posts.select("post_id").distinct().join(post_topics.select("post_id"), "post_id", "left_anti")


def orphan_topic_vectors(posts: DataFrame, post_topics: DataFrame) -> DataFrame:
    """Ids of topic rows whose post has no text, with their row count: ``(post_id, rows)``."""
    per_id = post_topics.groupBy("post_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_id.join(posts.select("post_id"), "post_id", "left_anti")


def validate_post_topics(post_topics: DataFrame, width: int = 50, tolerance: float = 1e-6) -> DataFrame:
    """Problems of stored topic vectors per post id: ``(post_id, problems array<string>)``.

    Codes: ``width`` (not exactly ``width`` values), ``value`` (negative, NaN or
    infinite), ``sum`` (outside 1 ± tolerance unless all zero) and ``conflict``
    (two or more different vectors for the id).  Ids without problems give no row.
    """
    t = F.col("topics")
    bad_value = F.exists(t, lambda v: (v < 0) | F.isnan(v) | (F.abs(v) == float("inf")) | v.isNull())
    total = F.aggregate(t, F.lit(0.0), lambda acc, v: acc + v)
    bad_sum = ~is_all_zero(t) & ~(F.abs(total - F.lit(1.0)) <= F.lit(tolerance))
    per_id = post_topics.groupBy("post_id").agg(
        F.max((F.size(t) != width).cast("int")).alias("w"),
        F.max(bad_value.cast("int")).alias("v"),
        F.max(bad_sum.cast("int")).alias("s"),
        F.count_distinct(t).alias("n"),
    )
    codes = F.array(
        F.when(F.col("n") > 1, F.lit("conflict")),
        F.when(F.col("s") == 1, F.lit("sum")),
        F.when(F.col("v") == 1, F.lit("value")),
        F.when(F.col("w") == 1, F.lit("width")),
    )
    problems = F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    return per_id.select("post_id", problems.alias("problems")).where(F.size("problems") > 0)


# ------------------------------------------------------------ many-to-many searches


NEIGHBOURS = 10
TOPIC_EXAMPLES = 10


def distinct_rows(post_topics: DataFrame) -> DataFrame:
    """Distinct ``(post_id, topics)`` rows."""
    return post_topics.select("post_id", "topics").distinct()


def post_neighbours(post_topics: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k most similar other posts of every distinct, non-zero topic row.

    ``(post_id, position, neighbour_id, cosine)``; an id with two vectors gets two
    lists under the same post_id.  Computed by the pruned exact search of
    :mod:`microrec.operators.similarity`.
    """
    return _neighbours(post_topics, k)


def _neighbours(post_topics: DataFrame, k: int, **search) -> DataFrame:
    rows = distinct_rows(post_topics).where(~is_all_zero(F.col("topics")))
    queries = rows.select(F.col("post_id").alias("qkey"), F.xxhash64("topics").alias("qtag"), F.col("topics").alias("qvec"))
    items = rows.select(F.col("post_id").alias("ikey"), F.col("topics").alias("ivec"))
    matches = top_k_matches(queries, items, k, exclude_same_key=True, **search)
    return matches.select(
        F.col("qkey").alias("post_id"), "position", F.col("ikey").alias("neighbour_id"), F.col("score").alias("cosine")
    )


def recommend_posts_all_readers(post_topics: DataFrame, seeds: DataFrame, posts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Seed-based recommendations for every reader at once, k per reader, with text.

    ``(reader_id, position, post_id, cosine, content)``.  Readers none of whose
    seeds has a vector get no rows.  Text is attached after the per-reader limit;
    rows sharing a position come from a repeated post.
    """
    top = reader_top_posts(post_topics, seeds, k)
    return top.join(posts, "post_id", "inner").select("reader_id", "position", "post_id", "cosine", "content")


def reader_top_posts(post_topics: DataFrame, seeds: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Every reader's k best candidates before text: ``(reader_id, position, post_id, cosine)``."""
    return posts_near_profiles(post_topics, reader_profiles(post_topics, seeds), seeds, k)


def posts_near_profiles(
    post_topics: DataFrame, profiles: DataFrame, seeds: DataFrame, k: int = DEFAULT_K, digits: int = SCORE_DIGITS
) -> DataFrame:
    """The k posts nearest to every profile ``(reader_id, profile)``, without the reader's seeds.

    Cosines are ranked at ``digits`` decimals.
    """
    queries = profiles.select(F.col("reader_id").alias("qkey"), F.lit(0).cast("bigint").alias("qtag"), F.col("profile").alias("qvec"))
    items = distinct_rows(post_topics).select(F.col("post_id").alias("ikey"), F.col("topics").alias("ivec"))
    exclusions = seeds.select(F.col("reader_id").alias("qkey"), F.col("post_id").alias("ikey")).distinct()
    top = top_k_matches(queries, items, k, exclusions=exclusions, digits=digits)
    return top.select(F.col("qkey").alias("reader_id"), "position", F.col("ikey").alias("post_id"), F.col("score").alias("cosine"))


def post_reach(post_topics: DataFrame, seeds: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """How many readers have each post among their k best candidates: ``(post_id, readers)``.

    Posts that appear in many lists crowd out everything else; this is the input
    for spotting them.  Posts in no list give no row.
    """
    top = reader_top_posts(post_topics, seeds, k)
    return top.groupBy("post_id").agg(F.count_distinct("reader_id").alias("readers"))


def _topic_top_rows(k: int):
    import numpy as np
    import pandas as pd

    def run(batches):
        best = None
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.drop_duplicates(subset=["post_id", "vh"])
            W = np.stack(pdf["topics"].to_numpy()).astype(np.float64)
            ids = pdf["post_id"].to_numpy(np.int64)
            vh = pdf["vh"].to_numpy(np.int64)
            n, width = W.shape
            r, t = np.nonzero(W > 0)
            cand = pd.DataFrame({"topic": t.astype(np.int32), "post_id": ids[r], "vh": vh[r], "weight": W[r, t]})
            if best is not None:
                cand = pd.concat([best, cand], ignore_index=True).drop_duplicates(subset=["topic", "post_id", "vh"])
            cand = cand.sort_values(["topic", "weight", "post_id"], ascending=[True, False, True], kind="mergesort")
            best = cand.groupby("topic", sort=False).head(k)
        if best is not None:
            yield best[["topic", "post_id", "vh", "weight"]]

    return run


def topic_top_posts(post_topics: DataFrame, k: int = TOPIC_EXAMPLES) -> DataFrame:
    """For every topic, the k distinct rows with the largest weight on it.

    ``(topic, position, post_id, weight)``; ties to the lower post_id; zero weights
    are never kept.  Each task keeps its own k best rows per topic (a few hundred
    rows), and only those are shuffled and merged.
    """
    rows = post_topics.select("post_id", "topics", F.xxhash64("topics").alias("vh"))
    partial = rows.mapInPandas(_topic_top_rows(k), schema="topic int, post_id bigint, vh bigint, weight double")
    merged = partial.dropDuplicates(["topic", "post_id", "vh"])
    top = top_k_per_group(
        merged, ["topic"], [F.desc("weight"), F.asc("post_id")], k
    )
    return top.select("topic", "position", "post_id", "weight")


# ------------------------------------------------------------ approximate searches

#: Posts per wanted neighbour that the approximate search looks at.
CANDIDATES_PER_NEIGHBOUR = 20


def approx_post_neighbours(post_topics: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Ten similar posts per post from the blocks of posts nearest to it.

    The first pass of :func:`post_neighbours` alone, over blocks that hold about
    ``CANDIDATES_PER_NEIGHBOUR * k`` posts: cosines are exact, but lists may miss neighbours filed
    elsewhere.
    """
    return _neighbours(post_topics, k, exact=False, first_look=CANDIDATES_PER_NEIGHBOUR)


def build_topic_index(post_topics: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Store distinct topic rows filed by dominant topic, with per-bucket score bounds.

    Rows go to ``<path>/rows`` partitioned by ``bucket`` (all-zero rows under -1);
    ``<path>/bounds`` holds, per bucket, its row count and the element-wise maximum
    of its unit-length vectors.  Returns the bounds.
    """
    rows = distinct_rows(post_topics).select(
        "post_id", "topics", F.coalesce(argmax(F.col("topics")), F.lit(-1)).alias("bucket")
    )
    rows.write.mode(mode).partitionBy("bucket").parquet(f"{path}/rows")
    stored = rows.sparkSession.read.parquet(f"{path}/rows")
    unit = F.transform("topics", lambda x: x / F.sqrt(F.aggregate("topics", F.lit(0.0), lambda a, v: a + v * v)))
    bounds = (
        stored.where(F.col("bucket") >= 0)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("rows"), vector_to_array(Summarizer.max(array_to_vector(unit))).alias("upper"))
    )
    zero = stored.where(F.col("bucket") < 0).groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).select(
        "bucket", "rows", F.lit(None).cast("array<double>").alias("upper")
    )
    bounds.unionByName(zero).write.mode(mode).parquet(f"{path}/bounds")
    return rows.sparkSession.read.parquet(f"{path}/bounds")


def approx_top_posts(
    index_path: str, profile: list[float], reader_seeds: DataFrame, k: int = DEFAULT_K, slack: float = 0.0,
    seed_rows: int = 0,
) -> DataFrame:
    """Top k posts for a profile from the topic index, reading only promising buckets.

    For non-negative vectors, ``upper · p / |p|`` bounds the cosine of every row in a
    bucket.  Buckets are read best bound first until they hold enough rows for k
    results; then every bucket whose bound reaches the k-th score found (plus
    ``slack``) is read as well.  With ``slack = 0`` the answer equals the exact one;
    a positive slack skips more buckets and can lose at most ``slack`` on the k-th
    score.  Bucket filters prune whole partitions of the stored index.  ``seed_rows``,
    the number of rows that the seeds match, sizes the first read.
    """
    import numpy as np

    spark = reader_seeds.sparkSession
    p = np.asarray(profile, dtype=float)
    pnorm = float(np.linalg.norm(p))
    rows = spark.read.parquet(f"{index_path}/rows")
    bounds = spark.read.parquet(f"{index_path}/bounds").collect()  # one row per topic: bounded
    seed_ids = reader_seeds.select("post_id").distinct()

    def scan(buckets):
        part = rows.where(F.col("bucket").isin(list(buckets))).join(seed_ids, "post_id", "left_anti")
        return part.select("post_id", cosine_to_constant(F.col("topics"), profile).alias("cosine"))

    if pnorm == 0 or (p < 0).any():
        chosen = [b["bucket"] for b in bounds]
        return top_posts(scan(chosen), k)
    scored_buckets = sorted(
        ((float(np.dot(np.asarray(b["upper"]), p)) / pnorm, b["bucket"], b["rows"]) for b in bounds if b["upper"] is not None),
        reverse=True,
    )
    first, held = [], 0
    need = k + seed_rows
    for bound, bucket, count in scored_buckets:
        if held >= need:
            break
        first.append(bucket)
        held += count
    found = top_posts(scan(first), k).collect() if first else []
    if len(found) >= k:
        kth = found[-1]["cosine"]
        rest = [b for bound, b, _ in scored_buckets if b not in first and bound >= kth + slack - 1e-12]
    else:
        rest = [b["bucket"] for b in bounds if b["bucket"] not in first]
    return top_posts(scan(first + rest), k) if rest else top_posts(scan(first), k)


SIMILAR_READERS = 5


def similar_readers(post_topics: DataFrame, seeds: DataFrame, k: int = SIMILAR_READERS) -> DataFrame:
    """Each reader's k readers with the closest interest profiles ("readers like you").

    ``(reader_id, position, similar_reader_id, cosine)``; ranked by cosine of the
    profiles, ties to the lower reader id.  Readers without a profile take no part.
    Uses the blocked exact search, so no reader pair is materialized.
    """
    profiles = reader_profiles(post_topics, seeds)
    queries = profiles.select(F.col("reader_id").alias("qkey"), F.lit(0).cast("bigint").alias("qtag"), F.col("profile").alias("qvec"))
    items = profiles.select(F.col("reader_id").alias("ikey"), F.col("profile").alias("ivec"))
    matches = top_k_matches(queries, items, k, exclude_same_key=True)
    return matches.select(
        F.col("qkey").alias("reader_id"), "position", F.col("ikey").alias("similar_reader_id"), F.col("score").alias("cosine")
    )
