"""A folder of input tables, one Parquet table per name.

The inputs of the recommender:

* ``post_lines``: raw post dump lines (``line``);
* ``follow_lines``: raw follow-list lines (``line``);
* ``term_count_lines``: LIBSVM term counts per post (``line``);
* ``post_topics``: stored topic mixtures (``post_id``, ``topics``);
* ``seed_lines``: LIBSVM lines of posts each reader liked (``reader_id``, ``line``);
* ``post_topics_next``: mixtures stored by the model run after that of ``post_topics``;
* ``post_authors``: who wrote each post (``post_id``, ``author_id``);
* ``post_likes``: the log of likes (``reader_id``, ``post_id``, ``liked_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microrec.sources.follows import read_follows
from microrec.sources.libsvm import read_seeds, read_term_vectors
from microrec.sources.lines import read_lines, spread
from microrec.sources.posts import read_posts
from microrec.sources.topic_vectors import as_topic_table


class Tables:
    """Typed access to the input tables under ``root`` (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    # raw tables
    def follow_lines(self) -> DataFrame:
        return read_lines(self.spark, self.path("follow_lines"), "parquet")

    def post_lines(self) -> DataFrame:
        return read_lines(self.spark, self.path("post_lines"), "parquet")

    def term_count_lines(self) -> DataFrame:
        return read_lines(self.spark, self.path("term_count_lines"), "parquet")

    def seed_lines(self) -> DataFrame:
        return self.spark.read.parquet(self.path("seed_lines")).select(
            F.col("reader_id").cast("bigint"), F.col("line").cast("string")
        )

    def post_topics(self) -> DataFrame:
        return spread(as_topic_table(self.spark.read.parquet(self.path("post_topics"))))

    def post_topics_next(self) -> DataFrame:
        return spread(as_topic_table(self.spark.read.parquet(self.path("post_topics_next"))))

    def post_authors(self) -> DataFrame:
        return self.spark.read.parquet(self.path("post_authors")).select("post_id", "author_id")

    def post_likes(self) -> DataFrame:
        return self.spark.read.parquet(self.path("post_likes")).select("reader_id", "post_id", "liked_at")

    # parsed views
    def edges(self) -> DataFrame:
        return read_follows(self.follow_lines())

    def posts(self) -> DataFrame:
        return read_posts(self.post_lines())

    def seeds(self) -> DataFrame:
        return read_seeds(self.seed_lines())

    def term_vectors(self) -> DataFrame:
        return read_term_vectors(self.term_count_lines())
