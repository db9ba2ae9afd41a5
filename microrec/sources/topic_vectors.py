"""Stored topic mixtures ``(post_id, topics array<double>)``."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_topic_table(df: DataFrame) -> DataFrame:
    """Normalize a topic table to ``post_id bigint, topics array<double>``.

    Accepts either that shape or the shape a topic model writes
    (``label double``, ``topicDistribution vector``).
    """
    cols = {f.name: f.dataType for f in df.schema.fields}
    id_col = "post_id" if "post_id" in cols else "label"
    vec_col = "topics" if "topics" in cols else "topicDistribution"
    vec = F.col(vec_col)
    if isinstance(cols[vec_col], VectorUDT):
        vec = vector_to_array(vec)
    return df.select(F.col(id_col).cast("bigint").alias("post_id"), vec.cast("array<double>").alias("topics"))


def read_topic_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored topic-vector table from Parquet."""
    return as_topic_table(spark.read.parquet(path))
