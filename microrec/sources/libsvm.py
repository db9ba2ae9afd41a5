"""LIBSVM lines: term counts per post and readers' seed posts.

A LIBSVM line is ``<label> <index>:<value> ...``.  In this data the label is a
post id.  Rules, as Spark's own LIBSVM reader applies them:

* lines are trimmed; empty lines and lines starting with ``#`` are skipped;
* tokens are separated by spaces (empty tokens are ignored);
* the label is a number with a whole value below 2^53 in magnitude, since the
  reader carries it as a double;
* every further token is ``index:value`` with a positive integer index, indices
  rising strictly within the line; stored indices are zero-based.

The parsers are plain SQL expressions.  Term vectors are kept as two arrays
(``terms``, ``counts``); :func:`to_sparse_vectors` turns them into MLlib vectors.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microrec.functions.text import DOUBLE_EXACT, trim_control, whole_number, whole_number_issue

_NUMBER_BODY = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_TERM_TOKEN = rf"^[+]?[0-9]{{1,10}}:{_NUMBER_BODY}\z"
_INT_MAX = 2**31 - 1


def _tokens(trimmed: Column) -> tuple[Column, Column]:
    raw = F.split(trimmed, " ")
    head = F.try_element_at(raw, F.lit(1))
    tail = F.filter(F.slice(raw, 2, F.greatest(F.size(raw) - 1, F.lit(0))), lambda t: t != "")
    return head, tail


def parse_term_count_lines(lines: DataFrame) -> DataFrame:
    """Parse LIBSVM lines: ``line, post_id, terms, counts, reason``; skipped lines vanish."""
    trimmed = trim_control(F.col("line"))
    head, tail = _tokens(trimmed)
    index_text = F.transform(tail, lambda t: F.substring_index(t, ":", 1))
    indices = F.transform(index_text, lambda t: t.try_cast("bigint"))
    values = F.transform(tail, lambda t: F.substring_index(t, ":", -1).try_cast("double"))
    bad_token = F.exists(tail, lambda t: ~t.rlike(_TERM_TOKEN))
    bad_index = F.exists(indices, lambda i: i.isNull() | (i < 1) | (i > _INT_MAX))
    not_rising = indices != F.array_sort(F.array_distinct(indices))
    reason = F.coalesce(
        whole_number_issue(head, DOUBLE_EXACT),
        F.when(bad_token, F.lit("token is not index:value")),
        F.when(bad_index, F.lit("index is not a positive integer")),
        F.when(not_rising, F.lit("indices do not rise strictly")),
    )
    return (
        lines.select("line", trimmed.alias("_t"), head.alias("_head"), indices.alias("_idx"), values.alias("_val"), reason.alias("reason"))
        .where((F.col("_t") != "") & ~F.col("_t").startswith("#"))
        .select(
            "line",
            F.when(F.col("reason").isNull(), whole_number(F.col("_head"), DOUBLE_EXACT)).alias("post_id"),
            F.when(F.col("reason").isNull(), F.transform("_idx", lambda i: (i - 1).cast("int"))).alias("terms"),
            F.when(F.col("reason").isNull(), F.col("_val")).alias("counts"),
            "reason",
        )
    )


def read_term_vectors(lines: DataFrame) -> DataFrame:
    """Term vectors ``(post_id, terms array<int>, counts array<double>)``, one row per line.

    A line that breaks the LIBSVM rules fails the query with the line in the message.
    """
    parsed = parse_term_count_lines(lines)
    fail = F.raise_error(F.concat(F.lit("malformed term-count line ("), F.col("reason"), F.lit("): "), F.col("line")))
    return parsed.select(
        F.when(F.col("reason").isNull(), F.col("post_id")).otherwise(fail.cast("bigint")).alias("post_id"),
        "terms",
        "counts",
    )


def malformed_term_count_lines(lines: DataFrame) -> DataFrame:
    """Lines the LIBSVM rules reject, unchanged, with the reason: ``(line, reason)``."""
    return parse_term_count_lines(lines).where(F.col("reason").isNotNull()).select("line", "reason")


def vector_width(term_vectors: DataFrame) -> int:
    """Width of the term vectors: the largest one-based index in the corpus."""
    row = term_vectors.agg(F.max(F.array_max("terms")).alias("w")).first()
    return 0 if row is None or row["w"] is None else int(row["w"]) + 1


def to_sparse_vectors(spark: SparkSession, term_vectors: DataFrame, width: int, path: str, mode: str = "error") -> DataFrame:
    """Store term vectors as MLlib sparse vectors at ``path`` and read them back.

    MLlib stores a vector as ``struct<type, size, indices, values>``; writing that
    struct and reading it with a vector schema yields a ``features`` column without
    any Python in the plan.  The stored copy also serves as the materialized
    training corpus of an iterative fit.  A term index at or beyond ``width`` fails.
    """
    too_wide = F.exists("terms", lambda i: i >= width)
    fail = F.raise_error(F.concat(F.lit(f"term index beyond vector width {width} for post "), F.col("post_id").cast("string")))
    features = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(width).cast("int").alias("size"),
        F.col("terms").alias("indices"),
        F.col("counts").alias("values"),
    )
    (
        term_vectors.select(
            F.when(too_wide, fail.cast("bigint")).otherwise(F.col("post_id")).alias("post_id"),
            features.alias("features"),
        )
        .write.mode(mode)
        .parquet(path)
    )
    schema = T.StructType([T.StructField("post_id", T.LongType()), T.StructField("features", VectorUDT())])
    return spark.read.schema(schema).parquet(path)


def parse_seed_lines(seed_lines: DataFrame) -> DataFrame:
    """Parse seed lines: ``reader_id, line, post_id, reason``; only the id of each line counts."""
    first = F.substring_index(trim_control(F.col("line")), " ", 1)
    return seed_lines.select(
        "reader_id",
        "line",
        whole_number(first, DOUBLE_EXACT).alias("post_id"),
        whole_number_issue(first, DOUBLE_EXACT).alias("reason"),
    )


def read_seeds(seed_lines: DataFrame) -> DataFrame:
    """Seeds ``(reader_id, post_id)``, one row per line, repeats kept.

    A line whose first token is not a whole number below 2^53 fails the query.
    """
    parsed = parse_seed_lines(seed_lines)
    fail = F.raise_error(F.concat(F.lit("malformed seed line ("), F.col("reason"), F.lit("): "), F.col("line")))
    return parsed.select(
        "reader_id",
        F.when(F.col("reason").isNull(), F.col("post_id")).otherwise(fail.cast("bigint")).alias("post_id"),
    )
