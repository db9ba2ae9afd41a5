"""Raw post lines ``<post_id><TAB><text>`` → the posts table ``(post_id, content)``.

Parsing rules (the dump format of the post crawler):

* split at tab characters, dropping empty fields at the end of the line;
* the first field, trimmed of characters up to U+0020, is a number whose value is
  a whole number within signed 64 bits (``8.0`` and ``3.4E15`` load, ``8.5`` does
  not);
* the second field, trimmed the same way, is the content, or NULL when the line
  has no second field; further fields are ignored.

A line that does not give a post is *malformed*; ingest sets it aside in a
quarantine table with its reason instead of failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microrec.functions.text import strip_trailing, trim_control, whole_number, whole_number_issue
from microrec.sources.lines import keep_where

POSTS_COLUMNS = ("post_id", "content")


def _fields(lines: DataFrame) -> DataFrame:
    """Split once, then trim once: ``line, id_text, content`` (staged so each regex runs once)."""
    parts = lines.select("line", F.split(strip_trailing(F.col("line"), "\t"), "\t", 3).alias("p"))
    return parts.select(
        "line",
        trim_control(F.try_element_at("p", F.lit(1))).alias("id_text"),
        trim_control(F.try_element_at("p", F.lit(2))).alias("content"),
    )


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """Parse every line: ``line, post_id, content, reason`` (reason NULL for a good line)."""
    f = _fields(lines)
    reason = F.when(trim_control(F.col("line")) == "", F.lit("empty line")).otherwise(whole_number_issue(F.col("id_text")))
    return f.select("line", whole_number(F.col("id_text")).alias("post_id"), "content", reason.alias("reason"))


def read_posts(lines: DataFrame) -> DataFrame:
    """Well-formed lines as posts ``(post_id, content)``; repeated lines and ids all stay."""
    f = _fields(lines)
    typed = f.select(whole_number(F.col("id_text")).alias("post_id"), "content")
    return keep_where(typed, F.col("post_id").isNotNull())


def malformed_post_lines(lines: DataFrame) -> DataFrame:
    """Every line that cannot become a post, unchanged, with the reason: ``(line, reason)``."""
    parsed = parse_post_lines(lines).select("line", "reason")
    return keep_where(parsed, F.col("reason").isNotNull())


def post_line_quality(lines: DataFrame) -> DataFrame:
    """One-row health summary of a post dump.

    ``lines``, ``malformed``, ``posts`` (= lines − malformed), ``null_content``,
    ``blank_content``, ``distinct_ids`` and ``conflicting_ids`` (ids carrying two or
    more distinct non-NULL contents, compared exactly).  One pass: a per-id
    aggregate (malformed lines share the NULL id) and a global sum over it, both
    with map-side partial aggregation, so a hot id costs one row per task.
    """
    parsed = parse_post_lines(lines)
    good = F.col("reason").isNull()
    per_id = parsed.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~good).alias("bad"),
        F.count_if(good & F.col("content").isNull()).alias("nulls"),
        F.count_if(good & (F.col("content") == "")).alias("blanks"),
        F.count_distinct(F.when(good, F.col("content"))).alias("texts"),
    )

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per_id.agg(
        total("n").alias("lines"),
        total("bad").alias("malformed"),
        (total("n") - total("bad")).alias("posts"),
        total("nulls").alias("null_content"),
        total("blanks").alias("blank_content"),
        F.count_if(F.col("post_id").isNotNull()).alias("distinct_ids"),
        F.count_if(F.col("texts") >= 2).alias("conflicting_ids"),
    )
