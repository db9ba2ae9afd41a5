"""Raw follow lines ``<src> <dst>`` → typed edges ``(src, dst)``: user src follows dst.

Parsing rules (the crawler's follow-list format):

* split at every single space, dropping empty fields at the end of the line;
* at least two fields; the first two, each trimmed of characters up to U+0020,
  are decimal integers (optional sign, ASCII digits) within signed 64 bits;
* further fields (a crawl date) are ignored, so ``1 2``, ``1 2 ``, ``1 2\\r`` and
  ``1 2 20130405`` all give (1, 2).

Two spaces between the ids, a leading space, a tab separator, a single id or a
non-digit make the line malformed.  The graph is a multigraph: repeated lines
repeat and self-follows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microrec.functions.text import integer, integer_issue, strip_trailing, trim_control
from microrec.sources.lines import keep_where


def _fields(lines: DataFrame) -> DataFrame:
    """Split once, then trim once: ``line, n, a, b`` (number of fields, first two fields).

    Separate projections keep each regular expression evaluated once per line;
    Catalyst does not inline an expensive expression into several consumers.
    """
    parts = lines.select("line", F.split(strip_trailing(F.col("line"), " "), " ", 3).alias("p"))
    return parts.select(
        "line",
        F.size("p").alias("n"),
        trim_control(F.try_element_at("p", F.lit(1))).alias("a"),
        trim_control(F.try_element_at("p", F.lit(2))).alias("b"),
    )


def parse_follow_lines(lines: DataFrame) -> DataFrame:
    """Parse every line: ``line, src, dst, reason`` (reason NULL for a good line)."""
    f = _fields(lines)
    reason = (
        F.when(F.col("line") == "", F.lit("empty line"))
        .when(F.col("n") < 2, F.lit("too few fields"))
        .otherwise(F.coalesce(integer_issue(F.col("a"), "src"), integer_issue(F.col("b"), "dst")))
    )
    checked = f.select("line", "n", "a", "b", reason.alias("reason"))
    return checked.select(
        "line",
        F.when(F.col("reason").isNull(), integer(F.col("a"))).alias("src"),
        F.when(F.col("reason").isNull(), integer(F.col("b"))).alias("dst"),
        "reason",
    )


def read_follows(lines: DataFrame) -> DataFrame:
    """Well-formed lines as edges ``(src bigint, dst bigint)``, one per line."""
    f = _fields(lines)
    typed = f.select(
        F.when(F.col("n") >= 2, integer(F.col("a"))).alias("src"),
        F.when(F.col("n") >= 2, integer(F.col("b"))).alias("dst"),
    )
    return keep_where(typed, F.col("src").isNotNull() & F.col("dst").isNotNull())


def malformed_follow_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not a valid edge, unchanged, with the reason: ``(line, reason)``."""
    parsed = parse_follow_lines(lines).select("line", "reason")
    return keep_where(parsed, F.col("reason").isNotNull())
