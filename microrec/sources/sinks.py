"""Writers for stored tables and text reports.

Reports are Spark text folders written in report order: the rows are globally
sorted (range-partitioned), so part files follow one another in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microrec.operators.ordering import number_rows


def write_table(df: DataFrame, path: str, mode: str = "error") -> None:
    """Store a table as Parquet; the default mode refuses to replace an existing table."""
    df.write.mode(mode).parquet(path)


def decimal_text(col: Column, digits: int = 15) -> Column:
    """A double as plain decimal text (no exponent), NULL as an empty string."""
    return F.when(col.isNull(), "").otherwise(F.format_string(f"%.{digits}f", col))


def recommendation_lines(recommendations: DataFrame) -> DataFrame:
    """``post_id<TAB>cosine<TAB>content`` lines, best first: ``(position, line)``.

    ``recommendations`` carries ``position`` (rank among the kept candidates).
    NULL cosine or content become empty fields.
    """
    line = F.concat_ws(
        "\t",
        F.col("post_id").cast("string"),
        decimal_text(F.col("cosine")),
        F.coalesce(F.col("content"), F.lit("")),
    )
    ordered = recommendations.select("position", "post_id", "cosine", line.alias("line"))
    numbered = number_rows(ordered, [F.asc("position"), F.asc("post_id"), F.asc("line")], position="n")
    return numbered.select(F.col("n").alias("position"), "line")


def influencer_lines(top: DataFrame) -> DataFrame:
    """``<id> has rank: <rank>`` lines in position order: ``(position, line)``."""
    line = F.concat(F.col("user_id").cast("string"), F.lit(" has rank: "), decimal_text(F.col("rank"), 12))
    return top.select("position", line.alias("line"))


def related_user_lines(related: DataFrame) -> DataFrame:
    """``(id,community)`` lines in ascending id: ``(position, line)``."""
    line = F.format_string("(%d,%d)", F.col("user_id"), F.col("community"))
    numbered = number_rows(related.select("user_id", line.alias("line")), [F.asc("user_id")])
    return numbered.select("position", "line")


def write_report(lines: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``(position, line)`` rows as a text folder in position order."""
    lines.orderBy("position").select("line").write.mode(mode).text(path)
