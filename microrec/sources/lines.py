"""Raw line inputs.

The jobs read line-oriented text (post dumps, follow lists, LIBSVM files).  A line
source is either a folder of text files or a Parquet table with a string column
``line`` holding the lines as they were read.  Both become a one-column
DataFrame ``line string``, so every parser works on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Keep the rows of ``df`` meeting ``cond`` without re-running how ``df`` was computed.

    A plain ``where`` on parsed columns is pushed below the parsing projection, and
    the optimizer then inlines every regular expression into the filter, parsing
    each line twice.  Here each row becomes an array of zero or one row, flattened
    by an outer generator (which gets no inferred filter); the final filter tests
    a marker the generator produces, so it cannot move below the parsing.
    """
    row = F.struct(F.lit(True).alias("_keep"), *[F.col(c) for c in df.columns])
    packed = df.select(F.when(cond, F.array(row)).alias("_rows"))
    return packed.select(F.inline_outer("_rows")).where(F.col("_keep")).drop("_keep")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large input is split by the file source into many partitions and passes
    through untouched; a small file with one row group would otherwise be parsed
    by a single task.  Checking the partition count plans the scan but runs nothing.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read raw lines from text files or from a Parquet ``line`` column.

    ``fmt`` is ``"text"`` or ``"parquet"``; by default a path ending in
    ``.parquet`` is read as Parquet and anything else as text.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "text")
    if fmt == "parquet":
        return spread(spark.read.parquet(path).select(F.col("line").cast("string").alias("line")))
    if fmt == "text":
        return spread(spark.read.text(path).select(F.col("value").alias("line")))
    raise ValueError(f"unknown line format {fmt!r}")
