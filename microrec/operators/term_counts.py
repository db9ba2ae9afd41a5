"""From post text to the vocabulary and term counts that topic training reads.

A term is two adjacent Chinese characters of the post's own words: reposted text, links, hashtags
and mentions don't count, and characters on both sides of one are not adjacent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VOCABULARY_SIZE = 8000

#: What is cut out of a post, in this order.
CUTS = (
    r"https?://[^\p{IsWhite_Space}]*",
    r"#[^#]*#",
    r"@[^\p{IsWhite_Space}:：]*",
)
# Stands where something was cut.  It is no white space, so a mention goes on behind it.
_GAP = "\u0001"
# Looks ahead, so that terms may overlap.
_TERM = r"(?=([\x{4E00}-\x{9FFF}]{2}))"


def post_terms(content: Column) -> Column:
    """All terms of a post in reading order, repeated ones included; none for NULL."""
    own = F.substring_index(F.coalesce(content, F.lit("")), "//@", 1)
    for cut in CUTS:
        own = F.regexp_replace(own, cut, _GAP)
    return F.regexp_extract_all(own, F.lit(_TERM), F.lit(1))


def build_vocabulary(terms: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The terms found in the most posts, numbered from 1: ``(index, term, posts)``.

    ``terms`` has one row per post with its ``terms``.  Ties go to the lower code points.
    """
    seen = terms.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("posts"))
    order = [F.desc("posts"), F.asc("term")]
    top = seen.orderBy(*order).limit(size)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("index"), "term", "posts")


def term_count_lines(terms: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One line ``<post_id> <index>:<count> ...`` for every row of ``terms (post_id, terms)``: ``(line)``.

    ``vocabulary`` lists the terms in the order of their indices; others are left out.
    """
    known = pa.array(vocabulary, pa.string())

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("terms")
            post = np.repeat(np.arange(len(batch)), np.asarray(found.value_lengths()))
            index = np.asarray(pc.fill_null(pc.index_in(found.flatten(), known), -1), np.int64) + 1
            width = len(known) + 1
            entry, times = np.unique((post * width + index)[index > 0], return_counts=True)
            fields = [[str(x)] for x in batch.column("post_id").to_pylist()]
            for own, i, n in zip((entry // width).tolist(), (entry % width).tolist(), times.tolist()):
                fields[own].append(f"{i}:{n}")
            yield pa.RecordBatch.from_arrays([pa.array([" ".join(x) for x in fields], pa.string())], ["line"])

    return terms.select("post_id", "terms").mapInArrow(lines, "line string")
