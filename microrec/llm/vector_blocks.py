"""Search of many query vectors against many vectors in blocks of bounded size.

Queries and vectors are dealt to a grid of cells by their ids, whatever they contain: every
cell compares one group of queries with one slice of the vectors and keeps the best ``k`` of
each query, and Spark merges the cells' lists.  A cell never grows with the tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and vectors that meet in one cell.
QUERY_GROUP, VECTOR_SLICE = 4096, 16384

#: Maps (query vectors, query ids, vectors, ids, k) to arrays (query position, id, score).
Kernel = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    flat = np.asarray(pa.chunked_array(vectors).combine_chunks().flatten(), np.float64)
    return flat.reshape(len(vectors), -1)


def first_copies(vectors: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Positions of the ``keep`` smallest ids of every distinct vector.

    Copies have equal scores and ties go to smaller ids, so later copies can't be among the
    best ``keep - 1`` of any query.
    """
    rows = np.ascontiguousarray(vectors + 0.0)  # makes -0.0 and 0.0 the same bytes
    _, group = np.unique(rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return np.sort(order[place < keep])


def usable(vector: Column, non_zero: bool) -> Column:
    """True for vectors without null, NaN or infinite components (and not all zero)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    if non_zero:
        finite = finite & F.exists(vector, lambda x: x != 0)
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def search_blocks(
    queries: DataFrame, vectors: DataFrame, k: int, kernel: Kernel, score_type: str, slice_rows: int = VECTOR_SLICE
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's ``k`` best other vectors.

    Both inputs have columns ``id`` and ``vector``; vectors of different lengths never meet.
    Ties go to the smaller id.
    """
    groups = max(1, math.ceil(queries.count() / QUERY_GROUP))
    slices = max(1, math.ceil(vectors.count() / slice_rows))
    schema = f"query_id long, vec_id long, score {score_type}"
    number = pa.int64() if score_type == "long" else pa.float64()

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.select("id", "vector", F.size("vector").alias("width"), part.alias(own), every.alias(other))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(left) and len(right):
            query_ids, ids = np.asarray(left["id"]), np.asarray(right["id"])
            place, other, score = kernel(matrix(left["vector"]), query_ids, matrix(right["vector"]), ids, k)
            found = (query_ids[place], other, score)
        return pa.table([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), number))], ["query_id", "vec_id", "score"])

    cell = ["group", "slice", "width"]
    left = dealt(queries, "group", groups, "slice", slices).groupBy(*cell)
    right = dealt(vectors, "slice", slices, "group", groups).groupBy(*cell)
    best = left.cogroup(right).applyInArrow(meet, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
