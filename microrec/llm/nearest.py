"""Nearest neighbours by cosine with an int8 block matrix join.

Within a cell, unit vectors are rounded to int8 codes.  A product of code tiles gives every
cosine up to a known error; pairs whose upper bound stays below a query's k-th lower bound
are dropped, and the others are computed again in double precision.  Nothing is lost, so the
lists equal those of an exhaustive search.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame

from microrec.llm.vector_blocks import first_copies, search_blocks, usable

QUERY_TILE, VECTOR_TILE = 256, 4096


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of the unit vectors, their scales, and the norms of the codes' vectors and errors."""
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    rounded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(unit - rounded, axis=1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b`` in double precision."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest_in_cell(queries, query_ids, vectors, ids, k):
    kept = first_copies(vectors, ids, k + 1)
    vectors, ids = vectors[kept], ids[kept]
    # Products of codes stay whole numbers below 2**24 in float32 up to 1040 components.
    number = np.float32 if vectors.shape[1] <= 1040 else np.float64
    q_codes, q_scale, _, q_error = quantise(queries)
    v_codes, v_scale, v_norm, v_error = quantise(vectors)
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries]  # (cosine, -id): the worst kept pair is on top
    for a in range(0, len(queries), QUERY_TILE):
        rows = slice(a, a + QUERY_TILE)
        for b in range(0, len(vectors), VECTOR_TILE):
            cols = slice(b, b + VECTOR_TILE)
            tile = (q_codes[rows].astype(number) @ v_codes[cols].astype(number).T).astype(np.float64)
            tile *= q_scale[rows, None] * v_scale[cols]
            error = q_error[rows, None] * v_norm[cols] + v_error[cols] + 1e-9
            tile[query_ids[rows, None] == ids[cols]] = -np.inf
            least = tile - error
            bound = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] > k else np.full(len(tile), -2.0)
            full = [h[0][0] if len(h) == k else -2.0 for h in heaps[rows]]
            i, j = np.nonzero(tile + error >= np.maximum(bound, full)[:, None])
            for at, score, other in zip(i + a, cosines(queries[i + a], vectors[j + b]), ids[j + b]):
                entry = (score, -other)
                if len(heaps[at]) < k:
                    heapq.heappush(heaps[at], entry)
                elif entry > heaps[at][0]:
                    heapq.heapreplace(heaps[at], entry)
    found = [(at, -other, score) for at, heap in enumerate(heaps) for score, other in heap]
    place, other, score = zip(*found) if found else ((), (), ())
    return np.array(place, np.int64), np.array(other, np.int64), np.array(score, np.float64)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, itself left out.

    Inputs have columns ``id`` and ``vector`` (an array of numbers).  Rows whose vector is null,
    empty, zero or has null or non-finite components, or whose id is null, take no part.  Fewer
    than ``k`` other vectors give shorter lists.  Ids should be unique.
    """

    def clean(df: DataFrame) -> DataFrame:
        vector = df["vector"].cast("array<double>")
        return df.where(usable(vector, non_zero=True) & df["id"].isNotNull()).select("id", vector.alias("vector"))

    return search_blocks(clean(queries), clean(vectors), k, nearest_in_cell, "double")
