"""Exact top-k by inner product of integer weights, term at a time.

Within a cell, the vectors are turned into one posting list per component (term).  A query goes
through its own non-zero terms and scatters weight times posting into an array with one score
per vector; a partial selection then finds its best scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microrec.llm.vector_blocks import first_copies, search_blocks, usable


def best_in_cell(queries, query_ids, vectors, ids, k):
    kept = first_copies(vectors, ids, k + 1)
    order = kept[np.argsort(ids[kept])]
    ids, weights, queries = ids[order], vectors[order].astype(np.int64), queries.astype(np.int64)
    postings = [(at := np.flatnonzero(column), column[at]) for column in weights.T]
    postings = [(slice(None) if len(at) == len(ids) else at, weight) for at, weight in postings]
    places, others, scores = [], [], []
    for place, (query_id, query) in enumerate(zip(query_ids, queries)):
        score = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(query):
            at, weight = postings[term]
            score[at] += query[term] * weight
        open_to = np.flatnonzero(ids != query_id)
        if len(open_to) > k:
            least = np.partition(score[open_to], -k)[-k]
            open_to = open_to[score[open_to] >= least]
        best = open_to[np.argsort(-score[open_to], kind="stable")[:k]]  # stable: ties by smaller id
        places.append(np.full(len(best), place))
        others.append(ids[best])
        scores.append(score[best])
    return np.concatenate(places), np.concatenate(others), np.concatenate(scores)


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """Each query's ``k`` largest inner products with other vectors, as whole numbers.

    Inputs have columns ``id`` and ``vector``; a component ``x`` weighs ``floor(scale * x)``.
    Rows whose vector is null or empty or has null or non-finite components, or whose id is
    null, take no part; zero vectors do.  Sums of products must fit 64 bits.  Ids should be unique.
    """

    def weighed(df: DataFrame) -> DataFrame:
        vector = df["vector"].cast("array<double>")
        weights = F.transform(vector, lambda x: F.floor(x * scale).cast("double"))
        return df.where(usable(vector, non_zero=False) & df["id"].isNotNull()).select("id", weights.alias("vector"))

    return search_blocks(weighed(queries), weighed(vectors), k, best_in_cell, "long")
