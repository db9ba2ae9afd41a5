"""How readers' interest profiles move between the topic vectors of two model runs.

Each run numbers its topics independently, so topics are paired first, by how alike their
weights are over the posts that both runs scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microrec.operators.content import distinct_rows, reader_profiles


def _products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One task's sums of products of old and new weights, and of both runs' squares."""
    total = None
    for rows in batches:
        if len(rows):
            old, new = np.stack(rows["old"].to_numpy()), np.stack(rows["new"].to_numpy())
            own = np.vstack([old.T @ new, (old**2).sum(axis=0), (new**2).sum(axis=0)])
            total = own if total is None else total + own
    if total is not None:
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "s": total.ravel()})


def pair_topics(old: DataFrame, new: DataFrame) -> list[int]:
    """For every old topic its new partner: the most alike pair first, ties to the lower numbers.

    Likeness is the cosine of two topics' weights over all matching rows.  Only the summed
    matrix (topics by topics) reaches the driver.  Empty when no post is in both runs.
    """
    both = distinct_rows(old).withColumnRenamed("topics", "old").join(distinct_rows(new).withColumnRenamed("topics", "new"), "post_id")
    sums = both.select("old", "new").mapInPandas(_products, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).toPandas()
    if sums.empty:
        return []
    table = sums.pivot(index="i", columns="j", values="s").to_numpy()
    products, norms = table[:-2], np.sqrt(np.outer(table[-2], table[-1]))
    alike = np.round(np.divide(products, norms, out=np.zeros_like(products), where=norms > 0), 12)
    partner = [-1] * len(alike)
    taken = set()
    for i, j in zip(*np.unravel_index(np.argsort(-alike, axis=None, kind="stable"), alike.shape)):
        if partner[i] < 0 and j not in taken:
            partner[i] = int(j)
            taken.add(j)
    return partner


def topic_drift(old: DataFrame, new: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(reader_id, before, after, cosine)`` for every reader with a profile in both runs.

    ``after`` is the new profile in the old run's numbering; ``cosine`` is NULL when either
    profile is all zeros.
    """
    partner = pair_topics(old, new)
    before = reader_profiles(old, seeds).select("reader_id", F.col("profile").alias("before"))
    after = reader_profiles(new, seeds).select("reader_id", F.col("profile").alias("renumbered"))
    # Without common posts all topics are equally alike, so each keeps its number.
    renumbered = F.array(*(F.get("renumbered", F.lit(j)) for j in partner)) if partner else F.col("renumbered")
    both = before.join(after, "reader_id").select("reader_id", "before", renumbered.alias("after"))

    def dot(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    cosine = F.try_divide(dot("before", "after"), F.sqrt(dot("before", "before")) * F.sqrt(dot("after", "after")))
    return both.withColumn("cosine", F.when(cosine > 1.0, F.lit(1.0)).otherwise(cosine))
