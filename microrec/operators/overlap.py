"""Top-k by number of shared links: "liked by the same readers", "followed by those you follow".

Two link tables ``(item, via)`` and ``(via, other)`` give every item the others that it reaches through
most links.  The full product holds a row for every pair of links that meet, far more than
the result needs:

* Others with fewer links than asked for can't qualify and leave first.
* Items are dealt to groups by the number of their meetings, which are counted before anything
  is joined.  A group gets compact lists, counts in memory and returns ``k`` rows per item, so no
  pair of an item and another is ever written.
* An item with more meetings than a group may hold first meets the most linked others only.  Its
  k-th count there is a bar, and as no count exceeds an other's number of links, only others with
  that many links are joined and summed up, with partial sums in every task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microrec.operators.ordering import top_k_per_group
from microrec.session import scratch_path

#: Meetings of links that one group counts, on average, and links in one list.
GROUP_MEETINGS, LIST_LINKS = 1 << 19, 1024
#: The most linked others, which give the bars of items with many meetings.
HUBS = 2048

_SCHEMA = "item long, position int, other long, shared long"


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and the length of each list."""
    lists = lists.combine_chunks()
    return np.asarray(lists.flatten(), np.int64), np.asarray(lists.value_lengths().fill_null(0), np.int64)


def _count_group(k: int, least: int, only_new: bool):
    def count(links: pa.Table) -> pa.Table:
        items, n_items = _flat(links["items"])
        others, n_others = _flat(links["others"])
        item_ids, item = np.unique(items, return_inverse=True)
        other_ids, other = np.unique(others, return_inverse=True)
        meetings = n_items * n_others
        row = np.repeat(np.arange(len(links)), meetings)
        within = np.arange(len(row)) - np.repeat(np.cumsum(meetings) - meetings, meetings)
        first_item, first_other = np.cumsum(n_items) - n_items, np.cumsum(n_others) - n_others
        a = item[first_item[row] + within // n_others[row]]
        b = other[first_other[row] + within % n_others[row]]
        pair, shared = np.unique((a * len(other_ids) + b)[item_ids[a] != other_ids[b]], return_counts=True)
        fits = shared >= least
        if only_new and len(other_ids):
            via = np.repeat(np.asarray(links["via"], np.int64), n_items)
            place = np.minimum(np.searchsorted(other_ids, via), len(other_ids) - 1)
            fits &= ~np.isin(pair, (item * len(other_ids) + place)[other_ids[place] == via])
        pair, shared = pair[fits], shared[fits]
        a, b = np.divmod(pair, max(len(other_ids), 1))
        order = np.lexsort((b, -shared, a))  # ids were numbered in ascending order
        a, b, shared = a[order], b[order], shared[order]
        first = np.flatnonzero(np.diff(a, prepend=-1))
        position = np.arange(len(a)) - np.repeat(first, np.diff(np.append(first, len(a)))) + 1
        best = position <= k
        columns = (item_ids[a], position.astype(np.int32), other_ids[b], shared)
        return pa.table([pa.array(c[best]) for c in columns], ["item", "position", "other", "shared"])

    return count


def top_overlaps(
    links: DataFrame, onward: DataFrame, k: int, least: int = 1, only_new: bool = False
) -> DataFrame:
    """For every item the ``k`` others that it reaches through most links: ``(item, position, other, shared)``.

    ``links`` has columns ``item, via`` and ``onward`` has ``via, other``; repeated rows count once.
    Others reached through fewer than ``least`` links, and the item itself, are left out; so are others to
    which the item has a link of its own, with ``only_new``.  Ties go to the lower id.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "overlaps")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    onward = onward.select("via", "other").distinct()
    degrees = onward.groupBy("other").agg(F.count(F.lit(1)).alias("degree")).where(F.col("degree") >= least)
    onward = stored(onward.join(degrees, "other"), "onward")
    fans = onward.groupBy("via").agg(F.count(F.lit(1)).alias("fan"))
    links = stored(links.select("item", "via").distinct().join(fans, "via", "left"), "links")
    work = stored(links.groupBy("item").agg(F.sum("fan").alias("meetings")).where("meetings > 0"), "work")
    groups = math.ceil((work.where(F.col("meetings") <= GROUP_MEETINGS).agg(F.sum("meetings")).first()[0] or 0) / GROUP_MEETINGS) + 1

    group = F.pmod(F.xxhash64("item"), F.lit(groups)).alias("group")
    small = links.join(work.where(F.col("meetings") <= GROUP_MEETINGS).select("item"), "item")
    small = small.groupBy(group, "via").agg(F.collect_list("item").alias("items"))
    part = F.pmod(F.xxhash64("other"), F.ceil(F.col("fan") / LIST_LINKS)).alias("part")
    lists = onward.join(fans, "via").groupBy("via", part).agg(F.collect_list("other").alias("others"))
    meeting = small.join(lists, "via", "left").select("group", "via", "items", "others")
    counted = meeting.groupBy("group").applyInArrow(_count_group(k, least, only_new), _SCHEMA)

    large = links.join(work.where(F.col("meetings") > GROUP_MEETINGS).select("item"), "item").select("item", "via")
    if large.isEmpty():
        return counted
    large = stored(large, "large")
    order = [F.desc("shared"), F.asc("other")]

    def best(pairs: DataFrame) -> DataFrame:
        sums = pairs.where("item != other").groupBy("item", "other").agg(F.count(F.lit(1)).alias("shared"))
        if only_new:
            sums = sums.join(large.select("item", F.col("via").alias("other")), ["item", "other"], "left_anti")
        return top_k_per_group(sums.where(F.col("shared") >= least), ["item"], order, k)

    hubs = F.broadcast(onward.select("other", "degree").distinct().orderBy(F.desc("degree")).limit(HUBS).select("other"))
    seen = best(large.join(onward.join(hubs, "other"), "via").select("item", "other"))
    bars = seen.where(F.col("position") == k).select("item", F.col("shared").alias("bar"))
    asked = large.join(stored(bars, "bars"), "item", "left").withColumn("bar", F.coalesce("bar", F.lit(least)))
    found = best(asked.join(onward, "via").where("degree >= bar").select("item", "other"))
    return counted.unionByName(found.select("item", "position", "other", "shared"))
