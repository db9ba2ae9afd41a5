"""How closely the contacts of each user know each other.

Two different users are contacts when at least one follows the other.  Triangles are counted
from the end with the fewest contacts: every pair of contacts points to the user with more of
them, so even an account that everyone follows points to few others.  With ``m`` pairs, nobody points to
more than ``sqrt(2 m)`` users, and no list of contacts is ever longer than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microrec.operators.graph import graph_users
from microrec.operators.skew import find_hot_keys, split_join
from microrec.session import cut_lineage


def _onward_contacts(ends: DataFrame, contacts: DataFrame) -> DataFrame:
    """Contacts of every user with more contacts than they have, or as many and a higher id: ``(user_id, onward)``."""
    counted = split_join(ends, contacts.toDF("owner", "contacts"), "user_id", "owner", find_hot_keys(ends, "user_id"))
    end = F.struct("contacts", "user_id")
    pairs = counted.groupBy(F.least("user_id", "contact").alias("a"), F.greatest("user_id", "contact").alias("b")).agg(
        F.min(end)["user_id"].alias("user_id"), F.max(end)["user_id"].alias("contact")
    )
    return pairs.groupBy("user_id").agg(F.collect_list("contact").alias("onward"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Contacts of every user, and pairs of these who are contacts too: ``(user_id, contacts, triangles, closeness)``.

    ``closeness`` is the share of pairs that are, NULL with fewer than two contacts.  Directions,
    repeated edges and self-follows don't matter; users who only follow themselves have no contacts.
    """
    pairs = edges.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    ends = cut_lineage(pairs.toDF("user_id", "contact").unionByName(pairs.toDF("contact", "user_id")))
    contacts = ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("contacts"))

    lists = cut_lineage(_onward_contacts(ends, contacts))
    steps = lists.select("user_id", F.explode("onward").alias("second"), "onward")
    # Accounts in many steps have many contacts themselves, so few others lie beyond them: their lists are short.
    met = split_join(steps, lists.toDF("via", "beyond"), "second", "via", find_hot_keys(steps, "second"))
    met = met.select("user_id", "second", F.array_intersect("onward", "beyond").alias("thirds")).where("size(thirds) > 0")
    def corner(user: Column, times: Column) -> Column:
        return F.struct(user.alias("user_id"), times.cast("int").alias("n"))

    both = F.array(*(corner(F.col(c), F.size("thirds")) for c in ("user_id", "second")))
    corners = met.select(F.inline(F.concat(both, F.transform("thirds", lambda third: corner(third, F.lit(1))))))
    triangles = corners.groupBy("user_id").agg(F.sum("n").alias("triangles"))

    counts = graph_users(edges).join(contacts, "user_id", "left").join(triangles, "user_id", "left")
    counts = counts.select("user_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("contacts", "triangles")))
    possible = F.col("contacts") * (F.col("contacts") - 1) / 2
    return counts.withColumn("closeness", F.when(F.col("contacts") >= 2, F.col("triangles") / possible))
