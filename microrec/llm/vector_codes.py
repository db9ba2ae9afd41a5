"""Compresses vectors to one byte per part: the nearest entry of that part's codebook.

Codebooks are fitted with Lloyd's algorithm on whole-number components, so results don't depend
on how rows are dealt.  Vectors are cut into blocks once; every block keeps, for each part, a
cover tree of its points: nodes within a radius of their centre, which halves from level to level.
The points lie in tree order with running sums.  If the entry nearest to a node's centre is so
much closer than the others that no point of the node can prefer another, the whole node
is assigned with one difference of sums; only points of ambiguous nodes are compared one by one.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microrec.llm.vector_blocks import usable
from microrec.session import scratch_path

#: Vectors in one block, and points that a node may hold without being split further.
BLOCK, LEAF = 16384, 16
#: Points compared one by one with all entries at a time.
COMPARED = 4096


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


class CoverTree:
    """``order`` puts the points into tree order; ``levels`` lists the nodes of each level as first
    place, centre and radius.  A node ends where the next one of its level begins."""

    def __init__(self, points: np.ndarray):
        order = np.arange(len(points))
        node = np.zeros(len(points), np.int64)  # of every point in tree order: first place of its node
        centre = np.zeros(len(points), np.int64)
        reach = np.sqrt(squared_distances(points, points[0]).max())
        self.levels = []
        while True:
            start = np.flatnonzero(np.diff(node, prepend=-1))
            far = np.sqrt(np.maximum.reduceat(squared_distances(points[order], points[centre]), start))
            self.levels.append((start.astype(np.int32), points[centre[start]], far))
            size = np.diff(np.append(start, len(order)))
            split = np.repeat((size > LEAF) & (far > 0), size)
            if not split.any():
                break
            reach /= 2
            open_ = np.flatnonzero(split)
            while open_.size:  # the first open point of every node becomes a centre and takes what it covers
                lead = np.flatnonzero(np.diff(node[open_], prepend=-1))
                leader = np.repeat(order[open_[lead]], np.diff(np.append(lead, len(open_))))
                covered = squared_distances(points[order[open_]], points[leader]) <= reach**2
                centre[open_[covered]] = leader[covered]
                open_ = open_[~covered]
            place = np.lexsort((centre, node))
            order, node, centre = order[place], node[place], centre[place]
            new = np.flatnonzero((np.diff(node, prepend=-1) != 0) | (np.diff(centre, prepend=-1) != 0))
            node = np.repeat(new, np.diff(np.append(new, len(order))))
        self.order = order.astype(np.int32)
        self.points = points[order]

    def assign(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Runs of points in tree order with one nearest entry: their first places and entries."""
        distinct = np.sort(np.unique(book, axis=0, return_index=True)[1])  # equal entries: the first one wins
        entries = book[distinct]
        entry = np.full(len(self.points), -1, np.int64)  # at the first place of each assigned run
        open_ = np.ones(len(self.points), bool)
        for start, centre, radius in self.levels:
            end = np.append(start[1:], len(self.points))
            ask = np.flatnonzero(open_[start])
            away = np.sqrt(squared_distances(centre[ask, None], entries).astype(np.float64))
            nearest = away.argmin(axis=1)
            closest = away[np.arange(len(ask)), nearest]
            away[np.arange(len(ask)), nearest] = np.inf
            second = away.min(axis=1)
            sure = second - closest > 2 * radius[ask] + 1e-9 * (1 + closest)
            entry[start[ask[sure]]] = nearest[sure]
            inside = np.zeros(len(self.points) + 1, np.int64)
            inside[start[ask[sure]]] += 1
            np.add.at(inside, end[ask[sure]], -1)
            open_ &= np.cumsum(inside[:-1]) == 0
        rest = np.flatnonzero(open_)
        for at in np.split(rest, range(COMPARED, len(rest), COMPARED)):
            entry[at] = squared_distances(self.points[at, None], entries).argmin(axis=1)
        begin = np.flatnonzero(entry >= 0)
        return begin, distinct[entry[begin]]


def _narrow(points: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest type that holds them, for storage."""
    least = np.result_type(np.min_scalar_type(points.min()), np.min_scalar_type(points.max()))
    return points.astype(np.promote_types(least, np.int8))


def _plant(parts: int):
    """Blocks of vectors as rows: their other columns, and a tree for every part."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                rows = batch.slice(low, BLOCK)
                vectors = np.asarray(rows.column("vector").flatten(), np.int64)
                trees = [CoverTree(x) for x in np.split(vectors.reshape(len(rows), -1), parts, axis=1)]
                for tree in trees:
                    tree.points = _narrow(tree.points)
                others = rows.drop_columns(["vector"]).take(pa.array(np.arange(len(rows))))  # a copy of just these rows
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((others, trees))], pa.binary())], ["block"])

    return plant


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[CoverTree]]]:
    for batch in batches:
        for block in batch.column("block"):
            others, trees = pickle.loads(block.as_py())
            for tree in trees:
                tree.points = tree.points.astype(np.int64)
            yield others, trees


def _sums(books: np.ndarray):
    """Each entry's sum of points and their number, added up over a task's blocks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for _, trees in _blocks(batches):
            for part, (tree, book) in enumerate(zip(trees, books)):
                begin, entry = tree.assign(book)
                counted = np.column_stack([tree.points, np.ones(len(tree.points), np.int64)])
                running = np.vstack([np.zeros_like(counted[:1]), np.cumsum(counted, axis=0)])
                np.add.at(total[part], entry, running[np.append(begin[1:], len(counted))] - running[begin])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["at", "total"])

    return add


def _codes(books: np.ndarray):
    """Codes and errors of every vector, beside its other columns."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for others, trees in _blocks(batches):
            codes, error = np.zeros((len(others), len(trees)), np.uint8), np.zeros(len(others), np.int64)
            for part, (tree, book) in enumerate(zip(trees, books)):
                begin, entry = tree.assign(book)
                entry = np.repeat(entry, np.diff(np.append(begin, len(tree.points))))
                codes[tree.order, part] = entry
                error[tree.order] += squared_distances(tree.points, book[entry])
            packed = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*others.columns, packed, pa.array(error)], [*others.schema.names, "code", "error"])

    return encode


def compress_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors``, and the codebooks by part, entry and component.

    Input columns are ``id``, ``vector`` (numbers) and any others, which stay; the result has
    ``code`` (one byte per part) and ``error`` (squared distance to the entries) in place of ``vector``.
    A component ``x`` counts as ``floor(scale * x)``.  Codebooks start from the vectors with the
    smallest ids.  Each round assigns every part to its nearest entry (ties: the first one) and moves
    entries to the floor of their points' mean; entries without points stay.

    Rows without an id, or whose vector is null or empty, holds null or non-finite components, or has
    another length than that of the first id, take no part, nor does any if that length can't be cut into equal
    parts.  Rows with equal ids count each.  Squared distances and sums of components must fit 64 bits.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte tells at most 256 entries apart")
    spark = vectors.sparkSession
    vector = F.col("vector").cast("array<double>")
    whole = F.transform(vector, lambda x: F.floor(x * scale).cast("long"))
    kept = vectors.drop("code", "error").where(usable(vector, non_zero=False) & F.col("id").isNotNull())
    kept = kept.withColumn("vector", whole)
    first = kept.select("id", "vector").orderBy("id", "vector").limit(1).collect()
    width = len(first[0]["vector"]) if first else 0
    kept = kept.where((F.size("vector") == width) & F.lit(width % parts == 0))
    start = kept.select("id", "vector").orderBy("id", "vector").limit(entries).collect()
    others = T.StructType([f for f in kept.schema.fields if f.name != "vector"])
    schema = T.StructType([*others.fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if not start:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    books = np.array([row["vector"] for row in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)

    path = scratch_path(spark, "cover-trees")
    kept.mapInArrow(_plant(parts), "block binary").write.parquet(path)
    blocks = spark.read.schema("block binary").parquet(path)
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(books), "at long, total long").groupBy("at").agg(F.sum("total").alias("total"))
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for row in sums.collect():  # as many as the codebooks have components
            total.flat[row["at"]] = row["total"]
        used = total[..., -1:] > 0
        books = np.where(used, total[..., :-1] // np.maximum(total[..., -1:], 1), books)
    return blocks.mapInArrow(_codes(books), schema), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
