"""Exact near-duplicate join on word n-grams with adaptive multi-match prefixes.

A document is the set of its distinct five-word shingles; two documents link when they share at
least three quarters of all their shingles.  All tokens (shingle hashes) have one global order
that puts frequent ones last.  Linked documents must then share tokens within short prefixes of
their ordered sets, and the longer the prefixes, the more tokens they must share:

1. Tokens that many documents have are counted first; they go last in the order.
2. Each document picks its prefix length: more tokens to look up, but fewer candidates to
   verify, since candidates with ``l`` shared tokens are at most the sum of list lengths / ``l``.
3. Prefix tokens are dealt to buckets; pairs are counted and held against the number of shared
   prefix tokens that a link implies.  Survivors are verified on their whole sets.
4. Documents made up of frequent tokens (large groups of near copies) don't list their pairs.
   They are compared with the most typical document of their group, and only those that don't
   link with it are compared with the others, in blocks.

Equal sets are handled once.  Links form components by alternating stars.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microrec.llm.chunks import text_slices
from microrec.llm.components import connected_components
from microrec.session import scratch_path

WORDS = 5
#: A token counts as frequent from so many documents on; the bar rises when more tokens than
#: FREQUENT_LIMIT reach it, so that the list sent to all tasks stays below 32 MB.
FREQUENT, FREQUENT_LIMIT = 24, 4_000_000
MATCHES = (1, 2, 4, 8, 16)
SLICE_BYTES = 16_000_000
#: Bytes of text whose prefixes are picked at once; the ordered tokens take about ten times as much memory.
PREFIX_BYTES = 4_000_000
#: Prefix tokens in one bucket, and sets in one block of a group.  Each bucket counts a pair anew, so
#: fewer and larger ones shuffle fewer partial counts.
BUCKET_TOKENS, BLOCK_SETS = 4_000_000, 2048
#: Pairs that a task counts at once.
PAIRS_AT_ONCE = 250_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; none for null texts and texts without words.

    Words are separated by ASCII white space and compared with A-Z lower-cased.  A text with
    fewer than ``words`` words has one shingle of all its words.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    ends = np.asarray(parts.offsets, np.int64)
    coded = parts.flatten().dictionary_encode()
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64)
    code, empty = np.asarray(coded.indices, np.int64), xxhash.xxh3_64_intdigest("")
    sets = []
    for a, b in zip(ends[:-1] - ends[0], ends[1:] - ends[0]):
        own = digests[code[a:b]]
        own = own[own != empty]  # white space at a text's ends leaves empty parts
        width = min(words, len(own))
        value = np.full(max(len(own) - width + 1, 0) if width else 0, width, np.uint64)
        for k in range(width):
            value = (value ^ own[k : k + len(value)]) * _MIX
            value ^= value >> np.uint64(29)
        sets.append(np.unique(value))
    return sets


def set_id(tokens: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).astype(np.int64))


def shared_least(n_a: Column, n_b: Column) -> Column:
    """Smallest intersection of two linked sets of these sizes: 100 * i >= 75 * (a + b - i)."""
    return F.ceil((n_a + n_b) * 3 / F.lit(7))


def _linked(shared, total):
    """The link rule for sets that share so many of ``total`` (sum of both sizes) tokens."""
    return 100 * shared >= 75 * (total - shared)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set, and tokens that several different sets of a slice have."""
    names = ["doc_id", "set_id", "n", "token", "seen"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        for part in text_slices(batch, limit=SLICE_BYTES):
            sets = [x for texts in text_slices(part, limit=PREFIX_BYTES) for x in shingle_sets(texts.column("text"))]
            ids = [set_id(x) for x in sets]
            own = [part.column("doc_id"), ids, [len(x) for x in sets]]
            none = pa.nulls(len(part), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) if isinstance(c, list) else c.cast(t) for c, t in zip(own, types)] + [none, none], names)
            token, seen = np.unique(np.concatenate(list(dict(zip(ids, sets)).values())), return_counts=True)
            token, seen = token[seen > 1].view(np.int64), seen[seen > 1]
            none = pa.nulls(len(token), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(token), pa.array(seen, pa.int64())], names)


def _prefixes(frequent: np.ndarray, buckets: int):
    """Posting blocks of the documents' prefixes, and frequent tokens within prefixes."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, limit=PREFIX_BYTES):
                sets = {set_id(x): x for x in shingle_sets(part.column("text")) if len(x)}
                if sets:
                    yield from blocks(np.fromiter(sets, np.int64), list(sets.values()))

    def blocks(ids: np.ndarray, sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        size = np.array([len(x) for x in sets])
        doc, tokens, start = np.repeat(np.arange(len(sets)), size), np.concatenate(sets), np.cumsum(size) - size
        at = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
        common = frequent[at] == tokens if len(frequent) else np.zeros(len(tokens), bool)
        order = np.lexsort((common, doc))  # stable: by hash within frequent and other tokens
        tokens, common = tokens[order], common[order]
        _, inverse, seen = np.unique(tokens, return_inverse=True, return_counts=True)
        others = np.concatenate([[0], np.cumsum(seen[inverse] - 1)])
        least = -(-3 * size // 4)
        lengths = np.stack([np.minimum(size, size - least + l) for l in MATCHES])
        candidates = (others[start + lengths] - others[start]) / np.array(MATCHES)[:, None]
        prefix = np.take_along_axis(lengths, np.argmin(lengths + size * candidates, axis=0)[None], 0)[0]
        kept = np.arange(len(tokens)) - start[doc] < prefix[doc]
        share = np.bincount(doc, common, len(sets)) / size
        crowded = np.bincount(doc, kept & common, len(sets)) > 0

        pick = np.flatnonzero(kept & ~common)
        # Postings hold half of each hash.  Tokens of a set that agree in it count once, so the set's
        # prefix is told shorter by the others: the bound on what two sets share stays true.
        half = np.sort(doc[pick].astype(np.uint64) << np.uint64(32) | tokens[pick] & np.uint64(0xFFFFFFFF))
        alike = (half[1:][half[1:] == half[:-1]] >> np.uint64(32)).astype(np.int64)
        told = prefix - np.bincount(alike, minlength=len(sets))
        bucket = (tokens[pick] >> np.uint64(32)) % np.uint64(buckets)
        pick = pick[np.argsort(bucket, kind="stable")]
        ends = np.concatenate([[0], np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))])
        rows = []
        for b in np.flatnonzero(np.diff(ends)):
            own = pick[ends[b] : ends[b + 1]]
            present, place = np.unique(doc[own], return_inverse=True)
            described = np.stack([ids[present], size[present], told[present], crowded[present]], axis=1)
            rows.append((int(b), tokens[own].astype(np.uint32).tobytes(), place.astype(np.uint32).tobytes(), described.tobytes()))
        if rows:
            block = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))]
            none = [pa.nulls(len(rows), t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.float64())]
            yield pa.RecordBatch.from_arrays(block + none, POSTING_NAMES)
        pick = np.flatnonzero(kept & common)
        columns = [tokens[pick].view(np.int64), ids[doc[pick]], size[doc[pick]], share[doc[pick]]]
        none = [pa.nulls(len(pick), t) for t in (pa.int32(), *[pa.binary()] * 3)]
        yield pa.RecordBatch.from_arrays(none + [pa.array(c) for c in columns], POSTING_NAMES)

    return emit


POSTING_SCHEMA = (
    "bucket int, tokens binary, places binary, sets binary, token long, set_id long, n long, share double"
)
POSTING_NAMES = [c.split()[0] for c in POSTING_SCHEMA.split(", ")]
PAIR_SCHEMA = "a long, b long, n_a long, n_b long, rest long, crowded boolean, shared long"


def _entries(table: pa.Table, first: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Sorted distinct ``token << 32 | set`` of one bucket, for tokens that several sets have."""
    blocks = [[np.frombuffer(x.as_buffer(), np.uint32) for x in table[c]] for c in ("tokens", "places")]
    entry, at = np.empty(sum(map(len, blocks[0])), np.int64), 0
    for token, place, f in zip(*blocks, first):
        part = entry[at : at + len(token)]
        part[:] = token
        part <<= 32
        part |= group[f : f + int(place.max()) + 1][place]
        at += len(token)
    entry.sort()
    entry = entry[np.diff(entry, prepend=-1) != 0]
    fresh = np.diff(entry >> 32, prepend=-1, append=-1) != 0
    return entry[~(fresh[:-1] & fresh[1:])]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets with tokens in common within one bucket, and how many."""
    table = pa.Table.from_batches(batches)
    sets = [np.frombuffer(x.as_buffer(), np.int64).reshape(-1, 4) for x in table["sets"]]
    first = np.cumsum([0] + [len(x) for x in sets])
    known, same = np.unique(np.concatenate(sets), axis=0, return_inverse=True)
    # A set may have come from several slices, and with another prefix length from each.
    ids, start, group = np.unique(known[:, 0], return_index=True, return_inverse=True)
    size, crowded = known[start, 1], np.maximum.reduceat(known[:, 3], start) > 0
    prefix = np.minimum.reduceat(known[:, 2], start)
    entry = _entries(table, first, group[same.ravel()])
    token, own = entry >> 32, entry & 0xFFFFFFFF
    starts = np.flatnonzero(np.diff(token, prepend=-1))
    counts = np.diff(np.append(starts, len(token)))

    def keys() -> Iterator[np.ndarray]:
        """Pairs of sets, once for every token that they share."""
        for m in np.unique(counts):
            lists = starts[counts == m]
            for k in range(1, m):  # members k places apart
                for part in np.array_split(lists, -(-len(lists) * int(m - k) // PAIRS_AT_ONCE)):
                    left = (part[:, None] + np.arange(m - k)).ravel()
                    a, b = own[left], own[left + k]
                    near = np.minimum(size[a], size[b]) * 4 >= np.maximum(size[a], size[b]) * 3
                    yield a[near] * len(ids) + b[near]

    def described(pairs: np.ndarray, shared: np.ndarray) -> pa.RecordBatch:
        a, b = pairs // len(ids), pairs % len(ids)
        rest = np.maximum(size[a] - prefix[a], size[b] - prefix[b])
        columns = [ids[a], ids[b], size[a], size[b], rest, crowded[a] & crowded[b], shared]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in PAIR_SCHEMA.split(", ")])

    pairs = shared = np.zeros(0, np.int64)
    waiting, held = [], 0
    for found in keys():
        waiting.append(found)
        held += len(found)
        if held >= PAIRS_AT_ONCE:
            pairs, shared = _added(pairs, shared, np.concatenate(waiting))
            waiting, held = [], 0
            if len(pairs) > 4 * PAIRS_AT_ONCE:
                yield described(pairs, shared)
                pairs = shared = np.zeros(0, np.int64)
    if held or len(pairs):
        yield described(*_added(pairs, shared, np.concatenate([pairs[:0], *waiting])))


def _added(pairs: np.ndarray, shared: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct pairs and their counts, with every pair in ``found`` counted once more."""
    found, times = np.unique(found, return_counts=True)
    if not len(pairs):
        return found, times
    at = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
    old = pairs[at] == found
    shared[at[old]] += times[old]
    at = np.searchsorted(pairs, found[~old])
    return np.insert(pairs, at, found[~old]), np.insert(shared, at, times[~old])


def _intersections(a: pa.Array, b: pa.Array) -> np.ndarray:
    sets = ((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)) for x, y in zip(a, b))
    shared = []
    for x, y in sets:
        at = np.minimum(np.searchsorted(y, x), len(y) - 1)
        shared.append(int((y[at] == x).sum()))
    return np.array(shared, np.int64)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Jaccard distance of each pair's whole sets and whether they link."""
    for batch in batches:
        shared = _intersections(batch.column("set_a"), batch.column("set_b"))
        total = np.asarray(pc.add(batch.column("n_a"), batch.column("n_b")))
        columns = [batch.column("node_a"), batch.column("node_b"), pa.array(_linked(shared, total)), pa.array(1 - shared / (total - shared))]
        yield pa.RecordBatch.from_arrays(columns, ["node_a", "node_b", "linked", "distance"])


def _link_rest(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    """Links of sets that don't link with their group's centre with sets of one block of the group.

    Sets that link with the centre are one component already, so one link to them is enough.
    """
    found = []
    if len(left) and len(right):
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in right["tokens"].combine_chunks()]
        nodes, size = np.asarray(right["node"]), np.array([len(x) for x in sets])
        far, linked = np.asarray(right["distance"]), np.asarray(right["linked"])
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], owner[order]
        for node, own, distance in zip(left["node"].to_pylist(), left["tokens"].combine_chunks(), left["distance"].to_pylist()):
            own = np.frombuffer(own.as_buffer(), np.uint64)
            a, b = np.searchsorted(tokens, own), np.searchsorted(tokens, own, side="right")
            count = b - a
            at = np.repeat(a - np.cumsum(count) + count, count) + np.arange(count.sum())
            shared = np.bincount(owner[at], minlength=len(sets))
            hits = _linked(shared, size + len(own)) & (nodes != node) & (np.abs(far - distance) <= 0.25 + 1e-9)
            found += [(node, x) for x in nodes[hits & ~linked]] + [(node, x) for x in nodes[hits & linked][:1]]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that the document reaches over links, its own
    included.  Null texts and texts without words have no shingles and link with nothing.
    Columns other than ``doc_id`` and ``text`` are ignored; ids should be unique.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    path = scratch_path(spark, "shingles")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    scanned = stored(docs.mapInArrow(_scan, "doc_id long, set_id long, n long, token long, seen long"), "scan")
    members = scanned.where("token is null").select("doc_id", "set_id", "n")
    buckets = math.ceil((members.agg(F.sum("n")).first()[0] or 0) / 4 / BUCKET_TOKENS) + 1
    seen = stored(scanned.where("token is not null").groupBy("token").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= FREQUENT), "frequent")
    bar, many = FREQUENT, 0
    for level, n in sorted(seen.groupBy(F.floor(F.log2("seen")).alias("level")).count().collect(), reverse=True):
        many += n
        if many > FREQUENT_LIMIT:
            bar = 2 ** (level + 1)
            break
    frequent = seen.where(F.col("seen") >= bar).select("token").toArrow()["token"].combine_chunks()
    frequent = np.sort(np.asarray(frequent, np.int64).view(np.uint64))

    postings = docs.mapInArrow(_prefixes(frequent, buckets), POSTING_SCHEMA)
    postings = stored(postings, "postings")
    bucketed = postings.where("bucket is not null").select("bucket", "tokens", "places", "sets")
    counted = bucketed.groupBy("bucket").applyInArrow(lambda t: pa.Table.from_batches(_count_pairs(iter(t.to_batches())), PAIR_ARROW), PAIR_SCHEMA)
    pairs = (
        counted.groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"), F.max("rest").alias("rest"), F.max("crowded").alias("crowded"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
        .where((F.col("shared") >= shared_least(F.col("n_a"), F.col("n_b")) - F.col("rest")) | F.col("crowded"))
    )
    pairs = stored(pairs.select("a", "b"), "pairs")

    # Documents with frequent tokens in their prefix, and the most typical one for each token.
    crowd = postings.where("token is not null").select("token", "set_id", "n", "share")
    centres = crowd.groupBy("token").agg(F.max(F.struct("share", "n", "set_id"))["set_id"].alias("centre"))
    grouped = stored(crowd.join(centres, "token").select("set_id", "centre").distinct(), "groups")

    nodes = members.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).union(grouped.select("set_id")).distinct()
    texts = docs.join(nodes.join(wanted, "set_id").select(F.col("node").alias("doc_id")), "doc_id")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part.column("text"))
                columns = [part.column("doc_id"), [set_id(x) for x in sets], [len(x) for x in sets], [x.tobytes() for x in sets]]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, list) else c for c in columns], ["node", "set_id", "n", "tokens"])

    sets = stored(texts.mapInArrow(whole_sets, "node long, set_id long, n long, tokens binary"), "sets")

    def side(name: str) -> DataFrame:
        return sets.select(*(F.col(c).alias(f"{d}_{name}") for c, d in (("set_id", "id"), ("node", "node"), ("n", "n"), ("tokens", "set"))))

    def verified(df: DataFrame, a: str, b: str) -> DataFrame:
        both = df.join(side("a"), F.col(a) == F.col("id_a")).join(side("b"), F.col(b) == F.col("id_b"))
        both = both.select("node_a", "node_b", "n_a", "n_b", "set_a", "set_b")
        return both.mapInArrow(_verify, "node_a long, node_b long, linked boolean, distance double")

    direct = verified(pairs, "a", "b").where("linked").select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    near = stored(verified(grouped, "set_id", "centre"), "near")
    star = near.where("linked").select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))

    # Sets away from their centre meet the group's other sets, both in blocks.
    blocks = near.groupBy(F.col("node_b").alias("centre")).agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"),
        F.ceil(F.count_if(~F.col("linked")) / BLOCK_SETS).cast("int").alias("away_blocks"),
    )
    blocks = blocks.where("away_blocks > 0")
    rows = near.select(F.col("node_a").alias("node"), F.col("node_b").alias("centre"), "linked", "distance")
    rows = rows.join(blocks, "centre").join(sets.select("node", "tokens"), "node")

    def own_block(of: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(of)).cast("int")

    def all_blocks(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    away = rows.where("not linked").withColumn("away_block", own_block("away_blocks")).withColumn("block", all_blocks("blocks"))
    every = rows.withColumn("block", own_block("blocks")).withColumn("away_block", all_blocks("away_blocks"))
    key, columns = ["centre", "block", "away_block"], ["node", "linked", "distance", "tokens"]
    rest = (
        away.select(*(F.col(c).alias(c) for c in key + columns)).groupBy(*key)
        .cogroup(every.select(*key, *columns).groupBy(*key))
        .applyInArrow(_link_rest, "a long, b long")
    )
    found = connected_components(direct.union(star).union(rest))
    classes = nodes.join(found, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return members.join(classes, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


PAIR_ARROW = pa.schema([(c.split()[0], pa.bool_() if c.endswith("boolean") else pa.int64()) for c in PAIR_SCHEMA.split(", ")])
