"""Removes lines that many documents share, such as menus, licence notes and disclaimers.

Lines are known by 128-bit digests.  Lines found in enough documents are dealt to shards; a
shard's minimal perfect hash leads from a digest to its place in three plain arrays: a
fingerprint that tells known digests from others, the number of documents, and the document
that keeps the line.  Documents are dealt to groups, and each group asks the arrays once for each
distinct line that it holds, so that even a line of every document makes few requests.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microrec.llm.chunks import text_slices
from microrec.llm.perfect_hash import PerfectHash
from microrec.session import scratch_path

WHITE_SPACE = b" \t\n\v\f\r"
#: Bytes of text in one group of documents, on average.
GROUP_BYTES = 8_000_000
#: Known lines in one shard, and requests that one task answers, on average.
SHARD_LINES, REQUESTS = 1 << 18, 1 << 18


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line regardless of outer white space and of the case of A-Z; None for short lines."""
    line = line.strip(WHITE_SPACE)
    if len(line) < min_chars or (len(line) < 4 * min_chars and len(line.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line.lower())


def halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _document_lines(min_chars: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                digests, rows = [], []
                for row, text in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                    own = {line_digest(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                    digests += own
                    rows += [row] * len(own)
                low, high = halves(digests).view(np.int64).T
                rows = pa.array(rows, pa.int64())
                columns = [part.column("group").take(rows), pa.array(low), pa.array(high), part.column("doc_id").take(rows)]
                yield pa.RecordBatch.from_arrays(columns, ["group", "low", "high", "doc_id"])

    return find


def _digests(table: pa.Table) -> np.ndarray:
    return np.stack([np.asarray(table["low"], np.int64), np.asarray(table["high"], np.int64)], axis=1).view(np.uint64)


def _build_shard(lines: pa.Table) -> pa.Table:
    """One row with a shard's arrays."""
    digests = _digests(lines)
    index = PerfectHash.build(digests)
    order = np.argsort(index.find(digests))
    keeper = lines["keeper"].combine_chunks().take(pa.array(order))
    arrays = (index.levels, digests[order, 1], np.asarray(lines["documents"], np.int64)[order], keeper)
    return pa.table({"shard": lines["shard"][:1], "arrays": pa.array([pickle.dumps(arrays)], pa.binary())})


def _answer(requests: pa.Table, shard: pa.Table) -> pa.Table:
    """The requests for known lines, with the document that keeps each."""
    answered = requests.select(["group", "low", "high"])
    if not len(requests) or not len(shard):
        return answered.slice(0, 0).append_column("keeper", pa.array([], pa.int64()))
    levels, fingerprints, _, keeper = pickle.loads(shard["arrays"][0].as_py())
    digests = _digests(requests)
    at = PerfectHash(levels).find(digests)
    known = np.flatnonzero((at >= 0) & (fingerprints[at] == digests[:, 1]))
    return answered.take(pa.array(known)).append_column("keeper", keeper.take(pa.array(at[known])))


def _cut(min_chars: int):
    def cut(docs: pa.Table, known: pa.Table) -> pa.Table:
        keepers = dict(zip(map(bytes, _digests(known)), known["keeper"].to_pylist())) if len(known) else {}
        kept, n_lines, n_dropped = [], [], []
        for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"].cast(pa.binary()).to_pylist()):
            lines = (text or b"").split(b"\n")
            stay = lines
            if keepers:
                digests = (line_digest(line, min_chars) for line in lines)
                stay = [line for line, d in zip(lines, digests) if keepers.get(d, doc_id) == doc_id]
            kept.append(b"\n".join(stay))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(stay))
        columns = {"doc_id": docs["doc_id"], "n_lines": pa.array(n_lines, pa.int64())}
        columns |= {"n_dropped": pa.array(n_dropped, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())}
        return pa.table(columns)

    return cut


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Every document without the lines that others share: ``doc_id, n_lines, n_dropped, kept``.

    Lines of at least ``min_chars`` characters that occur in at least ``min_documents`` documents
    stay only in the one with the largest id.  Lines are compared without outer white space and
    with A-Z in lower case; texts are cut at ``\\n`` only, and a null or empty text is one empty line.

    Each row counts as a document, so rows with one id are counted apart and keep a line
    together.  Rows without an id count too, and keep a line only if no id holds it.  Other columns of
    ``docs`` are left out.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "lines")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    group = F.pmod(F.xxhash64("doc_id"), F.lit(math.ceil(size / GROUP_BYTES) + 1)).cast("int")
    docs = docs.withColumn("group", group)

    found = docs.mapInArrow(_document_lines(min_chars), "group int, low long, high long, doc_id long")
    held = found.groupBy("group", "low", "high").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
    held = stored(held, "held")
    common = held.groupBy("low", "high").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))
    common = stored(common.where(F.col("documents") >= min_documents), "common")

    shards = math.ceil(common.count() / SHARD_LINES) + 1
    copies = math.ceil(held.count() / shards / REQUESTS) + 1
    shard = F.pmod("low", F.lit(shards)).cast("int").alias("shard")
    arrays = common.select(shard, "*").groupBy("shard").applyInArrow(_build_shard, "shard int, arrays binary")
    arrays = stored(arrays, "arrays").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    requests = held.select(shard, F.pmod("group", F.lit(copies)).alias("copy"), "group", "low", "high")
    cell = ["shard", "copy"]
    known = requests.groupBy(*cell).cogroup(arrays.groupBy(*cell)).applyInArrow(
        _answer, "group int, low long, high long, keeper long"
    )
    cut = docs.groupBy("group").cogroup(known.groupBy("group"))
    return cut.applyInArrow(_cut(min_chars), "doc_id long, n_lines long, n_dropped long, kept string")
