"""Token counts per document from a persistent cache keyed by content and tokenizer digests.

The cache is a Parquet table ``(version, digest, n_tokens)``: ``version`` is the digest of
the tokenizer file, ``digest`` that of the text.  A run joins its documents' digests to the
cache, encodes each missing text once however many documents share it, and appends the
result, so later runs over overlapping corpora encode new texts only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microrec.llm.chunks import read_tokenizer, text_slices
from microrec.llm.text_encoder import encoder

CACHE_SCHEMA = "version string, digest binary, n_tokens long"


def content_digest(text) -> F.Column:
    """First 16 bytes of the text's SHA-256; a null text counts as an empty one."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)), 1, 16)


def _counter(spec: str, version: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(spec)
        for batch in batches:
            for part in text_slices(batch):
                _, counts = tokenizer.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * len(part)), part.column("digest"), pa.array(counts, pa.int64())],
                    ["version", "digest", "n_tokens"],
                )

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` for every row of ``docs``.

    Counts cover whole texts, without added special tokens.  Null and empty texts have no
    bytes and no tokens; repeated rows each get their row; an empty table gives none.
    Columns other than ``doc_id`` and ``text`` are ignored.  ``cache_path`` is created when
    missing and must be on storage that all executors reach.
    """
    spark = docs.sparkSession
    spec = read_tokenizer(tokenizer_file)
    version = hashlib.sha256(spec.encode()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_path)

    def cached() -> DataFrame:
        # Runs that overlapped may both have stored a digest; their counts are equal.
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("version") == version)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), content_digest(F.col("text")).alias("digest"))
    missing = texts.groupBy("digest").agg(F.first("text").alias("text")).join(cached(), "digest", "left_anti")
    missing.mapInArrow(_counter(spec, version), CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    keyed = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        content_digest(F.col("text")).alias("digest"),
    )
    return keyed.join(cached(), "digest", "left").select("doc_id", "n_bytes", "n_tokens")
