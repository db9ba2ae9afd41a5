"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on, with the
columns of ``docs``; the last one returns the packed pieces.  :func:`run` stores each stage's
result before the next one starts, so a failed run repeats no finished stage's work within it.
Ids may be null or stand for several texts; rows with equal id and text count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microrec.llm import ngram_join, packing, queries, secret_scan, suffix_dedup
from microrec.llm.chunks import tokenizer_path
from microrec.session import scratch_path


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text, and its length in ``n_chars`` where that column exists."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a key made of id and text as ``doc_id``, and the id itself as ``_id``."""
    return docs.withColumns({"_id": F.col("doc_id"), "doc_id": F.xxhash64("doc_id", "text")})


def _with_own_ids(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col("_id")).drop("_id")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    docs = _with_row_keys(docs)
    keys = docs.select(F.col("doc_id").alias("key"), F.col("_id").alias("doc_id"))
    known = queries.known_labels(spark, tables_dir).join(keys, "doc_id").select(F.col("key").alias("doc_id"), "quality")
    scored = queries.stored_quality(spark, docs, known.dropDuplicates(["doc_id"]))
    return _with_own_ids(docs.join(scored.where("score >= 0.5").select("doc_id"), "doc_id", "left_semi"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    path = scratch_path(spark, "rows")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    docs = _with_row_keys(docs)
    keys = stored(docs.groupBy("doc_id").agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("rows")), "keys")
    if not keys.where("rows > 1").isEmpty():
        docs = stored(docs.dropDuplicates(["doc_id"]), "distinct")
    groups = ngram_join.near_duplicates(docs).join(keys, "doc_id").groupBy("component_id")
    first = groups.agg(F.min(F.struct(F.isnull("_id").alias("unnamed"), "_id", "doc_id")).alias("first"))
    return _with_own_ids(docs.join(first.select("first.doc_id"), "doc_id", "left_semi"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that occur elsewhere; documents without other text go."""
    columns, docs = docs.columns, _with_row_keys(docs)
    cut = suffix_dedup.remove_repeats(docs, words=51).where("size(removed) > 0").dropDuplicates(["doc_id"])
    cut = cut.select("doc_id", F.col("kept").cast("string").alias("_kept"))
    joined = docs.join(cut, "doc_id", "left").where("_kept is null or trim(_kept) != ''")
    changed = _with_text(joined, F.coalesce("_kept", "text"))
    return _with_own_ids(changed.select(*columns, "_id"))


def remove_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace confirmed secrets in the texts."""
    docs = _with_row_keys(docs)
    found = queries.found_secrets(spark, docs, tables_dir).where("is_secret")
    return _with_own_ids(_with_text(secret_scan.redact(docs, found), F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1, limit=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("secret scans", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents in ``tables_dir``."""
    path = scratch_path(spark, "corpus")
    docs = queries.table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
