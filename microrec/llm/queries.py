"""Each operator applied to the tables in one folder; every query takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microrec.llm import (
    inner_product,
    line_dedup,
    middle,
    nearest,
    ngram_join,
    packing,
    quality,
    secret_scan,
    sentence_pieces,
    token_counts,
    token_files,
    vector_codes,
)
from microrec.llm.chunks import tokenizer_path
from microrec.session import path_exists, scratch_path

#: Context length that training documents are held against.
TOKEN_LIMIT = 1024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str, cache_path: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context length.

    Pass a lasting ``cache_path`` to encode only texts that no earlier run has counted; by
    default every call starts with an empty cache.
    """
    counted = token_counts.count_tokens(
        table(spark, tables_dir, "documents"),
        tokenizer_path("byte_bpe_50k.json"),
        cache_path or scratch_path(spark, "token-counts"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_token_files(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the corpus as token-id files and return what they hold per document."""
    path = path or scratch_path(spark, "token-files")
    token_files.write_token_files(
        table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), path, end_id=2
    )
    return token_files.read_token_files(spark, path)


def held_out(doc_id: F.Column) -> F.Column:
    """True for the third of documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def stored_quality(spark: SparkSession, docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id`` and quality ``score`` of every row of ``docs``, learnt from the ``known`` labels."""
    stored = scratch_path(spark, "text-statistics")
    quality.document_statistics(docs).write.parquet(stored)
    statistics = spark.read.schema(quality.SCHEMA).parquet(stored)
    return quality.score_quality(statistics, quality.fit_quality(statistics.join(known, "doc_id")))


def known_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels outside the held-out third."""
    return table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and the class it falls into."""
    scored = stored_quality(spark, table(spark, tables_dir, "documents"), known_labels(spark, tables_dir))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return packing.pack_documents(
        table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=1, limit=2048
    )


def _vectors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every fiftieth id as queries, and all vectors."""
    vectors = table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    return vectors.where(F.col("id") % 50 == 0), vectors


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the largest cosine to each query."""
    return nearest.nearest_vectors(*_vectors(spark, tables_dir), k=5)


def top_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the largest integer inner product with each query."""
    return inner_product.top_inner_products(*_vectors(spark, tables_dir), k=5)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, named by its smallest ``doc_id``."""
    return ngram_join.near_duplicates(table(spark, tables_dir, "documents"))


def reviewed_findings(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """Findings with reviewers' verdicts as ``label``, or None where the folder has no such table."""
    if not path_exists(spark, f"{tables_dir}/reviewed_findings.parquet"):
        return None
    return table(spark, tables_dir, "reviewed_findings").withColumn("label", F.col("is_secret").cast("int"))


def secret_findings(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Learn to tell real secrets from false alarms, and score all reviewed findings.

    A fifth of the distinct values is held out.  ``path`` gets the forest (``model``) and its precision
    and recall on the findings held out (``quality``).
    """
    path = path or scratch_path(spark, "secret-forest")
    words = secret_scan.dictionary_words(tokenizer_path("word_bpe_49k.json"))
    findings = reviewed_findings(spark, tables_dir).withColumn("held_out", F.pmod(F.xxhash64("value"), F.lit(5)) == 0)
    forest = secret_scan.fit_forest(findings.where("not held_out"), words)
    if forest is None:
        raise ValueError("the findings to learn from need both verdicts")
    forest.save(f"{path}/model")
    texts = findings.select("finding_id", "held_out", "value", "before", "after", "path")
    judged = secret_scan.judge(texts, forest, words).select("finding_id", "score", F.col("is_secret").alias("predicted"))
    verdicts = findings.select("finding_id", "held_out", "is_secret")
    verdicts.join(judged, "finding_id", "left").na.fill({"score": 0.0, "predicted": False}).write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")
    secret_scan.verdict_quality(scores.where("held_out")).write.parquet(f"{path}/quality")
    return scores.select("finding_id", "held_out", "score", "is_secret")


def found_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Candidates in ``docs`` with the forest's verdict.

    It learns from reviewed findings, if there are any, and from first labels of the candidates, which show
    how credentials look in these texts.
    """
    stored = scratch_path(spark, "findings")
    secret_scan.find_candidates(docs).write.parquet(stored)
    findings = spark.read.schema(secret_scan.FINDING_SCHEMA).parquet(stored)
    words = secret_scan.dictionary_words(tokenizer_path("word_bpe_49k.json"))
    labelled = secret_scan.label_by_assignment(findings)
    if (reviewed := reviewed_findings(spark, tables_dir)) is not None:
        columns = ["value", "before", "after", "path", "label"]
        labelled = labelled.select(columns).unionByName(reviewed.select(columns))
    return secret_scan.confirm_secrets(findings, labelled, words)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate for a secret in the documents: where it is, its digest, and the verdict."""
    found = found_secrets(spark, table(spark, tables_dir, "documents"), tables_dir)
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score", "is_secret")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids as count and checksum, and whether they decode to its text."""
    docs = table(spark, tables_dir, "documents")
    return sentence_pieces.check_round_trip(docs, tokenizer_path("piece_bpe_32k.model"))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as 16 bytes, what that costs in accuracy, and the cost summed over equal labels."""
    vectors = table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"
    )
    codes, books = vector_codes.compress_vectors(vectors, parts=16, entries=64, rounds=2)
    stored = scratch_path(spark, "vector-codes")
    codes.write.parquet(stored)
    codes = spark.read.schema(codes.schema).parquet(stored)
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"),
    )


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because at least five documents share them, and what remains."""
    cut = line_dedup.drop_common_lines(table(spark, tables_dir, "documents"), min_chars=40, min_documents=5)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, and the text restored from it, as digests."""
    made = middle.restore_texts(middle.fill_in_middle(table(spark, tables_dir, "documents")))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256")]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
