"""Removal of common lines against a plain version; all texts are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from microrec.llm import line_dedup, queries
from microrec.llm.perfect_hash import PerfectHash


def expected(documents, min_chars=40, min_documents=5):
    def key(line):
        line = line.strip(" \t\n\v\f\r")
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)

    holders = defaultdict(list)
    for doc_id, text in documents:
        for k in {key(line) for line in (text or "").split("\n")}:
            if len(k) >= min_chars:
                holders[k].append(doc_id)
    keeper = {k: max((i for i in ids if i is not None), default=None) for k, ids in holders.items() if len(ids) >= min_documents}
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        stay = [line for line in lines if keeper.get(key(line), doc_id) == doc_id]
        yield doc_id, len(lines), len(lines) - len(stay), "\n".join(stay)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(5)
    lines = ["".join(rng.choices("abcÉ日 X", k=rng.choice([3, 39, 40, 41, 90]))) for _ in range(60)]
    notice = "All rights reserved by the people of this example."
    shown = [notice, f" {notice.upper()}\t", notice + "\r", "É" * 40, "é" * 40, " " + notice]
    texts = [None, "", "\n", "\n\n" + notice, notice, notice, "日" * 40 + "\n" + "日" * 39]
    texts += ["\n".join(rng.choices(lines + shown, k=rng.randint(1, 30))) for _ in range(200)]
    texts += ["only without ids: a line of more than forty characters"]
    return [*enumerate(texts), (None, notice), *[(None, "held by rows without an id alone, so all of them keep it")] * 5, (3, notice), (3, notice)]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_version(spark, documents, monkeypatch, small):
    if small:  # many shards, copies and groups
        for name in ("GROUP_BYTES", "SHARD_LINES", "REQUESTS"):
            monkeypatch.setattr(line_dedup, name, 10 if name != "GROUP_BYTES" else 3000)
    docs = spark.createDataFrame(documents, "doc_id long, text string").repartition(3).withColumn("group", F.lit("own"))
    found = line_dedup.drop_common_lines(docs)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(documents), key=str)


def test_query_returns_digests(spark, documents, tmp_path):
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.documents_without_common_lines(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    wanted = [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected(documents)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_no_documents(spark):
    assert line_dedup.drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_perfect_hash_is_minimal():
    digests = np.random.default_rng(3).integers(0, 2**63, (5000, 2), np.uint64)
    digests[:100, 0] = 7  # equal halves don't get in each other's way
    digests[100:200, 1] = 7
    index = PerfectHash.build(digests)
    assert sorted(index.find(digests)) == list(range(5000))
    assert len(PerfectHash.build(digests[:0]).find(digests)) == 5000
