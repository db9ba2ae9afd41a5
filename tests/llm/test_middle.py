"""Fill-in-the-middle forms against a plain version that cuts strings; all texts are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from microrec.llm import middle, queries


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, mid, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(mid), f"<S>{suffix}<P>{prefix}<M>{mid}"
    return n, "psm", len(prefix), len(mid), f"<P>{prefix}<S>{suffix}<M>{mid}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    odd = [None, "", "a", "<", "<P", "P>", "<P>", "x<M>y", "<<S", "\n", "é日本 x😀y", "word " * 3000, "😀" * 500, "S>" * 40 + "<"]
    drawn = ["".join(rng.choices(["ab", "C", " ", "\n", "<", ">", "P", "é", "日", "7"], k=rng.randint(1, 60))) for _ in range(400)]
    return [*enumerate(odd * 3 + drawn), (None, "no id"), (7, "repeated id"), (7, "repeated id")]


@pytest.mark.parametrize("step", [middle.STEP, 7])
def test_batch_equals_string_version(spark, texts, monkeypatch, step):
    monkeypatch.setattr(middle, "STEP", step)
    import pyarrow as pa

    digests = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    table = middle.fill_in_middle(digests.withColumns({"n": F.lit("own"), "form": F.lit(1)}))
    rows = table.collect()
    assert [tuple(r)[1:] for r in rows] == [expected(*t) for t in texts]
    outputs, forms = pa.array([r.output for r in rows]), pa.array([r.form for r in rows])
    assert middle.restored_texts(outputs, forms).to_pylist() == [t or "" for _, t in texts]


def test_query_returns_digests(spark, texts, tmp_path):
    table = spark.createDataFrame(texts, "doc_id long, text string").withColumn("output", F.lit(0))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.middle_examples(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    wanted = [(i, *expected(i, t)[:4], digest(expected(i, t)[4]), digest(t or "")) for i, t in texts]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert middle.restore_texts(middle.fill_in_middle(nothing)).count() == 0
