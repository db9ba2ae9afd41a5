"""Text operators against brute force, the tokenizer libraries and exact round trips.

All texts and credentials here are made up for the tests.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from microrec.llm import ngram_join, packing, quality, secret_scan, sentence_pieces, token_counts, token_files
from microrec.llm import text_encoder
from microrec.llm.chunks import read_tokenizer, tokenizer_path
from microrec.llm.text_encoder import encoder

ODD = ["", None, " ", "a", "a  b\n\n c ", "İ'll ŉ <|endoftext|> x", "word, word.", "tab\tand\x85next", "x" * 30_000]


def ids_of(name, text, end):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + end


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(5, 400))) for _ in range(60)]
    base = texts[0]
    texts += [base, base.replace(" ", "  "), base[:600] + " new end", texts[1][:500] + texts[2][:700] + texts[1][:450]]
    for k in range(30):  # near copies of one text
        edited = base.split()
        edited[k % len(edited)] = "edited"
        texts.append(" ".join(edited))
    return list(enumerate(ODD + texts))


@pytest.fixture(scope="module")
def docs(spark, documents):
    # The extra columns share names with the operators' own ones.
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    return df.withColumns({"tokens": F.lit("t"), "n": F.lit(None).cast("int"), "source": F.lit("src"), "ids": F.lit(1)})


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false").cache()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name, monkeypatch):
    monkeypatch.setattr(text_encoder, "STRETCH", 20)
    rng = random.Random(1)
    parts = ["a", "B", " ", " ", "\n", "'s", "é", "é", "Σ", "İ", "1", "<|endoftext|>", "?!", ",", "　", "\x1c", "word", "$$", "'", "re", "ll", "日本", "ŉ", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(6000)]
    texts += ["".join(rng.choices([p for p in parts if p not in "<|endoftext|>ΣİŉÅ\x1c　"] + ["'", "it's", "'ll", "''d"], k=30)) for _ in range(6000)]
    ids, counts = encoder(read_tokenizer(tokenizer_path(name))).encode(pa.array(texts))
    expected = Tokenizer.from_file(tokenizer_path(name)).encode_batch(texts, add_special_tokens=False)
    assert [len(x.ids) for x in expected] == counts.tolist()
    assert [i for x in expected for i in x.ids] == ids.tolist()


def test_token_counts_use_and_fill_the_cache(docs, documents, nothing, tmp_path):
    path, file = str(tmp_path / "cache"), tokenizer_path("byte_bpe_50k.json")
    assert token_counts.count_tokens(nothing, file, path).count() == 0
    for _ in range(2):
        rows = {r.doc_id: r for r in token_counts.count_tokens(docs, file, path).collect()}
        cached = docs.sparkSession.read.parquet(path)
        assert cached.count() == len({t or "" for _, t in documents})
        for doc_id, text in documents:
            assert rows[doc_id].n_tokens == len(ids_of("byte_bpe_50k.json", text, []))
            assert rows[doc_id].n_bytes == len((text or "").encode())
    cached.where("n_tokens > 0").withColumn("n_tokens", F.lit(-7).cast("long")).write.parquet(f"{path}-changed")
    changed = token_counts.count_tokens(docs, file, f"{path}-changed")
    assert changed.where("n_bytes > 0 and n_tokens != -7").count() == 0  # stored counts are believed


def test_token_files_round_trip(docs, documents, nothing, tmp_path, spark):
    file = tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(nothing, file, str(tmp_path / "none"), end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    token_files.write_token_files(docs, file, str(tmp_path / "ids"), end_id=2)
    start = 0
    for row in token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = ids_of("word_bpe_49k.json", documents[row.doc_id][1], [2])
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), checksum(ids))
        start += len(ids)


def test_token_files_do_not_grow_with_their_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_RECORDS", 2)
    monkeypatch.setitem(token_files._writer.__globals__, "text_slices", lambda batch: (batch.slice(i, 1) for i in range(len(batch))))
    texts = spark.range(9).selectExpr("id as doc_id", "repeat('word ', int(id)) as text").coalesce(1)
    token_files.write_token_files(texts, tokenizer_path("word_bpe_49k.json"), str(tmp_path / "ids"), end_id=2)
    sizes = [sum(1 for _ in token_files.read_records(f.read_bytes())) for f in (tmp_path / "ids").glob("part-*")]
    assert sum(sizes) == 9 and max(sizes) <= 2
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    assert [(r.start, r.n_tokens) for r in rows] == [(i * (i + 1) // 2, i + 1) for i in range(9)]


def test_addressable_ids_give_any_token():
    ids = np.random.default_rng(0).choice([0, 7, 255, 256, 49_407, 65_536, 2**32 - 1], 3000).astype(np.uint32)
    codes = token_files.AddressableIds.encode(ids)
    assert [codes[i] for i in range(0, 3000, 7)] == ids[::7].tolist()
    for a, b in [(0, 3000), (511, 513), (512, 1500), (2999, 3000), (5, 5)]:
        assert codes.slice(a, b).tolist() == ids[a:b].tolist()


def test_sentence_pieces_equal_the_library(docs, documents, nothing):
    file = tokenizer_path("piece_bpe_32k.model")
    assert sentence_pieces.encode_pieces(nothing, file).count() == 0
    library = SentencePieceProcessor(model_file=file)
    for row in sentence_pieces.encode_pieces(docs, file).collect():
        assert row.ids == library.encode(documents[row.doc_id][1] or "")
    assert sentence_pieces.check_round_trip(docs, file).where("not round_trip").count() == 0
    own = sentence_pieces.PieceEncoder(open(file, "rb").read())
    texts = ["▁ a", " ▁", "\0\U0010ffff", "①ﬁ  中文 eeee", "the<s> thething"]
    ids, counts = own.encode(pa.array(texts))
    assert np.split(ids, np.cumsum(counts)[:-1])[3].tolist() == library.encode(texts[3])
    assert ids.tolist() == [i for t in texts for i in library.encode(t)]


def test_packing_places_every_id_once(docs, documents, nothing):
    file = tokenizer_path("byte_bpe_50k.json")
    assert packing.pack_documents(nothing, file, end_id=1).count() == 0
    pieces = packing.pack_documents(docs, file, end_id=1).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = ids_of("byte_bpe_50k.json", documents[doc_id][1], [1])
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() == len(ids)
        assert all(checksum(ids[p.start : p.start + p.length]) == p.ids_crc32 for p in own.itertuples())
    padding = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = int(own["length"].sum())
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and total <= 2048
        padding += 0 if total & (total - 1) == 0 else 2048 - total
    assert set(pieces["doc_id"]) == {d for d, _ in documents} and padding <= 0.01 * pieces["length"].sum()


def test_patterns_reach_the_best_number_of_sequences():
    demand = np.zeros(packing.CLASSES)
    demand[[63, 31, 95]] = 10, 20, 20  # halves, quarters and three quarters of a sequence
    assert sum(uses for _, uses in packing.solve_patterns(demand)) == pytest.approx(25)


def test_near_duplicates_equal_brute_force(docs, documents, nothing, monkeypatch):
    assert ngram_join.near_duplicates(nothing).count() == 0
    sets = {}
    for doc_id, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    smallest = {d: d for d in sets}
    for _ in range(len(sets)):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    smallest[a] = min(smallest[a], smallest[b])
    monkeypatch.setattr(ngram_join, "PAIRS_AT_ONCE", 5)
    for frequent, block in ((24, 2048), (2, 4)):  # with few and with many tokens treated as frequent
        monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
        monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
        for row in ngram_join.near_duplicates(docs).collect():
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), smallest[row.doc_id])


def test_quality_separates_noise(spark, nothing):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for _ in range(rng.randint(10, 80))]
        rows.append((i, " ".join(words) if i % 2 else "%% ".join(words).upper(), i % 2))
    rows += [(400, None, None), (401, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    statistics = quality.document_statistics(table)
    labels = table.select("doc_id", "quality")
    model = quality.fit_quality(statistics.join(labels.where("doc_id < 200"), "doc_id"))
    scored = quality.score_quality(statistics, model).join(labels, "doc_id")
    assert scored.where("score between 0 and 1").count() == len(rows)
    assert scored.where("doc_id between 200 and 399 and (score >= 0.5) != (quality = 1)").count() <= 2
    unlabelled = quality.fit_quality(statistics.join(labels.where("false"), "doc_id"))
    assert quality.score_quality(statistics, unlabelled).where("score = 0.5").count() == len(rows)
    assert quality.document_statistics(nothing).count() == 0


def test_short_values_of_credentials_are_found(spark):
    # Made-up credentials.
    texts = {
        'password = "Summer2024!" # db': 'password = "[secret removed]" # db',
        "api_key: swordfish, next": "api_key: [secret removed], next",
        '{"secret": "two words \\" x"}': '{"secret": "[secret removed]"}',
        "PASSWORD=a0123456789abcdef01&x!": "PASSWORD=[secret removed]",
        "no password here": "no password here",
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    clean = secret_scan.redact(docs, secret_scan.find_candidates(docs))
    assert [r.text for r in clean.orderBy("doc_id").collect()] == list(texts.values())


def test_labels_of_one_class_give_no_verdict_for_all(spark):
    # Made-up credentials and digests.
    texts = [f'token = "{"a1b2c3d4" * 5}"', f"built from {'0f9e8d7c' * 5} today", f"commit {'1a2b3c4d' * 5}", "https://example.org/posts/2024-a-long-title", 'password = "20240817"']
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    findings = secret_scan.find_candidates(docs)
    labels = secret_scan.label_by_assignment(findings)
    assert {r.doc_id: r.label for r in labels.collect()} == {0: 1, 2: 0, 3: 0, 4: 1}
    for label in (0, 1):
        judged = secret_scan.confirm_secrets(findings, labels.where(F.col("label") == label), frozenset())
        assert {r.doc_id for r in judged.where("is_secret").collect()} == {0, 4}


def test_secrets_are_found_and_redacted(spark, nothing):
    rng = random.Random(6)
    rows = [(-1, None, None, "x"), (-2, "", "a", "x"), (-3, "nothing to see", None, "x")]
    for i in range(120):  # made-up tokens and card-like numbers
        token, number = "".join(rng.choices("0123456789abcdef", k=40)), "".join(rng.choices("0123456789", k=16))
        rows.append((i, f'some words token = "{token}" and {number} follow', "src", "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, value string")
    findings = secret_scan.find_candidates(docs)
    assert findings.count() == 240
    words = secret_scan.dictionary_words(tokenizer_path("word_bpe_49k.json"))
    labelled = secret_scan.label_by_assignment(findings.where("doc_id < 60"))
    judged = secret_scan.confirm_secrets(findings, labelled, words)
    assert judged.where("is_secret != (length(value) = 40)").count() == 0
    clean = secret_scan.redact(docs, judged.where("is_secret"))
    assert clean.columns == docs.columns and clean.count() == len(rows)
    assert clean.where("text rlike '[0-9a-f]{40}'").count() == 0
    assert clean.where("text rlike '[0-9]{16}' and text like '%secret removed%'").count() == 120
    assert secret_scan.confirm_secrets(findings, labelled.where("false"), words).where("not is_secret").count() == 0
    assert secret_scan.find_candidates(nothing).count() == 0


def test_tokens_with_equal_halves_lose_no_pair(monkeypatch):
    """Two sets just at the bound, whose shared tokens agree in the half that postings hold."""
    rng = np.random.default_rng(2)
    shared = np.arange(1, 7, dtype=np.uint64) << np.uint64(32) | np.uint64(5)
    own = rng.integers(2**40, 2**63, (2, 1), np.uint64)
    sets = [np.sort(np.append(shared, x)) for x in own]  # 6 of 8 tokens in common
    monkeypatch.setattr(ngram_join, "shingle_sets", lambda texts: sets)
    monkeypatch.setattr(ngram_join, "MATCHES", [3])
    texts = pa.RecordBatch.from_pydict({"text": ["a", "b"]})
    postings = pa.Table.from_batches(ngram_join._prefixes(np.zeros(0, np.uint64), 1)(iter([texts])))
    postings = postings.filter(pa.compute.is_valid(postings["bucket"])).combine_chunks()
    (pair,) = pa.Table.from_batches(ngram_join._count_pairs(iter(postings.to_batches()))).to_pylist()
    assert pair["shared"] >= -(-3 * 14 // 7) - pair["rest"]
