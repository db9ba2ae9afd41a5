"""The corpus pipeline on a few made-up documents: every stage's decisions take effect."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(900)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    shared = prose(120)
    texts = [prose(200) for _ in range(40)]
    texts += [texts[0], texts[0] + " more", prose(150) + " " + shared, shared + " é " + prose(150)]
    texts += [f'{prose(60)} token = "{rng.getrandbits(160):040x}" {prose(20)}' for _ in range(5)]  # made-up secrets
    noise = [prose(100).upper().replace(" ", "!! %% ") for _ in range(20)]
    rows = [(i, t, "en", None, len(t)) for i, t in enumerate(texts + noise)] + [(900, None, None, None, None), (901, "", "en", "x", 0)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < len(texts)), 0) for i in range(len(rows) - 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_every_stage_takes_effect(spark, tables):
    folder, texts = tables
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet").cache(), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        docs = result.cache()
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, single, cut, clean = kept
    assert set(range(len(texts))) <= set(good) and not set(range(len(texts), 900)) & set(good)
    assert 0 in single and not {40, 41} & set(single) and len(single) == len(good) - 2
    assert len(cut[42]) < len(texts[42]) - 400 and cut[5] == texts[5]
    assert all("[secret removed]" in clean[i] for i in range(44, 49)) and clean[5] == texts[5]
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(clean)


def test_a_passage_of_51_short_words_is_cut(spark, tables):
    rng = random.Random(11)
    shared, *own = (" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (51, 90, 90))
    docs = spark.createDataFrame([(i, f"{t} {shared}", "en", "x", 0) for i, t in enumerate(own)], COLUMNS)
    cut = corpus_pipeline.remove_repeated_passages(spark, docs, tables[0])
    assert {r.doc_id: r.text.strip() for r in cut.collect()} == dict(enumerate(own))


def test_repeated_rows_and_null_ids_go_on(spark, tables):
    folder, texts = tables
    rng = random.Random(12)
    secret = f'{texts[9]} token = "{rng.getrandbits(160):040x}" end'  # made-up secret
    rows = [(1, texts[1]), (1, texts[1]), (2, texts[2]), (2, texts[3]), (None, texts[4]), (None, secret), (7, texts[7]), (None, texts[7])]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows], COLUMNS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
    clean = secret[: secret.index('"') + 1] + '[secret removed]" end'
    expected = [(1, texts[1]), (2, texts[2]), (2, texts[3]), (None, texts[4]), (None, clean), (7, texts[7])]
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(expected, key=str)
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).where("start = 0")
    assert sorted((r.doc_id for r in packed.collect()), key=str) == [1, 2, 2, 7, None, None]


def test_stages_accept_an_empty_table(spark, tables):
    nothing = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, tables[0]).count() == 0
