"""Secret scan: a pattern finds candidates, a random forest removes false positives.

Candidates are long runs of letters and digits, and whatever is assigned to a credential's name.
The forest judges each one by its length, how often kinds of characters alternate, how much of it
dictionary words cover, the folders and file type of its path and the words around it.  It learns
from findings that reviewers have judged; :func:`label_by_assignment` gives first labels where there
are none yet.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from microrec.llm.chunks import read_tokenizer, text_slices
from microrec.llm.suffix_dedup import merge_spans

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}")
NAME = r"(?:token|secret|passw(?:or)?d|passphrase|pwd|(?:api|access|private|secret)[_-]?key|credential)s?"
ASSIGNS = NAME + r"[\"']?\s*[:=]{1,2}>?\s*"
#: A value in quotes, or else up to white space, without the punctuation that follows it.
ASSIGNED = re.compile(
    ASSIGNS + r"""(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["']?([^\s"'](?:[^\s"']*[^\s"',;.)\]}])?))""", re.IGNORECASE
)
FINDING_SCHEMA = "doc_id long, start long, end long, value string, before string, after string, path string"
#: Hashed features of the value's name, of neighbouring words and of paths.
NAME_FEATURES, WORD_FEATURES, PATH_FEATURES = 64, 32, 64
#: The forest learns from at most so many labelled findings, chosen by the hash of their content.
TRAINING_ROWS = 20_000
REPLACEMENT = "[secret removed]"


def find_candidates(docs: DataFrame) -> DataFrame:
    """All candidates of every row's whole text, with character offsets and up to 40 characters around them.

    Uses ``doc_id``, ``text`` and ``source`` (the path); null texts have no candidates.
    """
    names = [c.split()[0] for c in FINDING_SCHEMA.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                named = pc.fill_null(pc.match_substring_regex(part.column("text"), ASSIGNS, ignore_case=True), False)
                long = pc.fill_null(pc.match_substring_regex(part.column("text"), "[A-Za-z0-9+/_-]{16}"), False)
                rows, either = [], pc.or_(named, long)
                part, named = part.filter(either), named.filter(either).to_pylist()
                for doc_id, text, source, assigns in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "source")), named):
                    spans = {m.span() for m in CANDIDATE.finditer(text)}
                    if assigns:
                        spans.update(m.span(m.lastindex) for m in ASSIGNED.finditer(text))
                    for a, b in sorted(spans):
                        rows.append((doc_id, a, b, text[a:b], text[max(0, a - 40) : a], text[b : b + 40], source or ""))
                columns = zip(*rows) if rows else [()] * len(names)
                types = [pa.int64()] * 3 + [pa.string()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select("doc_id", "text", F.col("source").cast("string")).mapInArrow(find, FINDING_SCHEMA)


def dictionary_words(tokenizer_file: str, least: int = 4) -> frozenset[str]:
    """Whole words of a public vocabulary: its alphabetic pieces with a word end."""
    vocabulary = json.loads(read_tokenizer(tokenizer_file))["model"]["vocab"]
    words = (w.removesuffix("</w>") for w in vocabulary if w.endswith("</w>"))
    return frozenset(w for w in words if len(w) >= least and w.isascii() and w.isalpha())


def _covered(value: str, words: frozenset[str]) -> float:
    """Share of the value's characters in dictionary words, longest first from the left."""
    value, at, covered = value.lower(), 0, 0
    while at < len(value):
        size = next((n for n in range(12, 3, -1) if value[at : at + n] in words and at + n <= len(value)), 0)
        covered += size
        at += size or 1
    return covered / len(value)


def _kinds(value: str) -> np.ndarray:
    return np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in value])


def finding_features(value: str, before: str, after: str, path: str, words: frozenset[str]) -> list[float]:
    kinds = _kinds(value)
    _, seen = np.unique(list(value), return_counts=True)
    share = seen / len(value)
    shape = [
        len(value),
        np.count_nonzero(np.diff(kinds)) / len(value),
        _covered(value, words),
        -(share * np.log2(share)).sum(),
        *(np.bincount(kinds, minlength=4) / len(value)),
    ]
    name, near, place = np.zeros(NAME_FEATURES), np.zeros(WORD_FEATURES), np.zeros(PATH_FEATURES)
    # What the value is called weighs more than other words, so it doesn't share features with them.
    names = re.findall(r"[^\W\d]+", before.lower())[-1:] if re.search(r"\S\W*$", before) else []
    for word in names:
        name[xxhash.xxh32_intdigest(word) % NAME_FEATURES] = 1
    shape += [before.rstrip("\"' ")[-1:] in (":", "=", "："), len(names)]
    for side, neighbours in (("<", before.lower().split()[-3:]), (">", after.lower().split()[:2])):
        for word in neighbours:
            near[xxhash.xxh32_intdigest(side + word) % WORD_FEATURES] = 1
    folders, _, file = path.lower().rpartition("/")
    for part in (*folders.split("/"), "." + file.rpartition(".")[2]):
        place[xxhash.xxh32_intdigest(part) % PATH_FEATURES] = 1
    return [float(x) for x in (*shape, *name, *near, *place)]


def with_features(findings: DataFrame, words: frozenset[str]) -> DataFrame:
    """Findings that aren't empty, with their ``features``; null neighbours and paths count as empty."""
    names = ["value", "before", "after", "path"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [pc.fill_null(batch.column(name), "").to_pylist() for name in names]
            rows = [finding_features(*row, words) for row in zip(*texts)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(pa.float64()))], [*batch.schema.names, "features"])

    schema = StructType([*findings.schema.fields, StructField("features", ArrayType(DoubleType()))])
    described = findings.where(F.length("value") > 0).mapInArrow(describe, schema)
    return described.withColumn("features", array_to_vector("features"))


def _first_label() -> Column:
    """1 for a value assigned to a credential's name, 0 for what is known to be something else, or null."""
    before, value = F.lower("before"), F.col("value")
    assigned = before.rlike(ASSIGNS + "[\"']?$")
    password = before.rlike(r"(passw(or)?d|passphrase|pwd)s?[\"']?\s*[:=]{1,2}>?\s*[\"']?$")
    number = value.rlike("^[0-9/_+-]+$") & ~password
    # Code, placeholders and prose after a credential's name.
    empty = value.rlike(r"^(?i:none|null|nil|true|false|undefined|the|an?|is|it|to|of|in|for|and|or|not|your?|this|that)$")
    code = value.rlike(r"^([A-Za-z_][A-Za-z0-9_.]*\(|\$\{|\$\(|\{\{|<[A-Za-z _-]+>$)")
    digest = before.rlike(r"(commit|revision|sha-?(1|256|512)?|md5|checksum|digest|hash|etag)[\"']?\s*[:=]?\s*[\"']?$") & value.rlike("^[0-9A-Fa-f]+$")
    address = before.rlike("://[^\\s\"'?]*$")
    identifier = value.rlike("^_*[A-Za-z]{2,}([_-]([A-Za-z]{2,}|[0-9]{1,4}))+$")
    return F.when(number | empty | code, 0).when(assigned, 1).when(digest | address | identifier, 0)


def label_by_assignment(findings: DataFrame) -> DataFrame:
    """First labels: 1 for a value assigned to a credential's name, 0 for numbers, digests, paths and identifiers; others stay out."""
    return findings.withColumn("label", _first_label()).where("label is not null")


def fit_forest(labelled: DataFrame, words: frozenset[str]) -> RandomForestClassificationModel | None:
    """A forest learnt from findings with a ``label`` (0 or 1); None unless both labels occur.

    It learns from at most :data:`TRAINING_ROWS` of them, chosen by the hash of their content.
    """
    texts = ["value", "before", "after", "path"]
    known = labelled.where(F.col("label").isin(0, 1)).select(*texts, F.col("label").cast("double"))
    rows = known.orderBy(F.xxhash64(*texts), *texts, "label").limit(TRAINING_ROWS).toPandas()
    if rows["label"].nunique() < 2:
        return None
    training = with_features(labelled.sparkSession.createDataFrame(rows, known.schema), words)
    forest = RandomForestClassifier(numTrees=80, maxDepth=12, minInstancesPerNode=3, seed=1, featureSubsetStrategy="onethird")
    return forest.fit(training)


def judge(findings: DataFrame, forest: RandomForestClassificationModel, words: frozenset[str]) -> DataFrame:
    """Findings with the forest's ``score`` (0 to 1) and verdict ``is_secret``."""
    scored = forest.transform(with_features(findings.drop("score", "is_secret"), words))
    scored = scored.withColumn("score", vector_to_array("probability")[1])
    columns = [c for c in findings.columns if c not in ("score", "is_secret")]
    return scored.select(*columns, "score", (F.col("score") >= 0.5).alias("is_secret"))


def confirm_secrets(findings: DataFrame, labelled: DataFrame, words: frozenset[str]) -> DataFrame:
    """Add ``score`` (0 to 1) and ``is_secret`` to every finding.

    ``labelled`` has a finding's columns and ``label`` (0 or 1).  When it knows one class only, a
    forest has nothing to learn from: what is assigned to a credential's name is a secret then.
    Without any labels, all findings count as secrets.
    """
    if forest := fit_forest(labelled, words):
        return judge(findings, forest, words)
    score = F.lit(1.0) if labelled.isEmpty() else F.coalesce(_first_label(), F.lit(0)).cast("double")
    return findings.withColumns({"score": score, "is_secret": score >= 0.5})


def verdict_quality(judged: DataFrame) -> DataFrame:
    """Precision and recall of the verdict ``predicted`` against reviewers' ``is_secret``, in one row."""
    right = F.count_if(F.col("predicted") & F.col("is_secret"))
    return judged.agg(
        F.count(F.lit(1)).alias("findings"),
        F.try_divide(right, F.count_if("predicted")).alias("precision"),
        F.try_divide(right, F.count_if("is_secret")).alias("recall"),
    )


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with every finding's characters in ``text`` replaced; other columns and rows stay as they are."""
    spans = findings.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans"))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("_spans").to_pylist()):
                # A finding may lie within another one.
                for start, end in reversed(merge_spans([s["start"] for s in spans or ()], [s["end"] for s in spans or ()])):
                    texts[i] = texts[i][:start] + REPLACEMENT + texts[i][end:]
            kept = [c for c in batch.schema.names if c != "_spans"]
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays(columns, kept)

    return docs.join(spans, "doc_id", "left").select(*docs.columns, "_spans").mapInArrow(replace, docs.schema)
