"""Line readers: posts, follows, LIBSVM term counts and seeds."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from microrec.sources.follows import malformed_follow_lines, read_follows
from microrec.sources.libsvm import malformed_term_count_lines, read_seeds, read_term_vectors
from microrec.sources.posts import malformed_post_lines, post_line_quality, read_posts

POST_LINES = [
    ("1\t今天天气很好", 1, "今天天气很好"),
    (" 2 \t  padded ", 2, "padded"),
    ("3", 3, None),
    ("4\t", 4, None),
    ("5\t ", 5, ""),
    ("6\ta\tb", 6, "a"),
    ("7\t\tb", 7, ""),
    ("8.0\tx", 8, "x"),
    ("1e3\tx", 1000, "x"),
    ("9007199254740993\tx", 9007199254740993, "x"),
    ("10\ttext\r", 10, "text"),
    ("11\t\r", 11, ""),
    ("　12\t　全角　", None, None),
    ("3.4000012345678E15\tx", 3400001234567800, "x"),
]
BAD_POST_LINES = ["", "abc\tx", "1.5\tx", "mid\tcontent", "\t\t", "99999999999999999999\tx", "�1\tx"]


def test_post_lines(lines_df):
    good = [(line, pid, text) for line, pid, text in POST_LINES if pid is not None]
    df = lines_df([line for line, _, _ in good] + BAD_POST_LINES)
    got = sorted(tuple(r) for r in read_posts(df).collect())
    assert got == sorted((pid, text) for _, pid, text in good)
    bad = malformed_post_lines(df).collect()
    assert sorted(r["line"] for r in bad) == sorted(BAD_POST_LINES)
    assert all(r["reason"] for r in bad)


def test_ideographic_space_is_kept(lines_df):
    # U+3000 is above U+0020, so it is not trimmed and the id does not parse.
    df = lines_df(["　12\tx", "13\t　全角　"])
    assert [tuple(r) for r in read_posts(df).collect()] == [(13, "　全角　")]


def test_post_line_quality(lines_df):
    df = lines_df(["1\ta", "1\ta", "1\tb", "2", "3\t ", "junk", ""])
    row = post_line_quality(df).first().asDict()
    assert row == {
        "lines": 7,
        "malformed": 2,
        "posts": 5,
        "null_content": 1,
        "blank_content": 1,
        "distinct_ids": 3,
        "conflicting_ids": 1,
    }


def test_follow_lines(lines_df):
    good = ["1 2", "1 2 ", "1 2 extra", "1 2\r", "3000000000 1", "+4 -5", "6 6"]
    bad = ["", "1", "1  2", " 1 2", "1\t2", "a b", "7900o01000 1", "null 3", "99999999999999999999 1"]
    df = lines_df(good + bad)
    assert sorted(tuple(r) for r in read_follows(df).collect()) == sorted(
        [(1, 2), (1, 2), (1, 2), (1, 2), (3000000000, 1), (4, -5), (6, 6)]
    )
    quarantined = malformed_follow_lines(df).collect()
    assert sorted(r["line"] for r in quarantined) == sorted(bad)


def test_term_count_lines(lines_df):
    df = lines_df(["1 1:4 2:3 3:1", "  2 1:3  2:4 ", "7", "# comment", "", "3.0E0 5:2.5"])
    got = sorted((r["post_id"], r["terms"], r["counts"]) for r in read_term_vectors(df).collect())
    assert got == [(1, [0, 1, 2], [4.0, 3.0, 1.0]), (2, [0, 1], [3.0, 4.0]), (3, [4], [2.5]), (7, [], [])]


@pytest.mark.parametrize("line", ["1 0:1", "1 3:1 2:1", "1 2:1 2:1", "x 1:1", "1 a:1", "1 1:x", "1.5 1:1"])
def test_term_count_errors(lines_df, line):
    df = lines_df(["1 1:1", line])
    assert [r["line"] for r in malformed_term_count_lines(df).collect()] == [line]
    with pytest.raises(PySparkException, match="malformed term-count line"):
        read_term_vectors(df).collect()


def test_seed_lines(spark):
    rows = [(9, "3400001234567800"), (9, "3400001234567800 1:1"), (9, "3.4000012345678E15"), (9, "5 "), (8, "6")]
    df = spark.createDataFrame(rows, "reader_id bigint, line string")
    got = sorted(tuple(r) for r in read_seeds(df).collect())
    assert got == sorted([(9, 3400001234567800)] * 3 + [(9, 5), (8, 6)])


def test_seed_line_error(spark):
    df = spark.createDataFrame([(1, "oops")], "reader_id bigint, line string")
    with pytest.raises(PySparkException, match="malformed seed line"):
        read_seeds(df).collect()


def test_fractional_ids_of_any_length_are_rejected(spark):
    from microrec.functions.text import whole_number, whole_number_issue

    texts = {"8.0000000000000000001": None, "1e-19": None, "8.000": 8, "80e-1": 8, "85e-1": None, "0e-30": 0, "3.4E3": 3400, ".5": None, "-12.50e1": -125}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", whole_number(F.col("t")).alias("n"), whole_number_issue(F.col("t")).alias("why"))
    for row in df.collect():
        assert row["n"] == texts[row["t"]] and (row["why"] is None) == (row["n"] is not None)
