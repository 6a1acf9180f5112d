"""Jobs without reference SQL, checked on the tables against brute force or stated bounds."""

import os
import re
from collections import Counter

import duckdb
import pytest

from tablescope import jobs

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
JAVA_SPACE = "[ \t\n\x0b\f\r]"
SEPARATOR = re.compile(f"{JAVA_SPACE}*,{JAVA_SPACE}*")


def java_split(text, pattern):
    parts = pattern.split(text)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def comma_tokens(text):
    return java_split(text, re.compile(","))


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_split_to_rows_matches_python(spark, small_dir):
    lines = duckdb.sql(f"SELECT file_name, line_no, value FROM '{small_dir}/word_lines.parquet'").fetchall()
    want = Counter((f, n, i, w) for f, n, v in lines for i, w in enumerate(java_split(v, SEPARATOR)))
    got = Counter((r.file_name, r.line_no, r.pos, r.word) for r in jobs.split_to_rows(spark, small_dir).collect())
    assert got == want


def test_approx_words_within_bounds(spark, mid_dir):
    values = [v for (v,) in duckdb.sql(f"SELECT value FROM '{mid_dir}/word_lines.parquet'").fetchall()]
    counts = Counter(t for v in values for t in comma_tokens(v))
    n = sum(counts.values())
    est = jobs.approx_distinct_words(spark, mid_dir).first().approx_distinct
    assert abs(est - len(counts)) <= 0.05 * len(counts)
    frequent = {r.word: r.approx_count for r in jobs.approx_frequent_words(spark, mid_dir).collect()}
    assert {w for w, c in counts.items() if c >= 0.01 * n} <= set(frequent)
    for w, c in frequent.items():
        assert counts[w] >= 0.005 * n
        assert abs(counts[w] - c) <= 0.001 * n


def test_approx_column_distinct_within_bounds(spark, mid_dir):
    exact = {r.column_name: r.distinct_count for r in jobs.column_distinct_counts(spark, mid_dir).collect()}
    approx = {r.column_name: r.approx_distinct for r in jobs.approx_column_distinct(spark, mid_dir).collect()}
    assert set(approx) == set(exact)
    for name, count in exact.items():
        assert abs(approx[name] - count) <= 0.05 * count, name


def test_word_count_sorted_is_in_order(spark, small_dir):
    rows = [(r.word, r["count"]) for r in jobs.word_count_sorted(spark, small_dir).collect()]
    assert rows == sorted(rows, key=lambda x: (-x[1], x[0].encode("utf-8")))


def test_user_table_function_pieces(spark, small_dir):
    attrs = duckdb.sql(f"SELECT member_id, ext_attrs FROM '{small_dir}/member_profile.parquet'").fetchall()
    want = Counter((m, i, p) for m, a in attrs if a is not None for i, p in enumerate(a.split(";")))
    got = Counter((r.member_id, r.pos, r.piece) for r in jobs.user_table_function(spark, small_dir).collect())
    assert got == want
