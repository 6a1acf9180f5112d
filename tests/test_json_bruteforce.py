"""JSON person jobs against a plain-Python reading of the same lines."""

import datetime
import json
import os
import re

import duckdb
import pytest

from tablescope import jobs

SPACED = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z")


def expected_row(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    name = obj.get("name") if isinstance(obj.get("name"), str) else None
    raw_age = obj.get("age")
    age = None
    if isinstance(raw_age, int) and not isinstance(raw_age, bool):
        age = raw_age if -(2**63) <= raw_age < 2**63 else None
    elif isinstance(raw_age, float) and raw_age.is_integer() and abs(raw_age) < 2**63:
        age = int(raw_age)
    raw_ts = obj.get("timestamp")
    ts = None
    if isinstance(raw_ts, str) and (SPACED.fullmatch(raw_ts) or ISO.fullmatch(raw_ts)):
        try:
            ts = datetime.datetime.strptime(raw_ts[:19].replace("T", " "), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ts = None
    return name, age, ts


def lines_of(folder):
    return duckdb.sql(f"SELECT file_name, line_no, value FROM '{folder}/person_json.parquet'").fetchall()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_json_jobs_match_python(spark, data_root, which):
    folder = os.path.join(data_root, which)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    want = {}
    for file_name, line_no, value in lines_of(folder):
        row = expected_row(value)
        if row is not None:
            want.setdefault((file_name, line_no), []).append(row)
    got = {}
    for r in jobs.read_people_json(spark, folder).collect():
        got.setdefault((r.file_name, r.line_no), []).append((r.name, r.age, r.ts))
    assert got == want
    upper = {}
    for r in jobs.json_names_upper(spark, folder).collect():
        upper.setdefault((r.file_name, r.line_no), []).append(r.name_upper)
    assert upper == {k: [(n or "").upper() for n, _, _ in rows] for k, rows in want.items()}
    profile = {r.field_name: (r.total_num, r.unempty_num) for r in jobs.profile_json_people(spark, folder).collect()}
    rows = [row for rs in want.values() for row in rs]
    assert profile == {
        "name": (len(rows), sum(r[0] is not None for r in rows)),
        "age": (len(rows), sum(r[1] is not None for r in rows)),
        "ts": (len(rows), sum(r[2] is not None for r in rows)),
    }
