"""Feed ingestion against a plain-Python reading of the same delivered lines."""

from __future__ import annotations

import csv
import datetime
import os
import re

import pytest

from kerbside.config import new_database, read_input
from kerbside.plans import feed

RESULTS = {"P", "F", "PRS", "ABA"}


def _int(text, pattern=r"[0-9]+"):
    return int(text) if re.fullmatch(pattern, text) else None


def brute_force(lines):
    """Classify (file, line_no, line) rows with Python's csv module."""
    headers = {f: (l[:-1] if l.endswith("\r") else l) for f, n, l in lines if n == 1}
    valid, rejected = {}, {}
    for f, n, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if n == 1 or text == "" or text == headers.get(f):
            continue
        fields = [x.strip() for x in next(csv.reader([text]))]
        if len(fields) != 8:
            rejected[(f, n)] = "field_count"
            continue
        tid, vid = _int(fields[0]), _int(fields[1])
        if tid is None or vid is None:
            rejected[(f, n)] = "bad_id"
            continue
        try:
            day = datetime.datetime.strptime(fields[2], "%Y-%m-%d").date() if re.fullmatch(
                r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fields[2]) else None
        except ValueError:
            day = None
        if day is None:
            rejected[(f, n)] = "bad_date"
            continue
        klass = _int(fields[3], r"-?[0-9]+")
        mileage_ok = fields[6] == "" or re.fullmatch(r"[0-9]+|[0-9]{1,3}(,[0-9]{3})+", fields[6])
        if klass is None or fields[4] not in ("NT", "RT") or fields[5].upper() not in RESULTS or not mileage_ok:
            rejected[(f, n)] = "bad_value"
            continue
        mileage = int(fields[6].replace(",", "")) if fields[6] else None
        valid[(f, n)] = (tid, vid, day, klass, fields[4], fields[5].upper(), mileage, fields[7] or None)
    return valid, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_brute_force(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = read_input(spark, data_dir, "test_feed")
    lines = [tuple(r) for r in raw.collect()]
    want_valid, want_rejected = brute_force(lines)
    valid, rejected = feed.ingest(raw)
    got_valid = {
        (r.file_name, r.line_no): (r.test_id, r.vehicle_id, r.test_date, r.test_class, r.test_type,
                                   r.test_result, r.test_mileage, r.postcode_area)
        for r in valid.collect()
    }
    got_rejected = {(r.file_name, r.line_no): r.reason for r in rejected.collect()}
    assert got_valid == want_valid
    assert got_rejected == want_rejected


def test_odd_lines(spark):
    # Delivered lines made up for the test: quoted commas, padding, CR endings, junk.
    header = "test_id,vehicle_id,test_date,test_class,test_type,test_result,test_mileage,postcode_area"
    rows = [
        ("f1.csv", 1, header + "\r"),
        ("f1.csv", 2, '1,10,2023-03-01,4,NT, p ,"12,345",AB\r'),
        ("f1.csv", 3, header),
        ("f1.csv", 4, ""),
        ("f1.csv", 5, "2,10,2023-02-30,4,NT,P,100,AB"),
        ("f1.csv", 6, "N/A,10,2023-03-01,4,NT,P,100,AB"),
        ("f1.csv", 7, "3,10,2023-03-01,4,XX,P,100,AB"),
        ("f1.csv", 8, "4,10,2023-03-01,4,RT,ABA,,"),
        ("f1.csv", 9, "5,10,2023-03-01,4,RT,F,1,2,3"),
        ("f1.csv", 10, '6,10,2023-03-01,4,NT,F,7,"SC ÜBER"'),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    valid, rejected = feed.ingest(df)
    got = {r.line_no: (r.test_result, r.test_mileage, r.postcode_area) for r in valid.collect()}
    assert got == {2: ("P", 12345, "AB"), 8: ("ABA", None, None), 10: ("F", 7, "SC ÜBER")}
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert reasons == {5: "bad_date", 6: "bad_id", 7: "bad_value", 9: "field_count"}


def test_profile_adds_up(spark, mid_dir):
    profile = feed.feed_file_profile(spark, mid_dir).collect()
    valid, rejected = feed.ingest(read_input(spark, mid_dir, "test_feed"))
    assert all(r.n_lines == r.n_skipped + r.n_valid + r.n_invalid for r in profile)
    assert sum(r.n_valid for r in profile) == valid.count()
    assert sum(r.n_invalid for r in profile) == rejected.count()
    assert sum(r.n_lines for r in profile) == read_input(spark, mid_dir, "test_feed").count()


def test_repeated_lines_brute_force(spark, mid_dir):
    raw = read_input(spark, mid_dir, "test_feed")
    lines = [tuple(r) for r in raw.collect()]
    headers = {f: l.rstrip("\r") for f, n, l in lines if n == 1}
    seen = {}
    for f, n, l in lines:
        t = l[:-1] if l.endswith("\r") else l
        if n == 1 or t == "" or t == headers[f]:
            continue
        seen.setdefault((f, l), []).append(n)
    want = {k: sorted(v) for k, v in seen.items() if len(v) > 1}
    got = {(r.file_name, r.line): list(r.line_nos) for r in feed.feed_repeated_lines(spark, mid_dir).collect()}
    assert got == want


def test_upsert_is_idempotent_and_feed_wins(spark, small_dir):
    tests = read_input(spark, small_dir, "tests")
    valid, _ = feed.ingest(read_input(spark, small_dir, "test_feed"))
    once = feed.upsert(tests, valid)
    twice = feed.upsert(once, valid)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    ids = [r[0] for r in a]
    assert len(ids) == len(set(ids))
    winners = {}
    for r in valid.collect():
        key = (r.file_name, r.line_no)
        if r.test_id not in winners or key > winners[r.test_id][0]:
            winners[r.test_id] = (key, r)
    by_id = {r[0]: r for r in a}
    for tid, (_, r) in winners.items():
        assert by_id[tid][1:] == (r.vehicle_id, r.test_date, r.test_class, r.test_type, r.test_result,
                                  r.test_mileage, r.postcode_area)


def test_append_skips_files_already_appended(spark, small_dir):
    result = feed.append_feed_files(spark, small_dir)
    tests = read_input(spark, small_dir, "tests").count()
    valid, _ = feed.ingest(read_input(spark, small_dir, "test_feed"))
    assert result.count() == tests + valid.count()


def test_append_stopped_before_its_files_are_listed(spark, small_dir):
    target = f"{new_database(spark, 'append')}.tests"
    feed.stored_tests_for_append(spark, read_input(spark, small_dir, "tests").limit(0), target)
    raw = read_input(spark, small_dir, "test_feed")
    files = raw.select("file_name").distinct()
    once = feed.append_files(spark, target, raw, files).count()
    appended = feed.appended_files_table(target)
    assert spark.table(appended).count() == files.count()
    spark.sql(f"TRUNCATE TABLE {appended}")  # as if the run had stopped before listing them
    assert feed.append_files(spark, target, raw, files).count() == once == feed.ingest(raw)[0].count()


def test_a_line_of_many_commas_is_split_in_linear_time(spark):
    lines = [(1, "test_id"), (2, "," * 300_000), (3, '1,2,2023-01-05,4,NT,p,"12,345"," EX "'), (4, '1,2,2023-01-05,4,NT,P,,"EX,')]
    rows = spark.createDataFrame([("f", n, text) for n, text in lines], "file_name string, line_no long, line string")
    valid, rejected = feed.ingest(rows)
    assert [(r.line_no, r.test_mileage, r.postcode_area) for r in valid.collect() if r.line_no == 3] == [(3, 12345, "EX")]
    assert (2, "field_count") in {(r.line_no, r.reason) for r in rejected.collect()}


def test_resent_conflicts_name_differing_columns(spark, small_dir):
    rows = feed.feed_resent_conflicts(spark, small_dir).collect()
    tests = {r.test_id: r for r in read_input(spark, small_dir, "tests").collect()}
    valid = {(r.file_name, r.line_no): r for r in feed.ingest(read_input(spark, small_dir, "test_feed"))[0].collect()}
    for r in rows:
        f = valid[(r.file_name, r.line_no)]
        t = tests[r.test_id]
        want = [c for c in feed.COMPARED if getattr(f, c) != getattr(t, c)]
        assert list(r.differing) == want and want
