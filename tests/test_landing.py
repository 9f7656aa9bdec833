"""Landed CSV lines: field splitting and typing, repeat files, quarantine reasons and a
restartable ingest. All lines below are made up for the tests."""

from __future__ import annotations

import math
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from shopmart.functions.csv_fields import EVENT_HEADER
from shopmart.sources import landing
from shopmart.sources.tables import LANDED_LINE_SCHEMA

LANDED = datetime(2026, 3, 7, 12, 0, tzinfo=timezone.utc)
LATER = datetime(2026, 3, 8, 12, 0, tzinfo=timezone.utc)

GOOD = "2026-03-07 14:03:59 UTC,view,11,1959726416908435435,a.b.c,acme,9.99,601,s-1"
FILE_A = [
    EVENT_HEADER,
    GOOD,
    GOOD + "\r",                                                               # CR at the end
    '2026-03-07 14:04:00 UTC,cart,12,5,,"acme, inc",1e2,602,s-2',               # quoted comma
    '2026-03-07 14:04:01 UTC,cart,13,5,,"say ""hi""",-0.5,603,s-3',             # doubled quote
    "2026-03-07 14:04:02 UTC,view,14,5,,,oops,604,s-4",                         # bad price
    "2026-03-07 14:04:03 UTC,view,15,5,,,1e400,605,s-5",                        # out of range
    "2026-03-07 14:04:04 UTC,view,16,5,,,NaN,606,s-6",                          # NaN price
    "2026-03-07 14:04:05 UTC,view,17,5",                                        # too few fields
    GOOD + ",extra",                                                            # one extra field
    "",                                                                         # blank
    "03/07/2026 14:04:06,view,18,5,,,2.5,607,s-7",                              # other time format
    "2026-03-07 14:04:07 UTC,view,,5,,,2.5,608,s-8",                            # missing product
    '2026-03-07 14:04:08 UTC,purchase,19,5,,,"12,50",609,s-9',                  # quoted decimal comma
]


def lines_df(spark, files):
    rows = []
    for name, landed, lines in files:
        rows += [(name, i + 1, text, landed) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LANDED_LINE_SCHEMA)


def test_parse_fields_and_types(spark):
    parsed = {r.line_no: r for r in landing.parse_event_lines(
        lines_df(spark, [("a.csv", LANDED, FILE_A)])).collect()}
    assert sorted(parsed) == [2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 13, 14]
    good = parsed[2]
    assert good.event_time == datetime(2026, 3, 7, 14, 3, 59)
    assert (good.product_id, good.category_id, good.price, good.user_id) == (
        11, 1959726416908435435, 9.99, 601)
    assert parsed[3] == parsed[2].__class__(*[v if k != "line_no" else 3
                                              for k, v in good.asDict().items()])
    assert parsed[4].brand == "acme, inc" and parsed[4].price == 100.0
    assert parsed[5].brand == 'say "hi"' and parsed[5].price == -0.5
    assert parsed[6].price is None and parsed[7].price is None
    assert math.isnan(parsed[8].price)
    assert parsed[9].event_type == "view" and parsed[9].price is None and parsed[9].user_id is None
    assert parsed[10].user_session == "s-1"
    assert parsed[12].event_time is None and parsed[12].price == 2.5
    assert parsed[13].product_id is None
    assert parsed[14].price is None


def test_quarantine_reasons(spark):
    q = {r.line_no: (r.reason, r.line) for r in landing.quarantined_lines(
        lines_df(spark, [("a.csv", LANDED, FILE_A)])).collect()}
    assert q == {
        6: ("bad_value", FILE_A[5]), 7: ("bad_value", FILE_A[6]),
        8: ("missing_required", FILE_A[7]), 9: ("field_count", FILE_A[8]),
        13: ("missing_required", FILE_A[12]), 14: ("bad_value", FILE_A[13]),
    }


def test_repeat_files_count_once(spark):
    files = [("b.csv", LANDED, FILE_A), ("a.csv", LANDED, FILE_A),
             ("a.redelivered.csv", LATER, FILE_A), ("c.csv", LATER, FILE_A[:3])]
    marks = {r.file_name: r.repeat for r in
             landing.mark_repeats(landing.file_fingerprints(lines_df(spark, files))).collect()}
    assert marks == {"a.csv": False, "b.csv": True, "a.redelivered.csv": True, "c.csv": False}
    # Same lines in another order is a different file.
    swapped = [("x.csv", LANDED, FILE_A), ("y.csv", LATER, [FILE_A[0], FILE_A[2], FILE_A[1]])]
    marks = {r.file_name: r.repeat for r in
             landing.mark_repeats(landing.file_fingerprints(lines_df(spark, swapped))).collect()}
    assert marks == {"x.csv": False, "y.csv": False}


def test_ingest_restarts_without_duplicates(spark):
    root = tempfile.mkdtemp(prefix="ingest-test-")
    first = lines_df(spark, [("a.csv", LANDED, FILE_A)])
    both = lines_df(spark, [("a.csv", LANDED, FILE_A), ("a.redelivered.csv", LATER, FILE_A),
                            ("c.csv", LATER, FILE_A[:3])])
    job = landing.LandingIngest(spark, root)
    assert job.ingest(first) == 1
    assert job.ingest(first) == 0
    assert job.ingest(both) == 2
    assert job.ingest(both) == 0
    events = job.events()
    assert events.count() == len(landing.kept_events(first).collect()) + 2
    assert events.groupBy("file_name", "line_no").count().where(F.col("count") > 1).count() == 0
    assert {r.file_name for r in events.select("file_name").distinct().collect()} == {
        "a.csv", "c.csv"}
    assert job.quarantine().count() == 6


def test_fields_keep_quotes_commas_and_length(spark):
    from shopmart.functions.csv_fields import split_fields
    long = "x," * 500_000
    # Made-up lines with quotes in unusual places.
    cases = {'ab"c,d"e,2': ['ab"c,d"e', "2"], '"a""b",c': ['a"b', "c"], '"a"b,c': ['"a"b', "c"],
             ",,": ["", "", ""], f'1,"{long}",3': ["1", long, "3"], '"open,b': ['"open', "b"]}
    rows = spark.createDataFrame([(line,) for line in cases], "line string")
    got = {r[0]: r[1] for r in rows.select("line", split_fields(F.col("line"))).collect()}
    assert got == cases


def test_inferred_schema_reads_every_landed_line(spark, sf001):
    from shopmart.plans import landing_jobs
    frame = landing_jobs.infer_event_csv_schema(spark, sf001)
    assert frame.columns[:3] == ["event_time", "event_type", "product_id"]
    assert frame.count() > 3000
