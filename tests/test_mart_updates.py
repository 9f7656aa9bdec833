"""The mart by daily batches, lossless CSV files and the measured experiment on hand-made events."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import date, datetime, timezone

import pytest

from shopmart.operators import catalog, cleaning, experiment, telemetry, whales
from shopmart.operators.mart_updates import MartStore
from shopmart.sources.csv_files import read_events_csv, write_events_csv
from shopmart.sources.tables import EVENT_SCHEMA

# (day, user_id, product_id, category_id, events): user 1 passes 5 events on day 2 and user 2 on day 3.
DAYS = [(1, 1, 1, 10, 4), (1, 2, 2, 10, 3), (1, 3, 3, 20, 1), (2, 1, 2, 10, 2), (2, 3, 3, 20, 4),
        (3, 2, 9, 30, 3), (3, 3, 1, 10, 0)]


def events(spark, days=DAYS):
    rows = [(datetime(2026, 3, day, tzinfo=timezone.utc), "view", product, category, None, None, float(day), user, "s")
            for day, user, product, category, times in days for _ in range(times)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def folder():
    return tempfile.mkdtemp(prefix="shopmart-test-")


def test_mart_by_days_equals_the_mart_at_once(spark, monkeypatch):
    store = MartStore(spark, folder(), threshold=5)
    with pytest.raises(ValueError):
        store.mart()
    for day in (1, 2, 3):
        batch = events(spark, [row for row in DAYS if row[0] == day])
        if day == 2:
            # Stopped after the day's tables are written, before the day is committed.
            with monkeypatch.context() as stop:
                stop.setattr(spark, "createDataFrame", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    store.add_day(batch, date(2026, 3, day))
            assert store.mart().isEmpty()
        assert store.add_day(batch, date(2026, 3, day))
        assert not store.add_day(batch, date(2026, 3, day))
        so_far = events(spark, [row for row in DAYS if row[0] <= day])
        assert (Counter(map(tuple, store.mart().collect()))
                == Counter(map(tuple, whales.whale_mart(so_far, threshold=5).collect())))
    assert {(r.category_id, r.product_id, r.whale_interactions) for r in store.mart().collect()} == {
        (10, 1, 4), (10, 2, 5), (30, 9, 3)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_csv_files_lose_nothing(spark, zone):
    texts = [None, "", 'say "hi", you', "back\\slash", "end\\", "a\nb", "a\r\nb", "\r", " spaces ", '"', ",", "NaN", "é"]
    prices = [None, float("nan"), float("inf"), 0.1, -0.0, 1e-320]
    moment = datetime(2026, 3, 8, 7, 30, 0, 123456, tzinfo=timezone.utc)
    rows = [(moment, text, 2**63 - 1, -i, text, text, price, i, text) for i, text in enumerate(texts) for price in prices]
    written, path = spark.createDataFrame(rows, EVENT_SCHEMA), f"{folder()}/csv"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        write_events_csv(written, path)
        got = read_events_csv(spark, path, written=True)
        assert Counter(map(repr, got.collect())) == Counter(map(repr, written.collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_quoted_fields_keep_their_columns_in_both_ways_of_reading(spark):
    line = '2026-03-07 14:03:59 UTC,view,1,2,,"say ""hi"", you",9.99,601,s-1'
    path = f"{folder()}/landed"
    spark.createDataFrame([(f"{','.join(EVENT_SCHEMA.names)}\n{line}",)], "line string").coalesce(1).write.text(path)
    for infer in (False, True):
        row = read_events_csv(spark, path, infer=infer).first()
        assert (row.brand, row.price, row.user_id, row.user_session) == ('say "hi", you', 9.99, 601, "s-1")


def test_every_step_of_the_experiment_is_counted(spark):
    # Three times over, user 7 has 51 events and passes the threshold.
    found = experiment.sweep(events(spark, [(1, 7, 1, 10, 10), (1, 7, 2, 10, 7), (1, 8, 3, 20, 1)]), f"{folder()}/runs")
    counts = {(r.optimized, r.multiply, r.stage[0:7]): r.row_count for r in found.collect()}
    for optimized in (False, True):
        for multiply, pairs in ((1, 0), (3, 2)):
            steps = {name: n for (mode, times, name), n in counts.items() if (mode, times) == (optimized, multiply)}
            assert steps == {"0_load_": 18 * multiply, "1_categ": 2, "2_user_": 2, "3_whale": pairs, "4_windo": pairs,
                             "5_final": pairs} | ({"0_optim": 18 * multiply} if optimized else {})
    assert found.where("seconds < 0").isEmpty()


def test_cleaning_reports_an_empty_table(spark):
    counts = cleaning.write_clean_events(events(spark, []), f"{folder()}/clean")
    assert set(counts.values()) == {0} and len(counts) == 5


def test_stages_that_touch_do_not_overlap(spark):
    def at(second):
        return None if second is None else datetime(2026, 3, 1, 0, 0, second, tzinfo=timezone.utc)

    attempts = [(1, 0, 10), (1, 5, 20), (1, 20, 25), (1, 30, 31), (2, None, 5), (2, 5, 5)]
    stages = spark.createDataFrame([(run, at(start), at(end)) for run, start, end in attempts],
                                   "run_id long, submitted_at timestamp, completed_at timestamp")
    found = {tuple(r) for r in telemetry.stage_concurrency(stages).collect()}
    assert found == {(1, 2, 26.0, 5.0), (2, 0, 0.0, 0.0)}


def test_daily_prices_follow_utc_days(spark):
    late = datetime(2026, 3, 2, 2, tzinfo=timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([(late, "view", 1, 10, None, None, 5.0, 1, "s")], EVENT_SCHEMA)
        assert catalog.category_daily_price(row).first().day == date(2026, 3, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_counts_of_earlier_days_stay_in_place(spark, tmp_path, capsys, monkeypatch):
    # Events made up for the test: of many users, only user 1 passes the threshold, on the second day.
    plans = []
    write = MartStore._write

    def spy(self, table, name, day):
        if name == "changes":
            capsys.readouterr()
            table.explain()
            plans.append(capsys.readouterr().out)
        return write(self, table, name, day)

    monkeypatch.setattr(MartStore, "_write", spy)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8000")
    try:
        store = MartStore(spark, str(tmp_path / "mart"), threshold=3)
        for day in (date(2026, 3, 1), date(2026, 3, 2)):
            store.add_day(spark.createDataFrame(
                [(1, 5, p, 1.0) for p in (1, 2)] + [(u * 7919, 5, 1, 1.0) for u in range(1, 20_000)], "user_id long, category_id long, product_id long, price double"), day)
        assert {(r.product_id, r.whale_interactions) for r in store.mart().collect()} == {(1, 2), (2, 2)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    moved = [line for line in plans[1].splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
    assert len(plans) == 2 and not moved
