"""The versioned arrivals store on the hand-made network, and reports that outlive the arrivals."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from headway.operators import service
from headway.plans import rollups, store
from headway.sources.feed import ARRIVALS_SCHEMA
from tests.golden import arrival_row, golden_arrivals, golden_rows

NOW = dt.datetime(2024, 1, 23)


def files(path) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_nights_add_late_rows_once_and_compact_only_what_is_due(spark, tmp_path):
    path = str(tmp_path / "store")
    first = {r.scheduled_date: r for r in store.nightly_upkeep(spark, path, golden_arrivals(spark), NOW, "one").collect()}
    assert {str(d): (r.row_count, r.rollup_arrivals, r.compacted) for d, r in first.items()} == {"2024-01-15": (32, 32, True), "2024-01-16": (3, 3, False)}
    late = spark.createDataFrame([arrival_row(99, dt.datetime(2024, 1, 15, 8, 15), None, "t1", "s1", "r1", 9)], ARRIVALS_SCHEMA)
    # A second run of the same night must not count the row twice.
    for _ in range(2):
        second = {str(r.scheduled_date): r for r in store.nightly_upkeep(spark, path, late, NOW, "two").collect()}
        assert (second["2024-01-15"].row_count, second["2024-01-15"].rollup_arrivals, second["2024-01-15"].compacted) == (33, 33, True)
        assert second["2024-01-16"].new_rows == 0 and not second["2024-01-16"].compacted
    before = files(path)
    store.compact_due(spark, store.open_store(spark, path), NOW, "three")
    assert files(path) == before
    stored = store.open_store(spark, path)
    assert sorted(r[0] for r in store.read_stored(spark, stored).select("arrival_id").collect()) == [*range(1, 36), 99]
    assert len(store.unused_folders(spark, stored)) > 0


def test_a_run_that_dies_midway_changes_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    store.append_arrivals(spark, store.open_store(spark, path), golden_arrivals(spark), "all")

    def dies(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "_save", dies)
    day = dt.date(2024, 1, 15)
    kept = spark.createDataFrame([r for r in golden_rows() if r[1].day == 15], ARRIVALS_SCHEMA)
    with pytest.raises(KeyboardInterrupt):
        store.replace_days(spark, path, kept, [day], "again")
    assert store.read_stored(spark, store.open_store(spark, path)).count() == 35
    # A version without the mark that Spark writes last was not written to its end.
    os.makedirs(f"{path}/versions/00000009")
    assert store.open_store(spark, path).number == 1


def test_deliveries_that_lack_a_call_are_refused(spark, tmp_path):
    path = str(tmp_path / "store")
    store.append_arrivals(spark, store.open_store(spark, path), golden_arrivals(spark), "all")
    rows = [r for r in golden_rows() if r[0] != 1]
    got = store.replace_days(spark, path, spark.createDataFrame(rows, ARRIVALS_SCHEMA), [dt.date(2024, 1, 15), dt.date(2024, 1, 16)], "fix")
    assert {str(r.scheduled_date): (r.outcome, r.rows_after) for r in got.collect()} == {"2024-01-15": ("refused", 32), "2024-01-16": ("replaced", 3)}


def test_reports_answer_from_a_kept_rollup_without_arrivals(spark, tmp_path):
    rollups.refresh_all_aggregates(spark, golden_arrivals(spark), f"{tmp_path}/rollups")
    weeks = {r.route_id: r for r in rollups.route_weekly_trend(spark, str(tmp_path)).collect()}
    assert (str(weeks["r1"].week_start), weeks["r1"].arrivals, weeks["r1"].avg_delay_secs, weeks["r1"].change_secs) == ("2024-01-15", 12, 500, None)


def test_an_unreadable_rollup_stays_as_it_was(spark, tmp_path):
    folder = tmp_path / "route_performance_hourly"
    folder.mkdir()
    (folder / "notes.txt").write_text("not a table")
    with pytest.raises(Exception, match="(?i)schema|parquet"):
        rollups.refresh_all_aggregates(spark, golden_arrivals(spark), str(tmp_path), "2024-01-15 08:00:00", "2024-01-15 09:00:00")
    assert [f.name for f in folder.iterdir()] == ["notes.txt"]


def test_runs_between_stops_end_with_the_day(spark):
    """A trip on two days, its second call repeated on the first day, its middle call missing on the second."""
    rows = [(1, 15, 0, 0, "a", 1), (2, 15, 10, 60, "b", 2), (3, 15, 10, 999, "b", 2), (4, 15, 20, 30, "c", 3), (5, 16, 0, 0, "a", 1), (6, 16, 20, 90, "c", 3)]
    arrivals = [arrival_row(i, dt.datetime(2024, 1, day, 8, minute), delay, "t", stop, "r", n) for i, day, minute, delay, stop, n in rows]
    got = {tuple(r) for r in service.segment_time_lost(spark.createDataFrame(arrivals, ARRIVALS_SCHEMA)).collect()}
    assert got == {("a", "b", 1, 600, 60), ("b", "c", 1, 600, -30), ("a", "c", 1, 1200, 90)}


def test_equal_delays_cost_no_wait_and_bunching_does(spark):
    def wait(delays):
        rows = [arrival_row(i, dt.datetime(2024, 1, 15, 8, 10 * i), d, f"t{i}", "s", "r", 1) for i, d in enumerate(delays)]
        return tuple(service.passenger_excess_wait(spark.createDataFrame(rows, ARRIVALS_SCHEMA)).first())

    assert wait([120, 120, 120]) == ("r", "s", 300, 300, 0)
    # The second bus catches up with the third: gaps of 20 and 0 minutes.
    assert wait([0, 600, 0]) == ("r", "s", 300, 600, 300)
