"""Filled delays, missed connections, expected arrivals, forecasts and timetable editions on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from headway.operators.forecast import forecast_delays
from headway.operators.reported import fill_unreported, missed_connections
from headway.plans import editions
from headway.sources.feed import ARRIVALS_SCHEMA
from headway.sources.observed import held_back
from headway.streaming.expected import last_reached, read_board, start_expected_arrivals
from tests.golden import arrival_row

CALLS = "line_no long, scheduled_time timestamp, trip_id string, stop_id string, route_id string, stop_sequence int, delay_seconds int"
REPORTS = "line_no long, trip_id string, stop_id string, stop_sequence int, reported_time timestamp, reason string"


def at(minute: int, day: int = 12) -> dt.datetime:
    return dt.datetime(2024, 3, day, 8, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def calls(spark, rows):
    """Calls from ``(minute, trip, stop, route, delay)``."""
    return spark.createDataFrame([(i, at(m), trip, stop, route, i, delay) for i, (m, trip, stop, route, delay) in enumerate(rows, 1)], CALLS)


def test_missing_delays_lie_on_the_line_between_reported_ones(spark):
    rows = [(m, "t", "s", "r", d) for m, d in [(0, None), (10, 10), (20, None), (30, None), (40, -15), (40, None), (40, 99), (50, None)]]
    got = fill_unreported(calls(spark, [*rows, (0, "silent", "s", "r", None)])).orderBy("line_no").collect()
    # 10 - 25/3 = 1.67 and 10 - 50/3 = -6.67; at equal times the earlier call's delay holds.
    assert [r.delay_seconds for r in got] == [10, 10, 2, -7, -15, -15, 99, 99, None]
    assert [r.basis for r in got] == ["one side", "reported", "between", "between", "reported", "between", "reported", "one side", "none"]


def test_connections_lead_to_the_next_bus_of_each_other_route(spark):
    rows = [(0, "a1", "s", "A", 600), (0, "b0", "s", "B", 599), (15, "b1", "s", "B", 0), (15, "c1", "s", "C", -300), (31, "d1", "s", "D", 0), (16, "e1", "s", "E", None)]
    repeated = calls(spark, rows).unionByName(calls(spark, rows).selectExpr("line_no + 100 AS line_no", *[c for c in CALLS.replace(",", "").split()[2::2]]))
    got = {tuple(r)[1:] for r in missed_connections(repeated).collect()}
    # A's bus comes a second after B's and at the very moment of C's; B and C wait for each other at 08:15.
    assert got == {("A", "B", 1, 1), ("A", "C", 1, 0), ("B", "A", 1, 0), ("B", "C", 2, 1), ("C", "B", 1, 0)}


def test_connections_are_counted_at_their_stop_without_sending_pairs_of_calls_around(spark):
    draw = random.Random(5)
    # From 23:20 to 00:40, so that many connections lead into the next day.
    rows = [(920 + draw.randrange(80), f"t{i}", draw.choice("sz"), draw.choice("ABCD"), draw.choice([None, 0, 120, 600, 900])) for i in range(300)]
    wanted = {}
    for minute, _, stop, route, delay in rows:
        for other in set("ABCD") - {route}:
            due = [(m, i, d) for i, (m, _, s, r, d) in enumerate(rows) if (s, r) == (stop, other) and minute <= m <= minute + 15]
            if due and delay is not None and min(due)[2] is not None:
                made, missed = wanted.get((stop, route, other), (0, 0))
                wanted[stop, route, other] = made + 1, missed + (minute * 60 + delay > min(due)[0] * 60 + min(due)[2])
    found = missed_connections(calls(spark, rows))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == wanted
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (4, 3, 2, 1, 0), (2, 4, 0, 3, 1)])
def test_expected_times_do_not_depend_on_how_reports_come_in(spark, tmp_path, order):
    timetable = calls(spark, [(m, trip, f"s{m}", "r", None) for trip in ("t", "u") for m in (0, 10, 20, 30)]).drop("delay_seconds")
    # The second report for t's second call is void, as is u's only one, which lies ahead.
    lines = [(1, "t", "s0", 1, at(1)), (2, "t", "s10", 2, at(15)), (3, "t", "s10", 2, at(11)), (4, "t", "s20", 3, at(24)), (5, "u", "s0", 5, at(23))]
    for n, i in enumerate(order):
        spark.createDataFrame([(*lines[i], None)], REPORTS).coalesce(1).write.parquet(f"{tmp_path}/in/{n}")
    stream = spark.readStream.schema(REPORTS).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in/*")
    start_expected_arrivals(stream, timetable, at(22), f"{tmp_path}/board", f"{tmp_path}/checkpoint").awaitTermination()
    got = {(r.line_no, r.expected_time.replace(tzinfo=None)) for r in read_board(spark, f"{tmp_path}/board", at(22)).collect()}
    assert got == {(3, at(25).replace(tzinfo=None)), (4, at(35).replace(tzinfo=None))}


def test_unused_reports_are_found_in_one_pass_over_them(spark):
    lines = [(1, "t", "s", 1, at(0), None), (2, "t", "s", 2, at(0), None), (3, None, "s", 1, at(0), "missing field"), (4, "t", "s", 1, None, "bad observed time")]
    known = calls(spark, [(0, "t", "s", "r", None)])
    found = held_back(spark.createDataFrame(lines, REPORTS), known)
    assert {tuple(r) for r in found.collect()} == {(2, "no such call"), (3, "missing field"), (4, "bad observed time")}
    assert "Union" not in found._jdf.queryExecution().executedPlan().toString()


def test_first_reports_count_without_a_python_call_for_each_trip(spark):
    known = spark.createDataFrame([(n, "t", f"s{n}", n, at(10 * n)) for n in (1, 2, 3)], "line_no long, trip_id string, stop_id string, stop_sequence int, scheduled_time timestamp")
    came = [(9, 1, at(11)), (7, 2, at(25)), (8, 2, at(21)), (5, 3, at(50)), (6, 3, at(30))]
    reports = [(line, "t", f"s{n}", n, time, None) for line, n, time in came]
    reports = spark.createDataFrame(reports, "line_no long, trip_id string, stop_id string, stop_sequence int, reported_time timestamp, reason string")
    found = last_reached(reports, known, at(40))
    assert [(r.reached, r.delay) for r in found.collect()] == [(int(at(20).timestamp()), 300)]
    assert "InPandas" not in found._jdf.queryExecution().toString()


def test_forecasts_follow_the_trip_and_never_look_ahead(spark):
    def row(i, day, minute, delay, trip):
        return arrival_row(i, at(minute, day).replace(tzinfo=None), delay, trip, "s", "r", 1)

    past = [row(100 * day + 10 * k + i, day, 5 * i, (0, 900)[k] + i, f"{k}-{day}") for day in range(1, 25) for k in (0, 1) for i in range(5)]
    late = [row(9000 + i, 28, 5 * i, d, "late") for i, d in enumerate([900, 901, None, 903])]
    punctual = [row(9100 + i, 28, 5 * i, d, "punctual") for i, d in enumerate([0, 1, 2, 3])]
    others = [row(9200, 28, 0, 50, None), row(9201, 28, 0, None, "new")]

    def forecast(rows):
        return {r[0]: r[1] for r in forecast_delays(spark.createDataFrame(rows, ARRIVALS_SCHEMA), at(0, 26)).collect()}

    got = forecast(past + late + punctual + others)
    assert len(got) == 10 and None not in got.values()
    assert got[9003] > 890 and got[9103] < 10
    changed = [row(9002, 28, 10, -5000, "late"), row(9003, 28, 15, 7, "late")]
    again = forecast(past + late[:2] + changed + punctual + others)
    assert all(again[i] == got[i] for i in got if i != 9003)


def test_editions_keep_every_version(spark, tmp_path):
    def edition(name, lat, trips):
        return {
            "routes": spark.createDataFrame([("r", "A", "1", name, 3)], "route_id string, agency_id string, route_short_name string, route_long_name string, route_type int"),
            "stops": spark.createDataFrame(
                [("s", "c", "Stop", lat, None, "z")],
                "stop_id string, stop_code string, stop_name string, stop_lat decimal(10,6), stop_lon decimal(10,6), zone_id string",
            ),
            "trips": spark.createDataFrame([(t, "r", "WK", "x") for t in trips], "trip_id string, route_id string, service_id string, shape_id string"),
        }

    path, march, may, june = str(tmp_path / "editions"), dt.date(2024, 3, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    editions.load_edition(spark, path, march, edition("Old", Decimal("1.5"), "ab"))
    second = edition("New", Decimal("1.500000"), "bc")
    first_time = sorted(editions.load_edition(spark, path, may, second).collect(), key=str)
    assert {(r.id, r.valid_from, r.valid_to) for r in first_time} == {
        ("r", march, may), ("r", may, None), ("s", march, None), ("a", march, may), ("b", march, None), ("c", may, None)
    }
    assert [r.fields for r in first_time if r.id == "s"] == [["c", "Stop", "1.500000", None, "z"]]
    assert sorted(editions.load_edition(spark, path, may, second).collect(), key=str) == first_time
    # A trip that comes back later gets a new version.
    back = editions.load_edition(spark, path, june, edition("New", Decimal("1.5"), "abc")).where("id = 'a'").collect()
    assert {(r.valid_from, r.valid_to) for r in back} == {(march, may), (june, None)}
    with pytest.raises(ValueError, match="later edition"):
        editions.load_edition(spark, path, may, second)
    assert [tuple(r) for r in editions.timetable_at(spark, path, "routes", dt.date(2024, 4, 30)).collect()] == [("r", "A", "1", "Old", 3)]
    rows = [arrival_row(i, when, 0, "a", "s", "r", 1) for i, when in enumerate([dt.datetime(2024, 2, 1), dt.datetime(2024, 4, 30), dt.datetime(2024, 5, 1)])]
    dated = editions.of_their_time(spark, path, "routes", spark.createDataFrame(rows, ARRIVALS_SCHEMA))
    assert {r.arrival_id: r.routes and r.routes.route_long_name for r in dated.collect()} == {0: None, 1: "Old", 2: "New"}
