"""The full route ranking, long quoted CSV fields and coordinates at the edge of their type."""

from __future__ import annotations

from headway.operators import reports
from headway.sources.dimensions import validate_stops
from headway.sources.feed import read_feed_csv


def test_ranking_holds_every_type_and_shares_ranks(spark):
    routes = spark.createDataFrame(
        [(f"r{i:02}", f"R{i}", "long", 3 if i < 40 else 0 if i < 43 else 700) for i in range(44)],
        "route_id string, route_short_name string, route_long_name string, route_type int",
    )
    delays = {"r40": 60, "r41": 60, "r42": 30}
    rows = [(f"r{i:02}", delays.get(f"r{i:02}", i), False) for i in range(44) for _ in range(6)]
    arrivals = spark.createDataFrame(rows, "route_id string, delay_seconds int, is_delayed boolean")
    found = {r.route_id: (r.route_type, r.delay_rank_in_type) for r in reports.route_ranking_by_type(arrivals, routes).collect()}
    assert len(found) == 44
    assert (found["r40"], found["r41"], found["r42"]) == ((0, 1), (0, 1), (0, 3))
    assert found["r43"] == (700, 1)
    assert found["r00"] == (3, 40)


def test_long_quoted_field_is_read(spark, tmp_path):
    name = "x, " * 40_000
    (tmp_path / "routes.txt").write_text(f'route_id,agency_id,route_short_name,route_long_name,route_type\nr1,a,1,"{name}",3\n')
    row = read_feed_csv(spark, str(tmp_path / "routes.txt"), "routes").first()
    assert row.route_long_name == name
    assert row.route_type == "3"


def test_coordinate_that_rounds_out_of_range_is_rejected_alone(spark):
    feed = spark.createDataFrame(
        [(2, "a", "", "A", "9999.9999996", "1.5", ""), (3, "b", "", "B", "9999.9999994", "1.5", "")],
        "line_no long, stop_id string, stop_code string, stop_name string, stop_lat string, stop_lon string, zone_id string",
    )
    reasons = {r.stop_id: r.reason for r in validate_stops(feed).collect()}
    assert reasons == {"a": "bad coordinate", "b": None}
