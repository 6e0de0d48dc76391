"""Reading the timetable feed from CSV files: names matched by header, exact
line numbers across splits, empty versus missing fields, absent columns."""

from __future__ import annotations

from headway.plans import ingest
from headway.sources.feed import read_feed_csv


def _write(path, text: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_header_order_quotes_bom_and_short_lines(spark, tmp_path):
    # Made-up routes file: byte-order mark, CRLF endings, columns in another order.
    _write(
        tmp_path / "routes.txt",
        "﻿route_type,route_id,route_long_name,agency_id,route_short_name\r\n"
        '3,R1,"x, ""y""",A,1\r\n'
        "3,R2,,A,2\r\n"
        "3,R3\r\n",
    )
    rows = read_feed_csv(spark, str(tmp_path / "routes.txt"), "routes").orderBy("line_no").collect()
    assert [(r.line_no, r.route_id, r.route_long_name, r.agency_id) for r in rows] == [
        (2, "R1", 'x, "y"', "A"),
        (3, "R2", "", "A"),
        (4, "R3", None, None),
    ]


def test_absent_optional_column_takes_its_default(spark, tmp_path):
    _write(tmp_path / "routes.txt", "route_id,agency_id\nR1,A\n")
    row = read_feed_csv(spark, str(tmp_path / "routes.txt"), "routes").collect()[0]
    assert (row.route_type, row.route_short_name, row.route_long_name) == ("3", "", "")


def test_line_numbers_stay_exact_across_many_splits(spark, tmp_path):
    lines = ["trip_id,arrival_time,departure_time,stop_id,stop_sequence"]
    lines += [f"T{i % 7},08:{i % 60:02d}:00,08:{i % 60:02d}:30,S{i % 11},{i}" for i in range(20000)]
    _write(tmp_path / "stop_times.txt", "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_feed_csv(spark, str(tmp_path / "stop_times.txt"), "stop_times")
        assert df.rdd.getNumPartitions() > 4
        got = {r.line_no: r.stop_sequence for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {n + 2: str(n) for n in range(20000)}


def test_a_csv_feed_loads_end_to_end(spark, tmp_path):
    # Made-up three-file feed.
    _write(tmp_path / "routes.txt", "route_id,agency_id,route_short_name,route_long_name,route_type\nR1,A,1,One,3\n")
    _write(tmp_path / "stops.txt", "stop_id,stop_code,stop_name,stop_lat,stop_lon,zone_id\nS1,C,Stop,28.6,77.2,Z\n")
    _write(tmp_path / "trips.txt", "route_id,service_id,trip_id,shape_id\nR1,WK,T1,SH\n")
    _write(tmp_path / "calendar.txt", "monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date,service_id\n1,1,1,1,1,0,0,20240101,20241231,WK\n")
    _write(tmp_path / "stop_times.txt", "trip_id,arrival_time,departure_time,stop_id,stop_sequence\nT1,08:00:00,08:00:30,S1,1\nT1,25:10:00,,S1,2\n")
    calls = ingest.resolved_calls(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(c.line_no, c.route_id, c.scheduled_time.hour, c.departure_time) for c in calls][1][:3] == (3, "R1", 1)
    report = {r.feed: r.written for r in ingest.load_reference(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert report == {"routes": 1, "stops": 1, "trips": 1, "calendar": 1}


def test_records_that_span_lines_blank_lines_and_stray_quotes(spark, tmp_path):
    """Made-up routes; small splits cut the file in the middle of a quoted field."""
    names = [f'"Line {i},\r\nsays ""hi""\n\nend"' if i % 3 == 0 else f" Plain {i} " for i in range(400)]
    rows = [f"r{i},{name},3" for i, name in enumerate(names)]
    rows.insert(200, "")
    text = "\r\n".join(["\ufeffroute_id,route_long_name,route_type", *rows, "r400", "r401,", 'r402,"never closed,3', ""])
    (tmp_path / "routes.txt").write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = {r.route_id: r for r in read_feed_csv(spark, str(tmp_path / "routes.txt"), "routes").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 403
    assert got["r3"].route_long_name == 'Line 3,\r\nsays "hi"\n\nend'
    assert got["r4"].route_long_name == " Plain 4 " and got["r4"].agency_id == ""
    assert got["r400"].route_long_name is None and (got["r401"].route_long_name, got["r401"].route_type) == ("", None)
    lines = [r.line_no for r in sorted(got.values(), key=lambda r: int(r.route_id[1:]))]
    assert lines[:3] == [2, 6, 7] and lines == sorted(set(lines))


def test_files_of_a_folder_have_their_own_headers_and_no_line_number_twice(spark, tmp_path):
    (tmp_path / "trips.txt").mkdir()
    (tmp_path / "trips.txt" / "a.txt").write_text("trip_id,route_id\nt1,r1\nt2,r2\n")
    (tmp_path / "trips.txt" / "b.txt").write_text("route_id,service_id,trip_id\nr3,WK,t3\n")
    got = [tuple(r) for r in read_feed_csv(spark, f"file://{tmp_path}/trips.txt", "trips").select("line_no", "trip_id", "route_id", "service_id").collect()]
    assert sorted(got) == [(2, "t1", "r1", ""), (3, "t2", "r2", ""), (5, "t3", "r3", "WK")]
