"""The SQL-callable forms of the delay class, route health and hour-of-day
reports return what the DataFrame reports return."""

from __future__ import annotations

import pytest

from headway.functions.sql_functions import register_sql_functions
from headway.operators import reports
from tests.golden import golden_arrivals, golden_routes, golden_stops


@pytest.fixture(scope="module")
def registered(spark):
    arrivals, routes, stops = golden_arrivals(spark), golden_routes(spark), golden_stops(spark)
    register_sql_functions(spark, arrivals, routes, stops)
    arrivals.createOrReplaceTempView("golden_arrivals")
    return arrivals, routes, stops


def test_classify_delay_in_sql(spark, registered):
    got = spark.sql("SELECT classify_delay(x) AS c FROM VALUES (-1), (0), (60), (61), (300), (901), (1801), (NULL) AS t(x)").collect()
    assert [r.c for r in got] == [
        "Early",
        "On time",
        "On time",
        "Minor delay",
        "Minor delay",
        "Significant delay",
        "Severe delay",
        "Severe delay",
    ]


def test_route_health_in_sql(spark, registered):
    arrivals, routes, _ = registered
    every = spark.sql("SELECT * FROM route_health_report() ORDER BY route_id").collect()
    assert every == reports.route_health_report(arrivals, routes).orderBy("route_id").collect()
    one = spark.sql("SELECT * FROM route_health_report('r4')").collect()
    assert [(r.route_id, r.health_score, r.health_label) for r in one] == [("r4", 80.0, "Healthy")]
    assert spark.sql("SELECT * FROM route_health_report('r6')").count() == 0


def test_worst_stops_at_hour_in_sql(spark, registered):
    arrivals, _, stops = registered
    got = spark.sql("SELECT * FROM worst_stops_at_hour(8)").collect()
    assert got == reports.worst_stops_at_hour(arrivals, stops, 8, 10).collect()
    assert spark.sql("SELECT * FROM worst_stops_at_hour(8, 1)").count() == 1
    assert spark.sql("SELECT * FROM worst_stops_at_hour(NULL)").count() == 0
    with pytest.raises(Exception, match="hour must be between 0 and 23"):
        spark.sql("SELECT * FROM worst_stops_at_hour(24)").collect()
