"""The forecast of restated revenue, on made-up feeds with a known course."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelake.operators.restatements import restated_revenue_forecast
from ridelake.plans import reporting
from tests import fixtures as fx

REPORTED_AT = dt.datetime(2024, 3, 21)


def _feeds(spark, until: int):
    """Each day of March: 4 rides loaded the day after and one 5 days later; a pass used on its first and fourth day."""
    rides, bought = [], []
    for day in range(1, until + 1):
        start = f"2024-03-{day:02d} 08:00:00"
        rides += [(f"{'late' if i == 4 else 'ride'}{day}-{i}", "v1", "scooter", start, start, 4.1, 52.1, 52.2, 4.2, "2.00", None, "Alba")
                  for i in range(5)]
        rides += [(f"pass{day}-{since}", "v2", "scooter", start, start, 4.1, 52.1, 52.2, 4.2, "0.00", f"p{day - since}", "Alba")
                  for since in (0, 3) if day > since]
        bought.append((f"p{day}", start, "6.00"))
    delay = F.when(F.col("ride_id").startswith("late"), F.expr("interval 5 days")).otherwise(F.expr("interval 1 day"))
    rides = fx.rides_raw(spark, rides).withColumn("loaded_at", F.col("time_ride_start") + delay)
    passes = fx.passes_raw(spark, bought).withColumn("loaded_at", F.col("time_purchase") + F.expr("interval 1 hour"))
    return rides, passes


def test_forecast_learns_late_rides_and_further_pass_use(spark):
    rides, passes = _feeds(spark, 24)
    got = {r.ride_day.day: r for r in restated_revenue_forecast(rides, passes, REPORTED_AT).collect()}
    assert sorted(got) == list(range(1, 20))
    for day, row in got.items():
        late_known = day + 5 < 21
        assert row.fares_before == (10 if late_known else 8)
        assert row.expected_fares == pytest.approx(10, abs=1e-6)
    # A pass bought on the 18th has one of its two rides so far: its share will fall from 6 to 3.
    assert got[18].pass_revenue_before == 9
    assert got[18].expected_pass_revenue == pytest.approx(6 * 10 / 8, abs=0.1)


def test_later_loads_and_repeats_change_no_forecast(spark):
    rides, passes = _feeds(spark, 24)
    known = dt.datetime(2024, 3, 21)
    early = restated_revenue_forecast(rides.where(rides.loaded_at < known), passes.where(passes.loaded_at < known), REPORTED_AT)
    again = restated_revenue_forecast(rides.unionByName(rides), passes.unionByName(passes), REPORTED_AT)
    rows = lambda table: [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in table.orderBy("ride_day").collect()]
    assert rows(early) == rows(again)


def test_forecast_has_the_rows_and_gaps_of_the_report(spark, data_root):
    odd = f"{data_root}/odd"
    forecast = {(r.ride_day, r.city_name): r for r in reporting.restated_revenue_forecast(spark, odd).collect()}
    report = {(r.ride_day, r.city_name): r for r in reporting.restated_day_revenue(spark, odd).collect()}
    assert forecast.keys() == report.keys()
    for key, row in forecast.items():
        assert (row.fares_before, row.pass_revenue_before) == (report[key].fares_before, report[key].pass_revenue_before)
        assert (row.expected_fares is None) == (row.fares_before is None)
        assert (row.expected_pass_revenue is None) == (row.pass_revenue_before is None)


def test_forecast_is_nearer_than_the_reported_figures(spark, data_root):
    # On the month after the report, summed over each day's cities.
    large = f"{data_root}/sf0.1"
    after = {(r.ride_day, r.city_name): r for r in reporting.restated_day_revenue(spark, large).collect()}
    days: dict = {}
    for r in reporting.restated_revenue_forecast(spark, large).where("ride_day is not null").collect():
        now = after[r.ride_day, r.city_name]
        values = (r.fares_before, r.expected_fares, now.fares_after, r.pass_revenue_before, r.expected_pass_revenue, now.pass_revenue_after)
        days[r.ride_day] = [a + (v or 0) for a, v in zip(days.get(r.ride_day, [0] * 6), values)]
    for first in (0, 3):
        error = lambda i: sum(abs(d[first + i] - d[first + 2]) for d in days.values())
        assert error(1) < 0.5 * error(0)
