"""Moves of parked vehicles against plain Python versions of the stock, the need and the least cost."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelake.operators import fleet, rebalancing, zones
from ridelake.operators.cities import with_city_key
from ridelake.plans import analytics
from tests import fixtures as fx


def test_flow_costs_no_more_than_the_best_assignment():
    rng = np.random.default_rng(7)
    for case in range(300):
        rows, columns = rng.integers(1, 4, 2)
        supply, demand = rng.integers(1, 3, rows), rng.integers(1, 4, columns)
        if supply.sum() > demand.sum() or demand.sum() > 7:
            continue
        cost = rng.integers(0, 9, (rows, columns)) * 1.0 if case % 2 else rng.random((rows, columns))
        flow = rebalancing.cheapest_flow(cost, supply, demand)
        assert (flow >= 0).all() and (flow.sum(axis=1) == supply).all() and (flow.sum(axis=0) <= demand).all()
        units = np.repeat(np.arange(rows), supply)
        best = min(sum(cost[r, c] for r, c in zip(units, places))
                   for places in itertools.permutations(np.repeat(np.arange(columns), demand), len(units)))
        assert (flow * cost).sum() == pytest.approx(best)


def _spare(rides) -> dict:
    """Per city and day with a need: the vehicles each cell has beyond its need, from one look at every vehicle a day."""
    need = defaultdict(Counter)
    for r in fleet.cell_stock_needed(rides).where("vehicles_needed > 0").collect():
        need[r.city_key, r.day + dt.timedelta(days=7)][r.cell_lat, r.cell_lng] = r.vehicles_needed
    of_vehicle = defaultdict(list)
    for r in with_city_key(fleet.counted_rides(rides).where("vehicle_id is not null")).collect():
        of_vehicle[r.vehicle_id].append(r)
    stock = defaultdict(Counter)
    for day in {day for _, day in need}:
        t = dt.datetime.combine(day, dt.time())
        for own in of_vehicle.values():
            ended = [r for r in own if r.time_ride_end <= t]
            if ended and not any(r.time_ride_start < t < r.time_ride_end for r in own):
                last = max(ended, key=lambda r: (r.time_ride_end, r.ride_id))
                stock[last.city_key, day][math.floor(last.lat_end * 100), math.floor(last.lng_end * 100)] += 1
    middle = {r.city_key: (r.mid_lat, r.mid_lng) for r in zones.city_middles(with_city_key(rides)).collect()}

    def near(city, cell):
        a, b = [math.radians(x) for x in middle[city]], [math.radians((x + 0.5) / 100) for x in cell]
        half = math.sin((b[0] - a[0]) / 2) ** 2 + math.cos(a[0]) * math.cos(b[0]) * math.sin((b[1] - a[1]) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(half)) <= 50
    return {(city, day): {cell: stock[city, day][cell] - wanted[cell] for cell in {*stock[city, day], *wanted} if near(city, cell)}
            for (city, day), wanted in need.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_moves_fill_what_is_missing_from_what_is_spare(spark, data_root, folder, monkeypatch):
    monkeypatch.setenv("TZ", "UTC")
    __import__("time").tzset()  # collected times are then UTC
    spare = _spare(analytics.rides_latest_by_key(spark, f"{data_root}/{folder}"))
    given, taken = defaultdict(Counter), defaultdict(Counter)
    for m in analytics.overnight_moves(spark, f"{data_root}/{folder}").collect():
        assert m.vehicles > 0
        given[m.city_key, m.day][m.from_cell_lat, m.from_cell_lng] += m.vehicles
        taken[m.city_key, m.day][m.to_cell_lat, m.to_cell_lng] += m.vehicles
    assert given and given.keys() <= spare.keys()
    for key, cells in spare.items():
        assert all(n <= cells[cell] for cell, n in given[key].items())
        assert all(n <= -cells[cell] for cell, n in taken[key].items())
        surplus, missing = sum(n for n in cells.values() if n > 0), -sum(n for n in cells.values() if n < 0)
        assert sum(given[key].values()) == sum(taken[key].values()) == min(surplus, missing)


def test_nearest_spare_vehicle_moves(spark):
    # Invented rides: v1 and v2 end in cells 1 and 3 km from a cell that needs one vehicle a week later.
    rides = [("a", "v1", "bike", "2024-03-01 08:00:00", "2024-03-01 09:00:00", 4.005, 52.005, 52.015, 4.005, "1.00", None, "Alba"),
             ("b", "v2", "bike", "2024-03-01 09:30:00", "2024-03-01 10:00:00", 4.015, 52.035, 52.035, 4.005, "1.00", None, "Alba"),
             ("c", "v3", "bike", "2024-03-07 23:00:00", "2024-03-09 10:00:00", 4.025, 52.035, 52.005, 4.005, "1.00", None, "Alba")]
    got = rebalancing.overnight_moves(fx.rides_raw(spark, rides)).where("day = '2024-03-08'").collect()
    moves = {(m.from_cell_lat, m.from_cell_lng, m.to_cell_lat, m.to_cell_lng, m.vehicles) for m in got}
    assert moves == {(5201, 400, 5200, 400, 1), (5203, 400, 5203, 401, 1)}


def test_rides_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    rides = fx.rides_raw(spark)
    rebalancing.overnight_moves(rides.mapInArrow(count, rides.schema)).collect()
    assert seen.value == len(fx.RIDES)
