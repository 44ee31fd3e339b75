"""Graph, ranking, estimates and text keys checked against small brute-force versions."""

import datetime as dt
import math
import re
import unicodedata

import numpy as np
from pyspark.sql import functions as F

from ridelake.operators import fleet, graph, parkings, quality, spatial, vehicles
from ridelake.operators.dedup import latest_ride_versions
from ridelake.operators.skew import positions_within, top_k_per_group
from ridelake.plans.catalog import RideTables
from tests import fixtures as fx


def _ride(rid, vehicle, pass_id, lat_s=52.1, lng_s=4.1, lat_e=52.2, lng_e=4.2, city="Alba"):
    return (rid, vehicle, "scooter", "2024-03-01 08:00:00", "2024-03-01 08:10:00",
            lng_s, lat_s, lat_e, lng_e, "1.00", pass_id, city)


def test_components_match_union_find(spark):
    # Invented pass and vehicle links: {p1,p2,v1,v2,v3} joined through v2, {p3,v4} apart.
    rows = [_ride("a", "v1", "p2"), _ride("b", "v2", "p2"), _ride("c", "v2", "p1"),
            _ride("d", "v3", "p1"), _ride("e", "v4", "p3"), _ride("f", None, "p4"), _ride("g", "v5", None)]
    got = {(r["node_type"], r["node_id"]): r["component"]
           for r in graph.pass_vehicle_components(fx.rides_raw(spark, rows)).collect()}
    assert got == {("pass", "p1"): "p1", ("pass", "p2"): "p1", ("vehicle", "v1"): "p1",
                   ("vehicle", "v2"): "p1", ("vehicle", "v3"): "p1",
                   ("pass", "p3"): "p3", ("vehicle", "v4"): "p3"}


def test_long_chain_of_links_is_one_component(spark):
    # An invented chain of 601 nodes in scrambled order, a separate pair, a self-link and a null end.
    chain = [((i * 191) % 601, ((i + 1) * 191) % 601) for i in range(600)]
    links = spark.createDataFrame(chain + [(1000, 999), (2000, 2000), (3000, None)], "a long, b long")
    got = {r["node"]: r["component"] for r in graph.connected_components(links).collect()}
    assert got == {**{n: 0 for n in range(601)}, 999: 999, 1000: 999}


def test_pagerank_matches_dense_solution(spark):
    # Four invented cells with flows a->b (2), b->c, c->a, a->c and a dangling cell d reached from c.
    a, b, c, d = (52.101, 4.101), (52.111, 4.111), (52.121, 4.121), (52.131, 4.131)
    trips = [(a, b), (a, b), (b, c), (c, a), (a, c), (c, d), (d, d)]
    rows = [_ride(f"t{i}", "v1", None, s[0], s[1], e[0], e[1]) for i, (s, e) in enumerate(trips)]
    got = {(r["cell_lat"], r["cell_lng"]): r["rank"]
           for r in spatial.cell_flow_rank(fx.rides_raw(spark, rows), tolerance=1e-13).collect()}
    cells = [(math.floor(x * 100), math.floor(y * 100)) for x, y in (a, b, c, d)]
    idx = {cell: i for i, cell in enumerate(cells)}
    w = np.zeros((4, 4))
    for s, e in trips:
        u, v = idx[(math.floor(s[0] * 100), math.floor(s[1] * 100))], idx[(math.floor(e[0] * 100), math.floor(e[1] * 100))]
        if u != v:
            w[u, v] += 1
    n, damp = 4, 0.85
    r = np.full(n, 1 / n)
    for _ in range(2000):
        out = w.sum(axis=1)
        spread = np.array([(r[u] / out[u]) * w[u] if out[u] else np.zeros(n) for u in range(n)]).sum(axis=0)
        dangling = sum(r[u] for u in range(n) if not out[u])
        r = (1 - damp) / n + damp * (spread + dangling / n)
    assert set(got) == set(cells)
    for cell, i in idx.items():
        assert abs(got[cell] - r[i]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-12


def test_top_k_per_group_matches_sort(spark):
    rows = [(f"c{i % 3}", f"v{i:03d}", float((i * 37) % 11) if i % 5 else None) for i in range(120)]
    df = spark.createDataFrame(rows, "city string, vehicle string, revenue double")
    got = {(r["city"], r["rank"]): r["vehicle"] for r in top_k_per_group(
        df, ["city"], [F.desc_nulls_last("revenue"), F.asc("vehicle")], 4, buckets=5).collect()}
    for city in ("c0", "c1", "c2"):
        mine = sorted((r for r in rows if r[0] == city),
                      key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))[:4]
        assert [got[(city, k + 1)] for k in range(4)] == [r[1] for r in mine]


def test_city_keys(spark):
    # Invented spellings of one city plus a different one.
    names = ["Velmora", " velmora ", "VELMORA", unicodedata.normalize("NFD", "Sölden"), "Sölden", "Vel mora"]
    rows = [_ride(f"r{i}", "v1", None, city=name) for i, name in enumerate(names)]
    got = {r["variant"]: r["city_key"] for r in quality.city_name_variants(fx.rides_raw(spark, rows)).collect()}
    assert got["Velmora"] == got[" velmora "] == got["VELMORA"] == "velmora"
    assert got[unicodedata.normalize("NFD", "Sölden")] == got["Sölden"]
    assert got["Vel mora"] != "velmora"


def test_forecast_beats_last_week(spark, data_root):
    from ridelake.operators.learning import hourly_demand_forecast
    mart = RideTables(spark, f"{data_root}/sf0.01").mart()
    slot = F.timestamp_seconds(F.unix_date("ride_day").cast("bigint") * 86400 + F.col("ride_hour") * 3600)
    actual = (mart.where("ride_day IS NOT NULL AND ride_hour IS NOT NULL AND ride_id IS NOT NULL")
              .groupBy("city_name", slot.alias("slot_start")).count())

    def error(weeks):
        pred = hourly_demand_forecast(mart, dt.datetime(2024, 6, 17), dt.datetime(2024, 7, 1), weeks=weeks)
        j = pred.join(actual, ["city_name", "slot_start"], "left")
        return j.agg(F.sum(F.abs(F.col("predicted") - F.coalesce("count", F.lit(0))))).first()[0]

    assert error(4) < error(1)


def _brute_overlaps(rows):
    versions = {(r[1], r[0], fx.ts(r[3]), fx.ts(r[4])) for r in rows
                if r[0] and r[1] and r[3] and r[4] and fx.ts(r[4]) > fx.ts(r[3])}
    best = {}
    for va, ia, sa, ea in versions:
        for vb, ib, sb, eb in versions:
            if va != vb or ia >= ib:
                continue
            secs = (min(ea, eb) - max(sa, sb)).total_seconds()
            if secs > 0:
                best[(va, ia, ib)] = max(best.get((va, ia, ib), secs), secs)
    return best


def test_overlaps_match_all_pairs(spark):
    # Invented rides on two vehicles: nested, touching, equal starts, a long ride spanning many
    # others, two versions of one ride, a ride ending before it starts and one with no end.
    base = dt.datetime(2024, 3, 1, 8, 0)
    spans = [("n1", 0, 600), ("n2", 60, 120), ("t1", 600, 700), ("e1", 800, 900), ("e2", 800, 850),
             ("long", 1000, 90_000), ("bad", 3000, 2000), ("none", 4000, None),
             ("ver", 5000, 5100), ("ver", 5050, 5400)]
    spans += [(f"s{i:02d}", 1100 + 300 * i, 1200 + 300 * i) for i in range(30)]
    rows = []
    for vehicle in ("v1", "v2"):
        for rid, s, e in spans:
            start = (base + dt.timedelta(seconds=s)).isoformat(" ")
            end = None if e is None else (base + dt.timedelta(seconds=e)).isoformat(" ")
            rows.append((rid, vehicle, "scooter", start, end, 4.1, 52.1, 52.2, 4.2, "1.00", None, "Alba"))
    rows.append(rows[0])
    expected = _brute_overlaps(rows)
    for block in (4, 4096):
        got = {(r["vehicle_id"], r["ride_id_a"], r["ride_id_b"]): r["overlap_secs"]
               for r in vehicles.overlapping_vehicle_rides(fx.rides_raw(spark, rows), block).collect()}
        assert got == expected


def test_positions_within_hot_group(spark):
    # One group holds most rows; positions must be dense and follow the order in every group.
    rows = [("hot", i % 97, i) for i in range(3000)] + [(f"g{i % 5}", i, i) for i in range(200)]
    df = spark.createDataFrame(rows, "grp string, a int, b int").repartition(7)
    got = positions_within(df, ["grp"], ["a", "b"], "pos").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["grp"], []).append(((r["a"], r["b"]), r["pos"]))
    for members in by_group.values():
        members.sort()
        assert [p for _, p in members] == list(range(1, len(members) + 1))


def test_vehicles_in_use_over_long_and_endless_rides(spark):
    def ride(name, vehicle, start, end):
        return (name, vehicle, "scooter", start, end, 4.1, 52.1, 52.2, 4.2, "1.00", None, "Alba")
    rides = fx.rides_raw(spark, [
        ride("a", "v1", "2024-03-01 22:00:00", "2024-03-04 01:00:00"), ride("b", "v1", "2024-03-02 08:00:00", "2024-03-02 09:00:00"),
        ride("c", "v2", "2024-03-02 08:30:00", "2024-03-02 09:30:00"), ride("d", "v2", "2024-03-02 09:10:00", "2024-03-02 10:00:00"),
        ride("e", "v3", "2024-03-02 09:00:00", "2024-03-02 09:20:00"), ride("f", "v4", "2024-03-04 00:30:00", "2924-03-04 00:30:00")])
    got = fleet.peak_vehicles_in_use(rides)
    first = [(str(r.day), r.peak_vehicles, str(r.peak_at), r.vehicles) for r in got.orderBy("day").limit(5).collect()]
    assert first == [("2024-03-01", 1, "2024-03-01 22:00:00", 1), ("2024-03-02", 3, "2024-03-02 09:00:00", 3),
                     ("2024-03-03", 1, "2024-03-03 00:00:00", 1), ("2024-03-04", 2, "2024-03-04 00:30:00", 2),
                     ("2024-03-05", 1, "2024-03-05 00:00:00", 1)]
    assert got.count() == (dt.date(2924, 3, 4) - dt.date(2024, 3, 1)).days + 1


def test_parkings_keep_what_is_known_of_their_ride(spark, capsys):
    parkings.passed_over_vehicles(latest_ride_versions(fx.rides_raw(spark))).explain()
    assert not re.search(r"Join \[ride_id#", capsys.readouterr().out)


def _parked_rides(spark):
    # Invented rides of six vehicles between three cells: parkings over many days, several starts at one instant, repeated rows.
    rows = []
    for i in range(240):
        start = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=47 * (i // 2))
        end = start + dt.timedelta(minutes=5 + 90 * (i % 17 == 0))
        cells = [52.105 + 0.01 * (i * k % 3) for k in (5, 7)]
        rows.append((f"r{i:03d}", f"v{i * i % 6}", "scooter", str(start), str(end), 4.105, cells[0], cells[1], 4.105, "1.00", None, "Alba"))
    return latest_ride_versions(fx.rides_raw(spark, rows + rows[:9]))


def test_busy_cells_and_vehicles_give_the_same_parkings(spark):
    rides = _parked_rides(spark)
    whole, by_day = (sorted(parkings.passed_over_vehicles(rides, busy).collect(), key=lambda r: r.ride_id) for busy in (1000, 50))
    assert len(whole) == 240 and sum(r.passed_over for r in whole) > 100
    assert by_day == whole


def test_parkings_move_once_to_their_cell(spark):
    found = parkings.passed_over_vehicles(_parked_rides(spark))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning\((?:cell_lat|ride_id)#", plan)) == 2  # the other finds the latest versions
