"""Pass, vehicle, spatial and estimation jobs over the tables of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import (dedup, estimates, fares, fleet, graph, learning, parkings, passes, rebalancing,
                                release, spatial, vehicles, zones)
from ridelake.plans.catalog import RideTables
from ridelake.plans.sql_tables import WITH_MART, WITH_RIDES, WITH_RIDES_PASSES, name_key_sql

# Forecast horizon: the last two weeks of the ride history (UTC).
FORECAST_START = dt.datetime(2024, 6, 17)
FORECAST_END = dt.datetime(2024, 7, 1)
# Rides from this day on are held out to score the duration model.
DURATION_TEST_START = dt.date(2024, 6, 1)


def rides_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.latest_ride_versions(RideTables(spark, data_dir).rides_raw())


def pass_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return passes.pass_utilization(t.rides(), t.passes())


def pass_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each pass saved its rider against regular fares."""
    t = RideTables(spark, data_dir)
    return passes.pass_savings(t.rides_raw(), t.passes_raw())


def open_trip_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips for publication, without rows that single out a rider."""
    return release.open_trip_release(dedup.latest_ride_versions(RideTables(spark, data_dir).rides_raw()))


def passed_over_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often riders took other vehicles near a parked one."""
    return parkings.passed_over_vehicles(rides_latest_by_key(spark, data_dir))


def overnight_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parked vehicles to move between grid cells each night."""
    return rebalancing.overnight_moves(rides_latest_by_key(spark, data_dir))


def unused_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return passes.unused_passes(t.rides(), t.passes())


def pass_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return passes.pass_revenue_reconciliation(t.passes(), t.mart_rows())


def rides_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return passes.rides_before_purchase(t.rides(), t.passes())


def pass_first_ride_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return passes.pass_first_ride_delay(t.rides(), t.passes())


def pass_week_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RideTables(spark, data_dir)
    return passes.pass_week_cohorts(t.rides(), t.passes())


def vehicle_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.vehicle_daily_usage(RideTables(spark, data_dir).rides())


def vehicle_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.vehicle_idle_gaps(RideTables(spark, data_dir).rides())


def overlapping_vehicle_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.overlapping_vehicle_rides(RideTables(spark, data_dir).rides())


def top_vehicles_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.top_vehicles_by_revenue(RideTables(spark, data_dir).rides())


def ride_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.ride_distance_speed(RideTables(spark, data_dir).rides())


def od_cell_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.od_cell_matrix(RideTables(spark, data_dir).rides())


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.cell_flow_rank(RideTables(spark, data_dir).rides())


def ride_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.ride_zone_clusters(rides_latest_by_key(spark, data_dir))


def ride_zone_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.ride_zone_assignments(rides_latest_by_key(spark, data_dir))


def peak_vehicles_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.peak_vehicles_in_use(RideTables(spark, data_dir).rides())


def cell_stock_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.cell_stock_needed(rides_latest_by_key(spark, data_dir))


def pass_vehicle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pass_vehicle_components(RideTables(spark, data_dir).rides())


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_vehicles(RideTables(spark, data_dir).rides_raw())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_duration_quantiles(RideTables(spark, data_dir).mart())


def stratified_ride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.stratified_ride_sample(RideTables(spark, data_dir).rides())


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.hourly_demand_forecast(RideTables(spark, data_dir).mart(), FORECAST_START, FORECAST_END)


def ride_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.ride_duration_model(RideTables(spark, data_dir).mart(), DURATION_TEST_START)


def fare_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return fares.fare_anomaly_flags(RideTables(spark, data_dir).rides())


# What each job returns, stated in SQL over the raw tables (see sql_tables).
RIDES_LATEST_BY_KEY_SQL = """
SELECT ride_id, vehicle_id, vehicle_type, time_ride_start, time_ride_end, lng_start, lat_start, lat_end,
       lng_end, gross_amount, pass_purchase_id, city_name, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY loaded_at DESC,
           gross_amount DESC NULLS LAST, time_ride_end DESC NULLS LAST, source_file ASC,
           vehicle_id ASC NULLS FIRST, vehicle_type ASC NULLS FIRST, time_ride_start ASC NULLS FIRST,
           lng_start ASC NULLS FIRST, lat_start ASC NULLS FIRST, lat_end ASC NULLS FIRST,
           lng_end ASC NULLS FIRST, pass_purchase_id ASC NULLS FIRST, city_name ASC NULLS FIRST) AS rn
  FROM rides_raw WHERE ride_id IS NOT NULL)
WHERE rn = 1"""

PASS_UTILIZATION_SQL = WITH_RIDES_PASSES + """
SELECT ids.pass_purchase_id, count(r.ride_id) AS rides,
       count(DISTINCT CAST(timezone('UTC', r.time_ride_start) AS DATE)) AS active_days,
       min(r.time_ride_start) AS first_ride_at, max(r.time_ride_start) AS last_ride_at
FROM (SELECT DISTINCT pass_purchase_id FROM p WHERE pass_purchase_id IS NOT NULL) ids
LEFT JOIN r ON r.pass_purchase_id = ids.pass_purchase_id
GROUP BY ids.pass_purchase_id"""

UNUSED_PASSES_SQL = WITH_RIDES_PASSES + """
SELECT * FROM p WHERE pass_purchase_id IS NOT NULL
  AND pass_purchase_id NOT IN (SELECT pass_purchase_id FROM r WHERE pass_purchase_id IS NOT NULL)"""

PASS_REVENUE_RECONCILIATION_SQL = WITH_MART + """
SELECT a.pass_purchase_id, a.pass_rows, a.price_total, b.mart_rows, b.allocated FROM
  (SELECT pass_purchase_id, count(*) AS pass_rows, CAST(sum(gross_amount) AS DOUBLE) AS price_total
   FROM p WHERE pass_purchase_id IS NOT NULL GROUP BY pass_purchase_id) a
JOIN
  (SELECT pass_purchase_id, count(*) AS mart_rows, CAST(sum(amount_pass) AS DOUBLE) AS allocated
   FROM mp WHERE pass_purchase_id IS NOT NULL GROUP BY pass_purchase_id) b
ON a.pass_purchase_id = b.pass_purchase_id"""

RIDES_BEFORE_PURCHASE_SQL = WITH_RIDES_PASSES + """, f AS (
  SELECT pass_purchase_id, min(time_purchase) AS first_purchase_at FROM p
  WHERE pass_purchase_id IS NOT NULL AND time_purchase IS NOT NULL GROUP BY pass_purchase_id)
SELECT r.ride_id, r.pass_purchase_id, r.time_ride_start, f.first_purchase_at,
       (epoch_us(f.first_purchase_at) - epoch_us(r.time_ride_start)) / 60e6 AS minutes_before
FROM r JOIN f ON r.pass_purchase_id = f.pass_purchase_id
WHERE r.time_ride_start IS NOT NULL AND f.first_purchase_at > r.time_ride_start"""

PASS_FIRST_RIDE_DELAY_SQL = WITH_RIDES_PASSES + """, f AS (
  SELECT pass_purchase_id, min(time_purchase) AS purchased_at FROM p
  WHERE pass_purchase_id IS NOT NULL AND time_purchase IS NOT NULL GROUP BY pass_purchase_id),
g AS (
  SELECT pass_purchase_id, min(time_ride_start) AS first_ride_at FROM r
  WHERE pass_purchase_id IS NOT NULL AND time_ride_start IS NOT NULL GROUP BY pass_purchase_id)
SELECT f.pass_purchase_id, purchased_at, first_ride_at,
       (epoch_us(first_ride_at) - epoch_us(purchased_at)) / 60e6 AS delay_minutes
FROM f JOIN g ON f.pass_purchase_id = g.pass_purchase_id"""

PASS_WEEK_COHORTS_SQL = WITH_RIDES_PASSES + """, c AS (
  SELECT pass_purchase_id,
         CAST(date_trunc('week', CAST(timezone('UTC', min(time_purchase)) AS DATE)) AS DATE) AS cohort_week
  FROM p WHERE pass_purchase_id IS NOT NULL AND time_purchase IS NOT NULL GROUP BY pass_purchase_id),
s AS (SELECT cohort_week, count(*) AS cohort_passes FROM c GROUP BY cohort_week),
x AS (
  SELECT c.cohort_week, c.pass_purchase_id,
         CAST(floor(datediff('day', c.cohort_week, CAST(timezone('UTC', r.time_ride_start) AS DATE)) / 7)
              AS BIGINT) AS weeks_since
  FROM r JOIN c ON r.pass_purchase_id = c.pass_purchase_id WHERE r.time_ride_start IS NOT NULL)
SELECT x.cohort_week, weeks_since, max(s.cohort_passes) AS cohort_passes,
       count(DISTINCT pass_purchase_id) AS active_passes, count(*) AS rides
FROM x JOIN s ON s.cohort_week = x.cohort_week GROUP BY x.cohort_week, weeks_since"""

VEHICLE_DAILY_USAGE_SQL = WITH_RIDES + """
SELECT vehicle_id, CAST(timezone('UTC', time_ride_start) AS DATE) AS ride_day, count(*) AS rides,
       CAST(coalesce(sum(CASE WHEN time_ride_end >= time_ride_start THEN
         trunc((epoch_us(time_ride_end) - epoch_us(time_ride_start)) / 60e6) END), 0) AS BIGINT)
         AS ride_minutes,
       CAST(sum(gross_amount) AS DOUBLE) AS revenue
FROM r WHERE vehicle_id IS NOT NULL AND time_ride_start IS NOT NULL
GROUP BY vehicle_id, CAST(timezone('UTC', time_ride_start) AS DATE)"""

VEHICLE_IDLE_GAPS_SQL = WITH_RIDES + """, v AS (
  SELECT DISTINCT vehicle_id, ride_id, time_ride_start, time_ride_end FROM r
  WHERE vehicle_id IS NOT NULL AND ride_id IS NOT NULL AND time_ride_start IS NOT NULL)
SELECT vehicle_id, ride_id, time_ride_start, time_ride_end,
       lag(ride_id) OVER w AS prev_ride_id,
       (epoch_us(time_ride_start) - epoch_us(lag(time_ride_end) OVER w)) / 1e6 AS gap_secs
FROM v WINDOW w AS (PARTITION BY vehicle_id ORDER BY time_ride_start, ride_id, time_ride_end NULLS LAST)"""

OVERLAPPING_VEHICLE_RIDES_SQL = WITH_RIDES + """, v AS (
  SELECT DISTINCT vehicle_id, ride_id, time_ride_start AS s, time_ride_end AS e FROM r
  WHERE vehicle_id IS NOT NULL AND ride_id IS NOT NULL AND time_ride_start IS NOT NULL
    AND time_ride_end > time_ride_start)
SELECT a.vehicle_id, a.ride_id AS ride_id_a, b.ride_id AS ride_id_b,
       max(epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 1e6 AS overlap_secs
FROM v a JOIN v b ON a.vehicle_id = b.vehicle_id AND a.ride_id < b.ride_id AND a.s < b.e AND b.s < a.e
GROUP BY a.vehicle_id, a.ride_id, b.ride_id"""

TOP_VEHICLES_BY_REVENUE_SQL = WITH_RIDES + """, v AS (
  SELECT city_name, vehicle_id, CAST(sum(gross_amount) AS DOUBLE) AS revenue FROM r
  WHERE city_name IS NOT NULL AND vehicle_id IS NOT NULL GROUP BY city_name, vehicle_id)
SELECT city_name, CAST(rank AS INTEGER) AS rank, vehicle_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY revenue DESC NULLS LAST, vehicle_id) AS rank
  FROM v) WHERE rank <= 10"""

RIDE_DISTANCE_SPEED_SQL = WITH_RIDES + """, d AS (
  SELECT ride_id, city_name, time_ride_start, time_ride_end,
         2 * 6371.0 * asin(sqrt(pow(sin(radians(lat_end - lat_start) / 2), 2)
           + cos(radians(lat_start)) * cos(radians(lat_end)) * pow(sin(radians(lng_end - lng_start) / 2), 2)))
           AS distance_km
  FROM r WHERE lat_start IS NOT NULL AND lng_start IS NOT NULL AND lat_end IS NOT NULL
    AND lng_end IS NOT NULL)
SELECT ride_id, city_name, distance_km,
       CASE WHEN time_ride_end > time_ride_start
            THEN distance_km / ((epoch_us(time_ride_end) - epoch_us(time_ride_start)) / 3600e6) END AS speed_kmh
FROM d"""

OD_CELL_MATRIX_SQL = WITH_RIDES + """
SELECT city_name, CAST(floor(lat_start * 100.0) AS BIGINT) AS start_lat_cell,
       CAST(floor(lng_start * 100.0) AS BIGINT) AS start_lng_cell,
       CAST(floor(lat_end * 100.0) AS BIGINT) AS end_lat_cell,
       CAST(floor(lng_end * 100.0) AS BIGINT) AS end_lng_cell, count(*) AS rides
FROM r WHERE city_name IS NOT NULL AND lat_start IS NOT NULL AND lng_start IS NOT NULL
  AND lat_end IS NOT NULL AND lng_end IS NOT NULL
GROUP BY ALL"""

PEAK_VEHICLES_IN_USE_SQL = WITH_RIDES + """, v AS (
  SELECT DISTINCT """ + name_key_sql("city_name") + """ AS city_key, vehicle_id, timezone('UTC', time_ride_start) AS s,
         timezone('UTC', time_ride_end) AS e
  FROM r WHERE city_name IS NOT NULL AND vehicle_id IS NOT NULL AND time_ride_end > time_ride_start),
u AS (
  SELECT *, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 microsecond, INTERVAL 1 day)) AS day FROM v),
t AS (SELECT DISTINCT city_key, day, greatest(s, day) AS t FROM u),
c AS (
  SELECT t.city_key, t.day, t, count(DISTINCT vehicle_id) AS n FROM t JOIN u ON u.city_key = t.city_key AND u.day = t.day
  AND s <= t AND t < e GROUP BY ALL)
SELECT city_key, CAST(day AS DATE) AS day, max(n) AS peak_vehicles, timezone('UTC', arg_min(t, (-n, t))) AS peak_at,
       (SELECT count(DISTINCT vehicle_id) FROM u WHERE u.city_key = c.city_key AND u.day = c.day) AS vehicles
FROM c GROUP BY city_key, day"""

CELL_STOCK_NEEDED_SQL = "WITH l AS (" + RIDES_LATEST_BY_KEY_SQL + """),
g AS (
  SELECT * FROM l WHERE city_name IS NOT NULL AND time_ride_end > time_ride_start
    AND lat_start BETWEEN -90 AND 90 AND lat_end BETWEEN -90 AND 90
    AND lng_start BETWEEN -180 AND 180 AND lng_end BETWEEN -180 AND 180
    AND NOT (lat_start = 0 AND lng_start = 0) AND NOT (lat_end = 0 AND lng_end = 0)),
e AS (
  SELECT city_name, lat_start AS lat, lng_start AS lng, time_ride_start AS t, 1 AS c FROM g
  UNION ALL SELECT city_name, lat_end, lng_end, time_ride_end, -1 FROM g),
k AS (
  SELECT """ + name_key_sql("city_name") + """ AS city_key, CAST(floor(lat * 100) AS BIGINT) AS cell_lat,
         CAST(floor(lng * 100) AS BIGINT) AS cell_lng, CAST(timezone('UTC', t) AS DATE) AS day, t, c FROM e),
w AS (SELECT *, sum(c) OVER (PARTITION BY city_key, cell_lat, cell_lng, day ORDER BY t) AS lead FROM k)
SELECT city_key, cell_lat, cell_lng, day, count(*) FILTER (c = 1) AS departures, count(*) FILTER (c = -1) AS arrivals,
       CAST(greatest(max(lead), 0) AS BIGINT) AS vehicles_needed
FROM w GROUP BY ALL"""


PASS_SAVINGS_SQL = "WITH v AS (" + RIDES_LATEST_BY_KEY_SQL + """),
l AS (
  SELECT pass_purchase_id, gross_amount, """ + name_key_sql("city_name") + """ AS city,
         replace(""" + name_key_sql("vehicle_type") + """, '-', '') AS kind,
         CAST(trunc((epoch_us(time_ride_end) - epoch_us(time_ride_start)) / 60000000.0) AS BIGINT) AS mins
  FROM v WHERE gross_amount IS NOT NULL AND city_name IS NOT NULL AND vehicle_type IS NOT NULL
    AND time_ride_end >= time_ride_start),
f AS (SELECT city, kind, mins, quantile_disc(gross_amount, 0.5) AS fare FROM l WHERE pass_purchase_id IS NULL GROUP BY ALL),
w AS (SELECT DISTINCT city, kind, mins FROM l WHERE pass_purchase_id IS NOT NULL),
n AS (
  SELECT w.city, w.kind, w.mins, arg_min(f.fare, (abs(f.mins - w.mins), f.mins)) AS fare
  FROM w JOIN f ON f.city = w.city AND f.kind = w.kind GROUP BY ALL),
u AS (
  SELECT pass_purchase_id, count(*) AS rides, sum(gross_amount) AS paid, sum(fare) AS regular
  FROM l JOIN n USING (city, kind, mins) WHERE pass_purchase_id IS NOT NULL GROUP BY ALL),
p AS (
  SELECT pass_purchase_id, gross_amount AS price FROM pass_purchases_raw WHERE pass_purchase_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pass_purchase_id ORDER BY loaded_at DESC, gross_amount DESC NULLS LAST) = 1)
SELECT pass_purchase_id, price, coalesce(rides, 0) AS rides, coalesce(paid, 0) AS paid, coalesce(regular, 0) AS regular,
       coalesce(regular, 0) - coalesce(paid, 0) - price AS saving
FROM p LEFT JOIN u USING (pass_purchase_id)"""


def _release_step_sql(detail: int, source: str, shown: list[str]) -> str:
    """Published groups ``g<detail>`` and the trips left after them, ``t<detail>``."""
    keys = ", ".join(["city_key", "month", *shown])
    return f"""
g{detail} AS (SELECT {keys}, count(*) AS rides FROM {source} GROUP BY ALL HAVING count(DISTINCT rider) >= 5),
t{detail} AS (SELECT * FROM {source} ANTI JOIN g{detail} USING ({keys}))"""


OPEN_TRIP_RELEASE_SQL = "WITH v AS (" + RIDES_LATEST_BY_KEY_SQL + """),
t0 AS (
  SELECT """ + name_key_sql("city_name") + """ AS city_key, CAST(date_trunc('month', timezone('UTC', time_ride_start)) AS DATE) AS month,
         CAST(floor(lat_start * 100) AS BIGINT) AS start_cell_lat, CAST(floor(lng_start * 100) AS BIGINT) AS start_cell_lng,
         CAST(floor(lat_end * 100) AS BIGINT) AS end_cell_lat, CAST(floor(lng_end * 100) AS BIGINT) AS end_cell_lng,
         CAST(hour(timezone('UTC', time_ride_start)) AS BIGINT) AS start_hour,
         CASE WHEN pass_purchase_id IS NULL THEN 'ride ' || ride_id ELSE 'pass ' || pass_purchase_id END AS rider
  FROM v WHERE city_name IS NOT NULL AND time_ride_end > time_ride_start
    AND lat_start BETWEEN -90 AND 90 AND lat_end BETWEEN -90 AND 90
    AND lng_start BETWEEN -180 AND 180 AND lng_end BETWEEN -180 AND 180
    AND NOT (lat_start = 0 AND lng_start = 0) AND NOT (lat_end = 0 AND lng_end = 0)),""" + ",".join(
        _release_step_sql(i, f"t{i - 1}", shown) for i, shown in enumerate(release.DETAILS, 1)) + "".join(
        f"""
{'UNION ALL' if i > 1 else ''} SELECT city_key, month, CAST({i} AS BIGINT) AS detail, """ + ", ".join(
            c if c in shown else f"CAST(NULL AS BIGINT) AS {c}" for c in release.DETAILS[0]) + f", rides FROM g{i}"
        for i, shown in enumerate(release.DETAILS, 1))

PASSED_OVER_VEHICLES_SQL = "WITH v AS (" + RIDES_LATEST_BY_KEY_SQL + """),
c AS (
  SELECT ride_id, vehicle_id, time_ride_start AS s, time_ride_end AS e,
         CAST(floor(lat_start * 100) AS BIGINT) AS slat, CAST(floor(lng_start * 100) AS BIGINT) AS slng,
         CAST(floor(lat_end * 100) AS BIGINT) AS elat, CAST(floor(lng_end * 100) AS BIGINT) AS elng
  FROM v WHERE city_name IS NOT NULL AND vehicle_id IS NOT NULL AND time_ride_end > time_ride_start
    AND lat_start BETWEEN -90 AND 90 AND lat_end BETWEEN -90 AND 90
    AND lng_start BETWEEN -180 AND 180 AND lng_end BETWEEN -180 AND 180
    AND NOT (lat_start = 0 AND lng_start = 0) AND NOT (lat_end = 0 AND lng_end = 0)),
k AS (
  SELECT a.ride_id, a.vehicle_id, a.e AS parked_at, min(b.s) AS taken_at, a.elat, a.elng
  FROM c a LEFT JOIN c b ON b.vehicle_id = a.vehicle_id AND b.s >= a.e GROUP BY ALL),
m AS (
  SELECT k.ride_id, c.ride_id AS other FROM k JOIN c ON c.slat = k.elat AND c.slng = k.elng
  AND c.s >= k.parked_at AND (k.taken_at IS NULL OR c.s < k.taken_at)),
d AS (SELECT other, ln((count(*) + 1) / count(*)) AS doubt FROM m GROUP BY other)
SELECT k.ride_id, vehicle_id, parked_at, taken_at, count(m.other) AS passed_over, coalesce(sum(d.doubt), 0) AS doubt
FROM k LEFT JOIN m USING (ride_id) LEFT JOIN d USING (other) GROUP BY ALL"""
