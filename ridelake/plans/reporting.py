"""Report jobs over the ride mart of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators import allocation, reports, restatements
from ridelake.plans.catalog import REPORT_CITY, RideTables
from ridelake.plans.sql_tables import WITH_MART, WITH_RIDES

# When the revenue that restated_day_revenue compares with was reported (UTC).
REPORTED_AT = dt.datetime(2024, 6, 1)


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities of the mart, for a city picker."""
    return reports.list_cities(RideTables(spark, data_dir).mart())


def cities_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """All mart cities as one sorted array."""
    return reports.cities_array(RideTables(spark, data_dir).mart())


def city_report(spark: SparkSession, data_dir: str, city: str = REPORT_CITY) -> DataFrame:
    """Per vehicle type of one city: rides, revenue, duration and the global peak hour."""
    return reports.city_report(RideTables(spark, data_dir).mart(), city)


def city_report_per_group_peak(spark: SparkSession, data_dir: str, city: str = REPORT_CITY) -> DataFrame:
    """The city report with each vehicle type's own busiest hour."""
    return reports.city_report_per_group_peak(RideTables(spark, data_dir).mart(), city)


def all_cities_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-type report of every city in one pass."""
    return reports.all_cities_report(RideTables(spark, data_dir).mart())


def city_report_map(spark: SparkSession, data_dir: str, city: str = REPORT_CITY) -> DataFrame:
    """One city's report as a map from vehicle type to its metrics."""
    return reports.city_report_map(RideTables(spark, data_dir).mart(), city)


def hourly_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per hour of day, city and vehicle type."""
    return reports.hourly_rides(RideTables(spark, data_dir).mart())


def busiest_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single busiest hour of day over all cities and types."""
    return reports.busiest_slot(RideTables(spark, data_dir).mart())


def peak_hour_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour of every city and vehicle type."""
    return reports.peak_hour_per_group(RideTables(spark, data_dir).mart())


def restated_day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day and city as reported at :data:`REPORTED_AT` and as known now."""
    t = RideTables(spark, data_dir)
    return restatements.restated_day_revenue(t.rides_raw(), t.passes_raw(), REPORTED_AT)


def restated_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day and city as reported at :data:`REPORTED_AT`, and what it is expected to be restated to."""
    t = RideTables(spark, data_dir)
    return restatements.restated_revenue_forecast(t.rides_raw(), t.passes_raw(), REPORTED_AT)


def pass_revenue_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass money taken, earned and still unearned per month."""
    t = RideTables(spark, data_dir)
    return restatements.pass_revenue_statement(t.passes(), t.mart())


def pass_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of shares that were reported before, per pass and day of loading."""
    t = RideTables(spark, data_dir)
    return restatements.pass_share_drift(t.rides_raw(), t.passes_raw())


def rides_per_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides of each pass over all history: the divisor of the price allocation."""
    return allocation.rides_per_pass(RideTables(spark, data_dir).rides())


def daily_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and revenue per day, city and vehicle type."""
    return reports.daily_city_revenue(RideTables(spark, data_dir).mart())


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and revenue by city and type with city subtotals and a grand total."""
    return reports.revenue_rollup(RideTables(spark, data_dir).mart())


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per city by weekday and hour of day."""
    return reports.weekday_hour_demand(RideTables(spark, data_dir).mart())


def dropped_report_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and fares the city report leaves out because their pass share is unknown."""
    return reports.dropped_report_rides(RideTables(spark, data_dir).mart())


# What each report returns, stated in SQL over the raw tables (see sql_tables).
LIST_CITIES_SQL = WITH_MART + "SELECT DISTINCT city_name FROM m"

CITIES_ARRAY_SQL = WITH_MART + """
SELECT CASE WHEN bool_or(city_name IS NULL)
            THEN list_sort(list(city_name) FILTER (WHERE city_name IS NOT NULL)) || [NULL::VARCHAR]
            ELSE list_sort(list(city_name) FILTER (WHERE city_name IS NOT NULL)) END AS cities
FROM (SELECT DISTINCT city_name FROM m)"""

HOURLY_RIDES_SQL = WITH_MART + """
SELECT city_name, vehicle_type, ride_hour, count(ride_id) AS rides
FROM m GROUP BY city_name, vehicle_type, ride_hour"""

BUSIEST_SLOT_SQL = WITH_MART + """, h AS (
  SELECT city_name, vehicle_type, ride_hour, count(ride_id) AS rides
  FROM m GROUP BY city_name, vehicle_type, ride_hour)
SELECT * FROM h
ORDER BY rides DESC, city_name ASC NULLS LAST, vehicle_type ASC NULLS LAST, ride_hour ASC NULLS LAST
LIMIT 1"""

PEAK_HOUR_PER_GROUP_SQL = WITH_MART + """, h AS (
  SELECT city_name, vehicle_type, ride_hour, count(ride_id) AS rides
  FROM m WHERE ride_hour IS NOT NULL GROUP BY city_name, vehicle_type, ride_hour)
SELECT city_name, vehicle_type, ride_hour AS peak_hour, rides FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name, vehicle_type
                               ORDER BY rides DESC, ride_hour ASC) AS rn FROM h)
WHERE rn = 1"""

_METRICS_SQL = """count(u.ride_id) AS number_of_rides,
  CAST(sum(u.amount_ride) AS DOUBLE) AS revenue_from_rides,
  CAST(sum(u.amount_pass) AS DOUBLE) AS revenue_from_pass_purchases,
  CAST(round(sum(u.amount_ride + u.amount_pass) / NULLIF(count(u.ride_id), 0)) AS DOUBLE)
    AS avg_total_revenue_per_ride,
  CAST(round(avg(u.ride_mins)) AS DOUBLE) AS avg_ride_duration_mins"""

CITY_REPORT_SQL = WITH_MART + """, h AS (
  SELECT city_name, vehicle_type, ride_hour, count(ride_id) AS rides
  FROM m GROUP BY city_name, vehicle_type, ride_hour),
top AS (
  SELECT * FROM h
  ORDER BY rides DESC, city_name ASC NULLS LAST, vehicle_type ASC NULLS LAST, ride_hour ASC NULLS LAST
  LIMIT 1),
u AS (SELECT * FROM m WHERE city_name = 'Velmora' AND amount_pass IS NOT NULL)
SELECT u.vehicle_type, """ + _METRICS_SQL + """,
  max(t.ride_hour) AS peak_hour
FROM u LEFT JOIN top t ON t.city_name = u.city_name AND t.vehicle_type = u.vehicle_type
GROUP BY u.vehicle_type"""

_GROUP_PEAK_SQL = """, h AS (
  SELECT city_name, vehicle_type, ride_hour, count(ride_id) AS rides
  FROM m WHERE ride_hour IS NOT NULL AND vehicle_type IS NOT NULL
  GROUP BY city_name, vehicle_type, ride_hour HAVING count(ride_id) > 0),
pk AS (
  SELECT city_name, vehicle_type, ride_hour AS peak_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY city_name, vehicle_type
                                 ORDER BY rides DESC, ride_hour ASC) AS rn FROM h)
  WHERE rn = 1)"""

CITY_REPORT_PER_GROUP_PEAK_SQL = WITH_MART + _GROUP_PEAK_SQL + """,
u AS (SELECT * FROM m WHERE city_name = 'Velmora' AND amount_pass IS NOT NULL),
g AS (SELECT u.vehicle_type, """ + _METRICS_SQL + """ FROM u GROUP BY u.vehicle_type)
SELECT g.*, pk.peak_hour FROM g
LEFT JOIN pk ON pk.city_name = 'Velmora' AND pk.vehicle_type = g.vehicle_type"""

ALL_CITIES_REPORT_SQL = WITH_MART + _GROUP_PEAK_SQL + """,
u AS (SELECT * FROM m WHERE city_name IS NOT NULL AND amount_pass IS NOT NULL),
g AS (SELECT u.city_name, u.vehicle_type, """ + _METRICS_SQL + """
      FROM u GROUP BY u.city_name, u.vehicle_type)
SELECT g.city_name, g.vehicle_type, g.number_of_rides, g.revenue_from_rides,
       g.revenue_from_pass_purchases, g.avg_total_revenue_per_ride, g.avg_ride_duration_mins,
       pk.peak_hour
FROM g LEFT JOIN pk ON pk.city_name = g.city_name AND pk.vehicle_type = g.vehicle_type"""

RIDES_PER_PASS_SQL = WITH_RIDES + """
SELECT pass_purchase_id, count(ride_id) AS rides_per_pass FROM r
WHERE pass_purchase_id IS NOT NULL GROUP BY pass_purchase_id"""

DAILY_CITY_REVENUE_SQL = WITH_MART + """
SELECT ride_day, city_name, vehicle_type, count(ride_id) AS rides,
       CAST(sum(amount_ride) AS DOUBLE) AS ride_revenue, CAST(sum(amount_pass) AS DOUBLE) AS pass_revenue
FROM m GROUP BY ride_day, city_name, vehicle_type"""

REVENUE_ROLLUP_SQL = WITH_MART + """
SELECT CASE grouping(city_name, vehicle_type) WHEN 0 THEN 'city_type' WHEN 1 THEN 'city'
            ELSE 'total' END AS level,
       city_name, vehicle_type, count(ride_id) AS rides,
       CAST(sum(amount_ride) AS DOUBLE) AS ride_revenue, CAST(sum(amount_pass) AS DOUBLE) AS pass_revenue
FROM m GROUP BY ROLLUP (city_name, vehicle_type)"""

WEEKDAY_HOUR_DEMAND_SQL = WITH_MART + """, d AS (
  SELECT isodow(ride_day) AS weekday, count(DISTINCT ride_day) AS days
  FROM m WHERE ride_day IS NOT NULL GROUP BY isodow(ride_day))
SELECT city_name, CAST(isodow(ride_day) AS BIGINT) AS weekday, ride_hour, count(ride_id) AS rides,
       count(ride_id) / max(d.days) AS avg_per_day
FROM m JOIN d ON d.weekday = isodow(m.ride_day)
WHERE ride_day IS NOT NULL AND city_name IS NOT NULL
GROUP BY city_name, isodow(ride_day), ride_hour"""

DROPPED_REPORT_RIDES_SQL = WITH_MART + """
SELECT city_name, vehicle_type, count(ride_id) AS dropped_rides,
       CAST(sum(amount_ride) AS DOUBLE) AS dropped_fare
FROM m WHERE amount_pass IS NULL GROUP BY city_name, vehicle_type"""


def _totals_sql(when: str) -> str:
    return f"""SELECT ride_day, city_name, count(ride_id) AS rides_{when}, CAST(sum(amount_ride) AS DOUBLE) AS fares_{when},
    CAST(sum(amount_pass) AS DOUBLE) AS pass_revenue_{when} FROM m GROUP BY ALL"""


_KNOWN_SQL = "loaded_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'"

RESTATED_DAY_REVENUE_SQL = f"""
SELECT b.ride_day, b.city_name, rides_before, rides_after, fares_before, fares_after, pass_revenue_before, pass_revenue_after
FROM ({WITH_MART.replace("FROM rides_raw", "FROM rides_raw WHERE " + _KNOWN_SQL)
      .replace("FROM pass_purchases_raw", "FROM pass_purchases_raw WHERE " + _KNOWN_SQL)} {_totals_sql("before")}) b
JOIN ({WITH_MART} {_totals_sql("after")}) a
  ON a.ride_day IS NOT DISTINCT FROM b.ride_day AND a.city_name IS NOT DISTINCT FROM b.city_name"""

PASS_REVENUE_STATEMENT_SQL = WITH_MART + """, t AS (
  SELECT CAST(date_trunc('month', timezone('UTC', time_purchase)) AS DATE) AS month, gross_amount AS sold, 0 AS earned FROM p
  UNION ALL SELECT CAST(date_trunc('month', ride_day) AS DATE), 0, amount_pass FROM m),
s AS (SELECT month, coalesce(sum(sold), 0) AS sold, coalesce(sum(earned), 0) AS earned FROM t GROUP BY month)
SELECT month, CAST(sold AS DOUBLE) AS sold, CAST(earned AS DOUBLE) AS earned,
       CASE WHEN month IS NOT NULL THEN CAST((SELECT sum(e.sold - e.earned) FROM s e WHERE e.month <= s.month) AS DOUBLE) END
         AS unearned_balance
FROM s"""

PASS_SHARE_DRIFT_SQL = """
WITH d AS (
  SELECT DISTINCT CAST(timezone('UTC', loaded_at) AS DATE) AS day FROM (
    SELECT loaded_at FROM rides_raw UNION ALL SELECT loaded_at FROM pass_purchases_raw)),
r AS (
  SELECT pass_purchase_id, ride_id, CAST(timezone('UTC', min(loaded_at)) AS DATE) AS seen FROM rides_raw
  GROUP BY ride_id, vehicle_id, vehicle_type, time_ride_start, time_ride_end, lng_start, lat_start, lat_end, lng_end,
           gross_amount, pass_purchase_id, city_name),
p AS (
  SELECT pass_purchase_id, gross_amount, CAST(timezone('UTC', min(loaded_at)) AS DATE) AS seen FROM pass_purchases_raw
  GROUP BY pass_purchase_id, time_purchase, gross_amount),
n AS (SELECT day, pass_purchase_id, count(ride_id) AS n FROM d JOIN r ON seen <= day GROUP BY ALL),
t AS (SELECT day, pass_purchase_id, sum(gross_amount) AS t FROM d JOIN p ON seen <= day GROUP BY ALL),
s AS (
  SELECT pass_purchase_id, day, n, t, CAST(t AS DOUBLE) / n AS share FROM n JOIN t USING (day, pass_purchase_id)
  WHERE n > 0 AND t IS NOT NULL),
x AS (SELECT *, lag(n) OVER w AS n0, lag(t) OVER w AS t0, lag(share) OVER w AS share0 FROM s
      WINDOW w AS (PARTITION BY pass_purchase_id ORDER BY day))
SELECT pass_purchase_id, day AS refresh_day, n0 AS rides_before, share0 AS share_before, share AS share_after,
       n0 * (share - share0) AS restated_amount
FROM x WHERE n0 <> n OR t0 <> t"""
