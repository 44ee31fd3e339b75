"""Common table expressions that state the business tables in plain SQL (DuckDB dialect).

Each job module keeps, beside its code, a SQL text stating what the job
returns over the raw tables; the tests run both and compare. These pieces
are shared: de-duplicated rides (r), passes (p) and the mart (m, and mp
with the pass id kept). Times are converted to UTC before taking dates and
hours; shares are rounded half away from zero in exact integer arithmetic.
"""

RIDES_CTE = """r AS (
  SELECT DISTINCT ride_id, vehicle_id, vehicle_type, time_ride_start, time_ride_end,
         lng_start, lat_start, lat_end, lng_end, gross_amount, pass_purchase_id, city_name
  FROM rides_raw)"""

PASSES_CTE = """p AS (
  SELECT DISTINCT pass_purchase_id, time_purchase, gross_amount FROM pass_purchases_raw)"""

MART_CTE = """n AS (
  SELECT pass_purchase_id, count(ride_id) AS n FROM r
  WHERE pass_purchase_id IS NOT NULL GROUP BY pass_purchase_id),
mp AS (
  SELECT r.ride_id,
         CAST(timezone('UTC', r.time_ride_start) AS DATE) AS ride_day,
         CAST(hour(timezone('UTC', r.time_ride_start)) AS BIGINT) AS ride_hour,
         r.vehicle_type, r.city_name,
         CAST(trunc((epoch_us(r.time_ride_end) - epoch_us(r.time_ride_start)) / 60000000.0) AS BIGINT)
           AS ride_mins,
         r.gross_amount AS amount_ride,
         CASE WHEN r.pass_purchase_id IS NULL THEN CAST(0 AS DECIMAL(27, 9))
              WHEN n.n > 0 AND p.gross_amount IS NOT NULL THEN CAST(
                CAST(sign(CAST(p.gross_amount * 100 AS HUGEINT))
                     * ((2 * abs(CAST(p.gross_amount * 100 AS HUGEINT)) * 10000000 + n.n) // (2 * n.n))
                     AS DECIMAL(38, 0)) * CAST(0.000000001 AS DECIMAL(10, 9)) AS DECIMAL(27, 9))
         END AS amount_pass,
         r.pass_purchase_id
  FROM r LEFT JOIN n ON r.pass_purchase_id = n.pass_purchase_id
         LEFT JOIN p ON r.pass_purchase_id = p.pass_purchase_id),
m AS (
  SELECT ride_id, ride_day, ride_hour, vehicle_type, city_name, ride_mins, amount_ride, amount_pass
  FROM mp)"""

WITH_RIDES = "WITH " + RIDES_CTE + "\n"
WITH_RIDES_PASSES = "WITH " + RIDES_CTE + ",\n" + PASSES_CTE + "\n"
WITH_MART = "WITH " + RIDES_CTE + ",\n" + PASSES_CTE + ",\n" + MART_CTE + "\n"


def name_key_sql(column: str) -> str:
    """The key that spellings of a name share; DuckDB's lower() folds all letters of the tables but the dotted capital I."""
    return f"lower(trim(replace(nfc_normalize({column}), chr(304), 'i' || chr(775))))"
