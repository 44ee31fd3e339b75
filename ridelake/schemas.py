"""Column lists and types of the raw, business and mart tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SHARE = T.DecimalType(27, 9)

# The 12 ride fields, in file order, as they appear in the ride feed.
RIDE_COLUMNS = [
    "ride_id", "vehicle_id", "vehicle_type", "time_ride_start", "time_ride_end",
    "lng_start", "lat_start", "lat_end", "lng_end", "gross_amount",
    "pass_purchase_id", "city_name",
]

RIDE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("time_ride_start", T.TimestampType()),
    T.StructField("time_ride_end", T.TimestampType()),
    T.StructField("lng_start", T.DoubleType()),
    T.StructField("lat_start", T.DoubleType()),
    T.StructField("lat_end", T.DoubleType()),
    T.StructField("lng_end", T.DoubleType()),
    T.StructField("gross_amount", MONEY),
    T.StructField("pass_purchase_id", T.StringType()),
    T.StructField("city_name", T.StringType()),
])

PASS_COLUMNS = ["pass_purchase_id", "time_purchase", "gross_amount"]

PASS_SCHEMA = T.StructType([
    T.StructField("pass_purchase_id", T.StringType()),
    T.StructField("time_purchase", T.TimestampType()),
    T.StructField("gross_amount", MONEY),
])

PASS_DAYS_SCHEMA = T.StructType([
    T.StructField("pass_purchase_id", T.StringType()),
    T.StructField("rides", T.LongType()),
])

LOAD_COLUMNS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
]

RIDES_RAW_SCHEMA = T.StructType(RIDE_SCHEMA.fields + LOAD_COLUMNS)
PASSES_RAW_SCHEMA = T.StructType(PASS_SCHEMA.fields + LOAD_COLUMNS)

MART_COLUMNS = [
    "ride_id", "ride_day", "ride_hour", "vehicle_type", "city_name",
    "ride_mins", "amount_ride", "amount_pass",
]

MART_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("ride_day", T.DateType()),
    T.StructField("ride_hour", T.LongType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("ride_mins", T.LongType()),
    T.StructField("amount_ride", MONEY),
    T.StructField("amount_pass", SHARE),
])

# Name of the day column that partitions the stored ride and pass tables.
PARTITION_DAY = "partition_day"
