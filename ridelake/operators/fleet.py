"""How many vehicles a city has in use at once, and how many each grid cell needs overnight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.geo import grid_cell
from ridelake.functions.timecols import utc_day
from ridelake.operators.cities import with_city_key
from ridelake.operators.quality import coordinate_problem


def peak_vehicles_in_use(rides: DataFrame) -> DataFrame:
    """Per city and UTC day: the most vehicles in use at one instant, the first such instant, and all vehicles used.

    A vehicle is in use from a ride's start until before its end. Rides are cut at midnight and then at full
    hours, so that the busiest city and a vehicle id shared by many rides are split over many tasks. A day that a
    ride covers whole is not cut further, so an end far in the future costs one row a day.
    """
    used = with_city_key(rides.where("city_name is not null and vehicle_id is not null and time_ride_end > time_ride_start")
                         .select("city_name", "vehicle_id", "time_ride_start", "time_ride_end"))
    last = F.col("time_ride_end") - F.expr("interval 1 microsecond")
    days = (used.withColumn("day", F.explode(F.sequence(utc_day("time_ride_start"), utc_day(last))))
            .withColumn("midnight", F.col("day").cast("timestamp"))
            .select("city_key", "vehicle_id", "day", F.greatest("time_ride_start", "midnight").alias("start"),
                    F.least("time_ride_end", F.col("midnight") + F.expr("interval 1 day")).alias("end")))
    all_day = F.col("end") - F.col("start") == F.expr("interval 1 day")
    city_day, vehicle_day = ["city_key", "day"], ["city_key", "day", "vehicle_id"]
    of_day = days.groupBy(*vehicle_day).agg(F.max(all_day).alias("all_day"))
    vehicles = of_day.groupBy(*city_day).agg(F.count("*").alias("vehicles"), F.count_if(F.col("all_day")).alias("all_day"))
    hours = F.sequence(F.date_trunc("hour", "start"), F.col("end") - F.expr("interval 1 microsecond"), F.expr("interval 1 hour"))
    cut = (days.where(~all_day).join(days.where(all_day).select(*vehicle_day).distinct(), vehicle_day, "left_anti")
           .withColumn("hour", F.explode(hours))
           .select("city_key", "vehicle_id", "hour", F.greatest("start", "hour").alias("start"),
                   F.least("end", F.col("hour") + F.expr("interval 1 hour")).alias("end")).distinct())
    # Overlapping rides of one vehicle are one stretch of use.
    before = Window.partitionBy("city_key", "vehicle_id", "hour").orderBy("start", "end")
    last_end = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (cut.withColumn("fresh", F.coalesce((F.col("start") > last_end).cast("int"), F.lit(1)))
                 .withColumn("stretch", F.sum("fresh").over(before.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("city_key", "vehicle_id", "hour", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    changes = (stretches.select("city_key", "hour", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
        .groupBy("city_key", "hour", "at").agg(F.sum("change").alias("change")))
    in_use = F.sum("change").over(Window.partitionBy("city_key", "hour").orderBy("at"))
    peaks = (changes.withColumn("in_use", in_use).groupBy("city_key", utc_day("hour").alias("day"))
             .agg(F.max(F.struct("in_use", (-F.unix_micros("at")).alias("earliest"))).alias("peak")))
    return vehicles.join(peaks, city_day, "left").select(
        "city_key", "day", (F.col("all_day") + F.coalesce("peak.in_use", F.lit(0))).alias("peak_vehicles"),
        F.coalesce(F.timestamp_micros(-F.col("peak.earliest")), F.col("day").cast("timestamp")).alias("peak_at"), "vehicles")


def counted_rides(rides: DataFrame) -> DataFrame:
    """Rides that move a vehicle from one place to another: with a city, a positive duration and sound coordinates."""
    return rides.where(F.col("city_name").isNotNull() & (F.col("time_ride_end") > F.col("time_ride_start"))
                       & coordinate_problem().isNull())


def cell_stock_needed(rides: DataFrame) -> DataFrame:
    """Per city, ~1 km cell and UTC day: departures, arrivals, and the vehicles needed at midnight to serve them all.

    That is the largest lead of departures over arrivals during the day. Rides with faulty
    coordinates or without a positive duration are left out.
    """
    def event(side, at, change):
        return F.struct(grid_cell(F.col(f"lat_{side}")).alias("cell_lat"), grid_cell(F.col(f"lng_{side}")).alias("cell_lng"),
                        F.col(at).alias("at"), F.lit(change).alias("change"))
    events = with_city_key(counted_rides(rides)).select("city_key", F.inline(F.array(
        event("start", "time_ride_start", 1), event("end", "time_ride_end", -1))))
    cell_day = ["city_key", "cell_lat", "cell_lng", "day"]
    instants = (events.groupBy("city_key", "cell_lat", "cell_lng", utc_day("at").alias("day"), "at")
                .agg(F.count_if(F.col("change") > 0).alias("out"), F.count_if(F.col("change") < 0).alias("in")))
    lead = F.sum(F.col("out") - F.col("in")).over(Window.partitionBy(*cell_day).orderBy("at"))
    return (instants.withColumn("lead", lead).groupBy(*cell_day)
            .agg(F.sum("out").alias("departures"), F.sum("in").alias("arrivals"),
                 F.greatest(F.max("lead"), F.lit(0)).cast("bigint").alias("vehicles_needed")))
