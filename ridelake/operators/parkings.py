"""Parked vehicles that riders pass over for others nearby: a sign that they are broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.geo import grid_cell
from ridelake.functions.timecols import utc_day
from ridelake.operators.quality import coordinate_problem
from ridelake.operators.skew import HOT_KEY_ROWS, MAX_HOT_KEYS, running_totals

CELL = ["cell_lat", "cell_lng"]
# Stands for the end of a parking that isn't over.
OPEN_END = "timestamp '9999-12-31 23:59:59.999999'"
# Doubts are summed as decimals, so that differences of long running totals stay exact.
DOUBT = "decimal(30,18)"
# Running totals of stretches come with one digit less than those of whole cells; all are rounded alike.
DOUBT_TOTAL = "decimal(38,17)"


def _busy_keys(rides: DataFrame, least: int) -> DataFrame:
    """Vehicles with ``least`` or more of ``rides`` and cells with as many starts and ends: at most ``MAX_HOT_KEYS``, the busiest first.

    A row has either a vehicle or a cell.
    """
    def key(vehicle, lat, lng):
        return F.struct(vehicle.cast("string").alias("vehicle_id"), lat.cast("bigint").alias("cell_lat"), lng.cast("bigint").alias("cell_lng"))
    none = F.lit(None)
    keys = F.array(key(F.col("vehicle_id"), none, none),
                   *[key(none, grid_cell(F.col(f"lat_{side}")), grid_cell(F.col(f"lng_{side}"))) for side in ("start", "end")])
    return (rides.select(F.inline(keys)).groupBy("vehicle_id", *CELL).agg(F.count("*").alias("stops")).where(F.col("stops") >= least)
            .orderBy(F.desc("stops"), "vehicle_id", *CELL).limit(MAX_HOT_KEYS))


def _stops(rides: DataFrame, busy_vehicles: DataFrame) -> DataFrame:
    """Starts and ends of ``rides`` with their cells; ends with ``taken_at``, the vehicle's first start at or after them.

    Of the busy vehicles, days are searched one by one, then the first starts of the
    later days, so that a vehicle id shared by many rides is split over many tasks.
    """
    marked = rides.join(F.broadcast(busy_vehicles.withColumn("busy", F.lit(True))), "vehicle_id", "left")
    start_day, end_day = utc_day("time_ride_start"), utc_day("time_ride_end")
    cells = {f"{name}_{side}": grid_cell(F.col(f"{name[5:]}_{side}")) for name in CELL for side in ("start", "end")}
    # A ride is moved as one row, or as two if its vehicle is busy and midnight falls within it.
    moved = (marked.withColumns(cells).select(
        "vehicle_id", F.col("ride_id").cast("string").alias("ride_id"), "time_ride_start", "time_ride_end", *cells,
        F.explode(F.when(F.col("busy"), F.array_distinct(F.array(end_day, start_day))).otherwise(F.array(F.lit(None)))).alias("day"))
        .repartition("vehicle_id", "day"))

    def event(side: str, is_start: int, ride_id):
        return F.struct(F.col(f"time_ride_{side}").alias("at"), F.lit(is_start).alias("is_start"), ride_id.alias("ride_id"),
                        *[F.col(f"{name}_{side}").alias(name) for name in CELL])
    events = (moved.select("vehicle_id", "day", F.inline(F.array(event("end", 0, F.col("ride_id")), event("start", 1, F.lit(None)))))
              .where(F.col("day").isNull() | (F.col("day") == utc_day("at"))))
    # With the ride id in the order, all uses of these rows need the same columns, so Spark moves them once.
    later = Window.partitionBy("vehicle_id", "day").orderBy(F.desc("at"), F.desc("is_start"), "ride_id")
    same_day = F.last(F.when(F.col("is_start") == 1, F.col("at")), ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, 0))
    later_days = Window.partitionBy("vehicle_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    starts = F.array(F.struct(end_day.alias("day"), F.lit(None).cast("timestamp").alias("start")),
                     F.struct(start_day.alias("day"), F.col("time_ride_start").alias("start")))
    days = (marked.where("busy").select("vehicle_id", F.inline(starts)).groupBy("vehicle_id", "day").agg(F.min("start").alias("first_start"))
            .withColumn("next_day_start", F.last("first_start", ignorenulls=True).over(later_days)).drop("first_start"))
    return (events.withColumn("same_day", same_day).join(days, ["vehicle_id", "day"], "left")
            .select("ride_id", "vehicle_id", "is_start", "at", *CELL, F.coalesce("same_day", "next_day_start").alias("taken_at")))


def _passed_over(stops: DataFrame, part: str | None) -> DataFrame:
    """The parkings among ``stops`` with what happened in their cells meanwhile. ``part`` is as in :func:`running_totals`."""
    def event(at: str, change: int, starts: int):
        return F.struct(F.expr(at).alias("at"), F.lit(change).alias("change"), F.lit(starts).alias("starts"))
    parking = F.array(event("at", 1, 0), event(f"coalesce(taken_at, {OPEN_END})", -1, 0))
    is_end = F.col("is_start") == 0
    # A start matters to its cell alone. What is known of a parking stays with it, so no ride is looked up again.
    events = (stops.select("ride_id", "vehicle_id", *CELL, F.inline(F.when(is_end, parking).otherwise(F.array(event("at", 0, 1)))))
              .withColumn("day", utc_day("at")))
    # At one instant parkings begin and end before rides start: a ride sees those that began by then and aren't over.
    order = ["at", "starts"]
    seen = running_totals(events, CELL, part, order, {"parked": F.col("change")})
    doubt = F.when((F.col("starts") == 1) & (F.col("parked") > 0), F.ln((F.col("parked") + 1) / F.col("parked"))).otherwise(0)
    totals = running_totals(seen.withColumn("doubt", doubt.cast(DOUBT)), CELL, part, order,
                            {"starts_before": F.col("starts"), "doubt_before": F.col("doubt")})
    totals = totals.withColumn("doubt_before", F.col("doubt_before").cast(DOUBT_TOTAL))
    # What began before the parking's end, less what began before the parking.

    def signed(name: str):
        return F.when(F.col("change") < 0, F.col(name)).otherwise(-F.col(name))  # a product would lose digits
    end = F.when(F.col("change") < 0, F.col("at"))
    return (totals.where("starts = 0").groupBy(*CELL, "ride_id", "vehicle_id").agg(
        F.max(F.when(F.col("change") > 0, F.col("at"))).alias("parked_at"),
        F.max(F.when(end != F.expr(OPEN_END), end)).alias("taken_at"),
        F.sum(signed("starts_before")).alias("passed_over"), F.sum(signed("doubt_before")).cast("double").alias("doubt"))
        .select("ride_id", "vehicle_id", "parked_at", "taken_at", "passed_over", "doubt"))


def passed_over_vehicles(rides: DataFrame, busy: int = HOT_KEY_ROWS) -> DataFrame:
    """Per ride, the parking of its vehicle after it: how long, how many rides began nearby meanwhile, and the doubt they cast.

    A ride that begins while ``k`` vehicles stand in its ~1 km cell casts
    ``ln((k + 1) / k)`` on each of them: the fewer there were, the more it tells.
    ``rides`` has one row per ride id. Rides with faulty coordinates, without a city, a vehicle or a positive
    duration are left out.

    A vehicle and a cell are each followed by one task from the first ride to the last, so their rides are moved there
    once. Those with ``busy`` or more rides are divided by day over many tasks.
    """
    sound = rides.where(F.col("city_name").isNotNull() & F.col("vehicle_id").isNotNull()
                        & (F.col("time_ride_end") > F.col("time_ride_start")) & coordinate_problem().isNull())
    busy_keys = _busy_keys(sound, busy)
    stops = _stops(sound, busy_keys.where("vehicle_id IS NOT NULL").select("vehicle_id"))
    busy_cells = F.broadcast(busy_keys.where("vehicle_id IS NULL").select(*CELL))
    quiet = stops.join(busy_cells, CELL, "left_anti").repartition(*CELL)
    return _passed_over(quiet, None).unionByName(_passed_over(stops.join(busy_cells, CELL, "left_semi"), "day"))
