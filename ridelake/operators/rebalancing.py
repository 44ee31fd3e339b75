"""Which parked vehicles to move between grid cells overnight."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.geo import CELLS_PER_DEGREE, EARTH_RADIUS_KM, grid_cell, haversine_km
from ridelake.functions.timecols import utc_day
from ridelake.operators.cities import with_city_key
from ridelake.operators.fleet import cell_stock_needed, counted_rides
from ridelake.operators.zones import CITY_RADIUS_KM, city_middles
from ridelake.session import run_folder

CELL = ["city_key", "cell_lat", "cell_lng"]
# A day's need is taken from the same weekday a week earlier.
DAYS_BACK = 7
MOVE = ("city_key string, day date, from_cell_lat bigint, from_cell_lng bigint, to_cell_lat bigint, to_cell_lng bigint, "
        "vehicles bigint")


def _next_midnight(at: str, day_if_midnight: bool):
    """First day that begins after ``at``, or at it if ``day_if_midnight``."""
    day = utc_day(at)
    after = F.date_add(day, 1)
    return F.when(F.col(at) == day.cast("timestamp"), day).otherwise(after) if day_if_midnight else after


def stock_changes(rides: DataFrame) -> DataFrame:
    """Change of the number of vehicles standing in each cell as a day begins, against the day before.

    A vehicle stands where its last ride ended, and nowhere during a ride. Its rides are first
    summed up per day, so that a vehicle id shared by many rides leaves few rows.
    """
    moved = with_city_key(counted_rides(rides).where("vehicle_id is not null"))
    place = F.struct("time_ride_end", "ride_id", "city_key", grid_cell(F.col("lat_end")).alias("cell_lat"),
                     grid_cell(F.col("lng_end")).alias("cell_lng"))
    left, back = _next_midnight("time_ride_start", False), _next_midnight("time_ride_end", True)
    days = (moved.withColumns({"left": left, "back": back, "place": place})
            .select("vehicle_id", F.inline(F.array(
                F.struct(F.col("left").alias("day"), F.when(F.col("left") < F.col("back"), 1).otherwise(0).alias("riding"),
                         F.lit(None).alias("place")),
                F.struct(F.col("back").alias("day"), F.when(F.col("left") < F.col("back"), -1).otherwise(0).alias("riding"), "place"))))
            .groupBy("vehicle_id", "day").agg(F.sum("riding").alias("riding"), F.max("place").alias("place")))
    order = Window.partitionBy("vehicle_id").orderBy("day")  # one row per vehicle and day
    stays = days.select("day", F.lead("day").over(order).alias("until"), F.sum("riding").over(order).alias("riding"),
                        F.max("place").over(order).alias("place")).where("riding = 0 and place is not null")
    return (stays.select("place.city_key", "place.cell_lat", "place.cell_lng", F.inline(F.array(
        F.struct("day", F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))))
        .where("day is not null").groupBy(*CELL, "day").agg(F.sum("change").alias("change")).where("change != 0"))


def cheapest_flow(cost: np.ndarray, supply: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """How much to bring from each row to each column at the least total cost.

    All of ``supply`` is brought, which must not exceed ``demand`` in total. Each row in turn sends along the
    cheapest paths, which may redirect what earlier rows sent; prices keep the search within few columns.
    """
    flow = np.zeros(cost.shape, dtype=np.int64)
    row_price, column_price = np.zeros(len(supply)), np.zeros(len(demand))
    room = demand.copy()
    for first, left in enumerate(supply):
        while left:
            near, via = np.full(len(demand), np.inf), np.full(len(demand), first)
            closed = np.zeros(len(demand), dtype=bool)
            reached, entered = {first: 0.0}, {}
            fresh = [first]
            while True:
                for row in fresh:
                    length = reached[row] + cost[row] - row_price[row] - column_price
                    nearer = ~closed & (length < near)
                    near[nearer], via[nearer] = length[nearer], row
                column = int(np.where(closed, np.inf, near).argmin())
                closed[column] = True
                if room[column]:
                    break
                fresh = [row for row in np.flatnonzero(flow[:, column]).tolist() if row not in reached]
                for row in fresh:
                    reached[row], entered[row] = near[column], column
            for row, length in reached.items():
                row_price[row] += near[column] - length
            column_price[closed] -= near[column] - near[closed]
            path = [(via[column], column)]
            while path[-1][0] != first:
                back = entered[path[-1][0]]
                path.append((via[back], back))
            # Each row on the way gives up what it sent to the column through which the path entered it.
            amount = min([left, room[column], *(flow[row, entered[row]] for row, _ in path[:-1])])
            for row, to in path:
                flow[row, to] += amount
                if row != first:
                    flow[row, entered[row]] -= amount
            left -= amount
            room[column] -= amount
    return flow


def _plan_city_day(cells: pd.DataFrame) -> pd.DataFrame:
    """The moves of one city and day, from each cell's ``spare`` vehicles (below 0: missing ones)."""
    cells = cells.sort_values(["cell_lat", "cell_lng"])
    give, take = cells[cells.spare > 0], cells[cells.spare < 0]
    (lat1, lng1), (lat2, lng2) = [[np.radians((side[c].to_numpy() + 0.5) / CELLS_PER_DEGREE) for c in CELL[1:]] for side in (give, take)]
    half = (np.sin((lat2 - lat1[:, None]) / 2) ** 2
            + np.cos(lat1)[:, None] * np.cos(lat2) * np.sin((lng2 - lng1[:, None]) / 2) ** 2)
    km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(half))
    spare, missing = give.spare.to_numpy(), -take.spare.to_numpy()
    flow = cheapest_flow(km, spare, missing) if spare.sum() <= missing.sum() else cheapest_flow(km.T, missing, spare).T
    i, j = np.nonzero(flow)
    return pd.DataFrame({
        "city_key": cells.city_key.iloc[0], "day": cells.day.iloc[0],
        "from_cell_lat": give.cell_lat.to_numpy()[i], "from_cell_lng": give.cell_lng.to_numpy()[i],
        "to_cell_lat": take.cell_lat.to_numpy()[j], "to_cell_lng": take.cell_lng.to_numpy()[j], "vehicles": flow[i, j]})


def overnight_moves(rides: DataFrame) -> DataFrame:
    """Vehicles to move between cells as each day begins, over the least total distance.

    A cell needs what :func:`cell_stock_needed` gives for the same weekday a week earlier. Surplus vehicles go where
    some are missing, until either runs out. Cells far from the city's middle are left out. ``rides`` has one
    row per ride id. One task plans a city's day: it holds the city's cells, however many vehicles they have.
    """
    # Read several times below, so the rides are worked out once and only the columns needed are kept.
    path = run_folder(rides.sparkSession, "parked-rides")
    rides.select("ride_id", "vehicle_id", "city_name", "time_ride_start", "time_ride_end",
                 "lng_start", "lat_start", "lat_end", "lng_end").write.parquet(path)
    rides = rides.sparkSession.read.parquet(path)
    needs = (cell_stock_needed(rides).where("vehicles_needed > 0")
             .select(*CELL, F.date_add("day", DAYS_BACK).alias("day"), F.lit(0).alias("change"), F.col("vehicles_needed").alias("need")).checkpoint())
    changes = stock_changes(rides).withColumn("need", F.lit(0).cast("bigint")).checkpoint()
    # Stock matters on days with a need only: each cell gets a row for each such day of its city.
    planned = (changes.select(*CELL).distinct().join(needs.select("city_key", "day").distinct(), "city_key")
               .select(*CELL, "day", F.lit(0).alias("change"), F.lit(0).cast("bigint").alias("need"), F.lit(True).alias("planned")))
    days = (changes.withColumn("planned", F.lit(False)).unionByName(needs.withColumn("planned", F.lit(True))).unionByName(planned)
            .groupBy(*CELL, "day").agg(F.sum("change").alias("change"), F.sum("need").alias("need"), F.max("planned").alias("planned")))
    stock = F.sum("change").over(Window.partitionBy(*CELL).orderBy("day"))
    middle = (F.col("cell_lat") + 0.5) / CELLS_PER_DEGREE, (F.col("cell_lng") + 0.5) / CELLS_PER_DEGREE
    spare = (days.withColumn("spare", stock - F.col("need")).where("planned and spare != 0")
             .join(city_middles(with_city_key(rides)), "city_key")
             .where(haversine_km(*middle, F.col("mid_lat"), F.col("mid_lng")) <= CITY_RADIUS_KM))
    # Plans take long for their few rows, so they keep to all tasks of a shuffle.
    tasks = int(rides.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spare.select(*CELL, "day", "spare").repartition(tasks, "city_key", "day").groupBy("city_key", "day").applyInPandas(_plan_city_day, MOVE)
