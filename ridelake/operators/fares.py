"""Fares that do not fit what rides of the same kind and length cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.timecols import seconds_between
from ridelake.operators.cities import type_key, with_city_key
from ridelake.session import checkpoint_root

ACCURACY = 10_000
# Rides of a smaller group are compared with all rides of their vehicle type, or of all types.
LEAST_GROUP = 30
# A fare is unusual this many spreads outside the range that nine in ten fares of its group are in ...
SPREADS = 2.0
# ... if it also differs by this share from the expected fare, and by more than rounding.
LEAST_SHARE, LEAST_AMOUNT = 0.2, 0.5
_KEYS = ["on_pass", "type_key", "city_key"]
_ALL = "*"


def _judged_in(rides: DataFrame) -> DataFrame:
    """The group that rides of each city, type and pass use are compared with: these, or all cities, or all types as well."""
    counts = rides.groupBy(*_KEYS).agg(F.count("*").alias("n"))
    of_type = F.sum("n").over(Window.partitionBy("on_pass", "type_key"))
    in_city, in_type = F.col("n") >= LEAST_GROUP, F.col("of_type") >= LEAST_GROUP
    return counts.withColumn("of_type", of_type).select(
        *_KEYS, F.when(in_type, F.col("type_key")).otherwise(_ALL).alias("type_group"),
        F.when(in_city, F.col("city_key")).otherwise(_ALL).alias("city_group"))


def _in_all_groups(rides: DataFrame) -> DataFrame:
    """Each ride once for every group that it tells something about."""
    every = F.array(*[F.struct(t.alias("type_group"), c.alias("city_group")) for t, c in (
        (F.col("type_key"), F.col("city_key")), (F.col("type_key"), F.lit(_ALL)), (F.lit(_ALL), F.lit(_ALL)))])
    return rides.select("on_pass", "minutes", "fare", F.inline(every))


def fare_anomaly_flags(rides: DataFrame) -> DataFrame:
    """Rides whose fare is unusual for their vehicle type, city and duration.

    Within a group of city, vehicle type and pass use, fares follow a line over the minutes ridden. It goes
    through the medians of the shorter and the longer third of the rides, which outliers hardly move. Also flagged:
    negative fares, and fares for rides that end when or before they start. Rides without an
    end have no duration to judge by. Output: one row per flagged ride with the expected fare, the distance in
    spreads and the reason.
    """
    checkpoint_root(rides.sparkSession)
    minutes = seconds_between("time_ride_start", "time_ride_end") / 60
    rows = (with_city_key(rides.where(F.col("gross_amount").isNotNull()))
            .select("ride_id", "city_name", "vehicle_type", "time_ride_start", minutes.alias("minutes"),
                    F.col("gross_amount").cast("double").alias("fare"),
                    F.col("pass_purchase_id").isNotNull().alias("on_pass"),
                    F.coalesce("city_key", F.lit("")).alias("city_key"),
                    F.coalesce(type_key(F.col("vehicle_type")), F.lit("")).alias("type_key"))).checkpoint()
    group = ["on_pass", "type_group", "city_group"]
    timed = rows.where("minutes > 0 and fare >= 0")
    members = _in_all_groups(timed)

    # What is known of groups is broadcast: a few numbers for each city and type, while one group may hold most rides.
    def median(value, condition=F.lit(True)):
        return F.percentile_approx(F.when(condition, value), 0.5, ACCURACY)

    fare, length = F.col("fare"), F.col("minutes")
    thirds = members.groupBy(*group).agg(F.percentile_approx("minutes", [1 / 3, 2 / 3], ACCURACY).alias("third"))
    short, long = length <= F.col("third")[0], length >= F.col("third")[1]
    rise = median(fare, long) - median(fare, short)
    slopes = (members.join(F.broadcast(thirds), group).groupBy(*group)
              .agg(F.coalesce(F.try_divide(rise, median(length, long) - median(length, short)), F.lit(0.0)).alias("slope")))
    rest = fare - F.col("slope") * length
    lines = (members.join(F.broadcast(slopes), group).groupBy(*group, "slope")
             .agg(F.percentile_approx(rest, [0.05, 0.5, 0.95], ACCURACY).alias("usual")))
    low, middle, high = (F.col("usual")[i] for i in range(3))
    outside = F.greatest(low - rest, rest - high, F.lit(0.0)) / F.greatest(high - low, F.lit(0.01))
    expected = middle + F.col("slope") * length
    differs = F.abs(fare - expected) > F.greatest(F.lit(LEAST_AMOUNT), LEAST_SHARE * expected)
    columns = ["ride_id", "city_name", "vehicle_type", "time_ride_start", "minutes", "fare"]
    judged_by = _judged_in(timed).join(lines, group)
    unusual = (timed.join(F.broadcast(judged_by), _KEYS).where((outside > SPREADS) & differs)
               .select(*columns, expected.alias("expected_fare"), outside.alias("spreads_outside"),
                       F.lit("unusual_for_group").alias("reason")))
    reason = F.when(fare < 0, "negative_fare").when((length <= 0) & (fare > 0), "fare_without_ride")
    nothing = F.lit(None).cast("double")
    plain = (rows.select(*columns, nothing.alias("expected_fare"), nothing.alias("spreads_outside"), reason.alias("reason"))
             .where(F.col("reason").isNotNull()))
    return unusual.unionByName(plain)
