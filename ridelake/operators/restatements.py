"""Revenue that changes after it was reported, and pass money that is not earned yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.timecols import instant, utc_day
from ridelake.operators.allocation import build_mart, mart_rows, rides_per_pass_and_day
from ridelake.operators.dedup import distinct_passes, distinct_rides
from ridelake.schemas import PASS_COLUMNS, RIDE_COLUMNS

PASS = "pass_purchase_id"


def restated_day_revenue(rides_raw: DataFrame, passes_raw: DataFrame, reported_at: dt.datetime) -> DataFrame:
    """Rides, fares and pass revenue per day and city as known at ``reported_at`` and as known now.

    Late rides change their own day; through the pass shares they change earlier days too. Days
    and cities that had no rides then are new, not restated, and left out.
    """
    def totals(rides, passes, when):
        return (build_mart(distinct_rides(rides), distinct_passes(passes)).groupBy("ride_day", "city_name")
                .agg(F.count("ride_id").alias(f"rides_{when}"), F.sum("amount_ride").cast("double").alias(f"fares_{when}"),
                     F.sum("amount_pass").cast("double").alias(f"pass_revenue_{when}")))
    known = F.col("loaded_at") < instant(reported_at)
    before = totals(rides_raw.where(known), passes_raw.where(known), "before")
    after = totals(rides_raw, passes_raw, "after").withColumnsRenamed({"ride_day": "day", "city_name": "city"})
    same = F.col("ride_day").eqNullSafe(F.col("day")) & F.col("city_name").eqNullSafe(F.col("city"))
    return before.join(after, same, "left").select(
        "ride_day", "city_name", *[f"{c}_{when}" for c in ("rides", "fares", "pass_revenue") for when in ("before", "after")])


def _growth(known: DataFrame, by: list[str]) -> DataFrame:
    """Factor by which what is known at each ``age`` still grows, from how older groups grew after that age.

    ``known`` holds amounts by the age in days at which they came in (``came_at``) and the ``age`` their group
    has now. The groups that are past age k had, before that age, all that came earlier less what
    groups no older than k have.
    """
    steps = (known.select(*by, F.inline(F.array(
        F.struct(F.col("came_at").alias("age"), F.col("amount").alias("came"), F.lit(0.0).alias("held")),
        F.struct("age", F.lit(0.0).alias("came"), F.col("amount").alias("held")))))
        .groupBy(*by, "age").agg(F.sum("came").alias("came"), F.sum("held").alias("held")))
    rising = Window.partitionBy(*by).orderBy("age")  # one row per day of age
    base = (F.coalesce(F.sum("came").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
            - F.sum("held").over(rising))
    # Less than a cent or a ride is what rounding leaves of nothing.
    step = F.when((F.col("base") > 0.005) & (F.col("base") + F.col("came") > 0), F.ln(1 + F.col("came") / F.col("base"))).otherwise(0.0)
    from_then_on = Window.partitionBy(*by).orderBy(F.desc("age"))
    return steps.withColumn("base", base).select(*by, "age", F.exp(F.sum(step).over(from_then_on)).alias("growth"))


def restated_revenue_forecast(rides_raw: DataFrame, passes_raw: DataFrame, reported_at: dt.datetime) -> DataFrame:
    """Revenue per day and city as known at ``reported_at`` (a midnight), and what it will be restated to.

    Late rides raise a day's revenue by what such rides added to older days from the same age on. Further use of
    a pass lowers its share per ride, by how much older passes of that price were used from the same age on.
    Only rows loaded before ``reported_at`` are used.
    """
    now = instant(reported_at)

    def known(raw, columns):
        return raw.where(F.col("loaded_at") < now).groupBy(*columns).agg(F.min("loaded_at").alias("loaded_at"))

    def ages(since):
        return {"came_at": F.greatest(F.date_diff("loaded_on", since), F.lit(0)),
                "age": F.greatest(F.date_diff(utc_day(now), since), F.lit(1))}
    rides = known(rides_raw, RIDE_COLUMNS).withColumn("loaded_on", utc_day("loaded_at"))
    passes = known(passes_raw, PASS_COLUMNS)
    ride_day = utc_day("time_ride_start")
    late = _growth(rides.where(ride_day.isNotNull()).withColumns(ages(ride_day)).groupBy("came_at", "age")
                   .agg(F.coalesce(F.sum("gross_amount").cast("double"), F.lit(0.0)).alias("amount")), [])

    uses = rides_per_pass_and_day(rides, "loaded_on")
    bought = (passes.where(F.col(PASS).isNotNull()).groupBy(PASS)
              .agg(F.max(F.struct("loaded_at", "gross_amount", "time_purchase")).alias("last"))
              .select(PASS, F.col("last.gross_amount").alias("price"), utc_day("last.time_purchase").alias("bought_on")))
    used = uses.join(bought, PASS).where("bought_on is not null").withColumns(ages(F.col("bought_on")))
    further_use = _growth(used.groupBy("price", "came_at", "age").agg(F.sum("rides").cast("double").alias("amount")), ["price"])
    kept = (bought.withColumn("age", F.greatest(F.date_diff(utc_day(now), "bought_on"), F.lit(1)))
            .join(further_use, ["price", "age"]).select(PASS, (1 / F.col("growth")).alias("kept")))

    # Summed per pass first, so that a pass with very many rides joins as a few rows.
    parts = (mart_rows(rides, passes, uses.groupBy(PASS).agg(F.sum("rides").alias("rides_per_pass")))
             .groupBy("ride_day", "city_name", PASS).agg(F.sum("amount_ride").alias("fares"), F.sum("amount_pass").alias("earned")))
    days = (parts.join(kept, PASS, "left").groupBy("ride_day", "city_name")
            .agg(F.sum("fares").cast("double").alias("fares_before"), F.sum("earned").cast("double").alias("pass_revenue_before"),
                 F.sum(F.col("earned").cast("double") * F.coalesce("kept", F.lit(1.0))).alias("earned_after"))
            .withColumn("age", F.greatest(F.date_diff(utc_day(now), "ride_day"), F.lit(1))))
    growth = F.when(F.col("ride_day").isNull(), 1.0).otherwise(F.coalesce("growth", F.lit(1.0)))
    return days.join(late, "age", "left").select(
        "ride_day", "city_name", "fares_before", "pass_revenue_before",
        (F.col("fares_before") * growth).alias("expected_fares"), (F.col("earned_after") * growth).alias("expected_pass_revenue"))


def pass_revenue_statement(passes: DataFrame, mart: DataFrame) -> DataFrame:
    """Per month: money taken for passes, the part that rides earned, and the balance still unearned.

    Sales and rides without a date form a row without a month, which the balance leaves out.
    """
    nothing = F.lit(0).cast("decimal(27,9)")
    sold = passes.select(F.trunc(utc_day("time_purchase"), "month").alias("month"), F.col("gross_amount").alias("sold"),
                         nothing.alias("earned"))
    earned = mart.select(F.trunc("ride_day", "month").alias("month"), nothing.alias("sold"), F.col("amount_pass").alias("earned"))
    months = (sold.unionByName(earned).groupBy("month")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sold", "earned")]))
    dated = F.col("month").isNotNull()
    balance = F.sum(F.when(dated, F.col("sold") - F.col("earned"))).over(Window.orderBy("month"))  # one row per month
    return months.select("month", *[F.col(c).cast("double").alias(c) for c in ("sold", "earned")],
                         F.when(dated, balance).cast("double").alias("unearned_balance"))


def pass_share_drift(rides_raw: DataFrame, passes_raw: DataFrame) -> DataFrame:
    """Each change of a pass's share per ride after it was first known, by the day whose loads caused it.

    ``restated_amount`` is what the change adds to the revenue of rides reported before. A row
    loaded again changes nothing, since only the first load of each distinct row counts.
    """
    def first_loads(raw, columns):
        return (raw.where(F.col(PASS).isNotNull()).groupBy(*columns).agg(F.min("loaded_at").alias("loaded_at"))
                .withColumn("refresh_day", utc_day("loaded_at")))
    used = (first_loads(rides_raw, RIDE_COLUMNS).groupBy(PASS, "refresh_day")
            .agg(F.count("ride_id").alias("rides"), F.lit(None).cast("decimal(28,2)").alias("price")))
    bought = (first_loads(passes_raw, PASS_COLUMNS).groupBy(PASS, "refresh_day")
              .agg(F.lit(0).cast("bigint").alias("rides"), F.sum("gross_amount").alias("price")))
    changes = used.unionByName(bought).groupBy(PASS, "refresh_day").agg(F.sum("rides").alias("rides"), F.sum("price").alias("price"))
    until = Window.partitionBy(PASS).orderBy("refresh_day")
    before = until.rowsBetween(Window.unboundedPreceding, -1)

    def share(window):
        return F.try_divide(F.sum("price").over(window).cast("double"), F.sum("rides").over(window))
    drift = changes.select(PASS, "refresh_day", F.sum("rides").over(before).alias("rides_before"),
                           share(before).alias("share_before"), share(until).alias("share_after"),
                           ((F.col("rides") != 0) | (F.coalesce("price", F.lit(0)) != 0)).alias("changed"))
    return drift.where("changed and share_before is not null").select(
        PASS, "refresh_day", "rides_before", "share_before", "share_after",
        (F.col("rides_before") * (F.col("share_after") - F.col("share_before"))).alias("restated_amount"))
