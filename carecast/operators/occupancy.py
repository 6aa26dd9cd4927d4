"""How many children are present at once, against the places a provider is licensed for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecast.functions.dates import MINUTES_PER_DAY, wall_minutes


def _minute_of_day(time: str) -> Column:
    return F.hour(time) * 60 + F.minute(time)


def stays_by_day(clean_visits: DataFrame) -> DataFrame:
    """(provider_id, day, child_id, start, end): each visit cut at midnight, in minutes of the day.

    Takes visits of at least a minute and at most 24 hours by children with a key.
    """
    minutes = wall_minutes(F.col("check_in"), F.col("check_out"))
    whole = F.col("child_id").isNotNull() & minutes.between(1, MINUTES_PER_DAY)
    first_day, last_day = F.to_date("check_in"), F.to_date("check_out")
    start, end = _minute_of_day("check_in"), _minute_of_day("check_out")
    overnight = last_day > first_day

    def stay(day: Column, start: Column, end: Column) -> Column:
        return F.struct(day.alias("day"), start.alias("start"), end.alias("end"))

    stays = F.array(
        stay(first_day, start, F.when(overnight, MINUTES_PER_DAY).otherwise(end)),
        F.when(overnight & (end > 0), stay(last_day, F.lit(0), end)),
    )
    # A filter on the visits would be moved below their parsing and parse each line again,
    # so visits that do not count give no stays, and the empty rows are dropped afterwards.
    cut = F.inline_outer(F.when(whole, F.array_compact(stays)))
    return clean_visits.select("provider_id", "child_id", cut).where("day IS NOT NULL")


def peak_occupancy(clean_visits: DataFrame, registry: DataFrame) -> DataFrame:
    """Children seen each day, the most present at one moment, and whether that exceeds capacity.

    A child is present from check-in up to, not including, check-out, and counts once
    however many lines say so. Visits without both timestamps are left out, so counts are
    lower bounds. Arrivals and departures are summed per minute before they are put in
    order, so a provider's day is never more than 1440 rows, however many children it has.
    """
    day = ("provider_id", "day")
    stays = stays_by_day(clean_visits).groupBy(*day, "child_id", "start").agg(F.max("end").alias("end"))
    earlier = Window.partitionBy(*day, "child_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # What a stay adds to the child's earlier ones; such parts never overlap.
    added = stays.withColumn("seen_until", F.max("end").over(earlier)).select(
        *day, F.greatest("start", "seen_until").alias("start"), "end", F.col("seen_until").isNull().alias("new_child")
    )

    def change(minute: str, by: int, new_child: Column) -> Column:
        return F.struct(F.col(minute).alias("minute"), F.lit(by).alias("change"), new_child.cast("int").alias("new_child"))

    changes = F.inline(F.array(change("start", 1, F.col("new_child")), change("end", -1, F.lit(False))))
    per_minute = (
        added.where(F.col("end") > F.col("start"))
        .select(*day, changes)
        .groupBy(*day, "minute")
        .agg(F.sum("change").alias("change"), F.sum("new_child").alias("new_children"))
    )
    so_far = Window.partitionBy(*day).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (
        per_minute.withColumn("present", F.sum("change").over(so_far))
        .groupBy(*day)
        .agg(F.sum("new_children").alias("children"), F.max("present").alias("peak_children"))
    )
    capacity = registry.select("provider_id", "licensed_capacity")
    return peaks.join(capacity, "provider_id", "left").select(
        *day,
        "children",
        "peak_children",
        "licensed_capacity",
        (F.col("peak_children") > F.col("licensed_capacity")).alias("over_capacity"),
    )
