"""Families worth calling this month, and the terms each child was authorized on over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecast.config import MONEY_OUT, SCOPE
from carecast.functions.dates import month_start
from carecast.operators.forecast import Forecast
from carecast.operators.risk import FAMILY_KEY
from carecast.operators.summaries import family_revenue_rollup


def family_outreach_list(forecast: Forecast) -> DataFrame:
    """Families still short of the attendance threshold that can reach it, and what that takes.

    ``days_needed`` is the smallest number of further days that meets the threshold, and
    ``days_possible`` one day for each child on every day left. Families that already met the
    threshold, can no longer reach it, or are seen too early in the month give no row.
    """
    threshold = forecast.policy.threshold
    approved, attended = (F.col(f"family_total_days_{state}").cast("double") for state in ("approved", "attended"))
    context = forecast.period_context.where("NOT is_data_insufficient").select(*SCOPE, "days_left")
    short = (
        forecast.family_days.where((approved > 0) & (F.col("attendance_rate") < threshold))
        .join(context, list(SCOPE))
        .withColumn("days_possible", F.col("n_children") * F.col("days_left"))
        .where(threshold * approved - attended <= F.col("days_possible").cast("double"))
    )
    # Rounding can put the ceiling one day off, so the days around it are tried in order.
    about = F.ceil(threshold * approved - attended)
    enough = [F.when((attended + about + i) / approved >= threshold, about + i) for i in (-1, 0)]
    names = (
        forecast.capped_attendance.where("case_number IS NOT NULL")
        .groupBy(*FAMILY_KEY)
        .agg(F.array_sort(F.collect_set("name")).alias("child_names"))
    )
    stake = F.col("potential_revenue_total") - F.col("min_revenue_total")
    revenue = family_revenue_rollup(forecast.child_forecast).select(*FAMILY_KEY, stake.cast(MONEY_OUT).alias("revenue_at_stake"))
    return (
        short.withColumn("days_needed", F.coalesce(*enough, about + 1))
        .join(names, list(FAMILY_KEY))
        .join(revenue, list(FAMILY_KEY))
        .select(*FAMILY_KEY, "child_names", "attendance_rate", "days_needed", "days_possible", "revenue_at_stake")
    )


TERMS = (
    "eligibility",
    "school_age",
    "full_days_approved",
    "part_days_approved",
    "family_copay",
    "full_day_rate",
    "full_day_quality_add_on",
    "part_day_rate",
    "part_day_quality_add_on",
    "copay_per_child",
)


def authorization_history(clean_authorizations: DataFrame) -> DataFrame:
    """Each child's terms over unbroken runs of billing months, as long as possible.

    A month without a line on exactly these terms ends the run. Where a child's lines
    disagree within a month, each set of terms has a run of its own.
    """
    key = ["provider_id", "case_number", "child_id", *TERMS]
    known = clean_authorizations.where("case_number IS NOT NULL AND child_id IS NOT NULL")
    monthly = known.select(*key, "billing_month").distinct()
    start = month_start("billing_month")
    number = F.year(start) * 12 + F.month(start)
    # Months in a row rise in step with their row numbers, so the difference names the run.
    order = Window.partitionBy(*key).orderBy("billing_month")
    return (
        monthly.withColumn("run", number - F.row_number().over(order))
        .groupBy(*key, "run")
        .agg(
            F.min("billing_month").alias("first_month"),
            F.max("billing_month").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
        )
        .drop("run")
    )
