"""What-if runs of the risk and revenue rules: other thresholds, earlier days, past times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecast.config import DEFAULT_POLICY, FAMILY_DAYS, MONEY_OUT, SCOPE, SURE_BET, Policy
from carecast.functions.dates import month_start
from carecast.operators.attendance import NAME_KEY, units_by_name, with_child_key
from carecast.operators.forecast import FAMILY_COLUMNS, Forecast
from carecast.operators.revenue import with_payable_days, with_scenario_revenue
from carecast.operators.risk import (
    CAPPED_COLUMNS,
    FAMILY_KEY,
    capped_attendance,
    capped_days,
    eligible,
    family_days,
    join_family,
    risk_category,
)
from carecast.sources.uploads import current_lines, current_uploads, newest_months, uploads_as_of

# Thresholds compared by the sensitivity report, as shares of approved days.
SENSITIVITY_THRESHOLDS = (0.40, 0.45, 0.495, 0.50, 0.55, 0.60)


def threshold_sensitivity(
    forecast: Forecast, thresholds: tuple[float, ...] = SENSITIVITY_THRESHOLDS
) -> DataFrame:
    """Sure-bet children and guaranteed revenue per billing month under other thresholds.

    Family sums and period values do not depend on the threshold, so they are computed
    once; each eligible line is then repeated once per threshold (a fixed, short list)
    and the category, payable days and family revenue are re-derived per threshold.
    """
    t = F.col("threshold")
    children = forecast.attendance_risk.drop("attendance_category").withColumn(
        "threshold", F.explode(F.array(*[F.lit(float(x)) for x in thresholds]))
    )
    children = children.withColumn("attendance_category", risk_category(forecast.policy, t))
    paid = with_payable_days(children, forecast.policy, t)
    priced = with_scenario_revenue(paid, extra_keys=("threshold",))
    eligible = priced.select(
        "threshold", "billing_month", "attendance_category", F.col("min_revenue").alias("min_revenue")
    )
    expired = forecast.expired_cases.select(
        F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("threshold"),
        "billing_month",
        "attendance_category",
        "min_revenue",
    )
    return (
        eligible.unionByName(expired)
        .groupBy("threshold", "billing_month")
        .agg(
            F.count_if(F.col("attendance_category") == SURE_BET).alias("sure_bet"),
            F.coalesce(F.sum("min_revenue"), F.lit(0)).cast(MONEY_OUT).alias("min_revenue_total"),
        )
    )


# Stands for the day of visits not checked out within their billing month.
LATER = 99


def attendance_by_day(forecast: Forecast) -> DataFrame:
    """(scope, child_id, days): each child's units per check-out day of its billing month.

    ``days`` has an entry (day, full, part) for each day with a visit, and for ``LATER`` with
    visits checked out in another month or without a date. A child in several files, or under
    several spellings, has entries of each. Lines are shuffled once, by file, and gathered
    there; only then are they joined with the current uploads.
    """
    units = units_by_name(forecast.inputs.attendance, forecast.policy).repartition("upload_id")
    daily = units.groupBy(*NAME_KEY, "check_out_date").agg(
        F.coalesce(F.sum("full_units"), F.lit(0)).alias("full"), F.coalesce(F.sum("part_units"), F.lit(0)).alias("part")
    )
    by_name = daily.groupBy(*NAME_KEY).agg(F.collect_list(F.struct("check_out_date", "full", "part")).alias("dates"))
    start = month_start("billing_month")

    def entry(x: Column) -> Column:
        in_month = x["check_out_date"].between(start, F.last_day(start))
        day = F.when(in_month, F.dayofmonth(x["check_out_date"])).otherwise(LATER)
        return F.struct(day.alias("day"), x["full"].alias("full"), x["part"].alias("part"))

    current = with_child_key(current_lines(by_name, forecast.inputs.file_uploads, "attendance"))
    return (
        current.select(*SCOPE, "child_id", F.transform("dates", entry).alias("days"))
        .groupBy(*SCOPE, "child_id")
        .agg(F.flatten(F.collect_list("days")).alias("days"))
    )


def attended_until(day: Column) -> tuple[Column, Column]:
    """Full and part days attended up to and including a day, from the column ``days``."""
    so_far = F.filter("days", lambda x: x["day"] <= day)
    totals = [F.aggregate(so_far, F.lit(0).cast("bigint"), lambda total, x: total + x[kind]) for kind in ("full", "part")]
    return tuple(F.coalesce(total, F.lit(0).cast("bigint")) for total in totals)


def eligible_with_days(forecast: Forecast, attended: DataFrame) -> DataFrame:
    """Eligible authorization lines with their child's ``days`` and the month's length."""
    length = F.dayofmonth(F.last_day(month_start("billing_month")))
    lines = eligible(forecast.clean_authorizations).withColumn("days_in_month", length)
    return lines.join(attended, [*SCOPE, "child_id"], "left")


def capped_as_of(lines: DataFrame, day: Column) -> DataFrame:
    """Lines of ``eligible_with_days`` with approvals and attendance as they stood at the end of a day."""
    full, part = attended_until(day)
    return capped_attendance(lines.withColumns({"full_days_attended": full, "part_days_attended": part}))


def risk_backtest_by_day(forecast: Forecast) -> DataFrame:
    """Risk categories as they would have stood at the end of each day of the month.

    For day d only visits checked out in the billing month on or before d count, and
    the as-of date is d, so M is the month's length and L = M - d. A line keeps its days
    in an array, and a family sums its lines' arrays, so no line is repeated per day.
    """
    longest = 31
    until = F.transform(F.sequence(F.lit(1), "days_in_month"), lambda d: F.struct(d.alias("day"), *[
        total.alias(kind) for kind, total in zip(("full", "part"), attended_until(d))
    ]))
    approved = (F.col("full_days_approved"), F.col("part_days_approved"))
    capped = F.transform("until", lambda x: F.struct(
        x["day"].alias("day"), *[c.alias(name) for name, c in capped_days(*approved, x["full"], x["part"]).items()]
    ))
    # Feeds both the family sums and the join back to each line, so it is built once.
    lines = forecast._cut(
        eligible_with_days(forecast, attendance_by_day(forecast))
        .select(*FAMILY_KEY, "school_age", *approved, "days_in_month", until.alias("until"))
        .select(*FAMILY_KEY, "days_in_month", sum(approved).alias("approved"), capped.alias("capped"))
    )

    def attended_on(i: int) -> Column:
        day = F.get("capped", F.lit(i))
        return F.sum(day["capped_full_attended"] + day["capped_part_attended"]).cast(FAMILY_DAYS)

    families = lines.where("case_number IS NOT NULL").groupBy(*FAMILY_KEY).agg(
        F.count(F.lit(1)).alias("n_children"),
        F.sum("approved").cast(FAMILY_DAYS).alias("family_total_days_approved"),
        F.array(*[attended_on(i) for i in range(longest)]).alias("family_attended"),
    )
    children = join_family(lines, families, ["n_children", "family_total_days_approved", "family_attended"])

    def category(day: Column) -> Column:
        attended = F.get("family_attended", day["day"] - 1)
        rate = F.try_divide(attended.cast("double"), F.col("family_total_days_approved").cast("double"))
        known = {
            "family_total_days_attended": attended,
            "attendance_rate": rate,
            "days_left": F.col("days_in_month") - day["day"],
            **{c: day[c] for c in CAPPED_COLUMNS},
        }
        return risk_category(forecast.policy, value=lambda name: known.get(name, F.col(name)))

    by_day = F.transform("capped", lambda x: F.struct(x["day"].alias("as_of_day"), category(x).alias("attendance_category")))
    return (
        children.select(*SCOPE, F.inline(by_day))
        .groupBy(*SCOPE, F.col("as_of_day").cast("int").alias("as_of_day"), "attendance_category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def warning_outcomes(forecast: Forecast) -> DataFrame:
    """How often children of each mid-month category ended in a family that met the threshold.

    Categories are those of the first day with warnings, outcomes those of the whole month.
    The newest billing month is still open and is left out, as are lines whose family has no
    rate.
    """
    open_month, _ = newest_months(forecast.inputs.file_uploads)
    lines = eligible_with_days(forecast, attendance_by_day(forecast)).where(F.col("billing_month") != F.lit(open_month))
    attended = F.col("capped_full_attended") + F.col("capped_part_attended")
    whole = capped_as_of(lines, F.lit(LATER)).withColumn("attended_in_all", attended).drop(*CAPPED_COLUMNS)
    middle = F.ceil(F.col("days_in_month") / 2).cast("int")
    # Feeds the sums of each family and the join back to its lines, so it is built once.
    children = forecast._cut(capped_as_of(whole, middle).withColumn("days_left", F.col("days_in_month") - middle))
    families = family_days(children)
    in_all = children.where("case_number IS NOT NULL").groupBy(*FAMILY_KEY).agg(F.sum("attended_in_all").alias("attended_in_all"))
    rate = F.try_divide(F.col("attended_in_all").cast("double"), F.col("family_total_days_approved").cast("double"))
    families = families.join(in_all, list(FAMILY_KEY)).withColumn("final_rate", rate)
    judged = join_family(children, families, [*FAMILY_COLUMNS, "final_rate"]).where("final_rate IS NOT NULL")
    met = F.count_if(F.col("final_rate") >= forecast.policy.threshold)
    return (
        judged.groupBy("billing_month", risk_category(forecast.policy).alias("attendance_category"))
        .agg(F.count(F.lit(1)).alias("rows"), met.alias("met_rows"))
        .withColumn("met_share", F.col("met_rows") / F.col("rows"))
    )


def category_counts_by_scope(forecast_rows: DataFrame) -> DataFrame:
    return forecast_rows.groupBy(*SCOPE, "attendance_category").agg(F.count(F.lit(1)).alias("n"))


def changed_scopes(file_uploads: DataFrame, t1, t2) -> DataFrame:
    """Scopes whose current files differ between two instants; no other forecast can differ."""
    then, now = (current_uploads(uploads_as_of(file_uploads, t)).select(*SCOPE, "upload_id") for t in (t1, t2))
    seen = then.unionByName(now).groupBy(*SCOPE, "upload_id").agg(F.count(F.lit(1)).alias("times"))
    return seen.where("times = 1").select(*SCOPE).distinct()


def forecast_as_of_diff(inputs, t1, t2, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Category counts per scope as the forecast stood at two instants, side by side.

    A forecast as of t sees only uploads that had arrived by t, and picks the current
    file per key among those. Only scopes whose current files differ are forecast twice.
    """
    changed = changed_scopes(inputs.file_uploads, t1, t2)

    def counts_at(t, only: DataFrame | None = None) -> DataFrame:
        uploads = uploads_as_of(inputs.file_uploads, t)
        uploads = uploads if only is None else uploads.join(only, list(SCOPE), "left_semi")
        return category_counts_by_scope(Forecast(inputs.with_uploads(uploads), policy).child_forecast)

    none = F.lit(0).cast("bigint")
    later = counts_at(t2).join(changed.withColumn("changed", F.lit(True)), list(SCOPE), "left")
    sides = later.select(
        *SCOPE, "attendance_category", F.when(F.col("changed"), none).otherwise(F.col("n")).alias("n_t1"), F.col("n").alias("n_t2")
    ).unionByName(
        counts_at(t1, changed).select(*SCOPE, "attendance_category", F.col("n").alias("n_t1"), none.alias("n_t2"))
    )
    return sides.groupBy(*SCOPE, "attendance_category").agg(F.sum("n_t1").alias("n_t1"), F.sum("n_t2").alias("n_t2"))
