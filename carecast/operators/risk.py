"""Attendance against approvals: adjustment, caps, family roll-ups and the risk category."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecast.config import (
    AT_RISK,
    DAYS,
    DEFAULT_POLICY,
    FAMILY_DAYS,
    NOT_ENOUGH_INFO,
    NOT_MET,
    ON_TRACK,
    SCOPE,
    SURE_BET,
    Policy,
)

FAMILY_KEY = (*SCOPE, "case_number")
CAPPED_COLUMNS = ("adj_full_days_approved", "adj_part_days_approved", "capped_full_attended", "capped_part_attended")


def authorizations_with_attendance(clean_auth: DataFrame, attended: DataFrame) -> DataFrame:
    """Each authorization line with its child's attended days; 0 when no visit matches.

    Lines that share a child key in a scope each get the same pooled days. The attended
    table has one row per child key, so this join never multiplies lines.
    """
    days = attended.select(*SCOPE, "child_id", "full_days_attended", "part_days_attended")
    return clean_auth.join(days, [*SCOPE, "child_id"], "left").withColumns(
        {
            "full_days_attended": F.coalesce("full_days_attended", F.lit(0).cast("bigint")),
            "part_days_attended": F.coalesce("part_days_attended", F.lit(0).cast("bigint")),
        }
    )


def eligible(lines: DataFrame) -> DataFrame:
    """Lines whose eligibility is exactly 'Eligible'."""
    return lines.where(F.col("eligibility") == "Eligible")


def ineligible(lines: DataFrame) -> DataFrame:
    """Lines whose eligibility is exactly 'Ineligible'."""
    return lines.where(F.col("eligibility") == "Ineligible")


def neither_eligible_nor_ineligible(lines: DataFrame) -> DataFrame:
    """Lines that drop out of the forecast: eligibility null or any other value."""
    e = F.col("eligibility")
    return lines.where(e.isNull() | ~e.isin("Eligible", "Ineligible"))


def capped_days(full_approved: Column, part_approved: Column, full: Column, part: Column) -> dict[str, Column]:
    """Adjusted approvals and capped attendance of a line, from its approved and attended days.

    Full days attended beyond approval move approval from part to full days for a
    school-age child ('Yes' exactly). Adjusted part days may go negative, and capped
    part days with them; nothing is clamped.
    """
    excess = full.cast(DAYS) - full_approved
    extra = F.when((F.col("school_age") == "Yes") & (excess > 0), excess).otherwise(F.lit(0))
    adjusted_full, adjusted_part = (full_approved + extra).cast(DAYS), (part_approved - extra).cast(DAYS)
    capped_full = F.least(full.cast(DAYS), adjusted_full).cast(DAYS)
    capped_part = F.least(part.cast(DAYS), adjusted_part).cast(DAYS)
    return dict(zip(CAPPED_COLUMNS, (adjusted_full, adjusted_part, capped_full, capped_part)))


def capped_attendance(with_attendance: DataFrame) -> DataFrame:
    """Eligible lines with adjusted approvals and attended days capped at them."""
    days = [F.col(f"{kind}_days_{state}") for state in ("approved", "attended") for kind in ("full", "part")]
    return eligible(with_attendance).withColumns(capped_days(*days))


def family_days(capped: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per family (scope and trimmed case number): lines, approved and attended sums, rate.

    Lines without a case number belong to no family and are left out. The rate compares
    doubles and is null when the family has no approved days. ``extra_keys`` split
    families further, e.g. by an as-of day.
    """
    fam = capped.where(F.col("case_number").isNotNull()).groupBy(*FAMILY_KEY, *extra_keys).agg(
        F.count(F.lit(1)).alias("n_children"),
        F.sum("adj_full_days_approved").cast(FAMILY_DAYS).alias("family_full_days_approved"),
        F.sum("adj_part_days_approved").cast(FAMILY_DAYS).alias("family_part_days_approved"),
        F.sum("capped_full_attended").cast(FAMILY_DAYS).alias("family_full_days_attended"),
        F.sum("capped_part_attended").cast(FAMILY_DAYS).alias("family_part_days_attended"),
    )
    fa = (F.col("family_full_days_approved") + F.col("family_part_days_approved")).cast(FAMILY_DAYS)
    fd = (F.col("family_full_days_attended") + F.col("family_part_days_attended")).cast(FAMILY_DAYS)
    return fam.withColumns({"family_total_days_approved": fa, "family_total_days_attended": fd}).withColumn(
        "attendance_rate",
        F.try_divide(
            F.col("family_total_days_attended").cast("double"), F.col("family_total_days_approved").cast("double")
        ),
    )


def join_family(
    children: DataFrame, families: DataFrame, columns: list[str], extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Attach family columns to each line; they are null for a line without a case number.

    Families are pre-aggregated to one row per key, so a hot family key is a single
    small row on one side and the adaptive planner may split the other side.
    """
    c = children.alias("c")
    f = families.select(*FAMILY_KEY, *extra_keys, *columns).alias("f")
    cond = [F.col(f"c.{k}") == F.col(f"f.{k}") for k in (*FAMILY_KEY, *extra_keys)]
    return c.join(f, cond, "left").select("c.*", *[F.col(f"f.{k}") for k in columns])


def risk_category(
    policy: Policy = DEFAULT_POLICY, threshold: Column | None = None, value: Callable[[str], Column] = F.col
) -> Column:
    """The first risk category that holds for a line, tested in a fixed order.

    Expects the adjusted and capped days, the family totals, ``n_children``,
    ``attendance_rate``, ``days_in_month`` and ``days_left``. All tests use doubles in
    the rule's order of operations; a test with a null operand does not hold.
    ``threshold`` replaces the policy's threshold with a column, for what-if runs, and
    ``value`` says where each expected value is found, if not in the column of its name.
    """
    t = F.lit(policy.threshold) if threshold is None else threshold
    af = value("adj_full_days_approved")
    ap = value("adj_part_days_approved")
    df = value("capped_full_attended")
    dp = value("capped_part_attended")
    fa = value("family_total_days_approved").cast("double")
    fd = value("family_total_days_attended").cast("double")
    n = value("n_children")
    m = value("days_in_month")
    left = value("days_left")
    elapsed = F.coalesce((m - left) / m, F.lit(0.0))
    each_type_used = ((af > 0) & (df > 0) & ((ap == 0) | ((ap > 0) & (dp > 0)))) | (
        (af == 0) & (ap > 0) & (dp > 0)
    )
    unreachable = t * fa - fd > (n * left).cast("double")
    behind_pace = F.try_divide(fd, elapsed * fa) < t
    return (
        F.when(elapsed < policy.min_elapsed, NOT_ENOUGH_INFO)
        .when((value("attendance_rate") >= t) & each_type_used, SURE_BET)
        .when(unreachable, NOT_MET)
        .when(behind_pace, AT_RISK)
        .otherwise(ON_TRACK)
    )


def with_period(children: DataFrame, context: DataFrame) -> DataFrame:
    """Attach month length and days left of each line's scope (null without visits)."""
    return children.join(context.select(*SCOPE, "days_in_month", "days_left"), list(SCOPE), "left")
