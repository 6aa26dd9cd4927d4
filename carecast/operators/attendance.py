"""From visits to billable days, attended days per child and the month's as-of date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecast.config import DEFAULT_POLICY, SCOPE, Policy
from carecast.functions.dates import parse_date
from carecast.functions.numbers import parse_number
from carecast.functions.text import child_key, display_name, trim_ws
from carecast.operators.cleaning import with_filled_lengths
from carecast.sources.uploads import current_lines


def length_in_care(hours: Column | str = "hours_in_care", mins: Column | str = "mins_in_care") -> Column:
    """Visit length in hours, as a double: hours plus minutes / 60."""
    h = F.col(hours) if isinstance(hours, str) else hours
    m = F.col(mins) if isinstance(mins, str) else mins
    return h.cast("double") + m.cast("double") / 60


def billing_units(h: Column, policy: Policy = DEFAULT_POLICY) -> tuple[Column, Column]:
    """(full_units, part_units) earned by one visit of length ``h`` hours.

    Under 5 h: one part day. 5 to 12 h: one full day. Over 12 and under 17 h: one full
    and one part day. 17 to 24 h: two full days. Zero and negative lengths earn a part
    day. An unknown length or one over 24 h earns nothing and is a duration violation.
    """
    full = (
        F.when(h < policy.part_below, 0)
        .when(h < policy.two_full_from, 1)
        .when(h <= policy.max_hours, 2)
        .cast("int")
    )
    part = F.when(
        (h < policy.part_below) | ((h > policy.long_part_above) & (h < policy.two_full_from)), 1
    ).otherwise(0)
    return full, part.cast("int")


def visit_billing_units(clean_visits: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every visit line with its full and part units; repeated lines each count."""
    full, part = billing_units(length_in_care(), policy)
    return clean_visits.select(
        "provider_id",
        "billing_month",
        "upload_id",
        "child_id",
        "check_in_date",
        "check_out_date",
        "hours_in_care",
        "mins_in_care",
        full.alias("full_units"),
        part.alias("part_units"),
    )


# Stands for a missing child key; real keys hold only letters, so it matches none.
NO_KEY = "#"


# One child's visits in one file, under its name as written there.
NAME_KEY = ("upload_id", "provider_id", "first_name", "last_name")


def units_by_name(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Landed attendance lines under their ``NAME_KEY``, with units and check-out date."""
    typed = lines.withColumns({c: parse_number(c) for c in ("hours_in_care", "mins_in_care")})
    # Parsed in the step that reads the clock, which needs the same date.
    typed = typed.withColumn("last_day", parse_date("check_out_date"))
    full, part = billing_units(length_in_care(), policy)
    return with_filled_lengths(typed).select(
        *NAME_KEY, full.alias("full_units"), part.alias("part_units"), F.col("last_day").alias("check_out_date")
    )


def with_child_key(by_name: DataFrame) -> DataFrame:
    """Rows under a ``NAME_KEY`` with the child key as ``child_id``, ``NO_KEY`` if there is none."""
    return by_name.withColumn("child_id", F.coalesce(child_key("first_name", "last_name"), F.lit(NO_KEY)))


def visit_rollup(
    lines: DataFrame, file_uploads: DataFrame, policy: Policy = DEFAULT_POLICY, named: bool = False
) -> DataFrame:
    """Per scope and child key (null keys included): units, lines and latest check-out.

    ``unbilled_lines`` counts visits of unknown length or over the longest allowed. ``named``
    adds the smallest display name as ``sample_name``, to show unmatched children by name.

    Lines are added up per file and name as written first. What is shuffled, joined with the
    current uploads and turned into keys is then one row per child and file, not per visit.
    These sums have a fixed width, so tasks add up visits in the order in which they are read.
    """
    by_name = units_by_name(lines, policy).groupBy(*NAME_KEY).agg(
        F.sum("full_units").alias("full"),
        F.sum("part_units").alias("part"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("full_units").isNull()).alias("unbilled"),
        F.max("check_out_date").alias("latest"),
    )
    name = F.min(display_name(trim_ws("first_name"), trim_ws("last_name"))).alias("sample_name")
    return with_child_key(current_lines(by_name, file_uploads, "attendance")).groupBy(*SCOPE, "child_id").agg(
        F.coalesce(F.sum("full"), F.lit(0)).cast("bigint").alias("full_days_attended"),
        F.coalesce(F.sum("part"), F.lit(0)).cast("bigint").alias("part_days_attended"),
        F.sum("lines").alias("visit_lines"),
        F.sum("unbilled").alias("unbilled_lines"),
        F.max("latest").alias("latest_check_out"),
        F.max(F.col("child_id") != NO_KEY).alias("keyed"),
        *([name] if named else []),
    )


def attended_days(rollup: DataFrame) -> DataFrame:
    """Attended full and part days per child; children sharing a key are pooled."""
    return rollup.where(F.col("keyed")).select(
        *SCOPE, "child_id", "full_days_attended", "part_days_attended", "visit_lines"
    )


def period_context(scopes: DataFrame, rollup: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """As-of date, month length, days left and data sufficiency for each scope.

    ``scopes`` lists every (provider_id, billing_month) with a current upload; those
    without a usable check-out date get nulls and count as insufficient data. The
    as-of date is the latest check-out of any visit, matched to a child or not.
    """
    latest = rollup.groupBy(*SCOPE).agg(F.max("latest_check_out").alias("latest_date"))
    return context_from_dates(scopes.join(latest, list(SCOPE), "left"), policy)


def context_from_dates(dated: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Derive the period columns from ``latest_date`` per scope."""
    d = F.col("latest_date")
    m = F.dayofmonth(F.last_day(d))
    left = m - F.dayofmonth(d)
    elapsed = (F.col("days_in_month") - F.col("days_left")) / F.col("days_in_month")
    return dated.select(
        *SCOPE,
        d.alias("latest_date"),
        F.date_format(d, "MMM dd yyyy").alias("as_of_label"),
        m.alias("days_in_month"),
        left.alias("days_left"),
        F.ceil(m / 2).cast("int").alias("days_req_for_warnings"),
    ).withColumn("is_data_insufficient", F.coalesce(elapsed < policy.min_elapsed, F.lit(True)))
