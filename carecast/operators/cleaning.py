"""Cleaning: trimmed names, the child key, parsed clock times and filled visit lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.functions.dates import clock_hours, clock_length, clock_minutes, parse_clock, parse_date
from carecast.functions.text import child_key, display_name, trim_ws

CLEAN_ATTENDANCE_COLUMNS = (
    "provider_id",
    "billing_month",
    "upload_id",
    "child_id",
    "first_name",
    "last_name",
    "check_in",
    "check_out",
    "check_in_date",
    "check_out_date",
    "hours_in_care",
    "mins_in_care",
)


def clean_attendance(typed_visits: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Visits with a child key, clock timestamps, dates and a filled length in care.

    Typed hours and minutes win over the clock, and each is filled on its own. A clock
    length keeps only its hours and minutes within a day, so it wraps at 24 hours.
    ``keep`` names extra input columns to carry along.
    """
    first = trim_ws("first_name")
    last = trim_ws("last_name")
    return with_filled_lengths(typed_visits).select(
        "provider_id",
        "billing_month",
        "upload_id",
        # The key keeps letters only, so names need no trimming for it.
        child_key("first_name", "last_name").alias("child_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        parse_clock("check_in_time", "check_in_date").alias("check_in"),
        parse_clock("check_out_time", "check_out_date").alias("check_out"),
        parse_date("check_in_date").alias("check_in_date"),
        parse_date("check_out_date").alias("check_out_date"),
        "hours_in_care",
        "mins_in_care",
        *keep,
    )


def with_filled_lengths(typed_visits: DataFrame) -> DataFrame:
    """Typed visit lines whose missing hours and minutes are taken from the clock."""
    minutes = clock_length("check_in_time", "check_in_date", "check_out_time", "check_out_date")
    # The clock's minutes feed two columns, so they are worked out in a step of their own.
    return (
        typed_visits.withColumn("_clock", minutes)
        .withColumns(
            {
                "hours_in_care": F.coalesce("hours_in_care", clock_hours(F.col("_clock"))),
                "mins_in_care": F.coalesce("mins_in_care", clock_minutes(F.col("_clock"))),
            }
        )
        .drop("_clock")
    )


CLEAN_AUTHORIZATION_COLUMNS = (
    "provider_id",
    "billing_month",
    "upload_id",
    "child_id",
    "name",
    "biz_name",
    "first_name",
    "last_name",
    "school_age",
    "case_number",
    "eligibility",
    "full_days_approved",
    "part_days_approved",
    "family_copay",
    "full_day_rate",
    "full_day_quality_add_on",
    "part_day_rate",
    "part_day_quality_add_on",
    "copay_per_child",
)


def clean_authorizations(typed_lines: DataFrame) -> DataFrame:
    """Trim business, names and case number; add the display name and the child key.

    ``school_age`` and ``eligibility`` stay exactly as written, so 'Eligible ' with a
    trailing space is not 'Eligible'. Every other column passes through.
    """
    first = trim_ws("first_name")
    last = trim_ws("last_name")
    return typed_lines.withColumns(
        {
            "biz_name": trim_ws("biz_name"),
            "first_name": first,
            "last_name": last,
            "case_number": trim_ws("case_number"),
            "name": display_name(first, last),
            "child_id": child_key(first, last),
        }
    )
