"""Typed views of the current spreadsheet lines of every provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.config import DAYS, MONEY_IN
from carecast.functions.numbers import bad_number, parse_number
from carecast.sources.uploads import current_lines

ATTENDANCE_TEXT = (
    "first_name",
    "last_name",
    "check_in_time",
    "check_in_date",
    "check_out_time",
    "check_out_date",
)

AUTHORIZATION_TEXT = ("biz_name", "first_name", "last_name", "school_age", "case_number")

# Number columns of an authorization line in column order, with their types.
AUTHORIZATION_NUMBERS = (
    ("full_days_approved", DAYS),
    ("part_days_approved", DAYS),
    ("family_copay", MONEY_IN),
    ("full_day_rate", MONEY_IN),
    ("full_day_quality_add_on", MONEY_IN),
    ("part_day_rate", MONEY_IN),
    ("part_day_quality_add_on", MONEY_IN),
    ("copay_per_child", MONEY_IN),
)


def type_attendance(lines: DataFrame) -> DataFrame:
    """Type attendance lines: hours and minutes become doubles, never NaN.

    ``bad_number`` marks a line whose hours or minutes hold text that is not a number.
    """
    return lines.select(
        "provider_id",
        "billing_month",
        "upload_id",
        *ATTENDANCE_TEXT,
        parse_number("hours_in_care").alias("hours_in_care"),
        parse_number("mins_in_care").alias("mins_in_care"),
        (bad_number("hours_in_care") | bad_number("mins_in_care")).alias("bad_number"),
    )


def scan_attendance(attendance: DataFrame, file_uploads: DataFrame) -> DataFrame:
    """Current attendance lines of all providers, typed and tagged with the file's month."""
    return type_attendance(current_lines(attendance, file_uploads, "attendance"))


def type_authorizations(lines: DataFrame) -> DataFrame:
    """Type authorization lines.

    Approved days become decimal(9,2) with blank or unparseable as 0; money becomes
    decimal(12,4) with blank or unparseable (such as '$29.00') as null. ``bad_fields``
    lists, in column order, the number columns whose non-blank text failed to parse.
    """
    typed = {}
    for name, dtype in AUTHORIZATION_NUMBERS:
        value = parse_number(name, dtype)
        typed[name] = F.coalesce(value, F.lit(0).cast(dtype)) if dtype == DAYS else value
    bad = F.filter(
        F.array(*[F.when(bad_number(n, t), F.lit(n)) for n, t in AUTHORIZATION_NUMBERS]),
        lambda x: x.isNotNull(),
    )
    return lines.select(
        "provider_id",
        "billing_month",
        "upload_id",
        *AUTHORIZATION_TEXT,
        typed["full_days_approved"].alias("full_days_approved"),
        typed["part_days_approved"].alias("part_days_approved"),
        typed["family_copay"].alias("family_copay"),
        "eligibility",
        *[typed[n].alias(n) for n, _ in AUTHORIZATION_NUMBERS[3:]],
        F.col("line_billing_month"),
        bad.alias("bad_fields"),
        # Carried for key-collision checks; scan_authorizations leaves it out.
        "date_of_birth",
    )


AUTHORIZATION_SCAN_COLUMNS = (
    "provider_id",
    "billing_month",
    "upload_id",
    *AUTHORIZATION_TEXT,
    "full_days_approved",
    "part_days_approved",
    "family_copay",
    "eligibility",
    "full_day_rate",
    "full_day_quality_add_on",
    "part_day_rate",
    "part_day_quality_add_on",
    "copay_per_child",
    "line_billing_month",
    "bad_fields",
)


def scan_authorizations_full(authorizations: DataFrame, file_uploads: DataFrame) -> DataFrame:
    """Current authorization lines, typed, keeping ``date_of_birth`` for identity checks."""
    return type_authorizations(current_lines(authorizations, file_uploads, "authorizations"))


def scan_authorizations(authorizations: DataFrame, file_uploads: DataFrame) -> DataFrame:
    """Current authorization lines of all providers, typed, with blank approved days as 0."""
    return scan_authorizations_full(authorizations, file_uploads).select(*AUTHORIZATION_SCAN_COLUMNS)
