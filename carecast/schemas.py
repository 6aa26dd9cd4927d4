"""Declared schemas of the landed tables and the spreadsheet headers they come from.

Every spreadsheet cell lands as a string; typing happens in the scans, so a bad cell
becomes a reported fault instead of a failed read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


CARE_PROVIDERS = StructType(
    [
        StructField("provider_id", LongType()),
        StructField("biz_name", StringType()),
        StructField("county", StringType()),
        StructField("qris_rating", StringType()),
        StructField("license_number", StringType()),
        StructField("licensed_capacity", IntegerType()),
        StructField("opened_on", DateType()),
        StructField("closed_on", DateType()),
    ]
)

FILE_UPLOADS = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("provider_id", LongType()),
        StructField("kind", StringType()),
        StructField("billing_month", StringType()),
        StructField("file_name", StringType()),
        StructField("uploaded_at", TimestampType()),
        StructField("banner", StringType()),
        StructField("header", ArrayType(StringType())),
    ]
)

# Attendance spreadsheet: header text and the column it lands in, in expected order.
ATTENDANCE_HEADERS = (
    ("First name", "first_name"),
    ("Last name", "last_name"),
    ("Check in time", "check_in_time"),
    ("Check in date", "check_in_date"),
    ("Check out time", "check_out_time"),
    ("Check out date", "check_out_date"),
    ("Hours in care", "hours_in_care"),
    ("Minutes in care", "mins_in_care"),
)

# Authorization spreadsheet: the 14 headers the forecast reads, in expected order.
AUTHORIZATION_HEADERS = (
    ("Business Name", "biz_name"),
    ("First name", "first_name"),
    ("Last name", "last_name"),
    ("School age", "school_age"),
    ("Case number", "case_number"),
    ("Full days approved", "full_days_approved"),
    ("Part days (or school days) approved", "part_days_approved"),
    ("Co-pay (monthly)", "family_copay"),
    ("Eligibility", "eligibility"),
    ("Full day rate", "full_day_rate"),
    ("Full day rate quality add-on", "full_day_quality_add_on"),
    ("Part day rate", "part_day_rate"),
    ("Part day rate quality add-on", "part_day_quality_add_on"),
    ("Co-pay per child", "copay_per_child"),
)

# Authorization headers that are known but not read by the forecast.
AUTHORIZATION_UNREAD_HEADERS = (
    ("Business County", "biz_county"),
    ("Business QRIS rating", "qris_rating"),
    ("Date of birth", "date_of_birth"),
    ("Effective on", "effective_on"),
    ("Expires on", "expires_on"),
    ("Billing month", "billing_month"),
    ("Age (Months)", "age_band"),
)

ATTENDANCE_LINES = StructType(
    [StructField("upload_id", LongType()), StructField("provider_id", LongType())]
    + _strings(*(c for _, c in ATTENDANCE_HEADERS))
)

AUTHORIZATION_LINES = StructType(
    [StructField("upload_id", LongType()), StructField("provider_id", LongType())]
    + _strings(
        "biz_name",
        "biz_county",
        "qris_rating",
        "first_name",
        "last_name",
        "date_of_birth",
        "school_age",
        "case_number",
        "full_days_approved",
        "part_days_approved",
        "effective_on",
        "expires_on",
        "family_copay",
        "billing_month",
        "eligibility",
        "age_band",
        "full_day_rate",
        "full_day_quality_add_on",
        "part_day_rate",
        "part_day_quality_add_on",
        "copay_per_child",
    )
)

TABLE_SCHEMAS = {
    "care_providers": CARE_PROVIDERS,
    "file_uploads": FILE_UPLOADS,
    "attendance": ATTENDANCE_LINES,
    "authorizations": AUTHORIZATION_LINES,
}

# Money columns of an authorization line, in column order.
MONEY_COLUMNS = (
    "family_copay",
    "full_day_rate",
    "full_day_quality_add_on",
    "part_day_rate",
    "part_day_quality_add_on",
    "copay_per_child",
)

# Labels of the child report, in report order, for the nine forecast columns.
REPORT_LABELS = (
    ("name", "Child name"),
    ("case_number", "Case number"),
    ("biz_name", "Business"),
    ("attendance_category", "Attendance risk"),
    ("attendance_rate", "Attendance rate"),
    ("min_revenue", "Guaranteed revenue"),
    ("potential_revenue", "Potential revenue"),
    ("max_revenue", "Max. approved revenue"),
    ("e_learning_revenue_potential", "Potential e-learning revenue"),
)
