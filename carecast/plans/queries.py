"""Named queries over a folder of landed tables: each takes (spark, tables_dir).

These are the entry points a scheduler or notebook calls. Each reads the tables it
needs with declared schemas and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.config import SCOPE
from carecast.operators.cleaning import clean_authorizations
from carecast.operators.forecast import Forecast, expired_rows, long_by_scenario
from carecast.operators.risk import FAMILY_KEY
from carecast.sources.scans import scan_authorizations
from carecast.sources.tables import Inputs, read_table


def forecast_for(spark: SparkSession, tables_dir: str, with_registry: bool = False) -> Forecast:
    return Forecast(Inputs.load(spark, tables_dir, with_registry=with_registry))


def current_uploads_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_for(spark, tables_dir).current_uploads.select(
        "provider_id", "kind", "billing_month", "file_name", "upload_id", "uploaded_at", "replaced"
    )


def scan_attendance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_for(spark, tables_dir).scan_attendance


def scan_authorizations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_for(spark, tables_dir).scan_authorizations


def clean_attendance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_for(spark, tables_dir).clean_attendance


def clean_authorizations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.cleaning import CLEAN_AUTHORIZATION_COLUMNS

    return forecast_for(spark, tables_dir).clean_authorizations.select(*CLEAN_AUTHORIZATION_COLUMNS)


def visit_billing_units_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_for(spark, tables_dir).visit_billing_units


def attended_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_for(spark, tables_dir).attended_days


def period_context_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_for(spark, tables_dir).period_context


def authorizations_with_attendance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_for(spark, tables_dir).authorizations_with_attendance.select(
        *SCOPE,
        "upload_id",
        "child_id",
        "name",
        "case_number",
        "eligibility",
        "school_age",
        "full_days_approved",
        "part_days_approved",
        "full_days_attended",
        "part_days_attended",
    )


def capped_attendance_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_for(spark, tables_dir).capped_attendance.select(
        *SCOPE,
        "child_id",
        "name",
        "case_number",
        "school_age",
        "adj_full_days_approved",
        "adj_part_days_approved",
        "capped_full_attended",
        "capped_part_attended",
    )


def family_attendance_rate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        forecast_for(spark, tables_dir)
        .family_days.where("case_number IS NOT NULL")
        .select(
            *FAMILY_KEY,
            "n_children",
            "family_full_days_approved",
            "family_part_days_approved",
            "family_full_days_attended",
            "family_part_days_attended",
            "family_total_days_approved",
            "family_total_days_attended",
            "attendance_rate",
        )
    )


def attendance_risk_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_for(spark, tables_dir).attendance_risk.select(
        *SCOPE, "child_id", "name", "case_number", "attendance_category"
    )


def payable_days_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.revenue import with_payable_days

    f = forecast_for(spark, tables_dir)
    wide = with_payable_days(f.attendance_risk, f.policy)
    return long_by_scenario(
        wide,
        [*SCOPE, "child_id", "name", "case_number"],
        {"payable_full_days": "full_days", "payable_part_days": "part_days"},
    )


def scenario_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_by_scenario(
        forecast_for(spark, tables_dir).scenario_revenue,
        [*SCOPE, "child_id", "name", "case_number"],
        {
            "base_revenue": "base_revenue",
            "quality_add_on": "quality_add_on",
            "family_base_revenue": "family_base_revenue",
            "net_revenue": "revenue",
        },
    )


def child_forecast_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_for(spark, tables_dir).child_forecast


def expired_cases_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads uploads and authorizations only; there need be no attendance table."""
    uploads, lines = (read_table(spark, tables_dir, t) for t in ("file_uploads", "authorizations"))
    return expired_rows(clean_authorizations(scan_authorizations(lines, uploads)))


# Checks on the forecast's inputs -------------------------------------------------------


def dropped_children_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.risk import neither_eligible_nor_ineligible

    return neither_eligible_nor_ineligible(forecast_for(spark, tables_dir).clean_authorizations).select(
        *SCOPE, "upload_id", "name", "case_number", "eligibility"
    )


def unmatched_visits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.attendance import visit_rollup
    from carecast.operators.quality import unmatched_visits

    f = forecast_for(spark, tables_dir)
    visits = visit_rollup(f.inputs.attendance, f.inputs.file_uploads, f.policy, named=True)
    return unmatched_visits(visits, f.clean_authorizations)


def authorized_without_visits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.quality import authorized_without_visits

    f = forecast_for(spark, tables_dir)
    return authorized_without_visits(f.clean_authorizations, f.attended_days)


def duplicate_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.quality import duplicate_lines

    return duplicate_lines(Inputs.load(spark, tables_dir))


def child_key_collisions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.cleaning import clean_authorizations
    from carecast.operators.quality import child_key_collisions
    from carecast.sources.scans import scan_authorizations_full

    inputs = Inputs.load(spark, tables_dir)
    return child_key_collisions(
        clean_authorizations(scan_authorizations_full(inputs.authorizations, inputs.file_uploads))
    )


def negative_revenue_children_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = forecast_for(spark, tables_dir).child_forecast
    return rows.where((F.col("min_revenue") < 0) | (F.col("potential_revenue") < 0) | (F.col("max_revenue") < 0)).select(
        *SCOPE, "name", "case_number", "attendance_category", "min_revenue", "potential_revenue", "max_revenue"
    )


def negative_part_day_adjustments_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        forecast_for(spark, tables_dir)
        .capped_attendance.where(F.col("adj_part_days_approved") < 0)
        .select(
            *SCOPE,
            "child_id",
            "name",
            "case_number",
            "full_days_approved",
            "part_days_approved",
            "full_days_attended",
            "adj_full_days_approved",
            "adj_part_days_approved",
            "capped_part_attended",
        )
    )


def copay_exceeds_base_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = long_by_scenario(
        forecast_for(spark, tables_dir).scenario_revenue,
        [*SCOPE, "case_number", "name", "family_copay"],
        {"family_base_revenue": "family_base_revenue", "quality_add_on": "quality_add_on"},
    )
    return rows.where(F.col("family_copay") > F.col("family_base_revenue")).select(
        *SCOPE, "case_number", "name", "scenario", "family_copay", "family_base_revenue", "quality_add_on"
    )


def late_visit_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.quality import late_visit_lines

    return late_visit_lines(forecast_for(spark, tables_dir).clean_attendance)


def billing_month_mismatch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.quality import billing_month_mismatch

    inputs = Inputs.load(spark, tables_dir)
    return billing_month_mismatch(inputs.authorizations, inputs.file_uploads)


def copay_conflicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.quality import copay_conflicts

    inputs = Inputs.load(spark, tables_dir)
    return copay_conflicts(inputs.authorizations, inputs.file_uploads)


def duration_violations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.quality import duration_violations

    return duration_violations(forecast_for(spark, tables_dir).scan_attendance)


def input_violations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.quality import input_violations

    return input_violations(Inputs.load(spark, tables_dir))


def provider_registry_mismatch_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.quality import provider_registry_mismatch

    f = forecast_for(spark, tables_dir, with_registry=True)
    return provider_registry_mismatch(f.clean_authorizations, f.inputs.registry())


def unregistered_senders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.quality import unregistered_senders

    return unregistered_senders(Inputs.load(spark, tables_dir, with_registry=True))


def uploads_after_closure_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.quality import uploads_after_closure

    inputs = Inputs.load(spark, tables_dir, with_registry=True)
    return uploads_after_closure(inputs.file_uploads, inputs.registry())


def missing_monthly_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.quality import missing_monthly_files

    return missing_monthly_files(Inputs.load(spark, tables_dir).file_uploads)


def overlapping_visits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.quality import overlapping_visits

    return overlapping_visits(forecast_for(spark, tables_dir).clean_attendance)


def peak_occupancy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.occupancy import peak_occupancy

    f = forecast_for(spark, tables_dir, with_registry=True)
    return peak_occupancy(f.clean_attendance, f.inputs.registry())


def resend_changes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.cleaning import clean_authorizations
    from carecast.operators.quality import resend_changes, resent_uploads
    from carecast.sources.scans import type_authorizations

    inputs = Inputs.load(spark, tables_dir)
    # Files that were sent once have nothing to compare, so their lines are left out before any is typed.
    resent = inputs.file_uploads.join(resent_uploads(inputs.file_uploads), "upload_id", "left_semi")
    months = resent.select("upload_id", "billing_month")
    lines = inputs.authorizations.withColumnRenamed("billing_month", "line_billing_month").join(months, "upload_id")
    return resend_changes(clean_authorizations(type_authorizations(lines)), inputs.file_uploads)


# Summaries and reports ---------------------------------------------------------------


def risk_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.summaries import risk_summary

    f = forecast_for(spark, tables_dir)
    return risk_summary(f.child_forecast, f.period_context)


def revenue_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.summaries import revenue_totals

    return revenue_totals(forecast_for(spark, tables_dir).child_forecast)


def revenue_breakdown_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.summaries import revenue_breakdown, revenue_totals

    return revenue_breakdown(revenue_totals(forecast_for(spark, tables_dir).child_forecast))


def child_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.summaries import child_report

    return child_report(forecast_for(spark, tables_dir).child_forecast)


def report_sorted_by_query(spark: SparkSession, tables_dir: str, **order) -> DataFrame:
    """``order`` picks the column and direction, as in ``report_sorted_by``."""
    from carecast.operators.summaries import report_sorted_by

    return report_sorted_by(forecast_for(spark, tables_dir).child_forecast, **order)


def e_learning_candidates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.config import DAYS
    from carecast.operators.revenue import e_learning_upside

    rows = forecast_for(spark, tables_dir).capped_attendance
    unused = (F.col("adj_part_days_approved") - F.col("capped_part_attended")).cast(DAYS)
    return (
        rows.where((F.col("school_age") == "Yes") & (unused > 0))
        .select(*SCOPE, "child_id", "name", "case_number", unused.alias("unused_part_days"), e_learning_upside().alias("upside"))
    )


def family_rate_histogram_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.summaries import family_rate_histogram

    return family_rate_histogram(family_attendance_rate_query(spark, tables_dir))


def provider_month_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.summaries import provider_month_summary

    f = forecast_for(spark, tables_dir, with_registry=True)
    return provider_month_summary(f.child_forecast, f.period_context, f.inputs.registry())


def monthly_revenue_trend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.summaries import monthly_revenue_trend

    return monthly_revenue_trend(revenue_totals_query(spark, tables_dir))


def consecutive_months_below_threshold_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.summaries import consecutive_months_below_threshold

    return consecutive_months_below_threshold(family_attendance_rate_query(spark, tables_dir))


def county_rating_rollup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.summaries import county_rating_rollup

    f = forecast_for(spark, tables_dir, with_registry=True)
    return county_rating_rollup(f.child_forecast, f.inputs.registry())


def top_revenue_at_stake_query(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    from carecast.operators.summaries import top_revenue_at_stake

    return top_revenue_at_stake(revenue_totals_query(spark, tables_dir), k)


def risk_distribution_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.summaries import risk_distribution_by_month

    return risk_distribution_by_month(forecast_for(spark, tables_dir).child_forecast)


def family_revenue_rollup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.summaries import family_revenue_rollup

    return family_revenue_rollup(forecast_for(spark, tables_dir).child_forecast)


# Estimates and what-if runs ----------------------------------------------------------


def approx_distinct_children_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.estimates import approx_distinct_children

    return approx_distinct_children(forecast_for(spark, tables_dir).clean_attendance)


def approx_visit_length_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.estimates import approx_visit_length_quantiles

    return approx_visit_length_quantiles(forecast_for(spark, tables_dir).visit_billing_units)


def sampled_visit_audit_query(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 7) -> DataFrame:
    from carecast.operators.estimates import sampled_visit_audit

    return sampled_visit_audit(forecast_for(spark, tables_dir).visit_billing_units, k, seed)


def threshold_sensitivity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.whatif import threshold_sensitivity

    return threshold_sensitivity(forecast_for(spark, tables_dir))


def risk_backtest_by_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.whatif import risk_backtest_by_day

    return risk_backtest_by_day(forecast_for(spark, tables_dir))


def warning_outcomes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.whatif import warning_outcomes

    return warning_outcomes(forecast_for(spark, tables_dir))


def family_outreach_list_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.families import family_outreach_list

    return family_outreach_list(forecast_for(spark, tables_dir))


def authorization_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads uploads and authorizations only; there need be no attendance table."""
    from carecast.operators.families import authorization_history

    uploads, lines = (read_table(spark, tables_dir, t) for t in ("file_uploads", "authorizations"))
    return authorization_history(clean_authorizations(scan_authorizations(lines, uploads)))


def forecast_as_of_diff_query(
    spark: SparkSession, tables_dir: str, t1: str = "2025-07-01 00:00:00+00:00", t2: str = "2100-01-01 00:00:00+00:00"
) -> DataFrame:
    from carecast.operators.whatif import forecast_as_of_diff

    return forecast_as_of_diff(Inputs.load(spark, tables_dir), t1, t2)


# Learned forecasts -------------------------------------------------------------------


def threshold_miss_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.models import threshold_miss_model

    return threshold_miss_model(forecast_for(spark, tables_dir))


def month_end_attendance_forecast_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from carecast.operators.models import month_end_attendance_forecast

    return month_end_attendance_forecast(forecast_for(spark, tables_dir))
