"""Reports and checks worked out by hand on a few rows."""

import datetime as dt
from decimal import Decimal

from builders import inputs, upload, visit_line

from carecast.operators.forecast import Forecast
from carecast.operators.quality import late_visit_lines, uploads_after_closure
from carecast.operators.summaries import consecutive_months_below_threshold, monthly_revenue_trend, top_revenue_at_stake
from carecast.schemas import CARE_PROVIDERS

TOTALS = "provider_id bigint, billing_month string, min_revenue_total decimal(18,6), max_revenue_total decimal(18,6)"


def totals(spark, *rows):
    return spark.createDataFrame([(p, m, Decimal(a), Decimal(b)) for p, m, a, b in rows], TOTALS)


def test_runs_of_months_below_the_threshold(spark):
    rates = {
        (1, "7"): {"2024-11": 0.4, "2024-12": 0.2, "2025-01": 0.494, "2025-02": 0.495, "2025-03": 0.1},
        (1, "8"): {"2025-01": 0.1, "2025-03": 0.1, "2025-04": 0.1},  # no row for February
        (2, "7"): {"2025-01": 0.1, "2025-02": None, "2025-03": 0.1},  # no rate in February
    }
    rows = [(p, c, m, rate) for (p, c), months in rates.items() for m, rate in months.items()]
    families = spark.createDataFrame(rows, "provider_id bigint, case_number string, billing_month string, attendance_rate double")
    found = consecutive_months_below_threshold(families).select("provider_id", "case_number", "first_month", "last_month", "months")
    assert {tuple(r) for r in found.collect()} == {(1, "7", "2024-11", "2025-01", 3), (1, "8", "2025-03", "2025-04", 2)}


def test_trend_compares_with_the_month_reported_before(spark):
    rows = monthly_revenue_trend(totals(spark, (1, "2025-04", 70, 90), (1, "2025-01", 100, 100), (2, "2025-04", 5, 5))).collect()
    assert {(r.provider_id, r.billing_month, r.prev_billing_month, r.min_change, r.max_change, r.months_reported) for r in rows} == {
        (1, "2025-01", None, None, None, 1), (1, "2025-04", "2025-01", -30, -10, 2), (2, "2025-04", None, None, None, 1),
    }


def test_most_revenue_at_stake_with_a_tie(spark):
    months = totals(spark, (3, "2025-04", 0, 20), (1, "2025-04", 10, 30), (2, "2025-04", 0, 50), (4, "2025-04", 9, 10), (4, "2025-05", 9, 10))
    assert sorted(tuple(r) for r in top_revenue_at_stake(months, k=2).collect()) == [
        ("2025-04", 1, 2, 50), ("2025-04", 2, 1, 20), ("2025-05", 1, 4, 1),
    ]


def test_visits_outside_their_files_month(spark):
    dates = ("03/31/2025", "04/01/2025", "05/01/2025", "5/2/2025", None, "no date")
    visits = [visit_line(1, 1, "Ada", "Low", check_in_date=d, check_in_time="8:00 AM") for d in dates]
    forecast = Forecast(inputs(spark, [upload(1, 1, "attendance", "2025-04")], [], visits))
    assert {(r.direction, r.visit_month, r.n) for r in late_visit_lines(forecast.clean_attendance).collect()} == {
        ("earlier", "2025-03", 1), ("later", "2025-05", 2),
    }


def test_uploads_for_months_after_closure(spark):
    closed = {1: dt.date(2025, 3, 31), 2: dt.date(2025, 4, 1), 3: None}
    registry = spark.createDataFrame([(p, "Example Care", "A", "1", None, 10, dt.date(2020, 1, 1), d) for p, d in closed.items()], CARE_PROVIDERS)
    uploads = inputs(spark, [upload(p, p, "attendance", "2025-04") for p in (1, 2, 3, 4)], [], []).file_uploads
    assert [r.upload_id for r in uploads_after_closure(uploads, registry).collect()] == [1]
