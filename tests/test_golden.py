"""End to end on one provider's April: four invented children, one of each risk category."""

from decimal import Decimal

import pytest
from builders import auth_line, inputs, upload, visit_line

from carecast.operators.forecast import Forecast
from carecast.operators.summaries import revenue_breakdown, revenue_totals, risk_summary

P = 1
# Visits as (day, minutes): 5 hours or more make a full day, less a part day.
VISITS = {
    "Ines": [(1, 480), (3, 480), (7, 510), (9, 480), (14, 450), (16, 480), (17, 240)],
    "Omar": [(2, 180), (4, 195), (8, 180), (11, 150), (15, 180)],
    "Rosa": [(1, 420), (2, 300), (10, 400), (20, 360), (18, 120)],
    "Theo": [(5, 600)],
}
# (first, school age, full approved, part approved, full rate, full add-on, part rate, part add-on)
CHILDREN = [
    ("Ines", "No", 8, 4, "41.50", "6.25", "22", "3"),
    ("Omar", "Yes", 0, 12, "36", "5", "18.25", "2.5"),
    ("Rosa", "No", 16, 4, "45", "7", "24", "4"),
    ("Theo", "No", 22, 6, "38", "5.5", "20", "3"),
]


@pytest.fixture(scope="module")
def forecast(spark):
    uploads = [upload(1, P, "authorizations", "2025-04"), upload(2, P, "attendance", "2025-04")]
    auths = [
        auth_line(
            1, P, first_name=f" {n}", last_name="North\t", school_age=sa, case_number=f"case-{n}",
            full_days_approved=fa, part_days_approved=pa, family_copay="40", copay_per_child="40",
            full_day_rate=fr, full_day_quality_add_on=fq, part_day_rate=pr, part_day_quality_add_on=pq,
        )
        for n, sa, fa, pa, fr, fq, pr, pq in CHILDREN
    ]
    visits = [visit_line(2, P, n, "North", d, m) for n, vs in VISITS.items() for d, m in vs]
    # Typed hours and no check-out date: a part day that does not move the as-of date.
    visits.append(visit_line(2, P, "Theo", "North", check_in_date="04/25/2025", hours_in_care="2", mins_in_care="30"))
    return Forecast(inputs(spark, uploads, auths, visits))


def test_period_context(forecast):
    row = forecast.period_context.collect()[0]
    assert str(row.latest_date) == "2025-04-20"
    assert row.as_of_label == "Apr 20 2025"
    assert (row.days_in_month, row.days_left, row.days_req_for_warnings) == (30, 10, 15)
    assert row.is_data_insufficient is False


def test_child_forecast(forecast):
    rows = {r.name: r for r in forecast.child_forecast.collect()}
    expected = {
        # 7 of 12 days: paid as approved, 8 * 47.75 + 4 * 25 - 40.
        "Ines North": ("Sure bet", 7 / 12, "442", "442", "442", "0"),
        # 5 of 12 days with 10 left: 5 * 20.75 - 40 now, 12 * 20.75 - 40 if kept up.
        "Omar North": ("On track", 5 / 12, "63.75", "209", "209", "141.75"),
        # 5 of 20 days is behind the pace of day 20 of 30, but 10 more can be reached.
        "Rosa North": ("At risk", 5 / 20, "196", "904", "904", "0"),
        # 2 of 28 days: 12 more are needed and 10 are left.
        "Theo North": ("Not met", 2 / 28, "26.5", "461.5", "1055", "0"),
    }
    assert set(rows) == set(expected)
    for name, (cat, rate, mn, pot, mx, el) in expected.items():
        r = rows[name]
        assert r.attendance_category == cat
        assert r.attendance_rate == pytest.approx(rate)
        assert (r.min_revenue, r.potential_revenue, r.max_revenue, r.e_learning_revenue_potential) == tuple(
            Decimal(v) for v in (mn, pot, mx, el)
        )
        assert r.biz_name == "Example Care"


def test_summaries(forecast):
    risk = {r.attendance_category: (r["count"], r.percentage) for r in risk_summary(forecast.child_forecast, forecast.period_context).collect()}
    assert risk == {c: (1, 0.25) for c in ("Sure bet", "On track", "At risk", "Not met")}
    totals = revenue_totals(forecast.child_forecast).collect()[0]
    assert totals.min_revenue_total == Decimal("728.25")
    assert totals.potential_revenue_total == Decimal("2016.5")
    assert totals.max_revenue_total == Decimal("2610")
    assert totals.e_learning_revenue_total == Decimal("141.75")
    segs = sorted(revenue_breakdown(revenue_totals(forecast.child_forecast)).collect(), key=lambda r: r.segment_order)
    assert [s.value for s in segs] == [Decimal(v) for v in ("728.25", "1288.25", "593.5", "141.75")]
    assert [s.label for s in segs] == ["$728", "$2016", "$2610", "$142"]
