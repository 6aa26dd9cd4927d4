"""Learned forecasts: what they may see, their limits, and errors worked out by hand."""

import datetime as dt
import random

import pytest
from builders import auth_line, inputs, upload, visit_line

from carecast.operators.forecast import Forecast
from carecast.operators.models import accuracy, held_out_predictions, month_end_attendance_forecast, threshold_miss_model

MONTHS = {"2025-01": 31, "2025-02": 28, "2025-03": 31, "2025-04": 30}  # April is open, March held out


def _forecast(spark, late_days_of_march=True, april_until=8):
    """Invented families that each come on a fixed share of all working days."""
    uploads, auths, visits, rng = [], [], [], random.Random(5)
    for m, (month, length) in enumerate(MONTHS.items(), 1):
        uploads += [upload(m, 1, "authorizations", month), upload(10 + m, 1, "attendance", month)]
        for family in range(12):
            auths.append(auth_line(m, 1, first_name=f"K{'abcdefghijkl'[family]}", last_name="Z", case_number=f"c{family}", full_days_approved=20))
            for day in range(1, length + 1):
                date = dt.date(2025, m, day)
                comes = date.weekday() < 5 and rng.random() < (family + 1) / 12
                hidden = (month == "2025-03" and day > 16 and not late_days_of_march) or (month == "2025-04" and day > april_until)
                if comes and not hidden:
                    text = date.strftime("%m/%d/%Y")
                    visits.append(visit_line(10 + m, 1, f"K{'abcdefghijkl'[family]}", "Z", check_in_date=text, check_out_date=text, hours_in_care="8", mins_in_care="0"))
    return Forecast(inputs(spark, uploads, auths, visits))


def test_errors_follow_from_the_written_predictions(spark):
    rows = held_out_predictions(_forecast(spark)).collect()
    assert {r.billing_month for r in rows} == {"2025-03"} and len(rows) == 24
    for r in accuracy(held_out_predictions(_forecast(spark))).collect():
        own = [x for x in rows if x.model == r.model]
        naive = sum(abs(x.naive_prediction - x.outcome) for x in own) / 12
        model = sum(abs(x.prediction - x.outcome) for x in own) / 12
        assert (r.families, r.held_out_month) == (12, "2025-03")
        assert (r.naive_error, r.model_error) == (pytest.approx(naive), pytest.approx(model))
        assert r.lift == (pytest.approx(1 - model / naive) if naive else None)


def test_predictions_do_not_see_past_the_middle_of_the_month(spark):
    def seen(forecast):
        return {(r.model, r.case_number): (r.naive_prediction, r.prediction) for r in held_out_predictions(forecast).collect()}

    assert seen(_forecast(spark)) == seen(_forecast(spark, late_days_of_march=False))


def test_open_month_is_judged_on_its_last_day_with_visits(spark):
    forecast = _forecast(spark)
    days = {r.case_number: r for r in month_end_attendance_forecast(forecast).where("split = 'current'").collect()}
    assert {r.as_of_day for r in days.values()} == {8} and {r.actual_attended for r in days.values()} == {None}
    assert all(r.so_far <= r.predicted_attended <= r.approved for r in days.values())
    misses = {r.case_number: r for r in threshold_miss_model(forecast).where("split = 'current'").collect()}
    # The family that always comes is on its way to 22 days; a week of visits is no sign of a miss.
    assert not misses["c11"].predicted_miss and misses["c0"].predicted_miss
    assert misses["c11"].missed is None


def test_without_earlier_months_the_pace_decides(spark):
    forecast = _forecast(spark)
    uploads = forecast.inputs.file_uploads.where("billing_month >= '2025-03'")
    rows = accuracy(held_out_predictions(Forecast(forecast.inputs.with_uploads(uploads)))).collect()
    assert {r.families for r in rows} == {12}
    only_open = Forecast(forecast.inputs.with_uploads(uploads.where("billing_month = '2025-04'")))
    assert accuracy(held_out_predictions(only_open)).collect() == []
