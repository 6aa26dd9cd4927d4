"""Each visit line's clock times and length are parsed once, not again in a filter below."""

import re

import pytest
from builders import inputs, upload, visit_line

from carecast.operators.estimates import approx_visit_length_quantiles
from carecast.operators.forecast import Forecast
from carecast.operators.occupancy import stays_by_day
from carecast.operators.quality import overlapping_visits

JOBS = {
    "overlapping_visits": lambda f: overlapping_visits(f.clean_attendance),
    "stays_by_day": lambda f: stays_by_day(f.clean_attendance),
    "approx_visit_length_quantiles": lambda f: approx_visit_length_quantiles(f.visit_billing_units),
}


def forecast(spark):
    uploads = [upload(1, 7, "attendance", "2025-04")]
    return Forecast(inputs(spark, uploads, [], [visit_line(1, 7, "Al", "Q", day, 360) for day in (1, 2)]))


@pytest.mark.parametrize("job", JOBS)
def test_filters_do_not_parse_clock_times(spark, job):
    plan = JOBS[job](forecast(spark))._jdf.queryExecution().optimizedPlan().toString()
    # A step's text can hold line breaks, so steps are told apart by their markers.
    steps = re.split(r"\n[ :]*[+:]- ", plan)
    assert not [step for step in steps if step.startswith("Filter ") and "check_out_time" in step]


def test_stored_authorization_lines_leave_out_unread_columns(spark):
    columns = forecast(spark).authorizations_with_attendance.columns
    assert not {"bad_fields", "line_billing_month", "first_name", "last_name"} & set(columns)
