"""Lines without a case number: they are forecast, but belong to no family."""

from decimal import Decimal

from builders import auth_line, inputs, upload, visit_line

from carecast.operators.forecast import Forecast


def test_line_without_case_number_has_no_family(spark):
    def child(name, case):
        return auth_line(
            1, 1, first_name=name, last_name="West", case_number=case, school_age="No", full_days_approved=20,
            part_days_approved=0, family_copay="10", copay_per_child="10", full_day_rate="30", full_day_quality_add_on="5",
            part_day_rate="0", part_day_quality_add_on="0",
        )

    uploads = [upload(1, 1, "authorizations", "2025-04"), upload(2, 1, "attendance", "2025-04")]
    # Three children without a case number are three strangers; two with one are a family.
    children = [("Uma", None), ("Vic", None), ("Wes", None), ("Xia", "F"), ("Yul", "F")]
    visits = [visit_line(2, 1, name, "West", day, 480) for name in ("Uma", "Xia") for day in range(1, 20)]
    f = Forecast(inputs(spark, uploads, [child(*c) for c in children], visits))
    rows = {r.name.split()[0]: r for r in f.child_forecast.collect()}

    def shown(name):
        r = rows[name]
        return r.attendance_category, r.attendance_rate, *[int(x) for x in (r.min_revenue, r.potential_revenue, r.max_revenue)]

    # No family revenue covers the co-pay, so only the add-on is paid: 5 for each payable day.
    assert shown("Uma") == ("On track", None, 95, 100, 100)
    assert shown("Vic") == shown("Wes") == ("On track", None, 0, 100, 100)
    assert shown("Xia") == ("On track" if 19 / 40 < 0.495 else "Sure bet", 19 / 40, 19 * 35 - 10, 690, 690)
    family = f.scenario_revenue.where("name = 'Uma West'").first()
    assert family.min_family_base_revenue == Decimal(0) and family.n_children is None
    assert [r.case_number for r in f.family_days.collect()] == ["F"]
