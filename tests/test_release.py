"""The release gate over three runs: sound input, a faulty re-send, a corrected one."""

import os
from collections import Counter

from builders import auth_line, inputs, upload, visit_line

from carecast.operators.forecast import Forecast
from carecast.plans.release import release_forecast, released_forecast


def _files(first_id, provider, names, copay="10"):
    uploads = [upload(first_id, provider, "authorizations", "2025-04"), upload(first_id + 1, provider, "attendance", "2025-04")]
    auths = [
        auth_line(first_id, provider, first_name=n, last_name="Ray", case_number="c1", full_days_approved=20, family_copay=copay,
                  copay_per_child="5", full_day_rate="30", full_day_quality_add_on="5", part_day_rate="0", part_day_quality_add_on="0")
        for n in names
    ]
    return uploads, auths, [visit_line(first_id + 1, provider, n, "Ray", day, 480) for n in names for day in (3, 20)]


def test_faults_withdraw_a_scope_and_a_correction_restores_it(spark, scratch_dir):
    out, tables = os.path.join(scratch_dir, "gate"), [[], [], []]

    def arrive(*files):
        for kept, new in zip(tables, files):
            kept += new
        now = inputs(spark, *tables)
        rows = release_forecast(spark, now, out).collect()
        stored = Counter(map(tuple, released_forecast(spark, out).collect()))
        sound = {r.provider_id for r in rows if r.released}
        forecast = Counter(tuple(r) for r in Forecast(now).child_forecast.collect() if r.provider_id in sound)
        assert stored == forecast
        return {r.provider_id: (r.released, r.reasons, r.forecast_rows) for r in rows}

    passed = (True, [], 2)
    # Repeated lines stay repeated in the published table.
    uploads, auths, visits = _files(1, 1, ["Ann", "Ann"])
    other = _files(11, 2, ["Bea", "Cal"])
    assert arrive(uploads + other[0], auths + other[1], visits + other[2]) == {1: passed, 2: passed}
    assert arrive([], [], []) == {1: passed, 2: passed}

    # Made-up faults: a family with two co-pays, a visit without a length, a number in words.
    uploads, auths, visits = _files(21, 1, ["Ann"])
    auths += _files(21, 1, ["Dov"], copay="11")[1] + _files(21, 1, ["Eve"], copay="ten")[1]
    visits.append(visit_line(22, 1, "Ann", "Ray", check_in_date="04/04/2025"))
    held = (False, ["copay_conflicts", "duration_violations", "input_violations"], 0)
    assert arrive(uploads, auths, visits) == {1: held, 2: passed}

    assert arrive(*_files(31, 1, ["Ann", "Dov", "Eve"])) == {1: (True, [], 3), 2: passed}
