"""Input checks, estimates and what-if laws against brute-force versions on small rows."""

import datetime as dt
import itertools
import math
from collections import Counter

import pytest
from builders import auth_line, inputs, upload, visit_line
from pyspark.sql import functions as F

from carecast.operators import quality
from carecast.operators.estimates import approx_distinct_children, approx_visit_length_quantiles, sampled_visit_audit
from carecast.operators.forecast import Forecast
from carecast.operators.whatif import changed_scopes, forecast_as_of_diff, threshold_sensitivity
from carecast.plans import queries as q
from carecast.sources.tables import Inputs


def _visit(uid, first, day, start, end):
    """A visit with explicit clock times on April ``day`` 2025."""
    date = f"04/{day:02d}/2025"
    return visit_line(uid, 1, first, "North", check_in_time=start, check_in_date=date, check_out_time=end, check_out_date=date)


def test_overlapping_visits_match_all_pairs(spark):
    visits = [
        _visit(2, "Ada", 1, "8:00 AM", "12:00 PM"),
        _visit(2, "Ada", 1, "8:00 AM", "12:00 PM"),  # exact repeat overlaps its copy
        _visit(2, "Ada", 1, "12:00 PM", "3:00 PM"),  # touches, does not overlap
        _visit(2, "Ada", 1, "9:00 AM", "9:00 AM"),  # zero length inside the first two
        _visit(2, "Ada", 1, "9:00 AM", "9:00 AM"),  # its zero-length copy: no overlap between them
        _visit(2, "Ada", 2, "8:00 AM", "5:00 PM"),
        _visit(2, "Ada", 2, "1:00 PM", "2:00 PM"),  # nested
        _visit(2, "Bo", 3, "8:00 AM", "9:00 AM"),
        _visit(2, "Bo", 3, "10:00 AM", "11:00 AM"),
        _visit(2, "Cy", 4, "9:00 AM", "8:00 AM"),  # ends before it starts: left out
        _visit(2, "Cy", 4, "8:30 AM", "8:45 AM"),
    ]
    inp = inputs(spark, [upload(2, 1, "attendance", "2025-04")], [], visits)
    clean = Forecast(inp).clean_attendance
    got = {r.child_id: (r.pairs, r.lines_involved) for r in quality.overlapping_visits(clean).collect()}
    lines = [r for r in clean.collect() if r.check_in and r.check_out and r.check_out >= r.check_in]
    expected = {}
    by_child = {}
    for i, r in enumerate(lines):
        by_child.setdefault(r.child_id, []).append((i, r.check_in, r.check_out))
    for child, ls in by_child.items():
        pairs = [(a, b) for a, b in itertools.combinations(ls, 2) if a[1] < b[2] and b[1] < a[2]]
        if pairs:
            expected[child] = (len(pairs), len({x[0] for p in pairs for x in p}))
    assert got == expected
    assert got["AdaNorth"] == (6, 6)


def test_duplicate_lines_match_counting(spark, odd_dir):
    inp = Inputs.load(spark, odd_dir)
    got = {(r.source, r.upload_id): (r.lines, r.distinct_lines) for r in quality.duplicate_lines(inp).collect()}
    expected = {}
    for source, df in (("authorizations", inp.authorizations), ("attendance", inp.attendance)):
        per = {}
        for r in df.collect():
            per.setdefault(r.upload_id, Counter())[tuple(r)] += 1
        for uid, c in per.items():
            n, d = sum(c.values()), len(c)
            if n > d:
                expected[(source, uid)] = (n, d)
    assert got == expected and got


def test_billing_month_cells(spark):
    cells = ["04/2025", "4/2025", " 04/2025\t", "05/2025", "13/2025", "April 2025", None]
    auths = [auth_line(1, 1, first_name="A", last_name="B", billing_month=c) for c in cells]
    inp = inputs(spark, [upload(1, 1, "authorizations", "2025-04")], auths, [])
    got = {r.line_month: r.n for r in quality.billing_month_mismatch(inp.authorizations, inp.file_uploads).collect()}
    assert got == {"2025-05": 1, None: 3}


def test_copay_conflicts_strict_message(spark):
    # Made-up families: (provider, case number as typed, co-pays, whether they conflict).
    families = [
        (1, "maple-3", ["12.50", "12.5", " 12.50 "], False),  # one amount, typed three ways
        (1, "birch-8", ["0", "31.25", None], True),
        (2, "birch-8", ["0", "0"], False),  # another provider's family of that number
        (2, "cedar-1", ["18", "19", "18"], True),
        (2, "cedar-1 ", ["20"], False),  # case numbers are compared as typed
        (2, None, ["1", "2"], False),
    ]
    auths = [
        auth_line(p, p, first_name="Kim", last_name="Oak", case_number=case, family_copay=copay)
        for p, case, copays, _ in families
        for copay in copays
    ]
    inp = inputs(spark, [upload(p, p, "authorizations", "2025-04") for p in (1, 2)], auths, [])
    conflicts = quality.copay_conflicts(inp.authorizations, inp.file_uploads)
    assert {(r.provider_id, r.case_number) for r in conflicts.collect()} == {(p, case) for p, case, _, bad in families if bad}
    with pytest.raises(quality.ValidationError, match="1 2025-04: birch-8; 2 2025-04: cedar-1$"):
        quality.raise_on_copay_conflicts(conflicts)


def test_sketch_counts_are_exact_when_small(spark, sf001):
    f = q.forecast_for(spark, sf001)
    est = {(r.provider_id, r.billing_month): r.children_estimate for r in approx_distinct_children(f.clean_attendance).collect()}
    exact = Counter((r.provider_id, r.billing_month) for r in f.attended_days.collect())
    assert est == {k: float(v) for k, v in exact.items()}


def test_quantiles_are_values_within_rank_error(spark, sf001):
    f = q.forecast_for(spark, sf001)
    got = {(r.provider_id, r.billing_month): r for r in approx_visit_length_quantiles(f.visit_billing_units).collect()}
    hs = {}
    for r in f.visit_billing_units.collect():
        if r.hours_in_care is not None and r.mins_in_care is not None:
            h = r.hours_in_care + r.mins_in_care / 60
            if h <= 24:
                hs.setdefault((r.provider_id, r.billing_month), []).append(h)
    assert set(got) == set(hs)
    for key, values in hs.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for qv, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[key], name)
            target = math.ceil(qv * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_sample_is_reproducible_and_whole(spark, sf001):
    units = q.forecast_for(spark, sf001).visit_billing_units
    a = sampled_visit_audit(units, k=5, seed=11)
    b = sampled_visit_audit(units.repartition(7), k=5, seed=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sizes = Counter((r.provider_id, r.billing_month) for r in units.collect())
    drawn = Counter((r.provider_id, r.billing_month) for r in a.collect())
    assert drawn == {k: min(5, n) for k, n in sizes.items()}
    assert a.exceptAll(units.select(*a.columns)).count() == 0


def test_threshold_sensitivity_matches_forecast_at_default(spark, sf001):
    f = q.forecast_for(spark, sf001)
    sens = {r.billing_month: (r.sure_bet, r.min_revenue_total) for r in threshold_sensitivity(f).where("threshold = 0.495").collect()}
    rows = f.child_forecast.groupBy("billing_month").agg(
        F.count_if(F.col("attendance_category") == "Sure bet").alias("s"), F.sum("min_revenue").alias("m")
    )
    expected = {r.billing_month: (r.s, r.m) for r in rows.collect()}
    assert sens.keys() == expected.keys()
    for k in sens:
        assert sens[k][0] == expected[k][0] and float(sens[k][1]) == pytest.approx(float(expected[k][1] or 0))


def test_as_of_diff_late_time_equals_forecast(spark, sf001):
    inp = Inputs.load(spark, sf001)
    diff = forecast_as_of_diff(inp, "2025-03-01 00:00:00", "2100-01-01 00:00:00")
    got = {(r.provider_id, r.billing_month, r.attendance_category): r.n_t2 for r in diff.collect() if r.n_t2}
    counts = Forecast(inp).child_forecast.groupBy("provider_id", "billing_month", "attendance_category").count()
    assert got == {(r.provider_id, r.billing_month, r.attendance_category): r["count"] for r in counts.collect()}


def test_as_of_diff_equals_two_whole_forecasts(spark, sf001):
    inp = Inputs.load(spark, sf001)
    times = [r.uploaded_at for r in inp.file_uploads.select("uploaded_at").distinct().orderBy("uploaded_at").collect()]
    t1, t2 = times[len(times) // 2], times[3 * len(times) // 4]
    expected = {}
    for i, t in enumerate((t1, t2)):
        rows = Forecast(inp.with_uploads(inp.file_uploads.where(F.col("uploaded_at") <= F.lit(t)))).child_forecast
        for r in rows.groupBy("provider_id", "billing_month", "attendance_category").count().collect():
            expected.setdefault(tuple(r)[:3], [0, 0])[i] = r["count"]
    assert {tuple(r)[:3]: [r.n_t1, r.n_t2] for r in forecast_as_of_diff(inp, t1, t2).collect()} == expected
    scopes = {k[:2] for k in expected}
    changed = {tuple(r) for r in changed_scopes(inp.file_uploads, t1, t2).collect()}
    assert {k[:2] for k, (a, b) in expected.items() if a != b} <= changed and scopes - changed


def test_changes_of_a_resent_file(spark, scratch_dir):
    """Two sends of provider 1's file are compared; provider 2 sent its file once."""
    uploads = [upload(1, 1, "authorizations", "2025-04"), upload(2, 1, "authorizations", "2025-04"), upload(3, 2, "authorizations", "2025-04")]
    lines = [
        auth_line(1, 1, first_name="Ada", last_name="Low", case_number="7", full_days_approved=10, family_copay=5),
        auth_line(1, 1, first_name="Bo", last_name="Low", case_number="7", full_days_approved=10),
        auth_line(1, 1, first_name="Di", last_name="Low", case_number="7", full_days_approved=10),
        auth_line(2, 1, first_name="Ada", last_name="Low", case_number="7", full_days_approved=12, family_copay=6),
        auth_line(2, 1, first_name="Cy", last_name="Low", case_number=None, full_days_approved=10),
        auth_line(2, 1, first_name=" Di ", last_name="Low", case_number="7", full_days_approved="10.0"),
        auth_line(3, 2, first_name="Ed", last_name="Low", case_number="8"),
    ]
    tables = inputs(spark, uploads, lines, [])
    for name in ("file_uploads", "authorizations", "attendance"):
        getattr(tables, name).write.parquet(f"{scratch_dir}/{name}.parquet")
    rows = q.resend_changes_query(spark, scratch_dir).collect()
    assert {(r.upload_id, r.replaced_upload_id, r.provider_id, r.case_number, r.change, *r.changed_fields) for r in rows} == {
        (2, 1, 1, "7", "changed", "family_copay", "full_days_approved"), (2, 1, 1, "7", "removed"), (2, 1, 1, None, "added"),
    }
    assert len(rows) == 3


def test_forecast_plan_stays_in_the_jvm(spark, sf001):
    plan = q.child_forecast_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_one_provider_does_not_change_another(spark, sf001):
    inp = Inputs.load(spark, sf001)
    first = inp.file_uploads.agg(F.min("provider_id")).collect()[0][0]
    without = inp.with_uploads(inp.file_uploads.where(F.col("provider_id") != first))
    a = Forecast(inp).child_forecast.where(F.col("provider_id") != first)
    b = Forecast(without).child_forecast
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backtest_on_the_as_of_day_matches_the_forecast(spark):
    """With every visit checked out in the month, replaying the last day equals the forecast."""
    from test_golden import CHILDREN, VISITS

    from carecast.operators.whatif import risk_backtest_by_day

    uploads = [upload(1, 1, "authorizations", "2025-04"), upload(2, 1, "attendance", "2025-04")]
    auths = [
        auth_line(1, 1, first_name=n, last_name="North", school_age=sa, case_number=f"case-{n}",
                  full_days_approved=fa, part_days_approved=pa, family_copay="29", copay_per_child="29",
                  full_day_rate=fr, full_day_quality_add_on=fq, part_day_rate=pr, part_day_quality_add_on=pq)
        for n, sa, fa, pa, fr, fq, pr, pq in CHILDREN
    ]
    visits = [visit_line(2, 1, n, "North", d, m) for n, vs in VISITS.items() for d, m in vs]
    f = Forecast(inputs(spark, uploads, auths, visits))
    day = f.period_context.collect()[0].latest_date.day
    replay = {r.attendance_category: r.rows for r in risk_backtest_by_day(f).where(f"as_of_day = {day}").collect()}
    now = Counter(r.attendance_category for r in f.child_forecast.collect())
    assert replay == dict(now)
    early = {r.attendance_category: r.rows for r in risk_backtest_by_day(f).where("as_of_day = 3").collect()}
    assert early == {"Not enough info": 4}


def test_input_violations_count_each_fault(spark):
    # Made-up lines, one fault kind each.
    visits = [
        _visit(2, "Ada", 1, "8:00 AM", "12:00 PM"),
        visit_line(2, 1, "Ada", "North", hours_in_care="abc", mins_in_care="5", check_in_date="04/02/2025"),
        visit_line(2, 1, "Ada", "North", hours_in_care="abc", mins_in_care="5", check_in_date="04/02/2025"),
        visit_line(2, 1, " \t", "North", hours_in_care="3", mins_in_care="0", check_in_date="04/03/2025"),
        _visit(2, "Ada", 4, "TBD", "12:00 PM"),
        visit_line(2, 1, "Ada", "North", check_in_time="8:00 AM", check_in_date="04/05/2025",
                   check_out_time="9:00 AM", check_out_date="2025-04-05"),
        visit_line(2, 1, "Ada", "North", hours_in_care="4", mins_in_care="0", check_in_date="04/06/2025",
                   check_in_time="8:00 AM", check_out_time="12:00 PM"),  # no date beside a valid time: no fault
        visit_line(2, 1, "Ada", "North", hours_in_care="4", mins_in_care="0", check_in_date="04/07/2025",
                   check_out_time="noon", check_out_date=" "),
        visit_line(3, 2, "Bo", "South", hours_in_care="4", mins_in_care="0", check_in_date="04/01/2025"),
    ]
    auths = [
        auth_line(1, 1, first_name="Ada", last_name="North", case_number="A", full_days_approved="5", family_copay="29"),
        auth_line(1, 1, first_name="Cy", last_name="North", case_number="B", full_days_approved="5", family_copay="$29"),
        auth_line(1, 1, first_name="Di", last_name="North", case_number="C", full_days_approved="5", biz_name=" "),
        auth_line(1, 1, first_name="Ed", last_name="North", case_number=None, full_days_approved="0"),
        auth_line(1, 1, first_name="Flo", last_name="North", case_number="Z", full_days_approved="0"),
    ]
    uploads = [
        upload(1, 1, "authorizations", "2025-04"),
        upload(2, 1, "attendance", "2025-04"),
        upload(3, 2, "attendance", "2025-04"),
    ]
    inp = inputs(spark, uploads, auths, visits)
    got = {(r.provider_id, r.upload_id, r.source, r.reason, r.detail): r.n for r in quality.input_violations(inp).collect()}
    assert got == {
        (1, 2, "attendance", "non-numeric number", "hours_in_care"): 2,
        (1, 2, "attendance", "missing name", "first_name"): 1,
        (1, 2, "attendance", "unparseable time", "check_in_time"): 1,
        (1, 2, "attendance", "unparseable time", "check_out_time"): 2,
        (1, 1, "authorizations", "non-numeric number", "family_copay"): 1,
        (1, 1, "authorizations", "missing business", "biz_name"): 1,
        (1, 1, "authorizations", "missing case number", "case_number"): 1,
        (1, None, "authorizations", "family without approved days", "Z"): 1,
        (2, None, "attendance", "no check-out date", None): 1,
    }


def test_forecast_ignores_row_order_and_partitioning(spark, sf001):
    inp = Inputs.load(spark, sf001)
    shuffled = Inputs(
        file_uploads=inp.file_uploads.repartition(3),
        authorizations=inp.authorizations.orderBy(F.rand(1)).repartition(5),
        attendance=inp.attendance.orderBy(F.rand(2)).repartition(11),
    )
    a, b = Forecast(inp).child_forecast, Forecast(shuffled).child_forecast
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_caps_and_adjustment_laws_on_data(spark, odd_dir):
    capped = Forecast(Inputs.load(spark, odd_dir)).capped_attendance
    broken = capped.where(
        (F.col("capped_full_attended") > F.col("adj_full_days_approved"))
        | (F.col("capped_part_attended") > F.col("adj_part_days_approved"))
        | (
            F.col("adj_full_days_approved") + F.col("adj_part_days_approved")
            != F.col("full_days_approved") + F.col("part_days_approved")
        )
    )
    assert capped.count() > 0 and broken.count() == 0


def test_forecast_plan_starts_from_its_checkpoints(spark, sf001):
    plan = q.child_forecast_query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
    assert plan.count("Exchange hashpartitioning") <= 4


def test_repeated_lines_are_counted_within_their_uploads(spark):
    from carecast.operators.quality import duplicate_lines

    # Made-up visits: a cell that moves to the next column makes another line.
    visits = [visit_line(u, 7, "Al", "Q", day, 60) for u in (1, 2) for day in (1, 1, 1, 2)]
    visits += [visit_line(2, 7, "Al", None), visit_line(2, 7, None, "Al"), visit_line(2, 7, None, "Al")]
    found = duplicate_lines(inputs(spark, [upload(u, 7, "attendance", "2025-04") for u in (1, 2)], [], visits))
    # Lines of a file stay together on their way, so no shuffle depends on the other cells.
    shuffles = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("first_name" in line for line in shuffles)
    assert {(r.upload_id, r.lines, r.distinct_lines, r.extra_copies) for r in found.collect()} == {(1, 4, 2, 2), (2, 7, 4, 3)}


def test_attendance_by_day_gathers_lines_by_file_before_the_join(spark):
    from carecast.operators.whatif import attendance_by_day

    # Made-up visits of one child in two files, under two spellings, and one in the next month.
    uploads = [upload(1, 7, "attendance", "2025-04"), upload(2, 7, "attendance", "2025-04", "b.csv")]
    visits = [visit_line(1, 7, "Al", "Q", 1, 360), visit_line(1, 7, "Al", "Q", 1, 60), visit_line(1, 7, "A-l", "Q", 2, 360)]
    visits.append(visit_line(2, 7, "Al", "Q", 1, 360))
    visits.append(visit_line(2, 7, "Al", "Q", check_out_date="05/01/2025", hours_in_care="6", mins_in_care="0"))
    days = attendance_by_day(Forecast(inputs(spark, uploads, [], visits)))
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" in plan[plan.index("Join") :]
    (row,) = days.collect()
    assert row.child_id == "AlQ"
    assert sorted(tuple(d) for d in row.days) == [(1, 1, 0), (1, 1, 1), (2, 1, 0), (99, 1, 0)]
