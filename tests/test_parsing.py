"""Clock times, dates and child keys: the quick ways to read them agree with reading by pattern."""

from builders import inputs, upload, visit_line
from pyspark.sql import functions as F

from carecast.functions.dates import clock_hours, clock_length, clock_minutes, parse_clock, parse_date, wall_minutes
from carecast.functions.text import ascii_letters, child_key
from carecast.operators.attendance import visit_rollup

# Made-up cells, many of them faulty on purpose.
TIMES = ["8:05 AM", "08:05 pm", "12:00 AM", "12:59 PM", "13:00 PM", "0:10 AM", "8:5 AM", " 8:05 AM", "8:05 AM\n", "TBD", "", None]
DATES = ["04/01/2025", "4/1/2025", "02/30/2025", "00/10/2025", "04/01/0000", "2025-04-01", " 04/01/2025", "04/01/2025\n", "04-01-2025", "", None]


def test_clock_times_and_dates_read_as_by_pattern(spark):
    cells = spark.createDataFrame([(t, d) for t in TIMES for d in DATES], "time string, date string")
    text = F.concat("time", F.lit(" "), "date")
    pattern = F.lit("h:mm a M/d/yyyy")
    stamp = F.when(F.try_to_timestamp(text, pattern).isNotNull(), F.to_timestamp_ntz(text, pattern))
    trimmed = F.regexp_replace("date", r"^\s+|\s+$", "")
    day = F.coalesce(F.try_to_date(trimmed, "M/d/yyyy"), F.try_to_date(trimmed, "yyyy-MM-dd"))
    wrong = cells.where(~parse_clock("time", "date").eqNullSafe(stamp) | ~parse_date("date").eqNullSafe(day))
    assert wrong.collect() == []
    noon = cells.where("time = '12:59 PM' AND date = '04/01/2025'").select(parse_clock("time", "date").cast("string"))
    assert [r[0] for r in noon.collect()] == ["2025-04-01 12:59:00"]


def test_clock_lengths_equal_those_between_timestamps(spark):
    sides = spark.createDataFrame([(t, d) for t in TIMES for d in DATES], "t string, d string")
    pairs = sides.toDF("t1", "d1").crossJoin(sides.toDF("t2", "d2"))
    quick, exact = clock_length("t1", "d1", "t2", "d2"), wall_minutes(parse_clock("t1", "d1"), parse_clock("t2", "d2"))
    same = clock_hours(quick).eqNullSafe(clock_hours(exact)) & clock_minutes(quick).eqNullSafe(clock_minutes(exact))
    assert pairs.where(~same).collect() == []


def test_child_keys_keep_the_letters_of_both_names(spark):
    names = ["Ana", " Zoë ", "O'Neil-Li", "李", "", "Al\n", None]
    rows = spark.createDataFrame([(a, b) for a in names for b in names], "a string, b string")
    assert rows.where(~child_key("a", "b").eqNullSafe(F.concat(ascii_letters("a"), ascii_letters("b")))).collect() == []


def test_visits_are_added_up_before_they_are_joined_with_uploads(spark):
    uploads = [upload(1, 7, "attendance", "2025-04"), upload(2, 7, "attendance", "2025-04"), upload(3, 7, "attendance", "2025-04", "b.csv")]
    visits = [visit_line(u, 7, first, "Q", day, 360) for u in (1, 2, 3) for first in ("Al", " Al", "A-l") for day in (1, 2)]
    visits.append(visit_line(3, 7, None, "Q", 9, 60))
    tables = inputs(spark, uploads, [], visits)
    rows = visit_rollup(tables.attendance, tables.file_uploads, named=True)
    # Below the join with the uploads, the lines are already one row per file and name, summed without sorting.
    plan = rows._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("Join") :]
    assert "partial_sum(full_units" in below and "SortAggregate" not in below
    found = {(r.child_id, r.full_days_attended, r.part_days_attended, r.visit_lines, r.latest_check_out.day, r.keyed, r.sample_name) for r in rows.collect()}
    assert found == {("AlQ", 12, 0, 12, 2, True, "A-l Q"), ("#", 0, 1, 1, 9, False, None)}
