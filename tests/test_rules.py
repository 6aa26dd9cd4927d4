"""Rule vectors: billing units, adjustment and caps, risk categories, payable days, revenue."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carecast.operators.attendance import billing_units
from carecast.operators.revenue import e_learning_upside, payable_days
from carecast.operators.risk import capped_attendance, risk_category


def test_billing_unit_boundaries(spark):
    # (hours, minutes, full days, part days): both sides of every limit.
    rows = [(0, 0, 0, 1), (4, 59, 0, 1), (5, 0, 1, 0), (7, 15, 1, 0), (12, 0, 1, 0), (12, 1, 1, 1),
            (16, 59, 1, 1), (17, 0, 2, 0), (19, 30, 2, 0), (24, 0, 2, 0), (24, 1, None, 0), (-1, 0, 0, 1),
            (None, 30, None, 0)]
    rows = [(None if h is None else float(h), float(m), f, p) for h, m, f, p in rows]
    df = spark.createDataFrame(rows, "h double, m double, full int, part int")
    full, part = billing_units(F.col("h") + F.col("m") / 60)
    got = df.select(full.alias("f"), part.alias("p"), "full", "part").collect()
    assert [(r.f, r.p) for r in got] == [(r.full, r.part) for r in got]


def test_school_age_adjustment_and_caps(spark):
    rows = [
        # approved, attended, then adjusted approval and capped attendance, each (full, part)
        ("Yes", 4, 6, 2, 6, 4, 6, 2, 6),
        ("Yes", 4, 6, 7, 1, 7, 3, 7, 1),  # 3 full days too many move from part to full
        ("Yes", 4, 6, 7, 5, 7, 3, 7, 3),
        ("Yes", 3, 0, 5, 2, 5, -2, 5, -2),  # part days go negative and stay so
        ("No", 4, 6, 9, 9, 4, 6, 4, 6),
        ("No", 0, 7, 2, 3, 0, 7, 0, 3),
    ]
    df = spark.createDataFrame(rows, "school_age string, af0 int, ap0 int, df0 long, dp0 long, af int, ap int, df int, dp int")
    df = df.select(
        "*",
        F.lit("Eligible").alias("eligibility"),
        F.col("af0").cast("decimal(9,2)").alias("full_days_approved"),
        F.col("ap0").cast("decimal(9,2)").alias("part_days_approved"),
        F.col("df0").alias("full_days_attended"),
        F.col("dp0").alias("part_days_attended"),
    )
    for r in capped_attendance(df).collect():
        assert (r.adj_full_days_approved, r.adj_part_days_approved) == (r.af, r.ap)
        assert (r.capped_full_attended, r.capped_part_attended) == (r.df, r.dp)
        assert r.adj_full_days_approved + r.adj_part_days_approved == r.full_days_approved + r.part_days_approved


RISK = [
    # M, L, AF, AP, DF, DP, FA, FD, N, expected
    (31, 16, 4, 2, 4, 2, 6, 6, 1, "Not enough info"),  # day 15 of 31 is under half the month
    (28, 14, 6, 0, 4, 0, 6, 4, 1, "Sure bet"),  # half the month is enough
    (31, 9, 0, 3, 0, 2, 3, 2, 1, "Sure bet"),
    (31, 9, 6, 4, 6, 0, 10, 6, 1, "On track"),  # over the threshold, but no part day used yet
    (31, 9, 12, 8, 5, 4, 20, 9, 1, "On track"),  # under the threshold and ahead of its pace
    (31, 9, 25, 15, 2, 1, 40, 3, 1, "Not met"),  # 17 more days needed, 9 left
    (31, 9, 12, 8, 2, 1, 40, 3, 2, "At risk"),  # two children have 18 days left between them
    (31, 9, 0, 0, 4, 0, 0, 4, 1, "On track"),  # no approved days: no rate
    (30, 5, 20, 20, 10, 7, 80, 33, 2, "At risk"),  # exactly 0.495 in decimals, below it in doubles
    (None, None, 10, 0, 0, 0, 10, 0, 1, "Not enough info"),  # no check-out date at all
]


def test_risk_categories(spark):
    df = spark.createDataFrame(RISK, "m int, l int, af int, ap int, df int, dp int, fa int, fd int, n long, expected string")
    d = "decimal(9,2)"
    df = df.select(
        "expected",
        F.col("m").alias("days_in_month"),
        F.col("l").alias("days_left"),
        F.col("af").cast(d).alias("adj_full_days_approved"),
        F.col("ap").cast(d).alias("adj_part_days_approved"),
        F.col("df").cast(d).alias("capped_full_attended"),
        F.col("dp").cast(d).alias("capped_part_attended"),
        F.col("fa").cast("decimal(18,2)").alias("family_total_days_approved"),
        F.col("fd").cast("decimal(18,2)").alias("family_total_days_attended"),
        F.col("n").alias("n_children"),
        F.try_divide(F.col("fd").cast("double"), F.col("fa").cast("double")).alias("attendance_rate"),
    )
    got = [(r.expected, r.cat) for r in df.select("expected", risk_category().alias("cat")).collect()]
    assert [g for g, _ in got] == [c for _, c in got]


def test_payable_days(spark):
    rows = [
        # category, L, AF, AP, DF, DP, rate, min (f, p), potential (f, p)
        ("Sure bet", 9, 7, 3, 5, 1, 0.6, (7, 3), (7, 3)),
        ("Sure bet", 9, 11, 2, 8, 0, 8 / 13, (11, 0), (11, 2)),  # a type never used is not paid yet
        ("Not met", 4, 12, 6, 2, 1, 3 / 18, (2, 1), (6, 1)),  # days left go to full days first
        ("Not met", 8, 5, 15, 2, 0, 0.1, (2, 0), (5, 5)),  # and what remains to part days
        ("Not met", 7, 0, 18, 0, 1, 1 / 18, (0, 1), (0, 8)),
        ("On track", 6, 9, 4, 3, 2, 5 / 13, (3, 2), (9, 4)),
        ("At risk", 6, 9, 4, 3, 2, None, (3, 2), (9, 4)),
    ]
    d = "decimal(9,2)"
    df = spark.createDataFrame(
        [r[:7] + (r[7][0], r[7][1], r[8][0], r[8][1]) for r in rows],
        "attendance_category string, days_left int, af int, ap int, df int, dp int, attendance_rate double, "
        "mf int, mp int, pf int, pp int",
    ).select(
        "*",
        F.col("af").cast(d).alias("adj_full_days_approved"),
        F.col("ap").cast(d).alias("adj_part_days_approved"),
        F.col("df").cast(d).alias("capped_full_attended"),
        F.col("dp").cast(d).alias("capped_part_attended"),
    )
    p = payable_days()
    out = df.select(
        "mf", "mp", "pf", "pp",
        p["min"][0].alias("a"), p["min"][1].alias("b"), p["potential"][0].alias("c"), p["potential"][1].alias("e"),
    ).collect()
    for r in out:
        assert (r.a, r.b, r.c, r.e) == tuple(Decimal(x) for x in (r.mf, r.mp, r.pf, r.pp))


@pytest.mark.parametrize(
    "school_age,ap,dp,expected",
    [("Yes", 9, 2, "105"), ("Yes", 4, 4, "0"), ("Yes", -2, -2, "0"), ("No", 9, 2, "0")],
)
def test_e_learning(spark, school_age, ap, dp, expected):
    df = spark.createDataFrame([(school_age, ap, dp)], "school_age string, ap int, dp int").select(
        "school_age",
        F.col("ap").cast("decimal(9,2)").alias("adj_part_days_approved"),
        F.col("dp").cast("decimal(9,2)").alias("capped_part_attended"),
        F.lit(Decimal("31")).cast("decimal(12,4)").alias("full_day_rate"),
        F.lit(Decimal("4")).cast("decimal(12,4)").alias("full_day_quality_add_on"),
        F.lit(Decimal("17")).cast("decimal(12,4)").alias("part_day_rate"),
        F.lit(Decimal("3")).cast("decimal(12,4)").alias("part_day_quality_add_on"),
    )
    assert df.select(e_learning_upside().alias("x")).collect()[0].x == Decimal(expected)


@pytest.mark.parametrize(
    "total,label",
    [("728.25", "$728"), ("2016.5", "$2016"), ("141.75", "$142"), ("2.5", "$2"), ("3.5", "$4"),
     ("-12.4", "$-12"), ("-0.4", "$0"), ("0", "$0")],
)
def test_dollar_labels_round_half_to_even(spark, total, label):
    from carecast.operators.summaries import dollar_label

    df = spark.createDataFrame([(Decimal(total),)], "t decimal(18,6)")
    assert df.select(dollar_label(F.col("t")).alias("l")).collect()[0].l == label


def test_report_text(spark):
    from carecast.operators.summaries import money_text, percent_text

    rows = [(7 / 12, Decimal("61.725")), (None, Decimal("-40.005")), (0.495, None), (1.0, Decimal("1234567.1"))]
    df = spark.createDataFrame(rows, "r double, m decimal(18,6)")
    got = [(x.p, x.t) for x in df.select(percent_text(F.col("r")).alias("p"), money_text(F.col("m")).alias("t")).collect()]
    assert got == [("58%", "$61.73"), ("-%", "-$40.01"), ("50%", None), ("100%", "$1,234,567.10")]
