"""Payable days per scenario and their price after co-pays and quality add-ons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecast.config import DAYS, DEFAULT_POLICY, MONEY_OUT, NOT_MET, SCENARIOS, Policy
from carecast.operators.risk import FAMILY_KEY, join_family



def _days() -> tuple[Column, Column, Column, Column]:
    """Adjusted approvals and capped attendance: (AF, AP, DF, DP)."""
    return (
        F.col("adj_full_days_approved"),
        F.col("adj_part_days_approved"),
        F.col("capped_full_attended"),
        F.col("capped_part_attended"),
    )


def payable_days(
    policy: Policy = DEFAULT_POLICY, threshold: Column | None = None
) -> dict[str, tuple[Column, Column]]:
    """(full, part) days the subsidy pays in each scenario, as decimal(9,2).

    max: all approved days. min: once the family rate meets the threshold, the
    approved days of each type attended at least once; otherwise the attended days.
    potential: approved days, unless the family cannot meet the threshold, in which
    case attended days plus the days left, spent on full days first.
    """
    AF, AP, DF, DP = _days()
    met = F.col("attendance_rate") >= (F.lit(policy.threshold) if threshold is None else threshold)
    left = F.col("days_left")
    not_met = F.col("attendance_category") == NOT_MET
    unused_full = AF - DF
    return {
        "min": (
            F.when(met, F.when(DF > 0, AF).otherwise(F.lit(0))).otherwise(DF).cast(DAYS),
            F.when(met, F.when(DP > 0, AP).otherwise(F.lit(0))).otherwise(DP).cast(DAYS),
        ),
        "potential": (
            F.when(not_met, DF + F.least(left, unused_full)).otherwise(AF).cast(DAYS),
            F.when(
                not_met,
                F.when(unused_full < left, DP + F.least(left - unused_full, AP - DP)).otherwise(DP),
            )
            .otherwise(AP)
            .cast(DAYS),
        ),
        "max": (AF.cast(DAYS), AP.cast(DAYS)),
    }


def with_payable_days(
    children: DataFrame, policy: Policy = DEFAULT_POLICY, threshold: Column | None = None
) -> DataFrame:
    """Add ``{scenario}_full_days`` and ``{scenario}_part_days`` for each scenario."""
    cols = {}
    for s, (full, part) in payable_days(policy, threshold).items():
        cols[f"{s}_full_days"] = full
        cols[f"{s}_part_days"] = part
    return children.withColumns(cols)


def priced(full: Column, part: Column, full_price: str, part_price: str) -> Column:
    """Days times day prices, exact; a null price gives null."""
    return (full * F.col(full_price) + part * F.col(part_price)).cast(MONEY_OUT)


def with_scenario_revenue(children: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Add base revenue, quality add-on, family base revenue and net revenue per scenario.

    The family's co-pay is charged against the family's base revenue: when it exceeds
    it, only the add-on is paid; otherwise the child's share of the co-pay is taken
    off base plus add-on, which can leave a negative amount. A line without a case
    number has no family, so its family base revenue is 0. ``extra_keys`` split
    families further, e.g. by a what-if threshold.
    """
    cols = {}
    for s in SCENARIOS:
        full, part = F.col(f"{s}_full_days"), F.col(f"{s}_part_days")
        cols[f"{s}_base_revenue"] = priced(full, part, "full_day_rate", "part_day_rate")
        cols[f"{s}_quality_add_on"] = priced(full, part, "full_day_quality_add_on", "part_day_quality_add_on")
    based = children.withColumns(cols)
    totals = [f"{s}_family_base_revenue" for s in SCENARIOS]
    fam = based.where(F.col("case_number").isNotNull()).groupBy(*FAMILY_KEY, *extra_keys).agg(
        *[F.sum(f"{s}_base_revenue").cast(MONEY_OUT).alias(total) for s, total in zip(SCENARIOS, totals)]
    )
    joined = join_family(based, fam, totals, extra_keys).withColumns(
        {total: F.coalesce(total, F.lit(0).cast(MONEY_OUT)) for total in totals}
    )
    nets = {}
    for s in SCENARIOS:
        base, add_on = F.col(f"{s}_base_revenue"), F.col(f"{s}_quality_add_on")
        nets[f"{s}_revenue"] = (
            F.when(F.col("family_copay") > F.col(f"{s}_family_base_revenue"), add_on)
            .otherwise(base + add_on - F.col("copay_per_child"))
            .cast(MONEY_OUT)
        )
    return joined.withColumns(nets)


def e_learning_upside() -> Column:
    """Extra revenue if a school-age child's unused part days were billed as full days."""
    _, AP, _, DP = _days()
    unused = AP - DP
    price_gap = (
        F.col("full_day_rate")
        + F.col("full_day_quality_add_on")
        - F.col("part_day_rate")
        - F.col("part_day_quality_add_on")
    )
    return (
        F.when((F.col("school_age") == "Yes") & (AP > DP), unused * price_gap).otherwise(F.lit(0)).cast(MONEY_OUT)
    )
