"""Cheap estimates and samples over visit lines: distinct children, lengths, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecast.config import DEFAULT_POLICY, SCOPE, Policy
from carecast.operators.attendance import length_in_care

# Theta sketches keep exact hashes up to 2**LG_ENTRIES distinct values, then estimate
# with a relative standard error near 1 / sqrt(2**LG_ENTRIES), about 0.8%.
LG_ENTRIES = 14


def approx_distinct_children(clean_visits: DataFrame, lg_entries: int = LG_ENTRIES) -> DataFrame:
    """Estimated distinct child keys per scope from a mergeable theta sketch.

    Each task builds one small sketch per scope and only sketches are shuffled, so the
    cost does not grow with repeated visits. Small counts are exact. Sketches ignore
    empty strings, and a name without letters has an empty key, so keys are prefixed.
    """
    return (
        clean_visits.where(F.col("child_id").isNotNull())
        .groupBy(*SCOPE)
        .agg(F.theta_sketch_agg(F.concat(F.lit("="), "child_id"), lg_entries).alias("_sketch"))
        .select(*SCOPE, F.theta_sketch_estimate("_sketch").cast("double").alias("children_estimate"))
    )


def approx_visit_length_quantiles(units: DataFrame, accuracy: int = 10000, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Median, 90th and 99th percentile of visit length per scope.

    ``percentile_approx`` returns values of the data whose rank is within n / accuracy
    of the target, from summaries merged across tasks.
    """
    h = length_in_care()
    # Left out as nulls: a filter would be moved below the parsing of the visits and repeat it.
    known = units.select(*SCOPE, F.when(h <= policy.max_hours, h).alias("h"))
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    return (
        known.groupBy(*SCOPE)
        .agg(F.count("h").alias("n"), q.alias("_q"))
        .where("n > 0")
        .select(*SCOPE, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
    )


AUDIT_COLUMNS = (
    "provider_id",
    "billing_month",
    "upload_id",
    "child_id",
    "check_in_date",
    "hours_in_care",
    "mins_in_care",
    "full_units",
    "part_units",
)


def sampled_visit_audit(units: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """A reproducible uniform sample of k visit lines per scope (all lines if fewer).

    Each line gets a pseudo-random key from a seeded hash of its own values, so the
    sample does not depend on partitioning or order. Copies of a line are numbered and
    the number is hashed too, so every line has the same chance. The rank filter lets Spark keep k rows
    per scope in each task before the shuffle.
    """
    copies = Window.partitionBy(*AUDIT_COLUMNS).orderBy(F.lit(0))
    lines = units.select(*AUDIT_COLUMNS).withColumn("_copy", F.row_number().over(copies))
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in (*AUDIT_COLUMNS, "_copy")])
    w = Window.partitionBy(*SCOPE).orderBy("_key", *AUDIT_COLUMNS[2:])
    return (
        lines.withColumn("_key", key)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select(*AUDIT_COLUMNS)
    )
