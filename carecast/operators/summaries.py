"""Provider-facing summaries of the child forecast: risk counts, revenue totals, report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecast.config import (
    ALL_CATEGORIES,
    AT_RISK,
    CASE_EXPIRED,
    DEFAULT_POLICY,
    MONEY_OUT,
    NOT_MET,
    ON_TRACK,
    RISK_CATEGORIES,
    SCOPE,
    SURE_BET,
    Policy,
)
from carecast.functions.dates import month_start

SUMMARY_CATEGORIES = (SURE_BET, ON_TRACK, AT_RISK, NOT_MET)

REVENUE_COLUMNS = (
    ("min_revenue", "min_revenue_total"),
    ("potential_revenue", "potential_revenue_total"),
    ("max_revenue", "max_revenue_total"),
    ("e_learning_revenue_potential", "e_learning_revenue_total"),
)


def _slug(category: str) -> str:
    return "n_" + category.lower().replace(" ", "_")


def category_counts(forecast: DataFrame, keys: list[str], categories=ALL_CATEGORIES) -> list[Column]:
    """One conditional count per category; all fused into a single aggregation."""
    return [F.count_if(F.col("attendance_category") == c).alias(_slug(c)) for c in categories]


def revenue_sums(prefix: str = "") -> list[Column]:
    """Exact revenue totals; nulls are skipped and an empty total is 0."""
    return [
        F.coalesce(F.sum(src), F.lit(0)).cast(MONEY_OUT).alias(prefix + out) for src, out in REVENUE_COLUMNS
    ]


def _unpivot(df: DataFrame, keys: list[str], pairs: list[tuple[str, Column, Column]], names: tuple[str, str, str]):
    """Rows (label, a, b) per input row, from a fixed, small list of column pairs."""
    structs = F.array(
        *[F.struct(F.lit(label).alias("l"), a.alias("a"), b.alias("b")) for label, a, b in pairs]
    )
    return df.select(*keys, F.inline(structs)).withColumnsRenamed(dict(zip(("l", "a", "b"), names)))


def risk_summary(forecast: DataFrame, context: DataFrame) -> DataFrame:
    """Per scope: count and share of each risk category among non-expired rows.

    Every scope with forecast rows gets four rows, zero counts included. When too
    little of the month has passed, counts and shares are null.
    """
    agg = forecast.groupBy(*SCOPE).agg(
        *category_counts(forecast, list(SCOPE), SUMMARY_CATEGORIES),
        F.count_if(F.col("attendance_category") != CASE_EXPIRED).alias("_active"),
    )
    agg = agg.join(context.select(*SCOPE, "is_data_insufficient"), list(SCOPE), "left")
    hidden = F.coalesce(F.col("is_data_insufficient"), F.lit(True))
    pairs = []
    for c in SUMMARY_CATEGORIES:
        n = F.col(_slug(c))
        pairs.append(
            (
                c,
                F.when(~hidden, n).cast("bigint"),
                F.when(~hidden, F.try_divide(n.cast("double"), F.col("_active").cast("double"))),
            )
        )
    return _unpivot(agg, list(SCOPE), pairs, ("attendance_category", "count", "percentage"))


def revenue_totals(forecast: DataFrame, keys: tuple[str, ...] = SCOPE) -> DataFrame:
    """Per scope: the four revenue totals and the gaps between scenarios."""
    sums = forecast.groupBy(*keys).agg(*revenue_sums())
    return sums.withColumns(
        {
            "min_potential_delta": (F.col("potential_revenue_total") - F.col("min_revenue_total")).cast(MONEY_OUT),
            "potential_max_delta": (F.col("max_revenue_total") - F.col("potential_revenue_total")).cast(MONEY_OUT),
        }
    )


# The four stacked segments of the revenue chart: (order, label, value, labelled total).
BREAKDOWN_SEGMENTS = (
    (1, "Guaranteed revenue", "min_revenue_total", None, "min_revenue_total"),
    (2, "Potential revenue", "potential_revenue_total", "min_revenue_total", "potential_revenue_total"),
    (3, "Max. approved revenue", "max_revenue_total", "potential_revenue_total", "max_revenue_total"),
    (4, "Potential e-learning revenue", "e_learning_revenue_total", None, "e_learning_revenue_total"),
)


def dollar_label(total: Column) -> Column:
    """'$' and the total rounded to whole dollars, halves to even, e.g. '$2037' or '$-12'."""
    return F.concat(F.lit("$"), F.bround(total, 0).cast("decimal(38,0)").cast("string"))


def revenue_breakdown(totals: DataFrame) -> DataFrame:
    """Four segments per scope: each value is a gap between scenario totals, and each
    label shows its scenario's whole total."""
    rows = []
    for order, name, value, minus, labelled in BREAKDOWN_SEGMENTS:
        v = F.col(value) - F.col(minus) if minus else F.col(value)
        rows.append(
            F.struct(
                F.lit(name).alias("segment"),
                F.lit(order).alias("segment_order"),
                v.cast(MONEY_OUT).alias("value"),
                dollar_label(F.col(labelled)).alias("label"),
            )
        )
    return totals.select(*SCOPE, F.inline(F.array(*rows)))


def percent_text(rate: Column) -> Column:
    """A rate as a whole percent, '87%'; a missing rate shows as '-%'."""
    return F.coalesce(F.concat(F.format_number(F.round(rate * 100, 0), 0), F.lit("%")), F.lit("-%"))


def money_text(amount: Column) -> Column:
    """Money to the cent with a dollar sign, '$1,234.50' or '-$12.00'; missing stays null."""
    cents = F.round(amount, 2)
    return F.concat(F.when(cents < 0, F.lit("-")).otherwise(F.lit("")), F.lit("$"), F.format_number(F.abs(cents), 2))


REPORT_ORDER = ("case_number", "name")


def report_order(forecast: DataFrame, column: str | None = None, descending: bool = False) -> list[Column]:
    """Sort keys of a report within its scope: ``column`` (nulls last), or case number then
    name by default. Ties fall back to the remaining columns, so the order is total."""
    keys = [column] if column else list(REPORT_ORDER)
    order = [F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_last() for k in keys]
    return order + [F.col(c).asc_nulls_last() for c in forecast.columns if c not in keys and c not in SCOPE]


def report_sorted_by(forecast: DataFrame, column: str | None = None, descending: bool = False) -> DataFrame:
    """The forecast in report order within each scope, by a distributed range sort."""
    return forecast.orderBy(*[F.col(k) for k in SCOPE], *report_order(forecast, column, descending))


def child_report(
    forecast: DataFrame, column: str | None = None, descending: bool = False, ordered: bool = True
) -> DataFrame:
    """The child table a provider sees: nine display columns per forecast row, sorted.

    ``ordered=False`` skips the sort, for sinks that do not keep row order.
    """
    rows = report_sorted_by(forecast, column, descending) if ordered else forecast
    return rows.select(
        *SCOPE,
        "name",
        "case_number",
        "biz_name",
        "attendance_category",
        percent_text(F.col("attendance_rate")).alias("attendance_rate"),
        *[money_text(F.col(c)).alias(c) for c in ("min_revenue", "potential_revenue", "max_revenue")],
        money_text(F.col("e_learning_revenue_potential")).alias("e_learning_revenue_potential"),
    )


def risk_distribution_by_month(forecast: DataFrame) -> DataFrame:
    """All providers together: rows and share per category and billing month."""
    agg = forecast.groupBy("billing_month").agg(
        *category_counts(forecast, ["billing_month"]), F.count(F.lit(1)).alias("_all")
    )
    pairs = [
        (c, F.col(_slug(c)).cast("bigint"), F.col(_slug(c)) / F.col("_all")) for c in ALL_CATEGORIES
    ]
    return _unpivot(agg, ["billing_month"], pairs, ("attendance_category", "rows", "share"))


def provider_month_summary(forecast: DataFrame, context: DataFrame, registry: DataFrame) -> DataFrame:
    """One overview row per scope: registry details, counts, revenue and as-of date."""
    eligible = F.col("attendance_category") != CASE_EXPIRED
    agg = forecast.groupBy(*SCOPE).agg(
        F.count_if(eligible).alias("eligible_rows"),
        F.count_if(~eligible).alias("expired_rows"),
        F.count_distinct(F.when(eligible, F.col("case_number"))).alias("families"),
        *category_counts(forecast, list(SCOPE), RISK_CATEGORIES),
        *revenue_sums(),
    )
    reg = registry.select("provider_id", "biz_name", "county", "qris_rating")
    ctx = context.select(*SCOPE, F.col("latest_date").alias("as_of_date"))
    return (
        agg.join(reg, "provider_id", "left")
        .join(ctx, list(SCOPE), "left")
        .select(
            *SCOPE,
            "biz_name",
            "county",
            "qris_rating",
            "eligible_rows",
            "expired_rows",
            "families",
            *[_slug(c) for c in RISK_CATEGORIES],
            *[out for _, out in REVENUE_COLUMNS],
            "as_of_date",
        )
    )


def family_revenue_rollup(forecast: DataFrame) -> DataFrame:
    """Per family: rows, expired rows, the family rate and revenue totals."""
    return (
        forecast.where(F.col("case_number").isNotNull())
        .groupBy(*SCOPE, "case_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("attendance_category") == CASE_EXPIRED).alias("expired_rows"),
            F.max(F.when(F.col("attendance_category") != CASE_EXPIRED, F.col("attendance_rate"))).alias(
                "attendance_rate"
            ),
            *revenue_sums(),
        )
    )


RATE_BANDS = tuple(f"{i / 10:.1f}-{(i + 1) / 10:.1f}" for i in range(10))


def rate_band(rate: Column) -> Column:
    """Tenths of the attendance rate; 1.0 belongs to the top band."""
    # Clamped before the cast, so no rate can overflow it; out-of-range rates are
    # labelled by the tests below.
    tenth = F.floor(F.least(F.greatest(rate, F.lit(0.0)), F.lit(1.0)) * 10).cast("int")
    band = F.element_at(F.array(*[F.lit(b) for b in RATE_BANDS]), F.least(tenth, F.lit(9)) + 1)
    return (
        F.when(rate.isNull(), "null").when(rate < 0, "<0").when(rate > 1, ">1.0").otherwise(band)
    )


def family_rate_histogram(families: DataFrame) -> DataFrame:
    """Families per billing month and rate band, with the band's share of the month."""
    counts = families.groupBy("billing_month", rate_band(F.col("attendance_rate")).alias("band")).agg(
        F.count(F.lit(1)).alias("families")
    )
    # One row per band and month: this window sorts nothing and stays small.
    month = Window.partitionBy("billing_month")
    return counts.withColumn("share", F.col("families") / F.sum("families").over(month))


def monthly_revenue_trend(totals: DataFrame) -> DataFrame:
    """Each provider's min and max totals with the change since its previous month."""
    w = Window.partitionBy("provider_id").orderBy("billing_month")
    prev_min = F.lag("min_revenue_total").over(w)
    prev_max = F.lag("max_revenue_total").over(w)
    return totals.select(
        *SCOPE,
        "min_revenue_total",
        "max_revenue_total",
        F.lag("billing_month").over(w).alias("prev_billing_month"),
        (F.col("min_revenue_total") - prev_min).cast(MONEY_OUT).alias("min_change"),
        (F.col("max_revenue_total") - prev_max).cast(MONEY_OUT).alias("max_change"),
        F.row_number().over(w).cast("int").alias("months_reported"),
    )


def consecutive_months_below_threshold(families: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Runs of two or more calendar-consecutive months with the family rate below the
    threshold, per provider and case number (gaps and islands over month numbers)."""
    below = families.where(
        F.col("attendance_rate").isNotNull() & (F.col("attendance_rate") < F.lit(policy.threshold))
    )
    start = month_start("billing_month")
    idx = (F.year(start) * 12 + F.month(start)).alias("_idx")
    w = Window.partitionBy("provider_id", "case_number").orderBy("_idx")
    islands = below.select("provider_id", "case_number", "billing_month", idx).withColumn(
        "_island", F.col("_idx") - F.row_number().over(w)
    )
    return (
        islands.groupBy("provider_id", "case_number", "_island")
        .agg(
            F.min("billing_month").alias("first_month"),
            F.max("billing_month").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
        )
        .where(F.col("months") >= 2)
        .drop("_island")
    )


def county_rating_rollup(forecast: DataFrame, registry: DataFrame) -> DataFrame:
    """Revenue and child counts by (month, county, rating), (month, county), month, all."""
    joined = forecast.join(registry.select("provider_id", "county", "qris_rating"), "provider_id", "left")
    levels = F.grouping_id("billing_month", "county", "qris_rating")
    agg = joined.rollup("billing_month", "county", "qris_rating").agg(
        levels.alias("_gid"),
        F.count_distinct("provider_id").alias("providers"),
        F.count_if(F.col("attendance_category") != CASE_EXPIRED).alias("children"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_OUT).alias(o) for c, o in REVENUE_COLUMNS[:3]],
    )
    level = (
        F.when(F.col("_gid") == 0, "county_rating")
        .when(F.col("_gid") == 1, "county")
        .when(F.col("_gid") == 3, "month")
        .otherwise("all")
    )
    return agg.select(
        level.alias("level"),
        "billing_month",
        "county",
        "qris_rating",
        "providers",
        "children",
        "min_revenue_total",
        "potential_revenue_total",
        "max_revenue_total",
    )


def top_revenue_at_stake(totals: DataFrame, k: int = 10) -> DataFrame:
    """Per billing month, the k providers with the largest max-minus-guaranteed gap.

    The rank filter lets Spark keep only k rows per month in each task before the
    shuffle, so no month's providers are gathered in one place.
    """
    at_stake = (F.col("max_revenue_total") - F.col("min_revenue_total")).cast(MONEY_OUT)
    w = Window.partitionBy("billing_month").orderBy(F.col("at_stake").desc(), F.col("provider_id").asc())
    return (
        totals.select("billing_month", "provider_id", at_stake.alias("at_stake"))
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("billing_month", "rank", "provider_id", "at_stake")
    )
