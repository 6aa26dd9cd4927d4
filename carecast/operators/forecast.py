"""The child forecast: every step from landed lines to per-child revenue, for all scopes.

One scope is one provider's billing month; every key, join and aggregate starts with
it, so all providers and months are forecast in one job. ``Forecast`` names each
intermediate table so that reports and checks reuse the same plan fragments.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecast.config import CASE_EXPIRED, DEFAULT_POLICY, MONEY_OUT, SCENARIOS, SCOPE, Policy, shared_dir
from carecast.operators.attendance import attended_days, period_context, visit_billing_units, visit_rollup
from carecast.operators.cleaning import clean_attendance, clean_authorizations
from carecast.operators.revenue import e_learning_upside, with_payable_days, with_scenario_revenue
from carecast.operators.risk import (
    authorizations_with_attendance,
    capped_attendance,
    family_days,
    ineligible,
    join_family,
    risk_category,
    with_period,
)
from carecast.sources.scans import scan_attendance, scan_authorizations
from carecast.sources.tables import Inputs
from carecast.sources.uploads import current_uploads

FORECAST_COLUMNS = (
    "provider_id",
    "billing_month",
    "name",
    "case_number",
    "biz_name",
    "attendance_category",
    "attendance_rate",
    "min_revenue",
    "potential_revenue",
    "max_revenue",
    "e_learning_revenue_potential",
)

FAMILY_COLUMNS = [
    "n_children",
    "family_total_days_approved",
    "family_total_days_attended",
    "attendance_rate",
]


@dataclass
class Forecast:
    """Tables of one forecast run over ``inputs``, built on first use.

    Three tables feed more than one later step: the visit roll-up (attended days and the
    as-of date), authorization lines with attended days (the eligible and expired
    branches), and eligible lines with their risk category (family revenue and the
    join back to each line). With ``checkpoints`` on, each is written once to the
    shared checkpoint folder when first used, so the lines are parsed once per run and
    a lost executor recomputes from there rather than from the landed files.
    """

    inputs: Inputs
    policy: Policy = DEFAULT_POLICY
    checkpoints: bool = True

    def _cut(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once to the shared checkpoint folder and read it from there."""
        if not self.checkpoints:
            return df
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    # Uploads and typed lines.
    @cached_property
    def current_uploads(self) -> DataFrame:
        return current_uploads(self.inputs.file_uploads)

    @cached_property
    def scopes(self) -> DataFrame:
        """Every (provider_id, billing_month) with a current upload of either kind."""
        return self.current_uploads.select(*SCOPE).distinct()

    @cached_property
    def scan_attendance(self) -> DataFrame:
        return scan_attendance(self.inputs.attendance, self.inputs.file_uploads)

    @cached_property
    def scan_authorizations(self) -> DataFrame:
        return scan_authorizations(self.inputs.authorizations, self.inputs.file_uploads)

    # Visits.
    @cached_property
    def clean_attendance(self) -> DataFrame:
        return clean_attendance(self.scan_attendance)

    @cached_property
    def visit_billing_units(self) -> DataFrame:
        return visit_billing_units(self.clean_attendance, self.policy)

    @cached_property
    def visit_rollup(self) -> DataFrame:
        return self._cut(visit_rollup(self.inputs.attendance, self.inputs.file_uploads, self.policy))

    @cached_property
    def attended_days(self) -> DataFrame:
        return attended_days(self.visit_rollup)

    @cached_property
    def period_context(self) -> DataFrame:
        return period_context(self.scopes, self.visit_rollup, self.policy)

    # Authorizations.
    @cached_property
    def clean_authorizations(self) -> DataFrame:
        return clean_authorizations(self.scan_authorizations)

    @cached_property
    def authorizations_with_attendance(self) -> DataFrame:
        # A checkpoint keeps every column it is given, so those of no later use are left out.
        lines = self.clean_authorizations.drop("first_name", "last_name", "line_billing_month", "bad_fields")
        return self._cut(authorizations_with_attendance(lines, self.attended_days))

    @cached_property
    def capped_attendance(self) -> DataFrame:
        return capped_attendance(self.authorizations_with_attendance)

    @cached_property
    def family_days(self) -> DataFrame:
        return family_days(self.capped_attendance)

    @cached_property
    def attendance_risk(self) -> DataFrame:
        """Eligible lines with family totals, period values and the risk category."""
        children = join_family(self.capped_attendance, self.family_days, FAMILY_COLUMNS)
        children = with_period(children, self.period_context)
        return self._cut(children.withColumn("attendance_category", risk_category(self.policy)))

    @cached_property
    def scenario_revenue(self) -> DataFrame:
        """Eligible lines with payable days, revenue per scenario and e-learning upside."""
        paid = with_payable_days(self.attendance_risk, self.policy)
        return with_scenario_revenue(paid).withColumn("e_learning_revenue_potential", e_learning_upside())

    # Output.
    @cached_property
    def eligible_rows(self) -> DataFrame:
        return self.scenario_revenue.select(*FORECAST_COLUMNS)

    @cached_property
    def expired_cases(self) -> DataFrame:
        """The expired rows alone, from authorizations only."""
        return expired_rows(self.clean_authorizations)

    @cached_property
    def child_forecast(self) -> DataFrame:
        return self.eligible_rows.unionByName(expired_rows(self.authorizations_with_attendance))


def expired_rows(clean_auth: DataFrame) -> DataFrame:
    """The fixed forecast row of an ineligible child: 'Case expired', no rate, no revenue."""
    zero = F.lit(0).cast(MONEY_OUT)
    return ineligible(clean_auth).select(
        *SCOPE,
        "name",
        "case_number",
        "biz_name",
        F.lit(CASE_EXPIRED).alias("attendance_category"),
        F.lit(None).cast("double").alias("attendance_rate"),
        *[zero.alias(f"{s}_revenue") for s in SCENARIOS],
        zero.alias("e_learning_revenue_potential"),
    )


def long_by_scenario(wide: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """One row per scenario from ``{scenario}_<suffix>`` columns: {output: suffix}."""
    scen = F.explode(F.array(*[F.lit(s) for s in SCENARIOS])).alias("scenario")
    exploded = wide.select(*keys, *[f"{s}_{suffix}" for suffix in columns.values() for s in SCENARIOS], scen)
    picks = {
        out: F.coalesce(*[F.when(F.col("scenario") == s, F.col(f"{s}_{suffix}")) for s in SCENARIOS])
        for out, suffix in columns.items()
    }
    return exploded.select(*keys, "scenario", *[c.alias(o) for o, c in picks.items()])
