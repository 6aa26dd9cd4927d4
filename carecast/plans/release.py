"""Release of the forecast: only provider-months whose input passes every check are published."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecast.config import DEFAULT_POLICY, SCOPE, Policy, shared_dir
from carecast.operators import quality
from carecast.operators.forecast import Forecast
from carecast.plans.store import ScopedStore
from carecast.sources.tables import Inputs

TABLE = "child_forecast"


def hold_reasons(forecast: Forecast) -> DataFrame:
    """(provider_id, billing_month, reasons): every scope with a current upload and the
    checks it fails, in alphabetical order; an empty array if it passes them all."""
    inputs = forecast.inputs
    failed = {
        "copay_conflicts": quality.copay_conflicts(inputs.authorizations, inputs.file_uploads),
        # A visit of unknown length or over 24 hours is one that earns no units.
        "duration_violations": forecast.visit_rollup.where("unbilled_lines > 0"),
        "input_violations": quality.input_violations(inputs),
    }
    found = None
    for check, rows in failed.items():
        scopes = rows.select(*SCOPE, F.lit(check).alias("reason"))
        found = scopes if found is None else found.unionByName(scopes)
    reasons = found.groupBy(*SCOPE).agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    return forecast.scopes.join(reasons, list(SCOPE), "left").select(
        *SCOPE, F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons")
    )


def release_forecast(spark: SparkSession, inputs: Inputs, out_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Publish the forecast of sound scopes; return one row per scope with what held it back.

    All scopes are judged first, and the judgement is written before any forecast row. The
    rows then replace those of earlier runs in one commit: a scope that is held now, or that
    no longer has any upload, loses the rows it had. ``released_forecast`` reads the table.
    """
    forecast = Forecast(inputs, policy)
    shared_dir(spark)
    judged = hold_reasons(forecast).withColumn("released", F.size("reasons") == 0).checkpoint(eager=True)
    released = judged.where("released").select(*SCOPE)
    rows = forecast.child_forecast.join(released, list(SCOPE), "left_semi")
    store = ScopedStore(spark, out_dir)
    known, earlier = judged.select(*SCOPE), store.latest_batches()
    replaced = known if earlier is None else known.unionByName(earlier.select(*SCOPE))
    run = spark.createDataFrame([(uuid4().hex,)], "run string")
    store.write_batch(store.new_batch_id(), {TABLE: rows}, replaced, run)
    counts = store.read(TABLE, rows.schema).groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("forecast_rows"))
    return judged.join(counts, list(SCOPE), "left").select(
        *SCOPE, "released", "reasons", F.coalesce("forecast_rows", F.lit(0).cast("bigint")).alias("forecast_rows")
    )


def released_forecast(spark: SparkSession, out_dir: str) -> DataFrame:
    """The published forecast rows, as the newest finished run left them."""
    from carecast.plans.refresh import output_shapes

    return ScopedStore(spark, out_dir).read(TABLE, output_shapes(spark)[TABLE].schema)
