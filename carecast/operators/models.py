"""Learned forecasts from past months: which families will miss the threshold, and how
many days a family will have attended by month end.

A family is judged in the middle of its month, the first day with warnings. What it has
attended by then is carried on at the same pace over the month's working days, up to its
approved days; the models weigh that against how the family did in earlier months. They
learn from all months before the held-out one, which is the latest closed month; the
newest month is still open and gets predictions only. Nothing later than the day of
judgement is read from the month that is predicted.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecast.config import SCOPE, Policy
from carecast.functions.dates import month_start
from carecast.operators.forecast import Forecast
from carecast.operators.risk import CAPPED_COLUMNS, FAMILY_KEY
from carecast.operators.whatif import LATER, attendance_by_day, capped_as_of, eligible_with_days
from carecast.sources.uploads import newest_months

THRESHOLD_MISS, MONTH_END = "threshold_miss_model", "month_end_attendance_forecast"

FEATURES = (
    "projected_rate",
    "well_above",
    "well_below",
    "reachable_rate",
    "known_rate",
    "known_weight",
    "projected_as_known",
    "one_child",
)


def working_days(first: Column, last: Column) -> Column:
    return F.size(F.filter(F.sequence(first, last), lambda day: F.weekday(day) < 5))


def judgement_days(scopes: DataFrame, attended: DataFrame, open_month: str | None) -> DataFrame:
    """(provider_id, billing_month, as_of_day, days_in_month, pace): when each scope is judged.

    That is the middle of the month, or the last day with visits if the open month has not
    come so far; an open month without any visit is left out. ``pace`` is the month's
    working days over those passed, at least one.
    """
    in_month = F.filter("days", lambda x: x["day"] < LATER)
    seen = attended.groupBy(*SCOPE).agg(F.max(F.array_max(F.transform(in_month, lambda x: x["day"]))).alias("last_seen"))
    start = month_start("billing_month")
    length = F.dayofmonth(F.last_day(start))
    middle = F.ceil(length / 2).cast("int")
    still_open = F.col("billing_month") == F.lit(open_month)
    day = F.when(~still_open, middle).when(F.col("last_seen").isNotNull(), F.least(middle, "last_seen"))
    passed = working_days(start, F.date_add(start, F.col("as_of_day") - 1))
    return (
        scopes.join(seen, list(SCOPE), "left")
        .withColumns({"as_of_day": day, "days_in_month": length})
        .where("as_of_day IS NOT NULL")
        .select(
            *SCOPE, "as_of_day", "days_in_month", (working_days(start, F.last_day(start)) / F.greatest(passed, F.lit(1))).alias("pace")
        )
    )


def family_features(forecast: Forecast) -> DataFrame:
    """One row per family and month: what was known on the day of judgement, and the outcome.

    Families without approved days have no rate to predict and are left out. ``split`` is
    'train', 'test' for the held-out month, or 'current' for the open one, whose outcomes
    are null.
    """
    open_month, held_out = newest_months(forecast.inputs.file_uploads)
    attended = forecast._cut(attendance_by_day(forecast))
    when = judgement_days(forecast.scopes, attended, open_month)
    lines = eligible_with_days(forecast, attended).drop("days_in_month").where("case_number IS NOT NULL").join(when, list(SCOPE))

    approved_full, approved_part, full, part = (F.col(c).cast("double") for c in CAPPED_COLUMNS)
    so_far = capped_as_of(lines, F.col("as_of_day")).withColumns(
        {
            "so_far": full + part,
            "projected": F.least(approved_full, full * F.col("pace")) + F.least(approved_part, part * F.col("pace")),
            "reachable": F.least(approved_full + approved_part, full + part + F.col("days_in_month") - F.col("as_of_day")),
        }
    )
    whole = capped_as_of(so_far.drop(*CAPPED_COLUMNS), F.lit(LATER))
    context = ["as_of_day", "days_in_month"]
    families = whole.groupBy(*FAMILY_KEY, *context).agg(
        F.count(F.lit(1)).alias("n_children"),
        F.sum(approved_full + approved_part).alias("approved"),
        *[F.sum(c).alias(c) for c in ("so_far", "projected", "reachable")],
        F.sum(full + part).alias("attended"),
    )
    earlier = Window.partitionBy("provider_id", "case_number").orderBy("billing_month").rowsBetween(Window.unboundedPreceding, -1)
    month = F.col("billing_month")
    rated = families.where("approved <> 0").withColumn("rate", F.col("attended") / F.col("approved"))
    known = rated.withColumns({"prior_rate": F.avg("rate").over(earlier), "prior_months": F.count("rate").over(earlier)})
    # A mean over few months says less, so it counts for less.
    weight = F.col("prior_months") / (F.col("prior_months") + 1)
    projected = F.col("projected") / F.col("approved")
    features = known.withColumns(
        {
            "split": F.when(month == F.lit(open_month), "current").when(month == F.lit(held_out), "test").otherwise("train"),
            "projected_rate": projected,
            "well_above": F.greatest(projected - 0.5, F.lit(0.0)),
            "well_below": F.greatest(0.4 - projected, F.lit(0.0)),
            "reachable_rate": F.col("reachable") / F.col("approved"),
            "known_weight": weight,
            "known_rate": F.coalesce("prior_rate", F.lit(0.0)) * weight,
            "projected_as_known": F.coalesce("prior_rate", F.lit(0.0)) * weight * projected,
            "one_child": 1 / F.col("n_children"),
        }
    )
    closed = F.col("split") != "current"
    # Model fitting passes over the features many times; none recomputes the joins behind them.
    return forecast._cut(features.withColumns({c: F.when(closed, F.col(c)) for c in ("attended", "rate")}))


def _assembled(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows with a feature vector, and those to learn from."""
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    return rows, rows.where("split = 'train' AND approved > 0")


def with_miss_probability(features: DataFrame, policy: Policy) -> DataFrame:
    """``features`` with ``miss_probability``, of ending the month below the threshold.

    Without earlier months to learn from it is 1 or 0, as the pace so far says.
    """
    rows, train = _assembled(features)
    if train.isEmpty():
        return rows.withColumn("miss_probability", (F.col("projected_rate") < policy.threshold).cast("double"))
    train = train.withColumn("missed", (F.col("rate") < policy.threshold).cast("double"))
    model = LogisticRegression(featuresCol="features", labelCol="missed", maxIter=100, regParam=1e-4).fit(train)
    return model.transform(rows).withColumn("miss_probability", F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)))


def with_predicted_days(features: DataFrame) -> DataFrame:
    """``features`` with ``predicted_attended``: no less than so far, no more than approved.

    Without earlier months to learn from it carries on the pace so far.
    """
    rows, train = _assembled(features)
    predicted = F.col("projected_rate")
    if not train.isEmpty():
        model = LinearRegression(featuresCol="features", labelCol="rate", weightCol="approved", regParam=1e-4)
        rows, predicted = model.fit(train).transform(rows), F.col("prediction")
    return rows.withColumn("predicted_attended", F.least(F.greatest(predicted * F.col("approved"), "so_far"), "approved"))


def threshold_miss_model(forecast: Forecast) -> DataFrame:
    """Probability that each family ends its month below the attendance threshold."""
    scored = with_miss_probability(family_features(forecast), forecast.policy)
    return scored.select(
        *FAMILY_KEY,
        "split",
        "as_of_day",
        (F.col("so_far") / F.col("approved")).alias("rate_so_far"),
        "prior_rate",
        "miss_probability",
        (F.col("miss_probability") > 0.5).alias("predicted_miss"),
        (F.col("rate") < forecast.policy.threshold).alias("missed"),
    )


def month_end_attendance_forecast(forecast: Forecast) -> DataFrame:
    """Predicted attended days of each family at month end."""
    scored = with_predicted_days(family_features(forecast))
    return scored.select(
        *FAMILY_KEY, "split", "as_of_day", "so_far", "approved", "predicted_attended", F.col("attended").alias("actual_attended")
    )


def held_out_predictions(forecast: Forecast) -> DataFrame:
    """Every prediction for the held-out month beside that of a plain pace rule and the outcome.

    One row per model and family. The pace rule spreads the days attended so far over all
    days of the month. Misses are written as 1 and 0, so either model's error is the mean
    distance of its predictions from the outcomes.
    """
    threshold = forecast.policy.threshold
    scored = with_predicted_days(with_miss_probability(family_features(forecast), forecast.policy).drop(
        "features", "rawPrediction", "probability", "prediction"
    )).where("split = 'test'")
    pace = F.col("days_in_month") / F.col("as_of_day") * F.col("so_far")

    def row(model: str, naive: Column, predicted: Column, outcome: Column) -> Column:
        values = {"naive_prediction": naive, "prediction": predicted, "outcome": outcome}
        return F.struct(F.lit(model).alias("model"), *[v.cast("double").alias(k) for k, v in values.items()])

    rows = F.array(
        row(THRESHOLD_MISS, pace / F.col("approved") < threshold, F.col("miss_probability") > 0.5, F.col("rate") < threshold),
        row(MONTH_END, F.least("approved", pace), F.col("predicted_attended"), F.col("attended")),
    )
    return scored.select(*FAMILY_KEY, F.inline(rows))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Errors of each model and of the pace rule, and how much smaller the model's is."""
    def error(column: str) -> Column:
        return F.avg(F.abs(F.col(column) - F.col("outcome")))

    return (
        predictions.groupBy("model", F.col("billing_month").alias("held_out_month"))
        .agg(F.count(F.lit(1)).alias("families"), error("naive_prediction").alias("naive_error"), error("prediction").alias("model_error"))
        .withColumn("lift", 1 - F.try_divide("model_error", "naive_error"))
    )
