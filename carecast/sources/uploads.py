"""Which uploaded file counts: a re-sent file replaces the one it corrects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A provider re-sends a corrected file under the same name, month and kind.
FILE_KEY = ("provider_id", "kind", "billing_month", "file_name")


def current_uploads(file_uploads: DataFrame) -> DataFrame:
    """One row per file key: the upload that counts and how many others it replaced.

    The winner has the latest ``uploaded_at``; a tie goes to the larger ``upload_id``.
    A scope can hold several current files of one kind (one per site), and all count.
    The window runs over file_uploads, one small row per file, never over lines.
    """
    key = Window.partitionBy(*FILE_KEY)
    latest = key.orderBy(F.col("uploaded_at").desc(), F.col("upload_id").desc())
    return (
        file_uploads.select(*FILE_KEY, "upload_id", "uploaded_at")
        .withColumns(
            {
                "_rank": F.row_number().over(latest),
                "replaced": (F.count(F.lit(1)).over(key) - 1).cast("int"),
            }
        )
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def newest_months(file_uploads: DataFrame) -> tuple[str | None, str | None]:
    """The newest billing month, which is still open, and the one before; None where there is none."""
    rows = file_uploads.select("billing_month").distinct().orderBy(F.desc("billing_month")).limit(2).collect()
    months = [r.billing_month for r in rows] + [None, None]
    return months[0], months[1]


def uploads_as_of(file_uploads: DataFrame, as_of) -> DataFrame:
    """The uploads known at an instant: those with ``uploaded_at <= as_of``."""
    return file_uploads.where(F.col("uploaded_at") <= F.lit(as_of).cast("timestamp"))


def current_lines(lines: DataFrame, file_uploads: DataFrame, kind: str) -> DataFrame:
    """Lines of the current uploads of one kind, tagged with the upload's billing month.

    A line's own billing-month cell, if any, is kept as ``line_billing_month``.

    The upload list is one row per file, far smaller than the lines it selects, so the
    adaptive planner turns this join into a broadcast once its measured size allows,
    and keeps a sort-merge join (with skew splitting) when it does not.
    """
    current = current_uploads(file_uploads).where(F.col("kind") == kind).select("upload_id", "billing_month")
    if "billing_month" in lines.columns:
        lines = lines.withColumnRenamed("billing_month", "line_billing_month")
    return lines.join(current, "upload_id")
