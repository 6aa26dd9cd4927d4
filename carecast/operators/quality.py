"""Data-quality checks: each returns a table of violations instead of failing a run.

``raise_if_any`` turns a violation table into a hard failure for strict runs; it runs
one bounded action and never gathers the whole table on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecast.config import DAYS, DEFAULT_POLICY, MONEY_IN, SCOPE, Policy, shared_dir
from carecast.functions.dates import CLOCK_TEXT, US_DATE_TEXT, month_start, parse_date
from carecast.functions.numbers import bad_number, parse_number
from carecast.functions.text import is_blank, trim_ws
from carecast.operators.attendance import length_in_care
from carecast.operators.cleaning import with_filled_lengths
from carecast.sources.uploads import FILE_KEY, current_lines

SAMPLE_SIZE = 20


class ValidationError(ValueError):
    """A strict run found input faults."""


def raise_if_any(violations: DataFrame, what: str, describe=None, sample: int | None = SAMPLE_SIZE) -> None:
    """Fail when ``violations`` has rows, naming at most ``sample`` of them (None: all)."""
    rows = (violations if sample is None else violations.limit(sample)).collect()
    if rows:
        shown = [describe(r) if describe else str(r.asDict()) for r in rows]
        raise ValidationError(f"{what}: " + "; ".join(shown) + (" ..." if len(rows) == sample else ""))


# Co-pays -----------------------------------------------------------------------------


def copay_conflicts(authorizations: DataFrame, file_uploads: DataFrame) -> DataFrame:
    """Families whose lines disagree on the monthly co-pay, per scope.

    Case numbers are taken exactly as written, before trimming, and every eligibility
    value counts. Null co-pays and null case numbers are ignored.
    """
    lines = current_lines(authorizations, file_uploads, "authorizations")
    copay = parse_number("family_copay", MONEY_IN)
    return (
        lines.where(F.col("case_number").isNotNull())
        .select(*SCOPE, "case_number", copay.alias("family_copay"))
        .groupBy(*SCOPE, "case_number")
        .agg(
            F.count_distinct("family_copay").alias("n_values"),
            F.array_sort(F.collect_set("family_copay")).alias("copay_values"),
        )
        .where(F.col("n_values") > 1)
    )


def raise_on_copay_conflicts(conflicts: DataFrame) -> None:
    """Strict mode: fail naming each scope's conflicting case numbers, sorted, ', '-joined."""
    per_scope = (
        conflicts.groupBy(*SCOPE)
        .agg(F.array_join(F.array_sort(F.collect_list("case_number")), ", ").alias("cases"))
        .orderBy(*SCOPE)
    )
    raise_if_any(
        per_scope,
        "The following case numbers have different copay amounts",
        lambda r: f"{r.provider_id} {r.billing_month}: {r.cases}",
        sample=None,
    )


# Visit lengths -----------------------------------------------------------------------

DURATION_COLUMNS = (
    "provider_id",
    "billing_month",
    "upload_id",
    "first_name",
    "last_name",
    "check_in_time",
    "check_in_date",
    "check_out_time",
    "check_out_date",
    "hours_in_care",
    "mins_in_care",
)


def duration_reason(policy: Policy = DEFAULT_POLICY) -> Column:
    """Why a visit of ``hours_in_care`` and ``mins_in_care`` earns no units; null if it earns some."""
    h = length_in_care()
    return F.when(h.isNull(), "unknown length").when(h > policy.max_hours, "over 24 hours")


def duration_violations(typed_visits: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Visit lines whose length is unknown or over 24 hours; they earn no units.

    Text cells are shown as written; hours and minutes are the filled values.
    """
    # Exploding a list of no or one reason drops the sound lines. A filter would be pushed
    # below the parsing and repeat it.
    found = F.explode(F.array_compact(F.array(duration_reason(policy))))
    return with_filled_lengths(typed_visits).select(*DURATION_COLUMNS, found.alias("reason"))


# Line faults -------------------------------------------------------------------------

NUMBER_FAULT, TIME_FAULT = "non-numeric number", "unparseable time"

AUTH_NUMBER_FIELDS = (
    "full_days_approved",
    "part_days_approved",
    "family_copay",
    "full_day_rate",
    "full_day_quality_add_on",
    "part_day_rate",
    "part_day_quality_add_on",
    "copay_per_child",
)


def _date_reads(date: str) -> Column:
    return parse_date(date).isNotNull()


def _time_fails(time: str, date: str) -> Column:
    """Non-blank text that is no clock time, or one beside a date that gives it no timestamp.

    A time beside a blank date is judged by itself.
    """
    usable = is_blank(date) | (F.col(date).rlike(US_DATE_TEXT) & _date_reads(date))
    return ~is_blank(time) & ~(F.col(time).rlike(CLOCK_TEXT) & usable)


def attendance_faults() -> list[tuple[Column, str, str]]:
    """(condition, reason, faulty column) of every fault of a raw attendance line."""
    return [
        (bad_number("hours_in_care"), NUMBER_FAULT, "hours_in_care"),
        (bad_number("mins_in_care"), NUMBER_FAULT, "mins_in_care"),
        (is_blank("first_name"), "missing name", "first_name"),
        (is_blank("last_name"), "missing name", "last_name"),
        (_time_fails("check_in_time", "check_in_date"), TIME_FAULT, "check_in_time"),
        (~is_blank("check_in_date") & ~_date_reads("check_in_date"), TIME_FAULT, "check_in_date"),
        (_time_fails("check_out_time", "check_out_date"), TIME_FAULT, "check_out_time"),
        (~is_blank("check_out_date") & ~_date_reads("check_out_date"), TIME_FAULT, "check_out_date"),
    ]


def authorization_faults() -> list[tuple[Column, str, str]]:
    """(condition, reason, faulty column) of every fault of a raw authorization line."""
    return [(bad_number(c), NUMBER_FAULT, c) for c in AUTH_NUMBER_FIELDS] + [
        (is_blank("first_name"), "missing name", "first_name"),
        (is_blank("last_name"), "missing name", "last_name"),
        (is_blank("biz_name"), "missing business", "biz_name"),
        (is_blank("case_number"), "missing case number", "case_number"),
    ]


def _reason(reason: Column, detail: Column) -> Column:
    return F.struct(reason.alias("reason"), detail.cast("string").alias("detail"))


def _reasons(faults: list[tuple[Column, str, str]], *more: Column) -> Column:
    found = [F.when(condition, _reason(F.lit(reason), F.lit(column))) for condition, reason, column in faults]
    return F.array_compact(F.array(*found, *more))


def with_attendance_reasons(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Raw attendance lines with ``reasons``: line faults plus the duration fault."""
    typed = {c: parse_number(c) for c in ("hours_in_care", "mins_in_care")}
    cells = F.struct("*").alias("_line")
    timed = with_filled_lengths(lines.select("*", cells).withColumns(typed))
    length = duration_reason(policy)
    judged = timed.select("_line.*", F.when(length.isNotNull(), _reason(length, F.lit(None))).alias("_length"))
    return judged.withColumn("reasons", _reasons(attendance_faults(), F.col("_length"))).drop("_length")


def with_authorization_reasons(lines: DataFrame) -> DataFrame:
    """Raw authorization lines with ``reasons``."""
    return lines.withColumn("reasons", _reasons(authorization_faults()))


def line_faults(inputs, policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame]:
    """Current raw lines of both kinds, each with an array ``reasons`` of its faults."""
    att = current_lines(inputs.attendance, inputs.file_uploads, "attendance")
    auth = current_lines(inputs.authorizations, inputs.file_uploads, "authorizations")
    return with_attendance_reasons(att, policy), with_authorization_reasons(auth)


def _fault_counts(lines: DataFrame, source: str, faults: list[tuple[Column, str, str]], *more: Column) -> DataFrame:
    """One row per upload: ``found``, an array of its faults with their line counts, and ``more``."""
    counted = lines.groupBy(*SCOPE, "upload_id").agg(
        *[F.count_if(condition).alias(f"_fault{i}") for i, (condition, _, _) in enumerate(faults)], *more
    )
    rows = [
        F.struct(F.lit(source).alias("source"), F.lit(reason).alias("reason"), F.lit(column).alias("detail"), F.col(f"_fault{i}").alias("n"))
        for i, (_, reason, column) in enumerate(faults)
    ]
    return counted.withColumn("found", F.filter(F.array(*rows), lambda x: x["n"] > 0))


def input_violations(inputs) -> DataFrame:
    """Counts of every input fault by scope, upload, source, reason and detail.

    Line-level faults count lines (repeats included) and their detail names the faulty
    column. Two faults are not tied to a line: an eligible family with no approved days
    (detail is the case number), and a scope whose visit lines carry no usable check-out
    date. Faults are counted per upload in one pass over the lines.
    """
    visits = current_lines(inputs.attendance, inputs.file_uploads, "attendance")
    children = current_lines(inputs.authorizations, inputs.file_uploads, "authorizations")
    latest = F.max(parse_date("check_out_date")).alias("latest")
    # One row per upload, read once for the line faults and once for the scope's dates.
    shared_dir(visits.sparkSession)
    per_upload = _fault_counts(visits, "attendance", attendance_faults(), latest).checkpoint(eager=True)
    found = per_upload.select(*SCOPE, "upload_id", "found").unionByName(
        _fault_counts(children, "authorizations", authorization_faults()).select(*SCOPE, "upload_id", "found")
    )
    undated = per_upload.groupBy(*SCOPE).agg(F.max("latest").alias("latest")).where("latest IS NULL")
    # Moving days from part to full for school-age children leaves their sum as approved.
    approved = sum(F.coalesce(parse_number(c, DAYS), F.lit(0)) for c in ("full_days_approved", "part_days_approved"))
    families = (
        children.where((F.col("eligibility") == "Eligible") & F.col("case_number").isNotNull())
        .groupBy(*SCOPE, trim_ws("case_number").alias("case_number"))
        .agg(F.sum(approved).alias("approved"))
        .where("approved = 0")
    )

    def whole(rows: DataFrame, source: str, reason: str, detail: Column) -> DataFrame:
        return rows.select(
            *SCOPE,
            F.lit(None).cast("bigint").alias("upload_id"),
            F.lit(source).alias("source"),
            F.lit(reason).alias("reason"),
            detail.cast("string").alias("detail"),
            F.lit(1).cast("bigint").alias("n"),
        )

    return (
        found.select(*SCOPE, "upload_id", F.inline("found"))
        .unionByName(whole(families, "authorizations", "family without approved days", F.col("case_number")))
        .unionByName(whole(undated, "attendance", "no check-out date", F.lit(None)))
    )


# Duplicates, months and keys ---------------------------------------------------------


def duplicate_lines(inputs) -> DataFrame:
    """Uploads holding exact repeated lines, with lines, distinct lines and extra copies.

    Lines compare on every landed column, nulls equal. Both tables, every upload. Copies are
    in one upload, so lines are shuffled by upload: those of a file stay side by side, where
    they compress well, and both counts are made in place.
    """
    def per_upload(lines: DataFrame, source: str) -> DataFrame:
        copies = lines.repartition("upload_id").groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))
        return (
            copies.groupBy("upload_id")
            .agg(F.sum("_copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"))
            .withColumn("source", F.lit(source))
        )

    counts = per_upload(inputs.authorizations, "authorizations").unionByName(
        per_upload(inputs.attendance, "attendance")
    )
    uploads = inputs.file_uploads.select("upload_id", "provider_id", "billing_month")
    return (
        counts.withColumn("extra_copies", F.col("lines") - F.col("distinct_lines"))
        .where(F.col("extra_copies") > 0)
        .join(uploads, "upload_id", "left")
        .select("source", "upload_id", "provider_id", "billing_month", "lines", "distinct_lines", "extra_copies")
    )


def late_visit_lines(clean_visits: DataFrame) -> DataFrame:
    """Visit lines whose check-in month differs from their file's billing month."""
    visit_month = F.date_format("check_in_date", "yyyy-MM")
    direction = F.when(visit_month < F.col("billing_month"), "earlier").when(
        visit_month > F.col("billing_month"), "later"
    )
    return (
        clean_visits.where(F.col("check_in_date").isNotNull())
        .select(*SCOPE, "upload_id", direction.alias("direction"), visit_month.alias("visit_month"))
        .where(F.col("direction").isNotNull())
        .groupBy(*SCOPE, "upload_id", "direction", "visit_month")
        .agg(F.count(F.lit(1)).alias("n"))
    )


LINE_MONTH = r"^([0-9]{1,2})/([0-9]{4})$"


def line_month(col: str = "line_billing_month") -> Column:
    """A line's own 'MM/YYYY' billing-month cell as 'YYYY-MM'; null when unreadable."""
    t = trim_ws(col)
    mm = F.regexp_extract(t, LINE_MONTH, 1)
    yyyy = F.regexp_extract(t, LINE_MONTH, 2)
    month = mm.try_cast("int")
    ok = t.rlike(LINE_MONTH) & (month >= 1) & (month <= 12)
    return F.when(ok, F.concat(yyyy, F.lit("-"), F.lpad(mm, 2, "0")))


def billing_month_mismatch(authorizations: DataFrame, file_uploads: DataFrame) -> DataFrame:
    """Authorization lines whose billing-month cell disagrees with their file's month."""
    lines = current_lines(authorizations, file_uploads, "authorizations")
    lm = line_month()
    return (
        lines.select(*SCOPE, "upload_id", lm.alias("line_month"))
        .where(F.col("line_month").isNull() | (F.col("line_month") != F.col("billing_month")))
        .groupBy(*SCOPE, "upload_id", "line_month")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def unmatched_visits(rollup: DataFrame, clean_auth: DataFrame) -> DataFrame:
    """Children with visits but no authorization line of the same key in the scope."""
    keys = clean_auth.where(F.col("child_id").isNotNull()).select(*SCOPE, "child_id").distinct()
    return (
        rollup.where(F.col("keyed"))
        .join(keys, [*SCOPE, "child_id"], "left_anti")
        .select(*SCOPE, "child_id", "sample_name", "visit_lines", "full_days_attended", "part_days_attended")
    )


def authorized_without_visits(clean_auth: DataFrame, attended: DataFrame) -> DataFrame:
    """Eligible authorization lines whose child has no visit line in the scope."""
    seen = attended.select(*SCOPE, "child_id")
    return (
        clean_auth.where(F.col("eligibility") == "Eligible")
        .join(seen, [*SCOPE, "child_id"], "left_anti")
        .select(*SCOPE, "child_id", "name", "case_number", "full_days_approved", "part_days_approved")
    )


def child_key_collisions(clean_auth_with_birth: DataFrame) -> DataFrame:
    """Child keys that several different children share in a scope.

    A child is a distinct (trimmed name, trimmed case number, date of birth as written).
    """
    children = (
        clean_auth_with_birth.where(F.col("child_id").isNotNull())
        .select(*SCOPE, "child_id", "name", "case_number", "date_of_birth")
        .distinct()
    )
    return (
        children.groupBy(*SCOPE, "child_id")
        .agg(F.count(F.lit(1)).alias("n_children"), F.array_sort(F.collect_set("name")).alias("names"))
        .where(F.col("n_children") > 1)
    )


# Registry and uploads ----------------------------------------------------------------


def provider_registry_mismatch(clean_auth: DataFrame, registry: DataFrame) -> DataFrame:
    """Authorization lines whose business name differs from the registered name."""
    reg = registry.select("provider_id", trim_ws("biz_name").alias("registry_name"))
    return (
        clean_auth.join(reg, "provider_id")
        .where(F.col("biz_name").isNull() | (F.col("biz_name") != F.col("registry_name")))
        .groupBy(*SCOPE, "biz_name", "registry_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(*SCOPE, "biz_name", "registry_name", "n")
    )


def unregistered_senders(inputs) -> DataFrame:
    """Senders missing from the registry, with their uploads and line counts."""
    reg = inputs.registry().select("provider_id")
    senders = (
        inputs.file_uploads.join(reg, "provider_id", "left_anti")
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.min("uploaded_at").alias("first_upload_at"),
            F.max("uploaded_at").alias("last_upload_at"),
        )
    )
    auth = inputs.authorizations.groupBy("provider_id").agg(F.count(F.lit(1)).alias("authorization_lines"))
    att = inputs.attendance.groupBy("provider_id").agg(F.count(F.lit(1)).alias("attendance_lines"))
    return (
        senders.join(auth, "provider_id", "left")
        .join(att, "provider_id", "left")
        .select(
            "provider_id",
            "uploads",
            "first_upload_at",
            "last_upload_at",
            F.coalesce("authorization_lines", F.lit(0).cast("bigint")).alias("authorization_lines"),
            F.coalesce("attendance_lines", F.lit(0).cast("bigint")).alias("attendance_lines"),
        )
    )


def uploads_after_closure(file_uploads: DataFrame, registry: DataFrame) -> DataFrame:
    """Uploads for billing months that begin after the provider closed."""
    reg = registry.where(F.col("closed_on").isNotNull()).select("provider_id", "closed_on")
    return (
        file_uploads.join(reg, "provider_id")
        .where(F.col("closed_on") < month_start("billing_month"))
        .select("upload_id", "provider_id", "kind", "billing_month", "closed_on")
    )


def missing_monthly_files(file_uploads: DataFrame) -> DataFrame:
    """Scopes that sent one of the two monthly spreadsheets but not the other."""
    per_scope = file_uploads.groupBy(*SCOPE).agg(
        F.count_distinct(F.when(F.col("kind") == "authorizations", F.col("file_name"))).alias("_auth"),
        F.count_distinct(F.when(F.col("kind") == "attendance", F.col("file_name"))).alias("_att"),
    )
    return per_scope.where((F.col("_auth") == 0) != (F.col("_att") == 0)).select(
        *SCOPE,
        F.when(F.col("_auth") == 0, "authorizations").otherwise("attendance").alias("missing_kind"),
        F.greatest("_auth", "_att").alias("present_files"),
    )


# Overlaps ----------------------------------------------------------------------------


def overlapping_visits(clean_visits: DataFrame) -> DataFrame:
    """Children with visit lines that overlap in time, counted without pairing lines.

    A sweep over each child's start and end events gives, for every line, how many
    lines overlap it: starts before its end minus ends at or before its start. Ends
    sort before starts at the same instant, so touching visits do not overlap, and
    zero-length visits at one instant are corrected for. Pairs are half the sum.
    """
    key = [*SCOPE, "child_id"]
    # Numbered before they are filtered: the filter then stays above the parsing of the
    # clock times, instead of parsing each line again below it.
    numbered = clean_visits.select(*key, "check_in", "check_out", F.monotonically_increasing_id().alias("_line"))
    lines = numbered.where(
        F.col("child_id").isNotNull()
        & F.col("check_in").isNotNull()
        & F.col("check_out").isNotNull()
        & (F.col("check_out") >= F.col("check_in"))
    )
    events = lines.select(
        *key,
        "_line",
        F.inline(
            F.array(
                F.struct(F.col("check_out").alias("t"), F.lit(0).alias("kind")),
                F.struct(F.col("check_in").alias("t"), F.lit(1).alias("kind")),
            )
        ),
    )
    order = Window.partitionBy(*key).orderBy("t", "kind", "_line").rowsBetween(Window.unboundedPreceding, 0)
    # Ends at an instant come first, so the running start count at an end event counts
    # only starts strictly before it, and the running end count at a start event
    # counts every end at or before it.
    swept = events.withColumns(
        {
            "_starts": F.sum(F.when(F.col("kind") == 1, 1).otherwise(0)).over(order),
            "_ends": F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(order),
        }
    )
    per_line = swept.groupBy(*key, "_line").agg(
        F.max(F.when(F.col("kind") == 0, F.col("_starts") - F.when(F.col("kind") == 1, 1).otherwise(0))).alias(
            "_starts_before_end"
        ),
        F.max(F.when(F.col("kind") == 1, F.col("_ends"))).alias("_ends_by_start"),
        F.min("t").alias("_in"),
        F.max("t").alias("_out"),
    )
    zero = Window.partitionBy(*key, "_in")
    per_line = per_line.withColumn(
        "_zero_here", F.sum(F.when(F.col("_in") == F.col("_out"), 1).otherwise(0)).over(zero)
    )
    overlaps = (
        F.col("_starts_before_end")
        - (F.col("_ends_by_start") - F.when(F.col("_in") == F.col("_out"), F.col("_zero_here")).otherwise(0))
        - F.when(F.col("_in") < F.col("_out"), 1).otherwise(0)
    )
    return (
        per_line.withColumn("_overlaps", overlaps)
        .groupBy(*key)
        .agg(
            (F.sum("_overlaps") / 2).cast("bigint").alias("pairs"),
            F.count_if(F.col("_overlaps") > 0).alias("lines_involved"),
        )
        .where(F.col("pairs") > 0)
    )


# Re-sent files -----------------------------------------------------------------------

COMPARED_FIELDS = (
    "copay_per_child",
    "eligibility",
    "family_copay",
    "full_day_quality_add_on",
    "full_day_rate",
    "full_days_approved",
    "part_day_quality_add_on",
    "part_day_rate",
    "part_days_approved",
    "school_age",
)


def resend_pairs(file_uploads: DataFrame, kind: str = "authorizations") -> DataFrame:
    """Each upload that replaced another of its file key, with the latest earlier one."""
    w = Window.partitionBy(*FILE_KEY).orderBy("uploaded_at", "upload_id")
    return (
        file_uploads.where(F.col("kind") == kind)
        .select(*FILE_KEY, "upload_id", F.lag("upload_id").over(w).alias("replaced_upload_id"))
        .where(F.col("replaced_upload_id").isNotNull())
    )


def resent_uploads(file_uploads: DataFrame) -> DataFrame:
    """Ids of the authorization uploads that replaced another or were replaced."""
    pairs = resend_pairs(file_uploads)
    return pairs.select(F.explode(F.array("upload_id", "replaced_upload_id")).alias("upload_id")).distinct()


def resend_changes(clean_all_auth: DataFrame, file_uploads: DataFrame) -> DataFrame:
    """Children added, removed or changed by a re-sent authorization file.

    ``clean_all_auth`` holds typed, trimmed lines of at least the ``resent_uploads``.
    Each side is reduced to one row per (upload, case number, child key) holding the
    sorted distinct values of every compared column, then the two uploads are compared
    with one null-safe full outer join per pair of uploads.
    """
    def as_text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))

    sides = clean_all_auth.groupBy("upload_id", "case_number", "child_id").agg(
        *[F.array_sort(F.collect_set(as_text(c))).alias(c) for c in COMPARED_FIELDS]
    )
    pairs = resend_pairs(file_uploads)
    new = sides.join(pairs.select("upload_id", "replaced_upload_id", "provider_id", "billing_month"), "upload_id")
    old = sides.join(
        pairs.select(F.col("upload_id").alias("_new_id"), F.col("replaced_upload_id").alias("upload_id")),
        "upload_id",
    )
    n, o = new.alias("n"), old.alias("o")
    cond = [
        F.col("n.upload_id") == F.col("o._new_id"),
        F.col("n.case_number").eqNullSafe(F.col("o.case_number")),
        F.col("n.child_id").eqNullSafe(F.col("o.child_id")),
    ]
    joined = (
        # Old-only keys still need the pair's ids and scope, so they come from ``pairs``.
        n.join(o, cond, "full_outer")
    )
    changed = F.filter(
        F.array(*[F.when(~F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")), F.lit(c)) for c in COMPARED_FIELDS]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("o.upload_id").isNull(), "added")
        .when(F.col("n.upload_id").isNull(), "removed")
        .when(F.size(changed) > 0, "changed")
    )
    out = joined.select(
        F.coalesce(F.col("n.upload_id"), F.col("o._new_id")).alias("upload_id"),
        F.coalesce(F.col("n.case_number"), F.col("o.case_number")).alias("case_number"),
        F.coalesce(F.col("n.child_id"), F.col("o.child_id")).alias("child_id"),
        change.alias("change"),
        F.when(F.col("o.upload_id").isNull() | F.col("n.upload_id").isNull(), F.array().cast("array<string>"))
        .otherwise(changed)
        .alias("changed_fields"),
    ).where(F.col("change").isNotNull())
    return out.join(pairs.select("upload_id", "replaced_upload_id", "provider_id", "billing_month"), "upload_id").select(
        "upload_id", "replaced_upload_id", "provider_id", "billing_month", "case_number", "child_id", "change", "changed_fields"
    )
