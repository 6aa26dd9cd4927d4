"""The forecast rules restated as DuckDB SQL, one statement per query, for cross-checks.

Each constant is a single SELECT over views named after the landed tables
(file_uploads, authorizations, attendance, care_providers). They state the rules
directly, line by line, so tests can compare the Spark plans against an independent
engine. They are not used by the jobs themselves.
"""

from __future__ import annotations

# Unicode white space at either end of a cell (tabs and no-break spaces included).
_WS = r"'^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$'"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, {_WS}, '', 'g')"


def _num(x: str, t: str) -> str:
    return f"CASE WHEN regexp_full_match({_trim(x)}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({_trim(x)} AS {t}) END"


def _bad(x: str, t: str) -> str:
    return f"COALESCE({_trim(x)} <> '' AND ({_num(x, t)}) IS NULL, false)"


def _key(first: str, last: str) -> str:
    return f"(regexp_replace({first}, '[^A-Za-z]+', '', 'g') || regexp_replace({last}, '[^A-Za-z]+', '', 'g'))"


def _clock(time: str, date: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({time}, '(0?[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]') "
        f"AND regexp_full_match({date}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({time} || ' ' || {date}, '%I:%M %p %m/%d/%Y') END"
    )


def _date(x: str) -> str:
    t = _trim(x)
    return (
        f"COALESCE(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    )


_MONEY = "DECIMAL(12,4)"
_DAYS = "DECIMAL(9,2)"
_OUT = "DECIMAL(18,6)"

# Shared steps, from uploads to priced children.
BASE_CTES = f"""
cur AS (
  SELECT provider_id, kind, billing_month, file_name, upload_id, uploaded_at, replaced FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id, kind, billing_month, file_name
                                 ORDER BY uploaded_at DESC, upload_id DESC) AS rn,
           CAST(count(*) OVER (PARTITION BY provider_id, kind, billing_month, file_name) - 1 AS INTEGER) AS replaced
    FROM file_uploads) WHERE rn = 1
),
scopes AS (SELECT DISTINCT provider_id, billing_month FROM cur),
att_raw AS (
  SELECT a.*, c.billing_month FROM attendance a JOIN cur c ON a.upload_id = c.upload_id AND c.kind = 'attendance'
),
auth_raw AS (
  SELECT z.* EXCLUDE (billing_month), z.billing_month AS line_billing_month, c.billing_month
  FROM authorizations z JOIN cur c ON z.upload_id = c.upload_id AND c.kind = 'authorizations'
),
visits AS (
  SELECT a.provider_id, c.billing_month, a.upload_id,
         {_trim('a.first_name')} AS first_name, {_trim('a.last_name')} AS last_name,
         {_clock('a.check_in_time', 'a.check_in_date')} AS check_in,
         {_clock('a.check_out_time', 'a.check_out_date')} AS check_out,
         {_date('a.check_in_date')} AS check_in_date,
         {_date('a.check_out_date')} AS check_out_date,
         {_num('a.hours_in_care', 'DOUBLE')} AS typed_hours,
         {_num('a.mins_in_care', 'DOUBLE')} AS typed_mins
  FROM attendance a JOIN cur c ON a.upload_id = c.upload_id AND c.kind = 'attendance'
),
visits2 AS (
  SELECT *, {_key('first_name', 'last_name')} AS child_id, first_name || ' ' || last_name AS visit_name,
         ((date_diff('minute', check_in, check_out) % 1440) + 1440) % 1440 AS wrapped
  FROM visits
),
units AS (
  SELECT *, COALESCE(typed_hours, CAST(floor(wrapped / 60) AS DOUBLE)) AS hours_in_care,
            COALESCE(typed_mins, CAST(wrapped % 60 AS DOUBLE)) AS mins_in_care
  FROM visits2
),
units2 AS (
  SELECT *, hours_in_care + mins_in_care / 60.0 AS h FROM units
),
units3 AS (
  SELECT *, CAST(CASE WHEN h < 5 THEN 0 WHEN h < 17 THEN 1 WHEN h <= 24 THEN 2 END AS INTEGER) AS full_units,
            CAST(CASE WHEN h < 5 OR (h > 12 AND h < 17) THEN 1 ELSE 0 END AS INTEGER) AS part_units
  FROM units2
),
attended AS (
  SELECT provider_id, billing_month, child_id,
         CAST(COALESCE(sum(full_units), 0) AS BIGINT) AS full_days_attended,
         CAST(COALESCE(sum(part_units), 0) AS BIGINT) AS part_days_attended,
         CAST(count(*) AS BIGINT) AS visit_lines
  FROM units3 WHERE child_id IS NOT NULL GROUP BY ALL
),
latest AS (
  SELECT provider_id, billing_month, max(check_out_date) AS latest_date FROM units3 GROUP BY ALL
),
ctx AS (
  SELECT s.provider_id, s.billing_month, l.latest_date,
         strftime(l.latest_date, '%b %d %Y') AS as_of_label,
         CAST(day(last_day(l.latest_date)) AS INTEGER) AS days_in_month,
         CAST(day(last_day(l.latest_date)) - day(l.latest_date) AS INTEGER) AS days_left
  FROM scopes s LEFT JOIN latest l USING (provider_id, billing_month)
),
ctx2 AS (
  SELECT *, CAST(ceil(days_in_month / 2) AS INTEGER) AS days_req_for_warnings,
         COALESCE((days_in_month - days_left) / days_in_month < 0.5, true) AS is_data_insufficient
  FROM ctx
),
auth AS (
  SELECT z.provider_id, c.billing_month, z.upload_id,
         {_trim('z.biz_name')} AS biz_name, {_trim('z.first_name')} AS first_name,
         {_trim('z.last_name')} AS last_name, z.school_age, {_trim('z.case_number')} AS case_number,
         z.eligibility, z.date_of_birth,
         COALESCE({_num('z.full_days_approved', _DAYS)}, 0) AS full_days_approved,
         COALESCE({_num('z.part_days_approved', _DAYS)}, 0) AS part_days_approved,
         {_num('z.family_copay', _MONEY)} AS family_copay,
         {_num('z.full_day_rate', _MONEY)} AS full_day_rate,
         {_num('z.full_day_quality_add_on', _MONEY)} AS full_day_quality_add_on,
         {_num('z.part_day_rate', _MONEY)} AS part_day_rate,
         {_num('z.part_day_quality_add_on', _MONEY)} AS part_day_quality_add_on,
         {_num('z.copay_per_child', _MONEY)} AS copay_per_child
  FROM authorizations z JOIN cur c ON z.upload_id = c.upload_id AND c.kind = 'authorizations'
),
auth2 AS (
  SELECT *, first_name || ' ' || last_name AS name, {_key('first_name', 'last_name')} AS child_id FROM auth
),
awa AS (
  SELECT a.*, COALESCE(d.full_days_attended, 0) AS df0, COALESCE(d.part_days_attended, 0) AS dp0
  FROM auth2 a LEFT JOIN attended d USING (provider_id, billing_month, child_id)
),
capped0 AS (
  SELECT *, CASE WHEN school_age = 'Yes' AND df0 > full_days_approved THEN df0 - full_days_approved ELSE 0 END AS extra
  FROM awa WHERE eligibility = 'Eligible'
),
capped1 AS (
  SELECT *, CAST(full_days_approved + extra AS {_DAYS}) AS af, CAST(part_days_approved - extra AS {_DAYS}) AS ap
  FROM capped0
),
capped AS (
  SELECT *, CAST(least(df0, af) AS {_DAYS}) AS df, CAST(least(dp0, ap) AS {_DAYS}) AS dp FROM capped1
),
fam AS (
  SELECT provider_id, billing_month, case_number, count(*) AS n_children,
         CAST(sum(af) AS DECIMAL(18,2)) AS ffa, CAST(sum(ap) AS DECIMAL(18,2)) AS fpa,
         CAST(sum(df) AS DECIMAL(18,2)) AS ffd, CAST(sum(dp) AS DECIMAL(18,2)) AS fpd
  FROM capped WHERE case_number IS NOT NULL GROUP BY ALL
),
fam2 AS (
  SELECT *, ffa + fpa AS fa, ffd + fpd AS fd,
         CASE WHEN CAST(ffa + fpa AS DOUBLE) <> 0 THEN CAST(ffd + fpd AS DOUBLE) / CAST(ffa + fpa AS DOUBLE) END AS rate
  FROM fam
),
kids AS (
  SELECT c.*, f.n_children, f.fa, f.fd, f.rate, x.days_in_month AS m, x.days_left AS l
  FROM capped c
  LEFT JOIN fam2 f ON c.provider_id = f.provider_id AND c.billing_month = f.billing_month
                   AND c.case_number = f.case_number
  LEFT JOIN ctx2 x ON c.provider_id = x.provider_id AND c.billing_month = x.billing_month
),
kids2 AS (
  SELECT *, COALESCE((m - l) / m, 0.0) AS elapsed FROM kids
),
risk AS (
  SELECT *, CASE
    WHEN elapsed < 0.5 THEN 'Not enough info'
    WHEN rate >= CAST(0.495 AS DOUBLE) AND ((af > 0 AND df > 0 AND (ap = 0 OR (ap > 0 AND dp > 0)))
                                            OR (af = 0 AND ap > 0 AND dp > 0)) THEN 'Sure bet'
    WHEN CAST(0.495 AS DOUBLE) * CAST(fa AS DOUBLE) - CAST(fd AS DOUBLE) > CAST(n_children * l AS DOUBLE) THEN 'Not met'
    WHEN CAST(fd AS DOUBLE) / NULLIF(elapsed * CAST(fa AS DOUBLE), 0) < CAST(0.495 AS DOUBLE) THEN 'At risk'
    ELSE 'On track' END AS attendance_category
  FROM kids2
),
pay AS (
  SELECT *,
    CAST(CASE WHEN rate >= CAST(0.495 AS DOUBLE) THEN (CASE WHEN df > 0 THEN af ELSE 0 END) ELSE df END AS {_DAYS}) AS min_f,
    CAST(CASE WHEN rate >= CAST(0.495 AS DOUBLE) THEN (CASE WHEN dp > 0 THEN ap ELSE 0 END) ELSE dp END AS {_DAYS}) AS min_p,
    CAST(CASE WHEN attendance_category = 'Not met' THEN df + least(l, af - df) ELSE af END AS {_DAYS}) AS potential_f,
    CAST(CASE WHEN attendance_category = 'Not met'
              THEN (CASE WHEN af - df < l THEN dp + least(l - (af - df), ap - dp) ELSE dp END)
              ELSE ap END AS {_DAYS}) AS potential_p,
    af AS max_f, ap AS max_p
  FROM risk
),
priced AS (
  SELECT *,
    CAST(min_f * full_day_rate + min_p * part_day_rate AS {_OUT}) AS min_base,
    CAST(min_f * full_day_quality_add_on + min_p * part_day_quality_add_on AS {_OUT}) AS min_add,
    CAST(potential_f * full_day_rate + potential_p * part_day_rate AS {_OUT}) AS potential_base,
    CAST(potential_f * full_day_quality_add_on + potential_p * part_day_quality_add_on AS {_OUT}) AS potential_add,
    CAST(max_f * full_day_rate + max_p * part_day_rate AS {_OUT}) AS max_base,
    CAST(max_f * full_day_quality_add_on + max_p * part_day_quality_add_on AS {_OUT}) AS max_add
  FROM pay
),
fam_rev AS (
  SELECT provider_id, billing_month, case_number,
         CAST(COALESCE(sum(min_base), 0) AS {_OUT}) AS min_fam,
         CAST(COALESCE(sum(potential_base), 0) AS {_OUT}) AS potential_fam,
         CAST(COALESCE(sum(max_base), 0) AS {_OUT}) AS max_fam
  FROM priced WHERE case_number IS NOT NULL GROUP BY ALL
),
netted AS (
  SELECT p.*, COALESCE(r.min_fam, 0) AS min_fam, COALESCE(r.potential_fam, 0) AS potential_fam,
    COALESCE(r.max_fam, 0) AS max_fam,
    CAST(CASE WHEN p.family_copay > COALESCE(r.min_fam, 0) THEN p.min_add ELSE p.min_base + p.min_add - p.copay_per_child END AS {_OUT}) AS min_revenue,
    CAST(CASE WHEN p.family_copay > COALESCE(r.potential_fam, 0) THEN p.potential_add
              ELSE p.potential_base + p.potential_add - p.copay_per_child END AS {_OUT}) AS potential_revenue,
    CAST(CASE WHEN p.family_copay > COALESCE(r.max_fam, 0) THEN p.max_add ELSE p.max_base + p.max_add - p.copay_per_child END AS {_OUT}) AS max_revenue,
    CAST(CASE WHEN p.school_age = 'Yes' AND p.ap > p.dp
              THEN (p.ap - p.dp) * (p.full_day_rate + p.full_day_quality_add_on - p.part_day_rate - p.part_day_quality_add_on)
              ELSE 0 END AS {_OUT}) AS e_learning_revenue_potential
  FROM priced p LEFT JOIN fam_rev r ON p.provider_id = r.provider_id AND p.billing_month = r.billing_month
                                   AND p.case_number = r.case_number
),
forecast AS (
  SELECT provider_id, billing_month, name, case_number, biz_name, attendance_category, rate AS attendance_rate,
         min_revenue, potential_revenue, max_revenue, e_learning_revenue_potential
  FROM netted
  UNION ALL
  SELECT provider_id, billing_month, name, case_number, biz_name, 'Case expired', CAST(NULL AS DOUBLE),
         CAST(0 AS {_OUT}), CAST(0 AS {_OUT}), CAST(0 AS {_OUT}), CAST(0 AS {_OUT})
  FROM auth2 WHERE eligibility = 'Ineligible'
)
"""


def _with(select: str) -> str:
    return f"WITH {BASE_CTES.strip()}\n{select.strip()}\n"


CURRENT_UPLOADS_SQL = _with(
    "SELECT provider_id, kind, billing_month, file_name, upload_id, uploaded_at, replaced FROM cur"
)

ATTENDED_DAYS_SQL = _with("SELECT * FROM attended")

PERIOD_CONTEXT_SQL = _with(
    """SELECT provider_id, billing_month, latest_date, as_of_label, days_in_month, days_left,
       days_req_for_warnings, is_data_insufficient FROM ctx2"""
)

VISIT_BILLING_UNITS_SQL = _with(
    """SELECT provider_id, billing_month, upload_id, child_id, check_in_date, check_out_date,
       hours_in_care, mins_in_care, full_units, part_units FROM units3"""
)

FAMILY_ATTENDANCE_RATE_SQL = _with(
    """SELECT provider_id, billing_month, case_number, n_children,
       ffa AS family_full_days_approved, fpa AS family_part_days_approved,
       ffd AS family_full_days_attended, fpd AS family_part_days_attended,
       fa AS family_total_days_approved, fd AS family_total_days_attended, rate AS attendance_rate
       FROM fam2"""
)

ATTENDANCE_RISK_SQL = _with(
    "SELECT provider_id, billing_month, child_id, name, case_number, attendance_category FROM risk"
)

CHILD_FORECAST_SQL = _with("SELECT * FROM forecast")

EXPIRED_CASES_SQL = _with("SELECT * FROM forecast WHERE attendance_category = 'Case expired'")

DROPPED_CHILDREN_SQL = _with(
    """SELECT provider_id, billing_month, upload_id, name, case_number, eligibility FROM auth2
       WHERE eligibility IS NULL OR eligibility NOT IN ('Eligible', 'Ineligible')"""
)

RISK_SUMMARY_SQL = _with(
    """SELECT f.provider_id, f.billing_month, c.attendance_category,
       CASE WHEN x.is_data_insufficient THEN NULL
            ELSE CAST(count(*) FILTER (WHERE f.attendance_category = c.attendance_category) AS BIGINT) END AS count,
       CASE WHEN x.is_data_insufficient THEN NULL
            ELSE count(*) FILTER (WHERE f.attendance_category = c.attendance_category)
                 / NULLIF(count(*) FILTER (WHERE f.attendance_category <> 'Case expired'), 0) END AS percentage
       FROM forecast f
       CROSS JOIN (VALUES ('Sure bet'), ('On track'), ('At risk'), ('Not met')) AS c(attendance_category)
       JOIN ctx2 x ON f.provider_id = x.provider_id AND f.billing_month = x.billing_month
       GROUP BY f.provider_id, f.billing_month, c.attendance_category, x.is_data_insufficient"""
)

REVENUE_TOTALS_SQL = _with(
    f"""SELECT provider_id, billing_month,
       CAST(COALESCE(sum(min_revenue), 0) AS {_OUT}) AS min_revenue_total,
       CAST(COALESCE(sum(potential_revenue), 0) AS {_OUT}) AS potential_revenue_total,
       CAST(COALESCE(sum(max_revenue), 0) AS {_OUT}) AS max_revenue_total,
       CAST(COALESCE(sum(e_learning_revenue_potential), 0) AS {_OUT}) AS e_learning_revenue_total,
       CAST(COALESCE(sum(potential_revenue), 0) - COALESCE(sum(min_revenue), 0) AS {_OUT}) AS min_potential_delta,
       CAST(COALESCE(sum(max_revenue), 0) - COALESCE(sum(potential_revenue), 0) AS {_OUT}) AS potential_max_delta
       FROM forecast GROUP BY ALL"""
)

SCAN_ATTENDANCE_SQL = _with(
    f"""SELECT provider_id, billing_month, upload_id, first_name, last_name, check_in_time, check_in_date,
       check_out_time, check_out_date, {_num('hours_in_care', 'DOUBLE')} AS hours_in_care,
       {_num('mins_in_care', 'DOUBLE')} AS mins_in_care,
       {_bad('hours_in_care', 'DOUBLE')} OR {_bad('mins_in_care', 'DOUBLE')} AS bad_number
       FROM att_raw"""
)

CLEAN_ATTENDANCE_SQL = _with(
    """SELECT provider_id, billing_month, upload_id, child_id, first_name, last_name, check_in, check_out,
       check_in_date, check_out_date, hours_in_care, mins_in_care FROM units"""
)

CLEAN_AUTHORIZATIONS_SQL = _with(
    """SELECT provider_id, billing_month, upload_id, child_id, name, biz_name, first_name, last_name, school_age,
       case_number, eligibility, full_days_approved, part_days_approved, family_copay, full_day_rate,
       full_day_quality_add_on, part_day_rate, part_day_quality_add_on, copay_per_child FROM auth2"""
)

AUTHORIZATIONS_WITH_ATTENDANCE_SQL = _with(
    """SELECT provider_id, billing_month, upload_id, child_id, name, case_number, eligibility, school_age,
       full_days_approved, part_days_approved, df0 AS full_days_attended, dp0 AS part_days_attended FROM awa"""
)

CAPPED_ATTENDANCE_SQL = _with(
    """SELECT provider_id, billing_month, child_id, name, case_number, school_age, af AS adj_full_days_approved,
       ap AS adj_part_days_approved, df AS capped_full_attended, dp AS capped_part_attended FROM capped"""
)

PAYABLE_DAYS_SQL = _with(
    """SELECT provider_id, billing_month, child_id, name, case_number, s.scenario,
       CASE s.scenario WHEN 'min' THEN min_f WHEN 'potential' THEN potential_f ELSE max_f END AS payable_full_days,
       CASE s.scenario WHEN 'min' THEN min_p WHEN 'potential' THEN potential_p ELSE max_p END AS payable_part_days
       FROM pay CROSS JOIN (VALUES ('min'), ('potential'), ('max')) AS s(scenario)"""
)

SCENARIO_REVENUE_SQL = _with(
    """SELECT provider_id, billing_month, child_id, name, case_number, s.scenario,
       CASE s.scenario WHEN 'min' THEN min_base WHEN 'potential' THEN potential_base ELSE max_base END AS base_revenue,
       CASE s.scenario WHEN 'min' THEN min_add WHEN 'potential' THEN potential_add ELSE max_add END AS quality_add_on,
       CASE s.scenario WHEN 'min' THEN min_fam WHEN 'potential' THEN potential_fam ELSE max_fam END
         AS family_base_revenue,
       CASE s.scenario WHEN 'min' THEN min_revenue WHEN 'potential' THEN potential_revenue ELSE max_revenue END
         AS net_revenue
       FROM netted CROSS JOIN (VALUES ('min'), ('potential'), ('max')) AS s(scenario)"""
)

UNMATCHED_VISITS_SQL = _with(
    """SELECT u.provider_id, u.billing_month, u.child_id, min(u.visit_name) AS sample_name,
       CAST(count(*) AS BIGINT) AS visit_lines,
       CAST(COALESCE(sum(u.full_units), 0) AS BIGINT) AS full_days_attended,
       CAST(COALESCE(sum(u.part_units), 0) AS BIGINT) AS part_days_attended
       FROM units3 u
       WHERE u.child_id IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM auth2 a WHERE a.provider_id = u.provider_id AND a.billing_month = u.billing_month
                                 AND a.child_id = u.child_id)
       GROUP BY ALL"""
)

AUTHORIZED_WITHOUT_VISITS_SQL = _with(
    """SELECT a.provider_id, a.billing_month, a.child_id, a.name, a.case_number, a.full_days_approved,
       a.part_days_approved FROM auth2 a
       WHERE a.eligibility = 'Eligible' AND NOT EXISTS (
         SELECT 1 FROM units3 u WHERE u.provider_id = a.provider_id AND u.billing_month = a.billing_month
                                  AND u.child_id = a.child_id)"""
)

NEGATIVE_REVENUE_CHILDREN_SQL = _with(
    """SELECT provider_id, billing_month, name, case_number, attendance_category, min_revenue, potential_revenue,
       max_revenue FROM forecast WHERE min_revenue < 0 OR potential_revenue < 0 OR max_revenue < 0"""
)

NEGATIVE_PART_DAY_ADJUSTMENTS_SQL = _with(
    """SELECT provider_id, billing_month, child_id, name, case_number, full_days_approved, part_days_approved,
       df0 AS full_days_attended, af AS adj_full_days_approved, ap AS adj_part_days_approved,
       dp AS capped_part_attended FROM capped WHERE ap < 0"""
)

COPAY_EXCEEDS_BASE_SQL = _with(
    """SELECT * FROM (
         SELECT provider_id, billing_month, case_number, name, s.scenario, family_copay,
           CASE s.scenario WHEN 'min' THEN min_fam WHEN 'potential' THEN potential_fam ELSE max_fam END
             AS family_base_revenue,
           CASE s.scenario WHEN 'min' THEN min_add WHEN 'potential' THEN potential_add ELSE max_add END
             AS quality_add_on
         FROM netted CROSS JOIN (VALUES ('min'), ('potential'), ('max')) AS s(scenario))
       WHERE family_copay > family_base_revenue"""
)

E_LEARNING_CANDIDATES_SQL = _with(
    f"""SELECT provider_id, billing_month, child_id, name, case_number,
       CAST(ap - dp AS {_DAYS}) AS unused_part_days,
       CAST((ap - dp) * (full_day_rate + full_day_quality_add_on - part_day_rate - part_day_quality_add_on)
            AS {_OUT}) AS upside
       FROM capped WHERE school_age = 'Yes' AND ap - dp > 0"""
)

LATE_VISIT_LINES_SQL = _with(
    """SELECT provider_id, billing_month, upload_id,
       CASE WHEN strftime(check_in_date, '%Y-%m') < billing_month THEN 'earlier' ELSE 'later' END AS direction,
       strftime(check_in_date, '%Y-%m') AS visit_month, CAST(count(*) AS BIGINT) AS n
       FROM visits WHERE check_in_date IS NOT NULL AND strftime(check_in_date, '%Y-%m') <> billing_month
       GROUP BY ALL"""
)

BILLING_MONTH_MISMATCH_SQL = _with(
    f"""SELECT provider_id, billing_month, upload_id, line_month, CAST(count(*) AS BIGINT) AS n FROM (
         SELECT provider_id, billing_month, upload_id,
           CASE WHEN regexp_full_match({_trim('line_billing_month')}, '[0-9]{{1,2}}/[0-9]{{4}}')
                 AND TRY_CAST(split_part({_trim('line_billing_month')}, '/', 1) AS INTEGER) BETWEEN 1 AND 12
                THEN split_part({_trim('line_billing_month')}, '/', 2) || '-'
                     || lpad(split_part({_trim('line_billing_month')}, '/', 1), 2, '0') END AS line_month
         FROM auth_raw)
       WHERE line_month IS NULL OR line_month <> billing_month GROUP BY ALL"""
)

COPAY_CONFLICTS_SQL = _with(
    f"""SELECT provider_id, billing_month, case_number, count(DISTINCT copay) AS n_values,
       list_sort(list(DISTINCT copay) FILTER (WHERE copay IS NOT NULL)) AS copay_values
       FROM (SELECT provider_id, billing_month, case_number, {_num('family_copay', _MONEY)} AS copay FROM auth_raw)
       WHERE case_number IS NOT NULL GROUP BY ALL HAVING count(DISTINCT copay) > 1"""
)

DURATION_VIOLATIONS_SQL = _with(
    f"""SELECT provider_id, billing_month, upload_id, first_name, last_name, check_in_time, check_in_date,
       check_out_time, check_out_date, hrs AS hours_in_care, mns AS mins_in_care,
       CASE WHEN hrs + mns / 60.0 IS NULL THEN 'unknown length' ELSE 'over 24 hours' END AS reason
       FROM (
         SELECT *, COALESCE({_num('hours_in_care', 'DOUBLE')}, CAST(floor(w / 60) AS DOUBLE)) AS hrs,
                   COALESCE({_num('mins_in_care', 'DOUBLE')}, CAST(w % 60 AS DOUBLE)) AS mns
         FROM (SELECT *, ((date_diff('minute', {_clock('check_in_time', 'check_in_date')},
                                     {_clock('check_out_time', 'check_out_date')}) % 1440) + 1440) % 1440 AS w
               FROM att_raw))
       WHERE hrs + mns / 60.0 IS NULL OR hrs + mns / 60.0 > 24"""
)

DUPLICATE_LINES_SQL = _with(
    """SELECT d.source, d.upload_id, f.provider_id, f.billing_month, d.lines, d.distinct_lines,
       d.lines - d.distinct_lines AS extra_copies FROM (
         SELECT 'authorizations' AS source, upload_id, CAST(count(*) AS BIGINT) AS lines,
                CAST(count(DISTINCT authorizations) AS BIGINT) AS distinct_lines
         FROM authorizations GROUP BY upload_id
         UNION ALL
         SELECT 'attendance', upload_id, CAST(count(*) AS BIGINT), CAST(count(DISTINCT attendance) AS BIGINT)
         FROM attendance GROUP BY upload_id) d
       LEFT JOIN file_uploads f USING (upload_id)
       WHERE d.lines > d.distinct_lines"""
)

CHILD_KEY_COLLISIONS_SQL = _with(
    """SELECT provider_id, billing_month, child_id, CAST(count(*) AS BIGINT) AS n_children,
       list_sort(list(DISTINCT name)) AS names FROM (
         SELECT DISTINCT provider_id, billing_month, child_id, name, case_number, date_of_birth FROM auth2
         WHERE child_id IS NOT NULL)
       GROUP BY ALL HAVING count(*) > 1"""
)

MISSING_MONTHLY_FILES_SQL = """
SELECT provider_id, billing_month,
       CASE WHEN n_auth = 0 THEN 'authorizations' ELSE 'attendance' END AS missing_kind,
       greatest(n_auth, n_att) AS present_files
FROM (SELECT provider_id, billing_month,
             count(DISTINCT file_name) FILTER (WHERE kind = 'authorizations') AS n_auth,
             count(DISTINCT file_name) FILTER (WHERE kind = 'attendance') AS n_att
      FROM file_uploads GROUP BY ALL)
WHERE (n_auth = 0) <> (n_att = 0)
"""

UPLOADS_AFTER_CLOSURE_SQL = """
SELECT u.upload_id, u.provider_id, u.kind, u.billing_month, p.closed_on
FROM file_uploads u JOIN care_providers p USING (provider_id)
WHERE p.closed_on IS NOT NULL AND p.closed_on < CAST(u.billing_month || '-01' AS DATE)
"""

UNREGISTERED_SENDERS_SQL = """
SELECT u.provider_id, count(*) AS uploads, min(uploaded_at) AS first_upload_at, max(uploaded_at) AS last_upload_at,
       COALESCE(any_value(z.n), 0) AS authorization_lines, COALESCE(any_value(a.n), 0) AS attendance_lines
FROM file_uploads u
LEFT JOIN (SELECT provider_id, count(*) AS n FROM authorizations GROUP BY ALL) z USING (provider_id)
LEFT JOIN (SELECT provider_id, count(*) AS n FROM attendance GROUP BY ALL) a USING (provider_id)
WHERE u.provider_id NOT IN (SELECT provider_id FROM care_providers WHERE provider_id IS NOT NULL)
GROUP BY u.provider_id
"""

PROVIDER_REGISTRY_MISMATCH_SQL = _with(
    f"""SELECT a.provider_id, a.billing_month, a.biz_name, {_trim('p.biz_name')} AS registry_name,
       CAST(count(*) AS BIGINT) AS n
       FROM auth2 a JOIN care_providers p USING (provider_id)
       WHERE a.biz_name IS NULL OR a.biz_name <> {_trim('p.biz_name')} GROUP BY ALL"""
)

_TOTALS = f"""SELECT provider_id, billing_month,
           CAST(COALESCE(sum(min_revenue), 0) AS {_OUT}) AS mn, CAST(COALESCE(sum(potential_revenue), 0) AS {_OUT}) AS pt,
           CAST(COALESCE(sum(max_revenue), 0) AS {_OUT}) AS mx,
           CAST(COALESCE(sum(e_learning_revenue_potential), 0) AS {_OUT}) AS el
         FROM forecast GROUP BY ALL"""


def _label(x: str) -> str:
    return f"'$' || CAST(CAST(round_even({x}, 0) AS DECIMAL(38,0)) AS VARCHAR)"


REVENUE_BREAKDOWN_SQL = _with(
    f"""SELECT provider_id, billing_month, 'Guaranteed revenue' AS segment, 1 AS segment_order, mn AS value,
              {_label('mn')} AS label FROM ({_TOTALS})
       UNION ALL SELECT provider_id, billing_month, 'Potential revenue', 2, CAST(pt - mn AS {_OUT}), {_label('pt')}
              FROM ({_TOTALS})
       UNION ALL SELECT provider_id, billing_month, 'Max. approved revenue', 3, CAST(mx - pt AS {_OUT}), {_label('mx')}
              FROM ({_TOTALS})
       UNION ALL SELECT provider_id, billing_month, 'Potential e-learning revenue', 4, el, {_label('el')}
              FROM ({_TOTALS})"""
)

RISK_DISTRIBUTION_BY_MONTH_SQL = _with(
    """SELECT m.billing_month, c.attendance_category,
       CAST(count(f.attendance_category) AS BIGINT) AS rows,
       count(f.attendance_category) / any_value(m.total) AS share
       FROM (SELECT billing_month, count(*) AS total FROM forecast GROUP BY ALL) m
       CROSS JOIN (VALUES ('Not enough info'), ('Sure bet'), ('On track'), ('At risk'), ('Not met'),
                          ('Case expired')) AS c(attendance_category)
       LEFT JOIN forecast f ON f.billing_month = m.billing_month AND f.attendance_category = c.attendance_category
       GROUP BY m.billing_month, c.attendance_category"""
)

FAMILY_REVENUE_ROLLUP_SQL = _with(
    f"""SELECT provider_id, billing_month, case_number, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE attendance_category = 'Case expired') AS BIGINT) AS expired_rows,
       max(attendance_rate) FILTER (WHERE attendance_category <> 'Case expired') AS attendance_rate,
       CAST(COALESCE(sum(min_revenue), 0) AS {_OUT}) AS min_revenue_total,
       CAST(COALESCE(sum(potential_revenue), 0) AS {_OUT}) AS potential_revenue_total,
       CAST(COALESCE(sum(max_revenue), 0) AS {_OUT}) AS max_revenue_total,
       CAST(COALESCE(sum(e_learning_revenue_potential), 0) AS {_OUT}) AS e_learning_revenue_total
       FROM forecast WHERE case_number IS NOT NULL GROUP BY ALL"""
)

FAMILY_RATE_HISTOGRAM_SQL = _with(
    """SELECT billing_month, band, families, families / sum(families) OVER (PARTITION BY billing_month) AS share
       FROM (
         SELECT billing_month, band, CAST(count(*) AS BIGINT) AS families FROM (
           SELECT billing_month, CASE
             WHEN rate IS NULL THEN 'null' WHEN rate < 0 THEN '<0' WHEN rate > 1 THEN '>1.0'
             ELSE printf('%.1f-%.1f', least(floor(rate * 10), 9) / 10, (least(floor(rate * 10), 9) + 1) / 10)
             END AS band
           FROM fam2)
         GROUP BY ALL)"""
)

MONTHLY_REVENUE_TREND_SQL = _with(
    f"""SELECT provider_id, billing_month, mn AS min_revenue_total, mx AS max_revenue_total,
              lag(billing_month) OVER w AS prev_billing_month,
              CAST(mn - lag(mn) OVER w AS {_OUT}) AS min_change, CAST(mx - lag(mx) OVER w AS {_OUT}) AS max_change,
              CAST(row_number() OVER w AS INTEGER) AS months_reported
       FROM ({_TOTALS}) WINDOW w AS (PARTITION BY provider_id ORDER BY billing_month)"""
)

TOP_REVENUE_AT_STAKE_SQL = _with(
    f"""SELECT billing_month, rank, provider_id, at_stake FROM (
         SELECT billing_month, provider_id, CAST(mx - mn AS {_OUT}) AS at_stake,
                CAST(row_number() OVER (PARTITION BY billing_month ORDER BY mx - mn DESC, provider_id) AS INTEGER) AS rank
         FROM ({_TOTALS}))
       WHERE rank <= 10"""
)

CONSECUTIVE_MONTHS_BELOW_THRESHOLD_SQL = _with(
    """SELECT provider_id, case_number, min(billing_month) AS first_month, max(billing_month) AS last_month,
       CAST(count(*) AS INTEGER) AS months FROM (
         SELECT provider_id, case_number, billing_month,
                CAST(split_part(billing_month, '-', 1) AS INTEGER) * 12 + CAST(split_part(billing_month, '-', 2) AS INTEGER)
                - row_number() OVER (PARTITION BY provider_id, case_number ORDER BY billing_month) AS island
         FROM fam2 WHERE rate IS NOT NULL AND rate < CAST(0.495 AS DOUBLE))
       GROUP BY provider_id, case_number, island HAVING count(*) >= 2"""
)

COUNTY_RATING_ROLLUP_SQL = _with(
    f"""SELECT CASE GROUPING(billing_month, county, qris_rating) WHEN 0 THEN 'county_rating' WHEN 1 THEN 'county'
                    WHEN 3 THEN 'month' ELSE 'all' END AS level,
       billing_month, county, qris_rating, CAST(count(DISTINCT provider_id) AS BIGINT) AS providers,
       CAST(count(*) FILTER (WHERE attendance_category <> 'Case expired') AS BIGINT) AS children,
       CAST(COALESCE(sum(min_revenue), 0) AS {_OUT}) AS min_revenue_total,
       CAST(COALESCE(sum(potential_revenue), 0) AS {_OUT}) AS potential_revenue_total,
       CAST(COALESCE(sum(max_revenue), 0) AS {_OUT}) AS max_revenue_total
       FROM forecast f LEFT JOIN (SELECT provider_id, county, qris_rating FROM care_providers) p USING (provider_id)
       GROUP BY ROLLUP (billing_month, county, qris_rating)"""
)

PROVIDER_MONTH_SUMMARY_SQL = _with(
    f"""SELECT f.provider_id, f.billing_month, any_value(p.biz_name) AS biz_name, any_value(p.county) AS county,
       any_value(p.qris_rating) AS qris_rating,
       CAST(count(*) FILTER (WHERE attendance_category <> 'Case expired') AS BIGINT) AS eligible_rows,
       CAST(count(*) FILTER (WHERE attendance_category = 'Case expired') AS BIGINT) AS expired_rows,
       CAST(count(DISTINCT case_number) FILTER (WHERE attendance_category <> 'Case expired') AS BIGINT) AS families,
       CAST(count(*) FILTER (WHERE attendance_category = 'Not enough info') AS BIGINT) AS n_not_enough_info,
       CAST(count(*) FILTER (WHERE attendance_category = 'Sure bet') AS BIGINT) AS n_sure_bet,
       CAST(count(*) FILTER (WHERE attendance_category = 'On track') AS BIGINT) AS n_on_track,
       CAST(count(*) FILTER (WHERE attendance_category = 'At risk') AS BIGINT) AS n_at_risk,
       CAST(count(*) FILTER (WHERE attendance_category = 'Not met') AS BIGINT) AS n_not_met,
       CAST(COALESCE(sum(min_revenue), 0) AS {_OUT}) AS min_revenue_total,
       CAST(COALESCE(sum(potential_revenue), 0) AS {_OUT}) AS potential_revenue_total,
       CAST(COALESCE(sum(max_revenue), 0) AS {_OUT}) AS max_revenue_total,
       CAST(COALESCE(sum(e_learning_revenue_potential), 0) AS {_OUT}) AS e_learning_revenue_total,
       any_value(x.latest_date) AS as_of_date
       FROM forecast f LEFT JOIN care_providers p ON f.provider_id = p.provider_id
       LEFT JOIN ctx2 x ON f.provider_id = x.provider_id AND f.billing_month = x.billing_month
       GROUP BY f.provider_id, f.billing_month"""
)

OVERLAPPING_VISITS_SQL = _with(
    """SELECT provider_id, billing_month, child_id, CAST(count(*) AS BIGINT) AS pairs,
       CAST(list_unique(flatten(list([ka, kb]))) AS BIGINT) AS lines_involved
       FROM (
         WITH v AS MATERIALIZED (
           SELECT provider_id, billing_month, child_id, check_in, check_out, row_number() OVER () AS k FROM units
           WHERE child_id IS NOT NULL AND check_in IS NOT NULL AND check_out IS NOT NULL AND check_out >= check_in)
         SELECT a.provider_id, a.billing_month, a.child_id, a.k AS ka, b.k AS kb FROM v a JOIN v b
           ON a.provider_id = b.provider_id AND a.billing_month = b.billing_month AND a.child_id = b.child_id
          AND a.k < b.k AND a.check_in < b.check_out AND b.check_in < a.check_out)
       GROUP BY ALL"""
)

_ATT_HEADERS = (
    "['First name', 'Last name', 'Check in time', 'Check in date', 'Check out time', 'Check out date', "
    "'Hours in care', 'Minutes in care']"
)
_AUTH_HEADERS = (
    "['Business Name', 'First name', 'Last name', 'School age', 'Case number', 'Full days approved', "
    "'Part days (or school days) approved', 'Co-pay (monthly)', 'Eligibility', 'Full day rate', "
    "'Full day rate quality add-on', 'Part day rate', 'Part day rate quality add-on', 'Co-pay per child']"
)
_UNREAD_HEADERS = (
    "['Business County', 'Business QRIS rating', 'Date of birth', 'Effective on', 'Expires on', "
    "'Billing month', 'Age (Months)']"
)

# A peak is reached as somebody arrives or at midnight, so only those moments are counted.
PEAK_OCCUPANCY_SQL = _with(
    """, stays AS (
  SELECT provider_id, child_id, check_in, check_out,
         unnest(range(CAST(CAST(check_in AS DATE) AS TIMESTAMP), check_out, INTERVAL 1 DAY)) AS day
  FROM units WHERE child_id IS NOT NULL AND check_out > check_in AND check_out <= check_in + INTERVAL 24 HOUR
),
moments AS (SELECT DISTINCT provider_id, day, greatest(check_in, day) AS t FROM stays),
present AS (
  SELECT m.provider_id, m.day, m.t, count(DISTINCT s.child_id) AS n
  FROM moments m JOIN stays s ON m.provider_id = s.provider_id AND m.day = s.day AND s.check_in <= m.t AND m.t < s.check_out
  GROUP BY ALL
),
peaks AS (SELECT provider_id, day, max(n) AS peak_children FROM present GROUP BY ALL),
seen AS (SELECT provider_id, day, count(DISTINCT child_id) AS children FROM stays GROUP BY ALL)
SELECT provider_id, CAST(day AS DATE) AS day, children, peak_children, p.licensed_capacity,
       peak_children > p.licensed_capacity AS over_capacity
FROM peaks JOIN seen USING (provider_id, day) LEFT JOIN care_providers p USING (provider_id)"""
)

HEADER_MAPPING_SQL = f"""
SELECT upload_id, provider_id, kind, billing_month,
       list_filter(expected, lambda h: NOT list_contains(cells, h)) AS missing,
       list_filter(cells, lambda c: NOT list_contains(expected, c) AND NOT list_contains({_UNREAD_HEADERS}, c)) AS extra,
       list_transform(list_filter(expected, lambda h: list_contains(cells, h)), lambda h: list_position(cells, h))
         <> list_sort(list_transform(list_filter(expected, lambda h: list_contains(cells, h)), lambda h: list_position(cells, h)))
         AS reordered,
       len(list_filter(expected, lambda h: NOT list_contains(cells, h))) = 0 AS usable
FROM (SELECT *, CASE WHEN kind = 'authorizations' THEN {_AUTH_HEADERS} ELSE {_ATT_HEADERS} END AS expected,
             list_transform(COALESCE(header, []), lambda c: {_trim('c')}) AS cells
      FROM file_uploads)
"""


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_trim(x)} = '')"


def _any_date(date: str) -> str:
    """The date beside a time; a blank one gives way to any valid date, so the time is judged alone."""
    return f"(CASE WHEN {_blank(date)} THEN '1/1/2000' ELSE {date} END)"


def _fault(cond: str, reason: str, detail: str | None) -> str:
    d = f"'{detail}'" if detail else "CAST(NULL AS VARCHAR)"
    return f"CASE WHEN {cond} THEN {{'reason': '{reason}', 'detail': {d}}} END"


_ATT_FAULTS = ", ".join(
    [
        _fault(_bad("hours_in_care", "DOUBLE"), "non-numeric number", "hours_in_care"),
        _fault(_bad("mins_in_care", "DOUBLE"), "non-numeric number", "mins_in_care"),
        _fault(_blank("first_name"), "missing name", "first_name"),
        _fault(_blank("last_name"), "missing name", "last_name"),
        _fault(f"NOT {_blank('check_in_time')} AND ({_clock('check_in_time', _any_date('check_in_date'))}) IS NULL",
               "unparseable time", "check_in_time"),
        _fault(f"NOT {_blank('check_in_date')} AND ({_date('check_in_date')}) IS NULL", "unparseable time", "check_in_date"),
        _fault(f"NOT {_blank('check_out_time')} AND ({_clock('check_out_time', _any_date('check_out_date'))}) IS NULL",
               "unparseable time", "check_out_time"),
        _fault(f"NOT {_blank('check_out_date')} AND ({_date('check_out_date')}) IS NULL",
               "unparseable time", "check_out_date"),
    ]
)

_AUTH_FAULTS = ", ".join(
    [_fault(_bad(c, t), "non-numeric number", c) for c, t in (
        ("full_days_approved", _DAYS), ("part_days_approved", _DAYS), ("family_copay", _MONEY),
        ("full_day_rate", _MONEY), ("full_day_quality_add_on", _MONEY), ("part_day_rate", _MONEY),
        ("part_day_quality_add_on", _MONEY), ("copay_per_child", _MONEY))]
    + [
        _fault(_blank("first_name"), "missing name", "first_name"),
        _fault(_blank("last_name"), "missing name", "last_name"),
        _fault(_blank("biz_name"), "missing business", "biz_name"),
        _fault(_blank("case_number"), "missing case number", "case_number"),
    ]
)

INPUT_VIOLATIONS_SQL = _with(
    f"""SELECT provider_id, billing_month, upload_id, source, reason, detail, CAST(count(*) AS BIGINT) AS n FROM (
         SELECT provider_id, billing_month, upload_id, 'attendance' AS source, f.reason, f.detail
         FROM (SELECT *, unnest(list_filter([{_ATT_FAULTS}], lambda x: x IS NOT NULL)) AS f FROM att_raw)
         UNION ALL
         SELECT provider_id, billing_month, upload_id, 'authorizations', f.reason, f.detail
         FROM (SELECT *, unnest(list_filter([{_AUTH_FAULTS}], lambda x: x IS NOT NULL)) AS f FROM auth_raw)
         UNION ALL
         SELECT provider_id, billing_month, CAST(NULL AS BIGINT), 'authorizations', 'family without approved days',
                case_number FROM fam2 WHERE fa = 0
         UNION ALL
         SELECT provider_id, billing_month, CAST(NULL AS BIGINT), 'attendance', 'no check-out date',
                CAST(NULL AS VARCHAR) FROM latest WHERE latest_date IS NULL)
       GROUP BY ALL"""
)

FORECAST_RELEASE_GATE_SQL = _with(
    f""", failed AS (
  SELECT provider_id, billing_month, 'copay_conflicts' AS reason FROM ({COPAY_CONFLICTS_SQL})
  UNION SELECT provider_id, billing_month, 'duration_violations' FROM ({DURATION_VIOLATIONS_SQL})
  UNION SELECT provider_id, billing_month, 'input_violations' FROM ({INPUT_VIOLATIONS_SQL})
),
judged AS (
  SELECT s.provider_id, s.billing_month,
         COALESCE(list(f.reason ORDER BY f.reason) FILTER (WHERE f.reason IS NOT NULL), []) AS reasons
  FROM scopes s LEFT JOIN failed f USING (provider_id, billing_month) GROUP BY ALL
)
SELECT j.provider_id, j.billing_month, len(j.reasons) = 0 AS released, j.reasons,
       CASE WHEN len(j.reasons) = 0 THEN count(f.attendance_category) ELSE 0 END AS forecast_rows
FROM judged j LEFT JOIN forecast f USING (provider_id, billing_month)
GROUP BY j.provider_id, j.billing_month, j.reasons"""
)

FAMILY_OUTREACH_LIST_SQL = _with(
    f""", fams AS (
  SELECT f.*, CAST(fa AS DOUBLE) AS dfa, CAST(fd AS DOUBLE) AS dfd, CAST(0.495 AS DOUBLE) AS t, n_children * x.days_left AS possible
  FROM fam2 f JOIN ctx2 x USING (provider_id, billing_month) WHERE NOT x.is_data_insufficient AND fa > 0
),
revenue AS (
  SELECT provider_id, billing_month, case_number,
         CAST(COALESCE(sum(potential_revenue), 0) - COALESCE(sum(min_revenue), 0) AS {_OUT}) AS revenue_at_stake
  FROM forecast GROUP BY ALL
),
names AS (
  SELECT provider_id, billing_month, case_number, COALESCE(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS child_names
  FROM capped GROUP BY ALL
)
SELECT provider_id, billing_month, case_number, child_names, rate AS attendance_rate,
       list_filter(range(0, CAST(possible AS BIGINT) + 2), lambda d: (dfd + d) / dfa >= t)[1] AS days_needed,
       possible AS days_possible, revenue_at_stake
FROM fams JOIN revenue USING (provider_id, billing_month, case_number) JOIN names USING (provider_id, billing_month, case_number)
WHERE rate < t AND t * dfa - dfd <= CAST(possible AS DOUBLE)"""
)

# Attendance is summed again for the first half of each month; the rest repeats the risk rule.
WARNING_OUTCOMES_SQL = _with(
    f""", half AS (
  SELECT provider_id, billing_month, child_id, sum(full_units) AS hf, sum(part_units) AS hp FROM units3
  WHERE strftime(check_out_date, '%Y-%m') = billing_month
    AND day(check_out_date) <= ceil(day(last_day(check_out_date)) / 2.0)
  GROUP BY ALL
),
seen AS (
  SELECT a.*, COALESCE(hf, 0) AS hf, COALESCE(hp, 0) AS hp, CAST(day(last_day(CAST(billing_month || '-01' AS DATE))) AS INTEGER) AS m
  FROM auth2 a LEFT JOIN half USING (provider_id, billing_month, child_id)
  WHERE eligibility = 'Eligible' AND billing_month < (SELECT max(billing_month) FROM file_uploads)
),
adjusted AS (
  SELECT *, CASE WHEN school_age = 'Yes' AND hf > full_days_approved THEN hf - full_days_approved ELSE 0 END AS moved FROM seen
),
capped_half AS (
  SELECT *, full_days_approved + moved AS af, part_days_approved - moved AS ap, m - CAST(ceil(m / 2.0) AS INTEGER) AS l,
         least(hf, full_days_approved + moved) AS df, least(hp, part_days_approved - moved) AS dp FROM adjusted
),
half_fam AS (
  SELECT provider_id, billing_month, case_number, count(*) AS n, CAST(sum(af + ap) AS DOUBLE) AS fa, CAST(sum(df + dp) AS DOUBLE) AS fd
  FROM capped_half WHERE case_number IS NOT NULL GROUP BY ALL
),
warned AS (
  SELECT c.billing_month, f.rate AS final_rate, CASE
    WHEN h.fd / NULLIF(h.fa, 0) >= CAST(0.495 AS DOUBLE)
         AND ((af > 0 AND df > 0 AND (ap = 0 OR (ap > 0 AND dp > 0))) OR (af = 0 AND ap > 0 AND dp > 0)) THEN 'Sure bet'
    WHEN CAST(0.495 AS DOUBLE) * h.fa - h.fd > CAST(h.n * l AS DOUBLE) THEN 'Not met'
    WHEN h.fd / NULLIF((m - l) / m * h.fa, 0) < CAST(0.495 AS DOUBLE) THEN 'At risk'
    ELSE 'On track' END AS attendance_category
  FROM capped_half c JOIN half_fam h USING (provider_id, billing_month, case_number)
  JOIN fam2 f USING (provider_id, billing_month, case_number) WHERE f.rate IS NOT NULL
)
SELECT billing_month, attendance_category, count(*) AS rows, count(*) FILTER (WHERE final_rate >= CAST(0.495 AS DOUBLE)) AS met_rows,
       count(*) FILTER (WHERE final_rate >= CAST(0.495 AS DOUBLE)) / count(*) AS met_share
FROM warned GROUP BY ALL"""
)

_TERMS = (
    "eligibility, school_age, full_days_approved, part_days_approved, family_copay, full_day_rate, "
    "full_day_quality_add_on, part_day_rate, part_day_quality_add_on, copay_per_child"
)

# A run starts in a month whose previous calendar month lacks the same terms.
AUTHORIZATION_HISTORY_SQL = _with(
    f""", monthly AS (
  SELECT DISTINCT provider_id, case_number, child_id, {_TERMS}, billing_month, CAST(billing_month || '-01' AS DATE) AS month
  FROM auth2 WHERE case_number IS NOT NULL AND child_id IS NOT NULL
),
marked AS (
  SELECT *, COALESCE(lag(month) OVER terms <> month - INTERVAL 1 MONTH, true) AS starts
  FROM monthly WINDOW terms AS (PARTITION BY provider_id, case_number, child_id, {_TERMS} ORDER BY month)
),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY provider_id, case_number, child_id, {_TERMS} ORDER BY month) AS run FROM marked
)
SELECT provider_id, case_number, child_id, {_TERMS}, min(billing_month) AS first_month, max(billing_month) AS last_month,
       CAST(count(*) AS INTEGER) AS months
FROM numbered GROUP BY provider_id, case_number, child_id, {_TERMS}, run"""
)

_COMPARED = (
    "copay_per_child", "eligibility", "family_copay", "full_day_quality_add_on", "full_day_rate",
    "full_days_approved", "part_day_quality_add_on", "part_day_rate", "part_days_approved", "school_age",
)

RESEND_CHANGES_SQL = f"""
WITH pairs AS (
  SELECT * FROM (
    SELECT upload_id, provider_id, billing_month,
           lag(upload_id) OVER (PARTITION BY provider_id, kind, billing_month, file_name
                                ORDER BY uploaded_at, upload_id) AS replaced_upload_id
    FROM file_uploads WHERE kind = 'authorizations')
  WHERE replaced_upload_id IS NOT NULL
),
typed AS (
  SELECT upload_id, {_trim('case_number')} AS case_number,
         {_key(_trim('first_name'), _trim('last_name'))} AS child_id, school_age, eligibility,
         COALESCE({_num('full_days_approved', _DAYS)}, 0) AS full_days_approved,
         COALESCE({_num('part_days_approved', _DAYS)}, 0) AS part_days_approved,
         {_num('family_copay', _MONEY)} AS family_copay, {_num('full_day_rate', _MONEY)} AS full_day_rate,
         {_num('full_day_quality_add_on', _MONEY)} AS full_day_quality_add_on,
         {_num('part_day_rate', _MONEY)} AS part_day_rate,
         {_num('part_day_quality_add_on', _MONEY)} AS part_day_quality_add_on,
         {_num('copay_per_child', _MONEY)} AS copay_per_child
  FROM authorizations
),
sides AS (
  SELECT upload_id, case_number, child_id,
         {", ".join(f"list_sort(list(DISTINCT COALESCE(CAST({c} AS VARCHAR), chr(0)))) AS {c}" for c in _COMPARED)}
  FROM typed GROUP BY upload_id, case_number, child_id
),
new_side AS (SELECT s.*, p.replaced_upload_id FROM sides s JOIN pairs p USING (upload_id)),
old_side AS (SELECT s.*, p.upload_id AS new_id FROM sides s JOIN pairs p ON s.upload_id = p.replaced_upload_id),
joined AS (
  SELECT COALESCE(n.upload_id, o.new_id) AS upload_id,
         COALESCE(n.case_number, o.case_number) AS case_number, COALESCE(n.child_id, o.child_id) AS child_id,
         CASE WHEN o.upload_id IS NULL THEN 'added' WHEN n.upload_id IS NULL THEN 'removed' END AS side_change,
         list_filter([{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _COMPARED)}],
                     lambda x: x IS NOT NULL) AS diffs
  FROM new_side n FULL OUTER JOIN old_side o
    ON n.upload_id = o.new_id AND n.case_number IS NOT DISTINCT FROM o.case_number
   AND n.child_id IS NOT DISTINCT FROM o.child_id
)
SELECT j.upload_id, p.replaced_upload_id, p.provider_id, p.billing_month, j.case_number, j.child_id,
       COALESCE(j.side_change, 'changed') AS change,
       CASE WHEN j.side_change IS NULL THEN j.diffs ELSE CAST([] AS VARCHAR[]) END AS changed_fields
FROM joined j JOIN pairs p USING (upload_id)
WHERE j.side_change IS NOT NULL OR len(j.diffs) > 0
"""


def _counts_as_of(instant: str) -> str:
    """Category counts per scope of the forecast built from uploads that arrived by ``instant`` (UTC)."""
    ctes = BASE_CTES.replace(
        "FROM file_uploads) WHERE rn = 1",
        f"FROM file_uploads WHERE uploaded_at <= TIMESTAMPTZ '{instant}+00') WHERE rn = 1",
    )
    return f"(WITH {ctes.strip()} SELECT provider_id, billing_month, attendance_category, count(*) AS n FROM forecast GROUP BY ALL)"


FORECAST_AS_OF_DIFF_SQL = f"""
SELECT COALESCE(a.provider_id, b.provider_id) AS provider_id, COALESCE(a.billing_month, b.billing_month) AS billing_month,
       COALESCE(a.attendance_category, b.attendance_category) AS attendance_category,
       CAST(COALESCE(a.n, 0) AS BIGINT) AS n_t1, CAST(COALESCE(b.n, 0) AS BIGINT) AS n_t2
FROM {_counts_as_of('2025-07-01 00:00:00')} a
FULL OUTER JOIN {_counts_as_of('2100-01-01 00:00:00')} b
  ON a.provider_id = b.provider_id AND a.billing_month = b.billing_month AND a.attendance_category = b.attendance_category
"""


def _sensitivity_at(threshold: float) -> str:
    """Sure bets and guaranteed revenue per month with ``threshold`` in place of 0.495."""
    head = BASE_CTES.split("fam AS (")[0]
    tail = "fam AS (" + BASE_CTES.split("fam AS (", 1)[1].replace("CAST(0.495 AS DOUBLE)", f"CAST({threshold} AS DOUBLE)")
    return (
        f"(WITH {(head + tail).strip()} SELECT CAST({threshold} AS DOUBLE) AS threshold, billing_month, "
        f"CAST(count(*) FILTER (WHERE attendance_category = 'Sure bet') AS BIGINT) AS sure_bet, "
        f"CAST(COALESCE(sum(min_revenue), 0) AS {_OUT}) AS min_revenue_total FROM forecast GROUP BY ALL)"
    )


THRESHOLD_SENSITIVITY_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM {_sensitivity_at(t)}" for t in (0.40, 0.45, 0.495, 0.50, 0.55, 0.60)
)
