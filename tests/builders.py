"""Small landed tables built inside tests, in the shape providers deliver them."""

from __future__ import annotations

import datetime as dt

from carecast.schemas import ATTENDANCE_LINES, AUTHORIZATION_LINES, FILE_UPLOADS
from carecast.sources.tables import Inputs

AUTH_FIELDS = [f.name for f in AUTHORIZATION_LINES.fields]
ATT_FIELDS = [f.name for f in ATTENDANCE_LINES.fields]


def upload(upload_id, provider_id, kind, month, file_name=None, at=None):
    return (
        upload_id,
        provider_id,
        kind,
        month,
        file_name or f"{kind}-{month}.csv",
        at or dt.datetime(2025, 5, 1, 8, 0) + dt.timedelta(minutes=upload_id),
        None,
        [],
    )


def auth_line(upload_id, provider_id, **cells):
    row = {f: None for f in AUTH_FIELDS}
    row.update(upload_id=upload_id, provider_id=provider_id, biz_name="Example Care", eligibility="Eligible")
    row.update({k: (None if v is None else str(v)) if k not in ("upload_id", "provider_id") else v for k, v in cells.items()})
    return tuple(row[f] for f in AUTH_FIELDS)


def visit_line(upload_id, provider_id, first, last, day=None, minutes=None, start="8:00 AM", **cells):
    """A same-day visit on April ``day`` 2025 lasting ``minutes``, or raw cells."""
    row = {f: None for f in ATT_FIELDS}
    row.update(upload_id=upload_id, provider_id=provider_id, first_name=first, last_name=last)
    if day is not None and minutes is not None:
        h, m = 8 + minutes // 60, minutes % 60
        end = f"{(h - 1) % 12 + 1}:{m:02d} {'AM' if h < 12 else 'PM'}"
        date = f"04/{day:02d}/2025"
        row.update(check_in_time=start, check_in_date=date, check_out_time=end, check_out_date=date)
    row.update(cells)
    return tuple(row[f] for f in ATT_FIELDS)


def inputs(spark, uploads, auths, visits) -> Inputs:
    return Inputs(
        file_uploads=spark.createDataFrame(uploads, FILE_UPLOADS),
        authorizations=spark.createDataFrame(auths, AUTHORIZATION_LINES),
        attendance=spark.createDataFrame(visits, ATTENDANCE_LINES),
    )
