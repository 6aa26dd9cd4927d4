"""Peak occupancy against a count of every minute."""

import datetime as dt
import random
from collections import defaultdict

from builders import inputs, upload, visit_line
from pyspark.sql import Row

from carecast.operators.forecast import Forecast
from carecast.operators.occupancy import peak_occupancy

MINUTE = dt.timedelta(minutes=1)


def _clock(t: dt.datetime) -> tuple[str, str]:
    return t.strftime("%I:%M %p"), t.strftime("%m/%d/%Y")


def _visit(upload_id, provider, child, start, minutes):
    (a, b), (c, d) = _clock(start), _clock(start + minutes * MINUTE)
    return visit_line(upload_id, provider, child, "Q", check_in_time=a, check_in_date=b, check_out_time=c, check_out_date=d)


def test_peaks_equal_a_count_of_every_minute(spark):
    # Invented visits: repeats, overlaps, visits that touch, overnight ones and lengths that do not count.
    rng = random.Random(4)
    visits = []
    for _ in range(120):
        start = dt.datetime(2025, 4, rng.randint(1, 3), rng.randint(0, 23), rng.choice([0, 30]))
        length = rng.choice([30, 60, 240, 600, 1440, 1441, 0, -60])
        visits += [(rng.choice([7, 8]), rng.choice("ABCDEfg"), start, length)] * rng.choice([1, 1, 2])
    lines = [_visit(p, p, child, start, length) for p, child, start, length in visits]
    lines.append(visit_line(7, 7, "A", "Q", hours_in_care="5", mins_in_care="0"))  # no clock: cannot be placed
    uploads = [upload(p, p, "attendance", "2025-04") for p in (7, 8)]
    registry = spark.createDataFrame([Row(provider_id=7, licensed_capacity=4)], "provider_id long, licensed_capacity int")
    clean = Forecast(inputs(spark, uploads, [], lines)).clean_attendance

    present = defaultdict(set)
    for provider, child, start, length in visits:
        if 0 < length <= 1440:
            for i in range(length):
                present[provider, start + i * MINUTE].add(child)
    peak, seen = defaultdict(int), defaultdict(set)
    for (provider, t), children in present.items():
        peak[provider, t.date()] = max(peak[provider, t.date()], len(children))
        seen[provider, t.date()] |= children
    expected = {
        (p, d, len(seen[p, d]), n, 4 if p == 7 else None, n > 4 if p == 7 else None) for (p, d), n in peak.items()
    }
    assert {tuple(r) for r in peak_occupancy(clean, registry).collect()} == expected
    assert {x[-1] for x in expected} == {True, False, None}
