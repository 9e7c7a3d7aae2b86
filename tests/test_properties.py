"""Random small inputs checked against brute-force Python versions of the same rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from payrecon.plans import service_report as sr

DAYS = [dt.datetime(2025, 9, 10) + dt.timedelta(hours=h) for h in (-30, -1, 0, 5, 24, 30, 50)]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

service_row = st.tuples(st.integers(1, 50), st.sampled_from([None, 1, 2, 3]), st.sampled_from([None, 1, 2, 3, 4]),
                        st.sampled_from(DAYS + [None]))
status_row = st.tuples(st.sampled_from([None, 1, 2, 3]), st.sampled_from([None, 1, 2, 3]),
                       st.sampled_from(DAYS + [None]), st.sampled_from(["storno", "STORNO", "storno ", "active", None]))


def brute_active(services, statuses, waves, as_of):
    midnight = dt.datetime(as_of.year, as_of.month, as_of.day)
    fresh = any(d is not None and d >= midnight for _, _, _, d in services)
    cutoff = midnight if fresh else midnight - dt.timedelta(days=1)
    chosen = [r for r in services if r[3] is not None and r[3] >= cutoff and r[1] in waves]
    cancelled = [p for p, w, d, s in statuses if w in waves and d is not None and d >= cutoff and s == "storno"]
    if not cancelled:
        return sorted(r[0] for r in chosen)
    if any(p is None for p in cancelled):
        return []
    return sorted(r[0] for r in chosen if r[2] is not None and r[2] not in cancelled)


@SETTINGS
@given(st.lists(service_row, max_size=12), st.lists(status_row, max_size=8),
       st.sets(st.sampled_from([1, 2, 3]), min_size=1), st.sampled_from([d.date() for d in DAYS]))
def test_active_services_equals_sql_not_in(spark, services, statuses, waves, as_of):
    s = spark.createDataFrame(services, "REPORT_ID long, WAVE_ID long, PLATCE_ID long, REPORT_DATE timestamp_ntz")
    p = spark.createDataFrame(statuses, "ID_PLATCE long, WAVE_ID long, REPORT_DATE timestamp_ntz, STAV string")
    wave_text = ",".join(str(w) for w in sorted(waves))
    cutoff = sr.resolve_cutoff(s, as_of)
    got = sorted(r["REPORT_ID"] for r in sr.select_active_services(s, p, wave_text, cutoff).collect())
    assert got == brute_active(services, statuses, waves, as_of)


value = st.sampled_from([None, 1.0, 2.5, float("nan")])
text = st.sampled_from([None, "a", "A", "a ", "1"])


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def brute_differences(left, right):
    rkeys = {r[0]: r for r in right}
    out = set()
    for row in left:
        other = rkeys.get(row[0])
        if other is None:
            continue
        for name, a, b in (("f", row[1], other[1]), ("t", row[2], other[2]), ("n", row[3], other[3])):
            if missing(a) and missing(b):
                continue
            if missing(a) or missing(b):
                out.add((row[0], name))
            elif name == "n" and isinstance(b, str):
                out.add((row[0], name))  # text never equals a number
            elif a != b:
                out.add((row[0], name))
    return out
