"""Idle gaps and shifts on generated timelines equal a plain-Python computation.

The generated trips are made up for the test: few licences (one of them
null), repeated rows, equal pickup times and negative gaps are all allowed.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tripscope.operators import timeline

BASE = dt.datetime(2013, 1, 1)
SCHEMA = T.StructType([
    T.StructField("license", T.StringType()), T.StructField("pickup_ts", T.TimestampType()),
    T.StructField("dropoff_ts", T.TimestampType()), T.StructField("zone", T.StringType()),
    T.StructField("total_amount", T.DoubleType()), T.StructField("trip_distance", T.DoubleType()),
] + [T.StructField(c, T.DoubleType()) for c in ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")]
  + [T.StructField("vendor_id", T.StringType()), T.StructField("trip_time_secs", T.IntegerType()),
     T.StructField("passenger_count", T.IntegerType()), T.StructField("payment_type", T.StringType()),
     T.StructField("surcharge", T.DoubleType()), T.StructField("tip_amount", T.DoubleType())])

trip = st.tuples(
    st.sampled_from(["A", "B", None, "H", "H", "H"]),
    st.integers(0, 40_000), st.integers(-600, 20_000), st.sampled_from(["Z1", "Z2", "NA"]),
)


# The drop-off longitude of each zone, so that equal trips share a zone.
ZONE_X = {"Z1": -73.9, "Z2": -73.8, "NA": -73.7}


def _rows(trips):
    out = []
    for lic, start, dur, zone in trips:
        p = BASE + dt.timedelta(seconds=start)
        out.append((lic, p, p + dt.timedelta(seconds=dur), zone, 10.0, 1.0,
                    -73.9, 40.7, ZONE_X[zone], 40.7, "CMT", dur, 1, "CSH", 0.0, 0.0))
    return out


def _expected_gaps(rows):
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    gaps = []
    for lic, trips in by.items():
        trips.sort(key=lambda r: (r[1], r[2], r[8]))
        for a, b in zip(trips, trips[1:]):
            gaps.append((a[3], int((b[1] - a[2]).total_seconds()), lic))
    return sorted(gaps, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=40))
def test_gaps_match_plain_python(spark, trips):
    rows = _rows(trips)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = _expected_gaps(rows)
    for target in (None, 4):
        got = sorted((tuple(r) for r in timeline.idle_gaps(df, "zone", target_rows=target).collect()), key=str)
        assert got == want
    n_drivers = len({r[0] for r in rows})
    assert len(want) == len(rows) - n_drivers


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(trip, min_size=1, max_size=40))
def test_shift_counts_match_plain_python(spark, trips):
    rows = _rows(trips)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    want = {}
    for lic, ts in by.items():
        ts.sort(key=lambda r: (r[1], r[2]))
        want[lic] = 1 + sum((b[1] - a[2]).total_seconds() >= 14_400 for a, b in zip(ts, ts[1:]))
    for target in (None, 4):
        shifts = timeline.driver_shifts(df, target_rows=target).collect()
        got = {}
        for r in shifts:
            got[r["license"]] = max(got.get(r["license"], 0), r["shift"])
        assert got == want
        assert sum(r["n_trips"] for r in shifts) == len(rows)
