"""Streaming jobs survive a stop and restart and end equal to the batch jobs."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tripscope.plans import idle, streams, trips, zones
from tripscope.plans.inputs import district_index, raw_fares, raw_trips
from tripscope.streaming import jobs


def _split_source(src_dir: str, parts: int) -> list[str]:
    """trip_data cut into ``parts`` files, latest rows first, written to a fresh folder."""
    table = pq.read_table(os.path.join(src_dir, "trip_data.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice((parts - 1 - i) * step, step)
        path = os.path.join(out, f"stage-{i}", f"trips-{i}.parquet")
        os.makedirs(os.path.dirname(path))
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _deliver(paths, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture(scope="module")
def staged(smoke):
    return _split_source(smoke, 4)


def _restarted(spark, smoke, staged, run):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incoming = os.path.join(out, "incoming")
    for upto in (2, 4):
        _deliver(staged, incoming, upto)
        stream = jobs.trip_file_stream(spark, incoming, max_files_per_trigger=1)
        run(stream, raw_fares(spark, smoke), out, os.path.join(out, "checkpoint"))
    return out


def test_ingest_restart(spark, smoke, staged):
    out = _restarted(spark, smoke, staged, jobs.stream_ingest)
    typed = jobs.read_stream_typed(spark, out)
    assert typed.select("trip_id").distinct().count() == typed.count()
    assert_same_rows(typed.drop("trip_id"), trips.TYPED_TRIPS_SQL, smoke)


def test_idle_gaps_restart(spark, smoke, staged):
    index = district_index(spark, smoke)
    out = _restarted(spark, smoke, staged,
                     lambda s, f, o, c: jobs.stream_idle_gaps(s, f, index, o, c, buckets=8))
    assert_same_rows(jobs.read_stream_gaps(spark, out), idle.IDLE_GAPS_SQL, smoke)


def test_zone_counts_restart(spark, smoke, staged):
    index = district_index(spark, smoke)
    out = _restarted(spark, smoke, staged, lambda s, f, o, c: jobs.stream_zone_counts(s, f, index, o, c))
    got = spark.read.parquet(f"{out}/counts")
    want = "SELECT zone, n FROM (" + zones.TRIPS_BY_ZONE_SQL + ") WHERE stage = 'coords'"
    assert_same_rows(got, want, smoke)


def test_a_job_run_again_with_its_folder_goes_on_from_there(spark, smoke):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ingest")
    first = streams.stream_ingest_trips(spark, smoke, folder).count()
    assert first > 0
    assert streams.stream_ingest_trips(spark, smoke, folder).count() == first


def test_a_batch_shuffles_only_its_trips(spark, odd):
    stored = jobs.store_fares(raw_fares(spark, odd))
    merged = jobs.join_stored_fares(raw_trips(spark, odd), stored)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "SortMergeJoin" in plan
    assert_same_rows(merged, trips.JOIN_TRIPS_FARES_SQL, odd)


def test_small_files_share_a_batch(spark, smoke, staged):
    """Each batch reads all fares, and a task writes one file for each of its buckets."""
    data, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    _deliver(staged, os.path.join(data, "trip_data.parquet"), 4)
    for name in ("trip_fare", "zone_documents"):
        os.symlink(os.path.join(smoke, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
    streams.stream_idle_gaps(spark, data, out)
    folders = [(folder, names) for folder, _, names in os.walk(os.path.join(out, "trips")) if "batch=" in folder]
    assert {folder.rsplit("batch=")[1] for folder, _ in folders} == {"0"}
    assert all(sum(n.endswith(".parquet") for n in names) == 1 for _, names in folders)


def test_stored_fares_hold_keys_once_and_keep_them_apart(spark):
    # Made up: keys that would run together if their texts were merely joined.
    keys = [("a", "b", "c", "d"), ("ab", "", "c", "d"), ("a", None, "bc", "d"), ("a", "", "bc", "d"), ("a", "-", "bc", "d"),
            ("a", "1:b", "c", "d"), ("a", "b1:c", None, "d"), ("a", 'b","vendor_id":"c', None, "d")]
    columns = lambda names: ", ".join(f"{c} string" for c in names)
    place = {k: i for i, k in enumerate(jobs.JOIN_KEYS)}
    rows = lambda names: [tuple(key[place[c]] if c in place else str(n) for c in names) for n, key in enumerate(keys)]
    trips_ = spark.createDataFrame(rows(jobs.TRIP_COLUMNS), columns(jobs.TRIP_COLUMNS))
    fares = spark.createDataFrame(rows(jobs.FARE_COLUMNS), columns(jobs.FARE_COLUMNS))
    stored = jobs.store_fares(fares)
    assert not set(jobs.JOIN_KEYS) & set(stored.columns)
    found = jobs.join_stored_fares(trips_, stored).select("trip_distance", "total_amount").collect()
    assert sorted(map(tuple, found)) == [(str(n), str(n)) for n in range(len(keys))]
