"""Laws of the jobs whose output is random, written, or not expressible in SQL."""

import json
import math

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_rows
from tripscope.functions.geometry import geometry_area
from tripscope.operators import conflicts, timeline
from tripscope.plans import geo, idle, inputs, trips
from tripscope.plans.inputs import merged_rows, zoned_clean_trips
from tripscope.session import job_folder
from tripscope.sources import geojson as gj
from tripscope.sources.tables import read_merged_csv, scan_csv, write_csv
from tripscope.sources.typed_store import write_parse_outcome


def _within(count, n, p):
    return abs(count - p * n) <= 5 * math.sqrt(p * (1 - p) * n)


def test_sample_rows_is_a_bounded_subset(spark, sf001):
    merged = merged_rows(spark, sf001)
    n = merged.count()
    sample = trips.sample_rows(spark, sf001)
    rows = sample.collect()
    assert _within(len(rows), n, 0.25)
    assert sample.exceptAll(merged).count() == 0
    again = trips.sample_rows(spark, sf001).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_merge_trip_fare_files_writes_a_sample(spark, sf001):
    out = trips.merge_trip_fare_files(spark, sf001)
    merged = merged_rows(spark, sf001)
    assert _within(out.count(), merged.count(), 0.25)
    assert out.exceptAll(merged).count() == 0


def test_sample_drivers_keeps_whole_drivers(spark, sf001):
    clean = inputs.clean_trip_rows(spark, sf001)
    sample = trips.sample_drivers(spark, sf001)
    key = F.coalesce(F.col("license"), F.lit("<null>"))
    per_driver = clean.groupBy(key.alias("k")).count()
    picked = sample.groupBy(key.alias("k")).count()
    joined = picked.join(per_driver.withColumnRenamed("count", "all"), "k")
    assert joined.where(F.col("count") != F.col("all")).count() == 0
    assert _within(picked.count(), per_driver.count(), 0.25)


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up values chosen to stress CSV quoting.
    rows = [("a,b", ' "quoted" ', "  lead", "trail  ", None, ""),
            ("line\nbreak", "\\back", "x" * 5000, "\t", "'", '""')]
    cols = ["c1", "c2", "c3", "c4", "c5", "c6"]
    df = spark.createDataFrame(rows, cols)
    path = job_folder(spark, "csv-test") + "/csv"
    write_csv(df, path)
    back = scan_csv(spark, path, cols)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_export_reads_back_merged_rows(spark, smoke):
    path = job_folder(spark, "csv-merged") + "/csv"
    merged = merged_rows(spark, smoke)
    write_csv(merged, path)
    back = read_merged_csv(spark, path)
    assert back.exceptAll(merged).count() == 0 and merged.exceptAll(back).count() == 0


def test_typed_plus_rejected_equals_merged(spark, odd):
    merged = merged_rows(spark, odd)
    typed = trips.parse_trips(spark, odd)
    rejected = trips.quarantine_bad_rows(spark, odd)
    assert typed.count() + rejected.count() == merged.count()
    assert typed.select("trip_id").distinct().count() == typed.count()
    assert rejected.where(F.size("parse_errors") == 0).count() == 0


def test_fail_fast_ingest_stops(spark, odd):
    path = job_folder(spark, "fail-fast") + "/parsed"
    with pytest.raises(Exception, match="fails typing"):
        write_parse_outcome(merged_rows(spark, odd), path, fail_fast=True)


def test_split_drivers_match_single_window(spark, sf001):
    zoned = zoned_clean_trips(spark, sf001).drop("pickup_zone")
    plain = timeline.idle_gaps(zoned, "dropoff_zone", target_rows=None)
    split = timeline.idle_gaps(zoned, "dropoff_zone", target_rows=40)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
    seq_plain = timeline.driver_timeline(zoned, target_rows=None).select("trip_id", "seq")
    seq_split = timeline.driver_timeline(zoned, target_rows=40).select("trip_id", "seq")
    assert seq_plain.exceptAll(seq_split).count() == 0


def test_split_drivers_keep_shift_numbers(spark, sf001):
    zoned = zoned_clean_trips(spark, sf001).drop("pickup_zone", "dropoff_zone")
    plain = timeline.driver_shifts(zoned, target_rows=None)
    split = timeline.driver_shifts(zoned, target_rows=40)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_approx_quantile_within_rank_error(spark, sf001):
    gaps = inputs.gap_rows(spark, sf001)
    approx = conflicts.approx_idle_quantile(gaps).first()
    values = sorted(r[0] for r in conflicts.positive_gaps(gaps).select("seconds").collect())
    n = len(values)
    assert approx["n_gaps"] == n
    target = math.ceil(0.05 * n)
    lo, hi = values.index(approx["threshold"]) + 1, n - values[::-1].index(approx["threshold"])
    assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_geometry_round_trip(spark, sf001):
    enc = geo.geojson_encode_geometry(spark, sf001)
    src = inputs.geo_features(spark, sf001).select("feature_id", "body")
    rows = enc.join(src, "feature_id").collect()
    same = 0
    for r in rows:
        body = json.loads(r["body"])
        want = body.get("geometry")
        got = None if r["geometry_json"] is None else json.loads(r["geometry_json"])
        if want is None or got is None:
            assert want is None and got is None
            continue
        if want.get("type") in ("Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon"):
            assert got == want
            same += 1
    assert same > 0


def test_feature_collections_reject_incomplete_files(spark, sf001):
    docs = inputs.zone_docs(spark, sf001)
    features, rejected = gj.read_feature_collections(docs)
    bad = {r["file_name"] for r in rejected.collect()}
    assert "districts_draft.geojson" in bad and "landmarks.geojson" in bad
    assert features.where(F.col("file_name") == "districts.geojson").count() == 7


def test_areas_of_made_up_shapes(spark):
    square_with_hole = {"type": "Polygon", "coordinates": [
        [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2]]]}
    multi = {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]],
                                                      [[[5, 5], [7, 5], [7, 6], [5, 6], [5, 5]]]]}
    line = {"type": "LineString", "coordinates": [[0, 0], [1, 1]]}
    rows = [(1, json.dumps(square_with_hole)), (2, json.dumps(multi)), (3, json.dumps(line)), (4, "null")]
    df = spark.createDataFrame(rows, ["id", "g"])
    out = df.select("id", geometry_area(gj.decode_geometry(F.parse_json("g"))).alias("a")).collect()
    got = {r["id"]: r["a"] for r in out}
    assert got[1] == pytest.approx(15.0) and got[2] == pytest.approx(3.0)
    assert got[3] == 0.0 and got[4] is None


def test_geometry_area_matches_direct_shoelace(spark, sf001):
    areas = {r[0]: r[1] for r in geo.geometry_area(spark, sf001).collect()}
    _, rows = duck_rows("SELECT feature_id, body FROM geo_features", sf001)
    checked = 0
    for fid, body in rows:
        try:
            g = json.loads(body).get("geometry")
        except (ValueError, AttributeError):
            continue
        if not g or g.get("type") != "Polygon" or not g.get("coordinates"):
            continue

        def ring(r):
            return abs(sum(r[i][0] * r[(i + 1) % len(r)][1] - r[(i + 1) % len(r)][0] * r[i][1]
                           for i in range(len(r)))) / 2

        rings = g["coordinates"]
        want = ring(rings[0]) - sum(ring(h) for h in rings[1:])
        assert areas[fid] == pytest.approx(want, rel=1e-6, abs=1e-12)
        checked += 1
    assert checked > 0


def test_conflict_totals_agree(spark, sf001):
    by_driver = idle.conflicts_by_driver(spark, sf001).agg(F.sum("n")).first()[0] or 0
    by_zone = idle.conflicts_by_zone(spark, sf001).agg(F.sum("n")).first()[0] or 0
    total = idle.conflicts_total(spark, sf001).first()[0]
    assert by_driver == by_zone == total


def test_feature_lines_export_round_trips(spark, sf001):
    parsed = gj.parse_feature_lines(inputs.geo_features(spark, sf001))
    objects = parsed.where(F.col("reject_reason").isNull())
    geom = gj.decode_geometry(F.try_variant_get(F.col("feature"), "$.geometry", "variant"))
    rows = objects.select("layer", "feature_id",
                          gj.feature_json(F.col("feature"), F.col("raw_id"), gj.encode_geometry(geom)).alias("json"))
    path = job_folder(spark, "feature-lines") + "/layers"
    gj.write_feature_lines(rows, "layer", "feature_id", "json", path)
    back = gj.parse_feature_lines(spark.read.text(path).withColumnRenamed("value", "body"))
    assert back.where(F.col("reject_reason").isNotNull()).count() == 0
    assert back.count() == rows.count()
    per_layer = {r["layer"]: r["count"] for r in back.groupBy("layer").count().collect()}
    assert per_layer == {r["layer"]: r["count"] for r in rows.groupBy("layer").count().collect()}
