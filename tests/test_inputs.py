"""Replaced, empty and missing inputs, and samples that don't depend on partitions."""

import shutil

import pytest
from pyspark.sql import functions as F

from tripscope.functions.parsing import parse_int, parse_timestamp
from tripscope.operators.cleaning import sample_rows
from tripscope.operators.demand import _day
from tripscope.operators.zones import build_cell_index, label_points, load_zone_layer
from tripscope.plans import idle, tips, trips


@pytest.fixture
def folder(smoke, tmp_path):
    for name in ("trip_data", "trip_fare", "zone_documents"):
        shutil.copyfile(f"{smoke}/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def test_replaced_input_gives_new_rows(spark, folder, smoke):
    whole = trips.parse_trips(spark, str(folder)).count()
    few = spark.read.parquet(f"{smoke}/trip_data.parquet").limit(100).toPandas()
    few.to_parquet(folder / "trip_data.parquet")
    assert 0 < trips.parse_trips(spark, str(folder)).count() < whole


def test_no_trips(spark, folder, smoke):
    spark.read.parquet(f"{smoke}/trip_data.parquet").limit(0).toPandas().astype("string").to_parquet(folder / "trip_data.parquet")
    assert trips.parse_trips(spark, str(folder)).count() == 0
    assert tips.mean_tip(spark, str(folder)).first()[0] is None
    assert idle.conflicts_total(spark, str(folder)).first()[0] == 0


def test_sample_is_the_same_for_any_partitioning(spark):
    rows = spark.range(4000).select((F.col("id") % 1000).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    one, two = (sorted(r["a"] for r in sample_rows(rows.repartition(n)).collect()) for n in (3, 7))
    assert one == two and 850 < len(one) < 1150
    # Equal rows are drawn one by one.
    assert {one.count(a) for a in set(one)} >= {1, 2}
    assert 4600 < sample_rows(spark.range(20_000).select(F.lit("x"))).count() < 5400


def test_trailing_line_break_is_no_number_or_time(spark):
    row = spark.range(1).select(parse_int(F.lit("7\n"), 0)[1], parse_timestamp(F.lit("2013-01-05 00:00:00\n"))[1], parse_int(F.lit("7"), 0)[1])
    assert tuple(row.first()) == (False, False, True)


def test_day_is_utc_in_any_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        days = spark.range(1).select(F.timestamp_seconds(F.lit(1357344000)).alias("t")).select(_day("t").cast("string"))
        assert days.first()[0] == "2013-01-05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def square(x, y, size):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def layer(spark, *rings):
    import json
    feature = {"type": "Feature", "properties": {"boroughCode": 1, "borough": "A"}, "geometry": {"type": "Polygon", "coordinates": list(rings)}}
    body = json.dumps({"type": "FeatureCollection", "features": [feature]})
    return spark.createDataFrame([(1, "z.geojson", body)], "doc_id long, file_name string, body string")


def zones_of(spark, docs, points):
    index = build_cell_index(load_zone_layer(docs, "z.geojson"))
    found = label_points(spark.createDataFrame(points, "x double, y double"), index, "x", "y", "zone")
    return {(r["x"], r["y"]): r["zone"] for r in found.collect()}


def test_overlapping_holes_and_holes_beyond_the_shell(spark):
    docs = layer(spark, square(0, 0, 10), square(1, 1, 4), square(3, 3, 4), square(8, 8, 5))
    want = {(4.0, 4.5): "NA", (1.5, 2.5): "NA", (6.5, 6.2): "NA", (0.5, 0.7): "A", (9.0, 9.5): "NA", (11.0, 11.5): "NA", (7.5, 2.2): "A"}
    assert zones_of(spark, docs, list(want)) == want


def test_layer_in_metres(spark):
    docs = layer(spark, square(4_000_000, 5_000_000, 20_000))
    want = {(4_000_100.0, 5_000_100.5): "A", (3_999_000.0, 5_000_100.5): "NA", (4_000_100.0, float("inf")): "NA"}
    assert zones_of(spark, docs, list(want)) == want


def test_missing_layer_is_an_error(spark):
    with pytest.raises(ValueError, match="missing"):
        load_zone_layer(layer(spark, square(0, 0, 1)), "other.geojson")
