"""The join of trips and fares: packed rows come out as they went in, and take less room on the way."""

from pyspark.sql import functions as F

from tripscope.operators.ingest import join_trips_fares
from tripscope.plans.inputs import raw_fares, raw_trips
from tripscope.schemas import FARE_COLUMNS, JOIN_KEYS, TRIP_COLUMNS, all_string_schema

# Made up for the test: ids and values that could be taken for packed ones.
ODD = [None, "", "\x01", "\x02", "\x02a", "\x02b\x01", "\x00" * 17, "A" * 16, "0" * 32, "0123456789ABCDEF" * 2, "0123456789abcdef" * 2,
       "0" * 32 + "\n", "é,\"\n", " x "]


def test_any_text_survives(spark):
    trips = [tuple(ODD[(i + k) % len(ODD)] for k in range(len(TRIP_COLUMNS))) for i in range(len(ODD))]
    key = [TRIP_COLUMNS.index(k) for k in JOIN_KEYS]
    rest = len(FARE_COLUMNS) - len(key)
    fares = [(*[t[k] for k in key], *[ODD[(5 * i + k) % len(ODD)] for k in range(rest)]) for i, t in enumerate(trips)]
    joined = join_trips_fares(spark.createDataFrame(trips, all_string_schema(TRIP_COLUMNS)),
                              spark.createDataFrame(fares, all_string_schema(FARE_COLUMNS)))
    assert {tuple(r) for r in joined.collect()} == {(*t, *f[len(key):]) for t, f in zip(trips, fares, strict=True)}
    assert joined.count() == len(ODD)


def test_shuffled_rows_are_packed(spark, smoke):
    """No more than the four keys and one text of each table are shuffled."""
    plan = join_trips_fares(raw_trips(spark, smoke), raw_fares(spark, smoke)).agg(F.count_if(F.concat(*TRIP_COLUMNS, "tip_amount") == "x"))
    todo, widths = [plan._jdf.queryExecution().sparkPlan()], []
    while todo:
        node = todo.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if "SortMergeJoin" in node.nodeName():
            widths = [c.output().size() for c in children]
        todo += children
    assert widths == [len(JOIN_KEYS) + 1] * 2
