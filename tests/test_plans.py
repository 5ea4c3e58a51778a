"""Trip-path plans stay on the JVM: no Python evaluation, no cartesian product."""

import pytest

from tripscope.plans import demand, idle, profit, tips, trips, zones

FORBIDDEN = ["EvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]

JOBS = [
    trips.parse_trips, trips.clean_trips, trips.duration_histogram, trips.density_grid,
    zones.zone_lookup, zones.zone_both_ends, zones.trips_by_zone, zones.tract_lookup,
    idle.idle_gaps, idle.driver_timeline, idle.conflicts_by_driver, idle.conflicts_by_zone,
    idle.short_trips_by_driver, profit.profit_by_driver, profit.profit_by_zone_hour,
    profit.top_drivers_by_gain, tips.tip_histogram, tips.tip_buckets, tips.baseline_tip_model,
    demand.driver_shifts, demand.driver_day_summary,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_cartesian(spark, smoke, job):
    plan = job(spark, smoke)._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word
