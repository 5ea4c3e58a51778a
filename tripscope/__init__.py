"""tripscope: taxi trip analytics in space and time, written as Spark DataFrame jobs.

The library turns raw trip and fare exports into typed trips, labels trip ends
with zones from GeoJSON polygon layers, measures drivers' idle time between
fares, flags suspiciously short gaps, reports profit, describes and models
tips, and reads and writes GeoJSON -- all as lazily planned DataFrame
operators that Catalyst can optimise and that run unchanged on a cluster.

Subpackages:

* ``sources``   -- readers and writers (raw tables, CSV, GeoJSON)
* ``functions`` -- column expressions (strict parsing, time, geometry)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- Structured Streaming versions of the ingest and zone jobs
"""

__version__ = "0.1.0"
