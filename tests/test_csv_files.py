"""CSV exports are cut into files of bounded size."""

import glob
import tempfile

from tripscope.schemas import TRIP_COLUMNS
from tripscope.sources import tables


def test_large_exports_fill_several_files(spark, monkeypatch):
    """Made-up rows with a line break in every value."""
    monkeypatch.setattr(tables, "FILE_ROWS", 10)
    rows = spark.range(0, 35, 1, 1).selectExpr(*[f"concat('{c}\n', id) AS {c}" for c in TRIP_COLUMNS])
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    tables.write_csv(rows, path)
    assert len(glob.glob(f"{path}/*.csv")) == 4
    back = tables.scan_trip_csv(spark, path)
    assert back.count() == 35 and back.exceptAll(rows).isEmpty()
