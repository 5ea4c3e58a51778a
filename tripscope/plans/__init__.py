"""End-to-end jobs over a folder of input tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds ``trip_data``,
``trip_fare``, ``zone_documents`` and ``geo_features`` as Parquet. Jobs that
write report tables put them in a fresh folder below the session's
``spark.checkpoint.dir`` and return a DataFrame read back from what they
wrote.
"""
