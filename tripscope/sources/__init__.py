"""Readers and writers.

* ``tables``      -- raw trip and fare tables with all-text schemas, CSV scan and export
* ``typed_store`` -- the typed-trip table (typed and rejected rows in one write)
* ``geojson``     -- FeatureCollection, GeometryCollection and per-row feature
  reading, geometry decoding and encoding, collection and line exports
"""
