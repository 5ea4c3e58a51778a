"""DataFrame -> DataFrame operators, grouped by the analysis they serve.

* ``ingest``     -- null-safe trip/fare join, strict typing, quarantine
* ``cleaning``   -- duration and coordinate filters, city box, samples
* ``zones``      -- zone layers, priorities, point labelling by grid cells
* ``timeline``   -- skew-aware driver timelines, idle gaps and shifts
* ``conflicts``  -- idle thresholds, conflicts, top-k
* ``profiling``  -- duration histogram, value profiles, density grid
* ``profit``     -- takings minus distance cost, per driver, hour, zone, vendor
* ``tips``       -- mean tip, histogram, tip classes, map points
* ``models``     -- tip features, split, MLlib tuning and scores
* ``demand``     -- zone-hour demand and drivers' working days
* ``spatial``    -- grid-joined spatial relations and distances
"""
