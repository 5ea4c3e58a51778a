"""DuckDB reference SQL shared by the jobs' own checks.

These common table expressions restate, in plain SQL over the input tables
(registered as views under their names), what the jobs compute: merged rows,
strictly typed and clean trips, district labels and idle gaps. Each job
module builds its reference query from them; tests run both and compare.
"""

# Regular expressions of the typing rules (timestamp, decimal, integer).
_TS_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
_DBL_RE = r"\s*[+-]?(\d+\.?\d*([eE][+-]?\d+)?|\.\d+([eE][+-]?\d+)?|NaN|Infinity)\s*"
_INT_RE = r"[+-]?\d+"


def _ts(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN TIMESTAMP '1970-01-01 00:00:00' "
            f"WHEN regexp_full_match({c}, '{_TS_RE}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


def _dbl(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 0.0::DOUBLE WHEN regexp_full_match({c}, '{_DBL_RE}') "
            f"THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")


def _int(c: str, default: int) -> str:
    return (f"CASE WHEN {c} IS NULL THEN {default} WHEN regexp_full_match({c}, '{_INT_RE}') "
            f"THEN TRY_CAST({c} AS INTEGER) END")


MERGED_CTE = """merged AS (
  SELECT t.medallion, t.hack_license, t.vendor_id, t.rate_code, t.store_and_fwd_flag,
         t.pickup_datetime, t.dropoff_datetime, t.passenger_count, t.trip_time_in_secs,
         t.trip_distance, t.pickup_longitude, t.pickup_latitude, t.dropoff_longitude,
         t.dropoff_latitude, f.payment_type, f.fare_amount, f.surcharge, f.mta_tax,
         f.tip_amount, f.tolls_amount, f.total_amount
  FROM trip_data t JOIN trip_fare f
    ON t.medallion IS NOT DISTINCT FROM f.medallion
   AND t.hack_license IS NOT DISTINCT FROM f.hack_license
   AND t.vendor_id IS NOT DISTINCT FROM f.vendor_id
   AND t.pickup_datetime IS NOT DISTINCT FROM f.pickup_datetime
)"""

_PARSED_FIELDS = [
    ("pickup_ts", _ts("pickup_datetime")), ("dropoff_ts", _ts("dropoff_datetime")),
    ("pickup_x", _dbl("pickup_longitude")), ("pickup_y", _dbl("pickup_latitude")),
    ("dropoff_x", _dbl("dropoff_longitude")), ("dropoff_y", _dbl("dropoff_latitude")),
    ("trip_time_secs", _int("trip_time_in_secs", 0)), ("trip_distance", _dbl("trip_distance")),
    ("passenger_count", _int("passenger_count", 1)), ("surcharge", _dbl("surcharge")),
    ("tip_amount", _dbl("tip_amount")), ("total_amount", _dbl("total_amount")),
]

PARSED_CTE = "parsed AS (\n  SELECT m.*, " + ",\n         ".join(
    f"{expr} AS p_{name}" for name, expr in _PARSED_FIELDS) + "\n  FROM merged m\n)"

TYPED_CTE = """typed AS (
  SELECT row_number() OVER () AS trip_id, hack_license AS license, p_pickup_ts AS pickup_ts,
         p_dropoff_ts AS dropoff_ts, p_pickup_x AS pickup_x, p_pickup_y AS pickup_y,
         p_dropoff_x AS dropoff_x, p_dropoff_y AS dropoff_y, vendor_id,
         p_trip_time_secs AS trip_time_secs, p_trip_distance AS trip_distance,
         p_passenger_count AS passenger_count, payment_type, p_surcharge AS surcharge,
         p_tip_amount AS tip_amount, p_total_amount AS total_amount
  FROM parsed
  WHERE """ + " AND ".join(f"p_{name} IS NOT NULL" for name, _ in _PARSED_FIELDS) + "\n)"

# Whole hours between pickup and drop-off, truncated toward zero.
HOURS_EXPR = "((epoch_ms(dropoff_ts) - epoch_ms(pickup_ts)) // 3600000)"
HOURS_TRUNC_EXPR = ("CAST(trunc((epoch_ms(dropoff_ts) - epoch_ms(pickup_ts)) / 3600000.0) AS BIGINT)")

CLEAN_CTE = f"""clean AS (
  SELECT * FROM typed
  WHERE {HOURS_TRUNC_EXPR} BETWEEN 0 AND 3
    AND pickup_x <> 0 AND pickup_y <> 0 AND dropoff_x <> 0 AND dropoff_y <> 0
)"""

TYPED_WITH = "WITH " + ",\n".join([MERGED_CTE, PARSED_CTE, TYPED_CTE])
CLEAN_WITH = TYPED_WITH + ",\n" + CLEAN_CTE


def zone_ctes(file_name: str, label_property: str, prefix: str) -> str:
    """CTEs ``{prefix}_zones`` (ordinal, label, code, area, priority) and ``{prefix}_edges``."""
    return f"""{prefix}_doc AS (
  SELECT CAST(body AS JSON) AS j FROM zone_documents WHERE file_name = '{file_name}'
),
{prefix}_feats AS (
  SELECT o AS ordinal, json_extract(j, '$.features[' || o || ']') AS f
  FROM {prefix}_doc, range(CAST(json_array_length(j, '$.features') AS BIGINT)) t(o)
),
{prefix}_parts AS (
  SELECT ordinal, json_extract_string(f, '$.properties.{label_property}') AS label,
         CAST(json_extract(f, '$.properties.boroughCode') AS INTEGER) AS code,
         CASE json_extract_string(f, '$.geometry.type')
           WHEN 'Polygon' THEN [CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][][][])
           ELSE [] END AS parts
  FROM {prefix}_feats
),
{prefix}_rings AS (
  SELECT ordinal, label, code, p, r, parts[p][r] AS ring
  FROM (SELECT *, unnest(generate_series(1, len(parts))) AS p FROM {prefix}_parts) a,
       LATERAL (SELECT unnest(generate_series(1, len(a.parts[a.p]))) AS r) b
),
{prefix}_verts AS (
  SELECT ordinal, label, code, p, r, i, len(ring) AS n,
         ring[i][1] - ring[1][1] AS ux, ring[i][2] - ring[1][2] AS uy,
         ring[(i % len(ring)) + 1][1] - ring[1][1] AS vx, ring[(i % len(ring)) + 1][2] - ring[1][2] AS vy,
         ring[i][1] AS x1, ring[i][2] AS y1, ring[(i % len(ring)) + 1][1] AS x2, ring[(i % len(ring)) + 1][2] AS y2
  FROM {prefix}_rings, LATERAL (SELECT unnest(generate_series(1, len(ring))) AS i) v
),
{prefix}_ring_area AS (
  SELECT ordinal, p, r, CASE WHEN max(n) < 3 THEN 0.0 ELSE abs(sum(ux * vy - vx * uy)) / 2.0 END AS a
  FROM {prefix}_verts GROUP BY ordinal, p, r
),
{prefix}_area AS (
  SELECT f.ordinal, coalesce(sum(CASE WHEN ra.r = 1 THEN ra.a ELSE -ra.a END), 0.0) AS area
  FROM {prefix}_parts f LEFT JOIN {prefix}_ring_area ra ON ra.ordinal = f.ordinal
  GROUP BY f.ordinal
),
{prefix}_zones AS (
  SELECT f.ordinal, f.label, f.code, a.area,
         CAST(row_number() OVER (ORDER BY f.code, a.area DESC, f.ordinal) - 1 AS INTEGER) AS priority
  FROM {prefix}_parts f JOIN {prefix}_area a USING (ordinal)
),
{prefix}_edges AS (
  SELECT z.priority, z.label, v.p, v.x1, v.y1, v.x2, v.y2,
         least(v.y1, v.y2) AS ylo, greatest(v.y1, v.y2) AS yhi
  FROM {prefix}_verts v JOIN {prefix}_zones z USING (ordinal)
  WHERE v.y1 <> v.y2
)"""


def label_cte(name: str, points: str, prefix: str) -> str:
    """CTE ``name`` (pid, label, priority): first containing zone of each point in ``points`` (pid, x, y)."""
    return f"""{name}_hits AS (
  SELECT pt.pid, e.priority, e.label, e.p
  FROM {points} pt JOIN {prefix}_edges e
    ON pt.y >= e.ylo AND pt.y < e.yhi
  WHERE pt.x < e.x1 + (pt.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
),
{name}_odd AS (
  SELECT pid, priority, any_value(label) AS label FROM {name}_hits
  GROUP BY pid, priority, p HAVING count(*) % 2 = 1
),
{name} AS (
  SELECT pt.pid, coalesce(arg_min(o.label, o.priority), 'NA') AS label, min(o.priority) AS priority
  FROM {points} pt LEFT JOIN {name}_odd o ON o.pid = pt.pid
  GROUP BY pt.pid
)"""


DISTRICT_CTES = zone_ctes("districts.geojson", "borough", "d")

# Clean trips with a point id and both district labels.
ZONED_WITH = CLEAN_WITH + ",\n" + DISTRICT_CTES + """,
cz AS (SELECT row_number() OVER () AS pid, * FROM clean),
pick_pts AS (SELECT pid, pickup_x AS x, pickup_y AS y FROM cz WHERE NOT isnan(pickup_y) AND NOT isnan(pickup_x)),
drop_pts AS (SELECT pid, dropoff_x AS x, dropoff_y AS y FROM cz WHERE NOT isnan(dropoff_y) AND NOT isnan(dropoff_x)),
""" + label_cte("pick_lab", "pick_pts", "d") + ",\n" + label_cte("drop_lab", "drop_pts", "d") + """,
zoned AS (
  SELECT cz.*, coalesce(pl.label, 'NA') AS pickup_zone, coalesce(dl.label, 'NA') AS dropoff_zone
  FROM cz LEFT JOIN pick_lab pl ON pl.pid = cz.pid LEFT JOIN drop_lab dl ON dl.pid = cz.pid
)"""

_ORDER = ("pickup_ts, dropoff_ts, pickup_x, pickup_y, dropoff_x, dropoff_y, vendor_id, "
          "trip_time_secs, trip_distance, passenger_count, payment_type, surcharge, tip_amount, total_amount")
TIMELINE_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _ORDER.split(", "))

GAPS_WITH = ZONED_WITH + f""",
nexts AS (
  SELECT license, dropoff_ts, dropoff_zone,
         lead(pickup_ts) OVER (PARTITION BY license ORDER BY {TIMELINE_ORDER}) AS next_pickup
  FROM zoned
),
gaps AS (
  SELECT dropoff_zone AS zone, CAST(epoch(next_pickup) - epoch(dropoff_ts) AS BIGINT) AS seconds, license
  FROM nexts WHERE next_pickup IS NOT NULL
),
pos AS (SELECT seconds FROM gaps WHERE seconds > 0 AND seconds < 14400),
thr AS (
  SELECT (SELECT quantile_disc(seconds, 0.05) FROM pos) AS threshold, (SELECT count(*) FROM pos) AS n_gaps
),
conf AS (
  SELECT g.* FROM gaps g, thr WHERE g.seconds > 0 AND g.seconds < thr.threshold
)"""
