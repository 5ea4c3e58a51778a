"""Zone layers and first-match point-in-polygon labelling.

A zone layer is a small polygon table (districts, tracts) read from a
FeatureCollection. Points are labelled with the containing zone of lowest
``priority`` (code ascending, larger area first, file order last), or "NA".

The lookup is an ordinary hash join on grid cells. A cell that no polygon edge
meets carries the label of all its points. Only cells on a boundary carry edges:
a point there counts, per polygon part, the edges its eastward ray crosses. An odd
number of the shell's, and of no hole's, means inside. No Python runs and no trip is
shuffled: the trip side streams through the join, and the cell table's size is
counted before it is broadcast. A larger layer is joined by shuffle on the same cells,
where adaptive execution splits the crowded ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.geometry import AREA_TYPES, geometry_area, ring_edges
from tripscope.session import materialize
from tripscope.sources.geojson import read_feature_collections

# Cells and edges above this count are joined by shuffle instead of broadcast.
MAX_BROADCAST_ENTRIES = 4_000_000
# Rows and columns of the grid.
GRID_LINES = 512


def feature_layer(docs: DataFrame, file_name: str) -> DataFrame:
    """Features of one FeatureCollection document, with ``area``.

    Fails the job when the document does not qualify as a FeatureCollection.
    """
    source = docs.where(F.col("file_name") == file_name)
    if source.isEmpty():
        raise ValueError(f"zone layer {file_name} is missing")
    features, rejected = read_feature_collections(source)
    bad = rejected.first()
    if bad is not None:
        raise ValueError(f"invalid zone layer {file_name}: {bad['reason']}")
    return features.withColumn("area", geometry_area(F.col("geometry")))


def _strict_property(feature: Column, name: str, as_type: str) -> Column:
    value = F.try_variant_get(feature, f"$.properties.{name}", as_type)
    return F.when(value.isNull(), F.raise_error(F.lit(f"zone feature lacks property {name}"))).otherwise(value)


def with_priority(layer: DataFrame) -> DataFrame:
    """Rank features for first-match lookup: code ascending, area descending, ordinal ascending.

    The layer is a small polygon table of bounded size, so one ordered
    window over it is cheap.
    """
    w = Window.orderBy(F.col("borough_code").asc(), F.col("area").desc(), F.col("ordinal").asc())
    return layer.withColumn("priority", (F.row_number().over(w) - 1).cast("int"))


def load_zone_layer(docs: DataFrame, file_name: str = "districts.geojson",
                    label_property: str = "borough") -> DataFrame:
    """Zone table: ``ordinal, id, borough, borough_code, area, priority, label, geometry``.

    ``boroughCode`` and ``label_property`` are required on every feature;
    a feature lacking either fails the job.
    """
    features = feature_layer(docs, file_name)
    f = F.col("feature")
    layer = features.select(
        "ordinal", "id",
        _strict_property(f, "borough", "string").alias("borough"),
        _strict_property(f, "boroughCode", "int").alias("borough_code"),
        "area",
        _strict_property(f, label_property, "string").alias("label"),
        "geometry",
    )
    return with_priority(layer)


def zone_priority(docs: DataFrame, file_name: str = "tracts.geojson") -> DataFrame:
    """Priority of every feature of a polygon layer: ``ordinal, borough_code, area, priority``."""
    features = feature_layer(docs, file_name)
    layer = features.select(
        "ordinal",
        _strict_property(F.col("feature"), "boroughCode", "int").alias("borough_code"),
        "area",
    )
    return with_priority(layer)


def _property_of_kind(feature: Column, name: str, as_type: str, kinds: tuple[str, ...]) -> Column:
    """A property whose JSON value has one of the given variant types, else null."""
    kind = F.schema_of_variant(F.try_variant_get(feature, f"$.properties.{name}", "variant"))
    return F.when(kind.isin(*kinds), F.try_variant_get(feature, f"$.properties.{name}", as_type))


def tract_residents(docs: DataFrame, file_name: str = "tracts.geojson") -> DataFrame:
    """Zone table of a tract layer labelled by ``ordinal``, with ``name`` and ``population``.

    A feature without a text ``name`` fails the job; ``population`` is null unless
    it is a whole number.
    """
    f = F.col("feature")
    name = _property_of_kind(f, "name", "string", ("STRING",))
    layer = feature_layer(docs, file_name).select(
        "ordinal",
        F.when(name.isNull(), F.raise_error(F.lit("zone feature lacks a text name"))).otherwise(name).alias("name"),
        _property_of_kind(f, "population", "long", ("BIGINT", "INT", "SMALLINT", "TINYINT")).alias("population"),
        _strict_property(f, "boroughCode", "int").alias("borough_code"), "area",
        F.col("ordinal").cast("string").alias("label"), "geometry",
    )
    return with_priority(layer)


def _crossed(edges: Column, x: Column, y: Column) -> Column:
    """The edges that a ray from (x, y) to the east crosses."""
    return F.filter(edges, lambda e: ((e["y1"] > y) != (e["y2"] > y)) & (x < e["x1"] + (y - e["y1"]) * e["k"]))


def _inside(edges: Column, x: Column, y: Column) -> Column:
    """True when (x, y) is within the shell (ring 0) and no hole of the part with these edges."""
    def odd(crossed: Column, ring: Column) -> Column:
        return F.size(F.filter(crossed, lambda e: e["ring"] == ring)) % 2 == 1

    def within(crossed: Column) -> Column:
        return odd(crossed, F.lit(0)) & ~F.exists(crossed, lambda e: (e["ring"] > 0) & odd(crossed, e["ring"]))

    # The one-element array binds the crossed edges to a name, so they are found once.
    return F.exists(F.array(_crossed(edges, x, y)), within)


@dataclass
class CellIndex:
    """A zone layer by grid cells of ``width`` by ``height`` degrees.

    ``table`` has one row per cell that a zone meets: ``cell``, ``cover``, the
    ``struct<priority, label>`` of the first zone that covers all of it, and ``parts``,
    an array of ``struct<priority, label, edges>`` with the polygon parts of earlier zones
    whose boundary meets the cell. ``edges`` holds the part's edges that a ray from the
    cell to the east can cross, as ``struct<y1, y2, x1, k, ring, ...>`` (``k`` the inverse
    slope of the never horizontal edge). ``entries`` is the number of cells and edges,
    checked before the table is broadcast.
    """

    table: DataFrame
    width: float
    height: float
    entries: int

    def cell_of(self, x: Column, y: Column) -> Column:
        """The cell's number; null for points that are not finite or far outside the world."""
        column, row = x / F.lit(self.width), y / F.lit(self.height)
        # NaN is greater than any number.
        near = (F.abs(column) < (1 << 30)) & (F.abs(row) < (1 << 30))
        return F.when(near, F.floor(row) * (1 << 32) + F.floor(column))


def build_cell_index(zones: DataFrame, size: float = 0.001) -> CellIndex:
    """Index a zone table (``priority, label, geometry``) by grid cells.

    Cells are ``size`` degrees wide and high, or larger where the layer spans more
    than ``GRID_LINES`` of them. Only polygon layers are indexed. Horizontal edges mark
    cells as boundary but are not kept, since no ray crosses them. The table is written
    once, so lookups read it instead of re-parsing the layer.
    """
    polys = zones.where(F.col("geometry.type").isin(*AREA_TYPES))
    parts = polys.select("priority", "label", F.posexplode("geometry.parts").alias("part", "rings"))
    rings = parts.select("priority", "label", "part", F.posexplode("rings").alias("ring_no", "ring"))
    edges = rings.select("priority", "label", "part", "ring_no", F.explode(ring_edges(F.col("ring"))).alias("e"))
    finite = [F.abs(F.col(c)) < float("inf") for c in ("x1", "y1", "x2", "y2")]
    edges = edges.select("priority", "label", "part", "ring_no", "e.*").where(
        finite[0] & finite[1] & finite[2] & finite[3])
    spans = edges.agg(*[(F.max(F.greatest(f"{c}1", f"{c}2")) - F.min(F.least(f"{c}1", f"{c}2"))) for c in "xy"]).first()
    width, height = (max(size, (span or 0.0) / GRID_LINES) for span in spans)

    # Edges by the rows of cells they pass, each with its range of longitude there.
    sloped = F.col("y1") != F.col("y2")
    k = F.when(sloped, (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1")))
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    passed = edges.withColumn("k", k).withColumn(
        "row", F.explode(F.sequence(F.floor(low / height), F.floor(high / height))))
    ends = [F.when(sloped, F.col("x1") + (y - F.col("y1")) * F.col("k")).otherwise(F.col(x)) for x, y in (
        ("x1", F.greatest(low, F.col("row") * height)), ("x2", F.least(high, (F.col("row") + 1) * height)))]
    edge = F.struct("y1", "y2", "x1", "k", F.col("ring_no").alias("ring"),
                    F.least(*ends).alias("west"), F.greatest(*ends).alias("east"))
    by_row = passed.select("priority", "label", "part", "row", edge.alias("edge")).groupBy(
        "row", "priority", "label", "part").agg(
        F.min("edge.west").alias("west"), F.max("edge.east").alias("east"), F.collect_list("edge").alias("edges"))

    west, east = F.col("column") * width, (F.col("column") + 1) * width
    cells = by_row.select("row", "priority", "label", "edges", F.explode(F.sequence(
        F.floor(F.col("west") / width), F.floor(F.col("east") / width))).alias("column"))
    met = F.exists("edges", lambda e: (e["west"] <= east) & (e["east"] >= west))
    covered = ~met & _inside(F.col("edges"), (west + east) / 2, (F.col("row") + 0.5) * height)
    zone = [F.col("priority").cast("int").alias("priority"), "label"]
    by_cell = cells.select(
        (F.col("row") * (1 << 32) + F.col("column")).alias("cell"),
        F.when(covered, F.struct(*zone)).alias("cover"),
        F.when(met, F.struct(*zone, F.filter(
            "edges", lambda e: (e["east"] >= west) & e["k"].isNotNull()).alias("edges"))).alias("part"),
    ).where("cover IS NOT NULL OR part IS NOT NULL").groupBy("cell").agg(
        F.min("cover").alias("cover"), F.collect_list("part").alias("parts"))
    first = F.col("cover.priority")
    table = materialize(by_cell.withColumn(
        "parts", F.filter("parts", lambda p: first.isNull() | (p["priority"] < first))), "zone-cells")
    size_of = F.aggregate("parts", F.lit(1), lambda n, p: n + F.size(p["edges"]))
    return CellIndex(table, width, height, table.agg(F.coalesce(F.sum(size_of), F.lit(0))).first()[0])


def label_points(df: DataFrame, index: CellIndex, x: str, y: str, out: str,
                 default: str = "NA") -> DataFrame:
    """Add ``out``: the label of the lowest-priority zone containing (x, y), else ``default``.

    Exactly one output row per input row. Points on a ring may go either way; NaN
    and out-of-range points get ``default``.
    """
    cell, cover, parts = (f"_{name}_{out}" for name in ("cell", "cover", "parts"))
    table = index.table.toDF(cell, cover, parts)
    if index.entries <= MAX_BROADCAST_ENTRIES:
        table = F.broadcast(table)
    px, py = F.col(x), F.col(y)
    joined = df.withColumn(cell, index.cell_of(px, py)).join(table, on=cell, how="left")
    around = F.filter(parts, lambda p: _inside(p["edges"], px, py))
    first = F.array_min(F.transform(around, lambda p: F.struct(p["priority"].alias("priority"), p["label"].alias("label"))))
    # Parts listed beside a cover belong to earlier zones.
    label = F.when(F.size(parts) > 0, F.coalesce(first["label"], F.col(cover)["label"])).otherwise(F.col(cover)["label"])
    return joined.withColumn(out, F.coalesce(label, F.lit(default))).drop(cell, cover, parts)


def zone_lookup(trips: DataFrame, index: CellIndex) -> DataFrame:
    """Drop-off point of each trip with its zone label: ``dropoff_x, dropoff_y, zone``."""
    labelled = label_points(trips.select("dropoff_x", "dropoff_y"), index, "dropoff_x", "dropoff_y", "zone")
    return labelled


def zone_both_ends(trips: DataFrame, index: CellIndex) -> DataFrame:
    """Trips plus ``pickup_zone`` and ``dropoff_zone`` from one zone index."""
    out = label_points(trips, index, "pickup_x", "pickup_y", "pickup_zone")
    return label_points(out, index, "dropoff_x", "dropoff_y", "dropoff_zone")


def filter_intra_zone(zoned: DataFrame, exclude_na: bool = False, na: str = "NA") -> DataFrame:
    """Trips that start and end in the same zone, with that ``zone``.

    "NA" to "NA" counts as the same zone unless ``exclude_na``.
    """
    same = F.col("pickup_zone") == F.col("dropoff_zone")
    if exclude_na:
        same = same & (F.col("pickup_zone") != F.lit(na))
    kept = zoned.where(same)
    return kept.withColumn("zone", F.col("dropoff_zone")).drop("pickup_zone", "dropoff_zone")


def zone_flow_matrix(zoned: DataFrame) -> DataFrame:
    """Trip counts per (pickup_zone, dropoff_zone) pair."""
    return zoned.groupBy("pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("n"))


def trips_by_zone(trips: DataFrame, stages: dict[str, Column], index: CellIndex) -> DataFrame:
    """Trip counts by drop-off zone for nested stages of one trip table: ``stage, zone, n``.

    ``stages`` maps a stage name to the condition its trips meet. Points are
    labelled once and every stage is counted in the same aggregation; zones
    a stage never reaches are left out.
    """
    cols = [c.alias(f"_s{i}") for i, c in enumerate(stages.values())]
    staged = trips.select("dropoff_x", "dropoff_y", *cols)
    labelled = label_points(staged, index, "dropoff_x", "dropoff_y", "zone")
    counts = labelled.groupBy("zone").agg(*[
        F.count(F.when(F.col(f"_s{i}"), F.lit(1))).alias(f"_n{i}") for i in range(len(stages))
    ])
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(f"_n{i}").alias("n")) for i, name in enumerate(stages)
    ]))
    out = counts.select("zone", rows.alias("r")).select("r.stage", "zone", "r.n")
    return out.where(F.col("n") > 0)


def tract_trip_rates(trips: DataFrame, tracts: DataFrame, index: CellIndex) -> DataFrame:
    """Pickups and drop-offs per tract, and pickups per thousand residents.

    ``tracts`` is a ``tract_residents`` table and ``index`` its cell index. Tracts
    without trips are listed; tracts that share a name stay apart.
    """
    zoned = zone_both_ends(trips.select("pickup_x", "pickup_y", "dropoff_x", "dropoff_y"), index)
    ends = zoned.select(F.explode(F.array(
        F.struct(F.col("pickup_zone").alias("label"), F.lit(1).alias("pickup"), F.lit(0).alias("dropoff")),
        F.struct(F.col("dropoff_zone").alias("label"), F.lit(0).alias("pickup"), F.lit(1).alias("dropoff")),
    )).alias("e"))
    counts = ends.groupBy("e.label").agg(F.sum("e.pickup").alias("pickups"), F.sum("e.dropoff").alias("dropoffs"))
    per_1000 = F.when(F.col("population") > 0, 1000 * F.col("pickups") / F.col("population"))
    return (tracts.select("ordinal", "name", "population", "label").join(counts, "label", "left")
            .fillna(0, ["pickups", "dropoffs"])
            .select("ordinal", "name", "population", "pickups", "dropoffs", per_1000.alias("pickups_per_1000")))
