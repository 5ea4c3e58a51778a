"""From raw trip and fare rows to typed trips, with every bad row kept.

The raw exports are text. A trip and its fare share four key columns; the
join matches them null-safely and keeps repeats (a key twice on each side
gives four rows). Typing follows fixed rules with null defaults; a row with
any non-null text that breaks its rule is not typed but kept, with the names
of the failing columns, so typed plus rejected rows always equal the merged
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.parsing import parse_double, parse_int, parse_timestamp
from tripscope.schemas import FARE_COLUMNS, JOIN_KEYS, MERGED_COLUMNS, TRIP_COLUMNS, TYPED_COLUMNS


# Between the values of packed columns; the mark stands for null, or begins the code of a separator or mark in a value.
_SEPARATOR, _MARK = "\x01", "\x02"
_IDS = ["medallion", "hack_license"]
#: Before an id that isn't 32 hex digits. So no such id is as short as the 16 bytes of one that is.
_PLAIN = bytes(17)


def _packed(df: DataFrame, rest: str) -> DataFrame:
    """The join keys of raw rows, ids in half their length, and all other columns as one text ``rest``."""
    def code(c: str) -> Column:
        marked = F.replace(F.col(c), F.lit(_MARK), F.lit(f"{_MARK}b"))
        return F.coalesce(F.replace(marked, F.lit(_SEPARATOR), F.lit(f"{_MARK}a")), F.lit(_MARK))

    def short(c: str) -> Column:
        return (F.when(F.col(c).rlike(r"\A[0-9A-F]{32}\z"), F.unhex(c))
                .when(F.col(c).isNotNull(), F.concat(F.lit(_PLAIN), F.col(c).cast("binary"))))

    return df.select(*[(short(c) if c in _IDS else F.col(c)).alias(c) for c in JOIN_KEYS],
                     F.concat_ws(_SEPARATOR, *[code(c) for c in df.columns if c not in JOIN_KEYS]).alias(rest))


def _full_key(side: str, c: str) -> Column:
    """A join key of ``_packed`` rows as it was."""
    key = F.col(f"{side}.{c}")
    if c not in _IDS:
        return key
    return F.when(F.length(key) < len(_PLAIN), F.hex(key)).otherwise(F.substring(key, len(_PLAIN) + 1, 1 << 30).cast("string"))


def _full_values(rest: str, columns: list[str]) -> list[Column]:
    """The other columns of ``_packed`` rows as they were, from the parts of ``rest``."""
    def value(part: Column) -> Column:
        text = F.replace(F.replace(part, F.lit(f"{_MARK}a"), F.lit(_SEPARATOR)), F.lit(f"{_MARK}b"), F.lit(_MARK))
        return F.when(part != _MARK, text)

    return [value(F.col(rest)[i]).alias(c) for i, c in enumerate(columns)]


def join_trips_fares(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Inner join of raw trips and fares on the four shared keys, null matching null.

    Values are compared as stored text. Both tables grow with the data, so
    neither side is broadcast: the join shuffles both on the keys and
    merges sorted runs, which spills instead of failing when partitions
    are large. The keys include the pickup time, so no single key value
    dominates even when one licence is very common. Rows are packed while they
    are shuffled and sorted, which takes about two thirds of the space.
    """
    trip_rest = [c for c in TRIP_COLUMNS if c not in JOIN_KEYS]
    fare_rest = [c for c in FARE_COLUMNS if c not in JOIN_KEYS]
    t = _packed(trips.select(*TRIP_COLUMNS), "trip").alias("t")
    f = _packed(fares.select(*FARE_COLUMNS), "fare").hint("merge").alias("f")
    cond = None
    for k in JOIN_KEYS:
        term = _full_key("t", k).eqNullSafe(_full_key("f", k))
        cond = term if cond is None else cond & term
    return t.join(f, cond, "inner").select(
        *[_full_key("t", k).alias(k) for k in JOIN_KEYS],
        *[F.split(c, _SEPARATOR, -1).alias(c) for c in ("trip", "fare")],
    ).select(*JOIN_KEYS, *_full_values("trip", trip_rest), *_full_values("fare", fare_rest)).select(*MERGED_COLUMNS)


# Typed field -> raw column (and null default for integers); strings are copied.
_TIMESTAMPS = [("pickup_ts", "pickup_datetime"), ("dropoff_ts", "dropoff_datetime")]
_DOUBLES = [
    ("pickup_x", "pickup_longitude"), ("pickup_y", "pickup_latitude"),
    ("dropoff_x", "dropoff_longitude"), ("dropoff_y", "dropoff_latitude"),
    ("trip_distance", "trip_distance"), ("surcharge", "surcharge"),
    ("tip_amount", "tip_amount"), ("total_amount", "total_amount"),
]
# Null defaults of the integer fields.
_INTS = [("trip_time_secs", "trip_time_in_secs", 0), ("passenger_count", "passenger_count", 1)]
_STRINGS = [("license", "hack_license"), ("vendor_id", "vendor_id"), ("payment_type", "payment_type")]

# Parsed field -> raw column it comes from.
PARSED_FROM = {name: raw for name, raw in _TIMESTAMPS + _DOUBLES}
PARSED_FROM.update({name: raw for name, raw, _ in _INTS})


def _parsed_values() -> dict[str, Column]:
    """Typed value of every parsed field (null when its non-null text breaks its rule)."""
    values: dict[str, Column] = {}
    for name, raw in _TIMESTAMPS:
        values[name] = parse_timestamp(F.col(raw))[0]
    for name, raw in _DOUBLES:
        values[name] = parse_double(F.col(raw))[0]
    for name, raw, default in _INTS:
        values[name] = parse_int(F.col(raw), default)[0]
    return values


def parse_errors_from(raw: dict[str, Column], value: dict[str, Column]) -> Column:
    """Names of failing raw columns, in merged column order, from raw text and parsed values.

    A field fails when its text is not null but its value is. Built with
    plain string functions so the projection stays in generated code.
    """
    by_raw = {r: n for n, r in PARSED_FROM.items()}
    order = [c for c in MERGED_COLUMNS if c in by_raw]
    joined = F.concat_ws(",", *[
        F.when(raw[c].isNotNull() & value[by_raw[c]].isNull(), F.lit(c)) for c in order
    ])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))


def parse_errors() -> Column:
    """``parse_errors`` of merged rows, computed directly from the raw columns."""
    values = _parsed_values()
    raw = {r: F.col(r) for r in PARSED_FROM.values()}
    return parse_errors_from(raw, values)


# Merged rows are numbered within this many groups; each group has room for 2^40 rows.
ID_GROUPS = 1 << 20


def with_repeatable_ids(merged: DataFrame) -> DataFrame:
    """Add ``trip_id``: unique, and the same whenever the same rows come again, in any order or files.

    Equal rows are counted first, then the different rows of each hash group are
    numbered in the order of their columns, leaving room for their copies.
    """
    counted = merged.groupBy(*MERGED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    grouped = counted.withColumn("_group", F.pmod(F.xxhash64(*MERGED_COLUMNS), F.lit(ID_GROUPS)))
    earlier = Window.partitionBy("_group").orderBy(*MERGED_COLUMNS).rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_group") * F.lit(1 << 40) + F.coalesce(F.sum("_copies").over(earlier), F.lit(0))
    numbered = grouped.withColumn("_first", first)
    return numbered.select(*MERGED_COLUMNS, F.explode(
        F.sequence(F.col("_first"), F.col("_first") + F.col("_copies") - 1)).alias("trip_id"))


def with_parse_outcome(merged: DataFrame, with_id: bool = True) -> DataFrame:
    """Typed fields, ``trip_id``, ``parse_errors`` and the merged text as struct ``raw``.

    Every field is parsed once, in a lower projection; the upper projection
    derives the failures from the parsed values. ``parse_errors`` is empty
    for rows that typed, and ``trip_id`` is unique per merged row; rows that
    come with a ``trip_id`` keep it.
    """
    values = _parsed_values()
    trip_id = F.monotonically_increasing_id() if with_id else F.lit(None).cast("long")
    if "trip_id" in merged.columns:
        trip_id = F.col("trip_id")
    staged = merged.select(
        F.struct(*[F.col(c) for c in MERGED_COLUMNS]).alias("raw"),
        trip_id.alias("trip_id"),
        *[v.alias(f"_v_{k}") for k, v in values.items()],
    )
    parsed = {k: F.col(f"_v_{k}") for k in values}
    raw = {r: F.col(f"raw.{r}") for r in PARSED_FROM.values()}
    typed = []
    for c in TYPED_COLUMNS:
        if c == "trip_id":
            continue
        if c in parsed:
            typed.append(parsed[c].alias(c))
        else:
            typed.append(F.col(f"raw.{dict(_STRINGS)[c]}").alias(c))
    return staged.select("raw", "trip_id", *typed, parse_errors_from(raw, parsed).alias("parse_errors"))


def typed_rows(outcome: DataFrame) -> DataFrame:
    """The typed trips of a ``with_parse_outcome`` result."""
    return outcome.where(F.size("parse_errors") == 0).select(*TYPED_COLUMNS)


def rejected_rows(outcome: DataFrame) -> DataFrame:
    """The merged rows that failed typing, with the failing column names."""
    return outcome.where(F.size("parse_errors") > 0).select("raw.*", "parse_errors")


def parse_trips(merged: DataFrame) -> DataFrame:
    """Typed trips: the merged rows whose every field parses."""
    return typed_rows(with_parse_outcome(merged))


def quarantine_bad_rows(merged: DataFrame) -> DataFrame:
    """Merged rows with at least one field that fails to parse, plus ``parse_errors``."""
    return rejected_rows(with_parse_outcome(merged))


def fail_on_bad_rows(outcome: DataFrame) -> DataFrame:
    """Stop the job at the first row that fails typing (fail-fast mode)."""
    bad = F.size("parse_errors") > 0
    message = F.concat(F.lit("row fails typing in columns: "), F.array_join("parse_errors", ", "))
    return outcome.withColumn(
        "parse_errors", F.when(bad, F.raise_error(message).cast("array<string>")).otherwise(F.col("parse_errors"))
    )
