"""Taxi-trip jobs: parsing, zone maps, cleaning, sessions and idle time by zone.

The flagship, :func:`idle_time_by_zone`, answers: how long does a driver wait
for the next fare, by the zone where the previous fare was dropped off?
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import trips as T
from lodestar.operators.zones import assign_zone, zone_grid, zone_rows
from lodestar.sources.files import read_csv_with_header, read_mixed_csv
from lodestar.sources.geojson import read_feature_collection
from lodestar.sources.quarantine import Loaded
from lodestar.sources.trips import SOURCE_COLUMNS, ingest_trips_to, load_trips
from lodestar.workspace import read_table, run_dir, shared_dir

BOROUGH_MAP = 1
DISTRICT_MAP = 2
# Property names holding the zone code and the zone name, per zone map.
MAP_PROPERTIES = {BOROUGH_MAP: ("boroughCode", "borough"), DISTRICT_MAP: ("code", "district")}


def zone_map(spark: SparkSession, data_dir: str, map_id: int = BOROUGH_MAP) -> DataFrame:
    """Ranked zones of one map: map_id, pos, id_json, code, name, area, rank, geom."""
    code_prop, name_prop = MAP_PROPERTIES[map_id]
    maps = read_table(spark, data_dir, "zone_maps").where(F.col("map_id") == map_id)
    features = read_feature_collection(maps, "geojson", ["map_id"])
    return zone_rows(features, ["map_id"], code_prop, name_prop)


def ingest_zone_map(spark: SparkSession, data_dir: str, map_id: int = BOROUGH_MAP, out_dir: str = None) -> DataFrame:
    """Read one zone map into ranked zone rows and write them, geometries included."""
    path = f"{out_dir or run_dir(spark, 'ingest_zone_map')}/zones"
    zone_map(spark, data_dir, map_id).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("map_id", "pos", "id_json", "code", "name", "area", "rank")


def parsed_trips(spark: SparkSession, data_dir: str) -> Loaded:
    """Parse trip_rows lazily into good trips and quarantined rows."""
    return load_trips(read_table(spark, data_dir, "trip_rows"))


def ingest_trips(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Parse every trip row in one scan; write the typed trips and the quarantine."""
    loaded = ingest_trips_to(read_table(spark, data_dir, "trip_rows"), f"{out_dir or run_dir(spark, 'ingest_trips')}/trips")
    return loaded.good


def trips_from_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Read the trip CSV files in ``folder``, load the trips from them into ``out_dir``, return the rows as read."""
    rows = read_csv_with_header(spark, folder).select(F.col("row_id").cast("bigint"), *SOURCE_COLUMNS)
    ingest_trips_to(rows, f"{out_dir}/trips")
    return rows


def trips_from_mixed_files(spark: SparkSession, folder: str, out_dir: str, name_column: str = None) -> DataFrame:
    """Load the trips from CSV files whose columns differ in order and spelling; ``source_file`` names the file of each."""
    rows = read_mixed_csv(spark, folder, ["row_id", *SOURCE_COLUMNS], out_dir, name_column)
    named = rows.withColumn("row_id", F.col("row_id").cast("bigint")).withColumnRenamed("file_name", "source_file")
    return ingest_trips_to(named, f"{out_dir}/trips", keep=("source_file",)).good


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows that fail parsing, with the sorted names of the malformed source columns."""
    return parsed_trips(spark, data_dir).quarantine.select("row_id", "bad_fields")


def trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed trips per whole hour of duration, before any cleaning."""
    trips = parsed_trips(spark, data_dir).good
    return T.with_hours(trips).groupBy("hours").agg(F.count(F.lit(1)).alias("trips"))


class ZoneIndex(NamedTuple):
    """A ranked zone map and its grid index, both written once and read back."""

    zones: DataFrame
    grid: DataFrame


# Zone indexes written in this session, by shared folder, map id and digest of the map document.
_WRITTEN_INDEXES: dict = {}


def _map_digest(spark: SparkSession, data_dir: str, map_id: int) -> str:
    row = read_table(spark, data_dir, "zone_maps").where(F.col("map_id") == map_id).agg(
        F.sha2(F.concat_ws("\n", F.sort_array(F.collect_list("geojson"))), 256)).first()
    return row[0]


def _written(spark: SparkSession, data_dir: str, map_id: int, out_dir: str, kind: str, build) -> DataFrame:
    key = (shared_dir(spark), map_id, _map_digest(spark, data_dir, map_id), kind)
    path = _WRITTEN_INDEXES.get(key) if out_dir is None else None
    if path is None:
        path = f"{out_dir or run_dir(spark, 'zones')}/{kind}_{map_id}"
        build().write.mode("errorifexists").parquet(path)
        if out_dir is None:
            _WRITTEN_INDEXES[key] = path
    return spark.read.parquet(path)


def zone_table(spark: SparkSession, data_dir: str, map_id: int = BOROUGH_MAP, out_dir: str = None) -> DataFrame:
    """Ranked zones of one map, written once so later steps never parse the map document again.

    A zone map is small and fixed, so within a session its tables are built
    once per map document (recognised by a digest of its text) and reused by
    later jobs; pass ``out_dir`` to build fresh ones there.
    """
    return _written(spark, data_dir, map_id, out_dir, "zones", lambda: zone_map(spark, data_dir, map_id))


def zone_index(spark: SparkSession, data_dir: str, map_id: int = BOROUGH_MAP, out_dir: str = None) -> ZoneIndex:
    """Ranked zones and their grid index, each written once; the grid's file size then proves it small."""
    zones = zone_table(spark, data_dir, map_id, out_dir)
    grid = _written(spark, data_dir, map_id, out_dir, "grid", lambda: zone_grid(zones))
    return ZoneIndex(zones, grid)


def _zoned(trips: DataFrame, index: ZoneIndex, x: str, y: str, out: str) -> DataFrame:
    return assign_zone(trips, x, y, index.zones, out, grid=index.grid)


def trip_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed trip with the zone of its pickup and of its drop-off."""
    trips = parsed_trips(spark, data_dir).good
    index = zone_index(spark, data_dir)
    out = _zoned(trips, index, "pickup_x", "pickup_y", "pickup_zone")
    out = _zoned(out, index, "dropoff_x", "dropoff_y", "dropoff_zone")
    return out.select("row_id", "pickup_zone", "dropoff_zone")


def dropoff_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs per zone after the duration filter (stage ``duration``) and after the zero-coordinate filter (``coords``)."""
    trips = T.filter_duration(parsed_trips(spark, data_dir).good)
    staged = trips.withColumn(
        "stages",
        F.when(
            (F.col("pickup_x") != 0) & (F.col("pickup_y") != 0) & (F.col("dropoff_x") != 0) & (F.col("dropoff_y") != 0),
            F.array(F.lit("duration"), F.lit("coords")),
        ).otherwise(F.array(F.lit("duration"))),
    )
    zoned = _zoned(staged, zone_index(spark, data_dir), "dropoff_x", "dropoff_y", "zone")
    return (
        zoned.select(F.explode("stages").alias("stage"), "zone")
        .groupBy("stage", "zone")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.clean_trips(parsed_trips(spark, data_dir).good)


def license_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips numbered 1..n within their licence, in session order."""
    return T.sessionize(cleaned_trips(spark, data_dir)).select("row_id", "license", "seq")


def _gaps(trips: DataFrame) -> DataFrame:
    return T.idle_gaps(T.sessionize(trips))


def idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive cleaned trips of a licence: drop-off zone of the first and seconds to the next pickup."""
    gaps = _gaps(cleaned_trips(spark, data_dir))
    return _zoned(gaps, zone_index(spark, data_dir), "dropoff_x", "dropoff_y", "zone").select(
        "row_id", "next_row_id", "zone", "seconds"
    )


def idle_time_by_zone(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Flagship: mean and sample deviation of positive idle gaps by zone of the last drop-off.

    Steps: parse trip rows in one scan (quarantining malformed ones) and
    write them; rank the borough map; keep trips of 0 to 3 hours with no
    zero coordinate; sessionise per licence; pair each trip with the next;
    label the positive gaps with the drop-off zone; aggregate; write.
    """
    run = out_dir or run_dir(spark, "idle_time_by_zone")
    loaded = ingest_trips_to(read_table(spark, data_dir, "trip_rows"), f"{run}/trips")
    positive = _gaps(T.clean_trips(loaded.good)).where(F.col("seconds") > 0)
    zoned = _zoned(positive, zone_index(spark, data_dir), "dropoff_x", "dropoff_y", "zone")
    result = T.idle_stats(zoned).select("zone", F.col("gaps").cast("bigint"), "mean_seconds", "stddev_seconds")
    result.write.mode("errorifexists").parquet(f"{run}/idle_time_by_zone")
    return spark.read.parquet(f"{run}/idle_time_by_zone")


def idle_gap_quantiles_by_zone(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of positive idle gaps per drop-off zone."""
    gaps = idle_gaps(spark, data_dir).where(F.col("seconds") > 0)
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return gaps.groupBy("zone").agg(F.count(F.lit(1)).alias("gaps"), q.alias("q")).select(
        "zone", "gaps", F.col("q")[0].cast("bigint").alias("p50_seconds"), F.col("q")[1].cast("bigint").alias("p90_seconds")
    )


def license_idle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per licence: cleaned trips, gaps, positive gaps, total and mean idle seconds."""
    sessions = T.sessionize(cleaned_trips(spark, data_dir))
    secs = T.trunc_div(F.col("next_pickup_ms") - F.col("dropoff_ms"), 1000)
    has_next = F.col("next_row_id").isNotNull()
    positive = has_next & (secs > 0)
    return sessions.groupBy("license").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(has_next).alias("gaps"),
        F.count_if(positive).alias("positive_gaps"),
        F.coalesce(F.sum(F.when(positive, secs)), F.lit(0)).cast("bigint").alias("idle_seconds"),
        F.avg(F.when(positive, secs)).alias("mean_idle_seconds"),
    )


def trip_zone_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where drivers reposition: positive idle gaps per licence, drop-off zone and zone of the next pickup."""
    sessions = T.sessionize(cleaned_trips(spark, data_dir), ("row_id", "pickup_ms", "pickup_x", "pickup_y"))
    seconds = T.trunc_div(F.col("next_pickup_ms") - F.col("dropoff_ms"), 1000)
    gaps = sessions.where(F.col("next_row_id").isNotNull()).withColumn("seconds", seconds).where(F.col("seconds") > 0)
    index = zone_index(spark, data_dir)
    zoned = _zoned(gaps, index, "dropoff_x", "dropoff_y", "dropoff_zone")
    zoned = _zoned(zoned, index, "next_pickup_x", "next_pickup_y", "pickup_zone")
    return zoned.groupBy("license", "dropoff_zone", "pickup_zone").agg(
        F.count(F.lit(1)).alias("gaps"), F.sum("seconds").alias("idle_seconds"))


def license_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per licence, the share of its working time with a passenger aboard, and the most trips running at once."""
    return T.utilization(cleaned_trips(spark, data_dir))


def zone_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and drop-offs of cleaned trips per zone and hour: where taxis gather or run short."""
    index = zone_index(spark, data_dir)
    return T.zone_hour_demand(cleaned_trips(spark, data_dir), index.zones, index.grid)


def zone_to_zone_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per pair of pickup zone and drop-off zone."""
    trips = cleaned_trips(spark, data_dir)
    index = zone_index(spark, data_dir)
    out = _zoned(trips, index, "pickup_x", "pickup_y", "pickup_zone")
    out = _zoned(out, index, "dropoff_x", "dropoff_y", "dropoff_zone")
    return out.groupBy("pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("trips"))


def district_dropoff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per drop-off district of the finer district map."""
    index = zone_index(spark, data_dir, DISTRICT_MAP)
    zoned = _zoned(cleaned_trips(spark, data_dir), index, "dropoff_x", "dropoff_y", "district")
    return zoned.groupBy("district").agg(F.count(F.lit(1)).alias("trips"))


def sql_trip_hours(spark: SparkSession, data_dir: str, view: str = "parsed_trips") -> DataFrame:
    """SQL over the parsed trips calling the registered ``hours`` function; trips of 0 to 3 hours."""
    T.register_hours_function(spark)
    parsed_trips(spark, data_dir).good.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT row_id, hours(pickup_ms, dropoff_ms) AS hours FROM {view} "
        "WHERE hours(pickup_ms, dropoff_ms) BETWEEN 0 AND 3"
    )


def trip_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each step: raw, parsed, duration, coords, gaps, positive_gaps."""
    rows = read_table(spark, data_dir, "trip_rows")
    parsed = load_trips(rows)
    good = parsed.good
    hours = T.trip_hours(F.col("pickup_ms"), F.col("dropoff_ms"))
    nonzero = (F.col("pickup_x") != 0) & (F.col("pickup_y") != 0) & (F.col("dropoff_x") != 0) & (F.col("dropoff_y") != 0)
    counts = good.agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count_if(hours.between(0, 3)).alias("duration"),
        F.count_if(hours.between(0, 3) & nonzero).alias("coords"),
    )
    gaps = _gaps(T.clean_trips(good)).agg(
        F.count(F.lit(1)).alias("gaps"), F.count_if(F.col("seconds") > 0).alias("positive_gaps")
    )
    raw = rows.agg(F.count(F.lit(1)).alias("raw"))
    steps = [("raw", raw), ("parsed", counts), ("duration", counts), ("coords", counts), ("gaps", gaps), ("positive_gaps", gaps)]
    frames = [
        frame.select(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"), F.col(name).cast("bigint").alias("rows"))
        for i, (name, frame) in enumerate(steps)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# DuckDB SQL stating what the zone-free trip queries return, over the table trip_rows.
_TS = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_NUM = r"^[\x00-\x20]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)[\x00-\x20]*$"


def _ms_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 0 WHEN regexp_full_match({c}, '{_TS}') "
            f"THEN epoch_ms(try_strptime({c}, '%Y-%m-%d %H:%M:%S')) END")


def _num_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN 0.0 WHEN regexp_matches({c}, '{_NUM}') "
            f"THEN TRY_CAST(regexp_extract({c}, '{_NUM}', 1) AS DOUBLE) END")


_TIME_SRC = {"pickup_ms": "pickup_datetime", "dropoff_ms": "dropoff_datetime"}
_COORD_SRC = {"pickup_x": "pickup_longitude", "pickup_y": "pickup_latitude",
              "dropoff_x": "dropoff_longitude", "dropoff_y": "dropoff_latitude"}
_VALUES_SQL = ", ".join([f"{_ms_sql(s)} AS {o}" for o, s in _TIME_SRC.items()]
                        + [f"{_num_sql(s)} AS {o}" for o, s in _COORD_SRC.items()])
_BAD_SQL = ", ".join(
    f"CASE WHEN {s} IS NOT NULL AND ({_ms_sql(s) if s in _TIME_SRC.values() else _num_sql(s)}) IS NULL THEN '{s}' END"
    for s in [*_TIME_SRC.values(), *_COORD_SRC.values()]
)
TRIP_FIELDS_SQL = f"""
SELECT row_id, hack_license AS license, {_VALUES_SQL},
       list_sort(list_filter([{_BAD_SQL}], lambda x: x IS NOT NULL)) AS bad_fields
FROM trip_rows
"""
PARSED_TRIPS_SQL = f"""
SELECT row_id, license, pickup_ms, dropoff_ms, pickup_x, pickup_y, dropoff_x, dropoff_y
FROM ({TRIP_FIELDS_SQL}) WHERE len(bad_fields) = 0
"""
TRIP_QUARANTINE_SQL = f"SELECT row_id, bad_fields FROM ({TRIP_FIELDS_SQL}) WHERE len(bad_fields) > 0"
TRIP_DURATION_HISTOGRAM_SQL = f"""
SELECT (dropoff_ms - pickup_ms) // 3600000 AS hours, count(*)::BIGINT AS trips FROM ({PARSED_TRIPS_SQL}) GROUP BY 1
"""
SQL_TRIP_HOURS_SQL = f"""
SELECT row_id, (dropoff_ms - pickup_ms) // 3600000 AS hours FROM ({PARSED_TRIPS_SQL})
WHERE (dropoff_ms - pickup_ms) // 3600000 BETWEEN 0 AND 3
"""
CLEANED_TRIPS_SQL = f"""
SELECT * FROM ({PARSED_TRIPS_SQL})
WHERE (dropoff_ms - pickup_ms) // 3600000 BETWEEN 0 AND 3
  AND pickup_x <> 0 AND pickup_y <> 0 AND dropoff_x <> 0 AND dropoff_y <> 0
"""
LICENSE_SESSIONS_SQL = f"""
SELECT row_id, license, row_number() OVER (PARTITION BY license
       ORDER BY pickup_ms, dropoff_ms, pickup_x, pickup_y, dropoff_x, dropoff_y, row_id) AS seq
FROM ({CLEANED_TRIPS_SQL})
"""
_GAPS_SQL = f"""
SELECT row_id, license, next_row_id, (next_pickup_ms - dropoff_ms) // 1000 AS seconds
FROM (SELECT *, lead(row_id) OVER w AS next_row_id, lead(pickup_ms) OVER w AS next_pickup_ms
      FROM ({CLEANED_TRIPS_SQL})
      WINDOW w AS (PARTITION BY license ORDER BY pickup_ms, dropoff_ms, pickup_x, pickup_y, dropoff_x, dropoff_y, row_id))
WHERE next_row_id IS NOT NULL
"""
LICENSE_IDLE_SUMMARY_SQL = f"""
SELECT s.license, s.trips, coalesce(g.gaps, 0)::BIGINT AS gaps, coalesce(g.positive_gaps, 0)::BIGINT AS positive_gaps,
       coalesce(g.idle_seconds, 0)::BIGINT AS idle_seconds, g.mean_idle_seconds
FROM (SELECT license, count(*)::BIGINT AS trips FROM ({CLEANED_TRIPS_SQL}) GROUP BY license) s
LEFT JOIN (SELECT license, count(*) AS gaps, count(*) FILTER (WHERE seconds > 0) AS positive_gaps,
                  sum(seconds) FILTER (WHERE seconds > 0) AS idle_seconds,
                  avg(seconds) FILTER (WHERE seconds > 0) AS mean_idle_seconds
           FROM ({_GAPS_SQL}) GROUP BY license) g
ON s.license IS NOT DISTINCT FROM g.license
"""
TRIP_CLEANING_FUNNEL_SQL = f"""
SELECT 1 AS step_no, 'raw' AS step, count(*)::BIGINT AS rows FROM trip_rows
UNION ALL SELECT 2, 'parsed', count(*)::BIGINT FROM ({PARSED_TRIPS_SQL})
UNION ALL SELECT 3, 'duration', count(*)::BIGINT FROM ({PARSED_TRIPS_SQL})
          WHERE (dropoff_ms - pickup_ms) // 3600000 BETWEEN 0 AND 3
UNION ALL SELECT 4, 'coords', count(*)::BIGINT FROM ({CLEANED_TRIPS_SQL})
UNION ALL SELECT 5, 'gaps', count(*)::BIGINT FROM ({_GAPS_SQL})
UNION ALL SELECT 6, 'positive_gaps', count(*)::BIGINT FROM ({_GAPS_SQL}) WHERE seconds > 0
"""
