"""Load raw taxi trip rows (all text columns, read by header name) into typed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.parse import epoch_millis_utc, padded_decimal
from lodestar.sources.quarantine import Loaded, split_rows, write_split

TIME_FIELDS = {"pickup_ms": "pickup_datetime", "dropoff_ms": "dropoff_datetime"}
COORD_FIELDS = {
    "pickup_x": "pickup_longitude",
    "pickup_y": "pickup_latitude",
    "dropoff_x": "dropoff_longitude",
    "dropoff_y": "dropoff_latitude",
}
LICENSE_FIELD = "hack_license"
TRIP_COLUMNS = ["row_id", "license", "pickup_ms", "dropoff_ms", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y"]
SOURCE_COLUMNS = [LICENSE_FIELD, *TIME_FIELDS.values(), *COORD_FIELDS.values()]
# ``raw`` holds the source columns of a malformed row as text; good rows have none.
QUARANTINE_COLUMNS = ["row_id", "bad_fields", "raw"]


def parse_trip_rows(rows: DataFrame, id_col: str = "row_id", keep: tuple = ()) -> DataFrame:
    """Typed trip columns plus ``bad_fields``, the sorted names of malformed source columns, and their ``raw`` row.

    A NULL time becomes 0 and a NULL coordinate 0.0.  A time must be exactly
    ``yyyy-MM-dd HH:mm:ss`` on a real calendar date, read as UTC; a
    coordinate must be a decimal number (sign and exponent allowed, white
    space around it ignored) or ``NaN``.  Only the seven source columns,
    ``id_col`` and the columns to ``keep`` as they are get read.
    """
    # Parse every field once in its own projection, then derive values and faults from it.
    sources = [*TIME_FIELDS.values(), *COORD_FIELDS.values()]
    parsed = rows.select(
        F.col(id_col).alias("row_id"),
        *keep,
        F.col(LICENSE_FIELD).alias("license"),
        *[F.col(src) for src in sources],
        F.struct(*SOURCE_COLUMNS).alias("_raw"),
        *[epoch_millis_utc(F.col(src)).alias(f"_v_{out}") for out, src in TIME_FIELDS.items()],
        *[padded_decimal(F.col(src)).alias(f"_v_{out}") for out, src in COORD_FIELDS.items()],
    )
    cols = [F.col("row_id"), *[F.col(c) for c in keep], F.col("license")]
    bad = []
    for out, src in {**TIME_FIELDS, **COORD_FIELDS}.items():
        raw, val = F.col(src), F.col(f"_v_{out}")
        zero = F.lit(0).cast("bigint") if out in TIME_FIELDS else F.lit(0.0)
        cols.append(F.when(raw.isNull(), zero).otherwise(val).alias(out))
        bad.append(F.when(raw.isNotNull() & val.isNull(), F.lit(src)))
    bad_fields = F.array_sort(F.filter(F.array(*bad), lambda c: c.isNotNull()))
    texts = F.create_map(*[x for c in SOURCE_COLUMNS for x in (F.lit(c), F.col(f"_raw.{c}"))])
    typed = parsed.select(*cols, bad_fields.alias("bad_fields"), "_raw").withColumn(
        "raw", F.when(F.size("bad_fields") > 0, texts)).drop("_raw")
    return typed.withColumn(
        "_error",
        F.when(F.size("bad_fields") > 0, F.concat(F.lit("malformed: "), F.array_join("bad_fields", ", "))),
    )


def load_trips(rows: DataFrame, id_col: str = "row_id", on_error: str = "quarantine") -> Loaded:
    """Good trips (``TRIP_COLUMNS``) and quarantined rows (``row_id``, ``bad_fields``, ``raw``, reason)."""
    return split_rows(parse_trip_rows(rows, id_col), "_error", TRIP_COLUMNS, QUARANTINE_COLUMNS, on_error)


def ingest_trips_to(rows: DataFrame, path: str, id_col: str = "row_id", keep: tuple = ()) -> Loaded:
    """Parse trip rows in one scan and write the trips and the quarantine under ``path``, both with the columns to ``keep``."""
    parsed = parse_trip_rows(rows, id_col, keep)
    return write_split(parsed, "_error", [*keep, *TRIP_COLUMNS], [*keep, *QUARANTINE_COLUMNS], path)
