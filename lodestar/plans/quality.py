"""Data quality across every loader: how many rows were read and rejected, and the rejected rows themselves."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans import geo
from lodestar.sources.geojson import check_features, check_geometry_collections, parse_features, parse_geometry_collections
from lodestar.sources.linkage import drop_header_lines, load_pairs, parse_pair_lines
from lodestar.sources.plays import (
    load_aliases,
    load_item_names,
    load_plays,
    parse_alias_lines,
    parse_item_name_lines,
    parse_play_lines,
)
from lodestar.sources.trips import load_trips, parse_trip_rows
from lodestar.workspace import read_table


def _counted(source: str, parsed: DataFrame, rejected: Column) -> DataFrame:
    return parsed.agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("rows"), F.count_if(rejected).alias("rejected"))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loader: rows it read and rows it rejected as malformed, counted in one scan of its table.

    Header lines of the pair files count as neither; skipped and overridden
    alias lines are not rejections; collection documents are counted whole.
    """
    table = partial(read_table, spark, data_dir)
    docs = table("geo_features")
    features = check_features(docs.where(F.col("layer") != geo.COLLECTION_LAYER), "geojson", ["feature_id"])
    bundles = check_geometry_collections(docs.where(F.col("layer") == geo.COLLECTION_LAYER), "geojson", "feature_id")
    malformed = F.col("_error").isNotNull()
    return reduce(DataFrame.unionByName, [
        _counted("ingest_linkage_pairs", parse_pair_lines(drop_header_lines(table("linkage_lines"))), ~F.col("_ok")),
        _counted("ingest_plays", parse_play_lines(table("play_lines")), ~F.col("_ok")),
        _counted("ingest_item_names", parse_item_name_lines(table("item_name_lines")), malformed),
        _counted("ingest_aliases", parse_alias_lines(table("alias_lines")), ~F.col("_skip") & malformed),
        _counted("ingest_trips", parse_trip_rows(table("trip_rows")), malformed),
        _counted("ingest_geo_features", features, malformed),
        _counted("read_geometry_collections", bundles, malformed),
    ])


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that a loader rejects: ``source``, ``row_id``, ``raw`` (its unparsed columns by name) and ``reason``."""
    docs = read_table(spark, data_dir, "geo_features")
    features = docs.where(F.col("layer") != geo.COLLECTION_LAYER)
    bundles = docs.where(F.col("layer") == geo.COLLECTION_LAYER)

    def with_raw(rows: DataFrame, id_col: str, text: str) -> DataFrame:
        # Loaders carry the id column along untouched, so the text travels inside it.
        return rows.withColumn(id_col, F.struct(F.col(id_col).alias("id"), F.col(text).alias("text")))

    def rejected(source: str, bad: DataFrame, id_col: str, text: str) -> DataFrame:
        return bad.select(F.lit(source).alias("source"), F.col(f"{id_col}.id").cast("bigint").alias("row_id"),
                          F.create_map(F.lit(text), F.col(f"{id_col}.text")).alias("raw"), "reason")

    loaders = [("ingest_linkage_pairs", "linkage_lines", load_pairs), ("ingest_plays", "play_lines", load_plays),
               ("ingest_item_names", "item_name_lines", load_item_names), ("ingest_aliases", "alias_lines", load_aliases)]
    parts = [rejected(source, load(with_raw(read_table(spark, data_dir, table), "line_id", "line")).quarantine, "line_id", "line")
             for source, table, load in loaders]
    bad_features = parse_features(with_raw(features, "feature_id", "geojson"), "geojson", ["feature_id"]).quarantine
    bad_bundles = parse_geometry_collections(with_raw(bundles, "feature_id", "geojson"), "geojson", "feature_id").quarantine
    parts += [
        load_trips(read_table(spark, data_dir, "trip_rows")).quarantine.select(
            F.lit("ingest_trips").alias("source"), "row_id", "raw", "reason"),
        rejected("ingest_geo_features", bad_features, "feature_id", "geojson"),
        rejected("read_geometry_collections", bad_bundles, "feature_id", "geojson"),
    ]
    return reduce(DataFrame.unionByName, parts)
