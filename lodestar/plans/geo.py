"""GeoJSON jobs over the map-layer feature documents: import, typed
properties, areas and export back to GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.geometry import geom_area, geom_to_geojson
from lodestar.sources.geojson import parse_features, parse_geometry_collections
from lodestar.sources.geojson_write import feature_collections, feature_documents, geometry_collections
from lodestar.sources.quarantine import Loaded, write_rejected
from lodestar.workspace import read_table, run_dir

COLLECTION_LAYER = "bundles"
FEATURE_KEEP = ["feature_id", "collection_id", "pos"]


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_features")


def features(spark: SparkSession, data_dir: str) -> Loaded:
    """Parsed Feature documents (every layer except geometry-collection bundles)."""
    docs = _docs(spark, data_dir).where(F.col("layer") != COLLECTION_LAYER)
    return parse_features(docs, "geojson", FEATURE_KEEP + ["layer"], id_col="feature_id")


def collections(spark: SparkSession, data_dir: str) -> Loaded:
    docs = _docs(spark, data_dir).where(F.col("layer") == COLLECTION_LAYER)
    return parse_geometry_collections(docs, "geojson", "feature_id")


def ingest_geo_features(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Feature rows with id, JSON-text properties, geometry type and GeoJSON geometry; invalid documents quarantined."""
    run = out_dir or run_dir(spark, "ingest_geo_features")
    loaded = features(spark, data_dir)
    loaded.quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    loaded.good.write.mode("errorifexists").parquet(f"{run}/features")
    return spark.read.parquet(f"{run}/features").select(
        "feature_id", "collection_id", "pos", "id_json", "properties", "geom_type", "geometry"
    )


def read_geometry_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member geometry of every GeometryCollection document, in order; invalid documents are written aside."""
    loaded = collections(spark, data_dir)
    write_rejected(loaded, f"{run_dir(spark, 'read_geometry_collections')}/quarantine")
    return loaded.good.select("feature_id", F.col("pos").cast("int"), "geom_type", "geometry")


def feature_property_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed property columns: required text ``name``, optional integer ``capacity``, optional text array ``tags``.

    Rows lacking a text ``name`` are written aside with the reason.
    """
    props = F.col("properties")

    def prop(key: str):
        return F.try_parse_json(F.try_element_at(props, F.lit(key)))

    name_v = prop("name")
    name_ok = F.coalesce(F.schema_of_variant(name_v) == "STRING", F.lit(False))
    rows = features(spark, data_dir).good.select(
        "feature_id",
        F.when(name_ok, F.try_variant_get(name_v, "$", "string")).alias("name"),
        F.try_variant_get(prop("capacity"), "$", "bigint").alias("capacity"),
        F.try_variant_get(prop("tags"), "$", "array<string>").alias("tags"),
        name_ok.alias("_ok"),
    )
    rows.where("not _ok").select("feature_id", F.lit("no text property name").alias("reason")).write.parquet(
        f"{run_dir(spark, 'feature_property_table')}/quarantine")
    return rows.where("_ok").drop("_ok")


def geometry_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area of every parsed feature geometry (square coordinate units)."""
    return features(spark, data_dir).good.select("feature_id", "geom_type", geom_area(F.col("geom")).alias("area"))


def _write_text(df: DataFrame, path: str) -> None:
    df.select("geojson").write.mode("errorifexists").text(path)


def write_geometries(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Export every parsed geometry as GeoJSON text, one per line, to a folder."""
    out = features(spark, data_dir).good.select("feature_id", geom_to_geojson(F.col("geom")).alias("geojson"))
    _write_text(out, f"{out_dir or run_dir(spark, 'write_geometries')}/geometries")
    return out


def write_features(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Export every parsed feature as a GeoJSON Feature, one per line, to a folder."""
    out = feature_documents(features(spark, data_dir).good).select("feature_id", "geojson")
    _write_text(out, f"{out_dir or run_dir(spark, 'write_features')}/features")
    return out


def write_feature_collections(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Export one FeatureCollection per collection, features ordered by position."""
    docs = feature_documents(features(spark, data_dir).good)
    out = feature_collections(docs, "collection_id", "pos")
    _write_text(out, f"{out_dir or run_dir(spark, 'write_feature_collections')}/collections")
    return out


def write_geometry_collections(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Export the member geometries back as one GeometryCollection per document."""
    out = geometry_collections(collections(spark, data_dir).good, "feature_id", "pos")
    _write_text(out, f"{out_dir or run_dir(spark, 'write_geometry_collections')}/collections")
    return out
