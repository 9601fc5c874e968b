"""Export features and geometries as GeoJSON text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.geometry import geom_to_geojson


def _properties_json(props: Column) -> Column:
    """The properties map (values held as JSON text) as one JSON object."""
    return F.to_json(F.transform_values(props, lambda k, v: F.parse_json(v)))


def feature_json(id_json: Column, props: Column, geom: Column) -> Column:
    """A GeoJSON Feature; ``id`` appears only when ``id_json`` is not NULL."""
    id_member = F.when(id_json.isNotNull(), F.concat(F.lit('"id":'), id_json, F.lit(","))).otherwise(F.lit(""))
    return F.concat(
        F.lit('{"type":"Feature",'),
        id_member,
        F.lit('"properties":'),
        _properties_json(props),
        F.lit(',"geometry":'),
        geom_to_geojson(geom),
        F.lit("}"),
    )


def feature_documents(features: DataFrame) -> DataFrame:
    """Add ``geojson``: each parsed feature as a Feature document."""
    return features.withColumn("geojson", feature_json(F.col("id_json"), F.col("properties"), F.col("geom")))


def _ordered_join(group: str, order: str, text: str, head: str, tail: str, df: DataFrame) -> DataFrame:
    parts = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(text).alias("t"))))
    return df.groupBy(group).agg(parts.alias("_parts")).select(
        group,
        F.concat(F.lit(head), F.array_join(F.transform("_parts", lambda p: p["t"]), ","), F.lit(tail)).alias("geojson"),
    )


def feature_collections(docs: DataFrame, group: str, order: str) -> DataFrame:
    """One FeatureCollection per ``group``, its Feature documents ordered by ``order``."""
    return _ordered_join(group, order, "geojson", '{"type":"FeatureCollection","features":[', "]}", docs)


def geometry_collections(members: DataFrame, group: str, order: str) -> DataFrame:
    """One GeometryCollection per ``group``, member geometries ordered by ``order``."""
    texts = members.withColumn("_g", geom_to_geojson(F.col("geom")))
    return _ordered_join(group, order, "_g", '{"type":"GeometryCollection","geometries":[', "]}", texts)
