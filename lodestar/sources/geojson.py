"""Read GeoJSON documents held as text columns.

Documents are parsed once into a VARIANT, which keeps ids and property values
as JSON (so ``7`` and ``"7"`` stay distinct), and geometries are turned into
the ``GEOM`` struct of :mod:`lodestar.functions.geometry`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.geometry import GEOMETRY_TYPES, geom_from_variant, geom_to_geojson
from lodestar.sources.quarantine import Loaded, first_error, split_rows


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _props_as_json(v: Column) -> Column:
    props = F.try_variant_get(v, "$.properties", "map<string,variant>")
    return F.transform_values(props, lambda k, val: F.to_json(val))


def _geometry(v: Column, path: str) -> tuple:
    g = F.try_variant_get(v, path, "variant")
    gtype = F.try_variant_get(g, "$.type", "string")
    geom = geom_from_variant(gtype, F.try_variant_get(g, "$.coordinates", "variant"))
    return g, gtype, geom


def check_features(docs: DataFrame, text_col: str, keep: list) -> DataFrame:
    """The columns of :func:`parse_features` for every document, plus ``_error`` (NULL for a good one)."""
    v = F.try_parse_json(F.col(text_col))
    g, gtype, geom = _geometry(v, "$.geometry")
    props_v = F.try_variant_get(v, "$.properties", "variant")
    return docs.select(
        *keep,
        F.to_json(F.try_variant_get(v, "$.id", "variant")).alias("id_json"),
        _props_as_json(v).alias("properties"),
        gtype.alias("geom_type"),
        geom.alias("geom"),
        first_error(
            (v.isNull(), "not valid JSON"),
            (~_is_object(v), "not a JSON object"),
            (~_is_object(props_v), "properties missing or not an object"),
            (g.isNull() | F.is_variant_null(g), "geometry missing or null"),
            (~F.coalesce(gtype.isin(*GEOMETRY_TYPES), F.lit(False)), "unsupported geometry type"),
            (geom.isNull(), "malformed coordinates"),
        ).alias("_error"),
    ).withColumn("geometry", geom_to_geojson(F.col("geom")))


def parse_features(docs: DataFrame, text_col: str, keep: list, on_error: str = "quarantine", id_col: str = None) -> Loaded:
    """Parse GeoJSON Feature documents, one per row.

    A good document is a JSON object with an object ``properties`` and a
    non-null ``geometry`` of one of the six simple kinds; its ``type`` tag is
    not checked.  Output columns: ``keep``, ``id_json`` (the ``id`` as JSON
    text, NULL when absent), ``properties`` (``map<string,string>`` of JSON
    texts), ``geom_type``, ``geom`` and ``geometry`` (GeoJSON text).
    Rejected rows keep ``id_col`` (or all of ``keep``) and a reason.
    """
    good_cols = [*keep, "id_json", "properties", "geom_type", "geom", "geometry"]
    bad_cols = [id_col] if id_col else list(keep)
    return split_rows(check_features(docs, text_col, keep), "_error", good_cols, bad_cols, on_error)


def check_geometry_collections(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """``id_col``, ``_members`` and ``_error`` (NULL for a good document) of GeometryCollection documents."""
    v = F.try_parse_json(F.col(text_col))
    members = F.try_variant_get(v, "$.geometries", "array<variant>")
    return docs.select(
        id_col,
        members.alias("_members"),
        first_error(
            (v.isNull(), "not valid JSON"),
            (members.isNull(), "no geometries array"),
        ).alias("_error"),
    )


def parse_geometry_collections(docs: DataFrame, text_col: str, id_col: str, on_error: str = "quarantine") -> Loaded:
    """Explode GeometryCollection documents into one row per member geometry.

    Good rows: ``id_col``, ``pos`` (0-based position in ``geometries``),
    ``geom_type``, ``geom`` and ``geometry`` (GeoJSON text).  A document that
    is not JSON or has no ``geometries`` array is quarantined.
    """
    loaded = split_rows(check_geometry_collections(docs, text_col, id_col), "_error", [id_col, "_members"], [id_col], on_error)
    m = F.col("_m")
    gtype = F.try_variant_get(m, "$.type", "string")
    geom = geom_from_variant(gtype, F.try_variant_get(m, "$.coordinates", "variant"))
    rows = (
        loaded.good.select(id_col, F.posexplode("_members").alias("pos", "_m"))
        .select(id_col, "pos", gtype.alias("geom_type"), geom.alias("geom"))
        .withColumn("geometry", geom_to_geojson(F.col("geom")))
    )
    return Loaded(rows, loaded.quarantine)


def read_feature_collection(docs: DataFrame, text_col: str, keep: list) -> DataFrame:
    """One row per feature of FeatureCollection documents, in file order.

    Output: ``keep``, ``pos`` (0-based), ``id_json``, ``properties``
    (``map<string,variant>``), ``geom_type`` and ``geom``.  The type tags of the
    collection and its features are not checked.  A document that is not JSON
    or has no ``features`` array, or a feature lacking ``properties`` or
    ``geometry``, stops the job, as the document is unusable.
    """
    v = F.try_parse_json(F.col(text_col))
    listed = F.try_variant_get(v, "$.features", "array<variant>")
    unreadable = F.when(v.isNull(), "not valid JSON").otherwise("no features array")
    checked = F.when(listed.isNull(), F.raise_error(F.concat(F.lit("zone map: "), unreadable))).otherwise(listed)
    features = docs.select(*keep, F.posexplode(checked).alias("pos", "_f"))
    f = F.col("_f")
    g, gtype, geom = _geometry(f, "$.geometry")
    props = F.try_variant_get(f, "$.properties", "map<string,variant>")
    bad = first_error(
        (props.isNull(), "feature without properties"),
        (g.isNull() | F.is_variant_null(g) | geom.isNull(), "feature without a readable geometry"),
    )
    return features.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.to_json(F.try_variant_get(f, "$.id", "variant")).alias("id_json"),
        F.when(bad.isNotNull(), F.raise_error(F.concat(F.lit("zone map: "), bad))).otherwise(props).alias("properties"),
        gtype.alias("geom_type"),
        geom.alias("geom"),
    )
