"""Planar geometry as plain Spark columns.

A geometry is the struct ``GEOM = STRUCT<type STRING, parts
ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>>``: ``parts`` nests part, ring or path,
position and ``[x, y]``.  Every GeoJSON kind is padded to MultiPolygon depth
when read and unpadded by ``type`` when written:

==================  ===========================
type                coordinates are
==================  ===========================
Point               ``parts[0][0][0]``
MultiPoint          ``parts[0][0]``
LineString          ``parts[0][0]``
MultiLineString     ``parts[0]``
Polygon             ``parts[0]``
MultiPolygon        ``parts``
==================  ===========================

X is longitude and Y latitude; areas and distances are planar, in coordinate
units, and nothing is ever reprojected.  All functions build Spark SQL
expressions (higher-order functions over the arrays), so they run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The GeoJSON geometry kinds that are read and written.
GEOMETRY_TYPES = ("Point", "MultiPoint", "LineString", "MultiLineString", "Polygon", "MultiPolygon")
AREAL_TYPES = ("Polygon", "MultiPolygon")
LINEAR_TYPES = ("LineString", "MultiLineString")
PUNTAL_TYPES = ("Point", "MultiPoint")

POSITION = "array<double>"
PARTS_TYPE = "array<array<array<array<double>>>>"
GEOM_TYPE = f"struct<type:string,parts:{PARTS_TYPE}>"


def _parts_from_variant(gtype: Column, coords: Column) -> Column:
    def read(depth: int) -> Column:
        return F.try_variant_get(coords, "$", "array<" * depth + "double" + ">" * depth)

    return (
        F.when(gtype == "Point", F.array(F.array(F.array(read(1)))))
        .when(gtype.isin("MultiPoint", "LineString"), F.array(F.array(read(2))))
        .when(gtype.isin("MultiLineString", "Polygon"), F.array(read(3)))
        .when(gtype == "MultiPolygon", read(4))
    )


def positions(geom: Column) -> Column:
    """All positions of a geometry, flattened into one array of ``[x, y]``."""
    return F.flatten(F.flatten(geom["parts"]))


def geom_from_variant(gtype: Column, coords: Column) -> Column:
    """GEOM from a GeoJSON ``type`` and a VARIANT ``coordinates``; NULL if malformed.

    Malformed means an unknown type, coordinates at the wrong depth, or a
    position that is not at least two numbers.
    """
    parts = _parts_from_variant(gtype, coords)
    pos = F.flatten(F.flatten(parts))
    bad_position = F.exists(pos, lambda p: p.isNull() | (F.size(p) < 2) | F.exists(p, lambda v: v.isNull()))
    ok = F.coalesce(~bad_position, F.lit(False))
    return F.when(ok, F.struct(gtype.alias("type"), parts.alias("parts")))


def geom_from_json_text(text: Column) -> Column:
    """GEOM from the text of a GeoJSON geometry object; NULL if it is not one."""
    v = F.try_parse_json(text)
    return geom_from_variant(F.try_variant_get(v, "$.type", "string"), F.try_variant_get(v, "$.coordinates", "variant"))


def coordinates_json(geom: Column) -> Column:
    """The GeoJSON ``coordinates`` member of a geometry, as JSON text."""
    parts, t = geom["parts"], geom["type"]
    first = F.get(parts, 0)
    return (
        F.when(t == "Point", F.to_json(F.get(F.get(first, 0), 0)))
        .when(t.isin("MultiPoint", "LineString"), F.to_json(F.get(first, 0)))
        .when(t.isin("MultiLineString", "Polygon"), F.to_json(first))
        .when(t == "MultiPolygon", F.to_json(parts))
    )


def geom_to_geojson(geom: Column) -> Column:
    """A GeoJSON geometry object (``type`` and ``coordinates``) as text."""
    return F.when(
        geom.isNotNull(),
        F.concat(F.lit('{"type":"'), geom["type"], F.lit('","coordinates":'), coordinates_json(geom), F.lit("}")),
    )


def _closed(ring: Column) -> Column:
    n = F.size(ring)
    return F.when((n > 0) & (F.get(ring, 0) != F.get(ring, n - 1)), F.concat(ring, F.array(F.get(ring, 0)))).otherwise(ring)


def _ring_area(ring: Column) -> Column:
    """Unsigned area of one ring by the shoelace formula, relative to its first vertex."""
    n = F.size(ring)
    x0 = F.get(F.get(ring, 0), 0)
    y0 = F.get(F.get(ring, 0), 1)

    def term(acc: Column, i: Column) -> Column:
        a = F.get(ring, i)
        b = F.get(ring, (i + 1) % n)
        return acc + (F.get(a, 0) - x0) * (F.get(b, 1) - y0) - (F.get(b, 0) - x0) * (F.get(a, 1) - y0)

    twice = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), term)
    return F.when(n >= 3, F.abs(twice) / 2.0).otherwise(F.lit(0.0))


def geom_area(geom: Column) -> Column:
    """Planar area: each polygon's outer ring minus its holes, polygons adding.

    Ring orientation does not matter.  Points and lines have area 0.
    """
    def polygon_area(acc: Column, poly: Column) -> Column:
        signed = F.transform(poly, lambda ring, k: F.when(k == 0, _ring_area(ring)).otherwise(-_ring_area(ring)))
        return acc + F.aggregate(signed, F.lit(0.0), lambda a, v: a + v)

    total = F.aggregate(geom["parts"], F.lit(0.0), polygon_area)
    return F.when(geom.isNull(), F.lit(None).cast("double")).when(
        geom["type"].isin(*AREAL_TYPES), total
    ).otherwise(F.lit(0.0))


def geom_bbox(geom: Column) -> Column:
    """Bounding box ``struct<xmin, ymin, xmax, ymax>`` of a geometry."""
    pos = positions(geom)
    xs = F.transform(pos, lambda p: F.get(p, 0))
    ys = F.transform(pos, lambda p: F.get(p, 1))
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def geom_segments(geom: Column) -> Column:
    """Every segment of a geometry as ``struct<x1, y1, x2, y2>``.

    Polygon rings are closed first.  Points give no segment.
    """
    areal = geom["type"].isin(*AREAL_TYPES)

    def path_segments(path: Column) -> Column:
        p = F.when(areal, _closed(path)).otherwise(path)
        n = F.size(p)
        return F.when(
            n >= 2,
            F.zip_with(
                F.slice(p, 1, n - 1),
                F.slice(p, 2, n - 1),
                lambda a, b: F.struct(
                    F.get(a, 0).alias("x1"), F.get(a, 1).alias("y1"), F.get(b, 0).alias("x2"), F.get(b, 1).alias("y2")
                ),
            ),
        ).otherwise(F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>"))

    segs = F.flatten(F.flatten(F.transform(geom["parts"], lambda part: F.transform(part, path_segments))))
    return F.when(geom["type"].isin(*PUNTAL_TYPES), F.array().cast(
        "array<struct<x1:double,y1:double,x2:double,y2:double>>")).otherwise(segs)
