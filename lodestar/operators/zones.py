"""Rank zone maps and label points with the first zone whose interior holds them.

A zone map is small and fixed while the points grow with the data, so the
map is turned once into a grid index that every task receives whole (after
its size is checked):

* a cell no zone edge touches lies wholly inside or outside every zone, so
  it carries its answer and a point in it needs only a hash lookup;
* a cell an edge touches carries a reference point whose zones are known and
  the few edges in the cell.  A point's zones differ from the reference
  point's exactly for the zones whose edges the segment between them crosses
  an odd number of times, and a point on an edge is not inside that zone.

The zones of the reference points come from counting, per grid row, the
zone edges a rightward ray crosses (even-odd rule, so holes and multi-part
zones work).  Everything runs as JVM expressions and joins; no Python touches
the points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.functions.geometry import geom_area, geom_bbox, geom_segments

NO_ZONE = "NA"
# Side of the grid cells of the zone index, in coordinate units.
DEFAULT_CELL = 1.0 / 512
# Largest zone index (cells plus edge entries) shipped whole to every task.
MAX_BROADCAST_CELLS = 4_000_000
# Reference points tried first in a cell an edge touches, as fractions of the cell side.  Further ones lie on an arc: a line
# meets it twice at most, so of ``2 n + 1`` points at least one is on none of the cell's ``n`` edges.
REFERENCE_OFFSETS = [(0.5, 0.5), (0.25, 0.25), (0.75, 0.25), (0.25, 0.75), (0.75, 0.75)]


def rank_zones(features: DataFrame, group: list, code: str, area: str, pos: str) -> DataFrame:
    """Add ``rank``: 1-based order by code ascending, area descending, then file position."""
    w = Window.partitionBy(*group).orderBy(F.col(code).asc(), F.col(area).desc(), F.col(pos).asc())
    return features.withColumn("rank", F.row_number().over(w).cast("int"))


def zone_rows(features: DataFrame, group: list, code_prop: str, name_prop: str) -> DataFrame:
    """Turn map features into zone rows: ``code``, ``name``, ``area`` and ``rank``.

    ``features`` comes from :func:`lodestar.sources.geojson.read_feature_collection`.
    A feature without the code or name property stops the job.
    """
    props = F.col("properties")
    code_v = F.try_element_at(props, F.lit(code_prop))
    name_v = F.try_element_at(props, F.lit(name_prop))
    code = F.try_variant_get(code_v, "$", "int")
    name = F.try_variant_get(name_v, "$", "string")
    zones = features.select(
        *group,
        "pos",
        "id_json",
        F.when(code.isNull(), F.raise_error(F.lit(f"zone map: feature without integer property {code_prop}")))
        .otherwise(code)
        .alias("code"),
        F.when(name.isNull(), F.raise_error(F.lit(f"zone map: feature without text property {name_prop}")))
        .otherwise(name)
        .alias("name"),
        geom_area(F.col("geom")).alias("area"),
        "geom",
    )
    return rank_zones(zones, group, "code", "area", "pos")


def zone_edges(zones: DataFrame) -> DataFrame:
    """Every edge of every zone ring: rank, x1, y1, x2, y2."""
    return zones.select("rank", F.explode(geom_segments(F.col("geom"))).alias("s")).select("rank", "s.*")


def _rasterize(edges: DataFrame, cell: float) -> DataFrame:
    """Each edge once per grid cell it touches (closed cells: an edge on a cell border touches both)."""
    y_lo, y_hi = F.least("y1", "y2"), F.greatest("y1", "y2")
    rows = edges.withColumn("cy", F.explode(F.sequence(F.ceil(y_lo / cell) - 1, F.floor(y_hi / cell))))
    ya = F.greatest(y_lo, F.col("cy") * cell)
    yb = F.least(y_hi, (F.col("cy") + 1) * cell)
    flat = F.col("y1") == F.col("y2")
    slope = (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    xa_raw = F.col("x1") + (ya - F.col("y1")) * slope
    xb_raw = F.col("x1") + (yb - F.col("y1")) * slope
    eps = cell * 1e-6
    xa = F.when(flat, F.least("x1", "x2")).otherwise(F.least(xa_raw, xb_raw)) - eps
    xb = F.when(flat, F.greatest("x1", "x2")).otherwise(F.greatest(xa_raw, xb_raw)) + eps
    return rows.where(ya <= yb).withColumn("cx", F.explode(F.sequence(F.ceil(xa / cell) - 1, F.floor(xb / cell))))


def _zones_at(points: DataFrame, edges: DataFrame, cell: float, keys: list) -> DataFrame:
    """Ranks of the zones holding each point (even-odd rule), for points on no edge: ``keys`` + ``inside``.

    Points carry ``px``, ``py`` and ``cy`` (their grid row); only the edges
    crossing that row's span are joined, then the crossings right of each
    point are counted per zone.
    """
    y_lo, y_hi = F.least("y1", "y2"), F.greatest("y1", "y2")
    by_row = edges.withColumn("cy", F.explode(F.sequence(F.floor(y_lo / cell), F.floor(y_hi / cell))))
    joined = points.join(by_row, "cy")
    straddle = (F.col("y1") > F.col("py")) != (F.col("y2") > F.col("py"))
    right = ((F.col("px") - F.col("x1")) * (F.col("y2") - F.col("y1"))
             - (F.col("py") - F.col("y1")) * (F.col("x2") - F.col("x1"))) * F.signum(F.col("y2") - F.col("y1")) < 0
    counts = joined.where(straddle & right).groupBy(*keys, "rank").agg(F.count(F.lit(1)).alias("n"))
    inside = counts.where(F.col("n") % 2 == 1).groupBy(*keys).agg(F.collect_list("rank").alias("inside"))
    return points.select(*keys).join(inside, keys, "left").select(
        *keys, F.coalesce("inside", F.array().cast("array<int>")).alias("inside"))


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    return ((F.least(e["x1"], e["x2"]) <= x) & (x <= F.greatest(e["x1"], e["x2"]))
            & (F.least(e["y1"], e["y2"]) <= y) & (y <= F.greatest(e["y1"], e["y2"]))
            & ((e["x2"] - e["x1"]) * (y - e["y1"]) == (e["y2"] - e["y1"]) * (x - e["x1"])))


def zone_grid(zones: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """The grid index of a zone map: ``cx``, ``cy``, ``best`` and, for cells edges touch, ``rx``, ``ry``, ``inside``, ``edges``.

    ``best`` is the answer (lowest zone rank, NULL for none) of a cell no edge
    touches.  A touched cell holds a reference point (``rx``, ``ry``) on none
    of its edges, the ranks of the zones holding it (``inside``) and its
    edges (rank, x1, y1, x2, y2).  Cells outside every zone box are absent.
    """
    edges = zone_edges(zones)
    box = geom_bbox(F.col("geom"))
    covered = zones.select(
        F.explode(F.sequence(F.floor(box["xmin"] / cell) - 1, F.floor(box["xmax"] / cell))).alias("cx"),
        box["ymin"].alias("_y0"), box["ymax"].alias("_y1"),
    ).select("cx", F.explode(F.sequence(F.floor(F.col("_y0") / cell) - 1, F.floor(F.col("_y1") / cell))).alias("cy"))
    covered = covered.distinct()
    touched = _rasterize(edges, cell).groupBy("cx", "cy").agg(
        F.collect_list(F.struct("rank", "x1", "y1", "x2", "y2")).alias("edges"))
    cells = covered.join(touched, ["cx", "cy"], "left")

    fixed = [F.struct(F.lit(i).alias("k"), F.lit(ox).alias("ox"), F.lit(oy).alias("oy")) for i, (ox, oy) in enumerate(REFERENCE_OFFSETS)]
    on_arc = 2 * F.size("edges") + 1
    arc = F.transform(F.sequence(F.lit(1), on_arc), lambda i: F.struct(
        (i + len(REFERENCE_OFFSETS)).alias("k"), (0.2 + 0.6 * F.cos(1.5 * i / on_arc)).alias("ox"),
        (0.2 + 0.6 * F.sin(1.5 * i / on_arc)).alias("oy")))
    offsets = F.when(F.col("edges").isNull(), F.array(fixed[0])).otherwise(F.concat(F.array(*fixed), arc))
    tries = cells.select("cx", "cy", "edges", F.explode(offsets).alias("o"))
    px = (F.col("cx") + F.col("o.ox")) * cell
    py = (F.col("cy") + F.col("o.oy")) * cell
    tries = tries.select("cx", "cy", F.col("o.k").alias("k"), px.alias("px"), py.alias("py"),
                         F.coalesce(F.exists("edges", lambda e: _on_edge(e, px, py)), F.lit(False)).alias("on"))
    pick = tries.where(~F.col("on")).groupBy("cx", "cy").agg(F.min("k").alias("k"))
    refs = tries.join(pick, ["cx", "cy", "k"])
    held = _zones_at(refs, edges, cell, ["cx", "cy"])
    refs = refs.join(held, ["cx", "cy"])
    out = cells.join(refs.select("cx", "cy", F.col("px").alias("rx"), F.col("py").alias("ry"), "inside"),
                     ["cx", "cy"], "left")
    return out.select(
        "cx", "cy",
        F.when(F.col("edges").isNull(), F.array_min("inside")).alias("best"),
        F.when(F.col("edges").isNotNull(), F.coalesce("rx", F.raise_error(F.lit("zone grid: no free reference point")).cast("double")))
        .alias("rx"),
        F.when(F.col("edges").isNotNull(), F.col("ry")).alias("ry"),
        F.when(F.col("edges").isNotNull(), F.col("inside")).alias("inside"),
        "edges",
    )


def _best_near_reference(x: Column, y: Column, rx: Column, ry: Column, inside: Column, edges: Column) -> Column:
    """Lowest rank of the zones holding (x, y), from a reference point's zones and the edges between them."""
    def orient(ax, ay, bx, by, cx_, cy_):
        return (bx - ax) * (cy_ - ay) - (by - ay) * (cx_ - ax)

    on = F.transform(F.filter(edges, lambda e: _on_edge(e, x, y)), lambda e: e["rank"])
    crossed = F.transform(
        F.filter(
            edges,
            lambda e: ((orient(rx, ry, x, y, e["x1"], e["y1"]) >= 0) != (orient(rx, ry, x, y, e["x2"], e["y2"]) >= 0))
            & (orient(e["x1"], e["y1"], e["x2"], e["y2"], rx, ry) * orient(e["x1"], e["y1"], e["x2"], e["y2"], x, y) < 0),
        ),
        lambda e: e["rank"],
    )
    candidates = F.array_distinct(F.concat(inside, crossed))
    held = F.filter(
        candidates,
        lambda z: ((F.when(F.array_contains(inside, z), 1).otherwise(0) + F.size(F.filter(crossed, lambda c: c == z))) % 2
                   == 1) & ~F.array_contains(on, z),
    )
    return F.array_min(held)


def assign_zone(
    points: DataFrame,
    x: str,
    y: str,
    zones: DataFrame,
    out: str,
    grid: DataFrame = None,
    cell: float = DEFAULT_CELL,
    broadcast_limit: int = MAX_BROADCAST_CELLS,
) -> DataFrame:
    """Add ``out``: the name of the first zone (lowest ``rank``) whose interior holds (x, y).

    Points on a zone edge, in a hole, outside every zone, at NaN or at zero
    coordinates outside the map get ``"NA"``.  Exactly one row comes out per
    input row.  ``zones`` needs ``rank``, ``name`` and ``geom``; pass ``grid``
    (from :func:`zone_grid` with the same ``cell``) to reuse the index.
    """
    if grid is None:
        grid = zone_grid(zones, cell)
    p = f"_z_{out}_"
    idx = grid.select(*[F.col(c).alias(p + c) for c in ("cx", "cy", "best", "rx", "ry", "inside", "edges")])
    if broadcast_limit:
        size = idx.select(F.count(F.lit(1)) + F.coalesce(F.sum(F.size(p + "edges")), F.lit(0))).first()[0]
        if size <= broadcast_limit:
            idx = F.broadcast(idx)
    finite = ~F.isnan(F.col(x)) & ~F.isnan(F.col(y))
    keyed = points.withColumn(p + "cx", F.when(finite, F.floor(F.col(x) / cell))).withColumn(
        p + "cy", F.when(finite, F.floor(F.col(y) / cell)))
    joined = keyed.join(idx, [p + "cx", p + "cy"], "left")
    near = _best_near_reference(F.col(x), F.col(y), F.col(p + "rx"), F.col(p + "ry"), F.col(p + "inside"),
                                F.col(p + "edges"))
    rank = F.when(F.col(p + "edges").isNull(), F.col(p + "best")).otherwise(near)
    ranked = joined.withColumn(p + "rank", rank).drop(*[p + c for c in ("cx", "cy", "best", "rx", "ry", "inside", "edges")])
    names = F.broadcast(zones.select(F.col("rank").alias(p + "rank"), F.col("name").alias(p + "name")))
    return ranked.join(names, p + "rank", "left").withColumn(out, F.coalesce(F.col(p + "name"), F.lit(NO_ZONE))).drop(
        p + "rank", p + "name")
