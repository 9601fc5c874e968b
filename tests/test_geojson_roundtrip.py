"""GeoJSON export must parse back to the input documents (as JSON values, numbers as doubles)."""

from __future__ import annotations

import json

import pytest

from lodestar.plans import geo


def _docs(spark, data_dir, cond):
    out = {}
    for r in spark.read.parquet(f"{data_dir}/geo_features.parquet").where(cond).collect():
        try:
            out[r.feature_id] = json.loads(r.geojson)
        except ValueError:
            pass  # documents cut short are quarantined by the loader
    return out


def _norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return [_norm(x) for x in v]
    return {k: _norm(x) for k, x in v.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_features_and_geometries_round_trip(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    src = _docs(spark, data_dir, "layer != 'bundles'")
    feats = {r.feature_id: json.loads(r.geojson) for r in geo.write_features(spark, data_dir).collect()}
    geoms = {r.feature_id: json.loads(r.geojson) for r in geo.write_geometries(spark, data_dir).collect()}
    assert feats and feats.keys() == geoms.keys()
    for fid, doc in feats.items():
        want = src[fid]
        assert doc["type"] == "Feature"
        assert ("id" in doc) == ("id" in want) and doc.get("id") == want.get("id")
        assert _norm(doc["properties"]) == _norm(want["properties"])
        assert _norm(doc["geometry"]) == _norm(want["geometry"]) == _norm(geoms[fid])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_collections_round_trip(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    src = _docs(spark, data_dir, "layer = 'bundles'")
    out = {r.feature_id: json.loads(r.geojson) for r in geo.write_geometry_collections(spark, data_dir).collect()}
    for fid, doc in out.items():
        assert _norm(doc["geometries"]) == _norm(src[fid]["geometries"])
    fc = {r.collection_id: json.loads(r.geojson) for r in geo.write_feature_collections(spark, data_dir).collect()}
    feats = {r.feature_id: (r.collection_id, r.pos) for r in geo.features(spark, data_dir).good.collect()}
    for cid, doc in fc.items():
        positions = sorted(p for c, p in feats.values() if c == cid)
        assert len(doc["features"]) == len(positions)
