"""Zone ranking, zone lookup and the idle-time jobs against a plain NumPy/pandas version."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lodestar.plans import trips
from tests.brute_geo import assign, ranked_zones
from tests.compare import assert_same_rows, duck_rows, spark_rows

FOLDERS = ["sf0.001", "odd"]


def _zones(data_dir: str, map_id: int):
    _, rows = duck_rows(data_dir, f"SELECT geojson FROM zone_maps WHERE map_id = {map_id}")
    code, name = trips.MAP_PROPERTIES[map_id]
    return ranked_zones(rows[0][0], code, name)


def _trips(data_dir: str) -> pd.DataFrame:
    cols, rows = duck_rows(data_dir, trips.PARSED_TRIPS_SQL)
    return pd.DataFrame(rows, columns=cols)


def _cleaned(t: pd.DataFrame) -> pd.DataFrame:
    hours = np.trunc((t.dropoff_ms - t.pickup_ms) / 3_600_000)
    keep = hours.between(0, 3) & (t.pickup_x != 0) & (t.pickup_y != 0) & (t.dropoff_x != 0) & (t.dropoff_y != 0)
    return t[keep].copy()


def _gaps(c: pd.DataFrame) -> pd.DataFrame:
    c = c.assign(lic=c.license.fillna("\0null")).sort_values(
        ["lic", "pickup_ms", "dropoff_ms", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y", "row_id"])
    nxt = c.groupby("lic", sort=False).shift(-1)
    g = c.assign(next_row_id=nxt.row_id, next_pickup_ms=nxt.pickup_ms).dropna(subset=["next_row_id"])
    secs = g.next_pickup_ms - g.dropoff_ms
    g = g.assign(seconds=(np.sign(secs) * (np.abs(secs) // 1000)).astype("int64"),
                 next_row_id=g.next_row_id.astype("int64"))
    return g


@pytest.mark.parametrize("folder", FOLDERS)
def test_zone_map_ranking(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = [(rank + 1, name) for rank, (name, _) in enumerate(_zones(data_dir, 1))]
    actual = spark_rows(trips.zone_map(spark, data_dir, 1), ["rank", "name"])
    assert sorted(actual) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_trip_zone_assignment(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    t = _trips(data_dir)
    zones = _zones(data_dir, 1)
    pu = assign(zones, t.pickup_x.to_numpy(float), t.pickup_y.to_numpy(float))
    do = assign(zones, t.dropoff_x.to_numpy(float), t.dropoff_y.to_numpy(float))
    expected = list(zip(t.row_id, pu, do))
    assert_same_rows(spark_rows(trips.trip_zone_assignment(spark, data_dir)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_idle_time_by_zone(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    g = _gaps(_cleaned(_trips(data_dir)))
    g = g.assign(zone=assign(_zones(data_dir, 1), g.dropoff_x.to_numpy(float), g.dropoff_y.to_numpy(float)))
    pos = g[g.seconds > 0]
    agg = pos.groupby("zone").seconds.agg(["count", "mean", "std"]).reset_index()
    expected = [(z, int(n), m, None if pd.isna(s) else s) for z, n, m, s in agg.itertuples(index=False)]
    actual = spark_rows(trips.idle_time_by_zone(spark, data_dir), ["zone", "gaps", "mean_seconds", "stddev_seconds"])
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_idle_gaps(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    g = _gaps(_cleaned(_trips(data_dir)))
    zone = assign(_zones(data_dir, 1), g.dropoff_x.to_numpy(float), g.dropoff_y.to_numpy(float))
    expected = list(zip(g.row_id, g.next_row_id, zone, g.seconds))
    assert_same_rows(spark_rows(trips.idle_gaps(spark, data_dir)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dropoff_and_district_counts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    t = _trips(data_dir)
    hours = np.trunc((t.dropoff_ms - t.pickup_ms) / 3_600_000)
    d = t[hours.between(0, 3)]
    zone = assign(_zones(data_dir, 1), d.dropoff_x.to_numpy(float), d.dropoff_y.to_numpy(float))
    nz = ((d.pickup_x != 0) & (d.pickup_y != 0) & (d.dropoff_x != 0) & (d.dropoff_y != 0)).to_numpy()
    expected = [("duration", z, int(n)) for z, n in pd.Series(zone).value_counts().items()]
    expected += [("coords", z, int(n)) for z, n in pd.Series(zone[nz]).value_counts().items()]
    assert_same_rows(spark_rows(trips.dropoff_zone_counts(spark, data_dir)), expected)

    c = _cleaned(t)
    dist = assign(_zones(data_dir, 2), c.dropoff_x.to_numpy(float), c.dropoff_y.to_numpy(float))
    expected = [(z, int(n)) for z, n in pd.Series(dist).value_counts().items()]
    assert_same_rows(spark_rows(trips.district_dropoff_counts(spark, data_dir)), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_idle_gap_quantiles_within_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    g = _gaps(_cleaned(_trips(data_dir)))
    g = g.assign(zone=assign(_zones(data_dir, 1), g.dropoff_x.to_numpy(float), g.dropoff_y.to_numpy(float)))
    pos = g[g.seconds > 0]
    got = {r.zone: r for r in trips.idle_gap_quantiles_by_zone(spark, data_dir).collect()}
    assert set(got) == set(pos.zone)
    for zone, grp in pos.groupby("zone"):
        vals = np.sort(grp.seconds.to_numpy())
        n = len(vals)
        assert got[zone].gaps == n
        slack = max(1, int(np.ceil(0.01 * n)))
        for q, v in ((0.5, got[zone].p50_seconds), (0.9, got[zone].p90_seconds)):
            target = int(np.ceil(q * n))
            positions = np.nonzero(vals == v)[0] + 1
            assert any(abs(p - target) <= slack for p in positions), (zone, q, v)
