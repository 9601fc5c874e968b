"""Loader and operator edge cases on small rows built here (all made up for the tests)."""

from __future__ import annotations

import math

from lodestar.operators import linkage as L
from lodestar.operators import trips as T
from lodestar.operators.profile import column_stats, profile
from lodestar.sources.geojson import parse_features
from lodestar.sources.linkage import load_pairs
from lodestar.sources.plays import load_aliases, load_item_names, load_plays
from lodestar.sources.trips import load_trips


def _lines(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_id long, line string")


def test_pair_lines(spark):
    good = "1,2,1,?,0.5,?,1,1,1,?,1,TRUE"
    lines = ['"id_1","id_2","cmp_fname_c1"', good, good + ",extra", "1,2,1,,0.5,?,1,1,1,?,1,TRUE",
             "1,2,1,?,0.5,?,1,1,1,?,1,yes", "1,2,1,?,0.5,?,1,1,1,?,1", "1,2,1,?,0.5,?,1,1,1,?,1,TRUE\r",
             "x,2,1,?,0.5,?,1,1,1,?,1,false", "3,4,0,0,0,0,0,1,1,1,1,false", '"id_1","id_2"']
    loaded = load_pairs(_lines(spark, lines))
    good_rows = loaded.good.orderBy("line_id").collect()
    assert [r.line_id for r in good_rows] == [1, 2, 8]
    r = good_rows[0]
    assert (r.s1, r.s3, r.s7) == (None, None, None) and r.is_match is True
    assert sorted(x.line_id for x in loaded.quarantine.collect()) == [3, 4, 5, 6, 7]
    scored = {x.line_id: x.score for x in L.score_pairs(loaded.good).collect()}
    assert scored[1] == 3.5 and scored[2] == 3.5 and scored[8] == 4.0


def test_thresholds_inclusive(spark):
    lines = ["3,4,0,0,0,0,0,1,1,1,1,false", "5,6,0,0,2,0,0,0,0,0,0,true", "7,8,0,0,0,0,0,0,0,0,0,true"]
    got = sorted(tuple(r) for r in L.threshold_counts(load_pairs(_lines(spark, lines)).good).collect())
    assert got == [(2.0, False, 1), (2.0, True, 1), (4.0, False, 1)]


def test_stats_leave_out_missing(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (None,)], "v double")
    r = column_stats(df, ["v"]).collect()[0]
    assert (r.n, r.mean, r.stdev, r.min, r.max) == (2, 2.0, 1.0, 1.0, 3.0)
    p = profile(df, ["v"]).collect()[0]
    assert (p.n, p.missing, p.m2) == (2, 2, 2.0)


def test_contrast_with_empty_class(spark):
    schema = "is_match boolean, " + ", ".join(f"s{k} double" for k in range(9))
    rows = [(True, *([None] * 9)), (False, *([0.5] * 9)), (False, *([1.5] * 9))]
    df = spark.createDataFrame(rows, schema)
    r = [x for x in L.class_contrast(df).collect() if x.feature == "cmp_fname_c1"][0]
    assert r.missing == 1 and r.match_mean is None and r.mean_diff is None and r.nonmatch_mean == 1.0
    r0 = [x for x in L.class_contrast(df, empty_mean=0.0).collect() if x.feature == "cmp_fname_c1"][0]
    assert r0.mean_diff == -1.0
    empty = L.class_contrast(spark.createDataFrame([], schema)).collect()
    assert len(empty) == 9 and all(x.missing == 0 and x.match_mean is None for x in empty)


def test_item_names(spark):
    lines = ["1\t A ", "2\tB\tC", "5\t", "7", "x\tD", "3000000000\tE", " 12\tF", "+4\t\tG\t"]
    got = sorted((r.item_id, r.name) for r in load_item_names(_lines(spark, lines)).good.collect())
    assert got == [(1, "A"), (2, "B\tC"), (4, "G"), (5, "")]


def test_aliases(spark):
    lines = ["\t9", "", "5\t", "x\t9", "\t", "1\t2", "1\t3", "9\t8", "8\t7", "4\t6\t99", "4 6"]
    loaded = load_aliases(_lines(spark, lines))
    got = sorted((r.alias_id, r.canonical_id) for r in loaded.good.collect())
    assert got == [(1, 3), (4, 6), (8, 7), (9, 8)]
    assert sorted(r.line_id for r in loaded.quarantine.collect()) == [2, 3, 4, 10]


def _trip_rows(spark, rows):
    cols = ("row_id", "hack_license", "pickup_datetime", "dropoff_datetime", "pickup_longitude", "pickup_latitude",
            "dropoff_longitude", "dropoff_latitude")
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'row_id' else 'string'}" for c in cols))


def test_trip_parsing(spark):
    t0 = "2024-03-01 00:00:00"
    rows = [(0, "A", t0, "2024-03-01 00:10:00", "-73.9", " 40.7 ", "-73.8", "NaN"),
            (1, None, None, None, None, None, None, None),
            (2, "A", "2024-02-30 00:00:00", t0, "abc", "40.7", "", "40.7"),
            (3, "A", "2024-03-01T00:00:00", t0, "-73.98.1", "40.7", "1e-3", "+2"),
            (4, "A", t0, "2024-03-01 24:00:00", "1.", ".5", "-0", "7")]
    loaded = load_trips(_trip_rows(spark, rows))
    good = {r.row_id: r for r in loaded.good.collect()}
    assert sorted(good) == [0, 1]
    assert good[0].pickup_ms == 1709251200000 and good[0].pickup_y == 40.7 and math.isnan(good[0].dropoff_y)
    assert (good[1].pickup_ms, good[1].pickup_x, good[1].license) == (0, 0.0, None)
    bad = {r.row_id: r.bad_fields for r in loaded.quarantine.collect()}
    assert bad == {2: ["dropoff_longitude", "pickup_datetime", "pickup_longitude"],
                   3: ["pickup_datetime", "pickup_longitude"], 4: ["dropoff_datetime"]}


def test_hours_truncate_toward_zero(spark):
    df = spark.createDataFrame([(0, d * 1000) for d in (-3600, -3599, 0, 14399, 14400)], "pickup_ms long, dropoff_ms long")
    assert [r.hours for r in T.with_hours(df).collect()] == [-1, 0, 0, 3, 4]
    assert T.filter_duration(df).count() == 3


def _trips(spark, rows):
    return spark.createDataFrame(rows, "row_id long, license string, pickup_ms long, dropoff_ms long, "
                                       "pickup_x double, pickup_y double, dropoff_x double, dropoff_y double")


def test_null_licences_form_one_session_and_gaps_skip_removed_trips(spark):
    rows = [(1, None, 0, 1000, 1.0, 1.0, 1.0, 1.0), (2, None, 5000, 6000, 1.0, 1.0, 1.0, 1.0),
            (3, "L", 0, 1000, 1.0, 1.0, 1.0, 1.0), (4, "L", 2000, 3000, 0.0, 1.0, 1.0, 1.0),
            (5, "L", 9000, 9500, 1.0, 1.0, 1.0, 1.0)]
    gaps = T.idle_gaps(T.sessionize(T.clean_trips(_trips(spark, rows))))
    got = sorted((r.row_id, r.next_row_id, r.seconds) for r in gaps.collect())
    assert got == [(1, 2, 4), (3, 5, 8)]


def test_idle_stats(spark):
    df = spark.createDataFrame([("z", s) for s in (-5, 0, 60, 180)] + [("y", 7)], "zone string, seconds long")
    got = {r.zone: r for r in T.idle_stats(df).collect()}
    assert got["z"].gaps == 2 and got["z"].mean_seconds == 120.0
    assert abs(got["z"].stddev_seconds - 84.8528137) < 1e-6 and got["y"].stddev_seconds is None


def test_feature_ids_and_required_members(spark):
    docs = ['{"id": 7, "properties": {}, "geometry": {"type": "Point", "coordinates": [1, 2]}}',
            '{"id": "7", "properties": {}, "geometry": {"type": "Point", "coordinates": [1, 2]}}',
            '{"properties": {"a": null}, "geometry": {"type": "Point", "coordinates": [1, 2]}}',
            '{"id": 1, "geometry": {"type": "Point", "coordinates": [1, 2]}}',
            '{"id": 1, "properties": {}}',
            '{"properties": {}, "geometry": {"type": "Point", "coordinates": [[1, 2]]}}',
            '{"properties": {}, "geometry": {"type": "Poin']
    df = spark.createDataFrame(list(enumerate(docs)), "feature_id long, geojson string")
    loaded = parse_features(df, "geojson", ["feature_id"], id_col="feature_id")
    got = {r.feature_id: r.id_json for r in loaded.good.collect()}
    assert got == {0: "7", 1: '"7"', 2: None}
    assert sorted(r.feature_id for r in loaded.quarantine.collect()) == [3, 4, 5, 6]


def test_fail_mode_stops_on_a_bad_line(spark):
    lines = _lines(spark, ["1 2 3", "1 2 x"])
    assert load_plays(lines, on_error="quarantine").good.count() == 1
    try:
        load_plays(lines, on_error="fail").good.collect()
    except Exception as exc:
        assert "malformed row" in str(exc)
    else:
        raise AssertionError("a malformed line must stop the job in fail mode")
    assert load_plays(_lines(spark, ["1 2 3"]), on_error="fail").good.count() == 1


def test_play_lines_with_long_numbers(spark):
    lines = ["2147483647 -2147483648 +7", "2147483648 1 1", "1 000000000012 3  ", "1 2 -99999999999", "999999999 1 1", "1 2 3 \n"]
    loaded = load_plays(_lines(spark, lines))
    found = {tuple(r)[1:] for r in loaded.good.collect()}
    assert found == {(2147483647, -2147483648, 7), (1, 12, 3), (999999999, 1, 1)}
    assert loaded.quarantine.count() == 3
    assert "regexp_replace" not in loaded.good._jdf.queryExecution().optimizedPlan().toString()  # checked by one pattern, then split
