"""Trip streams that stop or keep running, with late, malformed and replayed rows, against batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodestar.plans import trips
from lodestar.streaming import common
from lodestar.streaming import trips as streams
from lodestar.workspace import read_table
from tests.compare import spark_rows


@pytest.fixture()
def arrivals(spark, data_root):
    """Rows of the odd table in three parts, the oldest last."""
    rows = read_table(spark, f"{data_root}/odd", "trip_rows")
    return [rows.where(F.col("row_id") % 3 == k) for k in (2, 1, 0)]


@pytest.mark.parametrize("every", [None, "1 second"])
def test_demand_equals_batch(spark, data_root, scratch_dir, arrivals, every):
    data_dir = f"{data_root}/odd"
    index = trips.zone_index(spark, data_dir)
    for part in arrivals:  # the stream is stopped and started again between the parts
        part.write.mode("append").parquet(f"{scratch_dir}/landing")
        query = streams.demand_stream(spark, f"{scratch_dir}/landing", index.zones, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint",
                                      part.schema, files_per_batch=1, grid=index.grid, every=every)
        if every:
            query.processAllAvailable()
            assert query.isActive
            query.stop()
    found = common.read_published(spark, f"{scratch_dir}/out/demand")
    expected = trips.zone_hour_demand(spark, data_dir)
    assert sorted(spark_rows(found, expected.columns)) == sorted(spark_rows(expected))
    pickups, dropoffs = found.agg(F.sum("pickups"), F.sum("dropoffs")).first()
    assert pickups == dropoffs == trips.cleaned_trips(spark, data_dir).count()
    rejected = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    assert sorted(r.row_id for r in rejected.collect()) == sorted(r.row_id for r in trips.trip_quarantine(spark, data_dir).collect())
    assert rejected.where("raw is null or reason is null").count() == 0


def test_idle_stream_keeps_rejected_rows(spark, data_root, scratch_dir, arrivals):
    data_dir = f"{data_root}/odd"
    index = trips.zone_index(spark, data_dir)
    for part in arrivals:
        part.write.mode("append").parquet(f"{scratch_dir}/landing")
    streams.idle_time_stream(spark, f"{scratch_dir}/landing", index.zones, f"{scratch_dir}/state", f"{scratch_dir}/checkpoint",
                             arrivals[0].schema, grid=index.grid)
    rejected = spark.read.parquet(f"{scratch_dir}/state/quarantine")
    assert sorted(r.row_id for r in rejected.collect()) == sorted(r.row_id for r in trips.trip_quarantine(spark, data_dir).collect())


def test_published_results_stay_readable(spark, scratch_dir):
    folder = f"{scratch_dir}/r"
    assert common.read_published(spark, folder) is None
    common.publish(spark.range(3), folder, 0)
    earlier = common.read_published(spark, folder)
    common.publish(spark.range(5), folder, 1)
    common.publish(spark.range(5), folder, 1)  # replayed
    assert earlier.count() == 3 and common.read_published(spark, folder).count() == 5
    assert common.read_published(spark, folder, before=1).count() == 3 and common.read_published(spark, folder, before=0) is None
