"""A zone map that cannot be read must stop the job, not give zero zones."""

from __future__ import annotations

import pytest

from lodestar.plans import trips

SQUARE = '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,1],[0,0]]]}'
FEATURE = f'{{"properties":{{"boroughCode":1,"borough":"A"}},"geometry":{SQUARE}}}'


def written(spark, folder, document):
    spark.createDataFrame([(1, "boroughs", document)], "map_id long, map_name string, geojson string").write.parquet(f"{folder}/zone_maps.parquet")
    return trips.zone_map(spark, folder)


@pytest.mark.parametrize("document,fault", [
    (f'{{"features":[{FEATURE}]', "not valid JSON"),
    (f'{{"zones":[{FEATURE}]}}', "no features array"),
    ('{"features":7}', "no features array"),
    (f'{{"features":[{{"geometry":{SQUARE}}}]}}', "without properties"),
    ('{"features":[{"properties":{"boroughCode":1,"borough":"A"}}]}', "without a readable geometry"),
    (f'{{"features":[{{"properties":{{"borough":"A"}},"geometry":{SQUARE}}}]}}', "boroughCode"),
])
def test_unreadable_map_stops_the_job(spark, scratch_dir, document, fault):
    with pytest.raises(Exception, match=fault):
        written(spark, scratch_dir, document).collect()


def test_readable_map(spark, scratch_dir):
    zone = written(spark, scratch_dir, f'{{"features":[{FEATURE}]}}').first()
    assert (zone["code"], zone["name"], zone["area"], zone["rank"]) == (1, "A", 1.0, 1)
