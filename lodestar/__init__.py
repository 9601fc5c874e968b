"""lodestar: Spark-native batch analytics for three kinds of data work.

* record linkage: load compared record pairs, profile their similarity scores
  (with missing values), contrast matches against non-matches and score pairs;
* play-count recommendation: clean user/item/play-count lines, resolve item
  aliases, fit an implicit-feedback ALS model and name the top items per user;
* geo-temporal trips: parse taxi trips, read GeoJSON zone maps, assign points
  to zones, sessionise each driver's trips and measure the idle time between
  fares by zone, plus GeoJSON import/export and spatial joins.

Every operator is a plain ``DataFrame -> DataFrame`` function that composes
with ``DataFrame.transform``; the ``plans`` package wires them into whole jobs
that read named tables from a folder and write their results.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
