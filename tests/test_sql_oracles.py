"""Each query with SQL stating its result must return exactly the rows DuckDB returns."""

from __future__ import annotations

import pytest

from lodestar.plans import linkage, recommend, trips
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("label_counts", linkage.label_counts, linkage.LABEL_COUNTS_SQL),
    ("scored_pairs", linkage.scored_pairs, linkage.SCORED_PAIRS_SQL),
    ("linkage_threshold_counts", linkage.linkage_threshold_counts, linkage.THRESHOLD_COUNTS_SQL),
    ("pair_column_stats", linkage.pair_column_stats, linkage.COLUMN_STATS_SQL),
    ("pair_profile_by_label", linkage.pair_profile_by_label, linkage.PROFILE_BY_LABEL_SQL),
    ("merge_pair_profiles", linkage.merge_pair_profiles, linkage.PROFILE_BY_LABEL_SQL),
    ("linkage_feature_contrast", linkage.linkage_feature_contrast, linkage.FEATURE_CONTRAST_SQL),
    ("sorted_label_counts", linkage.sorted_label_counts, linkage.SORTED_LABEL_COUNTS_SQL),
    ("preview_lines", linkage.preview_lines, linkage.PREVIEW_LINES_SQL),
    ("preview_label_counts", linkage.preview_label_counts, linkage.PREVIEW_LABEL_COUNTS_SQL),
    ("ingest_linkage_pairs", linkage.ingest_linkage_pairs,
     linkage.PARSED_PAIRS_SQL.replace("SELECT line_id, file_name,", "SELECT line_id,", 1)),
    ("ingest_plays", recommend.ingest_plays, recommend.PARSED_PLAYS_SQL),
    ("ingest_item_names", recommend.ingest_item_names, recommend.ITEM_NAMES_SQL),
    ("ingest_aliases", recommend.ingest_aliases, recommend.ALIAS_TABLE_SQL),
    ("upsert_aliases", recommend.upsert_aliases, recommend.ALIAS_TABLE_SQL),
    ("canonical_plays", recommend.canonical_plays, recommend.CANONICAL_PLAYS_SQL),
    ("item_names_first", recommend.item_names_first, recommend.ITEM_NAMES_FIRST_SQL),
    ("play_id_stats", recommend.play_id_stats, recommend.PLAY_ID_STATS_SQL),
    ("item_play_totals", recommend.item_play_totals, recommend.ITEM_PLAY_TOTALS_SQL),
    ("user_history", recommend.user_history, recommend.USER_HISTORY_SQL),
    ("history_names", recommend.history_names, recommend.HISTORY_NAMES_SQL),
    ("ingest_trips", trips.ingest_trips, trips.PARSED_TRIPS_SQL),
    ("trip_quarantine", trips.trip_quarantine, trips.TRIP_QUARANTINE_SQL),
    ("trip_duration_histogram", trips.trip_duration_histogram, trips.TRIP_DURATION_HISTOGRAM_SQL),
    ("sql_trip_hours", trips.sql_trip_hours, trips.SQL_TRIP_HOURS_SQL),
    ("license_sessions", trips.license_sessions, trips.LICENSE_SESSIONS_SQL),
    ("license_idle_summary", trips.license_idle_summary, trips.LICENSE_IDLE_SUMMARY_SQL),
    ("trip_cleaning_funnel", trips.trip_cleaning_funnel, trips.TRIP_CLEANING_FUNNEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, data_root, folder, name, query, sql):
    data_dir = f"{data_root}/{folder}"
    cols, expected = duck_rows(data_dir, sql)
    actual = spark_rows(query(spark, data_dir), cols)
    assert_same_rows(actual, expected)
