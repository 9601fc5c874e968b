"""Record-linkage jobs over the compared-pair lines.

The whole job (:func:`linkage_feature_contrast`) answers: which similarity
features separate matching pairs from non-matching ones, and how many pairs
of each kind reach a score threshold?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.operators import linkage as L
from lodestar.operators.components import connected_components
from lodestar.operators.match_model import agreement, fit_match_model, match_probability, model_table
from lodestar.operators.profile import column_stats, finish_profile, merge_profiles, profile
from lodestar.sources.files import read_lines
from lodestar.sources.linkage import FEATURES, PAIR_COLUMNS, SCORES, drop_header_lines, load_pairs, parse_pair_lines
from lodestar.sources.quarantine import Loaded, write_rejected, write_split
from lodestar.workspace import read_table, run_dir

PREVIEW_LINES = 10


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "linkage_lines")


def parsed_pairs(spark: SparkSession, data_dir: str, keep: tuple = ("line_id",)) -> Loaded:
    return load_pairs(_lines(spark, data_dir), keep=keep)


def ingest_pairs_to(lines: DataFrame, path: str) -> Loaded:
    """Drop headers, parse in one scan, write pairs and quarantine under ``path``."""
    parsed = parse_pair_lines(drop_header_lines(lines), "line", ["line_id"])
    return write_split(parsed, "_error", PAIR_COLUMNS, ["line_id"], path)


def ingest_linkage_pairs(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Typed pairs from the pair lines; headers dropped, malformed lines quarantined; both written."""
    return ingest_pairs_to(_lines(spark, data_dir), f"{out_dir or run_dir(spark, 'ingest_linkage_pairs')}/pairs").good


def pairs_from_files(spark: SparkSession, folder: str, out_dir: str, name_column: str = None) -> DataFrame:
    """Number the lines of the pair files in ``folder``, load the pairs from them into ``out_dir``, return the lines."""
    read_lines(spark, folder, name_column).write.mode("errorifexists").parquet(f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    ingest_pairs_to(lines, f"{out_dir}/pairs")
    return lines.select("file_name", "line_no", "line")


def linkage_feature_contrast(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Whole linkage job: per feature, missing count and match mean minus non-match mean.

    The pairs are parsed once and written; the contrast and the threshold
    counts are both computed from that table and written beside it.
    """
    run = out_dir or run_dir(spark, "linkage")
    pairs = ingest_pairs_to(_lines(spark, data_dir), f"{run}/pairs").good
    L.threshold_counts(pairs).write.mode("errorifexists").parquet(f"{run}/threshold_counts")
    L.class_contrast(pairs).write.mode("errorifexists").parquet(f"{run}/feature_contrast")
    return spark.read.parquet(f"{run}/feature_contrast")


def linkage_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per label whose agreement score reaches 4.0, and separately 2.0."""
    return L.threshold_counts(parsed_pairs(spark, data_dir).good)


def scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed pair with its agreement score (missing scores as 0)."""
    return L.score_pairs(parsed_pairs(spark, data_dir).good).select("line_id", "id_1", "id_2", "is_match", "score")


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_counts(parsed_pairs(spark, data_dir).good)


def sorted_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.sorted_label_counts(label_counts(spark, data_dir))


def pair_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation, min and max of each score over all parsed pairs."""
    return column_stats(parsed_pairs(spark, data_dir).good, SCORES, FEATURES)


def pair_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and score: n, missing, mean, population deviation, min, max, in one pass."""
    prof = profile(parsed_pairs(spark, data_dir).good, SCORES, FEATURES, group=["is_match"])
    return finish_profile(prof)


def merge_pair_profiles(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Profile each source file separately, store the profiles, then merge the stored profiles.

    The merge reads only the stored per-file profiles, never the lines.
    """
    run = out_dir or run_dir(spark, "merge_pair_profiles")
    pairs = parsed_pairs(spark, data_dir, keep=("line_id", "file_name")).good
    per_file = profile(pairs, SCORES, FEATURES, group=["file_name", "is_match"])
    per_file.write.mode("errorifexists").parquet(f"{run}/file_profiles")
    stored = spark.read.parquet(f"{run}/file_profiles")
    return finish_profile(merge_profiles(stored, ["is_match", "feature"]))


def preview_lines(spark: SparkSession, data_dir: str, n: int = PREVIEW_LINES) -> DataFrame:
    """The first ``n`` lines of the pair files in file order, header lines included."""
    first = _lines(spark, data_dir).orderBy("line_id").limit(n)
    return first.select(
        F.row_number().over(Window.orderBy("line_id")).cast("int").alias("rank"), "line_id", "line"
    )


def preview_label_counts(spark: SparkSession, data_dir: str, n: int = PREVIEW_LINES) -> DataFrame:
    """Label counts among the first ``n`` lines; headers are removed after the limit."""
    first = _lines(spark, data_dir).orderBy("line_id").limit(n)
    loaded = load_pairs(first)
    write_rejected(loaded, f"{run_dir(spark, 'preview_label_counts')}/quarantine")
    return L.label_counts(loaded.good)


def pair_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per label and whole agreement score from 0 to 5: the distribution behind the threshold counts."""
    score = F.greatest(F.lit(0), F.least(F.lit(5), F.floor("score"))).cast("int")
    return scored_pairs(spark, data_dir).groupBy("is_match", score.alias("bin")).agg(F.count(F.lit(1)).alias("pairs"))


def linked_record_groups(spark: SparkSession, data_dir: str, threshold: float = 4.0) -> DataFrame:
    """Every record with its entity: the records joined by pairs that reach ``threshold``, directly or through others."""
    pairs = L.score_pairs(parsed_pairs(spark, data_dir).good).select("id_1", "id_2", "score")
    groups = connected_components(pairs.where(F.col("score") >= threshold), "id_1", "id_2")
    records = pairs.select(F.explode(F.array("id_1", "id_2")).alias("record_id")).distinct()
    grouped = records.join(groups, F.col("record_id") == F.col("node"), "left").select(
        "record_id", F.coalesce("component", "record_id").alias("group_id"))
    return grouped.join(grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select(
        "record_id", "group_id", "group_size")


def unlabelled_match_probability(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """How likely each pair is one entity, from the agreement of its scores alone; the fitted model is written beside the pairs."""
    run = out_dir or run_dir(spark, "unlabelled_match_probability")
    pairs = parsed_pairs(spark, data_dir).good
    pairs.select("line_id", *[agreement(F.col(s)).alias(s) for s in L.SCORE_TERMS]).write.mode("errorifexists").parquet(f"{run}/agreements")
    agreements = spark.read.parquet(f"{run}/agreements")
    model = fit_match_model(agreements, L.SCORE_TERMS)
    names = [FEATURES[SCORES.index(s)] for s in L.SCORE_TERMS]
    model_table(spark, model, names).write.mode("errorifexists").parquet(f"{run}/model")
    return agreements.select("line_id", match_probability(model, L.SCORE_TERMS).alias("match_probability"))


# DuckDB SQL stating what the linkage queries return, over the table linkage_lines.
_DEC = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_SCORE_EXPRS = ",\n        ".join(
    f"CASE WHEN f[{k + 3}] = '?' THEN NULL ELSE TRY_CAST(f[{k + 3}] AS DOUBLE) END AS s{k}" for k in range(9)
)
_SCORE_OK = " AND ".join(f"(f[{k + 3}] = '?' OR regexp_full_match(f[{k + 3}], '{_DEC}'))" for k in range(9))
PARSED_PAIRS_SQL = f"""
SELECT line_id, file_name,
        CAST(f[1] AS INTEGER) AS id_1, CAST(f[2] AS INTEGER) AS id_2,
        {_SCORE_EXPRS},
        lower(f[12]) = 'true' AS is_match
FROM (SELECT line_id, file_name, string_split(line, ',') AS f FROM linkage_lines WHERE NOT contains(line, 'id_1'))
WHERE len(f) >= 12
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND {_SCORE_OK}
  AND lower(f[12]) IN ('true', 'false')
"""
_SCORE_SUM_SQL = " + ".join(f"coalesce(s{k}, 0)" for k in (2, 5, 6, 7, 8))
LABEL_COUNTS_SQL = f"SELECT is_match, count(*)::BIGINT AS pairs FROM ({PARSED_PAIRS_SQL}) GROUP BY is_match"
SCORED_PAIRS_SQL = f"SELECT line_id, id_1, id_2, is_match, {_SCORE_SUM_SQL} AS score FROM ({PARSED_PAIRS_SQL})"
THRESHOLD_COUNTS_SQL = f"""
SELECT t.threshold, s.is_match, count(*)::BIGINT AS pairs
FROM ({SCORED_PAIRS_SQL}) s, (VALUES (4.0::DOUBLE), (2.0::DOUBLE)) t(threshold)
WHERE s.score >= t.threshold GROUP BY t.threshold, s.is_match
"""
_FEATURE_ROWS = ", ".join(f"({k}, '{name}')" for k, name in enumerate(FEATURES))


def _per_feature_sql(select_list: str, group: str = "") -> str:
    cases = " ".join(f"WHEN {k} THEN s{k}" for k in range(9))
    grp = f"{group}, " if group else ""
    return f"""
SELECT {grp}x.name AS feature, {select_list}
FROM (SELECT *, CASE f.k {cases} END AS v FROM ({PARSED_PAIRS_SQL}) p, (VALUES {_FEATURE_ROWS}) f(k, name)) x
GROUP BY {grp}x.name
"""


COLUMN_STATS_SQL = _per_feature_sql(
    "count(v)::BIGINT AS n, avg(v) AS mean, stddev_pop(v) AS stdev, min(v) AS min, max(v) AS max"
)
PROFILE_BY_LABEL_SQL = _per_feature_sql(
    "count(v)::BIGINT AS n, count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing, avg(v) AS mean, "
    "stddev_pop(v) AS stdev, min(v) AS min, max(v) AS max",
    "is_match",
)
FEATURE_CONTRAST_SQL = _per_feature_sql(
    "count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing, avg(v) FILTER (WHERE is_match) AS match_mean, "
    "avg(v) FILTER (WHERE NOT is_match) AS nonmatch_mean, "
    "avg(v) FILTER (WHERE is_match) - avg(v) FILTER (WHERE NOT is_match) AS mean_diff"
)
PREVIEW_LINES_SQL = """
SELECT row_number() OVER (ORDER BY line_id)::INTEGER AS rank, line_id, line
FROM (SELECT line_id, line FROM linkage_lines ORDER BY line_id LIMIT 10)
"""
PREVIEW_LABEL_COUNTS_SQL = LABEL_COUNTS_SQL.replace(
    "FROM linkage_lines WHERE", "FROM (SELECT * FROM linkage_lines ORDER BY line_id LIMIT 10) WHERE"
)
SORTED_LABEL_COUNTS_SQL = f"""
WITH c AS ({LABEL_COUNTS_SQL})
SELECT 'label' AS order_by, row_number() OVER (ORDER BY is_match)::INTEGER AS rank, is_match, pairs FROM c
UNION ALL SELECT 'count', row_number() OVER (ORDER BY pairs, is_match)::INTEGER, is_match, pairs FROM c
UNION ALL SELECT 'count_desc', row_number() OVER (ORDER BY pairs DESC, is_match)::INTEGER, is_match, pairs FROM c
"""
