"""Recommendation jobs over play-count lines, item names and item aliases.

The whole job (:func:`implicit_recommendations`) canonicalises item ids
through the alias table, fits an implicit-feedback ALS model to the play
counts and names the five top items for every user.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.operators import ranking, similar
from lodestar.operators import recommend as R
from lodestar.operators.fold_in import fold_in
from lodestar.operators.profile import column_stats
from lodestar.operators.top_products import top_products
from lodestar.sources.plays import (
    ALIAS_COLUMNS,
    PLAY_COLUMNS,
    latest_alias,
    load_aliases,
    load_item_names,
    load_plays,
    parse_alias_lines,
    parse_play_lines,
)
from lodestar.sources.quarantine import Loaded, split_rows, write_split, write_rejected
from lodestar.workspace import read_table, run_dir

# Relative error of the distinct-listener sketch (HyperLogLog++).
LISTENER_SKETCH_BITS = 12


def plays(spark: SparkSession, data_dir: str) -> Loaded:
    return load_plays(read_table(spark, data_dir, "play_lines"))


def item_names(spark: SparkSession, data_dir: str) -> Loaded:
    return load_item_names(read_table(spark, data_dir, "item_name_lines"))


def aliases(spark: SparkSession, data_dir: str) -> Loaded:
    return load_aliases(read_table(spark, data_dir, "alias_lines"))


def ingest_plays(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Typed interactions from the play lines, parsed in one scan and written beside their quarantine."""
    run = out_dir or run_dir(spark, "ingest_plays")
    parsed = parse_play_lines(read_table(spark, data_dir, "play_lines"))
    return write_split(parsed, "_error", PLAY_COLUMNS, ["line_id"], f"{run}/plays").good


def ingest_item_names(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Item names split at the first tab and trimmed; lines without a usable id dropped."""
    path = f"{out_dir or run_dir(spark, 'ingest_item_names')}/item_names"
    item_names(spark, data_dir).good.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ingest_aliases(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """The alias table, unique on alias_id with the last line winning; malformed lines quarantined."""
    run = out_dir or run_dir(spark, "ingest_aliases")
    loaded = aliases(spark, data_dir)
    loaded.quarantine.write.mode("errorifexists").parquet(f"{run}/quarantine")
    loaded.good.write.mode("errorifexists").parquet(f"{run}/aliases")
    return spark.read.parquet(f"{run}/aliases")


def canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good play lines with item ids resolved one alias hop (nothing summed)."""
    return R.resolve_aliases(plays(spark, data_dir).good, aliases(spark, data_dir).good)


def canonical_plays(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Write and return the canonical interactions, beside the rejected play and alias lines."""
    run = out_dir or run_dir(spark, "canonical_plays")
    path = f"{run}/canonical_plays"
    write_rejected(plays(spark, data_dir), f"{run}/rejected_plays")
    write_rejected(aliases(spark, data_dir), f"{run}/rejected_aliases")
    canonical(spark, data_dir).select("line_id", "user_id", "item_id", "raw_item_id", "plays").write.mode(
        "errorifexists"
    ).parquet(path)
    return spark.read.parquet(path)


def _fit(spark: SparkSession, data_dir: str, run: str) -> ALSModel:
    interactions = canonical_plays(spark, data_dir, run)
    model = R.train_implicit(interactions)
    model.write().save(f"{run}/model")
    return ALSModel.load(f"{run}/model")


def train_implicit_als(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Fit the implicit ALS model to the canonical plays, save it, return its factors."""
    run = out_dir or run_dir(spark, "train_implicit_als")
    return R.factor_table(_fit(spark, data_dir, run))


def implicit_recommendations(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Whole recommender job: five named top items for every user, written as a table."""
    run = out_dir or run_dir(spark, "implicit_recommendations")
    model = _fit(spark, data_dir, run)
    loaded = item_names(spark, data_dir)
    write_rejected(loaded, f"{run}/rejected_item_names")
    names = R.first_names(loaded.good)
    best = top_products(model.userFactors, model.itemFactors, R.TOP_N, f"{run}/best")
    recs = best.join(names, "item_id", "left").select("user_id", "rank", "item_id", "score", "name")
    recs.write.mode("errorifexists").parquet(f"{run}/recommendations")
    return spark.read.parquet(f"{run}/recommendations")


def recommend_from_model(spark: SparkSession, model_dir: str, plays: DataFrame, out_dir: str, n: int = R.TOP_N) -> DataFrame:
    """The ``n`` best items for every user of ``plays`` from a model saved in ``model_dir``, which is not fitted again.

    ``plays`` (user_id, item_id, plays) may be those of a single user.  Users that the model has not seen get factors from
    their plays of items that it knows, and no rows if there are none.
    """
    model = ALSModel.load(model_dir)
    known, items = model.userFactors, model.itemFactors
    asked = plays.select(F.col("user_id").alias("id")).distinct()
    strangers = plays.join(known.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
    fold_in(strangers, items, model.rank, R.REG_PARAM, R.ALPHA).withColumn("is_new", F.lit(True)).unionByName(
        known.join(asked, "id", "left_semi").withColumn("is_new", F.lit(False))).write.parquet(f"{out_dir}/users")
    users = spark.read.parquet(f"{out_dir}/users")
    best = top_products(users, items, n, out_dir)
    return best.join(users.select(F.col("id").alias("user_id"), "is_new"), "user_id").select("user_id", "is_new", "rank", "item_id", "score")


def saved_model_recommendations(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Fit and save the model without every tenth user, then recommend items to all users from the saved model."""
    run = out_dir or run_dir(spark, "saved_model_recommendations")
    rows = canonical_plays(spark, data_dir, run)
    R.train_implicit(rows.where(F.col("user_id") % 10 != 0)).write().save(f"{run}/model")
    best = recommend_from_model(spark, f"{run}/model", rows, f"{run}/answers")
    names = R.first_names(item_names(spark, data_dir).good)
    return best.join(names, "item_id", "left").select("user_id", "is_new", "rank", "item_id", "score", "name")


def recommender_holdout_auc(spark: SparkSession, data_dir: str, out_dir: str = None) -> DataFrame:
    """Test the recommender on every tenth play line, left out of its training, against ranking items by popularity."""
    run = out_dir or run_dir(spark, "recommender_holdout_auc")
    rows = canonical_plays(spark, data_dir, run)
    held_out = F.col("line_id") % 10 == 0
    training = rows.where(~held_out)
    empty = training.isEmpty()
    if not empty:
        R.train_implicit(training).write().save(f"{run}/model")
    ranking.item_popularity(training).write.parquet(f"{run}/items")
    items = spark.read.parquet(f"{run}/items")
    ranking.judged_pairs(rows, held_out, items).write.parquet(f"{run}/pairs")
    pairs = spark.read.parquet(f"{run}/pairs")
    plain = ranking.popularity_areas(pairs, items)
    totals = plain.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("positives"), F.lit(0)).cast("bigint").alias("positives"),
                       F.avg("area").alias("popularity_auc"))
    if empty:
        return totals.withColumn("model_auc", F.lit(None).cast("double"))
    model = ALSModel.load(f"{run}/model")
    judged = ranking.model_areas(pairs, model.userFactors, model.itemFactors)
    return totals.withColumn("model_auc", judged.agg(F.avg("area")).scalar())


def similar_items(spark: SparkSession, data_dir: str, n: int = 10, out_dir: str = None) -> DataFrame:
    """"Listeners also played": the ``n`` items whose listeners overlap most with those of each item, with their names."""
    run = out_dir or run_dir(spark, "similar_items")
    best = similar.similar_items(canonical(spark, data_dir), n, run)
    names = R.first_names(item_names(spark, data_dir).good).withColumnRenamed("item_id", "similar_id")
    return best.join(names, "similar_id", "left").select("item_id", "rank", "similar_id", "common", "similarity", "name")


def first_user(spark: SparkSession, data_dir: str, played: DataFrame = None) -> int:
    """The user of the first good play line, a default subject for single-user reports; ``played`` holds plays loaded before."""
    played = plays(spark, data_dir).good if played is None else played
    return played.agg(F.min_by("user_id", "line_id")).first()[0]


def user_history(spark: SparkSession, data_dir: str, user: int = None, played: DataFrame = None) -> DataFrame:
    """Distinct raw item ids one user played (aliases not resolved)."""
    user = first_user(spark, data_dir, played) if user is None else user
    played = plays(spark, data_dir).good if played is None else played
    return played.where(F.col("user_id") == F.lit(user)).select("item_id").distinct()


def history_names(spark: SparkSession, data_dir: str, user: int = None, played: DataFrame = None) -> DataFrame:
    """Every name row of the items in one user's history."""
    history = user_history(spark, data_dir, user, played)
    return item_names(spark, data_dir).good.join(history, "item_id", "left_semi").select("line_id", "item_id", "name")


def user_recommendation_report(spark: SparkSession, data_dir: str, user: int = None, out_dir: str = None,
                               model_dir: str = None) -> DataFrame:
    """For one user: names of the items played (kind ``history``) and of the five recommended items.

    Pass the folder of a saved model as ``model_dir`` to answer without fitting one.  A fit writes the plays that it
    learns from, and the report then reads those instead of the play lines.
    """
    run = out_dir or run_dir(spark, "user_recommendation_report")
    if model_dir is None:
        _fit(spark, data_dir, run)
        model_dir, rows = f"{run}/model", spark.read.parquet(f"{run}/canonical_plays")
    else:
        rows = canonical(spark, data_dir)
    played = rows.select("line_id", "user_id", F.col("raw_item_id").alias("item_id"))
    user = first_user(spark, data_dir, played) if user is None else user
    history = history_names(spark, data_dir, user, played).select(
        F.lit("history").alias("kind"), F.lit(None).cast("int").alias("rank"), "item_id", "name"
    )
    names = R.first_names(item_names(spark, data_dir).good)
    own = rows.where(F.col("user_id") == F.lit(user))
    recs = recommend_from_model(spark, model_dir, own, f"{run}/report").join(names, "item_id", "left").select(
        F.lit("recommended").alias("kind"), "rank", "item_id", "name"
    )
    return history.unionByName(recs)


def item_names_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First listed name of every item appearing in the canonical plays."""
    requested = canonical(spark, data_dir).select("item_id").distinct()
    names = item_names(spark, data_dir).good.join(requested, "item_id", "left_semi")
    return R.first_names(names)


def play_id_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation, min and max of the raw user and item ids."""
    good = plays(spark, data_dir).good.select(F.col("user_id").cast("double"), F.col("item_id").cast("double"))
    return column_stats(good, ["user_id", "item_id"], label="column")


def item_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical item: play lines, total plays, distinct listeners and first name.

    Distinct listeners are counted in two balanced steps, (item, user) pairs
    first, so a hot item never gathers its listeners in one task.
    """
    per_pair = canonical(spark, data_dir).groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("plays").alias("plays")
    )
    totals = per_pair.groupBy("item_id").agg(
        F.sum("lines").cast("bigint").alias("play_lines"),
        F.sum("plays").cast("bigint").alias("total_plays"),
        F.count(F.lit(1)).alias("listeners"),
    )
    names = R.first_names(item_names(spark, data_dir).good)
    return totals.join(names, "item_id", "left")


def approx_item_listeners(spark: SparkSession, data_dir: str, bits: int = LISTENER_SKETCH_BITS) -> DataFrame:
    """Estimated distinct listeners per canonical item from a mergeable HyperLogLog sketch, exact for small counts."""
    return canonical(spark, data_dir).groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits)).cast("bigint").alias("listeners_estimate")
    )


def upsert_aliases(spark: SparkSession, data_dir: str, cut: int = None, out_dir: str = None) -> DataFrame:
    """Build the alias table from lines before ``cut``, then upsert the lines from ``cut`` on.

    The existing table stays in place; the merge writes a new version in
    which each alias of the batch takes its latest batch line and every other
    alias keeps its row.  Malformed batch lines are quarantined.
    """
    lines = read_table(spark, data_dir, "alias_lines")
    if cut is None:
        top = lines.agg(F.max("line_id")).first()[0]
        cut = 0 if top is None else (top + 1) // 2
    run = out_dir or run_dir(spark, "upsert_aliases")
    existing = load_aliases(lines.where(F.col("line_id") < cut)).good
    existing.write.mode("errorifexists").parquet(f"{run}/aliases/v0")
    batch = parse_alias_lines(lines.where(F.col("line_id") >= cut)).where(~F.col("_skip"))
    loaded = split_rows(batch, "_error", ["alias_id", "canonical_id", "line_id"], ["line_id"], "quarantine")
    loaded.quarantine.write.mode("errorifexists").parquet(f"{run}/batch_quarantine")
    merged = merge_alias_batch(spark.read.parquet(f"{run}/aliases/v0"), latest_alias(loaded.good))
    merged.write.mode("errorifexists").parquet(f"{run}/aliases/v1")
    return spark.read.parquet(f"{run}/aliases/v1")


def merge_alias_batch(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert keyed on alias_id: batch rows replace table rows, other table rows stay."""
    kept = table.join(batch.select("alias_id"), "alias_id", "left_anti")
    return kept.select(*ALIAS_COLUMNS).unionByName(batch.select(*ALIAS_COLUMNS))


# DuckDB SQL stating what the recommendation queries return, over play_lines, item_name_lines, alias_lines.
_INT = "[+-]?[0-9]+"


def _int_ok(e: str) -> str:
    return f"(regexp_full_match({e}, '{_INT}') AND TRY_CAST({e} AS INTEGER) IS NOT NULL)"


PARSED_PLAYS_SQL = f"""
SELECT line_id, TRY_CAST(f[1] AS INTEGER) AS user_id, TRY_CAST(f[2] AS INTEGER) AS item_id,
       TRY_CAST(f[3] AS INTEGER) AS plays
FROM (SELECT line_id, string_split(regexp_replace(line, ' +$', ''), ' ') AS f FROM play_lines)
WHERE len(f) = 3 AND {_int_ok('f[1]')} AND {_int_ok('f[2]')} AND {_int_ok('f[3]')}
"""
ITEM_NAMES_SQL = rf"""
SELECT line_id, TRY_CAST(left(line, p - 1) AS INTEGER) AS item_id,
       regexp_replace(substr(line, p + 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
FROM (SELECT line_id, line, strpos(line, chr(9)) AS p FROM item_name_lines)
WHERE p > 0 AND {_int_ok('left(line, p - 1)')}
"""
ALIAS_TABLE_SQL = rf"""
SELECT TRY_CAST(f[1] AS INTEGER) AS alias_id, arg_max(TRY_CAST(f[2] AS INTEGER), line_id) AS canonical_id,
       max(line_id) AS line_id
FROM (SELECT line_id, line, st, string_split(st, chr(9)) AS f
      FROM (SELECT line_id, line, regexp_replace(line, '\t+$', '') AS st FROM alias_lines))
WHERE line <> '' AND st <> '' AND f[1] <> '' AND len(f) >= 2 AND {_int_ok('f[1]')} AND {_int_ok('f[2]')}
GROUP BY 1
"""
CANONICAL_PLAYS_SQL = f"""
SELECT p.line_id, p.user_id, coalesce(a.canonical_id, p.item_id) AS item_id, p.item_id AS raw_item_id, p.plays
FROM ({PARSED_PLAYS_SQL}) p LEFT JOIN ({ALIAS_TABLE_SQL}) a ON p.item_id = a.alias_id
"""
FIRST_NAMES_SQL = f"SELECT item_id, arg_min(name, line_id) AS name FROM ({ITEM_NAMES_SQL}) GROUP BY item_id"
ITEM_NAMES_FIRST_SQL = f"""
SELECT n.item_id, n.name FROM ({FIRST_NAMES_SQL}) n
WHERE n.item_id IN (SELECT item_id FROM ({CANONICAL_PLAYS_SQL}))
"""
PLAY_ID_STATS_SQL = f"""
SELECT 'user_id' AS "column", count(*)::BIGINT AS n, avg(user_id::DOUBLE) AS mean, stddev_pop(user_id::DOUBLE) AS stdev,
       min(user_id)::DOUBLE AS min, max(user_id)::DOUBLE AS max FROM ({PARSED_PLAYS_SQL})
UNION ALL
SELECT 'item_id', count(*)::BIGINT, avg(item_id::DOUBLE), stddev_pop(item_id::DOUBLE), min(item_id)::DOUBLE,
       max(item_id)::DOUBLE FROM ({PARSED_PLAYS_SQL})
"""
ITEM_PLAY_TOTALS_SQL = f"""
SELECT c.item_id, count(*)::BIGINT AS play_lines, sum(c.plays)::BIGINT AS total_plays,
       count(DISTINCT c.user_id)::BIGINT AS listeners, any_value(n.name) AS name
FROM ({CANONICAL_PLAYS_SQL}) c LEFT JOIN ({FIRST_NAMES_SQL}) n ON c.item_id = n.item_id
GROUP BY c.item_id
"""
_FIRST_USER_SQL = f"(SELECT user_id FROM ({PARSED_PLAYS_SQL}) ORDER BY line_id LIMIT 1)"
USER_HISTORY_SQL = f"SELECT DISTINCT item_id FROM ({PARSED_PLAYS_SQL}) WHERE user_id = {_FIRST_USER_SQL}"
HISTORY_NAMES_SQL = f"""
SELECT line_id, item_id, name FROM ({ITEM_NAMES_SQL}) WHERE item_id IN ({USER_HISTORY_SQL})
"""
