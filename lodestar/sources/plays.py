"""Load play-count lines, item names and item aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.parse import java_trim, strict_int
from lodestar.sources.quarantine import Loaded, first_error, split_rows

PLAY_COLUMNS = ["line_id", "user_id", "item_id", "plays"]
NAME_COLUMNS = ["line_id", "item_id", "name"]
# A play line: three signed integers separated by single spaces, optionally followed by spaces.
PLAY_LINE = r"^[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+ *\z"
# The same with at most nine digits each, so that all three are in the range of an INT.
SHORT_PLAY_LINE = PLAY_LINE.replace("[0-9]+", "[0-9]{1,9}")
ALIAS_COLUMNS = ["alias_id", "canonical_id", "line_id"]


def _play_numbers(line: Column) -> list[Column]:
    """The first three fields of a play line as INTs, without a check of its form."""
    fields = F.split(line, " ")
    return [F.get(fields, i).try_cast("int") for i in range(3)]


def _is_play(line: Column) -> Column:
    """Whether a line holds a play; nearly all lines need one pattern only."""
    user, item, plays = _play_numbers(line)
    in_range = user.isNotNull() & item.isNotNull() & plays.isNotNull()
    return line.rlike(SHORT_PLAY_LINE) | (line.rlike(PLAY_LINE) & in_range)


def parse_play_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed play columns plus ``_error`` (NULL for a good line) and ``_ok`` (true for a good line).

    Trailing spaces are removed, then the line must split at single spaces
    into exactly three INTs.  ``_ok`` states the same rule as one pattern over
    the whole line plus range checks of long numbers, which is cheap to filter on.
    """
    line = F.col(line_col)
    # Each step is its own projection, so the split and every field are computed once per line.
    fields = lines.select("line_id", F.split(F.regexp_replace(line, " +$", ""), " ").alias("_f"), _is_play(line).alias("_ok"))
    typed = fields.select(
        "line_id", "_f", "_ok",
        *[strict_int(F.get(F.col("_f"), i)).alias(c) for i, c in enumerate(("user_id", "item_id", "plays"))]
    )
    return typed.select(
        "line_id", "user_id", "item_id", "plays", "_ok",
        first_error(
            (F.size("_f") != 3, "not three space-separated fields"),
            (F.col("user_id").isNull() | F.col("item_id").isNull() | F.col("plays").isNull(), "field is not an INT"),
        ).alias("_error"),
    )


def load_plays(lines: DataFrame, line_col: str = "line", on_error: str = "quarantine") -> Loaded:
    """``user item plays`` lines into INT interactions (item ids stay raw) and quarantined lines."""
    loaded = split_rows(parse_play_lines(lines, line_col), "_error", PLAY_COLUMNS, ["line_id"], on_error, ok="_ok")
    if on_error == "fail":
        return loaded
    # The fields of a good line need no checks of their own.
    line = F.col(line_col)
    numbers = [n.alias(c) for n, c in zip(_play_numbers(line), PLAY_COLUMNS[1:])]
    return loaded._replace(good=lines.where(_is_play(line)).select("line_id", *numbers))


def parse_item_name_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``id<TAB>name`` lines split at the first tab, plus ``_error`` (NULL for a good line); the name is trimmed, later tabs stay."""
    line = F.col(line_col)
    located = lines.select("line_id", line.alias("_line"), F.instr(line, "\t").alias("_tab"))
    tab = F.col("_tab")
    typed = located.select(
        "line_id", "_tab",
        strict_int(F.substr(F.col("_line"), F.lit(1), tab - 1)).alias("item_id"),
        java_trim(F.substr(F.col("_line"), tab + 1, F.length(F.col("_line")))).alias("name"),
    )
    return typed.select(
        "line_id", "item_id", "name",
        first_error((tab == 0, "no tab"), (F.col("item_id").isNull(), "id is not an INT")).alias("_error"),
    )


def load_item_names(lines: DataFrame, line_col: str = "line") -> Loaded:
    """Item names by id.

    A line without a tab, or whose id is not an INT, is dropped (and kept in
    the second frame with its reason).  An empty name is kept.
    """
    return split_rows(parse_item_name_lines(lines, line_col), "_error", NAME_COLUMNS, ["line_id"], "quarantine")


def parse_alias_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify alias lines: ``_skip`` (empty line or empty first field), ``_error`` or a good pair."""
    line = F.col(line_col)
    stripped = lines.select("line_id", line.alias("_line"), F.regexp_replace(line, r"\t+\z", "").alias("_st"))
    fields = stripped.select("line_id", "_line", "_st", F.split(F.col("_st"), "\t").alias("_f"))
    f = F.col("_f")
    typed = fields.select(
        "line_id", "_line", "_st", "_f",
        strict_int(F.get(f, 0)).alias("alias_id"),
        strict_int(F.get(f, 1)).alias("canonical_id"),
    )
    skip = (F.col("_line") == "") | ((F.col("_st") != "") & (F.get(f, 0) == ""))
    error = F.when(
        ~skip,
        first_error(
            (F.col("_st") == "", "only tabs"),
            (F.size(f) < 2, "fewer than two fields"),
            (F.col("alias_id").isNull() | F.col("canonical_id").isNull(), "field is not an INT"),
        ),
    )
    return typed.select("line_id", "alias_id", "canonical_id", skip.alias("_skip"), error.alias("_error"))


def latest_alias(pairs: DataFrame) -> DataFrame:
    """One row per alias_id: the pair from its line with the largest line_id."""
    win = F.max_by(F.struct("canonical_id", "line_id"), "line_id")
    return pairs.groupBy("alias_id").agg(win.alias("w")).select("alias_id", "w.canonical_id", "w.line_id")


def load_aliases(lines: DataFrame, line_col: str = "line", on_error: str = "quarantine") -> Loaded:
    """Alias table ``alias_id -> canonical_id`` (unique on alias_id, the last line wins).

    Empty lines and lines with an empty first field are skipped; other
    malformed lines are quarantined (or stop the job with ``on_error="fail"``).
    """
    parsed = parse_alias_lines(lines, line_col).where(~F.col("_skip"))
    loaded = split_rows(parsed, "_error", ["alias_id", "canonical_id", "line_id"], ["line_id"], on_error)
    return Loaded(latest_alias(loaded.good), loaded.quarantine)
