"""Load compared record pairs from comma-separated lines.

A line is ``id_1,id_2,`` nine similarity scores and a match label.  ``?``
marks a missing score.  Lines holding the header marker are dropped
wherever they occur (files may repeat their header mid-file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.parse import strict_decimal, strict_int
from lodestar.sources.quarantine import Loaded, first_error, split_rows

# Score features in field order, as named in the pair files' header.
FEATURES = [
    "cmp_fname_c1",
    "cmp_fname_c2",
    "cmp_lname_c1",
    "cmp_lname_c2",
    "cmp_sex",
    "cmp_bd",
    "cmp_bm",
    "cmp_by",
    "cmp_plz",
]
SCORES = [f"s{k}" for k in range(len(FEATURES))]
HEADER_MARKER = "id_1"
MISSING = "?"
PAIR_COLUMNS = ["line_id", "id_1", "id_2", *SCORES, "is_match"]
_SCORE_TEXT = r"(\?|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)"
# A good pair line: two signed integers, nine scores (? or a number), a true/false label, then anything after a comma.
PAIR_LINE = r"^[+-]?[0-9]+,[+-]?[0-9]+(," + _SCORE_TEXT + r"){9},(?i:true|false)(,(?s:.*))?\z"


def drop_header_lines(lines: DataFrame, line_col: str = "line", marker: str = HEADER_MARKER) -> DataFrame:
    """Drop every line that contains ``marker``."""
    return lines.where(~F.col(line_col).contains(marker))


def parse_pair_lines(lines: DataFrame, line_col: str = "line", keep: list = ("line_id",)) -> DataFrame:
    """Typed pair columns plus ``_error`` (NULL for a good line); header lines must be dropped first.

    A good line has at least 12 comma-separated fields (later ones are
    ignored): two INT ids, nine scores that are ``?`` (missing, NULL) or a
    decimal number, and a label ``true``/``false`` in any letter case.
    """
    # The whole-line shape, equivalent to the field checks and cheap to filter on.
    raw = F.split(F.col(line_col), ",")
    ok = F.col(line_col).rlike(PAIR_LINE) & F.get(raw, 0).try_cast("int").isNotNull() \
        & F.get(raw, 1).try_cast("int").isNotNull()
    # Each step is its own projection, so the split and every field are parsed once per line.
    split = lines.select(*keep, F.split(F.col(line_col), ",").alias("_f"), ok.alias("_ok"))
    f = F.col("_f")

    def field(i: int):
        return F.get(f, i)

    typed = split.select(
        *keep, "_f", "_ok",
        strict_int(field(0)).alias("id_1"),
        strict_int(field(1)).alias("id_2"),
        *[strict_decimal(field(i)).alias(f"_v{i}") for i in range(2, 11)],
        F.lower(field(11)).alias("_label"),
    )
    scores = [F.when(field(i) == MISSING, F.lit(None).cast("double")).otherwise(F.col(f"_v{i}")) for i in range(2, 11)]
    all_scores_ok = None
    for i in range(2, 11):
        ok = (field(i) == MISSING) | F.col(f"_v{i}").isNotNull()
        all_scores_ok = ok if all_scores_ok is None else all_scores_ok & ok
    label = F.col("_label")
    error = first_error(
        (F.size(f) < 12, "fewer than 12 fields"),
        (F.col("id_1").isNull() | F.col("id_2").isNull(), "id is not an INT"),
        (~F.coalesce(all_scores_ok, F.lit(False)), "score is neither ? nor a number"),
        (~label.isin("true", "false"), "label is not true or false"),
    )
    return typed.select(
        *keep,
        "id_1",
        "id_2",
        *[s.alias(n) for s, n in zip(scores, SCORES)],
        (label == "true").alias("is_match"),
        error.alias("_error"),
        "_ok",
    )


def load_pairs(lines: DataFrame, line_col: str = "line", on_error: str = "quarantine", keep: list = ("line_id",)) -> Loaded:
    """Drop header lines, parse the rest; good pairs and quarantined lines (line_id, reason)."""
    parsed = parse_pair_lines(drop_header_lines(lines, line_col), line_col, list(keep))
    good_cols = [*keep, "id_1", "id_2", *SCORES, "is_match"]
    return split_rows(parsed, "_error", good_cols, ["line_id"], on_error, ok="_ok")
