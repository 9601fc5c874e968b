"""Sequencing over many files equals a plain per-key window, also when one key holds most rows (made-up rows)."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from lodestar.operators.sequence import sequence_rows


@pytest.mark.parametrize("files", [1, 3, 40])
def test_sequence_matches_window(spark, files, monkeypatch):
    ranged = DataFrame.repartitionByRange
    monkeypatch.setattr(type(spark.range(1)), "repartitionByRange", lambda self, *order: ranged(self, files, *order))
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = None if i % 97 == 0 else ("hot" if rnd.random() < 0.6 else f"k{rnd.randrange(40)}")
        rows.append((i, key, rnd.randrange(0, 50_000), rnd.randrange(3)))
    df = spark.createDataFrame(rows, "id long, key string, t long, tie long")
    got = sequence_rows(df, "key", ["t", "tie", "id"], ["id", "t"]).toPandas()

    pdf = pd.DataFrame(rows, columns=["id", "key", "t", "tie"])
    pdf["k"] = pdf.key.fillna("\0")
    pdf = pdf.sort_values(["k", "t", "tie", "id"])
    pdf["seq"] = pdf.groupby("k").cumcount() + 1
    pdf["next_id"] = pdf.groupby("k").id.shift(-1)
    expected = pdf.set_index("id")
    got = got.set_index("id").loc[expected.index]
    assert (got.seq.to_numpy() == expected.seq.to_numpy()).all()
    assert got.next_id.fillna(-1).astype("int64").tolist() == expected.next_id.fillna(-1).astype("int64").tolist()
    assert df.count() == len(got)
    assert got.next_t.isna().sum() == pdf.k.nunique()
