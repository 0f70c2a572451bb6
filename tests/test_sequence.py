"""The ordered scan agrees with a single-machine scan when groups cross partitions and batches."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.operators.sequence import drop_slice_columns, scan, sorted_slices


@pytest.fixture
def tiny_batches(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.shuffle.partitions",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


def _rows(seed: int = 4) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    groups = ["hot"] * 400 + [None] * 30 + [f"g{int(i)}" for i in rng.integers(0, 60, 300)] + [""] * 20
    return pd.DataFrame({
        "g": groups,
        "t": rng.permutation(len(groups)).astype("int64"),
        "v": [None if x < 0.1 else f"v{int(x * 5)}" for x in rng.random(len(groups))],
        "f": rng.integers(0, 2, len(groups)).astype("int64"),
    })


def _expected(pdf: pd.DataFrame) -> pd.DataFrame:
    key = pdf.g.fillna("￿-null")
    ordered = pdf.assign(_k=key).sort_values(["_k", "t"])
    grouped = ordered.groupby("_k", sort=False)
    return ordered.assign(
        rn=grouped.cumcount() + 1,
        prev_v=grouped.v.shift(1),
        next_t=grouped.t.shift(-1),
        sum_f=grouped.f.cumsum(),
    ).drop(columns="_k")


def test_scan_matches_pandas(spark, tiny_batches):
    pdf = _rows()
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, t long, v string, f long")
    sliced = sorted_slices(df, ["g"], [F.col("t").asc()])
    assert sliced.select("_pid").distinct().count() > 5
    got = drop_slice_columns(
        scan(sliced, ["g"], row_number="rn", previous=["v"], following=["t"], running_sum=["f"])
    ).toPandas()
    want = _expected(pdf)
    key = ["g", "t"]
    got = got.sort_values(key, na_position="last").reset_index(drop=True)
    want = want.sort_values(key, na_position="last").reset_index(drop=True)
    assert got.rn.tolist() == want.rn.tolist()
    assert [None if pd.isna(x) else x for x in got.prev_v] == [None if pd.isna(x) else x for x in want.prev_v]
    assert [None if pd.isna(x) else int(x) for x in got.next_t] == [None if pd.isna(x) else int(x) for x in want.next_t]
    assert got.sum_f.tolist() == want.sum_f.tolist()
